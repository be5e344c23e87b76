"""Parse a SentencePiece model file and convert it to a Hugging Face ``tokenizers`` tokenizer."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

SPACE_MARKER = "▁"

# Model type and piece type enums from the SentencePiece protobuf schema.
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6

# Literal text such as "<0x41>" must be split, or a unigram model would encode it as that byte piece.
_BYTE_PIECE_PREFIX_PATTERN = r"<(?=0x[0-9A-F]{2}>)"


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """The SentencePiece model fields that control encoding and decoding."""

    pieces: tuple[Piece, ...]
    kind: int
    byte_fallback: bool
    unknown_surface: str
    character_map: bytes
    add_dummy_prefix: bool
    remove_extra_spaces: bool

    @property
    def encodes_words_alone(self) -> bool:
        """Whether text can be split at a space following a word and each chunk encoded independently."""
        has_multiword_pieces = any(
            SPACE_MARKER in piece.text.lstrip(SPACE_MARKER) for piece in self.pieces
        )
        has_marker = any(piece.text == SPACE_MARKER for piece in self.pieces)
        return (
            self.add_dummy_prefix
            and has_marker
            and not self.character_map
            and not has_multiword_pieces
        )


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialized SentencePiece model. The integer keys below are protobuf field numbers."""
    fields = list(_fields(content))
    entries = (
        dict(_fields(value)) for field_number, value in fields if field_number == 1
    )
    pieces = tuple(
        Piece(
            entry[1].decode(),
            *struct.unpack("<f", entry.get(2, bytes(4))),
            entry.get(3, NORMAL),
        )
        for entry in entries
    )
    trainer, normalizer = (
        dict(_fields(dict(fields).get(field_number, b""))) for field_number in (2, 3)
    )
    whitespace_as_suffix = trainer.get(24, False)
    escape_whitespace = normalizer.get(5, True)
    if (
        trainer.get(3, UNIGRAM) not in (UNIGRAM, BPE)
        or whitespace_as_suffix
        or not escape_whitespace
    ):
        raise ValueError(
            "only unigram and BPE models that mark the start of a word are supported"
        )
    if any(piece.kind in (USER_DEFINED, UNUSED) for piece in pieces):
        raise ValueError("models with user-defined or unused pieces are not supported")
    return PieceModel(
        pieces,
        kind=trainer.get(3, UNIGRAM),
        byte_fallback=bool(trainer.get(35, False)),
        unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        character_map=normalizer.get(2, b""),
        add_dummy_prefix=bool(normalizer.get(3, True)),
        remove_extra_spaces=bool(normalizer.get(4, True)),
    )


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        start = offset
        while message[offset] & 0x80:
            offset += 1
        offset += 1
        return sum(
            (byte & 0x7F) << 7 * i for i, byte in enumerate(message[start:offset])
        )

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = {1: 8, 5: 4}.get(wire_type) or read_varint()
            offset += size
            yield field_number, message[offset - size : offset]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """Build a tokenizer that produces the model's token ids. Control piece names are encoded as plain text."""
    tokenizer = Tokenizer(
        _build_unigram_model(model)
        if model.kind == UNIGRAM
        else _build_bpe_model(model)
    )
    normalizer_steps = (
        [normalizers.Precompiled(model.character_map)] if model.character_map else []
    )
    if model.remove_extra_spaces:
        normalizer_steps.append(
            normalizers.Replace(Regex(rf"\A +|[ {SPACE_MARKER}]+\z|(?<= ) +"), "")
        )
    if model.add_dummy_prefix:
        normalizer_steps.append(normalizers.Prepend(SPACE_MARKER))
    tokenizer.normalizer = normalizers.Sequence(normalizer_steps)
    pre_tokenizer_steps = [pre_tokenizers.Metaspace(SPACE_MARKER, "never", split=False)]
    if model.kind == UNIGRAM and model.byte_fallback:
        pre_tokenizer_steps.append(
            pre_tokenizers.Split(
                Regex(_BYTE_PIECE_PREFIX_PATTERN), "merged_with_previous"
            )
        )
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence(pre_tokenizer_steps)
    decoder_steps = [
        decoders.ByteFallback(),
        decoders.Fuse(),
        decoders.Metaspace(SPACE_MARKER, "never"),
    ]
    tokenizer.decoder = decoders.Sequence(
        [*decoder_steps, decoders.Strip(" ", int(model.add_dummy_prefix), 0)]
    )
    return tokenizer


def _get_piece_texts(model: PieceModel) -> list[str]:
    """Return each piece's text. Control pieces get a leading space so they never match space-escaped input."""
    overrides = {UNKNOWN: model.unknown_surface}
    return [
        f" {text}" if kind == CONTROL else overrides.get(kind, text)
        for text, _, kind in model.pieces
    ]


def _build_unigram_model(model: PieceModel) -> models.Model:
    scores = [piece.score for piece in model.pieces]
    unk_id = [piece.kind for piece in model.pieces].index(UNKNOWN)
    return models.Unigram(
        list(zip(_get_piece_texts(model), scores)), unk_id, model.byte_fallback
    )


def _build_bpe_model(model: PieceModel) -> models.Model:
    """Build a BPE model, deriving the merges from the vocabulary because SentencePiece does not store them.

    Two pieces merge if their concatenation is also a piece, highest score first. Ties, which occur for runs of
    spaces, merge left to right, so the longer left piece takes precedence.
    """
    scores = {piece.text: piece.score for piece in model.pieces if piece.kind == NORMAL}
    splits = ((text[:i], text[i:]) for text in scores for i in range(1, len(text)))
    merges = [
        (left, right) for left, right in splits if left in scores and right in scores
    ]
    merges.sort(key=lambda merge: (-scores["".join(merge)], -len(merge[0])))
    vocab = {token: token_id for token_id, token in enumerate(_get_piece_texts(model))}
    return models.BPE(
        vocab,
        merges,
        unk_token=model.unknown_surface,
        fuse_unk=True,
        byte_fallback=model.byte_fallback,
    )
