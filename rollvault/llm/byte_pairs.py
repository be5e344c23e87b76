"""Byte-level byte-pair encoding (BPE) and decoding based on a table of merge ranks.

Each task splits a few megabytes of text into pre-tokens, deduplicates them and stores them as linked lists of
bytes. Candidate merges share one :class:`RankQueue`, and all merges of the lowest rank are applied at once.
The cost per byte does not grow with pre-token length, and no shuffle is needed.
"""

import base64
import sys
from collections.abc import Iterator, Mapping
from functools import cache
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.frames import CORPUS_SETTINGS, text_or_empty
from rollvault.llm.rank_queue import RankQueue
from rollvault.session import apply_defaults

# Standard pre-tokenization pattern: contractions, then letters, digits or symbols after an optional space.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Cap the vocabulary size because it is sent to every executor.
MAX_RANKS = 1 << 21
_NO_RANK = MAX_RANKS
# Larger batches deduplicate more pre-tokens. A task needs about 20 times this much memory.
_BATCH_BYTES = 7 << 20
# No version of Unicode will assign this code point.
_UNASSIGNED_CHAR = "\uffff"


class Vocabulary(NamedTuple):
    """BPE lookup tables: token bytes by rank, single-byte ranks, and sorted rank pairs with their merged ranks."""

    tokens: pa.Array
    byte_ranks: np.ndarray
    pairs: np.ndarray
    merged: np.ndarray

    @classmethod
    def of(cls, ranks: Mapping[bytes, int]) -> "Vocabulary":
        """Build a vocabulary that uses ranks as token ids. Ranks must be unique and cover all 256 bytes."""
        tokens = {rank: token for token, rank in ranks.items() if 0 <= rank < MAX_RANKS}
        byte_ranks = [ranks.get(bytes([byte])) for byte in range(256)]
        if len(tokens) < len(ranks) or None in byte_ranks:
            raise ValueError(
                f"ranks must differ, lie below {MAX_RANKS} and cover all 256 bytes"
            )
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        pairs, merged = zip(
            *sorted(merges.items()), (_NO_RANK << 32 | _NO_RANK, _NO_RANK)
        )
        tokens_by_rank = pa.array(map(tokens.get, range(max(tokens) + 1)), pa.binary())
        return cls(
            tokens_by_rank,
            np.array(byte_ranks, np.int32),
            np.array(pairs),
            np.array(merged, np.int32),
        )

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        return cls.of({base64.b64decode(token): int(rank) for token, rank in lines})

    def merge_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged rank of each token pair, or ``_NO_RANK`` (above all ranks) if it has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pairs)
        return np.where(self.pairs[indices] == pairs, self.merged[indices], _NO_RANK)


def encode_texts(
    docs: DataFrame, vocabulary: Vocabulary, pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Tokenize each row's full ``text``, adding tiktoken-compatible ``token_ids`` and ``n_tokens``.

    Each match of ``pattern`` becomes a single token if it is in the vocabulary. Otherwise its bytes are merged
    lowest rank first, with ties resolved left to right. There are no special tokens. As in tiktoken, characters
    newer than the installed tiktoken's Unicode tables are treated as unassigned.

    Null or empty text yields no tokens, and invalid UTF-8 is read as U+FFFD. Very long texts and pre-tokens
    are encoded in full within one task. Rows are encoded independently, so duplicate rows and null ids get no
    special handling, and empty input gives empty output. Existing columns with the output names are replaced.
    """
    if regex.compile(pattern).groups:
        raise ValueError("the split pattern must not have capturing groups")
    apply_defaults(docs.sparkSession, CORPUS_SETTINGS)
    unassigned_pattern = _build_unassigned_char_class()

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pre_tokens in _pre_tokenize(batches, pattern, unassigned_pattern):
            dict_encoded = pre_tokens.flatten().dictionary_encode()
            ids = (
                _LinkedTokens(dict_encoded.dictionary, vocabulary)
                .merged()
                .take(dict_encoded.indices)
            )
            yield pa.ListArray.from_arrays(
                ids.offsets.take(pre_tokens.offsets), ids.values
            )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each expression that uses the ids.
    encoded = docs.withColumn(
        "token_ids", encode.asNondeterministic()(F.make_valid_utf8(text_or_empty()))
    )
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


def decode_ids(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` column, replacing any existing one.

    The result is binary because a slice of token ids may end mid-character. It is null if the array is null
    or contains a null or unknown id. Rows are decoded independently and in full, regardless of length.
    """
    apply_defaults(df.sparkSession, CORPUS_SETTINGS)
    tokens = vocabulary.tokens

    @F.arrow_udf("binary")
    def decode(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = _list_offsets(id_lists)
        token_bytes = tokens.take(pa.array(ids, mask=(ids < 0) | (ids >= len(tokens))))
        is_valid = id_lists.is_valid().to_numpy(zero_copy_only=False)
        is_valid[
            offsets.searchsorted(np.flatnonzero(token_bytes.is_null()), "right") - 1
        ] = False
        data, byte_offsets = arrays.to_text_buffer(token_bytes)
        return pc.if_else(is_valid, _as_binary(data, byte_offsets[offsets]), None)

    return df.withColumn("decoded", decode(F.col("token_ids").try_cast("array<int>")))


def pack_token_ids(ids: Column | str = "token_ids") -> Column:
    """Serialize an array of token ids as little-endian uint32 values, the format used by training shards."""

    @F.arrow_udf("binary")
    def pack(id_lists: pa.Array) -> pa.Array:
        data = id_lists.flatten().to_numpy().astype("<u4").view(np.uint8)
        return pc.if_else(
            id_lists.is_valid(), _as_binary(data, 4 * _list_offsets(id_lists)), None
        )

    return pack(ids)


def _list_offsets(lists: pa.Array) -> np.ndarray:
    return arrays.counts_to_offsets(lists.value_lengths().fill_null(0).to_numpy())


def _as_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.TextBuffer(data, offsets).to_arrow().cast(pa.binary())


@cache
def _build_unassigned_char_class() -> str:
    """Build a character class of code points assigned in ``regex`` but not in tiktoken, plus their placeholder."""
    assigned = regex.sub(
        r"[\p{Cn}\p{Cs}\p{Co}]+", "", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    probe = tiktoken.Encoding(
        "probe", pat_str=r"\p{Cn}", mergeable_ranks=byte_ranks, special_tokens={}
    )
    code_points = np.array(
        sorted(
            map(ord, probe.decode(probe.encode_ordinary(assigned)) + _UNASSIGNED_CHAR)
        )
    )
    ranges = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return (
        "["
        + "".join(
            f"{chr(char_range[0])}-{chr(char_range[-1])}" for char_range in ranges
        )
        + "]"
    )


def _pre_tokenize(
    batches: Iterator[pa.Array], pattern: str, unassigned_pattern: str
) -> Iterator[pa.Array]:
    """Split each text into a list of pre-tokens, yielding batches that cover about ``_BATCH_BYTES`` of text."""
    splitter = regex.compile(pattern)
    buffer = []
    buffered_bytes = 0
    for texts in (
        batch[batch_slice]
        for batch in batches
        for batch_slice in arrays.iter_batch_slices(batch)
    ):
        matches = [
            splitter.findall(text, concurrent=False) for text in texts.to_pylist()
        ]
        for row in np.flatnonzero(pc.match_substring_regex(texts, unassigned_pattern)):
            text = texts[row].as_py()
            masked_matches = splitter.finditer(
                regex.sub(unassigned_pattern, _UNASSIGNED_CHAR, text)
            )
            matches[row] = [
                text[match.start() : match.end()] for match in masked_matches
            ]
        buffer.append(pa.array(matches, pa.list_(pa.binary())))
        buffered_bytes += texts.nbytes
        if buffered_bytes >= _BATCH_BYTES:
            output_batch = pa.concat_arrays(buffer)
            buffer = []
            buffered_bytes = 0
            yield output_batch
    if buffer:
        yield pa.concat_arrays(buffer)


class _LinkedTokens:
    """Pre-tokens stored as doubly linked lists, with each token indexed by the position of its first byte.

    Both ends of every list point to a shared sentinel position that holds no token. The queue uses lazy
    deletion: an entry is stale if its rank no longer matches the pending merge rank at its position.
    """

    def __init__(self, pre_tokens: pa.Array, vocabulary: Vocabulary):
        data, self._offsets = arrays.to_text_buffer(pre_tokens)
        sentinel, starts = len(data), self._offsets[:-1]
        self._vocabulary = vocabulary
        self._queue = RankQueue(len(vocabulary.tokens))
        self._owner = arrays.segment_ids(self._offsets).astype(np.int32)
        self._next = np.arange(1, sentinel + 2, dtype=np.int32)
        self._previous = self._next - 2
        self._next[self._offsets - 1] = self._previous[starts] = sentinel

        exact_ranks = (
            pc.index_in(pre_tokens, vocabulary.tokens).fill_null(_NO_RANK).to_numpy()
        )
        in_vocabulary = exact_ranks != _NO_RANK
        self._tokens = np.full(sentinel + 1, _NO_RANK, np.int32)
        self._waiting_for = self._tokens.copy()
        unmerged_positions = np.flatnonzero(~in_vocabulary[self._owner])
        self._tokens[unmerged_positions] = vocabulary.byte_ranks[
            data[unmerged_positions]
        ]
        self._tokens[starts[in_vocabulary]] = exact_ranks[in_vocabulary]
        self._offer(unmerged_positions)

    def merged(self) -> pa.Array:
        """Apply all merges and return the token ids of each pre-token."""
        while self._queue:
            rank, positions = self._queue.pop()
            valid_positions = positions[self._waiting_for[positions] == rank]
            if len(valid_positions):
                self._merge(self._due(valid_positions, rank), rank)
        token_positions = np.flatnonzero(self._tokens != _NO_RANK)
        return pa.ListArray.from_arrays(
            token_positions.searchsorted(self._offsets), self._tokens[token_positions]
        )

    def _offer(self, positions: np.ndarray) -> None:
        """Enqueue the merge of each position's token with its successor, if the vocabulary has one."""
        ranks = self._vocabulary.merge_ranks(
            self._tokens[positions], self._tokens[self._next[positions]]
        )
        self._waiting_for[positions] = ranks
        is_mergeable = ranks != _NO_RANK
        self._queue.push(ranks[is_mergeable], positions[is_mergeable])

    def _merge(self, positions: np.ndarray, rank: int) -> None:
        right_positions = self._next[positions]
        self._tokens[positions] = rank
        self._tokens[right_positions] = self._waiting_for[right_positions] = _NO_RANK
        self._next[positions] = successors = self._next[right_positions]
        self._previous[successors] = positions
        self._offer(np.concatenate([self._previous[positions], positions]))

    def _due(self, positions: np.ndarray, rank: int) -> np.ndarray:
        """Select the merges of one rank that can be batched without changing the left-to-right result.

        Where merges overlap, as in ``aaa``, every other one is selected. If a merge would enable a lower-rank
        merge, which no trained vocabulary allows, only the first per pre-token is selected and the rest are requeued.
        """
        positions.sort()
        positions = positions[arrays.run_start_mask(positions)]
        is_first = arrays.run_start_mask(self._owner[positions])
        if is_first.all():
            return positions
        run_offsets = np.flatnonzero(
            np.r_[True, self._next[positions[:-1]] != positions[1:], True]
        )
        disjoint = positions[arrays.segment_positions(run_offsets) % 2 == 0]
        if not self._opens_lower_rank(
            disjoint[:-1][self._owner[disjoint[:-1]] == self._owner[disjoint[1:]]], rank
        ):
            return disjoint
        self._queue.push(self._waiting_for[positions[~is_first]], positions[~is_first])
        return positions[is_first]

    def _opens_lower_rank(self, positions: np.ndarray, rank: int) -> bool:
        successors = self._next[self._next[positions]]
        new_tokens = np.full(len(positions), rank)
        prev_tokens = self._tokens[self._previous[positions]]
        prev_tokens[1:][successors[:-1] == positions[1:]] = rank
        left = np.concatenate([prev_tokens, new_tokens])
        right = np.concatenate([new_tokens, self._tokens[successors]])
        return bool((self._vocabulary.merge_ranks(left, right) < rank).any())
