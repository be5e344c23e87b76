"""Tests for parity between the rebuilt tokenizer and the ``sentencepiece`` library on full texts."""

import struct
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor

from rollvault.llm import piece_model, queries, tokenization
from rollvault.llm.tokenization import decode_tokens, encode_texts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sample_dir,
    query_sample_tables,
)

AWKWARD = [
    " ",
    "  a",
    "a  ",
    "a b ",
    "a" + " " * 37 + "b",
    "<s> </s> <unk> <0x41>",
    "a▁ b ▁c",
    "𝔘 ﬁ ①　ｘ\r\n\tÁ b",
]


def field(field_number, value):
    """Serialize a single protobuf field."""

    def encode_varint(value):
        return (
            bytes([value])
            if value < 128
            else bytes([value & 127 | 128]) + encode_varint(value >> 7)
        )

    if isinstance(value, float):
        return encode_varint(field_number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    return encode_varint(field_number << 3 | 2) + encode_varint(len(value)) + value


def unigram_model(byte_fallback, normalizer):
    """Build a small serialized unigram model with synthetic pieces and scores."""
    generator = TextGenerator(0)
    syllables = sorted(set(generator.words(80)))
    vocab = [
        "▁",
        *"abeéiklmnorstuwyz<>",
        *syllables,
        *(f"▁{syllable}" for syllable in syllables),
    ]
    pieces = [("<unk>", 0.0, piece_model.UNKNOWN), ("<s>", 0.0, piece_model.CONTROL)]
    pieces += [
        (f"<0x{byte:02X}>", 0.0, piece_model.BYTE)
        for byte in range(256 * byte_fallback)
    ]
    pieces += [(text, -generator.uniform(2, 12), piece_model.NORMAL) for text in vocab]
    entries = [
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in pieces
    ]
    return b"".join(
        [*entries, field(2, field(35, byte_fallback)), field(3, normalizer)]
    )


def assert_matches_reference_tokenizer(spark, model_path):
    generator = TextGenerator(1)
    reference = SentencePieceProcessor(model_file=model_path)
    rows = [
        *enumerate([*AWKWARD, *(generator.text(40) for _ in range(30))]),
        *EDGE_CASE_TEXTS,
    ]
    encoded_df = encode_texts(documents(spark, rows), model_path, verify=True)
    actual = decode_tokens(
        encoded_df.withColumnRenamed("text", "given"), model_path
    ).collect()
    assert len(actual) == len(rows)
    for row in actual:
        assert row.token_ids == reference.encode(row.given or "") and row.parity
        assert row.n_tokens == len(row.token_ids)
        assert row.text == reference.decode(row.token_ids)
        assert row.round_trip == (row.text == (row.given or ""))


@pytest.fixture(scope="module")
def both_tokenizers():
    model_bytes = Path(queries.default_piece_model_path()).read_bytes()
    return piece_model.build_tokenizer(
        piece_model.parse_model(model_bytes)
    ), SentencePieceProcessor(model_proto=model_bytes)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.text() | st.text("aeint ▁-=\n") | st.sampled_from(AWKWARD)).map("".join)
)
def test_rebuilt_tokenizer_matches_reference_on_arbitrary_text(both_tokenizers, text):
    rebuilt, reference = both_tokenizers
    assert rebuilt.encode(text).ids == reference.encode(text)


def test_bpe_model_matches_reference_with_small_word_cache(
    spark, monkeypatch, configure
):
    monkeypatch.setattr(tokenization, "_REMEMBERED_WORDS", 20)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert_matches_reference_tokenizer(spark, queries.default_piece_model_path())


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("normalizer", ["collapsing", "bare", "compatibility"])
def test_unigram_model_matches_reference(spark, tmp_path, byte_fallback, normalizer):
    nfkc_spec = SentencePieceNormalizer(
        rule_name="nmt_nfkc"
    ).serialized_normalizer_spec()
    normalizer_specs = {
        "collapsing": b"",
        "bare": field(3, False) + field(4, False),
        "compatibility": nfkc_spec + field(3, True) + field(4, True) + field(5, True),
    }
    (tmp_path / "unigram.model").write_bytes(
        unigram_model(byte_fallback, normalizer_specs[normalizer])
    )
    assert_matches_reference_tokenizer(spark, str(tmp_path / "unigram.model"))


def test_mismatched_model_fails_parity_check(spark, monkeypatch):
    wrong_model = piece_model.parse_model(unigram_model(True, b""))
    monkeypatch.setattr(
        tokenization,
        "build_tokenizer",
        lambda _: piece_model.build_tokenizer(wrong_model),
    )
    encoded_df = encode_texts(
        documents(spark, [(1, "some text"), (2, "")]),
        queries.default_piece_model_path(),
        verify=True,
    )
    assert [row.parity for row in encoded_df.collect()] == [False, True]


def test_rejects_models_with_user_defined_pieces():
    with pytest.raises(ValueError, match="user-defined"):
        piece_model.parse_model(
            field(1, field(1, b"<mask>") + field(3, piece_model.USER_DEFINED))
        )


def test_non_text_ids_and_empty_input_decode_to_empty_output(spark):
    model_path = queries.default_piece_model_path()
    tokens_df = spark.createDataFrame(
        [(None,), ([],), ([1, None, -5, 10**6, 2],)], "token_ids array<int>"
    )
    assert [row.text for row in decode_tokens(tokens_df, model_path).collect()] == [
        "",
        "",
        "",
    ]
    assert (
        decode_tokens(
            encode_texts(documents(spark, []), model_path), model_path
        ).collect()
        == []
    )


def test_encodes_long_text_without_truncation(spark):
    docs_df = documents(
        spark, [(1, TextGenerator(2).text(200_000)), (2, "x" * 100_000)]
    )
    encoded_df = encode_texts(docs_df, queries.default_piece_model_path(), verify=True)
    assert all(
        row.parity and row.round_trip
        for row in encoded_df.drop("text", "token_ids").collect()
    )


def test_query_matches_reference_on_sample(spark, both_tokenizers):
    texts = dict(query_sample_tables("SELECT doc_id, text FROM documents")[1])
    actual = queries.sentencepiece_tokens(spark, sample_dir()).collect()
    assert {row.doc_id: row.token_ids for row in actual} == dict(
        zip(texts, both_tokenizers[1].encode([*texts.values()]))
    )
    assert all(row.parity and row.round_trip for row in actual)
