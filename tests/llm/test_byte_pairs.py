"""Test byte-level BPE encoding against tiktoken and a reference implementation, and round-trip decoding."""

import base64
import hashlib
import os
import random
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken

from rollvault.llm import byte_pairs, queries
from rollvault.llm.byte_pairs import (
    SPLIT_PATTERN,
    Vocabulary,
    decode_ids,
    encode_texts,
    pack_token_ids,
)
from rollvault.llm.rank_queue import RankQueue
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    sample_dir,
    query_sample_tables,
)
from tests.support.tables import assert_rows

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks_path():
    return Path(os.environ["TOKENIZER_DIR"]) / queries.BYTE_RANKS


@pytest.fixture(scope="module")
def vocabulary(ranks_path):
    return Vocabulary.load(ranks_path)


@pytest.fixture(scope="module")
def library(ranks_path):
    lines = map(bytes.split, ranks_path.read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_bpe_encode(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while merges := [
        (ranks[a + b], pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        pos = min(merges)[1]
        parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
    return [ranks[part] for part in parts]


@pytest.mark.parametrize("size", [1, 64, 65, 300_000])
def test_rank_queue_pops_lowest_rank_bucket(size):
    rng, queue, expected = np.random.default_rng(size), RankQueue(size), []
    for step in range(400):
        if step < 100:
            ranks, positions = rng.integers(size, size=3), rng.integers(1000, size=3)
            queue.push(ranks, positions)
            expected = sorted([*expected, *zip(ranks, positions)])
        assert bool(queue) == bool(expected)
        if expected:
            rank, positions = queue.pop()
            assert [(rank, pos) for pos in sorted(positions)] == [
                item for item in expected if item[0] == expected[0][0]
            ]
            expected = expected[len(positions) :]


@pytest.mark.parametrize("seed", range(40))
def test_merges_match_reference_for_random_ranks(seed):
    rng = random.Random(seed)
    letters = b"abc"[: 1 + seed % 3]
    tokens = sorted(
        {bytes(rng.choices(letters, k=rng.randint(2, 6))) for _ in range(40)}
    )
    ranks = BYTE_RANKS | dict(zip(tokens, rng.sample(range(256, 9000), len(tokens))))
    pieces = [bytes(rng.choices(letters, k=rng.randint(0, 50))) for _ in range(60)]
    vocabulary = Vocabulary.of(ranks)
    for batch in (pieces, *([piece] for piece in pieces[:20])):
        result = byte_pairs._LinkedTokens(pa.array(batch), vocabulary).merged()
        assert result.to_pylist() == [
            reference_bpe_encode(piece, ranks) for piece in batch
        ]


def test_edge_case_and_long_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, library
):
    generator = TextGenerator(1)
    alphabet = "ab 's'LL\n\t\r\x00\x1c\x85\xa0 　é́²٣9½日本語😀_-.<|>"
    texts = ["".join(generator.choices(alphabet, k=200)) for _ in range(60)]
    texts += [
        "<|endoftext|>",
        "it's  they'll \n\n x ",
        "a" * 20_001,
        " " * 5000 + "=" * 5000,
        "ab" * 9000,
    ]
    texts += ["".join(generator.words(4000)), generator.text(1_400_000)]
    rows = [*enumerate(texts), *EDGE_CASE_TEXTS]
    docs = documents(spark, rows).drop("token_ids", "decoded")
    docs = docs.selectExpr("*", "1 token_ids", "'x' n_tokens", "2.5 decoded")
    result = decode_ids(encode_texts(docs, vocabulary), vocabulary)
    assert result.columns == docs.columns
    result = (
        result.select("doc_id", "token_ids", "n_tokens", "decoded")
        .toArrow()
        .to_pylist()
    )
    for (doc_id, text), row in zip(rows, result, strict=True):
        ids = library.encode_ordinary(text or "")
        assert tuple(row.values()) == (doc_id, ids, len(ids), (text or "").encode())


def test_long_pre_token_pops_each_rank_once(vocabulary, monkeypatch):
    def spy_pop(queue):
        popped.append(original_pop(queue))
        return popped[-1]

    original_pop, popped = RankQueue.pop, []
    monkeypatch.setattr(RankQueue, "pop", spy_pop)
    piece = "".join(TextGenerator(2).words(200_000)).encode() + b"a" * 1_000_000
    (ids,) = byte_pairs._LinkedTokens(pa.array([piece]), vocabulary).merged()
    assert b"".join(vocabulary.tokens.take(ids.values).to_pylist()) == piece
    assert len(popped) == len({rank for rank, _ in popped})


def test_decodes_unknown_ids_to_null_and_partial_utf8_to_bytes(spark):
    id_lists = [[104, 300], [], None, [104, None], [-1], [299], [301], [2**40], [0xC3]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "id long, token_ids array<long>"
    ).coalesce(1)
    decoded = decode_ids(df, Vocabulary.of(BYTE_RANKS | {b"ello": 300})).select(
        "id", "decoded"
    )
    assert_rows(decoded, enumerate([b"hello", b"", *[None] * 6, b"\xc3"]))
    packed = df.where("id < 3").select("id", pack_token_ids())
    assert_rows(packed, [(0, struct.pack("<2I", 104, 300)), (1, b""), (2, None)])


def test_handles_invalid_utf8_null_batches_and_empty_tables(spark):
    vocabulary = Vocabulary.of(BYTE_RANKS)
    for text_expr, expected in (
        ("string(x'61ff')", "a�".encode()),
        ("string(null)", b""),
    ):
        encoded = encode_texts(spark.sql(f"SELECT {text_expr} AS text"), vocabulary)
        assert decode_ids(encoded, vocabulary).first().decoded == expected
    assert_rows(
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary), []
    )


@pytest.mark.parametrize(
    "ranks",
    [{b"a": 0}, BYTE_RANKS | {b"ab": 7}, BYTE_RANKS | {b"ab": byte_pairs.MAX_RANKS}],
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError, match="ranks must"):
        Vocabulary.of(ranks)


def test_query_encodes_once_without_shuffle_and_matches_tiktoken(
    spark, library, capsys
):
    def compute_digests(text):
        ids = library.encode_ordinary(text or "")
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return (
            len(ids),
            hashlib.sha256(packed).hexdigest(),
            hashlib.sha256((text or "").encode()).hexdigest(),
        )

    result = queries.byte_pair_tokens(spark, sample_dir())
    result.explain()
    plan = capsys.readouterr().out
    assert plan.count("encode(") == 1 and "Exchange" not in plan
    _, rows = query_sample_tables("SELECT doc_id, text FROM documents")
    assert_rows(result, [(doc_id, *compute_digests(text)) for doc_id, text in rows])


def test_pre_tokenization_matches_tiktoken_for_all_assigned_code_points(
    spark, vocabulary, library
):
    # A contraction is a separate pre-token after a letter or digit, but not after a symbol.
    assigned = regex.findall(
        r"[^\p{Cn}\p{Cs}\p{Co}]", "".join(map(chr, range(0x110000)))
    )
    texts = [
        "'s".join(assigned[start : start + 500]) + "'s"
        for start in range(0, len(assigned), 500)
    ]
    encoded = encode_texts(documents(spark, list(enumerate(texts))), vocabulary)
    ids = dict(encoded.select("doc_id", "token_ids").collect())
    assert [
        doc_id
        for doc_id, text in enumerate(texts)
        if ids[doc_id] != library.encode_ordinary(text)
    ] == []
