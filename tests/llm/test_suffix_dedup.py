"""Tests for suffix array construction and substring deduplication against brute-force references."""

import hashlib
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollvault.llm import queries, suffix_dedup
from rollvault.llm.suffix_array import build_suffix_array
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    TextGenerator,
    documents,
    normalize_texts_by_id,
    sample_dir,
    query_sample_tables,
)
from tests.support.tables import assert_rows


def reference_suffix_dedup(rows, length):
    seen = set()
    for doc_id, text in normalize_texts_by_id(rows).items():
        data = text.encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (window := data[start : start + length]) in seen:
                duplicate_mask[start : start + length] = b"\1" * length
            seen.add(window)
        spans = tuple(match.span() for match in re.finditer(b"\1+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def assert_matches_reference(spark, rows, length, **options):
    result = suffix_dedup.remove_repeated_bytes(
        documents(spark, rows), length, **options
    ).collect()
    actual = [
        (row.doc_id, tuple(map(tuple, row.removed)), bytes(row.kept or b""))
        for row in result
    ]
    assert_rows(actual, reference_suffix_dedup(rows, length))


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(1, 3), max_size=60), st.integers(1, 4))
def test_suffix_array_matches_naive_sort(symbols, repeats):
    symbols = symbols * repeats
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


@pytest.mark.parametrize("length", [1, 7, 100])
def test_removes_exactly_the_bytes_of_later_occurrences(spark, length):
    generator = TextGenerator(length)
    original = generator.text(400)
    passage = "".join(generator.choices("abcdefgh", k=100))
    texts = [
        original,
        original,
        *(generator.edited(original, num_edits) for num_edits in (1, 5, 20)),
    ]
    texts += [
        f"<{passage}>",
        f"[{passage}]",
        f"({passage[:99]})",
        passage[:50],
        passage[50:],
        passage,
    ]
    texts += [
        "a" * 100,
        "a" * 350,
        "é" * 200,
        "xyz " * 90,
        "\0" * 120,
        generator.text(60_000) + original,
    ]
    generator.shuffle(texts)
    assert_matches_reference(spark, [*enumerate(texts), *EDGE_CASE_TEXTS], length)


def test_resplitting_skewed_groups_does_not_change_result(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "CROWDED_BYTES", 600)
    generator = TextGenerator(1)
    lines = [generator.text(50)[:size] for size in (60, 90, 98)]
    texts = [
        f"{generator.text(15)} {generator.choice(lines)} {generator.text(15)}"
        for _ in range(150)
    ]
    assert_matches_reference(spark, list(enumerate(texts)), 100)


def test_global_suffix_array_matches_reference(spark):
    generator = TextGenerator(2)
    original = generator.text(60)
    texts = [
        original,
        original,
        generator.edited(original, 4),
        "a" * 40,
        "é" * 30,
        "\0" * 20,
    ]
    texts += ["".join(generator.choices("ab", k=size)) for size in range(10, 70)]
    assert_matches_reference(
        spark, [*enumerate(texts), *EDGE_CASE_TEXTS], 11, global_sort=True
    )


def test_empty_input_returns_empty_result(spark):
    assert_matches_reference(spark, [], 100)


def test_query_matches_reference_on_sample(spark):
    _, rows = query_sample_tables("SELECT doc_id, text FROM documents")
    expected = [
        (
            doc_id,
            len(deduped) + num_removed,
            num_removed,
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, spans, deduped in reference_suffix_dedup(rows, 100)
        for num_removed in [sum(end - start for start, end in spans)]
    ]
    assert_rows(queries.suffix_array_dedup(spark, sample_dir()), expected)
