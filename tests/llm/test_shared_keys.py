"""Tests that duplicate key filtering is exact and that hot keys do not skew buckets."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from rollvault.llm import arrays, shared_keys
from tests.llm.corpus import TextGenerator
from tests.support.tables import assert_rows


@pytest.mark.parametrize(("fan_out", "hops"), [(1000, 1), (10, 2), (5, 3)])
def test_returns_exactly_the_records_with_duplicate_keys(
    spark, monkeypatch, fan_out, hops
):
    monkeypatch.setattr(shared_keys, "_MAX_FAN_OUT", fan_out)
    monkeypatch.setattr(shared_keys, "_RECORDS_IN_MEMORY", 50)
    monkeypatch.setattr(arrays, "_SLICE_BYTES", 200)
    generator = TextGenerator(0)
    rows = [(doc_id, f"hot {generator.text(12)}") for doc_id in range(200)] + [
        (200, None)
    ]

    def extract_word_records(batch):
        texts = arrays.to_text_buffer(batch["text"])
        word_ranges = arrays.split(texts)
        doc_ids = batch["doc_id"].to_numpy()[arrays.segment_ids(word_ranges.offsets)]
        return {
            "key": arrays.hash_byte_ranges(texts.data, word_ranges),
            "doc_id": doc_ids,
            "at": arrays.segment_positions(word_ranges.offsets),
        }

    fields = {"key": "long", "doc_id": "long", "at": "int"}
    duplicates_df = shared_keys.find_duplicate_key_records(
        spark.createDataFrame(rows, "doc_id long, text string"),
        extract_word_records,
        fields,
        5,
    )
    occurrences = [
        (doc_id, pos, word)
        for doc_id, text in rows[:-1]
        for pos, word in enumerate(text.split())
    ]
    counts = Counter(word for *_, word in occurrences)
    assert_rows(
        duplicates_df.drop("key"),
        [(doc_id, pos) for doc_id, pos, word in occurrences if counts[word] > 1],
    )
    assert (
        duplicates_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .count("FlatMapGroupsInArrow")
        == hops
    )


def test_hot_key_is_distributed_across_buckets():
    keys = arrays.mix64(np.arange(300_000)).view(np.int64)
    keys[::3] = 7
    bucket_sizes = [
        len(packed)
        for packed in shared_keys._pack_by_bucket({"key": keys}, 0, 30, 0)[
            "key"
        ].to_pylist()
    ]
    assert max(bucket_sizes) < 1.5 * np.mean(bucket_sizes)


def test_multi_hop_shuffle_limits_fragmentation_and_hot_key_skew(monkeypatch):
    monkeypatch.setattr(shared_keys, "_SALTED_TOGETHER", 1)
    fan_out, keys_per_bucket, hot_key = 16, 1600, 7
    keys = (
        arrays.mix64(np.arange(fan_out**2 * keys_per_bucket))
        .view(np.int64)
        .reshape(-1, keys_per_bucket)
    )
    keys[:, 0] = hot_key
    buckets = dict(enumerate(keys))
    for hop in range(2):
        received = defaultdict(list)
        for source_bucket, bucket_keys in buckets.items():
            rows = shared_keys._pack_by_bucket(
                {"key": bucket_keys}, source_bucket, fan_out, hop
            ).to_pylist()
            assert len(rows) == fan_out
            for row in rows:
                received[row["bucket"]].append(np.frombuffer(row["key"], np.int64))
        buckets = {bucket: np.concatenate(parts) for bucket, parts in received.items()}
        assert max(map(len, buckets.values())) < 1.2 * keys_per_bucket
    assert all(
        (bucket_keys[bucket_keys != hot_key] % fan_out**2 == bucket).all()
        for bucket, bucket_keys in buckets.items()
    )
    # Expect one hot key record per upstream bucket plus about as many extras; a single hop would send all 256.
    assert (
        max(
            np.count_nonzero(bucket_keys == hot_key) for bucket_keys in buckets.values()
        )
        < 3 * fan_out
    )


def test_routing_is_independent_of_platform_sort_stability(monkeypatch):
    records = {
        "key": arrays.mix64(np.arange(5000) % 700).view(np.int64),
        "doc_id": np.arange(5000),
    }
    expected = shared_keys._pack_by_bucket(records, 0, 30, 0)
    argsort = np.argsort

    def argsort_with_reversed_ties(values, kind=None):
        return (
            argsort(values, kind=kind)
            if kind
            else len(values) - 1 - argsort(values[::-1], kind="stable")
        )

    monkeypatch.setattr(np, "argsort", argsort_with_reversed_ties)
    assert shared_keys._pack_by_bucket(records, 0, 30, 0).equals(expected)
