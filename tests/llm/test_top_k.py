"""Tests for top-k inner product search against a brute-force reference."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rollvault.llm import queries, top_k
from rollvault.llm.top_k import quantize, settle_queries, top_k_inner_products
from tests.llm.corpus import assert_matches_sql, documents, sample_dir
from tests.support.tables import assert_rows


def search(spark, rows, k, **options):
    vectors_df = documents(spark, rows, "vec_id long, vector array<long>")
    return top_k_inner_products(
        vectors_df,
        vectors_df.where("vec_id % 5 = 0"),
        k,
        exclude_own_id=True,
        **options,
    )


def brute_force_top_k(rows, k):
    for query_id, query in (row for row in rows if row[0] % 5 == 0):
        products = {
            vec_id: sum(x * y for x, y in zip(query, vector))
            for vec_id, vector in rows
            if vec_id != query_id
        }
        scores = sorted(
            (-max(-(2**63), min(score, 2**63 - 1)), vec_id)
            for vec_id, score in products.items()
        )
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        )


@pytest.mark.parametrize(
    ("dimensions", "spread"), [(1, 2), (3, 1), (40, 50), (4, 2**31), (4, 2**62)]
)
def test_results_match_brute_force_across_shards_and_ties(spark, dimensions, spread):
    vectors = np.random.default_rng(dimensions).integers(
        -spread, spread + 1, (150, dimensions)
    )
    vectors[::3] = vectors[0]
    vectors[5] = 0
    rows = list(enumerate(vectors.tolist(), -20))
    assert_rows(
        search(spark, rows, 7, shard_rows=40, block_rows=11), brute_force_top_k(rows, 7)
    )


def test_scan_stops_early_when_no_unseen_vector_can_qualify():
    values = np.arange(6400.0)
    no_threshold = np.array([-np.inf])
    depth, query_indices, top_indices = next(
        settle_queries(np.c_[values, -values], np.array([[2.0, -1.0]]), 3, no_threshold)
    )
    assert (depth, query_indices.tolist(), top_indices.tolist()) == (
        100,
        [0, 0, 0],
        [6397, 6398, 6399],
    )


def test_score_threshold_from_other_shards_reduces_scan_depth():
    def get_scan_depth(threshold):
        return max(
            depth
            for depth, _, _ in settle_queries(
                vectors, np.ones((1, 8)), 3, np.array([threshold])
            )
        )

    vectors = np.random.default_rng(0).integers(0, 1000, (6400, 8)).astype(float)
    assert get_scan_depth(7500) == 1600 < get_scan_depth(-np.inf)


def test_tile_candidate_count_stays_low_with_many_shards(spark, monkeypatch):
    def spy_search_tiles(*args):
        candidates_df = search_tiles(*args)
        candidate_counts.append(candidates_df.count())
        return candidates_df

    search_tiles = top_k._search_tiles
    candidate_counts = []
    monkeypatch.setattr(top_k, "_search_tiles", spy_search_tiles)
    vectors = np.random.default_rng(0).normal(size=(640, 16))
    rows = list(
        enumerate(
            (1000 * vectors / np.linalg.norm(vectors, axis=1)[:, None])
            .astype(int)
            .tolist()
        )
    )
    assert_rows(search(spark, rows, 3, shard_rows=10), brute_force_top_k(rows, 3))
    assert (
        len(candidate_counts) == 4
        and sum(candidate_counts) < 64 * candidate_counts[0] / 5
    )


def test_prunes_shards_with_norm_bound_below_score_threshold(spark, monkeypatch):
    def spy_search_tiles(vectors_df, *args):
        searched_shards.update(row.shard for row in vectors_df.collect())
        return search_tiles(vectors_df, *args)

    search_tiles = top_k._search_tiles
    searched_shards = set()
    monkeypatch.setattr(top_k, "_search_tiles", spy_search_tiles)
    vectors = (
        np.random.default_rng(0).normal(size=(1000, 16))
        * np.geomspace(10, 10_000, 1000)[:, None]
    )
    rows = list(enumerate(vectors.astype(int).tolist()))
    assert_rows(
        search(spark, rows, 3, shard_rows=50, block_rows=20), brute_force_top_k(rows, 3)
    )
    assert 1 < len(searched_shards) <= 10


def test_only_rows_with_huge_components_use_arbitrary_precision(monkeypatch):
    def spy_settle_queries(vectors, query_vectors, *args):
        calls.append((len(vectors), len(query_vectors), vectors.dtype))
        return settle_queries(vectors, query_vectors, *args)

    calls = []
    monkeypatch.setattr(top_k, "settle_queries", spy_settle_queries)
    shard = pa.table(
        {"vec_id": range(100), "vector": [[1, 2]] * 98 + [[192_000, 1], [2**60, 1]]}
    )
    query_block = shard[:1].append_column("floor", [[0]])
    assert top_k._search_shard(shard, query_block, 1)["score"].to_pylist() == [
        192_002,
        2**60 + 2,
    ]
    assert calls == [(99, 1, float), (1, 1, object)]


def test_handles_edge_case_rows_and_fewer_than_k_rows(spark):
    valid_rows = [(0, [1, 2, 3]), (1, [4]), (2, []), (3, [1, 1, 1, 9])]
    edge_case_rows = [
        (None, [9, 9, 9]),
        (3, [1, 1, 1, 9]),
        (3, [0]),
        (5, None),
        (10, [1, None]),
    ]
    assert_rows(
        search(spark, valid_rows + edge_case_rows, 20),
        brute_force_top_k(valid_rows, 20),
    )
    assert (
        search(spark, valid_rows[:1], 20).collect()
        == search(spark, [], 20).collect()
        == []
    )


def test_quantize_floors_values_and_returns_null_for_invalid_vectors(spark):
    vectors = [[0.5, -0.001], [float("nan")], [1.0, float("-inf")], [None, 1.0], None]
    embeddings_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "embedding array<float>"
    )
    assert [
        row[0]
        for row in embeddings_df.select(quantize(F.col("embedding"), 64)).collect()
    ] == [[32, -1], *[None] * 4]


def test_query_matches_reference_sql(spark):
    assert_matches_sql(queries.exact_top_k(spark, sample_dir()), "exact_top_k")
