"""Exact top-k search by inner product, with the no-random-access algorithm (Fagin, Lotem and Naor, 2001).

Vectors are partitioned into shards by descending norm, and queries into blocks, both of bounded size. A task
searches one tile (a shard-block pair), and the per-shard results are merged into the global top k. Shards are
searched in rounds of increasing size, after each of which a query's k-th score becomes its threshold
(``floor``). Shards whose norms are too small to reach a block's thresholds are pruned, and tasks drop scores
below the threshold. A query therefore usually gets a small multiple of k candidates per round, regardless of
the number of shards.
"""

from collections.abc import Iterator
from itertools import product
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.llm.frames import deduplicate_by_id, write_stage
from rollvault.operators.ordering import number_rows

# Fractions of the sorted lists at which bounds are checked. Higher-dimensional queries need deeper scans.
_DEPTHS = (1 / 64, 1 / 4, 3 / 4, 63 / 64, 1)
_QUERY_BATCH_SIZE = 64
# Each round multiplies the total number of searched shards by this factor.
_ROUND_GROWTH_FACTOR = 4
# Maximum bytes of vector data per shard or block. Larger values mean each row is shuffled fewer times.
_PART_BYTES = 16 << 20
# Shards and blocks shrink to keep all tasks busy, but not below this many rows.
_MIN_PART_ROWS = 1024
# Safety factor for floating-point rounding error in the norms.
_NORM_SLACK = 1 - 1e-9
_LONG = np.iinfo(np.int64)


def quantize(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any component is null or non-finite."""
    values = vector.cast("array<double>")
    all_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return F.when(all_finite, F.transform(values, lambda x: F.floor(scale * x)))


def top_k_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = False,
    shard_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go to the
    smaller ``vec_id``. Shorter vectors are zero-padded, and scores are clipped to the int64 range. Rows with
    a null id, vector or component are dropped, and rows are deduplicated by id, keeping the greatest vector.
    Vectors may have any dimension, and an empty input returns no rows. Shard and block sizes, whose defaults
    depend on the dimension, never affect the result.
    """
    if k < 1:
        raise ValueError("k must be positive")
    search_k, queries = k + exclude_own_id, write_stage(_with_valid_norm(queries))
    vectors, last_row = number_rows(
        _with_valid_norm(vectors), [F.desc("norm"), "vec_id"], "number", after=-1
    )
    dim = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    n_queries = queries.count()
    max_rows = ceil(_PART_BYTES / (8 * dim))

    def rows_per_part(rows: int) -> int:
        n_partitions = int(
            queries.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return min(max_rows, max(_MIN_PART_ROWS, ceil(rows / (4 * n_partitions))))

    vectors = vectors.withColumn(
        "shard", F.expr(f"number div {shard_rows or rows_per_part(last_row + 1)}")
    )
    n_blocks = max(1, ceil(n_queries / (block_rows or rows_per_part(n_queries))))
    bucketed = queries.withColumns(
        {"block": F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)), "floor": F.lit(None)}
    )
    first_shard = _replicate_rows(
        vectors.where("shard = 0"), "block", 0, F.lit(n_blocks)
    )
    candidates = _search_tiles(
        first_shard, _replicate_rows(bucketed, "shard", 0, F.lit(1)), search_k
    )
    n_searched = 1
    max_norms = np.sort(vectors.groupBy("shard").max("norm").toArrow()[1].to_numpy())[
        ::-1
    ]
    while n_searched < len(max_norms):
        top_k = write_stage(_select_top_k(candidates, search_k))
        thresholds = top_k.where(F.col("rank") == search_k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        round_queries = queries.join(thresholds, "vec_id", "left")
        norms = max_norms[: _ROUND_GROWTH_FACTOR * n_searched]
        tiles = _build_candidate_tiles(
            vectors, round_queries, norms, n_searched, block_rows or max_rows
        )
        candidates = top_k.drop("rank").union(_search_tiles(*tiles, search_k))
        n_searched = len(norms)
    return _select_top_k(
        candidates.where("query_id != vec_id") if exclude_own_id else candidates, k
    )


def _with_valid_norm(rows: DataFrame) -> DataFrame:
    rows = deduplicate_by_id(
        rows.select("vec_id", F.col("vector").cast("array<long>")), "vec_id", "vector"
    )
    squared_norm = F.aggregate(
        "vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x
    )
    return rows.withColumn("norm", F.sqrt(squared_norm)).dropna(subset="norm")


def _select_top_k(candidates: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _replicate_rows(
    rows: DataFrame, part_col: str, first: int, end: Column
) -> DataFrame:
    return rows.where(end > first).withColumn(
        part_col, F.explode(F.sequence(F.lit(first).cast("long"), end - 1))
    )


def _build_candidate_tiles(
    vectors: DataFrame,
    queries: DataFrame,
    max_norms: np.ndarray,
    first: int,
    block_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Replicate one round's vectors and the queries to the tiles where a score could reach its threshold.

    The round covers shard ``first`` through the last shard in ``max_norms``. Pruning relies on an inner
    product never exceeding the product of the two norms. Queries that require a similar vector norm share a
    block, and one value per block is collected to the driver.
    """
    required_norm = F.when(
        F.col("floor") > 0, _NORM_SLACK * F.col("floor") / F.col("norm")
    ).otherwise(0.0)
    queries = number_rows(
        queries.withColumn("needed", required_norm),
        ["needed", "vec_id"],
        "number",
        after=-1,
    ).rows
    queries = queries.withColumn("block", F.expr(f"number div {block_rows}"))
    norm_cutoffs = np.sort(
        queries.groupBy("block").min("needed").toArrow()[1].to_numpy()
    )
    block_end = F.get(
        F.lit(norm_cutoffs.searchsorted(max_norms, "right")), F.col("shard").cast("int")
    )
    shard_end = F.get(
        F.lit(len(max_norms) - max_norms[::-1].searchsorted(norm_cutoffs)),
        F.col("block").cast("int"),
    )
    shards = vectors.where(F.col("shard").between(first, len(max_norms) - 1))
    return _replicate_rows(shards, "block", 0, block_end), _replicate_rows(
        queries, "shard", first, shard_end
    )


def _search_tiles(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Search each tile. Tiles are small but CPU-heavy, so Spark must not coalesce partitions by size."""
    tile_keys = ["shard", "block"]
    n_partitions = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    threshold = F.coalesce("floor", F.lit(_LONG.min)).alias("floor")
    shards = (
        vectors.select(*tile_keys, "vec_id", "vector")
        .repartition(n_partitions, *tile_keys)
        .groupBy(tile_keys)
    )
    blocks = (
        queries.select(*tile_keys, "vec_id", "vector", threshold)
        .repartition(n_partitions, *tile_keys)
        .groupBy(tile_keys)
    )
    return shards.cogroup(blocks).applyInArrow(
        lambda shard, block: _search_shard(shard, block, k),
        "query_id long, vec_id long, score long",
    )


def _search_shard(shard: pa.Table, block: pa.Table, k: int) -> pa.Table:
    """Search a shard for a query block, using floats where exact and big integers for large components."""
    shard = shard.sort_by("vec_id")
    results = [np.empty((3, 0), np.int64)]
    rows = pa.concat_tables([shard, block], promote_options="permissive")
    ids = rows["vec_id"].to_numpy()
    matrix = _to_matrix(rows["vector"].combine_chunks())
    thresholds = rows["floor"].fill_null(0).to_numpy()
    limit = isqrt(2**52 // matrix.shape[1])
    is_vector = np.arange(len(rows)) < len(shard)
    is_small = ((-limit <= matrix) & (matrix <= limit)).all(axis=1)
    for small_vectors, small_queries in product([True, False], repeat=2):
        vector_mask = is_vector & (is_small == small_vectors)
        query_mask = ~is_vector & (is_small == small_queries)
        if not (vector_mask.any() and query_mask.any()):
            continue
        dtype = float if small_vectors and small_queries else object
        vectors = matrix[vector_mask].astype(dtype)
        queries = matrix[query_mask].astype(dtype)
        min_scores = thresholds[query_mask]
        for _, query_idx, vector_idx in settle_queries(
            vectors, queries, min(k, len(vectors)), min_scores.astype(dtype)
        ):
            scores = _clip_to_int64(
                (vectors[vector_idx] * queries[query_idx]).sum(axis=1)
            ).astype(np.int64)
            matches = np.stack(
                [ids[query_mask][query_idx], ids[vector_mask][vector_idx], scores]
            )
            results.append(matches[:, scores >= min_scores[query_idx]])
    return pa.table(list(np.hstack(results)), ["query_id", "vec_id", "score"])


def _to_matrix(lists: pa.Array) -> np.ndarray:
    lengths = lists.value_lengths().to_numpy()
    matrix = np.zeros((len(lists), lengths.max(initial=1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return matrix


def _clip_to_int64(scores: np.ndarray) -> np.ndarray:
    return scores.clip(_LONG.min, _LONG.max) if scores.dtype == object else scores


def settle_queries(
    vectors: np.ndarray, queries: np.ndarray, k: int, thresholds: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Scan the sorted lists, yielding (depth, query indices, vector indices) as soon as results are final.

    Each dimension has two descending lists, for positive and negative query components. An unread entry lies
    between the list's minimum and the last value read, which gives every score a lower and an upper bound. A
    query finishes once no other row can exceed its k-th highest lower bound, or tie it with a smaller index.
    It also finishes once at most ``k`` upper bounds reach its threshold, in which case those rows are yielded.
    """
    n_vectors = len(vectors)
    signed = np.hstack([vectors, -vectors])
    weights = np.maximum(np.hstack([queries, -queries]), 0)
    sorted_idx = np.argsort(-signed, axis=0)
    sorted_values = np.take_along_axis(signed, sorted_idx, axis=0)
    component_lower = np.tile(sorted_values[-1], (n_vectors, 1))
    pending, prev_depth = np.arange(len(queries)), 0
    for depth in sorted({ceil(fraction * n_vectors) for fraction in _DEPTHS}):
        np.put_along_axis(
            component_lower,
            sorted_idx[prev_depth:depth],
            sorted_values[prev_depth:depth],
            axis=0,
        )
        component_upper = np.maximum(component_lower, sorted_values[depth - 1])
        still_pending = []
        for batch in np.array_split(pending, ceil(len(pending) / _QUERY_BATCH_SIZE)):
            upper = _clip_to_int64(weights[batch] @ component_upper.T)
            is_candidate = upper >= thresholds[batch, None]
            if (is_done := np.count_nonzero(is_candidate, axis=1) <= k).any():
                rows, vector_idx = is_candidate[is_done].nonzero()
                yield depth, batch[is_done][rows], vector_idx
                batch, upper = batch[~is_done], upper[~is_done]
            lower = (
                upper
                if depth == n_vectors
                else _clip_to_int64(weights[batch] @ component_lower.T)
            )
            rows, vector_idx = _select_unambiguous_top_k(lower, upper, k)
            yield depth, batch[rows], vector_idx
            still_pending.append(np.delete(batch, rows))
        pending = np.concatenate(still_pending)
        prev_depth = depth
        if not len(pending):
            return


def _select_unambiguous_top_k(
    lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top-k row and column indices for rows whose bounds leave exactly ``k`` candidates."""
    kth_lower = np.partition(lower, -k, axis=1)[:, [-k]]
    eligible_rows = np.flatnonzero(np.count_nonzero(upper > kth_lower, axis=1) <= k)
    lower = lower[eligible_rows]
    upper = upper[eligible_rows]
    kth_lower = kth_lower[eligible_rows]
    tied = lower == kth_lower
    open_slots = k - np.count_nonzero(lower > kth_lower, axis=1, keepdims=True)
    is_candidate = (upper > kth_lower) | (
        (upper == kth_lower) & (tied.cumsum(axis=1) - tied < open_slots)
    )
    rows, columns = np.nonzero(
        is_candidate & (np.count_nonzero(is_candidate, axis=1, keepdims=True) == k)
    )
    return eligible_rows[rows], columns
