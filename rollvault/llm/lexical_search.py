"""Exact BM25 top-k search that uses a signature index to prune documents before scoring.

Weighted sums of the index's bit slices give an upper bound on every score. The documents with the highest
bounds are scored first, and the k-th best of those scores becomes the query's pruning threshold. Documents with
a bound below the threshold cannot be in the top k; the rest are scored exactly from their text.
"""

from collections.abc import Callable, Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollvault.llm import arrays, signatures
from rollvault.llm.frames import join_doc_results, deduplicate_by_id, write_stage
from rollvault.llm.signatures import FREQUENCY_TIERS, SignatureIndex
from rollvault.operators.joins import union_all
from rollvault.operators.ordering import running

# Queries are sent to the executors in groups of this many terms. Each query counts as at least _MIN_TERMS
# terms, which also caps the number of queries per group.
TERMS_PER_GROUP = 1 << 17
_MIN_TERMS = 32
# Maximum number of query-document pairs to broadcast. Larger sets use a shuffle join.
MAX_BROADCAST_PAIRS = 1_000_000
# Number of seed documents scored per requested hit to set the pruning threshold.
_SEEDS_PER_HIT = 2
_TERM_BATCH_SIZE = 256


class _QueryGroup(NamedTuple):
    """Weighted query terms in CSR layout: query ``ids[i]`` starts at ``offsets[i]``, and ``codes`` index ``terms``."""

    ids: np.ndarray
    offsets: np.ndarray
    terms: pa.Array
    codes: np.ndarray
    weights: np.ndarray
    corpus_documents: int
    corpus_terms: int

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """Return the BM25 length norm ``1000 * k1 * (1 - b + b * length / mean length)``, for k1 = 1.2, b = 0.25."""
        relative_lengths = [
            25 * length * self.corpus_documents // self.corpus_terms
            for length in lengths.tolist()
        ]
        return 12 * (75 + np.array(relative_lengths, np.int64))


def search(index: SignatureIndex, queries: DataFrame, k: int) -> DataFrame:
    """Return each query's top ``k`` positive-scoring documents as ``query_id``, ``rank``, ``doc_id``, ``score``.

    Scores are fixed-point BM25: the sum over query terms, including repeats, of IDF (scaled by 1e3) times
    saturated term frequency (scaled by 1e6). Ties go to the smaller ``doc_id``.

    ``queries`` needs a ``query_id`` and a ``text`` of any length; other columns are ignored. A query returns no
    rows if it has no terms or no matches, or if the index is empty. Rows with a null id are dropped, and rows
    are deduplicated by id, keeping the greatest text.
    """
    if k < 1:
        raise ValueError("k must be positive")
    results = [
        queries.sparkSession.createDataFrame(
            [], "query_id long, doc_id long, score long"
        ).limit(0)
    ]
    for group in _iter_query_groups(index, queries):
        results.append(_score_pairs(index, group, _find_candidates(index, group, k)))
    return _top_k_per_query(union_all(results), k).select(
        "query_id", "rank", "doc_id", "score"
    )


def _top_k_per_query(pairs: DataFrame, count: int) -> DataFrame:
    """Keep the top ``count`` pairs per query. Spark applies the limit within each task before the window shuffle."""
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    )
    return pairs.withColumn("rank", rank).where(F.col("rank") <= count)


def _iter_query_groups(
    index: SignatureIndex, queries: DataFrame
) -> Iterator[_QueryGroup]:
    """Yield size-bounded groups of IDF-weighted query terms, dropping terms that cannot contribute to a score."""
    queries = deduplicate_by_id(
        queries.select("query_id", F.col("text").cast("string")), "query_id"
    )
    terms = write_stage(
        queries.mapInArrow(
            _extract_query_terms, "query_id long, term string, repeats long"
        )
    )
    sizes = terms.groupBy("query_id").agg(
        F.greatest(F.count("*"), F.lit(_MIN_TERMS)).alias("size")
    )
    sizes = sizes.withColumn("all", F.lit(0))
    offsets = running(sizes, ["all"], ["query_id"], totals={"before": F.col("size")})
    id_ranges = offsets.groupBy(F.expr(f"before div {TERMS_PER_GROUP}")).agg(
        F.min("query_id"), F.max("query_id")
    )
    idf = F.floor(
        1000 * F.log(F.lit(2.0 * index.documents + 2) / (2 * F.sum("holders") + 1))
    )
    for _, min_id, max_id in id_ranges.collect():
        group_terms = terms.where(F.col("query_id").between(min_id, max_id))
        group_vocab = index.vocabulary.join(
            F.broadcast(group_terms.select("term")), "term", "left_semi"
        )
        weighted = group_terms.join(
            group_vocab.groupBy("term").agg(idf.alias("rarity")), "term"
        ).where("rarity > 0")
        if len(table := weighted.toArrow().sort_by("query_id")):
            ids, counts = np.unique(table["query_id"].to_numpy(), return_counts=True)
            encoded = table["term"].combine_chunks().dictionary_encode()
            weights = table["rarity"].to_numpy() * table["repeats"].to_numpy()
            term_fields = (
                arrays.counts_to_offsets(counts),
                encoded.dictionary,
                encoded.indices.to_numpy(),
                weights,
            )
            yield _QueryGroup(ids, *term_fields, index.documents, index.terms)


def _extract_query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts = signatures.count_terms(batch["text"])
        columns = [
            batch["query_id"].take(counts.rows),
            counts.terms.take(counts.codes),
            counts.frequencies,
        ]
        yield pa.record_batch(columns, ["query_id", "term", "repeats"])


def _find_candidates(index: SignatureIndex, group: _QueryGroup, k: int) -> DataFrame:
    """Return pairs whose upper bound meets the query's threshold. Seeds affect pruning, never the final result."""
    num_seeds = _SEEDS_PER_HIT * k

    def select_seeds(bounds: np.ndarray) -> np.ndarray:
        """Select a block's highest bounds, oversampling its proportional share of the seeds by 4x."""
        count = min(
            ceil(4 * num_seeds * bounds.shape[1] / group.corpus_documents),
            bounds.shape[1],
        )
        mask = np.zeros(bounds.shape, bool)
        np.put_along_axis(mask, bounds.argpartition(-count)[:, -count:], True, axis=1)
        return mask & (bounds > 0)

    scored = _score_pairs(
        index,
        group,
        _top_k_per_query(_select_pairs_by_bound(index, group, select_seeds), num_seeds),
    )
    kth_hits = _top_k_per_query(scored, k).where(F.col("rank") == k).toArrow()
    thresholds = np.ones(len(group.ids), np.int64)
    thresholds[group.ids.searchsorted(kth_hits["query_id"].to_numpy())] = kth_hits[
        "score"
    ].to_numpy()
    return _select_pairs_by_bound(
        index, group, lambda bounds: bounds >= thresholds[:, None]
    )


def _select_pairs_by_bound(
    index: SignatureIndex,
    group: _QueryGroup,
    mask_fn: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Return the pairs that ``mask_fn`` selects from each block's upper bounds, using the bound as the score."""

    def scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = signatures.hash_terms(group.terms)[group.codes]
        probes = [
            signatures.bloom_probes(hashes, tier)
            for tier in range(len(FREQUENCY_TIERS))
        ]
        for doc_ids, lengths, slices in (
            block for batch in batches for block in zip(*batch.columns)
        ):
            matrix = signatures.to_slice_matrix(slices, len(doc_ids))
            bounds = _compute_upper_bounds(
                group, probes, matrix, lengths.values.to_numpy()
            )
            query_idx, doc_idx = mask_fn(bounds).nonzero()
            yield _to_pairs_batch(
                group.ids[query_idx],
                doc_ids.values.take(doc_idx),
                bounds[query_idx, doc_idx],
            )

    return index.blocks.mapInArrow(
        scan_blocks, "query_id long, doc_id long, score long"
    )


def _to_pairs_batch(*columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    return pa.record_batch(list(columns), ["query_id", "doc_id", "score"])


def _tf_saturation(frequencies: np.ndarray, length_norm: np.ndarray) -> np.ndarray:
    return 10**9 * frequencies // (1000 * frequencies + length_norm)


def _compute_upper_bounds(
    group: _QueryGroup,
    probes: list[np.ndarray],
    slices: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Return an upper bound on the score of each query (row) and document (column).

    Matching a tier raises a term's frequency bound to just below the next tier. A tier counts only if all lower
    tiers also match, so their false positive rates multiply, and most terms are pruned after the first tier.
    """
    max_frequencies = np.stack(
        [*(np.minimum(tier - 1, lengths) for tier in FREQUENCY_TIERS[1:]), lengths]
    )
    increments = np.diff(
        _tf_saturation(max_frequencies, group.damping(lengths)), axis=0, prepend=0
    )
    bounds = np.zeros((len(group.ids), len(lengths)), np.int64)
    query_by_entry = arrays.segment_ids(group.offsets)
    for entries in np.array_split(
        np.arange(len(query_by_entry)), ceil(len(query_by_entry) / _TERM_BATCH_SIZE)
    ):
        query_idx = np.arange(
            query_by_entry[entries[0]], query_by_entry[entries[-1]] + 1
        )
        # Weight sums stay far below 2**53, so floats represent them exactly.
        weights = (query_by_entry[entries] == query_idx[:, None]) * group.weights[
            entries
        ].astype(float)
        doc_bitmaps = np.uint8(255)
        for tier_probes, increment in zip(probes, increments):
            doc_bitmaps = doc_bitmaps & signatures.match_bloom_filters(
                slices, tier_probes[:, entries]
            )
            has_match = doc_bitmaps.any(axis=1)
            entries = entries[has_match]
            weights = weights[:, has_match]
            doc_bitmaps = doc_bitmaps[has_match]
            weight_sums = weights @ np.unpackbits(
                doc_bitmaps, axis=1, count=len(lengths)
            ).astype(float)
            bounds[query_idx] += weight_sums.astype(np.int64) * increment
    return bounds


def _score_pairs(
    index: SignatureIndex, group: _QueryGroup, pairs: DataFrame
) -> DataFrame:
    """Compute exact scores and keep the positive ones. Each document is tokenized once for all its queries."""
    candidates = write_stage(
        pairs.groupBy("doc_id").agg(F.collect_list("query_id").alias("query_ids"))
    )
    if (
        candidates.agg(F.sum(F.size("query_ids"))).first()[0] or 0
    ) <= MAX_BROADCAST_PAIRS:
        texts = index.docs.join(F.broadcast(candidates), "doc_id")
    else:
        texts = join_doc_results(index.docs, candidates, "inner")
    scores = texts.mapInArrow(
        partial(_compute_exact_scores, group), "query_id long, doc_id long, score long"
    )
    return scores.where("score > 0")


def _compute_exact_scores(
    group: _QueryGroup, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    query_sizes = np.diff(group.offsets)
    oov_code = len(group.terms)
    frequencies = np.zeros(oov_code + 1, np.int64)
    for batch in batches:
        counts = signatures.count_terms(batch["text"])
        query_ids = batch["query_ids"]
        codes = (
            pc.index_in(counts.terms, group.terms)
            .fill_null(oov_code)
            .to_numpy()[counts.codes]
        )
        starts = counts.rows.searchsorted(np.arange(len(batch) + 1))
        scores = []
        for row, length_norm in enumerate(group.damping(counts.lengths)):
            doc_slice = slice(starts[row], starts[row + 1])
            query_idx = group.ids.searchsorted(query_ids[row].values)
            offsets = arrays.counts_to_offsets(query_sizes[query_idx])
            entries = np.repeat(
                group.offsets[query_idx], query_sizes[query_idx]
            ) + arrays.segment_positions(offsets)
            frequencies[codes[doc_slice]] = counts.frequencies[doc_slice]
            term_scores = group.weights[entries] * _tf_saturation(
                frequencies[group.codes[entries]], length_norm
            )
            frequencies[codes[doc_slice]] = 0
            scores.append(np.add.reduceat(term_scores, offsets[:-1]))
        yield _to_pairs_batch(
            query_ids.flatten(),
            batch["doc_id"].take(query_ids.value_parent_indices()),
            np.hstack(scores),
        )
