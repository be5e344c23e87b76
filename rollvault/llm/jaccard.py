"""Exact Jaccard similarity self-join on word shingles, using prefix filtering on token combinations.

Shingles are counted across the corpus and ordered by ascending frequency. Documents with identical shingle
sets form an equivalence *class*, represented by its smallest id. Classes that share a prefix signature become
candidate pairs, which are verified against the full sets. Shingles are compared by a 64-bit hash.
"""

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import count
from math import inf
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.llm.arrays import iter_batch_slices
from rollvault.llm.components import find_connected_components
from rollvault.llm.frames import (
    join_doc_results,
    materialize_and_clean_up,
    deduplicate_by_id,
    write_stage,
)
from rollvault.llm.shared_keys import Records, find_duplicate_key_records
from rollvault.llm.shingles import (
    MIN_SKETCH_WORDS,
    build_parity_sketch,
    compute_prefix_signatures,
    build_shingle_sets,
)
from rollvault.operators.joins import skew_join
from rollvault.operators.tiles import tiled_join

_TYPICAL_WORD_BYTES = 6
# This many sketch comparisons per index entry cost about as much as another pivot pass.
_LISTED_PER_ENTRY = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents and bucketing their tokens by frequency.

    Attributes:
        shingle_words: Number of words per shingle.
        threshold: Minimum Jaccard similarity (intersection over union), interpreted as an exact decimal.
        class_limits: Maximum number of sets a token may occur in, for each frequency class except the last.
            These affect the cost of the join, never its result.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    class_limits: tuple[int, ...] = (32, 1024)

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.share <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )

    @property
    def share(self) -> Fraction:
        """The threshold as an exact fraction, to avoid floating-point comparisons."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reached(self, numerator: Column, denominator: Column) -> Column:
        """Return whether ``numerator / denominator`` meets the threshold."""
        return numerator * self.share.denominator >= denominator * self.share.numerator


class SimilarPairs(NamedTuple):
    """Class ``members`` (doc_id, n_shingles, class_id) and ``links`` between classes (first, second, jaccard)."""

    members: DataFrame
    links: DataFrame


def find_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in the connected component.

    A text shorter than one shingle yields a single token. Null or blank text has no tokens and matches
    nothing. Rows with a null id are dropped, and duplicate ids keep the greatest text. Long texts are not
    truncated, other columns are ignored, and empty input gives empty output.
    """

    def compute_groups() -> DataFrame:
        members, profiles = _build_similarity_index(docs, similarity)
        components = _find_components(profiles, similarity).toDF(
            "class_id", "component_id"
        )
        component_id = F.coalesce("component_id", "class_id").alias("component_id")
        return skew_join(members, components, "class_id").select(
            "doc_id", "n_shingles", component_id
        )

    return materialize_and_clean_up(docs.sparkSession, compute_groups)


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each group from :func:`find_near_duplicate_groups`."""
    docs = deduplicate_by_id(docs)
    duplicates = find_near_duplicate_groups(docs, similarity).where(
        "doc_id != component_id"
    )
    return join_doc_results(docs, duplicates.select("doc_id"), "left_anti")


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all similar pairs of distinct shingle sets, along with each document's class.

    Edge cases are handled as in :func:`find_near_duplicate_groups`. That function is much cheaper when only
    groups are needed, because the number of pairs is quadratic in the size of a near-duplicate group.
    """
    members, profiles = _build_similarity_index(docs, similarity)
    entries = _build_index_entries(
        profiles, profiles.select("doc_id", "doc_id").limit(0)
    )
    candidates = _generate_all_candidates(
        entries,
        write_stage(_find_cross_component_signatures(entries)),
        profiles,
        similarity,
    )
    return SimilarPairs(members, _verify(candidates, profiles, similarity))


def _build_similarity_index(
    docs: DataFrame, similarity: SimilarityConfig
) -> tuple[DataFrame, DataFrame]:
    """Return each document's class and a profile for every class that could match another."""
    token_sets = write_stage(
        _build_token_sets(deduplicate_by_id(docs.select("doc_id", "text")), similarity)
    )
    min_doc_id = F.min("doc_id").alias("doc_id")
    matchable = token_sets.where("digest is not null")
    classes = write_stage(
        matchable.groupBy("digest").agg(min_doc_id, F.first("tokens").alias("tokens"))
    )
    # Replace null digests with the id to avoid skew: null join keys would all be shuffled to one task.
    keyed = token_sets.drop("tokens").withColumn(
        "digest", F.coalesce("digest", F.encode("doc_id", "UTF-8"))
    )
    members = skew_join(
        keyed, classes.select("digest", F.col("doc_id").alias("class_id")), "digest"
    )
    members = members.select(
        "doc_id", "n_shingles", F.coalesce("class_id", "doc_id").alias("class_id")
    )
    return members, write_stage(_build_class_profiles(classes, similarity))


def _build_token_sets(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each document's shingle count, plus its tokens and their digest if it could match another.

    Tokens unique to one document sort first. Most documents' prefixes contain only such tokens.
    """

    def build_postings(batch: pa.RecordBatch) -> Records:
        tokens, offsets = build_shingle_sets(batch["text"], similarity.shingle_words)
        return {
            "key": tokens,
            "doc_id": np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets)),
        }

    def compute_token_sets(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[batch_slice]
            for batch in batches
            for batch_slice in iter_batch_slices(batch["text"])
        ):
            tokens, offsets = build_shingle_sets(
                chunk["text"], similarity.shingle_words
            )
            sizes = np.diff(offsets)
            can_match = (sizes > 0) & similarity.reached(
                chunk["count"].fill_null(0).to_numpy(), sizes
            )
            sets = [
                token_set if keep else None
                for token_set, keep in zip(np.split(tokens, offsets[1:-1]), can_match)
            ]
            digests = [
                None if token_set is None else hashlib.sha256(token_set).digest()
                for token_set in sets
            ]
            columns = [
                chunk["doc_id"],
                sizes,
                pa.array(digests, pa.binary()),
                _to_int64_list_array(sets),
            ]
            yield pa.record_batch(columns, ["doc_id", "n_shingles", "digest", "tokens"])

    shared = find_duplicate_key_records(
        docs, build_postings, {"key": "long", "doc_id": "long"}, _TYPICAL_WORD_BYTES
    )
    with_counts = join_doc_results(docs, write_stage(shared.groupBy("doc_id").count()))
    return with_counts.mapInArrow(
        compute_token_sets,
        "doc_id long, n_shingles long, digest binary, tokens array<long>",
    )


def _build_class_profiles(
    classes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build each class's profile: tokens shared with other classes, prefix signatures and a parity sketch."""
    size = F.size("tokens").cast("long").alias("size")
    postings = classes.select("doc_id", size, F.explode("tokens").alias("token"))
    shared = skew_join(
        postings, postings.groupBy("token").count().where("count > 1"), "token", "inner"
    )
    shared_by_class = shared.groupBy("doc_id", "size").agg(
        F.collect_list(F.struct("token", "count")).alias("shared")
    )

    def compute_profiles(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        threshold = similarity.share
        limits = similarity.class_limits
        for batch in batches:
            signatures, sketches, centrality = [], [], []
            for size, tokens, counts in zip(
                batch["size"].to_pylist(), batch["tokens"], batch["counts"]
            ):
                tokens = tokens.values.to_numpy()
                counts = counts.values.to_numpy()
                order = np.lexsort([tokens, counts])
                signatures.append(
                    compute_prefix_signatures(
                        size, tokens[order], counts[order], threshold, limits
                    )
                )
                sketches.append(build_parity_sketch(size, tokens))
                centrality.append(np.log(counts[order]).sum() / size)
            new_columns = {
                "signatures": _to_int64_list_array(signatures),
                "sketch": _to_int64_list_array(sketches),
            }
            passthrough_columns = {
                name: batch[name] for name in ("doc_id", "size", "tokens")
            }
            yield pa.record_batch(
                passthrough_columns | new_columns | {"centrality": np.array(centrality)}
            )

    inputs = shared_by_class.selectExpr(
        "doc_id", "size", "shared.token AS tokens", "shared.count AS counts"
    )
    array_fields = "tokens array<long>, signatures array<long>, sketch array<long>"
    profiles = inputs.mapInArrow(
        compute_profiles, f"doc_id long, size long, {array_fields}, centrality double"
    )
    return profiles.where(F.size("signatures") > 0).withColumn(
        "unshared", F.col("size") - F.size("tokens")
    )


def _to_int64_list_array(lists: list[np.ndarray | None]) -> pa.Array:
    return pa.array(lists, pa.list_(pa.int64()))


def _find_components(profiles: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Find the connected components of the similarity graph without verifying already connected pairs.

    Each class is first verified against one pivot: the highest-centrality class that shares a signature with it.
    This connects a near-duplicate group in linear time, and is repeated with random pivots as long as each pass
    halves the cross-component candidates. All remaining candidates are then verified, so no edge is missed.
    """

    def merge_components(components: DataFrame, candidates: DataFrame) -> DataFrame:
        edges = write_stage(
            _verify(candidates, profiles, similarity).select("first", "second")
        )
        return find_connected_components(edges.union(components))

    components = profiles.select("doc_id", "doc_id").limit(0)
    score, prev_num_pairs = F.col("centrality"), inf
    for iteration in count():
        components = merge_components(
            components,
            _generate_pivot_candidates(
                _build_index_entries(profiles, components), score
            ),
        )
        entries = _build_index_entries(profiles, components)
        signatures = write_stage(_find_cross_component_signatures(entries))
        num_pairs, num_entries = signatures.agg(
            F.sum("pairs"), F.sum("entries")
        ).first()
        if not num_pairs:
            return components
        if (
            num_pairs <= _LISTED_PER_ENTRY * num_entries
            or num_pairs > prev_num_pairs / 2
        ):
            return merge_components(
                components,
                _generate_all_candidates(entries, signatures, profiles, similarity),
            )
        score = F.xxhash64("doc_id", F.lit(iteration))
        prev_num_pairs = num_pairs


def _build_index_entries(profiles: DataFrame, components: DataFrame) -> DataFrame:
    """Build the inverted index: one row per class and signature, with the columns needed to prune pairs."""
    labelled = profiles.join(components.toDF("doc_id", "component"), "doc_id", "left")
    coarse_sketch = _fold_sketch(F.col("sketch"), F.lit(MIN_SKETCH_WORDS))
    labelled = labelled.withColumns(
        {"component": F.coalesce("component", "doc_id"), "sketch": coarse_sketch}
    )
    return labelled.withColumn("signature", F.explode("signatures")).drop(
        "tokens", "signatures"
    )


def _find_cross_component_signatures(entries: DataFrame) -> DataFrame:
    """Find signatures that span multiple components, each with its largest component and a pair count bound."""
    component_counts = entries.groupBy("signature", "component").agg(
        F.count("*").alias("n")
    )
    signatures = component_counts.groupBy("signature").agg(
        F.sum("n").alias("entries"),
        ((F.sum("n") - F.max("n")) * F.sum("n").cast("double")).alias("pairs"),
        F.max_by("component", "n").alias("largest"),
    )
    return signatures.where("pairs > 0")


def _generate_pivot_candidates(entries: DataFrame, score: Column) -> DataFrame:
    """Pair each class with the highest-scoring pivot of its signatures that is in another component."""
    pivots = entries.groupBy("signature").agg(
        F.max(F.struct(score, "doc_id", "component")).alias("pivot")
    )
    cross_component = skew_join(entries, pivots, "signature", "inner").where(
        "component != pivot.component"
    )
    return cross_component.groupBy(F.col("doc_id").alias("first")).agg(
        F.max("pivot")["doc_id"].alias("second")
    )


def _generate_all_candidates(
    entries: DataFrame,
    signatures: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Generate cross-component pairs that share a signature and pass the size and sketch filters."""
    a, b = F.col("a"), F.col("b")

    def passes_filters(hamming_distance: Column) -> Column:
        min_difference = hamming_distance + a.unshared + b.unshared
        total_size = a["size"] + b["size"]
        similar_size = similarity.reached(
            F.least(a["size"], b["size"]), F.greatest(a["size"], b["size"])
        )
        return similar_size & similarity.reached(
            total_size - min_difference, total_size + min_difference
        )

    outside_largest = (F.col("component") != F.col("largest")).alias("outside")
    entry = F.struct(
        "doc_id", "component", "size", "unshared", "sketch", outside_largest
    ).alias("a")
    index = write_stage(
        skew_join(entries, signatures, "signature", "inner").select("signature", entry)
    )
    matches = tiled_join(
        index.where(a.outside), index.toDF("signature", "b"), "signature"
    )
    coarse_distance = sum(
        F.bit_count(a.sketch[i].bitwiseXOR(b.sketch[i]))
        for i in range(MIN_SKETCH_WORDS)
    )
    matches = matches.where(
        (~b.outside | (a.component < b.component)) & passes_filters(coarse_distance)
    )
    pair_ids = F.least(a.doc_id, b.doc_id).alias("first"), F.greatest(
        a.doc_id, b.doc_id
    ).alias("second")

    pairs = _join_profiles(
        matches.select(*pair_ids).distinct(), profiles, "size", "unshared", "sketch"
    )
    words = F.least(F.size(a.sketch), F.size(b.sketch))
    xor_words = F.zip_with(
        _fold_sketch(a.sketch, words),
        _fold_sketch(b.sketch, words),
        lambda x, y: x.bitwiseXOR(y),
    )
    fine_distance = F.aggregate(
        xor_words, F.lit(0), lambda acc, word: acc + F.bit_count(word)
    )
    return pairs.where(passes_filters(fine_distance)).select("first", "second")


def _fold_sketch(sketch: Column, words: Column) -> Column:
    def fold_word(start: Column) -> Column:
        indices = F.sequence(start, F.size(sketch) - 1, words)
        return F.aggregate(
            indices, F.lit(0).cast("long"), lambda acc, i: acc.bitwiseXOR(sketch[i])
        )

    return F.transform(F.sequence(F.lit(0), words - 1), fold_word)


def _join_profiles(pairs: DataFrame, profiles: DataFrame, *columns: str) -> DataFrame:
    profile_structs = profiles.select("doc_id", F.struct(*columns))
    pairs = skew_join(pairs, profile_structs.toDF("first", "a"), "first", "inner")
    return skew_join(pairs, profile_structs.toDF("second", "b"), "second", "inner")


def _verify(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    overlap = F.size(F.array_intersect("a.tokens", "b.tokens")).cast("long")
    union_size = F.col("a.size") + F.col("b.size") - overlap
    edges = _join_profiles(candidates, profiles, "size", "tokens").where(
        similarity.reached(overlap, union_size)
    )
    return edges.select("first", "second", (overlap / union_size).alias("jaccard"))
