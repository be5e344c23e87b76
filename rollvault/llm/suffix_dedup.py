"""Exact substring deduplication using suffix arrays built in independent buckets.

A *window* is the first ``length`` bytes of a suffix. Its *anchor* is its minimizer, the fixed-length substring
with the lowest hash. Equal windows have equal anchors, so partitioning by anchor puts them in the same bucket.
Consecutive windows usually share an anchor and are shuffled together as one *phrase*. Each bucket's suffixes
are sorted with the difference-cover algorithm, and adjacent suffixes are compared.

Three exact optimizations keep the buckets small:

- A phrase with a unique anchor has nothing to be compared with and is filtered out before bucketing.
- Identical phrases, identified by a 128-bit hash, are sorted once. All but the earliest are full duplicates.
- If a skewed anchor has too many distinct phrases for one task, they are split again using a longer anchor.

Optionally, all suffixes that pass the first filter are sorted globally across the cluster instead.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.difference_cover import rank_suffixes
from rollvault.llm.frames import (
    bucket_count,
    materialize_and_clean_up,
    deduplicate_by_id,
    total_bytes,
    write_stage,
)
from rollvault.llm.shared_keys import Records, find_duplicate_key_records
from rollvault.llm.spans import cut_spans, merge_spans
from rollvault.llm.suffix_array import build_suffix_array
from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import running

# Approximate sizes in bytes of a task's bucket and of each sort batch. Batches never split an anchor's phrases.
_BUCKET_BYTES = 4 << 20
_SORT_BATCH_SIZE = 1 << 17
# Skew threshold: the maximum bytes of distinct phrases that one anchor may contribute to a bucket.
CROWDED_BYTES = 1 << 18

_PHRASE_SCHEMA = {
    "key": "long",
    "digest": "long",
    "doc_id": "long",
    "origin": "int",
    "start": "int",
    "size": "int",
}


def remove_repeated_bytes(
    docs: DataFrame, length: int = 100, global_sort: bool = False
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or at a lower offset in the same ``text``. Substrings
    may overlap, never cross document boundaries, and are matched against the original input. Adds ``removed``
    (the merged byte ranges that were removed) and ``kept`` (the remaining bytes). ``kept`` is binary because a
    range may end inside a multi-byte character.

    With ``global_sort``, a single distributed suffix array is built and no removal relies on a hash match
    alone. This is expensive, as it shuffles one row per repeated byte tens of times.

    Null texts stay null, texts shorter than ``length`` are unchanged, and long texts are never truncated.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the greatest text. Existing
    ``removed`` and ``kept`` columns are overwritten. Empty input produces empty output.
    """
    if not 0 < length <= 1 << 16:
        raise ValueError("length must be between 1 and 65,536 bytes")
    docs = deduplicate_by_id(docs)
    full_texts = docs.select(
        "doc_id", F.lit(0).alias("origin"), F.col("text").cast("binary")
    )
    find_spans = partial(
        _find_spans_by_global_sort if global_sort else _find_repeated_spans,
        full_texts,
        length,
    )
    spans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: merge_spans(find_spans((length + 1) // 2), ["doc_id"]),
    )
    return cut_spans(docs, spans, "kept")


def _find_shared_phrases(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    extract = partial(_split_into_phrases, length=length, anchor_length=anchor_length)
    return write_stage(
        find_duplicate_key_records(
            pieces, extract, _PHRASE_SCHEMA, (length - anchor_length + 2) // 2
        )
    )


def _find_spans_by_global_sort(
    docs: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Rank the suffixes of all regions with shared anchors and compare adjacent windows to find duplicates."""
    position = F.col("position")
    size = F.octet_length("text")
    regions = merge_spans(
        _phrases_to_spans(_find_shared_phrases(docs, length, anchor_length)), ["doc_id"]
    )
    text = (
        F.col("text")
        .substr(F.col("start") + 1, F.col("end") - F.col("start"))
        .alias("text")
    )
    text_id = F.monotonically_increasing_id().alias("text_id")
    regions = write_stage(
        docs.join(regions, "doc_id").select(text_id, "doc_id", "start", text)
    )
    suffixes = regions.withColumn("position", F.explode(F.sequence(F.lit(0), size - 1)))
    symbol = (
        F.conv(F.hex(F.substring("text", position + 1, 1)), 16, 10).cast("long") + 1
    )
    ranks = rank_suffixes(
        suffixes.select("text_id", "position", symbol.alias("symbol")), length
    )

    location = F.struct("doc_id", (F.col("start") + position).alias("start")).alias(
        "place"
    )
    window = F.substring("text", position + 1, length).alias("window")
    windows = suffixes.where(position + length <= size).select(
        "text_id", "position", location, window
    )
    windows = write_stage(
        windows.join(ranks, ["text_id", "position"]).withColumn("all", F.lit(0))
    )
    scan_by_rank = partial(running, keys=["all"], order=["rank", "text_id", "position"])
    lagged = scan_by_rank(windows, previous={"before": F.col("window")})
    lagged = lagged.withColumn("opens", ~F.col("window").eqNullSafe(F.col("before")))
    groups = scan_by_rank(
        write_stage(lagged.drop("window", "before")),
        totals={"group": F.expr("int(opens)")},
    )
    groups = write_stage(groups.selectExpr("group + int(opens) AS group", "place"))
    first_occurrences = groups.groupBy("group").agg(F.min("place").alias("earliest"))
    duplicates = skew_join(groups, first_occurrences, "group", "inner").where(
        "place != earliest"
    )
    return _phrases_to_spans(duplicates.select("place.*", F.lit(length).alias("size")))


def _phrases_to_spans(phrases: DataFrame) -> DataFrame:
    return phrases.select(
        "doc_id", "start", (F.col("start") + F.col("size")).alias("end")
    )


def _find_repeated_spans(
    pieces: DataFrame, length: int, anchor_length: int
) -> DataFrame:
    """Find spans of duplicate windows in ``pieces``. Each ``text`` starts at byte ``origin`` of its document."""
    phrases = _find_shared_phrases(pieces, length, anchor_length)
    location = F.struct("doc_id", "start", "origin")
    dedup_keys = ["key", "digest", "size"]
    distinct = write_stage(
        phrases.groupBy(dedup_keys).agg(F.min(location).alias("earliest"))
    )
    spans = _phrases_to_spans(
        skew_join(phrases, distinct, dedup_keys, "inner").where(
            location != F.col("earliest")
        )
    )

    candidates = _filter_by_shared_anchor(distinct.select("key", "size", "earliest.*"))
    candidate_texts = write_stage(_with_phrase_bytes(candidates, pieces))
    num_buckets = bucket_count(
        pieces.sparkSession, total_bytes(candidate_texts), _BUCKET_BYTES
    )
    bucketed = candidate_texts.where("not crowded").withColumn(
        "bucket", F.pmod("key", F.lit(num_buckets))
    )
    bucket_spans = bucketed.groupBy("bucket").applyInArrow(
        lambda rows: _find_repeats_in_bucket(rows, length), spans.schema
    )
    spans = spans.unionByName(bucket_spans)

    skewed_phrases = candidate_texts.where("crowded").select(
        "doc_id", F.col("start").alias("origin"), "text"
    )
    if skewed_phrases.isEmpty():
        return spans
    return spans.unionByName(
        _find_repeated_spans(
            skewed_phrases, length, length - (length - anchor_length) // 4
        )
    )


def _filter_by_shared_anchor(phrases: DataFrame) -> DataFrame:
    anchor_stats = phrases.groupBy("key").agg(
        F.count("*").alias("phrases"), (F.sum("size") > CROWDED_BYTES).alias("crowded")
    )
    return skew_join(phrases, anchor_stats.where("phrases > 1"), "key", "inner")


def _with_phrase_bytes(phrases: DataFrame, pieces: DataFrame) -> DataFrame:
    phrase_list = F.collect_list(F.struct("key", "start", "size", "crowded")).alias(
        "wanted"
    )
    joined = pieces.join(
        phrases.groupBy("doc_id", "origin").agg(phrase_list), ["doc_id", "origin"]
    )
    text = (
        F.col("text")
        .substr(F.col("start") - F.col("origin") + 1, F.col("size"))
        .alias("text")
    )
    return joined.select("*", F.inline("wanted")).select(
        "key", "doc_id", "start", "crowded", text
    )


def _split_into_phrases(
    pieces: pa.RecordBatch, length: int, anchor_length: int
) -> Records:
    """Split texts into runs of windows with the same anchor position. Ties resolve to the leftmost anchor."""
    texts = arrays.to_text_buffer(pieces["text"])
    windows, offsets = arrays.window_starts(texts.offsets, length)
    ngram_hashes = arrays.hash_windows(
        arrays.mix64(np.arange(256)).take(texts.data), anchor_length
    )
    anchors = arrays.minimizer_positions(ngram_hashes, length - anchor_length + 1)
    run_starts = np.flatnonzero(arrays.run_start_mask(anchors[windows]))
    starts = windows[run_starts]
    sizes = np.diff(run_starts, append=len(windows)) + length - 1
    digests = sizes.astype(np.uint64)
    for offset in range(0, 2 * length - anchor_length, anchor_length):
        digests = (
            arrays.mix64(digests)
            + ngram_hashes[starts + np.minimum(offset, sizes - anchor_length)]
        )
    rows = np.searchsorted(offsets, run_starts, "right") - 1
    origins = pieces["origin"].to_numpy()[rows]
    return {
        "key": arrays.mix64(ngram_hashes[anchors[starts]]),
        "digest": digests,
        "doc_id": pieces["doc_id"].to_numpy()[rows],
        "origin": origins,
        "start": origins + starts - texts.offsets[rows],
        "size": sizes,
    }


def _find_repeats_in_bucket(bucket: pa.Table, length: int) -> pa.Table:
    """Return the spans of windows that duplicate an earlier one, processing anchors in batches."""
    bucket = bucket.sort_by(
        [(name, "ascending") for name in ("key", "doc_id", "start")]
    )
    texts = arrays.to_text_buffer(bucket["text"].combine_chunks())
    is_window_start = np.zeros(len(texts.data), bool)
    is_window_start[arrays.window_starts(texts.offsets, length)[0]] = True
    group_starts = texts.offsets[:-1][arrays.run_start_mask(bucket["key"].to_numpy())]
    batch_starts = group_starts[arrays.run_start_mask(group_starts // _SORT_BATCH_SIZE)]
    batches = zip(
        batch_starts,
        np.split(texts.data, batch_starts[1:]),
        np.split(is_window_start, batch_starts[1:]),
    )
    repeats = np.sort(
        np.concatenate(
            [
                offset + _find_duplicate_windows(*batch, length)
                for offset, *batch in batches
            ]
        )
    )

    rows = np.searchsorted(texts.offsets, repeats, "right") - 1
    run_starts = np.flatnonzero(
        arrays.run_start_mask(repeats - np.arange(len(repeats)))
        | arrays.run_start_mask(rows)
    )
    rows = rows[run_starts]
    starts = (
        bucket["start"].to_numpy()[rows] + repeats[run_starts] - texts.offsets[rows]
    )
    ends = starts + np.diff(run_starts, append=len(repeats)) + length - 1
    doc_ids = bucket["doc_id"].to_numpy()[rows]
    return pa.table(
        {
            "doc_id": doc_ids,
            "start": starts.astype(np.int32),
            "end": ends.astype(np.int32),
        }
    )


def _find_duplicate_windows(
    data: np.ndarray, is_window_start: np.ndarray, length: int
) -> np.ndarray:
    """Compare adjacent sorted suffixes and return duplicate window positions, excluding first occurrences."""
    suffixes = build_suffix_array(data.astype(np.int64) + 1)
    suffixes = suffixes[is_window_start[suffixes]]
    width = min(length, 8)
    chunks = sliding_window_view(data, width).view(f"S{width}")[:, 0]
    is_group_start = np.zeros(len(suffixes), bool)
    for offset in {*range(0, length - width, width), length - width}:
        is_group_start |= arrays.run_start_mask(chunks[suffixes + offset])
    first_occurrences = np.minimum.reduceat(suffixes, np.flatnonzero(is_group_start))
    return suffixes[suffixes != first_occurrences[np.cumsum(is_group_start) - 1]]
