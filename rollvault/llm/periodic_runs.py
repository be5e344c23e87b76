"""Detection of periodic runs (consecutively repeated word sequences), typical of looping generators and spam.

In a run of period ``q``, many consecutive words equal the word ``q`` positions later, so evenly spaced probes
are enough to detect it. The probe counts over all periods form a harmonic series totaling about ``n log n``.
Each probe queries :class:`LongestCommonExtensionIndex` for the match length. Texts are processed
independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.common_extensions import LongestCommonExtensionIndex
from rollvault.llm.frames import CORPUS_SETTINGS, expand_struct
from rollvault.session import apply_defaults

_OUTPUT_FIELDS = {
    "n_words": "long",
    "runs": "array<struct<start: long, length: long, period: long>>",
    "collapsed": "string",
}
_PROBE_BATCH_SIZE = 1 << 20


def find_runs(docs: DataFrame, min_repeats: int = 4, min_words: int = 6) -> DataFrame:
    """Add ``n_words``, the periodic ``runs`` in ``text``, and ``collapsed``, the text with repeats removed.

    A run has a zero-based ``start`` word index, a ``length`` and a minimal ``period``, and cannot be extended
    in either direction. It spans at least ``min_repeats`` periods and ``min_words`` words. Runs may overlap
    and are sorted by start, then period. ``collapsed`` drops every word past the first period of any run and
    joins the rest with single spaces. Words are split on ASCII whitespace and compared exactly.

    Null or blank text has no words or runs and collapses to an empty string. Each text is processed in a
    single task, however long it is. Rows are independent, so duplicates and null ids get no special handling,
    and empty input yields empty output. Existing columns with the three output names are overwritten.
    """
    if min_repeats < 2:
        raise ValueError("a run must hold its period at least twice")
    apply_defaults(docs.sparkSession, CORPUS_SETTINGS)

    @F.arrow_udf(
        ", ".join(f"{name} {data_type}" for name, data_type in _OUTPUT_FIELDS.items())
    )
    def analyze_batch(texts: pa.Array) -> pa.Array:
        slices = arrays.iter_batch_slices(texts)
        return pa.concat_arrays(
            [_analyze_texts(texts[rows], min_repeats, min_words) for rows in slices]
        )

    return expand_struct(
        docs.drop(*_OUTPUT_FIELDS), analyze_batch(F.col("text").cast("string"))
    )


def summarize_runs(runs_df: DataFrame) -> DataFrame:
    """Summarize each row of :func:`find_runs` with its highest-exponent run and hashes of its runs and text.

    A run's exponent is its length divided by its period. Ties are broken by smallest start, then period. The
    four columns describing that run are null for rows with no runs.
    """
    max_exponent_run = F.aggregate(
        "runs",
        F.get("runs", 0),
        lambda best, run: F.when(
            run.length * best.period > best.length * run.period, run
        ).otherwise(best),
    )
    lines = F.transform(
        "runs",
        lambda run: F.format_string("%d,%d,%d\n", run.start, run.length, run.period),
    )
    return runs_df.withColumn("strongest", max_exponent_run).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "strongest.*",
        F.expr("1000 * strongest.length div strongest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def _analyze_texts(texts: pa.Array, min_repeats: int, min_words: int) -> pa.Array:
    words, offsets = arrays.words(texts)
    rows, starts, lengths, periods = _detect_runs(
        words.dictionary_encode(), offsets, min_repeats, min_words
    )
    runs = pa.StructArray.from_arrays(
        [starts, lengths, periods], ["start", "length", "period"]
    )
    runs = pa.ListArray.from_arrays(rows.searchsorted(np.arange(len(offsets))), runs)

    start_counts = np.bincount(
        offsets[rows] + starts + periods, minlength=len(words) + 1
    )
    end_counts = np.bincount(offsets[rows] + starts + lengths, minlength=len(words) + 1)
    keep_mask = np.cumsum(start_counts - end_counts)[:-1] == 0
    remaining = pa.ListArray.from_arrays(
        arrays.counts_to_offsets(keep_mask)[offsets], words.filter(keep_mask)
    )
    return pa.StructArray.from_arrays(
        [np.diff(offsets), runs, pc.binary_join(remaining, " ")], list(_OUTPUT_FIELDS)
    )


def _detect_runs(
    words: pa.DictionaryArray, offsets: np.ndarray, min_repeats: int, min_words: int
) -> np.ndarray:
    """Return the row index, start, length and period of every run, sorted by row, start and period."""
    # Append a unique sentinel to each text so matches cannot cross text boundaries.
    sentinels = len(words.dictionary) + np.arange(len(offsets) - 1)
    symbols = np.insert(words.indices.to_numpy(), offsets[1:], sentinels)
    text_starts = offsets[:-1] + np.arange(len(sentinels))
    lce_index = LongestCommonExtensionIndex(symbols)
    candidate_batches = [np.empty((3, 0), np.int64)]
    for probes, periods, min_matches in _iter_probe_batches(
        text_starts, np.diff(offsets), min_repeats, min_words
    ):
        hits = np.flatnonzero(symbols[probes] == symbols[probes + periods])
        candidate_batches.append(
            _extend_probes(lce_index, probes[hits], periods[hits], min_matches[hits])
        )

    # Deduplicate: the same span is also detected at multiples of its minimal period.
    candidates = np.hstack(candidate_batches)
    starts, lengths, periods = candidates[:, np.lexsort(candidates[::-1])]
    is_run = arrays.run_start_mask(starts) | arrays.run_start_mask(lengths)
    rows = text_starts.searchsorted(starts, "right") - 1
    runs = np.stack([rows, starts - text_starts[rows], lengths, periods])[:, is_run]
    return runs[:, np.lexsort([periods[is_run], starts[is_run]])]


def _iter_probe_batches(
    text_starts: np.ndarray, word_counts: np.ndarray, min_repeats: int, min_words: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of probe positions, periods and strides (the minimum match length required for a run)."""
    period_offsets = arrays.counts_to_offsets(word_counts // min_repeats)
    rows = arrays.segment_ids(period_offsets)
    periods = arrays.segment_positions(period_offsets) + 1
    min_matches = np.maximum(min_words, min_repeats * periods) - periods
    counts = (word_counts[rows] - periods) // min_matches
    split_points = np.flatnonzero(np.diff(np.cumsum(counts) // _PROBE_BATCH_SIZE)) + 1
    for batch in np.split(np.arange(len(counts)), split_points):
        group_ids = np.repeat(batch, counts[batch])
        strides = min_matches[group_ids]
        ordinals = arrays.segment_positions(arrays.counts_to_offsets(counts[batch])) + 1
        yield text_starts[rows[group_ids]] + ordinals * strides - 1, periods[
            group_ids
        ], strides


def _extend_probes(
    lce_index: LongestCommonExtensionIndex,
    probes: np.ndarray,
    periods: np.ndarray,
    min_matches: np.ndarray,
) -> np.ndarray:
    """Return the start, length and period of each sufficiently long periodic span by extending its first probe."""
    ends = probes + lce_index.lengths(probes, probes + periods)
    distinct = np.flatnonzero(
        arrays.run_start_mask(ends) | arrays.run_start_mask(periods)
    )
    max_starts = ends[distinct] - min_matches[distinct]
    valid = distinct[
        lce_index.lengths(max_starts, max_starts + periods[distinct])
        == min_matches[distinct]
    ]
    ends, periods = ends[valid], periods[valid]

    # The span starts after the previous probe; binary search for the first position whose match reaches its end.
    low = probes[valid] - min_matches[valid] + 1
    high = probes[valid]
    while (low < high).any():
        middle = (low + high) // 2
        reaches_end = middle + lce_index.lengths(middle, middle + periods) == ends
        low = np.where(reaches_end, low, middle + 1)
        high = np.where(reaches_end, middle, high)
    return np.stack([high, ends + periods - high, periods])
