"""Passage-level deduplication by hashing lines, paragraphs and sliding word windows."""

import string
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.llm import arrays
from rollvault.llm.frames import (
    materialize_and_clean_up,
    deduplicate_by_id,
    write_stage,
)
from rollvault.llm.shared_keys import Records, find_duplicate_key_records
from rollvault.llm.spans import cut_spans, merge_spans
from rollvault.operators.joins import skew_join

_UNIT_FIELDS = {
    "key": "long",
    "kind": "int",
    "words": "int",
    "rank": "long",
    "doc_id": "long",
    "start": "int",
    "end": "int",
}
_IGNORED_BYTES = arrays.WHITESPACE + string.punctuation.encode()
_LINE_FEED = ord("\n")
_MAX_RANK = (1 << 63) - 1
_TYPICAL_UNIT_BYTES = 40
# Minimum size of a word window ("stretch"), and the number of consecutive windows each minimizer is chosen from.
_STRETCH_WORDS = 20
_STRETCHES_PER_UNIT = 16
UNITS = ("paragraph", "line", "stretch")


def remove_repeated_units(
    docs: DataFrame,
    units: Sequence[str] = ("line", "stretch"),
    min_words: int = 20,
    rank: Column | None = None,
) -> DataFrame:
    """Deduplicate text units across the corpus, keeping the first occurrence of each.

    Units are compared by their words, ignoring case, whitespace and ASCII punctuation. Replaces ``text`` with
    the deduplicated text and adds ``removed``, the removed ranges as UTF-8 offsets in the original text.

    Args:
        units: Any of ``paragraph``, ``line`` and ``stretch``. Stretches are content-defined word windows that
            detect duplicates within a line: with the default ``min_words``, a duplicate passage of 35 or more
            words is removed except for at most 15 words at either end.
        min_words: Minimum total word count for a run of consecutive duplicate units to be removed, which
            preserves headings and common phrases. Set to 1 to remove every duplicate.
        rank: Integer priority for which copy to keep: lowest first, nulls last. For ties, or when no rank is
            given, the smaller ``doc_id`` wins, then the earlier position in the text.

    Null text stays null, and a fully duplicated document is kept with empty text. Rows with a null id are
    dropped, and rows are deduplicated by id, keeping the greatest text. Long text is not truncated.
    An existing ``removed`` column is overwritten. Empty input yields empty output.
    """
    if not units or set(units) - set(UNITS):
        raise ValueError(f"units must be some of {UNITS}")
    docs = deduplicate_by_id(docs)
    rank = F.lit(0) if rank is None else F.coalesce(rank.cast("long"), F.lit(_MAX_RANK))
    texts = docs.select("doc_id", rank.alias("rank"), "text")
    spans = materialize_and_clean_up(
        docs.sparkSession, lambda: _find_repeated_runs(texts, units, min_words)
    )
    return cut_spans(docs, spans, "text").withColumn(
        "text", F.col("text").cast("string")
    )


def _find_repeated_runs(
    texts: DataFrame, units: Sequence[str], min_words: int
) -> DataFrame:
    extract = partial(
        _extract_units, units=units, stretch_words=max(min_words, _STRETCH_WORDS)
    )
    candidates = write_stage(
        find_duplicate_key_records(texts, extract, _UNIT_FIELDS, _TYPICAL_UNIT_BYTES)
    )
    sort_key = F.struct("rank", "doc_id", "start")
    dedup_keys = ["key", "kind", "words"]
    first_occurrences = candidates.groupBy(dedup_keys).agg(
        F.min(sort_key).alias("earliest")
    )
    duplicates = skew_join(candidates, first_occurrences, dedup_keys, "inner").where(
        sort_key != F.col("earliest")
    )
    runs = merge_spans(duplicates, ["doc_id", "kind"], F.sum("words").alias("words"))
    return runs.where(F.col("words") >= min_words)


def _extract_units(
    docs: pa.RecordBatch, units: Sequence[str], stretch_words: int
) -> Records:
    """Return the digest, word count and byte range of every unit."""
    texts = arrays.to_text_buffer(docs["text"])
    lowercased = arrays.to_text_buffer(pc.utf8_lower(docs["text"]))
    # Lowercasing can change a word's byte length, but not how the text splits into words.
    words = arrays.split(texts, _IGNORED_BYTES)
    hashes = arrays.hash_byte_ranges(
        lowercased.data, arrays.split(lowercased, _IGNORED_BYTES)
    )
    units_by_kind = [
        (
            _extract_word_windows(words, hashes, stretch_words, len(texts.data))
            if unit == "stretch"
            else _split_at_breaks(texts, words, hashes, _find_breaks(texts, unit))
        )
        for unit in units
    ]
    kinds = np.repeat(
        np.arange(len(units)), [len(kind_units.starts) for kind_units in units_by_kind]
    )
    digests, word_counts, starts, ends = map(np.concatenate, zip(*units_by_kind))
    doc_idx = np.searchsorted(texts.offsets, starts, "right") - 1
    return {
        "key": digests + kinds.astype(np.uint64),
        "kind": kinds,
        "words": word_counts,
        "rank": docs["rank"].to_numpy()[doc_idx],
        "doc_id": docs["doc_id"].to_numpy()[doc_idx],
        "start": starts - texts.offsets[doc_idx],
        "end": np.minimum(ends, texts.offsets[doc_idx + 1]) - texts.offsets[doc_idx],
    }


class _Units(NamedTuple):
    """Text units of one kind. End offsets may extend past the document and are clamped by the caller."""

    digests: np.ndarray
    sizes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _find_breaks(texts: arrays.TextBuffer, unit: str) -> np.ndarray:
    """Return line end offsets, or for paragraphs only those of blank lines (lines in which no word starts)."""
    breaks = np.flatnonzero(texts.data == _LINE_FEED) + 1
    if unit == "line":
        return breaks
    return breaks[
        ~arrays.run_start_mask(np.searchsorted(arrays.split(texts).starts, breaks))
    ]


def _split_at_breaks(
    texts: arrays.TextBuffer,
    words: arrays.ByteRanges,
    hashes: np.ndarray,
    breaks: np.ndarray,
) -> _Units:
    """Split texts into units at ``breaks``. Segments with no words, such as blank lines, join the previous unit."""
    boundaries = np.sort(np.concatenate([texts.offsets, breaks]))
    offsets = np.searchsorted(words.starts, boundaries)
    non_empty = np.flatnonzero(np.diff(offsets))
    digests = arrays.hash_sequences(hashes, offsets)[non_empty]
    starts = boundaries[non_empty]
    return _Units(
        digests,
        np.diff(offsets)[non_empty],
        starts,
        np.append(starts, len(texts.data))[1:],
    )


def _extract_word_windows(
    words: arrays.ByteRanges, hashes: np.ndarray, size: int, buffer_end: int
) -> _Units:
    digests = arrays.hash_windows(hashes, size)
    valid_starts, _ = arrays.window_starts(
        words.offsets, size + _STRETCHES_PER_UNIT - 1
    )
    minimizers = arrays.minimizer_positions(digests, _STRETCHES_PER_UNIT)[valid_starts]
    minimizers = minimizers[arrays.run_start_mask(minimizers)]
    ends = np.append(words.starts, buffer_end)[minimizers + size]
    return _Units(
        arrays.mix64(digests[minimizers]),
        np.full(len(minimizers), size),
        words.starts[minimizers],
        ends,
    )
