"""Utilities for merging half-open spans and removing them from document text."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from rollvault.llm.frames import join_doc_results


def merge_spans(
    spans: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Merge overlapping or adjacent spans (``start``, ``end``) within each ``keys`` group.

    ``keys`` must include the document id, so that each window partition is bounded by one document's size.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    flagged_spans = spans.withColumn("_opens", F.col("start") > prev_max_end)
    runs = flagged_spans.withColumn("_run", F.count_if("_opens").over(window)).groupBy(
        *keys, "_run"
    )
    return runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *aggregates
    ).drop("_run")


def cut_spans(docs: DataFrame, spans: DataFrame, output_col: str) -> DataFrame:
    """Add each document's sorted, merged byte spans as ``removed`` and its remaining bytes as ``output_col``."""
    merged = merge_spans(spans.select("doc_id", "start", "end"), ["doc_id"])
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias(
        "removed"
    )
    joined = join_doc_results(
        docs.drop("removed"), merged.groupBy("doc_id").agg(sorted_spans)
    )
    joined = joined.withColumn("removed", F.coalesce("removed", F.array()))
    strip_spans_udf = F.arrow_udf(_strip_spans, BinaryType())
    return joined.withColumn(
        output_col, strip_spans_udf(F.col("text").cast("binary"), "removed")
    )


def removed_bytes() -> Column:
    """Return the total length of the spans in ``removed``."""
    return F.aggregate(
        "removed",
        F.lit(0).cast("long"),
        lambda total, span: total + span.end - span.start,
    )


def _strip_spans(texts: pa.Array, removed: pa.Array) -> pa.Array:
    result = texts.to_pylist()
    for row, spans in enumerate(removed.to_pylist()):
        if spans:
            gaps = zip(
                [0, *(span["end"] for span in spans)],
                [*(span["start"] for span in spans), None],
            )
            result[row] = b"".join([result[row][start:end] for start, end in gaps])
    return pa.array(result, pa.binary())
