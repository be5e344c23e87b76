"""Shared DataFrame helpers for the corpus operators: row identity and materialization of intermediate tables."""

import re
from collections.abc import Callable
from contextlib import suppress
from contextvars import copy_context

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.session import JOB_SETTINGS, apply_defaults
from rollvault.sources.scratch import materialize, scratch_scope

# Cap Arrow batch size: Python workers hold several copies of a batch, and 10,000 documents can be large.
CORPUS_SETTINGS = JOB_SETTINGS | {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_PART_NUMBER_PATTERN = r"part-(\d+)-[^/]*$"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` and apply the default corpus settings to the session."""
    apply_defaults(spark, CORPUS_SETTINGS)
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def expand_struct(rows: DataFrame, struct_column: Column) -> DataFrame:
    """Add a struct's fields as columns, using a generator so that downstream filters do not recompute it."""
    return rows.select("*", F.inline_outer(F.array(struct_column)))


def total_bytes(rows: DataFrame, column: str = "text") -> int:
    """Return the total size in bytes of a string or binary column."""
    return rows.agg(F.sum(F.octet_length(column))).first()[0] or 0


def deduplicate_by_id(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest ``order_by`` value for each id.

    Checks for duplicate ids first to avoid shuffling the full table when they are already unique.
    """
    apply_defaults(rows.sparkSession, CORPUS_SETTINGS)
    rows = rows.withColumn(key, F.col(key).cast("long")).where(F.col(key).isNotNull())
    if rows.groupBy(key).count().where("count > 1").isEmpty():
        return rows
    packed = rows.select(key, order_by, F.struct("*").alias("row"))
    deduplicated = packed.groupBy(key).agg(
        F.max_by("row", F.struct(order_by, F.to_json("row"))).alias("row")
    )
    return deduplicated.select("row.*")


def join_doc_results(
    docs: DataFrame, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join documents to ``results``, which holds at most one small row per document.

    The results grow with the corpus, so they are not broadcast. A shuffle hash join also avoids sorting and
    spilling the texts as a sort-merge join would.
    """
    return docs.join(results.hint("shuffle_hash"), "doc_id", how)


def write_stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and clean up the upstream shuffle files, which are no longer needed."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(rows)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def write_order_columns(rows: DataFrame) -> list[Column]:
    """Return ``part`` and ``position`` sort columns that restore the write order of a materialized stage.

    A scan does not preserve that order, but the part file numbers do. Other DataFrames are numbered in their
    current order.
    """
    part = F.spark_partition_id()
    position = F.monotonically_increasing_id()
    part_matches = [re.search(_PART_NUMBER_PATTERN, file) for file in rows.inputFiles()]
    if part_matches and len({match[1] for match in part_matches if match}) == len(
        part_matches
    ):
        # File metadata is unavailable after a join or aggregation.
        with suppress(AnalysisException):
            metadata = rows["_metadata"]
            part, position = (
                F.regexp_extract(metadata.file_name, _PART_NUMBER_PATTERN, 1).cast(
                    "int"
                ),
                metadata.row_index,
            )
    return [part.alias("part"), position.alias("position")]


def materialize_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete the intermediate tables it wrote."""
    outer_context = copy_context()
    with scratch_scope(spark):
        return outer_context.run(write_stage, compute())


def bucket_count(spark: SparkSession, total: int, per_bucket: int) -> int:
    """Return a bucket count high enough to bound bucket size and balance the session's shuffle partitions."""
    return max(
        -(-total // per_bucket), 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
