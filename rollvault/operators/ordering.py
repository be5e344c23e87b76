"""Row numbering and running values that never send an entire table or hot group to a single task."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.operators.joins import union_all
from rollvault.sources.scratch import materialize

# A group is hot if it exceeds this row count, which the session config can override...
HOT_GROUP_SETTING = "spark.rollvault.hotGroupRows"
HOT_GROUP_ROWS = 50_000
# ...and this fraction of all rows, so there are fewer than 10,000 hot groups to broadcast.
_HOT_GROUP_SHARE = 1 / 10_000
_SAMPLED_ROWS_PER_HOT_GROUP = 100

# monotonically_increasing_id() stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


class NumberedRows(NamedTuple):
    """Numbered rows and the last number assigned."""

    rows: DataFrame
    last: int


def number_rows(
    rows: DataFrame,
    order: Sequence[Column | str],
    name: str,
    *,
    after: int = 0,
    where: Column | None = None,
) -> NumberedRows:
    """Number the rows consecutively from ``after + 1``. Rows that fail ``where`` are kept with a null number.

    The rows are range-partitioned, sorted and materialized with their positions, so that a retried task cannot
    renumber them. Only one count per partition is collected. ``order`` must uniquely identify each row.
    """
    should_number = F.lit(True) if where is None else where.eqNullSafe(True)
    indexed = materialize(
        rows.withColumn("_counted", should_number)
        .repartitionByRange(*order)
        .sortWithinPartitions(F.desc("_counted"), *order)
        .withColumn("_place", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_place", _ROW_INDEX_BITS).cast("int")
    row_index = F.col("_place").bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
    sizes = dict(indexed.where("_counted").groupBy(partition_id).count().collect())
    offsets = np.cumsum(
        [after + 1, *(sizes.get(index, 0) for index in range(max(sizes, default=0)))]
    )
    row_number = F.when(
        F.col("_counted"), F.get(F.lit(offsets), partition_id) + row_index
    )
    return NumberedRows(
        indexed.withColumn(name, row_number).drop("_counted", "_place"),
        after + sum(sizes.values()),
    )


@dataclass(frozen=True)
class _RunningColumns:
    """Column names for the three kinds of running value. Each input column is overwritten by its result."""

    totals: Sequence[str]
    previous: Sequence[str]
    following: Sequence[str]

    def compute(
        self, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> DataFrame:
        """Replace each column with its running value over a window partitioned by ``keys``."""
        window = Window.partitionBy(*keys).orderBy(*order)
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return rows.withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in self.totals
            }
            | {
                name: F.last(name, ignorenulls=True).over(preceding_window)
                for name in self.previous
            }
            | {name: F.lead(name).over(window) for name in self.following}
        )

    def summaries(self, order: Sequence[str]) -> list[Column]:
        """Return the aggregates that reduce a slice to one summary row."""
        sort_key = F.struct(*order)
        return [
            *(F.sum(name).alias(name) for name in self.totals),
            *(
                F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(name)
                for name in self.previous
            ),
            *(F.min_by(name, sort_key).alias(name) for name in self.following),
        ]

    def completed(self, carry_in: Column) -> dict[str, Column]:
        """Combine a slice's local running values with the carry-in from the group's other slices."""
        neighbor_values = {
            name: F.coalesce(name, carry_in[name])
            for name in (*self.previous, *self.following)
        }
        return {
            name: F.col(name) + carry_in[name] for name in self.totals
        } | neighbor_values


def running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *,
    totals: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    following: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add running values per ``keys`` group in ascending ``order``, which must not have large runs of ties.

    Args:
        totals: Cumulative sums over the preceding rows, 0 for the first row.
        previous: The last non-null value in the preceding rows.
        following: The value in the next row, which must not be null.

    A window processes each group in a single task, so hot groups are range-partitioned into slices that are
    computed independently. One summary row per slice propagates values across slice boundaries. ``rows`` is
    read more than once, so materialize it first if it is expensive to compute.
    """
    totals = totals or {}
    previous = previous or {}
    following = following or {}
    columns = _RunningColumns(list(totals), list(previous), list(following))
    rows = rows.withColumns({**totals, **previous, **following})
    keyed = rows.withColumn("_group", F.struct(*keys))
    hot_groups = _find_hot_groups(keyed)
    if hot_groups is None:
        return columns.compute(rows, keys, order)

    regular_rows = columns.compute(
        keyed.join(hot_groups, "_group", "left_anti"), keys, order
    )
    hot_rows = _compute_in_slices(
        keyed.join(hot_groups, "_group", "left_semi"), order, columns
    )
    return regular_rows.select(rows.columns).unionByName(hot_rows.select(rows.columns))


def count_between(
    spans: DataFrame, events: DataFrame, start: Column, end: Column, name: str
) -> DataFrame:
    """Add to each distinct span the count of events with the same key in the interval ``[start, end)``.

    ``events`` has two columns: the key shared with ``spans``, and a timestamp. A null ``start`` means no lower
    bound. A range join would produce the cross product of a hot key's spans and events. Instead, span endpoints
    are merged into the event timeline, and the running count at the start is subtracted from that at the end.
    """
    key = events.columns[0]
    endpoints = spans.select(
        "*", F.stack(F.lit(2), start, F.lit(-1), end, F.lit(1)).alias("_at", "_sign")
    )
    event_counts = (
        events.toDF(key, "_at").groupBy(key, "_at").agg(F.count("*").alias("_events"))
    )
    # Nulls sort first, so an endpoint precedes events with the same timestamp. The hash breaks endpoint ties.
    timeline = materialize(
        union_all(
            [endpoints.withColumn("_tie", F.xxhash64(*spans.columns)), event_counts]
        )
    )
    running_counts = running(
        timeline, [key], ["_at", "_events", "_tie"], totals={name: F.col("_events")}
    )
    events_in_span = F.greatest(F.sum(F.col("_sign") * F.col(name)), F.lit(0))
    return (
        running_counts.where(F.col("_sign").isNotNull())
        .groupBy(spans.columns)
        .agg(events_in_span.alias(name))
    )


def _find_hot_groups(keyed: DataFrame) -> DataFrame | None:
    """Detect hot groups, if any, by sampling. The sample affects only the execution strategy, not the result."""
    spark = keyed.sparkSession
    min_rows = int(spark.conf.get(HOT_GROUP_SETTING, str(HOT_GROUP_ROWS)))
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / min_rows)
    sizes = keyed.select("_group").sample(fraction, seed=0).groupBy("_group").count()
    sample_count = F.col("count")
    share = sample_count / sizes.agg(F.sum(sample_count)).scalar()
    hot_keys = (
        sizes.where((sample_count > min_rows * fraction) & (share > _HOT_GROUP_SHARE))
        .select("_group")
        .toArrow()
    )
    return F.broadcast(spark.createDataFrame(hot_keys)) if hot_keys.num_rows else None


def _compute_in_slices(
    keyed: DataFrame, order: Sequence[str], columns: _RunningColumns
) -> DataFrame:
    slice_key = ["_group", "_slice"]
    partitioned = keyed.repartitionByRange("_group", *order)
    rows = materialize(partitioned.withColumn("_slice", F.spark_partition_id()))
    summaries = rows.groupBy(slice_key).agg(*columns.summaries(order))
    running_summaries = columns.compute(summaries, ["_group"], ["_slice"])
    carry_in = running_summaries.select(*slice_key, F.struct("*").alias("_carried"))
    # Ranges are contiguous, so there is at most one summary per hot group plus one per partition.
    joined = columns.compute(rows, slice_key, order).join(
        F.broadcast(carry_in), slice_key
    )
    return joined.withColumns(columns.completed(F.col("_carried")))
