"""Joins, unions and keyed updates."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _normalize_keys(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def have_same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Return whether two DataFrames contain the same rows, including duplicate counts."""
    signed = left.withColumn("_sign", F.lit(1)).unionByName(
        right.withColumn("_sign", F.lit(-1))
    )
    return (
        signed.groupBy(left.columns)
        .agg(F.sum("_sign").alias("_sign"))
        .where("_sign != 0")
        .isEmpty()
    )


def skew_join(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], how: str = "left"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can always split a hot key in ``left``.

    Spark splits a skewed join only if both sides come directly from a shuffle. If ``right`` was just aggregated
    or joined on the same key, it needs no shuffle, and the hot key would end up in a single task. Wrapping the
    key in ``least`` hides that partitioning from the planner, at the cost of reshuffling the reduced rows.
    """
    keys = _normalize_keys(on)
    return left.join(
        right.withColumns({key: F.least(key, key) for key in keys}), keys, how
    )


def matching(left: DataFrame, right: DataFrame, on: str | Sequence[str]) -> DataFrame:
    """Return the rows of ``left`` whose join key exists in ``right``.

    Spark can split only the left side of a semi-join, so the right keys are deduplicated first to remove skew.
    """
    return skew_join(
        left, right.select(_normalize_keys(on)).distinct(), on, "left_semi"
    )


def flag_matches(
    left: DataFrame, right: DataFrame, on: str | Sequence[str], flag_col: str
) -> DataFrame:
    """Add a boolean ``flag_col`` indicating whether the join key exists in ``right``, without duplicating rows."""
    right_keys = (
        right.select(_normalize_keys(on)).distinct().withColumn(flag_col, F.lit(True))
    )
    return skew_join(left, right_keys, on).withColumn(
        flag_col, F.col(flag_col).isNotNull()
    )


def last_row(order: Sequence[str], *columns: str) -> Column:
    """Build an aggregate that returns the ``order`` columns and ``columns`` of a group's last row as a struct.

    Unlike a ranking window, it partially aggregates before the shuffle, spreading a hot group over many tasks.
    """
    return F.max(F.struct(*order, *columns))


def get_latest_per_key(
    df: DataFrame, keys: str | Sequence[str], order: str | Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. ``order`` must be unique within a key."""
    keys, order = _normalize_keys(keys), _normalize_keys(order)
    value_cols = [name for name in df.columns if name not in keys + order]
    return (
        df.groupBy(keys)
        .agg(last_row(order, *value_cols).alias("last"))
        .select(*keys, "last.*")
    )


def apply_updates(
    target: DataFrame, updates: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Overwrite ``columns`` of matching rows, even with nulls. ``updates`` must have at most one row per key."""
    update = F.col("_update")
    joined = target.join(
        updates.select(key, F.struct(*columns).alias("_update")), key, "left"
    )
    values = {
        name: F.when(update.isNull(), F.col(name)).otherwise(update[name])
        for name in columns
    }
    return joined.withColumns(values).select(target.columns)
