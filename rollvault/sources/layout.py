"""Storage layout of the record tables: range-partitioned by lookup key and sorted within each file.

The folders are standard Spark partitions, such as ``student_id_range=100..199/course_id_range=..49``. Their
names encode the key ranges, so lookups scan and deletes rewrite only a few partitions. Within a partition,
Parquet statistics and Bloom filters skip most of the remaining data. Per-student extracts use the same
ranges as the student table, so an erasure also rewrites only a small part of them.
"""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from rollvault.sources.schemas import FOREIGN_KEYS

ROWS_PER_FOLDER_SETTING = "spark.rollvault.rowsPerFolder"
ROWS_PER_FOLDER = 1_000_000
# Beyond this limit, a table's partitions grow in size rather than in number.
MAX_FOLDERS = 4096

# The keys used to range-partition and sort each table.
CLUSTER_KEYS = {
    "student": ("student_id",),
    "instructor": ("instructor_id",),
    "course": ("course_id",),
    "enrollment": ("student_id", "course_id"),
    "users": ("user_id",),
    "ta_course": ("course_id",),
    "grades": ("student_id", "course_id"),
    "attendance": ("student_id", "course_id"),
    "role_requests": ("request_id",),
}
RANGE_COLUMNS = {key: f"{key}_range" for keys in CLUSTER_KEYS.values() for key in keys}

# Columns used for row lookups. Each gets a Bloom filter unless it is the table's leading sort key.
_LOOKUP_COLUMNS = [
    ("grades", "grade_id"),
    *((fk.child, fk.column) for fk in FOREIGN_KEYS),
]
_RANGE_FOLDER_PATTERN = re.compile(r"/(\w+)_range=(-?\d*\.\.-?\d*)")


def parse_key_ranges(path: str) -> dict[str, str]:
    """Parse the range label for each key from a partition path. Appended folders have none."""
    return dict(_RANGE_FOLDER_PATTERN.findall(path))


def get_range_partitioned_folders(paths: Sequence[str]) -> list[str]:
    """Return a table's range-partitioned folders, which come first in its path list."""
    return [path for path in paths if parse_key_ranges(path)]


@dataclass(frozen=True)
class Layout:
    """A table's range partitioning. ``cuts`` maps each key to the ascending values that start a new range."""

    table: str
    cuts: Mapping[str, Sequence[int]]

    @classmethod
    def fitted(cls, table: str, df: DataFrame) -> "Layout":
        """Compute range boundaries from quantiles so that partitions are balanced even with sparse ids."""
        rows_per_folder = int(
            df.sparkSession.conf.get(ROWS_PER_FOLDER_SETTING, str(ROWS_PER_FOLDER))
        )
        keys = CLUSTER_KEYS[table]
        num_ranges = ceil(
            min(df.count() / rows_per_folder, MAX_FOLDERS) ** (1 / len(keys))
        )
        if num_ranges <= 1:
            return cls(table, {})
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        quantiles = df.agg(
            *(F.percentile_approx(key, probabilities) for key in keys)
        ).first()
        return cls(
            table,
            {
                key: sorted(set(bounds))
                for key, bounds in zip(keys, quantiles, strict=True)
                if bounds
            },
        )

    @classmethod
    def of(cls, table: str, paths: Sequence[str]) -> "Layout":
        """Infer a table's layout from its partition paths."""
        bounds: dict[str, set[int]] = {}
        for key, label in (
            key_range for path in paths for key_range in parse_key_ranges(path).items()
        ):
            endpoints = enumerate(label.split(".."))
            bounds.setdefault(key, set()).update(
                int(bound) + is_upper for is_upper, bound in endpoints if bound
            )
        return cls(table, {key: sorted(values) for key, values in bounds.items()})

    def range_of(self, key: str) -> Column:
        """Return the range label for each row's ``key`` using binary search. Nulls map to the first range."""
        bounds = self.cuts[key]
        lower_bounds = F.lit(list(bounds)).cast("array<bigint>")
        labels = [
            f"{low}..{high}"
            for low, high in zip(["", *bounds], [*(bound - 1 for bound in bounds), ""])
        ]
        steps = [1 << bit for bit in reversed(range(len(bounds).bit_length()))]

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(lower_bounds, index + step - 1) <= F.col(key), index + step
            ).otherwise(index)

        return F.get(F.lit(labels), F.aggregate(F.lit(steps), F.lit(0), advance_index))

    def ranges(self) -> dict[str, Column]:
        """Return the partition column expressions, keyed by column name."""
        return {RANGE_COLUMNS[key]: self.range_of(key) for key in self.cuts}

    def gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by range so that only a few tasks write to each partition folder."""
        range_cols = self.ranges()
        return (
            df.withColumns(range_cols).hint("rebalance", *range_cols).drop(*range_cols)
            if range_cols
            else df
        )

    def ordered_writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a range-partitioned writer that avoids a shuffle and preserves row order within each file."""
        if not (range_cols := self.ranges()):
            return df.write
        indexed_df = df.withColumns(
            {**range_cols, "_row": F.monotonically_increasing_id()}
        )
        return (
            indexed_df.sortWithinPartitions(*range_cols, "_row")
            .drop("_row")
            .write.partitionBy(*range_cols)
        )

    def write(self, df: DataFrame, path: str, *outer_cols: str) -> None:
        """Write Parquet partitioned by ``outer_cols``, then by range. Skewed ranges span several files."""
        keys = CLUSTER_KEYS[self.table]
        range_cols = self.ranges()
        if range_cols:
            df = df.withColumns(range_cols).hint("rebalance", *range_cols)
        bloom_cols = [
            column
            for table, column in _LOOKUP_COLUMNS
            if table == self.table and column != keys[0]
        ]
        options = {
            f"parquet.bloom.filter.enabled#{column}": "true" for column in bloom_cols
        }
        writer = df.sortWithinPartitions(
            *outer_cols, *range_cols, *keys
        ).write.partitionBy(*outer_cols, *range_cols)
        writer.options(
            **options, **{"parquet.bloom.filter.adaptive.enabled": "true"}
        ).parquet(path)


def prune_folders(table: str, paths: Sequence[str], keys: DataFrame) -> list[str]:
    """Return the folders that may contain a row matching a row of ``keys`` on all of its columns."""
    layout = Layout.of(table, paths)
    partition_keys = [key for key in layout.cuts if key in keys.columns]
    if not partition_keys:
        return list(paths)
    # Safe to collect: there is at most one row per combination of ranges, regardless of the number of keys.
    candidates = set(
        map(
            tuple,
            keys.dropna()
            .select(*map(layout.range_of, partition_keys))
            .distinct()
            .collect(),
        )
    )
    candidates.add((None,) * len(partition_keys))
    return [
        path
        for path in paths
        if tuple(map(parse_key_ranges(path).get, partition_keys)) in candidates
    ]
