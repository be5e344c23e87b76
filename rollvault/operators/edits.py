"""Row-level updates and deletes, specified by key so that unaffected rows need not be rewritten."""

from collections.abc import Iterable
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import apply_updates

# An edit with up to this many keys may be broadcast.
MAX_BROADCAST_KEYS = 1_000_000


class Edit:
    """An update or delete keyed on the first column of ``changes``, whose values must be unique.

    Matching rows are updated from the remaining columns. If there are no other columns, they are deleted.
    """

    def __init__(self, changes: DataFrame):
        self.changes = changes
        self.key, *self.columns = changes.columns

    @classmethod
    def clearing(cls, keys: DataFrame, columns: Iterable[str]) -> "Edit":
        """Create an edit that sets ``columns`` to null in the rows matching ``keys``."""
        return cls(keys.withColumns({name: F.lit(None) for name in columns}))

    @property
    def keys(self) -> DataFrame:
        """The join keys, as a single-column DataFrame."""
        return self.changes.select(self.key)

    @cached_property
    def is_small(self) -> bool:
        """Whether the edit is small enough to broadcast."""
        return self.keys.count() <= MAX_BROADCAST_KEYS

    def touched(self, df: DataFrame) -> DataFrame:
        """Return the rows that the edit updates or deletes."""
        return df.join(self.keys, self.key, "left_semi")

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with the edit applied."""
        if self.columns:
            return apply_updates(df, self.changes, self.key, self.columns)
        return df.join(self.changes, self.key, "left_anti").select(df.columns)


class KeyRemap(Edit):
    """An edit that remaps the key itself. The two columns of ``changes`` are the old key and the new key.

    It needs one mapping row per key, regardless of how many rows share that key. The ``derived`` columns are
    recomputed for each remapped row, using its new key.
    """

    def __init__(self, changes: DataFrame, **derived: Column):
        super().__init__(changes)
        self.derived = derived
        self.columns = [self.key, *derived]

    def applied_to(self, df: DataFrame) -> DataFrame:
        """Return ``df`` with keys remapped and derived columns recomputed."""
        new_key = F.col("_new_key")
        joined = df.join(self.changes.toDF(self.key, "_new_key"), self.key, "left")
        remapped = joined.withColumn(self.key, F.coalesce(new_key, self.key))
        updates = {
            c: F.when(new_key.isNull(), F.col(c)).otherwise(expr)
            for c, expr in self.derived.items()
        }
        return remapped.withColumns(updates).select(df.columns)


def apply_edits(df: DataFrame, edits: Iterable[Edit]) -> DataFrame:
    """Apply ``edits`` to ``df`` in order."""
    return reduce(lambda acc, edit: edit.applied_to(acc), edits, df)
