"""Keyed merge-on-read tables that a stream upserts into without rewriting them for every micro-batch."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import get_latest_per_key, matching, union_all
from rollvault.sources.store import Store, TableFiles

# In an upsert, a row with this column set to true deletes its key.
TOMBSTONE_COLUMN = "_withdrawn"
_VERSION = "_version"


@dataclass(frozen=True)
class LiveTable:
    """A merge-on-read table in the store: changed rows are appended, and reads return the latest row per key.

    The last key column should increase over time. Files are sorted by it, so a batch can skip irrelevant ones.
    """

    name: str
    keys: tuple[str, ...]
    schema: str

    def files(self, store: Store) -> TableFiles:
        """Return the files containing all row versions; empty before the first upsert."""
        paths = store.files(self.name).paths if self.name in store else []
        return TableFiles(
            paths, f"{self.schema}, {_VERSION} bigint, {TOMBSTONE_COLUMN} boolean"
        )

    def newest(self, versions: DataFrame) -> DataFrame:
        """Return the latest row for each key, excluding deleted keys."""
        latest = get_latest_per_key(versions, self.keys, _VERSION)
        return latest.where(~F.col(TOMBSTONE_COLUMN).eqNullSafe(True)).select(
            versions.columns
        )

    def read(
        self,
        store: Store,
        lookup_keys: DataFrame | None = None,
        within: Column | None = None,
    ) -> DataFrame:
        """Read the current rows, optionally filtered by ``lookup_keys`` and the predicate ``within``.

        ``lookup_keys`` must contain only key columns. If ``within`` is true for one version of a row, it must
        be true for all later versions.
        """
        versions = store.or_empty(self.name, self.files(store).schema)
        if within is not None:
            versions = versions.where(within)
        if lookup_keys is not None:
            versions = matching(versions, lookup_keys, lookup_keys.columns)
        return self.newest(versions).drop(_VERSION, TOMBSTONE_COLUMN)

    def with_stored(self, store: Store, partial_aggs: DataFrame) -> DataFrame:
        """Union ``partial_aggs`` with the current rows for the same keys, ready for re-aggregation."""
        if self.name not in store:
            return partial_aggs
        sort_key = F.col(self.keys[-1])
        in_range = sort_key.between(
            *partial_aggs.agg(F.min(sort_key), F.max(sort_key)).first()
        )
        return union_all(
            [partial_aggs, self.read(store, partial_aggs.select(*self.keys), in_range)]
        )

    def merge_small_folders(self, store: Store) -> None:
        """Compact the newer folders, dropping superseded rows. Tombstones are kept if older folders remain."""

        def compact(versions: DataFrame) -> DataFrame:
            latest = (
                get_latest_per_key(versions, self.keys, _VERSION)
                if start_index
                else self.newest(versions)
            )
            return latest.select(versions.columns).orderBy(self.keys[-1])

        if (start_index := store.small_folders_from(self.name)) is not None:
            store.merge_folders(self.name, start_index, compact)


def upsert(
    store: Store, changes: Mapping[LiveTable, DataFrame], progress: Mapping[str, Any]
) -> None:
    """Atomically upsert changed rows, at most one per key, into several live tables."""
    versions = {}
    for table, updates in changes.items():
        empty_df = store.read(replace(table.files(store), paths=[]))
        updates = updates.withColumn(_VERSION, F.lit(store.version))
        versions[table.name] = union_all([empty_df, updates]).select(empty_df.columns)
    store.publish(appended=versions, progress=progress)
    for table in changes:
        table.merge_small_folders(store)
