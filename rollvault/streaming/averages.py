"""Course averages, maintained incrementally as grades are added to or removed from a store.

Grade files are immutable: jobs only add folders to the table or remove them. The averages are therefore built
from a subtotal per folder and course. Each release aggregates the new folders, drops the subtotals of removed
folders, and recomputes the affected courses. It never reads a folder twice, and never reads a superseded
folder, which the retention process may already have deleted.

The sum for a course with a single grade reveals that grade. Sums are therefore stored encrypted in the store
rather than in Spark's streaming state, which is checkpointed in plaintext.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key
from rollvault.operators.joins import union_all
from rollvault.plans.releases import exact_average, grade_totals, summed_grade_totals
from rollvault.sources.folders import decode_file_path
from rollvault.sources.scratch import materialize
from rollvault.sources.store import Store
from rollvault.streaming.live_tables import TOMBSTONE_COLUMN, LiveTable, upsert

AVERAGE_SCHEMA = "course_id bigint, avg_grade decimal(9,6), records_count bigint, last_entered timestamp_ntz"
_SUBTOTAL_SCHEMA = (
    "folder string, course_id bigint, records_count bigint, readable bigint, hundredths_encrypted binary,"
    " last_entered timestamp_ntz"
)


class StreamingInput(NamedTuple):
    """New grades from a stream's source folder, the only folder that can gain files."""

    folder: str
    grades: DataFrame


@dataclass(frozen=True)
class RunningAverages:
    """Keeps the ``released`` table in sync with the safe averages of a store's grades."""

    store: Store
    released: LiveTable
    key: Key
    min_rows: int

    @property
    def subtotals(self) -> LiveTable:
        """The table of counts and encrypted sums per folder and course."""
        return LiveTable(
            f"{self.released.name}_subtotals", ("folder", "course_id"), _SUBTOTAL_SCHEMA
        )

    def release(
        self, progress: Mapping[str, Any], stream_input: StreamingInput | None = None
    ) -> None:
        """Upsert the changed averages and delete those of courses that have fallen below ``min_rows``."""
        store, subtotals = self.store, self.subtotals
        current_paths = store.files("grades").paths
        processed_paths = store.progress.get(subtotals.name)
        if current_paths == processed_paths and (
            stream_input is None or stream_input.grades.isEmpty()
        ):
            return
        known_paths = {
            *(processed_paths or []),
            *([stream_input.folder] if stream_input else []),
        }
        changes = [
            self._sealed(
                self._folder_totals(
                    [path for path in current_paths if path not in known_paths]
                )
            )
        ]
        if removed_paths := list(known_paths - set(current_paths)):
            removed_keys = subtotals.read(
                store, within=F.col("folder").isin(removed_paths)
            ).select(*subtotals.keys)
            changes.append(removed_keys.withColumn(TOMBSTONE_COLUMN, F.lit(True)))
        if stream_input:
            changes.append(self._sealed(self._grown_totals(stream_input)))
        subtotal_updates = materialize(union_all(changes))
        tables = {
            subtotals: subtotal_updates,
            self.released: self._averages(subtotal_updates),
        }
        upsert(store, tables, {**progress, subtotals.name: current_paths})

    def _folder_totals(self, paths: list[str]) -> DataFrame:
        """Aggregate the grades in ``paths`` by folder and course.

        A file whose parent is not in ``paths`` is attributed to the first path, the unversioned input.
        """
        grades = self.store.read(replace(self.store.files("grades"), paths=paths))
        file_totals = self._totals(
            grades.withColumn("folder", F.col("_metadata.file_path"))
        )
        parent = F.regexp_replace(decode_file_path(F.col("folder")), "/[^/]*$", "")
        folder = F.when(parent.isin(paths), parent).otherwise(next(iter(paths), None))
        return self._summed(
            file_totals.withColumn("folder", folder), *self.subtotals.keys
        )

    def _grown_totals(self, stream_input: StreamingInput) -> DataFrame:
        courses = stream_input.grades.select("course_id")
        in_folder = F.col("folder") == stream_input.folder
        stored_totals = self._opened(
            self.subtotals.read(self.store, courses, in_folder)
        )
        new_totals = self._totals(
            stream_input.grades.withColumn("folder", F.lit(stream_input.folder))
        )
        return self._summed(
            union_all([stored_totals, new_totals]), *self.subtotals.keys
        )

    def _averages(self, subtotal_updates: DataFrame) -> DataFrame:
        courses = subtotal_updates.select("course_id")
        join_keys = list(self.subtotals.keys)
        unchanged = self.subtotals.read(self.store, courses).join(
            subtotal_updates, join_keys, "left_anti"
        )
        totals = self._summed(
            self._opened(union_all([unchanged, subtotal_updates])), "course_id"
        )
        is_safe = (F.col("records_count") >= self.min_rows).eqNullSafe(True)
        published = self.released.read(self.store, courses).select(
            "course_id", F.lit(True).alias("was_shown")
        )
        metrics = F.struct(
            exact_average().alias("avg_grade"), "records_count", "last_entered"
        )
        return (
            totals.join(published, "course_id", "left")
            .where(is_safe | F.col("was_shown"))
            .select(
                "course_id",
                F.when(is_safe, metrics).alias("figures"),
                (~is_safe).alias(TOMBSTONE_COLUMN),
            )
            .select("course_id", "figures.*", TOMBSTONE_COLUMN)
        )

    def _totals(self, grades: DataFrame) -> DataFrame:
        groups = grades.withColumn("grade", self.key.decrypt_grade()).groupBy(
            *self.subtotals.keys
        )
        return groups.agg(*grade_totals(), F.max("date_entered").alias("last_entered"))

    @staticmethod
    def _summed(totals: DataFrame, *keys: str) -> DataFrame:
        return totals.groupBy(*keys).agg(
            *summed_grade_totals(), F.max("last_entered").alias("last_entered")
        )

    def _sealed(self, totals: DataFrame) -> DataFrame:
        encrypted = totals.withColumn(
            "hundredths_encrypted", self.key.encrypt(F.col("hundredths"))
        )
        return encrypted.drop("hundredths")

    def _opened(self, totals: DataFrame) -> DataFrame:
        return totals.withColumn(
            "hundredths", self.key.decrypt_integer("hundredths_encrypted")
        )
