"""Delete records while enforcing the declared foreign keys, which either cascade or restrict the delete."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import all_of, first_failure
from rollvault.operators.edits import Edit
from rollvault.operators.joins import matching, union_all
from rollvault.plans.commands import DELETED, Effects, admission_checks, filter_commands
from rollvault.sources.schemas import FOREIGN_KEYS, RECORD_TABLES, ForeignKey, Tables
from rollvault.sources.scratch import materialize

# The table that each operation deletes from, ordered so that each deletion can unblock the later ones.
DELETIONS = {
    "delete_course": "course",
    "delete_user": "users",
    "delete_student": "student",
    "delete_instructor": "instructor",
}

BLOCKED, NOT_FOUND = "blocked", "not_found"

# Loads the tables for a single-column DataFrame of ids. Rows with other ids in a column of that name may be pruned.
ScopedTableLoader = Callable[[DataFrame], Tables]

_COUNT_NAMES = {
    "enrollment": "enrollments_removed",
    "ta_course": "assignments_removed",
    "grades": "grades_removed",
    "attendance": "marks_removed",
    "role_requests": "requests_removed",
}


def get_blocking_keys(table: str) -> list[ForeignKey]:
    """Return the non-cascading foreign keys that restrict deletes from ``table``."""
    return [fk for fk in FOREIGN_KEYS if fk.parent == table and not fk.cascades]


@dataclass(frozen=True)
class Deletion:
    """The result of one delete operation.

    ``targets`` has each distinct requested ``row_id``, its ``outcome`` and its ``blocking_rows`` count.
    The removed rows in ``effects`` also include the ``target_id`` that caused their deletion.
    """

    targets: DataFrame
    effects: Effects

    def report(self) -> DataFrame:
        """Return the targets with their counts of cascade-deleted rows per dependent table."""
        report = self.targets
        for table, count_column in _COUNT_NAMES.items():
            if table in self.effects.removed:
                counts = (
                    self.effects.removed[table]
                    .groupBy("target_id")
                    .count()
                    .toDF("row_id", count_column)
                )
                report = report.join(counts, "row_id", "left").fillna(0, [count_column])
        return report


def delete_records(
    load_tables: ScopedTableLoader,
    commands: DataFrame,
    operation: str,
    prior_effects: Iterable[Effects] = (),
) -> Deletion:
    """Apply all commands of one delete operation at once, after the ``prior_effects`` of the same batch.

    Referential integrity is preserved, and only the parts of the tables relevant to the requested ids are read.
    """
    table = DELETIONS[operation]
    id_column = RECORD_TABLES[table].id_column
    requests = filter_commands(commands, operation)
    requirements = admission_checks(operation)
    requested_ids = requests.where(all_of(requirements.values())).select(
        F.col(id_column).alias("row_id")
    )
    tables = load_tables(requested_ids.toDF(id_column))
    for effects in prior_effects:
        tables = effects.applied_to(tables)
    targets = materialize(_validate_targets(tables, table, requested_ids))
    target_outcomes = targets.select("row_id", "outcome").toDF(id_column, "verdict")
    outcome = first_failure(requirements, otherwise=F.col("verdict"))
    outcomes = requests.join(target_outcomes, id_column, "left").withColumn(
        "outcome", outcome
    )

    edited, removed = cascade_delete(
        tables, table, targets.where(F.col("outcome") == DELETED).select("row_id")
    )
    return Deletion(targets, Effects(outcomes, edited=edited, removed=removed))


def cascade_delete(
    tables: Tables, table: str, ids_to_delete: DataFrame
) -> tuple[dict[str, list[Edit]], Tables]:
    """Return the edits that delete existing ids from ``table`` and its child tables, and the removed row ids."""
    edited = {table: [Edit(ids_to_delete.toDF(RECORD_TABLES[table].id_column))]}
    removed = {
        table: ids_to_delete.toDF("row_id").withColumn("target_id", F.col("row_id"))
    }
    for fk in (fk for fk in FOREIGN_KEYS if fk.parent == table and fk.cascades):
        edit = Edit(ids_to_delete.toDF(fk.column))
        child_ids = edit.touched(tables[fk.child]).select(
            RECORD_TABLES[fk.child].id_column, fk.column
        )
        edited[fk.child], removed[fk.child] = [edit], child_ids.toDF(
            "row_id", "target_id"
        )
    return edited, removed


def offboard(load_tables: ScopedTableLoader, commands: DataFrame) -> Effects:
    """Apply all delete operations in order and append to the ``removed_records`` and ``kept_targets`` reports."""
    phase_effects = []
    removed_records = []
    retained_targets = []
    for operation, table in DELETIONS.items():
        deletion = delete_records(load_tables, commands, operation, phase_effects)
        phase_effects.append(deletion.effects)
        rejected = deletion.targets.where(F.col("outcome") != DELETED)
        retained_targets.append(rejected.select(F.lit(table).alias("table_name"), "*"))
        removed_records.append(
            union_row_ids(deletion.effects.removed).withColumn(
                "removed_by", F.lit(operation)
            )
        )
    reports = {
        "removed_records": union_all(removed_records),
        "kept_targets": union_all(retained_targets),
    }
    return replace(reduce(Effects.then, phase_effects), appended=reports)


def union_row_ids(ids_by_table: Tables) -> DataFrame:
    """Union the ids from several tables into one DataFrame of ``table_name`` and ``row_id``."""
    return union_all(
        df.select(F.lit(name).alias("table_name"), "row_id")
        for name, df in ids_by_table.items()
    )


def _validate_targets(
    tables: Tables, table: str, requested_ids: DataFrame
) -> DataFrame:
    """Check that each requested id exists and has no blocking references.

    Each table is first filtered to the requested ids, which needs no shuffle as long as there are few of them.
    """

    def find_matching_ids(
        table_name: str, id_column: str, flag_column: str
    ) -> DataFrame:
        ids = tables[table_name].select(
            F.col(id_column).alias("row_id"), F.lit(True).alias(flag_column)
        )
        return matching(ids, requested_ids, "row_id")

    flagged_ids = union_all(
        [
            requested_ids.withColumn("blocks", F.lit(False)),
            find_matching_ids(table, RECORD_TABLES[table].id_column, "stored"),
            *(
                find_matching_ids(fk.child, fk.column, "blocks")
                for fk in get_blocking_keys(table)
            ),
        ]
    )
    row_exists = F.bool_or("stored")
    blocking_rows = F.when(row_exists, F.count_if("blocks")).otherwise(0)
    outcome = first_failure(
        {NOT_FOUND: row_exists, BLOCKED: blocking_rows == 0}, DELETED
    )
    return flagged_ids.groupBy("row_id").agg(
        outcome.alias("outcome"), blocking_rows.alias("blocking_rows")
    )
