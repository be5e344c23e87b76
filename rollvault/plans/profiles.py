"""Profile updates, their change history, and default values for empty staff profiles."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import all_of, any_of, first_failure, translate
from rollvault.operators.edits import Edit
from rollvault.operators.joins import union_all
from rollvault.operators.ordering import running
from rollvault.plans.commands import (
    Effects,
    admission_checks,
    filter_commands,
    find,
    is_applied,
    get_latest_writes,
)
from rollvault.policy import ADMIN, INSTRUCTOR, STUDENT, TA
from rollvault.sources.schemas import NAME_WIDTH, RECORD_TABLES, Tables
from rollvault.sources.scratch import materialize

CONTACT_COLUMNS = ("full_name", "email")
STUDENT_TEXT_COLUMNS = (*CONTACT_COLUMNS, "department")

# Maps each role to the table that stores its profiles.
PROFILE_TABLES = {
    STUDENT: "student",
    INSTRUCTOR: "instructor",
    ADMIN: "users",
    TA: "users",
}

# Default values for staff accounts whose profile has not been filled in.
PROFILE_DEFAULTS = {
    "full_name": {
        ADMIN: "Administrator",
        TA: "Teaching Assistant",
        INSTRUCTOR: "Instructor",
    },
    "email": {
        ADMIN: "admin@uni.edu",
        TA: "ta@uni.edu",
        INSTRUCTOR: "instructor@uni.edu",
    },
}


class _EditableColumnGroup(NamedTuple):
    """Columns of one table that are always updated together, and the operations that update them."""

    table: str
    columns: tuple[str, ...]
    operations: tuple[str, ...]


_EDITABLE_COLUMN_GROUPS = (
    _EditableColumnGroup(
        "student", STUDENT_TEXT_COLUMNS, ("edit_student", "edit_own_profile")
    ),
    _EditableColumnGroup("student", ("dob",), ("edit_own_profile",)),
    _EditableColumnGroup("instructor", CONTACT_COLUMNS, ("edit_own_profile",)),
    _EditableColumnGroup("users", CONTACT_COLUMNS, ("edit_own_profile",)),
)


def _has_valid_lengths(columns: Sequence[str]) -> Column:
    return all_of(F.length(name).between(1, NAME_WIDTH) for name in columns)


def judge_student_edits(
    tables: Tables, commands: DataFrame, *student_columns: Column
) -> DataFrame:
    """Validate ``edit_student`` commands. Administrators may edit any record, students only their own."""
    edits = filter_commands(commands, "edit_student")
    edits = find(
        edits, tables["student"], "student_id", "student_found", *student_columns
    )
    checks = admission_checks("edit_student") | {
        "not_owner": (F.col("actor_role") != STUDENT)
        | (F.col("actor_student_id") == F.col("student_id")),
        "student_not_found": F.col("student_found"),
    }
    checks["bad_payload"] &= _has_valid_lengths(STUDENT_TEXT_COLUMNS)
    target_columns = {"table_name": F.lit("student"), "record_id": F.col("student_id")}
    return edits.withColumns({"outcome": first_failure(checks), **target_columns})


def judge_own_edits(tables: Tables, commands: DataFrame) -> DataFrame:
    """Validate ``edit_own_profile`` commands and resolve each target record from the actor's role."""
    target_table = F.col("table_name")
    edits = filter_commands(commands, "edit_own_profile").withColumn(
        "table_name", translate("actor_role", PROFILE_TABLES)
    )
    for name in ("student", "instructor"):
        edits = edits.withColumn(
            f"{name}_id", F.when(target_table == name, F.col(f"actor_{name}_id"))
        )
        edits = find(edits, tables[name], f"{name}_id", f"{name}_found")
    checks = admission_checks("edit_own_profile") | {
        "not_linked": (target_table == "users")
        | F.col("student_found")
        | F.col("instructor_found")
    }
    is_valid_department = F.col("department").isNull() | _has_valid_lengths(
        ["department"]
    )
    checks["bad_payload"] &= _has_valid_lengths(CONTACT_COLUMNS) & is_valid_department
    record_id = F.coalesce("student_id", "instructor_id", "actor_user_id")
    return edits.withColumns({"outcome": first_failure(checks), "record_id": record_id})


def edit_profiles(tables: Tables, commands: DataFrame, *operations: str) -> Effects:
    """Apply ``edit_student`` and/or ``edit_own_profile`` commands, using last-write-wins per column.

    When a student edits their own profile, an omitted birth date or department is set to null.
    """
    validators = {
        "edit_student": judge_student_edits,
        "edit_own_profile": judge_own_edits,
    }
    outcomes = materialize(
        union_all(validators[operation](tables, commands) for operation in operations)
    )
    edits_by_table: dict[str, list[Edit]] = {}
    for table, columns, group_operations in _EDITABLE_COLUMN_GROUPS:
        if set(group_operations).isdisjoint(operations):
            continue
        key = F.col("record_id").alias(RECORD_TABLES[table].id_column)
        group_filter = (F.col("table_name") == table) & F.col("operation").isin(
            *group_operations
        )
        updates = get_latest_writes(
            tables, outcomes, group_filter, "record_id", *columns
        )
        edits_by_table.setdefault(table, []).append(Edit(updates.select(key, *columns)))
    return Effects(outcomes, edited=edits_by_table)


def build_change_history(tables: Tables, commands: DataFrame) -> DataFrame:
    """Return one row per field changed by each accepted ``edit_student`` command."""
    text_values = F.struct(*STUDENT_TEXT_COLUMNS)
    edits = judge_student_edits(tables, commands, text_values.alias("stored")).where(
        is_applied()
    )
    edits = edits.select(
        "cmd_id",
        "student_id",
        "actor_user_id",
        "received_at",
        "stored",
        text_values.alias("new"),
    )
    edits = running(
        materialize(edits),
        ["student_id"],
        ["cmd_id"],
        previous={"earlier": F.col("new")},
    )
    old = F.coalesce("earlier", "stored")
    new = F.col("new")
    fields = [
        F.struct(
            F.lit(name).alias("column_name"),
            old[name].alias("old_value"),
            new[name].alias("new_value"),
        )
        for name in STUDENT_TEXT_COLUMNS
    ]
    changes = edits.select(
        "*", F.col("received_at").alias("changed_at"), F.inline(F.array(*fields))
    )
    return changes.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        "cmd_id",
        "column_name",
        "student_id",
        "actor_user_id",
        "changed_at",
        "old_value",
        "new_value",
    )


def backfill_defaults(users: DataFrame) -> DataFrame:
    """Add missing profile columns, fill nulls with role defaults, and flag updated rows as ``changed``."""
    defaults = {
        name: translate("role", by_role) for name, by_role in PROFILE_DEFAULTS.items()
    }
    needs_backfill = any_of(
        F.col(name).isNull() & default.isNotNull() for name, default in defaults.items()
    )
    filled_columns = {
        name: F.coalesce(name, default) for name, default in defaults.items()
    }
    return (
        RECORD_TABLES["users"]
        .conform(users)
        .withColumn("changed", needs_backfill)
        .withColumns(filled_columns)
    )
