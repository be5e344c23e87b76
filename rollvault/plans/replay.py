"""Replay a batch of mixed commands so that each sees the effects of all earlier commands.

Commands are not executed sequentially. A command can only affect unrelated operation types through role
changes and row removals, so these are resolved first from the few commands that can affect them. They depend
on each other, but only through earlier commands, so fixed-point iteration converges to the unique consistent
history. The regular write plans then validate the remaining commands in bulk, against tables whose rows are
annotated with the ids of the commands that insert and remove them.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_failure
from rollvault.functions.crypto import Key
from rollvault.operators.edits import Edit
from rollvault.operators.joins import skew_join, matching, have_same_rows, union_all
from rollvault.operators.ordering import running
from rollvault.plans import grading, profiles, rosters
from rollvault.plans.commands import (
    ADDED_AT,
    DELETED,
    REMOVED_AT,
    Effects,
    admission_checks,
    filter_commands,
    find,
    is_applied,
)
from rollvault.plans.erasure import DELETIONS, get_blocking_keys, union_row_ids
from rollvault.plans.role_history import (
    BLOCK_SIZE,
    ROLE_OPERATIONS,
    RoleHistory,
    with_current_roles,
)
from rollvault.plans.scopes import ENROLLMENT_KEYS
from rollvault.plans.traces import redact_entries
from rollvault.session import run_concurrently
from rollvault.sources.schemas import FOREIGN_KEYS, RECORD_TABLES, Tables
from rollvault.sources.scratch import materialize

# Tables that commands insert rows into.
INSERT_TARGET_TABLES = ("enrollment", "attendance", "grades", "role_requests")

# Maps each table name to its deleted rows: ``row_id`` and the id of the delete command, ``deleted_by``.
Removals = Mapping[str, DataFrame]


def replay(
    tables: Tables,
    commands: DataFrame,
    key: Key,
    last_ids: Mapping[str, int],
    block_size: int = BLOCK_SIZE,
) -> Effects:
    """Apply materialized commands to all nine tables. New ids continue after ``last_ids``."""
    role_history = RoleHistory(tables, commands, last_ids["role_requests"], block_size)
    steps, removals, delete_outcomes = _resolve_roles_and_removals(
        tables, commands, role_history
    )

    temporal_tables = _with_removal_times(
        tables, removals, "student", "course", "instructor", "users"
    )
    bulk_df = commands.where(~F.col("operation").isin(*ROLE_OPERATIONS, *DELETIONS))
    bulk_df = materialize(with_current_roles(bulk_df, steps, temporal_tables["users"]))

    def apply_roster_commands() -> Effects:
        enroll_effects = rosters.enroll_students(
            temporal_tables, bulk_df, last_ids["enrollment"]
        )
        return enroll_effects.then(
            rosters.record_attendance_marks(
                enroll_effects.applied_to(temporal_tables),
                bulk_df,
                last_ids["attendance"],
            )
        )

    def apply_grade_commands() -> Effects:
        grade_effects = grading.enter_grades(
            temporal_tables, bulk_df, key, last_ids["grades"]
        )
        updated_tables = _with_removal_times(
            grade_effects.applied_to(temporal_tables), removals, "grades"
        )
        return grade_effects.then(
            grading.publish_grades(updated_tables, bulk_df).unless_idle()
        )

    def apply_account_commands() -> Effects:
        edit_effects = profiles.edit_profiles(
            temporal_tables, bulk_df, "edit_student", "edit_own_profile"
        ).unless_idle()
        return edit_effects.then(
            role_history.effects(edit_effects.applied_to(temporal_tables), steps)
        )

    results = run_concurrently(
        commands.sparkSession,
        [apply_roster_commands, apply_grade_commands, apply_account_commands],
    )
    return _apply_removals(
        tables, reduce(Effects.then, results, Effects(delete_outcomes)), removals
    )


def _apply_removals(tables: Tables, effects: Effects, removals: Removals) -> Effects:
    """Apply removals to existing and inserted rows. Edits never change the keys that determine removal."""
    temporal_tables = _with_removal_times(
        replace(effects, edited={}).applied_to(tables), removals, *RECORD_TABLES
    )
    is_removed = F.col(REMOVED_AT).isNotNull()
    rows_to_remove = {
        name: temporal_tables[name]
        .where(is_removed)
        .withColumnRenamed(table.id_column, "row_id")
        for name, table in RECORD_TABLES.items()
    }
    removed_ids = materialize(union_row_ids(rows_to_remove))
    affected_tables = [
        name for (name,) in removed_ids.select("table_name").distinct().collect()
    ]
    if not affected_tables:
        return effects
    removed_by_table = {
        name: removed_ids.where(F.col("table_name") == name) for name in affected_tables
    }
    keys = {
        name: df.select("row_id").toDF(RECORD_TABLES[name].id_column)
        for name, df in removed_by_table.items()
    }
    all_effects = effects.then(
        Effects(
            effects.outcomes, edited={name: [Edit(ids)] for name, ids in keys.items()}
        )
    )
    return replace(
        all_effects,
        outcomes=redact_entries(effects.outcomes, removed_by_table),
        removed=removed_by_table,
    )


def _with_removal_times(
    tables: Tables, removals: Removals, *table_names: str
) -> Tables:
    """Return all tables, adding ``REMOVED_AT`` to ``table_names`` for both direct and cascading deletes."""
    temporal_tables = {}
    for name in table_names:
        df = tables[name]
        if REMOVED_AT in df.columns:
            continue
        cascade_parents = {
            key.column: key.parent
            for key in FOREIGN_KEYS
            if key.child == name and key.cascades
        }
        df = df.withColumn(REMOVED_AT, F.lit(None).cast("bigint"))
        for column, table in (
            cascade_parents | {RECORD_TABLES[name].id_column: name}
        ).items():
            if table in removals:
                df = df.join(
                    removals[table].withColumnRenamed("row_id", column), column, "left"
                )
                df = df.withColumn(REMOVED_AT, F.least(REMOVED_AT, "deleted_by")).drop(
                    "deleted_by"
                )
        temporal_tables[name] = df
    return ChainMap(temporal_tables, tables)


def _resolve_roles_and_removals(
    tables: Tables, commands: DataFrame, role_history: RoleHistory
) -> tuple[DataFrame, Removals, DataFrame]:
    """Return the role command steps, the removals, and the delete command outcomes.

    Alternates between computing role changes and removals until the removals converge.
    """
    relevant_commands = materialize(_filter_commands_affecting_removals(commands))
    removals = {}
    while True:
        prev_removals = dict(removals)
        temporal_tables = _with_removal_times(
            tables, removals, "users", "role_requests"
        )
        steps = role_history.settle(temporal_tables)
        commands_with_roles = materialize(
            with_current_roles(relevant_commands, steps, temporal_tables["users"])
        )
        attempts = {}
        for operation, table in DELETIONS.items():
            attempts[table] = _validate_deletions(
                tables, commands_with_roles, operation, removals
            )
            deletes_by_row = (
                attempts[table].where(F.col("outcome") == DELETED).groupBy("row_id")
            )
            removals[table] = materialize(
                deletes_by_row.agg(F.min("cmd_id").alias("deleted_by"))
            )
        if prev_removals and have_same_rows(
            union_all(prev_removals.values()), union_all(removals.values())
        ):
            break

    validated_df = union_all(
        df.join(removals[table], "row_id", "left") for table, df in attempts.items()
    )
    already_deleted = F.col("outcome").isin(DELETED, "blocked") & (
        F.col("cmd_id") > F.col("deleted_by")
    )
    outcome = F.when(already_deleted, "not_found").otherwise(F.col("outcome"))
    return steps, removals, validated_df.withColumn("outcome", outcome)


def _filter_commands_affecting_removals(commands: DataFrame) -> DataFrame:
    """Select deletes, attendance marks that could block deleting their author, and enrollments (needed for marks)."""
    operation = F.col("operation")
    target_users = filter_commands(commands, "delete_user").select(
        F.col("user_id").alias("actor_user_id")
    )
    marks = matching(
        commands.where(operation == "record_attendance"), target_users, "actor_user_id"
    )
    return commands.where(operation.isin("enroll_student", *DELETIONS)).unionByName(
        marks
    )


def _with_new_marks(tables: Tables, commands: DataFrame, removals: Removals) -> Tables:
    """Append the attendance marks recorded by ``commands``. They need no ids to block deleting their author."""

    def select_accepted(df: DataFrame, *columns: str) -> DataFrame:
        return df.where(is_applied()).select(
            *ENROLLMENT_KEYS, *columns, F.col("cmd_id").alias(ADDED_AT)
        )

    temporal_tables = _with_removal_times(tables, removals, "student", "course")
    enrollment = union_all(
        [
            tables["enrollment"],
            select_accepted(rosters.validate_enrollments(temporal_tables, commands)),
        ]
    )
    marks = rosters.validate_attendance_commands(
        ChainMap({"enrollment": enrollment}, temporal_tables), commands
    )
    marks = select_accepted(
        marks.withColumnRenamed("actor_user_id", "recorded_by_user_id"),
        "recorded_by_user_id",
    )
    return ChainMap({"attendance": union_all([tables["attendance"], marks])}, tables)


def _validate_deletions(
    tables: Tables, commands: DataFrame, operation: str, removals: Removals
) -> DataFrame:
    """Validate the commands of one delete operation, ignoring earlier deletes of the same row."""
    table = DELETIONS[operation]
    id_column = RECORD_TABLES[table].id_column
    attempts = filter_commands(commands, operation).withColumn(
        "row_id", F.col(id_column)
    )
    checks = admission_checks(operation) | {"not_found": F.col("found")}
    if blocking_keys := get_blocking_keys(table):
        updated_tables = (
            _with_new_marks(tables, commands, removals) if table == "users" else tables
        )
        updated_tables = _with_removal_times(
            updated_tables, removals, *(key.child for key in blocking_keys)
        )
        child_df = union_all(
            updated_tables[key.child].withColumn("row_id", F.col(key.column))
            for key in blocking_keys
        )
        attempts = _with_blocked(attempts, matching(child_df, attempts, "row_id"))
        checks["blocked"] = ~F.col("blocked").eqNullSafe(True)
    attempts = find(attempts, tables[table], id_column, "found")
    return attempts.withColumn("outcome", first_failure(checks, DELETED))


def _with_blocked(attempts: DataFrame, child_df: DataFrame) -> DataFrame:
    """Flag each delete attempt as ``blocked`` if a row in ``child_df`` references its target at that time."""
    is_removed = F.col(REMOVED_AT).isNotNull()
    if ADDED_AT not in child_df.columns:
        references = child_df.groupBy("row_id").agg(
            F.bool_and(is_removed).alias("freed"), F.max(REMOVED_AT).alias("at")
        )
        return skew_join(attempts, references, "row_id").withColumn(
            "blocked", F.expr("NOT freed OR cmd_id < at")
        )

    # Child rows are both inserted and removed, so keep a running reference count in command order.
    # Existing rows have a null command id and sort first.
    events = F.stack(
        F.lit(2), ADDED_AT, F.lit(1), REMOVED_AT, -is_removed.cast("int")
    ).alias("cmd_id", "step")
    deltas = (
        child_df.select("row_id", events)
        .groupBy("row_id", "cmd_id")
        .agg(F.sum("step").alias("change"))
    )
    timeline = materialize(union_all([attempts, deltas]))
    reference_counts = running(
        timeline, ["row_id"], ["cmd_id"], totals={"holders": F.col("change")}
    )
    return reference_counts.where(F.col("operation").isNotNull()).withColumn(
        "blocked", F.col("holders") > 0
    )
