"""Entering and publishing grades."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_failure
from rollvault.functions.crypto import Key
from rollvault.operators.edits import Edit
from rollvault.operators.joins import last_row
from rollvault.plans.commands import (
    Effects,
    admission_checks,
    assign_ids,
    filter_commands,
    find,
    build_insert_effects,
    get_latest_writes,
)
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize


def validate_grade_entries(tables: Tables, commands: DataFrame) -> DataFrame:
    """Validate ``insert_grade`` commands that were parsed with an encryption key.

    The actor needs at least the student's clearance. Enrollment and course ownership are not checked.
    """
    entries = filter_commands(commands, "insert_grade")
    entries = find(
        entries, tables["student"], "student_id", "student_found", "clearance_level"
    )
    entries = find(entries, tables["course"], "course_id", "course_found")
    checks = admission_checks("insert_grade") | {
        "grade_overflow": F.col("grade_value_encrypted").isNotNull(),
        "student_not_found": F.col("student_found")
        & F.col("clearance_level").isNotNull(),
        "course_not_found": F.col("course_found"),
        "insufficient_clearance": F.col("actor_clearance") >= F.col("clearance_level"),
    }
    return entries.withColumn("outcome", first_failure(checks))


def enter_grades(
    tables: Tables, commands: DataFrame, key: Key, last_id: int
) -> Effects:
    """Append an encrypted, unpublished grade for each accepted entry."""
    return build_insert_effects(
        "grades",
        assign_ids(validate_grade_entries(tables, commands), last_id),
        grade_id=F.col("record_id"),
        student_id_encrypted=key.encrypt(F.col("student_id")),
        student_id=F.col("student_id"),
        course_id=F.col("course_id"),
        grade_value_encrypted=F.col("grade_value_encrypted"),
        is_published=F.lit(False),
        date_entered=F.col("received_at"),
        published_date=F.lit(None).cast("timestamp_ntz"),
    )


def validate_publish_commands(
    tables: Tables, commands: DataFrame, *grade_columns: str
) -> DataFrame:
    """Validate ``publish_grade`` commands. Any staff member may publish or withdraw any existing grade."""
    requests = filter_commands(commands, "publish_grade")
    requests = find(
        requests, tables["grades"], "grade_id", "grade_found", *grade_columns
    )
    checks = admission_checks("publish_grade") | {
        "grade_not_found": F.col("grade_found")
    }
    return requests.withColumn("outcome", first_failure(checks))


def _publication_state_columns(command: Column) -> list[Column]:
    """Return ``is_published`` and ``published_date`` for a command. The date is null for a withdrawal."""
    published_date = F.when(command["publish"], command["received_at"])
    return [
        command["publish"].alias("is_published"),
        published_date.alias("published_date"),
    ]


def publication_updates(tables: Tables, outcomes: DataFrame) -> DataFrame:
    """Return each grade's state from its latest accepted command, unless a previous run applied a newer one."""
    is_publish_command = F.col("operation") == "publish_grade"
    latest = get_latest_writes(
        tables, outcomes, is_publish_command, "grade_id", "publish", "received_at"
    )
    return latest.select(
        "grade_id",
        "cmd_id",
        *_publication_state_columns(F.struct("publish", "received_at")),
    )


def get_publication_states(accepted: DataFrame) -> DataFrame:
    """Return the latest publication state and the command count for each grade in ``accepted``."""
    latest = last_row(["cmd_id"], "publish", "received_at")
    return (
        accepted.dropna(subset="grade_id")
        .groupBy("grade_id")
        .agg(
            *_publication_state_columns(latest),
            latest["cmd_id"].alias("last_cmd_id"),
            F.count("*").alias("accepted_commands"),
        )
    )


def publish_grades(tables: Tables, commands: DataFrame) -> Effects:
    """Update each grade's publication state from its latest accepted command."""
    outcomes = materialize(validate_publish_commands(tables, commands))
    return Effects(
        outcomes,
        edited={"grades": [Edit(publication_updates(tables, outcomes).drop("cmd_id"))]},
    )
