"""Student enrollment and attendance recording."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import all_of, first_failure
from rollvault.operators.joins import skew_join
from rollvault.plans.commands import (
    Effects,
    admission_checks,
    assign_ids,
    filter_commands,
    find,
    find_by_composite_key,
    build_insert_effects,
)
from rollvault.plans.scopes import ENROLLMENT_KEYS
from rollvault.policy import TA
from rollvault.sources.schemas import Tables


def _lookup_student_and_course(tables: Tables, commands: DataFrame) -> DataFrame:
    """Add ``student_found``, ``course_found`` and ``enrolled`` flags for each command's student and course."""
    commands = find(commands, tables["student"], "student_id", "student_found")
    commands = find(commands, tables["course"], "course_id", "course_found")
    return find_by_composite_key(
        commands, tables["enrollment"], ENROLLMENT_KEYS, "enrolled"
    )


def validate_enrollments(tables: Tables, commands: DataFrame) -> DataFrame:
    """Validate ``enroll_student`` commands, accepting only the first valid one per new student-course pair."""
    requests = _lookup_student_and_course(
        tables, filter_commands(commands, "enroll_student")
    )
    checks = admission_checks("enroll_student") | {
        "student_not_found": F.col("student_found"),
        "course_not_found": F.col("course_found"),
    }
    first_valid_id = F.min(F.when(all_of(checks.values()), F.col("cmd_id")))
    requests = skew_join(
        requests,
        requests.groupBy(ENROLLMENT_KEYS).agg(first_valid_id.alias("first_cmd_id")),
        ENROLLMENT_KEYS,
    )
    is_new = ~F.col("enrolled") & (F.col("cmd_id") == F.col("first_cmd_id"))
    return requests.withColumn(
        "outcome", first_failure(checks | {"already_enrolled": is_new})
    )


def enroll_students(tables: Tables, commands: DataFrame, last_id: int) -> Effects:
    """Append an enrollment for each accepted command, using ``received_at`` as the enrollment date."""
    return build_insert_effects(
        "enrollment",
        assign_ids(validate_enrollments(tables, commands), last_id),
        enrollment_id=F.col("record_id"),
        student_id=F.col("student_id"),
        course_id=F.col("course_id"),
        enroll_date=F.col("received_at"),
    )


def check_attendance_rules(
    tables: Tables, marks: DataFrame, initial_checks: Mapping[str, Column]
) -> DataFrame:
    """Validate attendance marks and add an ``outcome`` column. ``marks`` must include the actor columns.

    The student must be enrolled, and a TA must be assigned to the course. Clearance is not checked.
    """
    assignments = tables["ta_course"].withColumnRenamed("ta_user_id", "actor_user_id")
    marks = _lookup_student_and_course(tables, marks)
    marks = find_by_composite_key(
        marks, assignments, ["actor_user_id", "course_id"], "assigned"
    )
    checks = {
        **initial_checks,
        "student_not_found": F.col("student_found"),
        "course_not_found": F.col("course_found"),
        "ta_not_assigned": (F.col("actor_role") != TA) | F.col("assigned"),
        "not_enrolled": F.col("enrolled"),
    }
    return marks.withColumn("outcome", first_failure(checks))


def validate_attendance_commands(tables: Tables, commands: DataFrame) -> DataFrame:
    """Validate ``record_attendance`` commands."""
    return check_attendance_rules(
        tables,
        filter_commands(commands, "record_attendance"),
        admission_checks("record_attendance"),
    )


def record_attendance_marks(
    tables: Tables, commands: DataFrame, last_id: int
) -> Effects:
    """Append an attendance mark for each accepted command, with the actor as ``recorded_by_user_id``."""
    return build_insert_effects(
        "attendance",
        assign_ids(validate_attendance_commands(tables, commands), last_id),
        attendance_id=F.col("record_id"),
        student_id=F.col("student_id"),
        course_id=F.col("course_id"),
        status=F.col("status"),
        date_recorded=F.col("received_at"),
        recorded_by_user_id=F.col("actor_user_id"),
    )
