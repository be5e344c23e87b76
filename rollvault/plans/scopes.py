"""Helpers for deriving account access scopes from roles, clearance levels, TA assignments and enrollments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import flag_matches
from rollvault.operators.partners import find_shared_groups
from rollvault.policy import TA
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize_all

# Composite join key shared by enrollments, grades and attendance marks.
ENROLLMENT_KEYS = ["student_id", "course_id"]

# The account's clearance must be at least the student's. If either is null, the student is filtered out.
CLEARED = "student_level <= clearance_level"

# Students can see their own grades only once published.
RELEASED = "is_published"


def accounts_with_role(tables: Tables, role: str, *columns: str) -> DataFrame:
    """Return ``user_id`` and ``columns`` for accounts whose role is exactly ``role``."""
    return tables["users"].where(F.col("role") == role).select("user_id", *columns)


def student_levels(tables: Tables, *columns: str) -> DataFrame:
    """Return ``student_id``, clearance (aliased as ``student_level``) and ``columns`` for all students."""
    return tables["student"].select(
        "student_id", F.col("clearance_level").alias("student_level"), *columns
    )


def cleared_students(tables: Tables, clearance: int | None) -> DataFrame:
    """Return the students visible at ``clearance``. A null clearance on either side excludes the student."""
    return tables["student"].where(F.col("clearance_level") <= F.lit(clearance))


def enrolled_pairs(tables: Tables) -> DataFrame:
    """Return the student-course pair of every enrollment, including duplicates."""
    return tables["enrollment"].select(ENROLLMENT_KEYS)


def ta_courses(tables: Tables) -> DataFrame:
    """Return ``user_id``, ``course_id`` and ``clearance_level`` for the distinct assignments of current TAs."""
    assignments = (
        tables["ta_course"]
        .select(F.col("ta_user_id").alias("user_id"), "course_id")
        .distinct()
    )
    return assignments.join(
        accounts_with_role(tables, TA, "clearance_level"), "user_id"
    )


def with_ta_scope(tables: Tables, readers: DataFrame) -> DataFrame:
    """Add ``in_scope``, which is false if the reader is a TA and the student is not in any of their courses."""
    readers, assignments = materialize_all(readers, ta_courses(tables))
    is_ta = F.col("role") == TA
    shared_courses = find_shared_groups(
        readers.where(is_ta), assignments, enrolled_pairs(tables), "course_id"
    )
    flagged = flag_matches(
        readers, shared_courses, ["user_id", "student_id"], "in_scope"
    )
    return flagged.withColumn("in_scope", ~is_ta | F.col("in_scope"))
