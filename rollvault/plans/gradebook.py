"""Reports on stored grades and on the commands that enter and withdraw them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import any_of, first_failure
from rollvault.functions.crypto import Key
from rollvault.operators.joins import flag_matches, last_row
from rollvault.operators.ordering import count_between, running
from rollvault.plans.calls import get_calls
from rollvault.plans.commands import filter_commands, is_applied
from rollvault.plans.grading import validate_publish_commands
from rollvault.plans.scopes import ENROLLMENT_KEYS, accounts_with_role
from rollvault.policy import INSTRUCTOR, STUDENT
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

ENTRY_ORDER = ["date_entered", "grade_id"]


def reconcile_enrollments_and_grades(tables: Tables) -> DataFrame:
    """Return the ``pair_state`` of every student-course pair that has an enrollment or a grade."""
    enrolled = (
        tables["enrollment"]
        .select(ENROLLMENT_KEYS)
        .distinct()
        .withColumn("enrolled", F.lit(True))
    )
    latest = last_row(ENTRY_ORDER, "is_published").alias("latest")
    graded = (
        tables["grades"]
        .groupBy(ENROLLMENT_KEYS)
        .agg(F.count("*").alias("grade_count"), latest)
    )
    state = first_failure(
        {
            "not_enrolled": F.col("enrolled"),
            "ungraded": F.col("latest").isNotNull(),
            "unpublished": F.col("latest.is_published"),
        },
        otherwise="published",
    )
    pairs = enrolled.join(graded, ENROLLMENT_KEYS, "full").fillna(0, ["grade_count"])
    return pairs.select(
        *ENROLLMENT_KEYS,
        "grade_count",
        F.col("latest.grade_id").alias("latest_grade_id"),
        state.alias("pair_state"),
    )


def build_revision_history(grades: DataFrame, key: Key) -> DataFrame:
    """Build an SCD Type 2 grade history per student and course, with revision numbers and validity intervals."""
    revisions = running(
        grades.select(*ENROLLMENT_KEYS, *ENTRY_ORDER, "grade_value_encrypted"),
        ENROLLMENT_KEYS,
        ENTRY_ORDER,
        totals={"earlier_entries": F.lit(1)},
        previous={"replaced": F.struct("grade_value_encrypted")},
        following={"valid_to": F.col("date_entered")},
    )
    return revisions.select(
        "grade_id",
        *ENROLLMENT_KEYS,
        (F.col("earlier_entries") + 1).cast("int").alias("revision"),
        key.decrypt_grade().alias("grade"),
        key.decrypt_grade("replaced.grade_value_encrypted").alias("previous_grade"),
        F.col("date_entered").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def find_grading_conflicts(tables: Tables, commands: DataFrame) -> DataFrame:
    """Find instructors' grade entries for themselves, a course they do not teach, or an unenrolled student."""
    entries = filter_commands(commands, "insert_grade").where(
        F.col("actor_role") == INSTRUCTOR
    )
    entries = entries.join(tables["student"], "student_id", "left_semi")
    entries = entries.join(
        tables["course"].select("course_id", "instructor_id"), "course_id"
    )
    entries = flag_matches(entries, tables["enrollment"], ENROLLMENT_KEYS, "enrolled")
    flags = {
        "own_record": F.col("actor_student_id").eqNullSafe(F.col("student_id")),
        "foreign_course": ~(
            F.col("actor_instructor_id") == F.col("instructor_id")
        ).eqNullSafe(True),
        "not_enrolled": ~F.col("enrolled"),
    }
    flagged = entries.withColumns(flags).where(any_of(map(F.col, flags)))
    return flagged.select("cmd_id", "actor_user_id", *ENROLLMENT_KEYS, *flags)


def _find_withdrawals(tables: Tables, commands: DataFrame) -> DataFrame:
    """Find commands that withdraw a published grade, along with the time the grade became visible."""
    grade_columns = ["student_id", "is_published", "published_date"]
    accepted = validate_publish_commands(tables, commands, *grade_columns).where(
        is_applied()
    )
    accepted = materialize(
        accepted.select("cmd_id", "grade_id", "publish", "received_at", *grade_columns)
    )
    states = running(
        accepted, ["grade_id"], ["cmd_id"], previous={"was_published": F.col("publish")}
    )
    transitions = states.where(
        F.col("publish") != F.coalesce("was_published", "is_published")
    )
    transitions = running(
        transitions,
        ["grade_id"],
        ["cmd_id"],
        previous={"switched_on_at": F.col("received_at")},
    )
    return transitions.where(~F.col("publish")).select(
        "cmd_id",
        "grade_id",
        "student_id",
        F.coalesce("switched_on_at", "published_date").alias("visible_from"),
        F.col("received_at").alias("withdrawn_at"),
    )


def count_retracted_grade_views(tables: Tables, commands: DataFrame) -> DataFrame:
    """For each withdrawal, count the student's ``view_grades`` calls while the grade was visible."""
    student_accounts = accounts_with_role(tables, STUDENT, "student_id")
    views = get_calls(tables, "view_grades", "called_at").join(
        student_accounts, "user_id"
    )
    return count_between(
        spans=_find_withdrawals(tables, commands),
        events=views.select("student_id", "called_at"),
        start=F.col("visible_from"),
        end=F.col("withdrawn_at"),
        name="view_count",
    )
