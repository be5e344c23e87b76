"""Build extracts of the records each account is authorized to see as its own, for all accounts at once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_match
from rollvault.functions.crypto import Key
from rollvault.operators.joins import last_row, skew_join
from rollvault.plans.reads import GRADE_COLUMNS, MARK_COLUMNS, PROFILE_DETAILS
from rollvault.plans.scopes import (
    CLEARED,
    ENROLLMENT_KEYS,
    RELEASED,
    accounts_with_role,
    student_levels,
    ta_courses,
)
from rollvault.policy import (
    GUEST,
    INSTRUCTOR,
    READ_PERMISSIONS,
    ROLES,
    STUDENT,
    DEFAULT_CLEARANCE,
)
from rollvault.sources.schemas import Tables


def find_unlinked_students(tables: Tables) -> DataFrame:
    """Find student accounts that get no extract because they are not linked to a student record."""
    unlinked = accounts_with_role(tables, STUDENT, "student_id").where(
        F.col("student_id").isNull()
    )
    return unlinked.select("user_id", F.lit("not_linked").alias("outcome"))


def transcripts(tables: Tables, key: Key, *leading_sort_keys: Column) -> DataFrame:
    """Return each student account's published grades by descending id, decrypted after the last shuffle.

    Rows are sorted first by ``leading_sort_keys``, which are expressions over ``student_id``, then by account.
    """
    return (
        tables["grades"]
        .where(RELEASED)
        .join(accounts_with_role(tables, STUDENT, "student_id"), "student_id")
        .orderBy(*leading_sort_keys, "user_id", F.desc("grade_id"))
        .withColumn("grade", key.decrypt_grade())
        .select("user_id", *GRADE_COLUMNS)
        .drop("is_published")
    )


def attendance_extracts(tables: Tables) -> DataFrame:
    """Return the attendance marks visible to each TA and student account, by descending id."""
    marks = tables["attendance"]
    students = student_levels(tables)
    ta_marks = (
        marks.join(students, "student_id")
        .join(ta_courses(tables), "course_id")
        .where(CLEARED)
    )
    student_accounts = accounts_with_role(
        tables, STUDENT, "student_id", "clearance_level"
    )
    student_marks = skew_join(
        marks,
        student_accounts.join(students, "student_id").where(CLEARED),
        "student_id",
        "inner",
    )

    columns = ["user_id", *MARK_COLUMNS]
    extracts = ta_marks.select(columns).union(student_marks.select(columns))
    return extracts.orderBy("user_id", F.desc("attendance_id"))


def build_own_profiles(tables: Tables) -> DataFrame:
    """Return each account's view of its own profile, with its ``profile_source``."""
    role = F.col("role")
    source = first_match(
        {
            "account": role.isin(*READ_PERMISSIONS["account_profile"]),
            "context": role == INSTRUCTOR,
            "guest": role == GUEST,
            "not_linked": F.col("student_id").isNull(),
            "student": F.expr(CLEARED),
        },
        otherwise="none",
    )
    details = {
        name: F.when(source == "student", F.col(f"student.{name}"))
        for name in PROFILE_DETAILS
    }
    for name in ("full_name", "email"):
        details[name] = details[name].when(
            source == "account", F.col(f"account.{name}")
        )
    clearance = F.when(role == GUEST, DEFAULT_CLEARANCE[GUEST]).otherwise(
        F.col("clearance_level")
    )

    accounts = tables["users"].where(role.isin(*ROLES)).alias("account")
    students = student_levels(tables, *PROFILE_DETAILS).alias("student")
    return accounts.join(students, "student_id", "left").select(
        "user_id",
        "role",
        clearance.alias("clearance_level"),
        source.alias("profile_source"),
        *[value.alias(name) for name, value in details.items()],
    )


def build_instructor_rosters(tables: Tables, key: Key) -> DataFrame:
    """Return each instructor account's course rosters, filtered by clearance, with attendance and latest grade."""
    attendance_counts = F.count("*").alias("marks"), F.count_if("status").alias(
        "present_marks"
    )
    latest_grade = last_row(
        ["date_entered", "grade_id"], "grade_value_encrypted", "is_published"
    ).alias("latest")
    instructors = accounts_with_role(
        tables, INSTRUCTOR, "instructor_id", "clearance_level"
    )
    return (
        tables["enrollment"]
        .select(ENROLLMENT_KEYS)
        .distinct()
        # All three inputs are already partitioned by the join keys, so these two joins need no further shuffle.
        .join(
            tables["attendance"].groupBy(ENROLLMENT_KEYS).agg(*attendance_counts),
            ENROLLMENT_KEYS,
            "left",
        )
        .join(
            tables["grades"].groupBy(ENROLLMENT_KEYS).agg(latest_grade),
            ENROLLMENT_KEYS,
            "left",
        )
        .join(student_levels(tables, "full_name"), "student_id")
        .join(tables["course"].join(instructors, "instructor_id"), "course_id")
        .where(CLEARED)
        .fillna(0, ["marks", "present_marks"])
        .select(
            "user_id",
            "course_id",
            "student_id",
            "full_name",
            "marks",
            "present_marks",
            key.decrypt_grade("latest.grade_value_encrypted").alias("latest_grade"),
            "latest.is_published",
        )
    )
