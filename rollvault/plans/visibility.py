"""Data visibility metrics. Counts use pre-aggregated totals to avoid joining readers to individual records."""

from collections import ChainMap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join, union_all
from rollvault.operators.partners import count_partners, count_exclusive_partners
from rollvault.plans.calls import get_calls, named_student
from rollvault.plans.scopes import (
    CLEARED,
    ENROLLMENT_KEYS,
    RELEASED,
    accounts_with_role,
    enrolled_pairs,
    student_levels,
    ta_courses,
    with_ta_scope,
)
from rollvault.plans.visible_marks import aggregate_marks_by_student_course
from rollvault.policy import PENDING, ROLES, STAFF_ROLES, STUDENT, TA
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

PROFILES, MARKS, GRADES = ACCESS_COUNTS = (
    "profiles_visible",
    "marks_visible",
    "grades_visible",
)


def _sum_columns(*columns: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]


def _cumulative_sums(df: DataFrame, level_order: Column, *columns: str) -> DataFrame:
    """Compute cumulative sums of ``columns`` over clearance levels per staff role, ordered by ``level_order``.

    Rows with a null role count toward both staff roles. The window processes at most two rows per clearance level.
    """
    roles = F.when(F.col("role").isNull(), F.lit(list(STAFF_ROLES))).otherwise(
        F.array("role")
    )
    cumulative_window = Window.partitionBy("role").orderBy(level_order)
    return (
        df.dropna(subset="clearance_level")
        .groupBy("role", "clearance_level")
        .agg(*_sum_columns(*columns))
        .withColumn("role", F.explode(roles))
        .withColumns({name: F.sum(name).over(cumulative_window) for name in columns})
        .distinct()
    )


def _profile_counts(tables: Tables) -> DataFrame:
    return student_levels(tables).withColumn(PROFILES, F.lit(1))


def _staff_access(tables: Tables, marks: DataFrame) -> DataFrame:
    """Count the rows visible to staff: all profiles and marks within the account's clearance, and all grades."""
    staff = (
        tables["users"]
        .where(F.col("role").isin(*STAFF_ROLES))
        .select("user_id", "role", "clearance_level")
    )
    counts = union_all([_profile_counts(tables), marks]).withColumnRenamed(
        "student_level", "clearance_level"
    )
    by_clearance = _cumulative_sums(
        union_all([staff, counts]), F.asc("clearance_level"), PROFILES, MARKS
    )
    grade_count = tables["grades"].agg(F.count("*")).scalar()
    return skew_join(staff, by_clearance, ["role", "clearance_level"]).withColumn(
        GRADES, grade_count
    )


def _ta_access(tables: Tables, marks: DataFrame) -> DataFrame:
    """Count the rows visible to TAs: profiles and marks in the account's courses, within its clearance."""
    assignments = ta_courses(tables)
    marks_by_course = marks.groupBy("course_id", "student_level").agg(
        *_sum_columns(MARKS)
    )
    students = enrolled_pairs(tables).join(student_levels(tables), "student_id")
    profiles = (
        count_partners(assignments, students, "course_id")
        .withColumnRenamed("partners", PROFILES)
        .join(accounts_with_role(tables, TA, "clearance_level"), "user_id")
    )
    return union_all([assignments.join(marks_by_course, "course_id"), profiles]).where(
        CLEARED
    )


def _student_access(tables: Tables, marks: DataFrame) -> DataFrame:
    """Count the rows visible to students: their own profile and marks, if within clearance, and published grades."""
    grades = (
        tables["grades"].where(RELEASED).select("student_id", F.lit(1).alias(GRADES))
    )
    by_student = (
        union_all([_profile_counts(tables), marks, grades])
        .groupBy("student_id")
        .agg(
            F.max("student_level").alias("student_level"), *_sum_columns(*ACCESS_COUNTS)
        )
    )
    student_accounts = accounts_with_role(
        tables, STUDENT, "student_id", "clearance_level"
    )
    masked_counts = {
        name: F.when(F.expr(CLEARED), F.col(name)) for name in (PROFILES, MARKS)
    }
    return skew_join(student_accounts, by_student, "student_id").withColumns(
        masked_counts
    )


def access_review(tables: Tables) -> DataFrame:
    """Count the student profiles, marks and grades each account can read. Clearance does not apply to grades."""
    marks = materialize(
        aggregate_marks_by_student_course(tables).select(
            *ENROLLMENT_KEYS, "student_level", F.col("row_count").alias(MARKS)
        )
    )
    access_dfs = [
        count_access(tables, marks)
        for count_access in (_staff_access, _ta_access, _student_access)
    ]
    return (
        union_all([tables["users"].select("user_id", "role"), *access_dfs])
        .groupBy("user_id")
        .agg(F.max("role").alias("role"), *_sum_columns(*ACCESS_COUNTS))
        .fillna(0, list(ACCESS_COUNTS))
    )


def _access_under_roles(tables: Tables, accounts: DataFrame) -> DataFrame:
    """Run the access review under multiple roles, treating each (``user_id``, ``role``) as a separate account."""
    accounts = materialize(accounts.withColumn("identity", F.struct("user_id", "role")))
    assignments = (
        tables["ta_course"]
        .withColumnRenamed("ta_user_id", "user_id")
        .join(accounts, "user_id")
    )
    table_overrides = {
        "users": accounts.withColumn("user_id", F.col("identity")),
        "ta_course": assignments.withColumnRenamed("identity", "ta_user_id"),
    }
    return access_review(ChainMap(table_overrides, tables)).select(
        "user_id.*", *ACCESS_COUNTS
    )


def promotion_impact(tables: Tables) -> DataFrame:
    """For each pending request for a valid role, compute the change in readable rows if it were approved.

    Approval preserves the account's clearance, linked records and TA assignments, so the change can be smaller
    than the role suggests, or negative.
    """
    request_columns = ["request_id", "user_id", "requested_role"]
    signed_roles = F.stack(
        F.lit(2), "role", F.lit(-1), "requested_role", F.lit(1)
    ).alias("role", "sign")
    scenarios = (
        tables["role_requests"]
        .where((F.col("status") == PENDING) & F.col("requested_role").isin(*ROLES))
        .join(tables["users"], "user_id")
        .select(*request_columns, "clearance_level", "student_id", signed_roles)
    )
    accounts = scenarios.select(
        "user_id", "role", "clearance_level", "student_id"
    ).distinct()
    scenario_counts = skew_join(
        scenarios, _access_under_roles(tables, accounts), ["user_id", "role"]
    )
    deltas = {
        name.replace("visible", "gained"): F.col("sign") * F.col(name)
        for name in ACCESS_COUNTS
    }
    return (
        scenario_counts.withColumns(deltas)
        .groupBy(request_columns)
        .agg(*_sum_columns(*deltas))
    )


def _count_possible_readers(tables: Tables) -> DataFrame:
    students = tables["student"].select("student_id", "clearance_level")
    staff = (
        tables["users"]
        .where(F.col("role").isin(*STAFF_ROLES))
        .withColumn("partners", F.lit(1))
    )
    staff_by_level = (
        _cumulative_sums(
            union_all([staff, students]), F.desc("clearance_level"), "partners"
        )
        .groupBy("clearance_level")
        .agg(*_sum_columns("partners"))
    )
    ta_counts = (
        count_partners(enrolled_pairs(tables), ta_courses(tables), "course_id")
        .join(student_levels(tables), "student_id")
        .where(CLEARED)
    )
    readers = union_all(
        [skew_join(students, staff_by_level, "clearance_level"), ta_counts]
    )
    return readers.groupBy("student_id").agg(
        F.sum("partners").alias("possible_readers")
    )


def _count_actual_readers(tables: Tables) -> DataFrame:
    staff = (
        tables["users"]
        .where(F.col("role").isin(*STAFF_ROLES, TA))
        .select("user_id", "role", "clearance_level")
    )
    readers = (
        get_calls(
            tables, "student_profile", "called_at", named_student().alias("student_id")
        )
        .groupBy("user_id", "student_id")
        .agg(F.count("*").alias("views"), F.max("called_at").alias("called_at"))
        .join(staff, "user_id")
        .join(student_levels(tables), "student_id")
        .where(CLEARED)
    )
    return (
        with_ta_scope(tables, readers)
        .where("in_scope")
        .groupBy("student_id")
        .agg(
            F.count("*").alias("actual_readers"),
            F.sum("views").alias("view_count"),
            F.max("called_at").alias("last_viewed_at"),
        )
    )


def student_exposure(tables: Tables) -> DataFrame:
    """Count the staff and TA accounts that can read each student's profile, and those that have read it."""
    return (
        tables["student"]
        .select("student_id")
        .join(_count_possible_readers(tables), "student_id", "left")
        .join(_count_actual_readers(tables), "student_id", "left")
        .fillna(0, ["possible_readers", "actual_readers", "view_count"])
    )


def unused_assignments(tables: Tables) -> DataFrame:
    """Find TA assignments never used to record attendance, and count the students accessible only through each."""
    assignment_keys = ["ta_user_id", "course_id"]
    count_columns = ["enrolled_students", "students_only_here"]
    assignments = (
        tables["ta_course"]
        .join(
            accounts_with_role(tables, TA).toDF("ta_user_id"), "ta_user_id", "left_semi"
        )
        .groupBy(assignment_keys)
        .agg(F.min("assign_date").alias("assigned_at"))
    )
    last_used = (
        tables["attendance"]
        .withColumnRenamed("recorded_by_user_id", "ta_user_id")
        .groupBy(assignment_keys)
        .agg(F.max("date_recorded").alias("last_used_at"))
    )
    students = enrolled_pairs(tables)
    course_sizes = (
        students.distinct()
        .groupBy("course_id")
        .agg(F.count("*").alias("enrolled_students"))
    )
    exclusive_counts = count_exclusive_partners(
        assignments, students, "course_id"
    ).toDF(*assignment_keys, "students_only_here")
    unused = (
        assignments.join(last_used, assignment_keys, "left")
        .where("last_used_at IS NULL OR last_used_at < assigned_at")
        .join(exclusive_counts, assignment_keys, "left")
    )
    return (
        skew_join(unused, course_sizes, "course_id")
        .fillna(0, count_columns)
        .select(*assignment_keys, "assigned_at", *count_columns)
    )
