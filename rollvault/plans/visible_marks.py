"""Attendance mark counts for many readers' filters, computed without joining readers to individual marks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.joins import skew_join, matching, union_all
from rollvault.operators.partners import find_shared_groups
from rollvault.plans.scopes import CLEARED, ENROLLMENT_KEYS, student_levels, ta_courses
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize_all

# Maps each attendance metric to the function that merges its partial aggregates.
MARK_AGGREGATIONS = {
    "row_count": F.sum,
    "present_count": F.sum,
    "top_attendance_id": F.max,
}


def _rollup_expressions() -> list[Column]:
    return [agg_func(name).alias(name) for name, agg_func in MARK_AGGREGATIONS.items()]


def aggregate_marks_by_student_course(tables: Tables) -> DataFrame:
    """Compute ``MARK_AGGREGATIONS`` per existing student and course in one scan, and add ``student_level``."""
    totals = (
        tables["attendance"]
        .groupBy(ENROLLMENT_KEYS)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if("status").alias("present_count"),
            F.max("attendance_id").alias("top_attendance_id"),
        )
    )
    return totals.join(student_levels(tables), "student_id")


def mark_filter(
    clearance: Column, student_id: Column, course_id: Column, ta_user_id: Column
) -> Column:
    """Build a reader's mark filter struct. A null ID is a wildcard; ``ta_user_id`` limits it to that TA's courses."""
    return F.struct(
        clearance.alias("clearance_level"),
        student_id.alias("student_id"),
        course_id.alias("course_id"),
        ta_user_id.alias("user_id"),
    )


def count_visible_marks(tables: Tables, readers: DataFrame) -> DataFrame:
    """Add ``MARK_AGGREGATIONS`` for the marks matching each reader's ``filter``, built by :func:`mark_filter`.

    Student-course totals are rolled up by clearance level for every wildcard combination of the two IDs.
    Each distinct filter then looks up one pre-aggregated total per level.
    """
    filters = (
        readers.select("filter")
        .where(F.col("filter").isNotNull())
        .distinct()
        .select("*", "filter.*")
    )
    assignments = ta_courses(tables).select("user_id", "course_id")
    base_totals, filters, assignments = materialize_all(
        aggregate_marks_by_student_course(tables), filters, assignments
    )
    scope = F.struct(*ENROLLMENT_KEYS).alias("scope")
    grouping_sets = [
        [*keys, "student_level"] for keys in (["student_id"], ["course_id"], [])
    ]
    totals = base_totals.unionByName(
        base_totals.groupingSets(grouping_sets, *ENROLLMENT_KEYS, "student_level").agg(
            *_rollup_expressions()
        )
    )

    scopes = _expand_ta_filters(assignments, filters, base_totals).select(
        "filter", "clearance_level", scope
    )
    totals_by_filter = (
        skew_join(
            scopes,
            totals.select(scope, "student_level", *MARK_AGGREGATIONS),
            "scope",
            "inner",
        )
        .where(CLEARED)
        .groupBy("filter")
        .agg(*_rollup_expressions())
    )
    return skew_join(readers, totals_by_filter, "filter").fillna(
        0, ["row_count", "present_count"]
    )


def _expand_ta_filters(
    assignments: DataFrame, filters: DataFrame, base_totals: DataFrame
) -> DataFrame:
    """Expand each TA filter into one row per assigned course that it matches."""
    any_course_filters = filters.where(
        "user_id IS NOT NULL AND course_id IS NULL"
    ).drop("course_id")
    student_filters = any_course_filters.where("student_id IS NOT NULL")
    shared_courses = find_shared_groups(
        student_filters, assignments, base_totals.select(ENROLLMENT_KEYS), "course_id"
    )
    return union_all(
        [
            filters.where("user_id IS NULL"),
            matching(filters, assignments, ["user_id", "course_id"]),
            any_course_filters.where("student_id IS NULL").join(assignments, "user_id"),
            student_filters.join(shared_courses, ["user_id", "student_id"]),
        ]
    )
