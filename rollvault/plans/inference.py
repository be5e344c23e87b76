"""Disclosure risk checks for aggregates that meet the size threshold but could still reveal individual grades."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.functions.times import truncate_to_day
from rollvault.operators.similarity import find_similar_sets


def _has_value() -> Column:
    return F.col("grade_value_encrypted").isNotNull()


def is_unpublished_grade() -> Column:
    """Return a predicate for grade rows that have a value and are not published."""
    return _has_value() & ~F.col("is_published")


def _count_graded_students() -> Column:
    return F.count_distinct(F.when(_has_value(), F.col("student_id")))


def find_small_sample_averages(grades: DataFrame, min_rows: int) -> DataFrame:
    """Find courses that have enough rows to release an average but fewer than ``min_rows`` graded students."""
    course_counts = grades.groupBy("course_id").agg(
        F.count("*").alias("records_count"),
        _count_graded_students().alias("student_count"),
        F.count_if(is_unpublished_grade()).alias("unpublished_count"),
    )
    released = course_counts.where(F.col("records_count") >= min_rows)
    return released.where(F.col("student_count").between(1, min_rows - 1))


def find_disclosure_risk_days(grades: DataFrame, min_rows: int) -> DataFrame:
    """Find days on which fewer than ``min_rows`` students account for the change in a released course average."""
    daily_counts = grades.groupBy(
        "course_id", truncate_to_day("date_entered").alias("release_date")
    ).agg(
        F.count("*").alias("rows_added"),
        _count_graded_students().alias("students_exposed"),
    )
    # Each window partition has at most one row per calendar day, regardless of course size.
    course_window = Window.partitionBy("course_id").orderBy("release_date")
    prior_days_window = course_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_counts.withColumn(
            "rows_before", F.sum("rows_added").over(prior_days_window)
        )
        .where(
            (F.col("rows_before") >= min_rows)
            & F.col("students_exposed").between(1, min_rows - 1)
        )
        .select(
            "course_id", "release_date", "rows_before", "rows_added", "students_exposed"
        )
    )


def find_similar_rosters(
    enrollment: DataFrame, min_similarity: float, min_students: int
) -> DataFrame:
    """Find all pairs of courses whose rosters have a Jaccard similarity of at least ``min_similarity``."""
    intersection_size = F.col("shared")
    union_size = F.col("either")
    return find_similar_sets(
        enrollment.select("course_id", "student_id"), min_similarity, min_students
    ).select(
        F.col("set_a").alias("course_a"),
        F.col("set_b").alias("course_b"),
        intersection_size.alias("shared_students"),
        (union_size - intersection_size).alias("differing_students"),
        (intersection_size / union_size).alias("similarity"),
    )
