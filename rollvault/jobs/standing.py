"""Preconfigured jobs for scheduling, each with a fixed caller, search terms or cutoff.

The underlying jobs assume no particular caller. Each wrapper here runs with the privileges of the role it
names, so share its result only with that audience.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from rollvault.jobs import models, reads
from rollvault.policy import DEFAULT_ADMIN, DEFAULT_INSTRUCTOR

# Saved search terms for each list.
ATTENDANCE_SEARCHES = ("ABSENT", "feb 2025 09:", "-", "404")
GRADE_SEARCHES = ("NO", ".25", "100.00", "-", "dec 2024 09:")
ACCOUNT_SEARCHES = ("ADMIN", "ta", "Null", "-", "12")
COURSE_SEARCHES = ("50% LAB", "ÉTUDE", "<b>", "tidal ", "")


def list_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List all accounts as an administrator."""
    return reads.list_accounts(spark, data_dir, store_dir, caller=DEFAULT_ADMIN)


def pending_role_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List pending role requests as an administrator."""
    return reads.pending_role_requests(spark, data_dir, store_dir, caller=DEFAULT_ADMIN)


def admin_dashboard(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the dashboard as an administrator with the default clearance."""
    return reads.admin_dashboard(spark, data_dir, store_dir, caller=DEFAULT_ADMIN)


def export_student_dossiers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export student dossiers as an administrator with the default clearance."""
    return reads.export_student_dossiers(
        spark, data_dir, store_dir, caller=DEFAULT_ADMIN
    )


def staff_grade_book(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List all grades as an instructor."""
    return reads.staff_grade_book(spark, data_dir, store_dir, caller=DEFAULT_INSTRUCTOR)


def staff_attendance_view(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List attendance marks as an instructor with the default clearance."""
    return reads.staff_attendance_view(
        spark, data_dir, store_dir, caller=DEFAULT_INSTRUCTOR
    )


def export_profiles_json(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Export student profiles as an instructor with the default clearance."""
    return reads.export_profiles_json(
        spark, data_dir, store_dir, caller=DEFAULT_INSTRUCTOR
    )


def search_attendance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the saved attendance searches as an administrator."""
    return reads.search_attendance(
        spark, data_dir, store_dir, caller=DEFAULT_ADMIN, texts=ATTENDANCE_SEARCHES
    )


def search_grades(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the saved grade searches as an administrator."""
    return reads.search_grades(
        spark, data_dir, store_dir, caller=DEFAULT_ADMIN, texts=GRADE_SEARCHES
    )


def search_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the saved account searches as an administrator."""
    return reads.search_accounts(
        spark, data_dir, store_dir, caller=DEFAULT_ADMIN, texts=ACCOUNT_SEARCHES
    )


def search_public_courses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Run the saved course searches as a guest."""
    return reads.search_public_courses(
        spark, data_dir, store_dir, texts=COURSE_SEARCHES
    )


def predict_failing_grades(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the risk of a failing grade from the autumn 2024 term onward."""
    return models.predict_failing_grades(
        spark, data_dir, store_dir, cutoff=date(2024, 9, 1)
    )


def predict_role_decisions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Predict the approval probability of role requests from November 2024 onward."""
    return models.predict_role_decisions(
        spark, data_dir, store_dir, cutoff=date(2024, 11, 1)
    )
