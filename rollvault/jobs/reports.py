"""Jobs that report on grades, attendance and profile changes."""

from pyspark.sql import DataFrame, SparkSession

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.plans import attendance, gradebook, profiles
from rollvault.plans.commands import load_commands
from rollvault.sources.store import open_store, retrying


def gradebook_reconciliation(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find missing grades, unpublished grades, and grades without an enrollment."""
    return gradebook.reconcile_enrollments_and_grades(
        open_store(spark, data_dir, store_dir)
    )


def grade_revision_history(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY
) -> DataFrame:
    """Build a revision history from repeated grade entries, showing current and superseded grades."""
    return gradebook.build_revision_history(
        open_store(spark, data_dir, store_dir)["grades"], key
    )


def grading_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Flag grades that instructors entered for themselves, another instructor's course or an unenrolled student."""
    store = open_store(spark, data_dir, store_dir)
    return gradebook.find_grading_conflicts(store, load_commands(store, "insert_grade"))


def retracted_grade_views(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """For each grade retraction, count the student's views while the grade was published."""
    store = open_store(spark, data_dir, store_dir)
    return gradebook.count_retracted_grade_views(
        store, load_commands(store, "publish_grade")
    )


def profile_change_history(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build a field-level audit trail of the changes, and their actors, from applying the logged student edits."""
    store = open_store(spark, data_dir, store_dir)
    return profiles.build_change_history(store, load_commands(store, "edit_student"))


@retrying
def daily_attendance_register(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish ``attendance_register``: one final status per student, course and day, with conflicts flagged."""
    store = open_store(spark, data_dir, store_dir)
    return store.save(
        "attendance_register", attendance.get_daily_attendance(store["attendance"])
    )


def absence_streaks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_days: int = 3
) -> DataFrame:
    """Find students absent from a course for at least ``min_days`` consecutive recorded class days."""
    return attendance.find_absence_streaks(
        open_store(spark, data_dir, store_dir)["attendance"], min_days
    )


def audit_stored_attendance(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find stored attendance marks that would fail ingestion validation if recorded today."""
    return attendance.find_invalid_marks(open_store(spark, data_dir, store_dir))


def attendance_audit_sample(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    size: int = 5,
    seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of marks for manual audit, stratified by recorder, with sampling weights."""
    return attendance.sample_marks_for_audit(
        open_store(spark, data_dir, store_dir)["attendance"], size, seed
    )
