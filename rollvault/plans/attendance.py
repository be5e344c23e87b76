"""Reports on the stored attendance marks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rollvault.functions.times import truncate_to_day
from rollvault.operators.joins import last_row
from rollvault.plans.commands import admission_checks, is_applied, with_actor
from rollvault.plans.rosters import check_attendance_rules
from rollvault.plans.scopes import ENROLLMENT_KEYS
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

RECORDER_COLUMN = "recorded_by_user_id"


def get_daily_attendance(attendance: DataFrame) -> DataFrame:
    """Return the latest status per student, course and day, breaking ties by the highest attendance id."""
    daily = attendance.groupBy(
        *ENROLLMENT_KEYS, truncate_to_day("date_recorded").alias("class_date")
    ).agg(
        last_row(["date_recorded", "attendance_id"], "status").alias("last"),
        F.count("*").alias("marks"),
        (F.min("status") != F.max("status")).alias("conflicting"),
    )
    return daily.select(
        *ENROLLMENT_KEYS,
        "class_date",
        "last.attendance_id",
        "last.status",
        "marks",
        "conflicting"
    )


def find_absence_streaks(attendance: DataFrame, min_days: int) -> DataFrame:
    """Find absences of at least ``min_days`` consecutive class days. Each window has at most one row per day."""
    window = Window.partitionBy(ENROLLMENT_KEYS).orderBy("class_date")
    daily = get_daily_attendance(attendance).withColumns(
        {
            "present_so_far": F.count_if("status").over(window),
            "is_last_day": F.lead("class_date").over(window).isNull(),
        }
    )
    absence_groups = daily.where(~F.col("status")).groupBy(
        *ENROLLMENT_KEYS, "present_so_far"
    )
    streaks = absence_groups.agg(
        F.min("class_date").alias("first_date"),
        F.max("class_date").alias("last_date"),
        F.count("*").alias("days_absent"),
        F.bool_or("is_last_day").alias("ongoing"),
    )
    return streaks.where(F.col("days_absent") >= min_days).drop("present_so_far")


def find_invalid_marks(tables: Tables) -> DataFrame:
    """Return stored marks that would fail validation today, with the first failed check as ``finding``.

    The rules depend only on student, course and recorder, so the five lookups run on the distinct combinations.
    The marks themselves are joined once, to the few combinations that fail.
    """
    join_key = F.struct(*ENROLLMENT_KEYS, RECORDER_COLUMN).alias("case")
    marks = tables["attendance"]
    keys = (
        marks.select(*ENROLLMENT_KEYS, RECORDER_COLUMN)
        .distinct()
        .withColumn("actor_user_id", F.col(RECORDER_COLUMN))
    )
    recorder_checks = {
        "no_recorder": F.col(RECORDER_COLUMN).isNotNull(),
        "role_denied": admission_checks("record_attendance")["role_denied"],
    }
    validated = check_attendance_rules(
        tables, with_actor(keys, tables["users"]), recorder_checks
    )
    invalid_keys = materialize(
        validated.where(~is_applied()).select(
            join_key, F.col("outcome").alias("finding")
        )
    )
    invalid_marks = marks.select("attendance_id", join_key).join(invalid_keys, "case")
    return invalid_marks.select("attendance_id", "case.*", "finding")


def sample_marks_for_audit(
    attendance: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample up to ``sample_size`` marks per recorder by taking the lowest seeded hashes.

    Spark keeps only the lowest ``sample_size`` per recorder and task before the shuffle, so a high-volume
    recorder's marks are never all sent to a single task.
    """
    marks = attendance.where(F.col(RECORDER_COLUMN).isNotNull()).select(
        RECORDER_COLUMN, "attendance_id"
    )
    recorder_window = Window.partitionBy(RECORDER_COLUMN)
    hashed = marks.withColumn("lot", F.xxhash64(F.lit(seed), "attendance_id"))
    ranked = hashed.withColumn(
        "place", F.row_number().over(recorder_window.orderBy("lot", "attendance_id"))
    )
    totals = marks.groupBy(RECORDER_COLUMN).agg(F.count("*").alias("recorder_marks"))
    return (
        ranked.where(F.col("place") <= sample_size)
        .join(totals, RECORDER_COLUMN)
        .select(
            RECORDER_COLUMN,
            F.row_number()
            .over(recorder_window.orderBy("attendance_id"))
            .alias("draw_number"),
            "attendance_id",
            "recorder_marks",
            (
                F.col("recorder_marks") / F.least("recorder_marks", F.lit(sample_size))
            ).alias("weight"),
        )
    )
