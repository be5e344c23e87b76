"""Predict whether a student fails a course, using data available before their first grade in it."""

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key
from rollvault.functions.times import truncate_to_day
from rollvault.models import classifier
from rollvault.operators.joins import skew_join, union_all
from rollvault.plans.scopes import ENROLLMENT_KEYS
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

PASS_MARK = 60
FEATURES = (
    "course_absence",
    "never_marked",
    "overall_absence",
    "student_failures",
    "course_failures",
)

# Pseudo-count that smooths each failure rate toward the overall training rate.
_PRIOR_EXAMPLES = 5
_REG_PARAM = 0.05


def build_examples(tables: Tables, key: Key, cutoff: date) -> DataFrame:
    """Build ``FEATURES``, ``label`` and a ``training`` flag per enrollment with a decryptable first grade.

    Features use only attendance recorded before the grade was entered, and grades entered before ``cutoff``.
    """
    first_grade = F.min(
        F.struct("date_entered", "grade_id", "grade_value_encrypted")
    ).alias("first")
    enrollments = (
        tables["grades"]
        .groupBy(ENROLLMENT_KEYS)
        .agg(first_grade)
        .select(*ENROLLMENT_KEYS, "first.*")
    )
    enrollments = enrollments.select(
        *ENROLLMENT_KEYS,
        "date_entered",
        (truncate_to_day("date_entered") < F.lit(cutoff)).alias("training"),
        (key.decrypt_grade() < PASS_MARK).alias("label"),
    )
    enrollments = materialize(enrollments).where(F.col("label").isNotNull())
    examples = _with_course_absence(enrollments, tables["attendance"])
    examples = _with_overall_absence(examples, enrollments, tables["attendance"])
    examples = _with_failure_rate(
        examples, enrollments.where("training"), "student_id", "student_failures"
    )
    examples = _with_failure_rate(
        examples, enrollments.where("training"), "course_id", "course_failures"
    )
    return examples.select(*ENROLLMENT_KEYS, "training", "label", *FEATURES).fillna(
        0.0, list(FEATURES)
    )


def _with_course_absence(enrollments: DataFrame, attendance: DataFrame) -> DataFrame:
    """Add each enrollment's absence rate, based on attendance recorded before its grade."""
    absence_rates = (
        attendance.join(enrollments, ENROLLMENT_KEYS)
        .where(F.col("date_recorded") < F.col("date_entered"))
        .groupBy(ENROLLMENT_KEYS)
        .agg(F.avg((~F.col("status")).cast("double")).alias("course_absence"))
    )
    never_marked = F.col("course_absence").isNull().cast("double")
    return enrollments.join(absence_rates, ENROLLMENT_KEYS, "left").withColumn(
        "never_marked", never_marked
    )


def _with_overall_absence(
    examples: DataFrame, enrollments: DataFrame, attendance: DataFrame
) -> DataFrame:
    """Add the student's absence rate across all courses, over the months before the grade's month.

    Attendance is pre-aggregated by month, so window partitions stay small even for students with many records.
    """
    grade_month = F.trunc(truncate_to_day("date_entered"), "month").alias("month")
    attendance_with_month = attendance.withColumn(
        "month", F.trunc(truncate_to_day("date_recorded"), "month")
    )
    monthly_counts = (
        union_all(
            [attendance_with_month, enrollments.select("student_id", grade_month)]
        )
        .groupBy("student_id", "month")
        .agg(
            F.count("status").alias("marks"),
            F.count_if(~F.col("status")).alias("absences"),
        )
    )
    prior_months = (
        Window.partitionBy("student_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    absence_rate = F.try_divide(
        F.sum("absences").over(prior_months), F.sum("marks").over(prior_months)
    )
    absence_rates = monthly_counts.select(
        "student_id", "month", absence_rate.alias("overall_absence")
    )
    return skew_join(
        examples.select("*", grade_month), absence_rates, ["student_id", "month"]
    )


def _with_failure_rate(
    examples: DataFrame, training: DataFrame, key: str, output_col: str
) -> DataFrame:
    """Add the smoothed leave-one-out failure rate per ``key``, centered on the overall training rate."""
    failed = F.col("label").cast("double")
    totals = training.groupBy(key).agg(
        F.count("*").alias("_examples"), F.sum(failed).alias("_failures")
    )

    def leave_one_out(total_col: str, row_value: Column) -> Column:
        return F.col(total_col) - F.when(F.col("training"), row_value).otherwise(0)

    n_examples = leave_one_out("_examples", F.lit(1))
    n_failures = leave_one_out("_failures", failed)
    excess_rate = (n_failures - n_examples * training.agg(F.avg(failed)).scalar()) / (
        n_examples + _PRIOR_EXAMPLES
    )
    return (
        skew_join(examples, totals, key)
        .withColumn(output_col, excess_rate)
        .drop("_examples", "_failures")
    )


def fit(training: DataFrame) -> PipelineModel:
    """Fit the model on the training rows from :func:`build_examples`."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    return classifier.fit(
        training, [assembler], dict.fromkeys(FEATURES, F.lit(0.0)), _REG_PARAM
    )
