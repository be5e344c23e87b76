"""Build one nested record per student with all of their data that may be disclosed to them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key
from rollvault.operators.joins import union_all
from rollvault.plans.reads import PROFILE_COLUMNS
from rollvault.plans.scopes import ENROLLMENT_KEYS, RELEASED, cleared_students
from rollvault.sources.schemas import Tables

_SUM_TYPE = "decimal(18,2)"


def _listed(name: str) -> Column:
    return F.sort_array(F.collect_list(name)).alias(name)


def build_dossiers(tables: Tables, clearance: int | None, key: Key) -> DataFrame:
    """Return the decrypted profile, ``phone``, ``accounts`` and ``courses`` of each student within ``clearance``.

    Each ``courses`` entry holds the student's enrollments, published grades and attendance marks in that course.
    These records are shuffled once, by student; only the distinct id pairs are joined with the course table.
    """
    grade = F.struct(
        "grade_id", key.decrypt_grade().alias("grade"), "date_entered", "published_date"
    )
    sources = {
        "enrollments": (tables["enrollment"], F.struct("enrollment_id", "enroll_date")),
        "grades": (tables["grades"].where(RELEASED), grade),
        "marks": (
            tables["attendance"],
            F.struct("attendance_id", "status", "date_recorded"),
        ),
    }
    records = union_all(
        df.select(*ENROLLMENT_KEYS, record.alias(name))
        for name, (df, record) in sources.items()
    )
    course_names = (
        records.select(ENROLLMENT_KEYS).distinct().join(tables["course"], "course_id")
    )
    courses = (
        union_all(
            [
                records,
                course_names.select(
                    *ENROLLMENT_KEYS, F.struct("course_name").alias("names")
                ),
            ]
        )
        .repartition("student_id")
        .groupBy(ENROLLMENT_KEYS)
        .agg(_listed("names"), *map(_listed, sources))
        .select(*ENROLLMENT_KEYS, F.inline_outer("names"), *sources)
        .select(
            "student_id",
            F.struct("course_id", "course_name", *sources).alias("courses"),
        )
    )
    accounts = (
        tables["users"]
        .select("student_id", F.col("user_id").alias("accounts"))
        .dropna()
    )
    students = cleared_students(tables, clearance)
    related_dfs = {"accounts": accounts, "courses": courses}
    for name, df in related_dfs.items():
        students = students.join(
            df.groupBy("student_id").agg(_listed(name)), "student_id", "left"
        )
    array_columns = [F.coalesce(name, F.array()).alias(name) for name in related_dfs]
    return students.select(
        *PROFILE_COLUMNS, key.decrypt("phone_encrypted").alias("phone"), *array_columns
    )


def summarize_dossiers(dossiers: DataFrame) -> DataFrame:
    """Return the record counts and grade sum for each dossier."""
    enrollments, grades, marks = (
        F.flatten(f"courses.{name}") for name in ("enrollments", "grades", "marks")
    )
    array_columns = {
        "accounts": F.col("accounts"),
        "courses": F.col("courses"),
        "enrollments": enrollments,
        "published_grades": grades,
        "marks": marks,
        "present_marks": F.filter(marks, lambda mark: mark["status"]),
    }
    grade_sum = F.aggregate(
        F.array_compact(grades["grade"]),
        F.lit(None).cast(_SUM_TYPE),
        lambda total, grade: F.coalesce(total + grade, grade).cast(_SUM_TYPE),
    )
    counts = [
        F.size(items).cast("bigint").alias(name)
        for name, items in array_columns.items()
    ]
    return dossiers.select(
        "student_id", "full_name", "phone", *counts, grade_sum.alias("grade_sum")
    )
