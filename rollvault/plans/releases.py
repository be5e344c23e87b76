"""Statistics with disclosure control: small groups are suppressed, masked or perturbed with noise.

A minimum group size does not guarantee anonymity. :mod:`rollvault.plans.inference` measures the residual risk.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key, Secret
from rollvault.functions.text import normalize_text
from rollvault.functions.times import truncate_to_week
from rollvault.operators.joins import skew_join
from rollvault.plans.scopes import cleared_students
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

BAND_WIDTH = 10
TOP_BAND = 90
QUARTILES = {"lower_quartile": 0.25, "median_grade": 0.5, "upper_quartile": 0.75}
# Approximate quartiles have a relative rank error of at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def grade_totals() -> list[Column]:
    """Return additive aggregates of the ``grade`` column, used as inputs to :func:`exact_average`."""
    return [
        F.count("*").alias("records_count"),
        F.count("grade").alias("readable"),
        F.sum((F.col("grade") * 100).cast("bigint")).alias("hundredths"),
    ]


def summed_grade_totals() -> list[Column]:
    """Return aggregates that roll up the partial results of :func:`grade_totals`."""
    return [
        F.sum(name).alias(name) for name in ("records_count", "readable", "hundredths")
    ]


def exact_average() -> Column:
    """Return the mean of decryptable grades, rounded half away from zero to six places; null if there are none."""
    total = F.col("hundredths").cast("decimal(19,0)")
    return F.try_divide(total, (F.col("readable") * 100).cast("decimal(18,0)")).cast(
        "decimal(9,6)"
    )


def safe_averages(
    grades: DataFrame, key: Key, min_rows: int, group_by: str = "course_id"
) -> DataFrame:
    """Average the grades of each group with at least ``min_rows`` rows, counting undecryptable and unpublished ones."""
    totals = (
        grades.select(group_by, key.decrypt_grade().alias("grade"))
        .groupBy(group_by)
        .agg(*grade_totals())
    )
    eligible_groups = totals.where(F.col("records_count") >= min_rows)
    return eligible_groups.select(
        group_by, exact_average().alias("avg_grade"), "records_count"
    )


def compute_average_cube(tables: Tables, key: Key, min_rows: int) -> DataFrame:
    """Cube average grades by course and department. Small groups are suppressed but still count in rollups."""
    departments = tables["student"].select(
        "student_id", normalize_text("department").alias("department")
    )
    grades = (
        tables["grades"]
        .join(departments, "student_id", "left")
        .withColumn("grade", key.decrypt_grade())
    )
    level = F.get(
        F.lit(["course_department", "course", "department", "all"]),
        F.grouping_id().cast("int"),
    )
    base_totals = grades.groupBy("course_id", "department").agg(*grade_totals())
    cube = base_totals.cube("course_id", "department").agg(
        level.alias("grouped_by"), *summed_grade_totals()
    )
    return cube.where(F.col("records_count") >= min_rows).select(
        "grouped_by",
        "course_id",
        "department",
        "records_count",
        exact_average().alias("avg_grade"),
    )


def compute_weekly_attendance_rates(
    tables: Tables, clearance: int, min_students: int
) -> DataFrame:
    """Compute the attendance rate per course and week for students within ``clearance``."""
    marks = tables["attendance"].join(
        cleared_students(tables, clearance), "student_id", "left_semi"
    )
    return (
        marks.groupBy(
            "course_id", truncate_to_week("date_recorded").alias("week_start")
        )
        .agg(
            F.count_distinct("student_id").alias("student_count"),
            F.count("*").alias("marks"),
            (F.count_if("status") / F.count("*")).alias("present_rate"),
        )
        .where(F.col("student_count") >= min_students)
    )


def compute_grade_histogram(grades: DataFrame, key: Key, min_rows: int) -> DataFrame:
    """Compute a histogram of published grades per course, suppressing small counts.

    A single suppressed count could be derived from the course total, so in that case the next smallest band
    is also suppressed (complementary suppression).
    """
    published_grades = grades.where("is_published").select(
        "course_id", key.decrypt_grade().alias("grade")
    )
    band_start = (F.floor(F.col("grade") / BAND_WIDTH) * BAND_WIDTH).cast("int")
    band = F.greatest(F.least(band_start, F.lit(TOP_BAND)), F.lit(0)).alias("band")
    counts = (
        published_grades.groupBy("course_id", band)
        .agg(F.count("grade").alias("grades"))
        .where("grades > 0")
    )

    course_window = Window.partitionBy("course_id")
    is_below_threshold = F.col("grades") < min_rows
    is_second_smallest = (
        F.row_number().over(course_window.orderBy("grades", "band")) == 2
    )
    bands = counts.withColumns(
        {
            "hidden": is_below_threshold
            | (
                (F.count_if(is_below_threshold).over(course_window) == 1)
                & is_second_smallest
            ),
            "total": F.sum("grades").over(course_window),
        }
    )
    grade_count = F.when(~F.col("hidden"), F.col("grades")).alias("grade_count")
    return bands.where(F.col("total") >= min_rows).select(
        "course_id", "band", "hidden", grade_count
    )


def compute_grade_quartiles(grades: DataFrame, key: Key, min_rows: int) -> DataFrame:
    """Estimate quartiles of decryptable grades per course using mergeable sketches, without interpolation."""
    estimates = F.percentile_approx(
        "grade", list(QUARTILES.values()), QUANTILE_ACCURACY
    )
    course_stats = (
        grades.select("course_id", key.decrypt_grade().alias("grade"))
        .groupBy("course_id")
        .agg(F.count("grade").alias("value_count"), estimates.alias("estimates"))
    )
    quartiles = [
        F.col("estimates")[index].alias(name) for index, name in enumerate(QUARTILES)
    ]
    return course_stats.where(F.col("value_count") >= min_rows).select(
        "course_id", "value_count", *quartiles
    )


def _sample_geometric(hex_digits: Column, epsilon: float) -> Column:
    """Sample k with P(k) proportional to exp(-epsilon * k), using ten uniformly random hexadecimal digits."""
    uniform = (F.conv(hex_digits, 16, 10).cast("double") + 1) / 16**10
    return F.floor(-F.log(uniform) / epsilon)


def compute_noisy_course_sizes(
    tables: Tables, secret: Secret, epsilon: float
) -> DataFrame:
    """Count students per course and add two-sided geometric noise with privacy budget ``epsilon``.

    The noise is derived deterministically from the secret, course and count, so it cannot be averaged out
    over repeated releases, and comparing releases of a changed count does not reveal the size of the change.
    """
    if epsilon <= 0:
        raise ValueError("the privacy budget must be positive")
    sizes = (
        tables["enrollment"]
        .groupBy("course_id")
        .agg(F.count_distinct("student_id").alias("size"))
    )
    courses = (
        tables["course"]
        .select("course_id")
        .join(sizes, "course_id", "left")
        .fillna(0, ["size"])
    )
    seeded_df = courses.withColumn(
        "dice", secret.digest(F.concat_ws(":", F.lit("size"), "course_id", "size"))
    )
    noise = _sample_geometric(F.substring("dice", 1, 10), epsilon) - _sample_geometric(
        F.substring("dice", 11, 10), epsilon
    )
    return seeded_df.select("course_id", (F.col("size") + noise).alias("noisy_count"))


def pseudonymize_id(id_column: str, secret: Secret) -> Column:
    """Return the pseudonym that replaces a student id in research extracts."""
    return secret.digest(F.concat_ws(":", F.lit("student"), id_column)).alias(
        "pseudonym"
    )


def pseudonymize_attendance(
    tables: Tables, secret: Secret, clearance: int, min_students: int
) -> DataFrame:
    """Return pseudonymized attendance totals within ``clearance``, masking rare department/birth year cohorts."""
    counts = F.count("*").alias("marks"), F.count_if("status").alias("present_marks")
    cohort = F.struct(
        normalize_text("department").alias("department"),
        F.year("dob").alias("birth_year"),
    )
    students = (
        cleared_students(tables, clearance)
        .join(tables["attendance"].groupBy("student_id").agg(*counts), "student_id")
        .select(
            pseudonymize_id("student_id", secret),
            cohort.alias("cohort"),
            "marks",
            "present_marks",
        )
    )
    return _mask_rare_cohorts(
        materialize(students).withColumn("masked", F.lit(False)), min_students
    )


def remove_students_from_extract(
    extract: DataFrame, pseudonyms: DataFrame, min_students: int
) -> DataFrame:
    """Remove students from a pseudonymized extract and mask cohorts that drop below ``min_students``."""
    students = extract.join(pseudonyms, "pseudonym", "left_anti")
    cohort = F.struct("department", "birth_year")
    return _mask_rare_cohorts(students.withColumn("cohort", cohort), min_students)


def _mask_rare_cohorts(students: DataFrame, min_students: int) -> DataFrame:
    """Mask small cohorts. Rows already ``masked`` stay masked and do not count towards the all-null cohort."""
    cohorts = students.groupBy("cohort").agg(
        (F.count_if(~F.col("masked")) < min_students).alias("rare")
    )
    return (
        skew_join(students, cohorts, "cohort")
        .withColumn("masked", F.col("masked") | F.col("rare"))
        .withColumn("cohort", F.when(~F.col("masked"), F.col("cohort")))
        .select("pseudonym", "cohort.*", "masked", "marks", "present_marks")
        # Sort by pseudonym so that row order does not leak student ids.
        .orderBy("pseudonym")
    )
