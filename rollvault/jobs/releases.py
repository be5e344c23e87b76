"""Jobs that release statistics and measure the disclosure risk of those releases."""

from pyspark.sql import DataFrame, SparkSession

from rollvault.functions.crypto import ENVIRONMENT_KEY, ENVIRONMENT_SECRET, Key, Secret
from rollvault.jobs.copies import get_erased_student_ids
from rollvault.jobs.leftovers import report_leftovers
from rollvault.jobs.pseudonyms import (
    RESEARCH_ATTENDANCE,
    Release,
    publish_sanitized_extract,
)
from rollvault.plans import inference, releases, subtraction
from rollvault.plans.persons import REGISTRATION, has_id_kind
from rollvault.policy import (
    INSTRUCTOR,
    MIN_GROUP_SIZE,
    STUDENT,
    DEFAULT_CLEARANCE,
    AccessDenied,
)
from rollvault.sources.store import open_store, retrying


@retrying
def safe_course_averages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish ``course_averages`` from the encrypted grades, suppressing courses with too few rows."""
    store = open_store(spark, data_dir, store_dir)
    return store.save(
        "course_averages", releases.safe_averages(store["grades"], key, min_rows)
    )


def safe_average_cube(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute grade averages by course, by department, by both and overall, suppressing small groups."""
    return releases.compute_average_cube(
        open_store(spark, data_dir, store_dir), key, min_rows
    )


def safe_grade_bands(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Count each course's published grades in ten-point bins, with complementary suppression of small counts."""
    return releases.compute_grade_histogram(
        open_store(spark, data_dir, store_dir)["grades"], key, min_rows
    )


def approx_grade_quantiles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Estimate each course's grade quartiles for staff, suppressing courses with too few values."""
    return releases.compute_grade_quartiles(
        open_store(spark, data_dir, store_dir)["grades"], key, min_rows
    )


def safe_attendance_rates(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    clearance: int = DEFAULT_CLEARANCE[INSTRUCTOR],
    min_students: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Compute weekly attendance rates per course at the given clearance, suppressing weeks with too few students."""
    return releases.compute_weekly_attendance_rates(
        open_store(spark, data_dir, store_dir), clearance, min_students
    )


def noisy_enrollment_counts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    secret: Secret = ENVIRONMENT_SECRET,
    epsilon: float = 1.0,
) -> DataFrame:
    """Count enrollments per course, adding noise so that no individual enrollment can be inferred."""
    return releases.compute_noisy_course_sizes(
        open_store(spark, data_dir, store_dir), secret, epsilon
    )


@retrying
def pseudonymous_attendance_extract(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    secret: Secret = ENVIRONMENT_SECRET,
    clearance: int = DEFAULT_CLEARANCE[STUDENT],
    min_students: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish ``research_attendance``: pseudonymized totals per student, with rare quasi-identifiers masked."""
    store = open_store(spark, data_dir, store_dir)
    extract_df = releases.pseudonymize_attendance(
        store, secret, clearance, min_students
    )
    return publish_sanitized_extract(
        store,
        extract_df,
        secret_fingerprint=secret.fingerprint(),
        min_students=min_students,
    )


@retrying
def retract_research_rows(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    secret: Secret = ENVIRONMENT_SECRET,
) -> DataFrame:
    """Remove erased students from ``research_attendance`` and mask cohorts that fall below the minimum size.

    This is separate from erasure because it requires the ``secret`` used to build the extract; any other secret
    is rejected. ``data_dir`` is the store where the students were erased, and ``store_dir`` (by default the
    same) holds the extract. Students are matched on all their historical ids, and all other totals remain as
    released. The extract is not rewritten if it contains no erased students. Refreshes the leftover files
    report and returns the extract.
    """
    store = open_store(spark, data_dir, store_dir or data_dir)
    release = Release.of(store)
    if release.secret_fingerprint is None:
        raise ValueError(f"{store.path} has released no {RESEARCH_ATTENDANCE}")
    if release.secret_fingerprint != secret.fingerprint():
        raise AccessDenied(
            f"this is not the secret of {RESEARCH_ATTENDANCE} in {store.path}"
        )
    erased_ids_df = get_erased_student_ids(store, {}).where(has_id_kind(REGISTRATION))
    extract_df = store[RESEARCH_ATTENDANCE]
    pseudonyms_df = erased_ids_df.select(releases.pseudonymize_id("known_id", secret))
    if extract_df.join(pseudonyms_df, "pseudonym", "left_semi").isEmpty():
        publish_sanitized_extract(store, store.files(RESEARCH_ATTENDANCE))
    else:
        publish_sanitized_extract(
            store,
            releases.remove_students_from_extract(
                extract_df, pseudonyms_df, release.min_students
            ),
        )
    report_leftovers(store)
    return store[RESEARCH_ATTENDANCE]


def thin_average_exposure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Find courses whose average meets the row threshold but covers fewer than ``min_rows`` distinct students."""
    return inference.find_small_sample_averages(
        open_store(spark, data_dir, store_dir)["grades"], min_rows
    )


def differencing_exposure(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Find days on which differencing two daily releases of an average discloses a small group's grades."""
    return inference.find_disclosure_risk_days(
        open_store(spark, data_dir, store_dir)["grades"], min_rows
    )


def recoverable_unpublished_grades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Find unpublished grades that can be recovered by subtraction from per-course and per-student averages."""
    return subtraction.recoverable_grades(
        open_store(spark, data_dir, store_dir)["grades"], min_rows
    )


def overlapping_course_rosters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_similarity: float = 0.8,
    min_students: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Find all course pairs with near-identical rosters, whose statistics expose the non-overlapping students."""
    enrollment_df = open_store(spark, data_dir, store_dir)["enrollment"]
    return inference.find_similar_rosters(enrollment_df, min_similarity, min_students)
