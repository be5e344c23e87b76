"""Jobs for access-controlled reads: lists for a single caller and extracts for all accounts.

If a concurrent erasure invalidates an extract, it is rebuilt from the post-erasure data before being published.
"""

from collections import ChainMap
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.operators.joins import union_all
from rollvault.plans import dossiers, extracts, reads
from rollvault.plans.scopes import cleared_students
from rollvault.policy import ADMIN, ANONYMOUS, STAFF_ROLES, STUDENT, Principal
from rollvault.sources.store import JsonRecords, open_store, retrying


def list_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
) -> DataFrame:
    """Return all accounts ordered by id, excluding credentials. Administrators only."""
    return reads.accounts(open_store(spark, data_dir, store_dir), caller)


def pending_role_requests(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
) -> DataFrame:
    """Return the numbered queue of pending role requests, newest first. Administrators only."""
    return reads.get_request_queue(open_store(spark, data_dir, store_dir), caller)


def public_course_catalog(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal = ANONYMOUS,
) -> DataFrame:
    """Return the public columns of every course. Available to all callers, including guests."""
    return reads.public_courses(open_store(spark, data_dir, store_dir), caller)


def staff_grade_book(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Return all grades, decrypted, in descending id order. Administrators and instructors only."""
    caller.require(STAFF_ROLES)
    return reads.grades(open_store(spark, data_dir, store_dir), caller, key)


def staff_attendance_view(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    student_id: int | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Return attendance within the caller's scope and clearance, optionally filtered by student or course.

    In a loaded store, a filtered read is pruned to the partitions of that student's or course's key range.
    """
    store = open_store(spark, data_dir, store_dir)
    effective_student_id = caller.student_id if caller.role == STUDENT else student_id
    filters = {"student_id": effective_student_id, "course_id": course_id}
    pruned_tables = {}
    if key_cols := [
        F.lit(value).alias(name) for name, value in filters.items() if value is not None
    ]:
        keys_df = spark.sql("VALUES (0)").select(key_cols)
        pruned_tables["attendance"] = store.matching("attendance", keys_df)
        if "student_id" in keys_df.columns:
            pruned_tables["student"] = store.matching(
                "student", keys_df.select("student_id")
            )
    return reads.attendance(
        ChainMap(pruned_tables, store), caller, student_id, course_id
    )


def search_attendance(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    texts: Sequence[str],
) -> DataFrame:
    """Search the caller's view of the attendance list, including display labels. Case-insensitive."""
    return reads.search_attendance(
        open_store(spark, data_dir, store_dir), caller, texts
    )


def search_public_courses(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal = ANONYMOUS,
    texts: Sequence[str],
) -> DataFrame:
    """Search the public course list for literal text. Case-insensitive."""
    return reads.search_courses(open_store(spark, data_dir, store_dir), caller, texts)


def search_grades(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    texts: Sequence[str],
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Search the administrator's view of the decrypted grade list, including display labels."""
    return reads.search_grades(
        open_store(spark, data_dir, store_dir), caller, key, texts
    )


def search_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    texts: Sequence[str],
) -> DataFrame:
    """Search the administrator's view of the account list, which excludes names and credentials."""
    return reads.search_accounts(open_store(spark, data_dir, store_dir), caller, texts)


@retrying
def admin_dashboard(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Publish the administrator's five lists as ``dashboard_*`` tables.

    Returns three summary row counts, computed from the published tables so that they always match.
    """
    caller.require([ADMIN])
    store = open_store(spark, data_dir, store_dir)
    dashboard_tables = {
        "users": reads.accounts(store, caller),
        "pending_requests": reads.list_pending_requests(store, caller),
        "grades": reads.grades(store, caller, key),
        "attendance": reads.attendance(store, caller),
        "courses": reads.public_courses(store, caller),
    }
    store.publish({f"dashboard_{name}": df for name, df in dashboard_tables.items()})
    return union_all(
        store[f"dashboard_{name}"].select(
            F.lit(name).alias("metric"), F.count("*").alias("row_count")
        )
        for name in ("users", "pending_requests", "grades")
    )


@retrying
def export_profiles_json(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
) -> DataFrame:
    """Export the student profiles within a staff member's clearance as JSON records, and read them back."""
    caller.require(STAFF_ROLES)
    store = open_store(spark, data_dir, store_dir)
    profiles_df = cleared_students(store, caller.clearance).select(
        *reads.PROFILE_COLUMNS
    )
    return store.save(
        "profile_export", JsonRecords(profiles_df, store.layout("student"))
    )


@retrying
def export_student_dossiers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    caller: Principal,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Export each student's personal data as one JSON record, within an administrator's clearance.

    Publishes ``student_dossiers``, which contains phone numbers and published grades in plaintext. Returns
    summary counts per dossier, computed by reading the export back.
    """
    caller.require([ADMIN])
    store = open_store(spark, data_dir, store_dir)
    layout = store.layout("student")
    dossiers_df = layout.gathered(dossiers.build_dossiers(store, caller.clearance, key))
    return dossiers.summarize_dossiers(
        store.save("student_dossiers", JsonRecords(dossiers_df, layout))
    )


def unified_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build each account's view of its own profile from the source table for its role."""
    return extracts.build_own_profiles(open_store(spark, data_dir, store_dir))


@retrying
def student_transcripts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Export each student account's published grades to ``transcripts`` as JSON.

    Accounts with no linked student are written to ``refused_transcripts``.
    """
    store = open_store(spark, data_dir, store_dir)
    layout = store.layout("student")
    transcripts = JsonRecords(
        extracts.transcripts(store, key, *layout.ranges().values()), layout
    )
    store.publish(
        {
            "transcripts": transcripts,
            "refused_transcripts": extracts.find_unlinked_students(store),
        }
    )
    return store["transcripts"]


@retrying
def scoped_attendance_extracts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Publish the attendance marks visible to each TA and student account as ``attendance_extracts``.

    Student accounts with no linked student are written to ``refused_extracts``.
    """
    store = open_store(spark, data_dir, store_dir)
    attendance_df = extracts.attendance_extracts(store)
    store.publish(
        {
            "attendance_extracts": attendance_df,
            "refused_extracts": extracts.find_unlinked_students(store),
        }
    )
    return store["attendance_extracts"]


def instructor_rosters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Build each instructor account's rosters, with attendance and latest grade, within its clearance."""
    return extracts.build_instructor_rosters(
        open_store(spark, data_dir, store_dir), key
    )
