"""Access-controlled reads. Unauthorized roles raise; rows above the caller's clearance are silently filtered out."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key
from rollvault.functions.times import format_http_date
from rollvault.operators.joins import matching
from rollvault.operators.ordering import number_rows
from rollvault.operators.search import search_rows
from rollvault.plans.scopes import ENROLLMENT_KEYS, RELEASED, cleared_students
from rollvault.policy import (
    ADMIN,
    PENDING,
    READ_PERMISSIONS,
    STUDENT,
    TA,
    AccessDenied,
    Principal,
)
from rollvault.sources.schemas import Tables

ACCOUNT_COLUMNS = ("user_id", "role", "clearance_level", "student_id", "instructor_id")
PROFILE_DETAILS = ("full_name", "email", "dob", "department")
PROFILE_COLUMNS = ("student_id", *PROFILE_DETAILS, "clearance_level")
GRADE_COLUMNS = (
    "grade_id",
    *ENROLLMENT_KEYS,
    "grade",
    "is_published",
    "date_entered",
    "published_date",
)
PUBLIC_COURSE_COLUMNS = ("course_id", "course_name", "public_info")
MARK_COLUMNS = (
    "attendance_id",
    *ENROLLMENT_KEYS,
    "status",
    "date_recorded",
    "recorded_by_user_id",
)


def get_principal(tables: Tables, user_id: int) -> Principal:
    """Return the principal for an account, with its current role and clearance."""
    account = (
        tables["users"]
        .where(F.col("user_id") == user_id)
        .select(*ACCOUNT_COLUMNS)
        .first()
    )
    if account is None:
        raise AccessDenied(f"there is no account {user_id}")
    return Principal(
        account.role, account.clearance_level, account.user_id, account.student_id
    )


def _get_own_student_id(caller: Principal) -> int:
    if caller.student_id is None:
        raise AccessDenied("this account is not linked to a student")
    return caller.student_id


def _filter_to_own_courses(
    tables: Tables, caller: Principal, df: DataFrame
) -> DataFrame:
    assignments = tables["ta_course"].where(
        F.col("ta_user_id") == F.lit(caller.user_id)
    )
    return matching(df, assignments, "course_id")


def accounts(tables: Tables, caller: Principal) -> DataFrame:
    """Return all accounts ordered by id, excluding credentials."""
    caller.require(READ_PERMISSIONS["list_users"])
    return tables["users"].select(*ACCOUNT_COLUMNS).orderBy("user_id")


def _display_label(column: Column | str, default: str) -> Column:
    return F.coalesce(
        (F.col(column) if isinstance(column, str) else column).cast("string"),
        F.lit(default),
    )


def search_accounts(
    tables: Tables, caller: Principal, texts: Iterable[str]
) -> DataFrame:
    """Search account ids and display labels for each term in ``texts``."""
    caller.require(READ_PERMISSIONS["list_users"])
    labels = {
        "role_label": _display_label("role", "null"),
        "clearance_label": _display_label("clearance_level", "null"),
        "student_label": _display_label("student_id", "-"),
        "instructor_label": _display_label("instructor_id", "-"),
    }
    labeled_df = tables["users"].withColumns(labels).select("user_id", *labels)
    return search_rows(labeled_df, labeled_df.columns, texts)


def list_pending_requests(tables: Tables, caller: Principal) -> DataFrame:
    """Return pending role requests, newest first."""
    caller.require(READ_PERMISSIONS["list_pending"])
    pending = (
        tables["role_requests"]
        .where(F.col("status") == PENDING)
        .orderBy(_newest_request_first())
    )
    return pending.withColumnRenamed("current_role", "role_at_request").select(
        "request_id",
        "user_id",
        "role_at_request",
        "requested_role",
        "reason",
        "request_date",
        "status",
    )


def get_request_queue(tables: Tables, caller: Principal) -> DataFrame:
    """Return pending role requests, newest first, with a 1-based ``queue_position``."""
    queue = number_rows(
        list_pending_requests(tables, caller), _newest_request_first(), "queue_position"
    )
    return queue.rows.orderBy("queue_position")


def _newest_request_first() -> list[Column]:
    return [F.desc("request_date"), F.desc("request_id")]


def _select_public_courses(tables: Tables, caller: Principal) -> DataFrame:
    caller.require(READ_PERMISSIONS["public_courses"])
    return tables["course"].select(*PUBLIC_COURSE_COLUMNS)


def public_courses(tables: Tables, caller: Principal) -> DataFrame:
    """Return all courses ordered by id, excluding the internal description and instructor."""
    return _select_public_courses(tables, caller).orderBy("course_id")


def search_courses(
    tables: Tables, caller: Principal, texts: Iterable[str]
) -> DataFrame:
    """Search the public course columns for each term in ``texts``."""
    return search_rows(
        _select_public_courses(tables, caller), PUBLIC_COURSE_COLUMNS, texts
    )


def student_profile(
    tables: Tables, caller: Principal, student_id: int | None = None
) -> DataFrame:
    """Return a student profile. Students always get their own; TAs may only read students in their courses."""
    caller.require(READ_PERMISSIONS["student_profile"])
    if caller.role == STUDENT:
        student_id = _get_own_student_id(caller)
    is_target = F.col("student_id") == F.lit(student_id)
    if (
        caller.role == TA
        and _filter_to_own_courses(
            tables, caller, tables["enrollment"].where(is_target)
        ).isEmpty()
    ):
        raise AccessDenied(
            "a TA may read only students who are enrolled in their courses"
        )
    return (
        cleared_students(tables, caller.clearance)
        .where(is_target)
        .select(*PROFILE_COLUMNS)
    )


def grades(tables: Tables, caller: Principal, key: Key) -> DataFrame:
    """Return decrypted grades by descending id. Staff see all grades, students only their own published ones."""
    caller.require(READ_PERMISSIONS["view_grades"])
    grades_df = tables["grades"]
    if caller.role == STUDENT:
        grades_df = grades_df.where(
            F.expr(RELEASED) & (F.col("student_id") == _get_own_student_id(caller))
        )
    # Sort first to keep plaintext grades out of shuffle files and avoid decrypting in the sort's sampling pass.
    return (
        grades_df.orderBy(F.desc("grade_id"))
        .withColumn("grade", key.decrypt_grade())
        .select(*GRADE_COLUMNS)
    )


def search_grades(
    tables: Tables, caller: Principal, key: Key, texts: Iterable[str]
) -> DataFrame:
    """Search the ids and display labels of grades for each term in ``texts``. Administrators only."""
    caller.require([ADMIN])
    labels = {
        "grade_label": _display_label(key.decrypt_grade(), ""),
        "published_label": F.when(F.col("is_published"), "Yes").otherwise("No"),
        "entered_label": _display_label(format_http_date("date_entered"), "-"),
        "published_date_label": _display_label(format_http_date("published_date"), "-"),
    }
    matches = search_rows(
        tables["grades"].withColumns(labels),
        ["grade_id", *ENROLLMENT_KEYS, *labels],
        texts,
    )
    return matches.select("search_text", "grade_id", *labels)


def _get_visible_marks(
    tables: Tables,
    caller: Principal,
    student_id: int | None = None,
    course_id: int | None = None,
) -> DataFrame:
    caller.require(READ_PERMISSIONS["view_attendance"])
    marks = tables["attendance"]
    if caller.role == STUDENT:
        student_id = _get_own_student_id(caller)
    if student_id is not None:
        marks = marks.where(F.col("student_id") == student_id)
    if course_id is not None:
        marks = marks.where(F.col("course_id") == course_id)
    if caller.role == TA:
        marks = _filter_to_own_courses(tables, caller, marks)
    students = cleared_students(tables, caller.clearance)
    return marks.join(students, "student_id", "left_semi").select(*MARK_COLUMNS)


def attendance(
    tables: Tables,
    caller: Principal,
    student_id: int | None = None,
    course_id: int | None = None,
) -> DataFrame:
    """Return attendance within the caller's clearance by descending id. Students see their own, TAs their courses'."""
    return _get_visible_marks(tables, caller, student_id, course_id).orderBy(
        F.desc("attendance_id")
    )


def search_attendance(
    tables: Tables, caller: Principal, texts: Iterable[str]
) -> DataFrame:
    """Search the ids and display labels of visible attendance marks for each term in ``texts``."""
    labels = {
        "status_label": F.when(F.col("status"), "Present").otherwise("Absent"),
        "date_label": format_http_date("date_recorded"),
        "recorder_label": _display_label("recorded_by_user_id", "-"),
    }
    labeled_df = _get_visible_marks(tables, caller).withColumns(labels)
    matches = search_rows(
        labeled_df, ["attendance_id", "student_id", "course_id", *labels], texts
    )
    return matches.select("search_text", "attendance_id", *labels)
