"""Responses to logged read requests. Role and clearance come from the account, never from the session."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_failure, first_match
from rollvault.functions.text import trim_whitespace, parse_id
from rollvault.operators.joins import skew_join, union_all
from rollvault.plans.reads import ACCOUNT_COLUMNS, PROFILE_COLUMNS, PROFILE_DETAILS
from rollvault.plans.scopes import CLEARED, RELEASED, student_levels, with_ta_scope
from rollvault.plans.visible_marks import (
    MARK_AGGREGATIONS,
    count_visible_marks,
    mark_filter,
)
from rollvault.policy import ANONYMOUS, READ_PERMISSIONS, STUDENT, TA, is_permitted
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

SHOWN, ANSWERED = "shown", "answered"


def get_calls(tables: Tables, operation: str, *columns: Column | str) -> DataFrame:
    """Return ``call_id``, ``user_id`` and ``columns`` for each distinct call to ``operation``."""
    calls = tables["access_log"].where(F.col("operation") == operation)
    return calls.select("call_id", "user_id", *columns).distinct()


def with_caller(calls: DataFrame, users: DataFrame, *columns: str) -> DataFrame:
    """Add the caller's ``role``, ``clearance_level`` and ``columns``.

    Anonymous callers are treated as guests. Callers with no matching account get nulls, and ``known`` is false.
    """
    is_anonymous = F.col("user_id").isNull()
    accounts = users.select(
        "user_id", "role", "clearance_level", *columns, F.lit(True).alias("known")
    )
    return calls.join(accounts, "user_id", "left").withColumns(
        {
            "role": F.when(is_anonymous, ANONYMOUS.role).otherwise(F.col("role")),
            "clearance_level": F.when(is_anonymous, ANONYMOUS.clearance).otherwise(
                F.col("clearance_level")
            ),
            "known": is_anonymous | F.col("known").isNotNull(),
        }
    )


def named_student() -> Column:
    """Parse a profile call's student id. Unlike in an attendance filter, surrounding whitespace is allowed."""
    return parse_id(trim_whitespace("student_arg"))


def _effective_student_id(requested_id_col: str) -> Column:
    """Return the linked student id for student accounts, and the requested id for all other callers."""
    return F.when(F.col("role") == STUDENT, F.col("student_id")).otherwise(
        F.col(requested_id_col)
    )


def _permission_checks(operation: str) -> dict[str, Column]:
    return {"role_denied": F.col("role").isin(*READ_PERMISSIONS[operation])}


def _permission_and_link_checks(operation: str) -> dict[str, Column]:
    has_required_link = (F.col("role") != STUDENT) | F.col("student_id").isNotNull()
    return _permission_checks(operation) | {"not_linked": has_required_link}


def _build_responses(calls: DataFrame, *columns: str) -> DataFrame:
    """Return each call's outcome, with ``columns`` set to null for failed calls."""
    is_success = F.col("outcome").isin(SHOWN, ANSWERED)
    masked_cols = [F.when(is_success, F.col(name)).alias(name) for name in columns]
    return calls.select("call_id", "outcome", *masked_cols)


def authorize(tables: Tables) -> DataFrame:
    """Flag whether each distinct read or write request is ``allowed``, based only on role and operation."""
    id_cols_by_log = {
        "access_log": ("call_id", "user_id"),
        "commands": ("cmd_id", "actor_user_id"),
    }
    requests = union_all(
        tables[log]
        .select(F.lit(log), *id_cols, "operation")
        .toDF("log_name", "entry_id", "user_id", "operation")
        for log, id_cols in id_cols_by_log.items()
    )
    allowed = is_permitted(F.col("role"), F.col("operation")).alias("allowed")
    enriched = with_caller(requests.distinct(), tables["users"])
    return enriched.select(
        "log_name", "entry_id", "user_id", "role", "operation", allowed
    )


def get_user_contexts(tables: Tables) -> DataFrame:
    """Return the stored role, clearance and linked ids for each ``user_context`` call by an existing account."""
    calls = get_calls(tables, "user_context")
    return calls.join(tables["users"], "user_id").select("call_id", *ACCOUNT_COLUMNS)


def get_account_profiles(tables: Tables) -> DataFrame:
    """Return the response to each ``account_profile`` call: the caller's own account, for admins and TAs."""
    calls = with_caller(
        get_calls(tables, "account_profile"), tables["users"], "full_name", "email"
    )
    validated = calls.withColumn(
        "outcome", first_failure(_permission_checks("account_profile"), SHOWN)
    )
    return _build_responses(
        validated, "user_id", "role", "clearance_level", "full_name", "email"
    )


def get_student_profiles(tables: Tables) -> DataFrame:
    """Return the response to each ``student_profile`` call. Students above the caller's clearance appear missing."""
    calls = get_calls(tables, "student_profile", named_student().alias("named"))
    calls = with_caller(calls, tables["users"], "student_id")
    calls = with_ta_scope(
        tables, calls.withColumn("student_id", _effective_student_id("named"))
    )
    checks = _permission_and_link_checks("student_profile") | {
        "bad_argument": F.col("student_id").isNotNull(),
        "not_in_ta_courses": F.col("in_scope"),
        "no_row": F.expr(CLEARED),
    }
    validated = (
        calls.join(student_levels(tables, *PROFILE_DETAILS), "student_id", "left")
        .withColumn("outcome", first_failure(checks, SHOWN))
        .withColumn("clearance_level", F.col("student_level"))
    )
    return _build_responses(validated, *PROFILE_COLUMNS)


def summarize_attendance_calls(tables: Tables) -> DataFrame:
    """Return the mark count, present count and highest attendance id for each ``view_attendance`` call."""
    requested_ids = parse_id("student_arg").alias("named_student"), parse_id(
        "course_arg"
    ).alias("named_course")
    calls = with_caller(
        get_calls(tables, "view_attendance", *requested_ids),
        tables["users"],
        "student_id",
    )
    outcome = first_failure(_permission_and_link_checks("view_attendance"), ANSWERED)
    request_filter = mark_filter(
        clearance=F.col("clearance_level"),
        student_id=_effective_student_id("named_student"),
        course_id=F.col("named_course"),
        ta_user_id=F.when(F.col("role") == TA, F.col("user_id")),
    )
    authorized_filter = F.when(outcome == ANSWERED, request_filter)
    validated = materialize(
        calls.select(
            "call_id", outcome.alias("outcome"), authorized_filter.alias("filter")
        )
    )
    return _build_responses(count_visible_marks(tables, validated), *MARK_AGGREGATIONS)


def summarize_grade_calls(tables: Tables) -> DataFrame:
    """Return the grade count, unpublished count and highest grade id for each ``view_grades`` call."""
    global_scope = F.struct(F.lit(None).cast("bigint").alias("student_id"))
    student_scope = F.struct("student_id")
    scopes = F.when(F.expr(RELEASED), F.array(global_scope, student_scope)).otherwise(
        F.array(global_scope)
    )
    totals = (
        tables["grades"]
        .withColumn("scope", F.explode(scopes))
        .groupBy("scope")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(~F.col("is_published")).alias("unpublished_count"),
            F.max("grade_id").alias("top_grade_id"),
        )
    )
    calls = with_caller(
        get_calls(tables, "view_grades"), tables["users"], "student_id"
    ).withColumns(
        {
            "outcome": first_failure(
                _permission_and_link_checks("view_grades"), ANSWERED
            ),
            "scope": F.when(F.col("role") == STUDENT, student_scope).otherwise(
                global_scope
            ),
        }
    )
    calls_with_totals = skew_join(calls, totals, "scope").fillna(
        0, ["row_count", "unpublished_count"]
    )
    return _build_responses(
        calls_with_totals, "row_count", "unpublished_count", "top_grade_id"
    )


def find_stale_sessions(tables: Tables) -> DataFrame:
    """Return the calls whose cached session role or clearance does not match the stored account."""
    calls = tables["access_log"].select(
        "call_id", "user_id", "session_role", "session_clearance"
    )
    calls = with_caller(calls, tables["users"]).withColumnsRenamed(
        {"role": "stored_role", "clearance_level": "stored_clearance"}
    )
    finding = first_match(
        {
            "unknown_account": ~F.col("known"),
            "role_differs": ~F.col("session_role").eqNullSafe(F.col("stored_role")),
            "clearance_higher": F.col("session_clearance") > F.col("stored_clearance"),
            "clearance_differs": ~F.col("session_clearance").eqNullSafe(
                F.col("stored_clearance")
            ),
        }
    )
    comparison_cols = [
        "session_role",
        "stored_role",
        "session_clearance",
        "stored_clearance",
    ]
    findings = calls.select(
        "call_id", "user_id", *comparison_cols, finding.alias("finding")
    )
    return findings.where(F.col("finding").isNotNull()).distinct()
