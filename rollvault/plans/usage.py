"""Portal usage metrics: active accounts, frequent usernames, operation shares and daily activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import any_of
from rollvault.functions.crypto import Key
from rollvault.functions.text import (
    blank_as_null,
    normalize_text,
    trim_whitespace,
    parse_id,
)
from rollvault.functions.times import truncate_to_day, truncate_to_week
from rollvault.operators.joins import skew_join
from rollvault.plans.credentials import (
    get_account_name_digests,
    summarize_daily_attempts,
)
from rollvault.policy import READ_PERMISSIONS, is_permitted
from rollvault.sources.schemas import Tables

READ_OPERATIONS = tuple(READ_PERMISSIONS)
NIGHT_ENDS_AT_HOUR = 6


def estimate_active_accounts(access_log: DataFrame, relative_error: float) -> DataFrame:
    """Estimate the number of distinct accounts per operation, by day and by week.

    HyperLogLog sketches have a fixed size, are merged before the shuffle, and are unaffected by duplicates or
    row order.
    """
    periods = F.stack(
        F.lit(2),
        F.lit("day"),
        truncate_to_day("called_at"),
        F.lit("week"),
        truncate_to_week("called_at"),
    )
    return (
        access_log.where("user_id IS NOT NULL AND operation IS NOT NULL")
        .select(periods.alias("period_kind", "period_start"), "operation", "user_id")
        .groupBy("period_kind", "period_start", "operation")
        .agg(
            F.approx_count_distinct("user_id", relative_error).alias("active_accounts")
        )
    )


def find_frequent_usernames(sign_ins: DataFrame, min_share: float) -> DataFrame:
    """Return exact counts for usernames entered in at least ``min_share`` of all attempts with a username."""
    attempts = (
        sign_ins.select("attempt_id", normalize_text("username").alias("username"))
        .distinct()
        .dropna()
    )
    counts = attempts.groupBy("username").agg(F.count("*").alias("attempts"))
    return counts.where(
        F.col("attempts") / counts.agg(F.sum("attempts")).scalar() >= min_share
    )


def operation_shares(tables: Tables, min_calls: int) -> DataFrame:
    """Compute each read operation's share of calls per account with at least ``min_calls`` recognized calls."""
    operation = F.col("operation")
    read_calls = tables["access_log"].where(operation.isin(*READ_OPERATIONS))
    calls = read_calls.select("call_id", "user_id", "operation").distinct()
    shares = [
        (F.count_if(operation == name) / F.count("*")).alias(name)
        for name in READ_OPERATIONS
    ]
    accounts = calls.groupBy("user_id").agg(F.count("*").alias("calls"), *shares)
    roles = tables["users"].select("user_id", "role")
    return roles.join(accounts.where(F.col("calls") >= min_calls), "user_id")


def daily_activity(tables: Tables, key: Key) -> DataFrame:
    """Aggregate calls and sign-ins (matched by username) for each account and ``day`` with at least one call."""
    role = F.col("role")
    has_invalid_argument = any_of(
        blank_as_null(trim_whitespace(name)).isNotNull()
        & parse_id(trim_whitespace(name)).isNull()
        for name in ("student_arg", "course_arg")
    )
    is_stale_session = ~F.col("session_role").eqNullSafe(role) | (
        F.col("session_clearance") > F.col("clearance_level")
    )
    daily_stats = (
        tables["access_log"]
        .distinct()
        .join(tables["users"].select("user_id", "role", "clearance_level"), "user_id")
        .groupBy("user_id", "role", truncate_to_day("called_at").alias("day"))
        .agg(
            F.count("*").alias("calls"),
            F.count_distinct(parse_id(trim_whitespace("student_arg"))).alias(
                "students_named"
            ),
            F.count_if(F.hour("called_at") < NIGHT_ENDS_AT_HOUR).alias("night_calls"),
            F.count_if(~is_permitted(role, F.col("operation"), READ_PERMISSIONS)).alias(
                "denied_calls"
            ),
            F.count_if(has_invalid_argument).alias("junk_arguments"),
            F.count_if(is_stale_session).alias("stale_calls"),
        )
    )
    daily_stats = daily_stats.join(
        get_account_name_digests(tables["users"], key), "user_id"
    )
    daily_stats = skew_join(
        daily_stats, summarize_daily_attempts(tables, key), ["name_digest", "day"]
    ).drop("name_digest")
    return daily_stats.fillna(0, ["failed_sign_ins", "addresses"])
