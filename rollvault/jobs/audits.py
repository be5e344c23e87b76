"""Read-only jobs that audit access, accounts and credentials."""

from pyspark.sql import DataFrame, SparkSession

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.plans import (
    calls,
    credentials,
    grant_chains,
    identities,
    roles,
    usage,
    visibility,
)
from rollvault.plans.commands import load_commands
from rollvault.sources.store import open_store


def account_access_review(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the student profiles, attendance records and grades that each account can read."""
    return visibility.access_review(open_store(spark, data_dir, store_dir))


def promotion_impact(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the profiles, attendance records and grades each pending role request would expose if approved."""
    return visibility.promotion_impact(open_store(spark, data_dir, store_dir))


def student_exposure_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Count the staff accounts that can read each student's profile and those that have accessed it."""
    return visibility.student_exposure(open_store(spark, data_dir, store_dir))


def unused_ta_assignments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find unused TA assignments and report how much access revoking each would remove."""
    return visibility.unused_assignments(open_store(spark, data_dir, store_dir))


def stale_session_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find requests whose cached role or clearance does not match the account's."""
    return calls.find_stale_sessions(open_store(spark, data_dir, store_dir))


def calls_without_sign_in(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    max_age_hours: int = 12,
) -> DataFrame:
    """Find requests from accounts with no sign-in during the preceding ``max_age_hours``."""
    return credentials.find_calls_without_sign_in(
        open_store(spark, data_dir, store_dir), key, max_age_hours
    )


def guessed_sign_ins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_failures: int = 3,
    within_minutes: int = 60,
) -> DataFrame:
    """Find possible brute-force sign-ins: successes that follow repeated failures for the same username."""
    store = open_store(spark, data_dir, store_dir)
    return credentials.find_brute_force_sign_ins(
        store, key, min_failures, within_minutes
    )


def audit_credentials(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Find accounts with ambiguous usernames or widely shared passwords, without disclosing either."""
    return credentials.find_shared_credentials(
        open_store(spark, data_dir, store_dir)["users"], key
    )


def frequent_sign_in_names(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_share: float = 0.002,
) -> DataFrame:
    """Find usernames that account for a disproportionate share of all sign-in attempts."""
    return usage.find_frequent_usernames(
        open_store(spark, data_dir, store_dir)["sign_ins"], min_share
    )


def approx_active_accounts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    relative_error: float = 0.02,
) -> DataFrame:
    """Estimate daily and weekly distinct account counts for each read operation."""
    return usage.estimate_active_accounts(
        open_store(spark, data_dir, store_dir)["access_log"], relative_error
    )


def audit_account_links(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find accounts whose role, clearance and linked records are inconsistent, e.g. after a promotion."""
    return identities.account_link_findings(open_store(spark, data_dir, store_dir))


def duplicate_student_clusters(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_holders: int = identities.MAX_STUDENTS_PER_MATCH_KEY,
) -> DataFrame:
    """Cluster duplicate student registrations and flag those below their cluster's highest clearance."""
    return identities.find_duplicate_students(
        open_store(spark, data_dir, store_dir)["student"], max_holders
    )


def role_queue_triage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Classify pending role requests as ready for a decision, invalid, stale or duplicate."""
    return roles.triage_queue(open_store(spark, data_dir, store_dir))


def admin_grant_chains(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Trace transitive Admin role grants, where newly approved administrators go on to approve others."""
    store = open_store(spark, data_dir, store_dir)
    return grant_chains.build_admin_grant_chains(
        store, load_commands(store, "approve_request")
    )
