"""Jobs that compute responses to logged sign-ins and read requests."""

from pyspark.sql import DataFrame, SparkSession

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.plans import calls, credentials
from rollvault.sources.store import open_store, retrying


@retrying
def resolve_sign_ins(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY
) -> DataFrame:
    """Match each sign-in attempt to an account, and publish ``resolved_sign_ins`` without credentials."""
    store = open_store(spark, data_dir, store_dir)
    return store.save("resolved_sign_ins", credentials.resolve_sign_ins(store, key))


@retrying
def authorize_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Label each read and write request as allowed or denied by role, and publish ``labelled_requests``."""
    store = open_store(spark, data_dir, store_dir)
    return store.save("labelled_requests", calls.authorize(store))


def user_contexts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Look up the role, clearance and linked records for each user context request."""
    return calls.get_user_contexts(open_store(spark, data_dir, store_dir))


def account_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Resolve each request for the caller's own account profile. Only administrators and TAs have one."""
    return calls.get_account_profiles(open_store(spark, data_dir, store_dir))


@retrying
def answer_profile_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Build the response to each student profile request, and publish ``profile_answers``.

    Role, ownership, TA scope and clearance are checked in order. Responses omit phone numbers and ciphertext.
    """
    store = open_store(spark, data_dir, store_dir)
    return store.save("profile_answers", calls.get_student_profiles(store))


@retrying
def answer_attendance_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize the records visible to each attendance request, and publish ``attendance_answers``."""
    store = open_store(spark, data_dir, store_dir)
    return store.save("attendance_answers", calls.summarize_attendance_calls(store))


@retrying
def answer_grade_calls(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Summarize the grades visible to each grade request, and publish ``grade_answers``.

    Staff see all grades; students see their own published grades. Request arguments and clearance are ignored.
    """
    store = open_store(spark, data_dir, store_dir)
    return store.save("grade_answers", calls.summarize_grade_calls(store))
