"""Match sign-in attempts against encrypted account credentials.

Credentials are hashed to keyed digests as soon as they are read, so no shuffle file, intermediate table or
result contains a username or a password.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_match, translate
from rollvault.functions.crypto import Key
from rollvault.functions.text import blank_as_null, trim_whitespace
from rollvault.functions.times import truncate_to_day
from rollvault.operators.joins import skew_join, union_all
from rollvault.operators.ordering import count_between, running
from rollvault.policy import GUEST, MEMBER_ROLES
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

SIGNED_IN = "signed_in"

# Minimum number of accounts that must share a credential to trigger each finding.
SHARING_LIMITS = {"shared_username": 2, "shared_login": 2, "common_password": 3}


def _digest(key: Key, *parts: Column | str) -> Column:
    """Return a keyed digest of the parts, or null if any is null. Length prefixes keep boundaries unambiguous."""
    prefixed_parts = [
        token
        for part in parts
        for token in (F.length(part).cast("string"), F.lit(":"), part)
    ]
    return F.unhex(key.derive("credential digest").digest(F.concat(*prefixed_parts)))


def _with_stored_credentials(users: DataFrame, key: Key) -> DataFrame:
    """Add the decrypted ``name`` (lowercased, right-trimmed) and ``password``. Undecryptable values never match."""
    name = F.lower(F.rtrim(key.decrypt("username_encrypted")))
    return users.withColumns(
        {"name": name, "password": key.decrypt("password_encrypted")}
    )


def _with_normalized_name(sign_ins: DataFrame) -> DataFrame:
    """Add ``name``, the trimmed and lowercased username."""
    return sign_ins.withColumn("name", F.lower(trim_whitespace("username")))


class _SignInMethods:
    """The four sign-in methods. An attempt uses exactly one; an account accepts one or two."""

    def __init__(self):
        self.role = F.col("role")
        self.password = F.col("password")
        empty = F.lit("")
        self.as_any_member = self._way("any member", empty, self.password)
        self.as_named_role = self._way("named role", self.role, self.password)
        self.as_guest_without_password = self._way(
            "guest without password", empty, empty
        )
        self.as_guest_with_any_password = self._way(
            "guest with any password", empty, empty
        )

    @staticmethod
    def _way(kind: str, role: Column, password: Column) -> Column:
        return F.struct(
            F.lit(kind).alias("kind"), role.alias("role"), password.alias("password")
        )

    def of_account(self) -> Column:
        """Return an array of accepted methods. Guests need no password, and accept any if their own is empty."""
        any_password = F.when(self.password == "", self.as_guest_with_any_password)
        return (
            F.when(
                self.role == GUEST,
                F.array(self.as_guest_without_password, any_password),
            )
            .when(
                self.role.isin(*MEMBER_ROLES),
                F.array(self.as_named_role, self.as_any_member),
            )
            .otherwise(F.array(self.as_named_role))
        )

    def of_attempt(self) -> Column:
        """Return the method used by a sign-in attempt."""
        return (
            F.when(self.role.isNull(), self.as_any_member)
            .when(self.role != GUEST, self.as_named_role)
            .when(self.password != "", self.as_guest_with_any_password)
            .otherwise(self.as_guest_without_password)
        )


def resolve_sign_ins(tables: Tables, key: Key, **extra_columns: Column) -> DataFrame:
    """Return each distinct attempt's ``outcome``, its account if ``signed_in``, and any ``extra_columns``.

    An attempt without a role tries the member roles in order, with ties broken by the lowest user id.
    Accounts are first deduplicated to one per username and sign-in method, so an attempt joins at most one row,
    however many accounts share its username.
    """
    methods = _SignInMethods()
    credential = _digest(key, "name", "way.kind", "way.role", "way.password")
    role_priority = F.array_position(F.lit(list(MEMBER_ROLES)), F.col("role"))
    accounts_by_credential = (
        _with_stored_credentials(tables["users"], key)
        .withColumn("way", F.explode(methods.of_account()))
        .withColumn("credential", credential)
        .groupBy("credential")
        .agg(
            F.min(F.struct(role_priority, "user_id", "role", "clearance_level")).alias(
                "account"
            )
        )
    )
    is_incomplete = blank_as_null("name").isNull() | blank_as_null("password").isNull()
    attempts = (
        _with_normalized_name(tables["sign_ins"])
        .withColumn("blank", F.col("role").isNull() & is_incomplete)
        .withColumn("way", F.when(~F.col("blank"), methods.of_attempt()))
        .withColumns({"credential": credential, **extra_columns})
        .select("attempt_id", "blank", "credential", *extra_columns)
        .distinct()
    )
    outcome = first_match(
        {"blank": F.col("blank"), SIGNED_IN: F.col("account").isNotNull()}, "no_match"
    )
    return skew_join(attempts, accounts_by_credential, "credential").select(
        "attempt_id",
        outcome.alias("outcome"),
        "account.user_id",
        "account.role",
        "account.clearance_level",
        *extra_columns,
    )


def find_calls_without_sign_in(
    tables: Tables, key: Key, max_age_hours: int
) -> DataFrame:
    """Find calls by member accounts whose credentials were not submitted in the preceding ``max_age_hours``.

    This is an as-of join, implemented as a forward fill over a combined timeline of attempts and calls per login.
    """
    login = _digest(key, "name", "password").alias("login")
    members = _with_stored_credentials(
        tables["users"].where(F.col("role").isin(*MEMBER_ROLES)), key
    ).select("user_id", login)
    calls = tables["access_log"].select(
        "call_id", "user_id", F.col("called_at").alias("at")
    )
    attempts = _with_normalized_name(tables["sign_ins"]).select(
        login, F.col("attempted_at").alias("at")
    )
    is_attempt = F.col("call_id").isNull()
    timeline = running(
        materialize(
            union_all([calls.distinct().join(members, "user_id"), attempts.distinct()])
        ),
        ["login"],
        ["at", "call_id"],
        previous={
            "last_sign_in_at": F.when(
                is_attempt & F.col("login").isNotNull(), F.col("at")
            )
        },
    )
    has_recent_sign_in = F.col("last_sign_in_at") >= F.col("at") - F.make_dt_interval(
        hours=F.lit(max_age_hours)
    )
    unauthenticated_calls = timeline.where(
        ~is_attempt & ~has_recent_sign_in.eqNullSafe(True)
    )
    return unauthenticated_calls.select(
        "call_id", "user_id", F.col("at").alias("called_at"), "last_sign_in_at"
    )


def find_brute_force_sign_ins(
    tables: Tables, key: Key, min_failures: int, within_minutes: int
) -> DataFrame:
    """Find successful sign-ins that follow at least ``min_failures`` recent failures for the same username."""
    succeeded = F.col("outcome") == SIGNED_IN
    attempted_at = F.col("attempted_at")
    attempts = materialize(
        resolve_sign_ins(
            tables, key, name_digest=_digest(key, "name"), attempted_at=attempted_at
        )
    )
    with_failure_counts = count_between(
        spans=attempts.where(succeeded).select(
            "attempt_id", "user_id", "attempted_at", "name_digest"
        ),
        events=attempts.where(~succeeded).select("name_digest", "attempted_at"),
        start=attempted_at - F.make_dt_interval(mins=F.lit(within_minutes)),
        end=attempted_at,
        name="failures",
    )
    return with_failure_counts.where(F.col("failures") >= min_failures).drop(
        "name_digest"
    )


def find_shared_credentials(users: DataFrame, key: Key) -> DataFrame:
    """Return one row per account and ``finding`` in ``SHARING_LIMITS``; ``group_size`` counts the sharing accounts."""
    digests = _with_stored_credentials(users, key).select(
        "user_id",
        _digest(key, "name").alias("shared_username"),
        _digest(key, "name", "password").alias("shared_login"),
        _digest(key, blank_as_null("password")).alias("common_password"),
    )
    unpivoted = materialize(digests).unpivot(
        "user_id", list(SHARING_LIMITS), "finding", "digest"
    )
    groups = unpivoted.groupBy("finding", "digest").agg(
        F.count("*").alias("group_size")
    )
    shared = groups.where(F.col("group_size") >= translate("finding", SHARING_LIMITS))
    return skew_join(unpivoted, shared, ["finding", "digest"], "inner").select(
        "user_id", "finding", "group_size"
    )


def get_account_name_digests(users: DataFrame, key: Key) -> DataFrame:
    """Return each account's ``user_id`` and ``name_digest``."""
    return _with_stored_credentials(users, key).select(
        "user_id", _digest(key, "name").alias("name_digest")
    )


def summarize_daily_attempts(tables: Tables, key: Key) -> DataFrame:
    """Count failed attempts and distinct addresses with a successful sign-in, per ``name_digest`` and ``day``."""
    signed_in = F.col("outcome") == SIGNED_IN
    attempts = resolve_sign_ins(
        tables,
        key,
        name_digest=_digest(key, "name"),
        day=truncate_to_day("attempted_at"),
        sender=F.col("client_addr"),
    )
    return attempts.groupBy("name_digest", "day").agg(
        F.count_if(~signed_in).alias("failed_sign_ins"),
        F.count_distinct(F.when(signed_in, F.col("sender"))).alias("addresses"),
    )
