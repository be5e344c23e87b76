"""Resolve each role request to a single decision, regardless of route (batch or stream) or arrival order.

The valid decision with the lowest ``cmd_id`` takes precedence. Since a lower one may arrive late,
``role_decisions`` stores what is needed to roll a decision back: its command and, for an approval, the account's
role before any approval. ``invalid_approvals`` stores the rejections whose reason a late decision would change.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import translate
from rollvault.operators.edits import Edit
from rollvault.operators.joins import (
    get_latest_per_key,
    skew_join,
    matching,
    apply_updates,
    union_all,
)
from rollvault.plans.commands import (
    APPLIED_COMMANDS,
    APPROVAL,
    REFUSED_COMMANDS,
    REMOVED_AT,
    Effects,
    is_applied,
)
from rollvault.plans.roles import STATUS_BY_OUTCOME, validate_decisions
from rollvault.policy import APPROVED, DENIED, PENDING
from rollvault.sources.schemas import Field, Table, Tables
from rollvault.sources.scratch import materialize

BATCH, STREAM = "batch", "stream"

ROLE_DECISIONS = "role_decisions"
# ``other_status`` is the last status that the other route assigned to the request, if any.
DECISION_TABLE = Table(
    "request_id",
    Field("user_id", "bigint"),
    Field("requested_role", "string"),
    Field("status", "string"),
    Field("cmd_id", "bigint"),
    Field("decided_by", "bigint"),
    Field("decided_at", "timestamp_ntz"),
    Field("role_before", "string"),
    Field("route", "string"),
    Field("other_status", "string"),
)
METADATA_COLUMNS = ("role_before", "route", "other_status")

INVALID_APPROVALS = "invalid_approvals"
_INVALID_APPROVAL_TABLE = Table("cmd_id", Field("request_id", "bigint"))
DECISION_TABLES = {
    ROLE_DECISIONS: DECISION_TABLE,
    INVALID_APPROVALS: _INVALID_APPROVAL_TABLE,
}

_OPERATIONS = {APPROVED: "approve_request", DENIED: "deny_request"}


def _is_approved(status_column: str = "status") -> Column:
    return F.col(status_column) == APPROVED


def revert_provisional_roles(
    tables: Tables, watermark_cmd_id: int | None = None
) -> DataFrame:
    """Return the accounts without the role changes that could still be rolled back.

    Authorizing actors against these roles gives the same result in any arrival order. Approvals up to and
    including ``watermark_cmd_id`` are kept: the caller guarantees that no lower ``cmd_id`` can still arrive.
    """
    is_final = F.col("cmd_id") <= F.lit(watermark_cmd_id)
    role_updates = (
        tables[ROLE_DECISIONS]
        .where(_is_approved())
        .select(
            "user_id",
            F.when(is_final, F.col("cmd_id")).alias("cmd_id"),
            F.when(is_final, F.col("requested_role"))
            .otherwise(F.col("role_before"))
            .alias("role"),
        )
    )
    return apply_updates(
        tables["users"],
        get_latest_per_key(role_updates, "user_id", "cmd_id"),
        "user_id",
        ["role"],
    )


def settle(tables: Tables, commands: DataFrame, route: str) -> Effects:
    """Validate and apply new approvals and denials.

    A decision with a lower ``cmd_id`` supersedes the request's current one, whose role change is rolled back
    and whose command is retroactively rejected as ``not_pending``. Later approvals rejected as ``invalid_role``
    are also updated to ``not_pending``, since the request would already have been decided.
    """
    outcomes = materialize(
        validate_decisions({"role_requests": _reopen_requests(tables)}, commands)
    )
    new_decisions = materialize(_build_new_decisions(tables, outcomes, route))
    superseded_decisions = new_decisions.where("lost IS NOT NULL").select("lost.*")
    rejections = superseded_decisions.select(
        "cmd_id",
        F.col("decided_at").alias("received_at"),
        F.col("decided_by").alias("actor_user_id"),
        translate("status", _OPERATIONS).alias("operation"),
        F.lit("not_pending").alias("outcome"),
    )
    invalid_approvals = _INVALID_APPROVAL_TABLE.conform(
        outcomes.where("outcome = 'invalid_role'")
    )
    superseded_approvals = _find_superseded_approvals(tables, new_decisions)
    changes = {
        "role_requests": new_decisions.select("request_id", "status"),
        "users": materialize(
            _resolve_new_roles(tables, new_decisions, superseded_decisions)
        ),
        ROLE_DECISIONS: superseded_decisions.select("request_id"),
        APPLIED_COMMANDS: superseded_decisions.select("cmd_id"),
        REFUSED_COMMANDS: superseded_approvals.withColumn(
            "outcome", F.lit("not_pending")
        ),
        INVALID_APPROVALS: superseded_approvals,
    }
    return Effects(
        union_all([outcomes, rejections]),
        appended={
            ROLE_DECISIONS: DECISION_TABLE.conform(new_decisions),
            INVALID_APPROVALS: invalid_approvals,
        },
        edited={name: [Edit(df)] for name, df in changes.items()},
    )


def _reopen_requests(tables: Tables) -> DataFrame:
    """Return the requests, treating decided ones as pending for commands that precede their decision."""
    current_decisions = tables[ROLE_DECISIONS].select(
        "request_id", F.col("cmd_id").alias(REMOVED_AT)
    )
    status = F.when(F.col(REMOVED_AT).isNull(), F.col("status")).otherwise(PENDING)
    return (
        tables["role_requests"]
        .join(current_decisions, "request_id", "left")
        .withColumn("status", status)
    )


def _find_superseded_approvals(tables: Tables, new_decisions: DataFrame) -> DataFrame:
    """Return the ``cmd_id`` of each ``invalid_role`` approval that follows a new decision on its request."""
    decision_ids = new_decisions.select(
        "request_id", F.col("cmd_id").alias("deciding_cmd_id")
    )
    approvals = skew_join(
        tables[INVALID_APPROVALS], decision_ids, "request_id", "inner"
    )
    return approvals.where("cmd_id > deciding_cmd_id").select("cmd_id")


def _build_new_decisions(tables: Tables, outcomes: DataFrame, route: str) -> DataFrame:
    """Build a ``role_decisions`` row for each applied command, with the superseded row in the ``lost`` struct."""
    current_decisions = tables[ROLE_DECISIONS]
    new_decisions = outcomes.where(is_applied()).select(
        "request_id",
        "user_id",
        "requested_role",
        translate("outcome", STATUS_BY_OUTCOME).alias("status"),
        "cmd_id",
        F.col("actor_user_id").alias("decided_by"),
        F.col("received_at").alias("decided_at"),
    )
    new_decisions = new_decisions.join(
        current_decisions.select("request_id", F.struct("*").alias("lost")),
        "request_id",
        "left",
    )
    new_decisions = skew_join(
        new_decisions, tables["users"].select("user_id", "role"), "user_id"
    )
    original_roles = (
        current_decisions.where(_is_approved())
        .groupBy("user_id")
        .agg(F.max("role_before").alias("first_role"))
    )
    new_decisions = skew_join(
        new_decisions, original_roles.withColumn("promoted", F.lit(True)), "user_id"
    )
    role_before = F.when(F.col("promoted"), F.col("first_role")).otherwise(
        F.col("role")
    )
    superseded = F.col("lost")
    other_status = F.when(superseded.route != route, superseded.status).otherwise(
        superseded.other_status
    )
    return new_decisions.withColumns(
        {
            "role_before": F.when(_is_approved(), role_before),
            "route": F.lit(route),
            "other_status": other_status,
        }
    )


def _resolve_new_roles(
    tables: Tables, new_decisions: DataFrame, superseded_decisions: DataFrame
) -> DataFrame:
    """Return the latest approved role, or else the original role, of each account that gains or loses an approval."""
    approval_columns = ["user_id", "cmd_id", F.col("requested_role").alias("role")]
    restored_roles = superseded_decisions.where(_is_approved()).select(
        "user_id", F.col("role_before").alias("role")
    )
    role_changes = union_all(
        [new_decisions.where(_is_approved()).select(approval_columns), restored_roles]
    )
    prior_approvals = matching(
        tables[APPLIED_COMMANDS].where(F.col("outcome") == APPROVAL),
        role_changes,
        "user_id",
    )
    active_approvals = prior_approvals.select(approval_columns).join(
        superseded_decisions, "cmd_id", "left_anti"
    )
    return get_latest_per_key(
        union_all([role_changes, active_approvals]), "user_id", "cmd_id"
    ).select("user_id", "role")


def get_request_states(tables: Tables) -> DataFrame:
    """Return each request's status, deciding command and account role, and whether the routes disagreed."""
    overturned = (
        (F.col("other_status") != F.col("status")).eqNullSafe(True).alias("overturned")
    )
    current_decisions = tables[ROLE_DECISIONS].select(
        "request_id", "cmd_id", "other_status"
    )
    requests = tables["role_requests"].join(current_decisions, "request_id", "left")
    return skew_join(
        requests, tables["users"].select("user_id", "role"), "user_id"
    ).select(
        "request_id",
        "user_id",
        "status",
        F.col("cmd_id").alias("decided_by_cmd_id"),
        F.col("role").alias("final_role"),
        overturned,
    )
