"""Role request workflow: accounts request a role upgrade, and administrators approve or deny it."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import (
    all_of,
    any_of,
    first_failure,
    first_match,
    translate,
)
from rollvault.operators.edits import Edit
from rollvault.operators.joins import skew_join
from rollvault.operators.ordering import NumberedRows, running
from rollvault.plans.commands import (
    APPROVAL,
    DENIAL,
    Effects,
    admission_checks,
    assign_ids,
    filter_commands,
    find,
    build_insert_effects,
    is_applied,
    get_latest_writes,
)
from rollvault.policy import (
    APPROVED,
    DENIED,
    MIN_REASON_LENGTH,
    PENDING,
    ROLES,
    STUDENT,
    ALLOWED_ROLE_UPGRADES,
)
from rollvault.sources.schemas import REASON_WIDTH, Tables

DECISIONS = ("approve_request", "deny_request")
STATUS_BY_OUTCOME = {APPROVAL: APPROVED, DENIAL: DENIED}


def reason_length_checks() -> dict[str, Column]:
    """Return the minimum and maximum length checks for a request's trimmed reason."""
    length = F.length("reason")
    return {
        "reason_too_short": length >= MIN_REASON_LENGTH,
        "reason_too_long": length <= REASON_WIDTH,
    }


def request_outcome() -> Column:
    """Build the outcome expression for a ``request_role`` command. Repeat requests are allowed."""
    current_role = F.col("actor_role")
    requested_role = F.col("requested_role")
    is_upgrade = any_of(
        (current_role == role) & requested_role.isin(*upgrades)
        for role, upgrades in ALLOWED_ROLE_UPGRADES.items()
    )
    return first_failure(
        admission_checks("request_role")
        | {"invalid_role": is_upgrade}
        | reason_length_checks()
    )


def submit_requests(commands: DataFrame, last_id: int) -> Effects:
    """Validate ``request_role`` commands and queue the accepted ones."""
    validated = filter_commands(commands, "request_role").withColumn(
        "outcome", request_outcome()
    )
    return queue_requests(assign_ids(validated, last_id))


def queue_requests(numbered_rows: NumberedRows) -> Effects:
    """Append a pending request for each accepted ``request_role`` command."""
    return build_insert_effects(
        "role_requests",
        numbered_rows,
        request_id=F.col("record_id"),
        user_id=F.col("actor_user_id"),
        current_role=F.col("actor_role"),
        requested_role=F.col("requested_role"),
        reason=F.col("reason"),
        status=F.lit(PENDING),
        request_date=F.col("received_at"),
    )


def validate_decisions(tables: Tables, commands: DataFrame) -> DataFrame:
    """Validate approvals and denials together, accepting only the first valid decision for each request."""
    pending = tables["role_requests"].where(F.col("status") == PENDING)
    decisions = filter_commands(commands, *DECISIONS)
    decisions = find(
        decisions, pending, "request_id", "was_pending", "user_id", "requested_role"
    )
    is_approval = F.col("operation") == "approve_request"
    checks = admission_checks("approve_request") | {
        "not_pending": F.col("was_pending"),
        "invalid_role": ~is_approval | F.col("requested_role").isin(*ROLES),
    }
    first_valid_id = F.min(F.when(all_of(checks.values()), F.col("cmd_id")))
    first_decisions = decisions.groupBy("request_id").agg(
        first_valid_id.alias("settled_at")
    )
    checks["not_pending"] &= F.col("settled_at").isNull() | (
        F.col("cmd_id") <= F.col("settled_at")
    )
    outcome = first_failure(
        checks, otherwise=F.when(is_approval, APPROVAL).otherwise(DENIAL)
    )
    return skew_join(decisions, first_decisions, "request_id").withColumn(
        "outcome", outcome
    )


def apply_decisions(tables: Tables, outcomes: DataFrame) -> Effects:
    """Update the status of decided requests and set each account's role from its latest approval.

    Approval updates only the role; clearance and linked records are unchanged.
    """
    statuses = outcomes.where(is_applied()).withColumn(
        "status", translate("outcome", STATUS_BY_OUTCOME)
    )
    grants = get_latest_writes(
        tables, outcomes, F.col("outcome") == APPROVAL, "user_id", "requested_role"
    )
    return Effects(
        outcomes,
        edited={
            "role_requests": [Edit(statuses.select("request_id", "status"))],
            "users": [
                Edit(grants.select("user_id", F.col("requested_role").alias("role")))
            ],
        },
    )


def triage_queue(tables: Tables) -> DataFrame:
    """Assign a ``verdict`` to each pending request and count the account's earlier denials."""
    status = F.col("status")
    requested_role = F.col("requested_role")
    account_role = F.col("role")
    requestable_roles = ALLOWED_ROLE_UPGRADES[STUDENT]
    count_conditions = {
        f"earlier_{role}": (status == PENDING) & (requested_role == role)
        for role in requestable_roles
    }
    count_conditions["earlier_denials"] = status == DENIED
    queue = running(
        tables["role_requests"].where(status.isin(PENDING, DENIED)).drop("reason"),
        ["user_id"],
        ["request_date", "request_id"],
        totals={
            name: condition.cast("bigint")
            for name, condition in count_conditions.items()
        },
    )
    queue = find(
        queue.where(status == PENDING),
        tables["users"],
        "user_id",
        "has_account",
        "role",
    )
    verdict = first_match(
        {
            "no_account": ~F.col("has_account"),
            "invalid_role": ~requested_role.isin(*requestable_roles),
            "already_held": account_role == requested_role,
            "outdated": ~account_role.eqNullSafe(F.col("current_role")),
            "repeated": any_of(
                (requested_role == role) & (F.col(f"earlier_{role}") > 0)
                for role in requestable_roles
            ),
        },
        otherwise="ready",
    ).alias("verdict")
    return queue.select(
        "request_id", "user_id", "requested_role", verdict, "earlier_denials"
    )
