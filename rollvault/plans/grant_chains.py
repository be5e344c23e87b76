"""Admin role grant chains, assuming each approval takes effect immediately.

A forward traversal from the initial administrators would take one iteration per edge of the longest chain.
Instead, each account's earliest approval is treated as its *candidate* promotion, and invalid approvals are
pruned until all remaining candidates are supported. Depth and root are then computed by pointer jumping.

Pruning one edge can invalidate the next, which cascades at one edge per iteration. To converge faster, every
few iterations remove accounts in bulk: those whose chain is already valid and those unreachable from any
administrator. Only a log in which each promotion is delayed by the failure of the previous one still takes
one iteration per edge.
"""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.operators.graphs import connected_components, find_roots
from rollvault.operators.joins import flag_matches, skew_join, matching, union_all
from rollvault.plans.commands import filter_commands
from rollvault.policy import ADMIN, PENDING
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

_PASSES_PER_SHORTCUT = 4


def build_admin_grant_chains(tables: Tables, commands: DataFrame) -> DataFrame:
    """Return one row per promoted account with the approving command, approver, chain depth and root admin."""
    approvals = materialize(_find_admin_approvals(tables, commands))
    promotions = []
    for iteration in count(1):
        candidates = materialize(_get_earliest_approvals(approvals))
        if candidates.where("NOT supported").isEmpty():
            break
        eligible = _with_approver_since(approvals, candidates).where(
            _approver_could_act_at("cmd_id")
        )
        if iteration % _PASSES_PER_SHORTCUT == 0:
            confirmed, rejected = _resolve_approval_chains(candidates)
            promotions.append(confirmed)
            eligible = eligible.join(
                union_all([confirmed, rejected]), "user_id", "left_anti"
            )
            approvers = confirmed.selectExpr("user_id AS approved_by")
            eligible = flag_matches(eligible, approvers, "approved_by", "settled")
            eligible = _filter_reachable_approvals(
                materialize(
                    eligible.withColumn("certain", F.expr("certain OR settled"))
                )
            )
        approvals = materialize(eligible.select(approvals.columns))

    promoted = union_all([*promotions, candidates])
    edges = promoted.selectExpr(
        "user_id AS node", "approved_by AS parent", "cmd_id", "approved_by"
    )
    return find_roots(edges.withColumn("depth", F.lit(1)), summed=["depth"]).selectExpr(
        "node AS user_id",
        "cmd_id",
        "approved_by",
        "depth AS chain_depth",
        "parent AS root_admin_id",
    )


def _find_admin_approvals(tables: Tables, commands: DataFrame) -> DataFrame:
    """Find approvals, by any actor, of pending Admin role requests from non-admin accounts.

    An approval is ``certain`` once its actor is known to have been an administrator when it was issued.
    """
    requests = (
        tables["role_requests"]
        .where((F.col("status") == PENDING) & (F.col("requested_role") == ADMIN))
        .join(
            tables["users"].where(~F.col("role").eqNullSafe(ADMIN)),
            "user_id",
            "left_semi",
        )
    )
    approvals = filter_commands(commands, "approve_request").where(
        F.col("actor_user_id").isNotNull()
    )
    return approvals.join(requests, "request_id").select(
        "cmd_id",
        "user_id",
        F.col("actor_user_id").alias("approved_by"),
        F.col("actor_role").eqNullSafe(ADMIN).alias("certain"),
    )


def _with_approver_since(df: DataFrame, candidates: DataFrame) -> DataFrame:
    """Add ``approver_since``: the earliest command that could have made the approver an administrator."""
    approver_promotions = candidates.selectExpr(
        "user_id AS approved_by", "cmd_id AS approver_since"
    )
    return skew_join(df, approver_promotions, "approved_by")


def _approver_could_act_at(cmd_id_column: str) -> Column:
    return F.col("certain") | (
        F.col("approver_since") < F.col(cmd_id_column)
    ).eqNullSafe(True)


def _get_earliest_approvals(approvals: DataFrame) -> DataFrame:
    """Return each account's earliest approval, ``supported`` if it is certain or its approver's comes earlier."""
    candidates = (
        approvals.groupBy("user_id")
        .agg(
            F.min(F.struct("cmd_id", "approved_by", "certain")).alias("first"),
            F.max("cmd_id").alias("last_cmd_id"),
            (F.min("approved_by") == F.max("approved_by")).alias("one_approver"),
        )
        .select("user_id", "first.*", "last_cmd_id", "one_approver")
    )
    return _with_approver_since(candidates, candidates).withColumn(
        "supported", _approver_could_act_at("cmd_id")
    )


def _resolve_approval_chains(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return candidates with a fully supported chain, and accounts that depend on an unpromotable account."""

    def find_chain_roots(edges: DataFrame) -> DataFrame:
        provisional = edges.where("supported AND NOT certain")
        forest = provisional.selectExpr("user_id AS node", "approved_by AS parent")
        return find_roots(forest).toDF("user_id", "top")

    def select_root_ids(accounts: DataFrame) -> DataFrame:
        return accounts.selectExpr("user_id AS top")

    unconfirmed = matching(
        find_chain_roots(candidates),
        select_root_ids(candidates.where("NOT supported")),
        "top",
    )
    single_approver = candidates.where("one_approver")
    rejected = matching(
        find_chain_roots(single_approver),
        select_root_ids(single_approver.where(~_approver_could_act_at("last_cmd_id"))),
        "top",
    )
    return (
        materialize(
            candidates.where("supported").join(unconfirmed, "user_id", "left_anti")
        ),
        rejected,
    )


def _filter_reachable_approvals(approvals: DataFrame) -> DataFrame:
    """Drop connected components of the approval graph that contain no ``certain`` approval."""
    components = connected_components(
        approvals.where("NOT certain").select("user_id", "approved_by")
    )
    labeled = skew_join(approvals, components.toDF("user_id", "component"), "user_id")
    labeled = labeled.withColumn("component", F.coalesce("component", "user_id"))
    return matching(labeled, labeled.where("certain"), "component")
