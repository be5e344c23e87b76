"""Point-in-time account roles for a command log in which approvals take effect immediately."""

from collections.abc import Sequence
from decimal import Decimal

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rollvault.functions.checks import ACCEPTED, first_failure
from rollvault.operators.joins import flag_matches, skew_join, union_all
from rollvault.operators.ordering import NumberedRows, number_rows, running
from rollvault.plans.commands import (
    APPROVAL,
    DENIAL,
    REMOVED_AT,
    Effects,
    admission_checks,
    filter_commands,
    find,
)
from rollvault.plans.role_steps import STEP_SCHEMA, step_through
from rollvault.plans.roles import (
    DECISIONS,
    apply_decisions,
    queue_requests,
    reason_length_checks,
    request_outcome,
)
from rollvault.policy import PENDING, ROLES, is_permitted
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize

ROLE_OPERATIONS = ("request_role", *DECISIONS)
# Maximum number of role commands processed by one task.
BLOCK_SIZE = 200_000


def _with_granted_roles(
    commands: DataFrame, steps: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Replace ``actor_role`` with the latest role granted to the actor earlier in ``order``, if any."""
    grants = steps.where(F.col("outcome") == APPROVAL).select(
        "cmd_id",
        "block",
        F.col("user_id").alias("actor_user_id"),
        F.col("requested_role").alias("granted"),
    )
    timeline = union_all([commands, grants]).withColumn(
        "is_grant", F.col("granted").isNotNull()
    )
    timeline = running(
        timeline, ["actor_user_id"], order, previous={"granted": F.col("granted")}
    )
    resolved_df = timeline.where("NOT is_grant").withColumn(
        "actor_role", F.coalesce("granted", "actor_role")
    )
    return resolved_df.select(commands.columns)


def with_current_roles(
    commands: DataFrame, steps: DataFrame, users: DataFrame
) -> DataFrame:
    """Set ``actor_role`` to the actor's role as of each command, or null once the account is deleted."""
    commands = _with_granted_roles(commands, steps, ["cmd_id", "is_grant"])
    commands = find(
        commands,
        users.withColumnRenamed("user_id", "actor_user_id"),
        "actor_user_id",
        "exists",
    )
    return commands.withColumn(
        "actor_role", F.when(F.col("exists"), F.col("actor_role"))
    ).drop("exists")


def _with_may_succeed(
    commands: DataFrame, requests: DataFrame, last_id: int
) -> DataFrame:
    """Add ``may_succeed``, which is false for commands that are rejected regardless of earlier commands."""
    is_request = F.col("operation") == "request_role"
    well_formed = F.col("well_typed") & (
        ~is_request | (F.col("reason_outcome") == ACCEPTED)
    )
    pending = requests.where(F.col("status") == PENDING).withColumnRenamed(
        "user_id", "actor_user_id"
    )
    candidate_requests = union_all([pending, commands.where(is_request & well_formed)])
    candidate_requests = candidate_requests.where(F.col("requested_role").isin(*ROLES))
    requested_roles = candidate_requests.groupBy("actor_user_id").agg(
        F.collect_set("requested_role").alias("hopes")
    )
    joined_df = flag_matches(
        skew_join(commands, requested_roles, "actor_user_id"),
        pending,
        "request_id",
        "is_pending",
    )
    possible_roles = F.array_append(F.coalesce("hopes", F.array()), F.col("actor_role"))
    may_be_authorized = F.exists(
        possible_roles, lambda role: is_permitted(role, F.col("operation"))
    )
    has_target = is_request | F.col("is_pending") | (F.col("request_id") > last_id)
    may_succeed = (well_formed & may_be_authorized & has_target).eqNullSafe(True)
    return joined_df.select(*commands.columns, may_succeed.alias("may_succeed"))


class RoleHistory:
    """Resolve a batch's role requests, approvals and denials, splitting those that may succeed into blocks.

    Blocks are evaluated in parallel, each from the initial state computed by the previous iteration. The
    first block is final immediately and each iteration finalizes at least one more, so the result converges
    to that of sequential execution. Finalized blocks are skipped, and the rest are recomputed only when their
    initial state changes, including across calls to :meth:`settle`.
    """

    def __init__(
        self,
        tables: Tables,
        commands: DataFrame,
        last_id: int,
        block_size: int = BLOCK_SIZE,
    ):
        role_commands = filter_commands(commands, *ROLE_OPERATIONS)
        role_commands = role_commands.withColumn(
            "reason_outcome", first_failure(reason_length_checks())
        )
        role_commands = _with_may_succeed(
            role_commands, tables["role_requests"], last_id
        )
        numbered = number_rows(
            role_commands, ["cmd_id"], "position", after=-1, where=F.col("may_succeed")
        )
        self.last_id = last_id
        self.blocks = numbered.last // block_size + 1
        self.hopeless = numbered.rows.where("NOT may_succeed")
        block = F.expr(f"position DIV {block_size}")
        self.commands = numbered.rows.where("may_succeed").withColumn("block", block)
        self._steps = commands.sparkSession.createDataFrame(STEP_SCHEMA.empty_table())
        self._stepped_from: dict[int, Decimal] = {}

    def settle(self, tables: Tables) -> DataFrame:
        """Return one converged step per command, given the account and request removal times in ``tables``."""
        first_unresolved = 0
        while first_unresolved < self.blocks:
            unresolved_df = self.commands.where(F.col("block") >= first_unresolved)
            input_df = materialize(self._with_block_starts(tables, unresolved_df))
            checksum = F.sum(
                F.xxhash64(F.to_json(F.struct(*sorted(input_df.columns)))).cast(
                    "decimal(28)"
                )
            )
            checksums = dict(input_df.groupBy("block").agg(checksum).collect())
            stale_blocks = [
                block
                for block, value in checksums.items()
                if self._stepped_from.get(block) != value
            ]
            if not stale_blocks:
                break
            self._step(input_df, stale_blocks)
            self._stepped_from |= checksums
            first_unresolved = min(stale_blocks) + 1
        return self._steps

    def _step(self, input_df: DataFrame, blocks: Sequence[int]) -> None:
        is_stale = F.col("block").isin(blocks)
        schema = from_arrow_schema(STEP_SCHEMA)
        new_steps = (
            input_df.where(is_stale).groupBy("block").applyInArrow(step_through, schema)
        )
        self._steps = materialize(self._steps.where(~is_stale).union(new_steps))

    def _with_block_starts(self, tables: Tables, commands: DataFrame) -> DataFrame:
        """Add the actor, referenced request and last request id as of the start of each command's block."""
        actors = tables["users"].withColumnRenamed("user_id", "actor_user_id")
        steps = self._steps
        removed_at = F.col(REMOVED_AT).alias("actor_removed_at")
        commands = find(commands, actors, "actor_user_id", "actor_exists", removed_at)
        request = F.struct("user_id", "requested_role", REMOVED_AT).alias(
            "pending_request"
        )
        requests = (
            tables["role_requests"]
            .where(F.col("status") == PENDING)
            .select("request_id", request)
        )
        if self.blocks == 1 or not self._stepped_from:
            return commands.withColumn("last_id", F.lit(self.last_id)).join(
                requests, "request_id", "left"
            )

        new_requests = steps.where(F.col("outcome") == ACCEPTED)
        counts = dict(new_requests.groupBy("block").count().collect())
        last_ids = np.cumsum(
            [self.last_id, *(counts.get(block, 0) for block in range(self.blocks))]
        )
        last_id = F.get(F.lit(last_ids), F.col("block").cast("int"))
        new_requests = new_requests.join(
            tables["users"].select("user_id", REMOVED_AT), "user_id"
        ).select(
            (last_id + F.col("nth_in_block")).alias("request_id"),
            request,
            F.col("block").alias("opened_in"),
        )
        decisions = steps.where(F.col("outcome").isin(APPROVAL, DENIAL))
        decision_blocks = decisions.groupBy("request_id").agg(
            F.min("block").alias("decided_in")
        )

        commands = _with_granted_roles(commands, steps, ["block", "is_grant", "cmd_id"])
        commands = commands.join(
            union_all([requests, new_requests]), "request_id", "left"
        )
        commands = skew_join(commands, decision_blocks, "request_id")
        not_pending = F.expr("opened_in >= block OR decided_in < block").eqNullSafe(
            True
        )
        initial_state = {
            "last_id": last_id,
            "pending_request": F.when(~not_pending, F.col("pending_request")),
        }
        return commands.withColumns(initial_state).drop("opened_in", "decided_in")

    def _refusals(self, users: DataFrame, steps: DataFrame) -> DataFrame:
        """Assign a rejection reason to each command that cannot succeed, based on the actor's role at the time."""
        is_request = F.col("operation") == "request_role"
        decision_outcome = first_failure(
            admission_checks("deny_request"), otherwise="not_pending"
        )
        outcome = F.when(is_request, request_outcome()).otherwise(decision_outcome)
        return with_current_roles(self.hopeless, steps, users).withColumn(
            "outcome", outcome
        )

    def effects(self, tables: Tables, steps: DataFrame) -> Effects:
        """Return the effects of the converged steps on the request queue and accounts."""
        role_commands = self.commands.select(
            "cmd_id", "received_at", "actor_user_id", "operation", "reason"
        )
        outcomes = role_commands.join(steps, "cmd_id")
        is_decision = F.col("operation").isin(*DECISIONS)
        requests = outcomes.where(~is_decision).withColumnRenamed(
            "request_id", "record_id"
        )
        last_id = self.last_id + steps.where(F.col("outcome") == ACCEPTED).count()
        queue_effects = queue_requests(NumberedRows(requests, last_id))
        decision_effects = apply_decisions(
            queue_effects.applied_to(tables), outcomes.where(is_decision)
        ).unless_idle()
        return queue_effects.then(decision_effects).then(
            Effects(self._refusals(tables["users"], steps))
        )
