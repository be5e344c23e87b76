"""Shared helpers for write commands: actor resolution, lookups, outcomes, id assignment and table effects.

A write plan takes parsed commands joined to their actors. It sets each command's ``outcome`` to the first
check that it fails, and returns the :class:`Effects` of the commands that pass.
"""

from collections import ChainMap
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import ACCEPTED
from rollvault.operators.edits import Edit, apply_edits
from rollvault.operators.joins import get_latest_per_key, skew_join, union_all
from rollvault.operators.ordering import NumberedRows, number_rows
from rollvault.plans.parsing import FIELDS, get_payload_fields, parse_commands
from rollvault.policy import WRITE_PERMISSIONS
from rollvault.sources.schemas import Tables

APPROVAL = "approved"
DENIAL = "denied"
DELETED = "deleted"
APPLIED_OUTCOMES = (ACCEPTED, APPROVAL, DENIAL, DELETED)

# Optional tables of the commands that previous runs applied and rejected.
APPLIED_COMMANDS = "applied_commands"
REFUSED_COMMANDS = "refused_commands"

# Optional table columns: the ids of the commands in this batch that insert and delete a row. Null means that
# the row existed before the batch, or still exists after it, respectively.
ADDED_AT, REMOVED_AT = LIFETIME = ("added_at", "removed_at")


@dataclass(frozen=True)
class Effects:
    """The outcome of every command in a batch, and the resulting table changes.

    ``edited`` is applied to a table's existing rows before any are appended. ``removed`` holds the ``row_id`` of
    every row deleted from a table, and ``erased`` holds all ids of the people whose personal data must be erased.
    """

    outcomes: DataFrame
    appended: Tables = field(default_factory=dict)
    replaced: Tables = field(default_factory=dict)
    last_ids: Mapping[str, int] = field(default_factory=dict)
    removed: Tables = field(default_factory=dict)
    edited: Mapping[str, Sequence[Edit]] = field(default_factory=dict)
    erased: DataFrame | None = None

    def applied_to(self, tables: Tables) -> Tables:
        """Return the tables with this batch's changes applied."""
        edited = {
            name: apply_edits(tables[name], edits)
            for name, edits in self.edited.items()
        }
        tables = ChainMap(edited, tables)
        with_appends = {
            name: union_all([tables[name], new_rows])
            for name, new_rows in self.appended.items()
        }
        return ChainMap(with_appends, dict(self.replaced), tables)

    def unless_idle(self) -> "Effects":
        """Keep only the outcomes if no command was applied, to avoid rewriting unchanged tables."""
        return (
            Effects(self.outcomes)
            if self.outcomes.where(is_applied()).isEmpty()
            else self
        )

    def then(self, later: "Effects") -> "Effects":
        """Merge two batches. ``later`` must be planned on this batch's result and append only to other tables."""

        def apply_later_edits(tables: Tables) -> Tables:
            retained_names = tables.keys() - later.replaced.keys()
            return {
                name: apply_edits(tables[name], later.edited.get(name, []))
                for name in retained_names
            }

        replaced = {**apply_later_edits(self.replaced), **later.replaced}
        edited_names = {*self.edited, *later.edited} - replaced.keys()
        common_names = self.removed.keys() & later.removed.keys()
        removed = {
            name: self.removed[name].unionByName(later.removed[name])
            for name in common_names
        }
        return Effects(
            union_all([self.outcomes, later.outcomes]),
            {**apply_later_edits(self.appended), **later.appended},
            replaced,
            {**self.last_ids, **later.last_ids},
            {**self.removed, **later.removed, **removed},
            {
                name: [*self.edited.get(name, []), *later.edited.get(name, [])]
                for name in edited_names
            },
        )


def is_applied() -> Column:
    """Return a predicate that is true when a command's outcome indicates it was applied."""
    return F.col("outcome").isin(*APPLIED_OUTCOMES)


def with_actor(commands: DataFrame, users: DataFrame) -> DataFrame:
    """Add the stored role, clearance and linked ids of ``actor_user_id``, or nulls if no account matches."""
    actors = users.select(
        F.col("user_id").alias("actor_user_id"),
        F.col("role").alias("actor_role"),
        F.col("clearance_level").alias("actor_clearance"),
        F.col("student_id").alias("actor_student_id"),
        F.col("instructor_id").alias("actor_instructor_id"),
    )
    return skew_join(commands, actors, "actor_user_id")


def load_commands(tables: Tables, *operations: str) -> DataFrame:
    """Load the logged commands for ``operations``, deduplicated, parsed and joined to their actors."""
    return with_actor(parse_commands(tables["commands"], *operations), tables["users"])


def filter_commands(commands: DataFrame, *operations: str) -> DataFrame:
    """Filter commands to ``operations`` and drop the payload fields that only other operations use."""
    unused_fields = set(FIELDS) - set(get_payload_fields(operations))
    return commands.where(F.col("operation").isin(*operations)).drop(*unused_fields)


def admission_checks(operation: str) -> dict[str, Column]:
    """Return the role and payload checks that run first for every command."""
    return {
        "role_denied": F.col("actor_role").isin(*WRITE_PERMISSIONS[operation]),
        "bad_payload": F.col("well_typed"),
    }


def find(
    commands: DataFrame,
    table: DataFrame,
    key: str,
    flag_col: str,
    *columns: Column | str
) -> DataFrame:
    """Look up ``columns`` in ``table`` by ``key``; ``flag_col`` indicates whether the row exists as of the command."""
    lookup = table.select(
        key, *columns, *_get_lifetime_columns(table), F.lit(True).alias(flag_col)
    )
    return _resolve_flag(skew_join(commands, lookup, key), flag_col)


def find_by_composite_key(
    commands: DataFrame, table: DataFrame, keys: Sequence[str], flag_col: str
) -> DataFrame:
    """Flag matches like :func:`find`, but on a composite key that may have duplicates in ``table``."""
    lookup = (
        table.select(*keys, *_get_lifetime_columns(table))
        .distinct()
        .withColumn(flag_col, F.lit(True))
    )
    return _resolve_flag(skew_join(commands, lookup, keys), flag_col)


def _get_lifetime_columns(table: DataFrame) -> list[str]:
    return [name for name in LIFETIME if name in table.columns]


def _resolve_flag(joined: DataFrame, flag_col: str) -> DataFrame:
    exists = F.col(flag_col).isNotNull()
    if ADDED_AT in joined.columns:
        exists &= F.col(ADDED_AT).isNull() | (F.col(ADDED_AT) < F.col("cmd_id"))
    if REMOVED_AT in joined.columns:
        exists &= F.col(REMOVED_AT).isNull() | (F.col("cmd_id") <= F.col(REMOVED_AT))
    return joined.withColumn(flag_col, exists).drop(*LIFETIME)


def assign_ids(outcomes: DataFrame, last_id: int) -> NumberedRows:
    """Assign consecutive ``record_id`` values after ``last_id`` to accepted commands, in command order."""
    return number_rows(
        outcomes, ["cmd_id"], "record_id", after=last_id, where=is_applied()
    )


def build_insert_effects(
    table_name: str, numbered: NumberedRows, **columns: Column
) -> Effects:
    """Build the effects of inserting one row of ``columns`` into ``table_name`` per accepted command."""
    values = [value.alias(name) for name, value in columns.items()]
    new_rows = numbered.rows.where(is_applied()).select(
        *values, F.col("cmd_id").alias(ADDED_AT)
    )
    return Effects(
        numbered.rows,
        appended={table_name: new_rows},
        last_ids={table_name: numbered.last},
    )


def get_latest_writes(
    tables: Tables, outcomes: DataFrame, condition: Column, key: str, *columns: str
) -> DataFrame:
    """Return the applied command with the highest id per ``key``, among those matching ``condition``.

    ``condition`` selects commands that set the same columns. A late-arriving command does not overwrite one
    with a higher id that a previous run applied.
    """
    latest = get_latest_per_key(
        outcomes.where(is_applied() & condition).select(key, "cmd_id", *columns),
        key,
        "cmd_id",
    )
    if APPLIED_COMMANDS not in tables:
        return latest
    previous_writes = (
        tables[APPLIED_COMMANDS]
        .where(condition)
        .groupBy(key)
        .agg(F.max("cmd_id").alias("_earlier"))
    )
    return (
        latest.join(previous_writes, key, "left")
        .where("_earlier IS NULL OR _earlier < cmd_id")
        .drop("_earlier")
    )
