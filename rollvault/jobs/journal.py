"""The journal of processed commands, which makes every write job idempotent.

A job publishes each command's outcome atomically with its effects, and skips commands that are already in
the journal. A command therefore takes effect exactly once, regardless of how often it is delivered or which
job reads it. When a record is deleted, its journal entries are retained but their fields are redacted.
"""

from collections import ChainMap
from collections.abc import Mapping
from dataclasses import replace
from functools import partial
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.crypto import Key
from rollvault.jobs.copies import propagate_deletion
from rollvault.operators.joins import union_all
from rollvault.plans.commands import (
    APPLIED_COMMANDS,
    REFUSED_COMMANDS,
    Effects,
    is_applied,
    with_actor,
)
from rollvault.plans.decisions import DECISION_TABLES
from rollvault.plans.parsing import FLAG_FIELDS, ID_FIELDS, TEXT_FIELDS, parse_commands
from rollvault.session import run_concurrently
from rollvault.sources.folders import generate_unique_name
from rollvault.sources.rewriting import rewrite_all
from rollvault.sources.schemas import RECORD_TABLES, Field, Table, Tables
from rollvault.sources.store import (
    ERASURE_MARKER,
    PUBLICATION_UPDATES,
    Store,
    TableFiles,
)

_HEADER_FIELDS = (
    Field("received_at", "timestamp_ntz"),
    Field("actor_user_id", "bigint"),
    Field("operation", "string"),
    Field("outcome", "string"),
)
_REFUSED_TABLE = Table("cmd_id", *_HEADER_FIELDS)
# ``record_id`` identifies the row a command inserted, or the row of ``table_name`` whose profile it updated.
_APPLIED_TABLE = Table(
    "cmd_id",
    *_HEADER_FIELDS,
    Field("actor_role", "string"),
    Field("table_name", "string"),
    Field("record_id", "bigint"),
    *(Field(name, "bigint") for name in ID_FIELDS),
    Field("grade_value_encrypted", "binary"),
    *(Field(name, "boolean") for name in FLAG_FIELDS),
    *(Field(name, "string") for name in TEXT_FIELDS),
    Field("dob", "date"),
)


def settled(store: Store, *operations: str) -> DataFrame:
    """Return all applied and refused commands, optionally filtered to ``operations``.

    Refused commands have no payload fields.
    """
    if APPLIED_COMMANDS not in store:
        return store.read(TableFiles([], _APPLIED_TABLE.ddl))
    commands = union_all([store[APPLIED_COMMANDS], store[REFUSED_COMMANDS]])
    return (
        commands.where(F.col("operation").isin(*operations)) if operations else commands
    )


def get_applied_commands(store: Store, *operations: str) -> DataFrame:
    """Return the commands for ``operations`` that have been applied to the store."""
    entries = store[APPLIED_COMMANDS] if APPLIED_COMMANDS in store else settled(store)
    return entries.where(F.col("operation").isin(*operations))


def _min_cmd_id_predicate(commands: DataFrame) -> Column:
    """Build a literal lower bound on ``cmd_id`` so that predicate pushdown can skip older journal files."""
    return F.col("cmd_id") >= F.lit(commands.agg(F.min("cmd_id")).first()[0])


def filter_unprocessed_commands(
    store: Store, commands: DataFrame, *operations: str
) -> DataFrame:
    """Return the ``commands`` that are not yet in the journal."""
    if APPLIED_COMMANDS not in store:
        return commands
    processed = settled(store, *operations).where(_min_cmd_id_predicate(commands))
    return commands.join(processed, "cmd_id", "left_anti")


def get_entries_since(store: Store, commands: DataFrame) -> Tables:
    """Return the applied journal entries that are recent enough to supersede any of ``commands``."""
    if APPLIED_COMMANDS not in store:
        return {}
    return {
        APPLIED_COMMANDS: store[APPLIED_COMMANDS].where(_min_cmd_id_predicate(commands))
    }


def get_pending_commands(
    store: Store, *operations: str, key: Key | None = None
) -> DataFrame:
    """Return the log's unprocessed commands for ``operations``, parsed and joined with their actors."""
    pending = filter_unprocessed_commands(store, store["commands"], *operations)
    return with_actor(parse_commands(pending, *operations, key=key), store["users"])


def with_decision_tables(store: Store) -> Tables:
    """Return the store's tables, defaulting any missing role decision tables to empty."""
    schemas = {**DECISION_TABLES, APPLIED_COMMANDS: _APPLIED_TABLE}
    return ChainMap(
        {name: store.or_empty(name, table.ddl) for name, table in schemas.items()},
        store,
    )


def commit(
    store: Store, effects: Effects, progress: Mapping[str, Any] | None = None
) -> None:
    """Atomically publish the changed tables and the outcomes of their commands.

    Edits rewrite only the affected folders. The same commit redacts deleted rows from the journal and removes
    deleted students from published extracts.
    """
    effects = propagate_deletion(store, effects)
    new_rows = {
        **effects.appended,
        REFUSED_COMMANDS: _REFUSED_TABLE.conform(effects.outcomes.where(~is_applied())),
        APPLIED_COMMANDS: _APPLIED_TABLE.conform(effects.outcomes.where(is_applied())),
    }
    writes = [partial(rewrite_all, store, effects.edited)]
    writes += [partial(store.stage, *table) for table in new_rows.items()]
    writes += [
        partial(store.stage, name, rows, layout=store.layout(name))
        for name, rows in effects.replaced.items()
    ]
    results = iter(run_concurrently(store.spark, writes))
    rewritten = next(results)
    appended, replaced = (
        dict(zip(tables, results)) for tables in (new_rows, effects.replaced)
    )

    for name, files in rewritten.items():
        # Publish a record table even if it is unchanged, to prevent concurrent appends by other jobs.
        if name in (*RECORD_TABLES, PUBLICATION_UPDATES) or files != store.files(name):
            appended_paths = appended.pop(name).paths if name in appended else []
            replaced[name] = replace(files, paths=files.paths + appended_paths)
    marker = {} if effects.erased is None else {ERASURE_MARKER: generate_unique_name()}
    store.publish(
        replaced,
        appended,
        last_ids=effects.last_ids,
        progress={**(progress or {}), **marker},
    )


def get_receipts(store: Store, operation: str, **columns: Column | str) -> DataFrame:
    """Return each processed command's ``outcome`` and, if it was applied, ``columns`` from its journal entry."""
    exprs = {
        name: F.col(value) if isinstance(value, str) else value
        for name, value in columns.items()
    }
    applied_columns = [
        F.when(is_applied(), expr).alias(name) for name, expr in exprs.items()
    ]
    return settled(store, operation).select("cmd_id", "outcome", *applied_columns)


def get_grade_receipts(store: Store, key: Key) -> DataFrame:
    """Return the outcome of each ``insert_grade`` command, with the grade it inserted."""
    return get_receipts(
        store,
        "insert_grade",
        grade_id="record_id",
        student_id="student_id",
        course_id="course_id",
        grade=key.decrypt_grade(),
        is_published=F.lit(False),
        date_entered="received_at",
    )


def get_attendance_receipts(store: Store) -> DataFrame:
    """Return the outcome of each ``record_attendance`` command, with the attendance record it inserted."""
    return get_receipts(
        store,
        "record_attendance",
        attendance_id="record_id",
        student_id="student_id",
        course_id="course_id",
        status="status",
        date_recorded="received_at",
        recorded_by_user_id="actor_user_id",
    )
