"""Streaming jobs for write commands. They apply the same rules as the batch jobs to each micro-batch."""

from collections import ChainMap
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.jobs import journal
from rollvault.plans import decisions, grading, roles, rosters
from rollvault.plans.commands import (
    APPLIED_COMMANDS,
    REFUSED_COMMANDS,
    Effects,
    filter_commands,
    with_actor,
)
from rollvault.plans.erasure import delete_records
from rollvault.plans.parsing import parse_commands
from rollvault.policy import MIN_GROUP_SIZE
from rollvault.session import run_concurrently
from rollvault.sources.schemas import Tables
from rollvault.sources.scratch import materialize, scratch_scope
from rollvault.sources.store import PUBLICATION_UPDATES, Store, open_store, retrying
from rollvault.streaming.averages import AVERAGE_SCHEMA, RunningAverages
from rollvault.streaming.live_tables import LiveTable
from rollvault.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    MicroBatch,
    StreamConfig,
    create_heartbeat_stream,
)

RELEASED_AVERAGES = LiveTable("released_averages", ("course_id",), AVERAGE_SCHEMA)

# Join keys used to match commands to rows in each table.
_LOOKUP_KEYS = {
    "student": ["student_id"],
    "course": ["course_id"],
    "enrollment": ["student_id", "course_id"],
    "ta_course": ["course_id"],
    "grades": ["grade_id"],
}


def _actor_ids(commands: DataFrame) -> DataFrame:
    return commands.select(F.col("actor_user_id").alias("user_id"))


def _load_lookup_tables(store: Store, commands: DataFrame, *table_names: str) -> Tables:
    """Return the store's tables, with ``users`` and ``table_names`` filtered to the micro-batch's keys.

    Folders outside the batch's key ranges are pruned, and the rest are filtered in place. This keeps reads
    and shuffles small for a small batch, regardless of table size.
    """
    keys = {name: commands.select(_LOOKUP_KEYS[name]) for name in table_names} | {
        "users": _actor_ids(commands)
    }
    matched_dfs = run_concurrently(
        store.spark, [partial(store.matching, *lookup) for lookup in keys.items()]
    )
    return ChainMap(dict(zip(keys, matched_dfs, strict=True)), store)


def _get_pending_commands(
    store: Store, rows: DataFrame, accounts: DataFrame, *operations: str
) -> DataFrame:
    """Return the unprocessed commands in ``rows`` for the given ``operations``, joined with their actors."""
    return with_actor(
        journal.filter_unprocessed_commands(
            store, filter_commands(rows, *operations), *operations
        ),
        accounts,
    )


def _commit(store: Store, effects: Effects, progress: Mapping[str, Any]) -> None:
    """Commit a batch, then compact the small folders that have accumulated in its tables."""
    journal.commit(store, effects, progress)
    for name in (*effects.appended, APPLIED_COMMANDS, REFUSED_COMMANDS):
        if (first_folder := store.small_folders_from(name)) is not None:
            store.merge_folders(name, first_folder)


def _process_grade_inserts(store: Store, rows: DataFrame, key: Key) -> Effects:
    tables = _load_lookup_tables(store, rows, "student", "course")
    commands = _get_pending_commands(store, rows, tables["users"], "insert_grade")
    return grading.enter_grades(tables, commands, key, store.last_id("grades"))


def stream_attendance_marks(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Validate attendance commands as they arrive, and append the accepted marks.

    Commands are deduplicated against the store's journal. Returns each command's outcome and inserted row.
    """
    store = open_store(spark, data_dir, store_dir)
    operation = "record_attendance"

    def process_batch(batch: MicroBatch) -> None:
        tables = _load_lookup_tables(
            store, batch.rows, "student", "course", "enrollment", "ta_course"
        )
        commands = _get_pending_commands(store, batch.rows, tables["users"], operation)
        _commit(
            store,
            rosters.record_attendance_marks(
                tables, commands, store.last_id("attendance")
            ),
            batch.progress,
        )

    stream_df = feed.read(spark, data_dir, "commands").where(
        F.col("operation") == operation
    )
    feed.run(
        store,
        "attendance_marks",
        stream_df,
        process_batch,
        prepare=lambda df: parse_commands(df, operation),
    )
    return journal.get_attendance_receipts(store)


def stream_grade_entries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Validate grade entries as they arrive, and append the accepted ones encrypted and unpublished.

    Grades are encrypted before any table is written. Returns each command's outcome and inserted row.
    """
    store = open_store(spark, data_dir, store_dir)
    operation = "insert_grade"

    def process_batch(batch: MicroBatch) -> None:
        _commit(store, _process_grade_inserts(store, batch.rows, key), batch.progress)

    stream_df = feed.read(spark, data_dir, "commands").where(
        F.col("operation") == operation
    )
    feed.run(
        store,
        "grade_entries",
        stream_df,
        process_batch,
        prepare=lambda df: parse_commands(df, operation, key=key),
    )
    return journal.get_grade_receipts(store, key).drop("is_published")


def stream_publish_state(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Publish and unpublish grades from a stream of commands that may arrive out of order.

    The accepted command with the highest id takes precedence, regardless of arrival order or which job reads
    it. Changes are immediately visible to all readers without rewriting the grades table. Returns the
    publication state of each grade that has an accepted command.
    """
    store = open_store(spark, data_dir, store_dir)
    operation = "publish_grade"

    def process_batch(batch: MicroBatch) -> None:
        tables = _load_lookup_tables(store, batch.rows, "grades")
        commands = _get_pending_commands(store, batch.rows, tables["users"], operation)
        outcomes = materialize(grading.validate_publish_commands(tables, commands))
        updates = grading.publication_updates(
            journal.get_entries_since(store, outcomes), outcomes
        )
        _commit(
            store,
            Effects(outcomes, appended={PUBLICATION_UPDATES: updates}),
            batch.progress,
        )

    stream_df = feed.read(spark, data_dir, "commands").where(
        F.col("operation") == operation
    )
    feed.run(
        store,
        "publish_state",
        stream_df,
        process_batch,
        prepare=lambda df: parse_commands(df, operation),
    )
    return grading.get_publication_states(
        journal.get_applied_commands(store, operation)
    )


def stream_role_decisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    final_up_to: int | None = None,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Apply approvals and denials, which may arrive out of order, to the role requests and user accounts.

    The valid command with the lowest id resolves a request, so a late-arriving command can override a decision,
    including one made by a batch job. Actors are authorized using the roles they held before any decision after
    command ``final_up_to`` (by default, before all decisions). Returns the effective decisions from
    ``role_decisions``.
    """
    store = open_store(spark, data_dir, store_dir)

    def process_batch(batch: MicroBatch) -> None:
        requests = materialize(
            store.matching("role_requests", batch.rows.select("request_id"))
        )
        accounts = store.matching(
            "users", _actor_ids(batch.rows).union(requests.select("user_id"))
        )
        tables = ChainMap(
            {"role_requests": requests, "users": accounts},
            journal.with_decision_tables(store),
        )
        actors = decisions.revert_provisional_roles(tables, final_up_to)
        commands = _get_pending_commands(store, batch.rows, actors, *roles.DECISIONS)
        _commit(
            store, decisions.settle(tables, commands, decisions.STREAM), batch.progress
        )

    stream_df = feed.read(spark, data_dir, "commands").where(
        F.col("operation").isin(*roles.DECISIONS)
    )
    feed.run(
        store,
        "role_decisions",
        stream_df,
        process_batch,
        prepare=lambda df: parse_commands(df, *roles.DECISIONS),
    )
    return journal.with_decision_tables(store)[decisions.ROLE_DECISIONS].drop(
        *decisions.METADATA_COLUMNS
    )


def maintain_released_averages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Apply streaming grade inserts and course and student deletes, keeping the released averages up to date.

    Averages for the existing grades are released first. Each micro-batch is applied to the store using the
    batch jobs' rules, then ``released_averages`` is refreshed from the grades, including changes made by other
    jobs. A course that falls below ``min_rows`` is suppressed. Returns the latest release.
    """
    store = open_store(spark, data_dir, store_dir)
    delete_ops = ("delete_course", "delete_student")
    operations = ("insert_grade", *delete_ops)
    averages = RunningAverages(store, RELEASED_AVERAGES, key, min_rows)

    def process_batch(batch: MicroBatch) -> None:
        inserts = filter_commands(batch.rows, "insert_grade")
        deletes = filter_commands(batch.rows, *delete_ops)
        if not inserts.isEmpty():
            _commit(store, _process_grade_inserts(store, inserts, key), {})
        if not deletes.isEmpty():
            deletes = materialize(
                _get_pending_commands(
                    store,
                    deletes,
                    _load_lookup_tables(store, deletes)["users"],
                    *delete_ops,
                )
            )
            course_effects = delete_records(
                store.around, deletes, "delete_course"
            ).effects
            student_effects = delete_records(
                store.around, deletes, "delete_student", [course_effects]
            ).effects
            _commit(store, course_effects.then(student_effects), {})
        averages.release(batch.progress)

    stream_df = feed.read(spark, data_dir, "commands").where(
        F.col("operation").isin(*operations)
    )
    with scratch_scope(spark):
        retrying(averages.release)({})
    stream_df = create_heartbeat_stream(spark, "commands").union(stream_df)
    feed.run(
        store,
        "released_averages",
        stream_df,
        process_batch,
        prepare=lambda df: parse_commands(df, *operations, key=key),
    )
    return RELEASED_AVERAGES.read(store).drop("last_entered")
