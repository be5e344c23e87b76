"""Jobs that load, import, validate, compare, migrate and compact tables."""

from collections.abc import Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, ENVIRONMENT_NEW_KEY, Key
from rollvault.jobs.copies import with_identity_tables
from rollvault.operators.joins import union_all
from rollvault.plans import differences, imports, integrity, parsing, persons, profiles
from rollvault.plans.commands import APPLIED_COMMANDS
from rollvault.plans.integrity import LOADED, REFUSALS
from rollvault.session import run_concurrently
from rollvault.sources.folders import Folder
from rollvault.sources.layout import Layout, get_range_partitioned_folders
from rollvault.sources.schemas import FOREIGN_KEYS, LOGS, RECORD_TABLES
from rollvault.sources.store import (
    PUBLICATION_UPDATES,
    PartitionedFiles,
    Store,
    TableFiles,
    open_store,
    retrying,
)

_REJECTED = "rejected"


@retrying
def load_record_store(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Load the nine record tables into a store, enforcing all declared constraints.

    Invalid rows and their child rows are written to ``<table>_quarantine`` with their outcome. Each table is
    validated and written in one pass, clustered by its lookup keys, and all are published atomically. Returns
    the row count per table and outcome. A store that has already processed commands or imports can only be
    reloaded from itself, which also clusters the rows appended since the last load.
    """
    source = open_store(spark, data_dir)
    store = open_store(spark, data_dir, store_dir)
    if source.publisher_of("student") != store.path:
        _require_no_applied_changes(store)
    staged: dict[str, PartitionedFiles] = {}
    loaded: dict[str, DataFrame] = {}

    def load_table(name: str) -> PartitionedFiles:
        df = source[name]
        validated = integrity.validate_rows(name, df, loaded)
        return store.stage_split(name, validated, "outcome", Layout.fitted(name, df))

    for tier in integrity.get_load_order():
        staged.update(
            zip(
                tier,
                run_concurrently(spark, [partial(load_table, name) for name in tier]),
                strict=True,
            )
        )
        loaded.update({name: store.read(staged[name].part(LOADED)) for name in tier})
    store.publish(
        {name: files.part(LOADED) for name, files in staged.items()}
        | {
            f"{name}_quarantine": files.parts(REFUSALS)
            for name, files in staged.items()
        }
    )
    outcomes = union_all(
        store.read(files.parts([LOADED, *REFUSALS])).select(
            F.lit(name).alias("table_name"), "outcome"
        )
        for name, files in staged.items()
    )
    return outcomes.groupBy("table_name", "outcome").agg(
        F.count("*").alias("row_count")
    )


def _require_no_applied_changes(store: Store) -> None:
    """Raise if the store has processed commands or imports, which a load would discard and no job would replay."""
    change_logs = [
        name for name in store if name == APPLIED_COMMANDS or name.startswith("import_")
    ]
    if any(store.publisher_of(name) == store.path for name in change_logs):
        raise ValueError(
            f"{store.path} holds changes that a load would undo; load into a new store"
        )


@retrying
def import_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    table: str,
    rows: DataFrame,
    label: str,
    key: Key = ENVIRONMENT_KEY,
    now: datetime | None = None,
) -> DataFrame:
    """Insert new students, courses, accounts or other records, assigning ids and applying defaults and encryption.

    ``rows`` has a unique ``line`` column, which orders the ids, and plaintext protected columns such as ``phone``.
    Missing dates default to ``now``, in UTC. Each ``label`` is imported once per store, so reruns are no-ops.
    Returns each line's outcome and its record without ciphertext, also published as ``import_<label>``.
    """
    store = open_store(spark, data_dir, store_dir)
    report_name = f"import_{label}"
    if report_name not in store:
        now = now or datetime.now(UTC).replace(tzinfo=None)
        # Initialize a new store with empty record tables.
        if missing := {
            name: TableFiles([], t.ddl)
            for name, t in RECORD_TABLES.items()
            if name not in store
        }:
            store.publish(missing)
        records, last_id = imports.build_import_records(
            store, table, rows, key, _get_last_used_id(store, table), now
        )
        store.publish(
            replaced={
                report_name: records.drop(*RECORD_TABLES[table].encrypted_columns)
            },
            appended={table: records.where(F.col("outcome") == LOADED)},
            last_ids={table: last_id},
        )
    return store[report_name]


def _get_last_used_id(store: Store, table: str) -> int:
    """Return the highest id used. A student's former ids are never reused, or erasure would delete someone else."""
    id_kinds = {"student": persons.REGISTRATION, "users": persons.ACCOUNT}
    if table not in id_kinds:
        return store.last_id(table)
    tables = with_identity_tables(store)
    known_ids = tables[persons.IDENTITIES]
    known_ids = known_ids.union(
        persons.get_linked_ids(tables[persons.ERASED_STUDENTS], known_ids.limit(0))
    )
    max_known_id = (
        known_ids.where(persons.has_id_kind(id_kinds[table]))
        .agg(F.max("known_id"))
        .first()[0]
    )
    return max(store.last_id(table), max_known_id or 0)


def check_row_rules(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List all violations of not-null, maximum-length and allowed-value constraints."""
    store = open_store(spark, data_dir, store_dir)
    return union_all(
        integrity.find_rule_violations(name, store[name]) for name in RECORD_TABLES
    )


def check_unique_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List duplicate ids in all tables and logs, and duplicate composite keys in enrollments and TA assignments."""
    store = open_store(spark, data_dir, store_dir)
    table_names = [*RECORD_TABLES, *(name for name in LOGS if name in store)]
    return union_all(
        integrity.find_duplicate_keys(name, store[name]) for name in table_names
    )


def check_foreign_keys(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List every foreign key that references a nonexistent student, instructor, course or account."""
    store = open_store(spark, data_dir, store_dir)
    return union_all(
        integrity.find_orphan_records(store, foreign_key)
        for foreign_key in FOREIGN_KEYS
    )


@retrying
def diff_record_stores(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    new_dir: str,
    key: Key = ENVIRONMENT_KEY,
    new_key: Key = ENVIRONMENT_NEW_KEY,
) -> DataFrame:
    """Compare two copies of the records, such as a backup and the live store, without modifying either.

    The old copy in ``data_dir`` is encrypted with ``key`` and the one in ``new_dir`` with ``new_key``, which may
    be the same. Re-encryption alone does not count as a change, and folders shared by both copies are skipped.
    Returns ``record_differences``: the id of each added, removed or changed record, and the names of its
    changed columns. ``record_difference_counts`` aggregates them. Neither table contains record values.
    """
    store = open_store(spark, data_dir, store_dir)
    if store.path in (Folder(spark, path).path for path in (data_dir, new_dir)):
        raise ValueError(
            "publish a comparison to a third store, so that neither copy changes"
        )
    old = open_store(spark, data_dir)
    new = open_store(spark, new_dir)
    pairs = {
        name: (
            _read_unshared_folders(old, new, name),
            _read_unshared_folders(new, old, name),
        )
        for name in RECORD_TABLES
    }
    table_diffs = [
        differences.diff_records(name, *pair, key, new_key)
        for name, pair in pairs.items()
    ]
    diff_files = store.stage("record_differences", union_all(table_diffs))
    counts = differences.count_changes(old, store.read(diff_files))
    store.publish(
        {"record_differences": diff_files, "record_difference_counts": counts}
    )
    return store["record_differences"]


def _read_unshared_folders(copy: Store, other: Store, name: str) -> DataFrame:
    """Read a table, skipping shared folders. Files are immutable, so their rows match unless overlays differ."""

    def get_overlay_paths(store: Store) -> list[str]:
        has_overlay = name == "grades" and PUBLICATION_UPDATES in store
        return store.files(PUBLICATION_UPDATES).paths if has_overlay else []

    shared_paths = set(
        other.files(name).paths
        if get_overlay_paths(copy) == get_overlay_paths(other)
        else []
    )
    return copy.within(
        name, [path for path in copy.files(name).paths if path not in shared_paths]
    )


@retrying
def parse_commands(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Parse the command log into one ``parsed_<operation>`` table per operation and ``rejected_commands``.

    Rejected rows keep their outcome and raw body, and malformed rows never fail the job. The tables are as
    sensitive as the log itself. Returns each distinct command with its outcome and typed fields.
    """
    store = open_store(spark, data_dir, store_dir)
    partition_key = F.when(
        F.col("outcome") == parsing.PARSED, F.col("operation")
    ).otherwise(_REJECTED)
    commands = parsing.classify_commands(store["commands"]).withColumn(
        "folder", partition_key
    )
    staged = store.stage_split("parsed_commands", commands, "folder")
    by_operation = {
        f"parsed_{operation}": staged.part(operation)
        for operation in parsing.OPERATIONS
    }
    store.publish(by_operation | {"rejected_commands": staged.part(_REJECTED)})
    all_commands = store.read(staged.parts([*parsing.OPERATIONS, _REJECTED]))
    return all_commands.select("cmd_id", "operation", "outcome", *parsing.FIELDS)


@retrying
def migrate_account_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Add any missing profile columns to the accounts, and backfill empty staff profiles by role.

    Returns every account's profile and whether this run changed it. The migration is idempotent.
    """
    store = open_store(spark, data_dir, store_dir)
    migrated = profiles.backfill_defaults(store["users"])
    store.save("users", migrated)
    return migrated.select("user_id", "role", *profiles.CONTACT_COLUMNS, "changed")


@retrying
def upgrade_account_files(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    generations: Sequence[str],
) -> DataFrame:
    """Publish account files with and without the profile columns as one table with the current schema.

    ``generations`` lists subfolders of ``data_dir`` that each contain one schema version. Returns the accounts
    without credentials, with the source schema version in ``layout``.
    """
    store = open_store(spark, data_dir, store_dir)
    users_schema = RECORD_TABLES["users"]

    def upgrade_generation(generation: str) -> DataFrame:
        df = spark.read.parquet(f"{data_dir}/{generation}")
        schema_version = (
            "new" if set(profiles.CONTACT_COLUMNS) <= set(df.columns) else "old"
        )
        return users_schema.conform(df).withColumn("layout", F.lit(schema_version))

    users = union_all(map(upgrade_generation, generations))
    store.save("users", users)
    return users.drop(*users_schema.encrypted_columns)


def compact_store(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    max_folders: int = 32,
) -> DataFrame:
    """Compact the small folders created by appends, in tables that have more than ``max_folders``.

    A table's range partitions, or its first folder if it has none, hold most of its data and are not rewritten.
    Running jobs are unaffected. Returns the compacted tables and their folder counts before compaction.
    """
    store = open_store(spark, data_dir, store_dir)
    folder_counts = []
    for name in store:
        files = store.files(name)
        num_base_folders = len(get_range_partitioned_folders(files.paths)) or 1
        if files.base_path is None and len(files.paths) - num_base_folders >= max(
            max_folders, 2
        ):
            store.merge_folders(name, first=num_base_folders)
            folder_counts.append((name, len(files.paths)))
    return spark.createDataFrame(folder_counts, "table_name string, folders int")
