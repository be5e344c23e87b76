"""Cascade deletes to all other published data in a store that references the deleted records."""

from collections import ChainMap, defaultdict
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.operators.edits import Edit
from rollvault.operators.joins import matching
from rollvault.plans import persons, traces
from rollvault.plans.commands import APPLIED_COMMANDS, Effects
from rollvault.plans.decisions import DECISION_TABLES
from rollvault.plans.persons import ERASED_STUDENTS, IDENTITIES, REGISTRATION
from rollvault.sources.rewriting import rewrite
from rollvault.sources.schemas import RECORD_TABLES, TABLES, Tables
from rollvault.sources.scratch import materialize
from rollvault.sources.store import PUBLICATION_UPDATES, Store, TableFiles

ERASURE_STATUS = "erasure_status"
FOLLOWED_ERASURES = "followed_erasures"
# Reports that reference students by id only, kept as an audit trail of changes to their records.
RECEIPT_TABLES = (
    "student_deletions",
    "student_merges",
    "erasure_traces",
    "erasure_targets",
    "erased_identities",
    FOLLOWED_ERASURES,
    *persons.PERSISTENT_TABLES,
)
# Maps supplemental tables to their base table. Their rows must not apply to a new record that reuses an id.
_SUPPLEMENT_BASE_TABLES = {
    PUBLICATION_UPDATES: "grades",
    **dict.fromkeys(DECISION_TABLES, "role_requests"),
}


def with_identity_tables(store: Store) -> Tables:
    """Return the store's tables, with empty DataFrames for any missing identity tables."""
    return ChainMap(
        {
            name: store.or_empty(name, t.ddl)
            for name, t in persons.PERSISTENT_TABLES.items()
        },
        store,
    )


def list_student_extracts(store: Store) -> list[str]:
    """List the derived tables that reference students."""
    return [
        name
        for name in store.naming_students()
        if name not in (*TABLES, APPLIED_COMMANDS, *RECEIPT_TABLES)
    ]


def erasure_status(store: Store, leftover_files: int | None = None) -> DataFrame:
    """Return a one-row status. An erasure is ``complete`` once a scan finds no files with the erased PII."""
    file_count = F.lit(leftover_files).cast("bigint").alias("leftover_files")
    return store.spark.range(0, 1, 1, 1).select(
        F.lit(leftover_files == 0).alias("complete"), file_count
    )


def _get_removed_ids(removed: Tables, table: str) -> DataFrame:
    return removed[table].select(F.col("row_id").alias(RECORD_TABLES[table].id_column))


def get_erased_student_ids(store: Store, removed: Tables) -> DataFrame:
    """Return all ids linked to previously erased students and to the students in ``removed``."""
    tables = with_identity_tables(store)
    students_df = tables[ERASED_STUDENTS]
    students_df = students_df.join(
        matching(store["student"], students_df, "student_id"), "student_id", "left_anti"
    )
    if "student" in removed:
        students_df = students_df.union(_get_removed_ids(removed, "student"))
    links_df = tables[IDENTITIES].unionByName(
        persons.build_account_links(store["users"])
    )
    return materialize(persons.get_linked_ids(students_df, links_df))


def propagate_deletion(store: Store, effects: Effects) -> Effects:
    """Extend ``effects`` with the cascading changes that must be published with a deletion.

    Redact removed rows from the journal, record the identity links of removed accounts, and purge all ids of
    erased persons from every derived table. ``erased`` is set only if at least one person is erased.
    """
    removed = effects.removed
    erased_ids_df = effects.erased
    appended = dict(effects.appended)
    replaced = dict(effects.replaced)
    edits_by_table = defaultdict(
        list, {name: list(edits) for name, edits in effects.edited.items()}
    )
    if removed and APPLIED_COMMANDS in store:
        edits_by_table[APPLIED_COMMANDS].append(
            traces.build_row_redaction(store[APPLIED_COMMANDS], removed)
        )
    for name, base_table in _SUPPLEMENT_BASE_TABLES.items():
        if name in store and base_table in removed:
            edits_by_table[name].append(
                Edit(materialize(_get_removed_ids(removed, base_table)))
            )
    if "users" in removed and not removed["users"].isEmpty():
        removed_accounts_df = matching(
            store["users"], _get_removed_ids(removed, "users"), "user_id"
        )
        appended[IDENTITIES] = persons.build_account_links(removed_accounts_df)
    if "student" in removed and not removed["student"].isEmpty():
        appended[ERASED_STUDENTS] = _get_removed_ids(removed, "student")
        erased_ids_df = (
            get_erased_student_ids(store, removed)
            if erased_ids_df is None
            else erased_ids_df
        )
    if erased_ids_df is not None and erased_ids_df.isEmpty():
        erased_ids_df = None
    if erased_ids_df is not None:
        replaced[ERASURE_STATUS] = erasure_status(store)
        for name, edit in build_erasure_edits(
            store, list_student_extracts(store), erased_ids_df
        ).items():
            edits_by_table[name].append(edit)
        if APPLIED_COMMANDS in store:
            edits_by_table[APPLIED_COMMANDS].append(
                traces.build_person_redaction(store[APPLIED_COMMANDS], erased_ids_df)
            )
    return replace(
        effects,
        appended=appended,
        replaced=replaced,
        edited=dict(edits_by_table),
        erased=erased_ids_df,
    )


def build_erasure_edits(
    store: Store, table_names: list[str], ids_df: DataFrame
) -> dict[str, Edit]:
    """Build per-table deletes. Command extracts are searched like the log; others match on ``student_id``."""
    delete_by_student_id = Edit(
        ids_df.where(persons.has_id_kind(REGISTRATION)).select(
            F.col("known_id").alias("student_id")
        )
    )
    edits = dict.fromkeys(table_names, delete_by_student_id)
    for name in (name for name in edits if "`cmd_id`" in store.files(name).schema):
        edits[name] = Edit(traces.find_commands_with_details(store[name], ids_df))
    return edits


def stage_redacted_log(store: Store, commands_df: DataFrame) -> TableFiles:
    """Stage the log with the given commands' bodies redacted, ingesting entries found only in the input."""
    redaction = Edit.clearing(
        materialize(commands_df.select("cmd_id").distinct()), ["body"]
    )
    publisher = store.publisher_of("commands")
    files = (
        rewrite(store, "commands", [redaction])
        if publisher
        else TableFiles([], TABLES["commands"].ddl)
    )
    if (new_entries_df := store.new_entries("commands")).isEmpty():
        return files
    return replace(
        files,
        paths=files.paths
        + store.stage("commands", redaction.applied_to(new_entries_df)).paths,
    )
