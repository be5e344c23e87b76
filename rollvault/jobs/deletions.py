"""Jobs that delete records. Each job publishes all the tables it changes atomically.

Only folders that contain a deleted row are rewritten. A deleted record's fields are also redacted from the
command journal, and an erased student's rows are removed from every extract the store has published, under
all of the student's current and former ids.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.jobs import copies, journal
from rollvault.jobs.leftovers import report_leftovers
from rollvault.operators.joins import get_latest_per_key, matching
from rollvault.plans import extracts, identities, persons, reads, traces
from rollvault.plans.commands import APPLIED_COMMANDS, DELETED, Effects, with_actor
from rollvault.plans.erasure import DELETIONS, delete_records, offboard
from rollvault.plans.parsing import parse_commands
from rollvault.policy import DEFAULT_ADMIN, AccessDenied
from rollvault.sources.folders import Folder, generate_unique_name
from rollvault.sources.rewriting import rewrite_all
from rollvault.sources.schemas import RECORD_TABLES
from rollvault.sources.scratch import materialize
from rollvault.sources.store import (
    ERASURE_MARKER,
    JsonRecords,
    Store,
    open_store,
    retrying,
)


@retrying
def _delete(store: Store, operation: str) -> DataFrame:
    """Apply one delete operation and upsert the outcomes into ``<table>_deletions``.

    That table has one row per requested target: its deletion if there was one, otherwise its latest outcome.
    """
    table = DELETIONS[operation]
    report_name = f"{table}_deletions"
    id_column = RECORD_TABLES[table].id_column
    deletion = delete_records(
        store.around,
        materialize(journal.get_pending_commands(store, operation)),
        operation,
    )
    report = deletion.report().withColumnRenamed("row_id", id_column)
    if report_name in store:
        combined = (
            store[report_name]
            .withColumn("is_new", F.lit(False))
            .union(report.withColumn("is_new", F.lit(True)))
        )
        combined = combined.withColumn("went", F.col("outcome") == DELETED)
        report = get_latest_per_key(combined, id_column, ["went", "is_new"]).select(
            report.columns
        )
    journal.commit(store, replace(deletion.effects, replaced={report_name: report}))
    return store[report_name]


def delete_students(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Erase students and their enrollments, grades and attendance, unless an account still references them.

    Returns the outcome and cascade-deleted row count for each requested student.
    """
    return _delete(open_store(spark, data_dir, store_dir), "delete_student").drop(
        "blocking_rows"
    )


def delete_courses(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete courses and their enrollments, TA assignments, grades and attendance.

    Returns the outcome and cascade-deleted row count for each requested course.
    """
    return _delete(open_store(spark, data_dir, store_dir), "delete_course").drop(
        "blocking_rows"
    )


def delete_accounts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete accounts and their TA assignments and role requests, unless they recorded attendance.

    Returns the outcome, blocking attendance marks and cascade-deleted row count for each requested account.
    """
    report = _delete(open_store(spark, data_dir, store_dir), "delete_user")
    return report.withColumnRenamed("blocking_rows", "blocking_marks")


def delete_instructors(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete instructors, unless a course or an account still references them.

    Returns the outcome and blocking row count for each requested instructor.
    """
    return _delete(open_store(spark, data_dir, store_dir), "delete_instructor")


@retrying
def offboard_records(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Delete courses, then accounts, students and instructors, so that each phase unblocks the later ones.

    Blocked and unknown targets are written to ``kept_targets``. Returns each deleted record with its phase.
    """
    store = open_store(spark, data_dir, store_dir)
    journal.commit(
        store,
        offboard(
            store.around, materialize(journal.get_pending_commands(store, *DELETIONS))
        ),
    )
    return store["removed_records"]


@retrying
def purge_erased_students(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Offboard records and propagate each student's erasure to the command log and the extracts.

    The log, ``staff_grade_book`` and ``transcripts`` are published first if missing from the store, and those
    copies are removed once they are superseded. Older files are listed for the retention process, as in
    :func:`audit_erasure`. Returns ``erasure_traces``: the ids of everything purged, by student and location.
    """
    store = open_store(spark, data_dir, store_dir)
    required_tables = {
        "commands": store["commands"],
        "staff_grade_book": reads.grades(store, DEFAULT_ADMIN, key),
        "transcripts": JsonRecords(extracts.transcripts(store, key)),
    }
    missing = [name for name in required_tables if store.publisher_of(name) is None]
    root = Folder(spark, store.path)
    temp_folders = {
        name: root.make_temporary("before-erasure", outlast_a_stop=True)
        for name in missing
    }
    staged = {
        name: store.stage(
            name, required_tables[name], f"{temp_folders[name].path}/{name}"
        )
        for name in missing
    }
    try:
        if staged:
            store.publish(staged)
        _purge_erased_students(store)
    finally:
        store.refresh()
        for name, files in staged.items():
            if name not in store or set(files.paths).isdisjoint(
                store.files(name).paths
            ):
                temp_folders[name].remove()
    report_leftovers(store)
    return store["erasure_traces"]


@retrying
def _purge_erased_students(store: Store) -> None:
    """Run the purge, including students deleted by earlier jobs, since the log may still reference them."""
    effects = offboard(
        store.around, materialize(journal.get_pending_commands(store, *DELETIONS))
    )
    ids = copies.get_erased_student_ids(store, effects.removed)
    all_traces = materialize(traces.find_traces(store, ids))
    commands = all_traces.where("place = 'commands'").select(
        F.col("row_id").alias("cmd_id")
    )
    new_traces = _filter_unreported(
        store, "erasure_traces", all_traces, all_traces.columns
    )
    reports = {**effects.appended, "erasure_traces": new_traces}
    _commit_erasure(store, replace(effects, appended=reports), ids, commands)


def _filter_unreported(
    store: Store, report_name: str, df: DataFrame, keys: list[str]
) -> DataFrame:
    return (
        df.join(store[report_name], keys, "left_anti").select(df.columns)
        if report_name in store
        else df
    )


def _commit_erasure(
    store: Store, effects: Effects, ids: DataFrame, commands: DataFrame
) -> None:
    redacted_log = (
        {}
        if ids.isEmpty()
        else {"commands": copies.stage_redacted_log(store, commands)}
    )
    journal.commit(
        store,
        replace(effects, replaced={**effects.replaced, **redacted_log}, erased=ids),
    )


@retrying
def erase_student_identities(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Erase persons under all their ids, including merged registrations and former accounts.

    A ``delete_student`` command may reference any of a person's registrations, and still applies even if another
    job marked it blocked. Its actor is authorized against the accounts supplied with the log, falling back to
    the store's. The person's accounts are also deleted, unless one of them recorded attendance.
    ``erasure_targets`` reports who was deleted, blocked or not found, and leftover files are listed as in
    :func:`audit_erasure`. Because erasure is irreversible, ``key`` must be the store's encryption key.

    Returns ``erased_identities``: each id of an erased person, with counts of redacted command bodies and
    deleted extract records.
    """
    store = open_store(spark, data_dir, store_dir)
    source = open_store(spark, data_dir)
    _validate_store_key(store, key)
    actors = (source if "users" in source else store)["users"]
    processed = journal.settled(store, "delete_student").select(
        "cmd_id", F.col("outcome").alias("earlier")
    )
    requests = with_actor(
        parse_commands(store["commands"], "delete_student"), actors
    ).join(processed, "cmd_id", "left")
    requests = materialize(requests)
    targets = materialize(
        persons.validate_erasures(copies.with_identity_tables(store), requests)
    )
    effects = persons.erase_persons(
        store.around(targets.select("student_id")), requests, targets
    )

    ids = copies.get_erased_student_ids(store, effects.removed)
    commands = materialize(traces.find_mentions(store["commands"], ids, "cmd_id"))
    counts = traces.count_traces(
        ids, commands, [store[name] for name in copies.list_student_extracts(store)]
    )
    deleted = matching(counts, targets.where(F.col("outcome") == DELETED), "student_id")
    new_rows = _filter_unreported(
        store, "erased_identities", deleted.select(counts.columns), persons.IDENTITY_KEY
    )
    effects = replace(
        effects,
        replaced={"erasure_targets": targets},
        appended={"erased_identities": new_rows},
    )
    _commit_erasure(store, effects, ids, commands.where("has_details"))
    report_leftovers(store)
    return store["erased_identities"]


def _validate_store_key(store: Store, key: Key) -> None:
    usernames = store["users"].select(key.decrypt("username_encrypted").alias("name"))
    if usernames.dropna().isEmpty() and not usernames.isEmpty():
        raise AccessDenied(f"this is not the key of {store.path}")


def audit_erasure(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the files that still contain PII of erased students, and report whether the erasure is complete.

    Returns ``erasure_leftovers``: each file's ``path``, location (``place``) and number of ``mentions``.
    Files marked ``superseded`` or ``input`` are no longer read, and should be removed by the retention
    process. An ``unfinished`` write cannot be scanned; remove it when no job is running. Files in the
    ``current_log`` need a purge, and a ``pseudonymous`` extract needs ``retract_research_rows``.
    ``erasure_status`` reports ``complete`` once no files are listed.

    If ``store_dir`` is omitted and ``data_dir`` is a store, the job scans and publishes to that store.
    """
    is_store = open_store(spark, data_dir).publisher_of("student") is not None
    return report_leftovers(
        open_store(spark, data_dir, store_dir or (data_dir if is_store else None))
    )


@retrying
def follow_erasures(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Propagate erasures from an upstream store to the extracts published by a downstream store.

    Persons erased in ``data_dir`` are removed from the extracts in ``store_dir`` under all their current and
    former ids, and leftover files are listed as in :func:`audit_erasure`. A store with its own student table is
    rejected, since its next export would restore them: run the erasure directly on that store instead.

    Returns ``followed_erasures``: the number of mentions per extract and person, summed over all runs.
    """
    store = open_store(spark, data_dir, store_dir)
    if store.publisher_of("student") == store.path:
        raise ValueError(f"{store.path} holds students of its own; erase them there")
    ids = copies.get_erased_student_ids(store, {})
    owned = {
        name: store[name]
        for name in copies.list_student_extracts(store)
        if store.publisher_of(name) == store.path
    }
    receipts = store.stage(copies.FOLLOWED_ERASURES, traces.count_mentions(owned, ids))
    affected_tables = [
        name
        for (name,) in store.read(receipts).select("table_name").distinct().collect()
    ]
    edits = {
        name: [edit]
        for name, edit in copies.build_erasure_edits(
            store, affected_tables, ids
        ).items()
    }
    store.publish(
        replaced=rewrite_all(store, edits)
        | {copies.ERASURE_STATUS: copies.erasure_status(store)},
        appended={copies.FOLLOWED_ERASURES: receipts},
        progress={ERASURE_MARKER: generate_unique_name()} if affected_tables else {},
    )
    report_leftovers(store)
    by_person = store[copies.FOLLOWED_ERASURES].groupBy("table_name", "student_id")
    return by_person.agg(F.sum("mentions").alias("mentions"))


@retrying
def merge_duplicate_students(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    max_holders: int = identities.MAX_STUDENTS_PER_MATCH_KEY,
) -> DataFrame:
    """Merge each person's duplicate registrations into the oldest, which inherits their highest clearance.

    Enrollments, grades, attendance and accounts are reassigned to the survivor. ``student_merges`` maps each
    removed id to its survivor, and ``student_identities`` lets a later erasure resolve it. Returns the action
    taken on every record. Reruns are no-ops until the student table changes.
    """
    store = open_store(spark, data_dir, store_dir)
    progress_key = "merged_students"
    if store.progress.get(progress_key) != [max_holders, store.files("student").paths]:
        report = store.stage(
            "merged_records", identities.plan_merge(store, max_holders)
        )
        edits = identities.build_merge_edits(store.read(report), key)
        duplicates = store.read(report).where(
            "table_name = 'student' AND action = 'removed'"
        )
        merges = duplicates.select(F.col("row_id").alias("student_id"), "survivor_id")
        links = persons.remap_merged_links(
            copies.with_identity_tables(store)[persons.IDENTITIES], merges
        )
        if APPLIED_COMMANDS in store:
            edits[APPLIED_COMMANDS] = [
                traces.build_row_redaction(
                    store[APPLIED_COMMANDS], {"student": duplicates}
                )
            ]
        merged = rewrite_all(store, edits)
        store.publish(
            replaced=merged | {"merged_records": report, persons.IDENTITIES: links},
            appended={"student_merges": merges},
            progress={progress_key: [max_holders, merged["student"].paths]},
        )
    return store["merged_records"]
