"""Jobs that validate logged write commands and apply them to a store.

Each job publishes its changed tables together with ``applied_commands`` and ``refused_commands``, which records
the first failed check for each rejected command. Results are read back from the store, so reruns are idempotent
and return the same rows. Except during replay, actors are authorized against the roles they held before the
run. If a concurrent job invalidates a job's checks, that job revalidates its commands.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, Key
from rollvault.jobs import journal
from rollvault.operators.joins import get_latest_per_key
from rollvault.plans import (
    decisions,
    extracts,
    grading,
    profiles,
    reads,
    releases,
    roles,
    rosters,
)
from rollvault.plans.commands import Effects, with_actor
from rollvault.plans.parsing import OPERATIONS, parse_commands
from rollvault.plans.replay import INSERT_TARGET_TABLES, replay
from rollvault.plans.role_history import BLOCK_SIZE
from rollvault.policy import DEFAULT_ADMIN, MIN_GROUP_SIZE, PENDING
from rollvault.sources.scratch import materialize, scratch_scope
from rollvault.sources.store import JsonRecords, Store, open_store, retrying


def _with_last_command(
    rows: DataFrame, commands: DataFrame, name: str = "last_cmd_id"
) -> DataFrame:
    """Add each row's highest ``cmd_id`` from ``commands``, using the first column of ``rows`` as the join key."""
    join_key = rows.columns[0]
    return rows.join(
        commands.groupBy(join_key).agg(F.max("cmd_id").alias(name)), join_key, "left"
    )


@retrying
def ingest_grade_entries(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Append grade entries as encrypted, unpublished grades.

    Validates role, payload, size, student, course and clearance. Returns each command's outcome and new row.
    """
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "insert_grade", key=key)
    journal.commit(
        store, grading.enter_grades(store, commands, key, store.last_id("grades"))
    )
    return journal.get_grade_receipts(store, key)


@retrying
def apply_grade_publishing(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge publish and withdraw commands into the grades table.

    Returns each grade's publication state and the command that set it, if any.
    """
    store = open_store(spark, data_dir, store_dir)
    journal.commit(
        store,
        grading.publish_grades(
            store, journal.get_pending_commands(store, "publish_grade")
        ),
    )
    states_df = store["grades"].select("grade_id", "is_published", "published_date")
    return _with_last_command(
        states_df, journal.get_applied_commands(store, "publish_grade")
    )


@retrying
def grade_entry_to_transcript(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Insert grades, publish or withdraw them, and refresh the transcripts and course averages.

    A publish command may reference a grade inserted earlier in the same run. Returns the transcripts.
    """
    store = open_store(spark, data_dir, store_dir)
    insert_commands = journal.get_pending_commands(store, "insert_grade", key=key)
    insert_effects = grading.enter_grades(
        store, insert_commands, key, store.last_id("grades")
    )
    publish_effects = grading.publish_grades(
        insert_effects.applied_to(store),
        journal.get_pending_commands(store, "publish_grade"),
    )
    journal.commit(store, insert_effects.then(publish_effects))
    store.publish(
        {
            "transcripts": JsonRecords(extracts.transcripts(store, key)),
            "course_averages": releases.safe_averages(
                store["grades"], key, MIN_GROUP_SIZE
            ),
        }
    )
    return store["transcripts"].select(
        "user_id", "grade_id", "course_id", "grade", "published_date"
    )


@retrying
def ingest_attendance_marks(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append attendance marks.

    Validates role, payload, student, course, TA assignment and enrollment. Returns each command's outcome and
    new row.
    """
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "record_attendance")
    journal.commit(
        store,
        rosters.record_attendance_marks(store, commands, store.last_id("attendance")),
    )
    return journal.get_attendance_receipts(store)


@retrying
def append_enrollments(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Append enrollments, rejecting duplicate student-course pairs. Returns each command's outcome and new row."""
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "enroll_student")
    journal.commit(
        store, rosters.enroll_students(store, commands, store.last_id("enrollment"))
    )
    return journal.get_receipts(
        store,
        "enroll_student",
        enrollment_id="record_id",
        student_id="student_id",
        course_id="course_id",
        enroll_date="received_at",
    )


@retrying
def submit_role_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Queue valid role upgrade requests as pending. Returns each command's outcome and new row."""
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "request_role")
    journal.commit(
        store, roles.submit_requests(commands, store.last_id("role_requests"))
    )
    return journal.get_receipts(
        store,
        "request_role",
        request_id="record_id",
        user_id="actor_user_id",
        role_at_request="actor_role",
        requested_role="requested_role",
        reason="reason",
        status=F.lit(PENDING),
        request_date="received_at",
    )


def _with_final_role(rows: DataFrame, store: Store) -> DataFrame:
    final_roles_df = store["users"].select("user_id", F.col("role").alias("final_role"))
    return rows.join(final_roles_df, "user_id", "left").select(
        *rows.columns, "final_role"
    )


@retrying
def decide_role_requests(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Atomically apply approvals and denials to the request queue and the accounts.

    The valid command with the lowest id decides a request, even if that overrides an earlier run or the stream.
    Returns each command's outcome and, for a decision, the requester and their role after the run.
    """
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, *roles.DECISIONS)
    journal.commit(
        store,
        decisions.settle(
            journal.with_decision_tables(store), commands, decisions.BATCH
        ),
    )
    outcomes_df = journal.settled(store, *roles.DECISIONS).select(
        "cmd_id", "outcome", "request_id", "user_id"
    )
    return _with_final_role(outcomes_df, store)


@retrying
def reconcile_role_decisions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    final_up_to: int | None = None,
) -> DataFrame:
    """Apply a batch of approvals and denials to a store that ``stream_role_decisions`` also writes to.

    Like the stream, and unlike :func:`decide_role_requests`, this authorizes actors against their roles before
    any decision, so the result is independent of batching and delivery order. Promotions up to command
    ``final_up_to`` are the exception and do count. Returns the :func:`role_decision_report`.
    """
    store = open_store(spark, data_dir, store_dir)
    tables = journal.with_decision_tables(store)
    commands = parse_commands(
        journal.filter_unprocessed_commands(store, store["commands"], *roles.DECISIONS),
        *roles.DECISIONS,
    )
    commands = with_actor(
        commands, decisions.revert_provisional_roles(tables, final_up_to)
    )
    journal.commit(store, decisions.settle(tables, commands, decisions.BATCH))
    return decisions.get_request_states(store)


def role_decision_report(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report the state of each role request after the batch and streaming decisions applied so far.

    Returns its status, the deciding command, the requester's role, and whether a batch decision overrode a
    streaming one or vice versa.
    """
    return decisions.get_request_states(
        journal.with_decision_tables(open_store(spark, data_dir, store_dir))
    )


@retrying
def role_upgrade_workflow(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Submit role requests, apply decisions, update the accounts, and refresh the ``pending_queue``.

    A decision may reference a request submitted earlier in the same run. Returns every request with the
    command that decided it and the requester's role after the run.
    """
    store = open_store(spark, data_dir, store_dir)
    submit_effects = roles.submit_requests(
        journal.get_pending_commands(store, "request_role"),
        store.last_id("role_requests"),
    )
    tables = submit_effects.applied_to(journal.with_decision_tables(store))
    decision_effects = decisions.settle(
        tables, journal.get_pending_commands(store, *roles.DECISIONS), decisions.BATCH
    )
    journal.commit(store, submit_effects.then(decision_effects))
    store.save("pending_queue", reads.list_pending_requests(store, DEFAULT_ADMIN))
    requests_df = store["role_requests"].select(
        "request_id", "user_id", "requested_role", "status"
    )
    applied_commands = journal.get_applied_commands(store, *roles.DECISIONS)
    return _with_final_role(
        _with_last_command(requests_df, applied_commands, "decided_by_cmd_id"), store
    )


@retrying
def edit_student_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge edits by administrators and by the students themselves into the student table.

    Returns each student's profile and the command that last updated it, if any.
    """
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "edit_student")
    journal.commit(store, profiles.edit_profiles(store, commands, "edit_student"))
    students_df = store["student"].select(
        "student_id", "full_name", "email", "dob", "department"
    )
    return _with_last_command(
        students_df, journal.get_applied_commands(store, "edit_student")
    )


@retrying
def edit_own_profiles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge self-service profile edits into the student, instructor or account table.

    Returns the latest applied edit for each edited record.
    """
    store = open_store(spark, data_dir, store_dir)
    commands = journal.get_pending_commands(store, "edit_own_profile")
    journal.commit(store, profiles.edit_profiles(store, commands, "edit_own_profile"))
    is_student = F.col("table_name") == "student"
    student_only_cols = [
        F.when(is_student, F.col(name)).alias(name) for name in ("dob", "department")
    ]
    edits_df = journal.get_applied_commands(store, "edit_own_profile").dropna(
        subset="record_id"
    )
    edits_df = edits_df.select(
        "table_name",
        "record_id",
        "cmd_id",
        *profiles.CONTACT_COLUMNS,
        *student_only_cols,
    )
    return get_latest_per_key(edits_df, ["table_name", "record_id"], "cmd_id")


@retrying
def replay_command_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    batch_size: int = 100_000_000,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Rebuild all nine tables as if every command had been applied sequentially.

    Role changes and deletions take effect immediately. The log is committed in batches of about ``batch_size``
    commands, and an interrupted run resumes after the last committed batch. Neither ``batch_size`` nor
    ``block_size`` (role commands per task) affects the result. Returns one outcome per distinct command, with
    the id of the record it inserted or updated, unless that record has since been deleted.
    """
    store = open_store(spark, data_dir, store_dir)
    log = journal.filter_unprocessed_commands(store, store["commands"])
    is_unknown = ~F.col("operation").isin(*OPERATIONS).eqNullSafe(True)
    for in_batch in _build_id_range_predicates(log, batch_size):
        with scratch_scope(spark):
            commands = parse_commands(log.where(in_batch), *OPERATIONS, key=key)
            commands = materialize(with_actor(commands, store["users"]))
            last_ids = {name: store.last_id(name) for name in INSERT_TARGET_TABLES}
            unknown_commands = log.where(in_batch & is_unknown).drop("body").distinct()
            rejection_effects = Effects(
                unknown_commands.withColumn("outcome", F.lit("unknown_operation"))
            )
            journal.commit(
                store,
                replay(store, commands, key, last_ids, block_size).then(
                    rejection_effects
                ),
            )
    return journal.settled(store).select("cmd_id", "operation", "outcome", "record_id")


def _build_id_range_predicates(log: DataFrame, size: int) -> list[Column]:
    """Build predicates that split the log into ascending ``cmd_id`` ranges of roughly ``size`` rows each."""
    num_ranges = ceil(log.count() / size)
    if num_ranges <= 1:
        return [F.lit(True)] * num_ranges
    quantiles = F.percentile_approx(
        "cmd_id", [index / num_ranges for index in range(1, num_ranges)]
    )
    above_bounds = [
        F.col("cmd_id") > bound for bound in sorted(set(log.agg(quantiles).first()[0]))
    ]
    starts = [F.lit(True), *above_bounds]
    ends = [*above_bounds, F.lit(False)]
    return [start & ~end for start, end in zip(starts, ends, strict=True)]
