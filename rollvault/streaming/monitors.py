"""Streaming jobs that update course averages, alerts and access sessions as grades and log entries arrive."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, ENVIRONMENT_SECRET, Key, Secret
from rollvault.functions.text import normalize_text
from rollvault.operators.joins import matching, union_all
from rollvault.plans.calls import with_caller
from rollvault.plans.integrity import LOADED, validate_rows
from rollvault.policy import MIN_GROUP_SIZE, READ_PERMISSIONS, ROLES, SECRET_READS
from rollvault.sources.folders import Folder
from rollvault.sources.scratch import materialize
from rollvault.sources.store import Store, open_store
from rollvault.streaming.averages import AVERAGE_SCHEMA, StreamingInput, RunningAverages
from rollvault.streaming.live_tables import TOMBSTONE_COLUMN, LiveTable, upsert
from rollvault.streaming.runner import (
    DEFAULT_STREAM_CONFIG,
    MicroBatch,
    StreamConfig,
    create_heartbeat_stream,
    thin_out_copies,
)

LIVE_AVERAGES = LiveTable("live_course_averages", ("course_id",), AVERAGE_SCHEMA)
SIGN_IN_BURSTS = LiveTable(
    "sign_in_bursts",
    ("client_addr", "window_start"),
    "client_addr string, window_start timestamp_ntz, attempts bigint, distinct_names bigint",
)
DENIED_CALLS = LiveTable(
    "denied_calls",
    ("user_id", "hour_start"),
    "user_id bigint, hour_start timestamp_ntz, calls bigint, denied_calls bigint,"
    " first_denied_at timestamp_ntz",
)
ACCESS_SESSIONS = LiveTable(
    "access_sessions",
    ("user_id", "session_start"),
    "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, calls bigint,"
    " secret_calls bigint",
)

# Progress key recording whether the averages stream started with a file source. A checkpoint's sources must
# never change.
_FILE_AVERAGES_NAME = "safe_averages_from_files"


def stream_safe_averages(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain ``live_course_averages`` for courses with at least ``min_rows`` rows.

    The stream reads new files in ``data_dir`` and tracks grades that other jobs add to or remove from the
    store, so every release equals ``safe_course_averages``. Once a job has rewritten the grades, the store no
    longer reads the input files, so the stream appends newly arriving grades to it.
    """
    store = open_store(spark, data_dir, store_dir)
    source_path = Folder(spark, f"{data_dir}/grades.parquet").path
    has_file_source = store.progress.get(
        _FILE_AVERAGES_NAME, source_path in store.files("grades").paths
    )
    averages = RunningAverages(store, LIVE_AVERAGES, key, min_rows)

    def publish_averages(batch: MicroBatch) -> None:
        store_reads_source = (
            has_file_source and source_path in store.files("grades").paths
        )
        if not store_reads_source and not batch.rows.isEmpty():
            _ingest_grades(store, batch.rows)
        stream_input = (
            StreamingInput(source_path, batch.rows) if store_reads_source else None
        )
        averages.release(
            batch.progress | {_FILE_AVERAGES_NAME: has_file_source}, stream_input
        )

    grades = create_heartbeat_stream(spark, "grades")
    if has_file_source:
        grades = grades.union(feed.read(spark, data_dir, "grades"))
    feed.run(store, "safe_averages", grades, publish_averages)
    return LIVE_AVERAGES.read(store)


def _ingest_grades(store: Store, grades: DataFrame) -> None:
    """Append grades not yet in the store. Those of a deleted student or course go to ``refused_grades``."""
    new_grades = grades.join(
        store.matching("grades", grades.select("grade_id")), "grade_id", "left_anti"
    )
    parents = {
        name: store.matching(name, grades.select(f"{name}_id"))
        for name in ("student", "course")
    }
    validated = materialize(validate_rows("grades", new_grades, parents))
    is_valid = F.col("outcome") == LOADED
    if not validated.isEmpty():
        rejected = validated.where(~is_valid).select("grade_id", "outcome")
        if "refused_grades" in store:
            rejected = rejected.join(store["refused_grades"], "grade_id", "left_anti")
        store.publish(
            appended={"grades": validated.where(is_valid), "refused_grades": rejected}
        )


def stream_sign_in_bursts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    min_attempts: int = 10,
    window: str = "10 minutes",
    slide: str = "5 minutes",
    secret: Secret = ENVIRONMENT_SECRET,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain ``sign_in_bursts``: addresses with at least ``min_attempts`` attempts in a sliding window.

    Each attempt is exploded into two rows: its id and a keyed digest of its username. Deduplicating and then
    counting them gives exact counts of attempts and distinct usernames, with one small state row per value
    instead of a growing set per address.
    """
    store = open_store(spark, data_dir, store_dir)
    attempt = F.struct(
        F.lit(False).alias("is_name"), F.col("attempt_id").cast("string").alias("fact")
    )
    username = F.struct(
        F.lit(True).alias("is_name"),
        secret.digest(normalize_text("username")).alias("fact"),
    )
    counts = (
        feed.read(spark, data_dir, "sign_ins")
        .withColumn("window_start", F.window("attempted_at", window, slide)["start"])
        .select(*SIGN_IN_BURSTS.keys, F.inline(F.array(attempt, username)))
        .where("client_addr IS NOT NULL AND fact IS NOT NULL")
        .transform(thin_out_copies)
        .dropDuplicates()
        .groupBy(*SIGN_IN_BURSTS.keys)
        .agg(
            F.count_if(~F.col("is_name")).alias("attempts"),
            F.count_if("is_name").alias("distinct_names"),
        )
    )

    def upsert_bursts(batch: MicroBatch) -> None:
        upsert(store, {SIGN_IN_BURSTS: batch.rows}, batch.progress)

    feed.run(
        store,
        "sign_in_bursts",
        counts.where(F.col("attempts") >= min_attempts),
        upsert_bursts,
    )
    return SIGN_IN_BURSTS.read(store)


def _deduplicate_calls(log: DataFrame) -> DataFrame:
    calls = log.select("call_id", "called_at", "user_id", "operation")
    return thin_out_copies(calls).dropDuplicates(["call_id"])


def _aggregate_denials(role: str | None) -> Column:
    """Build an aggregate of the count and earliest timestamp of the calls that ``role`` may not make."""
    allowed = [
        operation for operation, roles in READ_PERMISSIONS.items() if role in roles
    ]
    denied_at = F.when(
        ~F.col("operation").isin(allowed).eqNullSafe(True), F.col("called_at")
    )
    return F.struct(
        F.count(denied_at).alias("denied_calls"),
        F.min(denied_at).alias("first_denied_at"),
    )


def stream_denied_calls(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain ``denied_calls``: unauthorized read requests per user and clock hour.

    The stream pre-aggregates denials for every role and looks up the user's role afterwards. The join with
    the users table therefore sees one row per user and hour instead of one per call.
    """
    store = open_store(spark, data_dir, store_dir)
    hourly_counts = (
        _deduplicate_calls(feed.read(spark, data_dir, "access_log"))
        .groupBy(
            "user_id", F.window("called_at", "1 hour")["start"].alias("hour_start")
        )
        .agg(
            F.count("*").alias("calls"),
            F.array(*map(_aggregate_denials, (None, *ROLES))).alias("by_role"),
        )
    )

    def upsert_denials(batch: MicroBatch) -> None:
        callers = with_caller(
            batch.rows, matching(store["users"], batch.rows, "user_id")
        )
        role_index = F.coalesce(
            F.array_position(F.lit(list(ROLES)), F.col("role")), F.lit(0)
        ).cast("int")
        denials = callers.withColumn("own", F.get("by_role", role_index)).select(
            "*", "own.*"
        )
        upsert(store, {DENIED_CALLS: denials.where("denied_calls > 0")}, batch.progress)

    feed.run(store, "denied_calls", hourly_counts, upsert_denials)
    return DENIED_CALLS.read(store)


def stream_access_sessions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    gap_minutes: int = 30,
    feed: StreamConfig = DEFAULT_STREAM_CONFIG,
) -> DataFrame:
    """Maintain ``access_sessions``: each user's sessions, with their number of requests for secret data.

    A session ends after more than ``gap_minutes`` of inactivity. A late call that bridges two sessions merges
    them.
    """
    store = open_store(spark, data_dir, store_dir)

    def aggregate_spans(calls: DataFrame) -> DataFrame:
        """Pre-aggregate calls into one span per user and tumbling window of ``gap_minutes``.

        Calls in such a window always share a session, so even a very active user produces few spans.
        """
        return calls.groupBy(
            "user_id", F.window("called_at", f"{gap_minutes} minutes")
        ).agg(
            F.min("called_at").alias("session_start"),
            F.max("called_at").alias("session_end"),
            F.count("*").alias("calls"),
            F.count_if(F.col("operation").isin(*SECRET_READS)).alias("secret_calls"),
        )

    def merge_sessions(batch: MicroBatch) -> None:
        stored = ACCESS_SESSIONS.read(
            store,
            batch.rows.select("user_id"),
            _within_session_gap(batch.rows, gap_minutes),
        )
        upsert(
            store,
            {ACCESS_SESSIONS: _session_changes(stored, batch.rows, gap_minutes)},
            batch.progress,
        )

    calls = feed.read(spark, data_dir, "access_log").where(F.col("user_id").isNotNull())
    feed.run(
        store,
        "access_sessions",
        _deduplicate_calls(calls),
        merge_sessions,
        prepare=aggregate_spans,
    )
    return ACCESS_SESSIONS.read(store)


def _within_session_gap(new_spans: DataFrame, gap_minutes: int) -> Column:
    """Build a predicate with literal bounds for sessions close enough in time to merge with ``new_spans``."""
    gap = F.make_dt_interval(mins=F.lit(gap_minutes))
    bounds = new_spans.agg(
        F.min("session_start") - gap, F.max("session_end") + gap
    ).toDF("first", "last")
    # Collect the bounds as strings, since a Python datetime would be converted through the session time zone.
    bound_strings = bounds.selectExpr("string(first)", "string(last)").first()
    lower_bound, upper_bound = (
        F.lit(bound).cast("timestamp_ntz") for bound in bound_strings
    )
    return (F.col("session_end") >= lower_bound) & (
        F.col("session_start") <= upper_bound
    )


def _session_changes(
    stored: DataFrame, new_spans: DataFrame, gap_minutes: int
) -> DataFrame:
    """Return the sessions that ``new_spans`` create, extend or merge, plus tombstones for superseded ones."""
    spans = union_all(
        [
            stored.withColumn("is_new", F.lit(False)),
            new_spans.withColumn("is_new", F.lit(True)),
        ]
    )
    start = F.col("session_start")
    user_window = Window.partitionBy("user_id").orderBy(start, "is_new")
    max_previous_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = start <= max_previous_end + F.make_dt_interval(
        mins=F.lit(gap_minutes)
    )
    spans = spans.withColumn("opens", ~continues_session.eqNullSafe(True))
    spans = spans.withColumn(
        "opened_at", F.max(F.when(F.col("opens"), start)).over(user_window)
    )

    session_window = Window.partitionBy("user_id", "opened_at")
    merged = spans.withColumns(
        {
            "session_end": F.max("session_end").over(session_window),
            "calls": F.sum("calls").over(session_window),
            "secret_calls": F.sum("secret_calls").over(session_window),
            "changed": F.bool_or("is_new").over(session_window),
            TOMBSTONE_COLUMN: ~F.col("is_new") & (start > F.col("opened_at")),
        }
    )
    return merged.where((F.col("opens") & F.col("changed")) | F.col(TOMBSTONE_COLUMN))
