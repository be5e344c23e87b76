"""Test that streaming results are independent of micro-batch boundaries, arrival order and restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor

import pytest

from rollvault import Key, open_store
from rollvault.catalog import equivalent_sql
from rollvault.jobs import protection
from rollvault.jobs import writes as batch_writes
from rollvault.sources import store as stores
from rollvault.streaming import monitors, writes
from rollvault.streaming.live_tables import TOMBSTONE_COLUMN, LiveTable, upsert
from rollvault.streaming.runner import StreamConfig, thin_out_copies
from tests.support.campus import ADMIN_ID, call, command, grade, timestamp_at_minute
from tests.support.cipher import NEW_KEY, TABLE_KEY, encrypt, grade_of
from tests.support.portal import RECORD_TABLE_NAMES, ReferencePortal
from tests.support.stores import (
    assert_refusals,
    append_input_file,
    stopped_after_publishing,
    stopped_before_publishing,
)
from tests.support.tables import Dataset, assert_rows, average, group_by, pair_of

pytestmark = pytest.mark.slow

ONE_FILE_AT_A_TIME = StreamConfig(files_per_batch=1)


@pytest.fixture
def troubled_run(spark, data, tmp_path, store_dir):
    """Stream a table's rows out of order in three files, injecting failures before and after publishing."""

    def run_with_failures(job, table):
        input_dir = Dataset.write(
            tmp_path,
            {name: getattr(data, name) for name in RECORD_TABLE_NAMES} | {table: None},
        ).path
        rows = data.delivered(table)
        random.Random(3).shuffle(rows)
        append_input_file(input_dir, table, rows[0::3])
        with stopped_after_publishing():
            job(spark, input_dir, store_dir, feed=ONE_FILE_AT_A_TIME)
        append_input_file(input_dir, table, rows[1::3])
        with stopped_before_publishing():
            job(spark, input_dir, store_dir, feed=ONE_FILE_AT_A_TIME)
        append_input_file(input_dir, table, rows[2::3])
        return job(
            spark, input_dir, store_dir, feed=ONE_FILE_AT_A_TIME
        ).collect(), open_store(spark, store_dir)

    return run_with_failures


def assert_ids_above_existing_max(new_ids, existing_rows):
    new_ids = [row_id for row_id in new_ids if row_id is not None]
    assert len(set(new_ids)) == len(new_ids)
    assert min(new_ids) > max(row[0] for row in existing_rows)


def test_attendance_marks_match_reference(data, troubled_run):
    result, store = troubled_run(writes.stream_attendance_marks, "commands")
    steps = ReferencePortal(data).run("record_attendance")
    expected = [
        (s.command.cmd_id, s.outcome, *(s.row[1:] if s.row else [None] * 5))
        for s in steps
    ]
    assert_rows([row[:2] + row[3:] for row in result], expected)
    assert_ids_above_existing_max(
        [row.attendance_id for row in result], data.attendance
    )
    assert_rows(
        store["attendance"],
        data.attendance + [r[2:] for r in result if r.outcome == "accepted"],
    )
    assert_refusals(store, steps)


def test_grade_entries_match_reference(data, troubled_run):
    def get_output_fields(row):
        return (*pair_of(row), grade_of(row), row.date_entered) if row else [None] * 4

    result, store = troubled_run(writes.stream_grade_entries, "commands")
    steps = ReferencePortal(data).run("insert_grade")
    expected = [
        (step.command.cmd_id, step.outcome, *get_output_fields(step.row))
        for step in steps
    ]
    assert_rows([row[:2] + row[3:] for row in result], expected)
    assert_ids_above_existing_max([row.grade_id for row in result], data.grades)
    inserted = set(store["grades"].collect()) - set(data.grades)
    accepted = [(*row[2:], False) for row in result if row.outcome == "accepted"]
    assert_rows(
        [(row.grade_id, *get_output_fields(row), row.is_published) for row in inserted],
        accepted,
    )


def test_publish_state_matches_reference(data, troubled_run):
    result, store = troubled_run(writes.stream_publish_state, "commands")
    portal = ReferencePortal(data)
    steps, expected = portal.run("publish_grade"), []
    for grade_id, accepted_steps in group_by(
        (s for s in steps if s.row), lambda s: s.row.grade_id
    ).items():
        last_cmd, _, row = accepted_steps[-1]
        expected.append(
            (
                grade_id,
                row.is_published,
                row.published_date,
                last_cmd.cmd_id,
                len(accepted_steps),
            )
        )
    assert_rows(result, expected)
    assert_refusals(store, steps)
    assert_rows(store["grades"], portal.rows("grades"))


def test_role_decisions_match_reference(data, troubled_run):
    result, _ = troubled_run(writes.stream_role_decisions, "commands")
    expected = [
        (
            *row[:2],
            row.requested_role,
            row.status,
            cmd.cmd_id,
            cmd.actor_user_id,
            cmd.received_at,
        )
        for cmd, _, row in ReferencePortal(data).run("approve_request", "deny_request")
        if row
    ]
    assert_rows(result, expected)


def test_safe_averages_suppress_courses_with_too_few_grades(data, troubled_run):
    result, store = troubled_run(monitors.stream_safe_averages, "grades")
    expected = [
        (course_id, average(rows), len(rows), max(row.date_entered for row in rows))
        for course_id, rows in group_by(data.grades, lambda row: row.course_id).items()
        if len(rows) >= 3
    ]
    assert_rows(result, expected)
    assert_rows(
        store.read(monitors.LIVE_AVERAGES.files(store)).where("records_count < 3"), []
    )


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (monitors.stream_sign_in_bursts, "sign_ins"),
        (monitors.stream_denied_calls, "access_log"),
        (monitors.stream_access_sessions, "access_log"),
    ],
)
def test_monitors_match_equivalent_sql(data, troubled_run, job, table):
    assert_rows(troubled_run(job, table)[0], data.query(equivalent_sql(job))[1])


def test_deduplicates_within_partitions_and_preserves_nulls(spark):
    df = spark.range(0, 9000, 1, 2).selectExpr(
        "nullif(id % 3, 0) AS id", "'same' AS text"
    )
    assert_rows(thin_out_copies(df), [(None, "same"), (1, "same"), (2, "same")] * 2)


def test_late_event_merges_sessions_across_compaction(
    spark, tmp_path, store_dir, monkeypatch
):
    def append_and_get_sessions(*minutes):
        append_input_file(
            tmp_path,
            "access_log",
            [call(minute, 4, "view_grades", minute) for minute in minutes],
        )
        sessions_df = monitors.stream_access_sessions(spark, str(tmp_path), store_dir)
        return sorted(sessions_df.select("session_start", "calls").collect())

    monkeypatch.setattr(stores, "MAX_PARTS", 2)
    assert append_and_get_sessions(0, 60, 91) == [
        (timestamp_at_minute(0), 1),
        (timestamp_at_minute(60), 1),
        (timestamp_at_minute(91), 1),
    ]
    assert append_and_get_sessions(30, 60) == [
        (timestamp_at_minute(0), 3),
        (timestamp_at_minute(91), 1),
    ]
    assert append_and_get_sessions(-5) == [
        (timestamp_at_minute(-5), 4),
        (timestamp_at_minute(91), 1),
    ]
    assert len(open_store(spark, store_dir).files("access_sessions").paths) == 1


def test_small_upserts_keep_folder_count_bounded_without_rewriting_base(
    spark, store_dir
):
    store = open_store(spark, store_dir, store_dir)
    table = LiveTable("live", ("id",), "id bigint, text string")
    upsert(
        store,
        {table: spark.range(50_000).selectExpr("id", "sha(string(id)) AS text")},
        {},
    )
    base_paths = store.files("live").paths
    for batch_id in range(40):
        upsert(
            store,
            {
                table: spark.sql(
                    f"SELECT {batch_id}L id, 'new' text, {batch_id % 2} = 1 {TOMBSTONE_COLUMN}"
                )
            },
            {},
        )
        assert (
            store.files("live").paths[:1] == base_paths
            and len(store.files("live").paths) <= stores.MAX_PARTS
        )
    assert_rows(
        table.read(store).where("id < 40"),
        [(row_id, "new") for row_id in range(0, 40, 2)],
    )


def test_append_stream_compacts_small_folders(spark, campus, store_dir, monkeypatch):
    monkeypatch.setattr(stores, "MAX_PARTS", 2)
    data = campus(commands=None)
    for cmd_id in range(4):
        append_input_file(
            data.path,
            "commands",
            [
                command(
                    cmd_id,
                    ADMIN_ID,
                    "record_attendance",
                    student_id=1,
                    course_id=1,
                    status=True,
                )
            ],
        )
    writes.stream_attendance_marks(spark, data.path, store_dir, feed=ONE_FILE_AT_A_TIME)
    store = open_store(spark, store_dir)
    assert max(len(store.files(name).paths) for name in store) <= 3
    assert_rows(
        store["attendance"].select("attendance_id"),
        [(row_id,) for row_id in range(1, 8)],
    )


def test_running_averages_resume_after_key_rotation(spark, campus, store_dir):
    def append_and_get_averages(grade_id, value, key):
        new_grade = grade(grade_id, 1, 1, None)._replace(
            grade_value_encrypted=encrypt(value, key)
        )
        append_input_file(data.path, "grades", [new_grade])
        averages_df = monitors.stream_safe_averages(
            spark, data.path, store_dir, key=Key(key)
        )
        return averages_df.select("avg_grade", "records_count")

    data = campus(grades=None)
    assert_rows(append_and_get_averages(1, "10.00", TABLE_KEY), [])
    assert_rows(append_and_get_averages(2, "20.00", TABLE_KEY), [])
    protection.rotate_encryption_key(spark, data.path, store_dir)
    assert_rows(append_and_get_averages(3, "60.00", NEW_KEY), [(30, 3)])


def test_two_streams_run_concurrently_on_same_store(spark, campus, store_dir):
    def wait_for_version(version):
        deadline = time.monotonic() + 300
        while open_store(spark, store_dir, store_dir).version < version:
            assert time.monotonic() < deadline and not any(
                future.done() for future in futures
            )
            time.sleep(0.2)

    data = campus(commands=None)
    enrollment_key = {"student_id": 1, "course_id": 1}
    append_input_file(data.path, "commands", [])
    jobs = (writes.stream_attendance_marks, writes.stream_grade_entries)
    config = StreamConfig(interval="1 second")
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(job, spark, data.path, store_dir, feed=config) for job in jobs
        ]
        try:
            wait_for_version(2)
            attendance_cmd = command(
                1, ADMIN_ID, "record_attendance", **enrollment_key, status=True
            )
            append_input_file(
                data.path,
                "commands",
                [
                    attendance_cmd,
                    command(2, ADMIN_ID, "insert_grade", **enrollment_key, grade=50),
                ],
            )
            wait_for_version(4)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert [future.result().first()[:3] for future in futures] == [
        (1, "accepted", 4),
        (2, "accepted", 5),
    ]
    assert open_store(spark, store_dir)["applied_commands"].count() == 2


def test_stream_skips_commands_already_processed_by_batch_job(
    spark, awkward, store_dir
):
    receipts = batch_writes.ingest_attendance_marks(
        spark, awkward.path, store_dir
    ).collect()
    assert_rows(
        writes.stream_attendance_marks(spark, awkward.path, store_dir), receipts
    )


def test_stream_rejects_new_checkpoint_to_prevent_double_counting(
    spark, campus, tmp_path, store_dir
):
    data = campus()
    monitors.stream_safe_averages(spark, data.path, store_dir)
    with pytest.raises(Exception, match="another checkpoint"):
        monitors.stream_safe_averages(
            spark, data.path, store_dir, feed=StreamConfig(str(tmp_path / "elsewhere"))
        )
