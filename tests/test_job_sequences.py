"""Test jobs that run sequentially or concurrently against the same store."""

import pytest

from rollvault import open_store
from rollvault.jobs import (
    deletions,
    journal,
    loading,
    reads,
    releases,
    standing,
    writes,
)
from rollvault.streaming import monitors
from rollvault.streaming import writes as write_streams
from tests.support.campus import ADMIN_ID, INSTRUCTOR_ID, command
from tests.support.tables import assert_rows

ATTENDANCE_COMMAND = command(
    1, INSTRUCTOR_ID, "record_attendance", student_id=1, course_id=1, status=True
)


def make_publish_command(cmd_id, grade_id, publish):
    return command(
        cmd_id, ADMIN_ID, "publish_grade", grade_id=grade_id, publish=publish
    )


def make_insert_grade_command(cmd_id, course_id, grade=60):
    return command(
        cmd_id, ADMIN_ID, "insert_grade", student_id=1, course_id=course_id, grade=grade
    )


@pytest.fixture
def before_next_commit(monkeypatch):
    """Simulate a race by running another job between the next job's command validation and commit."""

    def install_hook(concurrent_job):
        original_commit = journal.commit

        def patched_commit(*args):
            monkeypatch.setattr(journal, "commit", original_commit)
            concurrent_job()
            original_commit(*args)

        monkeypatch.setattr(journal, "commit", patched_commit)

    return install_hook


def test_streamed_unpublish_hides_grade_and_is_respected_by_batch_jobs(
    spark, campus, store_dir
):
    def get_transcript_grade_ids():
        return {
            row.grade_id
            for row in reads.student_transcripts(spark, store_dir)
            .where("user_id = 4")
            .collect()
        }

    writes.apply_grade_publishing(
        spark, campus(commands=[make_publish_command(9, 2, True)]).path, store_dir
    )
    grade_files = open_store(spark, store_dir).files("grades").paths
    stream_data = campus(
        commands=[make_publish_command(5, 1, False), make_publish_command(6, 2, False)]
    )
    write_streams.stream_publish_state(spark, stream_data.path, store_dir)
    assert get_transcript_grade_ids() == {2}
    assert open_store(spark, store_dir).files("grades").paths == grade_files

    for late_cmd_id, expected in ((4, {2}), (7, {1, 2})):
        writes.apply_grade_publishing(
            spark,
            campus(commands=[make_publish_command(late_cmd_id, 1, True)]).path,
            store_dir,
        )
        assert get_transcript_grade_ids() == expected


def test_batch_overrides_streamed_state_only_for_targeted_grades(
    spark, campus, store_dir
):
    stream_data = campus(
        commands=[make_publish_command(1, 1, False), make_publish_command(2, 3, False)]
    )
    write_streams.stream_publish_state(spark, stream_data.path, store_dir)
    states_df = writes.apply_grade_publishing(
        spark, campus(commands=[make_publish_command(3, 1, True)]).path, store_dir
    )
    assert_rows(
        states_df.select("grade_id", "is_published"),
        [(1, True), (2, False), (3, False), (4, True)],
    )


def test_streaming_averages_reflect_grade_inserts_and_deletes(
    spark, campus, store_dir, tmp_path
):
    data = campus(
        commands=[
            make_insert_grade_command(1, 2),
            make_insert_grade_command(2, 2),
            command(3, ADMIN_ID, "delete_course", course_id=1),
        ]
    )
    expected_courses_by_job = {
        loading.load_record_store: {1},
        write_streams.stream_grade_entries: {1, 2},
        deletions.delete_courses: {2},
    }
    for job, course_ids in expected_courses_by_job.items():
        job(spark, data.path, store_dir)
        averages = monitors.stream_safe_averages(
            spark, store_dir, str(tmp_path / "live")
        )
        averages = averages.drop("last_entered").collect()
        assert {row.course_id for row in averages} == course_ids
        assert_rows(averages, releases.safe_course_averages(spark, store_dir))


def test_streaming_averages_started_from_raw_files_include_ingested_grades(
    spark, campus, store_dir
):
    data = campus(commands=[make_insert_grade_command(1, 1)])
    assert (
        monitors.stream_safe_averages(spark, data.path, store_dir).first().records_count
        == 3
    )
    writes.ingest_grade_entries(spark, data.path, store_dir)
    for _ in range(2):
        assert (
            monitors.stream_safe_averages(spark, data.path, store_dir)
            .first()
            .records_count
            == 4
        )


def test_stream_raises_on_missing_source(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="grades"):
        monitors.stream_safe_averages(spark, str(tmp_path))


def test_load_cannot_revert_applied_commands(spark, campus, store_dir):
    data = campus(commands=[ATTENDANCE_COMMAND])
    writes.ingest_attendance_marks(spark, data.path, store_dir)
    with pytest.raises(ValueError, match="would undo"):
        loading.load_record_store(spark, data.path, store_dir)
    loading.load_record_store(spark, store_dir, store_dir)
    assert open_store(spark, store_dir)["attendance"].count() == 4


def test_repeated_deletes_report_one_row_per_target(spark, campus, store_dir):
    def run_command(job, operation, **fields):
        commands.append(command(len(commands), ADMIN_ID, operation, **fields))
        return [
            row[:3]
            for row in job(spark, campus(commands=commands).path, store_dir).collect()
        ]

    commands = []
    assert run_command(deletions.delete_students, "delete_student", student_id=1) == [
        (1, "blocked", 0)
    ]
    run_command(deletions.delete_accounts, "delete_user", user_id=4)
    for _ in range(2):
        assert run_command(
            deletions.delete_students, "delete_student", student_id=1
        ) == [(1, "deleted", 2)]


def test_reused_id_does_not_inherit_deleted_grade_state(spark, campus, store_dir):
    commands = [
        make_insert_grade_command(1, 4),
        make_publish_command(8, 5, True),
        command(9, ADMIN_ID, "delete_course", course_id=4),
    ]
    for job in (
        writes.ingest_grade_entries,
        writes.apply_grade_publishing,
        deletions.delete_courses,
    ):
        job(spark, campus(commands=commands).path, store_dir)
    next_batch = campus(commands=[make_insert_grade_command(10, 1)])
    writes.ingest_grade_entries(spark, next_batch.path, store_dir)
    states_df = writes.apply_grade_publishing(spark, next_batch.path, store_dir)
    assert_rows(states_df.where("grade_id = 5"), [(5, False, None, None)])


@pytest.mark.parametrize(
    ("loser", "winner", "outcome"),
    [
        (writes.ingest_attendance_marks, deletions.delete_accounts, "role_denied"),
        (
            write_streams.stream_attendance_marks,
            deletions.delete_accounts,
            "role_denied",
        ),
        (deletions.delete_accounts, writes.ingest_attendance_marks, "blocked"),
    ],
)
def test_concurrent_attendance_insert_and_recorder_delete_leave_no_orphans(
    spark, campus, store_dir, before_next_commit, loser, winner, outcome
):
    data = campus(
        commands=[
            ATTENDANCE_COMMAND,
            command(2, ADMIN_ID, "delete_user", user_id=INSTRUCTOR_ID),
        ]
    )
    before_next_commit(lambda: winner(spark, data.path, store_dir))
    assert loser(spark, data.path, store_dir).first().outcome == outcome
    assert_rows(loading.check_foreign_keys(spark, store_dir), [])


def test_stream_tolerates_compaction_during_micro_batch(
    spark, campus, store_dir, before_next_commit
):
    data = campus(commands=[ATTENDANCE_COMMAND])
    store = open_store(spark, data.path, store_dir)
    for _ in range(3):
        store.publish(appended={"attendance": store["attendance"].limit(0)})
    before_next_commit(
        lambda: loading.compact_store(spark, data.path, store_dir, max_folders=1)
    )
    assert (
        write_streams.stream_attendance_marks(spark, data.path, store_dir)
        .first()
        .attendance_id
        == 4
    )
    store.refresh()
    assert (store["attendance"].count(), len(store.files("attendance").paths)) == (4, 3)


def test_erasure_removes_pii_from_journal_and_published_extracts(
    spark, campus, store_dir
):
    # The profile and grade values are synthetic and easy to search for.
    edit = command(
        1,
        4,
        "edit_own_profile",
        full_name="Spotted Name",
        email="spotted@campus.example",
    )
    delete_commands = [
        command(3, ADMIN_ID, "delete_user", user_id=4),
        command(4, ADMIN_ID, "delete_student", student_id=1),
    ]
    data = campus(
        commands=[edit, make_insert_grade_command(2, 1, 617.43), *delete_commands]
    )
    setup_jobs = (
        writes.edit_own_profiles,
        writes.grade_entry_to_transcript,
        standing.admin_dashboard,
    )
    for job in (*setup_jobs, standing.export_profiles_json, deletions.offboard_records):
        job(spark, data.path, store_dir)

    store = open_store(spark, store_dir)
    published_text = str([store[name].collect() for name in store])
    assert "Student 2" in published_text
    assert [
        pii
        for pii in ("Spotted", "spotted", "617.43", "88.50")
        if pii in published_text
    ] == []
    assert (
        store["applied_commands"].where("grade_value_encrypted IS NOT NULL").isEmpty()
    )
    assert writes.ingest_grade_entries(spark, data.path, store_dir).first()[:3] == (
        2,
        "accepted",
        None,
    )
