"""Test that each write job produces the same outcomes and tables as applying its commands sequentially."""

from datetime import date

import pytest

from rollvault import open_store
from rollvault.jobs import writes
from tests.support.campus import ADMIN_ID, TA_ID, TERM_START, command
from tests.support.cipher import grade_of
from tests.support.portal import ReferencePortal
from tests.support.stores import (
    assert_refusals,
    assert_tables,
    stopped_before_publishing,
)
from tests.support.tables import ROW_TYPES, assert_rows, group_by

pytestmark = pytest.mark.slow

DECISIONS = ("approve_request", "deny_request")


@pytest.fixture
def run(spark, data, store_dir):
    """Run a job and compare its rejections and changed tables with the sequential reference model."""

    def run_and_compare(job, operations, changed_tables):
        result_df = job(spark, data.path, store_dir)
        portal = ReferencePortal(data)
        steps = portal.run(*operations)
        store = open_store(spark, data.path, store_dir)
        assert_refusals(store, steps)
        assert_tables(store, portal, *changed_tables)
        return result_df, portal, steps

    return run_and_compare


def expected_receipts(steps, table, get_fields=tuple):
    return [
        (step.command.cmd_id, step.outcome, *get_fields(step.row or ROW_TYPES[table]()))
        for step in steps
    ]


def last_command_ids_by_row(steps):
    return {step.row[0]: step.command.cmd_id for step in steps if step.row}


def final_role(portal, user_id):
    return portal.tables["users"].get(user_id, ROW_TYPES["users"]()).role


@pytest.mark.parametrize(
    ("job", "operation", "table"),
    [
        (writes.ingest_attendance_marks, "record_attendance", "attendance"),
        (writes.append_enrollments, "enroll_student", "enrollment"),
        (writes.submit_role_requests, "request_role", "role_requests"),
    ],
)
def test_inserts_match_reference(run, job, operation, table):
    result_df, _, steps = run(job, [operation], [table])
    assert_rows(result_df, expected_receipts(steps, table))


def test_grade_entries_match_reference(run):
    def get_output_fields(row):
        return (
            row.grade_id,
            row.student_id,
            row.course_id,
            grade_of(row),
            row.is_published,
            row.date_entered,
        )

    result_df, _, steps = run(writes.ingest_grade_entries, ["insert_grade"], ["grades"])
    assert_rows(result_df, expected_receipts(steps, "grades", get_output_fields))


def test_grade_publishing_matches_reference(run):
    result_df, portal, steps = run(
        writes.apply_grade_publishing, ["publish_grade"], ["grades"]
    )
    last_cmd_ids = last_command_ids_by_row(steps)
    grades = portal.rows("grades")
    assert_rows(
        result_df,
        [
            (g[0], g.is_published, g.published_date, last_cmd_ids.get(g[0]))
            for g in grades
        ],
    )


def test_grade_entry_to_transcript_matches_reference(spark, data, store_dir, run):
    result_df, portal, _ = run(
        writes.grade_entry_to_transcript, ["insert_grade", "publish_grade"], ["grades"]
    )
    grades_by_student = group_by(portal.rows("grades"), lambda row: row.student_id)
    expected = [
        (user.user_id, row.grade_id, row.course_id, grade_of(row), row.published_date)
        for user in data.users
        for row in grades_by_student[user.student_id]
        if user.role == "Student" and row.is_published
    ]
    assert_rows(result_df, expected)
    grades_by_course = group_by(portal.rows("grades"), lambda row: row.course_id)
    released_df = open_store(spark, data.path, store_dir)["course_averages"].select(
        "course_id", "records_count"
    )
    assert_rows(
        released_df,
        [
            (course_id, len(rows))
            for course_id, rows in grades_by_course.items()
            if len(rows) >= 3
        ],
    )


def test_role_decisions_match_reference(run):
    def get_output_fields(request):
        return request.request_id, request.user_id, final_role(portal, request.user_id)

    result_df, portal, steps = run(
        writes.decide_role_requests, DECISIONS, ["role_requests", "users"]
    )
    assert_rows(result_df, expected_receipts(steps, "role_requests", get_output_fields))


def test_role_workflow_matches_reference(spark, data, store_dir, run):
    operations = ["request_role", *DECISIONS]
    result_df, portal, steps = run(
        writes.role_upgrade_workflow, operations, ["role_requests", "users"]
    )
    decision_cmd_ids = last_command_ids_by_row(
        step for step in steps if step.command.operation in DECISIONS
    )
    requests = portal.rows("role_requests")
    expected = [
        (
            *r[:2],
            r.requested_role,
            r.status,
            decision_cmd_ids.get(r.request_id),
            final_role(portal, r.user_id),
        )
        for r in requests
    ]
    assert_rows(result_df, expected)
    pending_df = open_store(spark, data.path, store_dir)["pending_queue"].select(
        "request_id"
    )
    assert_rows(
        pending_df, [(r.request_id,) for r in requests if r.status == "Pending"]
    )


def test_student_edits_match_reference(run):
    result_df, portal, steps = run(
        writes.edit_student_profiles, ["edit_student"], ["student"]
    )
    last_cmd_ids = last_command_ids_by_row(steps)
    students = portal.rows("student")
    assert_rows(
        result_df,
        [
            (s[0], s.full_name, s.email, s.dob, s.department, last_cmd_ids.get(s[0]))
            for s in students
        ],
    )


def test_own_profile_edits_match_reference(run):
    tables = ["student", "instructor", "users"]
    result_df, _, steps = run(writes.edit_own_profiles, ["edit_own_profile"], tables)
    latest_steps = {
        (type(step.row).__name__, step.row[0]): step for step in steps if step.row
    }
    columns = ("full_name", "email", "dob", "department")
    expected = [
        (
            *target,
            step.command.cmd_id,
            *(getattr(step.row, name, None) for name in columns),
        )
        for target, step in latest_steps.items()
    ]
    assert_rows(result_df, expected)


def test_generated_commands_cover_every_rejection_reason(awkward):
    operations = {
        c.operation
        for c in awkward.commands
        if c.operation and not c.operation.endswith(" ")
    }
    assert {step.outcome for step in ReferencePortal(awkward).run(*operations)} == {
        *(
            "accepted",
            "approved",
            "denied",
            "deleted",
            "role_denied",
            "bad_payload",
            "grade_overflow",
        ),
        *(
            "student_not_found",
            "course_not_found",
            "grade_not_found",
            "insufficient_clearance",
            "blocked",
        ),
        *(
            "ta_not_assigned",
            "not_enrolled",
            "already_enrolled",
            "invalid_role",
            "not_pending",
            "not_found",
        ),
        *("reason_too_short", "reason_too_long", "not_owner", "not_linked"),
    }


@pytest.mark.parametrize(
    ("job", "operations", "tables"),
    [
        (writes.ingest_attendance_marks, ["record_attendance"], ["attendance"]),
        (
            writes.grade_entry_to_transcript,
            ["insert_grade", "publish_grade"],
            ["grades"],
        ),
        (
            writes.role_upgrade_workflow,
            ["request_role", *DECISIONS],
            ["role_requests", "users"],
        ),
        (
            writes.edit_own_profiles,
            ["edit_own_profile"],
            ["student", "instructor", "users"],
        ),
    ],
)
def test_write_jobs_are_atomic_and_idempotent(
    spark, awkward, store_dir, job, operations, tables
):
    portal = ReferencePortal(awkward)
    with stopped_before_publishing():
        job(spark, awkward.path, store_dir)
    assert_tables(open_store(spark, awkward.path, store_dir), portal, *tables)

    first_run_rows = job(spark, awkward.path, store_dir).collect()
    assert_rows(job(spark, awkward.path, store_dir), first_run_rows)
    store = open_store(spark, awkward.path, store_dir)
    assert_refusals(store, portal.run(*operations))
    assert_tables(store, portal, *tables)


def test_ids_start_at_one_and_continue_across_runs_with_overlapping_logs(
    spark, campus, store_dir
):
    def write_attendance_commands(*cmd_ids):
        payload = {"student_id": 1, "course_id": 1, "status": True}
        commands = [
            command(cmd_id, TA_ID, "record_attendance", **payload) for cmd_id in cmd_ids
        ]
        return campus(attendance=[], commands=commands).path

    writes.ingest_attendance_marks(spark, write_attendance_commands(20, 10), store_dir)
    result_df = writes.ingest_attendance_marks(
        spark, write_attendance_commands(30, 20, 5), store_dir
    )
    assert_rows(
        result_df.select("cmd_id", "attendance_id"), [(10, 1), (20, 2), (5, 3), (30, 4)]
    )


def test_late_arriving_command_does_not_overwrite_newer_state(spark, campus, store_dir):
    for cmd_id, publish in ((9, True), (4, False)):
        data = campus(
            commands=[
                command(cmd_id, ADMIN_ID, "publish_grade", grade_id=2, publish=publish)
            ]
        )
        result_df = writes.apply_grade_publishing(spark, data.path, store_dir)
    assert_rows(
        result_df.where("grade_id = 2").select("is_published", "last_cmd_id"),
        [(True, 9)],
    )


def test_late_own_profile_edit_updates_only_columns_without_newer_edits(
    spark, campus, store_dir
):
    newer_cmd = command(
        9,
        ADMIN_ID,
        "edit_student",
        student_id=1,
        full_name="New",
        email="n",
        department="Maps",
    )
    late_cmd = command(
        4, 4, "edit_own_profile", full_name="Old", email="o", dob="2001-02-03"
    )
    writes.edit_student_profiles(spark, campus(commands=[newer_cmd]).path, store_dir)
    writes.edit_own_profiles(spark, campus(commands=[late_cmd]).path, store_dir)
    student_df = open_store(spark, store_dir)["student"].where("student_id = 1")
    assert_rows(
        student_df.select("full_name", "department", "dob"),
        [("New", "Maps", date(2001, 2, 3))],
    )


def test_request_can_be_denied_after_invalid_approval(spark, campus):
    request = (1, 4, "Student", "Dean", "why not", "Pending", TERM_START)
    operations = ["approve_request", "deny_request", "approve_request"]
    commands = [
        command(cmd_id, ADMIN_ID, operation, request_id=1)
        for cmd_id, operation in enumerate(operations)
    ]
    result_df = writes.decide_role_requests(
        spark, campus(role_requests=[request], commands=commands).path
    )
    assert_rows(
        result_df.select("cmd_id", "outcome"),
        [(0, "invalid_role"), (1, "denied"), (2, "not_pending")],
    )
