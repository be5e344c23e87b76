"""Tests that replay matches sequential command execution, regardless of batch and block size."""

import pytest

from rollvault import open_store
from rollvault.jobs import journal
from rollvault.jobs.writes import replay_command_log
from rollvault.plans.role_history import ROLE_OPERATIONS, RoleHistory
from tests.support.campus import ADMIN_ID, INSTRUCTOR_ID, TERM_START, command
from tests.support.portal import PAYLOAD_FIELDS, RECORD_TABLE_NAMES, ReferencePortal
from tests.support.stores import assert_tables, stopped_after_publishing
from tests.support.tables import assert_rows

pytestmark = pytest.mark.slow


def assert_replay_matches_reference(spark, data, store_dir, **options):
    result = replay_command_log(spark, data.path, store_dir, **options)
    portal = ReferencePortal(data, live_roles=True)
    steps = portal.run(*PAYLOAD_FIELDS)
    outcomes = {cmd.cmd_id: "unknown_operation" for cmd in data.commands}
    outcomes |= {step.command.cmd_id: step.outcome for step in steps}
    assert_rows(result.select("cmd_id", "outcome"), outcomes.items())
    assert_tables(open_store(spark, store_dir), portal, *RECORD_TABLE_NAMES)
    return [step.outcome for step in steps]


def test_multi_block_replay_matches_sequential_execution(spark, data, store_dir):
    role_command_count = sum(cmd.operation in ROLE_OPERATIONS for cmd in data.commands)
    assert_replay_matches_reference(
        spark, data, store_dir, block_size=role_command_count // 6 + 1
    )


def test_converged_blocks_are_evaluated_once_and_insert_only_tables_are_not_rewritten(
    spark, campus, store_dir, monkeypatch
):
    def spy_step(history, start_states, blocks):
        evaluated_ids.extend(
            row.cmd_id for row in start_states.collect() if row.block in blocks
        )
        original_step(history, start_states, blocks)

    original_step = RoleHistory._step
    evaluated_ids = []
    monkeypatch.setattr(RoleHistory, "_step", spy_step)
    data = campus(
        role_requests=[
            (n, 3 + n, "Student", "TA", "to help out", "Pending", TERM_START)
            for n in (1, 2, 3)
        ],
        commands=[
            *(command(n, ADMIN_ID, "deny_request", request_id=n) for n in (1, 2, 3)),
            command(4, INSTRUCTOR_ID, "approve_request", request_id=1),
            command(5, ADMIN_ID, "approve_request", request_id=0),
            command(
                6, ADMIN_ID, "record_attendance", student_id=1, course_id=1, status=True
            ),
            command(7, ADMIN_ID, None),
        ],
    )
    assert_replay_matches_reference(spark, data, store_dir, block_size=1)
    assert sorted(evaluated_ids) == [1, 2, 3]
    before = open_store(spark, data.path)
    after = open_store(spark, store_dir)
    assert all(
        after.files(name).paths[:1] == before.files(name).paths
        for name in ("attendance", "grades", "student")
    )


def test_changes_are_visible_to_next_command_and_interrupted_replay_resumes(
    spark, campus, store_dir
):
    request = {"requested_role": "TA", "reason": "to help out"}
    attendance = {"student_id": 2, "course_id": 4, "status": True}
    scenario = [
        (4, "delete_user", {"user_id": 5}, "role_denied"),
        (
            4,
            "request_role",
            {"requested_role": "Admin", "reason": "to tidy up"},
            "accepted",
        ),
        (ADMIN_ID, "approve_request", {"request_id": 1}, "approved"),
        (INSTRUCTOR_ID, "record_attendance", attendance, "not_enrolled"),
        (4, "enroll_student", {"student_id": 2, "course_id": 4}, "accepted"),
        (INSTRUCTOR_ID, "record_attendance", attendance, "accepted"),
        (4, "delete_user", {"user_id": INSTRUCTOR_ID}, "blocked"),
        (4, "delete_student", {"student_id": 2}, "blocked"),
        (4, "delete_user", {"user_id": 5}, "deleted"),
        (4, "delete_student", {"student_id": 2}, "deleted"),
        (
            INSTRUCTOR_ID,
            "publish_grade",
            {"grade_id": 3, "publish": False},
            "grade_not_found",
        ),
        (4, "delete_user", {"user_id": INSTRUCTOR_ID}, "deleted"),
        (
            INSTRUCTOR_ID,
            "publish_grade",
            {"grade_id": 1, "publish": False},
            "role_denied",
        ),
        (4, "delete_user", {"user_id": 4}, "deleted"),
        (4, "delete_course", {"course_id": 1}, "role_denied"),
        (ADMIN_ID, "delete_user", {"user_id": 4}, "not_found"),
    ]
    # Add a second batch of the same size. Its requests must not reuse the request ID deleted with account 4.
    scenario += [(7, "request_role", request, "accepted")] * (len(scenario) - 2) + [
        (ADMIN_ID, "approve_request", {"request_id": 1}, "not_pending"),
        (ADMIN_ID, "approve_request", {"request_id": 2}, "approved"),
    ]
    commands = [
        command(cmd_id, actor, op, **fields)
        for cmd_id, (actor, op, fields, _) in enumerate(scenario)
    ]
    data = campus(commands=commands)
    half = len(commands) // 2

    with stopped_after_publishing():
        replay_command_log(spark, data.path, store_dir, batch_size=half)
    assert (
        journal.settled(open_store(spark, store_dir), *PAYLOAD_FIELDS).count() == half
    )
    assert assert_replay_matches_reference(spark, data, store_dir, batch_size=half) == [
        outcome for *_, outcome in scenario
    ]
