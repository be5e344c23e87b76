"""Tests that each role request is decided once, by the valid command with the lowest ID.

This must hold for any arrival order and for both batch and streaming jobs.
"""

import random

import pytest

from rollvault import open_store
from rollvault.jobs import deletions, standing, writes
from rollvault.streaming.writes import stream_role_decisions
from tests.support.campus import ADMIN_ID, TERM_START, command
from tests.support.portal import RECORD_TABLE_NAMES, ReferencePortal
from tests.support.stores import assert_tables, append_input_file
from tests.support.tables import Dataset, assert_rows

pytestmark = pytest.mark.slow

BATCH = writes.reconcile_role_decisions
STREAM = stream_role_decisions


def request(request_id, user_id, role):
    return request_id, user_id, "Student", role, "wants to help", "Pending", TERM_START


def make_approve_command(cmd_id, request_id, actor=ADMIN_ID):
    return command(cmd_id, actor, "approve_request", request_id=request_id)


def make_deny_command(cmd_id, request_id):
    return command(cmd_id, ADMIN_ID, "deny_request", request_id=request_id)


@pytest.fixture
def send(spark, store_dir, tmp_path):
    """Return a function that appends commands to a job's own source and runs it against the shared store."""

    def run(job, commands, **options):
        source = tmp_path / job.__name__
        source.mkdir(exist_ok=True)
        append_input_file(source, "commands", commands)
        return job(spark, str(source), store_dir, **options)

    return run


@pytest.fixture
def stored(spark, store_dir):
    def seed_store(data):
        store = open_store(spark, data.path, store_dir)
        store.publish({name: store.files(name) for name in RECORD_TABLE_NAMES})
        return store

    return seed_store


def run_reference_decisions(data, commands):
    dataset = Dataset(data.path)
    dataset.commands = sorted(set(commands), key=lambda cmd: cmd.cmd_id)
    portal = ReferencePortal(dataset)
    return portal, portal.run("approve_request", "deny_request")


@pytest.mark.parametrize(
    "routes", [(BATCH, STREAM), (STREAM, BATCH, STREAM)], ids=["by parity", "at random"]
)
def test_mixed_batch_and_streaming_matches_sequential_execution(
    spark, data, store_dir, stored, send, routes
):
    store = stored(data)
    log = data.delivered("commands")
    randrange = random.Random(5).randrange
    route_ids = [
        cmd.cmd_id % 2 if len(routes) == 2 else randrange(len(routes)) for cmd in log
    ]
    batches = [
        [cmd for cmd, route_id in zip(log, route_ids) if route_id == i]
        for i in range(len(routes))
    ]
    for job, commands in zip(routes, batches):
        send(job, commands)

    portal, steps = run_reference_decisions(data, log)
    store.refresh()
    assert_tables(store, portal, "role_requests", "users")
    cmd_id_by_request = {
        step.row.request_id: step.command.cmd_id for step in steps if step.row
    }
    roles = {user.user_id: user.role for user in portal.rows("users")}
    report = writes.role_decision_report(spark, store_dir)
    expected = [
        (*r[:2], r.status, cmd_id_by_request.get(r[0]), roles.get(r[1]))
        for r in portal.rows("role_requests")
    ]
    assert_rows(report.drop("overturned"), expected)

    rejected = [(cmd.cmd_id, outcome) for cmd, outcome, row in steps if not row]
    assert_rows(store["refused_commands"].select("cmd_id", "outcome"), rejected)
    assert_rows(
        store["applied_commands"].select("request_id", "cmd_id"),
        cmd_id_by_request.items(),
    )
    if len(routes) == 2:
        batch_decisions = [
            step.row
            for step in run_reference_decisions(data, batches[0])[1]
            if step.row
        ]
        overturned = [
            row[:1]
            for row in batch_decisions
            if row != portal.tables["role_requests"][row[0]]
        ]
        assert_rows(report.where("overturned").select("request_id"), overturned)


def test_streamed_denial_clears_pending_request_and_blocks_later_approval(
    spark, campus, store_dir, stored, send
):
    stored(campus(role_requests=[request(1, 4, "TA")]))
    send(STREAM, [make_deny_command(3, 1)])
    assert_rows(standing.pending_role_requests(spark, store_dir), [])
    outcomes = send(writes.decide_role_requests, [make_approve_command(9, 1)])
    assert_rows(
        outcomes, [(3, "denied", 1, 4, "Student"), (9, "not_pending", None, None, None)]
    )


def test_late_denials_revert_successive_approvals(
    spark, campus, store_dir, stored, send
):
    def get_report():
        return writes.role_decision_report(spark, store_dir).drop("user_id")

    stored(campus(role_requests=[request(1, 4, "TA"), request(2, 4, "Instructor")]))
    send(writes.role_upgrade_workflow, [make_approve_command(10, 1)])
    send(writes.decide_role_requests, [make_approve_command(20, 2)])
    send(STREAM, [make_deny_command(19, 2)])
    assert_rows(
        get_report(), [(1, "Approved", 10, "TA", False), (2, "Denied", 19, "TA", True)]
    )
    send(
        STREAM,
        [
            make_deny_command(9, 1),
            make_deny_command(18, 2),
            make_approve_command(20, 2),
        ],
    )
    assert_rows(
        get_report(),
        [(1, "Denied", 9, "Student", True), (2, "Denied", 18, "Student", True)],
    )
    rejected = open_store(spark, store_dir)["refused_commands"].select(
        "cmd_id", "operation", "outcome"
    )
    superseded_commands = {
        10: "approve_request",
        19: "deny_request",
        20: "approve_request",
    }
    assert_rows(
        rejected, [(*cmd, "not_pending") for cmd in superseded_commands.items()]
    )


def test_late_denial_updates_rejection_reason_of_subsequent_invalid_approvals(
    campus, stored, send
):
    def get_rejections():
        store.refresh()
        return store["refused_commands"].select("cmd_id", "outcome")

    store = stored(campus(role_requests=[request(1, 4, "Dean"), request(2, 5, "Dean")]))
    send(
        BATCH,
        [
            make_approve_command(10, 1),
            make_approve_command(20, 1),
            make_approve_command(30, 2),
        ],
    )
    send(STREAM, [make_deny_command(15, 1)])
    assert_rows(
        get_rejections(),
        [(10, "invalid_role"), (20, "not_pending"), (30, "invalid_role")],
    )
    send(BATCH, [make_deny_command(5, 1)])
    assert_rows(
        get_rejections(),
        [*((cmd_id, "not_pending") for cmd_id in (10, 15, 20)), (30, "invalid_role")],
    )
    assert_rows(store["invalid_approvals"], [(30, 2)])


def test_new_admin_can_decide_requests_only_after_promotion_is_final(
    campus, stored, send
):
    stored(campus(role_requests=[request(1, 4, "Admin"), request(2, 5, "TA")]))
    send(BATCH, [make_approve_command(1, 1)])
    assert send(STREAM, [make_approve_command(2, 2, actor=4)]).count() == 1
    decisions = send(STREAM, [make_approve_command(3, 2, actor=4)], final_up_to=1)
    assert_rows(decisions.select("request_id", "cmd_id"), [(1, 1), (2, 3)])


def test_request_with_reused_id_does_not_inherit_previous_decision(
    campus, stored, send
):
    stored(campus(role_requests=[request(1, 4, "TA")]))
    send(BATCH, [make_deny_command(1, 1)])
    send(deletions.delete_accounts, [command(2, ADMIN_ID, "delete_user", user_id=4)])
    request_cmd = command(
        3, 5, "request_role", requested_role="TA", reason="wants to help"
    )
    requests = send(
        writes.role_upgrade_workflow, [request_cmd, make_approve_command(4, 1)]
    )
    assert_rows(requests, [(1, 5, "TA", "Approved", 4, "TA")])
