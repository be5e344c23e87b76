"""Test cascading and blocked deletes, and that purges and merges remove only the intended rows."""

import re

import pytest

from rollvault import open_store
from rollvault.jobs import audits, deletions, loading, reads, standing
from tests.support.campus import ADMIN_ID, command
from tests.support.cipher import encrypt
from tests.support.portal import RECORD_TABLE_NAMES, ReferencePortal, payload
from tests.support.stores import (
    assert_tables,
    read_all_files,
    opened,
    stopped_before_publishing,
)
from tests.support.tables import assert_rows, index_by_id, group_by

pytestmark = pytest.mark.slow

PHASES = {
    "delete_course": "course",
    "delete_user": "users",
    "delete_student": "student",
    "delete_instructor": "instructor",
}


def first_attempts(steps):
    """Map each target ID to the first step that produced a result row for it."""
    steps_with_rows = [step for step in steps if step.row is not None]
    return {
        tuple(payload(step.command).values())[0]: step
        for step in reversed(steps_with_rows)
    }


@pytest.mark.parametrize(
    ("job", "operation", "counts"),
    [
        (
            deletions.delete_students,
            "delete_student",
            ["enrollment", "grades", "attendance"],
        ),
        (
            deletions.delete_courses,
            "delete_course",
            ["enrollment", "ta_course", "grades", "attendance"],
        ),
        (
            deletions.delete_accounts,
            "delete_user",
            ["blocking", "ta_course", "role_requests"],
        ),
        (deletions.delete_instructors, "delete_instructor", ["blocking"]),
    ],
)
def test_delete_job_matches_reference(spark, data, store_dir, job, operation, counts):
    portal = ReferencePortal(data)
    targets = first_attempts(portal.run(operation))
    expected = [
        (row_id, s.outcome, *(s.row[name] for name in counts))
        for row_id, s in targets.items()
    ]
    assert_rows(job(spark, data.path, store_dir), expected)
    assert_tables(open_store(spark, store_dir), portal, *RECORD_TABLE_NAMES)


def test_offboarding_runs_in_phases_and_is_idempotent(spark, data, store_dir):
    portal, removed, retained = ReferencePortal(data), [], []
    for operation, table in PHASES.items():
        targets = first_attempts(portal.run(operation))
        retained += [
            (table, row_id, s.outcome)
            for row_id, s in targets.items()
            if s.outcome != "deleted"
        ]
        removed += [(*row, operation) for row in portal.removed[len(removed) :]]

    deletions.offboard_records(spark, data.path, store_dir)
    assert_rows(deletions.offboard_records(spark, data.path, store_dir), removed)
    store = open_store(spark, store_dir)
    assert_tables(store, portal, *RECORD_TABLE_NAMES)
    assert_rows(store["kept_targets"].drop("blocking_rows"), retained)

    orphans_before, orphans_after = (
        loading.check_foreign_keys(spark, path) for path in (data.path, store_dir)
    )
    assert set(orphans_after.collect()) <= set(orphans_before.collect())


def traces_of_erased_students(data):
    portal = ReferencePortal(data)
    for operation in PHASES:
        portal.run(operation)
    erased_ids = {row_id for table, row_id in portal.removed if table == "student"}
    tables = ("student", "enrollment", "grades", "attendance")
    traces = {
        (row.student_id, name, row[0]) for name in tables for row in getattr(data, name)
    }
    students_with_accounts = {
        user.student_id for user in data.users if user.role == "Student"
    }
    traces |= {
        (row.student_id, "staff_grade_book", row.grade_id) for row in data.grades
    }
    visible_grades = [
        row
        for row in data.grades
        if row.is_published and row.student_id in students_with_accounts
    ]
    traces |= {
        (row.student_id, "student_transcripts", row.grade_id) for row in visible_grades
    }
    student_by_user = {user.user_id: user.student_id for user in data.users}
    id_by_text = {str(n): n for n in erased_ids}
    for cmd in (cmd for cmd in data.commands if cmd.operation != "delete_student"):
        referenced_ids = [
            id_by_text.get(digits)
            for digits in re.findall(r'student_id[\s":\[]*([0-9]+)', cmd.body or "")
        ]
        referenced_ids += [student_by_user.get(cmd.actor_user_id)] * (
            cmd.operation == "edit_own_profile"
        )
        traces |= {
            (student_id, "commands", cmd.cmd_id) for student_id in referenced_ids
        }
    return {trace for trace in traces if trace[0] in erased_ids}


def test_purge_removes_only_erased_student_data_after_interruption(
    spark, data, store_dir
):
    traces = traces_of_erased_students(data)
    erased_ids = {trace[0] for trace in traces}
    redacted_ids = {trace[2] for trace in traces if trace[1] == "commands"}
    with stopped_before_publishing(after=1):
        deletions.purge_erased_students(spark, data.path, store_dir)
    assert_rows(deletions.purge_erased_students(spark, data.path, store_dir), traces)

    store = open_store(spark, data.path, store_dir)
    expected_commands = [
        cmd._replace(body=None) if cmd.cmd_id in redacted_ids else cmd
        for cmd in data.delivered("commands")
    ]
    assert_rows(store["commands"], expected_commands)
    export_jobs = {
        "staff_grade_book": standing.staff_grade_book,
        "transcripts": reads.student_transcripts,
    }
    for name, job in export_jobs.items():
        assert_rows(
            store[name],
            [
                row
                for row in job(spark, data.path).collect()
                if row.student_id not in erased_ids
            ],
        )


def test_purge_removes_student_pii_from_all_store_files(spark, campus, store_dir):
    # The profile is synthetic, and the bodies of commands 2 and 3 are intentionally malformed.
    edit = command(
        1,
        4,
        "edit_own_profile",
        full_name="Spotted Name",
        email="spotted@campus.example",
    )
    malformed_bodies = [
        '{"student_id": ["1"], "full_name": "Spotted',
        '{"student_id": 01, "student_id": 12',
    ]
    commands = [
        edit,
        *(
            command(n, None, None)._replace(body=body)
            for n, body in enumerate(malformed_bodies, 2)
        ),
    ]
    commands += [
        command(4, ADMIN_ID, "delete_user", user_id=4),
        command(5, ADMIN_ID, "delete_student", student_id=1),
    ]
    data = campus(commands=commands)
    for _ in range(2):
        traces_df = deletions.purge_erased_students(spark, data.path, store_dir)
    assert_rows(traces_df, traces_of_erased_students(data))
    assert_rows(traces_df.where("place = 'commands'").select("row_id"), [(1,), (2,)])
    file_contents = read_all_files(store_dir)
    assert b"Student 2" in file_contents and not re.search(
        b"Spotted|Student 1|88[.]50", file_contents
    )


def test_merge_reassigns_records_to_survivor_and_is_idempotent(spark, data, store_dir):
    survivor_ids = {
        row.student_id: row.cluster_id
        for row in audits.duplicate_student_clusters(spark, data.path).collect()
    }
    students = index_by_id(data.student)
    max_clearance = {
        survivor_id: max(
            {students[member].clearance_level for member in members} - {None},
            default=None,
        )
        for survivor_id, members in group_by(survivor_ids, survivor_ids.get).items()
    }
    expected, report, seen_enrollments = {}, [], set()
    for name in ("student", "enrollment", "grades", "attendance", "users"):
        expected[name] = [
            row for row in getattr(data, name) if row.student_id not in survivor_ids
        ]
        for row in sorted(
            (row for row in getattr(data, name) if row.student_id in survivor_ids),
            key=lambda r: r[0],
        ):
            survivor_id = survivor_ids[row.student_id]
            action = "moved" if survivor_id != row.student_id else None
            merged = row._replace(student_id=survivor_id)
            if name == "student":
                action = "removed" if action else "kept"
                merged = row._replace(clearance_level=max_clearance[survivor_id])
            elif name == "enrollment":
                action = (
                    "removed"
                    if (survivor_id, row.course_id) in seen_enrollments
                    else action
                )
                seen_enrollments.add((survivor_id, row.course_id))
            elif name == "grades" and action:
                merged = merged._replace(student_id_encrypted=encrypt(survivor_id))
            expected[name] += [merged] * (action != "removed")
            report += [
                (
                    name,
                    row[0],
                    action,
                    row.student_id,
                    survivor_id,
                    max_clearance[survivor_id],
                )
            ] * bool(action)

    for _ in range(2):
        assert_rows(
            deletions.merge_duplicate_students(spark, data.path, store_dir), report
        )
    store = open_store(spark, store_dir)
    for name, rows in expected.items():
        assert_rows(opened(store[name].collect()), opened(rows))
    assert_rows(
        store["student_merges"],
        [pair for pair in survivor_ids.items() if pair[0] != pair[1]],
    )
