"""Test that erasure covers all of a person's IDs in every file, regardless of prior or concurrent jobs."""

import re
from collections import Counter
from pathlib import Path

import pytest

from rollvault import Key, open_store
from rollvault.jobs import audits, deletions, loading, reads, reports, standing, writes
from rollvault.policy import AccessDenied
from rollvault.sources.folders import TemporaryFolder
from rollvault.sources.store import Store
from tests.support.campus import (
    ADMIN_ID,
    TERM_START,
    account,
    make_campus_tables,
    command,
    grade,
    student,
)
from tests.support.cipher import NEW_KEY
from tests.support.portal import RECORD_TABLE_NAMES, ReferencePortal, payload
from tests.support.stores import (
    read_file_contents,
    stopped_after_publishing,
    stopped_before_publishing,
)
from tests.support.tables import assert_rows

pytestmark = pytest.mark.slow

MERGE_JOB = deletions.merge_duplicate_students
EXPORTS = {
    "transcripts": reads.student_transcripts,
    "profile_export": standing.export_profiles_json,
    "student_dossiers": standing.export_student_dossiers,
}
# Matches one person's PII in the fixture below. All values are synthetic and easy to search for.
PII_PATTERN = re.compile(rb"Spotted|spotted@|Student [16]|student1@|88\.50|617\.43")


@pytest.fixture
def twice_registered(campus):
    """Return a dataset factory: students 1 and 6 share an email and edit their profiles as users 4 and 10."""

    def write_dataset(*extra_commands):
        base_tables = make_campus_tables()
        profile = {"full_name": "Spotted Name", "email": "spotted@campus.example"}
        commands = [
            command(1, 4, "edit_own_profile", **profile),
            command(2, 10, "edit_own_profile", **profile),
            command(
                3, ADMIN_ID, "insert_grade", student_id=6, course_id=2, grade=617.43
            ),
            command(4, ADMIN_ID, "edit_student", student_id="6", **profile),
            command(5, ADMIN_ID, "delete_user", user_id=4),
            command(6, ADMIN_ID, "delete_user", user_id=10),
        ]
        return campus(
            student=[
                *base_tables["student"],
                student(6, email="student1@campus.example"),
            ],
            users=[*base_tables["users"], account(10, "Student", 2, student_id=6)],
            grades=[*base_tables["grades"], grade(5, 6, 3, "617.43")],
            commands=[*commands, *extra_commands],
        )

    return write_dataset


def make_delete_command(student_id, number=7):
    return command(number, ADMIN_ID, "delete_student", student_id=student_id)


def find_files_with_pii(*folders):
    files = [
        file for folder in folders for file in Path(folder).rglob("*") if file.is_file()
    ]
    return {str(file) for file in files if PII_PATTERN.search(read_file_contents(file))}


def get_leftover_paths(store):
    return {
        row.path.removeprefix("file:") for row in store["erasure_leftovers"].collect()
    }


def assert_no_pii_published(store):
    paths = [
        path.removeprefix("file:") for name in store for path in store.files(name).paths
    ]
    file_contents = [
        read_file_contents(Path(path)) for path in paths if Path(path).is_file()
    ]
    assert not find_files_with_pii(*paths) and not any(
        map(PII_PATTERN.search, file_contents)
    )


def planned_erasure(spark, data):
    """Return mappings from each erased registration or account to its person ID and related command IDs."""
    clusters = audits.duplicate_student_clusters(spark, data.path).collect()
    person_by_student = {row.student_id: row.student_id for row in data.student} | {
        row[0]: row[1] for row in clusters
    }
    delete_steps = ReferencePortal(data).run("delete_student")
    target_ids = {
        payload(step.command)["student_id"]
        for step in delete_steps
        if step.row is not None
    }
    recorder_ids = {mark.recorded_by_user_id for mark in data.attendance}
    blocked_ids = {
        person_by_student.get(user.student_id)
        for user in data.users
        if user.user_id in recorder_ids
    }
    erased_ids = set(map(person_by_student.get, target_ids)) - blocked_ids - {None}
    person_by_identity = {
        ("registration", student_id): person_id
        for student_id, person_id in person_by_student.items()
    }
    person_by_identity |= {
        ("account", user.user_id): person_by_student.get(user.student_id)
        for user in data.users
    }
    command_ids = {
        identity: set()
        for identity, person_id in person_by_identity.items()
        if person_id in erased_ids
    }
    for cmd in (cmd for cmd in data.commands if cmd.operation != "delete_student"):
        id_strings = re.findall(r'student_id[\s":\[]*([0-9]+)', cmd.body or "")
        referenced = [
            ("registration", int(digits))
            for digits in id_strings
            if digits == str(int(digits))
        ]
        for identity in referenced + [("account", cmd.actor_user_id)] * (
            cmd.operation == "edit_own_profile"
        ):
            command_ids.get(identity, set()).add(cmd.cmd_id)
    return {
        identity: person_by_identity[identity] for identity in command_ids
    }, command_ids


def test_erasure_removes_exactly_the_linked_identities_after_interruptions(
    spark, data, store_dir
):
    for job in (
        *EXPORTS.values(),
        deletions.delete_accounts,
        deletions.merge_duplicate_students,
    ):
        job(spark, data.path, store_dir)
    store = open_store(spark, data.path, store_dir)
    before = {name: store[name].collect() for name in (*RECORD_TABLE_NAMES, *EXPORTS)}
    person_by_identity, command_ids = planned_erasure(spark, data)
    export_counts = Counter(
        ("registration", row.student_id) for name in EXPORTS for row in before[name]
    )

    for interruption in (stopped_before_publishing, stopped_after_publishing):
        with interruption():
            deletions.erase_student_identities(spark, data.path, store_dir)
    expected = [
        (*key, person_id, len(command_ids[key]), export_counts[key])
        for key, person_id in person_by_identity.items()
    ]
    assert expected
    assert_rows(
        deletions.erase_student_identities(spark, data.path, store_dir), expected
    )

    store.refresh()
    id_types = {
        "student_id": "registration",
        "user_id": "account",
        "ta_user_id": "account",
    }
    for name, rows in before.items():
        columns = id_types.keys() & store[name].columns
        retained = [
            row
            for row in rows
            if not any(
                (id_types[column], row[column]) in person_by_identity
                for column in columns
            )
        ]
        assert_rows(
            [[str(row)] for row in store[name].collect()],
            [[str(row)] for row in retained],
        )
    redacted_ids = set().union(*command_ids.values())
    expected_commands = [
        cmd._replace(body=None) if cmd[0] in redacted_ids else cmd
        for cmd in data.delivered("commands")
    ]
    assert_rows(store["commands"], expected_commands)


@pytest.mark.parametrize(
    ("history", "eraser"),
    [
        ([deletions.delete_accounts, MERGE_JOB], deletions.purge_erased_students),
        ([MERGE_JOB, deletions.delete_accounts], deletions.purge_erased_students),
        ([MERGE_JOB], deletions.erase_student_identities),
        ([MERGE_JOB, deletions.offboard_records], deletions.erase_student_identities),
    ],
)
def test_files_with_residual_pii_are_reported_and_safe_to_delete(
    spark, twice_registered, tmp_path, history, eraser
):
    data = twice_registered(make_delete_command(1))
    store_dir = str(tmp_path / "a store + 100%")
    setup_jobs = (
        loading.load_record_store,
        loading.parse_commands,
        writes.edit_own_profiles,
    )
    export_jobs = writes.grade_entry_to_transcript, standing.export_student_dossiers
    for job in (*setup_jobs, *export_jobs, *history, eraser):
        job(spark, data.path, store_dir)

    store = open_store(spark, store_dir)
    assert_no_pii_published(store)
    leftover_paths = get_leftover_paths(store)
    assert set() < find_files_with_pii(store_dir, data.path) <= leftover_paths
    assert_rows(store["erasure_status"], [(False, len(leftover_paths))])

    for file in leftover_paths:
        Path(file).unlink()
    assert_rows(deletions.audit_erasure(spark, store_dir), [])
    store.refresh()
    assert_rows(store["erasure_status"], [(True, 0)])
    expected_counts = {"student": 4, "users": 8, "commands": 7, "student_dossiers": 4}
    assert {name: store[name].count() for name in expected_counts} == expected_counts


def test_rerun_reports_files_left_by_killed_purge(
    spark, twice_registered, store_dir, monkeypatch
):
    data = twice_registered(make_delete_command(1), make_delete_command(6, number=8))
    with monkeypatch.context() as patch, stopped_before_publishing(after=1):
        patch.setattr(TemporaryFolder, "remove", lambda folder: None)
        deletions.purge_erased_students(spark, data.path, store_dir)
    uncommitted_dir = Path(store_dir) / "student" / "killed" / "_temporary"
    uncommitted_dir.mkdir(parents=True)
    deletions.purge_erased_students(spark, data.path, store_dir)

    store = open_store(spark, store_dir)
    pii_files = find_files_with_pii(store_dir)
    assert_no_pii_published(store)
    assert any("before-erasure" in file for file in pii_files)
    assert pii_files | {str(uncommitted_dir)} <= get_leftover_paths(store)


def test_erasure_is_incomplete_while_command_log_references_student(
    spark, twice_registered, store_dir
):
    data = twice_registered(make_delete_command(1))
    deletions.offboard_records(spark, data.path, store_dir)
    assert_rows(open_store(spark, store_dir)["erasure_status"], [(False, None)])
    log_findings_df = deletions.audit_erasure(spark, data.path, store_dir).where(
        "place = 'current_log'"
    )
    assert_rows(
        log_findings_df, [(f"file:{data.path}/commands.parquet", "current_log", 1)]
    )


def test_targets_are_reported_and_erased_ids_are_not_reused(spark, campus, store_dir):
    commands = [
        make_delete_command(student_id, number)
        for number, student_id in enumerate([2, 5, 6])
    ]
    data = campus(commands=commands, attendance=[(1, 1, 1, True, TERM_START, 5)])
    with pytest.raises(AccessDenied):
        deletions.erase_student_identities(
            spark, data.path, store_dir, key=Key(NEW_KEY)
        )
    deletions.erase_student_identities(spark, data.path, store_dir)

    new_student_df = spark.sql(
        "SELECT 1 line, 'New' full_name, 'new@campus.example' email, 2 clearance_level"
    )
    imported_df = loading.import_records(
        spark, data.path, store_dir, table="student", rows=new_student_df, label="a"
    )
    assert imported_df.first().student_id == 6
    erased_df = deletions.erase_student_identities(spark, data.path, store_dir)
    assert_rows(erased_df, [("registration", 5, 5, 0, 0), ("account", 8, 5, 0, 0)])
    targets_df = open_store(spark, store_dir)["erasure_targets"]
    assert_rows(
        targets_df, [(2, 2, "blocked"), (5, 5, "deleted"), (6, None, "not_found")]
    )


@pytest.fixture
def before_next_publication(monkeypatch):
    """Simulate a race by running another job between the next job's planning and publish steps."""

    def install_hook(concurrent_job):
        original_publish = Store.publish

        def patched_publish(*args, **kwargs):
            monkeypatch.setattr(Store, "publish", original_publish)
            concurrent_job()
            original_publish(*args, **kwargs)

        monkeypatch.setattr(Store, "publish", patched_publish)

    return install_hook


@pytest.fixture
def leaver(campus):
    return campus(
        commands=[
            command(1, ADMIN_ID, "delete_user", user_id=4),
            make_delete_command(1),
        ]
    )


def assert_erased_student_absent(extract_df):
    student_ids = {row.student_id for row in extract_df.collect()}
    assert 2 in student_ids and 1 not in student_ids


@pytest.mark.parametrize(
    ("name", "export"),
    [
        *EXPORTS.items(),
        ("attendance_extracts", reads.scoped_attendance_extracts),
        ("dashboard_grades", standing.admin_dashboard),
        ("attendance_register", reports.daily_attendance_register),
    ],
)
def test_export_is_recomputed_after_concurrent_erasure(
    spark, leaver, store_dir, before_next_publication, name, export
):
    before_next_publication(
        lambda: deletions.offboard_records(spark, leaver.path, store_dir)
    )
    export(spark, leaver.path, store_dir)
    assert_erased_student_absent(open_store(spark, store_dir)[name])


def test_cross_store_export_detects_concurrent_erasure_in_source(
    spark, leaver, store_dir, tmp_path, before_next_publication
):
    deletions.delete_accounts(spark, leaver.path, store_dir)
    before_next_publication(
        lambda: deletions.delete_students(spark, leaver.path, store_dir)
    )
    assert_erased_student_absent(
        standing.export_profiles_json(spark, store_dir, str(tmp_path / "exports"))
    )


def test_erasure_removes_student_from_concurrent_export(
    spark, leaver, store_dir, before_next_publication
):
    before_next_publication(
        lambda: standing.export_profiles_json(spark, leaver.path, store_dir)
    )
    deletions.offboard_records(spark, leaver.path, store_dir)
    assert_erased_student_absent(open_store(spark, store_dir)["profile_export"])


def test_erasure_propagates_downstream_for_all_ids_after_interruptions(
    spark, twice_registered, store_dir, tmp_path
):
    data = twice_registered(make_delete_command(6))
    exports_dir = str(tmp_path / "exports")
    for export in (reads.student_transcripts, standing.export_profiles_json):
        export(spark, data.path, exports_dir)
    for job in (MERGE_JOB, deletions.erase_student_identities):
        job(spark, data.path, store_dir)
    source_version = open_store(spark, store_dir, store_dir).version

    for interruption in (stopped_before_publishing, stopped_after_publishing):
        with interruption():
            deletions.follow_erasures(spark, store_dir, exports_dir)
    receipts_df = deletions.follow_erasures(spark, store_dir, exports_dir)
    assert_rows(receipts_df, [("profile_export", 1, 2), ("transcripts", 1, 2)])

    export_store = open_store(spark, exports_dir)
    assert_no_pii_published(export_store)
    assert {row.student_id for row in export_store["profile_export"].collect()} == {
        2,
        3,
        4,
        5,
    }
    assert set() < find_files_with_pii(exports_dir) == get_leftover_paths(export_store)
    assert open_store(spark, store_dir, store_dir).version == source_version
    with pytest.raises(ValueError, match="students of its own"):
        deletions.follow_erasures(spark, store_dir, store_dir)
