"""Test allowed and denied cases for the five security controls on the small campus dataset."""

import re
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from rollvault import AccessDenied, Key, open_store
from rollvault.jobs import calls, protection, releases, writes
from rollvault.plans import calls as call_plans
from rollvault.plans import extracts, grading, reads
from rollvault.policy import ROLES, WRITE_PERMISSIONS
from tests.support.campus import (
    ADMIN_ID,
    INSTRUCTOR_ID,
    TA_ID,
    call,
    make_campus_tables,
    command,
    student,
)
from tests.support.cipher import WRONG_KEY, decrypt
from tests.support.tables import assert_rows, encrypted_values

ONE_PROTECTED_STUDENT = [
    student(number, level=4 if number == 3 else 2) for number in range(1, 6)
]


def profile_ids(spark, data, user_id, student_id=None):
    store = open_store(spark, data.path)
    profile_df = reads.student_profile(
        store, reads.get_principal(store, user_id), student_id
    )
    return [row.student_id for row in profile_df.collect()]


def test_direct_table_reads_are_denied_for_all_users(spark, campus):
    data = campus(
        access_log=[call(user_id, user_id, "read_table") for user_id in range(1, 10)]
    )
    assert [
        row.allowed for row in calls.authorize_requests(spark, data.path).collect()
    ] == [False] * 9


def test_student_gets_own_profile_regardless_of_requested_id(spark, campus):
    data = campus()
    assert (
        profile_ids(spark, data, 4) == profile_ids(spark, data, 4, student_id=2) == [1]
    )


def test_course_average_requires_at_least_three_grades(spark, campus):
    assert_rows(
        releases.safe_course_averages(spark, campus().path),
        [(1, Decimal("82.166667"), 3)],
    )


def test_new_course_average_is_suppressed_until_third_grade(spark, campus, store_dir):
    courses = [*make_campus_tables()["course"], (5, "Seminar", None, None, 1)]
    commands = [
        command(
            n, ADMIN_ID, "insert_grade", student_id=n, course_id=5, grade=60 + 10 * n
        )
        for n in (1, 2, 3)
    ]
    for grade_count, expected in ((2, []), (3, [(5, 80, 3)])):
        data = campus(course=courses, commands=commands[:grade_count])
        writes.ingest_grade_entries(spark, data.path, store_dir)
        averages_df = releases.safe_course_averages(spark, data.path, store_dir)
        assert_rows(averages_df.where("course_id = 5"), expected)


def test_grade_entry_requires_sufficient_clearance(spark, campus):
    commands = [
        command(actor_id, actor_id, "insert_grade", student_id=3, course_id=1, grade=95)
        for actor_id in (ADMIN_ID, INSTRUCTOR_ID)
    ]
    data = campus(student=ONE_PROTECTED_STUDENT, commands=commands)
    outcomes_df = writes.ingest_grade_entries(spark, data.path)
    expected = [(ADMIN_ID, "accepted"), (INSTRUCTOR_ID, "insufficient_clearance")]
    assert_rows(outcomes_df.select("cmd_id", "outcome"), expected)


def test_student_above_reader_clearance_is_silently_filtered_out(spark, campus):
    data = campus(student=ONE_PROTECTED_STUDENT)
    assert profile_ids(spark, data, TA_ID, student_id=3) == []
    assert profile_ids(spark, data, ADMIN_ID, student_id=3) == [3]


def test_ta_must_specify_student_in_assigned_courses(spark, campus):
    data = campus(ta_course=make_campus_tables()["ta_course"][1:])
    assert profile_ids(spark, data, TA_ID, student_id=4) == [4]
    for denied_student_id in (2, None):
        with pytest.raises(AccessDenied):
            profile_ids(spark, data, TA_ID, student_id=denied_student_id)


def test_phones_decrypt_only_with_correct_key(spark, campus):
    data = campus()
    contacts_df = protection.decrypt_student_phones(spark, data.path)
    assert_rows(
        contacts_df.select("phone", "id_copy"),
        [(f"0000000000{n}", n) for n in range(1, 6)],
    )
    contacts_df = protection.decrypt_student_phones(
        spark, data.path, key=Key(WRONG_KEY)
    )
    assert_rows(contacts_df.select("phone", "id_copy"), [(None, None)] * 5)


def failed_checks(report_df):
    return {
        row.check_name: row.violations for row in report_df.collect() if not row.passed
    }


@pytest.fixture
def sound_campus(campus):
    """Return a valid dataset with student 3 protected and the TA assigned only to course 2 (students 1, 4)."""
    return campus(
        student=ONE_PROTECTED_STUDENT, ta_course=make_campus_tables()["ta_course"][1:]
    )


def test_control_suite_passes_on_valid_store_and_exercises_every_check(
    spark, sound_campus
):
    report_df = protection.security_control_suite(spark, sound_campus.path)
    assert failed_checks(report_df) == {}
    assert all(row.cases > 0 for row in report_df.collect())
    assert len({row.control for row in report_df.collect()}) == 5


def test_control_suite_detects_plaintext_and_nonce_reuse(spark, campus):
    first = student(1)
    students = [
        first,
        student(2, phone_encrypted=first.phone_encrypted),
        student(3, phone_encrypted=b"0123"),
    ]
    assert failed_checks(
        protection.security_control_suite(spark, campus(student=students).path)
    ) == {
        "nothing_looks_like_clear_text": 1,
        "the_key_reads_every_value": 1,
        "no_nonce_is_used_twice": 1,
    }


def disable_requirement(monkeypatch, module, name):
    original_first_failure = module.first_failure

    def patched_first_failure(requirements, *args):
        return original_first_failure(requirements | {name: F.lit(True)}, *args)

    monkeypatch.setattr(module, "first_failure", patched_first_failure)


def test_control_suite_detects_plans_that_ignore_clearance(
    spark, sound_campus, monkeypatch
):
    monkeypatch.setattr(call_plans, "CLEARED", "true")
    disable_requirement(monkeypatch, grading, "insufficient_clearance")
    # Student 3 is read by the instructor and by their own account, and is graded in two courses.
    assert failed_checks(
        protection.security_control_suite(spark, sound_campus.path)
    ) == {
        "students_above_the_reader_look_missing": 2,
        "writers_below_the_student_are_refused": 2,
    }


@pytest.mark.parametrize("grade_reader", [call_plans, extracts])
def test_control_suite_reports_each_violated_access_rule(
    spark, sound_campus, monkeypatch, grade_reader
):
    disable_requirement(monkeypatch, call_plans, "not_in_ta_courses")
    monkeypatch.setattr(grade_reader, "RELEASED", "true")
    monkeypatch.setitem(WRITE_PERMISSIONS, "insert_grade", ROLES)
    monkeypatch.setitem(WRITE_PERMISSIONS, "record_attendance", ROLES)
    failures = failed_checks(
        protection.security_control_suite(spark, sound_campus.path)
    )
    assert failures.pop("assistants_see_no_student_outside_their_courses") == 3
    assert failures.pop("students_get_exactly_their_published_grades") == 1
    assert set(failures) == {
        "only_staff_enter_grades",
        "only_staff_and_assigned_assistants_record_marks",
    }


def test_dirty_rows_fail_only_stored_value_checks(spark, data):
    values = [value for *_, value in encrypted_values(data) if value is not None]
    nonce_counts = Counter(value[:12] for value in values if len(value) >= 28)
    expected = Counter(
        accounts_hold_a_known_role=sum(user.role not in ROLES for user in data.users),
        nothing_looks_like_clear_text=sum(
            bool(re.fullmatch(b"[ -~]+", value)) for value in values
        ),
        the_key_reads_every_value=sum(decrypt(value) is None for value in values),
        no_nonce_is_used_twice=sum(count > 1 for count in nonce_counts.values()),
    )
    assert failed_checks(protection.security_control_suite(spark, data.path)) == dict(
        +expected
    )
