"""Read access control tests on a small campus dataset with hand-calculated expected values."""

from functools import partial

import pytest

from rollvault.jobs import audits, calls
from tests.support.campus import (
    ADMIN_ID,
    GUEST_ID,
    INSTRUCTOR_ID,
    TA_ID,
    TERM_START,
    account,
    call,
    make_campus_tables,
    timestamp_at_minute,
    student,
)
from tests.support.tables import assert_rows

FIRST_STUDENT_ID = 4
UNLINKED_ID = 10
SENIOR_TA_ID = 11
MISSPELT_ID = 12

LEVELS = {1: 2, 2: 2, 3: 4, 4: None, 5: 3}
# Attendance ID -> (student ID, course ID, status). Student 99 does not exist.
MARKS = {
    1: (1, 1, True),
    2: (1, 2, False),
    3: (2, 1, True),
    4: (2, 3, True),
    5: (3, 1, True),
    6: (4, 1, True),
    7: (5, 3, False),
    8: (99, 1, True),
}
# All students are enrolled in course 1, students 1 and 4 in course 2, and students 2 and 5 in course 3.
ASSIGNMENTS = [(TA_ID, 1), (TA_ID, 2), (TA_ID, 2), (SENIOR_TA_ID, 3)]


@pytest.fixture
def layered_campus(campus):
    extra_accounts = [
        (UNLINKED_ID, "Student", 2),
        (SENIOR_TA_ID, "TA", 4),
        (MISSPELT_ID, "ADMIN", 5),
    ]
    return partial(
        campus,
        student=[student(student_id, level) for student_id, level in LEVELS.items()],
        users=[
            *make_campus_tables()["users"],
            *(account(*fields) for fields in extra_accounts),
        ],
        ta_course=[
            (row_id, *pair, TERM_START) for row_id, pair in enumerate(ASSIGNMENTS, 1)
        ],
        attendance=[
            (row_id, *fields, TERM_START, INSTRUCTOR_ID)
            for row_id, fields in MARKS.items()
        ],
    )


def test_access_review_respects_role_and_clearance(spark, layered_campus):
    expected = [
        (ADMIN_ID, "Admin", 4, 6, 4),
        (INSTRUCTOR_ID, "Instructor", 3, 5, 4),
        (TA_ID, "TA", 2, 3, 0),
        (SENIOR_TA_ID, "TA", 2, 2, 0),
        (FIRST_STUDENT_ID, "Student", 1, 2, 1),
        (5, "Student", 1, 2, 1),
        # Insufficient clearance hides this student's own profile and attendance, but not their published grade.
        (6, "Student", 0, 0, 1),
        (7, "Student", 0, 0, 0),
        (8, "Student", 0, 0, 0),
        (UNLINKED_ID, "Student", 0, 0, 0),
        (GUEST_ID, "Guest", 0, 0, 0),
        (MISSPELT_ID, "ADMIN", 0, 0, 0),
    ]
    assert_rows(audits.account_access_review(spark, layered_campus().path), expected)


def test_attendance_calls_apply_filters_scope_and_clearance(spark, layered_campus):
    expected_by_call = {
        (ADMIN_ID, None, None): ("answered", 6, 4, 7),
        (ADMIN_ID, "002", "3"): ("answered", 1, 1, 4),
        (INSTRUCTOR_ID, None, "1"): ("answered", 2, 2, 3),
        (TA_ID, None, "2"): ("answered", 1, 0, 2),
        (TA_ID, "2", None): ("answered", 1, 1, 3),
        (TA_ID, None, "3"): ("answered", 0, 0, None),
        (SENIOR_TA_ID, " 2", None): ("answered", 2, 1, 7),
        (FIRST_STUDENT_ID, "2", None): ("answered", 2, 1, 2),
        (UNLINKED_ID, "1", None): ("not_linked", None, None, None),
        (GUEST_ID, None, None): ("role_denied", None, None, None),
        (MISSPELT_ID, None, None): ("role_denied", None, None, None),
        (None, None, None): ("role_denied", None, None, None),
    }
    log = [
        call(call_id, user_id, "view_attendance", student_arg=student_arg)._replace(
            course_arg=course_arg
        )
        for call_id, (user_id, student_arg, course_arg) in enumerate(expected_by_call)
    ]
    result_df = calls.answer_attendance_calls(
        spark, layered_campus(access_log=[*log, log[0]]).path
    )
    assert_rows(
        result_df,
        [
            (call_id, *response)
            for call_id, response in enumerate(expected_by_call.values())
        ],
    )


def test_only_authorized_staff_views_count_as_exposure(spark, layered_campus):
    authorized_views = [
        (TA_ID, 1, "1"),
        (TA_ID, 5, " 001 "),
        (ADMIN_ID, 3, "1"),
        (SENIOR_TA_ID, 2, "5"),
    ]
    excluded_views = [
        (SENIOR_TA_ID, 9, "1"),
        (INSTRUCTOR_ID, 9, "3"),
        (FIRST_STUDENT_ID, 9, "1"),
        (TA_ID, 9, "+2"),
    ]
    log = [
        call(call_id, user_id, "student_profile", minute, student_arg)
        for call_id, (user_id, minute, student_arg) in enumerate(
            [*authorized_views, *excluded_views]
        )
    ]
    expected = [
        (1, 3, 2, 3, timestamp_at_minute(5)),
        (2, 4, 0, 0, None),
        (3, 1, 0, 0, None),
        (4, 0, 0, 0, None),
        (5, 3, 1, 1, timestamp_at_minute(2)),
    ]
    result_df = audits.student_exposure_report(
        spark, layered_campus(access_log=[*log, log[0]]).path
    )
    assert_rows(result_df, expected)


def test_promotion_preserves_clearance_and_can_reduce_access(spark, layered_campus):
    role_changes = [
        (TA_ID, "TA", "Instructor", "Pending"),
        (FIRST_STUDENT_ID, "Student", "TA", "Pending"),
        (SENIOR_TA_ID, "TA", "Admin", "Pending"),
        (TA_ID, "TA", "Admin", "Denied"),
        (TA_ID, "TA", "Dean", "Pending"),
        (99, "TA", "Admin", "Pending"),
    ]
    requests = [
        (
            request_id,
            user_id,
            current_role,
            requested_role,
            "new duties",
            status,
            TERM_START,
        )
        for request_id, (user_id, current_role, requested_role, status) in enumerate(
            role_changes, 1
        )
    ]
    expected = [
        (1, TA_ID, "Instructor", 0, 1, 4),
        (2, FIRST_STUDENT_ID, "TA", -1, -2, -1),
        (3, SENIOR_TA_ID, "Admin", 2, 4, 4),
    ]
    assert_rows(
        audits.promotion_impact(spark, layered_campus(role_requests=requests).path),
        expected,
    )
