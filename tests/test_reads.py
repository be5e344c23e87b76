"""Tests for access-controlled reads: role authorization and the data visible to each caller."""

import inspect
import json

import pyarrow.parquet as pq
import pytest

from rollvault import AccessDenied, Key, Principal, open_store
from rollvault.jobs import reads, standing
from rollvault.plans import reads as read_plans
from tests.support.campus import TA_ID, TERM_START
from tests.support.cipher import TABLE_KEY, decrypt, grade_of
from tests.support.stores import data_files
from tests.support.tables import (
    ROW_TYPES,
    assert_rows,
    within_clearance,
    index_by_id,
    group_by,
    pair_of,
    readable_grade_values,
)

ALLOWED_ROLES = {
    reads.list_accounts: {"Admin"},
    reads.pending_role_requests: {"Admin"},
    reads.admin_dashboard: {"Admin"},
    reads.search_grades: {"Admin"},
    reads.search_accounts: {"Admin"},
    reads.export_student_dossiers: {"Admin"},
    reads.staff_grade_book: {"Admin", "Instructor"},
    reads.export_profiles_json: {"Admin", "Instructor"},
    reads.staff_attendance_view: {"Admin", "Instructor", "TA", "Student"},
    reads.search_attendance: {"Admin", "Instructor", "TA", "Student"},
    reads.public_course_catalog: {"Admin", "Instructor", "TA", "Student", "Guest"},
    reads.search_public_courses: {"Admin", "Instructor", "TA", "Student", "Guest"},
}


@pytest.mark.parametrize("job", ALLOWED_ROLES)
def test_authorizes_exactly_the_allowed_roles(spark, campus, job):
    data, authorized_roles = campus(), set()
    parameters = inspect.signature(job).parameters
    options = {"texts": ["1"]} if "texts" in parameters else {}
    for role in ("Admin", "Instructor", "TA", "Student", "Guest", "ADMIN", "TA ", None):
        try:
            job(
                spark,
                data.path,
                caller=Principal(role, 5, user_id=4, student_id=1),
                **options,
            )
        except AccessDenied:
            continue
        authorized_roles.add(role)
    assert authorized_roles == ALLOWED_ROLES[job]
    assert (
        "Guest" in authorized_roles
        or parameters["caller"].default is inspect.Parameter.empty
    )


def test_grade_book_returns_all_grades_latest_first(spark, data):
    expected = [
        (
            g.grade_id,
            *pair_of(g),
            grade_of(g),
            g.is_published,
            g.date_entered,
            g.published_date,
        )
        for g in sorted(data.grades, reverse=True)
    ]
    assert (
        list(map(tuple, standing.staff_grade_book(spark, data.path).collect()))
        == expected
    )


def test_student_reads_only_own_published_grades(spark, campus):
    store = open_store(spark, campus().path)
    key = Key(TABLE_KEY)
    assert_rows(
        read_plans.grades(store, read_plans.get_principal(store, 4), key).select(
            "grade_id"
        ),
        [(1,)],
    )
    with pytest.raises(AccessDenied, match="not linked"):
        read_plans.grades(store, Principal("Student", 2, user_id=4), key)
    with pytest.raises(AccessDenied, match="no account"):
        read_plans.get_principal(store, 99)


@pytest.mark.parametrize(
    ("caller", "filters", "visible"),
    [
        (Principal("Instructor", 2), {}, [4, 3, 2, 1]),
        (Principal("Instructor", 2), {"student_id": 2}, [4, 2]),
        (Principal("Admin", 9), {"student_id": 2, "course_id": 3}, [4]),
        (Principal("Admin", 1), {}, []),
        (Principal("Admin", None), {}, []),
        (Principal("TA", 2, user_id=TA_ID), {}, [3, 2, 1]),
        (Principal("TA", 2, user_id=TA_ID), {"course_id": 3}, []),
        (Principal("Student", 2, user_id=5, student_id=2), {"student_id": 1}, [4, 2]),
    ],
)
def test_attendance_scopes_and_filters(spark, campus, caller, filters, visible):
    pairs = [(1, 1), (2, 1), (3, 1), (2, 3)]
    data = campus(
        attendance=[
            (n, *pair, True, TERM_START, None) for n, pair in enumerate(pairs, 1)
        ]
    )
    attendance = reads.staff_attendance_view(spark, data.path, caller=caller, **filters)
    assert [row.attendance_id for row in attendance.collect()] == visible


def test_transcripts_are_sorted_json_and_unlinked_accounts_are_reported(
    spark, data, store_dir
):
    students = [user for user in data.users if user.role == "Student"]
    published = group_by(
        (g for g in data.grades if g.is_published), lambda g: g.student_id
    )
    expected = [
        (
            user.user_id,
            g.grade_id,
            *pair_of(g),
            grade_of(g),
            g.date_entered,
            g.published_date,
        )
        for user in sorted(students)
        for g in sorted(published[user.student_id], reverse=True)
    ]
    assert_rows(reads.student_transcripts(spark, data.path, store_dir), expected)

    store = open_store(spark, store_dir)
    lines = [
        line
        for file in data_files(store, "transcripts")
        for line in file.read_bytes().splitlines()
    ]
    assert [tuple(json.loads(line).values())[:2] for line in lines] == [
        row[:2] for row in expected
    ]
    unlinked = [
        (user.user_id, "not_linked") for user in students if user.student_id is None
    ]
    assert_rows(store["refused_transcripts"], unlinked)


def test_attendance_extracts_are_written_latest_first_for_each_account(
    spark, awkward, store_dir
):
    reads.scoped_attendance_extracts(spark, awkward.path, store_dir)
    files = data_files(open_store(spark, store_dir), "attendance_extracts")
    sort_keys = [
        (row["user_id"], -row["attendance_id"])
        for f in files
        for row in pq.read_table(f).to_pylist()
    ]
    assert sort_keys and sort_keys == sorted(sort_keys)


def test_profile_export_keeps_nulls_and_has_only_expected_fields(
    spark, awkward, store_dir
):
    standing.export_profiles_json(spark, awkward.path, store_dir)
    files = data_files(open_store(spark, store_dir), "profile_export")
    records = [
        json.loads(line) for file in files for line in file.read_bytes().splitlines()
    ]
    fields = (
        "student_id",
        "full_name",
        "email",
        "dob",
        "department",
        "clearance_level",
    )
    assert {tuple(record) for record in records} == {fields}
    assert any(None in record.values() for record in records)


def test_instructor_rosters(spark, data):
    students = index_by_id(data.student)
    courses = index_by_id(data.course)
    attendance = group_by(data.attendance, pair_of)
    grades = group_by(data.grades, pair_of)
    linked_users = [
        user
        for user in data.users
        if user.role == "Instructor" and user.instructor_id is not None
    ]
    users_by_instructor = group_by(linked_users, lambda user: user.instructor_id)
    expected = []
    for pair in set(map(pair_of, data.enrollment)):
        student, course = students.get(pair[0], ROW_TYPES["student"]()), courses.get(
            pair[1], ROW_TYPES["course"]()
        )
        latest = max(
            grades[pair],
            key=lambda g: (g.date_entered, g.grade_id),
            default=ROW_TYPES["grades"](),
        )
        totals = (
            len(attendance[pair]),
            sum(a.status for a in attendance[pair]),
            grade_of(latest),
            latest.is_published,
        )
        expected += [
            (
                user.user_id,
                course.course_id,
                student.student_id,
                student.full_name,
                *totals,
            )
            for user in users_by_instructor[course.instructor_id]
            if within_clearance(student.clearance_level, user.clearance_level)
        ]
    assert_rows(reads.instructor_rosters(spark, data.path), expected)


def test_grade_search_matches_displayed_values(spark, data):
    def format_timestamp(timestamp):
        return f"{timestamp:%a, %d %b %Y %H:%M:%S} GMT" if timestamp else "-"

    expected = []
    for row in data.grades:
        value = "" if grade_of(row) is None else f"{grade_of(row):.2f}"
        dates = format_timestamp(row.date_entered), format_timestamp(row.published_date)
        labels = value, "Yes" if row.is_published else "No", *dates
        cells = [str(cell).lower() for cell in (row.grade_id, *pair_of(row), *labels)]
        matched_terms = [
            term
            for term in standing.GRADE_SEARCHES
            if any(term.lower() in cell for cell in cells)
        ]
        expected += [(term, row.grade_id, *labels) for term in matched_terms]
    assert_rows(standing.search_grades(spark, data.path), expected)


def test_student_dossier_contains_only_own_rows_and_no_secrets(spark, data, store_dir):
    def group_by_student(rows):
        return group_by(rows, lambda row: row.student_id)

    accounts, enrollments, attendance = map(
        group_by_student, (data.users, data.enrollment, data.attendance)
    )
    published = group_by_student(row for row in data.grades if row.is_published)
    expected = []
    for student in (
        row for row in data.student if within_clearance(row.clearance_level, 5)
    ):
        own_rows = [
            rows[student.student_id] for rows in (enrollments, published, attendance)
        ]
        courses = {row.course_id for rows in own_rows for row in rows}
        values = readable_grade_values(own_rows[1])
        present_count = sum(record.status for record in own_rows[2])
        counts = (
            len(accounts[student.student_id]),
            len(courses),
            *map(len, own_rows),
            present_count,
        )
        profile = (
            student.student_id,
            student.full_name,
            decrypt(student.phone_encrypted),
        )
        expected.append((*profile, *counts, sum(values) if values else None))
    assert_rows(standing.export_student_dossiers(spark, data.path, store_dir), expected)

    content = b"".join(
        file.read_bytes()
        for file in data_files(open_store(spark, store_dir), "student_dossiers")
    )
    assert b"_encrypted" not in content and b"password" not in content
    for dossier in map(json.loads, content.splitlines()):
        grade_ids = {
            grade["grade_id"]
            for course in dossier["courses"]
            for grade in course["grades"]
        }
        assert "dob" in dossier and grade_ids == {
            row.grade_id for row in published[dossier["student_id"]]
        }
