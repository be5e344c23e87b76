"""A small campus dataset that satisfies every constraint. All names, phone numbers and credentials are synthetic.

Account 1 is an administrator, 2 an instructor, 3 the TA of courses 1 and 2, accounts 4 to 8 belong to
students 1 to 5, and 9 is a guest.
"""

import json
from datetime import date, datetime, timedelta

from tests.support.cipher import encrypt
from tests.support.tables import ROW_TYPES

TERM_START = datetime(2025, 2, 3, 9)
LOG_START = datetime(2025, 5, 5, 9)
ADMIN_ID = 1
INSTRUCTOR_ID = 2
TA_ID = 3
GUEST_ID = 9


def timestamp_at_minute(minute):
    return LOG_START + timedelta(minutes=minute)


def student(number, level=2, **changes):
    name = f"Student {number}"
    email = f"student{number}@campus.example"
    phone = encrypt(f"0{number:010}")
    row = ROW_TYPES["student"](
        number, encrypt(number), name, email, phone, date(2005, 1, 1), "Tides", level
    )
    return row._replace(**changes)


def account(number, role, level, student_id=None, instructor_id=None):
    password = "" if role == "Guest" else f"made-up-password-{number}"
    credentials = encrypt(f"made-up-name-{number}"), encrypt(password)
    return ROW_TYPES["users"](
        number, *credentials, role, level, student_id, instructor_id
    )


def grade(number, student_id, course_id, value, published=True):
    dates = TERM_START, TERM_START if published else None
    ids = number, encrypt(student_id), student_id, course_id
    return ROW_TYPES["grades"](*ids, encrypt(value), published, *dates)


def command(number, actor, operation, **fields):
    return ROW_TYPES["commands"](
        number, timestamp_at_minute(number), actor, operation, json.dumps(fields)
    )


def call(number, user_id, operation, minute=0, student_arg=None):
    return ROW_TYPES["access_log"](
        number,
        timestamp_at_minute(minute),
        user_id,
        operation=operation,
        student_arg=student_arg,
    )


def make_campus_tables():
    courses_by_student = {1: (1, 2), 2: (1, 3), 3: (1, 4), 4: (1, 2), 5: (1, 3)}
    pairs = [
        (student_id, course_id)
        for student_id, courses in courses_by_student.items()
        for course_id in courses
    ]
    return {
        "student": [student(student_id) for student_id in range(1, 6)],
        "instructor": [
            (n, f"Teacher {n}", f"teacher{n}@campus.example", 3) for n in range(1, 5)
        ],
        "course": [
            (n, f"Course {n}", "internal notes", "open to all", n) for n in range(1, 5)
        ],
        "enrollment": [(n, *pair, TERM_START) for n, pair in enumerate(pairs, 1)],
        "users": [
            account(ADMIN_ID, "Admin", 5),
            account(INSTRUCTOR_ID, "Instructor", 3, instructor_id=1),
            account(TA_ID, "TA", 2),
            *(
                account(3 + student_id, "Student", 2, student_id=student_id)
                for student_id in range(1, 6)
            ),
            account(GUEST_ID, "Guest", 1),
        ],
        "ta_course": [(1, TA_ID, 1, TERM_START), (2, TA_ID, 2, TERM_START)],
        "grades": [
            grade(1, 1, 1, "88.50"),
            grade(2, 1, 2, "91.00", published=False),
            grade(3, 2, 1, "75.00"),
            grade(4, 3, 1, "83.00"),
        ],
        "attendance": [(n, n, 1, n != 2, TERM_START, TA_ID) for n in range(1, 4)],
        "role_requests": [],
        "commands": [],
        "access_log": [],
        "sign_ins": [],
    }
