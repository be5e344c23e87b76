"""Small random tables dense with edge cases: nulls, ties, duplicates, orphaned rows and malformed payloads.

All names and credentials are synthetic. Malformed text and corrupt ciphertext are intentional.
"""

import json
import random
from datetime import date, datetime, timedelta

from tests.support.cipher import LOST_KEY, encrypt
from tests.support.portal import PAYLOAD_FIELDS, ALLOWED_ROLES

NO_BREAK = "\N{NO-BREAK SPACE}"
WIDE = "\N{IDEOGRAPHIC SPACE}"
ROLES = (
    ["Admin"] * 2
    + ["Instructor"] * 3
    + ["TA"] * 4
    + ["Student"] * 8
    + ["Guest", "ADMIN", "TA ", None]
)
LEVELS = [1, 2, 2, 2, 2, 3, 3, 4, 5, 6, None]
DEPARTMENTS = [
    "Tides",
    " tides\t",
    "TIDES",
    "Études",
    f"{WIDE}ÉTUDES",
    "Maps",
    "",
    NO_BREAK,
    None,
]
PASSWORDS = ["made-up", "made-up ", "Made-up", "other-made-up", "mädé-up", ""]
READS = ["student_profile", "view_attendance", "view_grades"] * 4 + [
    *(
        "user_context",
        "my_profile",
        "public_courses",
        "account_profile",
        "list_users",
        "list_pending",
    ),
    *("read_table", "insert_grade", "View_Grades", "", None),
]
COMMAND_WEIGHTS = {
    "record_attendance": 20,
    "insert_grade": 15,
    "publish_grade": 20,
    "request_role": 10,
    "approve_request": 12,
    "deny_request": 3,
    "edit_student": 8,
    "edit_own_profile": 8,
    "enroll_student": 8,
    "delete_student": 3,
    "delete_course": 1,
    "delete_user": 4,
    "delete_instructor": 2,
}
INVALID_JSON_VALUES = [
    "null",
    "true",
    "1",
    '"7"',
    "7.0",
    "7e0",
    "[7]",
    '{"a": 7}',
    "9223372036854775808",
    '" "',
]
EDGE_CASE_GRADES = [
    "72.125",
    "-0.125",
    "999.994",
    "999.995",
    "-1000",
    "1e30",
    "1e400",
    "8.0125e1",
    "1e-400",
]
EDGE_CASE_DATES = [
    "2003-02-30",
    "2004-3-7",
    "",
    " 2004-03-07",
    "0000-01-01",
    "2004-03-07T10",
    "1500-03-01",
    None,
]


class _Generator:
    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice
        # IDs start below 1, and some foreign keys exceed the highest ID.
        self.students = range(-1, 40)
        self.instructors = range(0, 9)
        self.courses = range(0, 14)
        self.users = [self.account(user_id) for user_id in range(0, 60)]

    def sometimes(self, probability, alternative, default):
        return alternative if self.random.random() < probability else default

    def id_in(self, ids):
        skewed_id = self.sometimes(0.25, ids[2], self.pick(ids))
        return self.sometimes(0.05, ids.stop + 1, skewed_id)

    def user_id(self, *roles):
        candidate_ids = [user[0] for user in self.users if user[3] in roles] or range(
            62
        )
        return self.sometimes(
            0.25, self.pick([None, None, *range(62)]), self.pick(candidate_ids)
        )

    def moment(self, days):
        """Return a random timestamp around a daylight-saving gap, at a granularity that makes ties common."""
        offset = timedelta(days=self.pick(days), minutes=5 * self.pick(range(48)))
        return (
            datetime(2025, 3, 9)
            + offset
            - timedelta(microseconds=self.sometimes(0.1, 1, 0))
        )

    def typed(self, text):
        variants = [
            text.upper(),
            f" {text}\n",
            f"{NO_BREAK}{text}{WIDE}",
            "",
            "\t",
            f'{text} "q"\r\n\\ \0 z',
        ]
        return self.sometimes(
            0.25, self.pick([*variants, "🙂" * 100, "x" * 101, None]), text
        )

    def sealed(self, value):
        undecryptable = self.pick(
            [encrypt(value, LOST_KEY), encrypt(value)[:-1], encrypt(value)[:9], b""]
        )
        return self.sometimes(0.05, undecryptable, encrypt(value))

    def contact(self):
        name = f"Zoë {self.pick(range(12))}"
        email = f"p{self.pick(range(45))}@campus.example"
        return self.typed(name), self.typed(email)

    def student(self, number):
        encrypted_id = self.sometimes(
            0.2, self.pick([None, encrypt(99), encrypt("x")]), self.sealed(number)
        )
        phone = self.sometimes(0.1, None, self.sealed(f"00{number + 1:09}"))
        dob = self.pick([date(2004, 2, 29), date(2004, 5, 1), date(1582, 10, 10), None])
        return (
            number,
            encrypted_id,
            *self.contact(),
            phone,
            dob,
            self.pick(DEPARTMENTS),
            self.pick(LEVELS),
        )

    def login(self):
        name = f"naïve{self.pick(range(30))}"
        return self.pick(
            [name, name, name.upper(), name + " ", " " + name, ""]
        ), self.pick(PASSWORDS)

    def account(self, number):
        role = ROLES[number % len(ROLES)]
        student_id = self.sometimes(
            0.85 if role == "Student" else 0.3, self.id_in(self.students), None
        )
        instructor_id = self.sometimes(
            0.8 if role == "Instructor" else 0.05, self.id_in(range(5)), None
        )
        profile = self.sometimes(0.5, self.contact(), (None, None))
        credentials = map(self.sealed, self.login())
        return (
            number,
            *credentials,
            role,
            self.pick(LEVELS),
            student_id,
            instructor_id,
            *profile,
        )

    def course(self, number):
        name = self.typed(
            self.pick(["Tidal Logic", "Étude tidal", "Etude", "50% lab", "50 x lab"])
        )
        info = self.pick(["<B>bold</B>", "two\nlines", "", None])
        return (
            number,
            name,
            "tidal <b>",
            info,
            self.sometimes(0.15, None, self.id_in(range(5))),
        )

    def pair(self):
        return self.id_in(self.students), self.id_in(self.courses)

    def rosters(self):
        pairs = [self.pair() for _ in range(220)]
        roster = sorted({student for student, course in pairs if course == 2})
        for lab_id, skip_count in (
            (20, 0),
            (21, 0),
            (22, 1),
            (23, len(roster) // 5),
            (24, len(roster) // 4),
        ):
            pairs += [(student, lab_id) for student in roster[skip_count:]]
        return pairs

    def grade(self, number):
        seminar_pair = self.pick(range(3)), self.pick(range(30, 45))
        student_id, course_id = self.sometimes(0.3, seminar_pair, self.pair())
        edge_case = self.pick(["-1.00", "100.00", "999.99", "abc", "1000.00", ""])
        value = self.sealed(
            self.sometimes(0.1, edge_case, f"{self.random.uniform(35, 99):.2f}")
        )
        dates = self.moment(range(-400, 0, 45)), self.sometimes(
            0.3, None, self.moment([-1, 0, 1])
        )
        ids = number, self.sealed(student_id), student_id, course_id
        return (
            *ids,
            self.sometimes(0.08, None, value),
            self.sometimes(0.3, False, True),
            *dates,
        )

    def mark(self, number, pairs):
        pair = self.sometimes(0.1, self.pair(), self.pick(pairs[:60]))
        recorded_by = self.sometimes(
            0.05, self.pick([None, 61, 9, 17]), self.pick(range(1, 8))
        )
        recorded_at = self.moment([-300, -100, *range(-10, 1)]) + timedelta(
            hours=self.pick([0, 8])
        )
        return number, *pair, self.pick([True, False]), recorded_at, recorded_by

    def request(self, number):
        user_id = self.id_in(range(60))
        current_role = self.sometimes(0.8, ROLES[user_id % len(ROLES)] or "", "Student")
        requested_role = self.pick(
            ["Admin", "Admin", "Admin", "TA", "Instructor", "Student", "Dean", "x" * 51]
        )
        status = self.pick(
            ["Pending"] * 6 + ["Approved", "Denied", "Denied", "pending"]
        )
        reason = self.pick(["I run the lab", " ", "y" * 255, "y" * 256])
        return (
            number,
            user_id,
            current_role,
            requested_role,
            reason,
            status,
            self.moment([-300, -1]).replace(minute=0),
        )

    def field(self, name):
        """Return a plausible value for a payload field, serialized as JSON."""
        ids = {
            "student_id": self.students,
            "course_id": self.courses,
            "instructor_id": self.instructors,
        }
        ids |= {
            "grade_id": range(150, 215),
            "request_id": range(30, 130),
            "user_id": range(60),
        }
        if name in ids:
            return str(self.id_in(ids[name]))
        if name == "grade":
            return self.sometimes(
                0.3, self.pick(EDGE_CASE_GRADES), str(self.pick(range(100)))
            )
        full_name, email = self.contact()
        values = {
            "requested_role": self.pick(
                ["TA", "Instructor", "Admin", " Admin\t", "admin", "Student", ""]
            ),
            "reason": self.sometimes(
                0.3, self.pick([" four ", "🙂" * 5, "z" * 255, "z" * 256]), "I can help"
            ),
            "full_name": full_name,
            "email": email,
            "department": self.pick(DEPARTMENTS[:7] + ["d" * 101]),
            "dob": self.sometimes(0.3, self.pick(EDGE_CASE_DATES), "2004-02-29"),
        }
        return json.dumps(
            values.get(name, self.random.random() < 0.6),
            ensure_ascii=self.pick([True, False]),
        )

    def body(self, operation, actor_id):
        required, optional = PAYLOAD_FIELDS[operation]
        fields = [
            (name, self.field(name))
            for name in required + optional[: self.pick(range(3))]
        ]
        if (
            operation == "edit_student"
            and actor_id in range(60)
            and self.pick([True, False])
        ):
            fields[0] = ("student_id", json.dumps(self.users[actor_id][5]))
        name = self.pick(fields)[0]
        invalid_value = self.pick(INVALID_JSON_VALUES)
        extras = [
            (name, invalid_value),
            (name.upper(), invalid_value),
            ("extra", f'{{"{name}": 0, "{name}": 1}}'),
        ]
        field_variants = [
            fields[1:],
            [(name, invalid_value), *fields],
            *([*fields, extra] for extra in extras),
        ]
        fields = self.sometimes(0.2, self.pick(field_variants), fields)
        text = "{" + ",\n ".join(f'"{name}": {value}' for name, value in fields) + "}"
        malformed = [
            None,
            "",
            "null",
            text[:-1],
            f"[{text}]",
            text + " x",
            f"{text},{text}",
            text + "]",
        ]
        return self.sometimes(
            0.08, self.pick([*malformed, text.replace('"', "'"), f" {text}\n"]), text
        )

    def command(self, number):
        operation = self.random.choices(
            list(COMMAND_WEIGHTS), list(COMMAND_WEIGHTS.values())
        )[0]
        actor_id = self.user_id(*ALLOWED_ROLES.get(operation, ["Admin"]))
        if operation == "approve_request":
            actor_id = self.sometimes(0.4, self.user_id(), actor_id)
        logged_operation = self.sometimes(
            0.02, self.pick([None, operation + " "]), operation
        )
        return (
            3 * number - 20,
            self.moment([0, 1]),
            actor_id,
            logged_operation,
            self.body(operation, actor_id),
        )

    def argument(self, ids):
        text = str(self.id_in(ids))
        variants = [
            f" {text}",
            f"{text}\n",
            f"{WIDE}{text}",
            f"00{text}",
            f"+{text}",
            "0" * 18 + text,
            "٢",
            "",
        ]
        return self.sometimes(
            0.4, None, self.sometimes(0.25, self.pick(variants), text)
        )

    def call(self, number):
        user_id = self.sometimes(0.3, 5, self.user_id())
        stored = self.users[user_id][3:5] if user_id in range(60) else ("Guest", 1)
        session = [
            self.sometimes(0.1, self.pick(choices), value)
            for choices, value in zip((ROLES, LEVELS), stored)
        ]
        arguments = self.argument(self.students), self.argument(self.courses)
        return (
            number,
            self.moment([0, 0.5, 1]),
            user_id,
            *session,
            self.pick(READS),
            *arguments,
        )

    def attempt(self, number):
        name, password = self.login()
        role = self.sometimes(0.5, None, self.pick([*ROLES, "Guest", "Guest", "Guest"]))
        credentials = self.typed(name), self.sometimes(0.1, None, password)
        return (
            number,
            self.moment([0]),
            role,
            *credentials,
            self.pick(["192.0.2.1"] * 4 + ["192.0.2.2", None]),
        )

    def delivered(self, row_factory, count):
        rows = [row_factory(index) for index in range(count)]
        rows += self.random.choices(rows, k=count // 10)
        return self.random.sample(rows, len(rows))


def make_edge_case_tables(seed):
    generator = _Generator(seed)
    pairs = generator.rosters()
    assignments = [
        (generator.user_id("TA") or 0, generator.id_in(generator.courses))
        for _ in range(50)
    ]
    return {
        "student": [generator.student(row_id) for row_id in generator.students],
        "instructor": [
            (row_id, *generator.contact(), generator.pick(LEVELS))
            for row_id in generator.instructors
        ],
        "course": [generator.course(row_id) for row_id in generator.courses],
        "enrollment": [
            (row_id, *pair, generator.moment([-30]))
            for row_id, pair in enumerate(pairs)
        ],
        "users": generator.users,
        "ta_course": [
            (row_id, *pair, generator.moment([-20, -1]))
            for row_id, pair in enumerate(assignments)
        ],
        "grades": [generator.grade(row_id) for row_id in range(180)],
        "attendance": [generator.mark(row_id, pairs) for row_id in range(700)],
        "role_requests": [generator.request(row_id) for row_id in range(100)],
        "commands": generator.delivered(generator.command, 1200),
        "access_log": generator.delivered(generator.call, 1200),
        "sign_ins": generator.delivered(generator.attempt, 500),
    }
