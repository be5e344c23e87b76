"""Pure-Python reference implementation of the write rules, applying commands in order to in-memory tables."""

import json
import re
from collections import Counter
from datetime import date
from decimal import ROUND_HALF_UP, Decimal
from typing import Any, NamedTuple

from tests.support.cipher import encrypt
from tests.support.tables import ROW_TYPES, within_clearance, index_by_id, pair_of, trim

# Required and optional payload fields for each operation.
PAYLOAD_FIELDS = {
    "record_attendance": (["student_id", "course_id", "status"], []),
    "insert_grade": (["student_id", "course_id", "grade"], []),
    "publish_grade": (["grade_id", "publish"], []),
    "request_role": (["requested_role", "reason"], []),
    "approve_request": (["request_id"], []),
    "deny_request": (["request_id"], []),
    "edit_student": (["student_id", "full_name", "email", "department"], []),
    "edit_own_profile": (["full_name", "email"], ["dob", "department"]),
    "enroll_student": (["student_id", "course_id"], []),
    "delete_student": (["student_id"], []),
    "delete_course": (["course_id"], []),
    "delete_user": (["user_id"], []),
    "delete_instructor": (["instructor_id"], []),
}
ALLOWED_ROLES = {
    "record_attendance": {"Admin", "Instructor", "TA"},
    "insert_grade": {"Admin", "Instructor"},
    "publish_grade": {"Admin", "Instructor"},
    "request_role": {"Student", "TA"},
    "edit_student": {"Admin", "Student"},
    "edit_own_profile": {"Admin", "Instructor", "TA", "Student"},
}
ROLE_HIERARCHY = ["Guest", "Student", "TA", "Instructor", "Admin"]
RECORD_TABLE_NAMES = "student instructor course enrollment users ta_course grades attendance role_requests".split()


def _reject_json_constant(name):
    raise ValueError(name)


def parse_json_object(body):
    try:
        value = json.loads(
            body, parse_float=Decimal, parse_constant=_reject_json_constant
        )
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def _parse_iso_date(text):
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch("[0-9]{4}-[0-9]{2}-[0-9]{2}", text)
            else None
        )
    except ValueError:
        return None


def typed_field(name, value):
    """Return the parsed field value, or None if it has the wrong JSON type."""
    if name.endswith("_id"):
        return value if type(value) is int and -(2**63) <= value < 2**63 else None
    if name == "grade":
        return Decimal(value) if type(value) in (int, Decimal) else None
    if name in ("status", "publish"):
        return value if type(value) is bool else None
    if type(value) is not str:
        return None
    return _parse_iso_date(value) if name == "dob" else trim(value)


def payload(command):
    """Parse a command body into typed fields, or return None if it fails validation."""
    body = parse_json_object(command.body) or {}
    required, optional = PAYLOAD_FIELDS[command.operation]
    fields = {name: typed_field(name, body.get(name)) for name in required + optional}
    names_to_validate = required + [
        name for name in optional if body.get(name) is not None
    ]
    if any(fields[name] is None for name in names_to_validate):
        return None
    return fields | {name: fields[name] or None for name in optional}


def round_grade(grade):
    """Round a grade to its stored scale of two decimal places, or return None on overflow."""
    in_range = grade.copy_abs() < Decimal("999.995")
    return grade.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0 if in_range else None


class CommandResult(NamedTuple):
    """A command, its outcome, and the row it inserted or updated."""

    command: Any
    outcome: str
    row: Any = None


class ReferencePortal:
    """Apply commands to the nine record tables. With ``live_roles``, role changes apply from the next command."""

    def __init__(self, data, live_roles=False):
        self.commands = data.commands
        self.tables = {
            name: index_by_id(getattr(data, name)) for name in RECORD_TABLE_NAMES
        }
        self.actors = self.tables["users"] if live_roles else index_by_id(data.users)
        self.last_ids = {
            name: max(rows, default=0) for name, rows in self.tables.items()
        }
        self.enrolled = set(map(pair_of, data.enrollment))
        self.assigned = {(row.ta_user_id, row.course_id) for row in data.ta_course}
        self.removed = []

    def rows(self, name):
        return list(self.tables[name].values())

    def run(self, *operations):
        return [
            self.apply(command)
            for command in self.commands
            if command.operation in operations
        ]

    def apply(self, command):
        actor = self.actors.get(command.actor_user_id)
        fields = payload(command)
        if actor is None or actor.role not in ALLOWED_ROLES.get(
            command.operation, {"Admin"}
        ):
            return CommandResult(command, "role_denied")
        if fields is None:
            return CommandResult(command, "bad_payload")
        result = getattr(self, command.operation)(actor, command.received_at, **fields)
        return (
            CommandResult(command, result)
            if isinstance(result, str)
            else CommandResult(command, *result)
        )

    def _insert(self, table, *values):
        self.last_ids[table] += 1
        row = self.tables[table][self.last_ids[table]] = ROW_TYPES[table](
            self.last_ids[table], *values
        )
        return "accepted", row

    def _update(self, table, row_id, **values):
        row = self.tables[table][row_id] = self.tables[table][row_id]._replace(**values)
        return "accepted", row

    def _missing(self, student_id, course_id):
        if student_id not in self.tables["student"]:
            return "student_not_found"
        return None if course_id in self.tables["course"] else "course_not_found"

    def record_attendance(self, actor, now, student_id, course_id, status):
        if error := self._missing(student_id, course_id):
            return error
        if actor.role == "TA" and (actor.user_id, course_id) not in self.assigned:
            return "ta_not_assigned"
        if (student_id, course_id) not in self.enrolled:
            return "not_enrolled"
        return self._insert(
            "attendance", student_id, course_id, status, now, actor.user_id
        )

    def enroll_student(self, actor, now, student_id, course_id):
        if error := self._missing(student_id, course_id):
            return error
        if (student_id, course_id) in self.enrolled:
            return "already_enrolled"
        self.enrolled.add((student_id, course_id))
        return self._insert("enrollment", student_id, course_id, now)

    def insert_grade(self, actor, now, student_id, course_id, grade):
        level = (
            self.tables["student"]
            .get(student_id, ROW_TYPES["student"]())
            .clearance_level
        )
        if round_grade(grade) is None:
            return "grade_overflow"
        if error := self._missing(None if level is None else student_id, course_id):
            return error
        if not within_clearance(level, actor.clearance_level):
            return "insufficient_clearance"
        encrypted_grade = encrypt(round_grade(grade))
        return self._insert(
            "grades",
            encrypt(student_id),
            student_id,
            course_id,
            encrypted_grade,
            False,
            now,
        )

    def publish_grade(self, actor, now, grade_id, publish):
        if grade_id not in self.tables["grades"]:
            return "grade_not_found"
        return self._update(
            "grades",
            grade_id,
            is_published=publish,
            published_date=now if publish else None,
        )

    def request_role(self, actor, now, requested_role, reason):
        if requested_role not in ROLE_HIERARCHY[ROLE_HIERARCHY.index(actor.role) + 1 :]:
            return "invalid_role"
        if not 5 <= len(reason) <= 255:
            return "reason_too_short" if len(reason) < 5 else "reason_too_long"
        roles = actor.role, requested_role
        return self._insert(
            "role_requests", actor.user_id, *roles, reason, "Pending", now
        )

    def _pending(self, request_id):
        request = self.tables["role_requests"].get(request_id)
        return request if request and request.status == "Pending" else None

    def approve_request(self, actor, now, request_id):
        request = self._pending(request_id)
        if request is None or request.requested_role not in ROLE_HIERARCHY:
            return "invalid_role" if request else "not_pending"
        if request.user_id in self.tables["users"]:
            self._update("users", request.user_id, role=request.requested_role)
        return (
            "approved",
            self._update("role_requests", request_id, status="Approved")[1],
        )

    def deny_request(self, actor, now, request_id):
        if self._pending(request_id) is None:
            return "not_pending"
        return "denied", self._update("role_requests", request_id, status="Denied")[1]

    def edit_student(self, actor, now, student_id, **values):
        if not all(1 <= len(text) <= 100 for text in values.values()):
            return "bad_payload"
        if actor.role == "Student" and actor.student_id != student_id:
            return "not_owner"
        if student_id not in self.tables["student"]:
            return "student_not_found"
        return self._update("student", student_id, **values)

    def edit_own_profile(self, actor, now, dob, department, **values):
        if (
            not all(1 <= len(text) <= 100 for text in values.values())
            or len(department or "") > 100
        ):
            return "bad_payload"
        profile_by_role = {
            "Student": ("student", actor.student_id),
            "Instructor": ("instructor", actor.instructor_id),
        }
        table, row_id = profile_by_role.get(actor.role, ("users", actor.user_id))
        if table == "student":
            values |= {"dob": dob, "department": department}
        return (
            self._update(table, row_id, **values)
            if row_id in self.tables[table]
            else "not_linked"
        )

    def _naming(self, row_id, foreign_keys):
        return [
            (table, row[0])
            for table, column in foreign_keys.items()
            for row in self.tables[table].values()
            if getattr(row, column) == row_id
        ]

    def _delete(self, table, row_id, restrict_keys, cascade_keys):
        """Delete a row. Return the outcome and a Counter of the blocking rows or of deleted rows per table."""
        if row_id not in self.tables[table]:
            return "not_found", Counter()
        if blocking_rows := self._naming(row_id, restrict_keys):
            return "blocked", Counter(blocking=len(blocking_rows))
        removed = [(table, row_id), *self._naming(row_id, cascade_keys)]
        for name, removed_id in removed:
            del self.tables[name][removed_id]
        self.removed += removed
        return "deleted", Counter(name for name, _ in removed)

    def delete_student(self, actor, now, student_id):
        cascade_keys = dict.fromkeys(
            ["enrollment", "grades", "attendance"], "student_id"
        )
        return self._delete(
            "student", student_id, {"users": "student_id"}, cascade_keys
        )

    def delete_course(self, actor, now, course_id):
        cascade_keys = dict.fromkeys(
            ["enrollment", "ta_course", "grades", "attendance"], "course_id"
        )
        return self._delete("course", course_id, {}, cascade_keys)

    def delete_user(self, actor, now, user_id):
        cascade_keys = {"ta_course": "ta_user_id", "role_requests": "user_id"}
        return self._delete(
            "users", user_id, {"attendance": "recorded_by_user_id"}, cascade_keys
        )

    def delete_instructor(self, actor, now, instructor_id):
        restrict_keys = dict.fromkeys(["course", "users"], "instructor_id")
        return self._delete("instructor", instructor_id, restrict_keys, {})
