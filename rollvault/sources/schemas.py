"""Schemas and integrity constraints for the nine record tables and three portal logs."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollvault.policy import REQUEST_STATUSES, ROLES

Tables = Mapping[str, DataFrame]

NAME_WIDTH = 100
ROLE_WIDTH = 50
REASON_WIDTH = 255
ENCRYPTED_SUFFIX = "_encrypted"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. ``width`` is the maximum length in Unicode code points."""

    name: str
    data_type: str
    required: bool = False
    width: int | None = None
    allowed: tuple[str, ...] = ()


class Table:
    """A table schema. The first column is its id; ``unique_pair`` is an optional composite unique key."""

    def __init__(
        self, id_column: str, *fields: Field, unique_pair: tuple[str, ...] = ()
    ):
        self.id_column = id_column
        self.fields = (Field(id_column, "bigint", required=True), *fields)
        self.unique_pair = unique_pair

    @property
    def ddl(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"`{field.name}` {field.data_type}" for field in self.fields)

    @property
    def encrypted_columns(self) -> list[str]:
        """The names of the encrypted columns."""
        return [
            field.name for field in self.fields if field.name.endswith(ENCRYPTED_SUFFIX)
        ]

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Select and cast the schema's columns, filling missing ones with null, and append ``extra_cols``."""
        existing_cols = set(df.columns)
        source_exprs = {
            f: f"`{f.name}`" if f.name in existing_cols else "NULL" for f in self.fields
        }
        cast_exprs = [
            f"CAST({expr} AS {f.data_type}) `{f.name}`"
            for f, expr in source_exprs.items()
        ]
        return df.selectExpr(*cast_exprs, *extra_cols)


@dataclass(frozen=True)
class ForeignKey:
    """A foreign key from ``child.column`` to ``parent``. Parent deletes either cascade or are restricted."""

    child: str
    column: str
    parent: str
    cascades: bool


RECORD_TABLES = {
    "student": Table(
        "student_id",
        Field("student_id_encrypted", "binary"),
        Field("full_name", "string", required=True, width=NAME_WIDTH),
        Field("email", "string", required=True, width=NAME_WIDTH),
        Field("phone_encrypted", "binary"),
        Field("dob", "date"),
        Field("department", "string", width=NAME_WIDTH),
        Field("clearance_level", "int", required=True),
    ),
    "instructor": Table(
        "instructor_id",
        Field("full_name", "string", required=True, width=NAME_WIDTH),
        Field("email", "string", required=True, width=NAME_WIDTH),
        Field("clearance_level", "int", required=True),
    ),
    "course": Table(
        "course_id",
        Field("course_name", "string", required=True, width=NAME_WIDTH),
        Field("description", "string"),
        Field("public_info", "string"),
        Field("instructor_id", "bigint"),
    ),
    "enrollment": Table(
        "enrollment_id",
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("enroll_date", "timestamp_ntz", required=True),
        unique_pair=("student_id", "course_id"),
    ),
    "users": Table(
        "user_id",
        Field("username_encrypted", "binary", required=True),
        Field("password_encrypted", "binary", required=True),
        Field("role", "string", required=True, width=ROLE_WIDTH, allowed=ROLES),
        Field("clearance_level", "int", required=True),
        Field("student_id", "bigint"),
        Field("instructor_id", "bigint"),
        Field("full_name", "string", width=NAME_WIDTH),
        Field("email", "string", width=NAME_WIDTH),
    ),
    "ta_course": Table(
        "assignment_id",
        Field("ta_user_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("assign_date", "timestamp_ntz", required=True),
        unique_pair=("ta_user_id", "course_id"),
    ),
    "grades": Table(
        "grade_id",
        Field("student_id_encrypted", "binary", required=True),
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("grade_value_encrypted", "binary"),
        Field("is_published", "boolean", required=True),
        Field("date_entered", "timestamp_ntz", required=True),
        Field("published_date", "timestamp_ntz"),
    ),
    "attendance": Table(
        "attendance_id",
        Field("student_id", "bigint", required=True),
        Field("course_id", "bigint", required=True),
        Field("status", "boolean", required=True),
        Field("date_recorded", "timestamp_ntz", required=True),
        Field("recorded_by_user_id", "bigint"),
    ),
    "role_requests": Table(
        "request_id",
        Field("user_id", "bigint", required=True),
        Field("current_role", "string", required=True, width=ROLE_WIDTH),
        Field("requested_role", "string", required=True, width=ROLE_WIDTH),
        Field("reason", "string", required=True, width=REASON_WIDTH),
        Field("status", "string", required=True, width=20, allowed=REQUEST_STATUSES),
        Field("request_date", "timestamp_ntz", required=True),
    ),
}

# Logs may contain duplicate deliveries; rows with the same id are identical.
LOGS = {
    "commands": Table(
        "cmd_id",
        Field("received_at", "timestamp_ntz", required=True),
        Field("actor_user_id", "bigint"),
        Field("operation", "string"),
        Field("body", "string"),
    ),
    "access_log": Table(
        "call_id",
        Field("called_at", "timestamp_ntz", required=True),
        Field("user_id", "bigint"),
        Field("session_role", "string"),
        Field("session_clearance", "int"),
        Field("operation", "string"),
        Field("student_arg", "string"),
        Field("course_arg", "string"),
    ),
    "sign_ins": Table(
        "attempt_id",
        Field("attempted_at", "timestamp_ntz", required=True),
        Field("role", "string"),
        Field("username", "string"),
        Field("password", "string"),
        Field("client_addr", "string"),
    ),
}

TABLES = RECORD_TABLES | LOGS

FOREIGN_KEYS = (
    ForeignKey("course", "instructor_id", "instructor", cascades=False),
    ForeignKey("enrollment", "student_id", "student", cascades=True),
    ForeignKey("enrollment", "course_id", "course", cascades=True),
    ForeignKey("users", "student_id", "student", cascades=False),
    ForeignKey("users", "instructor_id", "instructor", cascades=False),
    ForeignKey("ta_course", "ta_user_id", "users", cascades=True),
    ForeignKey("ta_course", "course_id", "course", cascades=True),
    ForeignKey("grades", "student_id", "student", cascades=True),
    ForeignKey("grades", "course_id", "course", cascades=True),
    ForeignKey("attendance", "student_id", "student", cascades=True),
    ForeignKey("attendance", "course_id", "course", cascades=True),
    ForeignKey("attendance", "recorded_by_user_id", "users", cascades=False),
    ForeignKey("role_requests", "user_id", "users", cascades=True),
)
