"""Parsing of the raw command log into typed commands."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions import payload
from rollvault.functions.checks import all_of, first_failure
from rollvault.functions.crypto import GRADE_TYPE, Key
from rollvault.functions.text import trim_whitespace

ID_FIELDS = (
    "student_id",
    "course_id",
    "grade_id",
    "request_id",
    "user_id",
    "instructor_id",
)
FLAG_FIELDS = ("status", "publish")
TEXT_FIELDS = ("requested_role", "reason", "full_name", "email", "department")
FIELDS = (*ID_FIELDS, "grade", *FLAG_FIELDS, *TEXT_FIELDS, "dob")

REQUIRED_FIELDS = {
    "record_attendance": ("student_id", "course_id", "status"),
    "insert_grade": ("student_id", "course_id", "grade"),
    "publish_grade": ("grade_id", "publish"),
    "request_role": ("requested_role", "reason"),
    "approve_request": ("request_id",),
    "deny_request": ("request_id",),
    "edit_student": ("student_id", "full_name", "email", "department"),
    "edit_own_profile": ("full_name", "email"),
    "enroll_student": ("student_id", "course_id"),
    "delete_student": ("student_id",),
    "delete_course": ("course_id",),
    "delete_user": ("user_id",),
    "delete_instructor": ("instructor_id",),
}
OPTIONAL_FIELDS = {"edit_own_profile": ("department", "dob")}
OPERATIONS = tuple(REQUIRED_FIELDS)

PARSED = "parsed"


def get_payload_fields(operations: Sequence[str]) -> list[str]:
    """Return the payload fields used by any of ``operations``."""
    used_fields = {
        name
        for op in operations
        for name in REQUIRED_FIELDS[op] + OPTIONAL_FIELDS.get(op, ())
    }
    return [name for name in FIELDS if name in used_fields]


def _operation_has_field(
    field: str, fields_by_operation: dict[str, tuple[str, ...]]
) -> Column:
    return F.col("operation").isin(
        [op for op, fields in fields_by_operation.items() if field in fields]
    )


def _cast_field(field: str) -> Column:
    raw = F.col("_object")[field]
    if field in ID_FIELDS:
        return payload.as_integer(raw)
    if field in FLAG_FIELDS:
        return payload.as_boolean(raw)
    if field in TEXT_FIELDS:
        return trim_whitespace(payload.as_text(raw))
    if field == "grade":
        return payload.as_decimal(raw, F.col("body"), field, GRADE_TYPE)
    return payload.as_date(raw)


def _has_valid_type(field: str) -> Column:
    raw = F.col("_object")[field]
    is_valid = payload.is_number(raw) if field == "grade" else F.col(field).isNotNull()
    return (
        F.when(_operation_has_field(field, REQUIRED_FIELDS), is_valid)
        .when(
            _operation_has_field(field, OPTIONAL_FIELDS),
            is_valid | payload.is_absent(raw),
        )
        .otherwise(True)
    )


def _read_fields(command_log: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Add the typed payload fields and a ``well_typed`` flag. Fields the operation does not use are null."""
    has_field = {
        name: _operation_has_field(name, REQUIRED_FIELDS)
        | _operation_has_field(name, OPTIONAL_FIELDS)
        for name in fields
    }
    commands = (
        payload.with_json_object(command_log, "_object", F.col("body"), fields)
        .withColumns(
            {name: F.when(has_field[name], _cast_field(name)) for name in fields}
        )
        .withColumn("well_typed", all_of(map(_has_valid_type, fields)).eqNullSafe(True))
    )
    if "department" not in fields:
        return commands
    is_blank_optional = _operation_has_field("department", OPTIONAL_FIELDS) & (
        F.col("department") == ""
    )
    return commands.withColumn(
        "department", F.when(~is_blank_optional, F.col("department"))
    )


def parse_commands(
    command_log: DataFrame, *operations: str, key: Key | None = None
) -> DataFrame:
    """Parse and deduplicate the commands for ``operations``, replacing each body with typed columns.

    ``well_typed`` is true if the body is a single JSON object whose fields all have the expected types.
    Strings are trimmed and may be empty; a grade that overflows its column is null. With a ``key``, the grade
    is immediately replaced by ``grade_value_encrypted``, so its plaintext never reaches a shuffle file.

    Bodies are parsed before deduplication, so only narrow typed rows are shuffled. ``command_log`` may also
    be a streaming DataFrame.
    """
    commands = _read_fields(
        command_log.where(F.col("operation").isin(*operations)),
        get_payload_fields(operations),
    )
    if key is not None:
        commands = commands.withColumn(
            "grade_value_encrypted", key.encrypt(F.col("grade"))
        ).drop("grade")
    return commands.drop("body", "_object").dropDuplicates(["cmd_id", "operation"])


def classify_commands(command_log: DataFrame) -> DataFrame:
    """Add an ``outcome`` to each distinct command. Parsed rows keep their fields; the rest keep the raw body."""
    non_empty_checks = [~F.col(name).eqNullSafe("") for name in TEXT_FIELDS]
    grade_fits = (
        ~_operation_has_field("grade", REQUIRED_FIELDS) | F.col("grade").isNotNull()
    )
    outcome = first_failure(
        {
            "unknown_operation": F.col("operation").isin(*OPERATIONS),
            "bad_json": F.col("_object").isNotNull(),
            "bad_field": all_of([F.col("well_typed"), grade_fits, *non_empty_checks]),
        },
        otherwise=PARSED,
    )
    is_parsed = F.col("outcome") == PARSED
    output_columns = {name: F.when(is_parsed, F.col(name)) for name in FIELDS} | {
        "body": F.when(~is_parsed, F.col("body"))
    }
    commands = _read_fields(command_log.distinct(), FIELDS).withColumn(
        "outcome", outcome
    )
    return commands.withColumns(output_columns).drop("_object", "well_typed")
