"""Tests for strict parsing of command bodies. The malformed bodies are synthetic test data."""

from decimal import Decimal

from rollvault import open_store
from rollvault.jobs.loading import parse_commands
from tests.support.campus import LOG_START
from tests.support.portal import PAYLOAD_FIELDS, parse_json_object, payload, round_grade
from tests.support.tables import assert_rows


def reference_parse(command):
    if command.operation not in PAYLOAD_FIELDS:
        return "unknown_operation", {}
    if parse_json_object(command.body) is None:
        return "bad_json", {}
    fields = payload(command)
    if fields and "grade" in fields:
        fields["grade"] = round_grade(fields["grade"])
    if fields is None or any(
        fields[name] in (None, "") for name in PAYLOAD_FIELDS[command.operation][0]
    ):
        return "bad_field", {}
    return "parsed", fields


def test_parsed_commands_match_python_reference(spark, data, store_dir):
    result = parse_commands(spark, data.path, store_dir)
    expected = [(command, *reference_parse(command)) for command in data.commands]
    columns = result.columns[3:]
    assert_rows(
        result,
        [
            (c.cmd_id, c.operation, outcome, *map(f.get, columns))
            for c, outcome, f in expected
        ],
    )

    store = open_store(spark, data.path, store_dir)
    rejects = [
        (c.cmd_id, outcome, c.body) for c, outcome, _ in expected if outcome != "parsed"
    ]
    assert_rows(store["rejected_commands"].select("cmd_id", "outcome", "body"), rejects)
    edits = [
        (c.cmd_id,)
        for c, outcome, _ in expected
        if (c.operation, outcome) == ("edit_student", "parsed")
    ]
    assert_rows(store["parsed_edit_student"].select("cmd_id"), edits)


def parse_bodies(spark, campus, operation, field, bodies):
    data = campus(
        commands=[
            (cmd_id, LOG_START, 1, operation, body)
            for cmd_id, body in enumerate(bodies)
        ]
    )
    rows = parse_commands(spark, data.path).orderBy("cmd_id").collect()
    return [row[field] if row.outcome == "parsed" else row.outcome for row in rows]


def test_accepts_only_single_json_object_with_valid_integer(spark, campus):
    cases = {
        '{"user_id": -9223372036854775808}': -(2**63),
        ' {"user_id": "x", "user_id": 2}\n': 2,
        '{"other": {"user_id": 1, "user_id": 1}, "user_id": 3}': 3,
        '{"_end_of_body": "x", "user_id": 4}': 4,
        '{"user_id": 2, "user_id": null}': "bad_field",
        '{"user_id": 9223372036854775808}': "bad_field",
        '{"user_id": 7.0}': "bad_field",
        '{"user_id": 7e0}': "bad_field",
        '{"user_id": true}': "bad_field",
        '{"USER_ID": 7}': "bad_field",
        "{}": "bad_field",
        '{"user_id": 07}': "bad_json",
        '{"user_id": NaN}': "bad_json",
        "{'user_id': 7}": "bad_json",
        '{"user_id": 7} 8': "bad_json",
        '{"user_id": 7},{"_end_of_body": 0}]': "bad_json",
        '[{"user_id": 7}]': "bad_json",
        '"text"': "bad_json",
        '""': "bad_json",
        "7": "bad_json",
        "[]": "bad_json",
    }
    assert parse_bodies(spark, campus, "delete_user", "user_id", cases) == list(
        cases.values()
    )


def test_grade_is_rounded_from_exact_decimal_literal(spark, campus):
    cases = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "100.5e-2": Decimal("1.01"),
        "1.0049999999999999999999e0": Decimal("1.00"),
        "0.124" + "9" * 50: Decimal("0.12"),
        "999.99499999999999999999e0": Decimal("999.99"),
        "1e-999999999": Decimal("0.00"),
        "999.995": "bad_field",
        "1e999999999": "bad_field",
        '"50"': "bad_field",
    }
    bodies = [
        f'{{"student_id": 1, "course_id": 1, "grade": {literal}}}' for literal in cases
    ]
    assert parse_bodies(spark, campus, "insert_grade", "grade", bodies) == list(
        cases.values()
    )
