"""Tests that each streaming release matches the current grade averages, including after deletions."""

import random
from collections import Counter
from decimal import Decimal
from pathlib import Path

import pytest

from rollvault import open_store
from rollvault.jobs import deletions, releases
from rollvault.streaming.averages import RunningAverages
from rollvault.streaming.monitors import stream_safe_averages
from rollvault.streaming.writes import RELEASED_AVERAGES, maintain_released_averages
from tests.support.campus import ADMIN_ID, make_campus_tables, command, grade
from tests.support.portal import RECORD_TABLE_NAMES, ReferencePortal
from tests.support.stores import (
    append_input_file,
    stopped_after_publishing,
    stopped_before_publishing,
)
from tests.support.tables import Dataset, assert_rows, average, group_by

pytestmark = pytest.mark.slow


def expected_averages(data, commands):
    """Compute the reference course averages after applying the commands.

    Grade inserts are validated against the input tables. Deletions cascade to the inserted
    grades regardless of command order.
    """
    dataset = Dataset(data.path)
    dataset.commands = sorted(set(commands), key=lambda cmd: cmd.cmd_id)
    portal = ReferencePortal(dataset)
    for operation in ("insert_grade", "delete_course", "delete_student"):
        portal.run(operation)
    grades_by_course = group_by(portal.rows("grades"), lambda row: row.course_id)
    return [
        (course, average(rows), len(rows))
        for course, rows in grades_by_course.items()
        if len(rows) >= 3
    ]


def test_releases_handle_out_of_order_commands_and_restarts(
    spark, data, tmp_path, store_dir
):
    input_dir = Dataset.write(
        tmp_path, {name: getattr(data, name) for name in RECORD_TABLE_NAMES}
    ).path
    log = data.delivered("commands")
    random.Random(7).shuffle(log)
    half = len(log) // 2

    append_input_file(input_dir, "commands", log[:half])
    with stopped_before_publishing(after=2):
        maintain_released_averages(spark, input_dir, store_dir)
    first_release = RELEASED_AVERAGES.read(open_store(spark, store_dir)).drop(
        "last_entered"
    )
    assert_rows(first_release, expected_averages(data, []))
    assert_rows(
        maintain_released_averages(spark, input_dir, store_dir),
        expected_averages(data, log[:half]),
    )

    append_input_file(input_dir, "commands", log[half // 2 :])
    with stopped_after_publishing():
        maintain_released_averages(spark, input_dir, store_dir)
    assert_rows(
        maintain_released_averages(spark, input_dir, store_dir),
        expected_averages(data, log),
    )
    store = open_store(spark, store_dir)
    assert_rows(
        store.read(RELEASED_AVERAGES.files(store)).where("records_count < 3"), []
    )


def test_small_course_is_suppressed_and_each_folder_is_aggregated_once(
    spark, campus, store_dir, monkeypatch
):
    def append_and_release(*commands):
        append_input_file(data.path, "commands", commands)
        return maintain_released_averages(spark, data.path, store_dir)

    def spy_folder_totals(averages, folders):
        scan_counts.update(folders)
        return original_folder_totals(averages, folders)

    original_folder_totals = RunningAverages._folder_totals
    scan_counts = Counter()
    monkeypatch.setattr(RunningAverages, "_folder_totals", spy_folder_totals)
    data = campus(commands=None, users=make_campus_tables()["users"][:3])
    assert_rows(append_and_release(), [(1, Decimal("82.166667"), 3)])
    assert_rows(
        append_and_release(command(1, ADMIN_ID, "delete_student", student_id=1)), []
    )
    insert_cmd = command(
        2, ADMIN_ID, "insert_grade", student_id=2, course_id=1, grade=52
    )
    assert_rows(append_and_release(insert_cmd), [(1, 70, 3)])
    assert list(scan_counts.values()) == [1, 1, 1]


@pytest.mark.parametrize("stream", [stream_safe_averages, maintain_released_averages])
def test_retracts_grades_deleted_by_another_job_when_old_files_are_missing(
    spark, campus, store_dir, stream
):
    data = campus(grades=None, commands=None)
    append_input_file(
        data.path,
        "grades",
        [grade(n, 1 + n % 5, 1 + n % 2, f"{50 + n}.00") for n in range(8)],
    )
    append_input_file(data.path, "commands", [])
    assert stream(spark, data.path, store_dir).count() == 2

    deletion_data = campus(
        commands=[command(1, ADMIN_ID, "delete_course", course_id=1)],
        grades=data.grades,
    )
    deletions.delete_courses(spark, deletion_data.path, store_dir)
    (Path(data.path) / "grades.parquet" / "delivery-1.parquet").unlink()
    streamed_rows = stream(spark, data.path, store_dir).drop("last_entered").collect()
    assert_rows(streamed_rows, [(2, 54, 4)])
    assert_rows(streamed_rows, releases.safe_course_averages(spark, store_dir))


def test_files_arriving_before_and_after_deletion_count_once_and_exclude_deleted_course(
    spark, campus, store_dir
):
    def append_grades(*grade_ids):
        append_input_file(
            data.path, "grades", [grade(n, 1, 1 + n % 2, "60.00") for n in grade_ids]
        )

    data = campus(
        grades=None, commands=[command(1, ADMIN_ID, "delete_course", course_id=1)]
    )
    append_grades(*range(6))
    stream_safe_averages(spark, data.path, store_dir)
    append_grades(6, 7)
    deletions.delete_courses(spark, data.path, store_dir)
    append_grades(8, 9, 10)
    streamed_rows = (
        stream_safe_averages(spark, data.path, store_dir).drop("last_entered").collect()
    )
    assert_rows(streamed_rows, [(2, 60, 5)])
    assert_rows(streamed_rows, releases.safe_course_averages(spark, store_dir))
    assert_rows(
        open_store(spark, store_dir)["refused_grades"],
        [(n, "orphan") for n in (6, 8, 10)],
    )
