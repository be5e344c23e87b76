"""Tests for physical query plans and for sensitive data leaking into plans or written files."""

import hashlib
import re

import pytest
from pyspark.sql import DataFrameWriter

from rollvault import Key, open_store
from rollvault.jobs import (
    audits,
    calls,
    protection,
    reads,
    releases,
    reports,
    standing,
    writes,
)
from rollvault.plans import releases as release_plans
from rollvault.plans.commands import load_commands
from rollvault.policy import DEFAULT_INSTRUCTOR
from rollvault.sources.folders import SHARED_FOLDER_SETTING, TemporaryFolder
from rollvault.streaming import monitors
from rollvault.streaming import writes as write_streams
from tests.support.campus import ADMIN_ID, call, command, grade, timestamp_at_minute
from tests.support.cipher import SECRET, TABLE_KEY
from tests.support.stores import read_all_files


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_averages_prune_columns_and_partially_aggregate_before_single_shuffle(
    spark, awkward, plan_of
):
    plan = plan_of(
        release_plans.safe_averages(
            open_store(spark, awkward.path)["grades"], Key(TABLE_KEY), 3
        )
    )
    assert "ReadSchema: struct<course_id:bigint,grade_value_encrypted:binary>" in plan
    assert "partial_sum" in plan
    assert plan.count("hashpartitioning") == 1


def test_clearance_and_course_filters_are_pushed_down(spark, awkward, plan_of):
    plan = plan_of(
        reads.staff_attendance_view(
            spark, awkward.path, caller=DEFAULT_INSTRUCTOR, course_id=2
        )
    )
    assert "LessThanOrEqual(clearance_level,3)" in plan
    assert "EqualTo(course_id,2)" in plan
    assert "encrypted" not in plan


@pytest.fixture
def all_plans_of(plan_of, monkeypatch):
    """Return a function that runs a job and captures the plans of its result and every Parquet write."""

    def explain(job, *args):
        original_write = DataFrameWriter.parquet
        plans = []

        def spy_write(writer, path):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
        return "".join([plan_of(job(*args), "simple"), *plans])

    return explain


def test_key_rotation_has_no_joins_or_shuffles(spark, awkward, all_plans_of):
    assert not re.search(
        "Join|Exchange",
        all_plans_of(protection.rotate_encryption_key, spark, awkward.path),
    )


@pytest.mark.parametrize(
    "job", [calls.answer_profile_calls, calls.answer_attendance_calls]
)
def test_access_log_is_scanned_once(spark, awkward, all_plans_of, job):
    assert (
        len(
            re.findall(
                r"FileScan parquet \[[^]]*student_arg",
                all_plans_of(job, spark, awkward.path),
            )
        )
        == 1
    )


def test_body_is_parsed_once_and_operation_filter_is_pushed_down(
    spark, awkward, plan_of
):
    commands = load_commands(open_store(spark, awkward.path), "record_attendance")
    plan = plan_of(commands.where("well_typed AND student_id > 0"))
    assert "EqualTo(operation,record_attendance)" in plan
    assert plan.count("from_json(") == 1


@pytest.mark.parametrize(
    "job",
    [
        audits.account_access_review,
        audits.student_exposure_report,
        audits.unused_ta_assignments,
        audits.calls_without_sign_in,
        standing.pending_role_requests,
        releases.overlapping_course_rosters,
        reports.retracted_grade_views,
        reports.attendance_audit_sample,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_bottlenecks(
    spark, awkward, configure, plan_of, job
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    plan = plan_of(job(spark, awkward.path))
    assert not re.search("Cartesian|NestedLoop|Broadcast|Python", plan)
    # Only global aggregates may shuffle to a single partition, since each task sends just one partial result.
    assert plan.count("SinglePartition") == len(
        re.findall(r"Keys: \[\]\nFunctions.*partial_", plan)
    )


@pytest.mark.parametrize(
    "job",
    [
        standing.staff_grade_book,
        standing.search_grades,
        releases.noisy_enrollment_counts,
    ],
)
def test_plans_do_not_leak_key_material(spark, awkward, plan_of, job):
    result = job(spark, awkward.path)
    result.collect()
    explain_output = plan_of(result, "extended") + plan_of(result, "codegen")
    assert "made-up" not in explain_output
    assert not re.search("[0-9A-Fa-f]{64}", explain_output)


@pytest.mark.parametrize(
    "job",
    [
        writes.ingest_grade_entries,
        releases.safe_course_averages,
        protection.rotate_encryption_key,
        protection.encrypt_sign_in_log,
        calls.resolve_sign_ins,
        audits.audit_credentials,
        audits.calls_without_sign_in,
        write_streams.stream_grade_entries,
        write_streams.maintain_released_averages,
        monitors.stream_safe_averages,
        monitors.stream_sign_in_bursts,
    ],
)
def test_files_do_not_leak_grades_credentials_or_keys(
    spark, campus, tmp_path, configure, monkeypatch, job
):
    # The grades and credentials are synthetic values that are easy to find in the output.
    credentials = "made-up-name-4", "made-up-password-4"
    data = campus(
        grades=[grade(1, 1, 1, "617.43")],
        commands=[
            command(
                1, ADMIN_ID, "insert_grade", student_id=1, course_id=2, grade=617.43
            )
        ],
        sign_ins=[
            (sign_in_id, timestamp_at_minute(0), None, *credentials, "192.0.2.1")
            for sign_in_id in range(10)
        ],
        access_log=[call(1, 4, "my_profile")],
    )
    configure("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    configure(SHARED_FOLDER_SETTING, str(tmp_path))
    monkeypatch.setattr(TemporaryFolder, "remove", lambda folder: None)
    job(spark, data.path).collect()

    written_bytes = read_all_files(tmp_path)
    assert b"PAR1" in written_bytes
    assert (
        hashlib.sha256(credentials[0].encode()).hexdigest().encode()
        not in written_bytes
    )
    for plaintext in (
        b"617.43",
        b"|61743|",
        b"made-up",
        TABLE_KEY.hex().upper().encode(),
        SECRET,
    ):
        assert plaintext not in written_bytes
