"""Test store loading, publishing, and the scratch and shared directories used by jobs."""

from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from rollvault import open_store
from rollvault.jobs import loading, releases
from rollvault.sources.folders import get_shared_folder
from rollvault.sources.scratch import materialize, scratch_scope
from rollvault.sources.store import PublishConflict
from tests.support.campus import LOG_START, TA_ID, student
from tests.support.portal import RECORD_TABLE_NAMES
from tests.support.stores import opened, stopped_before_publishing
from tests.support.tables import assert_rows


def test_load_preserves_rows_enforces_constraints_and_reloads_cleanly(
    spark, awkward, store_dir
):
    with stopped_before_publishing():
        loading.load_record_store(spark, awkward.path, store_dir)
    assert list(open_store(spark, store_dir)) == []

    counts = loading.load_record_store(spark, awkward.path, store_dir).collect()
    store = open_store(spark, store_dir)
    for name in RECORD_TABLE_NAMES:
        assert_rows(
            store[name].union(store[f"{name}_quarantine"].drop("outcome")),
            getattr(awkward, name),
        )
    assert_rows(loading.check_row_rules(spark, store_dir), [])
    assert_rows(loading.check_foreign_keys(spark, store_dir), [])
    assert_rows(loading.check_unique_keys(spark, store_dir), [])
    loaded_counts = [row for row in counts if row.outcome == "loaded"]
    assert_rows(loading.load_record_store(spark, store_dir), loaded_counts)


def test_student_rejection_cascades_to_account_and_dependent_rows(spark, campus):
    data = campus(student=[student(1, level=None), *map(student, range(2, 6))])
    rejected_df = loading.load_record_store(spark, data.path).where(
        "outcome != 'loaded'"
    )
    orphans = {"users": 1, "enrollment": 2, "grades": 2, "attendance": 1}
    assert_rows(
        rejected_df,
        [
            ("student", "bad_value", 1),
            *((name, "orphan", n) for name, n in orphans.items()),
        ],
    )


def test_student_import_assigns_sequential_ids_and_encrypts_once(
    spark, campus, store_dir
):
    # The names and phone numbers are synthetic test data.
    input_rows = [
        (30, "Late", "l", "0300", 2),
        (20, None, "n", "0200", 2),
        (10, "Early", "e", None, 3),
    ]
    df = spark.createDataFrame(
        input_rows, ["line", "full_name", "email", "phone", "clearance_level"]
    )
    data = campus()
    for _ in range(2):
        result_df = loading.import_records(
            spark, data.path, store_dir, table="student", rows=df, label="a"
        )

    outcomes_df = result_df.select("line", "outcome", "student_id")
    assert_rows(
        outcomes_df, [(10, "loaded", 6), (20, "bad_value", None), (30, "loaded", 7)]
    )
    inserted = opened(
        open_store(spark, store_dir)["student"].where("student_id > 5").collect()
    )
    assert_rows(
        [row[:5] for row in inserted],
        [(6, "6", "Early", "e", None), (7, "7", "Late", "l", "0300")],
    )


def test_assignment_import_sets_default_date_and_enforces_key_constraints(
    spark, campus
):
    input_rows = [
        (1, TA_ID, 1),
        (2, TA_ID, 3),
        (3, TA_ID, 3),
        (4, TA_ID, 99),
        (5, None, 4),
    ]
    df = spark.createDataFrame(input_rows, ["line", "ta_user_id", "course_id"])
    data = campus()
    result_df = loading.import_records(
        spark, data.path, table="ta_course", rows=df, label="a", now=LOG_START
    )
    expected_outcomes = [
        "duplicate_key",
        "loaded",
        "duplicate_key",
        "orphan",
        "bad_value",
    ]
    assert_rows(result_df.select("line", "outcome"), enumerate(expected_outcomes, 1))
    assert_rows(
        result_df.where("line = 2").select("assignment_id", "assign_date"),
        [(3, LOG_START)],
    )


def test_import_rejects_uncastable_values_and_loads_valid_rows(spark, campus, capfd):
    input_rows = [
        ("1", "1234.5", "2025-01-01"),
        ("one", "50", "2025-01-01"),
        ("1", "50", "2025-02-30"),
    ]
    input_rows += [("1", "50", "2025-01-01")]
    columns = ["line", "course_id", "student_id", "grade_value", "published_date"]
    df = spark.createDataFrame(
        [(line, 1, *row) for line, row in enumerate(input_rows)], columns
    )
    result_df = loading.import_records(
        spark, campus().path, table="grades", rows=df, label="a"
    )
    assert_rows(
        result_df.select("outcome", "grade_id"),
        [("bad_value", None)] * 3 + [("loaded", 5)],
    )
    assert "1234.5" not in "".join(capfd.readouterr())


def test_import_rejects_fractional_ids_instead_of_truncating(spark, campus):
    df = spark.sql(
        "VALUES (1, 2.9, 1d), (2, 2.0, 1.5d), (3, 2.0, 1d) t(line, student_id, course_id)"
    )
    result_df = loading.import_records(
        spark, campus().path, table="grades", rows=df, label="a"
    )
    assert_rows(
        result_df.select("line", "outcome"),
        [(1, "bad_value"), (2, "bad_value"), (3, "loaded")],
    )


def test_import_rejects_primary_key_and_unknown_columns(spark, campus):
    df = spark.sql("SELECT 1 AS line, 9 AS student_id, 'Maps' AS departement")
    with pytest.raises(ValueError, match="departement.*student_id"):
        loading.import_records(
            spark, campus().path, table="student", rows=df, label="a"
        )


def test_imports_can_bootstrap_empty_store(spark, store_dir):
    # The credentials are synthetic test data.
    user_sql = "SELECT 1 line, 'made-up-name' username, 'made-up' password, 'Admin' role, 5 clearance_level"
    request_sql = "SELECT 1 line, 1 user_id, 'TA' `current_role`, 'Admin' requested_role, 'to help' reason"
    for table, df in (
        ("users", spark.sql(user_sql)),
        ("role_requests", spark.sql(request_sql)),
    ):
        result_df = loading.import_records(
            spark, store_dir, store_dir, table=table, rows=df, label=table
        )
    assert_rows(
        result_df.select("outcome", "request_id", "status"), [("loaded", 1, "Pending")]
    )
    assert opened(open_store(spark, store_dir)["users"].collect())[0][:3] == (
        1,
        "made-up-name",
        "made-up",
    )


def test_migration_adds_profile_columns_and_is_idempotent(spark, campus, store_dir):
    data = campus()
    accounts = data.users
    users_path = f"{data.path}/users.parquet"
    pq.write_table(
        pq.read_table(users_path).drop_columns(["full_name", "email"]), users_path
    )

    changed_df = loading.migrate_account_profiles(spark, data.path, store_dir).where(
        "changed"
    )
    assert_rows(
        changed_df.select("full_name"),
        [("Administrator",), ("Instructor",), ("Teaching Assistant",)],
    )
    assert_rows(
        loading.migrate_account_profiles(spark, data.path, store_dir).where("changed"),
        [],
    )
    assert_rows(
        open_store(spark, store_dir)["users"].drop("full_name", "email"),
        [u[:-2] for u in accounts],
    )


def test_upgrade_merges_account_files_with_different_schemas(
    spark, awkward, tmp_path, store_dir
):
    accounts = pq.read_table(f"{awkward.path}/users.parquet")
    pq.write_to_dataset(
        accounts[:20].drop_columns(["full_name", "email"]), tmp_path / "2023"
    )
    pq.write_to_dataset(accounts[20:], tmp_path / "2025")

    result_df = loading.upgrade_account_files(
        spark, str(tmp_path), store_dir, generations=["2023", "2025"]
    )
    assert_rows(
        result_df.select("user_id", "layout"),
        [(n, "old" if n < 20 else "new") for n in range(60)],
    )
    legacy_users = [
        user._replace(full_name=None, email=None) for user in awkward.users[:20]
    ]
    assert_rows(
        open_store(spark, store_dir)["users"], legacy_users + awkward.users[20:]
    )


def test_append_writes_only_new_rows_and_preserves_reader_snapshots(
    spark, campus, store_dir
):
    data = campus()
    reader = open_store(spark, data.path, store_dir)
    writer = open_store(spark, data.path, store_dir)
    writer.publish(
        appended={"course": spark.sql("SELECT 5 AS course_id, 'New' AS course_name")}
    )

    assert_rows(reader["course"], data.course)
    assert_rows(
        open_store(spark, store_dir)["course"],
        [*data.course, (5, "New", None, None, None)],
    )
    assert writer.files("course").paths[:1] == reader.files("course").paths


def test_output_store_reflects_source_store_updates(spark, campus, tmp_path, store_dir):
    def append_and_get_average(row_count):
        source_store.publish(
            appended={
                "grades": source_store["grades"].where("grade_id = 1").limit(row_count)
            }
        )
        return releases.safe_course_averages(
            spark, store_dir, str(tmp_path / "releases")
        ).first()

    source_store = open_store(spark, campus().path, store_dir)
    assert [
        append_and_get_average(row_count).records_count for row_count in (0, 1)
    ] == [3, 4]


def test_concurrent_writers_conflict_only_when_replacing_same_table(
    spark, campus, store_dir
):
    data = campus()
    first_writer, second_writer, third_writer = (
        open_store(spark, data.path, store_dir) for _ in range(3)
    )
    first_writer.publish({"notes": spark.range(1)}, {"log": spark.range(1)})
    second_writer.publish({"other": spark.range(1)}, {"log": spark.range(1, 2)})
    with pytest.raises(PublishConflict, match="notes"):
        third_writer.publish({"notes": spark.range(5)}, {"log": spark.range(2, 3)})

    store = open_store(spark, store_dir)
    assert [store[name].count() for name in ("notes", "other", "log")] == [1, 1, 2]


def test_compaction_preserves_rows_and_last_id(spark, campus, store_dir):
    data = campus()
    store = open_store(spark, data.path, store_dir)
    store.publish(
        appended={"grades": store["grades"].withColumn("grade_id", -F.col("grade_id"))}
    )
    store.publish(
        appended={"grades": store["grades"].limit(0)}, last_ids={"grades": 70}
    )

    assert_rows(
        loading.compact_store(spark, data.path, store_dir, max_folders=1),
        [("grades", 3)],
    )
    compacted_store = open_store(spark, store_dir)
    assert_rows(compacted_store["grades"], store["grades"])
    assert (
        len(compacted_store.files("grades").paths),
        compacted_store.last_id("grades"),
    ) == (2, 70)


def test_refresh_finds_latest_version_from_any_earlier_version(spark, store_dir):
    writer = open_store(spark, store_dir, store_dir)
    readers = []
    for version in range(1, 20):
        readers.append(open_store(spark, store_dir, store_dir))
        writer.publish(progress={"number": version})
    assert [reader.version for reader in readers] == list(range(19))
    for reader in readers:
        reader.refresh()
        assert reader.progress["number"] == 19


def test_scratch_scope_removes_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scratch_file = Path(
            materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
        )
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert outer_df.count() == 3


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    def make_fake_session(checkpoint_dir):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(
            sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
        )

    assert get_shared_folder(make_fake_session("hdfs:///shared")) == "hdfs:///shared"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(None))
