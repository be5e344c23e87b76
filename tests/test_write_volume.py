"""Test that exports, merges and erasures keep write and shuffle volume low without losing data."""

import gzip
import json

import pytest

from rollvault import Key, open_store
from rollvault.jobs import deletions, reads, standing
from rollvault.operators.edits import apply_edits
from rollvault.plans import dossiers, identities
from tests.support.campus import ADMIN_ID, TERM_START, command, grade, student
from tests.support.cipher import TABLE_KEY, decrypt
from tests.support.stores import data_files
from tests.support.tables import assert_rows

COMPRESS_ABOVE = "spark.rollvault.compressJsonAboveBytes"
EXPORTS = {
    "transcripts": reads.student_transcripts,
    "profile_export": standing.export_profiles_json,
    "student_dossiers": standing.export_student_dossiers,
}


def read_gzip_lines(files):
    return [
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


def owner(line):
    return json.loads(line)["student_id"]


def count_shuffles_per_scan(plan, column):
    """Return the number of shuffles downstream of each scan that reads ``column``."""
    children = plan.children()
    if children.isEmpty():
        return [0] * (column in plan.schema().fieldNames())
    child_counts = [
        count_shuffles_per_scan(children.apply(i), column)
        for i in range(children.size())
    ]
    return [
        count + (plan.nodeName() == "Exchange")
        for counts in child_counts
        for count in counts
    ]


def test_large_export_is_compressed_without_changing_content(
    spark, campus, store_dir, configure
):
    data = campus(
        attendance=[(n, n % 5 + 1, n % 4 + 1, True, TERM_START) for n in range(2000)]
    )
    standing.export_student_dossiers(spark, data.path, store_dir)
    uncompressed_files = data_files(open_store(spark, store_dir), "student_dossiers")
    configure(COMPRESS_ABOVE, "1000")
    standing.export_student_dossiers(spark, data.path, store_dir)
    compressed_files = data_files(open_store(spark, store_dir), "student_dossiers")

    uncompressed_bytes = b"".join(file.read_bytes() for file in uncompressed_files)
    assert (
        sum(file.stat().st_size for file in compressed_files)
        < len(uncompressed_bytes) / 4
    )
    assert sorted(read_gzip_lines(compressed_files)) == sorted(
        uncompressed_bytes.splitlines()
    )


def test_erasure_keeps_exports_compressed_and_lists_stale_files(
    spark, campus, store_dir, configure
):
    data = campus(commands=[command(1, ADMIN_ID, "delete_student", student_id=1)])
    configure(COMPRESS_ABOVE, "0")
    for export in EXPORTS.values():
        export(spark, data.path, store_dir)
    store_before = open_store(spark, store_dir)
    configure(COMPRESS_ABOVE, str(2**40))
    result_df = deletions.erase_student_identities(spark, data.path, store_dir)
    assert_rows(result_df, [("registration", 1, 1, 0, 3), ("account", 4, 1, 0, 0)])

    store_after = open_store(spark, store_dir)
    stale_paths = {row.path for row in store_after["erasure_leftovers"].collect()}
    for name in EXPORTS:
        old_files = data_files(store_before, name)
        expected_lines = [
            line for line in read_gzip_lines(old_files) if owner(line) != 1
        ]
        assert store_after.files(name).gzipped
        assert sorted(read_gzip_lines(data_files(store_after, name))) == sorted(
            expected_lines
        )
        assert (
            set()
            < {
                f"file:{file}"
                for file in old_files
                if 1 in map(owner, read_gzip_lines([file]))
            }
            <= stale_paths
        )


def test_dossier_records_are_shuffled_once(spark, campus, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    configure("spark.sql.adaptive.enabled", "false")
    dossiers_df = dossiers.build_dossiers(
        open_store(spark, campus().path), 5, Key(TABLE_KEY)
    )
    plan = dossiers_df._jdf.queryExecution().executedPlan()
    for column in ("enrollment_id", "grade_id", "attendance_id"):
        assert count_shuffles_per_scan(plan, column) == [1]


def test_dossier_resolves_course_names_and_keeps_unmatched_courses(spark, campus):
    data = campus(
        course=[(1, "Tides"), (2, None), (3, "Knots")],
        attendance=[(1, 1, 99, True, TERM_START)],
    )
    dossier = (
        dossiers.build_dossiers(open_store(spark, data.path), 5, Key(TABLE_KEY))
        .where("student_id = 1")
        .first()
    )
    entries = [(*entry[:2], *map(len, entry[2:])) for entry in dossier.courses]
    assert entries == [(1, "Tides", 1, 1, 0), (2, None, 1, 0, 0), (99, None, 0, 0, 1)]


def test_merge_joins_one_change_row_per_merged_student(spark, campus):
    student_ids = [1, 2, *[3] * 20]
    data = campus(
        student=[student(1), student(2), student(3, email=student(1).email)],
        grades=[
            grade(n, student_id, 1, "70.00") for n, student_id in enumerate(student_ids)
        ],
        attendance=[
            (n, student_id, 1, True, TERM_START)
            for n, student_id in enumerate(student_ids)
        ],
    )
    store = open_store(spark, data.path)
    plan = store.save(
        "plan", identities.plan_merge(store, identities.MAX_STUDENTS_PER_MATCH_KEY)
    )
    edits = identities.build_merge_edits(plan, Key(TABLE_KEY))
    for name in ("grades", "attendance"):
        assert [edit.changes.count() for edit in edits[name]] == [1]
        merged_rows = sorted(apply_edits(store[name], edits[name]).collect())
        assert [row.student_id for row in merged_rows] == [1, 2, *[1] * 20]

    grades = sorted(apply_edits(store["grades"], edits["grades"]).collect())
    assert grades[:2] == sorted(store["grades"].collect())[:2]
    encrypted_ids = {bytes(row.student_id_encrypted) for row in grades[2:]}
    assert [decrypt(encrypted_id) for encrypted_id in encrypted_ids] == ["1"] * 20
