"""Test that diffing two record stores distinguishes data changes from re-encryption."""

from collections import Counter

import pytest

from rollvault import Key, open_store
from rollvault.jobs import deletions, loading, protection, writes
from rollvault.streaming.writes import stream_publish_state
from tests.support.campus import ADMIN_ID, command, student
from tests.support.cipher import NEW_KEY, TABLE_KEY, decrypt, encrypt
from tests.support.portal import RECORD_TABLE_NAMES
from tests.support.stores import read_all_files
from tests.support.tables import assert_rows, index_by_id

pytestmark = pytest.mark.slow


def values_equal(before, after):
    if isinstance(before, bytes) and isinstance(after, bytes):
        plaintexts = decrypt(before, TABLE_KEY), decrypt(after, NEW_KEY)
        return before == after if None in plaintexts else plaintexts[0] == plaintexts[1]
    return before == after


def diff_records(old, new):
    """Yield the ID, change type and changed columns for every record in either list."""
    old, new = index_by_id(old), index_by_id(new)
    for row_id in old.keys() ^ new.keys():
        yield row_id, "added" if row_id in new else "removed", None
    for row_id in old.keys() & new.keys():
        values = zip(old[row_id]._fields, old[row_id], new[row_id])
        changed_columns = ",".join(
            column for column, *pair in values if not values_equal(*pair)
        )
        yield row_id, "changed" if changed_columns else "equal", changed_columns


def test_diff_matches_reference(spark, data, store_dir, tmp_path):
    write_jobs = (
        writes.ingest_attendance_marks,
        writes.edit_own_profiles,
        deletions.merge_duplicate_students,
    )
    for job in (*write_jobs, protection.rotate_encryption_key):
        job(spark, data.path, store_dir)
    new_store = open_store(spark, store_dir, store_dir)
    report_dir = str(tmp_path / "report")
    diffs = [
        (name, *row)
        for name in RECORD_TABLE_NAMES
        for row in diff_records(getattr(data, name), new_store[name].collect())
    ]
    expected = [row for row in diffs if row[2] != "equal"]
    assert {row[2] for row in expected} == {"added", "removed", "changed"}

    assert_rows(
        loading.diff_record_stores(spark, data.path, report_dir, new_dir=store_dir),
        expected,
    )
    counts = Counter((row[0], row[2]) for row in diffs)
    change_types = ("added", "removed", "changed", "equal")
    expected_counts = [
        (name, *(counts[name, change] for change in change_types))
        for name in RECORD_TABLE_NAMES
    ]
    assert_rows(
        open_store(spark, report_dir)["record_difference_counts"], expected_counts
    )
    assert open_store(spark, store_dir, store_dir).version == new_store.version

    inverse_change = {"added": "removed", "removed": "added", "changed": "changed"}
    keys = {"key": Key(NEW_KEY), "new_key": Key(TABLE_KEY)}
    reverse_diff_df = loading.diff_record_stores(
        spark, store_dir, new_dir=data.path, **keys
    )
    assert_rows(
        reverse_diff_df,
        [(*row[:2], inverse_change[row[2]], row[3]) for row in expected],
    )


def test_diff_ignores_key_rotation(spark, awkward, store_dir):
    protection.rotate_encryption_key(spark, awkward.path, store_dir)
    assert_rows(loading.diff_record_stores(spark, awkward.path, new_dir=store_dir), [])


def test_diff_compares_exact_values_without_persisting_them(spark, campus, store_dir):
    # The phone numbers are synthetic, and two ciphertexts are intentionally corrupted.
    old = [
        student(1),
        student(2, dob=None),
        student(3, phone_encrypted=b"cut"),
        student(4),
        student(5),
    ]
    reencrypted_phone = encrypt("00000000001", NEW_KEY)
    new = [
        student(5, phone_encrypted=encrypt("00000000555", NEW_KEY)),
        student(4, phone_encrypted=b"cut"),
        student(3, phone_encrypted=b"cut"),
        student(2, dob=None, department=None, phone_encrypted=old[1].phone_encrypted),
        student(
            1,
            full_name="STUDENT 1",
            department="Tides ",
            phone_encrypted=reencrypted_phone,
        ),
    ]
    new = [
        row._replace(student_id_encrypted=encrypt(row.student_id, NEW_KEY))
        for row in new
    ]
    snapshot_dirs = [
        campus(student=rows, users=[], grades=[]).path for rows in (old, new)
    ]
    diff_df = loading.diff_record_stores(
        spark, snapshot_dirs[0], store_dir, new_dir=snapshot_dirs[1]
    )
    expected = {
        1: "full_name,department",
        2: "department",
        4: "phone_encrypted",
        5: "phone_encrypted",
    }
    assert_rows(diff_df.select("row_id", "changed_columns"), expected.items())
    assert b"00000000555" not in read_all_files(store_dir)


def test_diff_detects_streamed_publish_state_despite_shared_files(
    spark, campus, store_dir
):
    data = campus(
        commands=[command(1, ADMIN_ID, "publish_grade", grade_id=2, publish=True)]
    )
    stream_publish_state(spark, data.path, store_dir)
    diff_df = loading.diff_record_stores(
        spark, data.path, new_dir=store_dir, new_key=Key(TABLE_KEY)
    )
    assert_rows(diff_df, [("grades", 2, "changed", "is_published,published_date")])
    with pytest.raises(ValueError, match="third store"):
        loading.diff_record_stores(spark, data.path, store_dir, new_dir=store_dir)
