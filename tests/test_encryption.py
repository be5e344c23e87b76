"""Test encryption, decryption, auditing and key rotation against an independent AES-GCM implementation."""

import hmac

import pytest
from pyspark.sql import functions as F

from rollvault import Key, Secret, open_store
from rollvault.jobs import protection, writes
from tests.support.cipher import NEW_KEY, TABLE_KEY, WRONG_KEY, decrypt
from tests.support.stores import opened, stopped_before_publishing
from tests.support.tables import ENCRYPTED_TABLES, assert_rows, encrypted_values


def test_decrypts_phones_and_student_ids(spark, data):
    def decrypt_id(student):
        plaintext = decrypt(student.student_id_encrypted)
        return int(plaintext) if plaintext and plaintext.lstrip("-").isdigit() else None

    expected = [
        (s.student_id, s.full_name, decrypt(s.phone_encrypted), decrypt_id(s))
        for s in data.student
    ]
    assert_rows(protection.decrypt_student_phones(spark, data.path), expected)


def test_audit_reports_invalid_ciphertexts(spark, data):
    expected = []
    for table, column, row, value in encrypted_values(data):
        if value is not None and decrypt(value) is None:
            expected.append((table, column, row[0], "unreadable"))
        elif column == "student_id_encrypted" and decrypt(value) != str(row.student_id):
            expected.append(
                (
                    table,
                    column,
                    row[0],
                    "missing_copy" if value is None else "id_mismatch",
                )
            )
    assert_rows(protection.audit_ciphertexts(spark, data.path), expected)


def test_sign_in_archive_decrypts_to_original_input(spark, data, store_dir):
    def get_encrypted_size(text):
        return None if text is None else len(text.encode()) + 28

    rows = protection.encrypt_sign_in_log(spark, data.path, store_dir).collect()
    assert_rows(
        opened(rows),
        [
            (*a[:5], get_encrypted_size(a.username), get_encrypted_size(a.password))
            for a in data.sign_ins
        ],
    )
    ciphertexts = [value for row in rows for value in row[3:5] if value is not None]
    assert len({value[:12] for value in ciphertexts}) == len(ciphertexts)
    assert decrypt(ciphertexts[0], WRONG_KEY) is None
    assert not {"username", "password"} & set(
        open_store(spark, store_dir)["sign_in_archive"].columns
    )


def test_key_rotation_reencrypts_readable_values_and_preserves_unreadable_ones(
    spark, data
):
    report = protection.rotate_encryption_key(spark, data.path).collect()
    expected = [
        (
            table,
            column,
            row[0],
            "unreadable" if decrypt(value) is None else "rotated",
            value,
        )
        for table, column, row, value in encrypted_values(data)
        if value is not None
    ]
    assert_rows(opened(report, NEW_KEY), opened(expected))
    assert all(decrypt(row.new_value) is None for row in report)


def test_key_rotation_is_atomic_and_idempotent_and_includes_journal(
    spark, awkward, store_dir
):
    receipts = writes.ingest_grade_entries(spark, awkward.path, store_dir).collect()
    before = {
        name: open_store(spark, store_dir)[name].collect() for name in ENCRYPTED_TABLES
    }
    with stopped_before_publishing():
        protection.rotate_encryption_key(spark, awkward.path, store_dir)
    assert_rows(open_store(spark, store_dir)["users"], before["users"])

    assert_rows(
        *(
            protection.rotate_encryption_key(spark, awkward.path, store_dir)
            for _ in range(2)
        )
    )
    for name, rows in before.items():
        assert_rows(
            opened(open_store(spark, store_dir)[name].collect(), NEW_KEY), opened(rows)
        )
    assert_rows(
        writes.ingest_grade_entries(spark, awkward.path, store_dir, key=Key(NEW_KEY)),
        receipts,
    )


@pytest.mark.parametrize(
    "material", [b"short made-up secret", b"long made-up secret " * 5]
)
def test_digest_matches_standard_hmac(spark, material):
    digest = spark.range(1).select(Secret(material).digest(F.lit("Zoë"))).first()[0]
    assert digest == hmac.new(material, "Zoë".encode(), "sha256").hexdigest()


def test_accepts_hex_encoded_key(spark):
    ciphertext = (
        spark.range(7, 8)
        .select(Key(TABLE_KEY.hex().encode()).encrypt(F.col("id")))
        .first()[0]
    )
    assert decrypt(ciphertext) == "7"


def test_missing_or_short_key_fails_fast(spark, campus, monkeypatch):
    with pytest.raises(ValueError, match="32 bytes"):
        protection.decrypt_student_phones(spark, campus().path, key=Key(b"too short"))
    monkeypatch.delenv("ROLLVAULT_KEY")
    with pytest.raises(ValueError, match="ROLLVAULT_KEY"):
        protection.decrypt_student_phones(spark, campus().path)
