"""Jobs that encrypt, decrypt and re-encrypt protected columns, and verify a store's security controls."""

from collections.abc import Mapping
from dataclasses import asdict, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollvault.functions.crypto import ENVIRONMENT_KEY, ENVIRONMENT_NEW_KEY, Key
from rollvault.plans import controls, protection
from rollvault.policy import MIN_GROUP_SIZE
from rollvault.session import run_concurrently
from rollvault.sources.schemas import ENCRYPTED_SUFFIX, RECORD_TABLES
from rollvault.sources.store import TableFiles, open_store, retrying


@retrying
def encrypt_sign_in_log(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Publish deduplicated sign-in attempts as ``sign_in_archive``, with username and password encrypted.

    Returns each archived attempt with its two ciphertexts and their lengths.
    """
    store = open_store(spark, data_dir, store_dir)
    credential_columns = ("username", "password")
    # Encrypt before deduplicating to keep plaintext credentials out of the shuffle files.
    attempts = protection.encrypt_columns(
        store["sign_ins"], key, *credential_columns
    ).dropDuplicates(["attempt_id"])
    lengths = {
        f"{name}_bytes": F.length(name + ENCRYPTED_SUFFIX)
        for name in credential_columns
    }
    return (
        store.save("sign_in_archive", attempts).drop("client_addr").withColumns(lengths)
    )


def decrypt_student_phones(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Decrypt each student's phone number and id copy. Values that ``key`` cannot decrypt are null."""
    phone = key.decrypt("phone_encrypted")
    id_copy = key.decrypt_integer(protection.ENCRYPTED_ID_COLUMN)
    students = open_store(spark, data_dir, store_dir)["student"]
    return students.select(
        "student_id", "full_name", phone.alias("phone"), id_copy.alias("id_copy")
    )


@retrying
def rotate_encryption_key(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    new_key: Key = ENVIRONMENT_NEW_KEY,
) -> DataFrame:
    """Re-encrypt every protected column in the store with ``new_key``, publishing all tables atomically.

    This includes the command journal, quarantine tables and archives, so no published data still needs the
    old key. Returns, for each value in the record tables, whether it was rotated. Until one of the tables
    changes, a rerun only returns the same report.
    """
    store = open_store(spark, data_dir, store_dir)
    progress_key = "key_rotation"
    protected = {
        name: store.files(name)
        for name in store
        if ENCRYPTED_SUFFIX in store.files(name).schema
    }
    fingerprints = [key.fingerprint(), new_key.fingerprint()]
    last_rotation = store.progress.get(progress_key, {})
    rotated_files = {
        name: TableFiles(**files)
        for name, files in last_rotation.get("written", {}).items()
    }
    if last_rotation.get("keys") != fingerprints or _paths(rotated_files) != _paths(
        protected
    ):
        # Each value's rotation outcome is stored in an extra column that the published schemas omit.
        reencrypted = {
            name: protection.reencrypt(store[name], key, new_key) for name in protected
        }
        writes = [
            partial(
                store.stage, progress_key, df, store.new_path(name), store.layout(name)
            )
            for name, df in reencrypted.items()
        ]
        rotated_files = dict(
            zip(reencrypted, run_concurrently(spark, writes), strict=True)
        )
        tables = {
            name: replace(files, paths=rotated_files[name].paths, base_path=None)
            for name, files in protected.items()
        }
        file_metadata = {name: asdict(files) for name, files in rotated_files.items()}
        store.publish(
            tables,
            progress={progress_key: {"keys": fingerprints, "written": file_metadata}},
        )
    records = {
        name: store.read(rotated_files[name])
        for name in RECORD_TABLES
        if name in rotated_files
    }
    return protection.build_rotation_report(records)


def _paths(tables: Mapping[str, TableFiles]) -> dict[str, list[str]]:
    return {name: files.paths for name, files in tables.items()}


def audit_ciphertexts(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
) -> DataFrame:
    """Find values that cannot be decrypted, and id copies that are missing or incorrect."""
    return protection.audit_ciphertexts(open_store(spark, data_dir, store_dir), key)


@retrying
def security_control_suite(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    *,
    key: Key = ENVIRONMENT_KEY,
    min_rows: int = MIN_GROUP_SIZE,
) -> DataFrame:
    """Verify role-based access control, suppression, read and write clearance, and encryption at rest.

    Every account, student, course and encrypted value is checked. Publishes ``control_report``, with the cases
    and violations of each check.
    """
    store = open_store(spark, data_dir, store_dir)
    return store.save("control_report", controls.verify_controls(store, key, min_rows))
