"""Column-level encryption, ciphertext auditing and key rotation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_match
from rollvault.functions.crypto import Key
from rollvault.operators.joins import union_all
from rollvault.plans.integrity import row_identifier_columns
from rollvault.sources.schemas import ENCRYPTED_SUFFIX, RECORD_TABLES, Tables

ENCRYPTED_ID_COLUMN = "student_id_encrypted"
VALUE_KEY = ["table_name", "column_name", "row_id"]


def encrypt_columns(df: DataFrame, key: Key, *columns: str) -> DataFrame:
    """Encrypt each of ``columns`` into ``<column>_encrypted`` and drop the plaintext column."""
    encrypted_columns = {
        name + ENCRYPTED_SUFFIX: key.encrypt(F.col(name)) for name in columns
    }
    return df.withColumns(encrypted_columns).drop(*columns)


def get_stored_ciphertexts(tables: Tables) -> DataFrame:
    """Unpivot the record tables to one row per encrypted ``value``, including nulls, with its ``student_id``."""
    return union_all(
        tables[name]
        .select(*row_identifier_columns(name), "student_id", *table.encrypted_columns)
        .unpivot(
            ["table_name", "row_id", "student_id"],
            table.encrypted_columns,
            "column_name",
            "value",
        )
        for name, table in RECORD_TABLES.items()
        if table.encrypted_columns
    )


def audit_ciphertexts(tables: Tables, key: Key) -> DataFrame:
    """Report values that fail to decrypt, and encrypted ids that are missing or differ from ``student_id``."""
    is_id_column = F.col("column_name") == ENCRYPTED_ID_COLUMN
    ciphertext = F.col("value")
    plaintext = F.col("plain")
    finding = first_match(
        {
            "missing_copy": is_id_column & ciphertext.isNull(),
            "unreadable": ciphertext.isNotNull() & plaintext.isNull(),
            "id_mismatch": is_id_column
            & (plaintext != F.col("student_id").cast("string")),
        }
    )
    # The generator blocks predicate pushdown, so each value is decrypted once rather than once per condition.
    decrypted_df = get_stored_ciphertexts(tables).withColumn(
        "plain", F.explode(F.array(key.decrypt("value")))
    )
    return decrypted_df.select(*VALUE_KEY, finding.alias("finding")).where(
        F.col("finding").isNotNull()
    )


def reencrypt(df: DataFrame, old_key: Key, new_key: Key) -> DataFrame:
    """Re-encrypt all encrypted columns with ``new_key`` and add a ``rotated`` struct of per-column flags.

    Values that ``old_key`` cannot decrypt are left unchanged, so a rerun does not double-encrypt them.
    """
    encrypted_columns = [name for name in df.columns if name.endswith(ENCRYPTED_SUFFIX)]
    rotated_df = df.withColumns(
        {
            f"new_{name}": new_key.encrypt(old_key.decrypt(name))
            for name in encrypted_columns
        }
    )
    flags = F.struct(
        *(F.col(f"new_{name}").isNotNull().alias(name) for name in encrypted_columns)
    ).alias("rotated")
    ciphertexts = {name: F.coalesce(f"new_{name}", name) for name in encrypted_columns}
    return rotated_df.withColumns(ciphertexts).select(*df.columns, flags)


def build_rotation_report(reencrypted: Tables) -> DataFrame:
    """Report the outcome (``rotated`` or ``unreadable``) and current ciphertext of each non-null value."""

    def build_table_report(name: str) -> DataFrame:
        column_reports = [
            F.struct(
                F.lit(column).alias("column_name"),
                F.when(F.col("rotated")[column], "rotated")
                .otherwise("unreadable")
                .alias("outcome"),
                F.col(column).alias("new_value"),
            )
            for column in RECORD_TABLES[name].encrypted_columns
        ]
        return reencrypted[name].select(
            *row_identifier_columns(name), F.inline(F.array(*column_reports))
        )

    report = union_all(map(build_table_report, reencrypted)).dropna(subset="new_value")
    return report.select(*VALUE_KEY, "outcome", "new_value")
