"""Compare two snapshots of a record table, which may be encrypted with different keys."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import first_match
from rollvault.functions.crypto import Key
from rollvault.operators.joins import union_all
from rollvault.sources.schemas import RECORD_TABLES, Tables

ADDED, REMOVED, CHANGED = CHANGE_KINDS = ("added", "removed", "changed")


def diff_records(
    table_name: str, old_df: DataFrame, new_df: DataFrame, old_key: Key, new_key: Key
) -> DataFrame:
    """Return ``table_name``, ``row_id``, ``change_kind`` and ``changed_columns`` for each record that differs.

    Values are compared with exact, null-safe equality. Ciphertexts are equal if their bytes match or their keys
    decrypt them to the same plaintext. Decryption happens after the join, so plaintext is never shuffled.
    """
    table = RECORD_TABLES[table_name]
    columns = [field.name for field in table.fields[1:]]
    before, after = F.col("before"), F.col("after")

    def has_changed(column: str) -> Column:
        is_equal = before[column].eqNullSafe(after[column])
        if column in table.encrypted_columns:
            is_equal |= (
                old_key.decrypt(before[column]) == new_key.decrypt(after[column])
            ).eqNullSafe(True)
        return ~is_equal

    def nest_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select(
            F.col(table.id_column).alias("row_id"),
            F.struct(*columns).alias(struct_name),
        )

    changed_columns = F.concat_ws(
        ",", *(F.when(has_changed(column), column) for column in columns)
    )
    change_conditions = {
        ADDED: before.isNull(),
        REMOVED: after.isNull(),
        CHANGED: F.col("changed_columns") != "",
    }
    return (
        nest_columns(old_df, "before")
        .join(nest_columns(new_df, "after"), "row_id", "full")
        .withColumn(
            "changed_columns",
            F.when(before.isNotNull() & after.isNotNull(), changed_columns),
        )
        .withColumns(
            {
                "table_name": F.lit(table_name),
                "change_kind": first_match(change_conditions),
            }
        )
        .where("change_kind IS NOT NULL")
        .select("table_name", "row_id", "change_kind", "changed_columns")
    )


def count_changes(old_tables: Tables, differences: DataFrame) -> DataFrame:
    """Count the added, removed, changed and unchanged (``equal``) records in each record table."""
    sizes = [
        old_tables[name].select(F.lit(name), F.count("*")).toDF("table_name", "size")
        for name in RECORD_TABLES
    ]
    counts = {kind: F.count_if(F.col("change_kind") == kind) for kind in CHANGE_KINDS}
    counts["equal"] = F.sum("size") - counts[REMOVED] - counts[CHANGED]
    by_table = union_all([differences, *sizes]).groupBy("table_name")
    return by_table.agg(*(count.alias(kind) for kind, count in counts.items()))
