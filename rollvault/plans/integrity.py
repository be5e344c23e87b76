"""Data-quality checks for the schema's value, uniqueness and foreign key constraints."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import any_of, first_match
from rollvault.operators.joins import skew_join, union_all
from rollvault.sources.schemas import (
    FOREIGN_KEYS,
    RECORD_TABLES,
    TABLES,
    ForeignKey,
    Table,
    Tables,
)
from rollvault.sources.scratch import materialize

LOADED = "loaded"
BAD_VALUE, DUPLICATE_KEY, ORPHAN = REFUSALS = ("bad_value", "duplicate_key", "orphan")


def _violation_conditions(table: Table) -> dict[tuple[str, str], Column]:
    """Map each (column, rule) pair to the condition under which a row violates the rule."""
    conditions = {}
    for field in table.fields:
        value = F.col(field.name)
        if field.required:
            conditions[field.name, "not_null"] = value.isNull()
        if field.width:
            conditions[field.name, "too_long"] = F.length(value) > field.width
        if field.allowed:
            conditions[field.name, "not_allowed"] = ~value.isin(*field.allowed)
    return conditions


def row_identifier_columns(table_name: str) -> list[Column]:
    """Return the ``table_name`` and ``row_id`` columns that identify a row in a cross-table report."""
    return [
        F.lit(table_name).alias("table_name"),
        F.col(TABLES[table_name].id_column).alias("row_id"),
    ]


def find_rule_violations(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per record, column and violated value rule, using a single scan and no shuffle."""
    conditions = _violation_conditions(TABLES[table_name])
    findings = [
        F.when(
            is_violated,
            F.struct(
                F.lit(column).alias("column_name"), F.lit(rule).alias("rule_name")
            ),
        )
        for (column, rule), is_violated in conditions.items()
    ]
    invalid_rows = df.where(any_of(conditions.values()))
    return invalid_rows.select(
        *row_identifier_columns(table_name),
        F.inline(F.array_compact(F.array(*findings))),
    )


def find_duplicate_keys(table_name: str, df: DataFrame) -> DataFrame:
    """Return one row per duplicated value of the table's primary key or composite unique key."""
    table = TABLES[table_name]

    def count_duplicates(key_name: str, columns: Sequence[str]) -> DataFrame:
        counts = (
            df.groupBy(*columns)
            .agg(F.count("*").alias("row_count"))
            .where("row_count > 1")
        )
        labels = F.lit(table_name).alias("table_name"), F.lit(key_name).alias(
            "key_name"
        )
        return counts.select(
            *labels, F.concat_ws(",", *columns).alias("key_value"), "row_count"
        )

    unique_keys = {"id": [table.id_column], "pair": table.unique_pair}
    return union_all(
        count_duplicates(key_name, columns)
        for key_name, columns in unique_keys.items()
        if columns
    )


def _select_parent_ids(tables: Tables, fk: ForeignKey) -> DataFrame:
    return tables[fk.parent].select(F.col(TABLES[fk.parent].id_column).alias(fk.column))


def find_orphan_records(tables: Tables, fk: ForeignKey) -> DataFrame:
    """Return one row per record whose non-null foreign key has no match in the parent table."""
    children = tables[fk.child].where(F.col(fk.column).isNotNull())
    return children.join(_select_parent_ids(tables, fk), fk.column, "left_anti").select(
        *row_identifier_columns(fk.child),
        F.lit(fk.column).alias("column_name"),
        F.lit(fk.parent).alias("parent_table"),
        F.col(fk.column).alias("missing_id"),
    )


def get_load_order() -> list[list[str]]:
    """Topologically sort the record tables into tiers, with each table's parents in earlier tiers."""
    tiers, remaining = [], list(RECORD_TABLES)
    while remaining:
        blocked = {fk.child for fk in FOREIGN_KEYS if fk.parent in remaining}
        tiers.append(
            [table_name for table_name in remaining if table_name not in blocked]
        )
        remaining = [table_name for table_name in remaining if table_name in blocked]
    return tiers


def _find_unmatched_foreign_keys(
    table_name: str, df: DataFrame, loaded_tables: Tables
) -> dict[str, DataFrame]:
    """Map each foreign key column to its values that have no match in the parent table.

    Only distinct ids are joined to the parent tables. Few are unmatched, so full rows need not be shuffled.
    """
    foreign_keys = [fk for fk in FOREIGN_KEYS if fk.child == table_name]
    if not foreign_keys:
        return {}
    referenced_ids = (
        df.unpivot([], [fk.column for fk in foreign_keys], "column_name", "id")
        .dropna()
        .distinct()
    )
    parent_ids = union_all(
        _select_parent_ids(loaded_tables, fk)
        .toDF("id")
        .withColumn("column_name", F.lit(fk.column))
        for fk in foreign_keys
    )
    unmatched_ids = materialize(
        referenced_ids.join(parent_ids, ["column_name", "id"], "left_anti")
    )
    return {
        fk.column: unmatched_ids.where(F.col("column_name") == fk.column).select("id")
        for fk in foreign_keys
    }


def validate_rows(
    table_name: str, df: DataFrame, loaded_tables: Tables, *extra_violations: Column
) -> DataFrame:
    """Add each row's load ``outcome``. Parents must be in ``loaded_tables``, so rejections cascade to children.

    ``extra_violations`` are additional conditions that mark a row as ``bad_value``.
    """
    table, columns = TABLES[table_name], df.columns
    unmatched_keys = _find_unmatched_foreign_keys(table_name, df, loaded_tables)
    is_duplicate = F.lit(False)
    if table.unique_pair:
        key_counts = df.groupBy(*table.unique_pair).agg(
            F.min(table.id_column).alias("first_id"), F.count("*").alias("copies")
        )
        df = skew_join(df, key_counts.where("copies > 1"), table.unique_pair)
        is_duplicate = F.col(table.id_column) > F.col("first_id")
    for column, ids in unmatched_keys.items():
        df = df.join(
            ids.toDF(column).withColumn(f"{column}_unknown", F.lit(True)),
            column,
            "left",
        )
    is_orphan = any_of(F.col(f"{column}_unknown") for column in unmatched_keys)
    has_bad_value = any_of([*_violation_conditions(table).values(), *extra_violations])
    cases = {BAD_VALUE: has_bad_value, DUPLICATE_KEY: is_duplicate, ORPHAN: is_orphan}
    return df.select(*columns, first_match(cases, otherwise=LOADED).alias("outcome"))
