"""Row imports for any record table, with id assignment, defaults, encryption and constraint validation."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FractionalType

from rollvault.functions.checks import any_of
from rollvault.functions.crypto import GRADE_TYPE, Key
from rollvault.operators.joins import flag_matches
from rollvault.operators.ordering import NumberedRows, number_rows
from rollvault.plans.integrity import DUPLICATE_KEY, LOADED, validate_rows
from rollvault.policy import PENDING
from rollvault.sources.schemas import ENCRYPTED_SUFFIX, RECORD_TABLES, Tables

# Caller-supplied line number column that defines the order of the input rows.
LINE = "line"


def _get_defaults(table_name: str, now: datetime) -> dict[str, Column]:
    timestamp = F.lit(now.isoformat()).cast("timestamp_ntz")
    defaults_by_table = {
        "enrollment": {"enroll_date": timestamp},
        "ta_course": {"assign_date": timestamp},
        "grades": {"date_entered": timestamp, "is_published": F.lit(False)},
        "attendance": {"date_recorded": timestamp},
        "role_requests": {"request_date": timestamp, "status": F.lit(PENDING)},
    }
    return defaults_by_table.get(table_name, {})


def _build_encrypted_columns(
    table_name: str, plaintext_columns: list[str], key: Key
) -> dict[str, Column]:
    """Build the table's encrypted columns that can be derived from ``plaintext_columns``."""
    sources = {column + ENCRYPTED_SUFFIX: F.col(column) for column in plaintext_columns}
    encrypted_columns = RECORD_TABLES[table_name].encrypted_columns
    return {
        column: key.encrypt(plaintext)
        for column, plaintext in sources.items()
        if column in encrypted_columns
    }


def _cast_to_schema(table_name: str, df: DataFrame) -> DataFrame:
    """Cast columns to their declared types, flagging rows with a failed or truncating cast as ``unconvertible``.

    A strict cast would fail the job and leak the value, which may be a grade, in the error message.
    Truncating a fraction would turn the id 2.9 into another record's id.
    """
    types = {field.name: field.data_type for field in RECORD_TABLES[table_name].fields}
    types["grade_value"] = GRADE_TYPE
    casts = {
        column: F.col(column).try_cast(types[column])
        for column in df.columns
        if column in types
    }
    cast_failures = [
        F.col(column).isNotNull() & value.isNull() for column, value in casts.items()
    ]
    fractional = [
        field.name for field in df.schema if isinstance(field.dataType, FractionalType)
    ]
    truncations = [
        F.col(column) != casts[column]
        for column in fractional
        if types.get(column) in ("int", "bigint")
    ]
    return df.withColumns(
        casts
        | {"unconvertible": any_of([*cast_failures, *truncations]).eqNullSafe(True)}
    )


def build_import_records(
    tables: Tables,
    table_name: str,
    df: DataFrame,
    key: Key,
    last_id: int,
    now: datetime,
) -> NumberedRows:
    """Return each input row's ``line``, ``outcome`` and resulting record. Only loaded rows are assigned an id.

    ``df`` has a unique ``line`` and any of the table's columns except its id. Encrypted columns are supplied
    as plaintext, without their suffix, e.g. ``phone``. Missing columns take their default, or null.
    A value that cannot be cast to its column's type is a ``bad_value``.
    """
    table = RECORD_TABLES[table_name]
    allowed_columns = {
        LINE,
        *(field.name.removesuffix(ENCRYPTED_SUFFIX) for field in table.fields),
    }
    if unexpected_columns := set(df.columns) - (allowed_columns - {table.id_column}):
        raise ValueError(
            f"rows for {table_name} cannot have the columns {sorted(unexpected_columns)}"
        )
    defaults = {
        column: value
        for column, value in _get_defaults(table_name, now).items()
        if column not in df.columns
    }
    staged = _cast_to_schema(table_name, df).withColumns(
        defaults | _build_encrypted_columns(table_name, df.columns, key)
    )
    # Use line numbers as temporary ids during validation.
    staged = staged.withColumn(table.id_column, F.col(LINE))
    validated = validate_rows(
        table_name,
        table.conform(staged, "unconvertible"),
        tables,
        F.col("unconvertible"),
    )
    validated = validated.withColumnRenamed(table.id_column, LINE)
    is_loaded = F.col("outcome") == LOADED
    if table.unique_pair:
        outcome = F.when(is_loaded & F.col("stored"), DUPLICATE_KEY).otherwise(
            F.col("outcome")
        )
        validated = flag_matches(
            validated, tables[table_name], table.unique_pair, "stored"
        )
        validated = validated.withColumn("outcome", outcome)

    records, new_last_id = number_rows(
        validated, [LINE], table.id_column, after=last_id, where=is_loaded
    )
    records = records.withColumns(
        _build_encrypted_columns(table_name, [table.id_column], key)
    )
    return NumberedRows(
        records.select(LINE, "outcome", *(field.name for field in table.fields)),
        new_last_id,
    )
