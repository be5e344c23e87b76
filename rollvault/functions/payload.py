"""Strict parsing of JSON request bodies: ``"7"``, ``7.0`` and ``true`` are not coerced to integers.

Fields are first parsed as variants, which preserve their JSON type. Each ``as_*`` function then returns the
value if it has the expected type, and null otherwise.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollvault.functions.text import cast_if_matches

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_SENTINEL_FIELD = "_end_of_body"


def with_json_object(
    df: DataFrame, output_col: str, body: Column, fields: Iterable[str]
) -> DataFrame:
    """Add a struct of top-level ``fields`` as variants, or null unless ``body`` is exactly one JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the body is parsed as the first
    of two array elements. The second is a sentinel holding the body's hash, so the body cannot spoof it.
    """
    checksum = F.xxhash64(body)
    wrapped_json = F.concat(
        F.lit("["),
        body,
        F.lit(f',{{"{_SENTINEL_FIELD}":'),
        checksum.cast("string"),
        F.lit("}]"),
    )
    fields_ddl = ", ".join(
        [*(f"`{field}` variant" for field in fields), f"{_SENTINEL_FIELD} bigint"]
    )
    elements = F.col(output_col)
    is_single_object = (F.size(elements) == 2) & (
        F.get(elements, 1)[_SENTINEL_FIELD] == checksum
    )
    parsed_df = df.withColumn(
        output_col,
        F.from_json(wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS),
    )
    return parsed_df.withColumn(
        output_col, F.when(is_single_object, F.get(elements, 0))
    )


def is_absent(value: Column) -> Column:
    """Check whether the field is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_number(value: Column) -> Column:
    """Check whether the field is a JSON number of any size."""
    return F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")


def _has_variant_type(value: Column, data_type: str) -> Column:
    return F.schema_of_variant(value) == data_type


def _cast_literal(value: Column, data_type: str) -> Column:
    """Cast a number or boolean via its JSON string, which is several times faster than a variant cast."""
    return F.to_json(value).try_cast(data_type)


def as_integer(value: Column) -> Column:
    """Extract a 64-bit integer from a JSON number with no fraction or exponent."""
    return F.when(_has_variant_type(value, "BIGINT"), _cast_literal(value, "bigint"))


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean."""
    return F.when(_has_variant_type(value, "BOOLEAN"), _cast_literal(value, "boolean"))


def as_text(value: Column) -> Column:
    """Extract a JSON string without normalizing it."""
    return F.when(_has_variant_type(value, "STRING"), value.cast("string"))


def as_date(value: Column) -> Column:
    """Parse a JSON string as a valid date in strict ``YYYY-MM-DD`` format."""
    return cast_if_matches(as_text(value), "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}", "date")


def as_decimal(value: Column, body: Column, field: str, data_type: str) -> Column:
    """Cast a JSON number to ``data_type``, rounding half away from zero. Return null on overflow.

    Variants store numbers with an exponent or more than 38 digits as doubles, which may round differently
    from the original digits. These rare values are reparsed from the body.
    """
    needs_reparse = _has_variant_type(value, "DOUBLE") & F.abs(
        value.try_cast("double")
    ).between(1e-38, 1e38)
    reparsed = F.from_json(body, f"`{field}` {data_type}", _STRICT_JSON_OPTIONS)[field]
    return F.when(needs_reparse, reparsed).when(
        is_number(value), _cast_literal(value, data_type)
    )
