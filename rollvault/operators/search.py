"""Literal substring search over the columns of a displayed table."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollvault.functions.checks import any_of


def search_rows(
    df: DataFrame, columns: Sequence[str], search_terms: Iterable[str]
) -> DataFrame:
    """Return each row once per ``search_text`` found in any of its ``columns``, ignoring case.

    Matches never span columns, nulls are treated as empty strings, and an empty term matches every row. All
    terms are evaluated in a single scan without a shuffle.
    """
    normalized_cols = {
        f"_{name}": F.lower(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in columns
    }
    matches = [
        F.when(
            any_of(
                F.col(name).contains(F.lower(F.lit(term))) for name in normalized_cols
            ),
            term,
        )
        for term in dict.fromkeys(search_terms)
    ]
    search_text = F.explode(F.array(*matches).cast("array<string>")).alias(
        "search_text"
    )
    return (
        df.withColumns(normalized_cols)
        .select(search_text, *df.columns)
        .where(F.col("search_text").isNotNull())
    )
