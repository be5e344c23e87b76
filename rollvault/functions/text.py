"""Normalization and parsing of user-entered text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character with the Unicode White_Space property. Spark's built-in trim removes only U+0020.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def blank_as_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def normalize_text(text: Column | str) -> Column:
    """Normalize text for comparison: trim, lowercase and convert blanks to null."""
    return blank_as_null(F.lower(trim_whitespace(text)))


def cast_if_matches(text: Column | str, pattern: str, data_type: str) -> Column:
    """Cast text that fully matches ``pattern``, returning null otherwise."""
    return F.regexp_extract(text, rf"\A(?:{pattern})\z", 0).try_cast(data_type)


def parse_id(text: Column | str) -> Column:
    """Parse a user-entered id of 1 to 18 ASCII digits, returning null for any other input."""
    return cast_if_matches(text, "[0-9]{1,18}", "bigint")
