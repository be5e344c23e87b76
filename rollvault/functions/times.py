"""Truncation and formatting of ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate_to_day(timestamp_col: str) -> Column:
    """Return the date part of the timestamp."""
    return F.col(timestamp_col).cast("date")


def truncate_to_week(timestamp_col: str) -> Column:
    """Return the Monday that starts the timestamp's week."""
    day = truncate_to_day(timestamp_col)
    return F.date_sub(day, F.weekday(day))


def format_http_date(timestamp_col: str) -> Column:
    """Format a timestamp as the HTTP date shown in the portal, e.g. ``Mon, 03 Feb 2025 14:05:00 GMT``.

    ``date_format`` converts through the session time zone and would shift times that fall into a
    daylight-saving gap, so it is used only for the date part.
    """
    time_part = F.substring(F.col(timestamp_col).cast("string"), 12, 8)
    return F.concat(
        F.date_format(truncate_to_day(timestamp_col), "EEE, dd MMM yyyy "),
        time_part,
        F.lit(" GMT"),
    )
