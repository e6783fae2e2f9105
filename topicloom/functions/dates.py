"""Helpers for integer dates (``yyyymmdd``) and timestamps without a time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, concat_ws, dayname, lit, timestamp_seconds, when


def calendar_date(date_col: str = "data_date") -> Column:
    """Parse an eight-digit ``yyyymmdd`` integer as a date. Invalid values, such as 20251131 or 0, return null."""
    digits = col(date_col).cast("string")
    iso_date = concat_ws(
        "-", digits.substr(1, 4), digits.substr(5, 2), digits.substr(7, 2)
    )
    return when(col(date_col).between(10000101, 99991231), iso_date.try_cast("date"))


def weekday_name(date_col: str = "data_date") -> Column:
    """Return the weekday name (``Mon`` to ``Sun``), or null for an invalid date."""
    return dayname(calendar_date(date_col))


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal that is independent of the system and session time zones."""
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def utc_ntz_to_timestamp(timestamp_col: str) -> Column:
    """Convert a UTC ``timestamp_ntz`` column to the ``timestamp`` that watermarks require, in any session time zone."""
    since_epoch = col(timestamp_col) - timestamp_ntz_literal(datetime(1970, 1, 1))
    return timestamp_seconds(since_epoch.cast("decimal(18,6)"))
