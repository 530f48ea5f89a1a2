"""Helpers for extracting parts of a ``timestamp_ntz`` column.

These avoid ``date_format`` and ``unix_micros``, which interpret the value in the session time zone and so shift times
that fall in a daylight saving time gap.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, timestamp_seconds

from curul.functions.columns import ColumnLike, as_column

_SECONDS_IN_2000_YEARS = 730_485 * 24 * 60 * 60


def extract_date(timestamp: ColumnLike) -> Column:
    """Extract the date from a timestamp."""
    return as_column(timestamp).cast("date")


def format_month(timestamp: ColumnLike) -> Column:
    """Format the month as ``yyyy-MM``."""
    return substring(extract_date(timestamp).cast("string"), 1, 7)


def format_time(timestamp: ColumnLike) -> Column:
    """Format the time of day as ``HH:mm:ss``."""
    return substring(as_column(timestamp).cast("string"), 12, 8)


def event_time(timestamp: ColumnLike) -> Column:
    """Convert a ``timestamp_ntz`` to an event time for watermarking.

    The result is shifted forward by 2,000 years because the watermark starts at 1970 and would drop older events.
    """
    since_epoch = as_column(timestamp) - lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_seconds(since_epoch.cast("decimal(18,6)") + _SECONDS_IN_2000_YEARS)
