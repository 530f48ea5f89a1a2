"""Strict parsers for string columns. Each returns null for invalid input instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, replace, substring, trim, when

from curul.functions.columns import ColumnLike, as_column

MONEY_TYPE = "decimal(12,2)"

_DATE_PATTERN = r"(?!0000)\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def full_match_or_null(text: ColumnLike, pattern: str) -> Column:
    """Return the text if it fully matches the pattern, otherwise null."""
    return when(as_column(text).rlike(rf"\A(?:{pattern})\z"), as_column(text))


def parse_date(text: ColumnLike) -> Column:
    """Parse a valid calendar date in strict ``yyyy-MM-dd`` format, from year 0001 onwards."""
    return full_match_or_null(text, _DATE_PATTERN).try_cast("date")


def parse_time(text: ColumnLike) -> Column:
    """Validate a time in strict ``HH:mm:ss`` format. The result is still a string, which sorts chronologically."""
    return full_match_or_null(text, _TIME_PATTERN)


def parse_timestamp(date: ColumnLike, time: ColumnLike) -> Column:
    """Combine valid date and time strings into a ``timestamp_ntz``."""
    return full_match_or_null(
        concat(date, lit(" "), time), f"{_DATE_PATTERN} {_TIME_PATTERN}"
    ).try_cast("timestamp_ntz")


def parse_month(text: ColumnLike) -> Column:
    """Extract ``yyyy-MM`` from a valid date string."""
    return when(parse_date(text).isNotNull(), substring(text, 1, 7))


def parse_number(text: ColumnLike) -> Column:
    """Parse an identity or district number of 1 to 18 digits as a bigint, dropping leading zeros."""
    return full_match_or_null(text, r"\d{1,18}").try_cast("bigint")


def parse_integer(text: ColumnLike, width: str = "int") -> Column:
    """Parse digits with an optional minus sign as the integer type ``width``. Return null on overflow."""
    return full_match_or_null(text, r"-?\d+").try_cast(width)


def parse_boolean(text: ColumnLike) -> Column:
    """Parse a spreadsheet ``TRUE`` or ``FALSE`` value."""
    return full_match_or_null(text, "TRUE|FALSE").try_cast("boolean")


def parse_uuid(text: ColumnLike) -> Column:
    """Validate a UUID case-insensitively and return it in lowercase."""
    return lower(
        full_match_or_null(text, r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}")
    )


def parse_money(text: ColumnLike) -> Column:
    """Parse an amount such as ``1,234.50`` to two decimal places. Registries use "No registra" and similar for zero."""
    cleaned = trim(replace(text, lit(","), lit("")))
    amount = full_match_or_null(cleaned, r"-?\d+(?:\.\d+)?").try_cast(MONEY_TYPE)
    return when(as_column(text).startswith("No"), lit(0).cast(MONEY_TYPE)).otherwise(
        amount
    )
