"""Helpers for referencing columns."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnLike = Column | str


def as_column(column: ColumnLike) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted_column(name: str) -> Column:
    """Reference a column by its exact name, escaping the dots and backticks that sheet headers may contain."""
    return col("`" + name.replace("`", "``") + "`")
