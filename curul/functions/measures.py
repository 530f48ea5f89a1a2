"""Aggregates and ratios shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, try_divide, when

from curul.functions.columns import ColumnLike


def percentage(numerator: ColumnLike, denominator: ColumnLike) -> Column:
    """Return ``numerator / denominator * 100``, or null if either is null or the denominator is 0."""
    return try_divide(numerator, denominator) * 100.0


def any_row(condition: Column) -> Column:
    """Aggregate function: return 1 if any row in the group satisfies the condition, otherwise 0."""
    return F.max(when(condition, 1).otherwise(0))


def last_row(*order_cols: ColumnLike) -> Column:
    """Aggregate function: return a struct of ``order_cols`` from the row that sorts last by them. Nulls sort first.

    Unlike a ranking window, this uses partial aggregation before the shuffle, so it scales to groups of any size.
    """
    return F.max(struct(*order_cols))


def null_to_zero(value: ColumnLike) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))
