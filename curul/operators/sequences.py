"""Operators on ordered per-key sequences that avoid sorting a key's full history in a single task.

``period`` is an expression, such as the day, that is non-decreasing in the sort order. Rows are sorted within each
(key, period) partition, and only per-period summaries are combined across a key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lag, lead, max_by, struct, when

from curul.functions.columns import ColumnLike, as_column
from curul.functions.measures import null_to_zero


def find_runs(
    df: DataFrame, key: str, value: ColumnLike, order: ColumnLike, period: ColumnLike
) -> DataFrame:
    """Return one row per maximal run of consecutive equal values per key. ``order`` must be unique within a key.

    Output columns: the key, ``value``, ``first`` and ``last`` (the run's first and last ``order`` values), ``length``,
    ``periods`` (the number spanned), and ``next_value`` and ``next_first`` from the next run (null for the last run).
    """
    rows = df.select(
        key,
        as_column(period).alias("period"),
        as_column(value).alias("value"),
        as_column(order).alias("first"),
    )
    return _merge_partial_runs(_find_runs_within_periods(rows, key), key)


def _find_runs_within_periods(df: DataFrame, key: str) -> DataFrame:
    period_window = Window.partitionBy(key, "period").orderBy("first")
    full_period_window = period_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    run_starts = df.withColumns(
        {
            "place": F.row_number().over(period_window).cast("bigint"),
            "repeats": lag("value").over(period_window).eqNullSafe(col("value")),
            "before": lag("first").over(period_window),
            "period_rows": count("*").over(full_period_window),
            "period_last": F.max("first").over(full_period_window),
        }
    ).filter((col("place") == 1) | ~col("repeats"))
    return run_starts.select(
        key,
        "period",
        "value",
        "first",
        coalesce(lead("before").over(period_window), "period_last").alias("last"),
        (
            coalesce(lead("place").over(period_window), col("period_rows") + 1)
            - col("place")
        ).alias("length"),
        (col("place") == 1).alias("opens_period"),
        lead(struct("value", "first")).over(period_window).alias("following"),
    )


def _merge_partial_runs(partial_runs: DataFrame, key: str) -> DataFrame:
    # Only the first and last run of a period can cross a period boundary. These, at most two per period, share the
    # partition where ``lane`` is null. Interior runs are already complete and stay partitioned by period.
    is_boundary = col("opens_period") | col("following").isNull()
    window = Window.partitionBy(key, "lane").orderBy("first")
    is_continuation = col("opens_period") & lag("value").over(window).eqNullSafe(
        col("value")
    )
    next_run = coalesce("following", lead(struct("value", "first")).over(window))
    return (
        partial_runs.withColumn("lane", when(~is_boundary, col("period")))
        .withColumns({"breaks": (~is_continuation).cast("int"), "following": next_run})
        .withColumn(
            "run",
            F.sum("breaks").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy(key, "lane", "run", "value")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("length").alias("length"),
            count("*").alias("periods"),
            max_by("following.value", "last").alias("next_value"),
            max_by("following.first", "last").alias("next_first"),
        )
        .drop("lane", "run")
    )


def with_row_number(
    df: DataFrame, key: str, order: ColumnLike, period: ColumnLike, output_col: str
) -> DataFrame:
    """Add a 1-based row number per key: the row count of earlier periods plus the row number within the period.

    The input is scanned twice, so pass a materialized DataFrame.
    """
    rows = df.withColumn("_period", as_column(period))
    offset_window = (
        Window.partitionBy(key)
        .orderBy("_period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        rows.groupBy(key, "_period")
        .count()
        .select(key, "_period", F.sum("count").over(offset_window).alias("_offset"))
    )
    row_number = F.row_number().over(Window.partitionBy(key, "_period").orderBy(order))
    return (
        rows.join(offsets, [key, "_period"])
        .withColumn(output_col, null_to_zero("_offset") + row_number)
        .drop("_period", "_offset")
    )


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    slack: Column | None = None
) -> DataFrame:
    """Merge each key's intervals (``start`` to ``end``) that overlap, touch or are at most ``slack`` apart.

    Each key's intervals are sorted in a single task, so pre-aggregate them to a count bounded by the date range,
    such as one interval per start date.
    """
    window = Window.partitionBy(*keys).orderBy("start", "end")
    max_prior_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    has_gap = col("start") > (max_prior_end if slack is None else max_prior_end + slack)
    return (
        intervals.withColumn("_detached", when(has_gap, 1).otherwise(0))
        .withColumn("_span", F.sum("_detached").over(window))
        .groupBy(*keys, "_span")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), *aggregates)
        .drop("_span")
    )


def top_n_per_key(
    df: DataFrame, key: str, order: Sequence[ColumnLike], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ranked in ``place``. Spark applies the limit per task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(*order))
    return df.withColumn("place", row_number).filter(col("place") <= n)
