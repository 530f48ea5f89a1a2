"""Attendance, absence and early-departure reports based on the current roll-call marks."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnull,
    last,
    month,
    struct,
    trunc,
    when,
    year,
)

from curul.functions.measures import last_row, percentage
from curul.functions.moments import extract_date, format_month, format_time
from curul.operators.sequences import find_runs
from curul.plans.plenary.roll_calls import (
    ATTENDANCE,
    LEAVE_CODES,
    get_current_marks,
    is_ballot,
    is_attendance_check,
    is_vote,
)
from curul.sources.raw import RawData


def attendance_trend(spark: SparkSession, source: str, months: int = 12) -> DataFrame:
    """Compute each person's monthly attendance, with a rolling percentage over ``months`` calendar months."""
    monthly_df = (
        get_current_marks(RawData(spark, source), ATTENDANCE)
        .groupBy("person", trunc(extract_date("held_at"), "month").alias("month"))
        .agg(
            count("*").alias("checks"),
            count_if(col("resultado") == "PRE").alias("present"),
        )
    )
    month_index = year("month") * 12 + month("month")
    rolling_window = (
        Window.partitionBy("person").orderBy(month_index).rangeBetween(1 - months, 0)
    )
    rolling_pct = percentage(
        F.sum("present").over(rolling_window), F.sum("checks").over(rolling_window)
    )
    return monthly_df.withColumn("rolling_percentage", rolling_pct).withColumn(
        "month", format_month("month")
    )


def absence_streaks(spark: SparkSession, source: str, min_checks: int = 3) -> DataFrame:
    """Find streaks of consecutive missed attendance checks. Any other mark, including leave, ends a streak."""
    marks_df = get_current_marks(RawData(spark, source), ATTENDANCE)
    streaks_df = find_runs(
        marks_df,
        "person",
        col("resultado").eqNullSafe("AUS"),
        order="held_at",
        period=extract_date("held_at"),
    )
    return streaks_df.filter(col("value") & (col("length") >= min_checks)).select(
        "person",
        col("first").alias("started"),
        col("last").alias("ended"),
        col("length").alias("checks"),
        col("periods").alias("days"),
        isnull("next_first").alias("ongoing"),
    )


def early_leavers(spark: SparkSession, source: str) -> DataFrame:
    """Count the days on which each person was present at their first roll call and absent from their last."""
    order_cols = ("held_at", "tipo", "resultado")
    daily_df = (
        get_current_marks(RawData(spark, source))
        .groupBy("person", "day")
        .agg(
            F.min(struct(*order_cols)).alias("first"),
            last_row(*order_cols).alias("last"),
            count("*").alias("marks"),
        )
    )
    left_early = col("last.resultado") == "AUS"
    return (
        daily_df.filter((col("marks") > 1) & (col("first.resultado") == "PRE"))
        .groupBy("person")
        .agg(
            count("*").alias("days_attended"),
            count_if(left_early).alias("days_left_early"),
            percentage(count_if(left_early), count("*")).alias("left_percentage"),
            F.max(when(left_early, col("day"))).alias("last_left"),
        )
    )


def voted_while_absent(spark: SparkSession, source: str) -> DataFrame:
    """Find ballots cast by people marked absent or on leave at the preceding attendance check on the same day."""
    marks_df = get_current_marks(RawData(spark, source)).filter(
        is_attendance_check() | is_vote()
    )
    # Window partition size is bounded: a person has at most one current mark per second and roll-call type.
    daily_window = Window.partitionBy("person", "day").orderBy("held_at", is_vote())
    running_window = daily_window.rowsBetween(Window.unboundedPreceding, 0)
    latest_check = last(
        when(is_attendance_check(), struct("held_at", "resultado")), ignorenulls=True
    ).over(running_window)
    return (
        marks_df.withColumn("check", latest_check)
        .filter(is_ballot() & col("check.resultado").isin("AUS", *LEAVE_CODES))
        .select(
            "person",
            col("day").cast("string").alias("fecha"),
            format_time("held_at").alias("vote_time"),
            col("resultado").alias("vote"),
            format_time("check.held_at").alias("check_time"),
            col("check.resultado").alias("check_result"),
        )
    )
