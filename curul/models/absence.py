"""Forecast how often each person will miss attendance checks."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    covar_pop,
    least,
    lit,
    month,
    try_divide,
    when,
)

from curul.models.evaluation import TRAINING_ENDS, publish_with_quality
from curul.plans.plenary.roll_calls import ATTENDANCE, get_current_marks
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

MIN_PAST_CHECKS = 10
MIN_FUTURE_CHECKS = 5


def absence_forecast(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    training_ends: str = TRAINING_ENDS,
) -> DataFrame:
    """Forecast each person's absence rate as their past rate, shrunk towards the overall rate (empirical Bayes)."""
    is_past = col("held_at") < lit(training_ends).cast("timestamp_ntz")
    is_absent = col("resultado") == "AUS"
    is_odd_month = month("held_at") % 2 == 1
    periods = {
        "past": is_past,
        "future": ~is_past,
        "odd": is_past & is_odd_month,
        "even": is_past & ~is_odd_month,
    }
    attendance_counts = materialize(
        get_current_marks(RawData(spark, source), ATTENDANCE)
        .groupBy("person")
        .agg(
            *(
                count_if(in_period).alias(f"{name}_checks")
                for name, in_period in periods.items()
            ),
            *(
                count_if(in_period & is_absent).alias(f"{name}_absences")
                for name, in_period in periods.items()
            ),
        )
    )
    overall_rate, check_weight = _fit_prior(attendance_counts)
    history_weight = check_weight * col("past_checks")
    has_enough_checks = (col("past_checks") >= MIN_PAST_CHECKS) & (
        col("future_checks") >= MIN_FUTURE_CHECKS
    )
    forecast = attendance_counts.filter(has_enough_checks).select(
        "person",
        "past_checks",
        "future_checks",
        _absence_rate("future").alias("actual"),
        (
            (history_weight * _absence_rate("past") + overall_rate)
            / (history_weight + 1)
        ).alias("predicted"),
    )
    return publish_with_quality(
        "absence_forecast",
        forecast,
        partial(forecast_quality, baseline=overall_rate),
        target,
    )


def forecast_quality(forecast: DataFrame, baseline: float) -> DataFrame:
    """Return one row with the number of ``people`` and the mean squared errors of the forecast and the baseline."""
    return forecast.agg(
        count("*").alias("people"),
        avg((col("predicted") - col("actual")) ** 2).alias("squared_error"),
        avg((baseline - col("actual")) ** 2).alias("baseline_squared_error"),
    )


def _absence_rate(period: str) -> Column:
    return try_divide(f"{period}_absences", f"{period}_checks")


def _fit_prior(attendance_counts: DataFrame) -> tuple[float, float]:
    """Estimate the overall past absence rate and the weight of a single attendance check relative to that prior.

    The covariance of odd-month and even-month rates estimates between-person variance (``habit``). Their difference
    estimates within-person variance per check (``chance``), including streaks. The weight is ``habit / chance``.
    """
    has_enough_checks = least("odd_checks", "even_checks") >= MIN_PAST_CHECKS / 2
    odd_rate, even_rate = (
        when(has_enough_checks, _absence_rate(period)) for period in ("odd", "even")
    )
    effective_checks = try_divide(col("odd_checks") * col("even_checks"), "past_checks")
    stats = attendance_counts.agg(
        try_divide(F.sum("past_absences"), F.sum("past_checks")).alias("house_rate"),
        covar_pop(odd_rate, even_rate).alias("habit"),
        avg((odd_rate - even_rate) ** 2 * effective_checks).alias("chance"),
    ).first()
    check_weight = max(stats.habit, 0.0) / stats.chance if stats.chance else 1.0
    return stats.house_rate or 0.0, round(check_weight, 9)
