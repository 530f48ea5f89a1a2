"""Dashboard metrics computed directly from the raw totals, without deduplicating rows or normalizing codes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, try_divide

from curul.functions.measures import null_to_zero
from curul.functions.parsing import parse_month
from curul.operators.joins import union_by_name
from curul.operators.sequences import top_n_per_key
from curul.plans.plenary.roll_calls import is_approved, is_attendance_check, is_vote
from curul.sources.raw import RawData
from curul.sources.scratch import materialize
from curul.sources.warehouse import Warehouse

MAX_GAUGE_ROWS = 100


def monthly_roll_calls(spark: SparkSession, source: str) -> DataFrame:
    """Count attendance checks and votes per month, limited to the earliest months that fit in a gauge panel."""
    totals = _count_roll_calls_by_month(spark, source).select("tipo", "month", "total")
    return top_n_per_key(totals, "tipo", ["month"], MAX_GAUGE_ROWS)


def monthly_vote_outcomes(spark: SparkSession, source: str) -> DataFrame:
    """Count approved and rejected votes per month; both are null for a month in which no outcome is known."""
    votes = _count_roll_calls_by_month(spark, source).filter(is_vote())
    return votes.select("month", col("total").alias("votes"), "approved", "rejected")


def president_vote_share(spark: SparkSession, source: str) -> DataFrame:
    """Return the number and percentage of votes chaired by each president."""
    votes = RawData(spark, source)["acta_resultado"].filter(is_vote())
    vote_counts = votes.groupBy(col("presidente").alias("president")).agg(
        count("*").alias("total")
    )
    return vote_counts.withColumn(
        "share", 100.0 * col("total") / votes.agg(count("*")).scalar()
    )


def group_absence_percentage(spark: SparkSession, source: str) -> DataFrame:
    """Compute each group's absence percentage from its summed totals. The panel shows null percentages as 0."""
    tallies = RawData(spark, source)["acta_grupo"].filter(is_attendance_check())
    absence = tallies.groupBy(col("grupo_parlamentario").alias("group_code")).agg(
        F.min("grupo_parlamentario_descripcion").alias("description"),
        (100.0 - try_divide(100.0 * F.sum("presentes"), F.sum("total"))).alias(
            "absence_percentage"
        ),
    )
    return absence.withColumn("shown_percentage", null_to_zero("absence_percentage"))


def dashboard_refresh(
    spark: SparkSession, source: str, target: str | None = None
) -> DataFrame:
    """Publish all panels atomically, each as a table of ``label`` and ``value``."""
    by_month = materialize(_count_roll_calls_by_month(spark, source))
    panels = {
        "attendance_by_month": by_month.filter(is_attendance_check()).select(
            "month", "total"
        ),
        "votes_by_month": by_month.filter(is_vote()).select("month", "total"),
        "approved_by_month": by_month.filter(is_vote()).select("month", "approved"),
        "rejected_by_month": by_month.filter(is_vote()).select("month", "rejected"),
        "votes_by_president": president_vote_share(spark, source).select(
            "president", "total"
        ),
        "absence_by_group": group_absence_percentage(spark, source).select(
            "group_code", "shown_percentage"
        ),
    }
    value = col("value").cast("double")
    tables = {
        name: panel.toDF("label", "value").withColumn("value", value)
        for name, panel in panels.items()
    }
    published = Warehouse(spark, target).publish(tables)
    return union_by_name(
        published[name].select(lit(name).alias("panel"), "*") for name in panels
    )


def _count_roll_calls_by_month(spark: SparkSession, source: str) -> DataFrame:
    roll_calls = RawData(spark, source)["acta_resultado"].filter(
        is_attendance_check() | is_vote()
    )
    return roll_calls.groupBy("tipo", parse_month("fecha").alias("month")).agg(
        count("*").alias("total"),
        F.sum(is_approved().cast("int")).alias("approved"),
        F.sum((~is_approved()).cast("int")).alias("rejected"),
    )
