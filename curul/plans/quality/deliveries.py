"""Reports on late-arriving data and corrections, used to determine when monthly figures are stable."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, datediff, lit, struct, when

from curul.functions.measures import null_to_zero
from curul.functions.moments import extract_date
from curul.functions.parsing import parse_date, parse_month
from curul.operators.joins import union_by_name
from curul.plans.plenary.roll_calls import DAILY_MARK_KEY, get_delivered_marks
from curul.sources.raw import RawData

DELIVERED_TABLES = ("seguimiento", "acta_resultado", "acta_grupo", "acta_congresista")


def delivery_delays(
    spark: SparkSession, source: str, tolerated_days: int = 1
) -> DataFrame:
    """Count rows delivered before their event date or more than ``tolerated_days`` after it, per table and month.

    Rows without a parseable date are grouped under a null month and count as neither early nor late.
    """
    raw = RawData(spark, source)
    deliveries = union_by_name(
        raw[table].select(
            lit(table).alias("table_name"),
            "fecha",
            extract_date("recibido").alias("delivered"),
        )
        for table in DELIVERED_TABLES
    )
    delay_days = datediff("delivered", parse_date("fecha"))
    row_count = col("count")
    return (
        deliveries.groupBy(*deliveries.columns)
        .count()
        .groupBy("table_name", parse_month("fecha").alias("month"))
        .agg(
            F.sum(row_count).alias("row_count"),
            null_to_zero(F.sum(when(delay_days < 0, row_count))).alias("early_rows"),
            null_to_zero(F.sum(when(delay_days > tolerated_days, row_count))).alias(
                "late_rows"
            ),
            F.max(delay_days).alias("max_days"),
            F.max("delivered").alias("last_delivered"),
        )
    )


def mark_corrections(spark: SparkSession, source: str) -> DataFrame:
    """Count the marks whose result was changed by a later delivery, grouped by first and current result.

    As with current marks, ties on delivery time resolve to the greatest result. ``mean_days`` and ``max_days`` are
    measured from a mark's first delivery to its last change; re-sending the same result does not count as a change.
    """
    deliveries = get_delivered_marks(RawData(spark, source)).select(
        *DAILY_MARK_KEY, "delivery.*"
    )
    grouped_deliveries = deliveries.dropna(subset=["tipo", "recibido"]).groupBy(
        *DAILY_MARK_KEY, "recibido"
    )
    mark_window = Window.partitionBy(*DAILY_MARK_KEY)
    mark_version = struct("recibido", "resultado")
    corrected_marks = (
        grouped_deliveries.agg(F.max("resultado").alias("resultado"))
        .withColumns(
            {
                "first": F.min(mark_version).over(mark_window),
                "current_result": F.max(mark_version).over(mark_window)["resultado"],
            }
        )
        .filter(~col("first.resultado").eqNullSafe(col("current_result")))
    )

    is_outdated = ~col("resultado").eqNullSafe(col("current_result"))
    elapsed_days = datediff(extract_date("recibido"), extract_date("first.recibido"))
    return (
        corrected_marks.withColumn(
            "last_outdated", F.max(when(is_outdated, col("recibido"))).over(mark_window)
        )
        .filter(col("recibido") > col("last_outdated"))
        .groupBy(
            *DAILY_MARK_KEY,
            col("first.resultado").alias("first_result"),
            "current_result"
        )
        .agg(F.min(elapsed_days).alias("days"))
        .groupBy("tipo", "first_result", "current_result")
        .agg(
            count("*").alias("marks"),
            avg("days").alias("mean_days"),
            F.max("days").alias("max_days"),
        )
    )
