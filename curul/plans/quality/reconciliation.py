"""Reconcile figures reported by independent sources and report the discrepancies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, isnotnull, when

from curul.functions.measures import last_row, null_to_zero
from curul.functions.parsing import parse_money
from curul.operators.joins import union_by_name
from curul.plans.plenary.roll_calls import (
    ATTENDANCE,
    VOTE,
    raw_date_time_columns,
    get_current_marks,
    held_at,
    is_attendance_check,
)
from curul.sources.raw import RawData


def tally_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Find roll calls whose official total, group totals and individual marks disagree or are missing.

    Compares the number present for attendance checks, and the number in favour for votes.
    """
    raw = RawData(spark, source)
    reported_count = (
        when(is_attendance_check(), col("presentes"))
        .otherwise(col("votos_si"))
        .alias("figure")
    )
    is_present_or_yes = col("resultado") == when(
        is_attendance_check(), "PRE"
    ).otherwise("SI")
    source_dfs = [
        raw["acta_resultado"]
        .groupBy("tipo", held_at())
        .agg(last_row("recibido", reported_count)["figure"].alias("official")),
        raw["acta_grupo"].distinct().select("tipo", held_at(), reported_count),
        get_current_marks(raw).select(
            "tipo", "held_at", is_present_or_yes.alias("counted")
        ),
    ]
    roll_call_totals = (
        union_by_name(source_dfs)
        .groupBy("tipo", "held_at")
        .agg(
            F.max("official").alias("official"),
            F.sum("figure").alias("from_groups"),
            count_if("counted").alias("from_marks"),
        )
    )
    totals_match = (col("official") == col("from_groups")) & (
        col("from_groups") == col("from_marks")
    )
    is_valid_roll_call = col("tipo").isin(ATTENDANCE, VOTE) & isnotnull("held_at")
    mismatches = roll_call_totals.filter(
        is_valid_roll_call & ~totals_match.eqNullSafe(True)
    )
    return mismatches.select(
        "tipo", *raw_date_time_columns(), "official", "from_groups", "from_marks"
    )


def asset_discrepancies(spark: SparkSession, source: str, factor: int = 2) -> DataFrame:
    """Find candidates whose registered property is worth more than ``factor`` times what they declared."""
    raw = RawData(spark, source)
    properties = raw["declaracion"].filter(col("seccion") == "bien_inmueble").distinct()
    declared_totals = properties.groupBy("hoja_vida_id").agg(
        F.sum("valor").alias("declared")
    )
    max_registered_value = F.max(parse_money("inmuebles_total"))
    registered_totals = (
        raw.side_file("data_ec")
        .groupBy("hoja_vida_id")
        .agg(max_registered_value.alias("registered"))
    )
    return (
        registered_totals.join(
            raw["candidato"].select("hoja_vida_id").distinct(), "hoja_vida_id"
        )
        .join(declared_totals, "hoja_vida_id", "left")
        .select(
            col("hoja_vida_id").alias("cv_id"),
            null_to_zero("declared").alias("declared"),
            "registered",
        )
        .filter(
            (col("registered") > 0) & (col("registered") > factor * col("declared"))
        )
        .withColumn("gap", col("registered") - col("declared"))
    )
