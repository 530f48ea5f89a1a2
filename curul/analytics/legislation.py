"""Reports on the progress of bills through the legislative process."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    greatest,
    isnotnull,
    last_day,
    lead,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    trunc,
    year,
)

from curul.functions.measures import last_row
from curul.functions.parsing import parse_date
from curul.functions.text import list_slugs, slugify
from curul.operators.components import connected_components
from curul.operators.joins import lookup
from curul.operators.medians import exact_median
from curul.operators.sequences import find_runs
from curul.plans.bills.loads import grouped_initiative_table
from curul.plans.bills.status import IN_COMMITTEE, PUBLISHED_AS_LAW, get_dated_steps
from curul.plans.plenary.roll_calls import (
    get_latest_results,
    is_approved,
    has_valid_timestamp,
    is_vote,
)
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

# Funnel stages in order. Maps each status slug to the output column that counts the bills reaching that stage.
STAGES = {
    IN_COMMITTEE: "referred",
    "dictamen": "reported",
    "en-debate": "debated",
    "aprobado": "approved",
    PUBLISHED_AS_LAW: "published",
}

# Matches a public bill number, such as 00012/2021-CR.
CITATION = r"(?<![0-9])[0-9]+/[0-9]{4}-CR"


def bill_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Count bill status transitions and summarize the days from entering one status to entering the next."""
    steps_df = get_dated_steps(RawData(spark, source)).filter(isnotnull("estado"))
    distinct_steps_df = steps_df.select(
        "proyecto_ley_id", "day", "recibido", "status"
    ).distinct()
    status_runs_df = find_runs(
        distinct_steps_df,
        "proyecto_ley_id",
        "status",
        order=struct("day", "recibido", "status"),
        period="day",
    )
    transitions_df = materialize(
        status_runs_df.filter(isnotnull("next_first")).select(
            struct(
                col("value").alias("from_status"), col("next_value").alias("to_status")
            ).alias("move"),
            "proyecto_ley_id",
            datediff("next_first.day", "first.day").alias("days"),
        )
    )
    stats_df = transitions_df.groupBy("move").agg(
        count("*").alias("moves"),
        count_distinct("proyecto_ley_id").alias("bills"),
        avg("days").alias("mean_days"),
        F.max("days").alias("max_days"),
    )
    medians_df = exact_median(transitions_df, "move", "days", "median_days")
    return stats_df.join(medians_df, "move").select(
        "move.*", "moves", "bills", "mean_days", "median_days", "max_days"
    )


def bill_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Count bills reaching each stage, by proponent and year presented. A later stage implies the earlier ones."""
    raw = RawData(spark, source)
    stage_index = array_position(lit(list(STAGES)), slugify("estado"))
    max_stage_df = (
        raw["seguimiento"]
        .groupBy(col("proyecto_ley_id").alias("id"))
        .agg(F.max(stage_index).alias("stage"))
    )
    count_aggs = (
        count_if(col("stage") >= index).alias(name)
        for index, name in enumerate(STAGES.values(), 1)
    )
    return (
        raw["proyecto_ley"]
        .join(max_stage_df, "id", "left")
        .groupBy("proponente", year(parse_date("presentacion_fecha")).alias("year"))
        .agg(count("*").alias("presented"), *count_aggs)
    )


def committee_backlog(
    spark: SparkSession,
    source: str,
    first: str = "2021-07-31",
    last: str = "2026-07-31",
) -> DataFrame:
    """Count pending bills per committee at each month end, for the months from ``first`` to ``last`` inclusive.

    Each bill's history is reduced to its latest step per month, then forward-filled until its next such step.
    """
    first_month_end, last_month_end = (
        last_day(lit(day).cast("date")) for day in (first, last)
    )
    monthly_df = (
        get_dated_steps(RawData(spark, source))
        .filter(col("day") <= last_month_end)
        .groupBy(
            "proyecto_ley_id", greatest(last_day("day"), first_month_end).alias("since")
        )
        .agg(last_row("day", "recibido", "estado", "comision").alias("step"))
    )
    next_step_month = lead("since").over(
        Window.partitionBy("proyecto_ley_id").orderBy("since")
    )
    months = sequence(
        trunc("since", "month"), trunc("until", "month"), expr("INTERVAL 1 MONTH")
    )
    return (
        monthly_df.withColumn(
            "until", coalesce(add_months(next_step_month, -1), last_month_end)
        )
        .filter(slugify("step.estado") == IN_COMMITTEE)
        .withColumn("committee_slug", explode(list_slugs("step.comision")))
        .withColumn("month", explode(months))
        .groupBy("committee_slug", last_day("month").alias("month_end"))
        .agg(count("*").alias("waiting"), F.min("step.day").alias("oldest"))
        .select(
            "committee_slug",
            "month_end",
            "waiting",
            datediff("month_end", "oldest").alias("oldest_days"),
        )
    )


def extract_bill_citations(raw: RawData) -> DataFrame:
    """Extract the distinct ``bill_number`` values cited in the subject of each vote with a valid timestamp."""
    votes_df = raw["acta_resultado"].filter(is_vote() & has_valid_timestamp())
    bill_number = explode(regexp_extract_all("asunto", lit(CITATION), 0))
    return votes_df.select("fecha", "hora", bill_number.alias("bill_number")).distinct()


def vote_bill_links(spark: SparkSession, source: str) -> DataFrame:
    """Link plenary votes to the bills cited in their subjects, including each vote's final outcome."""
    raw = RawData(spark, source)
    outcomes_df = get_latest_results(
        raw["acta_resultado"].filter(is_vote() & has_valid_timestamp())
    ).select("fecha", "hora", is_approved())
    links_df = lookup(
        extract_bill_citations(raw),
        "bill_number",
        raw["proyecto_ley"].select("numero_periodo", "id"),
        "bill_id",
    )
    return lookup(links_df, ["fecha", "hora"], outcomes_df, "approved")


def bill_families(spark: SparkSession, source: str) -> DataFrame:
    """Cluster directly or transitively grouped bills into families using connected components."""
    raw = RawData(spark, source)
    families_df = connected_components(
        raw["proyecto_ley"].select("id"), grouped_initiative_table(raw)
    )
    return families_df.toDF("bill_id", "family_id", "family_size")
