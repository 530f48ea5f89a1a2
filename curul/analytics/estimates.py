"""Summary reports that tolerate approximate results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    when,
    year,
)

from curul.functions.measures import null_to_zero
from curul.functions.parsing import parse_date
from curul.functions.text import list_slugs, person_slug
from curul.operators.joins import union_by_name
from curul.plans.plenary.roll_calls import is_vote
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

# 2^14 HyperLogLog registers give the distinct person count a standard error of 0.8%.
SKETCH_BITS = 14

VALUED_SECTIONS = ("ingreso", "bien_mueble", "bien_inmueble")
PERCENTILES = (10, 25, 50, 75, 90, 99)
RANK_ACCURACY = 2_000


def approx_active_people(spark: SparkSession, source: str) -> DataFrame:
    """Estimate the number of distinct people in each group with HyperLogLog, by year and overall.

    Sketches are built once per group and year, then merged to compute the totals.
    """
    marks_df = RawData(spark, source)["acta_congresista"].withColumn(
        "year", year(parse_date("fecha"))
    )
    name_counts_df = marks_df.groupBy(
        col("grupo_parlamentario").alias("group_code"), "year", "congresista"
    ).count()
    person_counts_df = name_counts_df.dropna().withColumn(
        "person", person_slug("congresista")
    )
    has_name = col("person") != ""
    yearly_df = person_counts_df.groupBy("group_code", "year").agg(
        F.sum(when(has_name, col("count"))).alias("marks"),
        hll_sketch_agg(when(has_name, col("person")), SKETCH_BITS).alias("sketch"),
    )
    yearly_df = materialize(yearly_df.filter(col("marks") > 0))
    total_aggs = (
        null_to_zero(F.sum("marks")).alias("marks"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("people"),
    )
    return union_by_name(
        yearly_df.groupBy(*keys).agg(*total_aggs)
        for keys in (["group_code", "year"], ["group_code"], [])
    )


def approx_asset_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Estimate income and asset percentiles by type from deduplicated declarations, without interpolation."""
    has_amount = col("seccion").isin(*VALUED_SECTIONS) & isnotnull("valor")
    entries_df = RawData(spark, source)["declaracion"].filter(has_amount).distinct()
    quantiles = percentile_approx(
        "valor", [pct / 100 for pct in PERCENTILES], RANK_ACCURACY
    )
    return (
        entries_df.groupBy("seccion", "tipo")
        .agg(
            count("*").alias("entries"),
            lit(list(PERCENTILES)).alias("pct"),
            quantiles.alias("amount"),
        )
        .select("seccion", "tipo", "entries", inline(arrays_zip("pct", "amount")))
        .select("seccion", "tipo", "pct", "entries", "amount")
    )


def approx_frequent_tags(
    spark: SparkSession, source: str, min_share: float = 0.005
) -> DataFrame:
    """Find vote tags that account for at least ``min_share`` of all tag mentions.

    The counts are exact: map-side aggregation makes the shuffle no more expensive than merging sketches.
    """
    votes_df = RawData(spark, source)["acta_resultado"].filter(
        is_vote() & isnotnull("etiquetas")
    )
    mentions_df = votes_df.select(explode(list_slugs("etiquetas")).alias("tag"))
    tag_counts_df = materialize(
        mentions_df.groupBy("tag").agg(count("*").alias("mentions"))
    )
    with_total_df = tag_counts_df.withColumn(
        "total_mentions", tag_counts_df.agg(F.sum("mentions")).scalar()
    )
    return with_total_df.filter(col("mentions") / col("total_mentions") >= min_share)
