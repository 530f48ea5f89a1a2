"""Generate slugs and surrogate keys for rows that have no source key."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from curul.functions.text import person_slug, slugify
from curul.operators.joins import union_by_name
from curul.operators.row_ids import with_row_ids
from curul.sources.raw import RawData


def slug_keys(spark: SparkSession, source: str) -> DataFrame:
    """Return each distinct bill title and spelling of a person's name with its slug and occurrence count."""
    raw = RawData(spark, source)
    titles = raw["proyecto_ley"].select(lit("title"), "titulo")
    names = [
        raw[table].select(lit("person"), "congresista")
        for table in ("firmante", "acta_congresista")
    ]
    values = union_by_name(df.toDF("source", "raw_value") for df in (titles, *names))
    slug = when(col("source") == "title", slugify("raw_value")).otherwise(
        person_slug("raw_value")
    )
    return values.groupBy("source", "raw_value").agg(
        slug.alias("slug"), count("*").alias("uses")
    )


def stable_row_ids(
    spark: SparkSession, source: str, table: str = "acta_congresista"
) -> DataFrame:
    """Assign a deterministic UUID to every row of a raw table, including duplicates."""
    df = RawData(spark, source)[table]
    return with_row_ids(df, table, "row_id").select(
        "row_id", *df.columns, "copy_number"
    )
