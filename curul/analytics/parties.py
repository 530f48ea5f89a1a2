"""Reports on party candidate lists and changes in party affiliation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    datediff,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    struct,
    year,
)

from curul.functions.parsing import parse_date, parse_number
from curul.functions.text import empty_to_null
from curul.operators.joins import union_by_name
from curul.operators.medians import exact_median
from curul.operators.sequences import merge_intervals, find_runs
from curul.sources.raw import RawData
from curul.sources.scratch import materialize


def party_switch_flows(spark: SparkSession, source: str) -> DataFrame:
    """Count switches between parties, with the mean days between joining the old party and joining the new one."""
    affiliations_df = (
        _read_affiliations(spark, source).select("dni", "start", "party").distinct()
    )
    party_runs_df = find_runs(
        affiliations_df,
        "dni",
        "party",
        order=struct("start", "party"),
        period=year("start"),
    )
    return (
        party_runs_df.filter(isnotnull("next_first"))
        .groupBy(col("value").alias("from_party"), col("next_value").alias("to_party"))
        .agg(
            count("*").alias("switches"),
            count_distinct("dni").alias("people"),
            avg(datediff("next_first.start", "last.start")).alias("mean_days"),
        )
    )


def affiliation_overlaps(
    spark: SparkSession, source: str, as_of: str = "2021-07-27"
) -> DataFrame:
    """Find people who belonged to two parties at the same time. Open memberships end at ``as_of`` (exclusive).

    Memberships are merged into disjoint intervals per person and party. Two intervals overlap when one starts within
    the other, so the range join is binned by year: each interval joins only to those starting in a year it covers.
    """
    end_date = parse_date(coalesce(empty_to_null("afiliacion_cancelacion"), lit(as_of)))
    affiliations_df = (
        _read_affiliations(spark, source)
        .groupBy("dni", "party", "start")
        .agg(F.max(end_date).alias("end"))
    )
    intervals_df = materialize(
        merge_intervals(
            affiliations_df.filter(col("end") > col("start")), ["dni", "party"]
        )
    )

    interval = struct("start", "party", "end")
    years = sequence(year("start"), year("end"))
    covered_years_df = intervals_df.select(
        "dni", explode(years).alias("year"), interval.alias("earlier")
    )
    start_years_df = intervals_df.select(
        "dni", year("start").alias("year"), interval.alias("later")
    )
    party_cols = ("earlier.party", "later.party")
    overlap_end = least("earlier.end", "later.end")
    return (
        covered_years_df.join(start_years_df, ["dni", "year"])
        .filter(
            (col("earlier") < col("later")) & (col("later.start") < col("earlier.end"))
        )
        .groupBy(
            "dni",
            least(*party_cols).alias("party_a"),
            greatest(*party_cols).alias("party_b"),
        )
        .agg(
            F.sum(datediff(overlap_end, "later.start")).alias("days"),
            F.min("later.start").alias("first_day"),
            date_sub(F.max(overlap_end), 1).alias("last_day"),
        )
    )


def party_slate_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Summarize candidate lists by party and district, with party subtotals and a grand total."""
    null_string = lit(None).cast("string")
    rollup_keys = [
        struct(
            lit(level).alias("level"), party.alias("party"), district.alias("district")
        )
        for level, party, district in (
            ("district", col("party"), col("district")),
            ("party", col("party"), null_string),
            ("all", null_string, null_string),
        )
    ]
    profiles_df = materialize(_build_candidate_profiles(RawData(spark, source)))
    candidates_df = profiles_df.withColumn("slate", explode(array(*rollup_keys)))
    # Add a placeholder row so the grand total is emitted even when there are no candidates.
    counts_df = (
        union_by_name(
            [candidates_df, spark.range(1).select(rollup_keys[-1].alias("slate"))]
        )
        .groupBy("slate")
        .agg(
            count("hoja_vida_id").alias("candidates"),
            *(
                count_if(flag).alias(flag)
                for flag in ("women", "elected", "with_judgment")
            ),
        )
    )
    median_incomes_df = exact_median(candidates_df, "slate", "income", "median_income")
    return (
        counts_df.join(median_incomes_df, "slate", "left")
        .select("slate.*", "*")
        .drop("slate")
    )


def _read_affiliations(spark: SparkSession, source: str) -> DataFrame:
    """Read party affiliations that have a parseable ``dni`` and ``start`` and a non-null ``party``."""
    affiliations_df = RawData(spark, source)["militancia"].filter(
        col("registro") == "afiliacion"
    )
    parsed_cols = {
        "dni": parse_number("dni"),
        "start": parse_date("afiliacion_inicio"),
        "party": col("org_politica"),
    }
    return affiliations_df.withColumns(parsed_cols).dropna(subset=list(parsed_cols))


def _build_candidate_profiles(raw: RawData) -> DataFrame:
    candidates_df = (
        raw["candidato"]
        .filter(isnotnull("hoja_vida_id"))
        .groupBy("hoja_vida_id")
        .agg(
            F.min("org_politica_nombre").alias("party"),
            F.min("postula_distrito").alias("district"),
            bool_or(col("id_sexo") == "F").alias("women"),
        )
    )
    file_by_flag = {"elected": "electos", "with_judgment": "sentencias"}
    flags_df = (
        raw["antecedente"]
        .filter(col("archivo").isin(*file_by_flag.values()))
        .groupBy("hoja_vida_id")
        .agg(
            *(
                bool_or(col("archivo") == file).alias(flag)
                for flag, file in file_by_flag.items()
            )
        )
    )
    declarations_df = raw["declaracion"].filter(col("seccion") == "ingreso")
    incomes_df = declarations_df.groupBy("hoja_vida_id").agg(
        F.max("valor").alias("income")
    )
    return candidates_df.join(flags_df, "hoja_vida_id", "left").join(
        incomes_df, "hoja_vida_id", "left"
    )
