"""Voting and membership reports for parliamentary groups. Group codes are used as recorded on each roll-call mark."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    least,
    struct,
    trunc,
    when,
    year,
)

from curul.functions.measures import percentage
from curul.functions.moments import extract_date
from curul.operators.cooccurrence import cooccurrence
from curul.operators.joins import aggregate_by_key
from curul.operators.sequences import with_row_number, find_runs
from curul.plans.plenary.roll_calls import (
    BALLOT_CODES,
    VOTE,
    get_latest_results,
    get_marks_with_group,
    held_at,
    is_approved,
    is_ballot,
    has_valid_timestamp,
    is_vote,
)
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

MIN_BALLOTS_FOR_COHESION = 2
MIN_BALLOTS_FOR_PARTY_LINE = 3


def group_cohesion(spark: SparkSession, source: str) -> DataFrame:
    """Compute each group's yearly voting cohesion as its mean Rice index, ``|yes - no| / (yes + no)``."""
    yes_no_count = col("SI") + col("NO")
    return (
        _tally_ballots(_group_ballots(spark, source))
        .filter(yes_no_count >= MIN_BALLOTS_FOR_COHESION)
        .groupBy("group_code", year("held_at").alias("year"))
        .agg(
            count("*").alias("votes"),
            avg(F.abs(col("SI") - col("NO")) / yes_no_count).alias("cohesion"),
            count_if(least("SI", "NO") == 0).alias("unanimous"),
        )
    )


def member_dissent(spark: SparkSession, source: str) -> DataFrame:
    """Count how often each person votes against the majority of the group they belonged to at the time."""
    ballots_df = materialize(_group_ballots(spark, source))
    eligible_tallies_df = _tally_ballots(ballots_df).filter(
        col("cast") >= MIN_BALLOTS_FOR_PARTY_LINE
    )
    party_lines_df = eligible_tallies_df.select(
        "held_at", "group_code", _majority_code().alias("line")
    )
    dissent_count = count_if(col("resultado") != col("line"))
    # Force a sort-merge join: materialized ballots take about a byte each, so Spark would broadcast millions of rows.
    return (
        ballots_df.join(
            party_lines_df.dropna().hint("merge"), ["held_at", "group_code"]
        )
        .groupBy("person")
        .agg(count("*").alias("ballots"), dissent_count.alias("dissents"))
        .withColumn("dissent_percentage", percentage("dissents", "ballots"))
    )


def group_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute how often the majorities of each pair of groups vote the same way."""
    tallies_df = _tally_ballots(_group_ballots(spark, source))
    positions_df = tallies_df.select("held_at", "group_code", _majority_code()).toDF(
        "group", "member", "choice"
    )
    pairs_df = cooccurrence(materialize(positions_df.dropna())).withColumnsRenamed(
        {"a": "group_a", "b": "group_b"}
    )
    return pairs_df.withColumn("agreement", col("agreed") / col("shared"))


def group_membership_history(spark: SparkSession, source: str) -> DataFrame:
    """Derive each person's group membership intervals from roll-call marks. Each is valid until the next starts."""
    marks_df = get_marks_with_group(RawData(spark, source))
    sort_key = struct("held_at", "tipo")
    month = trunc(extract_date("held_at"), "month")
    intervals_df = materialize(
        find_runs(marks_df, "person", "group_code", sort_key, period=month)
    )
    return with_row_number(
        intervals_df, "person", "first", extract_date("first.held_at"), "spell"
    ).select(
        "person",
        col("spell").cast("int"),
        col("value").alias("group_code"),
        col("first.held_at").alias("valid_from"),
        col("next_first.held_at").alias("valid_to"),
        col("length").alias("marks"),
    )


def decisive_absences(spark: SparkSession, source: str) -> DataFrame:
    """Find rejected votes that would have passed if the absent members of the supporting groups had voted yes."""
    raw = RawData(spark, source)
    marks_df = get_marks_with_group(raw, VOTE)
    supporting_groups_df = _tally_ballots(
        marks_df, count_if(col("resultado") == "AUS").alias("absent")
    ).filter(_majority_code() == "SI")
    absent_supporters_df = supporting_groups_df.groupBy("held_at").agg(
        F.sum("absent").alias("absent_supporters")
    )
    rejected_votes_df = get_latest_results(
        raw["acta_resultado"].filter(is_vote() & has_valid_timestamp())
    ).filter(~is_approved())
    return (
        rejected_votes_df.withColumn("held_at", held_at())
        .join(absent_supporters_df, "held_at")
        .filter(col("votos_si") + col("absent_supporters") >= col("quorum"))
        .select("fecha", "hora", "votos_si", "quorum", "absent_supporters")
    )


def _group_ballots(spark: SparkSession, source: str) -> DataFrame:
    ballots_df = get_marks_with_group(RawData(spark, source), VOTE).filter(is_ballot())
    return ballots_df.select("held_at", "group_code", "person", "resultado")


def _tally_ballots(marks_df: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the count of each ballot code, their total as ``cast``, and any ``extra_aggs``, per vote and group."""
    count_aggs = (
        count_if(col("resultado") == code).alias(code) for code in BALLOT_CODES
    )
    counts_df = aggregate_by_key(
        marks_df, ["held_at", "group_code"], *count_aggs, *extra_aggs
    )
    return counts_df.withColumn("cast", sum(map(col, BALLOT_CODES)))


def _majority_code() -> Column:
    """Return the ballot code with more than half the ballots in a tally, or null if there is none."""
    return coalesce(*(when(col(code) * 2 > col("cast"), code) for code in BALLOT_CODES))
