"""Network analysis of bill signers."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnotnull, lit

from curul.analytics.legislation import extract_bill_citations
from curul.functions.measures import null_to_zero
from curul.operators.cooccurrence import cooccurrence
from curul.operators.joins import aggregate_by_key, union_by_name
from curul.operators.pagerank import count_distinct_senders, pagerank
from curul.plans.candidates.members import with_person_slug
from curul.plans.plenary.roll_calls import (
    BALLOT_CODES,
    VOTE,
    get_current_marks,
    held_at,
)
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

AUTHOR = "AUTOR"
SUPPORTERS = ("COAUTOR", "ADHERENTE")


def signers(raw: RawData) -> DataFrame:
    """Materialize one row per ``bill`` and non-empty signing ``person``, with ``supports`` and ``authors`` flags."""
    signatures_df = with_person_slug(
        raw["firmante"].filter(isnotnull("proyecto_ley_id"))
    ).filter(col("person") != "")
    role = col("firmante_tipo")
    return materialize(
        signatures_df.groupBy(col("proyecto_ley_id").alias("bill"), "person").agg(
            (count_if(role.isin(*SUPPORTERS)) > 0).alias("supports"),
            (count_if(role == AUTHOR) > 0).alias("authors"),
        )
    )


def cosigner_pairs(spark: SparkSession, source: str, min_shared: int = 3) -> DataFrame:
    """Find pairs of people who co-signed at least ``min_shared`` bills, with their Jaccard similarity as ``overlap``."""
    signers_df = signers(RawData(spark, source))
    pairs_df = cooccurrence(
        signers_df.select("bill", "person", lit("")).toDF("group", "member", "choice"),
        min_shared,
    )
    bill_counts_df = aggregate_by_key(signers_df, ["person"], count("*"))
    union_size = col("a_bills") + col("b_bills") - col("shared")
    return (
        pairs_df.join(bill_counts_df.toDF("a", "a_bills"), "a")
        .join(bill_counts_df.toDF("b", "b_bills"), "b")
        .select("a", "b", "shared", col("shared") / union_size)
        .toDF("person_a", "person_b", "shared", "overlap")
    )


def signer_influence(
    spark: SparkSession, source: str, iterations: int = 20
) -> DataFrame:
    """Rank people by PageRank, with an edge from each supporter of a bill to each of its authors."""
    roles_df = signers(RawData(spark, source)).toDF(
        "channel", "node", "sends", "receives"
    )
    scores_df = pagerank(roles_df, iterations).join(
        count_distinct_senders(roles_df), "node", "left"
    )
    return scores_df.select(
        col("node").alias("person"),
        "score",
        null_to_zero("senders").alias("supporters"),
    )


def signer_vote_consistency(spark: SparkSession, source: str) -> DataFrame:
    """Summarize how people vote when the vote's subject cites a bill they signed."""
    raw = RawData(spark, source)
    # Many bills may share a number, so key signatures by bill number instead of fanning votes out to bill IDs.
    bill_numbers_df = raw["proyecto_ley"].select(
        col("id").alias("proyecto_ley_id"), col("numero_periodo").alias("bill")
    )
    signers_df = (
        with_person_slug(raw["firmante"])
        .join(bill_numbers_df, "proyecto_ley_id")
        .select("bill", "person")
        .distinct()
    )
    links_df = extract_bill_citations(raw).select(
        held_at(), col("bill_number").alias("bill")
    )
    marks_df = materialize(
        get_current_marks(raw, VOTE).select("held_at", "person", "resultado")
    )
    code_by_position = dict(zip(("supported", "opposed", "abstained"), BALLOT_CODES))
    count_aggs = (
        count_if(col("resultado") == code).alias(position)
        for position, code in code_by_position.items()
    )
    return (
        _get_signer_marks(links_df, marks_df, materialize(signers_df))
        .groupBy("person")
        .agg(count("*").alias("votes"), *count_aggs)
        .withColumn("missed", col("votes") - sum(map(col, code_by_position)))
    )


def _get_signer_marks(
    links_df: DataFrame, marks_df: DataFrame, signers_df: DataFrame
) -> DataFrame:
    """Return the distinct roll-call marks of people who signed a bill linked to the vote.

    Each vote-bill link is joined to its smaller side first: the bill's signers or the vote's marks. This avoids join
    fan-out for frequently cited bills with many signers and for large votes that cite many bills.
    """
    signer_counts_df = aggregate_by_key(
        signers_df, ["bill"], count("*").alias("signers")
    )
    voter_counts_df = aggregate_by_key(
        marks_df, ["held_at"], count("*").alias("voters")
    )
    link_sizes_df = materialize(
        links_df.join(signer_counts_df, "bill").join(voter_counts_df, "held_at")
    )
    join_signers_first = col("signers") <= col("voters")
    # Force a sort-merge join: materialized marks take about a byte each, so Spark would broadcast millions of rows.
    joined_dfs = [
        link_sizes_df.filter(join_signers_first)
        .join(signers_df, "bill")
        .join(marks_df.hint("merge"), ["held_at", "person"]),
        link_sizes_df.filter(~join_signers_first)
        .join(marks_df, "held_at")
        .join(signers_df, ["bill", "person"]),
    ]
    return union_by_name(df.select(marks_df.columns) for df in joined_dfs).distinct()
