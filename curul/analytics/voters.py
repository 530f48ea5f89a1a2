"""Voting similarity and bloc detection, independent of official group membership."""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    desc,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from curul.functions.measures import null_to_zero
from curul.operators.components import connected_components
from curul.operators.cooccurrence import cooccurrence
from curul.operators.sequences import top_n_per_key
from curul.plans.plenary.roll_calls import BALLOT_CODES, ballots
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

MIN_ALLY_AGREEMENT = Fraction(9, 10)


def closest_voters(
    spark: SparkSession, source: str, places: int = 3, min_shared: int = 20
) -> DataFrame:
    """Find each person's top peers by voting agreement, among those with at least ``min_shared`` votes in common."""
    encoded_df, people_df = _encode_ballots(spark, source)
    pairs_df = cooccurrence(encoded_df, min_shared)
    directed_pairs = (
        struct(col(src).alias("person"), col(dst).alias("peer"))
        for src, dst in ("ab", "ba")
    )
    agreement = col("agreed") / col("shared")
    peers_df = pairs_df.select(
        inline(array(*directed_pairs)), "shared", "agreed", agreement.alias("agreement")
    )
    top_peers_df = top_n_per_key(
        peers_df, "person", [desc("agreement"), desc("shared"), "peer"], places
    )
    decoded_df = _decode_member_ids(top_peers_df, people_df, "person", "peer")
    return decoded_df.select("person", "place", "peer", "shared", "agreed", "agreement")


def voting_blocs(spark: SparkSession, source: str, min_shared: int = 20) -> DataFrame:
    """Find blocs as connected components of allies: pairs with at least ``min_shared`` shared votes and 90% agreement."""
    encoded_df, people_df = _encode_ballots(spark, source)
    is_ally = (
        col("agreed") * MIN_ALLY_AGREEMENT.denominator
        >= col("shared") * MIN_ALLY_AGREEMENT.numerator
    )
    edges_df = materialize(
        cooccurrence(encoded_df, min_shared).filter(is_ally).select("a", "b")
    )
    degrees_df = (
        edges_df.select(explode(array("a", "b")).alias("node")).groupBy("node").count()
    )
    blocs_df = (
        connected_components(people_df.select("member"), edges_df)
        .join(degrees_df, "node", "left")
        .select(
            col("node").alias("person"),
            col("component").alias("bloc"),
            col("size").alias("bloc_size"),
            null_to_zero("count").alias("allies"),
        )
    )
    return _decode_member_ids(blocs_df, people_df, "bloc", "person")


def _encode_ballots(spark: SparkSession, source: str) -> tuple[DataFrame, DataFrame]:
    """Return integer-encoded ballots and a lookup table from ``member`` ID to ``person``.

    Names would dominate the shuffle size of ballots and pairs. The IDs preserve the sort order of the names.
    """
    choice = array_position(lit(list(BALLOT_CODES)), col("resultado")).alias("choice")
    ballots_df = materialize(
        ballots(RawData(spark, source)).select(
            col("vote").alias("group"), "person", choice
        )
    )
    sorted_people_df = ballots_df.select("person").distinct().orderBy("person")
    people_df = materialize(
        sorted_people_df.withColumn("member", monotonically_increasing_id())
    )
    return (
        materialize(
            ballots_df.join(people_df, "person").select("group", "member", "choice")
        ),
        people_df,
    )


def _decode_member_ids(
    rows: DataFrame, people_df: DataFrame, *columns: str
) -> DataFrame:
    """Replace the member IDs in ``columns`` with the corresponding ``person`` values."""
    for column in columns:
        joined_df = rows.join(
            people_df.toDF("_name", "_number"), col(column) == col("_number")
        )
        rows = joined_df.withColumn(column, col("_name")).drop("_name", "_number")
    return rows
