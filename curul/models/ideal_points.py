"""Two-dimensional ideal point estimation from roll-call votes."""

import sys
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from curul.operators.joins import aggregate_by_key, union_by_name
from curul.plans.plenary.roll_calls import ballots
from curul.sources.raw import RawData
from curul.sources.scratch import materialize

MIN_BALLOTS = 20
RIDGE_PENALTY = 1.0
BALLOTS_PER_BLOCK = 1 << 15

# Cross products whose sums are the sufficient statistics for regressing a target ``t`` on ``x`` and ``y``.
PRODUCTS = ("xx", "xy", "yy", "xt", "yt")

# Pickle the numerical helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def ideal_points(spark: SparkSession, source: str, iterations: int = 4) -> DataFrame:
    """Fit coordinates so that ``person.x * vote.x + person.y * vote.y + intercept`` is positive for a yes ballot.

    Uses alternating least squares on ballots encoded as +1 and -1. Each step is a two-variable ridge regression per
    person or per vote. Ballots are materialized once, in blocks of complete votes. Each block fits its own votes and
    emits one row of partial sums per person, so no step shuffles a row per ballot and the chair's high ballot count
    causes no skew. Ideal points are initialised from hashes of people's names, which makes runs reproducible.
    """
    yes_no_ballots = ballots(RawData(spark, source)).filter(
        col("resultado").isin("SI", "NO")
    )
    side = when(col("resultado") == "SI", 1).otherwise(-1)
    blocks = _group_into_blocks(
        materialize(yes_no_ballots.select("person", "vote", side.alias("side")))
    )
    ballot_counts = aggregate_by_key(
        blocks, ["person"], F.sum(size("yes") + size("no")).alias("ballots")
    )
    initial_coords = {axis: F.hash(lit(axis), "person") / 2.0**31 for axis in "xy"}
    people = ballot_counts.filter(col("ballots") >= MIN_BALLOTS).withColumns(
        initial_coords
    )
    for _ in range(iterations):
        people = materialize(
            _update_ideal_points(blocks.join(people, "person").groupBy("block"))
        )
    votes = materialize(
        _estimate_vote_parameters(blocks.join(people, "person").groupBy("block"))
    )
    return union_by_name(
        points.select(
            lit(kind).alias("kind"), col(kind).cast("string").alias("item"), "*"
        ).drop(kind)
        for kind, points in (("person", people), ("vote", votes))
    )


def _group_into_blocks(ballots_df: DataFrame) -> DataFrame:
    """Collect the ``yes`` and ``no`` votes into arrays per ``block`` and ``person``.

    Votes with the same MinHash of voters mostly have the same voters, so they are co-located as block size allows.
    """
    ballot_count = count("*").alias("ballots")
    min_hash = F.min(xxhash64("person")).alias("anchor")
    votes = materialize(ballots_df.groupBy("vote").agg(ballot_count, min_hash))
    shard_counts = aggregate_by_key(
        votes, ["anchor"], ceil(F.sum("ballots") / BALLOTS_PER_BLOCK).alias("shards")
    )
    shard = xxhash64("anchor", pmod(xxhash64("vote"), "shards"))
    block = pmod(shard, lit(1 + ballots_df.count() // BALLOTS_PER_BLOCK)).alias("block")
    assigned = ballots_df.join(
        votes.join(shard_counts, "anchor").select("vote", block).hint("shuffle_hash"),
        "vote",
    )
    yes, no = (collect_list(when(col("side") == side, col("vote"))) for side in (1, -1))
    return materialize(
        assigned.repartition("block")
        .groupBy("person", "block")
        .agg(yes.alias("yes"), no.alias("no"))
    )


def _estimate_vote_parameters(blocks: GroupedData) -> DataFrame:
    def fit_block(block: pa.Table) -> pa.Table:
        votes, vote_idx, _, values = _unpack_ballots(block)
        return pa.table({"vote": votes, **_fit_votes(vote_idx, values)})

    return blocks.applyInArrow(
        fit_block,
        "vote timestamp_ntz, ballots bigint, x double, y double, intercept double",
    )


def _update_ideal_points(blocks: GroupedData) -> DataFrame:
    """Run one ALS iteration: fit the vote parameters to the current ideal points, then refit the ideal points."""

    def sum_block(block: pa.Table) -> pa.Table:
        _, vote_idx, person_idx, values = _unpack_ballots(block)
        params = _fit_votes(vote_idx, values)
        data = {
            "x": params["x"][vote_idx],
            "y": params["y"][vote_idx],
            "t": values["t"] - params["intercept"][vote_idx],
        }
        return pa.table(
            {
                "person": block["person"],
                "ballots": np.bincount(person_idx),
                **_sum_products(person_idx, data),
            }
        )

    partial_sums = blocks.applyInArrow(
        sum_block, f"person string, ballots bigint, {' double, '.join(PRODUCTS)} double"
    )
    sums = aggregate_by_key(
        partial_sums,
        ["person"],
        *(F.sum(name).alias(name) for name in ("ballots", *PRODUCTS)),
    )
    x, y = _solve_ridge({name: col(name) for name in PRODUCTS})
    return sums.select("person", "ballots", x.alias("x"), y.alias("y"))


def _unpack_ballots(
    block: pa.Table,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, dict[str, np.ndarray]]:
    """Return a block's distinct votes and each ballot's vote index, voter row index, voter coordinates and target."""
    vote_lists = [block[side].combine_chunks() for side in ("yes", "no")]
    voter_indices = [pc.list_parent_indices(arr).to_numpy() for arr in vote_lists]
    votes, vote_idx = np.unique(
        np.concatenate([arr.flatten().to_numpy() for arr in vote_lists]),
        return_inverse=True,
    )
    row_idx = np.concatenate(voter_indices)
    side = np.repeat([1.0, -1.0], list(map(len, voter_indices)))
    return (
        votes,
        vote_idx,
        row_idx,
        {
            "x": block["x"].to_numpy()[row_idx],
            "y": block["y"].to_numpy()[row_idx],
            "t": side,
        },
    )


def _fit_votes(
    vote_idx: np.ndarray, values: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    counts = np.bincount(vote_idx)
    means = {name: np.bincount(vote_idx, arr) / counts for name, arr in values.items()}
    x, y = _solve_ridge(
        _sum_products(
            vote_idx,
            {name: arr - means[name][vote_idx] for name, arr in values.items()},
        )
    )
    return {
        "ballots": counts,
        "x": x,
        "y": y,
        "intercept": means["t"] - x * means["x"] - y * means["y"],
    }


def _sum_products(
    group_idx: np.ndarray, values: Mapping[str, np.ndarray]
) -> dict[str, np.ndarray]:
    return {
        left + right: np.bincount(group_idx, values[left] * values[right])
        for left, right in PRODUCTS
    }


def _solve_ridge(sums: Mapping[str, Column | np.ndarray]) -> tuple:
    """Solve for the ridge coefficients of ``x`` and ``y``, given the sums of the :data:`PRODUCTS`."""
    xx, xy, yy, xt, yt = (sums[name] for name in PRODUCTS)
    determinant = (xx + RIDGE_PENALTY) * (yy + RIDGE_PENALTY) - xy * xy
    return ((yy + RIDGE_PENALTY) * xt - xy * yt) / determinant, (
        (xx + RIDGE_PENALTY) * yt - xy * xt
    ) / determinant
