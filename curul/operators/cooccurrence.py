"""Pairwise co-occurrence counts of members in groups, such as votes or bills, without enumerating each group's pairs.

The counts are the product of the member-by-group matrix with its transpose. Spark splits that matrix into buckets of
bounded size, tasks multiply each bucket with NumPy, and Spark sums the partial counts. Groups with the same MinHash
mostly have the same members, so they are bucketed together and a task emits a single row for a pair that co-occurs
in hundreds of them.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    signum,
    when,
    xxhash64,
)

from curul.operators.joins import aggregate_by_key, union_by_name
from curul.operators.sequences import top_n_per_key
from curul.sources.scratch import materialize

# Groups with more members than this are deferred by prefix filtering where possible, and split into stripes otherwise.
MEMBERS_PER_BLOCK = 512
GROUPS_PER_BUCKET = 256
ENTRIES_PER_BUCKET = 16_384
SMALL_GROUP_SIZE = 8


def cooccurrence(
    entries: DataFrame, min_shared: int = 1, stripe_size: int = MEMBERS_PER_BLOCK
) -> DataFrame:
    """Return all member pairs, with ``a < b``, that co-occur in at least ``min_shared`` groups.

    ``entries`` has the non-null columns ``group``, ``member`` (string or numeric) and a low-cardinality ``choice``,
    with one row per group and member. It is scanned several times, so pass a materialized DataFrame. ``shared`` counts
    a pair's common groups and ``agreed`` counts those in which both made the same choice.
    """
    if min_shared > 1:
        entries = _drop_infrequent_members(entries, min_shared, stripe_size)
    groups = _compute_group_stats(entries)
    large_groups = groups.filter(col("size") > stripe_size).select("group", "size")
    if min_shared == 1 or large_groups.isEmpty():
        pairs = _sum_partial_counts(
            _count_pairs_per_bucket(entries, groups, stripe_size)
        )
    else:
        pairs = _count_with_prefix_filter(
            entries, large_groups, min_shared, stripe_size
        )
    return pairs.filter(col("shared") >= min_shared)


def _drop_infrequent_members(
    entries: DataFrame, min_shared: int, stripe_size: int
) -> DataFrame:
    """Drop members in fewer than ``min_shared`` groups, unless that costs more than counting their pairs.

    Dropping them shuffles every entry. Keeping them adds at most ``stripe_size`` pairs per entry, because prefix
    filtering defers all their large groups. Those pairs are filtered out at the end.
    """
    member_counts = materialize(entries.groupBy("member").count())
    is_infrequent = col("count") < min_shared
    total_rows, prunable_rows = member_counts.agg(
        F.sum("count"), F.sum(when(is_infrequent, col("count")))
    ).first()
    if not prunable_rows or prunable_rows * stripe_size <= total_rows:
        return entries
    return materialize(
        entries.join(member_counts.filter(~is_infrequent), "member", "left_semi")
    )


def _count_with_prefix_filter(
    entries: DataFrame, large_groups: DataFrame, min_shared: int, stripe_size: int
) -> DataFrame:
    """Count pairs with prefix filtering (Chaudhuri, Ganti and Kaushik, 2006), so one huge group alone yields no pairs.

    For each member, the top ``min_shared - 1`` large groups by size are deferred. Two members with ``min_shared``
    common groups still co-occur in the smallest of them, so the deferred groups are checked only for these candidates.
    """
    large_entries = materialize(entries.join(large_groups, "group"))
    deferred = materialize(
        top_n_per_key(large_entries, "member", [desc("size"), "group"], min_shared - 1)
    )
    prefix = materialize(entries.join(deferred, ["group", "member"], "left_anti"))
    pairs = materialize(
        _sum_partial_counts(
            _count_pairs_per_bucket(prefix, _compute_group_stats(prefix), stripe_size)
        )
    )

    suffixes = aggregate_by_key(
        deferred, ["member"], collect_list("group").alias("aside")
    )
    candidates = pairs.join(suffixes.toDF("a", "a_aside"), "a", "left").join(
        suffixes.toDF("b", "b_aside"), "b", "left"
    )
    deferred_groups = array_distinct(
        flatten(array_compact(array("a_aside", "b_aside")))
    )
    matches = candidates.select("a", "b", explode(deferred_groups).alias("group"))
    for side in ("a", "b"):
        choices = large_entries.select(
            "group", col("member").alias(side), col("choice").alias(f"{side}_choice")
        )
        matches = matches.join(choices, ["group", side])
    agreed = (col("a_choice") == col("b_choice")).cast("int")
    return _sum_partial_counts(
        union_by_name(
            [
                pairs,
                matches.select(
                    "a", "b", lit(1).alias("shared"), agreed.alias("agreed")
                ),
            ]
        )
    )


def _sum_partial_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("a", "b").agg(
        F.sum("shared").alias("shared"), F.sum("agreed").alias("agreed")
    )


def _compute_group_stats(entries: DataFrame) -> DataFrame:
    """Materialize each group's ``size`` and ``anchor``, the MinHash of its members."""
    min_hash = F.min(xxhash64("member")).alias("anchor")
    return materialize(entries.groupBy("group").agg(count("*").alias("size"), min_hash))


def _assign_buckets(groups: DataFrame, stripe_size: int) -> DataFrame:
    """Assign a bucket (``bundle``) and a number of ``stripes`` to each group with at least two members."""
    load = greatest(
        lit(1 / GROUPS_PER_BUCKET),
        least("size", lit(2 * stripe_size)) / ENTRIES_PER_BUCKET,
    )
    groups = groups.filter(col("size") > 1).withColumn("load", load)
    # Small groups gain little from co-location and rarely share a MinHash, so pack them into common buckets.
    groups = groups.withColumn(
        "anchor", when(col("size") > SMALL_GROUP_SIZE, col("anchor")).otherwise(0)
    )
    shard_counts = aggregate_by_key(
        groups, ["anchor"], ceil(F.sum("load")).alias("shards")
    )
    return groups.join(shard_counts, "anchor").select(
        "group",
        xxhash64("anchor", pmod(xxhash64("group"), "shards")).alias("bundle"),
        ceil(col("size") / stripe_size).alias("stripes"),
    )


def _count_pairs_per_bucket(
    entries: DataFrame, groups: DataFrame, stripe_size: int
) -> DataFrame:
    """Compute partial pair counts per bucket. A large group is spread over one bucket per pair of stripes."""
    bucketed_entries = (
        entries.join(materialize(_assign_buckets(groups, stripe_size)), "group")
        .withColumn("stripe", pmod(xxhash64("member"), "stripes"))
        .withColumn("facing", explode(sequence(lit(0), col("stripes") - 1)))
        .select(
            "bundle",
            "stripes",
            least("stripe", "facing").alias("low"),
            greatest("stripe", "facing").alias("high"),
            signum(col("stripe") - col("facing")).alias("side"),
            "group",
            "member",
            "choice",
        )
    )

    def count_pairs(bucket: pa.Table) -> pa.Table:
        members = pc.unique(bucket["member"]).sort()
        row = pc.index_in(bucket["member"], members).to_numpy()
        column, choice = (
            pc.index_in(bucket[name], pc.unique(bucket[name])).to_numpy()
            for name in ("group", "choice")
        )
        group_choice = np.unique(
            column * (choice.max() + 1) + choice, return_inverse=True
        )[1]
        membership, choices = (
            np.zeros((len(members), idx.max() + 1), np.float32)
            for idx in (column, group_choice)
        )
        membership[row, column] = choices[row, group_choice] = 1
        side = np.zeros(len(members))
        side[row] = bucket["side"].to_numpy()
        results = []
        for start in range(0, len(members), stripe_size):
            block = slice(start, start + stripe_size)
            shared = membership[block] @ membership[start:].T
            agreed = choices[block] @ choices[start:].T
            # Keep pairs whose sides sum to zero: within a single stripe (0 and 0) or across two stripes (-1 and 1).
            a, b = np.nonzero(
                np.triu(shared > 0, 1) & (side[block, None] == -side[None, start:])
            )
            counts = {
                "shared": shared[a, b].astype(np.int64),
                "agreed": agreed[a, b].astype(np.int64),
            }
            results.append(
                pa.table(
                    {
                        "a": members.take(a + start),
                        "b": members.take(b + start),
                        **counts,
                    }
                )
            )
        return pa.concat_tables(results)

    buckets = bucketed_entries.groupBy("bundle", "stripes", "low", "high")
    member_type = entries.schema["member"].dataType.simpleString()
    return buckets.applyInArrow(
        count_pairs, f"a {member_type}, b {member_type}, shared bigint, agreed bigint"
    )
