import random
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import col, explode, lit

from curul.operators.cooccurrence import cooccurrence
from curul.sources.scratch import materialize
from tests.comparison import assert_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

SCHEMA = "group string, member string, choice string"


@pytest.mark.parametrize(
    ("min_shared", "stripe_members"), [(1, 512), (1, 4), (3, 512), (3, 4)]
)
def test_pair_counts_match_brute_force(frame, min_shared, stripe_members):
    rng = random.Random(1)
    members = ["", "é", "Z", *(f"m{number}" for number in range(20))]
    rows = [
        (f"g{group}", member, rng.choice("ab"))
        for group, size in enumerate([1, 2, 2, 3, 4, 4, 5, 9, 9, 14, 23] * 2)
        for member in rng.sample(members, size)
    ]
    shared_counts = Counter()
    agreed_counts = Counter()
    for (group, a, a_choice), (other_group, b, b_choice) in product(rows, rows):
        if group == other_group and a < b:
            shared_counts[a, b] += 1
            agreed_counts[a, b] += a_choice == b_choice
    expected = [
        (*pair, count, agreed_counts[pair])
        for pair, count in shared_counts.items()
        if count >= min_shared
    ]
    assert_rows(cooccurrence(frame(SCHEMA, rows), min_shared, stripe_members), expected)


def test_large_groups_do_not_cause_pair_explosion(spark, frame):
    large_groups_df = spark.range(100_000).select(
        explode(lit(["x", "y"])), col("id").cast("string"), lit("a")
    )
    small_groups_df = spark.range(100_000).select(
        (col("id") % 50_000).cast("string"), col("id").cast("string"), lit("a")
    )
    pairs_df = cooccurrence(
        materialize(frame(SCHEMA, []).union(large_groups_df).union(small_groups_df)),
        min_shared=3,
    )
    assert_rows(pairs_df.groupBy("shared", "agreed").count(), [(3, 3, 50_000)])
