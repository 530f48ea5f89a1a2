import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, sha1, when

from curul.operators.joins import (
    lookup,
    derive_on_distinct_values,
    delete_not_in,
    recode,
    with_match_flag,
    with_in_list_flag,
)
from tests.comparison import assert_rows, get_executed_plan, collect_sorted_rows

KEYS = [(1,), (2,), (2,), (None,)]


def test_lookup_returns_min_value_without_duplicating_rows(frame):
    lookup_df = frame(
        "key int, value string", [(2, "b"), (2, "a"), (2, None), (None, "z")]
    )
    result_df = lookup(frame("key int", KEYS), "key", lookup_df, "found")
    assert_rows(result_df, [(1, None), (2, "a"), (2, "a"), (None, None)])


def test_match_requires_all_join_key_columns(frame):
    rows = [(1, "a"), (1, "b"), (1, None)]
    flagged_df = with_match_flag(
        frame("x int, y string", rows),
        ["x", "y"],
        frame("x int, y string", rows[::2]),
        "known",
    )
    assert_rows(flagged_df, [(1, "a", True), (1, "b", False), (1, None, False)])


def test_recode_is_not_transitive(frame):
    replacements_df = frame("old int, new int", [(1, 2), (2, 3), (None, 4)])
    assert_rows(
        recode(frame("key int", KEYS), "key", replacements_df),
        [(2,), (3,), (3,), (None,)],
    )


@pytest.mark.parametrize(
    ("listed", "answers"),
    [
        ([], [False, False, False, False]),
        ([2, 2], [False, True, True, None]),
        ([2, None], [None, True, True, None]),
        ([None], [None, None, None, None]),
    ],
)
def test_in_list_uses_three_valued_logic_and_delete_drops_only_false(
    frame, listed, answers
):
    df = frame("key int", KEYS)
    keys_df = frame("key int", zip(listed))
    assert_rows(
        with_in_list_flag(df, "key", keys_df, "member"),
        [(*row, flag) for row, flag in zip(KEYS, answers)],
    )
    assert_rows(
        delete_not_in(df, "key", keys_df),
        [row for row, flag in zip(KEYS, answers) if flag is not False],
    )


@pytest.mark.parametrize("fits", [True, False])
def test_derive_on_distinct_values_respects_broadcast_limit_and_handles_nulls(
    frame, fits
):
    df = frame("key int", KEYS)
    next_key = coalesce(col("key") + 1, lit(0))
    derived_df = derive_on_distinct_values(
        df,
        df,
        lambda keys_df: keys_df.withColumn("next", next_key),
        10**6 if fits else 10,
    )
    assert_rows(derived_df, [(1, 2), (2, 3), (2, 3), (None, 0)])
    assert ("Join" in get_executed_plan(derived_df)) == fits


def test_derive_on_distinct_values_applies_broadcast_limit_to_uncompressed_size(frame):
    df = frame("name string", [("a" * 100_000,), ("b" * 100_000,)])
    derived_df = derive_on_distinct_values(
        df, df, lambda names_df: names_df.withColumn("length", length("name")), 100_000
    )
    assert "Join" not in get_executed_plan(derived_df)
    assert_rows(derived_df.select("length"), [(100_000,), (100_000,)])


def test_uses_skew_join_when_lookup_table_is_too_large_to_broadcast(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
        }
    )
    skewed_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    df = spark.range(0, 60_000, 1, 8).select(
        skewed_key.alias("key"), sha1(col("id").cast("string")).alias("text")
    )
    joined_df = lookup(
        df, "key", spark.range(60_000).select("id", col("id") + 1), "value"
    )
    aggregated_df = joined_df.groupBy("key").agg(F.max("text"), F.max("value"))
    assert all(value == key + 1 for key, _, value in collect_sorted_rows(aggregated_df))
    assert "skew=true" in get_executed_plan(aggregated_df)
