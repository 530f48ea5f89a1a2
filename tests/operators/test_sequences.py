import random
import statistics
from itertools import groupby

import pytest
from pyspark.sql.functions import col, count, desc, floor, lit

from curul.operators.medians import exact_median
from curul.operators.sequences import (
    merge_intervals,
    with_row_number,
    find_runs,
    top_n_per_key,
)
from tests.comparison import assert_rows, get_executed_plan
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

SCHEMA = "key string, time int, value string"


def generate_random_histories() -> dict:
    rng = random.Random(1)
    return {
        key: [
            (time, rng.choice(["a"] * 5 + ["b", None]))
            for time in sorted(rng.sample(range(300), length))
        ]
        for key, length in (("long", 150), ("short", 1), (None, 30))
    }


@pytest.mark.parametrize("period_length", [1, 7, 1000])
def test_runs_are_independent_of_period_length(frame, period_length):
    histories = generate_random_histories()
    expected = []
    for key, history in histories.items():
        runs = [
            (value, [time for time, _ in run])
            for value, run in groupby(history, key=lambda row: row[1])
        ]
        for (value, times), (next_value, next_times) in zip(
            runs, [*runs[1:], (None, [None])]
        ):
            period_count = len({time // period_length for time in times})
            expected.append(
                (
                    key,
                    value,
                    times[0],
                    times[-1],
                    len(times),
                    period_count,
                    next_value,
                    next_times[0],
                )
            )
    df = frame(
        SCHEMA, [(key, *row) for key, history in histories.items() for row in history]
    )
    assert_rows(
        find_runs(df, "key", "value", "time", floor(col("time") / period_length)),
        expected,
    )


def test_row_numbers_are_consecutive_across_periods(frame):
    histories = generate_random_histories()
    expected = [
        (key, *row, row_number)
        for key in ("long", "short")
        for row_number, row in enumerate(histories[key], 1)
    ]
    df = frame(SCHEMA, [row[:-1] for row in expected])
    assert_rows(
        with_row_number(df, "key", "time", floor(col("time") / 7), "place"), expected
    )


def test_merges_adjacent_and_nested_intervals(frame):
    intervals_df = frame(
        "key int, start int, end int",
        [(1, 0, 9), (1, 1, 2), (1, 5, 6), (1, 9, 10), (1, 12, 13), (2, 1, 2)],
    )
    assert_rows(
        merge_intervals(intervals_df, ["key"], count("*")),
        [(1, 0, 10, 4), (1, 12, 13, 1), (2, 1, 2, 1)],
    )
    assert_rows(
        merge_intervals(intervals_df, ["key"], slack=lit(2)), [(1, 0, 13), (2, 1, 2)]
    )


def test_top_n_applies_partial_limit_before_shuffle(spark):
    top_df = top_n_per_key(
        spark.range(0, 100, 1, 4).withColumn("key", col("id") % 2),
        "key",
        [desc("id")],
        2,
    )
    assert_rows(top_df, [(98, 0, 1), (96, 0, 2), (99, 1, 1), (97, 1, 2)])
    assert "2, Partial" in get_executed_plan(top_df)


def test_medians_are_exact_for_groups_much_larger_than_quantile_sketch(frame):
    rng = random.Random(1)
    groups = {
        "one": [5],
        "two": [1, 4],
        "ties": [0] * 500 + [9] * 500,
        "even": [rng.randrange(-(10**6), 10**6) for _ in range(3000)],
        "odd": [rng.randrange(100) ** 3 for _ in range(2001)],
    }
    df = frame(
        "key string, value bigint",
        [(key, value) for key in groups for value in [*groups[key], None]],
    )
    medians_df = exact_median(df, "key", "value", "median", accuracy=50)
    assert_rows(
        medians_df,
        [(key, float(statistics.median(values))) for key, values in groups.items()],
    )
