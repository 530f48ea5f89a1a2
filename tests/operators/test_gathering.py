import pytest
from pyspark.sql.functions import arrays_zip, inline

from curul.operators.gathering import collect_within_partitions
from curul.plans.plenary.roll_calls import ballots
from curul.sources.raw import RawData
from tests.comparison import assert_rows, get_executed_plan
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently

ROWS = [
    ("a", 1, "x"),
    (None, None, ""),
    ("a", 1, "x"),
    ("", 2, None),
    ("a", None, "y"),
    (None, 3, "z"),
]


@pytest.mark.parametrize(("rows_per_batch", "gathered_rows"), [(3, 5), (100, 3)])
def test_emits_one_row_per_key_per_batch_and_drops_only_duplicates(
    frame, rows_per_batch, gathered_rows
):
    df = frame("key string, number int, text string", ROWS).coalesce(1)
    aggregated_df = collect_within_partitions(df, ["key"], rows_per_batch)
    assert aggregated_df.count() == gathered_rows
    assert_rows(
        aggregated_df.select("key", inline(arrays_zip("number", "text"))), set(ROWS)
    )


def test_names_are_slugified_once_after_map_side_aggregation(spark, odd):
    downstream_plan, upstream_plan = get_executed_plan(
        ballots(RawData(spark, odd))
    ).split("MapInArrow")
    assert (
        downstream_plan.count("translate(") == 1 and "translate(" not in upstream_plan
    )
