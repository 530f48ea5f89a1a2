"""Check that approximate aggregates stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from curul.analytics.estimates import (
    PERCENTILES,
    approx_active_people,
    approx_asset_quantiles,
)
from tests.comparison import run_sql_file, collect_sorted_rows
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


@pytest.mark.parametrize("tables", ["sample", "odd", "blank"])
def test_approx_active_people_is_within_five_percent(spark, inputs, tables):
    source = inputs[tables]
    exact = {
        row[:2]: row[2:]
        for row in run_sql_file("analytics/exact_active_people.sql", source)
    }
    estimated = collect_sorted_rows(approx_active_people(spark, source))
    assert len(estimated) == len(exact)
    for group, year, mark_count, person_count in estimated:
        assert mark_count == exact[group, year][0]
        assert person_count == pytest.approx(exact[group, year][1], rel=0.05, abs=2)


@pytest.mark.parametrize("tables", ["sample", "odd", "blank"])
def test_approx_quantiles_are_declared_values_within_half_percent_rank_error(
    spark, inputs, tables
):
    source = inputs[tables]
    declared = {
        row[:2]: row[2]
        for row in run_sql_file("analytics/sorted_declared_values.sql", source)
    }
    estimated = collect_sorted_rows(approx_asset_quantiles(spark, source))
    assert len(estimated) == len(declared) * len(PERCENTILES)
    for section, kind, pct, count, amount in estimated:
        values = declared[section, kind]
        margin = 0.005 * count + 1
        assert count == len(values) and amount in values
        assert (
            bisect_left(values, amount) + 1 - margin
            <= count * pct / 100
            <= bisect_right(values, amount) + margin
        )
