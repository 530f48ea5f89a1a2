"""Marks are deduplicated per person and day, so no task sorts all its marks. All names are synthetic."""

from itertools import takewhile

import pytest

from curul.jobs import find_jobs
from curul.plans.plenary.roll_calls import (
    VOTE,
    get_current_marks,
    get_delivered_marks,
    deduplicate_marks,
)
from curul.sources.raw import RawData
from tests.comparison import assert_rows, get_executed_plan, collect_sorted_rows

JOBS = find_jobs()


def operators_from_explode_to_shuffle(df) -> str:
    """Return the plan operators from the first explode of days into marks up to the next shuffle."""
    lines = get_executed_plan(df).splitlines()
    agg_index = next(
        index
        for index, line in enumerate(lines)
        if "ObjectHashAggregate(keys=[person" in line
    )
    return "\n".join(
        takewhile(
            lambda line: "Exchange" not in line, downstream_operators(lines, agg_index)
        )
    )


def downstream_operators(lines: list[str], index: int):
    """Yield the plan lines downstream of the operator at ``index``, nearest first."""
    depths = [len(line) - len(line.lstrip(" :+-")) for line in lines]
    for candidate in reversed(range(index)):
        if depths[candidate] < depths[index]:
            index = candidate
            yield lines[index]


@pytest.mark.parametrize(("kind", "with_group"), [(None, True), (VOTE, False)])
def test_current_marks_match_deduplicated_deliveries(spark, odd, kind, with_group):
    raw = RawData(spark, odd)
    assert_rows(
        get_current_marks(raw, kind, with_group),
        collect_sorted_rows(
            deduplicate_marks(get_delivered_marks(raw, kind, with_group))
        ),
    )


def test_membership_history_does_not_sort_delivered_marks(spark, odd, monkeypatch):
    monkeypatch.setattr("curul.analytics.groups.materialize", lambda df: df)
    assert "Sort" not in operators_from_explode_to_shuffle(
        JOBS["group_membership_history"](spark, odd)
    )


def test_scorecard_avoids_sorting_marks_and_combines_sources_in_one_aggregate(
    spark, odd
):
    df = JOBS["member_scorecard"](spark, odd)
    last_stage = get_executed_plan(df).partition("Exchange")[0]
    assert "Sort" not in operators_from_explode_to_shuffle(df)
    assert "Join" not in last_stage and last_stage.count("Aggregate") == 1


def test_party_group_flows_selects_latest_seats_from_one_mark_per_day(spark, odd):
    operators = operators_from_explode_to_shuffle(JOBS["party_group_flows"](spark, odd))
    assert "Generate inline(slice(" in operators and operators.count("Aggregate") == 1


def test_tally_reconciliation_avoids_sorting_marks_and_shares_aggregate_with_group_totals(
    spark, odd
):
    operators = operators_from_explode_to_shuffle(
        JOBS["tally_reconciliation"](spark, odd)
    )
    assert "Sort" not in operators and "Union" in operators
