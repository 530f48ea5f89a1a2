"""Evaluate the models on held-out data and check that they handle edge-case and empty input."""

import math
from collections import Counter

import numpy as np
import pytest

from curul.definitions import read_sql
from curul.models.absence import absence_forecast
from curul.models.bills import bill_passage_model, committee_routing_model
from curul.models.evaluation import TRAINING_ENDS
from curul.models.ideal_points import ideal_points
from tests.comparison import (
    assert_matches_sql,
    assert_rows,
    run_sql_file,
    collect_sorted_rows,
)
from tests.odd_tables import generate_edge_case_tables
from tests.side_by_side import run_concurrently

pytestmark = run_concurrently


def test_absence_forecast_beats_overall_rate_baseline(spark, sample, warehouse):
    forecast_df = absence_forecast(spark, sample, warehouse.folder.path)
    assert_matches_sql(
        forecast_df.drop("predicted"), read_sql("models/absence_records.sql"), sample
    )
    [(baseline_rate,)] = run_sql_file("models/past_absence_rate.sql", sample)
    actual, predicted = np.array(
        collect_sorted_rows(forecast_df.select("actual", "predicted"))
    ).T
    assert 0 <= predicted.min() and predicted.max() <= 1
    assert np.mean((predicted - actual) ** 2) <= 0.9 * np.mean(
        (baseline_rate - actual) ** 2
    )
    metrics_df = warehouse.read("absence_forecast_quality").select(
        "squared_error", "baseline_squared_error"
    )
    assert_rows(
        metrics_df,
        [
            [
                float(np.mean((estimate - actual) ** 2))
                for estimate in (predicted, baseline_rate)
            ]
        ],
    )


def test_passage_model_ranks_enacted_bills_higher(spark, sample, warehouse):
    scored_df = bill_passage_model(spark, sample, warehouse.folder.path)
    assert_matches_sql(
        scored_df.drop("probability"),
        read_sql("models/later_bill_outcomes.sql"),
        sample,
    )
    rows = collect_sorted_rows(scored_df)
    positives, negatives = (
        np.array([score for _, label, score in rows if label == target])
        for target in (True, False)
    )
    auc = (np.sign(positives[:, None] - negatives).mean() + 1) / 2
    assert auc >= 0.57
    assert warehouse.read(
        "bill_passage_quality"
    ).first().area_under_roc == pytest.approx(auc, abs=0.001)


def test_committee_routing_accuracy_exceeds_50_percent(spark, sample, warehouse):
    predictions_df = committee_routing_model(spark, sample, warehouse.folder.path)
    assert_matches_sql(
        predictions_df.drop("predicted"),
        read_sql("models/later_bill_committees.sql"),
        sample,
    )
    rows = collect_sorted_rows(predictions_df)
    assert all(predicted for _, _, predicted in rows)
    correct = [actual == predicted for _, actual, predicted in rows if actual]
    assert np.mean(correct) > 0.5
    assert_rows(
        warehouse.read("committee_routing_quality"),
        [(len(correct), float(np.mean(correct)))],
    )


def test_ideal_points_beat_per_vote_majority_baseline(spark, sample):
    points = {
        (kind, item): point
        for kind, item, *point in collect_sorted_rows(ideal_points(spark, sample))
    }
    ballots = run_sql_file("models/decided_ballots.sql", sample)
    vote_counts = Counter((vote, is_yes) for _, vote, is_yes in ballots)
    errors = 0
    for person, vote, is_yes in ballots:
        (_, *position, _), (_, *direction, intercept) = (
            points["person", person],
            points["vote", vote],
        )
        errors += (np.dot(position, direction) + intercept > 0) != is_yes
    assert sum(point[0] for point in points.values()) == 2 * len(ballots)
    assert errors <= 0.7 * sum(
        min(count, vote_counts[vote, False])
        for (vote, is_yes), count in vote_counts.items()
        if is_yes
    )


@pytest.mark.parametrize(
    "model", [absence_forecast, bill_passage_model, committee_routing_model]
)
def test_edge_case_predictions_do_not_leak_future_outcomes(
    spark, odd, raw_folder, model
):
    tables = generate_edge_case_tables(seed=1)
    held_out_ids = {
        bill["id"]
        for bill in tables["proyecto_ley"]
        if (bill["presentacion_fecha"] or "") >= TRAINING_ENDS
    }
    updates = {
        "proyecto_ley": (
            lambda bill: bill["id"] in held_out_ids,
            {"ultima_comision": "Otra"},
        ),
        "seguimiento": (
            lambda event: event["proyecto_ley_id"] in held_out_ids,
            {"estado": "Archivado"},
        ),
        "acta_congresista": (
            lambda record: (record["fecha"] or "") >= TRAINING_ENDS,
            {"resultado": "AUS"},
        ),
    }
    for name, (is_held_out, overrides) in updates.items():
        tables[name] = [
            row | overrides if is_held_out(row) else row for row in tables[name]
        ]
    before_df = model(spark, odd)
    after_df = model(spark, raw_folder(**tables))
    predictions = collect_sorted_rows(before_df.select(before_df[0], before_df[-1]))
    assert predictions and all(prediction is not None for _, prediction in predictions)
    assert collect_sorted_rows(before_df) != collect_sorted_rows(after_df)
    assert_rows(after_df.select(after_df[0], after_df[-1]), predictions)


def test_edge_case_ideal_points_are_finite_and_independent_of_row_order(
    spark, odd, raw_folder
):
    points = collect_sorted_rows(ideal_points(spark, odd, iterations=2))
    assert points and all(
        math.isfinite(x + y + (intercept or 0)) for *_, x, y, intercept in points
    )
    reversed_input = raw_folder(
        acta_congresista=generate_edge_case_tables(seed=1)["acta_congresista"][::-1]
    )
    assert_rows(ideal_points(spark, reversed_input, iterations=2), points)


@pytest.mark.parametrize(
    "model",
    [absence_forecast, bill_passage_model, committee_routing_model, ideal_points],
)
def test_empty_input_returns_no_predictions(spark, blank, model):
    assert_rows(model(spark, blank), [])
