import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from curul.llm.grid_join import (
    IntervalJoin,
    find_candidate_block_pairs,
    with_embedding_links,
)
from curul.llm.jobs import near_duplicate_embeddings
from tests.comparison import assert_rows
from tests.llm.corpus import (
    collect_checking_passthrough,
    run_llm_sql_file,
    with_conflicting_columns,
)
from tests.side_by_side import run_concurrently

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


def cosine_adjacency_matrix(points: np.ndarray) -> np.ndarray:
    unit_vectors = points / np.linalg.norm(points, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T >= 0.95


@run_concurrently
@pytest.mark.parametrize("width, block_bytes", [(4, 500), (24, 20_000)])
def test_links_and_components_match_brute_force(frame, width, block_bytes):
    rng = np.random.default_rng(width)
    points = (
        rng.normal(size=(60, width))[rng.integers(0, 60, 700)]
        + rng.normal(size=(700, width)) * 0.22
    )
    points[:150] = points[0] + rng.normal(size=(150, width)) * 0.001
    points[150:200] = points[150]
    points = rng.permutation(points)
    adjacency = cosine_adjacency_matrix(points)
    component_ids = np.arange(700)
    while (
        (propagated_ids := np.where(adjacency, component_ids, 700).min(axis=1))
        < component_ids
    ).any():
        component_ids = propagated_ids
    actual_df = with_embedding_links(
        frame(VECTORS_SCHEMA, enumerate(points.tolist())),
        block_bytes=block_bytes,
        leaf_size=8,
    )
    expected = zip(
        range(700),
        (adjacency.sum(axis=1) - 1).tolist(),
        component_ids.tolist(),
        (component_ids == np.arange(700)).tolist(),
    )
    assert_rows(actual_df.drop("embedding"), expected)


@run_concurrently
def test_candidate_pairs_exclude_distant_blocks(frame):
    points_df = frame(
        "block bigint, coordinates array<double>", [(n, [n * 1.0]) for n in range(1100)]
    )
    assert_rows(
        find_candidate_block_pairs(points_df, 1100, 1, 1.5),
        [(n, m) for n in range(1100) for m in (n, n + 1) if m < 1100],
    )


def test_interval_join_skips_comparisons_for_distant_and_dense_intervals():
    angles = np.sort(np.append(np.linspace(0, 3, 1000), np.linspace(1, 1.001, 1000)))
    points = np.column_stack([np.cos(angles), np.sin(angles)])
    rows = [
        {"position": n, "copies": 1, "coordinates": xy, "vector": xy}
        for n, xy in enumerate(points.tolist())
    ]
    interval_join = IntervalJoin(pa.Table.from_pylist(rows), 2, 0.95, 16)
    interval_join.join((0, 2000), (0, 2000))
    assert (
        interval_join.findings()["links"].to_pylist()
        == (cosine_adjacency_matrix(points).sum(axis=1) - 1).tolist()
    )
    assert interval_join.comparisons < 2000**2 / 40


@run_concurrently
def test_handles_edge_case_rows(frame):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (5, [1.0, 0.0]),
        (5, [1.0, -0.0]),
        (None, [2.0]),
        (7, [1e300, 1e299]),
        (8, [0.0, 1e-300]),
        (None, [-1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        frame(VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    records = collect_checking_passthrough(with_embedding_links(embeddings_df))
    expected = [(5, 3, 5, True)] * 2 + [
        (None, 3, 5, False),
        (7, 3, 5, False),
        (None, 0, None, True),
    ]
    expected += [(n, 0, n, True) for n in (8, *range(10, 18))]
    actual = [
        (row["vec_id"], row["n_links"], row["component_id"], row["kept"])
        for row in records
    ]
    assert Counter(actual) == Counter(expected)


@run_concurrently
def test_cosine_threshold_is_inclusive(frame):
    rows = [
        (1, [1.0, 0.0, 0.0, 0.0, 0.0]),
        (2, [19.0, 6.0, 1.0, 1.0, 1.0]),
        (3, [19.0, -6.0, -1.0, -1.0, -1.000001]),
    ]
    assert_rows(
        with_embedding_links(frame(VECTORS_SCHEMA, rows)).select("vec_id", "n_links"),
        [(1, 1), (2, 1), (3, 0)],
    )


@run_concurrently
def test_empty_input_returns_no_rows(frame):
    assert_rows(with_embedding_links(frame(VECTORS_SCHEMA, [])), [])


@run_concurrently
def test_sample_matches_reference_sql(spark, sample):
    assert_rows(
        near_duplicate_embeddings(spark, sample),
        run_llm_sql_file("near_duplicate_embeddings", sample),
    )
