import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from curul.llm.jobs import nearest_embeddings
from curul.llm.neighbours import MAX_BROADCAST_BYTES, build_index, recall, search_index
from curul.llm.vantage_trees import TopKSearch, build_tree
from curul.llm.vectors import normalise_rows
from tests.comparison import assert_rows, get_executed_plan
from tests.llm.corpus import run_llm_sql_file, with_conflicting_columns
from tests.side_by_side import run_concurrently

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"

parametrize_join_strategy = pytest.mark.parametrize(
    "limit", [0, MAX_BROADCAST_BYTES], ids=["shuffled", "broadcast"]
)


def test_larger_approximation_factor_reduces_comparisons_and_factor_one_is_exact():
    points = np.random.default_rng(0).normal(size=(4000, 5))
    order, shells = build_tree(points, 16)
    dot_products = points[:100] @ points.T - np.eye(100, 4000) * 1e9
    exact_neighbours = np.argsort(-dot_products)[:, :10]
    comparison_counts = []
    recalls = []
    for factor in (1, 1.25, 4):
        search = TopKSearch(points[order], order, shells, 16)
        _, neighbours = search.run(points[:100], np.arange(100), 10, factor)
        comparison_counts.append(search.comparisons)
        recalls.append(
            np.mean(
                [
                    np.isin(expected, actual)
                    for expected, actual in zip(exact_neighbours, neighbours)
                ]
            )
        )
    assert (
        dot_products.size
        > comparison_counts[0]
        > comparison_counts[1]
        > comparison_counts[2]
    )
    assert recalls[0] == 1 and recalls[1] >= 0.9 and recalls[2] < 1


@run_concurrently
@parametrize_join_strategy
def test_exact_search_matches_brute_force_across_shards_and_ties(frame, limit):
    points = np.random.default_rng(1).integers(-3, 4, (600, 3)) + 0.5
    points[::3] = points[0]
    embeddings_df = frame(VECTORS_SCHEMA, enumerate(points.tolist()))
    expected = []
    for query_id in range(0, 600, 7):
        ranked = sorted(
            (-float(score), vec_id)
            for vec_id, score in enumerate(points @ points[query_id])
            if vec_id != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(ranked[:6], 1)
        ]
    index = build_index(embeddings_df, shard_bytes=4000, leaf_size=4)
    queries_df = embeddings_df.filter("vec_id % 7 = 0")
    assert_rows(
        search_index(
            index, queries_df, k=6, block_bytes=900, max_broadcast_bytes=limit
        ),
        expected,
    )


@run_concurrently
@pytest.mark.parametrize("limit, shuffled", [(1599, True), (1600, False)])
def test_index_is_shuffled_only_when_queries_exceed_broadcast_limit(
    frame, limit, shuffled
):
    embeddings_df = frame(VECTORS_SCHEMA, [(n, [1.0, float(n)]) for n in range(100)])
    actual_df = search_index(
        build_index(embeddings_df),
        embeddings_df,
        block_bytes=400,
        max_broadcast_bytes=limit,
    )
    assert ("hashpartitioning(lane" in get_executed_plan(actual_df)) == shuffled


@run_concurrently
@parametrize_join_strategy
def test_handles_edge_case_rows(frame, limit):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        (1, [1.0, 2.0]),
        (1, [1.0, 2.0]),
        (2, [3.0]),
        (2, [4.0]),
        (3, [1e150, 0.0, 1.0]),
        (None, [1.0, 1.0]),
    ]
    embeddings_df = with_conflicting_columns(
        frame(VECTORS_SCHEMA, [*rows, *enumerate(invalid_vectors, 10)])
    )
    expected = [
        (1, 1, 3, 1e150),
        (1, 2, 2, 3.0),
        (2, 1, 3, 3e150),
        (2, 2, 1, 3.0),
        (3, 1, 2, 3e150),
        (3, 2, 1, 1e150),
    ]
    assert_rows(
        search_index(
            build_index(embeddings_df), embeddings_df, max_broadcast_bytes=limit
        ),
        expected,
    )


@run_concurrently
@parametrize_join_strategy
def test_search_returns_no_rows_without_candidates_or_queries(frame, limit):
    empty_df = frame(VECTORS_SCHEMA, [])
    single_row_df = frame(VECTORS_SCHEMA, [(1, [1.0])])
    for embeddings_df, queries_df in (
        (empty_df, single_row_df),
        (single_row_df, empty_df),
        (single_row_df, single_row_df),
    ):
        assert_rows(
            search_index(
                build_index(embeddings_df), queries_df, max_broadcast_bytes=limit
            ),
            [],
        )


@run_concurrently
def test_production_factor_achieves_high_recall_on_sample(spark, frame, sample):
    schema = "query_id bigint, rank int, vec_id bigint, score double"
    exact_df = frame(schema, run_llm_sql_file("nearest_embeddings_exact", sample))
    assert recall(nearest_embeddings(spark, sample), exact_df) >= 0.99
    assert recall(exact_df.filter("rank <= 5"), exact_df) == 0.25


@run_concurrently
@pytest.mark.parametrize("length", [6, 10, 1000])
def test_large_norm_outlier_does_not_reduce_production_recall(
    spark, frame, tmp_path, length
):
    points = normalise_rows(np.random.default_rng(2).normal(size=(1500, 64)))
    points[1] *= length
    pq.write_table(
        pa.table({"vec_id": range(1500), "embedding": points.tolist()}),
        tmp_path / "embeddings.parquet",
    )
    dot_products = points @ points.T
    np.fill_diagonal(dot_products, -np.inf)
    expected_pairs = [
        (query_id, int(vec_id))
        for query_id in range(0, 1500, 20)
        for vec_id in np.argsort(-dot_products[query_id])[:20]
    ]
    assert (
        recall(
            nearest_embeddings(spark, str(tmp_path)),
            frame("query_id bigint, vec_id bigint", expected_pairs),
        )
        == 1
    )
