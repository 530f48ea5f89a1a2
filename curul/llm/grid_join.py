"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

For unit vectors, a cosine similarity threshold is equivalent to a distance threshold epsilon, and projection never
increases distance. Vectors are sorted by their cell in an epsilon-wide grid over the leading principal components, then
recursively self-joined: interval pairs whose bounding boxes are more than epsilon apart are pruned, and the rest are
split. Spark runs the recursion down to blocks of bounded size, and a task continues it for each block pair.

Tasks return per-vector link counts and a spanning forest, never the full edge list.
"""

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from curul.llm.arrays import to_list_array, iter_key_runs, union_sets
from curul.llm.tables import (
    AliasedFrame,
    materialise,
    materialise_result,
    with_position,
)
from curul.llm.vectors import (
    normalise_rows,
    to_padded_matrix,
    rescale_rows,
    rowwise_dot,
    valid_vector_or_null,
)
from curul.operators.components import connected_components
from curul.operators.joins import aggregate_by_key

# A vector is shuffled once per block pair it belongs to, so use the largest size at which two blocks fit in a task.
BLOCK_BYTES = 16 << 20
GRID_DIMENSIONS = 16
LEAF_SIZE = 256
# Number of sub-intervals that Spark splits an interval of blocks into at each level.
FAN_OUT = 32
# Bounds are treated as inconclusive within this margin, which is far larger than floating-point rounding error.
TOLERANCE = 1e-9


def with_embedding_links(
    embeddings: DataFrame,
    min_cosine: float = 0.95,
    grid_dimensions: int = GRID_DIMENSIONS,
    block_bytes: int = BLOCK_BYTES,
    leaf_size: int = LEAF_SIZE,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``min_cosine``. The join is exact in double precision.

    Adds ``n_links`` (the number of other rows linked directly), ``component_id`` (the smallest ``vec_id`` in the row's
    connected component, including its own) and ``kept`` (whether ``component_id`` is the row's own id).

    Returns one row per input row, so empty input gives empty output. Vectors that are null, empty or zero, or contain a
    null or non-finite element, are never linked. Shorter vectors are zero-padded. Duplicate rows link to each other and
    get the same result. ``component_id`` is null only if every id in the component is null. Other columns pass through
    unless an output column has the same name.
    """
    if not -1 <= min_cosine <= 1 or min(grid_dimensions, leaf_size) < 1:
        raise ValueError("a cosine lies between -1 and 1, and all sizes are positive")
    aliased = AliasedFrame(embeddings)
    vectors = aliased.frame.withColumn(
        "vector", valid_vector_or_null(aliased["embedding"])
    )

    def compute_link_summary() -> DataFrame:
        aggregates = F.count("*").alias("copies"), F.min(aliased["vec_id"]).alias("id")
        distinct_vectors = materialise(
            vectors.filter("vector IS NOT NULL").groupBy("vector").agg(*aggregates)
        )
        count, width = distinct_vectors.agg(
            F.count("*"), coalesce(F.max(size("vector")), lit(1))
        ).first()
        points = _sort_by_grid_cell(
            distinct_vectors,
            width,
            min(grid_dimensions, width),
            _cosine_to_radius(min_cosine),
        )
        block_size = _block_size(
            count,
            width,
            block_bytes,
            points.sparkSession.sparkContext.defaultParallelism,
        )
        points = points.withColumn("block", expr(f"position DIV {block_size}"))
        pairs = find_candidate_block_pairs(
            points,
            -(-count // block_size),
            min(grid_dimensions, width),
            _cosine_to_radius(min_cosine),
        )
        return _summarise_links(
            points,
            materialise(_join_blocks(points, pairs, width, min_cosine, leaf_size)),
        )

    linked = vectors.join(
        materialise_result(embeddings.sparkSession, compute_link_summary),
        "vector",
        "left",
    ).withColumns(
        {
            "n_links": coalesce("n_links", lit(0)),
            "component_id": coalesce("component_id", aliased["vec_id"]),
        }
    )
    linked = linked.withColumn(
        "kept", col("component_id").eqNullSafe(aliased["vec_id"])
    )
    return aliased.restore(linked, ["n_links", "component_id", "kept"])


def find_candidate_block_pairs(
    points: DataFrame, block_count: int, dimensions: int, radius: float
) -> DataFrame:
    """Return the block pairs (``left <= right``) whose ``coordinates`` bounding boxes are at most ``radius`` apart."""
    low_cols, high_cols = (
        [f"{side}_{axis}" for axis in range(dimensions)] for side in ("low", "high")
    )
    corners = (
        col("coordinates")[axis].alias(name)
        for names in (low_cols, high_cols)
        for axis, name in enumerate(names)
    )
    box_aggregates = [F.min(name).alias(name) for name in low_cols] + [
        F.max(name).alias(name) for name in high_cols
    ]
    block_boxes = materialise(
        points.select("block", *corners).groupBy("block").agg(*box_aggregates)
    )

    def axis_gap(low: str, high: str):
        return greatest(
            col(f"a.{low}") - col(f"b.{high}"),
            col(f"b.{low}") - col(f"a.{high}"),
            lit(0.0),
        )

    interval_sizes = [1]
    while interval_sizes[0] * FAN_OUT < block_count:
        interval_sizes.insert(0, interval_sizes[0] * FAN_OUT)
    pairs = points.sparkSession.range(1).selectExpr("id AS left", "id AS right")
    for interval_size in interval_sizes:
        boxes = block_boxes.groupBy(
            expr(f"block DIV {interval_size}").alias("interval")
        ).agg(*box_aggregates)
        boxes = boxes.select("interval", struct(*low_cols, *high_cols))
        for side, box_col in (("left", "a"), ("right", "b")):
            child_intervals = sequence(
                col(side) * FAN_OUT, col(side) * FAN_OUT + FAN_OUT - 1
            )
            pairs = pairs.withColumn(side, explode(child_intervals)).join(
                boxes.toDF(side, box_col), side
            )
        within_radius = (
            sum(axis_gap(low, high) ** 2 for low, high in zip(low_cols, high_cols))
            <= radius**2
        )
        pairs = pairs.filter((col("left") <= col("right")) & within_radius).select(
            "left", "right"
        )
    return pairs


def _cosine_to_radius(min_cosine: float) -> float:
    return math.sqrt(2 - 2 * min_cosine + TOLERANCE)


def _block_size(count: int, width: int, block_bytes: int, cores: int) -> int:
    """Return the number of vectors per block: as many as fit, unless that leaves fewer block pairs than cores."""
    return max(
        1,
        min(
            block_bytes // (width * np.float64().itemsize),
            -(-count // math.ceil(math.sqrt(2 * cores))),
        ),
    )


def _compute_principal_axes(
    vectors: DataFrame, width: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the mean and leading principal axes of the unit vectors from a moment matrix aggregated in Spark."""

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((width + 1, width + 1))
        for batch in batches:
            augmented = np.column_stack(
                [
                    normalise_rows(to_padded_matrix(batch["vector"], width)),
                    np.ones(len(batch)),
                ]
            )
            moments += augmented.T @ augmented
        flat_indices = np.flatnonzero(np.tril(moments))
        yield pa.record_batch(
            {"cell": flat_indices, "value": moments.flat[flat_indices]}
        )

    partial_sums = vectors.select("vector").mapInArrow(
        sum_moments, "cell bigint, value double"
    )
    sums, moments = partial_sums.groupBy("cell").agg(
        F.sum("value").alias("value")
    ).toArrow(), np.zeros((width + 1, width + 1))
    moments.flat[sums["cell"].to_numpy()] = sums["value"].to_numpy()
    moments /= max(moments[-1, -1], 1)
    mean = moments[-1, :-1]
    return (
        mean,
        np.linalg.eigh(moments[:-1, :-1] - np.outer(mean, mean), "L")[1][:, ::-1][
            :, :dimensions
        ],
    )


def _sort_by_grid_cell(
    vectors: DataFrame, width: int, dimensions: int, radius: float
) -> DataFrame:
    """Add each vector's PCA ``coordinates`` and its ``position`` when sorted by grid cell."""
    mean, axes = _compute_principal_axes(vectors, width, dimensions)

    @arrow_udf("array<double>")
    def project(batch: pa.Array) -> pa.Array:
        coordinates = (normalise_rows(to_padded_matrix(batch, width)) - mean) @ axes
        return to_list_array(coordinates.ravel(), np.full(len(batch), dimensions))

    cells = transform("coordinates", lambda coordinate: floor(coordinate / radius))
    # Materialise before sorting, so rounding differences in a retried task cannot move a row to another range partition.
    projected = materialise(
        vectors.withColumn("coordinates", project("vector"))
    ).withColumn("cells", cells)
    # The secondary sort keys allow a skewed cell to be split across range partitions.
    return with_position(
        projected.orderBy("cells", col("coordinates")[0], xxhash64("vector")).drop(
            "cells"
        )
    )


def _join_blocks(
    points: DataFrame, pairs: DataFrame, width: int, min_cosine: float, leaf_size: int
) -> DataFrame:
    """Join each block pair, returning the ``links`` count and spanning tree ``root`` of each linked ``position``."""

    def join_block_pair(pair_points: pa.Table) -> pa.Table:
        pair_points = pair_points.sort_by("position")
        interval_join = IntervalJoin(pair_points, width, min_cosine, leaf_size)
        blocks = [
            (span.start, span.stop)
            for _, span in iter_key_runs(pair_points["block"].to_numpy())
        ]
        interval_join.join(blocks[0], blocks[-1])
        return interval_join.findings()

    pair_blocks = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    pair_points = points.select(
        "block", "position", "copies", "coordinates", "vector"
    ).join(materialise(pair_blocks), "block")
    return pair_points.groupBy("left", "right").applyInArrow(
        join_block_pair, "position bigint, links bigint, root bigint"
    )


def _summarise_links(points: DataFrame, pair_results: DataFrame) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each distinct ``vector`` that has a link or an exact duplicate."""
    link_counts = pair_results.groupBy("position").agg(F.sum("links").alias("links"))
    n_links = (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links")
    linked = points.join(link_counts, "position", "left").select(
        col("position").alias("node"), "id", "vector", n_links
    )
    linked = materialise(linked.filter("n_links > 0"))
    linked = linked.join(
        connected_components(
            linked.select("node"), pair_results.select("position", "root")
        ),
        "node",
    )
    component_ids = aggregate_by_key(
        linked, ["component"], F.min("id").alias("component_id")
    )
    return linked.join(component_ids, "component").select(
        "vector", "n_links", "component_id"
    )


class IntervalJoin:
    """Recursive similarity join over intervals of grid-ordered points, run within a single task."""

    def __init__(self, points: pa.Table, width: int, min_cosine: float, leaf_size: int):
        self._positions = points["position"].to_numpy()
        self._copies = points["copies"].to_numpy()
        self._vectors = rescale_rows(to_padded_matrix(points["vector"], width))
        self._units = unit_vectors = normalise_rows(self._vectors)
        self._min_cosine = min_cosine
        self._leaf_size = leaf_size
        self._links = np.zeros(len(points), np.int64)
        self._root = np.arange(len(points))
        self.comparisons = 0
        coordinates = to_padded_matrix(points["coordinates"])

        @cache
        def compute_bounds(
            start: int, end: int
        ) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
            centroid = unit_vectors[start:end].mean(axis=0)
            radius = np.linalg.norm(unit_vectors[start:end] - centroid, axis=1).max()
            return (
                coordinates[start:end].min(axis=0),
                coordinates[start:end].max(axis=0),
                centroid,
                radius,
            )

        self._extent = compute_bounds

    def join(self, left: tuple[int, int], right: tuple[int, int]) -> None:
        """Record the links between two intervals, which must be identical or disjoint."""
        (left_low, left_high, left_centroid, left_radius), (
            right_low,
            right_high,
            right_centroid,
            right_radius,
        ) = (
            self._extent(*left),
            self._extent(*right),
        )
        gaps = np.maximum(np.maximum(left_low - right_high, right_low - left_high), 0)
        max_sq_distance = 2 - 2 * self._min_cosine
        if gaps @ gaps > max_sq_distance + TOLERANCE:
            return
        (start, end), shorter = sorted(
            [left, right], key=lambda interval: interval[0] - interval[1]
        )
        if (
            np.linalg.norm(left_centroid - right_centroid) + left_radius + right_radius
        ) ** 2 < max_sq_distance - TOLERANCE:
            self._link_all(slice(*left), slice(*right))
        elif end - start <= self._leaf_size:
            self._compare(slice(*left), slice(*right))
        else:
            first_half = (start, (start + end) // 2)
            second_half = ((start + end) // 2, end)
            self_join_pairs = (
                (first_half, first_half),
                (first_half, second_half),
                (second_half, second_half),
            )
            for pair in (
                self_join_pairs
                if left == right
                else ((first_half, shorter), (second_half, shorter))
            ):
                self.join(*pair)

    def findings(self) -> pa.Table:
        """Return the position, link count and spanning tree root of each linked point."""
        linked_indices = np.flatnonzero(self._links)
        roots = self._positions[self._root[linked_indices]]
        return pa.table(
            {
                "position": self._positions[linked_indices],
                "links": self._links[linked_indices],
                "root": roots,
            }
        )

    def _link_all(self, left: slice, right: slice) -> None:
        """Link all pairs in intervals known to be within the threshold, such as a dense cluster of near duplicates."""
        if left == right:
            self._links[left] += self._copies[left].sum() - self._copies[left]
        else:
            self._links[left] += self._copies[right].sum()
            self._links[right] += self._copies[left].sum()
        indices = np.r_[left, right]
        union_sets(self._root, indices, np.full(len(indices), left.start))

    def _compare(self, left: slice, right: slice) -> None:
        cosines = self._units[left] @ self._units[right].T
        self.comparisons += cosines.size
        if cosines.max() < self._min_cosine - TOLERANCE:
            return
        is_candidate = cosines >= self._min_cosine - TOLERANCE
        rows, columns = np.nonzero(
            np.triu(is_candidate, 1) if left == right else is_candidate
        )
        is_linked = cosines[rows, columns] >= self._min_cosine + TOLERANCE
        left_indices = rows + left.start
        right_indices = columns + right.start
        a = self._vectors[left_indices[~is_linked]]
        b = self._vectors[right_indices[~is_linked]]
        is_linked[~is_linked] = (
            rowwise_dot(a, b) / np.sqrt(rowwise_dot(a, a) * rowwise_dot(b, b))
            >= self._min_cosine
        )
        left_indices = left_indices[is_linked]
        right_indices = right_indices[is_linked]
        np.add.at(self._links, left_indices, self._copies[right_indices])
        np.add.at(self._links, right_indices, self._copies[left_indices])
        union_sets(self._root, left_indices, right_indices)
