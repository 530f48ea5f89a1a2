"""A vantage-point tree (Yianilos, 1993) over one shard of vectors, searched one batch of queries at a time.

The tree is stored implicitly in the order of its points. A node is an index range: the first point is the vantage
point, the nearer half of the rest is its inner child, and the farther half is its outer child.

The inner product is not a metric, so the points are lifted onto a sphere with one extra dimension (Bachrach et al.,
2014). There, a query's nearest neighbour is the point with the largest inner product, and the triangle inequality holds.
"""

import numpy as np

from curul.llm.vectors import normalise_rows, rowwise_dot

# Margin for rounding error in distances on the unit sphere. Differences within it never prune a candidate.
TOLERANCE = 1e-6
# Norms within this ratio are treated as equal, which covers normalised vectors even when stored in half precision.
EQUAL_LENGTH_RATIO = 1.01


def lift_to_unit_sphere(points: np.ndarray) -> np.ndarray:
    """Scale the points uniformly into the unit ball and append a coordinate that puts each on its surface."""
    points = points / np.abs(points).max()
    squared_norms = (points * points).sum(axis=1)
    return np.column_stack(
        [points, np.sqrt(squared_norms.max() - squared_norms)]
    ) / np.sqrt(squared_norms.max())


def have_equal_norms(points: np.ndarray) -> bool:
    """Check whether the points have equal norms, so that lifting preserves the ratios of their distances to a query.

    Otherwise, lifting clusters the low-norm points at the pole, nearly equidistant from every query. Their distance
    ratios are then close to 1, so a search with an approximation factor above 1 would also prune the true neighbours.
    """
    norms = np.linalg.norm(points / np.abs(points).max(), axis=1)
    return bool(norms.max() <= norms.min() * EQUAL_LENGTH_RATIO)


def pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the Euclidean distances between unit vectors in ``left`` and ``right``, which may be a single vector."""
    return np.sqrt(np.maximum(2 - 2 * (left @ right.T), 0))


def child_ranges(start: int, end: int) -> tuple[tuple[int, int], tuple[int, int]]:
    """Return the index ranges of a node's inner and outer children."""
    middle = (start + 1 + end) // 2
    return (start + 1, middle), (middle, end)


def build_tree(points: np.ndarray, leaf_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the point order and each child's min and max distance to its parent's vantage point, by start index."""
    lifted = lift_to_unit_sphere(points)
    order = np.arange(len(points))
    shells = np.zeros((len(points), 2))
    stack = [(0, len(points))]
    while stack:
        start, end = stack.pop()
        if end - start <= leaf_size:
            continue
        # Pick the point farthest from the previous vantage point: boundary points give the widest spread of distances.
        vantage = order[end - 1]
        remaining = order[start : end - 1]
        distances = pairwise_distances(lifted[remaining], lifted[vantage])
        by_distance = np.argsort(distances, kind="stable")
        order[start:end] = np.append(vantage, remaining[by_distance])
        for child_start, child_end in child_ranges(start, end):
            shells[child_start] = distances[
                by_distance[[child_start - start - 1, child_end - start - 2]]
            ]
            stack.append((child_start, child_end))
    return order, shells


class TopKSearch:
    """Top-k maximum inner product search, returning the ``scores`` and ``labels`` of each query's neighbours.

    Labels must be unique and non-negative, and ties go to the smaller label. The point with the query's own label is
    excluded from its results. Unfilled result slots have the label -1.
    """

    def __init__(
        self, points: np.ndarray, labels: np.ndarray, shells: np.ndarray, leaf_size: int
    ):
        self._points = points
        self._sphere = lift_to_unit_sphere(points)
        self._labels = labels
        self._shells, self._leaf_size = shells, leaf_size
        self.comparisons = 0

    def run(
        self,
        queries: np.ndarray,
        query_labels: np.ndarray,
        k: int,
        approx_factor: float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Search, pruning subtrees that cannot hold a point ``approx_factor`` times nearer than the k-th best so far."""
        self._queries, self._own_labels = queries, query_labels
        self._aims = np.column_stack([normalise_rows(queries), np.zeros(len(queries))])
        self._scores, self._found = np.full((len(queries), k), -np.inf), np.full(
            (len(queries), k), -1
        )
        self._radii, self._homes = np.full(len(queries), np.inf), np.zeros(
            len(queries), np.int64
        )
        query_indices = np.arange(len(queries))
        self._descend(0, len(self._points), query_indices)
        self._backtrack(0, len(self._points), query_indices, approx_factor)
        return self._scores, np.where(self._found < 0, -1, self._labels[self._found])

    def _descend(self, start: int, end: int, active: np.ndarray) -> None:
        """Route each query to its leaf and initialise its search radius from that leaf's points."""
        if not len(active):
            return
        if end - start <= self._leaf_size:
            self._homes[active] = start
            self._offer(start, end, active)
            return
        inner, outer = child_ranges(start, end)
        is_inner = (
            pairwise_distances(self._aims[active], self._sphere[start])
            <= self._shells[inner[0], 1]
        )
        self._descend(*inner, active[is_inner])
        self._descend(*outer, active[~is_inner])

    def _backtrack(
        self, start: int, end: int, active: np.ndarray, approx_factor: float
    ) -> None:
        if not len(active):
            return
        if end - start <= self._leaf_size:
            self._offer(start, end, active[self._homes[active] != start])
            return
        distances = self._offer(start, start + 1, active)[:, 0]
        for child_start, child_end in child_ranges(start, end):
            min_distance, max_distance = self._shells[child_start]
            lower_bound = (
                np.maximum(min_distance - distances, distances - max_distance)
                - TOLERANCE
            )
            self._backtrack(
                child_start,
                child_end,
                active[lower_bound * approx_factor <= self._radii[active]],
                approx_factor,
            )

    def _offer(self, start: int, end: int, active: np.ndarray) -> np.ndarray:
        """Update each active query's top k with the points in a range, and return all query-to-point distances."""
        distances = pairwise_distances(self._aims[active], self._sphere[start:end])
        self.comparisons += distances.size
        not_self = self._labels[start:end] != self._own_labels[active, None]
        candidate_mask = not_self & (distances <= self._radii[active, None] + TOLERANCE)
        has_candidates = candidate_mask.any(axis=1)
        if has_candidates.any():
            self._admit(active[has_candidates], candidate_mask[has_candidates], start)
        return distances

    def _admit(
        self, active: np.ndarray, candidate_mask: np.ndarray, start: int
    ) -> None:
        k = self._found.shape[1]
        rows, columns = np.nonzero(candidate_mask)
        slots = k + np.arange(len(rows)) - np.searchsorted(rows, rows)
        pad_width = ((0, 0), (0, slots.max() + 1 - k))
        scores = np.pad(self._scores[active], pad_width, constant_values=-np.inf)
        neighbours = np.pad(self._found[active], pad_width, constant_values=-1)
        scores[rows, slots] = rowwise_dot(
            self._queries[active[rows]], self._points[start + columns]
        )
        neighbours[rows, slots] = start + columns
        top_k = np.lexsort((self._labels[neighbours], -scores, neighbours < 0))[:, :k]
        self._scores[active], self._found[active] = (
            np.take_along_axis(values, top_k, 1) for values in (scores, neighbours)
        )
        kth_neighbour = self._found[active, -1]
        radii = np.linalg.norm(self._aims[active] - self._sphere[kth_neighbour], axis=1)
        self._radii[active] = np.where(kth_neighbour < 0, np.inf, radii)
