"""Exact top-k integer inner product search within score ranges, using a geometric near-neighbor access tree (GNAT).

An extra coordinate maps all vectors onto a sphere. Distance from a query then decreases as the inner product
increases, so a score range corresponds to an annulus around the query. Each node partitions its points by nearest
split point, and each split point stores its minimum and maximum distance to every subtree (Brin, "Near neighbor
search in large metric spaces", 1995). By the triangle inequality, these bound the query's distance to a subtree,
which is pruned if the bounds overlap no annulus. The annuli shrink as results are found.

Floating-point distances are used only for pruning, with a tolerance for rounding error. Leaves are scored exactly.
"""

from dataclasses import dataclass

import numpy as np

_DISTANCE_TOLERANCE = 1e-5
_CANDIDATES_PER_SPLIT_POINT = 3
_SKEW_THRESHOLD = 0.9


@dataclass(frozen=True)
class TreeConfig:
    """Maximum number of subtrees per node and vectors per leaf. Neither affects results."""

    degree: int = 16
    leaf_size: int = 512


@dataclass(frozen=True)
class RangeQueries:
    """A batch of queries, each with a vector, a row tag to exclude, and inclusive score ranges from `lows` to `highs`."""

    vectors: np.ndarray
    tags: np.ndarray
    lows: np.ndarray
    highs: np.ndarray


@dataclass(frozen=True)
class _Node:
    """An internal node. `nearest[i, j]` and `farthest[i, j]` bound the distances from split point i to subtree j."""

    split_points: np.ndarray
    nearest: np.ndarray
    farthest: np.ndarray
    subtrees: list["_Node | np.ndarray"]


class Gnat:
    """A GNAT index over tagged integer vectors. Squared norms of both vectors and queries must fit in 64 bits."""

    def __init__(
        self, vectors: np.ndarray, tags: np.ndarray, config: TreeConfig = TreeConfig()
    ):
        self._vectors = vectors
        self._tags = tags
        self._shape = config
        sq_norms = _squared_norms(vectors)
        self._squared_radius = sq_norms.max()
        self._points = np.column_stack(
            [vectors, np.sqrt(self._squared_radius - sq_norms)]
        )
        self._root = self._grow(np.arange(len(vectors)), np.random.default_rng(0))
        self.pairs_scored = 0

    def search(
        self, queries: RangeQueries, limit: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return (query, range, row, score) arrays for the top `limit` rows per range. Ties go to the lower row index."""
        top_k = _Best(queries, limit, no_row=len(self._vectors))
        self._visit(self._root, np.arange(len(queries.vectors)), top_k)
        filled_slots = np.nonzero(top_k.rows < len(self._vectors))
        return (
            filled_slots[0],
            filled_slots[1],
            top_k.rows[filled_slots],
            top_k.scores[filled_slots],
        )

    def _grow(self, rows: np.ndarray, rng: np.random.Generator) -> "_Node | np.ndarray":
        if len(rows) <= self._shape.leaf_size:
            return rows
        points = self._points[rows]
        degree = min(
            self._shape.degree, 2 * len(rows) // self._shape.leaf_size, len(rows)
        )
        split_points = _farthest_first_traversal(
            rng.choice(points, _CANDIDATES_PER_SPLIT_POINT * degree), degree
        )
        distances = _pairwise_distances(points, split_points)
        assignments = distances.argmin(axis=1)
        if np.bincount(assignments).max() > _SKEW_THRESHOLD * len(rows):
            # No hyperplane separates duplicate points. The distance bounds hold for any partitioning, so split evenly.
            assignments[np.argsort(distances[:, 0])] = (
                np.arange(len(rows)) * degree // len(rows)
            )
        subtree_masks = [
            assignments == subtree_id for subtree_id in np.unique(assignments)
        ]
        min_distances = np.column_stack(
            [distances[mask].min(axis=0) for mask in subtree_masks]
        )
        max_distances = np.column_stack(
            [distances[mask].max(axis=0) for mask in subtree_masks]
        )
        return _Node(
            split_points,
            min_distances,
            max_distances,
            [self._grow(rows[mask], rng) for mask in subtree_masks],
        )

    def _visit(
        self, node: "_Node | np.ndarray", active: np.ndarray, top_k: "_Best"
    ) -> None:
        if not isinstance(node, _Node):
            self.pairs_scored += len(active) * len(node)
            top_k.offer(
                active, node, self._tags[node], self._scores(active, node, top_k)
            )
            return
        split_distances = _pairwise_distances(top_k.points[active], node.split_points)[
            :, :, None
        ]
        sq_norm_sums = (top_k.squares[active] + self._squared_radius)[:, None]
        margin = _DISTANCE_TOLERANCE * np.sqrt(sq_norm_sums)
        lower_bounds = (
            np.maximum(
                split_distances - node.farthest, node.nearest - split_distances
            ).max(axis=1)
            - margin
        )
        upper_bounds = (split_distances + node.farthest).min(axis=1) + margin
        max_scores = top_k.queries.highs[active]
        inner_radii = _root(sq_norm_sums - 2.0 * max_scores)

        # Visit each query's closest subtree first, so its results shrink the annuli used to prune the others.
        closest_subtree = lower_bounds.argmin(axis=1)
        for is_first_pass in (True, False):
            for index, subtree in enumerate(node.subtrees):
                min_scores = top_k.scores[active, :, -1]
                outer_radii = _root(sq_norm_sums - 2.0 * min_scores)
                overlaps = (
                    (min_scores <= max_scores)
                    & (lower_bounds[:, [index]] <= outer_radii)
                    & (upper_bounds[:, [index]] >= inner_radii)
                )
                if len(
                    subtree_queries := active[
                        overlaps.any(axis=1)
                        & ((closest_subtree == index) == is_first_pass)
                    ]
                ):
                    self._visit(subtree, subtree_queries, top_k)

    def _scores(
        self, active: np.ndarray, rows: np.ndarray, top_k: "_Best"
    ) -> np.ndarray:
        """Compute exact inner products, using the much faster float64 path when no partial sum can reach 2 ** 53."""
        if top_k.squares.max() * self._squared_radius < 2.0**104:
            return (top_k.points[active] @ self._points[rows].T).astype(np.int64)
        return top_k.queries.vectors[active] @ self._vectors[rows].T


class _Best:
    """Running top-k rows for each query and score range. Empty slots hold the lower bound of the range."""

    def __init__(self, queries: RangeQueries, limit: int, no_row: int):
        self.queries = queries
        self.points = np.column_stack([queries.vectors, np.zeros(len(queries.vectors))])
        self.squares = _squared_norms(queries.vectors)
        self.scores = np.repeat(queries.lows[:, :, None], limit, axis=2)
        self.rows = np.full(self.scores.shape, no_row)

    def offer(
        self, active: np.ndarray, rows: np.ndarray, tags: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge the `scores` of the active queries against `rows` into the top-k lists."""
        _, num_ranges, limit = self.scores.shape
        min_scores = self.scores[active, :, -1].min(axis=1, keepdims=True)
        query_idx, row_idx = np.divmod(np.flatnonzero(scores >= min_scores), len(rows))
        query = active[query_idx]
        row = rows[row_idx, None]
        score = scores[query_idx, row_idx, None]
        kth_scores = self.scores[query, :, -1]
        kth_rows = self.rows[query, :, -1]
        is_eligible = (score <= self.queries.highs[query]) & (
            tags[row_idx] != self.queries.tags[query]
        )[:, None]
        pair_idx, range_idx = np.nonzero(
            is_eligible
            & ((score > kth_scores) | (score == kth_scores) & (row < kth_rows))
        )

        list_ids = query[pair_idx] * num_ranges + range_idx
        updated_ids = np.unique(list_ids)
        top_scores = self.scores.reshape(-1, limit)
        top_rows = self.rows.reshape(-1, limit)
        list_ids = np.append(np.repeat(updated_ids, limit), list_ids)
        all_scores = np.append(top_scores[updated_ids], score[pair_idx])
        all_rows = np.append(top_rows[updated_ids], row[pair_idx])
        order = np.lexsort((all_rows, ~all_scores, list_ids))
        top_idx = order[
            np.searchsorted(list_ids[order], updated_ids)[:, None] + np.arange(limit)
        ]
        top_scores[updated_ids], top_rows[updated_ids] = (
            all_scores[top_idx],
            all_rows[top_idx],
        )


def _farthest_first_traversal(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select `count` candidates, starting with the first and repeatedly adding the farthest from those selected."""
    distances = _pairwise_distances(candidates, candidates)
    selected = [0]
    while len(selected) < count:
        selected.append(distances[selected].min(axis=0).argmax())
    return candidates[selected]


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _root(
        _squared_norms(left)[:, None] + _squared_norms(right) - 2 * left @ right.T
    )


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.square(vectors, dtype=np.float64).sum(axis=1)


def _root(sq_distances: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(sq_distances, 0))
