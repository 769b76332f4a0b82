"""An M-tree over a bounded batch of integer vectors, with best-first maximum inner product search.

The tree follows Ciaccia, Patella and Zezula (1997). Each vector is augmented with one component that raises
its norm to the maximum norm, and each query is padded with a zero (Bachrach et al., 2014). The nearest
neighbours are then the vectors with the highest inner product, and the triangle inequality applies.
"""

import heapq
from typing import NamedTuple

import numpy as np

_INT64_INFO = np.iinfo(np.int64)
# Distances have rounding error, so prune only if a bound exceeds the search radius by this fraction of the norms.
_TOLERANCE = 1e-6


class Page(NamedTuple):
    """A tree node. Each entry holds a vector's row index and its distance from the node's routing vector.

    Entries of an internal page also have a child page and a covering radius for that subtree.
    """

    rows: np.ndarray
    parent_distances: np.ndarray
    radii: np.ndarray
    children: list[int]


class TopK:
    """Tracks the `k` highest scores for each query, breaking ties by the smaller id."""

    def __init__(self, num_queries: int, k: int):
        self.found = np.zeros((num_queries, k), bool)
        self.scores = np.full((num_queries, k), _INT64_INFO.min)
        self.ids = np.zeros((num_queries, k), np.int64)

    def offer(
        self,
        query_indices: np.ndarray,
        ids: np.ndarray,
        scores: np.ndarray,
        eligible: np.ndarray,
    ) -> None:
        can_improve = (eligible & (scores >= self.scores[query_indices, -1:])).any(
            axis=1
        )
        query_indices = query_indices[can_improve]
        eligible = eligible[can_improve]
        found = np.hstack([self.found[query_indices], eligible])
        scores = np.hstack(
            [
                self.scores[query_indices],
                np.where(eligible, scores[can_improve], _INT64_INFO.min),
            ]
        )
        ids = np.hstack([self.ids[query_indices], np.broadcast_to(ids, eligible.shape)])
        order = np.lexsort((ids, ~scores, ~found))[:, : self.ids.shape[1]]
        for target, merged in (
            (self.found, found),
            (self.scores, scores),
            (self.ids, ids),
        ):
            target[query_indices] = np.take_along_axis(merged, order, axis=1)


class MTree:
    """A bulk-loaded M-tree whose pages hold at most `leaf_size` vectors or `fanout` routing entries.

    `computed` counts the inner products evaluated by searches.
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        leaf_size: int = 128,
        fanout: int = 16,
    ):
        self._ids = ids
        self._vectors = vectors
        self._leaf_size = leaf_size
        self._fanout = fanout
        squared_norms = np.square(vectors, dtype=np.float64).sum(axis=1)
        self._square = squared_norms.max()
        self._points = np.column_stack([vectors, np.sqrt(self._square - squared_norms)])
        self._random = np.random.default_rng(0)
        self.pages: list[Page] = []
        self.computed = 0
        all_rows = np.arange(len(ids))
        distances = self._distances(all_rows, 0)
        child_page_id = self._load(all_rows, distances)
        self.pages.append(
            Page(
                all_rows[:1], np.zeros(1), distances.max(keepdims=True), [child_page_id]
            )
        )

    def search(
        self,
        queries: np.ndarray,
        k: int,
        excluded_ids: np.ndarray | None,
        min_scores: np.ndarray,
    ) -> TopK:
        """Return each query's top `k` vectors that reach its minimum score, skipping its excluded id.

        All queries share one priority queue of pages, ordered by the lower bound on a page's distance from
        any query. A page is scanned only for the queries whose results it could still improve.
        """
        top_k = TopK(len(queries), k)
        squared_norm_sums = (
            np.square(queries, dtype=np.float64).sum(axis=1) + self._square
        )
        tolerance = _TOLERANCE * np.sqrt(squared_norm_sums)
        exact_in_float64 = squared_norm_sums.max() < 2**53

        def get_search_radii(active: np.ndarray) -> np.ndarray:
            """Return the distance beyond which no vector can enter each active query's result."""
            thresholds = np.maximum(top_k.scores[active, -1], min_scores[active])
            radii = (
                np.sqrt(np.maximum(squared_norm_sums[active] - 2.0 * thresholds, 0))
                + tolerance[active]
            )
            return np.where(thresholds == _INT64_INFO.min, np.inf, radii)

        queue = [
            (0.0, len(self.pages) - 1, np.arange(len(queries)), np.zeros(len(queries)))
        ]
        while queue:
            _, page_id, active, parent_distances = heapq.heappop(queue)
            page = self.pages[page_id]
            search_radii = get_search_radii(active)
            # Prune entries using the stored distances before computing any inner products.
            is_candidate = (
                np.abs(parent_distances[:, None] - page.parent_distances) - page.radii
                <= search_radii[:, None]
            )
            remaining = np.flatnonzero(is_candidate.any(axis=1))
            entries = np.flatnonzero(is_candidate.any(axis=0))
            if not len(remaining):
                continue
            active, rows = active[remaining], page.rows[entries]
            products = queries[active].astype(np.float64) @ self._points[rows, :-1].T
            self.computed += products.size
            if not page.children:
                scores = (
                    products.astype(np.int64)
                    if exact_in_float64
                    else _exact_inner_products(queries[active], self._vectors[rows])
                )
                eligible = scores >= min_scores[active, None]
                if excluded_ids is not None:
                    eligible &= excluded_ids[active, None] != self._ids[rows]
                top_k.offer(active, self._ids[rows], scores, eligible)
                continue
            for entry, distances in zip(
                entries,
                np.sqrt(np.maximum(squared_norm_sums[active] - 2 * products.T, 0)),
            ):
                lower_bounds = distances - page.radii[entry]
                in_range = np.flatnonzero(lower_bounds <= search_radii[remaining])
                if len(in_range):
                    heapq.heappush(
                        queue,
                        (
                            lower_bounds[in_range].min(),
                            page.children[entry],
                            active[in_range],
                            distances[in_range],
                        ),
                    )
        return top_k

    def _load(self, rows: np.ndarray, parent_distances: np.ndarray) -> int:
        """Bulk-load a subtree from `rows` and their distances to its routing vector, and return its page id."""
        page = Page(rows, parent_distances, np.zeros(len(rows)), [])
        if len(rows) > self._leaf_size:
            routing_indices, radii, children = [], [], []
            for partition in self._divide(rows):
                points = self._points[rows[partition]]
                routing_indices.append(
                    partition[(points @ points.mean(axis=0)).argmax()]
                )
                distances = self._distances(rows[partition], rows[routing_indices[-1]])
                radii.append(distances.max())
                children.append(self._load(rows[partition], distances))
            page = Page(
                rows[routing_indices],
                parent_distances[routing_indices],
                np.array(radii),
                children,
            )
        self.pages.append(page)
        return len(self.pages) - 1

    def _divide(self, rows: np.ndarray) -> list[np.ndarray]:
        """Partition the rows around well-separated seeds.

        A partition with over 75% of the rows, as happens with duplicate vectors, is split in half.
        """
        assignments = np.zeros(len(rows), np.int64)
        min_distances = self._distances(rows, rows[0])
        for seed in range(
            1, min(self._fanout - 1, 1 + 2 * len(rows) // self._leaf_size)
        ):
            if not min_distances.any():
                break
            distances = self._distances(
                rows,
                self._random.choice(
                    rows, p=min_distances**2 / np.square(min_distances).sum()
                ),
            )
            assignments[distances < min_distances] = seed
            min_distances = np.minimum(min_distances, distances)
        *partitions, largest = sorted(
            (np.flatnonzero(assignments == seed) for seed in np.unique(assignments)),
            key=len,
        )
        return [
            *partitions,
            *np.array_split(
                largest[np.argsort(min_distances[largest])],
                1 + (4 * len(largest) > 3 * len(rows)),
            ),
        ]

    def _distances(self, rows: np.ndarray, pivot_row: int) -> np.ndarray:
        return np.sqrt(
            np.maximum(
                2 * (self._square - self._points[rows] @ self._points[pivot_row]), 0
            )
        )


def _exact_inner_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Compute inner products too large to be exact in float64, clipping them to the int64 range."""
    return np.clip(
        queries.astype(object) @ vectors.T.astype(object),
        _INT64_INFO.min,
        _INT64_INFO.max,
    ).astype(np.int64)
