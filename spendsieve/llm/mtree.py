"""Exact top-k by integer inner product, using best-first search of M-trees (Ciaccia, Patella and Zezula, 1997).

The inner product is not a metric. Stored vectors are therefore augmented with one component that gives them all the
same norm, and queries with a 0, so the largest products correspond to the smallest Euclidean distances. Distances are
used only for pruning, with a margin for rounding error; the remaining vectors are scored in integer arithmetic.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from spendsieve.llm.vector_search import Block, VectorTable

PAGE_ENTRIES = 32
# Queries are searched in batches, sized so that one step reads this many vector components.
STEP_COMPONENTS = 1 << 19
# Allowed rounding error in a bound, as a fraction of the maximum possible distance. The actual error is far smaller.
ROUNDING_TOLERANCE = 1e-6

LOWEST = np.iinfo(np.int64).min
HIGHEST = np.iinfo(np.int64).max
NO_ROW = -1


class SearchResult(NamedTuple):
    """Top ``rows`` per query, padded with ``NO_ROW``, their ``scores``, and the number of ``products`` computed."""

    rows: np.ndarray
    scores: np.ndarray
    products: int


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _partition_points(
    points: np.ndarray, indices: np.ndarray, capacity: int
) -> list[np.ndarray]:
    """Bisect ``indices`` between two distant pivots until each partition fits ``capacity``. All but one are full."""
    if len(indices) <= capacity:
        return [indices]
    subset = points[indices]
    left_pivot = subset[_distances(subset, subset[0]).argmax()]
    right_pivot = subset[_distances(subset, left_pivot).argmax()]
    ordered = indices[np.argsort(subset @ (right_pivot - left_pivot), kind="stable")]
    split = -(-len(indices) // capacity) // 2 * capacity
    return _partition_points(points, ordered[:split], capacity) + _partition_points(
        points, ordered[split:], capacity
    )


class MTree:
    """A bulk-loaded M-tree of integer vectors, stored as arrays with one row per page and one column per entry.

    For each entry, ``objects`` holds its vector's row index and ``parent_distances`` its distance to the page's routing
    object. For routing entries, ``children`` also holds the child page and ``radii`` the covering radius.
    Page 0 is the root.
    """

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._reals = vectors.astype(np.float64)
        sq_norms = (self._reals * self._reals).sum(axis=1)
        self._longest = np.sqrt(sq_norms.max())
        points = np.column_stack([self._reals, np.sqrt(sq_norms.max() - sq_norms)])

        pages = []
        queue = [(np.arange(len(vectors)), NO_ROW)]
        for indices, parent in queue:
            page = np.array([[NO_ROW], [NO_ROW], [0.0], [0.0]]).repeat(
                PAGE_ENTRIES, axis=1
            )
            objects = indices
            if len(indices) > PAGE_ENTRIES:
                capacity, objects = PAGE_ENTRIES, []
                while capacity * PAGE_ENTRIES < len(indices):
                    capacity *= PAGE_ENTRIES
                for entry, cluster in enumerate(
                    _partition_points(points, indices, capacity)
                ):
                    routing_row = cluster[
                        _distances(
                            points[cluster], points[cluster].mean(axis=0)
                        ).argmin()
                    ]
                    page[1:3, entry] = (
                        len(queue),
                        _distances(points[cluster], points[routing_row]).max(),
                    )
                    objects.append(routing_row)
                    queue.append((cluster, routing_row))
            page[0, : len(objects)] = objects
            page[3, : len(objects)] = (
                0 if parent == NO_ROW else _distances(points[objects], points[parent])
            )
            pages.append(page)
        objects, children, self.radii, self.parent_distances = np.stack(pages, axis=1)
        self.objects = objects.astype(np.int64)
        self.children = children.astype(np.int64)

    def _exact_scores(
        self, rows: np.ndarray, queries: np.ndarray, estimates: np.ndarray
    ) -> np.ndarray:
        """Compute integer inner products, saturating at the int64 limits on overflow."""
        scores = (self._vectors[rows] * queries).sum(axis=1)
        return np.where(
            np.abs(estimates - scores) < 2.0**63,
            scores,
            np.where(estimates > 0, HIGHEST, LOWEST),
        )

    def search(
        self, queries: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> SearchResult:
        """Find each query's top ``k`` inner products, skipping its row in ``excluded_rows``. Ties go to the lower row.

        Each query has its own priority queue of pages, and at each step visits the page with the smallest lower bound.
        It stops when that bound exceeds the distance to its current k-th best result.
        """
        float_queries = queries.astype(np.float64)
        sq_norm_sums = (float_queries * float_queries).sum(axis=1) + self._longest**2
        margin = ROUNDING_TOLERANCE * np.sqrt(2 * sq_norm_sums)
        best_rows = np.full((len(queries), k), HIGHEST)
        best_scores = np.full((len(queries), k), LOWEST)
        radius = np.full(len(queries), np.finfo(np.float64).max)
        queue = np.full((len(queries), len(self.objects)), np.inf)
        queue[:, 0] = 0
        routing_dist = np.zeros_like(queue)

        active = np.arange(len(queries))
        pages = np.zeros(len(queries), np.int64)
        num_products = 0
        while len(active):
            queue[active, pages] = np.inf
            # Apply the triangle inequality to stored distances to prune entries before reading their vectors.
            min_dist = (
                np.abs(
                    routing_dist[active, pages][:, None] - self.parent_distances[pages]
                )
                - self.radii[pages]
            )
            active_idx, entry = np.nonzero(
                (min_dist <= radius[active, None]) & (self.objects[pages] != NO_ROW)
            )
            query = active[active_idx]
            page = pages[active_idx]
            row = self.objects[page, entry]
            child = self.children[page, entry]
            estimates = np.einsum("ij,ij->i", self._reals[row], float_queries[query])
            distances = np.sqrt(np.maximum(sq_norm_sums[query] - 2 * estimates, 0))
            num_products += len(row)

            is_routing = child != NO_ROW
            queue[query[is_routing], child[is_routing]] = (
                distances[is_routing] - self.radii[page[is_routing], entry[is_routing]]
            )
            routing_dist[query[is_routing], child[is_routing]] = distances[is_routing]

            hits = np.flatnonzero(
                ~is_routing
                & (distances <= radius[query])
                & (row != excluded_rows[query])
            )
            updated, inverse = np.unique(query[hits], return_inverse=True)
            rows = np.pad(
                best_rows[updated], ((0, 0), (0, PAGE_ENTRIES)), constant_values=HIGHEST
            )
            scores = np.pad(
                best_scores[updated],
                ((0, 0), (0, PAGE_ENTRIES)),
                constant_values=LOWEST,
            )
            rows[inverse, k + entry[hits]] = row[hits]
            scores[inverse, k + entry[hits]] = self._exact_scores(
                row[hits], queries[query[hits]], estimates[hits]
            )
            order = np.lexsort((rows, ~scores))[:, :k]
            best_rows[updated], best_scores[updated] = (
                np.take_along_axis(a, order, 1) for a in (rows, scores)
            )
            full = updated[best_scores[updated, -1] > LOWEST]
            radius[full] = (
                np.sqrt(np.maximum(sq_norm_sums[full] - 2.0 * best_scores[full, -1], 0))
                + margin[full]
            )

            pages = queue[active].argmin(axis=1)
            in_radius = queue[active, pages] <= radius[active]
            active = active[in_radius]
            pages = pages[in_radius]
        return SearchResult(
            np.where(best_rows == HIGHEST, NO_ROW, best_rows), best_scores, num_products
        )


def quantize(vectors: np.ndarray, scale: float) -> np.ndarray:
    """Quantize each component to ``floor(scale * x)``, clipped to [-2**62, 2**62]."""
    return np.floor(
        np.clip(vectors, -(2.0**62) / scale, 2.0**62 / scale) * scale
    ).astype(np.int64)


def _search_block(
    stored: Block, query_block: Block, k: int, scale: float
) -> tuple[np.ndarray, ...]:
    tree = MTree(quantize(stored.vectors, scale))
    queries = quantize(query_block.vectors, scale)
    self_rows = np.where(
        np.isin(query_block.ids, stored.ids),
        np.searchsorted(stored.ids, query_block.ids),
        NO_ROW,
    )
    batch_size = max(STEP_COMPONENTS // (PAGE_ENTRIES * queries.shape[1]), 1)
    results = []
    for start in range(0, len(queries), batch_size):
        rows, scores, _ = tree.search(
            queries[start : start + batch_size],
            k,
            self_rows[start : start + batch_size],
        )
        query, rank = np.nonzero(rows != NO_ROW)
        results.append(
            (
                query_block.ids[start + query],
                stored.ids[rows[query, rank]],
                scores[query, rank],
            )
        )
    return tuple(map(np.concatenate, zip(*results)))


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    scale: float = 1024,
    block_rows: int | None = None,
) -> DataFrame:
    """Each query's ``k`` highest inner products, exactly: ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.

    Both tables have ``vec_id`` and ``embedding``, and each component ``x`` counts as ``floor(scale * x)``. A score that
    does not fit 64 bits stops at the end of that range. A query never finds its own id, gets all other vectors if there
    are fewer than ``k``, and ties go to the smaller id. Zero vectors take part; for nulls, odd lengths and repeated
    rows see ``VectorTable``. Without vectors or without queries there are no rows.
    """
    if k < 1 or scale <= 0:
        raise ValueError("k and scale must be positive")
    table = VectorTable.of(vectors)
    return table.top_k(
        queries,
        lambda stored, query_block: _search_block(stored, query_block, k, scale),
        k,
        "long",
        block_rows,
    )
