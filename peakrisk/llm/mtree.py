"""An M-tree for maximum inner product search over one bounded-size shard of the vectors.

The inner product is not a metric. Each vector is therefore augmented with an extra coordinate that gives all vectors
the same norm, and queries use 0 for it. The Euclidean nearest neighbor then has the highest inner product (Bachrach et
al., 2014). Distances are used only for pruning; ranking uses the exact inner products.
"""

import heapq
from dataclasses import dataclass

import numpy as np

# Pruning bounds are widened by this fraction of the vector norms, far more than the rounding error in a distance.
_TOLERANCE = 1e-6
_INT64_MAX = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MTree:
    """The entries of all pages, sorted by ``page``; page 0 is the root (Ciaccia, Patella and Zezula, 1997).

    A routing entry points to the page ``child``, and its entire subtree lies within ``radius`` of its vector. A leaf
    entry has child -1. ``parent_distance`` is the distance to the page's parent routing entry.
    """

    page: np.ndarray
    child: np.ndarray
    radius: np.ndarray
    parent_distance: np.ndarray
    lift: np.ndarray
    vec_id: np.ndarray
    vector: np.ndarray


def _distances(points: np.ndarray, point: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - point, axis=1)


def _partition_points(
    points: np.ndarray, members: np.ndarray, n_parts: int
) -> list[np.ndarray]:
    """Partition ``members`` into equal-sized groups by recursively bisecting along the axis between two distant points.

    Splits are by rank, so duplicate points are also divided evenly.
    """
    if n_parts == 1:
        return [members]
    member_points = points[members]
    pivot_a = member_points[_distances(member_points, member_points[0]).argmax()]
    pivot_b = member_points[_distances(member_points, pivot_a).argmax()]
    ranked = members[np.argsort(member_points @ (pivot_b - pivot_a), kind="stable")]
    split = len(members) * (n_parts // 2) // n_parts
    return _partition_points(points, ranked[:split], n_parts // 2) + _partition_points(
        points, ranked[split:], n_parts - n_parts // 2
    )


def bulk_load(ids: np.ndarray, vectors: np.ndarray, page_entries: int) -> MTree:
    """Build a balanced tree top-down, using the member nearest each group's centroid as its routing object."""
    squared_norms = np.square(vectors, dtype=float).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    capacity = 1
    while capacity * page_entries < len(ids):
        capacity *= page_entries

    pages = [(np.arange(len(ids)), None, capacity)]
    entries = []
    for page, (members, parent, capacity) in enumerate(pages):
        if capacity == 1:
            objects, children, radii = (
                members,
                np.full(len(members), -1),
                np.zeros(len(members)),
            )
        else:
            groups = _partition_points(points, members, -(-len(members) // capacity))
            objects = [
                group[_distances(points[group], points[group].mean(axis=0)).argmin()]
                for group in groups
            ]
            radii = [
                _distances(points[group], points[pivot]).max()
                for group, pivot in zip(groups, objects)
            ]
            children = len(pages) + np.arange(len(groups))
            pages += [
                (group, pivot, capacity // page_entries)
                for group, pivot in zip(groups, objects)
            ]
        parent_distances = (
            np.zeros(len(objects))
            if parent is None
            else _distances(points[objects], points[parent])
        )
        entries.append(
            (np.full(len(objects), page), children, radii, parent_distances, objects)
        )
    *layout, objects = map(np.concatenate, zip(*entries))
    return MTree(*layout, points[objects, -1], ids[objects], vectors[objects])


class BestFirstSearch:
    """Best-first top-k search for a batch of queries, sharing one priority queue so each page takes one matrix product.

    ``vec_ids`` and ``scores`` hold each query's top ``k`` results, valid where ``is_found`` is true. ``products``
    counts the inner products computed.
    """

    def __init__(self, tree: MTree, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self._tree = tree
        self._query_ids = query_ids
        self._queries = queries
        self._real_queries = queries.astype(float)
        self._real_vectors = tree.vector.astype(float)
        augmented_squared_norm = (
            self._real_vectors[0] @ self._real_vectors[0] + tree.lift[0] ** 2
        )
        self._squares = (
            np.square(self._real_queries).sum(axis=1) + augmented_squared_norm
        )
        self._reach = np.full(len(queries), np.inf)
        self.vec_ids = np.zeros((len(queries), k), np.int64)
        self.scores = np.zeros((len(queries), k), np.result_type(queries, tree.vector))
        self.is_found = np.zeros((len(queries), k), bool)
        self.products = 0

        # Each item holds a lower bound on the distance to the page's contents, the page, its covering radius, the
        # queries that have not pruned it, and their distances to its routing vector.
        queue = [(0.0, 0, np.inf, np.arange(len(queries)), np.zeros(len(queries)))]
        while queue:
            _, page, radius, rows, pivot_distances = heapq.heappop(queue)
            in_range = pivot_distances - radius <= self._reach[rows]
            if in_range.any():
                self._open(page, rows[in_range], pivot_distances[in_range], queue)

    def _open(
        self, page: int, rows: np.ndarray, pivot_distances: np.ndarray, queue: list
    ) -> None:
        tree = self._tree
        entries = np.arange(*np.searchsorted(tree.page, [page, page + 1]))
        # Apply the triangle inequality to the stored distances to prune pairs before reading any vectors.
        lower_bounds = (
            np.abs(pivot_distances[:, None] - tree.parent_distance[entries])
            - tree.radius[entries]
        )
        is_candidate = lower_bounds <= self._reach[rows, None]
        rows = rows[is_candidate.any(axis=1)]
        entries = entries[is_candidate.any(axis=0)]
        if not len(rows):
            return

        products = self._real_queries[rows] @ self._real_vectors[entries].T
        self.products += products.size
        distances = np.sqrt(np.maximum(self._squares[rows, None] - 2 * products, 0))
        in_range = distances - tree.radius[entries] <= self._reach[rows, None]
        if tree.child[entries[0]] < 0:
            has_candidates = in_range.any(axis=1)
            self._offer(rows[has_candidates], entries, products[has_candidates])
            return
        for entry, entry_distances, mask in zip(entries, distances.T, in_range.T):
            if mask.any():
                radius = tree.radius[entry]
                item = (
                    entry_distances[mask].min() - radius,
                    tree.child[entry],
                    radius,
                    rows[mask],
                    entry_distances[mask],
                )
                heapq.heappush(queue, item)

    def _offer(
        self, rows: np.ndarray, entries: np.ndarray, products: np.ndarray
    ) -> None:
        """Merge leaf entries into the given queries' top-k results and shrink each search radius to the k-th result."""
        if self.scores.dtype == np.int64:
            exact = self._queries[rows] @ self._tree.vector[entries].T
            products = np.where(
                np.abs(products) < _INT64_MAX,
                exact,
                np.where(products > 0, _INT64_MAX, -_INT64_MAX),
            )
        new_ids = np.broadcast_to(self._tree.vec_id[entries], products.shape)
        ids = np.hstack([self.vec_ids[rows], new_ids])
        scores = np.hstack([self.scores[rows], products])
        is_found = np.hstack(
            [self.is_found[rows], new_ids != self._query_ids[rows, None]]
        )
        top_k = np.lexsort((ids, -scores, ~is_found))[:, : self.scores.shape[1]]
        for results, candidates in (
            (self.vec_ids, ids),
            (self.scores, scores),
            (self.is_found, is_found),
        ):
            results[rows] = np.take_along_axis(candidates, top_k, axis=1)

        full = rows[self.is_found[rows, -1]]
        squared_norms = self._squares[full]
        self._reach[full] = np.sqrt(
            np.maximum(squared_norms - 2.0 * self.scores[full, -1], 0)
        ) + _TOLERANCE * np.sqrt(squared_norms)
