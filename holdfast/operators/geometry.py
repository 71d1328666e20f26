"""NumPy routines for nearest-neighbour search: k-d tree partitioning and pairwise distances within a leaf."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from holdfast.runtime import register_module_by_value

# Distances are computed in blocks of about BLOCK_SIZE x BLOCK_SIZE to fit in the CPU cache.
BLOCK_SIZE = 256
# Widens a radius just enough to cover floating-point error in the distance it came from.
_TOLERANCE_FACTOR = 1 + 1e-9
# Ensures a leaf that only touches a point ranks after the leaf that contains it.
_MIN_GAP = 1e-300

register_module_by_value(__name__)


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def compute_tree_depth(num_points: int, leaf_size: int) -> int:
    """Return the tree depth needed to split ``num_points`` points into leaves of at most ``leaf_size``."""
    return max(-(-num_points // leaf_size) - 1, 0).bit_length()


class KDTree(NamedTuple):
    """A k-d tree with ``depth`` levels of axis-aligned splits; node ``i`` has children ``2i`` and ``2i + 1``.

    Points on a splitting plane are assigned by a tie-breaker, so leaves stay balanced despite duplicate values.
    ``extents`` holds the lower and upper bounds of each node's region along its split axis.
    """

    depth: int
    axes: np.ndarray
    cuts: np.ndarray
    tie_cuts: np.ndarray
    extents: np.ndarray

    @classmethod
    def fit(cls, points: np.ndarray, tie_breakers: np.ndarray, depth: int) -> KDTree:
        """Build the tree by splitting each node at the median of the axis with the widest interdecile range."""
        depth = min(depth, len(points).bit_length() - 1)
        num_leaves = 2**depth
        tree = cls(
            depth,
            np.zeros(num_leaves, int),
            np.zeros(num_leaves),
            np.zeros(num_leaves, tie_breakers.dtype),
            np.zeros((num_leaves, 2)),
        )
        rows_by_node = {1: np.arange(len(points))}
        for node in range(1, num_leaves):
            rows = rows_by_node.pop(node)
            minimum, p10, p90, maximum = np.quantile(
                points[rows], [0, 0.1, 0.9, 1], axis=0
            )
            axis = np.lexsort((maximum - minimum, p90 - p10))[-1]
            rows = rows[np.lexsort((tie_breakers[rows], points[rows, axis]))]
            rows_by_node[2 * node], rows_by_node[2 * node + 1] = np.split(
                rows, [len(rows) // 2]
            )
            median_row = rows[len(rows) // 2]
            tree.axes[node], tree.cuts[node], tree.tie_cuts[node] = (
                axis,
                points[median_row, axis],
                tie_breakers[median_row],
            )
            tree.extents[node] = tree._extent(node, axis)
        return tree

    def _extent(self, node: int, axis: int) -> tuple[float, float]:
        low, high = -np.inf, np.inf
        while node > 1:
            node, is_upper = divmod(node, 2)
            if self.axes[node] == axis:
                low, high = (
                    (max(low, self.cuts[node]), high)
                    if is_upper
                    else (low, min(high, self.cuts[node]))
                )
        return low, high

    def _own_half(
        self, nodes: np.ndarray, offsets: np.ndarray, tie_breakers: np.ndarray
    ) -> np.ndarray:
        return 2 * nodes + np.where(
            offsets == 0, tie_breakers >= self.tie_cuts[nodes], offsets > 0
        )

    def locate(self, points: np.ndarray, tie_breakers: np.ndarray) -> np.ndarray:
        """Return the id of the leaf containing each point."""
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        for _ in range(self.depth):
            nodes = self._own_half(
                nodes, points[rows, self.axes[nodes]] - self.cuts[nodes], tie_breakers
            )
        return nodes

    def reach(
        self,
        points: np.ndarray,
        tie_breakers: np.ndarray,
        radii: np.ndarray,
        max_leaves: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return point indices, leaf ids and squared Euclidean distances for the leaves within each point's radius.

        If ``max_leaves`` is set, only that many of the nearest nodes are kept per level, always including the point's own.
        """
        rows = np.arange(len(points))
        nodes = np.ones(len(points), int)
        sq_distances = np.zeros(len(points))
        for _ in range(self.depth):
            values = points[rows, self.axes[nodes]]
            offsets = values - self.cuts[nodes]
            prev_offsets = values - np.clip(values, *self.extents[nodes].T)
            nodes = self._own_half(nodes, offsets, tie_breakers[rows])
            sibling_sq_distances = sq_distances + np.maximum(
                offsets**2 - prev_offsets**2, _MIN_GAP
            )
            visit_sibling = (
                sibling_sq_distances
                <= (radii[rows] * _TOLERANCE_FACTOR) ** 2 + self.depth * 2 * _MIN_GAP
            )
            rows = np.append(rows, rows[visit_sibling])
            nodes = np.append(nodes, nodes[visit_sibling] ^ 1)
            sq_distances = np.append(sq_distances, sibling_sq_distances[visit_sibling])
            if max_leaves:
                order = np.lexsort((sq_distances, rows))
                nearest = order[
                    np.arange(len(rows)) - np.searchsorted(rows[order], rows[order])
                    < max_leaves
                ]
                rows = rows[nearest]
                nodes = nodes[nearest]
                sq_distances = sq_distances[nearest]
        return rows, nodes, sq_distances


def _group_by_leaf(rows: np.ndarray, leaf_ids: np.ndarray) -> dict[int, np.ndarray]:
    order = np.argsort(leaf_ids, kind="stable")
    unique_ids, starts = np.unique(leaf_ids[order], return_index=True)
    return dict(zip(unique_ids, np.split(rows[order], starts[1:]), strict=True))


def _partition_into_blocks(
    points: np.ndarray, k: int
) -> tuple[KDTree, dict[int, np.ndarray]]:
    rows = np.arange(len(points))
    tree = KDTree.fit(
        points, rows, compute_tree_depth(len(points), max(BLOCK_SIZE, 4 * k))
    )
    return tree, _group_by_leaf(rows, tree.locate(points, rows))


def _pairwise_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances, summing axis by axis so a pair gets exactly the same result in any block."""
    sq_distances = np.zeros((len(left), len(right)))
    for left_axis, right_axis in zip(
        left.T, np.ascontiguousarray(right.T), strict=True
    ):
        sq_distances += np.square(left_axis[:, None] - right_axis)
    return np.sqrt(sq_distances)


def _kth_smallest(distances: np.ndarray, k: int) -> np.ndarray:
    if distances.shape[1] < k:
        return np.full(len(distances), np.inf)
    return np.partition(distances, k - 1, axis=1)[:, k - 1]


def compute_search_radii(points: np.ndarray, k: int) -> np.ndarray:
    """Return a radius per point guaranteed to contain at least ``k`` points, including the point itself."""
    radii = np.empty(len(points))
    for rows in _partition_into_blocks(points, k)[1].values():
        radii[rows] = _kth_smallest(_pairwise_distances(points[rows], points[rows]), k)
    return radii


def iter_candidate_pairs(
    queries: np.ndarray, radii: np.ndarray, points: np.ndarray, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield query indices, point indices and distances covering each query's ``k`` nearest neighbours within its radius."""
    tree, blocks = _partition_into_blocks(points, k)
    for leaf_id, query_rows in _group_by_leaf(
        *tree.reach(queries, np.zeros(len(queries), int), radii)[:2]
    ).items():
        for rows in np.split(
            query_rows, range(BLOCK_SIZE, len(query_rows), BLOCK_SIZE)
        ):
            distances = _pairwise_distances(queries[rows], points[blocks[leaf_id]])
            query_idx, point_idx = np.nonzero(
                distances
                <= np.minimum(radii[rows], _kth_smallest(distances, k))[:, None]
            )
            yield rows[query_idx], blocks[leaf_id][point_idx], distances[
                query_idx, point_idx
            ]
