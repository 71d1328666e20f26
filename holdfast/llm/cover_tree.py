"""Cover trees over unit vectors (Beygelzimer et al., 2006), with dual-tree traversal to find similar pairs."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from holdfast.runtime import register_module_by_value

register_module_by_value(__name__)

# Distances computed from cosines lose precision near zero, so bounds are widened by this tolerance.
TOLERANCE = 1e-6


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Convert cosine similarity to the Euclidean distance between unit vectors."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


class CoverTree(NamedTuple):
    """An array-backed cover tree rooted at node 0.

    Each node has a ``centre`` (an index into ``points``) and a ``radius`` that covers all its descendants.
    Its children are the ``n_children`` consecutive nodes starting at ``first_child``. A leaf holds a
    single point and is its own child.
    """

    points: np.ndarray
    centre: np.ndarray
    radius: np.ndarray
    first_child: np.ndarray
    n_children: np.ndarray

    def is_leaf(self, nodes: np.ndarray) -> np.ndarray:
        return self.first_child[nodes] == nodes

    def children(self, nodes: np.ndarray) -> np.ndarray:
        counts = self.n_children[nodes]
        return np.repeat(
            self.first_child[nodes] - np.cumsum(counts) + counts, counts
        ) + np.arange(counts.sum())


def _partition_by_centres(
    members: np.ndarray, distances: np.ndarray, scale: float
) -> Iterator[np.ndarray]:
    """Partition points among centres more than ``scale`` apart.

    The first point remains a centre, which preserves the nesting invariant.
    """
    while len(members):
        covered = distances[members[0], members] <= scale
        covered[0] = True
        yield members[covered]
        members = members[~covered]


def build_tree(points: np.ndarray) -> CoverTree:
    """Build a cover tree at scales 1, 1/2, 1/4 and so on, skipping levels at which a node would not split."""
    distances = chord_distance(points @ points.T)
    nodes, rows = [np.arange(len(points))], []
    for node, members in enumerate(nodes):
        if len(members) == 1:
            rows.append((members[0], 0.0, node, 1))
            continue
        radius = distances[members[0], members].max()
        scale = 1.0
        while scale >= radius > TOLERANCE:
            scale /= 2
        children = list(
            _partition_by_centres(
                members, distances, scale if radius > TOLERANCE else -1.0
            )
        )
        rows.append((members[0], radius, len(nodes), len(children)))
        nodes += children
    return CoverTree(points, *map(np.array, zip(*rows)))


def find_similar_pairs(
    left: CoverTree, right: CoverTree, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the left and right point indices of all pairs with cosine similarity of at least ``min_cosine``.

    Both trees are traversed together. A pair of subtrees is pruned if the distance between their
    centres exceeds the distance threshold plus both covering radii.
    """
    max_distance = chord_distance(min_cosine) + TOLERANCE
    root = np.zeros(1, np.int64)
    left_matches = []
    right_matches = []
    stack = [(root, root)]
    while stack:
        left_nodes, right_nodes = stack.pop()
        cosines = (
            left.points[left.centre[left_nodes]]
            @ right.points[right.centre[right_nodes]].T
        )
        left_is_leaf = left.is_leaf(left_nodes)
        right_is_leaf = right.is_leaf(right_nodes)
        rows, columns = np.nonzero(
            (cosines >= min_cosine) & left_is_leaf[:, None] & right_is_leaf
        )
        left_matches.append(left.centre[left_nodes[rows]])
        right_matches.append(right.centre[right_nodes[columns]])

        internal_nodes = right_nodes[~right_is_leaf]
        in_range = (
            chord_distance(cosines[np.ix_(left_is_leaf, ~right_is_leaf)])
            <= max_distance + right.radius[internal_nodes]
        )
        for column in np.flatnonzero(in_range.any(axis=0)):
            stack.append(
                (
                    left_nodes[left_is_leaf][in_range[:, column]],
                    right.children(internal_nodes[[column]]),
                )
            )
        for row in np.flatnonzero(~left_is_leaf):
            in_range = (
                chord_distance(cosines[row])
                <= max_distance
                + left.radius[left_nodes[row]]
                + right.radius[right_nodes]
            )
            if in_range.any():
                stack.append(
                    (
                        left.children(left_nodes[[row]]),
                        right.children(right_nodes[in_range]),
                    )
                )
    return np.concatenate(left_matches), np.concatenate(right_matches)
