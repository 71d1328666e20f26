"""Tests for nearest neighbour search against a brute-force reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from holdfast.operators import neighbours
from holdfast.operators.geometry import KDTree
from holdfast.operators.neighbours import nearest_neighbours
from tests.comparison import assert_same_rows, rows, values

_RNG = np.random.default_rng(7)
POINT_CLOUDS = {
    "heavy_tailed": _RNG.lognormal(sigma=2, size=(700, 6)) * [1, 10, 1e4, 1, 0.01, 1e4],
    "grid_of_ties": _RNG.integers(0, 7, size=(500, 3)) * 1.0,
    "a_third_identical": np.vstack([np.zeros((200, 4)), _RNG.normal(size=(400, 4))]),
    "fewer_than_five_others": _RNG.normal(size=(3, 2)),
    "alone": np.ones((1, 2)),
    "none": np.ones((0, 2)),
}


def brute_force_neighbours(points: dict[str, list[float]], k: int = 5) -> list[tuple]:
    result = []
    for key, point in points.items():
        candidates = sorted(
            (math.dist(point, points[other]), other) for other in points if other != key
        )
        result += [
            (key, rank, other, distance)
            for rank, (distance, other) in enumerate(candidates[:k], start=1)
        ]
    return result


def search(table, vectors: np.ndarray, **options) -> tuple:
    points = {
        f"P{i * 7919 % 1000:03d}": point.tolist() for i, point in enumerate(vectors)
    }
    return (
        nearest_neighbours(
            table("key string, features array<double>", *points.items()),
            "key",
            **options,
        ),
        points,
    )


@pytest.mark.parametrize("cloud", POINT_CLOUDS)
def test_search_is_exact_across_many_small_leaves(table, as_at_scale, cloud):
    result_df, points = search(table, POINT_CLOUDS[cloud], box_rows=16)
    assert_same_rows(result_df, brute_force_neighbours(points))


@pytest.mark.parametrize("box_rows", [3, 10_000])
def test_leaf_size_does_not_affect_result(table, box_rows):
    result_df, points = search(
        table, POINT_CLOUDS["heavy_tailed"], k=3, box_rows=box_rows
    )
    assert_same_rows(result_df, brute_force_neighbours(points, k=3))


@pytest.fixture
def searches(monkeypatch) -> list[tuple]:
    """Capture the leaf assignments and leaf visits of each search run by the test."""
    original_fn = neighbours._residents_and_visits
    captured = []
    monkeypatch.setattr(
        neighbours,
        "_residents_and_visits",
        lambda *args: captured.append(original_fn(*args)) or captured[-1],
    )
    return captured


def test_leaf_is_visited_only_if_within_search_radius():
    points = np.random.default_rng(1).normal(size=(4_096, 6))
    tiebreakers = np.arange(len(points))
    tree = KDTree.fit(points, tiebreakers, 8)
    query_indices, leaf_ids, _ = tree.reach(
        points[:200], tiebreakers[:200], np.full(200, 1.0)
    )

    lower = np.full((512, 6), -np.inf)
    upper = np.full((512, 6), np.inf)
    for node in range(2, 512):
        lower[node], upper[node] = lower[node // 2], upper[node // 2]
        (lower if node % 2 else upper)[node, tree.axes[node // 2]] = tree.cuts[
            node // 2
        ]
    axis_distances = np.abs(
        points[:200, None] - np.clip(points[:200, None], lower[256:], upper[256:])
    )
    assert sorted(zip(query_indices, leaf_ids - 256)) == list(
        zip(*np.nonzero(np.linalg.norm(axis_distances, axis=2) <= 1))
    )
    bounding_box_overlaps = np.count_nonzero(axis_distances.max(axis=2) <= 1)
    assert len(query_indices) < 2 / 3 * bounding_box_overlaps


@pytest.mark.parametrize("cloud", ["heavy_tailed", "grid_of_ties"])
def test_oversized_leaves_are_split_again_in_spark(table, monkeypatch, searches, cloud):
    monkeypatch.setattr(neighbours, "_HALVINGS_PER_PLAN", 2)
    result_df, points = search(table, POINT_CLOUDS[cloud], box_rows=16)
    assert_same_rows(result_df, brute_force_neighbours(points))
    assert max(values(searches[0][0].groupBy("box").count(), "count")) <= 2 * 16
