"""Tests for embedding deduplication, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import lit

from holdfast.llm import embedding_dedup, jobs, jobs_sql
from holdfast.llm.cover_tree import build_tree, chord_distance, find_similar_pairs
from holdfast.llm.embedding_dedup import near_duplicate_vectors
from tests.comparison import assert_same_rows, rows
from tests.llm.texts import COLLIDING_COLUMN_NAMES, find_connected_components

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
RESULT_COLUMNS = ("vec_id", "n_links", "component_id", "kept")


def make_clustered_vectors(
    count: int, dimensions: int, spread: float, seed: int = 0
) -> np.ndarray:
    centres = np.random.default_rng(1).normal(size=(12, dimensions))
    rng = np.random.default_rng(seed)
    points = centres[rng.integers(12, size=count)] + spread * rng.normal(
        size=(count, dimensions)
    )
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def brute_force_dedup(input_rows: list[tuple], min_cosine: float) -> list[tuple]:
    def to_unit_vector(vector: list | None) -> np.ndarray | None:
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return np.array(vector) / math.hypot(*vector) if is_valid else None

    unit_vectors = [
        (idx, unit, label)
        for idx, (_, v, label) in enumerate(input_rows)
        if (unit := to_unit_vector(v)) is not None
    ]
    edges = [
        (i, j)
        for (i, left, left_label), (j, right, right_label) in combinations(
            unit_vectors, 2
        )
        if left_label is not None
        and (left_label, len(left)) == (right_label, len(right))
        and left @ right >= min_cosine
    ]
    degrees = np.bincount(
        np.array(edges, int).ravel(), minlength=len(input_rows)
    ).tolist()
    component_ids = [
        min({input_rows[idx][0] for idx in component} - {None}, default=None)
        for component in find_connected_components(len(input_rows), edges)
    ]
    return [
        (row[0], degree, component_id, row[0] == component_id)
        for row, degree, component_id in zip(
            input_rows, degrees, component_ids, strict=True
        )
    ]


def test_cover_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = build_tree(make_clustered_vectors(400, 3, 0.2))
    for node in np.flatnonzero(~tree.is_leaf(np.arange(len(tree.centre)))):
        children = tree.children(np.array([node]))
        scale = 2 ** (math.ceil(math.log2(tree.radius[node])) - 1)
        centres = tree.points[tree.centre[children]]
        assert (
            tree.centre[children[0]] == tree.centre[node]
            and tree.radius[children].max() <= scale
        )
        assert (
            chord_distance(centres @ centres.T)[np.triu_indices(len(children), 1)].min()
            > scale
        )


@pytest.mark.parametrize("min_cosine", [-0.5, 0.93, 0.9999])
@pytest.mark.parametrize(
    ("dimensions", "spread"),
    [(1, 1), (2, 0.3), (8, 0.3), (64, 0.27), (5, 0), (5, 1e-9)],
)
def test_dual_tree_traversal_finds_each_similar_pair_once(
    dimensions, spread, min_cosine
):
    left = make_clustered_vectors(150, dimensions, spread)
    right = make_clustered_vectors(90, dimensions, spread, seed=2)
    pairs = find_similar_pairs(build_tree(left), build_tree(right), min_cosine)
    assert sorted(zip(*pairs)) == list(zip(*np.nonzero(left @ right.T >= min_cosine)))


def test_many_small_trees_match_brute_force_and_prune_distant_pairs(
    table, as_at_scale, monkeypatch
):
    original_tree_pairs = embedding_dedup._tree_pairs
    calls = []
    monkeypatch.setattr(
        embedding_dedup,
        "_tree_pairs",
        lambda *args: calls.append(args) or original_tree_pairs(*args),
    )
    points = [
        *make_clustered_vectors(500, 6, 0.15),
        *[make_clustered_vectors(1, 6, 0)[0]] * 250,
    ]
    input_rows = [
        (n * 7919 % 1000, (point * (1 + n % 2)).tolist(), int(n % 5 == 0))
        for n, point in enumerate(points)
    ]
    result_df = near_duplicate_vectors(
        table(VECTORS_SCHEMA, *input_rows), 0.93, "label", vectors_per_tree=16
    )
    assert_same_rows(
        result_df.select(*RESULT_COLUMNS), brute_force_dedup(input_rows, 0.93)
    )
    assert (
        original_tree_pairs(*calls[0]).count()
        < 0.9 * original_tree_pairs(calls[0][0], -1).count()
    )


def test_handles_edge_case_rows_and_column_name_collisions(table):
    vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0],
        [1.0, 1.0, 0.0],
    ]
    input_rows = [(n, vector, 1) for n, vector in enumerate(vectors)] * 2 + [
        (20, [1.0, 1.0], None),
        (21, [1.0, 1.0], None),
    ]
    input_rows += [
        (None, [1e-200, 1e-200], 1),
        (22, [1e200, 1.1e200], 1),
        (None, [1.0, -1.0], 1),
        (6, [-1.0, -1.0], 1),
    ]
    input_df = table(VECTORS_SCHEMA, *input_rows).withColumns(
        {name: lit("mine") for name in (*COLLIDING_COLUMN_NAMES, "kept")}
    )
    result_df = near_duplicate_vectors(input_df, 0.93, "label").select(
        *RESULT_COLUMNS, *COLLIDING_COLUMN_NAMES
    )
    assert_same_rows(
        result_df,
        [
            (*row, *["mine"] * len(COLLIDING_COLUMN_NAMES))
            for row in brute_force_dedup(input_rows, 0.93)
        ],
    )


def test_handles_empty_input(table):
    assert rows(near_duplicate_vectors(table(VECTORS_SCHEMA), 0.93)) == []


def test_job_matches_reference_sql(spark, large, sql_rows):
    expected = sql_rows(large, jobs_sql.NEAR_DUPLICATE_EMBEDDINGS_SQL)
    assert_same_rows(jobs.near_duplicate_embeddings(spark, large), expected)
