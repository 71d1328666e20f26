"""Euclidean k-nearest-neighbour search using a distributed k-d tree instead of a cross join.

1. Duplicate vectors are queried once, and only their first few rows are kept as candidate
   neighbours, so the search cost does not grow with the number of duplicates.
2. The space is partitioned into leaves (the ``box`` column) with equal row counts. The top-level tree is
   fitted on a bounded sample, then Spark splits each leaf using its own sample until all are small enough.
3. Within its own leaf, each vector computes a search radius guaranteed to contain enough neighbours.
4. Each query is routed only to the leaves within its radius, and the nearest matches are kept.

Sampling affects only the split points, so the result is exact. With high intrinsic dimensionality,
a radius overlaps many leaves; ``max_boxes`` caps the number searched at the cost of exactness.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    xxhash64,
)

from holdfast.operators.geometry import (
    KDTree,
    as_matrix,
    iter_candidate_pairs,
    compute_search_radii,
    compute_tree_depth,
)
from holdfast.operators.joins import join_lookups
from holdfast.operators.ranking import top_rows_per_group
from holdfast.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

NEIGHBOURS = 5

_MIN_BOX_ROWS = 1_024
_MAX_BOX_ROWS = 16_384
_FEWEST_FULL_BOXES = 16
_SAMPLE_PER_BOX = 16
_MIN_SAMPLE = 64
# Caps the sample used to fit each tree at about 65,000 vectors.
_HALVINGS_PER_PLAN = 12
_PLAN_COLUMNS = "box long, depth long, axes array<long>, cuts array<double>, ties array<long>, extents array<double>"


def _sample_for_tree(rows: DataFrame, count: int, depth: int) -> DataFrame:
    return rows.sample(
        min(1.0, max(_SAMPLE_PER_BOX * 2**depth, _MIN_SAMPLE) / count), seed=0
    )


def _fit_tree(sample: pa.Table, depth: int) -> KDTree:
    return KDTree.fit(as_matrix(sample["vector"]), sample["tie"].to_numpy(), depth)


def _refine_leaf_ids(rows: pa.Table, subtree_leaf_ids: np.ndarray) -> pa.Table:
    """Combine each row's current leaf ID with its leaf ID in the subtree."""
    leaf_ids = rows["box"].to_numpy() << (_HALVINGS_PER_PLAN + 1) | subtree_leaf_ids
    return rows.set_column(rows.column_names.index("box"), "box", pa.array(leaf_ids))


def _assign_leaves(boxes: KDTree, rows: pa.Table) -> pa.Table:
    return _refine_leaf_ids(
        rows, boxes.locate(as_matrix(rows["vector"]), rows["tie"].to_numpy())
    )


def _fit_subtrees(
    sample: DataFrame, depth: int, num_chunks: int
) -> Callable[..., DataFrame]:
    """Fit a subtree of ``depth`` levels per leaf, and return a function that transforms rows using their leaf's subtree.

    A leaf is too large for one task, so its rows are split into ``num_chunks``, each with a replica of the subtree.
    """

    def fit_subtree(leaf_sample: pa.Table) -> pa.Table:
        subtree_depth, *arrays = _fit_tree(leaf_sample, depth)
        columns = [
            leaf_sample["box"][:1],
            [subtree_depth],
            *[[array.ravel()] for array in arrays],
        ]
        return pa.table(columns, ["box", "depth", "axes", "cuts", "ties", "extents"])

    subtrees = materialize(
        sample.groupBy("box").applyInArrow(fit_subtree, _PLAN_COLUMNS)
    )
    replicas = subtrees.withColumn(
        "chunk", explode(sequence(lit(0).cast("long"), lit(num_chunks - 1)))
    )

    def apply_subtrees(
        transform: Callable[[KDTree, pa.Table], pa.Table], rows: DataFrame
    ) -> DataFrame:
        def transform_chunk(chunk: pa.Table, subtree: pa.Table) -> pa.Table:
            chunk = chunk.drop_columns("chunk")
            if not len(chunk) or not len(subtree):
                return _refine_leaf_ids(chunk, 1)
            _, subtree_depth, axes, splits, tiebreakers, extents, _ = (
                subtree.to_pylist()[0].values()
            )
            return transform(
                KDTree(
                    subtree_depth,
                    *map(np.array, (axes, splits, tiebreakers)),
                    np.reshape(extents, (-1, 2)),
                ),
                chunk,
            )

        chunked = rows.withColumn("chunk", pmod("tie", num_chunks)).groupBy(
            "box", "chunk"
        )
        return chunked.cogroup(replicas.groupBy("box", "chunk")).applyInArrow(
            transform_chunk, rows.schema
        )

    return apply_subtrees


def _residents_and_visits(
    candidates: DataFrame, count: int, depth: int, k: int, max_boxes: int | None
) -> tuple[DataFrame, DataFrame]:
    """Return the candidates with their leaf ID in ``box``, and one query row per distinct vector and leaf to search."""
    fitted_depth = min(depth, _HALVINGS_PER_PLAN)
    subtree_stages = []
    root_tree = _fit_tree(
        _sample_for_tree(candidates, count, fitted_depth)
        .select("vector", "tie")
        .toArrow(),
        fitted_depth,
    )

    def assign_root_leaves(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_assign_leaves(root_tree, batch) for batch in batches)

    def route_queries(boxes: KDTree, rows: pa.Table) -> pa.Table:
        tiebreakers, radii, parent_distances = (
            rows[name].to_numpy() for name in ("tie", "radius", "gap")
        )
        row_indices, leaf_ids, leaf_distances = boxes.reach(
            as_matrix(rows["vector"]), tiebreakers, radii, max_boxes
        )
        routed = _refine_leaf_ids(rows.take(row_indices), leaf_ids).drop_columns("gap")
        return routed.append_column(
            "gap", pa.array(np.maximum(parent_distances[row_indices], leaf_distances))
        )

    def build_queries(leaf_points: pa.Table) -> pa.Table:
        radii = compute_search_radii(as_matrix(leaf_points["vector"]), k)
        zeros = np.zeros(len(leaf_points), np.int64)
        point_columns = {name: leaf_points[name] for name in ("id", "vector", "tie")}
        leaf_queries = pa.table(
            {**point_columns, "radius": radii, "box": zeros, "gap": zeros * 0.0}
        )
        leaf_queries = leaf_queries.filter(leaf_points["copy"].to_numpy() == 1)
        return (
            route_queries(root_tree, leaf_queries)
            if len(leaf_queries)
            else leaf_queries
        )

    unassigned = candidates.withColumn("box", lit(0).cast("long"))
    assigned = materialize(unassigned.mapInArrow(assign_root_leaves, unassigned.schema))
    while fitted_depth < depth:
        levels = min(depth - fitted_depth, _HALVINGS_PER_PLAN)
        subtree_stages.append(
            _fit_subtrees(
                _sample_for_tree(assigned, count, fitted_depth + levels),
                levels,
                2 ** (depth - fitted_depth),
            )
        )
        assigned = materialize(subtree_stages[-1](_assign_leaves, assigned))
        fitted_depth = fitted_depth + levels

    id_type = candidates.schema["id"].dataType.simpleString()
    schema = f"id {id_type}, vector array<double>, tie long, radius double, box long, gap double"
    queries = _group_by_leaf(assigned, depth).applyInArrow(build_queries, schema)
    for apply_subtrees in subtree_stages:
        queries = apply_subtrees(route_queries, queries)
        if max_boxes:
            queries = top_rows_per_group(
                queries, ["id"], ["gap", "box"], max_boxes
            ).drop("rank")
    return assigned, queries


def _group_by_leaf(rows: DataFrame, depth: int) -> GroupedData:
    """Group by leaf with a fixed partition count, so AQE does not coalesce the small but CPU-bound search tasks."""
    return rows.repartition(
        min(2**depth, 4 * rows.sparkSession.sparkContext.defaultParallelism), "box"
    ).groupBy("box")


def _find_candidate_pairs(
    candidates: DataFrame,
    count: int,
    k: int,
    box_rows: int | None,
    max_boxes: int | None,
) -> DataFrame:
    """Return pairs that include the ``k`` nearest candidates for the first row of each distinct vector."""

    def search_leaf(leaf_queries: pa.Table, leaf_points: pa.Table) -> pa.Table:
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        if len(leaf_queries) and len(leaf_points):
            radii = leaf_queries["radius"].to_numpy()
            matches += iter_candidate_pairs(
                as_matrix(leaf_queries["vector"]),
                radii,
                as_matrix(leaf_points["vector"]),
                k,
            )
        query_indices, point_indices, distances = map(
            np.concatenate, zip(*matches, strict=True)
        )
        ids = {
            "id": leaf_queries["id"].take(query_indices),
            "neighbour_id": leaf_points["id"].take(point_indices),
        }
        return pa.table({**ids, "distance": distances})

    depth = compute_tree_depth(
        count,
        box_rows or min(max(count // _FEWEST_FULL_BOXES, _MIN_BOX_ROWS), _MAX_BOX_ROWS),
    )
    assigned, queries = _residents_and_visits(candidates, count, depth, k, max_boxes)
    id_type = candidates.schema["id"].dataType.simpleString()
    cogrouped = _group_by_leaf(queries, depth).cogroup(
        _group_by_leaf(assigned.toDF(*assigned.columns), depth)
    )
    return cogrouped.applyInArrow(
        search_leaf, f"id {id_type}, neighbour_id {id_type}, distance double"
    )


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector: str = "features",
    k: int = NEIGHBOURS,
    box_rows: int | None = None,
    max_boxes: int | None = None,
) -> DataFrame:
    """Return each row's ``k`` nearest other rows as ``key``, ``neighbour_rank``, ``neighbour_id`` and ``distance``.

    Ties are broken by ascending key. ``key`` must be unique, and ``vector`` an array of finite doubles.
    ``df`` is read more than once. ``box_rows`` overrides the leaf size, which defaults to at most about
    16,000 vectors. ``max_boxes`` limits each row's search to that many of its nearest leaves.
    """
    points = df.select(col(key).alias("id"), col(vector).alias("vector"))
    # Search for k + 1 neighbours throughout to allow for the self-match.
    capped_points = top_rows_per_group(points, ["vector"], ["id"], k + 1, "copy")
    candidates = materialize(capped_points.withColumn("tie", xxhash64("id")))
    if count := candidates.count():
        pairs = _find_candidate_pairs(candidates, count, k + 1, box_rows, max_boxes)
    else:
        pairs = candidates.select(
            "id", col("id").alias("neighbour_id"), lit(0.0).alias("distance")
        )

    nearest_pairs = top_rows_per_group(
        pairs, ["id"], ["distance", "neighbour_id"], k + 1
    )
    sorted_neighbours = sort_array(collect_list(struct("distance", "neighbour_id")))
    neighbours_by_id = nearest_pairs.groupBy("id").agg(sorted_neighbours.alias("near"))
    vector_lookup = candidates.join(neighbours_by_id, "id").select("vector", "near")
    neighbours = F.slice(
        F.filter("near", lambda neighbour: neighbour["neighbour_id"] != col("id")), 1, k
    )
    ranked = join_lookups(points, "vector", [vector_lookup]).select(
        "id", posexplode(neighbours).alias("index", "near")
    )
    rank = (col("index") + 1).alias("neighbour_rank")
    return ranked.select(
        col("id").alias(key), rank, "near.neighbour_id", "near.distance"
    )
