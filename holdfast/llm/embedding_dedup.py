"""Exact near-duplicate detection for vectors using dual-tree traversal of cover trees.

Identical vectors are deduplicated first. The rest are range-partitioned so that neighbours tend to be
colocated, then split into bounded blocks with one cover tree each. Spark prunes tree pairs by their
covering radii, and a task traverses each remaining pair. Tasks return counts and a spanning forest
instead of the matches, so a large cluster of near-duplicates is never materialised as all its pairs.

As with any exact metric index, pruning works best when intrinsic dimensionality is low. When it is
high, the cost approaches an all-pairs comparison within each group, distributed across many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
    zip_with,
)

from holdfast.functions.aggregates import alias_columns
from holdfast.llm.components import connected_components, with_component
from holdfast.llm.corpus import (
    join_derived_columns,
    limit_arrow_batch_size,
    materialize_to_storage,
    with_group_aggregates,
)
from holdfast.llm.cover_tree import (
    TOLERANCE,
    CoverTree,
    build_tree,
    chord_distance,
    find_similar_pairs,
)
from holdfast.runtime import materialize, register_module_by_value

register_module_by_value(__name__)

VECTORS_PER_TREE = 2048

_TREES_PER_TILE = 512
_HYPERPLANES = 48
_TREE_ARRAYS = {
    "points": "double",
    "centre": "long",
    "radius": "double",
    "first_child": "long",
    "n_children": "long",
    "nodes": "long",
    "copies": "long",
}


def _hyperplane_hash(vector: Column) -> Column:
    """Hash a vector to one sign bit per fixed hyperplane. Null, empty, zero and non-finite vectors hash to null."""

    @arrow_udf("long")
    def hash_vectors(vectors: pa.Array) -> pa.Array:
        sizes = vectors.value_lengths().fill_null(0).to_numpy()
        hashes = np.zeros(len(sizes), np.int64)
        is_valid = np.zeros(len(sizes), bool)
        for size in set(sizes.tolist()) - {0}:
            size_mask = sizes == size
            matrix = (
                vectors.filter(size_mask)
                .flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(-1, size)
            )
            is_valid[size_mask] = valid_rows = np.isfinite(matrix).all(
                axis=1
            ) & matrix.any(axis=1)
            bits = (
                _l2_normalize(matrix[valid_rows])
                @ np.random.default_rng(0).normal(size=(size, _HYPERPLANES))
                > 0
            )
            hashes[size_mask & is_valid] = bits @ (1 << np.arange(_HYPERPLANES))
        return pa.array(hashes, mask=~is_valid)

    return hash_vectors(vector)


def _l2_normalize(matrix: np.ndarray) -> np.ndarray:
    matrix = matrix.astype(np.float64) / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _iter_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        vectors = (vector.values.to_numpy() for vector in batch["vector"])
        yield from zip(
            *(batch[name].to_pylist() for name in ("space", "node", "copies")), vectors
        )


def _build_cover_trees(
    tree_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for space, rows in groupby(_iter_vectors(batches), lambda row: row[0]):
        while block := list(islice(rows, tree_size)):
            _, nodes, copies, vectors = map(np.array, zip(*block))
            tree = build_tree(_l2_normalize(vectors))
            centroid = tree.points.mean(axis=0)
            bounds = {
                "middle": [centroid],
                "reach": [np.linalg.norm(tree.points - centroid, axis=1).max()],
            }
            arrays = tree._asdict() | {
                "points": tree.points.ravel(),
                "nodes": nodes,
                "copies": copies,
            }
            stored = pa.StructArray.from_arrays(
                [pa.array([arrays[name]]) for name in _TREE_ARRAYS], list(_TREE_ARRAYS)
            )
            yield pa.record_batch(
                {"space": [space], "tree_id": nodes[:1], **bounds, "tree": stored}
            )


def _tree_pairs(trees: DataFrame, min_cosine: float) -> DataFrame:
    """Return candidate pairs of trees in the same space whose bounding balls are within the distance threshold."""
    bounds = with_group_aggregates(
        materialize_to_storage(trees.drop("tree")),
        "space",
        tiles=ceil(count("*") / _TREES_PER_TILE),
    )
    tile = pmod(xxhash64("tree_id"), "tiles")
    all_tiles = explode(sequence(lit(0), col("tiles") - 1))
    left = bounds.select("*", *alias_columns(row=tile, column=all_tiles)).alias("a")
    right = bounds.select("*", *alias_columns(row=all_tiles, column=tile)).alias("b")

    squared_diffs = zip_with("a.middle", "b.middle", lambda x, y: (x - y) * (x - y))
    min_distance = (
        sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
        - col("a.reach")
        - col("b.reach")
    )
    is_candidate = expr("a.tree_id <= b.tree_id") & (
        min_distance <= float(chord_distance(min_cosine)) + TOLERANCE
    )
    pairs = (
        left.join(right, ["space", "row", "column"])
        .filter(is_candidate)
        .select("a.tree_id", "b.tree_id")
        .toDF("a", "b")
    )
    tree_data = trees.select("tree_id", "tree")
    return (
        pairs.join(tree_data.toDF("a", "one"), "a")
        .join(tree_data.toDF("b", "other"), "b")
        .select("one", "other")
    )


def _local_components(size: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each of ``size`` points with the smallest index in its connected component."""
    root = np.arange(size)
    while len(src):
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root != root[root]).any():
            root = root[root]
        unmerged = root[src] != root[dst]
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
    return root


def _deserialize_tree(
    stored: pa.StructScalar,
) -> tuple[CoverTree, np.ndarray, np.ndarray]:
    points, *tree_arrays, nodes, copies = (
        stored[name].values.to_numpy() for name in _TREE_ARRAYS
    )
    return CoverTree(points.reshape(len(nodes), -1), *tree_arrays), nodes, copies


def _search_tree_pairs(
    min_cosine: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["one"], batch["other"]):
            trees, nodes, copies = zip(*map(_deserialize_tree, pair))
            src, dst = find_similar_pairs(*trees, min_cosine)
            if nodes[0][0] == nodes[1][0]:
                src, dst = src[src < dst], dst[src < dst]
            else:
                dst += len(nodes[0])
            nodes = np.concatenate(nodes)
            copies = np.concatenate(copies)
            degrees = np.bincount(src, copies[dst], len(nodes)) + np.bincount(
                dst, copies[src], len(nodes)
            )
            root = nodes[_local_components(len(nodes), src, dst)]
            yield pa.record_batch(
                {"node": nodes, "root": root, "links": degrees.astype(np.int64)}
            ).filter(degrees > 0)


def near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float,
    within: str | None = None,
    vectors_per_tree: int = VECTORS_PER_TREE,
) -> DataFrame:
    """Cluster rows whose ``embedding`` vectors have cosine similarity of at least ``min_cosine``.

    The search is exact and uses double precision. Adds ``n_links`` (the number of other rows matched
    directly), ``component_id`` (the smallest ``vec_id`` in the connected component) and ``kept`` (whether
    ``vec_id`` equals ``component_id``). If ``within`` is set, only rows with equal values in that column
    are compared.

    All input rows and columns are preserved, except that existing columns with these names are replaced.
    A row has no matches if its ``within`` value is null, or its vector is null, empty, zero or contains a
    null or non-finite element. Vectors of different lengths never match. Duplicate rows match each other,
    a component ID is null only if all IDs in the component are null, and empty input gives empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    limit_arrow_batch_size(vectors.sparkSession)
    group = col(within) if within else lit(0)
    vector = col("embedding")
    vec_id = col("vec_id").cast("long")
    join_key = {
        f"hash_{seed}": xxhash64(
            lit(seed), group.isNull(), group, F.size(vector), vector
        )
        for seed in (1, 2)
    }

    keyed = vectors.filter(group.isNotNull()).select(
        *alias_columns(
            **join_key,
            space=xxhash64(group, F.size(vector)),
            vec_id=vec_id,
            vector=vector,
        )
    )
    aggregates = alias_columns(
        vec_id=F.min("vec_id"), copies=count("*"), vector=first("vector")
    )
    deduplicated = keyed.groupBy(*join_key, "space").agg(*aggregates)
    indexed = deduplicated.withColumns(
        {"cell": _hyperplane_hash(col("vector")), "node": monotonically_increasing_id()}
    )
    nodes = materialize_to_storage(indexed).filter(col("cell").isNotNull())

    tree_fields = ",".join(
        f"{name}:array<{element_type}>" for name, element_type in _TREE_ARRAYS.items()
    )
    schema = f"space long, tree_id long, middle array<double>, reach double, tree struct<{tree_fields}>"
    sorted_nodes = nodes.repartitionByRange(
        "space", "cell", "hash_1"
    ).sortWithinPartitions("space", "cell", "hash_1")
    trees = materialize(
        sorted_nodes.mapInArrow(partial(_build_cover_trees, vectors_per_tree), schema)
    )
    traverse = partial(_search_tree_pairs, min_cosine)
    matches = materialize_to_storage(
        _tree_pairs(trees, min_cosine).mapInArrow(
            traverse, "node long, root long, links long"
        )
    )

    node_degrees = nodes.drop("vector").join(
        matches.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
    )
    clustered = with_component(
        node_degrees, connected_components(matches.select("node", "root"))
    )

    def derive_columns(node_stats: Column) -> dict[str, Column]:
        component_id = when(node_stats.isNull(), vec_id).otherwise(
            node_stats["first_id"]
        )
        n_links = coalesce(node_stats["copies"] - 1, lit(0)) + coalesce(
            node_stats["links"], lit(0)
        )
        return {
            "n_links": n_links,
            "component_id": component_id,
            "kept": vec_id.eqNullSafe(component_id),
        }

    return join_derived_columns(
        vectors,
        with_group_aggregates(clustered, "component", first_id=F.min("vec_id")),
        join_key,
        derive_columns,
    )
