"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from holdfast.llm.corpus import materialize_to_storage, with_group_aggregates
from holdfast.operators.reshape import explode_rows

_NODE, _OTHER, _LOWEST = "node", "other", "lowest"


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    src, dst = col(_NODE), col(_OTHER)
    return edges.select(
        explode_rows({_NODE: src, _OTHER: dst}, {_NODE: dst, _OTHER: src})
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), _NODE, lowest=F.min(_OTHER)
    ).filter(col(_OTHER) > col(_NODE))
    return adjacency.select(
        col(_OTHER).alias(_NODE), least(_NODE, _LOWEST).alias(_OTHER)
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    new_src = when(col(_OTHER) == col(_LOWEST), col(_NODE)).otherwise(col(_OTHER))
    adjacency = with_group_aggregates(edges, _NODE, lowest=F.min(_OTHER))
    return adjacency.select(new_src.alias(_NODE), col(_LOWEST).alias(_OTHER)).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy(_NODE)
        .agg(count("*").alias("degree"), F.min(_OTHER).alias(_LOWEST))
    )
    return (
        node_stats.filter((col(_LOWEST) < col(_NODE)) & (col("degree") > 1)).count()
        == 0
    )


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``node, component`` rows for a two-column edge list of numeric node IDs.

    The component ID is its smallest node, which is itself omitted from the output. The iteration count
    is logarithmic in the component size, and no step collects all of a node's edges in one task.
    """
    pairs = edge_list.toDF("a", "b").filter("a != b")
    edges = materialize_to_storage(
        pairs.select(
            greatest("a", "b").alias(_NODE), least("a", "b").alias(_OTHER)
        ).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize_to_storage(_small_star(_large_star(edges)))
    return edges.toDF("node", "component")


def with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``. An isolated node forms its own component."""
    return nodes.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )
