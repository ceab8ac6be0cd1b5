"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of steps is logarithmic in component size, regardless of diameter, and the number of edges never grows.
A node's neighbours are only aggregated or joined, never collected into a list, so the edges of a high-degree node
are distributed across tasks like any other rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    posexplode,
    when,
)

from demandcast.llm.frames import broadcast_if_small
from demandcast.operators.partitioning import group_totals
from demandcast.sources.workspace import materialize

_NODE_BYTES = 64


def connected_components(links: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of the edges ``a``-``b`` to its ``root``, the smallest node in its component."""
    # Edges always point from the larger node to the smaller.
    edges = links.filter(col("a") != col("b"))
    edges = edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    while True:
        edges = materialize(edges.distinct())
        n_nodes, n_unconverged = _count_nodes(edges)
        if not n_unconverged:
            return edges
        edges = _small_star(materialize(_large_star(edges, n_nodes)), n_nodes)


def _count_nodes(edges: DataFrame) -> tuple[int, int]:
    """Return the total node count and the number of nodes that are neither the centre nor a leaf of a star."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.sum("points").alias("out"), count("*").alias("links")
    )
    return degrees.agg(
        count("*"), count_if((col("out") > 0) & (col("links") > 1))
    ).first()


def _smallest_neighbours(edges: DataFrame, n_nodes: int) -> DataFrame:
    min_neighbours = group_totals(edges, ["node"], F.min("root").alias("smallest"))
    return broadcast_if_small(min_neighbours, n_nodes * _NODE_BYTES)


def _large_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = edges.join(
        _smallest_neighbours(edges, n_nodes).withColumnRenamed("node", "root"),
        "root",
        "left",
    )
    return joined.select("node", coalesce("smallest", "root").alias("root"))


def _small_star(edges: DataFrame, n_nodes: int) -> DataFrame:
    """Connect each node and its other smaller neighbours to its smallest neighbour."""
    joined = edges.join(_smallest_neighbours(edges, n_nodes), "node")
    source_node = when(col("root") == col("smallest"), col("node")).otherwise(
        col("root")
    )
    return joined.select(source_node.alias("node"), col("smallest").alias("root"))
