"""Connected components by alternating large-star and small-star steps (Kiveris et al., SoCC 2014).

The number of iterations grows with the logarithm of a component's size, not with its diameter.
Each step aggregates a minimum per node and joins it back, so adjacency lists are never collected.
Edges always point from a `node` to a smaller `root`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from pricelens.partitioning import join_lookup
from pricelens.workspace import materialize


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its root's smallest neighbour, if that is smaller than the root."""
    min_by_root = _min_neighbours(edges).withColumnRenamed("node", "root")
    return join_lookup(edges, min_by_root, "root").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest root, and connect its other roots to that root."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = join_lookup(edges, _min_neighbours(edges), "node", "inner")
    return edges_with_min.select(
        source.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("outgoing", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("outgoing").alias("outgoing"), count("*").alias("degree")
    )
    return degrees.filter("outgoing = 1 AND degree > 1").isEmpty()


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component."""
    edges = edge_list.select(
        greatest(*edge_list.columns).alias("node"),
        least(*edge_list.columns).alias("root"),
    )
    edges = materialize(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges
