"""Distributed connected components for graphs of any size."""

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

from flagfall.llm.tables import lookup_join, settled


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` in a two-column edge list to its ``root``, the smallest node in its component.

    Edges are directed from the larger node to the smaller. Each iteration hooks a node's other edges onto its
    smallest neighbour, then applies pointer jumping to halve path lengths. This repeats until every component is
    a star. Iterations preserve connectivity and never increase the edge count.
    """
    cols = edges.columns
    edges = settled(
        edges.select(greatest(*cols).alias("node"), least(*cols).alias("root")).filter(
            "node > root"
        )
    )
    while not _is_star_forest(edges):
        parents = settled(edges.groupBy("node").agg(F.min("root").alias("parent")))
        hooked_edges = lookup_join(edges, parents, ["node"], ["root"]).select(
            when(col("root") == col("parent"), col("node"))
            .otherwise(col("root"))
            .alias("node"),
            col("parent").alias("root"),
        )
        shortcut_edges = lookup_join(
            hooked_edges, parents.toDF("root", "parent"), ["root"], ["node"], "left"
        )
        edges = settled(
            shortcut_edges.select(
                "node", coalesce("parent", "root").alias("root")
            ).distinct()
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node has exactly one outgoing edge and no incoming edges."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.max("points").alias("points"), count("*").alias("links")
    )
    return degrees.filter("points = 1 AND links > 1").isEmpty()
