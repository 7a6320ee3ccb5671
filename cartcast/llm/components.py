"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Adjacency lists are never built. Each step computes a minimum, which Spark partially aggregates
before the shuffle, and joins it back with a join that Spark can split on skew. A single component
can therefore span the entire graph.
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

from cartcast.llm.tables import checkpoint_frame
from cartcast.operators.skew import repartition_for_skew_join


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return repartition_for_skew_join(
        edges.groupBy("node").agg(F.min("root").alias("lowest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges).withColumnRenamed("node", "root")
    return edges.join(min_neighbours, "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    source = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    return (
        edges.join(_find_min_neighbours(edges), "node")
        .select(source.alias("node"), col("lowest").alias("root"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node appears in exactly one edge."""
    nodes = edges.select(posexplode(array("root", "node")).alias("has_root", "end"))
    degrees = nodes.groupBy("end").agg(
        F.max("has_root").alias("has_root"), count("*").alias("n")
    )
    return degrees.filter((col("has_root") == 1) & (col("n") > 1)).isEmpty()


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no row of their own. Every iteration is checkpointed to a table.
    """
    node_cols = edges.columns
    edges = edges.select(
        greatest(*node_cols).alias("node"), least(*node_cols).alias("root")
    )
    edges = checkpoint_frame(edges.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_frame(_small_star(_large_star(edges)))
    return edges
