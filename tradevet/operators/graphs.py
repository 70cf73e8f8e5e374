"""Graph algorithms that traverse paths of any length in a logarithmic number of iterations.

Each iteration is materialised to truncate lineage, so query plans stay short and an executor
failure recomputes at most one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradevet.operators.joins import lookup
from tradevet.sources.scratch import materialise


def find_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges, with one row per node, to ``(node, root)``.

    The root is the end of the parent chain: a node with no row or with a null parent. If the path
    enters a cycle, the root is the cycle's smallest node.

    Uses pointer jumping: each iteration doubles the path length covered from every node and takes
    the smallest node in the second half as its root. Once no root changes, those minima are
    constant along every path, and are therefore the minima of the cycles or terminal nodes.
    """
    parent = F.coalesce("parent", "node")
    paths = edges.select(
        "node", parent.alias("far_end"), parent.alias("smallest"), parent.alias("root")
    )
    while True:
        paths = materialise(_pointer_jump(paths))
        if paths.filter("changed").isEmpty():
            return paths.select("node", "root")


def _pointer_jump(paths: DataFrame) -> DataFrame:
    next_paths = paths.select(
        F.col("node").alias("far_end"),
        F.col("far_end").alias("next_end"),
        F.col("smallest").alias("next_smallest"),
    )
    root = F.coalesce("next_smallest", "far_end")
    return lookup(paths, next_paths, ["far_end"]).select(
        "node",
        F.coalesce("next_end", "far_end").alias("far_end"),
        F.least("smallest", root).alias("smallest"),
        root.alias("root"),
        (root != F.col("root")).alias("changed"),
    )


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Compute ``(node, component)`` from undirected ``(node, other)`` edges.

    Each component is identified by its smallest node. Nodes with only self-loops are excluded.
    This is the alternating algorithm of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), with each node's smallest neighbour found by aggregation, so that no task
    collects a node's adjacency list.
    """
    edges = materialise(_orient_edges(undirected_edges, "node", "other"))
    while not _is_star_forest(edges):
        edges = materialise(_small_star(materialise(_large_star(edges))))
    members = F.explode(F.array("high", "low")).alias("node")
    return edges.select(members, F.col("low").alias("component")).distinct()


def _orient_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    edges = pairs.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    return edges.filter(F.col("high") != F.col("low")).distinct()


def _smallest_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    joined = lookup(edges, _smallest_neighbours(edges, "low"), ["low"])
    return joined.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup(edges, _smallest_neighbours(edges, "high"), ["high"])
    member = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return _orient_edges(joined.withColumn("member", member), "member", "smallest")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_high") == 1) & (F.col("n") > 1)).isEmpty()
