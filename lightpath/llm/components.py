"""Connected components of a large graph by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lightpath.llm.rows import store

# Copies of each node's smallest neighbour, so that the edges of one busy node spread over as many tasks.
SALTS = 16


def with_smallest(edges: DataFrame) -> DataFrame:
    """Add ``least``, the smallest of ``a`` and its neighbours, to every directed edge (a, b)."""
    least = edges.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
    least = least.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    salted = edges.withColumn("salt", F.pmod(F.xxhash64("b"), F.lit(SALTS)).cast("int"))
    return salted.join(least, ["a", "salt"]).drop("salt")


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of the undirected edges ``(a, b)``.

    The component is named after its smallest node.  Self-loops and repeated edges do no
    harm; nodes without an edge to another node are not listed.  Each round hangs all
    neighbours of a node under the smallest one, first the larger and then the smaller
    neighbours, so the number of rounds grows with the logarithm of the longest path.
    """
    edges = store(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                  "edges")
    while not all_stars(edges):
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = with_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        found = with_smallest(larger)
        edges = store(found.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b")
                      .unionByName(found.select("a", F.col("least").alias("b"))).distinct(), "edges")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())


def all_stars(edges: DataFrame) -> bool:
    """True if every node hangs under one smaller node, which hangs under none: the edges name the components."""
    total = edges.agg(F.count("*").alias("edges"), F.countDistinct("a").alias("nodes")).first()
    return total.edges == total.nodes and edges.join(
        edges.select(F.col("b").alias("a")), "a", "left_semi").isEmpty()
