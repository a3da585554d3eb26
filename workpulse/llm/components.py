"""Connected components of large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .storage import stored


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b: long); nodes of a component share the root.

    Each round replaces every node by the least of its neighbours and itself,
    which at least halves the nodes that still have an edge.  With node numbers
    that are hashes, a few rounds do.  Edges and names of nodes never leave the
    executors, and each round is written, so a lost executor costs one round.
    """
    edges = edges.where("a <> b")
    edges = stored(edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    steps = []
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "roots")
        steps.append(least)
        left, right = (least.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        edges = (edges.join(left, "a").join(right, "b").where("root_a <> root_b")
                 .select(F.least("root_a", "root_b").alias("a"), F.greatest("root_a", "root_b").alias("b")).distinct())
        edges = stored(edges, "edges")
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    found = steps[0]
    for step in steps[1:]:
        later = step.select(F.col("node").alias("root"), F.col("root").alias("later"))
        found = found.join(later, "root", "left").select("node", F.coalesce("later", "root").alias("root"))
    return found
