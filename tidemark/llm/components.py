"""Connected components of a graph of document ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for edges ``a``, ``b``.

    Each round hooks every node to its smallest neighbour, jumps once over that and
    contracts the edges, so at least half of the nodes that still have edges vanish.  Stars
    and chains of thousands of nodes take few rounds.  A hub with very many edges is only a key of
    partial minima and of joins that adaptive execution splits.
    """
    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("parent"))
        above = hooks.select(F.col("node").alias("parent"), F.col("parent").alias("top"))
        tops = stored(hooks.join(above, "parent").select("node", "top"), "hooks")
        if labels is None:
            labels = tops.withColumnRenamed("top", "component")
        else:
            moved = tops.withColumnRenamed("node", "component")
            labels = labels.join(moved, "component", "left").select("node", F.coalesce("top", "component").alias("component"))
            labels = stored(labels, "labels")
        one = tops.select(F.col("node").alias("a"), F.col("top").alias("top_a"))
        two = tops.select(F.col("node").alias("b"), F.col("top").alias("top_b"))
        contracted = edges.join(one, "a").join(two, "b").select(F.col("top_a").alias("a"), F.col("top_b").alias("b"))
        edges = stored(contracted.where("a <> b").distinct(), "edges")
    if labels is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return labels
