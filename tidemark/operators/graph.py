"""PageRank over a directed edge list, as iterated DataFrame joins.

Each iteration joins ranks to out-edges on the source page and sums
contributions per target page: no per-node collection.  The edge list, the
largest input, is written once bucketed by source page, so iterations shuffle
only ranks and contributions, never the edges.
The mass of pages without out-edges is a scalar subquery of the same plan.
Ranks are checkpointed to the shared checkpoint folder after every iteration,
so the plan and lineage stay short and a lost executor does not replay all
iterations.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import scratch_path, shared_root


def _bucketed_edges(edges: DataFrame, buckets: int) -> tuple[DataFrame, str]:
    """Write the edge list once, bucketed and sorted by source page, under the shared folder.

    Every iteration joins the edges to the ranks on the source page; with the
    edges bucketed on it only the (much smaller) ranks are shuffled.  The
    table is external: dropping it later leaves its files in place.
    """
    spark = edges.sparkSession
    name = f"tidemark_edges_{uuid.uuid4().hex}"
    (
        edges.repartition(buckets, "src").write.bucketBy(buckets, "src")
        .sortBy("src")
        .option("path", f"{scratch_path(spark, 'pagerank')}/edges")
        .saveAsTable(name)
    )
    return spark.table(name), name


def pagerank(edges: DataFrame, iterations: int = 30, damping: float = 0.85, bucket_edges: bool = True) -> DataFrame:
    """``page, rank`` for every node on ``edges`` (columns ``src, dst``; distinct, no self-edges).

    The mass of pages without out-edges enters each iteration as a scalar
    subquery, so an iteration is one plan; its ranks are written as a reliable
    checkpoint, which keeps lineage short and survives lost executors.
    """
    spark = edges.sparkSession
    shared_root(spark)
    edges = edges.select("src", "dst")
    table = None
    if bucket_edges:
        edges, table = _bucketed_edges(edges, int(spark.conf.get("spark.sql.shuffle.partitions")))
    else:
        edges = edges.checkpoint()
    try:
        nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct()
        outdeg = edges.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
        nodes = nodes.join(outdeg.withColumnRenamed("src", "page"), "page", "left").checkpoint()
        n = nodes.count()
        if n == 0:
            return nodes.select("page", F.lit(None).cast("double").alias("rank"))
        ranks = nodes.select("page", "_deg", F.lit(1.0 / n).alias("rank"))
        for _ in range(iterations):
            dangling = ranks.where(F.col("_deg").isNull()).agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
            sources = ranks.where(F.col("_deg").isNotNull()).select(F.col("page").alias("src"), "rank", "_deg")
            contrib = (
                edges.join(sources, "src")
                .groupBy("dst")
                .agg(F.sum(F.col("rank") / F.col("_deg")).alias("_in"))
            )
            base = F.lit((1.0 - damping) / n) + F.lit(damping / n) * dangling
            ranks = nodes.join(contrib.withColumnRenamed("dst", "page"), "page", "left").select(
                "page", "_deg", (base + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")
            ).checkpoint()
        return ranks.select("page", "rank")
    finally:
        if table is not None:
            spark.sql(f"DROP TABLE IF EXISTS {table}")
