"""PageRank over a weighted directed graph held as DataFrames.

Each iteration is one join of the current ranks with the out-edges and one
aggregation by target page; the rank of pages without out-edges is spread
evenly.  The ranks of every iteration are checkpointed to the shared
checkpoint folder, which keeps the plan and lineage short and lets a lost
executor cost one iteration at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-10, max_iter: int = 500) -> DataFrame:
    """Ranks of all pages on an edge; ``edges(src, dst, weight)``; ranks sum to 1."""
    checkpoint_root(edges.sparkSession)
    edges = edges.groupBy("src", "dst").agg(F.sum("weight").cast("double").alias("weight"))
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    links = edges.join(out_weight, "src").select(
        "src", "dst", (F.col("weight") / F.col("_out")).alias("share")
    ).checkpoint()
    nodes = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct()
    nodes = nodes.join(
        out_weight.select(F.col("src").alias("page"), F.lit(False).alias("_has_out")), "page", "left"
    ).select("page", F.col("_has_out").isNull().alias("dangling")).checkpoint()
    n = nodes.count()
    ranks = nodes.withColumn("rank", F.lit(1.0 / n))
    dangling = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_iter):
        flow = ranks.join(links, ranks["page"] == links["src"]).groupBy("dst").agg(
            F.sum(F.col("rank") * F.col("share")).alias("_in")
        )
        base = (1.0 - damping) / n + damping * dangling / n
        new = nodes.join(flow, nodes["page"] == flow["dst"], "left").select(
            "page", "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        ).checkpoint()
        delta, dangling = new.join(ranks.select("page", F.col("rank").alias("_old")), "page").agg(
            F.sum(F.abs(F.col("rank") - F.col("_old"))),
            F.coalesce(F.sum(F.when(F.col("dangling"), F.col("rank"))), F.lit(0.0)),
        ).first()
        ranks = new
        if delta < tol:
            return ranks.select("page", "rank")
    raise RuntimeError(f"ranks still change by {delta} in all after {max_iter} iterations")
