"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.llm.tables import written


def _unite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over a task's links: each node linked with the smallest it reaches there."""
    for batch in batches:
        root: dict[int, int] = {}

        def find(node: int) -> int:
            while (above := root.setdefault(node, node)) != node:
                root[node] = node = root[above]
            return node

        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            a, b = find(a), find(b)
            root[max(a, b)] = min(a, b)
        pairs = [(node, find(node)) for node in list(root) if find(node) != node]
        high, low = zip(*pairs, strict=True) if pairs else ((), ())
        yield pa.RecordBatch.from_arrays([pa.array(high, pa.int64()), pa.array(low, pa.int64())], ["high", "low"])


def components(links: DataFrame) -> DataFrame:
    """(node, component) of all nodes in ``links`` (two columns of longs); a component is its smallest node.

    Tasks first unite what they hold.  Two steps then alternate until nothing
    changes: every node hands its larger neighbours to its smallest one, and
    then its smaller ones and itself.  Links never become more, and chains
    shrink by half or more each time.  Nodes without links are not listed.
    """
    a, b = links.columns
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    before = None
    while True:
        edges = edges.mapInArrow(_unite, "high long, low long").distinct()
        both = edges.union(edges.select("low", "high")).toDF("node", "next")
        smallest = both.groupBy("node").agg(F.least("node", F.min("next")).alias("least"))
        large = both.where("next > node").join(smallest, "node").select(F.col("next").alias("high"), F.col("least").alias("low")).distinct()
        least = large.groupBy("high").agg(F.min("low").alias("least"))
        small = large.join(least, "high").select(F.explode(F.array("high", "low")).alias("high"), F.col("least").alias("low"))
        edges = written(small.where("high != low").distinct(), "component-links")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(edges.select("low", "low").distinct())
        before = now
