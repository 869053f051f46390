"""Consecutive numbering of rows in a global order, without a one-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned and sorted inside each partition, tagged with
their partition and position, and written out (a checkpoint), which fixes the
tags.  Per-partition counts (one row per partition) give each partition's
offset; ``seq = offset + position``.  The checkpoint lives in the shared
``spark.checkpoint.dir`` and also cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.session import checkpoint_root


def number_rows(df: DataFrame, order: list[str | Column], name: str = "seq", start: int = 1) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ``order`` (ties broken arbitrarily but stably)."""
    checkpoint_root(df.sparkSession)
    cols = [F.col(c) if isinstance(c, str) else c for c in order]
    tagged = (
        df.repartitionByRange(*cols)
        .sortWithinPartitions(*cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    # One row per partition, so this window is small however large the data.
    offsets = counts.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    numbered = tagged.join(F.broadcast(offsets.select("_pid", "_off", "_first")), "_pid")
    seq = F.col("_off") + (F.col("_mid") - F.col("_first")) + F.lit(start)
    return numbered.withColumn(name, seq.cast("long")).drop("_pid", "_mid", "_off", "_first", "_n")
