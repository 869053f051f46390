"""Intermediate tables in the shared folder, which cut lineage and outlive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.session import run_folder

LARGE_ROWS = 16 << 20  # bytes of a row group for tables whose rows are blocks of data


def written(df: DataFrame, name: str, group_bytes: int = 128 << 20) -> DataFrame:
    """``df`` as a Parquet table of its own in the shared folder, computed once.

    Tasks hold a row group of up to ``group_bytes`` as they write it, and again
    as they read it if it has few rows; tables with large rows need small ones.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("parquet.block.size", group_bytes).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def most_frequent(counts: DataFrame, most: int) -> DataFrame:
    """The rows with the largest ``n``, at most ``most`` of them.

    Rows are first counted by the size of ``n``, so that never more than the
    result leaves the tasks, however many tasks there are.  Rows of one size
    class are taken all or not at all.
    """
    size = F.floor(F.log2("n") * 8)
    least, taken = None, 0
    for row in counts.groupBy(size.alias("size")).count().orderBy(F.desc("size")).collect():
        taken += row["count"]
        if taken > most:
            break
        least = row["size"]
    return counts.where(size >= least) if least is not None else counts.limit(0)
