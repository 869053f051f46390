"""Input tables: explicit schemas and loading by name.

Each input is one Parquet table under a folder.  Schemas are fixed here so no
job ever infers one; only the columns a plan uses are read, because Catalyst
prunes the projection down to the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ACCESS_LINES = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])

IP_RANGES = T.StructType([
    T.StructField("ip_start", T.LongType()),
    T.StructField("ip_end", T.LongType()),
    T.StructField("location", T.StringType()),
    T.StructField("area", T.StringType()),
])

UA_RULES = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("priority", T.IntegerType()),
    T.StructField("pattern", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("version", T.StringType()),
])

ORDER_MESSAGES = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("value", T.StringType()),
])

CELLS = T.StructType([
    T.StructField("rowkey", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("qualifier", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("version", T.LongType()),
])

BROWSER_STAT = T.StructType([
    T.StructField("day", T.StringType()),
    T.StructField("browser", T.StringType()),
    T.StructField("cnt", T.IntegerType()),
])

SCHEMAS = {
    "access_lines": ACCESS_LINES,
    "ip_ranges": IP_RANGES,
    "ua_rules": UA_RULES,
    "order_messages": ORDER_MESSAGES,
    "visit_cells": CELLS,
    "cell_changes": CELLS,
    "browser_stat": BROWSER_STAT,
}


# Large fact tables whose rows carry per-row parsing work.
SPREAD_TABLES = ("access_lines", "order_messages")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` (``<folder>/<name>.parquet``) with its fixed schema.

    A large table stored as fewer splits than the cluster has cores (one big
    row group, say) is spread round-robin so parsing runs on every core; a
    table already read as many splits is left alone.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    if name in SPREAD_TABLES:
        df = spread(df)
    return df


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the default parallelism when it has fewer partitions."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df

# Tables the jobs write.
VISITS = T.StructType(
    [T.StructField(c, T.StringType()) for c in (
        "rowkey", "ip", "country", "province", "city", "method", "url", "protocal", "status",
        "bytessent", "referer", "browsername", "browserversion", "osname", "osversion",
        "formattime", "day",
    )]
)

QUARANTINE = T.StructType([
    T.StructField("file", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("reason", T.StringType()),
    T.StructField("day", T.StringType()),
])
