"""Parse raw access-log lines into fields, split kept lines from rejects.

All work is narrow (no shuffle): one projection over the lines that Catalyst
fuses into a single whole-stage-codegen span with the Parquet or text scan.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions import logline
from trafficlens.functions.timefmt import DEFAULT_ZONE, minute_text

ID_COLUMNS = ("day", "file", "line_no")


def parse(lines: DataFrame) -> DataFrame:
    """Every line with its nine raw fields, instant ``ts`` and reject ``reason`` (null if kept).

    The quote pieces stay as ``_q`` for callers that read more of the line.

    ``lines`` has a ``value`` column; any other columns (day, file, line_no) are kept.
    """
    pieces = logline.split_pieces(F.col("value"))
    df = lines.withColumns(pieces)
    q, q0, q1, q2 = (F.col(c) for c in ("_q", "_q0", "_q1", "_q2"))
    df = df.withColumns(logline.raw_fields(q, q0, q1, q2))
    df = df.withColumn("ts", logline.parse_instant(F.col("time")))
    df = df.withColumn("reason", logline.reject_reason(F.col("value"), q, q0, q1, F.col("ts")))
    df = df.drop("_q0", "_q1", "_q2")
    # Filters on ``reason`` must not be pushed below the parse: the optimizer
    # would inline every split into the filter and parse each line many times.
    # An observation (which also counts the lines parsed) is a node filters
    # are not pushed through.
    return df.observe(f"parsed_lines_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("lines"))


def kept_lines(lines: DataFrame) -> DataFrame:
    """Lines that parse: identity columns, the nine raw fields and ``ts``."""
    keep = [c for c in lines.columns if c != "value"]
    return parse(lines).where(F.col("reason").isNull()).select(
        *keep, *logline.RAW_FIELDS, "ts"
    )


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Lines that do not parse, with the raw value and the first failing reason."""
    keep = [c for c in lines.columns if c != "value"]
    return parse(lines).where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def with_minute(spark: SparkSession, kept: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Add ``formattime``: the line's own instant as yyyyMMddHHmm in ``zone``."""
    return kept.withColumn("formattime", minute_text(spark, F.col("ts"), zone))


def parsed_with_tail(lines: DataFrame) -> DataFrame:
    """Kept lines with the request time read from the line's tail (null when not a number)."""
    keep = [c for c in lines.columns if c != "value"]
    kept = parse(lines).where(F.col("reason").isNull())
    return kept.withColumn("request_time", logline.request_time(F.col("_q"))).select(
        *keep, *logline.RAW_FIELDS, "ts", "request_time"
    )
