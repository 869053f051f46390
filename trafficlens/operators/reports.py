"""Traffic reports over visits and kept log lines.

Counts are hash aggregations with a partial (map-side) step.  Rankings use a
top-k that Spark plans as ``TakeOrderedAndProject`` for a global k, or a window
rank with a ``WindowGroupLimit`` that trims each task's rows before the shuffle
for a per-group k.  Ties are broken by the group key in byte order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_by(visits: DataFrame, *keys: str, name: str = "ct") -> DataFrame:
    return visits.groupBy(*keys).agg(F.count("*").alias(name))


def top_k(counts: DataFrame, k: int, order: list, rank_name: str = "rank") -> DataFrame:
    """The k first rows of ``counts`` in ``order`` with a 1-based rank (global top-k)."""
    top = counts.orderBy(*order).limit(k)
    w = Window.orderBy(*order)  # over at most k rows
    return top.withColumn(rank_name, F.row_number().over(w).cast("int"))


def top_k_per_group(counts: DataFrame, group: list[str], k: int, order: list) -> DataFrame:
    """The k first rows of each group in ``order``, ranked 1..k."""
    w = Window.partitionBy(*group).orderBy(*order)
    return counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)


def is_crawler(browser) -> "F.Column":
    """A crawler family name contains 'spider' or 'bot', ignoring case."""
    lowered = F.lower(browser)
    return lowered.contains("spider") | lowered.contains("bot")


def referer_host(referer) -> "F.Column":
    """Host between '://' and the next '/', '?' or end, lowercased; 'direct' otherwise."""
    host = F.regexp_extract(referer, r"://([^/?]*)", 1)
    has_scheme = F.coalesce(F.instr(referer, "://") > 0, F.lit(False))
    return F.when(has_scheme & (referer != "-"), F.lower(host)).otherwise(F.lit("direct"))


def safe_divide(a, b) -> "F.Column":
    return F.when(b != 0, a.cast("double") / b)
