"""Sessionisation of client requests, skew-safe.

A client is (ip, ua); its lines in time order form sessions, a new one starting
when the gap to the previous line exceeds ``gap_seconds``.  One crawler may send
a large share of all lines, so no window ever runs over lines:

1. lines of a client in one time slot no wider than the gap always share a
   session, so they are aggregated to first, last and count, map-side first;
2. a window over each client's slots chains them into sessions;
3. distinct urls per session come from a join of (client, slot) to the session
   number followed by a two-level distinct count, which spreads a hot session
   over its urls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CLIENT = ("ip", "ua")
DEFAULT_GAP_SECONDS = 30 * 60


def _slots(lines: DataFrame, gap_seconds: int) -> tuple[DataFrame, DataFrame]:
    """Lines with their client's time slot, and the slots with their session's number and start."""
    gap = gap_seconds * 1_000_000
    us = F.unix_micros("ts")
    base = lines.select(*CLIENT, us.alias("_us"), (us - F.pmod(us, F.lit(max(gap, 1)))).alias("_slot"), "url")
    slots = base.groupBy(*CLIENT, "_slot").agg(
        F.min("_us").alias("_first"), F.max("_us").alias("_last"), F.count("*").alias("_lines")
    )
    chain = Window.partitionBy(*CLIENT).orderBy("_first")
    numbered = slots.withColumn(
        "_start", F.coalesce((F.col("_first") - F.lag("_last").over(chain)) > gap, F.lit(True)).cast("int")
    ).withColumn("_session", F.sum("_start").over(chain.rowsBetween(Window.unboundedPreceding, 0)))
    return base, numbered


def sessions(lines: DataFrame, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """One row per session: ip, ua, session_start, session_end, lines, urls."""
    base, numbered = _slots(lines, gap_seconds)
    summary = numbered.groupBy(*CLIENT, "_session").agg(
        F.min("_first").alias("_s"), F.max("_last").alias("_e"), F.sum("_lines").alias("lines")
    )
    slot_urls = base.select(*CLIENT, "_slot", "url").distinct()
    session_urls = (
        slot_urls.join(numbered.select(*CLIENT, "_slot", "_session"), [*CLIENT, "_slot"])
        .groupBy(*CLIENT, "_session")
        .agg(F.count_distinct("url").alias("urls"))
    )
    return summary.join(session_urls, [*CLIENT, "_session"]).select(
        *CLIENT,
        F.timestamp_micros("_s").alias("session_start"),
        F.timestamp_micros("_e").alias("session_end"),
        F.col("lines").cast("long").alias("lines"),
        "urls",
    )


def session_steps(lines: DataFrame, prefixes: list[str], gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Every session's start and ``reached``, how many steps it takes in order.

    A line takes step i if its url begins with ``prefixes[i - 1]``.  A session
    reaches step i with lines for steps 1 to i at instants that never decrease.

    Only instants at which a client takes a step are looked at, each once
    however many lines it has, together with the starts of the client's
    sessions.  In time order, a step is reached in the session in which the
    step before was reached last, so one sort serves all steps.
    """
    steps = [F.when(F.col("url").startswith(prefix), F.lit(i)) for i, prefix in enumerate(prefixes)]
    base, numbered = _slots(lines, gap_seconds)
    starts = numbered.where("_start = 1").select(*CLIENT, F.col("_first").alias("_us"), F.lit(-1).alias("_step"))
    taken = base.select(*CLIENT, "_us", F.explode(F.array_compact(F.array(*steps))).alias("_step")).distinct()
    so_far = Window.partitionBy(*CLIENT).orderBy("_us", "_step").rowsBetween(Window.unboundedPreceding, 0)
    found = starts.unionByName(taken).withColumn("_begin", F.max(F.when(F.col("_step") == -1, F.col("_us"))).over(so_far))
    before = F.lit(True)
    for i in range(len(prefixes)):
        # Sessions of a client begin one after the other, so the greatest begin is the latest session.
        found = found.withColumn(f"_in{i}", F.max(F.when((F.col("_step") == i) & before, F.col("_begin"))).over(so_far))
        before = F.col(f"_in{i}") == F.col("_begin")
    count = sum((F.coalesce(F.col(f"_in{i}") == F.col("_begin"), F.lit(False)).cast("int") for i in range(len(prefixes))), F.lit(0))
    return found.groupBy(*CLIENT, "_begin").agg(F.max(count).alias("reached")).select(
        *CLIENT, F.timestamp_micros("_begin").alias("session_start"), "reached"
    )
