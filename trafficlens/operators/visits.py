"""Visits: row keys, deduplication of log lines, and enrichment.

A visit is one (day, referer, url, ip, ua) of the kept log lines; repeats within
the day collapse to the latest line.  Deduplication is a hash aggregation on the
identity whose partial (map-side) step already collapses repeated lines before
the shuffle, so a visit repeated millions of times costs one row per task.

Enrichment goes through a *client* dimension, the distinct (ip, ua) pairs, which
carries the place of the address and the browser and OS of the agent.  Lookups
therefore run once per distinct address and agent, and the large table takes a
single join on (ip, ua).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.agents import Rule
from trafficlens.functions.timefmt import DEFAULT_ZONE, minute_text
from trafficlens.operators import logs
from trafficlens.operators.agents import AGENT_COLUMNS, classify_agents
from trafficlens.operators.geo import address_geo

IDENTITY = ("day", "referer", "url", "ip", "ua")
REGION_COLUMNS = ("country", "province", "city")

# Stored visit columns, in table order.
VISIT_COLUMNS = (
    "rowkey", "ip", "country", "province", "city", "method", "url", "protocal", "status",
    "bytessent", "referer", "browsername", "browserversion", "osname", "osversion",
    "formattime", "day",
)
# The columns a visit stores as cells in the keyed store (family 'o').
CELL_QUALIFIERS = (
    "ip", "country", "province", "city", "method", "url", "protocal", "status", "bytessent",
    "referer", "browsername", "browserversion", "osname", "osversion", "formattime",
)


def rowkey(day, referer, url, ip, ua):
    """``<day>_<unsigned CRC-32 of referer+url+ip+ua as UTF-8>`` (null parts add nothing)."""
    parts = [F.coalesce(c, F.lit("")) for c in (referer, url, ip, ua)]
    checksum = F.crc32(F.concat(*parts).cast("binary"))
    return F.concat(day, F.lit("_"), checksum.cast("string"))


def with_rowkey(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "rowkey", rowkey(*(F.col(c) for c in ("day", "referer", "url", "ip", "ua")))
    )


def dedup_visits(kept: DataFrame) -> DataFrame:
    """One row per (day, referer, url, ip, ua): the latest line wins.

    Ties on the instant go to the larger status, then bytessent, method and
    protocal, compared as strings.  Output: the identity plus the survivor's
    time, method, protocal, status, bytessent and ts.
    """
    survivor = F.max(
        F.struct("ts", "status", "bytessent", "method", "protocal", "time")
    ).alias("s")
    return kept.groupBy(*IDENTITY).agg(survivor).select(
        *IDENTITY, "s.time", "s.method", "s.protocal", "s.status", "s.bytessent", "s.ts"
    )


def visits_and_rejects(lines: DataFrame) -> DataFrame:
    """Both results of raw lines in one pass over them.

    A row with ``rejected`` null is a visit, as ``dedup_visits`` gives it but without
    the time's text, which no stored visit has.  Any
    other stands for ``copies`` equal rejected lines (file, line_no, value,
    reason), of which there can be more than one where lines have no number.
    """
    parsed = logs.parse(lines)
    kept = F.col("reason").isNull()
    # Rows are sorted by these columns before they are shuffled and stored.  A number leads, as comparing
    # it settles nearly every order; its upper bits are the agent's and the referer's, so that equal long
    # texts lie together and take little room.
    ua, referer, rest = F.xxhash64("ua"), F.xxhash64("referer"), F.xxhash64("day", "url", "ip")
    near = F.shiftleft(ua, 48).bitwiseOR(F.shiftrightunsigned(F.shiftleft(referer, 48), 16)).bitwiseOR(F.shiftrightunsigned(rest, 32))
    identity = [F.when(kept, F.col(c)).alias(c) for c in ("ua", "referer", "url", "ip")]
    rejected = F.when(~kept, F.struct("file", "line_no", "value", "reason")).alias("rejected")
    survivor = F.max(F.when(kept, F.struct("ts", "status", "bytessent", "method", "protocal"))).alias("s")
    return parsed.groupBy(F.when(kept, near).alias("_near"), "day", *identity, rejected).agg(survivor, F.count("*").alias("copies")).select(
        *IDENTITY, "s.method", "s.protocal", "s.status", "s.bytessent", "s.ts", "rejected", "copies"
    )


def split_visits_and_rejects(both: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What ``visits_and_rejects`` holds, as visits and as quarantined lines."""
    again = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))).alias("_copy")
    rejected = both.where("rejected is not null").select("rejected.*", "day", again).drop("_copy")
    return both.where("rejected is null").drop("rejected", "copies"), rejected


def dedup_by_rowkey(kept: DataFrame) -> DataFrame:
    """One row per row key, as a keyed store keeps it: colliding identities merge.

    The survivor is the latest line, ties broken by status, bytessent, method,
    protocal, url, referer, ip, then ua (strings, larger wins).
    """
    survivor = F.max(
        F.struct("ts", "status", "bytessent", "method", "protocal", "url", "referer", "ip", "ua", "time")
    ).alias("s")
    return with_rowkey(kept).groupBy("rowkey").agg(survivor).select(
        "rowkey",
        F.substring_index("rowkey", "_", 1).alias("day"),
        "s.referer", "s.url", "s.ip", "s.ua", "s.time", "s.method", "s.protocal",
        "s.status", "s.bytessent", "s.ts",
    )


def client_dimension(pairs: DataFrame, ranges: DataFrame, rules: list[Rule]) -> DataFrame:
    """For distinct (ip, ua) pairs: country, province, city and the four agent columns."""
    geo = address_geo(pairs.select("ip").distinct(), ranges).select("ip", *REGION_COLUMNS)
    agents = classify_agents(pairs.select("ua").distinct(), rules)
    geo = geo.withColumnRenamed("ip", "_geo_ip")
    return (
        pairs.join(geo, pairs["ip"].eqNullSafe(geo["_geo_ip"]), "left").drop("_geo_ip")
        .join(agents, "ua", "left")
    )


def enrich(rows: DataFrame, clients: DataFrame) -> DataFrame:
    """Join region and agent columns onto rows having ip and ua."""
    dim = clients.withColumnsRenamed({"ip": "_dim_ip", "ua": "_dim_ua"})
    return rows.join(
        dim,
        rows["ip"].eqNullSafe(dim["_dim_ip"]) & rows["ua"].eqNullSafe(dim["_dim_ua"]),
        "left",
    ).drop("_dim_ip", "_dim_ua")


def finish_visits(spark: SparkSession, enriched: DataFrame, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Stored visit columns: add the minute text and select the table layout."""
    out = enriched.withColumn("formattime", minute_text(spark, F.col("ts"), zone))
    if "rowkey" not in out.columns:
        out = with_rowkey(out)
    return out.select(*VISIT_COLUMNS)


def build_visits(
    spark: SparkSession,
    kept: DataFrame,
    ranges: DataFrame,
    rules: list[Rule],
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Deduplicated, enriched visits of kept lines, as one lazy plan."""
    visits = dedup_visits(kept)
    clients = client_dimension(visits.select("ip", "ua").distinct(), ranges, rules)
    return finish_visits(spark, enrich(visits, clients), zone)


def rowkey_collisions(kept: DataFrame) -> DataFrame:
    """Row keys that two or more distinct identities of one day produce."""
    keyed = with_rowkey(kept)
    per_identity = keyed.groupBy("day", "rowkey", "referer", "url", "ip", "ua").agg(F.count("*").alias("n"))
    return (
        per_identity.groupBy("day", "rowkey")
        .agg(F.count("*").alias("identities"), F.sum("n").alias("lines"))
        .where(F.col("identities") >= 2)
    )


__all__ = [
    "AGENT_COLUMNS", "CELL_QUALIFIERS", "IDENTITY", "VISIT_COLUMNS", "build_visits",
    "client_dimension", "dedup_by_rowkey", "dedup_visits", "enrich", "finish_visits",
    "rowkey", "rowkey_collisions", "split_visits_and_rejects", "visits_and_rejects", "with_rowkey",
]
