"""IP range lookups, region rules on the range table, and range-table checks.

The lookup is a point-in-range join.  Spark has no range join: a bare
``between`` condition plans as a nested-loop join.  Instead each distinct
address is located with a sorted "as-of" pass: addresses and range starts are
put in one table keyed by the /16 block, sorted inside each block, and each
address takes the last range start at or before it.  A range that spans several
blocks adds one start marker per block (at most 65,536 extra rows for disjoint
ranges), so every block is self-contained.  No pairs are formed, nothing is
broadcast, and a block holds at most 65,536 addresses plus its range markers,
so hot addresses cannot skew it: addresses are made distinct first, with
map-side partial aggregation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trafficlens.functions import region
from trafficlens.functions.ipaddr import MAX_IPV4, bucket16, ip_to_number, number_to_ip

MISS_LOCATION = "未知国家"  # "unknown country": the place given to addresses in no range
MISS_AREA = "未知地区"  # "unknown area"
BLANK_TAG = " CZ88.NET"  # placeholder text blanked out of address labels

GEO_COLUMNS = ("location", "area", "country", "province", "city")


def is_blank(c):
    """Null, empty or white space only."""
    return c.isNull() | c.rlike(r"^\s*$")


def normalize_ranges(ranges: DataFrame) -> DataFrame:
    """Add country, province and city to each range by the region rules."""
    return ranges.withColumn("_r", region.normalize(F.col("location"))).select(
        *ranges.columns, "_r.country", "_r.province", "_r.city"
    )


def _range_markers(ranges: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (range, /16 block it touches), positioned at the range's first address in it."""
    blocks = F.sequence(bucket16(F.col("ip_start")), bucket16(F.col("ip_end")))
    return (
        ranges.where(F.col("ip_start") <= F.col("ip_end"))
        .select("*", F.explode(blocks).alias("bucket"))
        .select(
            "bucket",
            F.greatest(F.col("ip_start"), F.shiftleft(F.col("bucket").cast("long"), 16)).alias("pos"),
            F.lit(0).alias("kind"),
            F.struct("ip_start", "ip_end", *payload).alias("rng"),
        )
    )


def address_geo(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """For distinct address texts ``ips(ip)``: location, area, country, province, city, and whether a range has it (``in_range``).

    Valid IPv4 in a range gets the range's place and its region; any other
    non-blank text gets the miss values; a null or blank ip gets nulls.
    Address texts go through the sorted pass directly (the text rides along
    with its number), so no second join is needed to bring them back.
    """
    regions = normalize_ranges(ranges)
    payload = ["location", "area", "country", "province", "city"]
    markers = _range_markers(regions, payload).withColumn("ip", F.lit(None).cast("string"))
    numbered = ips.select("ip", ip_to_number(F.col("ip")).alias("ipnum"))
    points = numbered.where(F.col("ipnum").isNotNull()).select(
        bucket16(F.col("ipnum")).alias("bucket"),
        F.col("ipnum").alias("pos"),
        F.lit(1).alias("kind"),
        F.lit(None).cast(markers.schema["rng"].dataType).alias("rng"),
        "ip",
    )
    w = (
        Window.partitionBy("bucket")
        .orderBy("pos", "kind")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    located = (
        markers.unionByName(points)
        .withColumn("cand", F.last("rng", ignorenulls=True).over(w))
        .where(F.col("kind") == 1)
        .select("ip", F.when(F.col("cand.ip_end") >= F.col("pos"), F.col("cand")).alias("rng"))
    )
    not_numbers = numbered.where(F.col("ipnum").isNull()).select(
        "ip", F.lit(None).cast(markers.schema["rng"].dataType).alias("rng")
    )
    joined = located.unionByName(not_numbers)
    blank = is_blank(F.col("ip"))
    miss = {
        "location": MISS_LOCATION,
        "area": MISS_AREA,
        "country": MISS_LOCATION,
        "province": region.UNKNOWN,
        "city": region.UNKNOWN,
    }
    return joined.select(
        "ip",
        *[
            F.when(blank, F.lit(None).cast("string"))
            .when(F.col("rng").isNull(), F.lit(miss[c]))
            .otherwise(F.col(f"rng.{c}"))
            .alias(c)
            for c in GEO_COLUMNS
        ],
        F.col("rng").isNotNull().alias("in_range"),
    )


def ip_geo_join(lines: DataFrame, ranges: DataFrame) -> DataFrame:
    """Attach location, area, country, province, city and ``in_range`` to every row of ``lines`` by its ``ip``.

    The row count never changes.  Lookups run once per distinct address; the
    result joins back on the address text (Spark broadcasts it at run time when
    adaptive execution measures it small, else a shuffle join with skew splitting).
    """
    geo = address_geo(lines.select("ip").distinct(), ranges).withColumnRenamed("ip", "_geo_ip")
    return lines.join(geo, lines["ip"].eqNullSafe(geo["_geo_ip"]), "left").drop("_geo_ip")


# ----------------------------------------------------------------------------
# Range-table checks and listings


def _touched_blocks(ranges: DataFrame) -> DataFrame:
    """Every /16 block that a range touches; a range that is there twice with the same place counts once."""
    own = F.struct("ip_start", "ip_end", "location", "area").alias("_range")
    different = ranges.where(F.col("ip_start") <= F.col("ip_end")).select("ip_start", "ip_end", own).distinct()
    return different.select("*", F.explode(F.sequence(bucket16(F.col("ip_start")), bucket16(F.col("ip_end")))).alias("bucket"))


def _overlapping(touched: DataFrame) -> DataFrame:
    """Ranges whose start an earlier range of the block covers."""
    earlier = Window.partitionBy("bucket").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    return touched.withColumn("_reach", F.max("ip_end").over(earlier)).where(F.col("_reach") >= F.col("ip_start"))


def range_problems(ranges: DataFrame) -> DataFrame:
    """One row per problem: inverted bounds, values outside 32 bits, overlapping ranges.

    Overlaps are found per /16 block: within a block, a range overlaps an earlier
    one when the running maximum end of the earlier ranges reaches its start.
    Only such flagged ranges are then paired with the earlier ranges that cover
    their start, so a clean table forms no pairs at all.
    """
    base = ranges.select("ip_start", "ip_end")
    inverted = base.where(F.col("ip_start") > F.col("ip_end")).select(
        "ip_start", "ip_end", F.lit("inverted").alias("problem"), F.lit(None).cast("long").alias("other_start")
    )
    outside = base.where(
        (F.least("ip_start", "ip_end") < 0) | (F.greatest("ip_start", "ip_end") > MAX_IPV4)
    ).select(
        "ip_start", "ip_end", F.lit("out_of_range").alias("problem"), F.lit(None).cast("long").alias("other_start")
    )

    touched = _touched_blocks(ranges)
    flagged = _overlapping(touched).select("ip_start", "ip_end", "_range").distinct()
    partners = touched.select(
        F.col("bucket").alias("p_bucket"), F.col("ip_start").alias("other_start"), F.col("ip_end").alias("other_end"), F.col("_range").alias("_other")
    )
    overlaps = flagged.join(
        partners,
        (bucket16(F.col("ip_start")) == F.col("p_bucket"))
        & (F.col("_other") < F.col("_range"))
        & (F.col("other_end") >= F.col("ip_start")),
    ).select("ip_start", "ip_end", F.lit("overlap").alias("problem"), "other_start")
    return inverted.unionByName(outside).unionByName(overlaps)


def has_range_problems(ranges: DataFrame) -> bool:
    """True when any range is inverted, outside 32 bits or overlaps another (one pass, no pairing)."""
    base = ranges.select("ip_start", "ip_end")
    odd = (F.col("ip_start") > F.col("ip_end")) | (F.least("ip_start", "ip_end") < 0) | (
        F.greatest("ip_start", "ip_end") > MAX_IPV4
    )
    flagged = base.where(odd).select("ip_start").unionByName(_overlapping(_touched_blocks(ranges.where(~odd))).select("ip_start"))
    return len(flagged.limit(1).collect()) > 0


def require_valid_ranges(ranges: DataFrame) -> None:
    """Fail before any lookup when the range table has a problem."""
    if has_range_problems(ranges):
        bad = range_problems(ranges).limit(5).collect()
        raise ValueError(f"ip range table has problems, e.g. {[tuple(r) for r in bad]}")


def range_search(ranges: DataFrame, text: str) -> DataFrame:
    """Ranges whose location or area contains ``text``, with dotted bounds."""
    hit = F.col("location").contains(text) | F.col("area").contains(text)
    return ranges.where(hit).select(
        number_to_ip(F.col("ip_start")).alias("begin_ip"),
        number_to_ip(F.col("ip_end")).alias("end_ip"),
        "location",
        "area",
    )


def range_ends(ranges: DataFrame) -> DataFrame:
    """The end address of every range in dotted form."""
    return ranges.select(number_to_ip(F.col("ip_end")).alias("ip"))


def address_labels(ips: DataFrame, ranges: DataFrame) -> DataFrame:
    """'location area' for each distinct non-blank address; the CZ88 placeholder is blanked."""
    distinct_ips = ips.where(~is_blank(F.col("ip"))).select("ip").distinct()
    geo = address_geo(distinct_ips, ranges)

    def part(c):
        return F.when(F.col(c) == BLANK_TAG, F.lit("")).otherwise(F.col(c))

    return geo.select("ip", F.trim(F.concat_ws(" ", part("location"), part("area"))).alias("address"))


def coalesce_ranges(ranges: DataFrame) -> DataFrame:
    """Merge chains of adjacent ranges (end + 1 = next start) with equal location and area.

    Runs are found without a global window: a range starts a run when no range
    with the same location and area ends right before it, and ends one when none
    starts right after it (two equi-joins).  Disjoint ranges make runs
    consecutive in address order, so the k-th run start pairs with the k-th run
    end; consecutive numbers come from ``number_rows``.
    """
    from trafficlens.operators.ordering import number_rows

    base = ranges.select("ip_start", "ip_end", "location", "area")
    prev = base.select(
        (F.col("ip_end") + 1).alias("_next"), F.col("location").alias("_loc"), F.col("area").alias("_area")
    )
    nxt = base.select(
        (F.col("ip_start") - 1).alias("_prev"), F.col("location").alias("_loc"), F.col("area").alias("_area")
    )
    def same(other):
        return base["location"].eqNullSafe(other["_loc"]) & base["area"].eqNullSafe(other["_area"])

    starts = base.join(prev, (base["ip_start"] == prev["_next"]) & same(prev), "left_anti")
    ends = base.join(nxt, (base["ip_end"] == nxt["_prev"]) & same(nxt), "left_anti")
    seq = number_rows(base.select("ip_start"), ["ip_start"], name="_pos")
    starts = number_rows(starts.join(seq, "ip_start"), ["ip_start"], name="_k")
    ends = number_rows(ends.join(seq, "ip_start"), ["ip_start"], name="_k")
    return starts.alias("s").join(ends.alias("e"), "_k").select(
        F.col("s.ip_start").alias("ip_start"),
        F.col("e.ip_end").alias("ip_end"),
        F.col("s.location").alias("location"),
        F.col("s.area").alias("area"),
        (F.col("e._pos") - F.col("s._pos") + 1).alias("ranges"),
    )
