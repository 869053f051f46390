"""Order messages: decoding, rejects, paid measures and daily aggregates.

The same transforms serve batch jobs and each micro-batch of the order stream.
Aggregates are sums with a partial (map-side) step, so a hot course or user
costs one row per task before the shuffle.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions import orders as fo
from trafficlens.functions.timefmt import DEFAULT_ZONE, local_text
from trafficlens.operators.recommend import BILLION, CANDIDATES, best_courses
from trafficlens.session import stored

POSITION = ("topic", "partition", "offset")
ORDER_COLUMNS = (*POSITION, "time", "userid", "courseid", "fee", "flag", "orderid", "day")


def decode(messages: DataFrame) -> DataFrame:
    """All messages with the decoded order fields, ``day`` and ``reason`` (null if kept)."""
    read = messages.withColumns(fo.read_json(F.col("value")))
    fields = read.withColumns(fo.order_fields(F.col("_plain"), F.col("_quoted"))).drop("_plain", "_quoted")
    reason = fo.reject_reason(F.col("value"), {f: F.col(f) for f in fo.ORDER_FIELDS})
    decoded = fields.select(*messages.columns, *fo.ORDER_FIELDS, fo.order_day(F.col("time")).alias("day"), reason.alias("reason"))
    # A filter on ``reason`` pushed below this would read the JSON text once more for every
    # field that it tests; filters are not pushed through an observation.
    return decoded.observe(f"decoded_orders_{uuid.uuid4().hex[:8]}", F.count(F.lit(1)).alias("messages"))


def kept_orders(messages: DataFrame) -> DataFrame:
    """Messages that decode, with the six order fields and the day (plus ts and key)."""
    extra = [c for c in ("ts", "key") if c in messages.columns]
    return decode(messages).where(F.col("reason").isNull()).select(*ORDER_COLUMNS, *extra)


def rejected_orders(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded or valued, with the raw value and the reason."""
    return decode(messages).where(F.col("reason").isNotNull()).select(*POSITION, "value", "reason")


def decoded_once(messages: DataFrame) -> DataFrame:
    """``decode`` kept in memory or on local disk, for writes of both its orders and its rejects; unpersist it after them.

    The text of a message stays only where it is rejected.
    """
    value = F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")
    return decode(messages).select(*ORDER_COLUMNS, "ts", value, "reason").persist()


def with_measures(orders: DataFrame) -> DataFrame:
    """Add ``paid`` (int) and ``paid_fee`` (bigint)."""
    return orders.withColumns(
        {"paid": fo.paid(F.col("flag")), "paid_fee": fo.paid_fee(F.col("flag"), F.col("fee"))}
    )


def paid_totals(measured: DataFrame, *keys: str) -> DataFrame:
    """paid_orders and revenue per key; a key with only unpaid orders gives zeros."""
    return measured.groupBy(*keys).agg(
        F.sum("paid").cast("long").alias("paid_orders"),
        F.sum("paid_fee").cast("long").alias("revenue"),
    )


def first_delivery(orders: DataFrame) -> DataFrame:
    """One message per orderid, the earliest by ts, topic, partition, offset.

    A message without orderid counts on its own.
    """
    position = ("ts", *POSITION)
    rest = [c for c in orders.columns if c not in (*position, "orderid")]
    # Orders without an id get a number each, so that one pass over the input serves all.
    numbered = orders.withColumn("_own", F.when(F.col("orderid").isNull(), F.monotonically_increasing_id()))
    first = numbered.groupBy("orderid", "_own").agg(F.min(F.struct(*position, *rest)).alias("_m"))
    return first.select("orderid", "_m.*").select(*orders.columns)


def arrival_day(spark: SparkSession, ts, zone: str = DEFAULT_ZONE):
    """The broker-time day of a message in ``zone``."""
    return local_text(spark, ts, "yyyyMMdd", zone)


def publish_frame(orders: DataFrame) -> DataFrame:
    """(key, value) messages: key is orderid, value the non-null fields as an all-string JSON object."""
    return orders.select(
        F.col("orderid").alias("key"),
        F.to_json(F.struct(*[F.col(f) for f in fo.ORDER_FIELDS])).alias("value"),
    )


PAIRED_AT_ONCE = 64  # courses of one buyer that a task pairs with all of the buyer's others
PURCHASES_AT_ONCE = 100_000  # purchases, and rows of similar courses, that meet in one task
SIMILAR_AT_ONCE = 2_000_000


def bought_together(measured: DataFrame) -> DataFrame:
    """Pairs of courses with common buyers: ``common_buyers``, each course's buyers, and their Jaccard ``similarity``.

    A purchase is a paid order's (userid, courseid), counted once.  A buyer of n
    courses has n^2 / 2 pairs, so the courses of a buyer with many are dealt into
    groups, each paired in a task of its own choice with all the others, and the
    pairs are added up where they arise, before any shuffle.
    """
    return _together(_purchases(measured))


def _purchases(measured: DataFrame) -> DataFrame:
    paid = measured.where((F.col("paid") == 1) & F.col("userid").isNotNull() & F.col("courseid").isNotNull())
    return paid.select("userid", "courseid").distinct()


def _together(bought: DataFrame) -> DataFrame:
    buyers = bought.groupBy("courseid").agg(F.count("*").alias("n"))
    groups = bought.groupBy("userid").agg(F.ceil(F.count("*") / PAIRED_AT_ONCE).cast("int").alias("groups"))
    dealt = bought.join(groups, "userid")
    left = dealt.select("userid", F.col("courseid").alias("course_a"), F.explode(F.sequence(F.lit(0), F.col("groups") - 1)).alias("part"))
    right = dealt.select("userid", F.col("courseid").alias("course_b"), F.pmod(F.xxhash64("courseid"), "groups").cast("int").alias("part"))
    pairs = left.join(right, ["userid", "part"]).where("course_a < course_b").groupBy("course_a", "course_b").agg(F.count("*").alias("common_buyers"))
    for side in "ab":
        pairs = pairs.join(buyers.select(F.col("courseid").alias(f"course_{side}"), F.col("n").alias(f"buyers_{side}")), f"course_{side}")
    either = F.col("buyers_a") + F.col("buyers_b") - F.col("common_buyers")
    return pairs.select("course_a", "course_b", "common_buyers", "buyers_a", "buyers_b", (F.col("common_buyers") / either).alias("similarity"))


def _numbers(n: int) -> Column:
    """0 to n - 1 as an array of longs."""
    return F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long"))


def recommended(measured: DataFrame, k: int) -> DataFrame:
    """The ``k`` courses that each buyer has not bought with the highest sums of similarity to the bought ones.

    Buyers are dealt into parts, and similar courses into blocks if there are
    many.  Each part meets each block in a task that returns candidates only,
    so what is shuffled grows with the purchases and not with the scores.
    """
    bought = stored(_purchases(measured), "purchases")
    alike = stored(_together(bought).select("course_a", "course_b", "similarity"), "similar-courses")
    parts = max(2 * bought.sparkSession.sparkContext.defaultParallelism, bought.count() // PURCHASES_AT_ONCE)
    blocks = 1 + 2 * alike.count() // SIMILAR_AT_ONCE
    billionths = F.col("similarity").cast("decimal(19,18)") * F.lit(BILLION).cast("decimal(10,0)")
    both = alike.toDF("courseid", "other", "similarity").union(alike.select("course_b", "course_a", "similarity")).select(
        "courseid", "other", F.floor(billionths).cast("long").alias("billionths"),
        (billionths % 1 * F.lit(BILLION).cast("decimal(10,0)")).cast("long").alias("rest"),
        F.pmod(F.xxhash64("other"), F.lit(blocks)).alias("block"), F.explode(_numbers(parts)).alias("part"),
    )
    dealt = bought.select(
        "userid", "courseid", F.explode(_numbers(blocks)).alias("block"),
        F.pmod(F.xxhash64("userid"), F.lit(parts)).alias("part"),
    )
    sides = [rows.repartition(parts * blocks, "part", "block").groupBy("part", "block") for rows in (dealt, both)]
    found = sides[0].cogroup(sides[1]).applyInArrow(best_courses(k), CANDIDATES)
    score = F.expr("cast(billionths as decimal(18,0)) * 0.000000001BD + cast(rest as decimal(9,0)) * 0.000000000000000001BD")
    scores = found.select("userid", "courseid", F.round(score.cast("double"), 9).alias("score"))
    best = Window.partitionBy("userid").orderBy(F.desc("score"), "courseid")
    ranked = scores.where("score > 0").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("userid", "rank", "courseid", "score")
