"""Batch order jobs over the order_messages table; each takes ``(spark, tables_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import DEFAULT_ZONE
from trafficlens.operators import orders as ops
from trafficlens.operators.reports import safe_divide
from trafficlens.sources.tables import read_table

# Relative accuracy of the percentile sketches: rank error at most 1/ACCURACY.
QUANTILE_ACCURACY = 10_000
# log2 of the HyperLogLog sketch buckets: 2^14 buckets give about 0.8% standard error.
HLL_LG_K = 14


def _messages(spark, tables_dir):
    return read_table(spark, tables_dir, "order_messages")


def _measured(spark, tables_dir):
    return ops.with_measures(ops.kept_orders(_messages(spark, tables_dir)))


def order_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders: position, six fields and day."""
    return ops.kept_orders(_messages(spark, tables_dir)).select(*ops.ORDER_COLUMNS)


def order_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages that cannot be decoded or valued, with the reason."""
    return ops.rejected_orders(_messages(spark, tables_dir))


def order_paid_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid indicator and paid fee of each kept order."""
    return _measured(spark, tables_dir).select(*ops.POSITION, "day", "paid", "paid_fee")


def paid_orders_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders per order day (0 for days with only unpaid orders)."""
    return ops.paid_totals(_measured(spark, tables_dir), "day").select("day", "paid_orders")


def paid_revenue_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid revenue per order day (0 for days with nothing paid)."""
    return ops.paid_totals(_measured(spark, tables_dir), "day").select("day", "revenue")


def paid_totals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and revenue per order day."""
    return ops.paid_totals(_measured(spark, tables_dir), "day")


def paid_orders_distinct_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paid orders and revenue per day with each order id counted once."""
    once = ops.first_delivery(_measured(spark, tables_dir))
    return ops.paid_totals(once, "day")


def late_order_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per arrival day: messages and those whose own day is earlier."""
    orders = ops.kept_orders(_messages(spark, tables_dir)).withColumn(
        "arrival_day", ops.arrival_day(spark, F.col("ts"), zone)
    )
    return orders.groupBy("arrival_day").agg(
        F.count("*").alias("messages"), F.count_if(F.col("day") < F.col("arrival_day")).alias("late_messages")
    )


def revenue_by_course(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, paid orders and revenue per course."""
    m = _measured(spark, tables_dir)
    return m.groupBy("courseid").agg(
        F.count("*").alias("orders"),
        F.sum("paid").cast("long").alias("paid_orders"),
        F.sum("paid_fee").cast("long").alias("revenue"),
    )


def top_courses_by_day(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each day's k courses with the most paid revenue."""
    m = _measured(spark, tables_dir).where(F.col("courseid").isNotNull())
    totals = ops.paid_totals(m, "day", "courseid")
    w = Window.partitionBy("day").orderBy(F.desc("revenue"), F.desc("paid_orders"), F.asc("courseid"))
    ranked = totals.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("day", "rank", "courseid", "revenue", "paid_orders")


def user_spend_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, payments, spend, first and last day and conversion per user."""
    m = _measured(spark, tables_dir)
    out = m.groupBy("userid").agg(
        F.count("*").alias("orders"),
        F.sum("paid").cast("long").alias("paid_orders"),
        F.sum("paid_fee").cast("long").alias("revenue"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
    )
    return out.withColumn("conversion", safe_divide(F.col("paid_orders"), F.col("orders")))


def order_conversion_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, paid orders and the paid share per order day."""
    m = _measured(spark, tables_dir)
    out = m.groupBy("day").agg(F.count("*").alias("orders"), F.sum("paid").cast("long").alias("paid_orders"))
    return out.withColumn("conversion", safe_divide(F.col("paid_orders"), F.col("orders")))


def _paid(spark, tables_dir):
    return _measured(spark, tables_dir).where(F.col("paid") == 1)


def distinct_payers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct paying users and paid orders per day, exactly."""
    return _paid(spark, tables_dir).groupBy("day").agg(
        F.count_distinct("userid").alias("payers"), F.count("*").alias("paid_orders")
    )


def payer_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A mergeable HyperLogLog sketch of paying users per day (union with hll_union_agg)."""
    return _paid(spark, tables_dir).groupBy("day").agg(F.hll_sketch_agg("userid", HLL_LG_K).alias("sketch"))


def approx_distinct_payers_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct paying users per day from mergeable sketches."""
    return payer_sketches(spark, tables_dir).select(
        "day", F.hll_sketch_estimate("sketch").cast("double").alias("payers_estimate")
    )


def approx_fee_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: paid orders, median and 90th percentile of paid fees (sketched)."""
    q = F.percentile_approx(F.col("paid_fee").cast("double"), [0.5, 0.9], QUANTILE_ACCURACY)
    out = _paid(spark, tables_dir).groupBy("day").agg(F.count("*").alias("n"), q.alias("_q"))
    return out.select("day", "n", F.col("_q")[0].alias("p50_fee"), F.col("_q")[1].alias("p90_fee"))


def order_publish(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded orders re-encoded as keyed all-string JSON messages."""
    return ops.publish_frame(ops.kept_orders(_messages(spark, tables_dir)))


def courses_bought_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pairs of courses that the same users paid for, with how alike their buyers are."""
    return ops.bought_together(_measured(spark, tables_dir))


def course_recommendations(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Up to ``k`` further courses for every buyer, by what buyers of the same courses paid for."""
    return ops.recommended(_measured(spark, tables_dir), k)


# Reference SQL (DuckDB dialect): an independent decoding of the messages that
# the tests use to cross-check the jobs.  DECODED_ORDERS_SQL is a common table
# expression prefix defining ``decoded`` (every message with its reason) and
# ``measured`` (kept orders with paid and paid_fee).
DECODED_ORDERS_SQL = """
WITH m AS (
  SELECT *,
         CASE WHEN value IS NULL OR NOT json_valid(value) THEN false
              ELSE json_type(value) = 'OBJECT'
         END AS ok
  FROM order_messages
), f AS (
  SELECT topic, "partition", "offset", ts, value, ok,
         CASE WHEN ok THEN json_extract_string(value, '$.time') END AS time,
         CASE WHEN ok THEN json_extract_string(value, '$.userid') END AS userid,
         CASE WHEN ok THEN json_extract_string(value, '$.courseid') END AS courseid,
         CASE WHEN ok THEN json_extract_string(value, '$.fee') END AS fee,
         CASE WHEN ok THEN json_extract_string(value, '$.flag') END AS flag,
         CASE WHEN ok THEN json_extract_string(value, '$.orderid') END AS orderid
  FROM m
), decoded AS (
  SELECT *, substr(time, 1, 8) AS day,
         CASE WHEN NOT ok THEN 'bad_json'
              WHEN flag IS NULL THEN 'no_flag'
              WHEN coalesce(length(time), 0) < 8 THEN 'bad_time'
              WHEN flag = '1' AND (NOT coalesce(regexp_full_match(fee, '-?[0-9]+'), false)
                                   OR TRY_CAST(fee AS BIGINT) IS NULL) THEN 'bad_fee'
         END AS reason
  FROM f
), measured AS (
  SELECT *, CASE WHEN flag = '1' THEN 1 ELSE 0 END AS paid,
         CASE WHEN flag = '1' THEN CAST(fee AS BIGINT) ELSE 0 END AS paid_fee
  FROM decoded WHERE reason IS NULL
)
"""

PAID_TOTALS_BY_DAY_SQL = DECODED_ORDERS_SQL + """
SELECT day, CAST(sum(paid) AS BIGINT) AS paid_orders, CAST(sum(paid_fee) AS BIGINT) AS revenue
FROM measured GROUP BY day
"""

ORDER_DECODE_SQL = DECODED_ORDERS_SQL + """
SELECT topic, "partition", "offset", time, userid, courseid, fee, flag, orderid, day
FROM decoded WHERE reason IS NULL
"""

ORDER_REJECT_QUARANTINE_SQL = DECODED_ORDERS_SQL + """
SELECT topic, "partition", "offset", value, reason FROM decoded WHERE reason IS NOT NULL
"""

ORDER_PAID_MEASURES_SQL = DECODED_ORDERS_SQL + """
SELECT topic, "partition", "offset", day, paid, paid_fee FROM measured
"""

PAID_ORDERS_DISTINCT_BY_DAY_SQL = DECODED_ORDERS_SQL + """
, counted AS (
  SELECT day, paid, paid_fee FROM (
    SELECT *, row_number() OVER (PARTITION BY orderid ORDER BY ts, topic, "partition", "offset") AS n
    FROM measured WHERE orderid IS NOT NULL
  ) WHERE n = 1
  UNION ALL
  SELECT day, paid, paid_fee FROM measured WHERE orderid IS NULL
)
SELECT day, CAST(sum(paid) AS BIGINT) AS paid_orders, CAST(sum(paid_fee) AS BIGINT) AS revenue
FROM counted GROUP BY day
"""

REVENUE_BY_COURSE_SQL = DECODED_ORDERS_SQL + """
SELECT courseid, count(*) AS orders, CAST(sum(paid) AS BIGINT) AS paid_orders,
       CAST(sum(paid_fee) AS BIGINT) AS revenue
FROM measured GROUP BY courseid
"""

ORDER_CONVERSION_BY_DAY_SQL = DECODED_ORDERS_SQL + """
SELECT day, count(*) AS orders, CAST(sum(paid) AS BIGINT) AS paid_orders,
       CAST(sum(paid) AS DOUBLE) / count(*) AS conversion
FROM measured GROUP BY day
"""

USER_SPEND_SUMMARY_SQL = DECODED_ORDERS_SQL + """
SELECT userid, count(*) AS orders, CAST(sum(paid) AS BIGINT) AS paid_orders,
       CAST(sum(paid_fee) AS BIGINT) AS revenue, min(day) AS first_day, max(day) AS last_day,
       CAST(sum(paid) AS DOUBLE) / count(*) AS conversion
FROM measured GROUP BY userid
"""

DISTINCT_PAYERS_BY_DAY_SQL = DECODED_ORDERS_SQL + """
SELECT day, count(DISTINCT userid) AS payers, count(*) AS paid_orders
FROM measured WHERE paid = 1 GROUP BY day
"""

TOP_COURSES_BY_DAY_SQL = DECODED_ORDERS_SQL + """
, t AS (SELECT day, courseid, CAST(sum(paid_fee) AS BIGINT) AS revenue, CAST(sum(paid) AS BIGINT) AS paid_orders
        FROM measured WHERE courseid IS NOT NULL GROUP BY day, courseid),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY revenue DESC, paid_orders DESC, courseid) AS INTEGER) AS rank FROM t)
SELECT day, rank, courseid, revenue, paid_orders FROM r WHERE rank <= 10
"""

LATE_ORDER_REPORT_SQL = DECODED_ORDERS_SQL + """
, a AS (SELECT day, strftime(timezone('Asia/Shanghai', ts), '%Y%m%d') AS arrival_day FROM decoded WHERE reason IS NULL)
SELECT arrival_day, count(*) AS messages, count(*) FILTER (WHERE day < arrival_day) AS late_messages
FROM a GROUP BY arrival_day
"""

PURCHASES_SQL = DECODED_ORDERS_SQL + """
, bought AS (SELECT DISTINCT userid, courseid FROM measured WHERE paid = 1 AND userid IS NOT NULL AND courseid IS NOT NULL),
buyers AS (SELECT courseid, count(*) AS n FROM bought GROUP BY courseid),
pairs AS (
  SELECT a.courseid AS course_a, b.courseid AS course_b, count(*) AS common_buyers
  FROM bought a JOIN bought b ON a.userid = b.userid AND a.courseid < b.courseid GROUP BY ALL
), together AS (
  SELECT course_a, course_b, common_buyers, x.n AS buyers_a, y.n AS buyers_b, common_buyers / (x.n + y.n - common_buyers) AS similarity
  FROM pairs JOIN buyers x ON course_a = x.courseid JOIN buyers y ON course_b = y.courseid
)
"""

COURSES_BOUGHT_TOGETHER_SQL = PURCHASES_SQL + "SELECT * FROM together"
