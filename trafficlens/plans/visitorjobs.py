"""Jobs on how visitors use the site: funnels, retention, peaks, slow pages, and a traffic forecast.

Each takes ``(spark, tables_dir, ...)`` and reads the raw log lines once or
twice.  Groups are reduced to counts before they are shuffled, so a busy
client, url or hour costs no task more than its distinct values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import DEFAULT_ZONE, local_text, local_time
from trafficlens.operators import logs
from trafficlens.operators.orders import first_delivery, kept_orders, with_measures
from trafficlens.operators.sessions import DEFAULT_GAP_SECONDS, session_steps, sessions
from trafficlens.operators.visits import IDENTITY
from trafficlens.plans.logjobs import PARSED_LINES_SQL
from trafficlens.plans.orderjobs import DECODED_ORDERS_SQL
from trafficlens.sources.tables import read_table

FUNNEL = ("/course/list", "/learn/", "/video/")


def session_page_funnel(
    spark: SparkSession, tables_dir: str, steps: tuple[str, ...] = FUNNEL, gap_seconds: int = DEFAULT_GAP_SECONDS, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Per day, how many of its sessions get through the url prefixes ``steps`` in order, and their share."""
    lines = logs.kept_lines(read_table(spark, tables_dir, "access_lines"))
    reached = session_steps(lines, list(steps), gap_seconds)
    day = local_text(spark, F.col("session_start"), "yyyyMMdd", zone).alias("session_day")
    # One row per day; every step of it is a column until the end.
    counts = reached.groupBy(day).agg(F.count("*").alias("all"), *(F.count_if(F.col("reached") > i).alias(f"_{i}") for i in range(len(steps))))
    rows = F.explode(F.array(*(
        F.struct(F.lit(i + 1).alias("step"), F.lit(prefix).alias("prefix"), F.col(f"_{i}").alias("sessions")) for i, prefix in enumerate(steps)
    ))).alias("s")
    return counts.select("session_day", "all", rows).select("session_day", "s.step", "s.prefix", "s.sessions", (F.col("s.sessions") / F.col("all")).alias("share"))


def slow_url_report(spark: SparkSession, tables_dir: str, threshold: float = 0.5, percent: int = 95) -> DataFrame:
    """Urls whose ``percent``-th percentile request time of a day exceeds ``threshold`` seconds, exactly.

    Equal times of a url are counted first, so its rows are its distinct times.
    """
    timed = logs.parsed_with_tail(read_table(spark, tables_dir, "access_lines")).where("request_time is not null")
    times = timed.groupBy("day", "url", F.col("request_time").cast("double").alias("time")).agg(F.count("*").alias("n"))
    url = Window.partitionBy("day", "url")
    so_far = F.sum("n").over(url.orderBy("time").rowsBetween(Window.unboundedPreceding, 0))
    enough = times.select("day", "url", "time", so_far.alias("so_far"), F.sum("n").over(url).alias("requests")).where(F.col("so_far") * 100 >= F.col("requests") * percent)
    return enough.groupBy("day", "url", "requests").agg(F.min("time").alias("p95")).where(F.col("p95") > threshold).select("day", "url", "requests", "p95")


def returning_visitor_retention(spark: SparkSession, tables_dir: str, within_days: int = 7) -> DataFrame:
    """Per day, the share of its client addresses that are seen again within the next ``within_days`` days.

    An address has one row per day, so the next row tells whether it returns in
    time; nothing is joined.
    """
    kept = logs.kept_lines(read_table(spark, tables_dir, "access_lines")).select("day", "ip")
    seen = kept.distinct().withColumn("date", F.to_date("day", "yyyyMMdd"))
    following = F.lead("date").over(Window.partitionBy("ip").orderBy("date"))
    address = F.col("ip") != ""
    days = (
        seen.withColumn("again", F.date_diff(following, "date") <= within_days).groupBy("day", "date")
        .agg(F.count_if(address).alias("ips"), F.count_if(address & F.col("again")).alias("returned_ips"))
    )
    last = F.max("date").over(Window.partitionBy(F.lit(0)))  # over one row per day
    complete = (F.date_diff(last, "date") >= within_days).alias("complete")
    return days.select("day", "ips", "returned_ips", F.try_divide("returned_ips", "ips").alias("share"), complete)


def hourly_traffic_forecast(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Requests per hour of the latest local date, with what the dates before it foretold, and a forecast for the next date.

    A date is expected to bring the mean traffic of earlier dates of its
    weekday (of all dates, if there are none), spread over the hours as all
    earlier traffic was.
    """
    at = local_time(spark, F.col("ts"), zone)
    kept = logs.kept_lines(read_table(spark, tables_dir, "access_lines")).select(F.to_date(at).alias("date"), F.hour(at).alias("hour"))
    dates = kept.groupBy("date").agg(F.count("*").alias("all"), F.array(*(F.count_if(F.col("hour") == h) for h in range(24))).alias("n"))
    last = F.max("date").over(Window.partitionBy(F.lit(0)))  # over one row per date
    asked = dates.withColumn("last", last).withColumn("target", F.explode(F.array("last", F.date_add("last", 1))))
    past = F.col("date") < F.col("target")
    alike = past & (F.dayofweek("date") == F.dayofweek("target"))
    known = asked.groupBy("target").agg(
        F.sum(F.when(past, F.col("all"))).alias("total"), F.count_if(past).alias("dates"),
        F.sum(F.when(alike, F.col("all"))).alias("alike"), F.count_if(alike).alias("alike_dates"),
        F.array(*(F.sum(F.when(past, F.col("n")[h])) for h in range(24))).alias("n"),
        F.max(F.when(F.col("date") == F.col("target"), F.col("n"))).alias("actual"),
    )
    level = F.coalesce(F.try_divide("alike", "alike_dates"), F.try_divide("total", "dates"))
    hours = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    return hours.select(
        F.concat(F.date_format("target", "yyyyMMdd"), F.lpad(F.col("hour").cast("string"), 2, "0")).alias("hour"),
        F.get("actual", "hour").alias("actual"),
        F.coalesce(level * F.try_divide(F.get("n", "hour"), "total"), F.lit(0.0)).alias("forecast"),
    )


def concurrent_visitor_peaks(
    spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS, zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """The most sessions that are active at one instant of each local hour, and the first such instant.

    A session counts in every hour it touches.  Starts and ends are added up per
    instant before each hour's are put in order.
    """
    found = sessions(logs.kept_lines(read_table(spark, tables_dir, "access_lines")), gap_seconds)
    start, end = (local_time(spark, F.col(c), zone).alias(c) for c in ("session_start", "session_end"))
    hours = F.sequence(F.date_trunc("hour", "session_start").cast("timestamp_ntz"), F.date_trunc("hour", "session_end").cast("timestamp_ntz"), F.expr("interval 1 hour"))
    active = found.select(start, end).select("*", F.explode(hours).alias("hour"))
    change = lambda at, starts, ends: F.struct(at.alias("at"), F.lit(starts).alias("starts"), F.lit(ends).alias("ends"))
    changes = active.select("hour", F.explode(F.array(
        change(F.greatest("session_start", "hour"), 1, 0), change(F.col("session_end"), 0, 1),
    )).alias("c")).groupBy("hour", "c.at").agg(F.sum("c.starts").alias("starts"), F.sum("c.ends").alias("ends"))
    so_far = Window.partitionBy("hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    # A session is still active at the instant of its end.
    now = F.sum("starts").over(so_far) - F.sum("ends").over(so_far) + F.col("ends")
    peaks = changes.where("date_trunc('hour', at) = hour").withColumn("now", now).groupBy("hour").agg(
        F.max("now").alias("peak"), F.min_by("at", F.struct(-F.col("now"), "at")).alias("at")
    )
    utc = F.convert_timezone(F.lit(zone), F.lit("UTC"), "at")
    instant = F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), utc))
    return peaks.select(F.date_format("hour", "yyyyMMddHH").alias("hour"), "peak", instant.alias("peak_at"))


def broken_link_report(spark: SparkSession, tables_dir: str, site: str = "https://www.course.example") -> DataFrame:
    """Pages of ``site`` that link to urls which were not found: how often, when last, and whether the url works since.

    Lines are counted per url and linking page, which also keeps a url's last
    answer, whoever asked; nothing is joined.
    """
    kept = logs.kept_lines(read_table(spark, tables_dir, "access_lines"))
    page = F.when(F.col("referer").startswith(f"{site}/"), F.substring_index(F.substring("referer", len(site) + 1, 1 << 30), "?", 1))
    miss = F.coalesce(F.col("status").isin("404", "410"), F.lit(False))
    links = kept.groupBy("url", page.alias("page")).agg(
        F.count("*").alias("requests"), F.count_if(miss).alias("misses"),
        F.max(F.when(miss, F.col("ts"))).alias("last_miss"), F.max(F.when(~miss, F.col("ts"))).alias("_works"),
    )
    works = F.max("_works").over(Window.partitionBy("url"))
    found = links.withColumn("mended", F.coalesce(works > F.col("last_miss"), F.lit(False)))
    return found.where(F.col("page").isNotNull() & (F.col("misses") > 0)).select("page", "url", "requests", "misses", "last_miss", "mended")


def _visited(spark: SparkSession, tables_dir: str, visits: DataFrame | None) -> DataFrame:
    """Day, url and ip of every visit, from a visit table or straight from the lines."""
    if visits is None:
        visits = logs.kept_lines(read_table(spark, tables_dir, "access_lines")).select(*IDENTITY).distinct()
    return visits.select("day", "url", "ip")


def search_term(url: Column) -> Column:
    """What a visit to the search page searched for, decoded, in lower case and without spaces around it; null for other urls."""
    parts = F.split(F.substring(url, F.locate("?", url) + 1, F.lit(1 << 30)), "&")
    raw = F.substring(F.get(F.filter(parts, lambda part: part.startswith("words=")), F.lit(0)), 7, 1 << 30)
    decoded = F.try_url_decode(raw)
    # The decoder puts a replacement character for bytes that are no text; only those that were written may be there.
    replaced = lambda text, mark: F.size(F.split(text, mark, -1))
    written = replaced(raw, "(?i)%EF%BF%BD|\ufffd")
    text = F.when(replaced(decoded, "\ufffd") == written, decoded).otherwise(raw)
    return F.when((F.locate("?", url) > 0) & (F.substring_index(url, "?", 1) == "/search"), F.trim(F.lower(text)))


def search_term_report(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Searches per day and term, and the distinct addresses behind them."""
    terms = _visited(spark, tables_dir, visits).withColumn("term", search_term(F.col("url"))).where("term <> ''")
    return terms.groupBy("day", "term").agg(F.count("*").alias("searches"), F.count_distinct("ip").alias("ips"))


def course_demand_report(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Per course, the visits to its page beside its orders, payments and revenue; each order id counts once."""
    course = F.regexp_extract(F.substring_index("url", "?", 1), r"^/learn/([0-9]+)/?\z", 1)
    viewed = _visited(spark, tables_dir, visits).withColumn("courseid", course).where("courseid <> ''")
    views = viewed.groupBy("courseid").agg(F.count("*").alias("views"), F.count_distinct("ip").alias("view_ips"))
    orders = first_delivery(with_measures(kept_orders(read_table(spark, tables_dir, "order_messages")))).where("courseid is not null")
    sold = orders.groupBy("courseid").agg(F.count("*").alias("orders"), F.sum("paid").alias("paid_orders"), F.sum("paid_fee").alias("revenue"))
    numbers = ("views", "view_ips", "orders", "paid_orders", "revenue")
    return views.join(sold, "courseid", "full_outer").select("courseid", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers))


SLOW_URL_REPORT_SQL = PARSED_LINES_SQL + r"""
, timed AS (
  SELECT k.day, k.url, try_cast(string_split(trim(string_split(k.value, '"')[11], ' '), ' ')[3] AS DOUBLE) AS t FROM kept k
), ranked AS (
  SELECT day, url, t, row_number() OVER (PARTITION BY day, url ORDER BY t) AS place, count(*) OVER (PARTITION BY day, url) AS requests
  FROM timed WHERE t IS NOT NULL
)
SELECT day, url, requests, min(t) AS p95 FROM ranked WHERE place >= 0.95 * requests GROUP BY day, url, requests HAVING min(t) > 0.5
"""

RETURNING_VISITOR_RETENTION_SQL = PARSED_LINES_SQL + """
, seen AS (SELECT DISTINCT day, ip, strptime(day, '%Y%m%d') AS date FROM kept)
SELECT day, count(*) FILTER (ip <> '') AS ips,
       count(*) FILTER (ip <> '' AND EXISTS (
         SELECT 1 FROM seen b WHERE b.ip = a.ip AND b.date > a.date AND b.date <= a.date + INTERVAL 7 DAY)) AS returned_ips,
       returned_ips / nullif(ips, 0) AS share, any_value(date) + INTERVAL 7 DAY <= (SELECT max(date) FROM seen) AS complete
FROM seen a GROUP BY day
"""

BROKEN_LINK_REPORT_SQL = PARSED_LINES_SQL + """
, k AS (
  SELECT *, coalesce(status IN ('404', '410'), false) AS miss,
         CASE WHEN starts_with(referer, 'https://www.course.example/') THEN split_part(substr(referer, 27), '?', 1) END AS page
  FROM kept
), links AS (
  SELECT page, url, count(*) AS requests, count(*) FILTER (miss) AS misses, max(ts) FILTER (miss) AS last_miss
  FROM k WHERE page IS NOT NULL GROUP BY page, url HAVING misses > 0
)
SELECT page, url, requests, misses, CAST(last_miss AS TIMESTAMP) AS last_miss,
       EXISTS (SELECT 1 FROM k WHERE k.url = l.url AND NOT miss AND ts > last_miss) AS mended
FROM links l
"""

# The orders of DECODED_ORDERS_SQL beside the lines of PARSED_LINES_SQL.
COURSE_DEMAND_REPORT_SQL = PARSED_LINES_SQL + """
, v AS (
  SELECT regexp_extract(split_part(url, '?', 1), '^/learn/([0-9]+)/?$', 1) AS courseid, ip
  FROM (SELECT DISTINCT day, referer, url, ip, ua FROM kept)
), views AS (SELECT courseid, count(*) AS views, count(DISTINCT ip) AS view_ips FROM v WHERE courseid <> '' GROUP BY courseid)
, o AS (""" + DECODED_ORDERS_SQL + """
  SELECT * FROM measured
  QUALIFY orderid IS NULL OR row_number() OVER (PARTITION BY orderid ORDER BY ts, topic, "partition", "offset") = 1
), sold AS (SELECT courseid, count(*) AS orders, sum(paid) AS paid_orders, sum(paid_fee) AS revenue FROM o WHERE courseid IS NOT NULL GROUP BY courseid)
SELECT courseid, coalesce(views, 0) AS views, coalesce(view_ips, 0) AS view_ips, coalesce(orders, 0) AS orders,
       CAST(coalesce(paid_orders, 0) AS BIGINT) AS paid_orders, CAST(coalesce(revenue, 0) AS BIGINT) AS revenue
FROM views FULL JOIN sold USING (courseid)
"""
