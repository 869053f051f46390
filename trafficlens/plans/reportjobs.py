"""Report jobs over the visit table and the kept log lines.

Visit reports read the visit table that the ETL writes (every day, or one day
pruned to its partition): the table given as ``visits``, or one built from the
raw lines without it.  Line reports count every kept request, repeats included.
Each job takes ``(spark, tables_dir, ...)``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import DEFAULT_ZONE, local_text
from trafficlens.operators import logs
from trafficlens.operators.geo import ip_geo_join, require_valid_ranges
from trafficlens.operators.reports import (
    count_by, is_crawler, referer_host, safe_divide, top_k, top_k_per_group,
)
from trafficlens.operators.sessions import DEFAULT_GAP_SECONDS, sessions
from trafficlens.plans.logjobs import (
    ENRICHED_LINES_SQL, PARSED_LINES_SQL, _kept, _lines, _ranges, all_visits, daily_log_etl, first_day,
)

# ---------------------------------------------------------------------------
# Visit reports


def _visits(spark: SparkSession, tables_dir: str, visits: DataFrame | None, day: str | None = None) -> DataFrame:
    """The visits to report on, of every day or one; built from that day's raw lines alone if none are given."""
    if visits is None:
        return all_visits(spark, tables_dir, day=day)
    return visits if day is None else visits.where(F.col("day") == day)


def visits_by_region(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per day, country and province."""
    return count_by(_visits(spark, tables_dir, visits), "day", "country", "province")


def visits_by_browser(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per day and browser."""
    return count_by(_visits(spark, tables_dir, visits), "day", "browsername")


def browser_stat_rows(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Browser counts per day in export shape (day, browser, cnt)."""
    return browser_rows(_visits(spark, tables_dir, visits))


def browser_rows(visits: DataFrame) -> DataFrame:
    return visits.groupBy("day", "browsername").agg(F.count("*").cast("int").alias("cnt")).select(
        "day", F.col("browsername").alias("browser"), "cnt"
    )


def top_regions(
    spark: SparkSession, tables_dir: str, k: int = 10, day: str | None = None, visits: DataFrame | None = None
) -> DataFrame:
    """The k regions with the most visits (all days, or one)."""
    visits = _visits(spark, tables_dir, visits, day)
    counts = count_by(visits, "country", "province")
    return top_k(counts, k, [F.desc("ct"), F.asc("country"), F.asc("province")]).select(
        "rank", "country", "province", "ct"
    )


def top_browsers(
    spark: SparkSession, tables_dir: str, k: int = 10, day: str | None = None, visits: DataFrame | None = None
) -> DataFrame:
    """The k browsers with the most visits (all days, or one)."""
    visits = _visits(spark, tables_dir, visits, day)
    counts = count_by(visits, "browsername")
    return top_k(counts, k, [F.desc("ct"), F.asc("browsername")]).select("rank", "browsername", "ct")


def visits_by_os(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per day, OS and OS version."""
    return count_by(_visits(spark, tables_dir, visits), "day", "osname", "osversion")


def region_browser_crosstab(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per day, region and browser with the browser's share of the region's day."""
    counts = count_by(_visits(spark, tables_dir, visits), "day", "country", "province", "browsername")
    region = Window.partitionBy("day", "country", "province")
    return counts.withColumn("share", F.col("ct") / F.sum("ct").over(region))


def visits_by_hour(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per local hour of their own minute text."""
    visits = _visits(spark, tables_dir, visits)
    return count_by(visits.select(F.substring("formattime", 1, 10).alias("hour")), "hour")


def top_urls_by_day(spark: SparkSession, tables_dir: str, k: int = 10, visits: DataFrame | None = None) -> DataFrame:
    """Each day's k most visited urls."""
    counts = count_by(_visits(spark, tables_dir, visits), "day", "url")
    return top_k_per_group(counts, ["day"], k, [F.desc("ct"), F.asc("url")]).select("day", "rank", "url", "ct")


def crawler_share_by_day(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits, crawler visits and their share per day."""
    visits = _visits(spark, tables_dir, visits)
    out = visits.groupBy("day").agg(
        F.count("*").alias("visits"),
        F.count_if(F.coalesce(is_crawler(F.col("browsername")), F.lit(False))).alias("crawler_visits"),
    )
    return out.withColumn("share", safe_divide(F.col("crawler_visits"), F.col("visits")))


def referer_host_counts(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Visits per day and referring host ('direct' without one)."""
    visits = _visits(spark, tables_dir, visits)
    return count_by(visits.select("day", referer_host(F.col("referer")).alias("host")), "day", "host")


def region_daily_trend(spark: SparkSession, tables_dir: str, visits: DataFrame | None = None) -> DataFrame:
    """Each region's daily visits and the change from the previous calendar day."""
    counts = count_by(_visits(spark, tables_dir, visits), "country", "province", "day")
    prev_day = F.date_format(F.date_sub(F.to_date(F.col("day"), "yyyyMMdd"), 1), "yyyyMMdd")
    current = counts.withColumn("_prev_day", prev_day)
    before = counts.select(
        F.col("country").alias("_c"), F.col("province").alias("_p"), F.col("day").alias("_d"),
        F.col("ct").alias("_prev"),
    )
    days = counts.select(F.col("day").alias("_present")).distinct()
    joined = current.join(
        before,
        current["country"].eqNullSafe(before["_c"])
        & current["province"].eqNullSafe(before["_p"])
        & (current["_prev_day"] == before["_d"]),
        "left",
    ).join(days, F.col("_prev_day") == F.col("_present"), "left")
    prev_ct = F.when(F.col("_present").isNotNull(), F.coalesce(F.col("_prev"), F.lit(0))).cast("long")
    return joined.select(
        "country", "province", "day", "ct", prev_ct.alias("prev_ct"),
        (F.col("ct") - prev_ct).alias("change"),
    )


# ---------------------------------------------------------------------------
# One day's reports


def day_reports(visits: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest regions and k busiest browsers of a set of visits, in one table."""
    regions = top_k(
        count_by(visits, "country", "province"), k, [F.desc("ct"), F.asc("country"), F.asc("province")]
    ).select(F.lit("region").alias("report"), "rank", F.col("country").alias("name1"),
             F.col("province").alias("name2"), "ct")
    browsers = top_k(count_by(visits, "browsername"), k, [F.desc("ct"), F.asc("browsername")]).select(
        F.lit("browser").alias("report"), "rank", F.col("browsername").alias("name1"),
        F.lit(None).cast("string").alias("name2"), "ct",
    )
    return regions.unionByName(browsers)


def daily_traffic_report(spark: SparkSession, tables_dir: str, day: str | None = None, k: int = 10) -> DataFrame:
    """A day's ten busiest regions and browsers by visits."""
    return day_reports(daily_log_etl(spark, tables_dir, day), k)


REGION_REPORT_SQL = """
SELECT country, province, count(*) AS ct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, country, province) AS INT) AS rank
FROM {view}
GROUP BY country, province
"""

BROWSER_REPORT_SQL = """
SELECT browsername, count(*) AS ct,
       CAST(row_number() OVER (ORDER BY count(*) DESC, browsername) AS INT) AS rank
FROM {view}
GROUP BY browsername
"""


def _day_view(spark: SparkSession, tables_dir: str, day: str | None, report: str) -> str:
    """Build the day's visits and register them as a view named for the report and day."""
    day = day or first_day(_lines(spark, tables_dir))
    view = f"{report}_visits_{day}"
    daily_log_etl(spark, tables_dir, day).createOrReplaceTempView(view)
    return view


def region_report_sql(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """All regions of one day ranked by visits, in SQL over a registered view."""
    return spark.sql(REGION_REPORT_SQL.format(view=_day_view(spark, tables_dir, day, "region")))


def browser_report_sql(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    """All browsers of one day ranked by visits, in SQL over a registered view."""
    return spark.sql(BROWSER_REPORT_SQL.format(view=_day_view(spark, tables_dir, day, "browser")))


# ---------------------------------------------------------------------------
# Line reports (every kept request)


def status_summary_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requests per day and status with the status's share of the day."""
    counts = _kept(spark, tables_dir).groupBy("day", "status").agg(F.count("*").alias("lines"))
    return counts.withColumn("share", F.col("lines") / F.sum("lines").over(Window.partitionBy("day")))


def bytes_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and bytes served per day and region."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    digits = F.col("bytessent").rlike(r"^[0-9]+$")
    per_ip = _kept(spark, tables_dir).groupBy("day", "ip").agg(
        F.count("*").alias("_lines"),
        F.sum(F.when(digits, F.col("bytessent").try_cast("long"))).alias("_bytes"),
    )
    located = ip_geo_join(per_ip, ranges)
    return located.groupBy("day", "country", "province").agg(
        F.sum("_lines").alias("lines"), F.coalesce(F.sum("_bytes"), F.lit(0)).cast("long").alias("bytes")
    )


def distinct_ips_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct client addresses and lines per day, exactly."""
    kept = _kept(spark, tables_dir)
    real = F.when(F.col("ip").isNotNull() & (F.col("ip") != ""), F.col("ip"))
    return kept.groupBy("day").agg(F.count_distinct(real).alias("ips"), F.count("*").alias("lines"))


def new_vs_returning_ips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's addresses split into first-seen and returning."""
    pairs = (
        _kept(spark, tables_dir).where(F.col("ip").isNotNull() & (F.col("ip") != "")).select("day", "ip").distinct()
    )
    first = pairs.withColumn("_first", F.min("day").over(Window.partitionBy("ip")))
    return first.groupBy("day").agg(
        F.count("*").alias("ips"),
        F.count_if(F.col("day") == F.col("_first")).alias("new_ips"),
        F.count_if(F.col("day") != F.col("_first")).alias("returning_ips"),
    )


def late_line_report(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Per directory day: lines whose own local date is earlier or later."""
    kept = logs.with_minute(spark, _kept(spark, tables_dir), zone)
    own = F.substring("formattime", 1, 8)
    return kept.groupBy("day").agg(
        F.count("*").alias("lines"),
        F.count_if(own < F.col("day")).alias("earlier_lines"),
        F.count_if(own > F.col("day")).alias("later_lines"),
    )


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: raw lines, distinct line texts and exact repeats."""
    per_text = _lines(spark, tables_dir).groupBy("day", "value").agg(F.count("*").alias("_n"))
    out = per_text.groupBy("day").agg(F.sum("_n").alias("lines"), F.count("*").alias("distinct_lines"))
    return out.withColumn("repeated_lines", F.col("lines") - F.col("distinct_lines"))


def traffic_spike_minutes(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Minutes whose line count exceeds their date's mean + 3 standard deviations."""
    kept = logs.with_minute(spark, _kept(spark, tables_dir), zone)
    per_minute = kept.groupBy(F.col("formattime").alias("minute")).agg(F.count("*").alias("lines"))
    date = Window.partitionBy(F.substring("minute", 1, 8))
    stats = per_minute.withColumn("mean", F.avg("lines").over(date)).withColumn(
        "stddev", F.stddev_pop("lines").over(date)
    )
    return stats.where(F.col("lines") > F.col("mean") + 3 * F.col("stddev")).select(
        "minute", "lines", "mean", "stddev"
    )


def visit_sessions(spark: SparkSession, tables_dir: str, gap_seconds: int = DEFAULT_GAP_SECONDS) -> DataFrame:
    """Each client's requests grouped into sessions split by inactivity."""
    return sessions(_kept(spark, tables_dir), gap_seconds)


def session_summary_by_day(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, gap_seconds: int = DEFAULT_GAP_SECONDS
) -> DataFrame:
    """Sessions per local day: count, mean lines, mean seconds and bounce share."""
    s = sessions(_kept(spark, tables_dir), gap_seconds)
    seconds = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(1_000_000.0)
    return (
        s.withColumn("session_day", local_text(spark, F.col("session_start"), "yyyyMMdd", zone))
        .groupBy("session_day")
        .agg(
            F.count("*").alias("sessions"),
            F.avg("lines").alias("avg_lines"),
            F.avg(seconds).alias("avg_seconds"),
            F.avg((F.col("lines") == 1).cast("double")).alias("bounce_share"),
        )
    )



# Reference SQL (DuckDB dialect) for repeated raw lines per day.
DUPLICATE_LINE_REPORT_SQL = """
SELECT day, count(*) AS lines, count(DISTINCT value) AS distinct_lines,
       count(*) - count(DISTINCT value) AS repeated_lines
FROM access_lines GROUP BY day
"""

# Reference SQL (DuckDB dialect) for requests per day and status, over the
# independent parser of the log jobs.
STATUS_SUMMARY_BY_DAY_SQL = PARSED_LINES_SQL + """
, c AS (SELECT day, status, count(*) AS lines FROM kept GROUP BY day, status)
SELECT day, status, lines, lines / sum(lines) OVER (PARTITION BY day) AS share FROM c
"""

DISTINCT_IPS_BY_DAY_SQL = PARSED_LINES_SQL + """
SELECT day, count(DISTINCT CASE WHEN ip <> '' THEN ip END) AS ips, count(*) AS lines
FROM kept GROUP BY day
"""

NEW_VS_RETURNING_IPS_SQL = PARSED_LINES_SQL + """
, pairs AS (SELECT DISTINCT day, ip FROM kept WHERE ip IS NOT NULL AND ip <> ''),
first_seen AS (SELECT ip, min(day) AS first_day FROM pairs GROUP BY ip)
SELECT day, count(*) AS ips, count(*) FILTER (WHERE day = first_day) AS new_ips,
       count(*) FILTER (WHERE day <> first_day) AS returning_ips
FROM pairs JOIN first_seen USING (ip) GROUP BY day
"""

LATE_LINE_REPORT_SQL = PARSED_LINES_SQL + """
, m AS (SELECT day, strftime(timezone('Asia/Shanghai', ts), '%Y%m%d') AS own FROM kept)
SELECT day, count(*) AS lines, count(*) FILTER (WHERE own < day) AS earlier_lines,
       count(*) FILTER (WHERE own > day) AS later_lines
FROM m GROUP BY day
"""

# Reference SQL (DuckDB dialect): the visit rows of every day (dedup, place,
# agent and minute; the row key is not needed by these reports), on top of the
# independent parser and lookups of the log jobs.
VISIT_ROWS_SQL = ENRICHED_LINES_SQL + """
, best AS (
  SELECT day, referer, url, ip, ua,
         arg_max(struct_pack(ts := ts, method := method, protocal := protocal, status := status,
                             bytessent := bytessent),
                 struct_pack(ts := ts, status := status, bytessent := bytessent, method := method,
                             protocal := protocal, time := time)) AS s
  FROM kept GROUP BY day, referer, url, ip, ua
), ip_geo AS (
  SELECT DISTINCT ip, country, province, city FROM geo_lines
), visits AS (
  SELECT b.day, b.referer, b.url, b.ip, s.method AS method, s.status AS status, s.bytessent AS bytessent,
         g.country, g.province, g.city, c.browsername, c.browserversion, c.osname, c.osversion,
         strftime(timezone('Asia/Shanghai', s.ts), '%Y%m%d%H%M') AS formattime
  FROM best b LEFT JOIN ip_geo g ON b.ip IS NOT DISTINCT FROM g.ip LEFT JOIN agent_classes c ON b.ua = c.ua
)
"""

VISITS_BY_REGION_SQL = VISIT_ROWS_SQL + "SELECT day, country, province, count(*) AS ct FROM visits GROUP BY ALL"
VISITS_BY_BROWSER_SQL = VISIT_ROWS_SQL + "SELECT day, browsername, count(*) AS ct FROM visits GROUP BY ALL"
BROWSER_STAT_ROWS_SQL = VISIT_ROWS_SQL + """
SELECT day, browsername AS browser, CAST(count(*) AS INTEGER) AS cnt FROM visits GROUP BY day, browsername
"""
VISITS_BY_OS_SQL = VISIT_ROWS_SQL + "SELECT day, osname, osversion, count(*) AS ct FROM visits GROUP BY ALL"
VISITS_BY_HOUR_SQL = VISIT_ROWS_SQL + "SELECT substr(formattime, 1, 10) AS hour, count(*) AS ct FROM visits GROUP BY ALL"
TOP_REGIONS_SQL = VISIT_ROWS_SQL + """
, c AS (SELECT country, province, count(*) AS ct FROM visits GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY ct DESC, country, province) AS INTEGER) AS rank, country, province, ct
FROM c ORDER BY ct DESC, country, province LIMIT 10
"""
TOP_BROWSERS_SQL = VISIT_ROWS_SQL + """
, c AS (SELECT browsername, count(*) AS ct FROM visits GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY ct DESC, browsername) AS INTEGER) AS rank, browsername, ct
FROM c ORDER BY ct DESC, browsername LIMIT 10
"""
REGION_BROWSER_CROSSTAB_SQL = VISIT_ROWS_SQL + """
, c AS (SELECT day, country, province, browsername, count(*) AS ct FROM visits GROUP BY ALL)
SELECT day, country, province, browsername, ct,
       ct / sum(ct) OVER (PARTITION BY day, country, province) AS share
FROM c
"""
TOP_URLS_BY_DAY_SQL = VISIT_ROWS_SQL + """
, c AS (SELECT day, url, count(*) AS ct FROM visits GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY day ORDER BY ct DESC, url) AS INTEGER) AS rank FROM c)
SELECT day, rank, url, ct FROM r WHERE rank <= 10
"""
CRAWLER_SHARE_BY_DAY_SQL = VISIT_ROWS_SQL + """
SELECT day, count(*) AS visits,
       count(*) FILTER (WHERE contains(lower(browsername), 'spider') OR contains(lower(browsername), 'bot')) AS crawler_visits,
       count(*) FILTER (WHERE contains(lower(browsername), 'spider') OR contains(lower(browsername), 'bot'))
         / count(*) AS share
FROM visits GROUP BY day
"""
REFERER_HOST_COUNTS_SQL = VISIT_ROWS_SQL + """
SELECT day,
       CASE WHEN referer <> '-' AND contains(referer, '://')
            THEN lower(regexp_extract(referer, '://([^/?]*)', 1)) ELSE 'direct' END AS host,
       count(*) AS ct
FROM visits GROUP BY ALL
"""
REGION_DAILY_TREND_SQL = VISIT_ROWS_SQL + """
, c AS (SELECT country, province, day, count(*) AS ct FROM visits GROUP BY ALL),
d AS (SELECT DISTINCT day FROM c)
SELECT c.country, c.province, c.day, c.ct,
       CASE WHEN d.day IS NOT NULL THEN coalesce(p.ct, 0) END AS prev_ct,
       c.ct - CASE WHEN d.day IS NOT NULL THEN coalesce(p.ct, 0) END AS change
FROM c
LEFT JOIN c p ON p.country IS NOT DISTINCT FROM c.country AND p.province IS NOT DISTINCT FROM c.province
  AND p.day = strftime(strptime(c.day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
LEFT JOIN d ON d.day = strftime(strptime(c.day, '%Y%m%d') - INTERVAL 1 DAY, '%Y%m%d')
"""
BYTES_BY_REGION_SQL = ENRICHED_LINES_SQL + """
SELECT day, country, province, count(*) AS lines,
       CAST(coalesce(sum(CASE WHEN regexp_full_match(bytessent, '[0-9]+') THEN TRY_CAST(bytessent AS BIGINT) END), 0) AS BIGINT) AS bytes
FROM geo_lines GROUP BY ALL
"""
REGION_REPORT_SQL_ON_FIRST_DAY = VISIT_ROWS_SQL + """
, c AS (SELECT country, province, count(*) AS ct FROM visits WHERE day = (SELECT min(day) FROM access_lines) GROUP BY ALL)
SELECT country, province, ct, CAST(row_number() OVER (ORDER BY ct DESC, country, province) AS INTEGER) AS rank FROM c
"""
BROWSER_REPORT_SQL_ON_FIRST_DAY = VISIT_ROWS_SQL + """
, c AS (SELECT browsername, count(*) AS ct FROM visits WHERE day = (SELECT min(day) FROM access_lines) GROUP BY ALL)
SELECT browsername, ct, CAST(row_number() OVER (ORDER BY ct DESC, browsername) AS INTEGER) AS rank FROM c
"""


def error_rate_by_hour(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Requests per local hour with client (4xx) and server (5xx) errors and the error share.

    Counts every kept request by its own time; watching the 5xx share per hour
    shows backend failures that visit counts hide.
    """
    kept = logs.with_minute(spark, _kept(spark, tables_dir), zone)
    out = kept.groupBy(F.substring("formattime", 1, 10).alias("hour")).agg(
        F.count("*").alias("requests"),
        F.count_if(F.col("status").startswith("4")).alias("client_errors"),
        F.count_if(F.col("status").startswith("5")).alias("server_errors"),
    )
    return out.withColumn(
        "error_share", (F.col("client_errors") + F.col("server_errors")) / F.col("requests")
    )


ERROR_RATE_BY_HOUR_SQL = PARSED_LINES_SQL + """
, h AS (SELECT substr(strftime(timezone('Asia/Shanghai', ts), '%Y%m%d%H%M'), 1, 10) AS hour, status FROM kept)
SELECT hour, count(*) AS requests,
       count(*) FILTER (WHERE starts_with(status, '4')) AS client_errors,
       count(*) FILTER (WHERE starts_with(status, '5')) AS server_errors,
       (count(*) FILTER (WHERE starts_with(status, '4')) + count(*) FILTER (WHERE starts_with(status, '5')))
         / count(*) AS error_share
FROM h GROUP BY hour
"""

DAILY_TRAFFIC_REPORT_SQL = VISIT_ROWS_SQL + """
, d AS (SELECT * FROM visits WHERE day = (SELECT min(day) FROM access_lines)),
rg AS (SELECT country, province, count(*) AS ct FROM d GROUP BY ALL),
br AS (SELECT browsername, count(*) AS ct FROM d GROUP BY ALL)
SELECT * FROM (
  SELECT 'region' AS report, CAST(row_number() OVER (ORDER BY ct DESC, country, province) AS INTEGER) AS rank,
         country AS name1, province AS name2, ct FROM rg
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'browser' AS report, CAST(row_number() OVER (ORDER BY ct DESC, browsername) AS INTEGER) AS rank,
         browsername AS name1, CAST(NULL AS VARCHAR) AS name2, ct FROM br
) WHERE rank <= 10
"""

APPROX_TOP_URLS_SQL = PARSED_LINES_SQL + """
, url_counts AS (SELECT day, url, count(*) AS n FROM kept GROUP BY day, url),
day_totals AS (SELECT day, sum(n) AS total FROM url_counts GROUP BY day)
SELECT day, url, CAST(n AS DOUBLE) AS est_lines FROM url_counts JOIN day_totals USING (day) WHERE n >= 0.01 * total
"""

REFERER_NAVIGATION_EDGES_SQL = VISIT_ROWS_SQL + """
SELECT split_part(substr(referer, length('https://www.course.example') + 1), '?', 1) AS src,
       split_part(url, '?', 1) AS dst, count(*) AS weight
FROM visits WHERE starts_with(referer, 'https://www.course.example') GROUP BY ALL
"""
