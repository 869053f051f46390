"""Log jobs over a folder of input tables: each takes ``(spark, tables_dir, ...)``.

``tables_dir`` holds one Parquet table per input (access_lines, ip_ranges,
ua_rules, ...).  Jobs that build the visit table write it, with its quarantine,
to a new folder under ``spark.checkpoint.dir`` (shared storage on a cluster)
and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trafficlens.functions.logline import RAW_FIELDS
from trafficlens.functions.timefmt import DEFAULT_ZONE
from trafficlens.operators import logs
from trafficlens.operators.agents import classify_agents, load_rules, rule_problems
from trafficlens.operators.geo import (
    address_labels, coalesce_ranges, ip_geo_join as geo_join, is_blank, normalize_ranges, range_ends,
    range_problems, range_search, require_valid_ranges,
)
from trafficlens.operators.visits import (
    VISIT_COLUMNS, client_dimension, dedup_by_rowkey, dedup_visits, enrich, finish_visits,
    rowkey_collisions as collisions, with_rowkey,
)
from trafficlens.plans.etl import VisitTables, day_lines, read_quarantine, read_visits, run_etl
from trafficlens.session import run_folder
from trafficlens.sources.logfiles import log_days, read_log_files
from trafficlens.sources.tables import ACCESS_LINES, read_table


def _lines(spark, tables_dir):
    return read_table(spark, tables_dir, "access_lines")


def _ranges(spark, tables_dir):
    return read_table(spark, tables_dir, "ip_ranges")


def _rules(spark, tables_dir):
    return read_table(spark, tables_dir, "ua_rules")


def first_day(lines: DataFrame) -> str:
    """The earliest directory day present: the default day of single-day jobs."""
    return lines.agg(F.min("day")).first()[0]


def _kept(spark, tables_dir):
    return logs.kept_lines(_lines(spark, tables_dir))


# ---------------------------------------------------------------------------
# Parsing


def log_parse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept line split into its nine raw fields."""
    return _kept(spark, tables_dir).select("day", "file", *RAW_FIELDS, "line_no")


def log_reject_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line that does not parse, with its reason, written as the quarantine table."""
    tables = VisitTables.beside(run_folder(spark, "quarantine"))
    rejected = logs.rejected_lines(_lines(spark, tables_dir)).select("file", "line_no", "value", "reason", "day")
    rejected.write.mode("overwrite").partitionBy("day").parquet(tables.quarantine)
    return read_quarantine(spark, tables.quarantine).select("day", "file", "value", "reason", "line_no")


def log_minute(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Each kept line's instant and local minute text."""
    kept = logs.with_minute(spark, _kept(spark, tables_dir), zone)
    return kept.select("day", "file", "line_no", "ts", "formattime")


def visit_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept line's row key."""
    return with_rowkey(_kept(spark, tables_dir)).select("day", "file", "line_no", "rowkey")


def visit_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One line per day and visit identity; the latest wins."""
    return dedup_visits(_kept(spark, tables_dir)).drop("ts")


def rowkey_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row keys shared by distinct identities of one day."""
    return collisions(_kept(spark, tables_dir)).select("day", "rowkey", "identities", "lines")


# ---------------------------------------------------------------------------
# Lookups


def region_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each range's place split into country, province and city."""
    return normalize_ranges(_ranges(spark, tables_dir)).select(
        "ip_start", "location", "country", "province", "city"
    )


def ip_geo_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every kept line with the place and area of its address."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    kept = _kept(spark, tables_dir).select("day", "file", "line_no", "ip")
    return geo_join(kept, ranges).select(
        "day", "file", "ip", "location", "area", "country", "province", "city", "line_no"
    )


def ua_enrich(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Browser and OS of each distinct agent of the kept lines."""
    rules = load_rules(_rules(spark, tables_dir))
    return classify_agents(_kept(spark, tables_dir).select("ua").distinct(), rules)


def ip_range_search(spark: SparkSession, tables_dir: str, text: str = "北京") -> DataFrame:
    """Ranges whose place or area contains ``text``."""
    return range_search(_ranges(spark, tables_dir), text)


def ip_range_ends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dotted end address of every range."""
    return range_ends(_ranges(spark, tables_dir))


def ip_address_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """'place area' label of each distinct client address."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    return address_labels(_kept(spark, tables_dir).select("ip"), ranges)


def ip_range_coalesce(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent ranges with equal location and area merged into maximal runs."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    return coalesce_ranges(ranges)


def ip_range_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the range table; none for a clean table."""
    return range_problems(_ranges(spark, tables_dir))


def ua_rule_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Problems of the agent rule table; none for a clean table."""
    return rule_problems(_rules(spark, tables_dir))


def geo_miss_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines per (day, ip) whose address is not IPv4 or in no range."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    kept = _kept(spark, tables_dir).select("day", "ip").where(~is_blank(F.col("ip")))
    per_ip = kept.groupBy("day", "ip").agg(F.count("*").alias("lines"))
    located = geo_join(per_ip, ranges)
    return located.where(~F.col("in_range")).select("day", "ip", "lines")


def unknown_agent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Agents no browser rule recognises, with their lines and days."""
    rules = load_rules(_rules(spark, tables_dir))
    per_ua = _kept(spark, tables_dir).groupBy("ua").agg(
        F.count("*").alias("lines"), F.count_distinct("day").alias("days")
    )
    classes = classify_agents(per_ua.select("ua"), rules)
    return per_ua.join(classes, "ua").where(F.col("browsername") == "unknown").select("ua", "lines", "days")


# ---------------------------------------------------------------------------
# Records


def enriched_lines(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Kept lines with place, browser, OS and minute (the 17-column record).

    Lines are parsed once, into a table that both the lookups and the result read.
    """
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    rules = load_rules(_rules(spark, tables_dir))
    parsed = run_folder(spark, "kept-lines")
    _kept(spark, tables_dir).write.parquet(parsed)
    kept = spark.read.parquet(parsed)
    clients = client_dimension(kept.select("ip", "ua").distinct(), ranges, rules)
    out = logs.with_minute(spark, enrich(kept, clients), zone)
    return out


RECORD_COLUMNS = (
    "ip", "country", "province", "city", "time", "method", "url", "protocal", "status",
    "bytessent", "referer", "ua", "browsername", "browserversion", "osname", "osversion",
    "formattime", "day", "file", "line_no",
)


def log_enrich(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """The full 17-column record of every kept line."""
    return enriched_lines(spark, tables_dir, zone).select(*RECORD_COLUMNS)


DEFAULT_RECORD_SCHEMA = T.StructType([
    T.StructField("ip", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("bytessent", T.LongType()),
    T.StructField("formattime", T.StringType()),
])


def log_select_schema(
    spark: SparkSession, tables_dir: str, schema: T.StructType = DEFAULT_RECORD_SCHEMA
) -> DataFrame:
    """Enriched records under a caller's schema, by name, with failed conversions as null."""
    unknown = [f.name for f in schema.fields if f.name not in RECORD_COLUMNS]
    if unknown:
        raise ValueError(f"unknown record columns: {unknown}")
    records = enriched_lines(spark, tables_dir)
    return records.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])


def visit_dedup_by_rowkey(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, day: str | None = None
) -> DataFrame:
    """Visits deduplicated by row key alone, as the keyed store merges them (one day or all)."""
    ranges = _ranges(spark, tables_dir)
    require_valid_ranges(ranges)
    rules = load_rules(_rules(spark, tables_dir))
    lines = _lines(spark, tables_dir)
    if day is not None:
        lines = day_lines(lines, day)
    visits = dedup_by_rowkey(logs.kept_lines(lines))
    clients = client_dimension(visits.select("ip", "ua").distinct(), ranges, rules)
    return finish_visits(spark, enrich(visits, clients), zone)


# ---------------------------------------------------------------------------
# The visit table


def daily_log_etl(
    spark: SparkSession, tables_dir: str, day: str | None = None, zone: str = DEFAULT_ZONE,
    tables: VisitTables | None = None, lines: DataFrame | None = None,
) -> DataFrame:
    """Build one day's visits into the visit table and return that day's rows.

    ``lines`` are raw lines from elsewhere (log files, say) in place of access_lines.
    """
    lines = _lines(spark, tables_dir) if lines is None else lines
    day = day or first_day(lines)
    tables = tables or VisitTables.beside(run_folder(spark, "visits"))
    run_etl(spark, day_lines(lines, day), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables, zone)
    return read_visits(spark, tables.visits, day=day).select(*VISIT_COLUMNS)


def log_backfill_all_days(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, tables: VisitTables | None = None,
    lines: DataFrame | None = None,
) -> DataFrame:
    """Rebuild the visit table for every day present in the raw logs (access_lines, or ``lines``)."""
    tables = tables or VisitTables.beside(run_folder(spark, "visits"))
    lines = _lines(spark, tables_dir) if lines is None else lines
    run_etl(spark, lines, _ranges(spark, tables_dir), _rules(spark, tables_dir), tables, zone)
    return read_visits(spark, tables.visits).select(*VISIT_COLUMNS)


def log_files_etl(
    spark: SparkSession, tables_dir: str, root: str, zone: str = DEFAULT_ZONE, tables: VisitTables | None = None,
) -> DataFrame:
    """Build the visit table from raw text files ``<root>/<yyyyMMdd>/*``; every day directory found is replaced."""
    tables = tables or VisitTables.beside(run_folder(spark, "visits"))
    days = log_days(spark, root)
    lines = read_log_files(spark, root) if days else spark.createDataFrame([], ACCESS_LINES)
    run_etl(spark, lines, _ranges(spark, tables_dir), _rules(spark, tables_dir), tables, zone, days=days)
    return read_visits(spark, tables.visits).select(*VISIT_COLUMNS)


def all_visits(
    spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE, day: str | None = None
) -> DataFrame:
    """The backfilled visit table of every day, or one (written, then read back), for reports.

    Reports need only the visits, so rejected lines are not written here.
    """
    tables = VisitTables.beside(run_folder(spark, "visits"))
    lines = _lines(spark, tables_dir)
    run_etl(
        spark, lines if day is None else day_lines(lines, day), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables, zone,
        quarantine=False,
    )
    return read_visits(spark, tables.visits).select(*VISIT_COLUMNS)


DEFAULT_SCAN_COLUMNS = ("country", "province", "browsername")


def visit_scan(
    spark: SparkSession, tables_dir: str, day: str | None = None, columns=DEFAULT_SCAN_COLUMNS
) -> DataFrame:
    """One day's visits from the visit table, chosen columns only."""
    tables = VisitTables.beside(run_folder(spark, "visits"))
    lines = _lines(spark, tables_dir)
    day = day or first_day(lines)
    # Only the scanned day's partition is read, so only that day needs building.
    run_etl(spark, day_lines(lines, day), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables)
    return read_visits(spark, tables.visits, day=day, columns=list(columns))


# Reference SQL (DuckDB dialect) for the dotted end address of every range.
IP_RANGE_ENDS_SQL = """
SELECT concat_ws('.', (ip_end >> 24) & 255, (ip_end >> 16) & 255, (ip_end >> 8) & 255, ip_end & 255) AS ip
FROM ip_ranges
"""

# Reference SQL (DuckDB dialect) for the default place search.
IP_RANGE_SEARCH_SQL = """
SELECT concat_ws('.', (ip_start >> 24) & 255, (ip_start >> 16) & 255, (ip_start >> 8) & 255, ip_start & 255) AS begin_ip,
       concat_ws('.', (ip_end >> 24) & 255, (ip_end >> 16) & 255, (ip_end >> 8) & 255, ip_end & 255) AS end_ip,
       location, area
FROM ip_ranges WHERE contains(location, '北京') OR contains(area, '北京')
"""


# Reference SQL (DuckDB dialect): an independent line parser used by the tests
# to cross-check the jobs.  PARSED_LINES_SQL is a common table expression
# prefix defining ``parsed`` (every line, its fields, instant and reason) and
# ``kept`` (lines that parse).
PARSED_LINES_CTES = r"""
s AS (
  SELECT day, file, line_no, value, string_split(value, '"') AS q FROM access_lines
), w AS (
  SELECT *, string_split(q[1], ' ') AS q0, string_split(q[2], ' ') AS q1,
         string_split(trim(q[3], ' '), ' ') AS q2
  FROM s
), f AS (
  SELECT *, q0[4] || ' ' || q0[5] AS time FROM w
), t AS (
  SELECT *, regexp_extract(time, '\[(.*)\]', 1) AS inner_time FROM f
), parsed AS (
  SELECT day, file, line_no, value,
         q0[1] AS ip, time, q1[1] AS method, q1[2] AS url, q1[3] AS protocal,
         q2[1] AS status, q2[2] AS bytessent, q[6] AS referer, q[8] AS ua,
         CASE WHEN regexp_full_match(inner_time,
                   '[0-9]{2}/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}')
              THEN try_strptime(inner_time, '%d/%b/%Y:%H:%M:%S %z') END AS ts,
         CASE WHEN regexp_full_match(value, '[ \t\n\r\f\x0B]*') THEN 'blank'
              WHEN len(q) < 8 OR len(q0) < 5 THEN 'short'
              WHEN len(q1) < 3 OR q1[1] = '' OR q1[2] = '' OR q1[3] = '' THEN 'bad_request'
         END AS early_reason
  FROM t
), reasoned AS (
  SELECT *, coalesce(early_reason, CASE WHEN ts IS NULL THEN 'bad_time' END) AS reason FROM parsed
), kept AS (
  SELECT * FROM reasoned WHERE reason IS NULL
)
"""
PARSED_LINES_SQL = "WITH " + PARSED_LINES_CTES

LOG_PARSE_SQL = PARSED_LINES_SQL + """
SELECT day, file, ip, time, method, url, protocal, status, bytessent, referer, ua, line_no FROM kept
"""

LOG_REJECT_QUARANTINE_SQL = PARSED_LINES_SQL + """
SELECT day, file, value, reason, line_no FROM reasoned WHERE reason IS NOT NULL
"""

VISIT_DEDUP_SQL = PARSED_LINES_SQL + """
, best AS (
  SELECT day, referer, url, ip, ua,
         arg_max(struct_pack(time := time, method := method, protocal := protocal, status := status,
                             bytessent := bytessent),
                 struct_pack(ts := ts, status := status, bytessent := bytessent, method := method,
                             protocal := protocal, time := time)) AS s
  FROM kept GROUP BY day, referer, url, ip, ua
)
SELECT day, referer, url, ip, ua, s.time AS time, s.method AS method, s.protocal AS protocal,
       s.status AS status, s.bytessent AS bytessent
FROM best
"""

# Reference SQL (DuckDB dialect) for the region rules over ip_ranges.
REGION_RULES_SQL = """
WITH r AS (
  SELECT *, instr(location, '省') AS sheng, substr(location, 1, 2) AS head FROM ip_ranges
), c AS (
  SELECT *,
    CASE WHEN location IS NULL OR location = '' OR location = '局域网' OR starts_with(trim(location, ' '), 'CZ88')
           THEN ['中国', '上海市', 'unknown']
         WHEN sheng > 1 THEN ['中国', substr(location, 1, sheng),
           CASE WHEN instr(substr(location, sheng + 1), '市') > 0
                THEN substr(substr(location, sheng + 1), 1, instr(substr(location, sheng + 1), '市')) ELSE 'unknown' END]
         WHEN length(location) = 1 THEN ['unknown', 'unknown', 'unknown']
         WHEN starts_with(location, '内蒙') THEN ['中国', '内蒙古自治区',
           CASE WHEN instr(substr(location, 4), '市') > 1
                THEN substr(substr(location, 4), 1, instr(substr(location, 4), '市')) ELSE 'unknown' END]
         WHEN head IN ('广西', '西藏', '宁夏', '新疆') THEN ['中国', head,
           CASE WHEN instr(substr(location, 3), '市') > 1
                THEN substr(substr(location, 3), 1, instr(substr(location, 3), '市')) ELSE 'unknown' END]
         WHEN head IN ('上海', '北京', '重庆', '天津') THEN ['中国', head || '市',
           CASE WHEN instr(substr(location, 4), '区') > 1
                  THEN substr(substr(location, 4), 1, instr(substr(location, 4), '区'))
                WHEN instr(substr(location, 4), '县') > 1
                  THEN substr(substr(location, 4), 1, instr(substr(location, 4), '县'))
                ELSE 'unknown' END]
         WHEN head IN ('香港', '澳门') THEN ['中国', head || '特别行政区', 'unknown']
         ELSE [location, 'unknown', 'unknown']
    END AS reg
  FROM r
)
SELECT ip_start, ip_end, location, area, reg[1] AS country, reg[2] AS province, reg[3] AS city FROM c
"""

REGION_NORMALIZE_SQL = "SELECT ip_start, location, country, province, city FROM (" + REGION_RULES_SQL + ")"

# Reference SQL (DuckDB dialect): kept lines with the place of their address
# (``geo_lines``) and agent classes of their agents (``agent_classes``), on top
# of PARSED_LINES_SQL.
ENRICH_CTES = """
regions AS (""" + REGION_RULES_SQL + """
), numbered AS (
  SELECT *,
    CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}\\.[0-9]{1,3}')
              AND list_max(list_transform(string_split(ip, '.'), lambda x: CAST(x AS INTEGER))) <= 255
         THEN list_reduce(list_transform(string_split(ip, '.'), lambda x: CAST(x AS BIGINT)), lambda a, b: a * 256 + b)
    END AS ipnum
  FROM kept
), geo_lines AS (
  SELECT n.*, g.ip_start IS NOT NULL AS in_range,
    CASE WHEN regexp_full_match(n.ip, '[ \\t\\n\\r\\f\\x0B]*') THEN NULL WHEN g.ip_start IS NULL THEN '未知国家' ELSE g.location END AS location,
    CASE WHEN regexp_full_match(n.ip, '[ \\t\\n\\r\\f\\x0B]*') THEN NULL WHEN g.ip_start IS NULL THEN '未知地区' ELSE g.area END AS area,
    CASE WHEN regexp_full_match(n.ip, '[ \\t\\n\\r\\f\\x0B]*') THEN NULL WHEN g.ip_start IS NULL THEN '未知国家' ELSE g.country END AS country,
    CASE WHEN regexp_full_match(n.ip, '[ \\t\\n\\r\\f\\x0B]*') THEN NULL WHEN g.ip_start IS NULL THEN 'unknown' ELSE g.province END AS province,
    CASE WHEN regexp_full_match(n.ip, '[ \\t\\n\\r\\f\\x0B]*') THEN NULL WHEN g.ip_start IS NULL THEN 'unknown' ELSE g.city END AS city
  FROM numbered n LEFT JOIN regions g ON n.ipnum BETWEEN g.ip_start AND g.ip_end
), agents AS (SELECT DISTINCT ua FROM kept
), agent_hits AS (
  SELECT a.ua, r.kind, r.priority, r.name,
         coalesce(r.version, regexp_extract(a.ua, r.pattern, 1)) AS version
  FROM agents a JOIN ua_rules r ON a.ua NOT IN ('', '-') AND regexp_matches(a.ua, r.pattern)
), agent_classes AS (
  SELECT a.ua,
    coalesce((SELECT arg_min(name, priority) FROM agent_hits h WHERE h.ua = a.ua AND h.kind = 'browser'), 'unknown') AS browsername,
    coalesce((SELECT arg_min(version, priority) FROM agent_hits h WHERE h.ua = a.ua AND h.kind = 'browser'), 'unknown') AS browserversion,
    coalesce((SELECT arg_min(name, priority) FROM agent_hits h WHERE h.ua = a.ua AND h.kind = 'os'), 'unknown') AS osname,
    coalesce((SELECT arg_min(version, priority) FROM agent_hits h WHERE h.ua = a.ua AND h.kind = 'os'), 'unknown') AS osversion
  FROM agents a
)
"""
ENRICHED_LINES_SQL = PARSED_LINES_SQL + ", " + ENRICH_CTES

IP_GEO_JOIN_SQL = ENRICHED_LINES_SQL + """
SELECT day, file, ip, location, area, country, province, city, line_no FROM geo_lines
"""

UA_ENRICH_SQL = ENRICHED_LINES_SQL + """
SELECT ua, browsername, browserversion, osname, osversion FROM agent_classes
"""

GEO_MISS_REPORT_SQL = ENRICHED_LINES_SQL + """
SELECT day, ip, count(*) AS lines FROM geo_lines
WHERE NOT in_range AND location IS NOT NULL GROUP BY day, ip
"""

UNKNOWN_AGENT_REPORT_SQL = ENRICHED_LINES_SQL + """
SELECT k.ua, count(*) AS lines, count(DISTINCT k.day) AS days
FROM kept k JOIN agent_classes c USING (ua) WHERE c.browsername = 'unknown' GROUP BY k.ua
"""

IP_ADDRESS_LABEL_SQL = ENRICHED_LINES_SQL + """
SELECT DISTINCT ip, trim(concat_ws(' ', CASE WHEN location = ' CZ88.NET' THEN '' ELSE location END,
                                      CASE WHEN area = ' CZ88.NET' THEN '' ELSE area END), ' ') AS address
FROM geo_lines WHERE NOT regexp_full_match(ip, '[ \\t\\n\\r\\f\\x0B]*')
"""


# Reference SQL (DuckDB dialect) for CRC-32 row keys.  DuckDB has no CRC-32, so
# the 256-entry table of the reflected IEEE polynomial 0xEDB88320 is built by
# eight shift-and-xor steps, and a key folds the UTF-8 bytes of
# referer + url + ip + ua through it.
CRC_TABLE_CTES = ",\n".join(
    ["crc_b0 AS (SELECT i, CAST(i AS BIGINT) AS a FROM range(256) t(i))"]
    + [f"crc_b{k} AS (SELECT i, xor(a >> 1, (a & 1) * 3988292384) AS a FROM crc_b{k - 1})" for k in range(1, 9)]
    + ["crc_table AS (SELECT list(a ORDER BY i) AS tab FROM crc_b8)"]
)


def _crc_sql(text: str) -> str:
    """CRC-32 of a text expression (its UTF-8 bytes) as an unsigned BIGINT, given ``tab`` in scope."""
    data = f"({text})"
    bytes_ = f"list_transform(range(strlen({data})), lambda k: CAST(('0x' || substr(hex({data}), 2 * k + 1, 2)) AS BIGINT))"
    return (
        f"xor(list_reduce(list_prepend(CAST(4294967295 AS BIGINT), {bytes_}), "
        f"lambda a, b: xor(tab[(xor(a, b) & 255) + 1], a >> 8)), 4294967295)"
    )


def _rowkey_sql(alias: str = "") -> str:
    """``day_<crc>`` of a row's referer, url, ip and ua, columns qualified by ``alias`` if given."""
    p = f"{alias}." if alias else ""
    text = f"coalesce({p}referer, '') || coalesce({p}url, '') || coalesce({p}ip, '') || coalesce({p}ua, '')"
    return f"{p}day || '_' || CAST({_crc_sql(text)} AS VARCHAR)"


ROWKEY_SQL_EXPR = _rowkey_sql()

# Kept lines with their row keys (``keyed``), and the lookups of ENRICH_CTES.
KEYED_LINES_SQL = "WITH " + CRC_TABLE_CTES + ",\n" + PARSED_LINES_CTES + ", " + ENRICH_CTES + """
, keyed AS (SELECT kept.*, """ + ROWKEY_SQL_EXPR + """ AS rowkey FROM kept, crc_table)
, ip_geo AS (SELECT DISTINCT ip, country, province, city FROM geo_lines)
"""

VISIT_KEY_SQL = KEYED_LINES_SQL + "SELECT day, file, line_no, rowkey FROM keyed"

ROWKEY_COLLISIONS_SQL = KEYED_LINES_SQL + """
SELECT day, rowkey, count(DISTINCT (referer, url, ip, ua)) AS identities, count(*) AS lines
FROM keyed GROUP BY day, rowkey HAVING count(DISTINCT (referer, url, ip, ua)) >= 2
"""

# Full visit rows of every day, deduplicated by identity (``visit_rows``).
VISIT_ROWS_WITH_KEYS_SQL = KEYED_LINES_SQL + """
, best AS (
  SELECT day, referer, url, ip, ua,
         arg_max(struct_pack(ts := ts, method := method, protocal := protocal, status := status,
                             bytessent := bytessent),
                 struct_pack(ts := ts, status := status, bytessent := bytessent, method := method,
                             protocal := protocal, time := time)) AS s
  FROM kept GROUP BY day, referer, url, ip, ua
), visit_rows AS (
  SELECT """ + _rowkey_sql("b") + """ AS rowkey,
         b.ip, g.country, g.province, g.city, s.method AS method, b.url, s.protocal AS protocal, s.status AS status,
         s.bytessent AS bytessent, b.referer, c.browsername, c.browserversion, c.osname, c.osversion,
         strftime(timezone('Asia/Shanghai', s.ts), '%Y%m%d%H%M') AS formattime, b.day
  FROM best b LEFT JOIN ip_geo g ON b.ip IS NOT DISTINCT FROM g.ip LEFT JOIN agent_classes c ON b.ua = c.ua, crc_table
)
"""

LOG_BACKFILL_ALL_DAYS_SQL = VISIT_ROWS_WITH_KEYS_SQL + "SELECT * FROM visit_rows"

DAILY_LOG_ETL_SQL = VISIT_ROWS_WITH_KEYS_SQL + "SELECT * FROM visit_rows WHERE day = (SELECT min(day) FROM access_lines)"

# Visits deduplicated by row key alone (``rowkey_rows``).
ROWKEY_ROWS_SQL = KEYED_LINES_SQL + """
, best AS (
  SELECT rowkey,
         arg_max(struct_pack(ts := ts, method := method, protocal := protocal, status := status,
                             bytessent := bytessent, url := url, referer := referer, ip := ip, ua := ua, day := day),
                 struct_pack(ts := ts, status := status, bytessent := bytessent, method := method,
                             protocal := protocal, url := url, referer := referer, ip := ip, ua := ua,
                             time := time)) AS s
  FROM keyed GROUP BY rowkey
), rowkey_rows AS (
  SELECT b.rowkey, b.s.ip AS ip, g.country, g.province, g.city, b.s.method AS method, b.s.url AS url,
         b.s.protocal AS protocal, b.s.status AS status, b.s.bytessent AS bytessent, b.s.referer AS referer,
         c.browsername, c.browserversion, c.osname, c.osversion,
         strftime(timezone('Asia/Shanghai', b.s.ts), '%Y%m%d%H%M') AS formattime, split_part(b.rowkey, '_', 1) AS day
  FROM best b LEFT JOIN ip_geo g ON b.s.ip IS NOT DISTINCT FROM g.ip LEFT JOIN agent_classes c ON b.s.ua = c.ua
)
"""

VISIT_DEDUP_BY_ROWKEY_SQL = ROWKEY_ROWS_SQL + "SELECT * FROM rowkey_rows"

LOG_ENRICH_SQL = ENRICHED_LINES_SQL + """
SELECT g.ip, g.country, g.province, g.city, g.time, g.method, g.url, g.protocal, g.status, g.bytessent,
       g.referer, g.ua, c.browsername, c.browserversion, c.osname, c.osversion,
       strftime(timezone('Asia/Shanghai', g.ts), '%Y%m%d%H%M') AS formattime, g.day, g.file, g.line_no
FROM geo_lines g JOIN agent_classes c USING (ua)
"""

LOG_SELECT_SCHEMA_SQL = ENRICHED_LINES_SQL + """
SELECT ip, TRY_CAST(status AS INTEGER) AS status, TRY_CAST(bytessent AS BIGINT) AS bytessent,
       strftime(timezone('Asia/Shanghai', ts), '%Y%m%d%H%M') AS formattime
FROM geo_lines
"""

VISIT_SCAN_SQL = VISIT_ROWS_WITH_KEYS_SQL + """
SELECT country, province, browsername FROM visit_rows WHERE day = (SELECT min(day) FROM access_lines)
"""

IP_RANGE_COALESCE_SQL = """
WITH r AS (
  SELECT *, lag(ip_end) OVER (ORDER BY ip_start) AS prev_end,
         lag(location) OVER (ORDER BY ip_start) AS prev_loc, lag(area) OVER (ORDER BY ip_start) AS prev_area
  FROM ip_ranges
), s AS (
  SELECT *, sum(CASE WHEN prev_end IS NOT NULL AND prev_end + 1 = ip_start
                          AND prev_loc IS NOT DISTINCT FROM location AND prev_area IS NOT DISTINCT FROM area
                     THEN 0 ELSE 1 END) OVER (ORDER BY ip_start ROWS UNBOUNDED PRECEDING) AS run
  FROM r
)
SELECT min(ip_start) AS ip_start, max(ip_end) AS ip_end, any_value(location) AS location,
       any_value(area) AS area, count(*) AS ranges
FROM s GROUP BY run
"""

IP_RANGE_VALIDATION_SQL = """
SELECT ip_start, ip_end, 'inverted' AS problem, CAST(NULL AS BIGINT) AS other_start FROM ip_ranges WHERE ip_start > ip_end
UNION ALL
SELECT ip_start, ip_end, 'out_of_range', NULL FROM ip_ranges
WHERE least(ip_start, ip_end) < 0 OR greatest(ip_start, ip_end) > 4294967295
UNION ALL
SELECT a.ip_start, a.ip_end, 'overlap', b.ip_start FROM (SELECT DISTINCT * FROM ip_ranges) a JOIN (SELECT DISTINCT * FROM ip_ranges) b
  ON (b.ip_start, b.ip_end, b.location, b.area) < (a.ip_start, a.ip_end, a.location, a.area)
  AND b.ip_end >= a.ip_start AND b.ip_start <= b.ip_end AND a.ip_start <= a.ip_end
"""

LOG_SCAN_SQL = """
SELECT value, day FROM access_lines WHERE day = (SELECT min(day) FROM access_lines)
"""
