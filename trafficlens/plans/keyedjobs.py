"""Keyed-store jobs over visit_cells and cell_changes; each takes ``(spark, tables_dir, ...)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import DEFAULT_ZONE
from trafficlens.operators import keyed
from trafficlens.operators.geo import ip_geo_join, is_blank, require_valid_ranges
from trafficlens.operators.ordering import number_rows
from trafficlens.operators.visits import CELL_QUALIFIERS, REGION_COLUMNS
from trafficlens.plans.etl import VisitTables, overwrite_days, read_visits
from trafficlens.plans.logjobs import ROWKEY_ROWS_SQL, first_day, visit_dedup_by_rowkey, _lines
from trafficlens.session import run_folder
from trafficlens.sources.tables import CELLS, read_table

DEFAULT_PREFIXES = ("2024022", "20240301_1")
DEFAULT_KEY_PATTERN = "_4[0-9]{9}$"
DEFAULT_AS_OF = 1709400000000


def _cells(spark, tables_dir):
    return read_table(spark, tables_dir, "visit_cells")


def _current(spark, tables_dir):
    return keyed.current_cells(_cells(spark, tables_dir))


def cell_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Named visit columns rebuilt from the store's current cells."""
    return keyed.pivot_cells(_current(spark, tables_dir))


def key_lookup(spark: SparkSession, tables_dir: str, keys: list[str] | None = None) -> DataFrame:
    """All current cells of the given row keys.

    Without ``keys``, the row keys of the store's earliest day are looked up.
    """
    cells = _cells(spark, tables_dir)
    if keys is None:
        earliest = cells.agg(F.min(F.substring_index("rowkey", "_", 1))).first()[0]
        wanted = cells.where(F.col("rowkey").startswith(f"{earliest}_")).select("rowkey")
    else:
        wanted = spark.createDataFrame([(k,) for k in keys], "rowkey string")
        cells = cells.where(F.col("rowkey").isin(list(set(keys)))) if len(keys) <= 1000 else cells
    return keyed.lookup_keys(keyed.current_cells(cells), wanted)


def key_column_lookup(
    spark: SparkSession, tables_dir: str, rowkey: str | None = None, family: str = "o", qualifier: str = "url"
) -> DataFrame:
    """The current value of one cell; no row if the cell does not exist.

    Without ``rowkey``, the store's smallest row key is used.
    """
    cells = _cells(spark, tables_dir)
    if rowkey is None:
        rowkey = cells.agg(F.min("rowkey")).first()[0]
    one = cells.where(
        (F.col("rowkey") == rowkey) & (F.col("family") == family) & (F.col("qualifier") == qualifier)
    )
    return keyed.current_cells(one)


def key_prefix_filter(spark: SparkSession, tables_dir: str, prefixes=DEFAULT_PREFIXES) -> DataFrame:
    """Current cells of rows whose key starts with any prefix."""
    return keyed.current_cells(keyed.prefix_filter(_cells(spark, tables_dir), list(prefixes)))


def key_regex_filter(spark: SparkSession, tables_dir: str, pattern: str = DEFAULT_KEY_PATTERN) -> DataFrame:
    """Current cells of rows whose key matches a regular expression."""
    return keyed.current_cells(keyed.regex_filter(_cells(spark, tables_dir), pattern))


def keyed_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge cell_changes into visit_cells and write the merged store, which takes the place of the old one.

    It is written to ``store``, a folder that must not exist yet (by default a
    new one), and returned from there, so a failed run leaves the old store whole.
    """
    merged = keyed.upsert(_cells(spark, tables_dir), read_table(spark, tables_dir, "cell_changes"))
    store = store or run_folder(spark, "cells")
    merged.write.parquet(store)
    return spark.read.schema(CELLS).parquet(store)


def cell_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All current cells numbered in (rowkey, family, qualifier) byte order."""
    return keyed.sorted_cells(_current(spark, tables_dir)).select(
        "seq", "rowkey", "family", "qualifier", "value", "version"
    )


def visit_preview(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Current cells of the n smallest row keys, numbered in key order."""
    return keyed.first_rows(_current(spark, tables_dir), n).select(
        "seq", "rowkey", "family", "qualifier", "value", "version"
    )


def cell_snapshot_as_of(spark: SparkSession, tables_dir: str, as_of: int = DEFAULT_AS_OF) -> DataFrame:
    """The store as it stood at write time ``as_of`` (epoch milliseconds)."""
    return keyed.current_cells(_cells(spark, tables_dir), as_of=as_of)


def visit_geo_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Cells of stored visits whose country, province or city the present IP ranges change, with old and new values.

    The corrections are added to the cell store at ``store`` as newest
    versions; nothing else in it is read again or rewritten.  Without ``store``
    they are only written to a new folder, as changes for ``keyed_upsert``.
    """
    ranges = read_table(spark, tables_dir, "ip_ranges")
    require_valid_ranges(ranges)
    cells = _cells(spark, tables_dir) if store is None else spark.read.schema(CELLS).parquet(store)
    asked = cells.where((F.col("family") == keyed.VISIT_FAMILY) & F.col("qualifier").isin("ip", *REGION_COLUMNS))
    cell = {q: F.max(F.when(F.col("qualifier") == q, F.struct("version", "value"))).alias(f"_{q}") for q in ("ip", *REGION_COLUMNS)}
    stored = asked.groupBy("rowkey").agg(*cell.values()).withColumn("ip", F.col("_ip.value")).where(~is_blank(F.col("ip")))
    fresh = ip_geo_join(stored, ranges)
    compared = F.explode(F.array(*(F.struct(
        F.lit(q).alias("qualifier"), F.col(f"_{q}.value").alias("old_value"), F.col(q).alias("new_value"),
        (F.coalesce(F.col(f"_{q}.version"), F.col("_ip.version")) + 1).alias("version"),
    ) for q in REGION_COLUMNS))).alias("c")
    differs = fresh.select("rowkey", compared).select("rowkey", "c.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))
    path = run_folder(spark, "geo-corrections")
    differs.write.parquet(path)
    corrections = spark.read.schema(differs.schema).parquet(path)
    changes = corrections.select("rowkey", F.lit(keyed.VISIT_FAMILY).alias("family"), "qualifier", F.col("new_value").alias("value"), "version")
    changes.write.mode("append").parquet(store or run_folder(spark, "cell-changes"))
    return corrections.select("rowkey", "qualifier", "old_value", "new_value")


def stored_visit_report(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """Each stored day's ``k`` busiest regions and browsers, counted in the cell store alone."""
    counts = keyed.group_counts(_current(spark, tables_dir))
    best = Window.partitionBy("day", "report").orderBy(F.desc("ct"), F.asc_nulls_first("name1"), F.asc_nulls_first("name2"))
    ranked = counts.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    return ranked.select("day", "report", "rank", "name1", "name2", "ct")


def visit_report_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge cell_changes into the store and return the region and browser counts that this alters."""
    before = keyed.group_counts(_current(spark, tables_dir)).withColumn("old", F.lit(True))
    after = keyed.group_counts(keyed_upsert(spark, tables_dir, store)).withColumn("old", F.lit(False))
    count = lambda old: F.coalesce(F.sum(F.when(F.col("old") == old, F.col("ct"))), F.lit(0))
    both = before.unionByName(after).groupBy("day", "report", "name1", "name2").agg(count(True).alias("old_ct"), count(False).alias("new_ct"))
    return both.where("old_ct <> new_ct")


def cell_unpivot(spark: SparkSession, tables_dir: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Visit rows (deduplicated by row key) as one cell per stored column."""
    return keyed.unpivot_visits(visit_dedup_by_rowkey(spark, tables_dir, zone))


def bulk_sorted_visit_load(
    spark: SparkSession, tables_dir: str, day: str | None = None, tables: VisitTables | None = None,
    zone: str = DEFAULT_ZONE,
) -> DataFrame:
    """Write one day's visits in key order into the visit table, and return them as numbered cells.

    Visits are merged by row key, as a keyed store does.  Each file holds one
    stretch of the day's keys in order.  The commit replaces the day as a
    whole, other days stay, and ``read_visits`` reads the result like any other.
    """
    day = day or first_day(_lines(spark, tables_dir))
    tables = tables or VisitTables.beside(run_folder(spark, "visits"))
    visits = visit_dedup_by_rowkey(spark, tables_dir, zone, day=day)
    overwrite_days(visits.repartitionByRange("rowkey").sortWithinPartitions("day", "rowkey"), tables.visits)
    cells = keyed.unpivot_visits(read_visits(spark, tables.visits, day=day))
    return number_rows(cells, ["rowkey", "qualifier"]).select("seq", "rowkey", "family", "qualifier", "value")


# Reference SQL (DuckDB dialect) for the merge of changes into the store.
KEYED_UPSERT_SQL = """
SELECT rowkey, family, qualifier,
       arg_max(value, (version, src, value)) AS value, max(version) AS version
FROM (
  SELECT DISTINCT rowkey, family, qualifier, value, version, 0 AS src FROM visit_cells
  UNION ALL
  SELECT DISTINCT rowkey, family, qualifier, value, version, 1 AS src FROM cell_changes
)
GROUP BY rowkey, family, qualifier
"""

# Reference SQL (DuckDB dialect) for the store as of 1709400000000 ms.
CELL_SNAPSHOT_AS_OF_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM visit_cells WHERE version <= 1709400000000
GROUP BY rowkey, family, qualifier
"""

# Reference SQL (DuckDB dialect) for the default prefix filter.
KEY_PREFIX_FILTER_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM visit_cells
WHERE starts_with(rowkey, '2024022') OR starts_with(rowkey, '20240301_1')
GROUP BY rowkey, family, qualifier
"""

# Reference SQL (DuckDB dialect): current cells, then one column per visit qualifier.
CELL_PIVOT_SQL = """
WITH cur AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) AS value
  FROM visit_cells GROUP BY rowkey, family, qualifier
)
SELECT rowkey, """ + ", ".join(
    f"max(CASE WHEN qualifier = '{q}' THEN value END) AS {q}" for q in CELL_QUALIFIERS
) + """
FROM cur WHERE family = 'o' GROUP BY rowkey
"""

# Reference SQL (DuckDB dialect) for current cells in key order.
CELL_SORT_SQL = """
WITH cur AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM visit_cells GROUP BY rowkey, family, qualifier
)
SELECT row_number() OVER (ORDER BY rowkey, family, qualifier) AS seq, rowkey, family, qualifier, value, version
FROM cur
"""

# Reference SQL (DuckDB dialect) for the current cells of the ten smallest row keys.
VISIT_PREVIEW_SQL = """
WITH cur AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM visit_cells GROUP BY rowkey, family, qualifier
), firstkeys AS (
  SELECT DISTINCT rowkey FROM cur ORDER BY rowkey LIMIT 10
)
SELECT row_number() OVER (ORDER BY rowkey, family, qualifier) AS seq, rowkey, family, qualifier, value, version
FROM cur WHERE rowkey IN (SELECT rowkey FROM firstkeys)
"""

# Reference SQL (DuckDB dialect) for the default row-key pattern.
KEY_REGEX_FILTER_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM visit_cells WHERE regexp_matches(rowkey, '_4[0-9]{9}$')
GROUP BY rowkey, family, qualifier
"""

# Reference SQL (DuckDB dialect): visit rows as cells, over the independent
# pipeline of the log jobs.
CELL_UNPIVOT_SQL = ROWKEY_ROWS_SQL + """
SELECT rowkey, 'o' AS family, qualifier, value
FROM (UNPIVOT (SELECT rowkey, """ + ", ".join(CELL_QUALIFIERS) + """ FROM rowkey_rows)
      ON """ + ", ".join(CELL_QUALIFIERS) + """ INTO NAME qualifier VALUE value)
"""

BULK_SORTED_VISIT_LOAD_SQL = ROWKEY_ROWS_SQL + """
, cells AS (
  SELECT rowkey, 'o' AS family, qualifier, value
  FROM (UNPIVOT (SELECT rowkey, """ + ", ".join(CELL_QUALIFIERS) + """ FROM rowkey_rows
                 WHERE day = (SELECT min(day) FROM access_lines))
        ON """ + ", ".join(CELL_QUALIFIERS) + """ INTO NAME qualifier VALUE value)
)
SELECT row_number() OVER (ORDER BY rowkey, qualifier) AS seq, rowkey, family, qualifier, value FROM cells
"""

KEY_LOOKUP_SQL = """
WITH cur AS (
  SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
  FROM visit_cells GROUP BY rowkey, family, qualifier
)
SELECT * FROM cur
WHERE starts_with(rowkey, (SELECT min(split_part(rowkey, '_', 1)) FROM visit_cells) || '_')
"""

KEY_COLUMN_LOOKUP_SQL = """
SELECT rowkey, family, qualifier, arg_max(value, version) AS value, max(version) AS version
FROM visit_cells
WHERE rowkey = (SELECT min(rowkey) FROM visit_cells) AND family = 'o' AND qualifier = 'url'
GROUP BY rowkey, family, qualifier
"""

# Region and browser counts of a store of current cells.
_STORED_COUNTS = """
SELECT substr(rowkey, 1, 8) AS day, 'region' AS report, country AS name1, province AS name2, count(*) AS ct FROM {0} GROUP BY ALL
UNION ALL
SELECT substr(rowkey, 1, 8), 'browser', browsername, NULL, count(*) FROM {0} GROUP BY ALL
"""
_STORED_VISITS = """
SELECT rowkey, max(value) FILTER (qualifier = 'country') AS country, max(value) FILTER (qualifier = 'province') AS province,
       max(value) FILTER (qualifier = 'browsername') AS browsername
FROM ({}) WHERE family = 'o' AND qualifier IN ('country', 'province', 'browsername') GROUP BY rowkey
"""
_CURRENT_CELLS = "SELECT rowkey, family, qualifier, arg_max(value, version) AS value FROM visit_cells GROUP BY ALL"

STORED_VISIT_REPORT_SQL = f"""
WITH v AS ({_STORED_VISITS.format(_CURRENT_CELLS)}), c AS ({_STORED_COUNTS.format("v")})
SELECT day, report, CAST(row_number() OVER (PARTITION BY day, report ORDER BY ct DESC, name1 NULLS FIRST, name2 NULLS FIRST) AS INTEGER) AS rank,
       name1, name2, ct
FROM c QUALIFY rank <= 10
"""

VISIT_REPORT_REFRESH_SQL = f"""
WITH v AS ({_STORED_VISITS.format(_CURRENT_CELLS)}), w AS ({_STORED_VISITS.format(KEYED_UPSERT_SQL)}),
c AS (SELECT *, ct AS old_ct, 0 AS new_ct FROM ({_STORED_COUNTS.format("v")}) UNION ALL SELECT *, 0, ct FROM ({_STORED_COUNTS.format("w")}))
SELECT day, report, name1, name2, CAST(sum(old_ct) AS BIGINT) AS old_ct, CAST(sum(new_ct) AS BIGINT) AS new_ct
FROM c GROUP BY day, report, name1, name2 HAVING sum(old_ct) <> sum(new_ct)
"""
