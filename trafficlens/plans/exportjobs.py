"""Jobs around the browser_stat export: append, replace a day, compare, and the daily run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.plans.etl import VisitTables, read_visits, run_etl, day_lines
from trafficlens.plans.logjobs import _lines, _ranges, _rules, first_day
from trafficlens.plans.reportjobs import VISIT_ROWS_SQL, browser_rows, browser_stat_rows, day_reports
from trafficlens.session import run_folder
from trafficlens.sources import export
from trafficlens.sources.tables import read_table


def _day_rows(spark, tables_dir, day, tables=None):
    tables = tables or VisitTables.beside(run_folder(spark, "visits"))
    run_etl(spark, day_lines(_lines(spark, tables_dir), day), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables)
    return browser_rows(read_visits(spark, tables.visits, day=day))


def browser_stat_export(
    spark: SparkSession, tables_dir: str, day: str | None = None, jdbc: export.JdbcTarget | None = None
) -> DataFrame:
    """Append one day's browser counts to the export table; returns the rows appended.

    With ``jdbc`` the rows go to the relational table; without it, to a copy of
    the browser_stat table in a new Parquet folder.
    """
    day = day or first_day(_lines(spark, tables_dir))
    rows = _day_rows(spark, tables_dir, day)
    if jdbc is not None:
        export.append_jdbc(rows, jdbc.url, jdbc.table, jdbc.properties)
    else:
        target = run_folder(spark, "browser-stat")
        read_table(spark, tables_dir, "browser_stat").write.parquet(target)
        export.append_folder(rows, target)
    return export.export_rows(rows)


def browser_stat_replace_day(
    spark: SparkSession, tables_dir: str, day: str | None = None, jdbc: export.JdbcTarget | None = None
) -> DataFrame:
    """The export table after replacing one day's rows with fresh counts.

    With ``jdbc`` the day is replaced in the relational table in one
    transaction and the table is read back; without it, a new Parquet copy of
    browser_stat is written with the day replaced.
    """
    day = day or first_day(_lines(spark, tables_dir))
    rows = _day_rows(spark, tables_dir, day)
    return _day_replaced(spark, tables_dir, rows, day, jdbc)


def _day_replaced(spark: SparkSession, tables_dir: str, rows: DataFrame, day: str, jdbc: export.JdbcTarget | None) -> DataFrame:
    if jdbc is not None:
        export.replace_day_jdbc(
            rows, day, jdbc.url, jdbc.table, jdbc.properties, jdbc.connect,
            quote=jdbc.quote, placeholder=jdbc.placeholder,
        )
        return export.read_target(spark, jdbc)
    current = read_table(spark, tables_dir, "browser_stat")
    return export.replace_day_folder(spark, current, rows, day, run_folder(spark, "browser-stat"))


def with_days_replaced(spark: SparkSession, tables_dir: str, visits: DataFrame) -> DataFrame:
    """The export table with the counts of the days in ``visits`` in place of its own; nothing is written."""
    fresh = export.export_rows(browser_rows(visits))
    return read_table(spark, tables_dir, "browser_stat").join(fresh, "day", "left_anti").unionByName(fresh)


def daily_batch_run(
    spark: SparkSession, tables_dir: str, day: str | None = None, k: int = 10, jdbc: export.JdbcTarget | None = None,
) -> DataFrame:
    """One day end to end: visits, printed reports, then the day's export rows replaced (see ``browser_stat_replace_day``)."""
    day = day or first_day(_lines(spark, tables_dir))
    tables = VisitTables.beside(run_folder(spark, "visits"))
    run_etl(spark, day_lines(_lines(spark, tables_dir), day), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables)
    visits = read_visits(spark, tables.visits, day=day)
    day_reports(visits, k).orderBy("report", "rank").show(2 * k, truncate=False)
    return _day_replaced(spark, tables_dir, browser_rows(visits), day, jdbc)


def export_catch_up_run(
    spark: SparkSession, tables_dir: str, target: export.JdbcTarget | str | None = None, tables: VisitTables | None = None,
) -> DataFrame:
    """Build every log day that the export table lacks and add its browser counts; returns the whole table.

    ``target`` is the export table: a relational one, or a Parquet folder.
    Without it, a new copy of browser_stat is completed.  The due days' lines
    are read in one go.  Then each day is delivered as one unit, the earliest
    first: after a failure, days without rows are due again in the next run.
    """
    if target is None:
        target = run_folder(spark, "browser-stat")
        read_table(spark, tables_dir, "browser_stat").write.parquet(target)
    lines = _lines(spark, tables_dir)
    missing = lines.select("day").distinct().join(export.read_target(spark, target).select("day").distinct(), "day", "left_anti")
    due = sorted(row.day for row in missing.collect())
    if due:
        tables = tables or VisitTables.beside(run_folder(spark, "visits"))
        run_etl(spark, lines.where(F.col("day").isin(due)), _ranges(spark, tables_dir), _rules(spark, tables_dir), tables)
        for day in due:
            export.add_day(browser_rows(read_visits(spark, tables.visits, day=day)), target)
    return export.read_target(spark, target)


def browser_stat_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(day, browser) pairs whose exported count differs from the count recomputed from the logs."""
    exported = read_table(spark, tables_dir, "browser_stat").groupBy("day", "browser").agg(
        F.coalesce(F.sum("cnt"), F.lit(0)).cast("long").alias("exported")
    )
    log_days = _lines(spark, tables_dir).select("day").distinct()
    exported = exported.join(log_days, "day", "left_semi")
    recomputed = browser_stat_rows(spark, tables_dir).select(
        "day", "browser", F.col("cnt").cast("long").alias("recomputed")
    ).join(exported.select("day").distinct(), "day", "left_semi")
    both = exported.join(recomputed, ["day", "browser"], "full_outer")
    differs = ~F.coalesce(F.col("exported") == F.col("recomputed"), F.lit(False))
    return both.where(differs).select("day", "browser", "exported", "recomputed")


# Reference SQL (DuckDB dialect) for the export jobs, over the independent
# visit pipeline of the report jobs (the earliest day is the default day).
_FIRST_DAY_ROWS = VISIT_ROWS_SQL + """
, fresh AS (
  SELECT day, substr(browsername, 1, 100) AS browser, CAST(count(*) AS INTEGER) AS cnt FROM visits
  WHERE day = (SELECT min(day) FROM access_lines) GROUP BY day, substr(browsername, 1, 100)
)
"""

BROWSER_STAT_EXPORT_SQL = _FIRST_DAY_ROWS + "SELECT day, browser, cnt FROM fresh"

BROWSER_STAT_REPLACE_DAY_SQL = _FIRST_DAY_ROWS + """
SELECT day, browser, cnt FROM browser_stat WHERE day IS DISTINCT FROM (SELECT min(day) FROM access_lines)
UNION ALL
SELECT day, browser, cnt FROM fresh
"""

BROWSER_STAT_DIFF_SQL = VISIT_ROWS_SQL + """
, log_days AS (SELECT DISTINCT day FROM access_lines),
exported AS (
  SELECT day, browser, CAST(coalesce(sum(cnt), 0) AS BIGINT) AS exported FROM browser_stat
  WHERE day IN (SELECT day FROM log_days) GROUP BY day, browser
),
recomputed AS (
  SELECT day, browsername AS browser, CAST(count(*) AS BIGINT) AS recomputed FROM visits
  WHERE day IN (SELECT day FROM exported) GROUP BY day, browsername
)
SELECT coalesce(e.day, r.day) AS day, coalesce(e.browser, r.browser) AS browser, e.exported, r.recomputed
FROM exported e FULL JOIN recomputed r ON e.day = r.day AND e.browser = r.browser
WHERE e.exported IS DISTINCT FROM r.recomputed
"""

EXPORT_CATCH_UP_RUN_SQL = VISIT_ROWS_SQL + """
SELECT day, browser, cnt FROM browser_stat
UNION ALL
SELECT day, substr(browsername, 1, 100), CAST(count(*) AS INTEGER) FROM visits
WHERE day NOT IN (SELECT day FROM browser_stat) GROUP BY day, substr(browsername, 1, 100)
"""
