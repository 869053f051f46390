"""Command line for the scheduled jobs.

    python -m trafficlens daily    --tables DIR [--day yyyyMMdd] [--out DIR] [--logs DIR]
    python -m trafficlens backfill --tables DIR [--out DIR] [--logs DIR]
    python -m trafficlens report   --tables DIR [--day yyyyMMdd] [--k 10]
    python -m trafficlens orders   --tables DIR

``daily`` builds one day's visits (visit table and quarantine under ``--out``,
or a new folder under ``spark.checkpoint.dir``), prints the day's region and
browser reports and prints the browser_stat table with that day replaced.
``backfill`` rebuilds every day present in the raw logs.  With ``--logs`` both
read text files ``<logs>/<yyyyMMdd>/*`` in place of the table access_lines.  ``report`` prints
the top regions and browsers.  ``orders`` prints paid orders and revenue per day.
Run it with ``spark-submit`` or any Python that can start a Spark session.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from trafficlens.plans import exportjobs, logjobs, orderjobs, reportjobs
from trafficlens.plans.etl import VisitTables
from trafficlens.sources.logfiles import read_log_files


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="trafficlens", description="Access-log and order analytics on Spark.")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("daily", "backfill", "report", "orders"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True, help="folder of input Parquet tables")
        if name in ("daily", "report"):
            cmd.add_argument("--day", help="yyyyMMdd; the earliest day present by default")
        if name in ("daily", "backfill"):
            cmd.add_argument("--out", help="folder for the visit table and quarantine")
            cmd.add_argument("--logs", help="root of the log files, a directory per day")
        if name == "report":
            cmd.add_argument("--k", type=int, default=10)
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"trafficlens-{args.command}").getOrCreate()
    lines = read_log_files(spark, args.logs) if getattr(args, "logs", None) else None
    if args.command == "daily":
        tables = VisitTables.beside(args.out) if args.out else None
        visits = logjobs.daily_log_etl(spark, args.tables, args.day, tables=tables, lines=lines)
        reportjobs.day_reports(visits).orderBy("report", "rank").show(20, truncate=False)
        exportjobs.with_days_replaced(spark, args.tables, visits).orderBy("day", "browser").show(
            50, truncate=False
        )
    elif args.command == "backfill":
        tables = VisitTables.beside(args.out) if args.out else None
        visits = logjobs.log_backfill_all_days(spark, args.tables, tables=tables, lines=lines)
        visits.groupBy("day").count().orderBy("day").show(100, truncate=False)
    elif args.command == "report":
        reportjobs.top_regions(spark, args.tables, k=args.k, day=args.day).show(args.k, truncate=False)
        reportjobs.top_browsers(spark, args.tables, k=args.k, day=args.day).show(args.k, truncate=False)
    elif args.command == "orders":
        orderjobs.paid_totals_by_day(spark, args.tables).orderBy("day").show(100, truncate=False)


if __name__ == "__main__":
    main()
