"""Daily log ETL and backfill: raw lines -> quarantine + day-partitioned visit table.

Plan per run:

1. Read the chosen days' lines once: one aggregation turns kept lines into
   visits and carries rejected lines along.  Its result, much smaller than the
   lines, goes to the run's staging folder.  Writing cuts the lineage, so a
   lost executor never forces a re-read of the raw logs.
2. Replace the quarantined lines of these days.
3. Build the client dimension (distinct ip, ua with place and agent columns)
   from the staged visits' two columns, and stage it too.  Spark now knows its
   real size: it is broadcast when below ``spark.sql.autoBroadcastJoinThreshold``
   and shuffle-joined otherwise (adaptive execution splits skewed keys).
4. Join, add the minute and the row key, and replace exactly the days read
   (dynamic partition overwrite).  A failed run leaves the old partitions.
   Each task writes its own file of a day, so finished visits, wider than the
   staged ones, are not shuffled by day.
   The staging folder, made by this run, is then removed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.timefmt import DEFAULT_ZONE
from trafficlens.operators.agents import load_rules
from trafficlens.operators.geo import require_valid_ranges
from trafficlens.operators.visits import client_dimension, enrich, finish_visits, split_visits_and_rejects, visits_and_rejects
from trafficlens.session import remove_run_folder, run_folder
from trafficlens.sources.tables import QUARANTINE, VISITS


@dataclass(frozen=True)
class VisitTables:
    """Where a visit table and its quarantine live."""

    visits: str
    quarantine: str

    @classmethod
    def beside(cls, root: str) -> VisitTables:
        root = root.rstrip("/")
        return cls(visits=f"{root}/visits", quarantine=f"{root}/quarantine")


def overwrite_days(df: DataFrame, path: str, empty: list[str] = ()) -> None:
    """Replace the day partitions present in ``df`` under ``path``, and those of ``empty`` by empty ones; other days stay."""
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy("day")
        .parquet(path)
    )
    for day in empty:
        df.limit(0).drop("day").coalesce(1).write.mode("overwrite").parquet(f"{path}/day={day}")


def run_etl(
    spark: SparkSession,
    lines: DataFrame,
    ranges: DataFrame,
    rules: DataFrame,
    tables: VisitTables,
    zone: str = DEFAULT_ZONE,
    check_lookups: bool = True,
    quarantine: bool = True,
    days: list[str] | None = None,
) -> None:
    """Build visits from ``lines`` (day, file, line_no, value) and replace their days.

    The range and rule tables are checked first; any problem stops the job
    before anything is written.  ``quarantine=False`` skips writing rejected
    lines when only the visits are wanted.  ``days`` are replaced even if they
    have no lines.
    """
    if check_lookups:
        require_valid_ranges(ranges)
    rule_list = load_rules(rules, check=check_lookups)
    stage = run_folder(spark, "etl-stage")

    visits_and_rejects(lines).write.option("compression", "zstd").parquet(f"{stage}/lines")
    both = spark.read.parquet(f"{stage}/lines")
    visits, rejected = split_visits_and_rejects(both)
    found = {True: set(), False: set()}  # days with visits, days with rejected lines
    for row in both.select("day", F.col("rejected").isNull().alias("kept")).distinct().collect():
        found[row.kept].add(row.day)
    every = found[True] | found[False] | set(days or ())
    if quarantine:
        overwrite_days(rejected, tables.quarantine, sorted(every - found[False]))

    client_dimension(visits.select("ip", "ua").distinct(), ranges, rule_list).write.parquet(
        f"{stage}/clients"
    )
    clients = spark.read.parquet(f"{stage}/clients")

    finished = finish_visits(spark, enrich(visits, clients), zone)
    overwrite_days(finished, tables.visits, sorted(every - found[True]))
    # The staged tables were made by this run; the visit table now holds the result.
    remove_run_folder(spark, stage)


def read_visits(spark: SparkSession, path: str, day: str | None = None, columns=None) -> DataFrame:
    """Read the visit table; ``day`` prunes to one partition, ``columns`` prunes the scan."""
    df = spark.read.schema(VISITS).parquet(path)
    if day is not None:
        df = df.where(F.col("day") == day)
    if columns is not None:
        unknown = [c for c in columns if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown visit columns: {unknown}")
        df = df.select(*columns)
    return df


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(QUARANTINE).parquet(path)


def day_lines(lines: DataFrame, day: str) -> DataFrame:
    """Only one directory day's lines (the filter reaches the Parquet scan)."""
    return lines.where(F.col("day") == day)


__all__ = ["VisitTables", "day_lines", "overwrite_days", "read_quarantine", "read_visits", "run_etl"]
