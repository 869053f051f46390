"""The relational export target of daily browser counts (day, browser, cnt).

Two back ends share the same semantics:

* JDBC (production): appends go through Spark's JDBC writer over at most two
  connections, one transaction per writer; replacing a day writes the fresh
  rows to a staging table, then one connection deletes the day's old rows and
  copies the staged rows in a single transaction.
* A Parquet table folder: appends add files; replacing a day writes the whole
  new table to a new folder (so a failed run leaves the old one) and returns it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.sources.tables import BROWSER_STAT

MAX_BROWSER = 100  # the export column holds at most this many characters


@dataclass(frozen=True)
class JdbcTarget:
    """A relational export table: JDBC url, table name, connection properties and a DB-API connector."""

    url: str
    table: str
    properties: dict[str, str]
    connect: Callable[[], object]
    quote: str = '"'  # identifier quote of the database (a backtick for MySQL)
    placeholder: str = "?"  # parameter marker of the DB-API driver ("%s" for most MySQL drivers)


def export_rows(rows: DataFrame) -> DataFrame:
    """Shape counts as export rows: browser cut to the column width, cnt a 32-bit integer.

    Names that are equal once cut are one browser, and their counts are added.
    """
    cut = F.substring("browser", 1, MAX_BROWSER).alias("browser")
    return rows.groupBy("day", cut).agg(F.sum("cnt").cast("int").alias("cnt"))


def append_jdbc(rows: DataFrame, url: str, table: str, properties: dict[str, str]) -> None:
    """Append over at most two connections, each writer committing its batch once."""
    (
        export_rows(rows).coalesce(2).write.mode("append")
        .option("numPartitions", 2).option("batchsize", 10_000).option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=properties)
    )


def replace_day_jdbc(
    rows: DataFrame, day: str, url: str, table: str, properties: dict[str, str],
    connect: Callable[[], object], staging_table: str | None = None, quote: str = '"', placeholder: str = "?",
) -> None:
    """Replace one day's rows in one transaction; other days are untouched.

    ``connect`` returns a DB-API connection to the same database.  The delete
    runs once, in the transaction that inserts the staged rows, so a failure
    leaves the old rows.
    """
    staging = staging_table or f"{table}_staging_{uuid.uuid4().hex[:12]}"  # runs never share one
    export_rows(rows).write.mode("overwrite").jdbc(url, staging, properties=properties)
    conn = connect()
    try:
        cur = conn.cursor()
        day_col, browser_col, cnt_col = (f"{quote}{c}{quote}" for c in ("day", "browser", "cnt"))
        cur.execute(f"DELETE FROM {table} WHERE {day_col} = {placeholder}", (day,))
        cur.execute(
            f"INSERT INTO {table} ({day_col}, {browser_col}, {cnt_col}) "
            f"SELECT {day_col}, {browser_col}, {cnt_col} FROM {staging}"
        )
        conn.commit()
        if staging_table is None:
            cur.execute(f"DROP TABLE {staging}")
            conn.commit()
    except Exception:
        conn.rollback()
        raise
    finally:
        conn.close()


def read_target(spark: SparkSession, target: JdbcTarget | str) -> DataFrame:
    """The export table in a database or a Parquet folder."""
    if isinstance(target, JdbcTarget):
        return spark.read.jdbc(target.url, target.table, properties=target.properties)
    return read_table_folder(spark, target)


def add_day(rows: DataFrame, target: JdbcTarget | str) -> None:
    """Append one day's counts as a whole: one transaction, or one file."""
    one = export_rows(rows).coalesce(1)
    if isinstance(target, JdbcTarget):
        one.write.mode("append").option("isolationLevel", "READ_COMMITTED").jdbc(target.url, target.table, properties=target.properties)
    else:
        one.write.mode("append").parquet(target)


def read_table_folder(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(BROWSER_STAT).parquet(path)


def append_folder(rows: DataFrame, path: str) -> None:
    """Append rows to a Parquet export table; existing rows are neither read nor changed."""
    export_rows(rows).write.mode("append").parquet(path)


def replace_day_folder(spark: SparkSession, current: DataFrame, rows: DataFrame, day: str, new_path: str) -> DataFrame:
    """The export table with ``day`` replaced by ``rows``, written whole to ``new_path``, which must not exist yet."""
    kept = current.where(~F.coalesce(F.col("day") == day, F.lit(False)))
    fresh = export_rows(rows.where(F.col("day") == day))
    kept.unionByName(fresh).write.parquet(new_path)
    return read_table_folder(spark, new_path)
