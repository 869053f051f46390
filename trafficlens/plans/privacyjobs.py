"""Erasing what the raw logs and the keyed visit store hold about client addresses."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.functions.logline import forwarded_for
from trafficlens.operators.keyed import VISIT_FAMILY
from trafficlens.session import run_folder
from trafficlens.sources.tables import ACCESS_LINES, CELLS, read_table

DEFAULT_ADDRESSES = ("101.227.139.52",)


def _names(value: Column, addresses: list[str]) -> Column:
    """Whether a raw line, also one that does not parse, is of a listed address or was forwarded for one."""
    forwarded = F.transform(F.split(forwarded_for(value), ","), lambda text: F.trim(text))
    listed = F.array(*map(F.lit, addresses))
    return F.coalesce(F.substring_index(value, " ", 1).isin(addresses), F.lit(False)) | F.coalesce(F.arrays_overlap(forwarded, listed), F.lit(False))


def client_data_erasure(
    spark: SparkSession, tables_dir: str, addresses: tuple[str, ...] = DEFAULT_ADDRESSES, out: str | None = None,
) -> DataFrame:
    """Write access_lines and visit_cells without all rows about ``addresses``; returns erased and kept rows per source and day.

    A stored visit goes as a whole if any version of its address is listed.
    The new tables lie under ``out`` (a new folder by default), which must not
    hold such tables yet, so a failed run changes nothing.  The old ones are
    for the caller to remove.
    """
    out, addresses = out or run_folder(spark, "erased"), [a.strip(" ") for a in addresses]
    lines = read_table(spark, tables_dir, "access_lines").withColumn("erased", _names(F.col("value"), addresses))
    cells = read_table(spark, tables_dir, "visit_cells")
    about = (F.col("family") == VISIT_FAMILY) & (F.col("qualifier") == "ip") & F.trim("value").isin(addresses)
    visits = cells.where(about).select("rowkey").distinct().withColumn("erased", F.lit(True))
    cells = cells.join(visits, "rowkey", "left").withColumn("erased", F.coalesce("erased", F.lit(False)))
    counts = []
    for source, rows, schema, day in (("log", lines, ACCESS_LINES, F.col("day")), ("store", cells, CELLS, F.substring("rowkey", 1, 8))):
        name = "access_lines" if source == "log" else "visit_cells"
        rows.where(~F.col("erased")).select(*schema.names).write.parquet(f"{out}/{name}.parquet")
        per_day = rows.groupBy(day.alias("day")).agg(F.count_if("erased").alias("erased"), F.count_if(~F.col("erased")).alias("kept"))
        counts.append(per_day.select(F.lit(source).alias("source"), "day", "erased", "kept"))
    return counts[0].unionByName(counts[1])


CLIENT_DATA_ERASURE_SQL = """
WITH l AS (
  SELECT day, split_part(value, ' ', 1) = '101.227.139.52'
    OR coalesce(list_contains(list_transform(string_split(string_split(value, '"')[10], ','), lambda x: trim(x, ' ')), '101.227.139.52'), false) AS gone
  FROM access_lines
), s AS (
  SELECT substr(rowkey, 1, 8) AS day, rowkey IN (
    SELECT rowkey FROM visit_cells WHERE family = 'o' AND qualifier = 'ip' AND trim(value, ' ') = '101.227.139.52') AS gone
  FROM visit_cells
)
SELECT 'log' AS source, day, count(*) FILTER (gone) AS erased, count(*) FILTER (NOT gone) AS kept FROM l GROUP BY day
UNION ALL
SELECT 'store', day, count(*) FILTER (gone), count(*) FILTER (NOT gone) FROM s GROUP BY day
"""
