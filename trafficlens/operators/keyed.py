"""A keyed wide-column store of visits, kept as a long table of cells.

A cell is (rowkey, family, qualifier); the store may hold several versions of
it, and the current value is the one with the highest version.  Every read
collapses versions with one hash aggregation (``max`` of a (version, value)
struct), which Spark runs with a partial step before the shuffle.  Filters on
the row key (equality, prefixes) are applied before that aggregation so they
reach the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trafficlens.operators.ordering import number_rows
from trafficlens.operators.visits import CELL_QUALIFIERS

CELL = ("rowkey", "family", "qualifier")
VISIT_FAMILY = "o"


def current_cells(cells: DataFrame, as_of: int | None = None) -> DataFrame:
    """The current (rowkey, family, qualifier, value, version) of each cell.

    With ``as_of``, only versions at or below it count: the store as it stood then.
    """
    if as_of is not None:
        cells = cells.where(F.col("version") <= F.lit(as_of))
    latest = F.max(F.struct("version", "value")).alias("_c")
    return cells.groupBy(*CELL).agg(latest).select(*CELL, "_c.value", "_c.version")


def upsert(cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge changes into the store: the higher version wins per cell.

    On equal versions a change beats a stored cell, and among tied changes the
    larger value wins.  Untouched cells keep their current value; applying the
    same changes twice gives the same store.
    """
    both = cells.select(*CELL, "value", "version", F.lit(0).alias("_src")).unionByName(
        changes.select(*CELL, "value", "version", F.lit(1).alias("_src"))
    )
    latest = F.max(F.struct("version", "_src", "value")).alias("_c")
    return both.groupBy(*CELL).agg(latest).select(*CELL, "_c.value", "_c.version")


def unpivot_visits(visits: DataFrame, qualifiers=CELL_QUALIFIERS) -> DataFrame:
    """One cell per non-null stored column of each visit row (family 'o')."""
    long = visits.select(
        "rowkey",
        F.explode(
            F.array(*[F.struct(F.lit(q).alias("qualifier"), F.col(q).cast("string").alias("value")) for q in qualifiers])
        ).alias("_cell"),
    )
    return long.where(F.col("_cell.value").isNotNull()).select(
        "rowkey", F.lit(VISIT_FAMILY).alias("family"), "_cell.qualifier", "_cell.value"
    )


def pivot_cells(current: DataFrame, qualifiers=CELL_QUALIFIERS, family: str = VISIT_FAMILY) -> DataFrame:
    """One row per row key having any cell of ``family``; a column per qualifier (null if absent).

    The qualifier list is given, so the pivot needs no extra pass to find its values.
    """
    fam = current.where(F.col("family") == family)
    wide = fam.groupBy("rowkey").pivot("qualifier", list(qualifiers)).agg(F.first("value"))
    return wide.select("rowkey", *qualifiers)


def group_counts(current: DataFrame) -> DataFrame:
    """Stored visits by day and group: ``report`` region (country, province) or browser, ``name1``, ``name2``, ``ct``.

    A visit is a row key with any of the three cells; an absent one is null.
    """
    names = ("country", "province", "browsername")
    visits = pivot_cells(current.where(F.col("qualifier").isin(*names)), names)
    group = lambda report, a, b: F.struct(F.lit(report).alias("report"), a.alias("name1"), b.alias("name2"))
    both = F.array(
        group("region", F.col("country"), F.col("province")),
        group("browser", F.col("browsername"), F.lit(None).cast("string")),
    )
    rows = visits.select(F.substring("rowkey", 1, 8).alias("day"), F.explode(both).alias("g")).select("day", "g.*")
    return rows.groupBy("day", "report", "name1", "name2").agg(F.count("*").alias("ct"))


def lookup_keys(current: DataFrame, keys: DataFrame) -> DataFrame:
    """Current cells of the row keys in ``keys(rowkey)`` (a semi join; repeats in keys do not repeat rows)."""
    return current.join(keys.select("rowkey").distinct(), "rowkey", "left_semi")


def prefix_filter(cells: DataFrame, prefixes: list[str]) -> DataFrame:
    """Rows whose key starts with any prefix; pushed to the scan as an OR of StartsWith."""
    if not prefixes:
        return cells.where(F.lit(False))
    cond = reduce(lambda a, b: a | b, [F.col("rowkey").startswith(p) for p in prefixes])
    return cells.where(cond)


def regex_filter(cells: DataFrame, pattern: str) -> DataFrame:
    """Rows whose key contains a match of ``pattern`` (unanchored search)."""
    return cells.where(F.col("rowkey").rlike(pattern))


def sorted_cells(current: DataFrame) -> DataFrame:
    """Current cells numbered by (rowkey, family, qualifier) in byte order."""
    return number_rows(current, ["rowkey", "family", "qualifier"])


def first_rows(current: DataFrame, n: int) -> DataFrame:
    """Current cells of the n smallest row keys, numbered in key order."""
    keys = current.select("rowkey").distinct().orderBy("rowkey").limit(n)
    return sorted_cells(lookup_keys(current, keys))
