"""Mixing the sources of a corpus to target weights.

Targets come from capped water-filling: every source gets a share of the total
in proportion to its weight, a source that would be read more often than the
allowed number of times is clamped there, and what it leaves is shared among
the others by weight until none is above.  A source is then read a whole
number of times, and a seeded part of its documents once more.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from trafficlens.llm.tables import written
from trafficlens.operators.ordering import number_rows

SEED = 7
SLICE_SHIFT = 51  # the 12 leading bits of a place name its slice


def word_count(text: Column) -> Column:
    """Words (runs of anything but ASCII white space) of a text; 0 for null."""
    return F.coalesce(F.size(F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")), F.lit(0)).cast("long")


def water_fill(sources: DataFrame, total: float) -> DataFrame:
    """Add ``target`` to a table with ``weight`` and ``cap``: shares of ``total`` by weight, none above its cap.

    The common level (target per weight) only rises from one pass to the next,
    so each pass clamps more sources until no more reach their caps.
    """
    level, clamped = 0.0, -1
    above = lambda at: F.col("cap") <= F.col("weight") * F.lit(at)
    while True:
        row = sources.agg(
            F.count_if(above(level)).alias("clamped"),
            F.sum(F.when(above(level), F.col("cap")).otherwise(0.0)).alias("held"),
            F.sum(F.when(above(level), 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if row.clamped == clamped or not row.weight:
            break
        level, clamped = max(level, (total - row.held) / row.weight), row.clamped
    if not row.weight:
        return sources.withColumn("target", F.col("cap").cast("double"))
    return sources.withColumn("target", F.least(F.col("cap").cast("double"), F.col("weight") * F.lit(level)))


def cycling_weights(sources: DataFrame, cycle: tuple[float, ...] = (1.0, 2.0, 3.0)) -> DataFrame:
    """Add ``weight`` to a table of sources: the cycle's values in turn, by source in code point order, null last."""
    numbered = number_rows(sources, [F.col("source").isNull(), F.col("source")], "place", 0)
    turn = F.array(*map(F.lit, cycle))
    return numbered.withColumn("weight", turn[(F.col("place") % len(cycle)).cast("int")]).drop("place")


def measured(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Id, source, ``size`` in words and ``place`` of each document: a seeded number from 0 to 2^63 - 1."""
    return docs.select(
        F.col(id_column), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"),
        _place(id_column, text_column).alias("place"),
    )


def _place(id_column: str, text_column: str) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(SEED), F.col(id_column), F.col(text_column)), 1)


def source_plan(sizes: DataFrame, weigh: Callable[[DataFrame], DataFrame] = cycling_weights, max_epochs: float = 3.0) -> DataFrame:
    """How often to read each source of ``sizes`` (source, size, place): ``whole`` times, and once more up to a place.

    Documents are taken once more in the order of their places until they hold
    the missing words; the last is taken if at least half of it is missing.
    Words are first summed by the places' leading bits, so only one slice of
    each source is ever sorted.
    """
    sliced = F.shiftright("place", SLICE_SHIFT)
    sums = written(sizes.groupBy("source", sliced.alias("slice")).agg(F.sum("size").alias("size")), "source-sums")
    sources = sums.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighed = written(weigh(sources).withColumn("cap", F.col("source_size") * F.lit(float(max_epochs))), "source-weights")
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    epochs = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    plan = (
        water_fill(weighed, float(total))
        .withColumn("whole", F.floor(epochs + 1e-9))
        .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size"))
        .select(F.col("source").alias("of"), "source_size", "target", "whole", "missing")
    )
    same = F.col("source").eqNullSafe(F.col("of"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        sums.withColumn("before", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(plan.where(F.col("missing") > 0), same)
        .where((F.col("before") <= F.col("missing")) & (F.col("missing") < F.col("before") + F.col("size")))
        .select("of", F.col("slice").alias("last"), "before", "missing")
    )
    within = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("before") + F.sum("size").over(within) - F.col("size") / 2
    upto = (
        sizes.join(last, same & (sliced == F.col("last")))
        .select("source", "last", "place", (middle <= F.col("missing")).alias("taken"))
        .groupBy("source", "last").agg(F.max(F.when(F.col("taken"), F.col("place"))).alias("upto"))
        # If none is taken, all of the slices before and none of this one.
        .select("source", F.coalesce("upto", F.shiftleft("last", SLICE_SHIFT) - 1).alias("upto"))
    )
    return written(plan.join(upto, same, "left").select("of", "source_size", "target", "whole", "upto"), "source-plan")


def with_copies(docs: DataFrame, plan: DataFrame, source: str = "source") -> DataFrame:
    """Add the plan's columns and ``copies``, how often the mix takes the document, by its ``place``."""
    more = F.coalesce(F.col("place") <= F.col("upto"), F.lit(False)).cast("long")
    joined = docs.join(plan, F.col(source).eqNullSafe(F.col("of")))
    return joined.withColumn("copies", F.col("whole") + more).drop("of", "whole", "upto")


def mixed_sizes(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """What the mix takes of each document: id, size, source_size, target and ``taken`` words.

    A null source is a source of its own; null and empty texts have size 0.
    Equal rows share a place and are taken equally often.
    """
    sizes = written(measured(docs, id_column, source_column, text_column), "document-sizes")
    taken = (F.col("size") * F.col("copies")).alias("taken")
    return with_copies(sizes, source_plan(sizes)).select(id_column, "size", "source_size", "target", taken, "source", "copies")


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The documents of the mix with all their columns, each row as often as it is taken."""
    sizes = written(measured(docs, id_column, source_column, text_column), "document-sizes")
    row = docs.select(F.struct("*").alias("doc"), F.col(source_column).alias("source"), _place(id_column, text_column).alias("place"))
    repeated = with_copies(row, source_plan(sizes)).where("copies > 0")
    return repeated.select("doc", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))).select("doc.*")
