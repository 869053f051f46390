"""Bounded samples of labelled documents for fitting a classifier on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SAMPLE_BYTES = 512 << 20  # of all sampled texts together


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to a fold, by the CRC-32 of its id as text; never for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def sample(docs: DataFrame, labels: DataFrame, size: int, most_bytes: int = SAMPLE_BYTES) -> pa.Table:
    """At most ``size`` labelled documents (``text``, ``label`` 0 or 1), the same ones each time.

    Texts longer than ``most_bytes / size`` are not learnt from, so the sample
    never has more than ``most_bytes``.  They are scored like all others.

    ``docs`` has ``doc`` and ``text``; ``labels`` has ``doc`` and ``label``.
    A document with several labels counts with the smallest, and one with
    several texts with the first in order.
    """
    known = labels.where("doc is not null and label is not null").groupBy("doc").agg(F.min("label").alias("label"))
    chosen = known.orderBy(F.xxhash64("doc"), "doc").limit(size)
    # At most ``size`` ids, whatever the corpus holds, so only their texts are shuffled.
    texts = docs.join(F.broadcast(chosen), "doc").where(F.octet_length("text") <= most_bytes // size)
    one = texts.groupBy("doc", "label").agg(F.min("text").alias("text"))
    return one.select("doc", "text", F.col("label").cast("double").alias("label")).toArrow().sort_by([("doc", "ascending")])
