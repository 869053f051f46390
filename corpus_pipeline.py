"""From raw documents to packed training sequences, in stages that each write their result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trafficlens.llm import jobs, mixing, neardup, packing, rules, toxicity
from trafficlens.llm.tables import LARGE_ROWS, written


def without_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = jobs.toxicity_model(docs, jobs.read(spark, tables_dir, "labels"))
    return toxicity.scored(docs, model).where(f"score < {jobs.TOXIC}").select("doc.*")


def of_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return rules.kept_documents(docs, jobs.read(spark, tables_dir, "labels"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares most of its five-word shingles."""
    return neardup.deduplicated(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return mixing.mixed_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token sequences of 4096 ids, with the ids themselves."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"), with_ids=True)


STAGES = [
    ("toxicity", without_toxic),
    ("quality rules", of_good_quality),
    ("near duplicates", without_near_duplicates),
    ("source mix", mixed_by_source),
    ("packing", packed),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; each reads what the one before it wrote."""
    docs = jobs.read(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), name.replace(" ", "-"), LARGE_ROWS)
    return docs
