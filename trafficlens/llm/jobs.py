"""Corpus jobs over the tables of a folder; each takes ``(spark, tables_dir)`` and covers whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trafficlens.llm import (
    centroids, labelled, languagemodel, lexicalsearch, mixing, neardup, packing, quality, rules, tokencount, toxicity, vectorlinks, vectorsearch, warc,
)

TOXIC = 0.7  # score from which a document counts as toxic


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment names in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources takes of each document."""
    return mixing.mixed_sizes(read(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents as token ids in training sequences of 4096."""
    return packing.pack_documents(read(spark, tables_dir, "documents"), tokenizer_file("word_bpe_49k.json"))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return tokencount.count_tokens(read(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of every document and whether the quality rules keep it."""
    return rules.judged(read(spark, tables_dir, "documents"), read(spark, tables_dir, "labels"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written to web archives and read back."""
    return warc.archived_pages(read(spark, tables_dir, "pages"))


def _learnable(docs: DataFrame, labels: DataFrame, label: str, folds: int, held_out: int) -> tuple[DataFrame, DataFrame]:
    """Documents and labels as (doc, text) and (doc, label), labels only outside the held-out fold."""
    known = labels.where(~labelled.in_fold(F.col("doc_id"), folds, held_out))
    return docs.select(F.col("doc_id").alias("doc"), "text"), known.select(F.col("doc_id").alias("doc"), F.col(label).alias("label"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality of every document, learnt from labels outside a held-out fifth."""
    docs = read(spark, tables_dir, "documents")
    model = quality.learn(*_learnable(docs, read(spark, tables_dir, "labels"), "quality", 5, 0))
    held_out = labelled.in_fold(F.col("doc_id"), 5, 0).alias("held_out")
    return quality.scored(docs, model).select("doc_id", held_out, "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.ToxicityModel:
    """Learnt from labels outside a held-out third."""
    return toxicity.learn(*_learnable(docs, labels, "toxic", 3, 1))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The toxicity of every document and its offending sentences."""
    docs = read(spark, tables_dir, "documents")
    scores = toxicity.scored(docs, toxicity_model(docs, read(spark, tables_dir, "labels")), keep="doc_id")
    held_out = labelled.in_fold(F.col("doc.doc_id"), 3, 1).alias("held_out")
    return scores.select("doc.doc_id", held_out, "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentences")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    found = neardup.near_duplicates(read(spark, tables_dir, "documents"), size=2)
    return found.select("doc_id", "n_shingles", "component_id", (F.col("doc_id") == F.col("component_id")).alias("kept"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 largest inner products of every twentieth vector with all others."""
    return vectorsearch.top_products(read(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely every document is under a bigram model of the whole corpus."""
    return languagemodel.model_scores(read(spark, tables_dir, "documents"))


def centroid_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All vectors in 40 clusters after five rounds."""
    return centroids.centroid_clusters(read(spark, tables_dir, "embeddings"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten documents that share the most telling terms with each benchmark item."""
    return lexicalsearch.ranked_documents(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))


def linked_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of vectors of one label that point almost the same way."""
    found = vectorlinks.linked_vectors(read(spark, tables_dir, "embeddings"))
    return found.select("*", F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
