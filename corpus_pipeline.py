"""Turns a table of documents into a training corpus, one stage after another.

Stages drop low-quality documents, lines that repeat earlier ones, near-duplicate documents and
those that hold benchmark items, then mix the sources. Each stage takes (spark, docs, root),
where ``root`` holds the tables labels and benchmark, and works on all that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import decontaminate, line_dedup, mixing, ngram_join, quality
from spokes.llm.shared import written

ACCEPTED = 0.5  # documents with a lower quality score go


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that the quality classifier, trained on ``labels``, accepts."""
    labels = spark.read.parquet(f"{root}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    return quality.with_quality(docs, quality.fit(docs, labels)).where(F.col("quality_score") >= ACCEPTED).select(docs.columns)


def fresh_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents without repeated lines; one of which nothing is left goes."""
    kept = line_dedup.without_repeated_lines(docs).where((F.col("lines_removed") == 0) | (F.trim("text") != ""))
    size = F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("long") if "n_chars" in docs.columns else None
    return kept.select([size.alias(c) if c == "n_chars" else c for c in docs.columns])


def without(docs: DataFrame, doc_ids: DataFrame) -> DataFrame:
    """``docs`` less those in ``doc_ids``, which is written first so that the planner knows its size."""
    return docs.join(written(doc_ids.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The document with the smallest doc_id of every group of near duplicates.

    Rows without doc_id can't be told apart and stay; of rows that repeat an id and text, one stays.
    """
    groups = written(ngram_join.ngram_components(docs), "groups")
    kept = without(docs, groups.where("doc_id <> component_id"))
    repeated = groups.where("doc_id IS NOT NULL").groupBy("doc_id").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.dropDuplicates(["doc_id", "text"])


def without_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents that hold no item of ``benchmark``."""
    return without(docs, decontaminate.leaks(docs, spark.read.parquet(f"{root}/benchmark.parquet")))


def mixed_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents replicated so that every source has the same share, in random order."""
    return mixing.mixed(docs)


STAGES = [
    ("quality", good_documents),
    ("lines", fresh_lines),
    ("near_duplicates", one_of_each_group),
    ("benchmark", without_benchmark),
    ("mix", mixed_sources),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table documents in ``root``; each result is written and read again."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), name)
    return docs
