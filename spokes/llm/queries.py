"""Jobs over a folder of tables (documents, pages, labels, benchmark), one per text operator."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spokes.llm import decontaminate, fingerprints, language, license_scan, line_dedup, lm_score, mixing, ngram_join, periodic_runs, quality, secret_scan, shared_passages, turn_trie


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def fold(folds: int) -> Column:
    """The document's fold from 0, by a checksum of its id."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % folds


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the known patterns, a digest of their spans, and all spans."""
    documents = _table(spark, root, "documents")
    ratios = secret_scan.train(secret_scan.labelled_samples(documents))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return secret_scan.secrets(documents, ratios).select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"),
    )


def page_languages(spark: SparkSession, root: str) -> DataFrame:
    """Every page's language, from its text, markup and address."""
    return language.page_languages(_table(spark, root, "pages"), _table(spark, root, "documents"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Every benchmark item that a document holds, reworded ones included."""
    return decontaminate.leaks(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def line_dedup_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the lines that repeat an earlier one."""
    return line_dedup.without_repeated_lines(_table(spark, root, "documents"))


def licenses(spark: SparkSession, root: str) -> DataFrame:
    """Licence notices per document: where the named phrases stand, and the labels of all notices."""
    found = license_scan.licenses(_table(spark, root, "documents"))
    starts = F.flatten(F.transform(F.filter("matches", lambda m: m["named"]), lambda m: m["starts"]))
    labels = lambda matches: F.array_join(F.array_sort(F.array_distinct(F.transform(matches, lambda m: m["label"]))), ",")
    return found.withColumn("starts", starts).select(
        "doc_id", "n_words", F.size("starts").cast("long").alias("n_base"), F.array_min("starts").cast("long").alias("first_word"), F.array_max("starts").cast("long").alias("last_word"),
        labels(F.filter("matches", lambda m: m["named"])).alias("base_labels"), labels(F.col("matches")).alias("labels"),
        F.least(F.lit(1.0), F.coalesce(F.array_max(F.transform("matches", lambda m: m["score"])), F.lit(0.0))).alias("score"),
    )


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of every document and of an edited version, whose last third comes from the next document."""
    size, part = F.length("text"), F.floor(F.length("text") / 3)
    edited = F.concat(F.substring("text", F.lit(1), (size - part).cast("int")), F.substring("next_text", F.lit(1), part.cast("int")))
    rows = fingerprints.with_next(_table(spark, root, "documents")).withColumn("edited", edited)
    rows = rows.select("doc_id", size.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), *[fingerprints.digests(F.col(c)).alias(d) for c, d in (("text", "own"), ("edited", "changed"), ("next_text", "following"))])
    rows = rows.withColumns({f"{c}_cells": fingerprints.sketch(F.col(c)) for c in ("own", "changed", "following")})
    near = lambda other: fingerprints.likeness(F.col("own"), F.col(other), F.col("own_cells"), F.col(f"{other}_cells"))
    return rows.select(
        "doc_id", "n_chars", "edited_sha256", fingerprints.fingerprint(F.col("own_cells")).alias("fingerprint"), fingerprints.fingerprint(F.col("changed_cells")).alias("edited_fingerprint"),
        near("changed").alias("near_edited"), near("following").alias("near_next"),
    )


def text_scores(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of every document; a fifth of them is held out of training."""
    found = lm_score.scored(_table(spark, root, "documents"), fold(5) != 1)
    return found.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """All documents, replicated so that every source has the same share, in random order."""
    return mixing.mixed(_table(spark, root, "documents"))


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality; labels of a third of the documents are held out."""
    documents = _table(spark, root, "documents")
    labels = _table(spark, root, "labels").where(fold(3) != 1).select("doc_id", F.col("quality").alias("label"))
    scores = quality.with_quality(documents.select("doc_id", "text"), quality.fit(documents, labels))
    return scores.select("doc_id", (fold(3) == 1).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def near_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document with the group of near duplicates that it belongs to."""
    return ngram_join.ngram_components(_table(spark, root, "documents"))


def phrase_runs(documents: DataFrame) -> DataFrame:
    """Per document: how many runs of a repeated phrase it has, the one with most repetitions, and digests of all runs and of the text without them."""
    more = lambda a, b: a["length"] * b["period"] - b["length"] * a["period"]
    order = lambda a, b: F.when(more(a, b) != 0, -F.signum(more(a, b))).when(a["start"] != b["start"], F.signum(a["start"] - b["start"])).otherwise(F.signum(a["period"] - b["period"])).cast("int")
    line = lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")), F.lit("\n"))
    found = periodic_runs.periodic_runs(documents).withColumn("top", F.get(F.array_sort("runs", order), 0))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period", F.floor(1000 * F.col("top.length") / F.col("top.period")).cast("long").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )


def conversation_openings(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Every distinct opening of the conversations, and what storing it once saves."""
    return turn_trie.prefix_trie(turns, conversations)


def documents_without_shared_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how much of it stands elsewhere too, and a digest of the rest."""
    found = shared_passages.without_shared_passages(_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
