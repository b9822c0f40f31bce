"""Judges text quality by its nearest labelled neighbours in a latent-semantic space.

A text is its byte trigrams and word habits, weighted by rarity over the whole corpus and
projected on the leading singular vectors of a bounded labelled sample. The sample's vectors
are broadcast; every document's cosines with all of them are one blocked matrix product, and
the nearest labels vote by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from spokes.llm import arrow_text as at
from spokes.llm.language import trigrams

FEATURES = 2048
HABITS = 16  # the last features describe how words are used, not which
DIMENSIONS = 48
SAMPLE = 6000  # labelled documents that are compared with
NEIGHBOURS = 15
BLOCK = 256
SHARPNESS = 4


class Space(NamedTuple):
    """What scoring needs: feature weights, the projection, and the labelled vectors."""

    rarity: np.ndarray
    axes: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """Feature counts of the texts, a matrix for every block of rows."""
    letters = FEATURES - HABITS
    for _, data, offsets in at.slices(column):
        gram = trigrams(data) % letters if len(data) > 2 else np.zeros(0, np.int64)
        ends = np.repeat(offsets[1:], np.diff(offsets))
        word, row, start, end = at.words(data, offsets, at.WHITESPACE)
        bounds = at.row_bounds(row, len(offsets) - 1)
        capital = (data[start] >= 65) & (data[start] <= 90) if len(start) else np.zeros(0, bool)
        last = data[end - 1] if len(end) else np.zeros(0, np.uint8)
        shouted = capital & (data[np.maximum(end - 2, start)] >= 65) & (data[np.maximum(end - 2, start)] <= 90) & (end - start > 2) if len(start) else capital
        same = np.zeros(len(word), bool)
        same[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
        habits = [same, capital, shouted, np.isin(last, np.frombuffer(b"#$%&*!|", np.uint8)), np.isin(last, np.frombuffer(b".,;:?", np.uint8)), end - start == 1, end - start > 12]
        for a in range(0, len(offsets) - 1, BLOCK):
            b = min(a + BLOCK, len(offsets) - 1)
            lo, hi = offsets[a], max(offsets[a], offsets[b] - 2)
            own = np.arange(lo, hi) + 2 < ends[lo:hi]  # a trigram ends in the text where it begins
            at_row = np.repeat(np.arange(b - a), np.diff(offsets[a : b + 1]))[: hi - lo]
            out = np.bincount(at_row[own] * FEATURES + gram[lo:hi][own], minlength=(b - a) * FEATURES).reshape(b - a, FEATURES).astype(np.float32)
            own = row[bounds[a] : bounds[b]] - a
            for i, habit in enumerate(habits):
                out[:, letters + i] = np.bincount(own, habit[bounds[a] : bounds[b]], minlength=b - a)
            yield out


def _weighted(counts: np.ndarray, rarity: np.ndarray) -> np.ndarray:
    """Unit vectors of damped counts times rarity; habits weigh by their share of the text."""
    size = np.maximum(counts[:, : FEATURES - HABITS].sum(axis=1, keepdims=True), 1)
    out = np.sqrt(counts / size) * rarity
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def document_rarity(documents: DataFrame) -> np.ndarray:
    """Each feature's weight, from the number of documents that have it over all ``documents``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, total = np.zeros(FEATURES, np.int64), 0
        for batch in batches:
            total += batch.num_rows
            for block in features(batch.column(0)):
                seen += np.count_nonzero(block, axis=0)
        yield pa.record_batch({"feature": np.arange(FEATURES + 1), "n": np.append(seen, total)})

    held = documents.select("text").mapInArrow(count, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(FEATURES + 1)
    counts[held["feature"].to_numpy()] = held["n"].to_numpy()
    weight = np.log((counts[-1] + 1) / (counts[:-1] + 1)) + 0.3
    weight[FEATURES - HABITS :] = 3.0
    return weight.astype(np.float32)


def fit(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Space:
    """The space of ``labels`` (doc_id, label 0 or 1), of which at most ``sample`` rows are used, chosen by hash."""
    chosen = labels.where("label IS NOT NULL AND doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = documents.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", F.col("label").cast("int").alias("label"))), "doc_id")
    texts = texts.groupBy("doc_id", "label").agg(F.min("text").alias("text"))  # one text per label, also where doc_ids repeat

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.tobytes() for block in features(batch.column(0)) for r in np.minimum(block, 65535).astype(np.uint16)]
            yield pa.record_batch({"doc_id": batch.column(2), "label": batch.column(1), "counts": pa.array(rows, pa.binary())})

    held = texts.select("text", "label", F.col("doc_id").cast("long").alias("doc_id")).mapInArrow(count, "doc_id long, label int, counts binary").toArrow().sort_by("doc_id")
    rarity = document_rarity(documents)
    counts = np.frombuffer(b"".join(held["counts"].to_pylist()), np.uint16).reshape(-1, FEATURES)
    vectors = _weighted(counts.astype(np.float32), rarity)
    # Leading right singular vectors by subspace iteration: only products with the sample's matrix are needed.
    axes = np.linalg.qr(np.random.default_rng(5).standard_normal((FEATURES, DIMENSIONS + 16)).astype(np.float32))[0]
    for _ in range(6):
        axes = np.linalg.qr(vectors.T @ (vectors @ axes))[0]
    small = np.linalg.svd(vectors @ axes, full_matrices=False)[2]
    axes = (axes @ small.T)[:, :DIMENSIONS]
    return Space(rarity, axes, _unit(vectors @ axes), held["label"].to_numpy().astype(np.float32))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def votes(block: np.ndarray, space: Space, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """The similarity-weighted share of label 1 among each row's nearest labelled vectors.

    The overall share of label 1 has a small vote of its own; it decides for an empty text.
    """
    overall = float(space.labels.mean()) if len(space.labels) else 0.5
    if not len(space.labels):
        return np.full(len(block), overall)
    cosines = _unit(_weighted(block, space.rarity) @ space.axes) @ space.vectors.T
    k = min(neighbours, cosines.shape[1])
    nearest = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0) ** SHARPNESS
    return ((weight * space.labels[nearest]).sum(axis=1) + 0.01 * overall) / (weight.sum(axis=1) + 0.01)


def with_quality(documents: DataFrame, space: Space) -> DataFrame:
    """Every row of ``documents`` with ``quality_score``, how likely label 1 is, from 0 to 1.

    Only ``text`` is looked at. A NULL or empty text gets the sample's overall share, and so
    does everything when there were no labels. A column of that name is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(space)
    documents = documents.drop("quality_score")
    text = documents.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [votes(block, shared.value) for block in features(batch.column(text))]
            scores = np.clip(np.concatenate([np.zeros(0), *parts]).astype(np.float64), 0, 1)
            yield batch.append_column("quality_score", pa.array(scores))

    return documents.mapInArrow(score, StructType([*documents.schema.fields, StructField("quality_score", DoubleType())]))
