"""Names a web page's language from several kinds of evidence, combined by Bayes' rule.

The text's likelihood comes from byte-trigram models, one per language, trained on labelled
documents. The language that the markup declares is a second observation of known
reliability. The prior is a host's own mix of languages, smoothed towards that of its address
suffix, which is smoothed towards the mix of all pages; all three are grouped aggregations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm import arrow_text as at
from spokes.llm.shared import written

FEATURES = 1 << 14
DECLARED_RIGHT = 0.9  # how often markup declares the true language
HOST_WEIGHT = 20.0  # pages of prior belief that a host inherits from its suffix, and a suffix from all
TEXT_TEMPER = 0.05  # neighbouring trigrams repeat each other's evidence, so each counts for less than one

MARKUP = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&[a-z#0-9]+;"


def trigrams(data: np.ndarray) -> np.ndarray:
    """A feature number for every three bytes in a row, A-Z lower-cased."""
    low = at.LOWER[data].astype(np.uint32)
    return (((low[:-2] * 961 + low[1:-1]) * 961 + low[2:]) * np.uint32(2654435761) >> np.uint32(18)).astype(np.int64)


def _per_row(column: pa.Array, table: np.ndarray) -> Iterator[np.ndarray]:
    """For every text the sum of its trigrams' rows in ``table``."""
    for _, data, offsets in at.slices(column):
        features = trigrams(data) if len(data) > 2 else np.zeros(0, np.int64)
        ends = np.maximum(offsets[1:] - 2, offsets[:-1])
        sums = np.zeros((len(ends), table.shape[1]))
        for i in range(table.shape[1]):
            total = np.concatenate([[0.0], np.cumsum(table[features, i]), [0.0, 0.0]])
            sums[:, i] = total[ends] - total[np.minimum(offsets[:-1], ends)]
        yield sums


def train(documents: DataFrame) -> tuple[list[str], np.ndarray]:
    """(languages, log-probability of each trigram feature in each) from ``documents`` (text, lang).

    The model's size depends on the number of languages only. Rows without lang or text teach nothing.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(1).to_pylist(), dtype=object)
            for lang in set(langs):
                counts = held.setdefault(lang, np.zeros(FEATURES, np.int64))
                for _, data, _ in at.slices(batch.column(0).filter(pa.array(langs == lang))):
                    if len(data) > 2:
                        counts += np.bincount(trigrams(data), minlength=FEATURES)
        for lang, counts in held.items():
            seen = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(seen), pa.string()), "feature": seen, "n": counts[seen]})

    counted = documents.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang").mapInArrow(count, "lang string, feature long, n long").groupBy("lang", "feature").agg(F.sum("n").alias("n")).toArrow()
    languages = sorted(set(counted["lang"].to_pylist()))
    counts = np.full((FEATURES, len(languages)), 0.5)
    np.add.at(counts, (counted["feature"].to_numpy(), np.searchsorted(languages, counted["lang"].to_pylist()).astype(np.int64)), counted["n"].to_numpy())
    return languages, np.log(counts / counts.sum(axis=0)) if languages else counts


def evidence(pages: DataFrame, languages: list[str], model: np.ndarray) -> DataFrame:
    """(page_id, host, suffix, declared, likelihood): what each page's text, markup and address say."""
    table = pages.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = np.concatenate([np.zeros((0, len(languages))), *_per_row(batch.column(4), table.value)]) * TEXT_TEMPER
            flat = pa.ListArray.from_arrays(pa.array(np.arange(len(sums) + 1, dtype=np.int32) * len(languages)), pa.array(sums.ravel()))
            yield pa.record_batch([*batch.columns[:4], flat], names=["page_id", "host", "suffix", "declared", "likelihood"])

    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/@?#]*@)?(?:www\.)?([^/:?#]+)", 1))
    declared = F.lower(F.regexp_extract(F.coalesce("html", F.lit("")), r"""(?i)<html\b[^>]*\blang\s*=\s*["']?([a-z]{2,3})""", 1))
    text = F.regexp_replace(F.coalesce("html", F.lit("")), MARKUP, " ")
    rows = pages.select(F.col("page_id").cast("long"), host.alias("host"), F.regexp_extract(host, r"([^.]+)$", 1).alias("suffix"), declared.alias("declared"), text.alias("text"))
    return rows.mapInArrow(score, "page_id long, host string, suffix string, declared string, likelihood array<double>")


def _posterior(scores: Column) -> Column:
    """Probabilities from log scores."""
    top = F.array_max(scores)
    raised = F.transform(scores, lambda x: F.exp(x - top))
    return F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))


def _mix(rows: DataFrame, by: list[str], n: int) -> DataFrame:
    """The summed probabilities of each language by group, as an array ``mix``."""
    return rows.groupBy(*by).agg(F.array(*[F.sum(F.col("own")[i]) for i in range(n)]).alias("mix"))


def _smoothed(mix: Column, parent: Column) -> Column:
    total = F.aggregate(mix, F.lit(0.0), lambda a, b: a + b)
    return F.zip_with(mix, parent, lambda own, above: (own + HOST_WEIGHT * above) / (total + HOST_WEIGHT))


def page_languages(pages: DataFrame, documents: DataFrame) -> DataFrame:
    """(page_id, lang, probability, text_lang, declared, host) for every row of ``pages`` (page_id, url, html).

    ``documents`` (text, lang) train the text models. A page without text, markup language or
    address goes by the evidence that is left; with none at all it gets the overall prior. Without
    labelled documents lang is NULL. Repeated rows each get a row; other columns are ignored.
    """
    languages, model = train(documents)
    n = len(languages)
    if not n:
        return pages.select(F.col("page_id").cast("long"), *[F.lit(None).cast(t).alias(c) for c, t in (("lang", "string"), ("probability", "double"), ("text_lang", "string"), ("declared", "string"), ("host", "string"))])
    names = F.array(*map(F.lit, languages))
    said = F.transform(names, lambda x: F.when(~F.array_contains(names, F.col("declared")), 0.0).when(x == F.col("declared"), float(np.log(DECLARED_RIGHT))).otherwise(float(np.log((1 - DECLARED_RIGHT) / max(1, n - 1)))))
    seen = written(evidence(pages, languages, model).withColumn("observed", F.zip_with("likelihood", said, lambda a, b: a + b)), "pages").withColumn("own", _posterior(F.col("observed")))

    hosts = written(_mix(seen, ["host", "suffix"], n), "hosts")
    suffixes = hosts.groupBy("suffix").agg(F.array(*[F.sum(F.col("mix")[i]) for i in range(n)]).alias("suffix_mix"))
    everything = hosts.agg(*[F.sum(F.col("mix")[i]) for i in range(n)]).first()
    total = sum(x or 0.0 for x in everything)
    overall = F.array(*[F.lit(((x or 0.0) + 1) / (total + n)) for x in everything])
    priors = written(hosts.join(suffixes, "suffix").select("host", _smoothed(F.col("mix"), _smoothed(F.col("suffix_mix"), overall)).alias("prior")), "priors")

    fused = _posterior(F.zip_with("observed", "prior", lambda a, b: a + F.log(b)))
    best = lambda scores: F.get(names, F.array_position(scores, F.array_max(scores)).cast("int") - 1)
    return (
        seen.join(priors, "host").withColumn("fused", fused)
        .select("page_id", best(F.col("fused")).alias("lang"), F.array_max("fused").alias("probability"), best(F.col("likelihood")).alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared"), "host")
    )
