"""Repeated phrases against a plain search for every period."""

import random

from pyspark.sql import functions as F

from spokes.llm import queries
from spokes.llm.periodic_runs import MIN_TURNS, MIN_WORDS, periodic_runs


def plain_runs(words):
    found = []
    for period in range(1, len(words) // MIN_TURNS + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(MIN_WORDS, MIN_TURNS * period) and not any(r[:2] == (start, length) for r in found):
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts():
    """Texts with phrases repeated at random, and odd ones."""
    rng = random.Random(3)
    texts = []
    for _ in range(150):
        words = []
        while len(words) < rng.choice([5, 40, 200]):
            phrase = [rng.choice("a b C c é the of".split()) for _ in range(rng.randint(1, 12))]
            words += (phrase * rng.randint(1, 12))[: rng.randint(1, 80)]
        texts.append(rng.choice([" ", "  ", "\n", "\t "]).join(words))
    return texts + [None, "", " \n ", "a " * 5000, "a " * 23, "a " * 24, "A a " * 12, texts[0]]


def test_runs_and_collapsed_texts_equal_a_plain_search(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").withColumn("runs", F.lit("clash"))
    found = {r["doc_id"]: r for r in periodic_runs(docs).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = plain_runs(words)
        gone = {w for start, length, period in runs for w in range(start + period, start + length)}
        assert [tuple(r) for r in found[i]["runs"]] == runs
        assert found[i]["collapsed"] == " ".join(w for j, w in enumerate(words) if j not in gone)
        assert found[i]["n_words"] == len(words)


def test_the_report_names_the_run_with_most_repetitions(spark):
    text = "x " * 30 + "one two three " * 20 + "y " * 30
    docs = spark.createDataFrame([(1, text), (None, None)], "doc_id long, text string")
    first, empty = queries.phrase_runs(docs).orderBy(F.desc("doc_id")).collect()
    assert (first["n_runs"], first["start"], first["length"], first["period"], first["exponent_milli"]) == (3, 0, 30, 1, 30000)
    assert (empty["n_runs"], empty["start"], empty["exponent_milli"]) == (0, None, None)
    assert periodic_runs(docs.limit(0)).count() == 0
