"""Shared passages against a plain count of all strings. All texts are made up for the test."""

import random
from collections import Counter

import pytest

from spokes.llm import shared_passages
from spokes.llm.shared_passages import SIZE, without_shared_passages


def plain_result(texts):
    strings = Counter(text[i : i + SIZE] for text in texts for i in range(len(text) - SIZE + 1))
    out = []
    for text in texts:
        gone = set()
        for i in range(len(text) - SIZE + 1):
            if strings[text[i : i + SIZE]] > 1:
                gone.update(range(i, i + SIZE))
        spans = [(i, next(j for j in range(i, len(text) + 1) if j not in gone)) for i in sorted(gone) if i - 1 not in gone]
        out.append((len(text), spans, bytes(b for i, b in enumerate(text) if i not in gone)))
    return out


def made_up_texts():
    rng = random.Random(9)
    prose = lambda n: "".join(rng.choice("abcdefgh é\n") for _ in range(n))
    passages = [prose(n) for n in (399, 400, 401, 450, 700)]
    texts = [prose(rng.randint(0, 300)) + rng.choice(passages)[rng.choice([0, 0, 3]) :] + prose(rng.randint(0, 300)) for _ in range(40)]
    twice = prose(500)
    return texts + [None, "", "short", "z" * 2000, "ab" * 900, twice + "-" + twice, texts[0], texts[0], prose(399), passages[4][:-1] + "!"]


@pytest.mark.parametrize("large", [shared_passages.LARGE, 2])  # with 2, most collections are counted by digest
def test_removed_bytes_equal_a_plain_count(spark, monkeypatch, large):
    monkeypatch.setattr(shared_passages, "LARGE", large)
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").selectExpr("*", "'clash' AS spans", "1 AS key")
    found = {r["doc_id"]: r for r in without_shared_passages(docs).collect()}
    for i, (size, spans, kept) in enumerate(plain_result([(t or "").encode() for t in texts])):
        assert (found[i]["n_bytes"], [tuple(s) for s in found[i]["spans"]], bytes(found[i]["kept"])) == (size, spans, kept), i


def test_long_texts_come_in_pieces_and_repeated_rows_share_passages(spark, monkeypatch):
    text = "".join(random.Random(2).choices("abcdefghijklmnop", k=1_300_000))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text[1_045_000:1_052_000]), (2, text[20_000:20_399])], "doc_id int, text string")
    assert sorted(len(r["kept"]) for r in without_shared_passages(docs).collect()) == [0, 0, 0, 399]
    assert without_shared_passages(docs.limit(0)).count() == 0
