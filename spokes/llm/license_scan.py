"""Finds licence notices in text with a positional index of rare words.

Each file's licence words are indexed by position. A notice is looked up by its rarest word;
the positions of its other words, shifted by their place in the notice, are intersected with
that. A place counts when the notice's key phrase stands there in full; the score is the share
of the notice's words, weighted by rarity, that stand where the notice has them.
"""

from __future__ import annotations

import math
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spokes.llm.shared import ascii_lower

SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


class Notice(NamedTuple):
    """A licence's usual notice, and the phrase in it that must be present."""

    label: str
    phrase: str
    notice: str


# Phrases that name a licence outright.
NAMED = (
    Notice("mit", "mit license", "released under the mit license"),
    Notice("apache", "apache license", "licensed under the apache license version 2 0"),
    Notice("gpl", "general public license", "licensed under the gnu general public license version 3"),
)
# Notices that imply one.
IMPLIED = (
    Notice("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    Notice("mit", "permission is hereby granted free of charge", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
)


def words_of(text: Column) -> Column:
    """Words of letters, digits and non-ASCII characters, A-Z lower-cased."""
    return F.filter(F.split(ascii_lower(text), SEPARATORS), lambda w: w != "")


def inverse_frequency(documents: DataFrame, notices: tuple[Notice, ...]) -> dict[str, float]:
    """The rarity of every notice word: log of all documents over those that have the word."""
    vocabulary = sorted({w for n in notices for w in n.notice.split()})
    own = F.array_intersect(words_of(F.col("text")), F.array(*map(F.lit, vocabulary)))
    held = {r["word"]: r["count"] for r in documents.select(F.explode(own).alias("word")).groupBy("word").count().collect()}
    total = documents.count()
    return {w: math.log((total + 1) / (held.get(w, 0) + 0.5)) for w in vocabulary}


def _places(postings: str, notice: Notice, rarity: dict[str, float]) -> Column:
    """Where the key phrase starts: shifted positions of its words, intersected from the rarest word on."""

    def starts(place: int, word: str) -> Column:
        return F.transform(F.filter(postings, lambda p: p["word"] == word), lambda p: p["at"] - place)

    parts = sorted(enumerate(notice.phrase.split()), key=lambda p: -rarity[p[1]])
    return reduce(F.array_intersect, [starts(i, word) for i, word in parts])


def _score(postings: str, places: Column, notice: Notice, rarity: dict[str, float]) -> Column:
    """The best place's share of the notice's words, weighted by rarity; 0 without a place."""
    words, phrase = notice.notice.split(), notice.phrase.split()
    lead = next(i for i in range(len(words)) if words[i : i + len(phrase)] == phrase)
    total = sum(rarity[w] for w in words)

    def share(place: Column, i: int, word: str) -> Column:
        stands = F.exists(postings, lambda p: (p["at"] == place + (i - lead)) & (p["word"] == word))
        return F.when(stands, rarity[word] / total).otherwise(0.0)

    def at(place: Column) -> Column:
        return sum((share(place, i, word) for i, word in enumerate(words)), F.lit(0.0))

    return F.coalesce(F.array_max(F.transform(places, at)), F.lit(0.0))


def licenses(documents: DataFrame, named: tuple[Notice, ...] = NAMED, implied: tuple[Notice, ...] = IMPLIED) -> DataFrame:
    """(doc_id, n_words, matches) per document.

    ``matches`` has label, named, starts (word positions from 0) and score for each notice that
    the whole text holds. NULL and empty texts have no words and no matches; repeated rows each
    get a row; other columns are ignored.
    """
    notices = named + implied
    rarity = inverse_frequency(documents, notices)
    vocabulary = F.array(*map(F.lit, sorted(rarity)))
    # A text without the rarest word of any key phrase can't hold one, so its words needn't be indexed.
    anchors = {max(n.phrase.split(), key=rarity.get) for n in notices}
    text = F.coalesce("text", F.lit(""))
    positions = F.transform(words_of(text), lambda w, i: F.struct(w.alias("word"), i.alias("at")))
    postings = F.filter(positions, lambda p: F.array_contains(vocabulary, p["word"]))
    may_match = text.rlike("(?i)(" + "|".join(sorted(anchors)) + ")")
    indexed = documents.select("doc_id", F.regexp_count(text, F.lit(WORD)).cast("long").alias("n_words"), F.when(may_match, postings).alias("postings"))
    found = []
    for n in notices:
        places = _places("postings", n, rarity)
        found.append(F.struct(F.lit(n.label).alias("label"), F.lit(n in named).alias("named"), places.alias("starts"), _score("postings", places, n, rarity).alias("score")))
    matches = F.filter(F.array(*found), lambda m: F.size(m["starts"]) > 0)
    return indexed.select("doc_id", "n_words", F.when(F.col("postings").isNotNull(), matches).otherwise(F.slice(F.array(*found), 1, 0)).alias("matches"))
