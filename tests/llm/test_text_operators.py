"""The text operators against brute-force versions, over small rows made up for these tests.

The rows hold NULLs, empty and blank texts, repeated rows, one very long text and columns whose
names the operators use themselves. Credentials and licence notices in them are invented.
"""

import math
import random
import re
import time
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from spokes.llm import decontaminate, fingerprints, language, license_scan, line_dedup, lm_score, mixing, ngram_join, quality, secret_scan, shared

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality_score double, lines_removed string, copy_number int, id string"
SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu".split()


def prose(rng, words):
    """Made-up words in sentences and lines."""
    out = []
    for i in range(words):
        word = "".join(rng.choice(SYLLABLES) for _ in range(rng.choice((1, 2, 2, 3))))
        out.append(word.capitalize() if i % 9 == 0 else word + "." * (i % 9 == 8))
    return " ".join(out).replace(". ", ".\n", words // 30)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    base = [prose(rng, n) for n in (3, 5, 12, 40, 90, 200, 60, 75)]
    words = base[4].split(" ")
    near = [" ".join(words[:i] + ["changed"] + words[i + 1 :]) for i in (3, 30, 70)]
    return [*base, base[3], *near, base[5] + "\n" + base[6], None, "", " \n ", "Élan É x", prose(rng, 20_000), "x " * 50]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", "a" if i % 3 else None, len(t or ""), 0.5, "x", 1, "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[2], None, "b", 1, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def groups(sets, order):
    """The smallest item, by ``order``, that links lead to from each."""
    label = list(range(len(sets)))
    for i, j in combinations(range(len(sets)), 2):
        shared = len(sets[i] & sets[j])
        if shared and 100 * shared >= 75 * len(sets[i] | sets[j]):
            a, b = label[i], label[j]
            label = [a if x == b else x for x in label]
    return [min((order[j] for j in range(len(sets)) if label[j] == label[i])) for i in range(len(sets))]


def test_ngram_groups_equal_all_pairs(docs):
    rows = docs.select("doc_id", "text").collect()
    sets = [shingles(r.text) for r in rows]
    far = 1 << 60
    want = groups(sets, [far if r.doc_id is None else r.doc_id for r in rows])
    got = ngram_join.ngram_components(docs).collect()
    key = lambda r: tuple(-1 if v is None else v for v in r)
    assert sorted(map(key, got)) == sorted(key((r.doc_id, len(s), None if c == far else c)) for r, s, c in zip(rows, sets, want))


def without_earlier_match(lines):
    """Indexes of the lines whose words have less than 75 % in common with every earlier line's; blank lines count."""
    sets = [set(line.lower().split()) for line in lines]
    return [i for i, s in enumerate(sets) if not any(s and 100 * len(s & t) >= 75 * len(s | t) for t in sets[:i])]


def test_repeated_lines_equal_all_pairs(docs):
    rows = [r for r in docs.select("doc_id", "text").distinct().collect() if r.text is not None]
    lines = sorted((r.doc_id is None, r.doc_id or 0, i, line) for r in rows for i, line in enumerate(r.text.split("\n")))
    kept = {lines[i][:3] for i in without_earlier_match([x[3] for x in lines])}
    assert len(kept) < len(lines)
    out = line_dedup.without_repeated_lines(docs)
    assert out.columns == [c for c in docs.columns if c != "lines_removed"] + ["lines_removed"]
    texts = {(r.doc_id, r.text) for r in out.collect()}
    want = {(r.doc_id, "\n".join(x for i, x in enumerate(r.text.split("\n")) if (r.doc_id is None, r.doc_id or 0, i) in kept)) for r in rows}
    assert texts == want | {(r.doc_id, None) for r in docs.where("text IS NULL").collect()}


def test_lines_without_an_earlier_match_stay(spark):
    rng = random.Random(6)
    words = [f"w{i}" for i in range(48)]
    lines = [" ".join(words[i : i + 40]) for i in (0, 8, 4)]  # the third matches both others, which don't match
    for _ in range(60):
        copy = [f"v{i}" for i in range(60)]
        for i in rng.sample(range(60), rng.choice((0, 1, 2, 3, 6, 9))):
            copy[i] = f"x{rng.random()}"
        lines.append(" ".join(copy[: rng.choice((44, 50, 60))]))
    for _ in range(400):  # short lines of few words, with every size and overlap near the threshold
        lines.append(" ".join(rng.choice("abcdefghij") for _ in range(rng.randint(1, 14))))
    kept = without_earlier_match(lines)
    assert kept[:2] == [0, 1] and 2 not in kept
    out = line_dedup.without_repeated_lines(spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")).collect()
    assert sorted(r.doc_id for r in out if not r.lines_removed) == kept


def test_few_lines_are_compared(spark):
    rng = random.Random(9)
    words = [f"w{i}" for i in range(3000)]
    lines = [" ".join(rng.sample(words, 90)) for _ in range(400)]  # share some words by chance
    lines += [" ".join(["new" + str(i), *lines[0].split()[1:]]) for i in range(40)]  # match the first line and each other
    docs = spark.createDataFrame(list(enumerate(lines)), "doc_id long, text string")
    found = shared.written(line_dedup.distinct_lines(line_dedup.lines_of(docs), line_dedup.frequency_levels(docs)), "lines")
    none = found.where("false").select("id")
    assert line_dedup.candidates(found, none, 75).count() == 41 * 40 // 2  # those that match, and none that only share words
    copies = line_dedup.later_matches(line_dedup.copies_of_one_line(found), found, 75)
    assert line_dedup.candidates(found, copies, 75).count() <= 40  # few copies are left to compare with all others


def test_fingerprints_recover_the_difference(spark):
    rng = random.Random(1)
    rows = []
    for size, changed in ((0, 0), (1, 0), (1, 1), (6, 2), (40, 3), (40, 40), (300, 120)):
        a = [f"paragraph {rng.random()}" for _ in range(size)]
        rows.append(("\n".join(a), "\n".join(a[changed:] + [f"other {rng.random()}" for _ in range(changed)]), changed, size))
    df = spark.createDataFrame(rows, "a string, b string, changed int, size int").select("changed", "size", fingerprints.digests(F.col("a")).alias("a"), fingerprints.digests(F.col("b")).alias("b"))
    df = df.withColumns({"ca": fingerprints.sketch(F.col("a")), "cb": fingerprints.sketch(F.col("b"))})
    for r in df.select("changed", "size", fingerprints.likeness(F.col("a"), F.col("b"), F.col("ca"), F.col("cb")).alias("like"), (F.col("ca") == F.col("cb")).alias("same")).collect():
        assert r.like == pytest.approx(1.0 if not r.size else (r.size - r.changed) / (r.size + r.changed))
        assert r.same == (r.changed == 0)


def test_sentences_count_wherever_their_line_stands(spark):
    head, body = "Title\n\n", [f"Sentence {i} of one long line." for i in range(30)]
    a, b = head + " ".join(body), head + " ".join(body[:20] + ["Another end."])
    row = spark.createDataFrame([(a, b)], "a string, b string").select(fingerprints.digests(F.col("a")).alias("a"), fingerprints.digests(F.col("b")).alias("b")).first()
    assert len(row.a) == 31 and len(set(row.a) & set(row.b)) == 21


def test_next_document_in_descending_order(docs, empty):
    rows = fingerprints.with_next(docs).where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).collect()
    by_id = {r.doc_id: r for r in rows}
    assert all(by_id[i].next_text == by_id[i - 1].text for i in by_id if i not in (0, 3))
    assert fingerprints.with_next(docs).count() == docs.count() and fingerprints.with_next(empty).count() == 0


def test_base_score_and_language_model(docs):
    learn = F.col("doc_id") % 3 != 1
    rows = docs.collect()
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", lowered(r.text)) + ["\n"] for r in rows]
    count = Counter(t for r, ts in zip(rows, tokens) if r.doc_id is not None and r.doc_id % 3 != 1 for t in ts)
    total = sum(count.values())
    want = sorted((len(ts), sum(count[t] > 0 for t in ts), round(sum(math.log10((count[t] + 0.5) / (total + 0.5 * (len(count) + 1))) for t in ts), 3)) for ts in tokens)
    got = lm_score.scored(docs, learn).collect()
    assert sorted((r.n_tokens, r.n_known, round(r.base_score, 3)) for r in got) == want
    assert all(r.score < 0 for r in got) and {r.train_tokens for r in got} == {total}


def test_rare_contexts_count_in_full(docs):
    scores = [sorted(r.score for r in lm_score.scored(docs, F.col("doc_id") % 3 != 1, states).collect()) for states in (30, lm_score.STATES)]
    assert scores[0] == pytest.approx(scores[1], rel=1e-5)


def test_automaton_probabilities_add_up():
    model = lm_score.build_automaton(*map(np.array, zip((0, 0, 97, 5), (0, 0, 98, 3), (1, 97, 98, 2), (1, 98, 97, 1))))
    assert np.allclose((10.0 ** model.weight).sum(axis=1), 1, atol=1e-4)


def test_known_secrets_equal_a_plain_search(spark):
    texts = ['é password = "hunter22" token: abc', "AKIA" + "Q7" * 9 + " AKIASHORT", "0123456789abcdef" * 2, "SECRET:=x API_KEY='abcdefgh' apikey:password=zzzzzz", None, "", "id zX9kQ2vLw8RtY4uB7nMa1 ok"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    samples = spark.createDataFrame([("".join(random.Random(i).choices(secret_scan.ALPHABET, k=24)), True) for i in range(80)] + [("configuration_manager_service", False), ("internationalization", False), ("responsibilities", False)] * 30, "value string, random boolean")
    ratios = secret_scan.train(samples)
    rows = sorted(secret_scan.secrets(df, ratios).select("doc_id", secret_scan.span_list(F.col("base")).alias("base"), secret_scan.span_list(F.col("spans")).alias("spans")).collect())
    assign = re.compile(secret_scan.ASSIGN.replace("(?i:", "(?ai:"))
    for text, row in zip(texts, rows):
        spans = [(m.start(), 0, "assign", m.end()) for m in assign.finditer(text or "") if len(m[2]) >= 6]
        spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text or "") if len(m[0]) >= 20]
        spans += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text or "") if len(m[0]) >= 24]
        assert row.base == ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(spans))
    assert rows[-1].spans == "random:3:24"
    held = spark.createDataFrame([("".join(random.Random(-i).choices(secret_scan.ALPHABET, k=24)), 1) for i in range(1, 41)] + [("administration_service", 0), ("configurations_manager", 0)], "value string, label int")
    assert held.where((secret_scan.randomness(F.col("value"), ratios) > secret_scan.MARGIN) == (F.col("label") == 1)).count() >= 40


def test_random_strings_after_separators(spark):
    # The keys are made up for this test.
    key, slashed = "zX9kQ2vLw8RtY4uB7nMa1Gc5", "zX9kQ2vLw8R/tY4uB7nMa1Gc5"
    before = ["app.auth=", "client.id=", "sk.", "https://hooks.slack.com/services/T0AB/B0CD/", "administration.configuration_manager_service=", "auth:"]
    texts = [b + k for b in before for k in (key, slashed)]
    df = spark.createDataFrame([*enumerate(texts), (99, "www.administration.com/configuration/internationalization=responsibilities")], "doc_id long, text string")
    samples = spark.createDataFrame([("".join(random.Random(i).choices(secret_scan.ALPHABET, k=24)), True) for i in range(80)] + [("configuration_manager_service", False), ("internationalization", False), ("responsibilities", False), ("administration", False)] * 30, "value string, random boolean")
    spans = {r.doc_id: [(x.start, x.end) for x in r.spans] for r in secret_scan.secrets(df, secret_scan.train(samples)).collect()}
    assert spans.pop(99) == []
    for i, text in enumerate(texts):
        assert any(a <= len(before[i // 2]) and b == len(text) for a, b in spans[i]), text


def test_licence_places(spark):
    texts = ["Released under the MIT License. mit\nlicense", "MIT-licenses", "GNU General  Public License, version 3", "Licensed under CC BY-NC 4.0.", None, "", "the license"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(m.label, m.named, sorted(m.starts)) for m in r.matches] for r in license_scan.licenses(df).collect()}
    assert got == {0: [("mit", True, [3, 5])], 1: [], 2: [("gpl", True, [1])], 3: [("cc-by-nc", False, [2])], 4: [], 5: [], 6: []}


def test_reworded_questions_are_leaks(spark):
    question = "a train leaves Boston at 60 km per hour and a second train leaves Boston at 90 km per hour when do they meet"
    swapped = question.replace("Boston", "Dallas").replace("60", "45").replace("90", "70")
    clash = question.replace("Boston", "Dallas", 1)
    plain = prose(random.Random(8), 60)
    docs = spark.createDataFrame([(1, f"{plain} so {question}."), (2, f"{plain} so {swapped}."), (3, f"{plain} so {clash}."), (4, plain), (5, None), (6, ""), (7, question.upper())], "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame([(9, question), (10, None), (11, "")], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found if r.doc_id != 3} == {(1, 9, False), (2, 9, True), (7, 9, False)}
    assert all(r.reworded for r in found if r.doc_id == 3)


def test_a_changed_name_does_not_hide_a_copy(spark):
    question = "a train leaves Boston at 60 km per hour and a second train leaves Boston at 90 km per hour when do they meet"
    copy = question.replace("Boston", "Dallas", 1)
    mixed = question.replace("Boston", "Dallas", 1).replace("Boston", "Austin").replace("90", "70")
    docs = spark.createDataFrame([(1, f"So {copy}."), (2, f"So {mixed}.")], "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame([(9, question)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.reworded) for r in found] == [(1, 9, True)]


def test_short_and_numeric_questions_are_leaks(spark):
    items = {1: "who painted the night watch", 2: "12 + 30 = 42, 42 + 17 = 59, 59 + 8 = 67, 67 + 5 = 72", 3: "add 7 and 8", 4: "days of rain fall here in one wet April"}
    plain = prose(random.Random(9), 60)
    texts = [*(f"{plain} so {t}. {plain}" for t in items.values()), f"{plain} 12 + 30 = 43, 43 + 17 = 60, 60 + 8 = 68, 68 + 5 = 73", f"{plain} add 7 and 9", plain, f"{plain} 5 {items[4]}"]
    docs = spark.createDataFrame(list(enumerate(texts, 1)), "doc_id long, text string")
    found = decontaminate.leaks(docs, spark.createDataFrame(list(items.items()), "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id, r.reworded) for r in found} == {(i, i, False) for i in items} | {(8, 4, False)}


def test_mix_meets_targets(spark, empty):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 > 0, F.lit("big")).otherwise(F.lit("small")).alias("source"))
    counts = {r.source: r["count"] for r in mixing.mixed(docs, {"big": 1, "small": 1}).groupBy("source").count().collect()}
    assert all(abs(n - 3000) < 250 for n in counts.values()) and len(counts) == 2
    assert mixing.mixed(docs, {"small": 1}).where("source = 'big'").count() == 0
    draws = [r[0] for r in spark.range(20000).select(mixing.poisson_count(F.lit(20.0), F.col("id"))).collect()]
    assert abs(np.mean(draws) - 20) < 0.2 and abs(np.var(draws) - 20) < 1
    assert mixing.mixed(empty).count() == 0


def test_quality_on_held_out_texts(spark):
    rng = random.Random(2)
    rows = [(i, prose(rng, 60) if i % 2 else " | ".join(prose(rng, 2).upper() + "!!" for _ in range(30)), i % 2) for i in range(200)]
    df = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, label int")
    space = quality.fit(df, df.where("doc_id < 120").select("doc_id", "label"))
    got = {r.doc_id: r.quality_score for r in quality.with_quality(df, space).collect()}
    assert all((got[i] >= 0.5) == bool(y) for i, _, y in rows) and 0 <= got[900] == got[901] <= 1


def test_language_evidence(spark):
    train = spark.createDataFrame([("the cat and the dog with that hat " * 9, "en"), ("der hund und die katze mit dem hut " * 9, "de"), (None, "en"), ("x", None)], "text string, lang string")
    page = lambda lang, text: f"<html lang='{lang}'><script>var die = 1</script><p>{text}</p></html>"
    pages = [(1, "http://a.de/x", page("de", "und die katze")), (2, "http://a.de/y", page("en", "der hund und die katze mit dem hut " * 5)), (3, "http://b.com/", page("en", "the dog and that cat")), (4, None, None), (5, "", "")]
    got = {r.page_id: r for r in language.page_languages(spark.createDataFrame(pages, "page_id long, url string, html string"), train).collect()}
    assert [got[i].lang for i in (1, 2, 3)] == ["de", "de", "en"] and len(got) == 5
    assert all(0.5 <= r.probability <= 1 for r in got.values())


def test_operators_take_empty_tables(spark, empty):
    assert ngram_join.ngram_components(empty).count() == line_dedup.without_repeated_lines(empty).count() == 0
    assert lm_score.scored(empty, F.lit(True)).count() == license_scan.licenses(empty).count() == 0
    assert decontaminate.leaks(empty, spark.createDataFrame([], "item_id long, text string")).count() == 0
    labels = spark.createDataFrame([], "doc_id long, label int")
    assert quality.with_quality(empty, quality.fit(empty, labels)).count() == 0
    assert secret_scan.secrets(empty, secret_scan.train(secret_scan.labelled_samples(empty))).count() == 0


def test_pipeline_keeps_columns(spark, docs, tmp_path, texts):
    docs = docs.select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(8)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, texts[6])], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == before.columns, name
    kept = {r.doc_id for r in docs.collect()}
    assert 5 in kept and 6 not in kept and 10 not in kept
    assert corpus_pipeline.run(spark, str(tmp_path)).count() > 0


def test_a_score_does_not_depend_on_other_rows(spark):
    rng = random.Random(8)
    rows = [(i, prose(rng, rng.choice((1, 4, 60))) if i % 2 else "$$ CLICK !! " * rng.randint(1, 9)) for i in range(300)]
    docs = spark.createDataFrame([*rows, (1, "another text of this id")], "doc_id long, text string")
    space = quality.fit(docs, docs.selectExpr("doc_id", "doc_id % 2 AS label").where("doc_id < 200"))
    assert len(space.labels) == 200
    scores = lambda df: {(r.doc_id, r.text): r.quality_score for r in quality.with_quality(df, space).collect()}
    among, moved, alone = scores(docs), scores(docs.repartition(7)), scores(docs.where("doc_id = 3"))
    assert moved == pytest.approx(among, abs=1e-4) and alone == pytest.approx({k: v for k, v in among.items() if k[0] == 3}, abs=1e-4)


def test_very_short_items_are_leaks_only_by_themselves(spark):
    docs = spark.createDataFrame([(1, "yes, we said so"), (2, "Yes!"), (3, "the answer is yes")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "Yes")], "item_id long, text string")
    assert [(r.doc_id, r.item_id) for r in decontaminate.leaks(docs, items).collect()] == [(2, 7)]


def test_columns_named_like_helpers_are_kept(spark):
    docs = spark.createDataFrame([(1, "same line here\nown words", "a"), (2, "same line here", "b")], "doc_id long, text string, source string").selectExpr("*", "7 AS rate", "8 AS gone_lines")
    assert {(r.text, r.gone_lines) for r in line_dedup.without_repeated_lines(docs).collect()} == {("same line here\nown words", 8), ("", 8)}
    many = mixing.mixed(docs, {"a": 1.0}, size=2000)
    assert {r.rate for r in many.select("rate").distinct().collect()} == {7} and many.select("copy_number").distinct().count() == many.count() > 3500


def test_written_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    files = lambda: {f for i in range(disk.getAllFiles().size()) if (f := disk.getAllFiles().apply(i).getName()).startswith("shuffle")}
    before = files()
    shared.written(spark.range(1000).groupBy(F.col("id") % 7).count(), "counts")
    deadline = time.monotonic() + 20  # they are removed in the background
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.2)
    assert not files() - before
