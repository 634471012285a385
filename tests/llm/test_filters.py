"""Quality rules, license scans, recurring lines, languages and the pipeline against plain Python."""

import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rentscope.llm import language_id, license_scan, line_templates, quality_rules
from tests.llm.conftest import SCHEMA

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def measures_by_hand(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    again = {i + n for i, w in enumerate(windows) if times[w] > 1 for n in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(again)


@pytest.fixture(scope="module")
def small_docs(spark, sf_small):
    return spark.read.parquet(os.path.join(sf_small, "documents.parquet"))


def test_measures_and_base_rules(odd_docs, small_docs):
    extra = odd_docs.sparkSession.createDataFrame(
        [(100, "a b c a b c d", "en", "s", 0), (101, "x\nx\n\ny *#\nx ", "en", "s", 0), (102, "a a a a", None, None, 0)], SCHEMA)
    for docs in (odd_docs.union(extra), small_docs):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        rows = quality_rules.judge(quality_rules.measure(docs.withColumn("n_words", F.lit("own")))).collect()
        assert len(rows) == len(texts)
        for r in rows:
            n, *_, again = wanted = measures_by_hand(texts[r["doc_id"]])
            assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == wanted, r["doc_id"]
            assert r["base_failed"] == (n < 50 or 100 * again > 50 * n)
            assert not (r["kept"] and r["base_failed"])


def test_limits_follow_the_group(spark, no_docs):
    draw = random.Random(21)
    word = lambda: "".join(draw.choice("abcdefghij") for _ in range(5))
    usual = [(i, " ".join(word() + "#" * (i % 2) for _ in range(80)), "en", f"s{i % 2}", 0) for i in range(600)]
    docs = spark.createDataFrame([*usual, (1000, usual[1][1], "en", "s0", 0)], SCHEMA)
    docs = docs.withColumn("kept", F.lit("own"))
    kept = quality_rules.keep_good(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == list(range(600))  # symbols are usual in one source only
    assert quality_rules.keep_good(no_docs).count() == 0


def test_limits_have_no_steps(spark):
    draw = random.Random(23)
    line = lambda: " ".join("".join(draw.choice("abcdefghij") for _ in range(5)) for _ in range(8))
    again = line()
    for size in (199, 201, 700):  # made up for the test: the sources a and b never repeat lines, c often does
        rows = [(i, "\n".join(line() for _ in range(10)), "en", "a" if i < size else "b", 0) for i in range(2 * size)]
        copied = "\n".join([*(line() for _ in range(6)), again, again, again, again, again])
        low = "\n".join([*(line() for _ in range(12)), again, again])
        docs = spark.createDataFrame([*rows, (9000, copied, "en", "a", 0), (9001, low, "en", "a", 0)], SCHEMA)
        assert {r["doc_id"] for r in docs.join(quality_rules.keep_good(docs).select("doc_id"), "doc_id", "left_anti").collect()} == {9000}


def test_quality_agrees_with_labels(spark, sf_mid):
    found = quality_rules.document_quality(spark, sf_mid).join(spark.read.parquet(os.path.join(sf_mid, "labels.parquet")), "doc_id")
    for r in found.where("not base_failed").collect():
        assert r["kept"] == bool(r["quality"])


PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def places_by_hand(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = [(i, label) for p, label in PHRASES.items() for i in range(len(words)) if words[i : i + len(p.split())] == p.split()]
    at = [i for i, _ in found]
    return len(words), len(found), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_and_templates(spark, odd_docs, small_docs, no_docs):
    notices = {  # made up for the test
        "CC BY CC-by ccby, cc  by! é cc byé": "cc-by",
        "Text. All\nrights -- reserved? all rights\nGeneral Public License": "gpl,reserved",
        "Nothing here.\nLicensed under the Apache License, Version 2.0.": "apache-2.0",
        "Released under the license of MIT.\nMore text": "mit",
        "licensed under the\napache\nlicense version 2 0": "apache-2.0",
        "Redistribution and use in source and binary forms, with or without\nmodification, are permitted provided that": "bsd",
        "This Source Code Form is subject to the terms of the Mozilla Public\nLicense, v. 2.0. If a copy": "mpl-2.0",
        "😀😀😀😀😀😀 cc by here and more words": "cc-by",
        "😀 é 😀 CC BY é😀 x 😀, cc by 😀": "cc-by",
        "The study was released last week by MIT and is under a Creative Commons license that the authors chose.": "",
        "The general terms under which the public library may license books follow the gnu handbook.": "",
        "Licensed under the terms below. " + "More words. " * 20 + "The Apache license, version 2.0": "",
    }
    own = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(notices)], SCHEMA)
    for docs in (own, odd_docs, small_docs):
        texts = {r["doc_id"]: r["text"] for r in docs.collect()}
        rows = license_scan.scan_licenses(docs.withColumn("row", F.lit("own"))).collect()
        assert len(rows) == len(texts)
        for r in rows:
            assert (r["n_words"], r["n_base"], r["first_word"], r["last_word"], r["base_labels"]) == places_by_hand(texts[r["doc_id"]])
            assert set(filter(None, r["base_labels"].split(","))) <= set(r["labels"].split(",")) and 0 <= r["score"] <= 1
            if docs is own:
                assert r["labels"] == notices[texts[r["doc_id"]]]
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_template_join_finds_every_match(spark):
    draw = random.Random(22)
    words = "a b c d e f g h i j k l".split()
    templates = {f"t{i}": " ".join(draw.sample(words, draw.randint(1, 9))) for i in range(8)}
    texts = ["\n".join(" ".join(draw.choice(words) for _ in range(draw.randint(0, 12))) for _ in range(3)) for _ in range(200)]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in enumerate(texts)], SCHEMA)
    for r in license_scan.scan_licenses(docs, {"zz": "zz"}, templates, 0.7).collect():
        own, shares = texts[r["doc_id"]].split(), {}
        for label, template in templates.items():
            wanted, width = template.split(), len(template.split()) + -(-len(template.split()) // 4)
            shares[label] = max((len(set(wanted) & set(own[i : i + width])) / len(wanted) for i in range(len(own))), default=0)
        assert r["labels"] == ",".join(sorted(k for k, s in shares.items() if s >= 0.7))
        assert r["score"] == pytest.approx(max((s for s in shares.values() if s >= 0.7), default=0))


def test_recurring_lines(spark, odd_docs, no_docs):
    long = "one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen".split()
    changed = [*long[:4], "CHANGED", *long[5:]]
    rows = [  # made up for the test
        (1, "User 17 has logged in from host alpha today\nfirst", "first"),
        (2, "second\nUser 4 has logged in from host alpha today\n\nend", "second\n\nend"),
        (3, " ".join(long), None), (4, " ".join(changed) + "\nrest", "rest"),
        (5, "User 9 has logged out from host alpha today", ""), (10, "User 9 was thrown out of host beta today", None), (6, "short", None), (7, "short", None), (8, None, None),
        (9, "x y\n" * 3, None),
        (11, " ".join(["CHANGED", *long[1:5], "CHANGED", *long[6:]]), ""),
    ]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t, _ in rows], SCHEMA).withColumn("lines", F.lit("own"))
    found = {r["doc_id"]: r for r in line_templates.drop_recurring_lines(docs).collect()}
    for i, text, rest in rows:
        assert found[i]["text"] == (text if rest is None or i == 1 else rest) and found[i]["n_dropped"] == (i in (2, 4, 5, 11))
    assert line_templates.drop_recurring_lines(odd_docs).count() == odd_docs.count()
    assert line_templates.drop_recurring_lines(no_docs).count() == 0


def test_lines_are_compared_with_every_earlier_line(spark):
    same = "red green blue grey"
    rows = [  # made up for the test: all lines begin alike, but the first document's goes on otherwise
        (1, f"{same} one two three four five"),
        (2, f"{same} oak elm fir yew box"),
        (3, f"{same} oak elm fir yew bay"),
        (4, f"{same} oak elm fir yew box"),
        (5, f"{same} sun moon star sky rain"),
        (6, f"{same} oak elm fir yew bay\nkept"),
    ]
    docs = spark.createDataFrame([(i, t, None, None, 0) for i, t in rows], SCHEMA)
    found = {r["doc_id"]: r["text"] for r in line_templates.drop_recurring_lines(docs).collect()}
    assert found == {**dict(rows), 3: "", 4: "", 6: "kept"}


def test_short_lines_recur_alike_in_any_corpus(spark):
    rows = [(i, "Read more\n" * (i % 4000 == 0) + f"text{'abcdefghij'[i % 10]}" * (i + 1 < 2), None, None, 0) for i in range(12000)]
    docs = spark.createDataFrame(rows, SCHEMA)  # made up for the test: three documents share a short line
    for part in (docs, docs.where("doc_id % 4000 = 0")):
        assert {r["doc_id"] for r in line_templates.drop_recurring_lines(part).where("n_dropped > 0").collect()} == {4000, 8000}


def test_languages(spark, sf_mid, odd_docs, no_docs):
    found = language_id.document_languages(spark, sf_mid).join(spark.read.parquet(os.path.join(sf_mid, "documents.parquet")), "doc_id")
    unseen = found.where("held_out").collect()
    assert sum(r["lang"] == r["lang_pred"] for r in unseen) >= 0.95 * len(unseen)
    model = language_id.train(odd_docs)
    for r in language_id.identify(odd_docs.withColumn("score", F.lit("own")), model).collect():
        has_letter = any(c.isalpha() for c in r["text"] or "")
        assert (r["lang_pred"] == "en") == has_letter and 0 <= r["score"] <= 1
    nothing = language_id.identify(odd_docs, language_id.train(no_docs)).collect()
    assert {(r["lang_pred"], r["score"]) for r in nothing} == {("und", 0.0)}


def test_copies_count_once_in_the_language_sample(spark):
    texts = [(i, "der Hund und die Katze " + "abcdefgh"[i % 8] * (i // 8 + 1), "de", None, 0) for i in range(40)]
    texts += [(100 + i, "the dog and the cat", "en", None, 0) for i in range(300)] + [(500 + i, f"the house of {'xyzw'[i % 4] * (i + 1)}", "en", None, 0) for i in range(40)]
    docs = spark.createDataFrame(texts, SCHEMA)  # made up for the test
    model = language_id.train(docs, sample=60)
    assert [model.predict(x)[0] for x in ("der Hund", "the house", "the dog")] == ["de", "en", "en"]
    once = language_id.train(docs.dropDuplicates(["text"]), sample=60)
    assert (once.weights == model.weights).all() and once.temperature == model.temperature


def test_pipeline(spark, sf_small, odd_docs, no_docs, tokenizer_dir):
    docs = spark.read.parquet(os.path.join(sf_small, "documents.parquet"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf_small)
        assert kept.columns == docs.columns
        before, docs = {r["doc_id"] for r in docs.collect()}, spark.createDataFrame(kept.collect(), kept.schema)
        assert {r["doc_id"] for r in docs.collect()} <= before
        assert stage(spark, odd_docs, sf_small).columns == odd_docs.columns and stage(spark, no_docs, sf_small).count() == 0
    packed = corpus_pipeline.run(spark, sf_small)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} == {r["doc_id"] for r in docs.collect()}
