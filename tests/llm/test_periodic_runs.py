"""Runs and common prefixes against plain searches."""

import random

import numpy as np

from rentscope.llm.common_prefixes import CommonPrefixes
from rentscope.llm.periodic_runs import WORD, find_runs, periodic_runs


def common(words, i, j):
    n = 0
    while max(i, j) + n < len(words) and words[i + n] == words[j + n]:
        n += 1
    return n


def test_common_prefixes():
    rng = random.Random(3)
    for n in (1, 2, 12, 13, 14, 60, 400):
        for letters in (1, 2, 5):
            words = np.array([*(rng.randrange(letters) for _ in range(n)), letters])
            i, j = np.array([(i, j) for i in range(n + 1) for j in range(n + 1) if i != j][:20_000]).T
            assert CommonPrefixes(words)(i, j).tolist() == [common(words, a, b) for a, b in zip(i, j)]


def runs_by_definition(words):
    """Every stretch, longest first, whose smallest period fits often enough and that no neighbour extends."""
    found, n = [], len(words)
    for q in range(1, n // 4 + 1):
        start = 0
        while start < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(6, 4 * q) and not any(
                all(words[k] == words[k - d] for k in range(start + d, end)) for d in range(1, q)
            ):
                found.append([start, end - start, q])
            start = max(start + 1, end - q + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_texts(rng):
    """Texts for the test with few different words, some with a planted repetition."""
    yield from ([], [0], [0] * 5, [0] * 6, [0] * 7, [0, 1] * 4, [0, 1] * 3 + [0], [0, 1, 2] * 4 + [0, 1], [0] * 300)
    for _ in range(300):
        letters, n = rng.choice([1, 2, 3, 50]), rng.randint(0, 80)
        text = [rng.randrange(letters) for _ in range(n)]
        if n and rng.random() < 0.6:
            part = [rng.randrange(letters) for _ in range(rng.randint(1, 12))]
            at = rng.randint(0, n)
            text[at:at] = (part * 8)[: rng.randint(1, 8 * len(part))]
        yield text


def test_runs_equal_the_definition():
    texts = [np.array(t, np.int64) for t in made_up_texts(random.Random(4))]
    want = [runs_by_definition(t.tolist()) for t in texts]
    assert [r.tolist() for r in find_runs(texts)] == want
    assert sum(map(len, want)) > 200
    for text, runs in zip(texts[:60], want):  # a text's neighbours don't matter
        assert find_runs([text])[0].tolist() == runs


def test_documents(spark, odd_docs, no_docs):
    texts = {r.doc_id: r.text or "" for r in odd_docs.collect()}
    rows = {r.doc_id: r for r in periodic_runs(odd_docs).collect()}
    assert rows.keys() == texts.keys()
    for doc_id, text in texts.items():
        words = WORD.findall(text)
        runs = [list(r) for r in rows[doc_id].runs]
        if len(words) < 1000:
            assert runs == runs_by_definition(words)
        else:
            assert words == ["word"] * 9000 and runs == [[0, 9000, 1]]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert rows[doc_id].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs(no_docs).count() == 0
    other = spark.createDataFrame([(None, "a b a b a b a b c", 1), (None, None, 2)], "doc_id long, text string, runs long")
    assert {r.collapsed for r in periodic_runs(other).collect()} == {"a b c", ""}
