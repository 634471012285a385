"""Distances between sources against plain sums over all terms."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from rentscope.llm import source_divergence as S
from rentscope.llm.group_distances import QuadTree


@pytest.mark.parametrize("n_rows, n_columns, filled", [(1, 1, 1), (3, 5, 0.5), (20, 300, 0.1), (20, 300, 0.9), (70, 41, 0.02), (9, 700, 0)])
def test_distances_equal_plain_sums(n_rows, n_columns, filled):
    rng = np.random.default_rng(5)
    empty = rng.integers(0, 9, n_rows)
    full = np.repeat(empty[:, None], n_columns, axis=1)
    rows, columns = np.nonzero(rng.random((n_rows, n_columns)) < filled)
    values = rng.integers(0, 1 << 40, len(rows))
    full[rows, columns] = values
    want = np.abs(full[:, None] - full).sum(axis=2)
    assert (QuadTree(rows, columns, values, empty, n_columns).distances() == want).all()


def by_hand(docs, min_docs, top):
    counts, docs_with, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in docs:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        counts[lang or "", source or ""].update(words)
        docs_with[lang or ""].update(set(words))
        sources[lang or ""].add(source or "")
    rows = set()
    for lang in sources:
        kept = [t for t, n in docs_with[lang].items() if n >= min_docs]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 5) // (sum(c[k] for k in kept) + 5 * len(kept)) for t in kept}
        p = {s: share(counts[lang, s]) for s in sources[lang]}
        q = share(sum((counts[lang, s] for s in sources[lang]), Counter()))
        for s in sources[lang]:
            pairs = [(-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in sources[lang] - {s}]
            terms = [(q[t] - p[s][t], t.encode()) for t in kept if counts[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                rows |= {(lang, s, part, item.decode(), -v, rank) for rank, (v, item) in enumerate(found, 1)}
    return rows


def found(df):
    rows = [tuple(r) for r in df.select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_small_documents(odd_docs, no_docs):
    docs = [(r.text, r.lang, r.source) for r in odd_docs.collect()]
    assert found(S.source_divergence(odd_docs, min_docs=1, top_terms=3)) == by_hand(docs, 1, 3)
    assert found(S.source_divergence(odd_docs, min_docs=2)) == by_hand(docs, 2, 50)
    assert found(S.source_divergence(odd_docs, min_docs=99)) == by_hand(docs, 99, 50)
    assert found(S.source_divergence(no_docs)) == set()


def test_several_blocks_and_tiles(spark, monkeypatch):
    rng = np.random.default_rng(6)
    words = [a + b for a in "abcdefghÉ" for b in "klmnopqrS"]
    docs = [(" ".join(rng.choice(words, 30)), f"l{i % 2}", f"s{i % 23}") for i in range(400)]
    table = spark.createDataFrame(docs, "text string, lang string, source string").withColumn("n", S.F.lit(1)).repartition(5)
    monkeypatch.setattr(S, "BLOCK_TERMS", 30)
    monkeypatch.setattr(S, "TILE", 8)
    assert found(S.source_divergence(table, 30, 5)) == by_hand(docs, 30, 5)
