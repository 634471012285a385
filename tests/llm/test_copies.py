"""Exact and near copies against brute force."""

import os
import random
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentscope.llm import exact_copies, near_copies
from rentscope.llm.components import components
from rentscope.llm.signature_tree import SimilarSets
from tests.llm.conftest import SCHEMA


def lower(text):
    return (text or "").encode().lower()


def copies_by_hand(rows):
    groups = {}
    for r in rows:
        groups.setdefault(lower(r["text"]), []).append(r["doc_id"])
    return sorted((r["doc_id"], max(g := groups[lower(r["text"])]), len(g), r["doc_id"] == max(g), sha256(lower(r["text"])).hexdigest()) for r in rows)


@pytest.mark.parametrize("most_bits", [exact_copies.MOST_BITS, 8])
def test_exact_copies(spark, odd_docs, sf_small, most_bits):
    for docs in (odd_docs, spark.read.parquet(os.path.join(sf_small, "documents.parquet"))):
        assert sorted(map(tuple, exact_copies.copy_groups(docs, most_bits).collect())) == copies_by_hand(docs.collect())


def test_dropping_exact_copies(odd_docs, no_docs):
    docs = odd_docs.withColumn("hash", F.lit("own"))
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == {r[0] for r in copies_by_hand(odd_docs.collect()) if r[3]}
    assert exact_copies.drop_copies(no_docs).count() == exact_copies.copy_groups(no_docs).count() == 0


def sets_by_hand(text):
    words = lower(text).split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def components_by_hand(links, ids):
    root = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def near_by_hand(rows):
    sets = {r["doc_id"]: sets_by_hand(r["text"]) for r in rows}
    ids = sorted(i for i, s in sets.items() if s)
    links = [(a, b) for a in ids for b in ids if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    root = components_by_hand(links, sets)
    return sorted((i, len(s), root[i]) for i, s in sets.items())


def edited_docs(spark, groups, copies):
    """Made up for the test: texts with ever more words exchanged, so that some links are just close enough."""
    draw = random.Random(11)
    rows = []
    for _ in range(groups):
        words = [f"w{draw.randrange(10**6)}" for _ in range(draw.randint(4, 120))]
        for _ in range(copies):
            if draw.random() < 0.6:
                words = list(words)
                words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
            rows.append((len(rows), " ".join(words), "en", "src0", 0))
    draw.shuffle(rows)
    return spark.createDataFrame(rows, SCHEMA)


def test_near_copies(spark, odd_docs, sf_small):
    for docs in (odd_docs, spark.read.parquet(os.path.join(sf_small, "documents.parquet")), edited_docs(spark, 40, 8)):
        assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect())) == near_by_hand(docs.collect())


def test_near_copies_of_families_in_many_parts(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 300)
    docs = edited_docs(spark, 4, 60)
    assert sorted(map(tuple, near_copies.near_copy_groups(docs).collect())) == near_by_hand(docs.collect())


def test_dropping_near_copies(odd_docs, no_docs):
    docs = odd_docs.withColumn("component_id", F.lit("own"))
    kept = near_copies.drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i, _, root in near_by_hand(odd_docs.collect()) if i == root]
    assert near_copies.drop_near_copies(no_docs).count() == 0


def test_components(spark):
    draw = random.Random(12)
    chain = [(i, i + 1) for i in range(300)]
    links = chain + [(1000 + draw.randrange(300), 1000 + draw.randrange(300)) for _ in range(200)] + [(5000, 5000)]
    draw.shuffle(links)
    found = {r["id"]: r["root"] for r in components(spark.createDataFrame([*links, (None, 7)], "a long, b long")).collect()}
    assert found == components_by_hand(links, {i for link in links for i in link})


def test_signature_tree_finds_every_link():
    draw = np.random.default_rng(13)
    sets = []
    for _ in range(30):
        base = np.unique(draw.integers(1 << 62, size=int(draw.integers(1, 400)), dtype=np.uint64))
        for _ in range(5):
            keep = base[draw.random(len(base)) < draw.choice([1, 0.95, 0.9])]
            sets.append(keep if len(keep) else base)
    group = SimilarSets(sets)
    tree = group.tree(range(len(sets)))
    group.join(tree, tree)
    links = [(i, j) for i, x in enumerate(sets) for j, y in enumerate(sets[:i]) if 5 * len(c := np.intersect1d(x, y)) >= 4 * (len(x) + len(y) - len(c))]
    root = components_by_hand(links, range(len(sets)))
    assert {(i, j) for i in root for j in root if group.find(i) == group.find(j)} == {(i, j) for i in root for j in root if root[i] == root[j]}
