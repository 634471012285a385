"""Packing into windows: every id lies in exactly one place, and nothing is padded."""

import os
import random

import numpy as np
from tokenizers import Tokenizer

from rentscope.llm import window_packing as W


def test_the_tightest_open_window_is_found():
    rng, tree, rooms = random.Random(1), W.OpenWindows(50), {}
    for step in range(3000):
        if rng.random() < 0.5:
            rooms[step] = rng.randint(0, 50)
            tree.add(step, rooms[step])
            continue
        needed = rng.randint(0, 50)
        best = min((room for room in rooms.values() if room >= needed), default=None)
        found = tree.take_tightest(needed)
        assert (found and found[1]) == best
        if found:
            assert rooms.pop(found[0]) == best


def test_best_fit_decreasing_on_known_lengths():
    lengths = [4, 7, 3, 5]
    assert sorted(sorted(lengths[i] for i in w) for w in W.best_fit_decreasing(lengths, 10)) == [[3, 7], [4, 5]]
    assert W.best_fit_decreasing([], 10) == []


def check(rows, texts, path, end_id, capacity):
    library = Tokenizer.from_file(path)
    want = {i: [*library.encode(t or "", add_special_tokens=False).ids, end_id] for i, t in texts.items()}
    got, sequences = {i: {} for i in texts}, {}
    for r in rows:
        ids = np.frombuffer(r.ids, "<u4").tolist()
        assert len(ids) == r.length > 0 and r.doc_tokens == len(want[r.doc_id])
        assert r.start not in got[r.doc_id]
        got[r.doc_id][r.start] = ids
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for i, parts in got.items():
        joined = []
        for start in sorted(parts):
            assert start == len(joined)
            joined += parts[start]
        assert joined == want[i]
    short = []
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity and at & (at - 1) == 0  # a whole window or a smaller power of two
        short += [at] if at < capacity else []
    return short


def test_documents_come_back_whole(odd_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    texts = {r.doc_id: r.text for r in odd_docs.collect()}
    for capacity in (16, 1024):
        short = check(W.pack_into_windows(odd_docs, path, 0, capacity).collect(), texts, path, 0, capacity)
        assert len(short) <= 3 * 10  # the last sequences of three partitions


def test_groups_carry_their_rest_on(spark, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    rng = random.Random(2)
    texts = {i: " ".join(rng.choices(["flat", "garden", "unlikelihood", "é", "42"], k=rng.randint(0, 9))) for i in range(20_000)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").coalesce(1)
    short = check(W.pack_into_windows(docs, path, 0, 64).collect(), texts, path, 0, 64)
    assert len(short) == len(set(short))


def test_very_long_white_space(tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    text = "a" + " " * 1_000_000 + "b"
    assert W.ByteLevelEncoder(path).encode(text).tolist() == Tokenizer.from_file(path).encode(text).ids


def test_no_documents_and_other_columns(spark, no_docs, tokenizer_dir):
    path = os.path.join(tokenizer_dir, "byte_bpe_50k.json")
    assert W.pack_into_windows(no_docs, path).count() == 0
    docs = spark.createDataFrame([(None, "a b", 7, "x"), (None, None, 8, "y")], "doc_id long, text string, offset int, ids string")
    rows = W.pack_into_windows(docs, path).collect()
    assert {r.doc_id for r in rows} == {None} and sum(r.length for r in rows) == 4
