"""Finding stretches of text that repeat the same words over and over, and collapsing them.

A run is a stretch of words with period q that no neighbour extends and that holds
the period at least four times.  The places 0, q, 2q, ... form a grid for each
period, and a run of that period covers at least four of its places in a row, all
with the same word.  Such places are rare in ordinary text.  Where they occur, the
longest common prefixes of the two suffixes there, and of the two texts before
them read backwards, give the run's ends."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common_prefixes import CommonPrefixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
FOUND = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
FOUND_ARROW = pa.schema([("doc_id", pa.int64()), ("runs", pa.list_(RUN)), ("collapsed", pa.string())])
#: Characters of text searched together, and grid places whose runs are worked out at once.
BLOCK, PLACES = 4_000_000, 1_000_000


def equal_grid_places(words: np.ndarray, lengths: np.ndarray, repeats: int, shortest: int) -> tuple[np.ndarray, np.ndarray]:
    """Places of each period's grid that begin ``repeats`` places in a row with the same word, with the period.

    ``words`` holds texts from long to short, each with one word of its own behind it."""
    places, periods, ends = [np.empty(0, np.int64)], [np.empty(0, np.int64)], np.cumsum(lengths + 1)
    for period in range(1, int(lengths.max(initial=0)) // repeats + 1):
        n_texts = np.searchsorted(-lengths, -max(shortest, repeats * period), side="right")
        if not n_texts:
            break
        grid = words[: ends[n_texts - 1] : period]
        same = grid[1:] == grid[:-1]
        found = np.flatnonzero(same)
        for further in range(1, repeats - 1):
            found = found[found < len(same) - further]
            found = found[same[found + further]]
        if len(found):
            places.append(found * period)
            periods.append(np.full(len(found), period))
    return np.concatenate(places), np.concatenate(periods)


def find_runs(texts: list[np.ndarray], repeats: int = 4, shortest: int = 6) -> list[np.ndarray]:
    """For each text, given as integers from 0 on that stand for its words, the rows
    (start, length, period) of its runs, by start and then by period."""
    n_words = np.array([len(t) for t in texts], np.int64)
    by_length = np.argsort(-n_words, kind="stable")
    behind = 1 + max((int(t.max()) for t in texts if len(t)), default=0)
    joined = lambda order: np.concatenate([x for k, i in enumerate(order) for x in (texts[i], [behind + k])] or [[]]).astype(np.int64)
    places, periods = equal_grid_places(joined(by_length), n_words[by_length], repeats, shortest)
    found = [np.empty((0, 3), np.int64)] * len(texts)
    if not len(places):
        return found
    # Only texts with such places are looked at from here on.
    begins = np.concatenate([[0], np.cumsum(n_words[by_length] + 1)])
    text = np.searchsorted(begins, places, side="right") - 1
    hit, text_of = np.unique(text, return_inverse=True)
    words = joined(by_length[hit])
    starts = np.concatenate([[0], np.cumsum(n_words[by_length[hit]] + 1)])
    places = places - begins[text] + starts[text_of]
    after, before, n, runs = CommonPrefixes(words), CommonPrefixes(words[::-1]), len(words), []
    for at in range(0, len(places), PLACES):
        place, period = places[at : at + PLACES], periods[at : at + PLACES]
        start = place - before(n - place, n - place - period)
        length = place + period + after(place, place + period) - start
        long_enough = length >= np.maximum(shortest, repeats * period)
        runs.append(np.unique(np.stack([start, length, period], axis=1)[long_enough], axis=0))
    runs = np.unique(np.concatenate(runs), axis=0)
    # A stretch has all multiples of its smallest period too, which comes first.
    first = np.ones(len(runs), bool)
    first[1:] = (runs[1:, :2] != runs[:-1, :2]).any(axis=1)
    runs = runs[first]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    cuts = np.searchsorted(runs[:, 0], starts)
    for k, i in enumerate(by_length[hit]):
        found[i] = runs[cuts[k] : cuts[k + 1]] - [starts[k], 0, 0]
    return found


def collapse(words: list[str], runs: np.ndarray) -> str:
    """The words without those that any run contains after its first period, with one space between them."""
    if not len(runs):
        return " ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return " ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)])


def periodic_runs(docs: DataFrame, repeats: int = 4, shortest: int = 6) -> DataFrame:
    """For each document its ``runs`` and its text with every run ``collapsed`` to one period.

    A run spans at least ``repeats`` periods and ``shortest`` words.  Words are whatever
    stands between ASCII white space, and are compared exactly.

    Needs the columns ``doc_id`` and ``text``; others are left out.  A null or blank text
    has no runs and collapses to an empty one.  There is one row for each row of
    ``docs``, those that repeat an id or have none too."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[str]]]:
        ids, texts, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids.append(doc_id.as_py())
                texts.append(text.as_py())
                held += len(texts[-1])
                if held > BLOCK:
                    yield ids, texts
                    ids, texts, held = [], [], 0
        yield ids, texts

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in blocks(batches):
            words = [WORD.findall(text) for text in texts]
            ends = np.cumsum([len(w) for w in words])
            numbers = pa.array([w for ws in words for w in ws], pa.string()).dictionary_encode().indices.to_numpy()
            runs = find_runs(np.split(numbers, ends[:-1]) if ids else [], repeats, shortest)
            rows = [[dict(zip(("start", "length", "period"), run)) for run in found.tolist()] for found in runs]
            collapsed = [collapse(w, found) for w, found in zip(words, runs)]
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip((ids, rows, collapsed), FOUND_ARROW)], FOUND_ARROW)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInArrow(search, FOUND)
