"""Packing tokenized documents into windows of one length without padding.

Each task packs the documents of its own partition, so nothing is shuffled.  A
document longer than a window is first cut into full windows.  What is left of
it, like every shorter document, is placed by best-fit decreasing: the longest
piece first, each into the tightest window with enough room, which a segment tree
over the remaining room finds.  The gaps that stay are filled from the emptiest
windows, whose pieces may be cut for that.  At last less than one window is left
in a task.  It goes to sequences whose lengths are powers of two, which need no
padding either.
"""

from __future__ import annotations

import functools
import itertools
import json
import os
from collections import deque
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.merge_automaton import PIECES, byte_of_letter
from rentscope.llm.tables import documents, tokenizer_file

PLACED = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
PLACED_ARROW = pa.schema([(c.split()[0], pa.binary() if c.endswith("binary") else pa.int64()) for c in PLACED.split(", ")])
#: Pieces packed together, and tokens handed to Spark at once.
GROUP, BLOCK = 8_000, 2_000_000


class ByteLevelEncoder:
    """Token ids of texts as a byte-level tokenizer file gives them; special tokens in a text become their ids."""

    def __init__(self, path: str):
        import tiktoken

        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        of = byte_of_letter()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(of[c] for c in word): i for word, i in spec["model"]["vocab"].items() if word not in special}
        self.fast = tiktoken.Encoding("file", pat_str=PIECES.pattern, mergeable_ranks=ranks, special_tokens=special)

    @functools.cached_property
    def thorough(self):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already uses every core
        from tokenizers import Tokenizer

        found = Tokenizer.from_file(self.path)
        found.no_truncation()
        found.no_padding()
        return found

    def encode(self, text: str) -> np.ndarray:
        try:
            return self.fast.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # white space too long for its pattern
            return np.array(self.thorough.encode(text, add_special_tokens=False).ids, np.uint32)


@functools.lru_cache(maxsize=1)
def byte_level_encoder(path: str) -> ByteLevelEncoder:
    """One encoder for each Python worker."""
    return ByteLevelEncoder(path)


class OpenWindows:
    """Windows by their remaining room.  Each node of the segment tree counts the windows below it."""

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.below = [0] * (2 * self.leaves)
        self.windows: list[list[int]] = [[] for _ in range(capacity + 1)]

    def count(self, room: int, change: int) -> None:
        node = self.leaves + room
        while node:
            self.below[node] += change
            node >>= 1

    def add(self, window: int, room: int) -> None:
        self.windows[room].append(window)
        self.count(room, 1)

    def take_tightest(self, needed: int) -> tuple[int, int] | None:
        """The window with the least room that is enough, and that room; None if there is no such window."""
        node = self.leaves + needed
        while not self.below[node]:
            while node & 1:  # a right child: nothing more at this level below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.below[2 * node] else 2 * node + 1
        room = node - self.leaves
        self.count(room, -1)
        return self.windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Windows as lists of the pieces in them, pieces being named by their place in ``lengths``."""
    windows, tree = [], OpenWindows(capacity)
    for piece in sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True):
        found = tree.take_tightest(lengths[piece])
        if found is None:
            found = len(windows), capacity
            windows.append([])
        window, room = found
        windows[window].append(piece)
        if room > lengths[piece]:
            tree.add(window, room - lengths[piece])
    return windows


#: A piece: its document, where it starts there, its ids and the tokens of the document.
Piece = tuple[int, int, np.ndarray, int]


def tokens(pieces: Iterable[Piece]) -> int:
    return sum(len(ids) for _, _, ids, _ in pieces)


def take(pieces: list[Piece], room: int) -> list[Piece]:
    """Takes up to ``room`` tokens off the end of ``pieces``; the last piece taken may be cut for that."""
    taken = []
    while room and pieces:
        doc_id, start, ids, total = pieces.pop()
        if len(ids) > room:
            pieces.append((doc_id, start + room, ids[room:], total))
        taken.append((doc_id, start, ids[:room], total))
        room -= len(taken[-1][2])
    return taken


def fill_gaps(windows: list[list[Piece]], capacity: int) -> tuple[list[list[Piece]], list[Piece]]:
    """Fills the gaps of windows from the emptiest ones.  Returns full windows, and the pieces left over, less than one window."""
    full = [w for w in windows if tokens(w) == capacity]
    others = deque(sorted((w for w in windows if tokens(w) < capacity), key=tokens))
    while len(others) > 1:
        others[-1].extend(take(others[0], capacity - tokens(others[-1])))
        if tokens(others[-1]) == capacity:
            full.append(others.pop())
        if not others[0]:
            others.popleft()
    return full, others[0] if others else []


def packed(pieces: Iterable[Piece], capacity: int) -> Iterator[list[Piece]]:
    """Deals pieces into sequences: full windows, and in the end at most one sequence for each smaller power of two."""
    waiting: list[Piece] = []

    def windows() -> list[list[Piece]]:
        placed = best_fit_decreasing([len(p[2]) for p in waiting], capacity)
        full, waiting[:] = fill_gaps([[waiting[i] for i in window] for window in placed], capacity)
        return full

    for doc_id, start, ids, total in pieces:
        whole = len(ids) - len(ids) % capacity
        for at in range(0, whole, capacity):
            yield [(doc_id, start + at, ids[at : at + capacity], total)]
        if whole < len(ids):
            waiting.append((doc_id, start + whole, ids[whole:].copy(), total))
        if len(waiting) >= max(GROUP, 2 * capacity):
            yield from windows()
    yield from windows()
    while left := tokens(waiting):
        yield take(waiting, 1 << left.bit_length() - 1)


def pack_into_windows(docs: DataFrame, tokenizer_path: str, end_id: int = 0, capacity: int = 1024) -> DataFrame:
    """Packs documents into sequences of ``capacity`` tokens: one row for each piece, with its ids.

    The ids of a document, with ``end_id`` behind them, lie in one or more pieces.
    Sequences are full but for those, shorter than ``capacity``, that each
    partition of ``docs`` ends with; their lengths are powers of two.

    Needs the columns ``doc_id`` and ``text``; others are left out.  A null text
    counts as empty and gives a piece that holds only ``end_id``.  Rows of equal text,
    or of equal or null id, are packed one by one.  No documents give no rows."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = byte_level_encoder(tokenizer_path)
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(encoder.encode(text.as_py()), np.uint32(end_id))
                yield doc_id.as_py(), 0, ids, len(ids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for number, sequence in enumerate(packed(pieces(batches), capacity), TaskContext.get().partitionId() << 33):
            ends = itertools.accumulate((len(ids) for _, _, ids, _ in sequence), initial=0)
            for (doc_id, start, ids, total), offset in zip(sequence, ends):
                rows.append((doc_id, start, len(ids), ids.astype("<u4").tobytes(), total, number, offset))
                held += len(ids)
            if held > BLOCK:
                yield as_batch(rows)
                rows, held = [], 0
        if rows:
            yield as_batch(rows)

    def as_batch(rows: list[tuple]) -> pa.RecordBatch:
        return pa.record_batch([pa.array(column, field.type) for column, field in zip(zip(*rows), PLACED_ARROW)], PLACED_ARROW)

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInArrow(place, PLACED)


def window_packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training windows of 1024 tokens."""
    placed = pack_into_windows(documents(spark, data_dir), tokenizer_file("byte_bpe_50k.json"), end_id=0, capacity=1024)
    return placed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
