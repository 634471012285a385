"""Packing tokenized documents into training sequences with as little slack as possible.

Documents are cut into pieces of at most one sequence.  Only the number of
pieces of each length matters for a good packing, and there are no more lengths
than tokens in a sequence, however large the corpus.  One sequence after another
is planned on those counts: the longest piece left, and the combination of the
other lengths that fills the rest best, found by subset sums on a bitset.  The
combination is used as often as the counts allow.  Spark then deals the pieces
of each length out to the places planned for that length.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, saved, tokenizer_file
from rentscope.llm.word_ids import word_encoder

PIECES = "task int, length long, nth long, doc_id long, piece int, start long, ids binary"
RUNS = "length long, first_rank long, end_rank long, per_sequence long, first_sequence long, first_offset long"


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, end_id: int, capacity: int) -> DataFrame:
    """Token ids of every document with ``end_id`` behind them, cut after each ``capacity`` tokens.

    ``nth`` numbers the pieces of equal length within a task."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, seen, task = word_encoder(tokenizer_path), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows, held = [], 0
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = b"".join([*encoder.encode(text), end_id.to_bytes(4, "little")])
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((task, len(part) // 4, seen[len(part) // 4], doc_id, piece, at // 4, part))
                    seen[len(part) // 4] += 1
                held += len(ids)
                if held > 4_000_000:
                    yield pd.DataFrame(rows, columns=names)
                    rows, held = [], 0
            yield pd.DataFrame(rows, columns=names)

    names = [field.split()[0] for field in PIECES.split(", ")]
    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return narrow.mapInPandas(cut, PIECES)


def fullest(lengths: list[int], left: dict[int, int], room: int) -> Counter:
    """The lengths, out of those left, whose sum comes closest to ``room`` without exceeding it.

    ``lengths`` runs from long to short, and long pieces are taken first, so that
    short ones stay for later sequences."""
    reach, steps, whole = 1, [], (1 << room + 1) - 1
    for length in lengths:
        if length > room:
            continue
        steps.append((length, reach))
        copies, step = min(left[length], room // length), 1
        while copies:  # 1, 2, 4, ... copies at once
            step = min(step, copies)
            reach |= reach << step * length & whole
            copies, step = copies - step, 2 * step
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, Counter()
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] += 1
    return chosen


def plan(counts: dict[int, int], capacity: int) -> list[tuple[int, ...]]:
    """Where the pieces of each length go, as rows of RUNS.

    The pieces of a length are ranked from 0.  Those from ``first_rank`` up to
    ``end_rank`` go to consecutive sequences, ``per_sequence`` to each, side by side."""
    left, used, runs, sequence = dict(counts), Counter(), [], 0
    lengths = sorted(left, reverse=True)
    while lengths:
        longest = lengths[0]
        left[longest] -= 1
        chosen = fullest(lengths, left, capacity - longest)
        left[longest] += 1
        chosen[longest] += 1
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            runs.append((length, used[length], used[length] + n * times, n, sequence, offset))
            used[length] += n * times
            left[length] -= n * times
            offset += n * length
        sequence += times
        lengths = [x for x in lengths if left[x]]
    return runs


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Gives every piece its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` is a stored table as :func:`tokenized_pieces` makes it.  Only one
    count for each length reaches the driver, ``capacity`` of them at most."""
    spark = pieces.sparkSession
    by_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    counts = {r["length"]: r["n"] for r in by_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = spark.createDataFrame(plan(counts, capacity), RUNS)
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = by_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["task", "length"]).withColumn("rank", F.col("before") + F.col("nth"))
    within = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    places = F.broadcast(runs.withColumnRenamed("length", "planned_length"))
    turn = F.col("rank") - F.col("first_rank")
    return (
        ranked.join(places, (F.col("length") == F.col("planned_length")) & within)
        .withColumn("sequence_id", F.col("first_sequence") + F.floor(turn / F.col("per_sequence")))
        .withColumn("offset", F.col("first_offset") + turn % F.col("per_sequence") * F.col("length"))
        .drop("task", "nth", "before", "rank", *(c for c in runs.columns if c != "length"), "planned_length")
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, end_id: int = 1, capacity: int = 4096) -> DataFrame:
    """Packs documents into sequences of at most ``capacity`` tokens: one row for each piece, with its ids.

    Needs the columns ``doc_id`` and ``text``; others are left out.  A null text
    counts as empty and gives a piece that holds only ``end_id``.  Documents of
    equal text, or of equal id, are packed one by one.  No documents give no rows."""
    return pack(saved(tokenized_pieces(docs, tokenizer_path, end_id, capacity), "pieces"), capacity)


def sequences(packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: ``sequence_id``, its ``ids`` and the documents in it."""
    parts = packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias("parts"))
    joined = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return parts.select("sequence_id", joined.alias("ids"), F.col("parts.doc_id").alias("doc_ids"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document stands in training sequences of 4096 tokens."""
    pieces = saved(tokenized_pieces(documents(spark, data_dir), tokenizer_file("word_bpe_49k.json"), end_id=1, capacity=4096), "pieces")
    narrow = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")  # so that no ids are shuffled
    return pack(narrow, 4096).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
