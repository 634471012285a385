"""Linking documents whose word n-grams are nearly the same, and grouping them.

The set of a document holds its distinct runs of five words.  Documents with
equal sets are taken together first.  Sets that could be similar are then
brought together by MinHash bands, whose parameters miss a pair of similarity
0.8 with a chance of less than one in a million.  Within such a group,
signature trees find the links (see :mod:`signature_tree`), each confirmed on
the sets themselves.

A group of any size is dealt out in parts of bounded size.  Every part also gets
the first document of its group.  Most documents of a large group are linked to
it, directly or by others, and need no more work.  Only the rest is compared
with the other parts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.bloom import hash_test
from rentscope.llm.components import components
from rentscope.llm.signature_tree import SimilarSets
from rentscope.llm.tables import documents, saved

WORDS = 5
BANDS, ROWS = 45, 6
#: N-grams in one part of a group, on average.
PART = 1_000_000
#: Distinct words whose hash a Python worker keeps.
CACHED_WORDS = 100_000

_draw = np.random.default_rng(7)
FACTORS = _draw.integers(1 << 32, size=(BANDS * ROWS, 1), dtype=np.uint32) | np.uint32(1)
OFFSETS = _draw.integers(1 << 32, size=(BANDS * ROWS, 1), dtype=np.uint32)


class WordHashes(dict):
    def __missing__(self, word: bytes) -> int:
        if len(self) > CACHED_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


HASHES = WordHashes()


def shingles(text: str | None) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of five words, with A-Z in lower case.

    Words end at ASCII white space.  Fewer than five words count as one run; no word gives no run."""
    words = (text or "").encode().lower().split()
    codes = np.fromiter(map(HASHES.__getitem__, words), np.uint64, len(words))
    runs = np.full(max(len(codes) - WORDS + 1, min(len(codes), 1)), len(codes) if len(codes) < WORDS else WORDS, np.uint64)
    for i in range(min(WORDS, len(codes))):
        runs = (runs ^ codes[i : i + len(runs)]) * np.uint64(0x9E3779B97F4A7C15)
        runs ^= runs >> np.uint64(29)
    return np.unique(runs)


def bands(runs: np.ndarray) -> list[int]:
    """One hash for each band of MinHash values."""
    short, least = (runs >> np.uint64(32)).astype(np.uint32), None
    for at in range(0, len(short), 4096):
        values = (short[at : at + 4096] * FACTORS + OFFSETS).min(axis=1)
        least = values if least is None else np.minimum(least, values)
    return [xxhash.xxh3_64_intdigest(band.tobytes(), seed=i) - (1 << 63) for i, band in enumerate(least.reshape(BANDS, ROWS))]


def signatures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles``, a digest of the set and its bands; no digest if the set is empty."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in (b[at : at + 500] for b in batches for at in range(0, len(b), 500)):  # few sets in memory at once
            sets = [shingles(x) for x in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"],
                "n_shingles": [len(x) for x in sets],
                "digest": [xxhash.xxh3_128_hexdigest(x.tobytes()) if len(x) else None for x in sets],
                "bands": [bands(x) if len(x) else [] for x in sets],
            })

    narrow = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return narrow.mapInPandas(sign, "doc_id long, n_shingles long, digest string, bands array<long>")


def candidates(classes: DataFrame) -> DataFrame:
    """``doc_id`` and ``family``: documents in different families can't be linked, even by way of others."""
    rows = saved(classes.select("doc_id", F.explode("bands").alias("band")), "bands")
    firsts = saved(rows.groupBy("band").agg(F.min("doc_id").alias("a"), F.count("*").alias("n")).where("n > 1").select("band", "a"), "firsts")
    pairs = rows.join(firsts, "band").where("doc_id > a").select("a", F.col("doc_id").alias("b")).distinct()
    return components(pairs).select(F.col("id").alias("doc_id"), F.col("root").alias("family"))


def link_parts(rows: DataFrame) -> DataFrame:
    """Links within each ``family`` and ``part``, as pairs ``a`` and ``b`` that connect all that is connected there.

    Rows carry ``label``; equal labels are known to be connected.  Rows with ``other`` are only compared with the rest."""

    def link(batch: pd.DataFrame) -> pd.DataFrame:
        group = SimilarSets([np.frombuffer(x, np.uint64) for x in batch["runs"]], batch["label"].tolist())
        other = batch["other"].to_numpy()
        trees = [group.tree(np.flatnonzero(side).tolist()) for side in (~other, other) if side.any()]
        group.join(trees[0], trees[-1])
        ids = batch["doc_id"].to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in group.links], columns=["a", "b"], dtype="int64")

    return rows.groupBy("family", "part").applyInPandas(link, "a long, b long")


def family_links(docs: DataFrame, families: DataFrame) -> DataFrame:
    """Pairs of linked documents that connect each group of linked documents.

    ``families`` has ``doc_id``, ``family`` and ``n_shingles``."""

    @F.pandas_udf("binary")
    def runs(texts: pd.Series) -> pd.Series:
        return pd.Series([shingles(x).tobytes() for x in texts])

    n_parts = lambda of: F.ceil(F.sum("n_shingles") / F.lit(PART)).cast("int").alias(of)
    dealt = lambda n: F.pmod(F.xxhash64("doc_id"), F.col(n)).cast("int")
    sizes = families.groupBy("family").agg(n_parts("parts"))
    in_family = hash_test(families.select(F.xxhash64("doc_id").alias("hash")), 1)  # keeps most texts out of the join
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(in_family(F.xxhash64("doc_id")))
    members = texts.join(families.join(sizes, "family"), "doc_id")
    members = saved(members.select("doc_id", "family", "n_shingles", "parts", runs("text").alias("runs")), "members")
    every = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    first = F.col("doc_id") == F.col("family")
    once = members.where(~first).withColumn("part", dealt("parts")).unionByName(members.where(first).withColumn("part", every))
    links = saved(link_parts(once.withColumns({"label": F.col("doc_id"), "other": F.lit(False)})), "links")

    # What isn't connected to the first document of a large family meets the family's other parts.
    wide = members.where("parts > 1")
    labels = components(links).withColumnRenamed("id", "doc_id")
    labelled = wide.join(labels, "doc_id", "left").withColumn("label", F.coalesce("root", "doc_id")).drop("root")
    labelled = saved(labelled, "labelled")
    loose = labelled.where("label != family")
    other_parts = loose.groupBy("family").agg(n_parts("other_parts"))
    each_other = F.explode(F.sequence(F.lit(0), F.col("other_parts") - 1))
    numbered = lambda rows: rows.withColumn("part", F.col("part") * F.col("other_parts") + F.col("other_part")).drop("other_part", "other_parts")
    rest = numbered(labelled.join(other_parts, "family").withColumn("part", dealt("parts")).withColumn("other_part", each_other)).withColumn("other", F.lit(False))
    others = numbered(loose.join(other_parts, "family").withColumn("other_part", dealt("other_parts")).withColumn("part", every)).withColumn("other", F.lit(True))
    return links.unionByName(link_parts(rest.unionByName(others)))


def near_copy_groups(docs: DataFrame) -> DataFrame:
    """One row for each document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id that links reach.

    Two documents are linked if their sets share at least 0.8 of all members.
    Documents without a word have an empty set, aren't linked, and are their own
    component.  Documents with equal sets are linked; rows that repeat a doc_id
    each stay.  No documents give no rows."""
    signed = saved(signatures(docs), "signatures")
    equal = signed.where("digest is not null").groupBy("digest")
    classes = saved(equal.agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")), "classes")
    families = candidates(classes).join(classes.select("doc_id", "n_shingles"), "doc_id")
    roots = components(family_links(docs, saved(families, "families"))).withColumnRenamed("id", "doc_id")
    named = classes.join(roots, "doc_id", "left").select("digest", F.coalesce("root", "doc_id").alias("component_id"))
    grouped = signed.select("doc_id", "n_shingles", "digest").join(saved(named, "named"), "digest", "left")
    return grouped.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller doc_id; one of each group stays.

    All columns stay as they are."""
    gone = saved(near_copy_groups(docs).where("doc_id != component_id").select("doc_id").distinct(), "gone")
    maybe = hash_test(gone.select(F.xxhash64("doc_id").alias("hash")), 1)(F.xxhash64(F.col("doc_id").cast("long")))
    tested = docs.withColumn("_maybe", F.coalesce(maybe, F.lit(False)))
    return tested.where(~F.col("_maybe")).unionByName(tested.where("_maybe").join(gone, "doc_id", "left_anti")).select(docs.columns)


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are nearly the same, at a similarity of 0.8 on runs of five words."""
    return near_copy_groups(documents(spark, data_dir))
