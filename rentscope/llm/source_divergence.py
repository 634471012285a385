"""How the sources of a language differ in the words they use.

Terms are counted within each task before anything is shuffled.  What a language
uses too rarely is left out, and a term's share in a source is its smoothed count
over all counts there, in billionths.  Sources are compared pairwise over all terms
(see ``group_distances``), block by block: a block holds some of the terms, for the
sources of one or two tiles, so that no task holds a whole language."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.group_distances import QuadTree
from rentscope.llm.tables import documents, saved

#: Letters are A to Z and whatever is not ASCII; everything else becomes a space, and only A to Z become small.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower()
COUNTED = "lang string, source string, term string, n long, n_docs long"
COUNTED_ARROW = pa.schema([(c.split()[0], pa.int64() if c.endswith("long") else pa.string()) for c in COUNTED.split(", ")])
#: Terms that a task counts before it hands them on, terms in a block, and sources in a tile.
HELD_TERMS, BLOCK_TERMS, TILE = 300_000, 16_384, 256
DISTANCES = "lang string, one string, other string, value long"


def count_terms(docs: DataFrame) -> DataFrame:
    """Occurrences of each term by language and source, and the documents with it, as partial counts of each task."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, docs_with = defaultdict(Counter), defaultdict(Counter)
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts):
                words = text.as_py().translate(TERM_BYTES).split()
                terms[lang, source].update(words)
                docs_with[lang, source].update(set(words))
            if sum(map(len, terms.values())) > HELD_TERMS:
                yield from as_batches(terms, docs_with)
                terms.clear()
                docs_with.clear()
        yield from as_batches(terms, docs_with)

    def as_batches(terms, docs_with) -> Iterator[pa.RecordBatch]:
        for group, counts in terms.items():
            keys, n = list(counts), len(counts)
            lang, source = (pa.DictionaryArray.from_arrays(np.zeros(n, np.int32), [name]).cast(pa.string()) for name in group)
            with_term = list(map(docs_with[group].__getitem__, keys))
            columns = [lang, source, pa.array(keys, pa.binary()).cast(pa.string()), pa.array(counts.values()), pa.array(with_term)]
            yield pa.record_batch([c.cast(f.type) for c, f in zip(columns, COUNTED_ARROW)], COUNTED_ARROW)

    return docs.mapInArrow(count, COUNTED)


def share(n: str, total: str) -> F.Column:
    """A smoothed share in billionths, never 0.  Decimals keep it exact however large the counts are."""
    return F.expr(f"1 + (1000000000BD * ({n} + 5)) div ({total} + 5 * n_terms)")


def frequent_terms(counted: DataFrame, min_docs: int) -> DataFrame:
    """Counts of terms that stand in at least ``min_docs`` documents of their language, with the count there (``in_lang``)."""
    by_term = Window.partitionBy("lang", "term")
    # Dealt out by language and term, the rows serve both the sums and the window.
    sums = counted.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
    return (
        sums.withColumns({"in_lang": F.sum("n").over(by_term), "docs": F.sum("n_docs").over(by_term)})
        .where(F.col("docs") >= min_docs)
        .select("lang", "source", "term", "n", "in_lang")
    )


def block_distances(key: tuple, terms: pd.DataFrame, sources: pd.DataFrame) -> pd.DataFrame:
    """Distances between the sources of one or two tiles over the terms of one block."""
    lang, _, first_tile, last_tile = key
    sources = sources.sort_values("number")
    row = np.searchsorted(sources["number"], terms["source_number"])
    names, column = np.unique(terms["term"].to_numpy(str), return_inverse=True)
    # Terms that the same sources use stand together, so that empty quadrants are large.
    used_by = np.zeros((len(sources), len(names)), bool)
    used_by[row, column] = True
    place = np.empty(len(names), np.int64)
    place[np.lexsort(used_by[::-1])] = np.arange(len(names))
    empty = sources["empty"].fillna(0).to_numpy(np.int64)
    apart = QuadTree(row, place[column], terms["p"].to_numpy(np.int64), empty, len(names)).distances()
    tile = sources["tile"].to_numpy()
    i, j = np.nonzero(np.triu((tile[:, None] == first_tile) & (tile == last_tile), 1))
    name = sources["source"].to_numpy()
    return pd.DataFrame({"lang": lang, "one": name[i], "other": name[j], "value": apart[i, j]})


def source_divergence(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Compares the sources of each language: rows (lang, source, part, item, value, rank).

    Part ``pair`` has every other source of the language, furthest first; ``value`` sums
    the differences in share over all terms that stand in ``min_docs`` documents of
    the language.  Part ``term`` has the ``top_terms`` terms that the source uses most above
    the share that they have in the whole language.

    Needs the columns ``text``, ``lang`` and ``source``; others are left out, and nulls count as
    empty text.  A source without frequent terms is compared by its smoothed
    shares, and a language without such terms has distances of 0.  No documents give no rows."""
    narrow = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    terms = saved(frequent_terms(count_terms(narrow), min_docs), "term_counts")
    by_lang = Window.partitionBy("lang")  # one row for each source
    sizes = narrow.groupBy("lang", "source").agg(F.lit(0).alias("zero")).join(
        terms.groupBy("lang", "source").agg(F.sum("n").alias("in_source")), ["lang", "source"], "left"
    )
    n_terms = terms.groupBy("lang").agg(F.countDistinct("term").alias("n_terms"))
    sources = sizes.join(n_terms, "lang", "left").select(
        "lang",
        "source",
        F.coalesce("in_source", F.lit(0)).alias("in_source"),
        F.coalesce("n_terms", F.lit(0)).alias("n_terms"),
        F.coalesce(F.sum("in_source").over(by_lang), F.lit(0)).alias("lang_total"),
        (F.row_number().over(by_lang.orderBy("source")) - 1).alias("number"),
        F.count("*").over(by_lang).alias("n_sources"),
    )
    sources = saved(sources.withColumn("empty", F.when(F.col("n_terms") > 0, share("0", "in_source"))), "sources")
    shares = terms.join(sources, ["lang", "source"]).withColumn("p", share("n", "in_source"))

    above = shares.withColumn("value", F.col("p") - share("in_lang", "lang_total")).where("value > 0")
    top = ranked(above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    n_blocks = F.ceil(F.greatest("n_terms", F.lit(1)) / BLOCK_TERMS)
    tile, tiles = F.floor(F.col("number") / TILE), F.explode(F.sequence(F.lit(0), F.floor((F.col("n_sources") - 1) / TILE)))
    key = [F.col("lang"), F.col("block"), F.least("tile", "beside").alias("first_tile"), F.greatest("tile", "beside").alias("last_tile")]
    in_blocks = shares.withColumns({"block": F.pmod(F.xxhash64("term"), n_blocks), "tile": tile}).withColumn("beside", tiles)
    all_blocks = sources.withColumn("block", F.explode(F.sequence(F.lit(0), n_blocks - 1))).withColumn("tile", tile).withColumn("beside", tiles)
    keys = ["lang", "block", "first_tile", "last_tile"]
    parts = (
        in_blocks.select(*key, F.col("number").alias("source_number"), "term", "p")
        .groupBy(*keys)
        .cogroup(all_blocks.select(*key, "number", "tile", "source", "empty").groupBy(*keys))
        .applyInPandas(block_distances, DISTANCES)
    )
    apart = parts.groupBy("lang", "one", "other").agg(F.sum("value").alias("value"))
    both = F.explode(F.array(F.struct(F.col("one").alias("source"), F.col("other").alias("item")), F.struct(F.col("other").alias("source"), F.col("one").alias("item"))))
    pairs = apart.select("lang", both.alias("pair"), "value").select("lang", "pair.source", F.lit("pair").alias("part"), "pair.item", "value")
    return ranked(pairs).unionByName(top.where(F.col("rank") <= top_terms))


def ranked(rows: DataFrame) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return rows.withColumn("rank", F.row_number().over(order))


def document_source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language lie apart, and the terms that set each of them off."""
    return source_divergence(documents(spark, data_dir), min_docs=30, top_terms=50)
