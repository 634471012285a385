"""Finding documents of equal text without shuffling the documents that have no copy.

Two passes share one Bloom filter.  The first sets bits for the hash of every
text and remembers which bits were set twice.  The second tests every hash
against those bits.  Texts that have a copy always pass the test, so that only
rows that pass are grouped; all others go straight through.  A filter that has
become too full lets more rows pass and changes no result.

Group sizes are stored before they are joined, so that adaptive execution can
split a group of very many copies.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from rentscope.llm.bloom import MOST_BITS, hash_test
from rentscope.llm.tables import documents, saved


@F.pandas_udf(StringType())
def text_digest(texts: pd.Series) -> pd.Series:
    """SHA-256 of each text in UTF-8, with A-Z in lower case and null as empty."""
    return pd.Series([sha256((x or "").encode().lower()).hexdigest() for x in texts], dtype=object)


def copy_groups(docs: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """One row for each document: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal if they are the same after A-Z are put in lower case; null
    counts as empty.  Of equal texts the one with the largest doc_id stays.  Rows
    that repeat a doc_id along with its text count each, and stay or go together.
    No documents give no rows."""
    digests = saved(docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_digest("text").alias("text_sha256")), "digests")
    hashed = digests.withColumn("hash", F.xxhash64("text_sha256"))
    tested = hashed.withColumn("maybe", hash_test(hashed, 2, most_bits)("hash"))
    alone = tested.where(~F.col("maybe")).select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256")
    maybe = tested.where("maybe").select("doc_id", "text_sha256")
    groups = saved(maybe.groupBy("text_sha256").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")), "groups")
    grouped = maybe.join(groups, "text_sha256").select(alone.columns)
    kept = F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return alone.unionByName(grouped).select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without those whose text a document with a larger doc_id repeats.

    Only documents that may have a copy are joined.  All columns stay as they are."""
    digests = saved(docs.select("doc_id", text_digest("text").alias("_digest")), "digests")
    hashed = digests.select("doc_id", "_digest", F.xxhash64("_digest").alias("hash"))
    test = hash_test(hashed, 2)
    stays = saved(hashed.where(test("hash")).groupBy("_digest").agg(F.max("doc_id").alias("_keep_id")), "groups")
    tested = docs.withColumn("_digest", text_digest("text")).withColumn("_maybe", test(F.xxhash64("_digest")))
    same = (F.col("d._digest") == F.col("s._digest")) & F.col("d.doc_id").eqNullSafe(F.col("s._keep_id"))
    maybe = tested.where("_maybe").alias("d").join(stays.alias("s"), same, "left_semi")
    return tested.where(~F.col("_maybe")).unionByName(maybe).select(docs.columns)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return copy_groups(documents(spark, data_dir))
