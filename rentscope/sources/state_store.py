"""Saved state: versioned Parquet snapshots, and the JSON state document.

A snapshot version is a folder ``<root>/v=<n>`` written in full and then marked
with ``_SUCCESS`` by the committer.  Readers take the newest complete version,
so a job never overwrites the snapshot it is reading, a crash mid-write leaves
the previous version in force, and earlier versions stay readable.
"""

from __future__ import annotations

import os
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def complete_versions(spark: SparkSession, root: str, name: str = "v") -> list[int]:
    """Numbers of the folders ``<name>=<number>`` under ``root`` that carry a ``_SUCCESS`` marker."""
    fs, p, jvm = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        m = re.fullmatch(rf"{name}=(\d+)", st.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            out.append(int(m.group(1)))
    return sorted(out)


def _empty(spark, schema):
    return spark.createDataFrame([], schema)


def state_load(spark: SparkSession, root: str, version: int | None = None):
    """(seen, ignored) from the newest complete snapshot (or ``version``).  A
    missing root gives two empty tables."""
    versions = complete_versions(spark, root)
    if version is not None:
        versions = [v for v in versions if v <= version]
    if not versions:
        return _empty(spark, schemas.SEEN), _empty(spark, schemas.IGNORED_URLS)
    v = versions[-1]
    base = os.path.join(root, f"v={v}")
    seen = spark.read.schema(schemas.SEEN).parquet(os.path.join(base, "seen"))
    ign_path = os.path.join(base, "ignored")
    ignored = (
        spark.read.schema(schemas.IGNORED_URLS).parquet(ign_path)
        if path_exists(spark, ign_path)
        else _empty(spark, schemas.IGNORED_URLS)
    )
    return seen, ignored


def state_save(seen: DataFrame, ignored: DataFrame, root: str, version: int) -> str:
    """Writes the whole state as version ``version``; the ``_SUCCESS`` marker of
    the ``seen`` part is written last, after the ignore list."""
    spark = seen.sparkSession
    base = os.path.join(root, f"v={version}")
    ignored.select("url").write.mode("overwrite").parquet(os.path.join(base, "ignored"))
    seen.select("url", "first_seen", "last_score").write.mode("overwrite").parquet(os.path.join(base, "seen"))
    mark_complete(spark, base)
    return base


def mark_complete(spark: SparkSession, folder: str) -> None:
    fs, p, jvm = _fs(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(p, "_SUCCESS"), True).close()


# JSON state document ---------------------------------------------------------------


def export_state_document(seen_raw: DataFrame, ignored: DataFrame, path: str, partitions: int | None = None) -> None:
    """Writes the state as one UTF-8 JSON document
    ``{"ignored": [...], "seen": {url: {"first_seen": ..., "last_score": ...}}}``.

    The document is written as ordered line fragments spread over range
    partitions: the part files, concatenated in name order, are the document,
    and no task or driver ever holds the whole state.  Each line is also valid
    on its own after its leading comma, which is how ``read_exported_state``
    reads it back in parallel."""
    spark = seen_raw.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ign = ignored.distinct().select(
        F.lit(1).alias("section"),
        F.col("url").alias("key"),
        F.expr("substring(to_json(array(url)), 2, length(to_json(array(url))) - 2)").alias("text"),
    )
    entry = F.to_json(
        F.create_map(
            F.col("url"),
            F.struct(F.col("first_seen").cast("string").alias("first_seen"), F.col("last_score").cast("double").alias("last_score")),
        ),
        {"ignoreNullFields": "false"},
    )
    seen = seen_raw.withColumn("_e", entry).select(
        F.lit(3).alias("section"), F.col("url").alias("key"), F.expr("substring(_e, 2, length(_e) - 2)").alias("text")
    )
    fixed = spark.createDataFrame(
        [(0, "", '{"ignored":['), (2, "", '],"seen":{'), (4, "", "}}")], "section int, key string, text string"
    )
    body = ign.unionByName(seen)
    firsts = body.groupBy("section").agg(F.min("key").alias("_first"))
    body = body.join(F.broadcast(firsts), "section").select(
        "section", "key", F.when(F.col("key") == F.col("_first"), F.col("text")).otherwise(F.concat(F.lit(","), "text")).alias("text")
    )
    lines = fixed.unionByName(body)
    (
        lines.repartitionByRange(n, "section", "key")
        .sortWithinPartitions("section", "key")
        .select("text")
        .write.mode("overwrite")
        .option("encoding", "UTF-8")
        .text(path)
    )


def read_exported_state(spark: SparkSession, path: str):
    """(seen_raw, ignored) from a document written by ``export_state_document``,
    parsed line by line in parallel."""
    lines = spark.read.text(path).select(F.regexp_replace("value", "^,", "").alias("t"))
    body = lines.where(~F.col("t").isin('{"ignored":[', '],"seen":{', "}}"))
    seen = (
        body.where(F.col("t").endswith("}"))
        .select(F.explode(F.from_json(F.concat(F.lit("{"), "t", F.lit("}")), "map<string, struct<first_seen:string, last_score:double>>")).alias("url", "v"))
        .select("url", F.col("v.first_seen").alias("first_seen"), F.col("v.last_score").alias("last_score"))
    )
    ignored = body.where(~F.col("t").endswith("}")).select(
        F.explode(F.from_json(F.concat(F.lit("["), "t", F.lit("]")), "array<string>")).alias("url")
    )
    return seen, ignored
