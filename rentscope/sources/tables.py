"""The landed tables of a data folder, read with declared schemas.

A data folder holds one Parquet dataset per table (``<folder>/<name>.parquet``).
Column pruning and filters reach the Parquet scan because nothing here
materialises rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentscope import schemas
from rentscope.sources.state_store import path_exists

TABLES = {
    "searches": schemas.SEARCHES,
    "search_runs": schemas.SEARCH_RUNS,
    "result_pages": schemas.RESULT_PAGES,
    "listing_archive": schemas.LISTING_ARCHIVE,
    "seen_state": schemas.SEEN_STATE_RAW,
    "ignored_urls": schemas.IGNORED_URLS,
    "run_logs": schemas.RUN_LOGS,
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def searches(spark, data_dir):
    return read_table(spark, data_dir, "searches")


def search_runs(spark, data_dir):
    return read_table(spark, data_dir, "search_runs")


def result_pages(spark, data_dir):
    return read_table(spark, data_dir, "result_pages")


def listing_archive(spark, data_dir):
    return read_table(spark, data_dir, "listing_archive")


def seen_state(spark, data_dir):
    return read_table(spark, data_dir, "seen_state")


def ignored_urls(spark, data_dir):
    """The ignore list; empty if there is none yet."""
    if not path_exists(spark, table_path(data_dir, "ignored_urls")):
        return spark.createDataFrame([], schemas.IGNORED_URLS)
    return read_table(spark, data_dir, "ignored_urls")


def run_logs(spark, data_dir):
    return read_table(spark, data_dir, "run_logs")


def stream_reader(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None):
    """A streaming DataFrame over a Parquet dataset.  A dataset stored as one
    file is watched through its folder with a file-name filter."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fs.exists(p) and not fs.getFileStatus(p).isDirectory():
        return reader.option("pathGlobFilter", p.getName()).parquet(p.getParent().toString())
    return reader.parquet(path)


def scan_pages(spark: SparkSession, path: str, file_format: str = "parquet") -> DataFrame:
    """Landed result pages in place of a live fetch: ``parquet`` with the declared
    page schema, or ``html`` files (one page per file, keys taken from a
    ``<search_id>/<run_id>/<page_no>_<attempt>.html`` layout)."""
    if file_format not in ("parquet", "html"):
        raise ValueError(f"unknown page format {file_format!r}")
    if file_format == "parquet":
        return spark.read.schema(schemas.RESULT_PAGES).parquet(path)
    from pyspark.sql import functions as F

    raw = (
        spark.read.option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.html")
        .text(path)
        .select("value", F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_modification_time").alias("_t"))
    )
    parts = F.regexp_extract(F.col("_f"), r"/([^/]+)/(\d+)/(\d+)_(\d+)\.html$", 0)
    return raw.where(parts != "").select(
        F.regexp_extract("_f", r"/([^/]+)/(\d+)/(\d+)_(\d+)\.html$", 1).alias("search_id"),
        F.regexp_extract("_f", r"/([^/]+)/(\d+)/(\d+)_(\d+)\.html$", 2).cast("long").alias("run_id"),
        F.regexp_extract("_f", r"/([^/]+)/(\d+)/(\d+)_(\d+)\.html$", 3).cast("int").alias("page_no"),
        F.regexp_extract("_f", r"/([^/]+)/(\d+)/(\d+)_(\d+)\.html$", 4).cast("int").alias("attempt"),
        F.lit(200).alias("http_status"),
        F.col("value").alias("html"),
        F.col("_t").cast("timestamp_ntz").alias("fetched_at"),
    )
