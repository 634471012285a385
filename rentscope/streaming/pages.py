"""Ingesting result pages as they land.

Pages of one run may land over several micro-batches, and a late retry may
land days later.  Each micro-batch therefore (1) parses its pages and stores their
ads in a landing table, one folder per batch, and (2) recollects the listings of
every run it touched from all landed ads of that run, replacing those runs'
listings, rejected ads and page outcomes, also where nothing is left of them.
Both writes have a folder for each batch, so a replayed batch rewrites the
same files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators import ingest as I
from rentscope.session import scratch_path
from rentscope.sources import tables as T
from rentscope.sources import writers as W


class PageIngest:
    def __init__(self, base: str, policy: str = "stop_on_failure"):
        self.base = base
        self.policy = policy
        self.landing = os.path.join(base, "landing")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        I.fetch_elements(batch).write.mode("overwrite").parquet(os.path.join(self.landing, f"batch_id={batch_id}"))
        landed = spark.read.parquet(self.landing)
        touched = landed.where(F.col("batch_id") == batch_id).select("run_id").distinct()
        elements = landed.drop("batch_id").join(touched, "run_id", "left_semi")
        listings, rejected, outcomes = I.collect_listings(elements, self.policy)
        version = batch_id + 1
        W.write_raw_listings(listings, os.path.join(self.base, "listings"), runs=touched, version=version)
        W.add_version(rejected, os.path.join(self.base, "rejected"), version, runs=touched)
        W.add_version(outcomes, os.path.join(self.base, "page_outcomes"), version)


def page_stream(spark: SparkSession, pages_path: str, base: str, max_files_per_trigger: int | None = None):
    ingest = PageIngest(base)
    return (
        T.stream_reader(spark, pages_path, schemas.RESULT_PAGES, max_files_per_trigger)
        .writeStream.foreachBatch(ingest.process)
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )


def run_page_stream(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                    max_files_per_trigger: int | None = None) -> str:
    """Ingests every landed page of ``data_dir`` as a stream; returns the output
    folder (``listings`` as JSON per run, ``rejected``, ``page_outcomes``)."""
    base = out_dir or scratch_path(spark, "page_stream")
    q = page_stream(spark, T.table_path(data_dir, "result_pages"), base, max_files_per_trigger)
    q.awaitTermination()
    return base
