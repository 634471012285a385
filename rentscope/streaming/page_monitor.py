"""The daily job fed by result pages as they land.

A page may land late or in any order, so a run is never closed.  Each micro-batch
collects, scores and ranks the runs of its pages anew from all their pages so far.
That can change what a url was worth in these runs, and so its alerts there and in
any later run of any search.  Only urls of these runs are looked at again, from the
first of these runs on, starting from the state before it.  The alerts of a run
are replaced together: those of other urls are carried over.

Every output has one folder for each batch, and the ledger, written last, tells
which batch holds a run's latest listings and alerts.  A replayed batch therefore
replaces only what it wrote itself, and nothing is sent twice.  ``corrections``
lists what each batch sends, and which alerts sent before no longer hold.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from rentscope import schemas
from rentscope.functions.text import local_time
from rentscope.operators import alerts as A
from rentscope.operators import ingest as I
from rentscope.operators import ranking as R
from rentscope.operators import scoring as S
from rentscope.operators.state import carry_state, final_state, history_alerts, run_scores
from rentscope.plans import common as C
from rentscope.plans.daily import _report
from rentscope.profile import DEFAULT_PROFILE, ScoringProfile
from rentscope.session import scratch_path
from rentscope.sources import state_store as SS
from rentscope.sources import tables as T
from rentscope.sources import writers as W

#: A run's place in the order in which runs count.
Place = tuple[dt.datetime, int]


def before(place: Place) -> Column:
    """Whether a row's run comes before ``place``.  The first part alone reaches the scan."""
    at = local_time(place[0])
    return (F.col("run_ts") <= at) & ((F.col("run_ts") < at) | (F.col("run_id") < place[1]))


class PageMonitor:
    """The work on each batch of pages.  ``run_records`` gives the completion records of all runs so far.

    The whole state is saved before a batch's first run whenever ``snapshot_runs`` runs or
    more lie between it and the last saved state that still holds."""

    def __init__(self, base: str, run_records, seen: DataFrame, ignored: DataFrame,
                 profile: ScoringProfile = DEFAULT_PROFILE, policy: str = "stop_on_failure", snapshot_runs: int = 1000):
        self.base, self.run_records, self.seen, self.ignored = base, run_records, seen, ignored
        self.profile, self.policy, self.snapshot_runs = profile, policy, snapshot_runs

    def folder(self, name: str, batch_id: int | None = None) -> str:
        return os.path.join(self.base, name, *([] if batch_id is None else [f"batch_id={batch_id}"]))

    def stored(self, df: DataFrame, name: str, batch_id: int) -> DataFrame:
        """Writes a batch's rows, sorted by run so that reads of some runs skip the others, and reads them back."""
        path = self.folder(name, batch_id)
        W.write_clustered(df, path)
        return df.sparkSession.read.schema(df.schema).parquet(path)

    def rows(self, spark: SparkSession, name: str, schema: StructType, before_batch: int | None = None) -> DataFrame:
        """Rows of all batches with their ``batch_id``, or of those before one; none if nothing was written yet."""
        schema = StructType([*schema, StructField("batch_id", LongType())])
        if not SS.path_exists(spark, self.folder(name)):
            return spark.createDataFrame([], schema)
        found = spark.read.schema(schema).parquet(self.folder(name))
        return found if before_batch is None else found.where(F.col("batch_id") < before_batch)

    def current(self, spark: SparkSession, name: str, schema: StructType, before_batch: int | None = None) -> DataFrame:
        """Rows of ``name`` from the batch that holds the latest listings of their run, or its latest alerts."""
        ledger = self.rows(spark, "ledger", schemas.PAGE_LEDGER, before_batch)
        if name != "alerts":
            ledger = ledger.where("collected")
        latest = ledger.groupBy("run_id").agg(F.max("batch_id").alias("batch_id"))
        return self.rows(spark, name, schema, before_batch).join(latest, ["run_id", "batch_id"], "left_semi").drop("batch_id")

    def saved_before(self, spark: SparkSession, place: Place, batch_id: int) -> tuple[int, Place | None]:
        """The batch whose saved state is nearest before ``place`` and still holds, and its own place.

        A saved state holds until a later batch collects a run before its place.  There is one row for each batch."""
        batches = self.rows(spark, "ledger", schemas.PAGE_LEDGER, batch_id).where("collected").groupBy("batch_id").agg(F.min(F.struct("run_ts", "run_id")).alias("first"))
        firsts = {r["batch_id"]: tuple(r["first"]) for r in batches.collect()}
        for batch in sorted(firsts, reverse=True):
            if firsts[batch] <= place and SS.path_exists(spark, os.path.join(self.folder("states", batch), "_SUCCESS")):
                return batch, firsts[batch]
            place = min(place, firsts[batch])
        return -1, None

    def state_before(self, spark: SparkSession, place: Place, batch_id: int | None = None, urls: DataFrame | None = None) -> DataFrame:
        """The state that the runs before ``place`` left, of all urls or of some."""
        batch_id = 1 << 62 if batch_id is None else batch_id
        saved, since = self.saved_before(spark, place, batch_id)
        some = (lambda df: df) if urls is None else (lambda df: df.join(urls, "url", "left_semi"))
        state = self.seen if since is None else self.rows(spark, "states", schemas.SEEN).where(F.col("batch_id") == saved).drop("batch_id")
        scores = self.current(spark, "scores", schemas.RUN_SCORES, batch_id).where(before(place))
        if since is not None:
            scores = scores.where((F.col("run_ts") >= local_time(since[0])) & ~before(since))
        return final_state(some(scores), some(state))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = I.fetch_elements(batch)
        new = self.stored(landed, "landing", batch_id).select("run_id")
        # Pages of a run without a completion record wait for it.
        waiting = self.rows(spark, "waiting", schemas.RUN_IDS, batch_id).where(F.col("batch_id") == batch_id - 1).select("run_id")
        runs = new.union(waiting).distinct()
        touched = self.run_records(spark).join(runs, "run_id", "left_semi").select("run_id", "run_ts")
        touched = self.stored(touched, "touched", batch_id)
        self.stored(runs.join(touched, "run_id", "left_anti"), "waiting", batch_id)
        span = touched.agg(F.min("run_id").alias("low"), F.max("run_id").alias("high"), F.min(F.struct("run_ts", "run_id")).alias("first")).collect()[0]
        if span["first"] is None:
            return
        first = tuple(span["first"])
        in_span = F.col("run_id").between(span["low"], span["high"])

        # Listings of these runs, from all their pages.
        elements = spark.read.schema(landed.schema).parquet(self.folder("landing")).drop("batch_id")
        elements = elements.where(in_span).join(touched.select("run_id"), "run_id", "left_semi")
        listings, rejected, _ = I.collect_listings(elements, self.policy)
        ranked = self.stored(R.rank_listings(S.score_listings(R.distinct_sightings(listings), self.profile)), "listings", batch_id)
        self.stored(rejected, "rejected", batch_id)
        W.write_top_csv(_report(ranked, self.profile.top_k), self.folder("report", batch_id))
        scores = self.stored(run_scores(C.with_run_ts(ranked, touched)).drop("n_rows"), "scores", batch_id)

        # Their urls, also those that they no longer have, from the first of these runs on.
        old = self.current(spark, "scores", schemas.RUN_SCORES, batch_id)
        urls = scores.select("url").union(old.where(in_span).join(touched, "run_id", "left_semi").select("url")).distinct()
        later = ~before(first) & (F.col("run_ts") >= local_time(first[0]))
        untouched = old.where(later).join(touched, "run_id", "left_anti").join(urls, "url", "left_semi")
        carried = carry_state(scores.unionByName(untouched), self.state_before(spark, first, batch_id, urls))
        others = self.current(spark, "listings", ranked.schema, batch_id).where(F.col("ranking") <= self.profile.top_k)
        others = others.join(untouched.select("run_id", "url"), ["run_id", "url"], "left_semi")
        top = ranked.where(F.col("ranking") <= self.profile.top_k).unionByName(others)
        found = history_alerts(top, carried, self.ignored, self.profile.alert_min_score, self.profile.alert_margin)

        # Each of these runs, and each later one that has such a url, gets all its alerts anew.
        place = ["run_id", "run_ts"]
        affected = touched.select(*place, F.lit(True).alias("collected")).unionByName(
            untouched.select(*place).distinct().withColumn("collected", F.lit(False))
        )
        sent = self.current(spark, "alerts", schemas.ALERTS, batch_id).join(affected, "run_id", "left_semi")
        kept = sent.join(touched, "run_id", "left_anti").join(urls, "url", "left_anti")
        alerts = self.stored(found.select(*A.ALERT_COLUMNS).unionByName(kept.select(*A.ALERT_COLUMNS)), "alerts", batch_id)
        self.stored(A.corrections(sent, alerts), "corrections", batch_id)

        saved, since = self.saved_before(spark, first, batch_id)
        between = self.rows(spark, "ledger", schemas.PAGE_LEDGER, batch_id).where(before(first))
        if since is not None:
            between = between.where(~before(since))
        if between.select("run_id").distinct().count() >= self.snapshot_runs:
            self.state_before(spark, first, batch_id).write.mode("overwrite").parquet(self.folder("states", batch_id))
        self.stored(affected, "ledger", batch_id)


def run_page_monitor(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                     max_files_per_trigger: int | None = None, **options) -> PageMonitor:
    """Takes in all pages of ``data_dir`` that have landed since the last call with this
    ``out_dir``, and returns the monitor, whose ``current`` gives the alerts that hold."""
    base = out_dir or scratch_path(spark, "page_monitor")
    monitor = PageMonitor(base, lambda s: C.runs(s, data_dir), C.seen(spark, data_dir), T.ignored_urls(spark, data_dir), **options)
    pages = T.stream_reader(spark, T.table_path(data_dir, "result_pages"), schemas.RESULT_PAGES, max_files_per_trigger)
    query = (
        pages.writeStream.foreachBatch(monitor.process)
        .option("checkpointLocation", os.path.join(base, "_checkpoint"))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return monitor
