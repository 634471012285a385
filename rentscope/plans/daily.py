"""The daily job: one run, a history of runs, or newly landed runs.

Every output is keyed by run (alerts, reports, logs, archives) or versioned
(state), so rerunning a job replaces exactly what it wrote before.
"""

from __future__ import annotations

import os

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.functions.text import parse_local_ts
from rentscope.operators import alerts as A
from rentscope.operators import ingest as I
from rentscope.operators import ranking as R
from rentscope.operators import scoring as S
from rentscope.operators.state import upsert_state
from rentscope.plans import common as C
from rentscope.profile import DEFAULT_PROFILE, ScoringProfile
from rentscope.session import finished_job, scratch_path
from rentscope.sources import state_store as SS
from rentscope.sources import tables as T
from rentscope.sources import writers as W
from rentscope.sources.state_history import save_history


def _report(ranked_rows: DataFrame, k: int) -> DataFrame:
    top = R.rent_per_m2(ranked_rows).where(F.col("ranking") <= k)
    rep = S.report_columns(top, keys=("search_id", "run_id"))
    if dict(rep.dtypes).get("collected_at") == "string":
        rep = rep.withColumn("collected_at", parse_local_ts(F.col("collected_at")))
    return rep


# One run ---------------------------------------------------------------------------------


def run_once(spark: SparkSession, data_dir: str, search_id: str, profile: ScoringProfile = DEFAULT_PROFILE,
             out_dir: str | None = None) -> DataFrame:
    """The job for the latest archived run of ``search_id``: report, alerts
    against the saved state, new state from all rows of the run, and a run-log
    record.  Returns the top rows with their alert marks (null when silent)."""
    base = out_dir or scratch_path(spark, f"run-{search_id}")
    runs = C.runs(spark, data_dir).where(F.col("search_id") == search_id)
    archived = T.listing_archive(spark, data_dir).where(F.col("search_id") == search_id).select("run_id").distinct()
    last = runs.join(archived, "run_id", "left_semi").orderBy(F.col("run_ts").desc(), F.col("run_id").desc()).limit(1)
    picked = last.select("run_id", "run_ts").collect()
    seen = C.seen(spark, data_dir)
    ignored = T.ignored_urls(spark, data_dir)
    if not picked:
        return spark.createDataFrame([], "run_id bigint, ranking bigint, url string, title string, score double, total_cost double, alert_type string")
    run_id, run_ts = picked[0]["run_id"], picked[0]["run_ts"]
    rows = R.distinct_sightings(T.listing_archive(spark, data_dir).where(F.col("run_id") == F.lit(run_id)))
    ranked = R.rank_listings(S.score_listings(rows, profile)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        top = ranked.where(F.col("ranking") <= profile.top_k)
        marked = A.classify(top, seen, ignored, profile)
        marked.write.mode("overwrite").parquet(os.path.join(base, "top"))
        marked = spark.read.parquet(os.path.join(base, "top"))
        W.write_top_csv(_report(ranked, profile.top_k), os.path.join(base, "report"))
        alerts = marked.where(F.col("alert_type").isNotNull()).withColumn("message", A.alert_message())
        W.add_version(alerts.select(*A.ALERT_COLUMNS, "message"), os.path.join(base, "alerts"))
        new_state = upsert_state(ranked, seen, run_ts)
        SS.state_save(new_state, ignored, os.path.join(base, "state"), version=1)
        n_alerts = alerts.count()
        n_rows = ranked.count()
        log = _log_row(spark, run_id, search_id, run_ts, n_rows, min(n_rows, profile.top_k), n_alerts, None, [])
        W.write_run_logs(log, os.path.join(base, "logs"))
    finally:
        ranked.unpersist()
    return marked.select("run_id", "ranking", "url", "title", "score", "total_cost", "alert_type")


def _log_row(spark, run_id, search_id, run_ts, n_listings, n_top, n_alerts, elapsed, pages):
    status = "sucesso" if n_listings > 0 else "erro"
    msgs = ["Carregando estado anterior"] + [f"Coletando página {p}" for p in pages]
    if n_listings > 0:
        msgs += [f"{n_listings} anúncios encontrados", f"Top {n_top} gerado", f"{n_alerts} alertas enviados", "Estado salvo"]
    else:
        msgs += ["Nenhum anúncio encontrado"]
    started = run_ts.strftime("%Y-%m-%dT%H:%M:%S.%f")
    name = f"data/logs/{search_id}/log_{run_ts:%Y-%m-%d_%H-%M-%S}_{run_id}.json"
    return spark.createDataFrame(
        [(name, run_id, search_id, started, status, n_listings, n_top, n_alerts, elapsed, msgs)], schemas.RUN_LOGS
    )


# A history of runs ----------------------------------------------------------------------------


def write_history(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE,
                  out_dir: str | None = None) -> str:
    """Applies every archived run in (run_ts, run_id) order, carrying one state
    for all searches, as a single query.  Writes:

    * ``alerts``: alerts by run, in versions (see ``rentscope.sources.writers``);
    * ``states``: the state after every run (see ``rentscope.sources.state_history``);
    * ``state/v=<n>``: the final state snapshot, marked complete last.
    """
    base = out_dir or scratch_path(spark, "history")
    runs = C.runs(spark, data_dir)
    seen = C.seen(spark, data_dir)
    ignored = T.ignored_urls(spark, data_dir)
    # The ranked archive feeds the series, the alerts and the final state; it
    # is written once and read back, so scoring and ranking run once.  Only what these need is
    # taken along, as removing copies of rows costs more with each column.
    needed = [c for c in A.ALERT_COLUMNS if c not in ("alert_type", "prev_score")] + ["run_ts", "recorded"]
    C.ranked_with_records(spark, data_dir, profile).select(*needed).write.mode("overwrite").parquet(os.path.join(base, "ranked"))
    ranked = spark.read.parquet(os.path.join(base, "ranked"))
    alerts, carried, final = C.history(ranked, runs, seen, ignored, profile)
    W.add_version(alerts.select(*A.ALERT_COLUMNS), os.path.join(base, "alerts"))
    save_history(carried, seen, os.path.join(base, "states"))
    SS.state_save(final, ignored, os.path.join(base, "state"), version=1)
    return base


def saved_history(spark: SparkSession, data_dir: str) -> str:
    """The folder of ``write_history`` for these tables as they are now.  Only where no
    finished job has left one are the runs applied again."""
    inputs = [T.table_path(data_dir, name) for name in ("listing_archive", "search_runs", "seen_state", "ignored_urls")]
    return finished_job(spark, "history", inputs, lambda: write_history(spark, data_dir))


# Landed pages ----------------------------------------------------------------------------------


def collect_and_archive(spark: SparkSession, pages: DataFrame, base: str, policy: str = "stop_on_failure") -> dict:
    """Collects listings from landed pages and writes them as JSON per run,
    rejected ads with their reason and source fetch, and page outcome counts
    per run.  Pages are parsed and validated once, into a stored table that the
    three outputs read.  The listings are kept in versions, which
    lets a rerun of a run replace exactly its listings, also by none; the
    quarantine and the outcome counts belong to this job's folder and are
    written whole."""
    landed = scratch_path(spark, "elements")
    I.fetch_elements(pages).write.parquet(landed)
    elements = spark.read.parquet(landed)
    listings, rejected, outcomes = I.collect_listings(elements, policy)
    paths = {
        "listings": os.path.join(base, "listings"),
        "rejected": os.path.join(base, "rejected"),
        "outcomes": os.path.join(base, "page_outcomes"),
    }
    W.write_raw_listings(listings, paths["listings"], runs=elements.select("run_id"))
    W.write_clustered(rejected, paths["rejected"])
    W.write_clustered(outcomes, paths["outcomes"])
    return paths


def monitor_landed(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE,
                   out_dir: str | None = None) -> str:
    """The daily job over the runs that have landed pages: collect, score,
    report the top ten, alert and carry the saved state forward run by run.
    A run without accepted listings fails and leaves no report, no alerts and
    no state change, but gets an 'erro' log record."""
    base = out_dir or scratch_path(spark, "landed")
    pages = T.result_pages(spark, data_dir)
    paths = collect_and_archive(spark, pages, os.path.join(base, "archive"))
    listings = W.read_raw_listings(spark, paths["listings"], schemas.COLLECTED_LISTINGS)
    runs = C.runs(spark, data_dir).join(pages.select("run_id").distinct(), "run_id", "left_semi")
    apply_runs(spark, base, listings, runs, C.seen(spark, data_dir), T.ignored_urls(spark, data_dir), pages, profile)
    return base


def monitor_year(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE) -> str:
    """The daily job over all runs: those with archived listings, and then those that
    only have landed pages, with one state carried through both."""
    base = scratch_path(spark, "year")
    pages = T.result_pages(spark, data_dir)
    I.fetch_elements(pages).write.parquet(os.path.join(base, "elements"))
    landed, rejected, _ = I.collect_listings(spark.read.parquet(os.path.join(base, "elements")))
    W.write_clustered(rejected, os.path.join(base, "rejected"))
    # Copies are removed once, from all listings together.
    archived = T.listing_archive(spark, data_dir).withColumn("collected_at", parse_local_ts("collected_at"))
    landed = landed.join(archived.select("run_id").distinct(), "run_id", "left_anti")
    apply_runs(spark, base, archived.unionByName(landed), C.runs(spark, data_dir), C.seen(spark, data_dir),
               T.ignored_urls(spark, data_dir), pages, profile)
    return base


def saved_year(spark: SparkSession, data_dir: str) -> str:
    """The folder of ``monitor_year`` for these tables as they are now (see ``saved_history``)."""
    names = ("listing_archive", "result_pages", "search_runs", "seen_state", "ignored_urls")
    return finished_job(spark, "whole_year", [T.table_path(data_dir, name) for name in names], lambda: monitor_year(spark, data_dir))


def apply_runs(spark: SparkSession, base: str, listings: DataFrame, runs: DataFrame, seen: DataFrame, ignored: DataFrame,
               pages: DataFrame, profile: ScoringProfile) -> None:
    """Applies ``runs`` in order and writes what the daily job leaves of each: ``ranked``
    listings with the time of their run, ``alerts``, the top-ten ``report``, the ``states`` after each run, what it ``added``
    to the state, the final ``state`` and a record in ``logs``."""
    ranked = R.rank_listings(S.score_listings(C.with_records(R.distinct_sightings(listings, whole=True), runs), profile))
    ranked.write.mode("overwrite").parquet(os.path.join(base, "ranked"))
    ranked = spark.read.parquet(os.path.join(base, "ranked"))
    alerts, carried, final = C.history(ranked, runs, seen, ignored, profile)
    W.add_version(alerts.select(*A.ALERT_COLUMNS), os.path.join(base, "alerts"))
    W.write_top_csv(_report(ranked, profile.top_k), os.path.join(base, "report"))
    save_history(carried, seen, os.path.join(base, "states"))
    carried.where(~F.col("known_before")).groupBy("run_id").agg(F.count("*").alias("n_added")).write.parquet(os.path.join(base, "added"))
    SS.state_save(final, ignored, os.path.join(base, "state"), version=1)
    # One log record for each run.
    alerts_back = W.latest_versions(spark, os.path.join(base, "alerts"), schema=schemas.ALERTS)
    n_alerts = alerts_back.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    n_rows = ranked.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_listings"))
    fetched = pages.groupBy("run_id").agg(
        F.max("fetched_at").alias("_last"), F.array_sort(F.collect_set("page_no")).alias("_pages")
    )
    logs = run_log_rows(runs, n_rows, n_alerts, fetched, profile.top_k)
    W.write_run_logs(logs, os.path.join(base, "logs"))


def run_log_rows(runs: DataFrame, n_rows: DataFrame, n_alerts: DataFrame, fetched: DataFrame, k: int) -> DataFrame:
    """Run-log records: status, counts, elapsed seconds from run start to the
    last page fetch (2 places) and the job's messages."""
    df = runs.join(n_rows, "run_id", "left").join(n_alerts, "run_id", "left").join(fetched, "run_id", "left")
    n = F.coalesce("n_listings", F.lit(0)).cast("long")
    top = F.least(n, F.lit(k)).cast("long")
    na = F.when(n > 0, F.coalesce("n_alerts", F.lit(0))).otherwise(0).cast("long")
    pages_msgs = F.transform(F.coalesce("_pages", F.array().cast("array<int>")), lambda p: F.format_string("Coletando página %d", p))
    ok_msgs = F.array(
        F.format_string("%d anúncios encontrados", n),
        F.format_string("Top %d gerado", top),
        F.format_string("%d alertas enviados", na),
        F.lit("Estado salvo"),
    )
    msgs = F.concat(
        F.array(F.lit("Carregando estado anterior")),
        pages_msgs,
        F.when(n > 0, ok_msgs).otherwise(F.array(F.lit("Nenhum anúncio encontrado"))),
    )
    elapsed = F.round(F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("_last")) / 1e6, 2)
    return df.select(
        F.format_string(
            "data/logs/%s/log_%s_%d.json", F.col("search_id"), F.date_format("run_ts", "yyyy-MM-dd_HH-mm-ss"), F.col("run_id")
        ).alias("log_file"),
        "run_id",
        "search_id",
        F.date_format("run_ts", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("started_at"),
        F.when(n > 0, "sucesso").otherwise("erro").alias("status"),
        n.alias("n_listings"),
        F.when(n > 0, top).otherwise(0).cast("long").alias("n_top"),
        na.alias("n_alerts"),
        elapsed.alias("elapsed_s"),
        msgs.alias("messages"),
    )
