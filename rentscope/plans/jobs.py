"""The named jobs.  Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` holds the landed tables (see ``rentscope.sources.tables``).  Jobs
that write reports, archives, logs or state write under a fresh folder inside
the session's checkpoint folder and return what they read back, so the
returned rows are exactly what a consumer of those files would see.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.functions.text import local_time, parse_local_ts, strip_ws
from rentscope.operators import alerts as A
from rentscope.operators import ingest as I
from rentscope.operators import ranking as R
from rentscope.operators import scoring as S
from rentscope.operators import market as M
from rentscope.operators.search import search_filter, search_requests as build_requests
from rentscope.plans import common as C
from rentscope.plans.daily import collect_and_archive, monitor_landed, run_once, saved_history
from rentscope.profile import DEFAULT_PROFILE
from rentscope.session import scratch_path
from rentscope.sources import state_store as SS
from rentscope.sources import tables as T
from rentscope.sources import writers as W
from rentscope.sources.state_history import state_before

ARCHIVE_CUTOFF = dt.datetime(2026, 9, 1)
STATE_AS_OF = dt.datetime(2026, 5, 1)
BUSIEST_SEARCH = "rj-zona-sul-2q"


# Cleaning and scoring ----------------------------------------------------------


def clean_area_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw area text of each archived listing in square metres."""
    return S.clean_area(C.archive(spark, data_dir)).select("run_id", "seq", "area_m2")


def coerce_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rent, fees, rooms and parking of each archived listing as numbers."""
    df = S.coerce_numeric(C.archive(spark, data_dir))
    return df.select(
        "run_id",
        "seq",
        F.col("rent_n").alias("rent"),
        F.col("condo_fee_n").alias("condo_fee"),
        F.col("property_tax_n").alias("property_tax"),
        "rooms_n",
        "parking_n",
    )


def listing_total_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recomputed monthly total cost of each archived listing."""
    return S.with_total_cost(C.archive(spark, data_dir)).select("run_id", "seq", "total_cost")


def cost_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.cost_points(C.archive(spark, data_dir)).select("run_id", "seq", "total_cost", "cost_points")


def area_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.area_points(C.archive(spark, data_dir)).select("run_id", "seq", "area_m2", "area_points")


def room_band_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.room_points(C.archive(spark, data_dir)).select("run_id", "seq", "rooms_n", "room_points")


def title_location_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.location_points(C.archive(spark, data_dir)).select("run_id", "seq", "location_points")


def title_amenity_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.amenity_points(C.archive(spark, data_dir)).select("run_id", "seq", "amenity_points")


def score_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every archived listing scored out of 125."""
    return C.scored(spark, data_dir).select(
        "run_id", "seq", "search_id", "url", "total_cost", "area_m2", "location_points", "amenity_points", "score"
    )


def title_neighbourhood_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listings whose title earns another location tier than their neighbourhood would."""
    df = C.archive(spark, data_dir).select(
        "run_id",
        "seq",
        "title",
        "neighbourhood",
        S.location_points_expr(F.col("title")).alias("title_points"),
        S.location_points_expr(F.col("neighbourhood")).alias("column_points"),
    )
    return df.where(F.col("title_points") != F.col("column_points"))


# Ranking and reports ---------------------------------------------------------------


def rank_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.ranked(spark, data_dir).select("run_id", "seq", "search_id", "url", "score", "ranking")


def top_k_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    top = R.top_k(C.scored(spark, data_dir), DEFAULT_PROFILE.top_k)
    return top.select("search_id", "run_id", "ranking", "seq", "url", "score")


def rent_per_m2(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.rent_per_m2(S.clean_area(C.archive(spark, data_dir))).select("run_id", "seq", "rent_per_m2")


def report_rows(scored: DataFrame, k: int = DEFAULT_PROFILE.top_k) -> DataFrame:
    """Top-k rows of each run in report layout, keyed by search and run."""
    top = R.top_k(R.rent_per_m2(scored), k)
    rep = S.report_columns(top, keys=("search_id", "run_id"))
    return rep.withColumn("collected_at", parse_local_ts(F.col("collected_at")) if dict(rep.dtypes)["collected_at"] == "string" else F.col("collected_at"))


def top10_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top-ten report of every archived run, written as one CSV per search
    and read back from these files."""
    path = scratch_path(spark, "top10_report")
    W.write_top_csv(report_rows(C.scored(spark, data_dir, whole=True)), path)
    return W.read_top_csv(spark, path)


def monitor_history_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same reports with a folder of its own for each search and run."""
    path = scratch_path(spark, "history_reports")
    W.write_report_folders(report_rows(C.scored(spark, data_dir, whole=True)), path)
    return W.read_top_csv(spark, path)


def global_listing_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sighting ranked against all others in one total order."""
    df = C.scored(spark, data_dir).select("run_id", "seq", "url", "score")
    order = [F.col("score").desc(), F.col("url").asc(), F.col("run_id").asc(), F.col("seq").asc()]
    return R.global_rank(df, order).select("run_id", "seq", "url", "score", "global_rank")


# Alerts against the saved state ---------------------------------------------------------


def _top_rows(spark, data_dir):
    return C.ranked(spark, data_dir).where(F.col("ranking") <= DEFAULT_PROFILE.top_k)


def _classified(spark, data_dir):
    return A.classify(
        _top_rows(spark, data_dir), C.seen(spark, data_dir), T.ignored_urls(spark, data_dir)
    )


def ignored_top_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    top = _top_rows(spark, data_dir)
    ign = A.ignore_set(T.ignored_urls(spark, data_dir))
    return top.join(ign, "url", "left_semi").select("search_id", "run_id", "ranking", "url", "score")


def new_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    top = A.drop_ignored(_top_rows(spark, data_dir), T.ignored_urls(spark, data_dir))
    return A.new_alerts(top, C.seen(spark, data_dir)).select(*A.ALERT_COLUMNS)


def improved_listing_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    top = A.drop_ignored(_top_rows(spark, data_dir), T.ignored_urls(spark, data_dir))
    return A.improved_alerts(top, C.seen(spark, data_dir)).select(*A.ALERT_COLUMNS)


def run_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    out = A.alerts(_top_rows(spark, data_dir), C.seen(spark, data_dir), T.ignored_urls(spark, data_dir))
    return out.select(*A.ALERT_COLUMNS, "message")


def monitor_latest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest archived run of the busiest search, top ten with alert marks,
    judged against the saved state; writes its report, alerts, new state and log."""
    return run_once(spark, data_dir, BUSIEST_SEARCH)


# State --------------------------------------------------------------------------------


def load_seen_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.seen(spark, data_dir)


def load_ignored_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.ignore_set(T.ignored_urls(spark, data_dir))


def _latest_archived_run(spark, data_dir, search_id=None):
    runs = C.runs(spark, data_dir)
    archived = T.listing_archive(spark, data_dir).select("run_id").distinct()
    cand = runs.join(archived, "run_id", "left_semi")
    if search_id is not None:
        cand = cand.where(F.col("search_id") == search_id)
    return cand.orderBy(F.col("run_ts").desc(), F.col("run_id").desc()).limit(1)


def upsert_seen_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Saved state after merging the most recent archived run into it."""
    from rentscope.operators.state import upsert_state

    last = _latest_archived_run(spark, data_dir)
    rows = C.archive(spark, data_dir).join(F.broadcast(last.select("run_id", "run_ts")), "run_id")
    rows = S.score_listings(rows)
    run = rows.where(F.col("url") != "").groupBy("url").agg(F.min("score").alias("_score"), F.first("run_ts").alias("_ts"))
    seen = C.seen(spark, data_dir)
    return seen.join(run, "url", "full_outer").select(
        "url",
        F.when(F.col("_score").isNull(), F.col("first_seen")).otherwise(F.coalesce("first_seen", "_ts")).alias("first_seen"),
        F.coalesce(F.col("_score"), F.col("last_score")).alias("last_score"),
    )


def stale_state_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    urls = T.listing_archive(spark, data_dir).select("url").distinct()
    return C.seen(spark, data_dir).join(urls, "url", "left_anti")


def ignore_list_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.ignore_near_misses(A.ignore_set(T.ignored_urls(spark, data_dir)), T.listing_archive(spark, data_dir))


def export_state_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the saved state as one JSON document and reads it back."""
    path = scratch_path(spark, "state_document")
    SS.export_state_document(T.seen_state(spark, data_dir), T.ignored_urls(spark, data_dir), path)
    seen, _ignored = SS.read_exported_state(spark, path)
    return seen


# History of runs ---------------------------------------------------------------------


def monitor_history_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    base = saved_history(spark, data_dir)
    return W.latest_versions(spark, os.path.join(base, "alerts"), schema=schemas.ALERTS).select(*A.ALERT_COLUMNS)


def monitor_history_state(spark: SparkSession, data_dir: str) -> DataFrame:
    base = saved_history(spark, data_dir)
    seen, _ = SS.state_load(spark, os.path.join(base, "state"))
    return seen


def state_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """The carried state after the last archived run before 2026-05-01, read
    from the states that the history job has saved."""
    return state_before(spark, os.path.join(saved_history(spark, data_dir), "states"), STATE_AS_OF)


def alerts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    alerts = monitor_history_alerts(spark, data_dir)
    runs = C.runs(spark, data_dir).select("run_id", "run_ts")
    return (
        alerts.join(runs, "run_id")
        .groupBy(F.to_date("run_ts").alias("day"), "alert_type")
        .agg(F.count(F.lit(1)).alias("n_alerts"), F.countDistinct("url").alias("n_urls"))
    )


def first_sightings_per_run(spark: SparkSession, data_dir: str) -> DataFrame:
    from rentscope.operators.state import carry_state, run_scores

    runs = C.runs(spark, data_dir)
    arch = C.scored(spark, data_dir)
    rows = C.with_run_ts(arch, runs)
    carried = carry_state(run_scores(rows), C.seen(spark, data_dir))
    per_run = carried.groupBy("run_id").agg(
        F.sum(F.when(~F.col("known_before"), 1).otherwise(0)).cast("long").alias("n_new"),
        F.sum(F.when(F.col("known_before"), 1).otherwise(0)).cast("long").alias("n_known"),
    )
    base = arch.groupBy("run_id", "search_id").agg(
        F.sum(F.when(F.col("url") == "", 1).otherwise(0)).cast("long").alias("n_empty")
    )
    return base.join(per_run, "run_id", "left").select(
        "run_id",
        "search_id",
        F.coalesce("n_new", F.lit(0)).cast("long").alias("n_new"),
        F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"),
        "n_empty",
    )


def listing_score_trajectory(spark: SparkSession, data_dir: str) -> DataFrame:
    from rentscope.operators.state import run_scores

    rows = C.with_run_ts(C.scored(spark, data_dir), C.runs(spark, data_dir))
    per = run_scores(rows)
    return R.lag_within(per, ["url"], ["run_ts", "run_id"], ["score"]).select(
        "url", "run_id", "run_ts", "score", "prev_score", "n_rows"
    )


def rent_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.with_run_ts(C.archive(spark, data_dir), C.runs(spark, data_dir))
    return M.rent_changes(rows)


def conflicting_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.conflicting_sightings(C.scored(spark, data_dir))


# Run records and logs -------------------------------------------------------------------


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per archived search run: listings, top rows, alerts and known urls, with status."""
    runs = C.runs(spark, data_dir).where(F.col("run_ts") < local_time(ARCHIVE_CUTOFF))
    arch = C.archive(spark, data_dir)
    seen = C.seen(spark, data_dir)
    counts = arch.groupBy("run_id").agg(F.count(F.lit(1)).alias("n_listings"))
    known = (
        arch.where(F.col("url") != "")
        .select("run_id", "url")
        .distinct()
        .join(seen.select("url"), "url", "left_semi")
        .groupBy("run_id")
        .agg(F.count(F.lit(1)).alias("n_known"))
    )
    n_alerts = run_alerts(spark, data_dir).groupBy("run_id").agg(F.count(F.lit(1)).alias("n_alerts"))
    out = runs.join(counts, "run_id", "left").join(known, "run_id", "left").join(n_alerts, "run_id", "left")
    n = F.coalesce("n_listings", F.lit(0)).cast("long")
    return out.select(
        "run_id",
        "search_id",
        "run_ts",
        F.when(n > 0, "sucesso").otherwise("erro").alias("status"),
        n.alias("n_listings"),
        F.least(n, F.lit(DEFAULT_PROFILE.top_k)).cast("long").alias("n_top"),
        F.coalesce("n_alerts", F.lit(0)).cast("long").alias("n_alerts"),
        F.coalesce("n_known", F.lit(0)).cast("long").alias("n_known"),
    )


def retain_recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest 50 run-log records of each search; the rest are pruned from the log folder."""
    base = scratch_path(spark, "run_logs")
    # Ranges of log files, so that a search with many logs is written by several tasks.
    logs = T.run_logs(spark, data_dir).repartitionByRange("search_id", "log_file")
    logs.write.partitionBy("search_id").parquet(base)
    kept = R.retain_runs(spark.read.schema(schemas.RUN_LOGS).parquet(base), 50)
    # Rewrite each search's folder with its retained records (dynamic overwrite
    # replaces only those folders), via a staged copy so no job overwrites
    # the files it reads.
    staged = base + "-retained"
    kept.write.parquet(staged)
    W.write_by_key(spark.read.parquet(staged), base, "search_id").parquet(base)
    out = spark.read.schema(schemas.RUN_LOGS).parquet(base)
    return out.select(
        "log_file",
        "search_id",
        "run_id",
        parse_local_ts(F.col("started_at")).alias("started_at"),
        "status",
        "n_listings",
        "n_top",
        "n_alerts",
        "elapsed_s",
    )


def run_log_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "run_log_json")
    W.write_run_logs(T.run_logs(spark, data_dir), path)
    return W.read_run_logs(spark, path)


def run_log_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    logs = T.run_logs(spark, data_dir)
    return logs.groupBy(F.to_date(F.substring("started_at", 1, 10)).alias("day"), "status").agg(
        F.count(F.lit(1)).alias("n_runs"),
        F.sum("n_listings").cast("long").alias("n_listings"),
        F.sum("n_alerts").cast("long").alias("n_alerts"),
        F.avg("elapsed_s").alias("avg_elapsed_s"),
    )


def raw_listing_json_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    path = scratch_path(spark, "raw_listings")
    W.write_raw_listings(T.listing_archive(spark, data_dir), path)
    return W.read_raw_listings(spark, path)


def late_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.late_runs(C.runs(spark, data_dir))


# Searches ---------------------------------------------------------------------------------


def search_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_requests(T.searches(spark, data_dir))


def search_match(spark: SparkSession, data_dir: str) -> DataFrame:
    df = search_filter(C.archive(spark, data_dir), T.searches(spark, data_dir))
    return df.select("search_id", "run_id", "seq", "url", F.col("rent_n").alias("rent"), "area_m2", "rooms_n")


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.search_coverage(T.searches(spark, data_dir), C.runs(spark, data_dir), C.archive(spark, data_dir))


def cross_search_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cross_search(T.listing_archive(spark, data_dir))


def distinct_urls_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.distinct_urls_per_search(T.listing_archive(spark, data_dir))


def top10_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    top = R.top_k(C.scored(spark, data_dir), DEFAULT_PROFILE.top_k)
    return M.top_turnover(top, C.runs(spark, data_dir))


# Market views ------------------------------------------------------------------------------


def neighbourhood_rent_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.neighbourhood_summary(C.scored(spark, data_dir))


def neighbourhood_rent_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.neighbourhood_quantiles(C.archive(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.score_histogram(C.scored(spark, data_dir))


def best_listing_per_neighbourhood(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.best_per_group(C.scored(spark, data_dir), "neighbourhood")


def url_sighting_span(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.with_run_ts(C.archive(spark, data_dir), C.runs(spark, data_dir))
    return M.url_span(rows)


def search_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = C.with_run_ts(C.scored(spark, data_dir), C.runs(spark, data_dir))
    return M.monthly_trend(rows)


def rent_per_m2_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.rent_per_m2_by_rooms(S.coerce_numeric(S.clean_area(C.archive(spark, data_dir))))


def archive_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.archive(spark, data_dir).select("run_id", "seq", "search_id", "title", "rent", "url", "collected_at")


# Landed pages --------------------------------------------------------------------------------


def _fetches(spark, data_dir):
    return I.distinct_fetches(I.extract_payload(T.result_pages(spark, data_dir)))


def scan_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.scan_pages(spark, T.table_path(data_dir, "result_pages"))


def page_payload_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    return _fetches(spark, data_dir).select("run_id", "page_no", "attempt", "search_id", "outcome", "n_ads")


def usable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    # Pages are parsed once; the three policies read their stored outcomes.
    path = scratch_path(spark, "page_outcomes")
    _fetches(spark, data_dir).drop("ads", "n_ads").write.parquet(path)
    parts = [I.usable_pages(spark.read.parquet(path), p) for p in I.POLICIES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _elements(spark, data_dir):
    return I.explode_ads(_fetches(spark, data_dir))


def explode_page_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return _elements(spark, data_dir).select("run_id", "page_no", "attempt", "position", "kind")


def ad_core_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    el = _elements(spark, data_dir).where(F.col("kind") == "object")
    return I.ad_fields(el).select(
        "run_id", "page_no", "attempt", "position", "title", "price_text", "url", "neighbourhood", "city"
    )


def ad_property_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    el = _elements(spark, data_dir).where(F.col("kind") == "object")
    return I.pivot_properties(el).select("run_id", "page_no", "attempt", "position", *I.PROPERTY_NAMES)


def parse_brl_money(spark: SparkSession, data_dir: str) -> DataFrame:
    el = I.ad_fields(_elements(spark, data_dir).where(F.col("kind") == "object"))
    el = el.where(F.col("price_text").isNotNull())
    return I.parse_money(el).select("run_id", "page_no", "attempt", "position", "price_text", "rent", "readable")


def validate_page_ads(spark: SparkSession, data_dir: str) -> DataFrame:
    return I.validate_ads(_elements(spark, data_dir)).select(
        "run_id", "page_no", "attempt", "position", "reject_reason"
    )


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    v = I.validate_ads(_elements(spark, data_dir))
    counts = v.groupBy("search_id", "reject_reason").agg(F.count(F.lit(1)).alias("n_rejected"))
    all_of_search = F.sum("n_rejected").over(Window.partitionBy("search_id"))  # one row for each reason
    counted = counts.withColumn("n_elements", all_of_search)
    return counted.where(F.col("reject_reason").isNotNull() & F.col("search_id").isNotNull())


def page_outcome_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fetches(spark, data_dir).where(F.col("attempt") == 1)
    counts = f.groupBy("search_id", "outcome").agg(F.count(F.lit(1)).alias("n_fetches"))
    w = Window.partitionBy("search_id")
    return counts.withColumn("share", F.col("n_fetches") / F.sum("n_fetches").over(w))


def retry_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    f = _fetches(spark, data_dir).select("run_id", "page_no", "attempt", "outcome")
    return M.retry_recovery(f, I.RETRYABLE)


def collect_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validated listings from landed pages (stop-on-failure), archived as JSON per run."""
    base = scratch_path(spark, "collect")
    paths = collect_and_archive(spark, T.result_pages(spark, data_dir), base)
    return W.read_raw_listings(spark, paths["listings"], schemas.COLLECTED_LISTINGS)


def monitor_landed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily job over the landed runs: alerts, with reports, state, logs and
    archives written along the way."""
    base = monitor_landed(spark, data_dir)
    return W.latest_versions(spark, os.path.join(base, "alerts"), schema=schemas.ALERTS).select(*A.ALERT_COLUMNS)


def run_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run-log record written for each landed run."""
    base = monitor_landed(spark, data_dir)
    return W.read_run_logs(spark, os.path.join(base, "logs"))


def monitor_stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    from rentscope.streaming.monitor import current, run_monitor_stream

    return current(spark, run_monitor_stream(spark, data_dir), "alerts").select(*A.ALERT_COLUMNS)


def stream_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    from rentscope.streaming.pages import run_page_stream

    base = run_page_stream(spark, data_dir)
    return W.read_raw_listings(spark, os.path.join(base, "listings"), schemas.COLLECTED_LISTINGS)


def monitor_stream_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alerts of the daily job fed by result pages as they land, late ones put right."""
    from rentscope.streaming.page_monitor import run_page_monitor

    return run_page_monitor(spark, data_dir).current(spark, "alerts", schemas.ALERTS).select(*A.ALERT_COLUMNS)


def correct_late_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """What turns the alerts of the stream, which sets late runs aside, into those of all runs in their order."""
    from rentscope.streaming.monitor import correct_alerts, run_monitor_stream

    return correct_alerts(spark, run_monitor_stream(spark, data_dir), saved_history(spark, data_dir))
