"""Building blocks shared by the jobs: the deduplicated, scored and ranked
archive, distinct run records and the carried state over a history of runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators.ranking import distinct_sightings, rank_listings, sorting_tasks
from rentscope.operators.scoring import score_listings
from rentscope.operators.state import carry_state, final_state, history_alerts, run_scores, typed_seen
from rentscope.profile import DEFAULT_PROFILE, ScoringProfile
from rentscope.sources import tables
from rentscope.sources.state_store import path_exists


def archive(spark: SparkSession, data_dir: str, whole: bool = False) -> DataFrame:
    """The listing archive with exact copies removed (one row per run_id, seq).
    ``whole`` suits jobs that need most columns (see ``distinct_sightings``).

    The number of tasks grows with the archive, so that the memory of one does not.  Its
    rows are counted from the footers of its files."""
    listings = tables.listing_archive(spark, data_dir)
    tasks = sorting_tasks(listings.count(), int(spark.conf.get("spark.sql.shuffle.partitions")))
    return distinct_sightings(listings, whole, tasks)


def scored(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE, whole: bool = False) -> DataFrame:
    return score_listings(archive(spark, data_dir, whole), profile)


def ranked(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    return rank_listings(scored(spark, data_dir, profile))


def ranked_with_records(spark: SparkSession, data_dir: str, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    return rank_listings(score_listings(with_records(archive(spark, data_dir), runs(spark, data_dir)), profile))


def runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct run completion records."""
    return tables.search_runs(spark, data_dir).dropDuplicates(["run_id"])


def seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """The saved state; empty if none was saved yet."""
    if not path_exists(spark, tables.table_path(data_dir, "seen_state")):
        return typed_seen(spark.createDataFrame([], schemas.SEEN_STATE_RAW))
    return typed_seen(tables.seen_state(spark, data_dir))


def with_run_ts(df: DataFrame, run_records: DataFrame) -> DataFrame:
    """Adds ``run_ts`` from the run records.  Both sides are keyed by run_id; the
    run table grows with the data, so it is never broadcast."""
    return df.join(run_records.select("run_id", "run_ts").hint("merge"), "run_id", "inner")


def with_records(df: DataFrame, run_records: DataFrame) -> DataFrame:
    """Adds ``run_ts`` and ``recorded``, which tells whether the run has a record; keeps every row.
    Listings without copies already lie together by run, so that adding it to them, before
    they are stored, shuffles none of them."""
    known = run_records.select("run_id", "run_ts", F.lit(True).alias("recorded")).hint("merge")
    return df.join(known, "run_id", "left").withColumn("recorded", F.col("recorded").isNotNull())


def history(ranked_rows: DataFrame, run_records: DataFrame, seen_rows: DataFrame, ignored: DataFrame,
            profile: ScoringProfile = DEFAULT_PROFILE, keep_all: bool = False):
    """(alerts, per-run state, final state) of applying every run of
    ``ranked_rows`` in (run_ts, run_id) order, starting from ``seen_rows``.  Rows that
    have their run's record (see ``with_records``) are not joined with ``run_records`` again."""
    joined = "recorded" in ranked_rows.columns
    rows = ranked_rows.where("recorded").drop("recorded") if joined else with_run_ts(ranked_rows, run_records)
    per_run = run_scores(rows)
    carried = carry_state(per_run, seen_rows)
    top = rows.where(F.col("ranking") <= profile.top_k)
    alerts = history_alerts(top, carried, ignored, profile.alert_min_score, profile.alert_margin, keep_all)
    return alerts, carried, final_state(carried, seen_rows)  # its rows are those of per_run, stored
