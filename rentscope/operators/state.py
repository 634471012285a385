"""Seen-state: one row per url with its first sighting and latest score.

State is keyed by the exact url.  Empty urls never enter it (they would also be
one hot key).  ``carry_state`` computes what applying many runs one after the
other would produce, in one query, from each url's series ordered by run time
(see ``lag_within`` for how a url seen in most runs stays spread over tasks).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.functions.text import local_time, parse_local_ts
from rentscope.operators.ranking import lag_within


def typed_seen(raw: DataFrame) -> DataFrame:
    """State rows with ``first_seen`` parsed from its three text shapes."""
    fs = F.col("first_seen")
    first = fs if dict(raw.dtypes).get("first_seen") == "timestamp_ntz" else parse_local_ts(fs)
    return raw.select("url", first.alias("first_seen"), F.col("last_score").cast("double").alias("last_score"))


def run_scores(ranked: DataFrame) -> DataFrame:
    """One row per (url, run): the score of the url's last row in ranking order,
    which is its lowest score in the run.  Empty urls are left out."""
    keys = [c for c in ("run_id", "run_ts") if c in ranked.columns]
    return (
        ranked.where(F.col("url") != "")
        .groupBy("url", *keys)
        .agg(F.min("score").alias("score"), F.count(F.lit(1)).alias("n_rows"))
    )


def upsert_state(ranked: DataFrame, seen: DataFrame, run_ts) -> DataFrame:
    """State after merging one run.  New urls get ``first_seen = run_ts``; known
    urls keep theirs (or take run_ts if they had none) and take the new score;
    urls absent from the run stay unchanged.  Applying the same run twice gives
    the same state."""
    ts = run_ts if isinstance(run_ts, Column) else local_time(run_ts)
    run = ranked.where(F.col("url") != "").groupBy("url").agg(F.min("score").alias("_score"))
    s = seen.alias("s")
    return (
        s.join(run, "url", "full_outer")
        .select(
            "url",
            F.when(F.col("_score").isNull(), F.col("first_seen"))
            .otherwise(F.coalesce(F.col("first_seen"), ts))
            .alias("first_seen"),
            F.coalesce(F.col("_score"), F.col("last_score")).alias("last_score"),
        )
    )


def carry_state(per_run: DataFrame, seen: DataFrame) -> DataFrame:
    """The state seen by each run, for a sequence of runs applied in
    (run_ts, run_id) order with one state shared by all searches.

    ``per_run`` has one row per (url, run_id, run_ts) with ``score`` (see
    ``run_scores``).  The saved state is the first element of each url's series.
    Returns one row per (url, run_id) with ``known_before`` (the url was in
    state before that run) and ``prev_score`` (the score state held, null as
    stored)."""
    seed = seen.select(
        "url",
        F.lit(None).cast("long").alias("run_id"),
        F.lit(None).cast("timestamp_ntz").alias("run_ts"),
        F.col("last_score").alias("score"),
        F.lit(0).alias("_src"),
    )
    runs = per_run.select("url", "run_id", "run_ts", "score", F.lit(1).alias("_src"))
    series = seed.unionByName(runs)
    # A url may recur in a large share of all runs, so the per-url series is
    # ordered over range partitions rather than one window group per url.
    lagged = lag_within(series, ["url"], ["_src", "run_ts", "run_id"], ["score"], exists="known_before")
    return lagged.where(F.col("_src") == 1).drop("_src")


def final_state(per_run: DataFrame, seen: DataFrame) -> DataFrame:
    """The state after all runs of ``per_run`` (see ``carry_state``): saved urls
    plus every non-empty run url; last_score from the url's last run in order;
    first_seen kept, or the run time of its first run after the saved state."""
    agg = per_run.groupBy("url").agg(
        F.max_by("score", F.struct("run_ts", "run_id")).alias("_last"),
        F.min("run_ts").alias("_first_run"),
    )
    return seen.join(agg, "url", "full_outer").select(
        "url",
        F.coalesce(F.col("first_seen"), F.col("_first_run")).alias("first_seen"),
        F.coalesce(F.col("_last"), F.col("last_score")).alias("last_score"),
    )


def history_alerts(
    top: DataFrame,
    per_run_state: DataFrame,
    ignored: DataFrame,
    min_score: float = 90.0,
    margin: float = 5.0,
    keep_all: bool = False,
) -> DataFrame:
    """Alerts of top rows given the state each run saw (from ``carry_state``), with
    ``prev_score``, the score that it held.  That state has a row for each url and run, so it is
    never broadcast, however small its compressed files make it look.
    With ``keep_all`` every top row is returned, ``alert_type`` null when silent."""
    from rentscope.operators.alerts import IMPROVED, NEW, ignore_set

    st = per_run_state.select("url", "run_id", "known_before", "prev_score")
    ign = ignore_set(ignored).withColumn("_ignored", F.lit(True))
    t = top.join(ign, "url", "left").join(st.hint("merge"), ["url", "run_id"], "left")
    good = F.col("_ignored").isNull() & (F.col("score") >= min_score)
    known = F.coalesce(F.col("known_before"), F.lit(False))
    kind = F.when(good & ~known, F.lit(NEW)).when(
        good & known & (F.col("score") > F.coalesce(F.col("prev_score"), F.lit(0.0)) + margin), F.lit(IMPROVED)
    )
    out = t.withColumn("alert_type", kind).drop("_ignored", "known_before")
    return out if keep_all else out.where(F.col("alert_type").isNotNull())
