"""Market and monitoring views over the listing history.

Aggregates use partial (map-side) aggregation, so a neighbourhood, search or
url that holds a large share of rows is combined before the shuffle.  Per-url
series use a window per url on rows already reduced to one per url and run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.functions.text import strip_ws
from rentscope.operators.ranking import lag_within


def neighbourhood_summary(scored: DataFrame) -> DataFrame:
    return scored.groupBy("neighbourhood").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg("rent_n").alias("avg_rent"),
        F.avg("total_cost").alias("avg_total_cost"),
        F.avg(F.when(F.col("area_m2") > 0, F.col("area_m2"))).alias("avg_area"),
        F.avg("score").alias("avg_score"),
    )


def neighbourhood_quantiles(listings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate rent quartiles and 90th percentile per neighbourhood; each
    returned value occurs in its group and its rank is within n/accuracy."""
    rent = F.coalesce(F.nanvl(F.col("rent"), F.lit(0.0)), F.lit(0.0))
    q = F.percentile_approx(rent, [0.25, 0.5, 0.75, 0.9], accuracy)
    return listings.groupBy("neighbourhood").agg(F.count(F.lit(1)).alias("n_rows"), q.alias("_q")).select(
        "neighbourhood",
        "n_rows",
        F.col("_q")[0].alias("p25"),
        F.col("_q")[1].alias("p50"),
        F.col("_q")[2].alias("p75"),
        F.col("_q")[3].alias("p90"),
    )


def distinct_urls_per_search(listings: DataFrame, rsd: float = 0.02) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-empty urls per search (sketches
    merge map-side, so a hot search costs no more than others)."""
    return listings.groupBy("search_id").agg(
        F.approx_count_distinct(F.when(F.col("url") != "", F.col("url")), rsd).cast("long").alias("approx_urls"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def score_histogram(scored: DataFrame, width: int = 10) -> DataFrame:
    band = (F.floor(F.col("score") / width) * width).cast("int")
    return scored.groupBy("search_id", band.alias("band")).agg(F.count(F.lit(1)).alias("n_rows"))


def best_per_group(scored: DataFrame, group: str) -> DataFrame:
    """The best row of each group: highest score, then lowest total cost, then
    smallest url, run_id and seq.  Done as a min over a struct, which combines
    map-side, instead of a window that would gather each group in one task."""
    key = F.struct(
        (-F.col("score")).alias("neg_score"),
        F.col("total_cost").alias("total_cost"),
        F.col("url").alias("url"),
        F.col("run_id").alias("run_id"),
        F.col("seq").alias("seq"),
        F.col("title").alias("title"),
        F.col("score").alias("score"),
    )
    best = scored.groupBy(group).agg(F.min(key).alias("b"))
    return best.select(
        group,
        F.col("b.run_id").alias("run_id"),
        F.col("b.seq").alias("seq"),
        F.col("b.url").alias("url"),
        F.col("b.title").alias("title"),
        F.col("b.score").alias("score"),
        F.col("b.total_cost").alias("total_cost"),
    )


def conflicting_sightings(scored: DataFrame) -> DataFrame:
    g = scored.where(F.col("url") != "").groupBy("run_id", "url").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("score").alias("min_score"),
        F.max("score").alias("max_score"),
    )
    return g.where((F.col("n_rows") >= 2) & (F.col("min_score") != F.col("max_score")))


def rent_changes(rows: DataFrame) -> DataFrame:
    """Consecutive-run rent changes per url (lowest rent per url and run)."""
    per = (
        rows.where(F.col("url") != "")
        .groupBy("url", "run_id", "run_ts")
        .agg(F.min(F.coalesce(F.nanvl("rent", F.lit(0.0)), F.lit(0.0))).alias("rent"))
    )
    per = lag_within(per, ["url"], ["run_ts", "run_id"], ["run_id", "rent"])
    return per.where(F.col("has_prev") & (F.col("rent") != F.col("prev_rent"))).select(
        "url", "run_id", "prev_run_id", "prev_rent", "rent", (F.col("rent") - F.col("prev_rent")).alias("change")
    )


def url_span(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("url") != "").groupBy("url").agg(
        F.min("run_ts").alias("first_ts"),
        F.max("run_ts").alias("last_ts"),
        F.countDistinct("run_id").alias("n_runs"),
        F.countDistinct("search_id").alias("n_searches"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def cross_search(listings: DataFrame) -> DataFrame:
    g = listings.where(F.col("url") != "").groupBy("url").agg(
        F.countDistinct("search_id").alias("n_searches"), F.countDistinct("run_id").alias("n_runs")
    )
    return g.where(F.col("n_searches") >= 2)


def monthly_trend(rows: DataFrame) -> DataFrame:
    return rows.groupBy("search_id", F.trunc(F.col("run_ts").cast("date"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(F.col("url") != "", F.col("url"))).alias("n_urls"),
        F.avg("rent_n").alias("avg_rent"),
        F.avg("total_cost").alias("avg_total_cost"),
        F.avg("score").alias("avg_score"),
    )


def rent_per_m2_by_rooms(df: DataFrame) -> DataFrame:
    return (
        df.where(F.col("area_m2") != 0)
        .groupBy("neighbourhood", "rooms_n")
        .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("rent_n") / F.col("area_m2")).alias("avg_rent_per_m2"))
    )


def search_coverage(searches: DataFrame, runs: DataFrame, archive: DataFrame) -> DataFrame:
    n_runs = runs.groupBy("search_id").agg(F.countDistinct("run_id").alias("n_runs"))
    arch = archive.groupBy("search_id").agg(
        F.countDistinct("run_id").alias("n_archived_runs"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct(F.when(F.col("url") != "", F.col("url"))).alias("n_urls"),
    )
    out = searches.select("search_id").join(n_runs, "search_id", "left").join(arch, "search_id", "left")
    def z(c):
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    out = out.select("search_id", z("n_runs"), z("n_archived_runs"), z("n_rows"), z("n_urls"))
    return out.withColumn(
        "avg_per_run", F.when(F.col("n_archived_runs") > 0, F.col("n_rows") / F.col("n_archived_runs"))
    )


def top_turnover(top: DataFrame, runs: DataFrame) -> DataFrame:
    """Per archived run: distinct top urls and how many were not in the same
    search's previous archived run's top."""
    urls = top.select("search_id", "run_id", "url").distinct()
    archived = urls.select("search_id", "run_id").distinct().join(runs.select("run_id", "run_ts"), "run_id")
    seq = lag_within(archived, ["search_id"], ["run_ts", "run_id"], ["run_id"]).drop("has_prev")
    cur = urls.join(seq.select("run_id", "prev_run_id"), "run_id")
    prev = urls.select(F.col("run_id").alias("prev_run_id"), "url").withColumn("_was", F.lit(1))
    marked = cur.join(prev, ["prev_run_id", "url"], "left")
    counts = marked.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_top"), F.sum(F.when(F.col("_was").isNull(), 1).otherwise(0)).cast("long").alias("n_entered")
    )
    return seq.join(counts, "run_id").select("search_id", "run_id", "prev_run_id", "n_top", "n_entered")


def ignore_near_misses(ignored: DataFrame, listings: DataFrame) -> DataFrame:
    """Ignore entries matching no listing url exactly but one after trimming
    and lower-casing; ``matched_url`` is the smallest such listing url."""
    urls = listings.where(F.col("url") != "").select("url").distinct()
    norm = urls.groupBy(F.lower(strip_ws("url")).alias("_norm")).agg(F.min("url").alias("matched_url"))
    cand = ignored.join(urls, "url", "left_anti").withColumn("_norm", F.lower(strip_ws("url")))
    return cand.join(norm, "_norm").select("url", "matched_url")


def retry_recovery(outcomes: DataFrame, retryable) -> DataFrame:
    g = outcomes.groupBy("run_id", "page_no").agg(
        F.min(F.when(F.col("attempt") == 1, F.col("outcome"))).alias("first_outcome"),
        F.min(F.when((F.col("outcome") == "ok") & (F.col("attempt") <= 3), F.col("attempt"))).alias("recovered_attempt"),
        F.countDistinct("attempt").cast("int").alias("n_attempts"),
    )
    return g.where(F.col("first_outcome").isin(*retryable)).select(
        "run_id", "page_no", "first_outcome", F.col("recovered_attempt").cast("int"), "n_attempts"
    )


def late_runs(runs: DataFrame, partitions: int | None = None) -> DataFrame:
    """Records whose run_ts is earlier than the largest run_ts of any record
    landed before them (order: landed_at, then run_id).

    A running maximum over one total order, computed without a single-partition
    window: records are range-partitioned on the landing order; each partition
    takes the maximum of all earlier partitions from a small per-partition table
    (one row per partition) and its own running maximum from a window inside the
    partition."""
    from rentscope.session import ensure_checkpoint_dir

    spark = runs.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("landed_at").asc(), F.col("run_id").asc()]
    parted = (
        runs.select("run_id", "search_id", "run_ts", "landed_at")
        .repartitionByRange(n, *order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    pmax = parted.groupBy("_pid").agg(F.max("run_ts").alias("_pmax"))
    prior = pmax.withColumn(
        "_before", F.max("_pmax").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    ).select("_pid", "_before")
    w = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = parted.withColumn("_local", F.max("run_ts").over(w)).join(F.broadcast(prior), "_pid")
    mx = F.greatest(F.col("_local"), F.col("_before"))
    delay = F.floor(F.timestamp_diff("MICROSECOND", F.col("run_ts"), F.col("landed_at")) / 1_000_000).cast("long")
    return local.where(F.col("run_ts") < mx).select(
        "run_id", "search_id", "run_ts", "landed_at", mx.alias("max_prior_ts"), delay.alias("delay_s")
    )
