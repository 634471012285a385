"""Lags, ranks and running totals over range partitions equal plain windows, also for one very hot key."""

import itertools
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from rentscope.operators.ranking import lag_within, rank_within, running_total


def test_lag_within_matches_window_with_hot_key(spark):
    rng = random.Random(7)
    # Made-up rows for the test: one key holds about 60% of them, values may be null.
    rows = []
    for i in range(3000):
        k = "hot" if rng.random() < 0.6 else f"k{rng.randint(0, 200)}"
        rows.append((k, i // 3, i % 3, rng.choice([None, float(rng.randint(0, 9))])))
    df = spark.createDataFrame(rows, "k string, t long, s int, v double")
    got = lag_within(df, ["k"], ["t", "s"], ["v", "t"], partitions=7)
    w = Window.partitionBy("k").orderBy("t", "s")
    want = (
        df.withColumn("prev_v", F.lag("v").over(w))
        .withColumn("prev_t", F.lag("t").over(w))
        .withColumn("has_prev", F.lag(F.lit(1)).over(w).isNotNull())
    )
    cols = ["k", "t", "s", "v", "prev_v", "prev_t", "has_prev"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_lag_within_spreads_hot_key_over_partitions(spark):
    df = spark.range(0, 5000).select(F.lit("hot").alias("k"), F.col("id").alias("t"), F.col("id").alias("v"))
    parts = (
        df.repartitionByRange(8, "k", "t").select(F.spark_partition_id().alias("p")).distinct().count()
    )
    assert parts > 1
    got = lag_within(df, ["k"], ["t"], ["v"], partitions=8)
    bad = got.where(
        (F.col("t") == 0) & F.col("has_prev") | (F.col("t") > 0) & (F.col("prev_v") != F.col("t") - 1)
    ).count()
    assert bad == 0


def test_running_total_and_ranks_over_a_group_that_holds_most_rows(spark):
    rng = random.Random(7)
    rows = [("hot" if i % 5 else rng.choice(["a", None, "z"]), i, rng.randint(-3, 9)) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, i int, v long").repartition(5)
    got = {r.i: (r.total, r.n) for r in rank_within(running_total(df, ["k"], ["i"], "v", "total"), ["k"], [F.col("i").desc()], "n").collect()}
    for key in ("hot", "a", None, "z"):
        group = [r for r in rows if r[0] == key]
        total = 0
        for place, (_, i, v) in enumerate(group):
            total += v
            assert got[i] == (total, len(group) - place)
    all_rows = running_total(df, [], ["i"], "v", "total").orderBy("i").collect()
    assert [r.total for r in all_rows] == list(itertools.accumulate(r[2] for r in rows))


def test_sorting_tasks_grow_with_the_archive(spark, tmp_path, monkeypatch):
    from rentscope.operators import ranking
    from rentscope.plans.common import archive

    spark.range(1000).selectExpr("id div 10 as run_id", "id % 5 as seq").write.parquet(str(tmp_path / "listing_archive.parquet"))
    monkeypatch.setattr(ranking, "TASK_ROWS", 40)
    for whole in (False, True):
        rows = archive(spark, str(tmp_path), whole)
        assert rows.count() == 500
        assert rows.select("run_id", "seq", "url").rdd.getNumPartitions() == 25
