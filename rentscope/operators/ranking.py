"""Ranking, top-k, per-run ratios and retention.

Listings are ranked within a search run.  A run's size is bounded by its page
count, so partitioning by ``run_id`` spreads the work evenly even when one search
owns a large share of all runs.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentscope.operators.scoring import area_m2_expr, zero_if_missing

RUN_KEYS = ("search_id", "run_id")


def rank_order(score: str = "score"):
    """Score descending, then url (byte order, empty first), then arrival order."""
    return [F.col(score).desc(), F.col("url").asc(), F.col("seq").asc()]


#: Listings that one task should sort at most.
TASK_ROWS = 500_000


def sorting_tasks(n_rows: int, default: int) -> int | None:
    """Tasks for sorting ``n_rows`` listings, or None where the session's ``default`` number is enough."""
    n = -(-n_rows // TASK_ROWS)
    return n if n > default else None


def distinct_sightings(listings: DataFrame, whole: bool = False, partitions: int | None = None) -> DataFrame:
    """One row per (run_id, seq); rows sharing those are exact copies.

    The exchange is on ``run_id`` alone, which also satisfies every later
    per-run window or aggregate, so deduplication and ranking share one shuffle.
    With ``whole``, rows are compared and kept as one value, which is faster for those who
    need most columns; otherwise columns that nobody needs are not read.  ``partitions`` is the
    number of tasks, by default the session's."""
    by_run = (partitions, "run_id") if partitions else ("run_id",)
    if not whole:
        return listings.repartition(*by_run).dropDuplicates(["run_id", "seq"])
    others = [c for c in listings.columns if c not in ("run_id", "seq")]
    rows = listings.select("run_id", "seq", F.struct(*others).alias("_row")).repartition(*by_run)
    return rows.dropDuplicates(["run_id", "seq"]).select("run_id", "seq", "_row.*").select(*listings.columns)


def rank_listings(scored: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Adds ``ranking`` 1..n within each group of ``by``; ties never share a rank."""
    w = Window.partitionBy(*by).orderBy(*rank_order())
    return scored.withColumn("ranking", F.row_number().over(w).cast("long"))


def top_k(scored: DataFrame, k: int = 10, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """The k best rows of each group (all of them when a group has fewer), with
    ``ranking``.  Planned as a per-group limit before the window."""
    return rank_listings(scored, by).where(F.col("ranking") <= k)


def rent_per_m2(df: DataFrame, by: Sequence[str] = ("run_id",)) -> DataFrame:
    """Adds ``rent_per_m2`` = rent / area_m2 when the group's area sum is positive
    (null for a zero-area row), else 0 on every row of the group.  The group sum is
    a window over the run partitioning, so no extra exchange is needed when the
    input is already partitioned by run."""
    area = F.col("area_m2") if "area_m2" in df.columns else area_m2_expr("area")
    rent = F.col("rent_n") if "rent_n" in df.columns else zero_if_missing("rent")
    total_area = F.sum(area).over(Window.partitionBy(*by))
    return df.withColumn(
        "rent_per_m2",
        F.when(total_area > 0, F.try_divide(rent, F.when(area != 0, area))).otherwise(F.lit(0.0)),
    )


def global_rank(df: DataFrame, order_cols, name: str = "global_rank", partitions: int | None = None) -> DataFrame:
    """Numbers all rows 1..n in one total order without a single-partition window.

    Rows are range-partitioned on the order and sorted within partitions; each row
    takes its position inside its partition, and a small table of per-partition
    counts (one row per partition, so its size is bounded by the partition count)
    gives the offsets.  The sorted data is checkpointed so both passes see the
    same partitions."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    from rentscope.session import ensure_checkpoint_dir

    ensure_checkpoint_dir(spark)
    ordered = (
        df.repartitionByRange(n, *order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_pid", "_first", "_offset")
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).cast("long"))
        .drop("_pid", "_mid", "_first", "_offset")
    )


def lag_within(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
    prefix: str = "prev_",
    exists: str = "has_prev",
    partitions: int | None = None,
) -> DataFrame:
    """For each row, the ``values`` of the row before it among rows with equal
    ``keys``, in ascending ``order``, as ``<prefix><value>``; ``exists`` tells
    whether there is such a row (a previous value may itself be null).

    The same as ``lag`` over ``Window.partitionBy(keys).orderBy(order)``, but
    a key holding a large share of the rows (one url seen in most runs, the
    busiest search) does not end up in one task: rows are range-partitioned on
    keys and order together, so such a key spreads over several partitions.
    Inside a partition the window gives the lag; the first row of a key in a
    partition takes its predecessor from the last row of the nearest earlier
    non-empty partition, found in a table of one row per partition.  The range
    partitions are checkpointed so both passes see the same rows in them."""
    from rentscope.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort = [F.col(c).asc() for c in (*keys, *order)]
    parted = df.repartitionByRange(n, *sort).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    w = Window.partitionBy("_pid", *keys).orderBy(*[F.col(c).asc() for c in order])
    local = parted.withColumn("_prev", F.lag(F.struct(*[F.col(v) for v in values])).over(w))
    last = parted.groupBy("_pid").agg(
        F.max_by(F.struct(*[F.col(c) for c in (*keys, *values)]), F.struct(*[F.col(c) for c in (*keys, *order)])).alias("_last")
    )
    before = last.select("_pid", F.lag("_last").over(Window.orderBy("_pid")).alias("_before"))
    joined = local.join(F.broadcast(before), "_pid", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col("_before")[k].eqNullSafe(F.col(k))
    from_before = F.col("_before").isNotNull() & same
    out = joined.withColumn(exists, F.col("_prev").isNotNull() | from_before)
    for v in values:
        out = out.withColumn(
            prefix + v, F.when(F.col("_prev").isNotNull(), F.col("_prev")[v]).when(from_before, F.col("_before")[v])
        )
    return out.drop("_pid", "_prev", "_before")


def running_total(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], value: Column | str, name: str,
                  partitions: int | None = None) -> DataFrame:
    """Adds the sum of ``value`` up to and including each row, among rows with equal ``keys`` in the given ``order``.

    The same as a running sum over ``Window.partitionBy(keys)``, but a group that holds
    most of the rows, or all of them if there are no keys, spreads over many
    tasks: rows are range-partitioned on keys and order together.  A partition can continue only
    one group, so what that group has in earlier partitions is a table of at most one
    row for each.  ``order`` should tell the rows of a group apart."""
    from rentscope.session import ensure_checkpoint_dir

    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    valued = df.withColumn("_value", F.col(value) if isinstance(value, str) else value)
    parted = valued.repartitionByRange(n, *keys, *order).withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    sums = parted.groupBy("_pid", *keys).agg(F.sum("_value").alias("_sum"))
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    continued = sums.select(
        F.col("_pid").alias("_at"), F.struct(F.lit(0), *keys).alias("_group"), F.sum("_sum").over(earlier).alias("_before")
    ).where(F.col("_before").isNotNull())
    here = Window.partitionBy("_pid", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    same = (F.col("_pid") == F.col("_at")) & F.struct(F.lit(0), *keys).eqNullSafe(F.col("_group"))
    return (
        parted.withColumn("_sum", F.sum("_value").over(here))
        .join(F.broadcast(continued), same, "left")
        .withColumn(name, F.col("_sum") + F.coalesce("_before", F.lit(0)))
        .drop("_value", "_pid", "_sum", "_at", "_group", "_before")
    )


def rank_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], name: str = "ranking") -> DataFrame:
    """Numbers the rows of each group from 1, also of a group too large for one task (see ``running_total``)."""
    return running_total(df, keys, order, F.lit(1).cast("long"), name)


def retain_runs(runs: DataFrame, n: int = 50, by: Sequence[str] = ("search_id",), order: str = "log_file") -> DataFrame:
    """The newest ``n`` records of each group, newest by ``order`` descending."""
    w = Window.partitionBy(*by).orderBy(F.col(order).desc())
    return runs.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n).drop("_rn")
