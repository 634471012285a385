"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentscope.llm.tables import saved


def _stars(edges: DataFrame, of: str, neighbour: str) -> DataFrame:
    """Edges from each ``neighbour``, and from ``of``, to the smallest id around ``of``."""
    lowest = saved(edges.groupBy(of).agg(F.least(F.min(neighbour), F.col(of)).alias("root")), "lowest")
    return edges.join(lowest, of).select(of, neighbour, "root")


def _distinct(edges: DataFrame) -> DataFrame:
    return saved(edges.where("id > root").distinct(), "edges")


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id that links reach from it, for every id in the columns ``a`` and ``b``.

    In turn, the larger neighbours of each node and then the smaller ones are
    tied to the smallest node around it.  This ends with a star for every
    component, after a number of rounds that grows with the logarithm of its
    width.  Each round is stored, so that a lost executor doesn't start it again.
    Links of an id to itself count; rows with a null do not."""
    known = links.select("a", "b").dropna()
    edges = _distinct(known.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("root")))
    before = None
    state = lambda rows: rows.agg(F.count("*"), F.sum(F.xxhash64("id", "root").cast("decimal(38,0)"))).first()
    while (now := state(edges)) != before and now[0]:
        before = now
        both = edges.select(F.col("id").alias("u"), F.col("root").alias("v")).union(edges.select(F.col("root"), F.col("id")))
        large = _distinct(_stars(both, "u", "v").where("v > u").select(F.col("v").alias("id"), "root"))
        near = _stars(large.select(F.col("id").alias("u"), F.col("root").alias("v")), "u", "v")
        edges = _distinct(near.select(F.explode(F.array("u", "v")).alias("id"), "root"))
    alone = known.select(F.explode(F.array("a", "b")).alias("id")).distinct().join(edges, "id", "left_anti")
    return edges.select("id", "root").union(alone.select("id", F.col("id").alias("root")))
