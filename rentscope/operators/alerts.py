"""Alert rules against a saved state.

Only top-k rows can alert.  Ignored urls never alert but keep their places in
the report and still enter state, so the ignore filter comes after the limit.
All lookups are equi-joins on the exact url string; the ignore list and the
state grow with the data, so join strategy is left to adaptive execution.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentscope.profile import DEFAULT_PROFILE, ScoringProfile

ALERT_COLUMNS = (
    "search_id",
    "run_id",
    "ranking",
    "score",
    "title",
    "neighbourhood",
    "total_cost",
    "url",
    "alert_type",
)

NEW = "novo"
IMPROVED = "melhoria"


def ignore_set(ignored: DataFrame) -> DataFrame:
    """The ignore list as distinct exact url strings (case and spaces kept)."""
    return ignored.select("url").where(F.col("url").isNotNull()).distinct()


def drop_ignored(df: DataFrame, ignored: DataFrame) -> DataFrame:
    """Rows whose url equals no ignored url exactly."""
    return df.join(ignore_set(ignored), "url", "left_anti")


def new_alerts(top: DataFrame, seen: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    """Rows scoring at least the threshold whose url is not in ``seen``
    (the empty url is never in state)."""
    known = seen.select("url").where(F.col("url") != "")
    return (
        top.where(F.col("score") >= profile.alert_min_score)
        .join(known, "url", "left_anti")
        .withColumn("alert_type", F.lit(NEW))
    )


def improved_alerts(top: DataFrame, seen: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    """Rows scoring at least the threshold whose url is in ``seen`` and whose score
    beats the saved score by more than the margin (a missing saved score is 0)."""
    known = seen.select("url", F.col("last_score").alias("_last")).where(F.col("url") != "")
    return (
        top.where(F.col("score") >= profile.alert_min_score)
        .join(known, "url", "inner")
        .where(F.col("score") > F.coalesce(F.col("_last"), F.lit(0.0)) + profile.alert_margin)
        .drop("_last")
        .withColumn("alert_type", F.lit(IMPROVED))
    )


def alert_message(alert_type="alert_type", ranking="ranking", title="title", score="score"):
    """'[NOVO] #1 - title (Score: 95)'."""
    return F.format_string(
        "[%s] #%d - %s (Score: %d)",
        F.upper(F.col(alert_type)),
        F.col(ranking),
        F.coalesce(F.col(title), F.lit("None")),
        F.col(score).cast("long"),
    )


def classify(top: DataFrame, seen: DataFrame, ignored: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    """Every top row with ``alert_type`` set to novo, melhoria or null, in one pass:
    an anti join with the ignore list marker and one left join with the state."""
    ign = ignore_set(ignored).withColumn("_ignored", F.lit(True))
    known = (
        seen.where(F.col("url") != "")
        .select("url", F.col("last_score").alias("_last"))
        .withColumn("_known", F.lit(True))
    )
    t = top.join(ign, "url", "left").join(known, "url", "left")
    good = F.col("_ignored").isNull() & (F.col("score") >= profile.alert_min_score)
    kind = (
        F.when(good & F.col("_known").isNull(), F.lit(NEW))
        .when(
            good & F.col("_known") & (F.col("score") > F.coalesce(F.col("_last"), F.lit(0.0)) + profile.alert_margin),
            F.lit(IMPROVED),
        )
    )
    return t.withColumn("alert_type", kind).drop("_ignored", "_known", "_last")


def alerts(top: DataFrame, seen: DataFrame, ignored: DataFrame, profile: ScoringProfile = DEFAULT_PROFILE) -> DataFrame:
    """New and improvement alerts of top rows, with a message line."""
    marked = classify(top, seen, ignored, profile).where(F.col("alert_type").isNotNull())
    return marked.withColumn("message", alert_message())


def corrections(sent: DataFrame, true: DataFrame) -> DataFrame:
    """What turns the alerts that were sent into the true ones: 'send' what is missing,
    'withdraw' what doesn't hold and 'retype' what is of the other type.

    Alerts are matched by run and url; of several for one url in a run, the best-ranked match."""
    nth = F.row_number().over(Window.partitionBy("run_id", "url").orderBy("ranking"))  # at most k rows
    a, b = sent.withColumn("nth", nth).alias("a"), true.withColumn("nth", nth).alias("b")
    same = (F.col("a.run_id") == F.col("b.run_id")) & F.col("a.url").eqNullSafe(F.col("b.url")) & (F.col("a.nth") == F.col("b.nth"))
    both = a.join(b, same, "full_outer")
    what = F.when(F.col("a.run_id").isNull(), "send").when(F.col("b.run_id").isNull(), "withdraw")
    what = what.when(F.col("a.alert_type") != F.col("b.alert_type"), "retype")
    values = [F.coalesce(F.col(f"b.{c}"), F.col(f"a.{c}")).alias(c) for c in ("run_id", "ranking", "search_id", "alert_type", "url", "score")]
    return both.select(*values, what.alias("correction")).where(F.col("correction").isNotNull())
