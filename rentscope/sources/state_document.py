"""Importing a state document: one JSON object with the ignored urls and the seen entries.

    {"ignored": [url, ...], "seen": {url: {"first_seen": text, "last_score": number}, ...}}

Such a document may have grown large, on one line or on many.  It is read in pieces
that end at commas, in parallel and wherever they lie.  Running totals of quotes and of
brackets then tell which commas part two entries, so that only the pieces of one
entry ever come together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope import schemas
from rentscope.operators.ranking import running_total
from rentscope.operators.state import typed_seen
from rentscope.sources.state_store import path_exists, state_save

SEEN_ENTRY = "map<string, struct<first_seen: string, last_score: double>>"
ORDER = ("file", "block", "line")


def _brackets(text: Column) -> Column:
    """Opened less closed brackets."""
    return F.length(F.regexp_replace(text, r"[^\[{]", "")) - F.length(F.regexp_replace(text, r"[^\]}]", ""))


def _entries(spark: SparkSession, path: str) -> DataFrame:
    """The text of each entry with its ``section``, ``seen`` or ``ignored``, in order of ``entry``."""
    pieces = spark.read.option("lineSep", ",").text(path).select(
        F.col("value").alias("piece"),
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"),
        F.regexp_replace("value", r'\\.', "").alias("plain"),
    )
    pieces = pieces.withColumn("quotes", F.length("plain") - F.length(F.replace(F.col("plain"), F.lit('"'), F.lit(""))))
    quoted = running_total(pieces, [], ORDER, "quotes", "upto")
    # Behind a piece with an odd total, and before one, a text goes on.
    before = (F.col("upto") - F.col("quotes")) % 2 == 1
    outside = F.regexp_replace(F.when(before, F.concat(F.lit('"'), "plain")).otherwise(F.col("plain")), r'"[^"]*("|$)', "")
    nested = running_total(quoted.withColumn("brackets", _brackets(outside)), [], ORDER, "brackets", "depth")
    begins = ~before & (F.col("depth") - F.col("brackets") <= 2)
    numbered = running_total(nested.withColumn("begins", begins), [], ORDER, begins.cast("long"), "entry")
    parts = F.array_sort(F.collect_list(F.struct(*ORDER, "piece")))
    entries = numbered.groupBy("entry").agg(
        F.array_join(F.transform(parts, lambda p: p.piece), ",").alias("text"),
        F.min_by(F.col("depth") - F.col("brackets"), F.struct(*ORDER)).alias("depth_before"),
        F.max_by("depth", F.struct(*ORDER)).alias("depth"),
    )
    # The few entries that begin outside both sections name the section that follows.
    head = r'^\s*\{?\s*"(\w+)"\s*:\s*[\[{]'
    named = entries.where("depth_before < 2").select("entry", F.regexp_extract("text", head, 1).alias("section")).where("section != ''")
    sections = named.select(F.col("entry").alias("first"), F.lead("entry").over(Window.orderBy("entry")).alias("next"), "section")
    sections = F.broadcast(sections.where(F.col("section").isin("seen", "ignored")))
    inside = (F.col("entry") >= F.col("first")) & (F.col("next").isNull() | (F.col("entry") < F.col("next")))
    text = F.when(F.col("entry") == F.col("first"), F.regexp_replace("text", head, "")).otherwise(F.col("text"))
    closed = F.when(F.col("depth") >= 2, text).when(F.col("depth") == 1, F.regexp_replace(text, r"[\]}]\s*$", ""))
    return entries.join(sections, inside).select("section", "entry", closed.otherwise(F.regexp_replace(text, r"[\]}]\s*\}\s*$", "")).alias("text"))


def read_state_document(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """The seen entries and the ignored urls of a document, as stored; of repeated keys the last
    counts.  A missing document gives two empty tables, and text that is no JSON is an error.

    ``path`` is one file, or a folder whose files are the document when joined in order of their names."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schemas.SEEN_STATE_RAW), spark.createDataFrame([], schemas.IGNORED_URLS)
    entries = _entries(spark, path)
    strict = {"mode": "FAILFAST"}
    seen = entries.where("section = 'seen' and trim(text) != ''").select(
        "entry", F.explode(F.from_json(F.concat(F.lit("{"), "text", F.lit("}")), SEEN_ENTRY, strict)).alias("url", "state")
    )
    last = seen.groupBy("url").agg(F.max_by(F.struct("state"), "entry").alias("last"))
    ignored = entries.where("section = 'ignored'").select(
        F.explode(F.from_json(F.concat(F.lit("["), "text", F.lit("]")), "array<string>", strict)).alias("url")
    )
    return last.select("url", "last.state.first_seen", "last.state.last_score"), ignored


def import_state(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Saves the state of a document as version 1 under ``root``, from which monitoring goes
    on, and returns one row for each url with the parts in which it stands."""
    seen, ignored = read_state_document(spark, path)
    state_save(typed_seen(seen), ignored.distinct(), root, version=1)
    saved = lambda part: spark.read.parquet(f"{root}/v=1/{part}")
    both = saved("seen").withColumn("in_seen", F.lit(True)).join(saved("ignored").withColumn("in_ignored", F.lit(True)), "url", "full_outer")
    return both.select("url", *(F.coalesce(c, F.lit(False)).alias(c) for c in ("in_seen", "in_ignored")), "first_seen", "last_score")
