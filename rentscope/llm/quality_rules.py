"""Quality rules whose limits follow from the corpus itself.

Every document is measured with built-in functions.  Quantile sketches of these
measures are built for each language and source, in parts that merge, and give
the range that is usual there.  A document that lies far outside the range of
its own group is rejected.  Groups are read together with their language, whose
sketch is merged from the same parts, and count the more the larger they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, saved

#: ASCII white space, which separates words.
BLANK = r"[\x20\x09-\x0D]+"
#: Measures that are compared within a group.
MEASURES = ("symbols_a_word", "chars_a_word", "duplicate_lines", "repeated_words")
#: Quartile distances that the length of words may lie outside the middle half of a group, and characters on top.
REACH, CHARS = 4.0, 1.5
#: Shares that are 0 in most texts: the rank of the largest usual value, and the limit that holds before any text is seen.
SHARES = {"symbols_a_word": (0.75, 0.1), "duplicate_lines": (0.995, 0.4), "repeated_words": (0.995, 0.35)}
#: How often the largest usual share a text may have, and how much on top.
TIMES, ON_TOP = 3.0, 0.05
#: Documents that a group needs to weigh as much as its language.
GROUP_WEIGHT = 200
#: Documents beyond such a rank that a language needs to weigh as much as the first limit.
BEYOND = 10
#: Accuracy of the sketches: ranks are off by 0.003 at most, with 99 % confidence.
SKETCH_SIZE = 1000
#: Ranks at which a group is read together with its language.
RANKS = [*(i / 20 for i in range(20)), 0.97, 0.98, 0.985, 0.99, 0.995, 1.0]
#: Fewest words, and the largest percentage of words in repeated windows, whatever the group.
LEAST_WORDS, MOST_REPEATED = 50, 50


def repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs again in the same text."""
    windows = F.transform(F.sequence(F.lit(0), F.size(words) - 3), lambda i: F.xxhash64(*(F.get(words, i + n) for n in range(3))))
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def covered(placed: Column) -> Column:
        again = F.filter(placed, lambda x, n: (F.get(placed, n - 1)["h"] == x["h"]) | (F.get(placed, n + 1)["h"] == x["h"]))
        return F.size(F.array_distinct(F.flatten(F.transform(again, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2)))))

    once = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))  # works ``value`` out a single time
    repeated = F.when(F.size(F.array_distinct(windows)) < F.size(windows), once(placed, covered)).otherwise(0)
    return F.when(F.size(words) > 3, repeated).otherwise(0)


def measure(docs: DataFrame) -> DataFrame:
    """Adds counts of each whole text: words, their characters, symbols, repeated lines and repeated words.

    A null text has none.  Columns of the same names are replaced."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    with_words = docs.withColumn("_words", F.filter(F.split(text, BLANK), lambda w: w != ""))
    with_words = with_words.withColumn("_lines", lines)
    return with_words.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.regexp_replace(text, BLANK, "")).cast("long"),
        "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": repeated_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


def shares() -> dict[str, Column]:
    """The measures that are compared within a group; null for texts without a word."""
    words = F.nullif(F.col("n_words"), F.lit(0))
    return {
        "symbols_a_word": F.col("n_symbols") / words,
        "chars_a_word": F.col("word_chars") / words,
        "duplicate_lines": F.col("n_dup_lines") / F.nullif(F.col("n_lines"), F.lit(0)),
        "repeated_words": F.col("n_repeat_words") / words,
    }


def base_failed() -> Column:
    """Whether a text is too short or mostly repeats itself."""
    return (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words"))


def limits(measured: DataFrame) -> DataFrame:
    """The usual range of each measure, as ``low`` and ``high``, for every language and source.

    Ranges follow from the texts that are neither short nor repetitive.  A group
    counts by its size against its language, and a language against the first
    limits, so that no size changes the rule at once."""
    values = measured.select("lang", "source", (~base_failed()).alias("passed"), *(x.alias(name) for name, x in shares().items()))
    sketches = [F.kll_sketch_agg_double(F.when(F.col("passed"), F.coalesce(name, F.lit(0.0))), F.lit(SKETCH_SIZE)).alias(name) for name in MEASURES]
    own = saved(values.groupBy("lang", "source").agg(F.count_if("passed").alias("n"), *sketches), "sketches").where("n > 0")
    merged = [F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"wide_{name}") for name in MEASURES]
    by_language = own.groupBy("lang").agg(F.sum("n").alias("wide_n"), *merged).withColumnRenamed("lang", "_lang")
    both = own.join(by_language, F.col("lang").eqNullSafe(F.col("_lang")))
    ranks = F.array(*map(F.lit, RANKS))
    read = {f"{name}_{of}": F.kll_sketch_get_quantile_double(f"{x}{name}", ranks) for name in MEASURES for of, x in (("own", ""), ("wide", "wide_"))}
    both = saved(both.select("lang", "source", "n", "wide_n", *(x.alias(name) for name, x in read.items())), "quantiles")
    weight = F.col("n") / (F.col("n") + GROUP_WEIGHT)

    def quantile(name: str, rank: float) -> Column:
        """The least value that the share ``rank`` of the group and its language together doesn't exceed."""
        own, wide = f"{name}_own", f"{name}_wide"
        below = lambda values, x: F.coalesce(F.array_max(F.filter(F.zip_with(values, ranks, lambda v, r: F.when(v <= x, r)), F.isnotnull)), F.lit(0.0))
        return F.array_min(F.filter(F.concat(own, wide), lambda x: weight * below(own, x) + (1 - weight) * below(wide, x) >= rank - 1e-9))

    def usual(name: str) -> Column:
        if name in SHARES:
            rank, first_limit = SHARES[name]
            beyond = F.col("wide_n") * (1 - rank)
            trust = beyond / (beyond + BEYOND)
            high = trust * (TIMES * quantile(name, rank) + ON_TOP) + (1 - trust) * first_limit
            return F.struct(F.lit(0.0).alias("low"), high.alias("high")).alias(name)
        first, third = quantile(name, 0.25), quantile(name, 0.75)
        away = REACH * (third - first) + CHARS
        return F.struct((first - away).alias("low"), (third + away).alias("high")).alias(name)

    return both.select("lang", "source", *map(usual, MEASURES))


def judge(measured: DataFrame) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to documents with the columns of :func:`measure`.

    A text fails at once if it is too short or mostly repeats itself, as one
    without words does.  Others are kept if each measure lies within the limits
    of their language and source; null is a language and a source of its own.
    No documents give no rows."""
    ranges = limits(measured).select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.struct(*MEASURES).alias("_usual"))
    same = F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source"))
    usual = F.lit(True)
    for name, value in shares().items():
        usual &= F.coalesce(value.between(F.col(f"_usual.{name}.low"), F.col(f"_usual.{name}.high")), F.lit(True))
    judged = measured.join(saved(ranges, "limits"), same, "left")
    return judged.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & usual).drop("_lang", "_source", "_usual")


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that pass the quality rules, with their columns as they are.

    A null text has no words and fails.  No documents give no rows."""
    own = docs.select(F.struct("*").alias("_doc"), "text", "lang", "source")
    return judge(saved(measure(own).drop("text"), "measures")).where("kept").select("_doc.*")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document's text, and whether it passes the quality rules."""
    docs = documents(spark, data_dir).select("doc_id", "text", "lang", "source")
    judged = judge(saved(measure(docs).drop("text"), "measures"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
