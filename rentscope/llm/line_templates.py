"""Dropping lines that many documents share but for some variable fields.

Words with a digit are variable from the start.  Two lines with the same number
of words have one template if enough of their words are equal, place by place;
in long lines also if all words that differ stand at even places, or all at odd
ones.  Every line is cut into one part more than words may differ, so two such
lines share a part.  Those with a common part are first compared with the earliest
line that has it, which settles most of them, and the rest with all earlier lines
that have it.  The document with the smallest id keeps its line, and the others
lose theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, saved

#: One word in so many may differ from the template.
VARIABLE_ONE_IN = 5
#: Words from which half of a line may vary.
LONG_LINE = 16
#: Words below which a line could recur by chance, and the number of documents that it then must recur in.
SHORT_LINE, SHORT_LINE_DOCS = 8, 3
#: A word with a digit.
VARIABLE = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9]*+[0-9][^\x20\x09-\x0D]*+"


def keyed_lines(docs: DataFrame) -> DataFrame:
    """Each line with a word: its document, its number in it, its number of words, its keys, and a short hash of each word."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.split("text", "\n").alias("lines"))
    lines = texts.select("doc_id", "text_hash", F.posexplode("lines").alias("line", "value"))
    masked = F.when(F.col("value").rlike("[0-9]"), F.regexp_replace("value", VARIABLE, "*")).otherwise(F.col("value"))
    words = F.filter(F.split(masked, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    words = lines.where(F.col("value").rlike(r"[^\x20\x09-\x0D]")).select("doc_id", "text_hash", "line", words.alias("words"))
    size = F.size("words")
    last = F.floor(size / VARIABLE_ONE_IN).cast("int")
    start = lambda part: F.floor(part * size / (last + 1)).cast("int")
    part = lambda i: F.xxhash64(size, i, F.slice("words", start(i) + 1, start(i + 1) - start(i)))
    half = lambda rest: F.xxhash64(size, F.lit(-1 - rest), F.filter("words", lambda _, i: i % 2 == rest))
    parts = F.transform(F.sequence(F.lit(0), last), part)
    keys = F.when(size < SHORT_LINE, F.array(F.xxhash64(size, "words"))).when(size < LONG_LINE, parts).otherwise(F.concat(parts, F.array(half(0), half(1))))
    marks = F.when(size >= SHORT_LINE, F.transform("words", lambda w: F.shiftright(F.hash(w), 16).cast("short")))
    return words.select("doc_id", "text_hash", "line", F.monotonically_increasing_id().alias("row"), size.alias("n_words"), keys.alias("keys"), marks.alias("marks"))


def same_template(marks: Column, other: Column) -> Column:
    """Whether two lines with equally many words differ only where lines of one template may."""
    size = F.size(marks)
    differing = F.filter(F.sequence(F.lit(0), size - 1), lambda i: F.get(marks, i) != F.get(other, i))
    one_half = F.size(F.array_distinct(F.transform(differing, lambda i: i % 2))) < 2
    return (F.size(differing) * VARIABLE_ONE_IN <= size) | ((size >= LONG_LINE) & one_half)


def like_another_line(having: DataFrame, settled: DataFrame, lines: DataFrame) -> DataFrame:
    """The ``row`` of each line, apart from ``settled`` ones, whose template any earlier document has.

    ``having`` tells which lines have which shared part.  Equal lines of a part are
    compared once, so that many copies of one line cost no more than two."""
    rest = having.where("NOT first").join(settled, "row", "left_anti").select("key", "row")
    rest = saved(rest, "unsettled_parts")
    around = having.select("key", "row").join(rest.select("key").distinct(), "key", "left_semi")
    marked = around.join(lines.select("row", "doc_id", "marks"), "row").withColumn("same", F.xxhash64("marks"))
    kinds = marked.groupBy("key", "same").agg(F.min("doc_id").alias("first_id"), F.any_value("marks").alias("marks"))
    kinds = saved(kinds, "kinds_of_lines")
    own = rest.join(lines.select("row", "doc_id", F.xxhash64("marks").alias("same")), "row")
    own = saved(own.join(kinds.drop("marks"), ["key", "same"]), "unsettled_lines")
    copies = own.where("doc_id > first_id").select("row")
    a = kinds.join(own.where("doc_id = first_id").select("key", "same").distinct(), ["key", "same"], "left_semi").alias("a")
    b = kinds.alias("b")
    earlier = (F.col("a.key") == F.col("b.key")) & (F.col("b.first_id") < F.col("a.first_id"))
    alike = a.join(b, earlier & same_template(F.col("a.marks"), F.col("b.marks")), "left_semi").select("key", "same")
    return copies.union(own.join(alike, ["key", "same"], "left_semi").select("row")).distinct()


def recurring_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_hash`` and the numbers of the ``lines`` whose template an earlier document has."""
    lines = saved(keyed_lines(docs.where("doc_id IS NOT NULL")), "lines")
    place = ["doc_id", "text_hash", "line"]
    short = lines.where(F.col("n_words") < SHORT_LINE).select(*place, F.col("keys")[0].alias("key"))
    common = short.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.count_distinct("doc_id").alias("n_docs"))
    common = saved(common.where(F.col("n_docs") >= SHORT_LINE_DOCS).drop("n_docs"), "short_templates")
    later_short = short.join(common, "key").where("doc_id != first_id").select(place)

    parts = lines.where(F.col("n_words") >= SHORT_LINE).select("doc_id", "row", F.explode("keys").alias("key"))
    shared = parts.groupBy("key").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
    shared = saved(shared.where("first_id < last_id").drop("last_id"), "shared_parts")
    having = saved(parts.join(shared, "key").select("key", "row", (F.col("doc_id") == F.col("first_id")).alias("first")), "having_parts")
    templates = having.where("first").groupBy("key").agg(F.min("row").alias("template"))
    pairs = having.where("NOT first").join(templates, "key").select(F.col("row").alias("later"), "template").distinct()
    long = lines.where(F.col("n_words") >= SHORT_LINE).select(*place, "row", "marks")
    compared = pairs.join(long.alias("a"), F.col("later") == F.col("a.row")).join(long.alias("b"), F.col("template") == F.col("b.row"))
    found = compared.where(same_template(F.col("a.marks"), F.col("b.marks"))).select(*(f"a.{c}" for c in place), "a.row")
    found = saved(found, "like_earliest")
    others = long.join(like_another_line(having, found.select("row"), long), "row", "left_semi")
    return later_short.union(found.select(place)).union(others.select(place)).groupBy("doc_id", "text_hash").agg(F.collect_set("line").alias("lines"))


def drop_recurring_lines(docs: DataFrame) -> DataFrame:
    """The documents without the lines whose template recurs, and ``n_dropped``, the number of these.

    Other lines stay as they are and in order; a text may become empty.  A null
    text stays null.  Rows that repeat a doc_id count as one document; a null
    doc_id neither loses lines nor makes them recur.  A column that is already
    called ``n_dropped`` is replaced.  No documents give no rows."""
    found = recurring_lines(docs.select("doc_id", "text")).withColumnRenamed("lines", "_lines")
    found = saved(found, "recurring").select(F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), "_lines")
    same = (F.col("doc_id") == F.col("_doc_id")) & (F.xxhash64("text") == F.col("_text_hash"))
    rest = F.array_join(F.filter(F.split("text", "\n"), lambda _, i: ~F.array_contains("_lines", i)), "\n")
    joined = docs.join(found.hint("merge"), same, "left")  # there may be as many rows as documents
    return joined.withColumns({
        "text": F.when(F.col("_lines").isNull(), F.col("text")).otherwise(rest),
        "n_dropped": F.coalesce(F.size("_lines"), F.lit(0)),
    }).drop("_doc_id", "_text_hash", "_lines")


def documents_without_recurring_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines that it shares with earlier ones."""
    return drop_recurring_lines(documents(spark, data_dir)).select("doc_id", "n_dropped", "text")
