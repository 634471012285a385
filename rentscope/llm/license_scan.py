"""Finding license and copyright notices in texts.

Two things are looked for.  Given phrases are found wherever their words stand
one after another.  License templates are found by an exact set-similarity join
of text blocks with templates: a template matches if a run of words little longer
than itself contains a given share of its distinct words.  Blocks are overlapping
runs of words, in which every such run lies whole; they go on across line breaks
and abbreviations.  Words are ordered by how rare they are in the corpus.  A match
must share one of the rarest words of the template, so only such blocks are joined,
and those with too few words left behind the shared one are dropped before places
are compared.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, saved

#: Words are made of ASCII letters and digits and of all characters beyond ASCII.
LETTER, OTHER = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]", r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
#: Labels of phrases, by phrase.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
#: Notices that grant a license, by label.
TEMPLATES = {
    "apache-2.0": "licensed under the apache license version 2 0",
    "apache-text": "you may not use this file except in compliance with the license",
    "bsd": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-disclaimer": "this software is provided by the copyright holders and contributors as is and any express or implied warranties",
    "cc-by": "licensed under a creative commons attribution license",
    "cc-by-nc": "licensed under cc by nc 4 0",
    "gpl": "licensed under the gnu general public license",
    "gpl-text": "you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation",
    "isc": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "mit": "released under the mit license",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
#: Share of a template's distinct words that a match must contain, and the template's words for each word that may stand between.
CONTAINED, WORDS_A_GAP = 0.85, 4


def phrase_pattern(phrase: str) -> str:
    """Matches a phrase of whole words; only A-Z count as capitals."""
    return rf"(?i)(?<!{LETTER}){f'{OTHER}+'.join(phrase.split())}(?!{LETTER})"


def with_phrase_places(docs: DataFrame, text: Column, phrases: dict[str, str]) -> DataFrame:
    """Adds how often the phrases occur, the first and last word where one starts, and their labels.

    Only texts that hold a phrase are searched for its first and last place."""
    patterns = {phrase: phrase_pattern(phrase) for phrase in phrases}
    counted = docs.withColumn("_places", F.array(*(F.regexp_count(text, F.lit(x)).cast("long") for x in patterns.values())))
    counts = [F.col("_places")[i] for i in range(len(patterns))]
    words = lambda part: F.regexp_count(part, F.lit(f"{LETTER}+")).cast("long")
    found = lambda values: F.array_compact(F.array(*(F.when(n > 0, value) for n, value in zip(counts, values))))
    return counted.withColumns({
        "n_base": reduce(Column.__add__, counts),
        "first_word": F.array_min(found(words(F.regexp_extract(text, f"(?s)^(.*?){x}", 1)) for x in patterns.values())),
        "last_word": F.array_max(found(words(F.regexp_extract(text, f"(?s)^(.*){x}", 1)) for x in patterns.values())),
        "base": F.array_sort(F.array_distinct(found(map(F.lit, phrases.values())))),
    }).drop("_places")


def needed_words(template: str, contained: float) -> int:
    """How many of a template's distinct words a block must have."""
    size = len(set(template.split()))
    return next(n for n in range(1, size + 1) if n >= contained * size)


def telling_words(templates: dict[str, str], contained: float) -> list[str]:
    """Words of which every text that matches a template has one: of each template as many as make a match without them impossible."""
    longest = {t: sorted(set(t.split()), key=lambda w: (-len(w), w)) for t in templates.values()}
    return sorted({w for t, own in longest.items() for w in own[: len(own) - needed_words(t, contained) + 1]})


def widest(template: str) -> int:
    """Words that a match of a template may span."""
    size = len(template.split())
    return size + -(-size // WORDS_A_GAP)


def vocabulary(templates: dict[str, str]) -> list[str]:
    return sorted(set(" ".join(templates.values()).split()))


def with_blocks(docs: DataFrame, text: Column, templates: dict[str, str], contained: float) -> DataFrame:
    """Adds ``blocks``: runs of words, each word as its number in the templates' vocabulary, from 1, or 0.

    Every run that could match a template lies whole in one block.  Blocks with too few different words for any template are left out."""
    known = F.array(*map(F.lit, vocabulary(templates)))
    least = min(needed_words(t, contained) for t in templates.values())
    step = max(map(widest, templates.values()))
    lowered = docs.withColumn("_lower", F.lower(text))
    telling = reduce(Column.__or__, (F.col("_lower").contains(w) for w in telling_words(templates, contained)))
    words = F.filter(F.split("_lower", f"{OTHER}+"), lambda w: w != "")
    split = lowered.withColumn("_words", F.when(telling, F.transform(words, lambda w: F.array_position(known, w).cast("int"))))
    starts = F.sequence(F.lit(1), F.greatest(F.size("_words"), F.lit(1)), F.lit(step))
    blocks = F.filter(F.transform(starts, lambda i: F.slice("_words", i, 2 * step)), lambda x: F.size(different(x)) >= least)
    return split.withColumn("blocks", F.when(F.col("_words").isNotNull(), blocks)).drop("_lower", "_words")


def different(block: Column) -> Column:
    """The templates' words in a block, each once."""
    return F.array_except(block, F.array(F.lit(0)))


def template_matches(rows: DataFrame, templates: dict[str, str], contained: float) -> DataFrame:
    """``row`` with the labels of all templates that match in one of its ``blocks``, and the largest share contained."""
    number = {word: i for i, word in enumerate(vocabulary(templates), 1)}
    blocks = rows.select("row", F.explode("blocks").alias("block"))
    counted = blocks.select(F.explode(different(F.col("block"))).alias("word")).groupBy("word").count().collect()  # the templates' words at most
    counts = {r["word"]: r["count"] for r in counted}
    order = sorted(number.values(), key=lambda w: (counts.get(w, 0), w))
    spark, prefixes = rows.sparkSession, []
    for label, template in templates.items():
        own = sorted({number[w] for w in template.split()}, key=order.index)
        needed = needed_words(template, contained)
        prefixes += [(label, own, needed, widest(template), at, word) for at, word in enumerate(own[: len(own) - needed + 1])]
    wanted = spark.createDataFrame(prefixes, "label string, words array<int>, needed int, width int, at int, word int")
    rank = F.array(*(F.lit(order.index(w) + 1) for w in number.values()))
    ranked = F.transform(F.array_sort(F.transform(different(F.col("block")), lambda w: F.struct(F.element_at(rank, w), w.alias("word")))), lambda x: x["word"])
    pairs = blocks.withColumn("own", ranked).select("row", "block", F.size("own").alias("size"), F.posexplode("own").alias("own_at", "word"))
    pairs = pairs.join(F.broadcast(wanted), "word")
    left = F.least(F.size("words") - F.col("at"), F.col("size") - F.col("own_at"))
    near = lambda i: F.size(F.array_intersect(F.slice("block", i, F.col("width")), F.col("words")))
    found = pairs.where(left >= F.col("needed")).where(F.size(F.array_intersect("block", "words")) >= F.col("needed"))
    found = found.withColumn("common", F.array_max(F.transform(F.sequence(F.lit(1), F.size("block")), near))).where("common >= needed")
    return found.groupBy("row").agg(F.collect_set("label").alias("found"), F.max(F.col("common") / F.size("words")).alias("share"))


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, templates: dict[str, str] = TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """One row for each document with the license notices in its text.

    ``n_words`` counts words and ``n_base`` the places of phrases, the first and
    last of which start at the words ``first_word`` and ``last_word``, counted
    from 0 and null if there is none.  ``base_labels`` has the phrases' labels and
    ``labels`` those of templates too, sorted and joined by commas, or is empty.
    ``score`` is 1 where a phrase stands, else the largest share of a matching
    template's words, or 0.  A null text counts as empty.  No documents give no rows."""
    text = F.coalesce("text", F.lit(""))
    placed = with_phrase_places(docs.select("doc_id", "text"), text, phrases)
    numbered = placed.withColumns({"row": F.monotonically_increasing_id(), "n_words": F.regexp_count(text, F.lit(f"{LETTER}+")).cast("long")})
    scanned = saved(with_blocks(numbered, text, templates, contained).drop("text"), "scanned")
    matches = template_matches(scanned.where(F.size("blocks") > 0), templates, contained)
    every = F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>"))))
    return scanned.join(matches, "row", "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(every, ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("share", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License and copyright notices in every document."""
    return scan_licenses(documents(spark, data_dir))
