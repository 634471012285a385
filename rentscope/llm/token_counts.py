"""Exact token counts at every prefix of a text, for budgets and truncation.

Walking once along a piece of text, the count at a prefix is one more than the
count where its last token begins.  Any question about a cut text is then a
lookup; nothing is encoded again."""

from __future__ import annotations

import functools
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentscope.llm.merge_automaton import SPLIT_WHEN_CUT, tokenizer, words_of
from rentscope.llm.recent import Recent
from rentscope.llm.tables import documents, tokenizer_file


class PrefixCounter:
    """Counts tokens as a byte-level tokenizer file gives them, after every character."""

    def __init__(self, path: str):
        self.tokenizer = tokenizer(path)
        self.recent_totals = Recent(self.piece_total)
        self.recent_words = Recent(self.later_word_total)

    def piece_counts(self, piece: str) -> list[int]:
        """Tokens of every prefix of a piece, by bytes."""
        counts: list[int] = []
        for end, token in enumerate(self.tokenizer.automaton.last_tokens(piece.encode())):
            counts.append(counts[end - len(token)] + 1 if end else 0)
        return counts

    def piece_total(self, piece: str) -> int:
        return self.piece_counts(piece)[-1]

    def total(self, stretch: str) -> int:
        return sum(1 if special else self.recent_totals[piece] for piece, special in self.tokenizer.parts(stretch))

    def later_word_total(self, word: str) -> int:
        return self.recent_totals[" " + word] if word.isalpha() else self.total(" " + word)

    def word_totals(self, text: str) -> list[int]:
        first, *words = words_of(text)
        return [self.total(first), *map(self.recent_words.__getitem__, words)]

    def stretch_counts(self, stretch: str) -> list[int]:
        """Tokens of every prefix of a stretch of text, by characters, from the first character on."""
        counts: list[int] = []
        done, since, blank, before_blank = 0, 0, "", 0
        for piece, special in self.tokenizer.parts(stretch):
            at = len(counts)
            if special:  # until it is complete, it is ordinary text that joins what stands before it
                start = counts[since - 1] if since else 0
                counts += [start + self.total(stretch[since : at + n]) for n in range(1, len(piece))] + [done + 1]
                done, since, blank = done + 1, at + len(piece), ""
                continue
            own = self.piece_counts(piece)
            if piece in SPLIT_WHEN_CUT:
                counts += [done + 1, done + 2, done + own[-1]]
            else:
                ends = accumulate(len(c.encode()) for c in piece)
                counts += [done + own[end] for end in ends]
            if blank and piece[0].isspace():  # while nothing follows it, white space is a single piece
                counts[at] = before_blank + self.piece_total(blank + piece[0])
            blank, before_blank = (piece, done) if piece.isspace() else ("", 0)
            done += own[-1]
        return counts

    def counts(self, text: str) -> list[int]:
        """Tokens of every prefix of a text, by characters, from the empty prefix on."""
        out = [0]
        for i, word in enumerate(words_of(text)):
            done = out[-1]
            out += [done + n for n in self.stretch_counts(" " * (i > 0) + word)]
        return out

    def count_and_fit(self, text: str, limit: int) -> tuple[int, int]:
        """Tokens of a text, and how many of its characters fit into ``limit`` tokens."""
        totals = self.word_totals(text)
        if (n := sum(totals)) <= limit:
            return n, len(text)
        upto = [*accumulate(totals)]
        i = bisect_right(upto, limit)  # the first word that goes beyond the limit
        words = words_of(text)
        done, at = (upto[i - 1], sum(map(len, words[:i])) + i - 1) if i else (0, 0)
        fits = [k for k, c in enumerate(self.stretch_counts(" " * (i > 0) + words[i]), 1) if done + c <= limit]
        return n, at + max(fits, default=0)


@functools.lru_cache(maxsize=2)
def counter(path: str) -> PrefixCounter:
    return PrefixCounter(path)


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int, text: str = "text") -> DataFrame:
    """Adds ``n_tokens``, the tokens of each whole text, and ``fit_chars``, the
    length of its longest prefix of at most ``limit`` tokens.

    A null or empty text has 0 of both.  Columns of these names are replaced."""

    @F.pandas_udf("n_tokens long, fit_chars long")
    def count(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = counter(tokenizer_path)
        for batch in texts:
            yield pd.DataFrame([known.count_and_fit(x, limit) for x in batch], columns=["n_tokens", "fit_chars"])

    counted = docs.withColumn("_counted", count(F.coalesce(F.col(text), F.lit(""))))
    return counted.withColumns({c: F.col(f"_counted.{c}") for c in ("n_tokens", "fit_chars")}).drop("_counted")


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 1024) -> DataFrame:
    """Tokens of every document, whether they exceed ``limit``, and the characters that would fit."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"), limit).select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > limit).alias("over_limit"),
        "fit_chars",
    )
