"""Telling the language of a text from its character n-grams.

A text is described by TF-IDF weights of its runs of one to three characters,
hashed to a fixed number of features.  A sparse multinomial logistic regression
is trained on them by follow-the-regularised-leader with an elastic-net penalty.
Its probabilities are then calibrated with a temperature fitted on rows that the
training has not seen.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentscope.llm.tables import documents, saved

FEATURES = 1 << 15
#: Characters described at once.
STRETCH = 1 << 20
#: Labelled texts of each language that the model is trained and calibrated on, and every how many calibrate.
SAMPLE, CALIBRATE_EVERY = 400, 5
EPOCHS, RATE, SMOOTHING, L1, L2 = 3, 0.5, 1.0, 0.02, 0.1
UNKNOWN = "und"


@functools.cache
def letters() -> np.ndarray:
    """For each code point, if it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(sys.maxunicode + 1)), bool, sys.maxunicode + 1)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """How often each hashed n-gram occurs in a text in lower case; all but letters count as one space.

    None if the text has no letter."""
    counts, text = None, text or ""
    for at in range(0, len(text), STRETCH):
        codes = np.frombuffer(text[at : at + STRETCH + 2].lower().encode("utf-32-le", "replace"), np.uint32)
        known = letters()[codes]
        if known.any():
            codes = np.where(known, codes, np.uint32(32))
            pairs = codes[:-1] * np.uint32(0x9E3779B1) + codes[1:]
            triples = pairs[:-1] * np.uint32(0x85EBCA6B) + codes[2:]
            hashed = np.concatenate((codes * np.uint32(0xC2B2AE35), pairs * np.uint32(0x27D4EB2F), triples * np.uint32(0x165667B1)))
            found = np.bincount(hashed >> np.uint32(17), minlength=FEATURES)
            counts = found if counts is None else counts + found
    return counts


@dataclass
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def logits(self, counts: np.ndarray) -> np.ndarray:
        x = counts * self.idf
        return x @ self.weights / max(float(np.sqrt(x @ x)), 1e-9)

    def predict(self, text: str | None) -> tuple[str, float]:
        counts = ngram_counts(text)
        if counts is None or not self.languages:
            return UNKNOWN, 0.0
        shares = softmax(self.logits(counts) / self.temperature)
        best = int(shares.argmax())
        return self.languages[best], float(shares[best])


def softmax(logits: np.ndarray) -> np.ndarray:
    grown = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return grown / grown.sum(axis=-1, keepdims=True)


def fit(rows: list[tuple[np.ndarray, np.ndarray, str]], rest: list[tuple[np.ndarray, np.ndarray, str]]) -> LanguageModel:
    """Trains on ``rows`` and calibrates on ``rest``: features, their counts, and the language of each text."""
    languages = sorted({language for _, _, language in rows})
    seen = np.bincount(np.concatenate([at for at, _, _ in rows] or [np.zeros(0, np.int64)]), minlength=FEATURES)
    idf = (np.log((1 + len(rows)) / (1 + seen)) + 1).astype(np.float32)
    z, squares = np.zeros((FEATURES, len(languages))), np.zeros((FEATURES, len(languages)))

    def weights(z: np.ndarray, squares: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) <= L1, 0, (np.sign(z) * L1 - z) / ((SMOOTHING + np.sqrt(squares)) / RATE + L2))

    draw = np.random.default_rng(17)
    for i in np.concatenate([draw.permutation(len(rows)) for _ in range(EPOCHS)]):
        at, counts, language = rows[i]
        x = counts * idf[at]
        x /= np.sqrt(x @ x)
        w, before = weights(z[at], squares[at]), squares[at]
        error = softmax(x @ w) - (np.arange(len(languages)) == languages.index(language))
        slope = np.outer(x, error)
        squares[at] = before + slope**2
        z[at] += slope - (np.sqrt(squares[at]) - np.sqrt(before)) / RATE * w
    model = LanguageModel(languages, idf, weights(z, squares).astype(np.float32))
    known = [(at, counts, languages.index(language)) for at, counts, language in rest if language in languages]
    if known:
        logits = np.array([model.logits(np.bincount(at, counts, FEATURES)) for at, counts, _ in known])
        # As in Platt's scaling, the wanted share is a little less than 1, so that no errors don't mean certainty.
        doubt = 1 / (len(known) + 2)
        wanted = np.full(logits.shape, doubt / max(1, len(languages) - 1))
        wanted[np.arange(len(known)), [i for _, _, i in known]] = 1 - doubt
        loss = lambda t: -(wanted * np.log(softmax(logits / t) + 1e-12)).sum()
        model.temperature = float(min(np.geomspace(0.02, 20, 121), key=loss))
    return model


def train(labelled: DataFrame, sample: int = SAMPLE) -> LanguageModel:
    """A model of the languages in the column ``lang``, from at most ``sample`` texts of each.

    The sample is drawn by a hash of the texts, and equal texts of a language count
    as one.  Only hashes are sorted; texts are fetched for those drawn.  Rows without a
    language or a letter are left out; if none is left, the model knows no language."""

    @F.pandas_udf("at array<int>, counts array<int>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        found = [ngram_counts(x) for x in texts]
        at = [np.zeros(0, np.int64) if x is None else np.flatnonzero(x) for x in found]
        return pd.DataFrame({"at": at, "counts": [[] if x is None else x[i] for x, i in zip(found, at)]})

    hashed = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("hash"))
    turn = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    turns = saved(hashed.select("lang", "hash").distinct().withColumn("turn", turn).where(F.col("turn") <= sample), "drawn")
    drawn = hashed.join(turns, ["lang", "hash"]).groupBy("lang", "turn").agg(F.first("text").alias("text"))
    texts = drawn.select("lang", "turn", describe("text").alias("x")).where(F.size("x.at") > 0).orderBy("lang", "turn").collect()
    rows = [(np.array(r["x"]["at"]), np.array(r["x"]["counts"], np.float32), r["lang"]) for r in texts]
    calibrate = [r["turn"] % CALIBRATE_EVERY == 0 for r in texts]
    return fit([r for r, c in zip(rows, calibrate) if not c], [r for r, c in zip(rows, calibrate) if c])


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Adds ``lang_pred`` and ``score``, the probability of that language, from each whole text.

    The language is ``und`` and the score 0 if a text is null or has no letter,
    or the model knows no language.  Of equally likely languages the first by name
    is taken.  Columns of these names are replaced."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            yield pd.DataFrame([sent.value.predict(x) for x in batch], columns=["lang_pred", "score"])

    predicted = docs.withColumn("_predicted", predict("text"))
    return predicted.withColumns({c: F.col(f"_predicted.{c}") for c in ("lang_pred", "score")}).drop("_predicted")


def held_out() -> Column:
    """A quarter of the documents, by their id, from which nothing is learned."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(True))


def keep_known_languages(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """The documents whose language is told with a probability of ``least_score`` or more, with their columns as they are.

    Null texts and those without a letter are left out.  No documents give no rows."""
    own = docs.select(F.struct("*").alias("_doc"), "text")
    return identify(own, train(docs.where(~held_out()))).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score)).select("_doc.*")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, by a model trained on three quarters of them."""
    docs = documents(spark, data_dir)
    model = train(docs.where(~held_out()))
    return identify(docs.select("doc_id", "text"), model).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
