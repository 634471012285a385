"""From raw documents to packed training sequences, stage by stage.

Each stage works on all documents that the one before has kept, and its result
is stored before the next one starts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentscope.llm.exact_copies import drop_copies
from rentscope.llm.language_id import keep_known_languages
from rentscope.llm.near_copies import drop_near_copies
from rentscope.llm.packing import pack_documents
from rentscope.llm.quality_rules import keep_good
from rentscope.llm.tables import documents, saved, tokenizer_file


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects short, repetitive and unusual texts."""
    return keep_good(docs)


def language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Rejects texts whose language can't be told."""
    return keep_known_languages(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each text."""
    return drop_copies(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps one document of each group of nearly equal texts."""
    return drop_near_copies(docs)


def packing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Packs the token ids of what is left into training sequences."""
    return pack_documents(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality", quality),
    ("language", language),
    ("exact_copies", exact_copies),
    ("near_copies", near_copies),
    ("packing", packing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
