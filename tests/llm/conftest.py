"""Small document tables that the tests build, odd rows included."""

import os

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Made up for the tests: empty, blank, repeated and very long texts, special strings and rare characters.
ODD_TEXTS = [
    None, "", " ", "\n\n", "  two  spaces\n\n\tand tabs ", "Same text here.", "Same text here.", "SAME text here.",
    "a<|endoftext|>b  <|endoftext|> c", "it's we're 'r 'l they've", "日本語のテキスト、と。", "é́ İ K ½ Ⅷ \x1f\x85x y", "😀😀 🏳️‍🌈",
    "x" * 5000, "word " * 9000, "a b c d", "!!!???...", "﻿start", "don't STOP, 1234567 times; ok?",
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    rows = [(i, t, None if i % 3 else "en", None if i % 4 else "src0", i) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]
