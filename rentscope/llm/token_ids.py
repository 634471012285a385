"""Texts to token ids and back."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from rentscope.llm.merge_automaton import tokenizer
from rentscope.llm.tables import documents, tokenizer_file

#: Texts whose ids are handed to Spark together.
ROWS = 500


def encode_texts(docs: DataFrame, tokenizer_path: str, text: str = "text", ids: str = "ids", decoded: str | None = None) -> DataFrame:
    """Adds the token ids of each whole text, as array<int>, and in ``decoded``, if named, the text that they stand for.

    A null text counts as empty and gives an empty array.  Columns that already have
    these names are replaced."""
    kept = [name for name in docs.columns if name not in (ids, decoded)]
    added = {ids: pa.list_(pa.int32())} | ({decoded: pa.string()} if decoded else {})

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = tokenizer(tokenizer_path)
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):  # so that few ids are held at once
                part = batch.slice(at, ROWS)
                found = [known.encode(x.as_py() or "") for x in part[text]]
                columns = [found] + ([list(map(known.decode, found))] if decoded else [])
                new = [pa.array(column, kind) for column, kind in zip(columns, added.values())]
                yield pa.RecordBatch.from_arrays([*(part[name] for name in kept), *new], names=[*kept, *added])

    schema = StructType([docs.schema[name] for name in kept]).add(ids, ArrayType(IntegerType()))
    return docs.mapInArrow(encode, schema.add(decoded, StringType()) if decoded else schema)


def decode_ids(rows: DataFrame, tokenizer_path: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each array of token ids stands for.

    Null ids give an empty text.  Bytes that form no character, as in a cut
    sequence, become U+FFFD.  An id outside the vocabulary is an error."""

    @F.pandas_udf("string")
    def decode(arrays: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = tokenizer(tokenizer_path)
        for batch in arrays:
            yield pd.Series([known.decode(x) for x in batch], dtype=object)

    return rows.withColumn(text, decode(F.coalesce(F.col(ids), F.array().cast("array<int>"))))


def tokenized_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text decoded from them."""
    path = tokenizer_file("byte_bpe_50k.json")
    return encode_texts(documents(spark, data_dir).select("doc_id", "text"), path, decoded="decoded").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
