"""Reading the document table and keeping intermediate tables in shared storage."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from rentscope.session import scratch_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(os.path.join(data_dir, "documents.parquet"))


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Several later steps can then read it without repeating the work, and a lost
    executor costs only the tasks that it was running."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; ``folder`` defaults to the one that TOKENIZER_DIR names.
    Every executor must see the file under this path."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
