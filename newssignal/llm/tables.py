"""Readers and small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Largest piece of an Arrow batch that a task works on at once.
SLICE_BYTES = 8 << 20


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One input table of the corpus folder, stored as a Parquet file or folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def sample_ids(df: DataFrame, key: str, rows: int) -> DataFrame:
    """At most ``rows`` distinct keys, the ones with the smallest hashes: the same set on every run."""
    ids = df.select(key).where(F.col(key).isNotNull()).distinct()
    return ids.orderBy(F.xxhash64(key), key).limit(rows)


def slices(batches: Iterator[pa.RecordBatch], max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches into pieces of about ``max_bytes``; a single longer row stays whole."""
    for batch in batches:
        step = max(1, int(batch.num_rows * max_bytes / max(batch.nbytes, 1)))
        for at in range(0, batch.num_rows, step):
            yield batch.slice(at, step)


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names.

    Tasks receive the content with their code, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()
