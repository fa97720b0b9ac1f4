"""Token ids of a corpus as ORC files in document order.

The ids are integer lists, which ORC stores run-length encoded or bit-packed. Each
file has a row index and a Bloom filter on ``doc_id``, so a reader that wants one
document skips the other stripes, and stripes are read in parallel. ``shard`` and
``shard_start`` say where a document's ids begin within its file; summed with the
sizes of the earlier files they give the place in the whole corpus.

Null counts as an empty text, which holds only the end id. A null doc_id comes
first. Documents with the same id stand side by side, ordered by a hash of their
text, and repeated rows are all written.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newssignal.llm.tables import read_table, slices, tokenizer_file
from newssignal.session import fresh_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 0

# How byte-level vocabularies of this kind split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in the tokenizer file: printable ones for themselves."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class TextEncoder:
    """Gives the ids of a byte-level BPE tokenizer file, several times faster than its own library.

    The ids of such a file rise in merge order, so they serve as the merge ranks.
    Where a text contains one of the file's added tokens, it becomes that token's id.
    Texts with runs of white space too long for the fast reader go to the file's own library.
    """

    def __init__(self, tokenizer: bytes):
        self.tokenizer = tokenizer
        file, letters = json.loads(tokenizer), _byte_letters()
        added = {token["content"]: token["id"] for token in file["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i for token, i in file["model"]["vocab"].items() if token not in added
        }
        self.encoding = tiktoken.Encoding("file", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)

    def encode(self, text: str) -> np.ndarray:
        """Ids of a text, without an end id."""
        try:
            return self.encoding.encode_to_numpy(text, allowed_special="all")
        except ValueError:  # the split pattern ran out of stack
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_str(self.tokenizer.decode())


def _encode_shard(tokenizer: bytes):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard, start = TextEncoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in slices(batches):
            coded = [np.append(encoder.encode(t or ""), END_ID) for t in batch["text"].to_pylist()]
            offsets = np.concatenate(([0], np.cumsum([len(c) for c in coded])))
            ids = pa.ListArray.from_arrays(
                pa.array(offsets, pa.int32()), pa.array(np.concatenate(coded).astype(np.int32))
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(np.full(len(coded), shard, np.int32)), pa.array(start + offsets[:-1]), ids],
                ["doc_id", "shard", "shard_start", "ids"],
            )
            start += int(offsets[-1])

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer: bytes) -> None:
    """Encode ``docs`` and write them to ``path`` in ascending doc_id order, one file for each id range."""
    ordered = docs.select("doc_id", "text").withColumn("tie", F.xxhash64("text"))
    ordered = ordered.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie").drop("tie")
    kind = docs.schema["doc_id"].dataType.simpleString()
    shards = ordered.mapInArrow(
        _encode_shard(tokenizer), f"doc_id {kind}, shard int, shard_start long, ids array<int>"
    )
    shards.write.options(**{
        "orc.bloom.filter.columns": "doc_id", "orc.create.index": "true", "compression": "zstd",
    }).orc(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, ``start`` (ids of all documents before it) and ``ids`` of every written document."""
    files = spark.read.orc(path)
    sizes = files.groupBy("shard").agg(F.max(F.col("shard_start") + F.size("ids")).alias("n"))
    # one row for each file
    before = sizes.select(
        "shard",
        F.coalesce(F.sum("n").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        .alias("before"),
    )
    return files.join(F.broadcast(before), "shard").select(
        "doc_id", (F.col("before") + F.col("shard_start")).alias("start"), "ids"
    )


def ids_crc32(ids: Column) -> Column:
    """CRC-32 of ids as little-endian unsigned 32-bit integers."""

    @F.pandas_udf("long")
    def crc(lists: pd.Series) -> pd.Series:
        return pd.Series([zlib.crc32(np.asarray(x, "<u4").tobytes()) for x in lists], dtype="int64")

    return crc(ids)


def run_token_files(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None,
                    path: str | None = None) -> DataFrame:
    """Write the corpus as token files and report what reading them back gives for each document."""
    path = path or fresh_folder(spark, "tokens")
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file(TOKENIZER_FILE, tokenizer_dir))
    return read_token_files(spark, path).select(
        "doc_id", "start", F.size("ids").cast("long").alias("n_tokens"), ids_crc32(F.col("ids")).alias("ids_crc32")
    )
