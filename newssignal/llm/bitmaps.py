"""Sets of 64-bit hashes as bitmaps of a fixed size, small enough for every task however many hashes there are."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

BITS = 1 << 22


def marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash may be in the set; a few that aren't are let through, always the same ones."""
    return marks[hashes.view(np.uint64) % np.uint64(BITS)]


def bitmap(hashes: DataFrame) -> np.ndarray:
    """Marks of the hashes in a one-column table, put together in the tasks."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = np.zeros(BITS, bool)
        for batch in batches:
            marks[batch[0].to_numpy().view(np.uint64) % np.uint64(BITS)] = True
        yield pa.RecordBatch.from_arrays([pa.array([np.packbits(marks).tobytes()], pa.binary())], ["marks"])

    marks = np.zeros(BITS, bool)
    for row in hashes.coalesce(8).mapInArrow(mark, "marks binary").toLocalIterator():
        marks |= np.unpackbits(np.frombuffer(row["marks"], np.uint8)).astype(bool)
    return marks
