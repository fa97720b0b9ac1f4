"""Removal of every byte that lies in a long string which also occurs elsewhere.

A string of 400 bytes counts as repeated if it starts at another place too, in the same text
or another. All bytes under repeated strings go, in every copy, to the byte.

Sorting every suffix of a corpus would move hundreds of bytes for each of its bytes. Equal
strings need only meet once, so suffixes are sorted from sampled places alone: of the grams of
100 bytes in each window of 400, the one with the smallest hash is the window's anchor, and
equal windows have equal anchors. Neighbouring windows with one anchor form a run.

1. Runs whose whole surroundings are equal are counted by hash. They repeat as a whole, and one
   of them stands for all from here on, so groups of copies cost no more than one copy.
2. Where an anchor's gram has different surroundings, the texts around it meet in one task,
   which sorts the suffixes from the anchor on and the reversed texts before it by deep-shallow
   sorting (``suffix_sort.py``). Common prefixes on both sides give the exact reach of repeats.
3. A gram with very many different surroundings, such as a common notice in texts of its own,
   would fill one task. There every window is counted by its hash instead, spread over all tasks.

Texts are UTF-8 bytes. Null, empty and short texts have no window and lose nothing. Repeated
rows are repeats of each other, so both lose all windows. An id may be null or shared by
different texts; each row keeps its own result. Very long texts are read in overlapping pieces.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.suffix_sort import longest_shared
from newssignal.llm.tables import read_table
from newssignal.llm.word_hashes import mix, sliding_minimum
from newssignal.session import stored

LENGTH = 400
GRAM = 100
# Longest part of a text that is hashed at once, and different surroundings of a gram that one task compares.
PIECE_BYTES = 4 << 20
CROWD = 2000
# Shorter texts are hashed together up to so many bytes, as each byte takes about 80 bytes of memory meanwhile.
_TOGETHER_BYTES = 1 << 19

_SAME = ["gram", "hull", "lead", "size"]
_RUNS = "gram long, hull long, lead int, size int, row long, starts binary"


@lru_cache(maxsize=2)
def _bases(bits: int) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Random values for the 256 bytes, then the rising powers of two odd numbers and of their inverses."""

    def powers(base: int) -> np.ndarray:
        out = np.full(1 << bits, base, np.uint64)
        out[0] = 1
        return np.multiply.accumulate(out, out=out)

    values = np.random.default_rng(11).integers(0, 2**64, (2, 256), np.uint64)
    bases = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
    return values, [powers(b) for b in bases], [powers(pow(b, -1, 2**64)) for b in bases]


class _Hashes:
    """Hashes of all strings within some bytes, equal for equal strings wherever they stand."""

    def __init__(self, data: np.ndarray):
        # powers rise along the bytes; a string's sum times the inverse power at its start doesn't depend on its place
        values, rising, self.inverse = _bases(max(10, len(data).bit_length()))
        self.sums = []
        for value, power in zip(values, rising, strict=True):
            sums = np.zeros(len(data) + 1, np.uint64)
            sums[1:] = value[data]
            sums[1:] *= power[: len(data)]
            self.sums.append(np.cumsum(sums, out=sums))

    def of(self, start: np.ndarray | slice, end: np.ndarray | slice, which: int) -> np.ndarray:
        sums = self.sums[which]
        return (sums[end] - sums[start]) * self.inverse[which][: len(sums)][start]


def _pieces(batches: Iterator[pa.RecordBatch], length: int, size: int) -> Iterator[list[tuple[int, int, bytes]]]:
    """Row, first byte and bytes of texts or overlapping parts of up to ``size`` bytes, short ones together."""
    held, pieces = 0, []
    for batch in batches:
        for row, doc in zip(batch["row"].to_pylist(), batch["doc"].field("text"), strict=True):
            text = doc.as_buffer() if doc.is_valid else b""
            for at in range(0, len(text) - length + 1, size - length + 1):
                piece = text[at: at + size]
                if pieces and held + len(piece) > _TOGETHER_BYTES:
                    yield pieces
                    held, pieces = 0, []
                held += len(piece)
                pieces.append((row, at, piece))
    if pieces:
        yield pieces


def _packed(places: np.ndarray, first: np.ndarray | None = None) -> pa.Array:
    """Places as little-endian 32-bit integers, one to a value or from each ``first`` to the next."""
    first = np.arange(len(places)) if first is None else first
    offsets = (np.append(first, len(places)) * 4).astype(np.int32)
    return pa.Array.from_buffers(
        pa.binary(), len(first), [None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(places.astype("<i4").tobytes())]
    )


def _window_runs(length: int, gram: int, size: int):
    """Runs of windows with one anchor, those of a text with equal surroundings as one row."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for pieces in _pieces(batches, length, size):
            sizes = np.array([len(p) for _, _, p in pieces])
            ends = np.cumsum(sizes)
            data = np.frombuffer(b"".join(p for _, _, p in pieces), np.uint8)
            hashes = _Hashes(data)
            grams = mix(hashes.of(slice(0, len(data) - gram + 1), slice(gram, None), 0))
            # the low bits hold the place, so that the first of equal grams wins
            bits = np.uint64(len(data).bit_length())
            placed = (grams >> bits << bits) | np.arange(len(grams), dtype=np.uint64)
            anchors = (sliding_minimum(placed, length - gram + 1) & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            inside = np.ones(len(anchors), bool)
            for end in ends[:-1]:
                inside[max(end - length + 1, 0): end] = False
            starts = np.flatnonzero(inside)
            anchors = anchors[starts]
            turns = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
            low, high = starts[np.concatenate(([0], turns))], starts[np.concatenate((turns, [len(starts)])) - 1] + length
            anchor = anchors[np.concatenate(([0], turns))]
            hull = mix(mix(hashes.of(low, high, 0)) + hashes.of(low, high, 1))
            piece = np.searchsorted(ends, low, side="right")
            place = (low - (ends - sizes)[piece] + np.array([at for _, at, _ in pieces])[piece])
            row = np.array([r for r, _, _ in pieces], np.int64)[piece]
            columns = [grams[anchor].view(np.int64), hull.view(np.int64), (anchor - low).astype(np.int32),
                       (high - low).astype(np.int32), row]
            order = np.lexsort((place, *columns))
            columns = [c[order] for c in columns]
            fresh = np.concatenate(([True], np.any([c[1:] != c[:-1] for c in columns], axis=0)))
            first = np.flatnonzero(fresh)
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c[first]) for c in columns), _packed(place[order], first)], [*_SAME, "row", "starts"]
            )

    return find


def _surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text around each spot of a row."""
    for batch in batches:
        out = []
        for row, doc, spots in zip(batch["row"].to_pylist(), batch["doc"].field("text"), batch["spots"].to_pylist(), strict=True):
            text = doc.as_buffer()
            for spot in spots:
                at = int.from_bytes(spot["start"], "little")
                out.append((spot["gram"], row, at, spot["lead"], spot["copies"] == 1, text[at: at + spot["size"]].to_pybytes()))
        columns = zip(*out, strict=True) if out else [[]] * 6
        types = pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.bool_(), pa.binary()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["gram", "row", "start", "lead", "single", "around"]
        )


_AROUND = "gram long, row long, start int, lead int, single boolean, around binary"
_SPANS = "row long, starts binary, size int"


def _compare(length: int, gram: int):
    """Exact reach of repeats around each anchor; rows come sorted by gram."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple[int, bytes, int]] = []

        def batch() -> pa.RecordBatch:
            columns = zip(*out, strict=True) if out else [[]] * 3
            types = pa.int64(), pa.binary(), pa.int32()
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["row", "starts", "size"])

        for _, group in groupby(rows(batches), key=lambda r: r[0]):
            group = list(group)
            before = [around[:lead][::-1] for *_, lead, _, around in group]
            after = [around[lead:] for *_, lead, _, around in group]
            for (_, row, start, lead, single, _), (back, on) in zip(group, longest_shared(before, after, length), strict=True):
                if single and on:
                    out.append((row, (start + lead - back).to_bytes(4, "little"), back + on))
            if len(out) > 10_000:
                yield batch()
                out.clear()
        yield batch()

    return compare


def _every_window(length: int):
    """Hash and place of each window around crowded anchors."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, start, around in zip(*(batch[c].to_pylist() for c in ("row", "start", "around")), strict=True):
                hashes = _Hashes(np.frombuffer(around, np.uint8))
                low, high = slice(0, len(around) - length + 1), slice(length, None)
                prints = mix(mix(hashes.of(low, high, 0)) + hashes.of(low, high, 1)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(prints), pa.array(np.full(len(prints), row)), _packed(start + np.arange(len(prints)))],
                    ["print", "row", "starts"],
                )

    return spread


def _with_spots(texts: DataFrame, spots: DataFrame) -> DataFrame:
    """The surroundings of ``spots``, cut from their texts."""
    spot = F.struct("gram", "start", "lead", "size", "copies")
    listed = spots.groupBy("row").agg(F.collect_list(spot).alias("spots"))
    return texts.join(listed.hint("merge"), "row").select("row", "doc", "spots").mapInArrow(_surroundings, _AROUND)


def repeated_strings(texts: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD,
                     piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Spans of repeated strings in ``texts`` (row long, doc struct with binary text): row, ``starts``, size.

    ``starts`` packs the first bytes of spans of equal size as little-endian 32-bit integers.
    """
    runs = stored(texts.mapInArrow(_window_runs(length, gram, piece_bytes), _RUNS), "window-runs")
    copies = F.sum(F.length("starts") / 4).cast("long").alias("copies")
    first = F.min(F.struct("row", F.substring("starts", 1, 4).alias("start"))).alias("first")
    kinds = runs.groupBy(*_SAME).agg(copies, first)
    shared = kinds.groupBy("gram").agg(F.count("*").alias("kinds")).where("kinds > 1")
    spots = stored(
        kinds.join(shared.hint("merge"), "gram").select(*_SAME, "copies", "first.*", "kinds"), "compared-places"
    )
    whole = runs.join(kinds.where("copies > 1").hint("merge"), _SAME, "left_semi").select("row", "starts", "size")
    near = _with_spots(texts, spots.where(F.col("kinds") <= crowd)).repartition("gram").sortWithinPartitions("gram")
    spans = whole.unionByName(near.mapInArrow(_compare(length, gram), _SPANS))
    crowded = spots.where(F.col("kinds") > crowd)
    if crowded.isEmpty():
        return spans
    windows = stored(
        _with_spots(texts, crowded).mapInArrow(_every_window(length), "print long, row long, starts binary"), "common-windows"
    )
    often = windows.groupBy("print").count().where("count > 1")
    found = windows.join(often.hint("merge"), "print", "left_semi")
    return spans.unionByName(found.select("row", "starts", F.lit(length).alias("size")))


def kept_bytes(text: Column, spans: Column) -> Column:
    """n_bytes, n_removed, n_spans (maximal removed runs) and ``kept``, the remaining bytes."""

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for text, parts in zip(texts, found, strict=True):
            text = text or b""
            if parts is None or not len(parts):
                rows.append((len(text), 0, 0, text))
                continue
            starts = [np.frombuffer(p["starts"], "<i4").astype(np.int64) for p in parts]
            ends = np.concatenate([s + p["size"] for s, p in zip(starts, parts, strict=True)])
            starts = np.concatenate(starts)
            order = np.argsort(starts, kind="stable")
            starts, ends = starts[order], np.maximum.accumulate(ends[order])
            apart = np.flatnonzero(starts[1:] > ends[:-1])
            low, high = starts[np.append(0, apart + 1)], ends[np.append(apart, len(ends) - 1)]
            kept = b"".join(text[a:b] for a, b in zip(np.append(0, high), np.append(low, len(text)), strict=True))
            rows.append((len(text), len(text) - len(kept), len(low), kept))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return keep(text, spans)


def drop_repeated_strings(docs: DataFrame, length: int = LENGTH, gram: int = GRAM, crowd: int = CROWD,
                          piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and ``kept`` (bytes) of every document (doc_id, text)."""
    # both joins with the texts read one exchange, as they use the same columns
    texts = docs.select(
        F.xxhash64("doc_id", "text").alias("row"), F.struct("doc_id", F.col("text").cast("binary").alias("text")).alias("doc")
    )
    spans = repeated_strings(texts, length, gram, crowd, piece_bytes)
    listed = spans.groupBy("row").agg(F.collect_list(F.struct("starts", "size")).alias("spans"))
    kept = texts.join(listed.hint("merge"), "row", "left").select(
        F.col("doc.doc_id").alias("doc_id"), kept_bytes(F.col("doc.text"), F.col("spans")).alias("k")
    )
    return kept.select("doc_id", "k.*")


def run_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of each document, how many of them lie in repeated strings, and a digest of the rest."""
    return drop_repeated_strings(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
