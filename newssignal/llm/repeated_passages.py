"""Removal of long passages that an earlier document already holds.

A window is 50 consecutive words of one document. A word goes when some window over
it also starts in a document with a smaller id, so of each repeated passage exactly
the first copy stays, to the word.

Equal windows must meet to be compared. Each window holds 26 blocks of 25 words; the
block with the smallest fingerprint is its anchor, so equal windows have equal
anchors. The neighbouring windows of a document that share an anchor travel as one
row of short fingerprints to the anchor's task. There every window is looked up among
those of smaller ids, and the hits, joined to maximal repeats, return to their
documents. Windows repeated within a task's own input are settled before the shuffle,
so a passage that very many documents share costs each task a few rows.

Words are runs between ASCII white space. Null, empty and short texts have no window
and lose nothing. Rows with equal ids count as one document, which never repeats
itself; each loses what any of them loses at the same place. Rows without an id are
returned whole and remove nothing from others. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.tables import read_table, slices
from newssignal.llm.text_stats import words_of
from newssignal.llm.word_hashes import hash_words, mix, rolling, sliding_minimum

WINDOW = 50
BLOCK = 25
# Bytes kept of a window's fingerprint; with the anchor's 8 bytes they tell windows apart.
PRINT_BYTES = 5

_ROUTED = "anchor long, doc_id long, first int, count int, prints binary"


def _starts(groups: np.ndarray) -> np.ndarray:
    """Whether each element begins a new run; ``groups`` tells where neighbours differ."""
    return np.concatenate(([True], groups)) if len(groups) else np.ones(1, bool)


def _later_copies(prints: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal fingerprint belongs to a smaller document id."""
    order = np.lexsort((docs, prints))
    ordered = prints[order]
    head = np.maximum.accumulate(np.where(_starts(ordered[1:] != ordered[:-1]), np.arange(len(order)), 0))
    later = np.empty(len(order), bool)
    later[order] = docs[order] > docs[order][head]
    return later


def _runs(breaks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run, given where neighbours part."""
    start = np.flatnonzero(_starts(breaks))
    return start, np.diff(np.append(start, len(breaks) + 1))


def _windows(window: int, block: int):
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = [words_of(t) if t else [] for t in batch["text"].to_pylist()]
            counts = np.array([len(w) for w in words])
            hashes = hash_words([w for text in words for w in text])
            if len(hashes) < window:
                continue
            place = np.arange(len(hashes)) - np.repeat(np.cumsum(counts) - counts, counts)
            inside = np.flatnonzero((place + window <= np.repeat(counts, counts))[: len(hashes) - window + 1])
            if not len(inside):
                continue
            prints = mix(rolling(hashes, window)[inside])
            anchors = sliding_minimum(mix(rolling(hashes, block)), window - block + 1)[inside].view(np.int64)
            docs = np.repeat(batch["doc_id"].to_numpy(zero_copy_only=False), counts)[inside]
            place = place[inside]
            settled = _later_copies(prints, docs)
            apart = (
                (docs[1:] != docs[:-1]) | (np.diff(place) != 1) | (settled[1:] != settled[:-1])
                | ((anchors[1:] != anchors[:-1]) & ~settled[1:])
            )
            start, length = _runs(apart)
            short = prints.view(np.uint8).reshape(-1, 8)[:, :PRINT_BYTES]
            # settled runs carry no fingerprints, only their place
            sent = np.where(settled[start], 0, length)
            offsets = np.concatenate(([0], np.cumsum(sent * PRINT_BYTES))).astype(np.int32)
            packed = pa.Array.from_buffers(pa.binary(), len(start), [
                None, pa.py_buffer(offsets.tobytes()), pa.py_buffer(short[~settled].tobytes()),
            ])
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchors[start]), pa.array(docs[start]), pa.array(place[start], pa.int32()),
                 pa.array(length, pa.int32()), packed],
                ["anchor", "doc_id", "first", "count", "prints"],
            )

    return route


def _find_repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a smaller id holds too; rows come sorted by anchor."""
    seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), None
    for batch in batches:
        anchor, docs, first, count = (batch[i].to_numpy() for i in range(4))
        sizes = np.array([len(p) for p in batch["prints"].to_pylist()]) // PRINT_BYTES
        settled = sizes == 0
        out = [(docs[settled], first[settled], count[settled])]
        flat = np.frombuffer(b"".join(batch["prints"].to_pylist()), np.uint8).reshape(-1, PRINT_BYTES)
        wide = np.zeros((len(flat), 8), np.uint8)
        wide[:, :PRINT_BYTES] = flat
        anchors = np.repeat(anchor, sizes)
        keys = mix(mix(anchors.view(np.uint64)) + wide.view(np.uint64)[:, 0])
        doc = np.repeat(docs, sizes)
        place = np.repeat(first, sizes) + np.arange(len(doc)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        if len(doc):
            # windows of an anchor that began in an earlier batch
            old_keys, old_docs, old_anchor = seen if seen[2] == anchors[0] else (*map(lambda a: a[:0], seen[:2]), None)
            later = _later_copies(np.concatenate((old_keys, keys)), np.concatenate((old_docs, doc)))
            last = anchors == anchors[-1]
            fresh = ~later[len(old_keys):]
            keep_old = old_anchor == anchors[-1]
            seen = (
                np.concatenate((old_keys[: len(old_keys) * keep_old], keys[last & fresh])),
                np.concatenate((old_docs[: len(old_docs) * keep_old], doc[last & fresh])),
                anchors[-1],
            )
            hit = np.flatnonzero(~fresh)
            if len(hit):
                start, length = _runs((doc[hit][1:] != doc[hit][:-1]) | (np.diff(place[hit]) != 1))
                out.append((doc[hit][start], place[hit][start], length))
        docs, first, count = (np.concatenate(part) for part in zip(*out, strict=True))
        yield pa.RecordBatch.from_arrays(
            [pa.array(docs, pa.int64()), pa.array(first, pa.int32()), pa.array(count, pa.int32())],
            ["doc_id", "first", "count"],
        )


def repeated_windows(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """doc_id, ``first`` word and ``count`` of each run of windows that also start in a smaller id."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.col("doc_id").isNotNull())
    routed = texts.mapInArrow(_windows(window, block), _ROUTED)
    met = routed.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return met.mapInArrow(_find_repeats, "doc_id long, first int, count int")


def kept_words(text: Column, repeats: Column, window: int = WINDOW) -> Column:
    """n_words, n_removed and ``kept``, the remaining words joined by one space."""

    @F.pandas_udf("n_words long, n_removed long, kept binary")
    def keep(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for t, spans in zip(texts, found, strict=True):
            words = words_of(t or "")
            n = len(words)
            if spans is not None and len(spans):
                stays = np.ones(n, bool)
                for span in spans:
                    stays[span["first"]: span["first"] + span["count"] + window - 1] = False
                words = [words[i] for i in np.flatnonzero(stays)]
            rows.append((n, n - len(words), b" ".join(words)))
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])

    return keep.asNondeterministic()(text, repeats)


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, block: int = BLOCK) -> DataFrame:
    """doc_id, n_words, n_removed and ``kept`` (UTF-8) of every document."""
    runs = repeated_windows(docs, window, block).groupBy("doc_id").agg(
        F.collect_set(F.struct("first", "count")).alias("repeats")
    )
    texts = docs.select("doc_id", "text").join(runs.hint("merge"), "doc_id", "left")
    return texts.select("doc_id", kept_words(F.col("text"), F.col("repeats"), window).alias("k")).select("doc_id", "k.*")


def run_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words in each document, how many of them repeat an earlier document, and a digest of the rest."""
    return drop_repeated_passages(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
