"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

An anchor's positives are the vectors of its own label with the highest inner products. Its
hard negatives for a positive are the best vectors of other labels whose scores lie within a
window below the positive's. Entries become integers, floor(256 * x), so scores are exact.

The candidates are dealt into tiles of up to a few thousand vectors, each with a cover tree
(``cover_tree.py``). Anchors visit every tile in blocks: once to find their positives and once,
with a window for each positive, to find the negatives. Each tile returns a few rows per
window, and ranked windows merge them, so that most are dropped before the shuffle.

Rows take no part if id, label or vector is null, the vector is empty or one of its entries
null or not finite, or if its squared integer length reaches 2**53, beyond which products
aren't exact. Only vectors of equal length are compared. Of several rows with one id, one
stands for all: the one with the smallest label, then the smallest vector in binary order. Anchors
without positives, and positives without a vector in their window, have no rows; nor has an
empty table. A positive with a negative score has no hard negatives, as its window is empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newssignal.llm import cover_tree
from newssignal.session import stored

SCALE = 256
POSITIVES = 5
NEGATIVES = 3
# A negative's score lies between these percentages of the positive's.
LOWEST, HIGHEST = 50, 95
TILE_ROWS = 4096
BLOCK_ROWS = 4096

_ROWS = "vec_id long, label long, dim int, entries binary"
_TILES = (
    "tile long, dim int, ids binary, labels binary, vectors binary, radius binary, first binary, last binary"
)
_FOUND = ["anchor_id", "positive_id", "positive_score", "vec_id", "score"]


def _whole_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Usable rows with their integer entries as packed doubles."""
    for batch in batches:
        kept = []
        for vec_id, label, vector in zip(batch["vec_id"].to_pylist(), batch["label"].to_pylist(), batch["vector"], strict=True):
            entries = vector.values.to_numpy(zero_copy_only=False).astype(np.float64)
            if np.isfinite(entries).all():
                # adding 0 turns -0 into 0, so that equal vectors have equal bytes
                whole = np.floor(SCALE * entries) + 0.0
                if whole @ whole < 2**53:
                    kept.append((vec_id, label, len(whole), whole.tobytes()))
        columns = zip(*kept, strict=True) if kept else ([], [], [], [])
        types = pa.int64(), pa.int64(), pa.int32(), pa.binary()
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, types, strict=True)], ["vec_id", "label", "dim", "entries"]
        )


def _plant(key: tuple, table: pa.Table) -> pa.Table:
    """A tile's vectors in the order of their cover tree."""
    tile, dim = (k.as_py() for k in key)
    vectors = np.frombuffer(b"".join(table["entries"].to_pylist())).reshape(-1, dim)
    tree = cover_tree.build(vectors)
    columns = (
        table["vec_id"].to_numpy()[tree.order], table["label"].to_numpy()[tree.order], vectors[tree.order],
        tree.radius, tree.first, tree.last,
    )
    return pa.table({
        "tile": pa.array([tile], pa.int64()), "dim": pa.array([dim], pa.int32()),
        **{n: pa.array([c.tobytes()], pa.binary())
           for n, c in zip(("ids", "labels", "vectors", "radius", "first", "last"), columns, strict=True)},
    })


def _search(same_label: bool, k: int):
    """A block of anchors against one tile; each anchor carries one window for each ``wanted`` entry."""

    def look(anchors: pa.Table, tiles: pa.Table) -> pa.Table:
        out = []
        for tile in tiles.to_pylist() if anchors.num_rows else []:
            ids, labels = np.frombuffer(tile["ids"], np.int64), np.frombuffer(tile["labels"], np.int64)
            vectors = np.frombuffer(tile["vectors"]).reshape(-1, tile["dim"])
            tree = cover_tree.CoverTree(
                np.arange(len(ids)), np.frombuffer(tile["radius"]), np.frombuffer(tile["first"], np.int64),
                np.frombuffer(tile["last"], np.int64),
            )
            for anchor in anchors.to_pylist():
                windows = np.array([(w["lowest"], w["highest"]) for w in anchor["wanted"]], np.int64)
                allowed = (labels == anchor["label"]) == same_label
                found = cover_tree.search(
                    tree, vectors, ids, allowed & (ids != anchor["vec_id"]), np.frombuffer(anchor["entries"]), windows, k,
                )
                for w, hits in zip(anchor["wanted"], found, strict=True):
                    out += [(anchor["vec_id"], w["positive_id"], w["score"], i, -s) for s, i in hits]
        columns = np.array(out, np.int64).reshape(-1, len(_FOUND)).T
        return pa.table({name: pa.array(column, pa.int64()) for name, column in zip(_FOUND, columns, strict=True)})

    return look


def _visit(anchors: DataFrame, blocks: int, tiles: DataFrame, n_tiles: int, same_label: bool, k: int) -> DataFrame:
    """The best ``k`` vectors of each anchor and window, ranked; ``anchors`` hold ``wanted``, their windows.

    Anchors and tiles are cogrouped, not joined. Spark would judge a join by the size of the anchors
    before each of them is repeated for every tile, and broadcast all the copies.
    """
    block = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks).cast("long"))
    asked = anchors.withColumn("block", block).withColumn("tile", _each_of(n_tiles))
    hosts = tiles.withColumn("block", _each_of(blocks))
    key = ["dim", "tile", "block"]
    found = asked.groupBy(*key).cogroup(hosts.groupBy(*key)).applyInArrow(
        _search(same_label, k), ", ".join(f"{name} long" for name in _FOUND)
    )
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _each_of(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)).cast("array<long>"))


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = POSITIVES, negatives: int = NEGATIVES,
    lowest: int = LOWEST, highest: int = HIGHEST, tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id and both scores, for the anchors whose ids ``anchors`` (vec_id) lists.

    ``vectors`` holds (vec_id long, label int, vector array). A negative's score lies between
    ``lowest`` and ``highest`` percent of the positive's.
    """
    usable = vectors.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0)
    ).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), "vector")
    whole = usable.mapInArrow(_whole_entries, _ROWS)
    one = F.min(F.struct("label", "dim", "entries"))
    rows = stored(whole.groupBy("vec_id").agg(one.alias("row")).select("vec_id", "row.*"), "whole-vectors")
    n_tiles = max(1, -(-rows.count() // tile_rows))
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(n_tiles)).alias("tile")
    planted = rows.select("*", tile).groupBy("tile", "dim").applyInArrow(_plant, _TILES)
    tiles = stored(planted, "cover-trees")

    chosen = rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi")
    blocks = max(1, -(-chosen.count() // BLOCK_ROWS))
    # the limits of a long that a double holds
    everything = F.array(F.struct(
        F.lit(-(2**62)).alias("lowest"), F.lit(2**62).alias("highest"), F.lit(0).cast("long").alias("positive_id"),
        F.lit(0).cast("long").alias("score"),
    ))
    best = _visit(chosen.withColumn("wanted", everything), blocks, tiles, n_tiles, True, positives)
    window = F.struct(
        F.expr(f"(score * {lowest:d} + 99) div 100").alias("lowest"), F.expr(f"score * {highest:d} div 100").alias("highest"),
        F.col("vec_id").alias("positive_id"), "score",
    )
    wanted = best.where(F.col("score") >= 0).groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(window).alias("wanted"))
    found = _visit(chosen.join(wanted, "vec_id"), blocks, tiles, n_tiles, False, negatives)
    return found.select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
        F.col("score").alias("negative_score"),
    )
