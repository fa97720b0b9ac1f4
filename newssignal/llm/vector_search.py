"""Exact nearest vectors by inner product, as tiled matrix products.

Vectors become integers, floor(256 * x) for each component, so scores are exact
and equal scores are true ties. Queries and candidates are packed into blocks and
tiles; every pair of block and tile is one matrix product, from which the best k
of each query are selected. Per-query lists then merge in two steps: within the
tasks' own output and across tasks by a ranked window, which drops all but k rows
of a query before they are shuffled.

Vectors that are null, empty or hold a null or non-finite component take no part.
Only vectors of equal length are compared. A row never matches its own id; rows
with equal scores come in the order of their ids. An empty table has no result.

Repeated rows count once, as do vectors of one id that become the same integers.
Other vectors that share an id are rows of their own: as candidates each can take a
rank, and as queries they share one list of the best scores that any of them reaches,
in which a candidate can stand once for each.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newssignal.llm.tables import read_table
from newssignal.session import stored

SCALE = 256
QUERY_EVERY = 50
TOP = 5
# Rows of a query block and of a candidate tile.
BLOCK_ROWS = 2048
TILE_ROWS = 4096
# Candidate tiles that one task takes for a block.
TILES_AT_ONCE = 8

_PACKED = "dim int, tile long, ids binary, vectors binary"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One packed row for each length of vector in a batch."""
    for batch in batches:
        frame = batch.to_pandas()
        vectors = [np.asarray(v, np.float64) for v in frame["vector"]]
        lengths = np.array([len(v) for v in vectors])
        for dim in np.unique(lengths):
            rows = np.flatnonzero(lengths == dim)
            rows = rows[np.argsort(frame["vec_id"].to_numpy()[rows], kind="stable")]
            # adding 0 turns -0 into 0, so that equal vectors have equal bytes
            whole = np.floor(SCALE * np.stack([vectors[i] for i in rows])) + 0.0
            # all rows of an id are in one tile
            rowwise = pd.DataFrame({"id": frame["vec_id"].to_numpy()[rows], "vector": [v.tobytes() for v in whole]})
            fresh = ~rowwise.duplicated().to_numpy()
            rows, whole = rows[fresh], whole[fresh]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([dim], pa.int32()), pa.array([int(frame["tile"].iat[0])], pa.int64()),
                    pa.array([frame["vec_id"].to_numpy()[rows].astype("<i8").tobytes()]),
                    pa.array([whole.tobytes()], pa.binary()),
                ],
                ["dim", "tile", "ids", "vectors"],
            )


def packed_vectors(vectors: DataFrame, rows: int) -> DataFrame:
    """``vectors`` (vec_id, vector) as rows of up to ``rows`` packed vectors with a running tile number."""
    count = vectors.count()
    tiles = max(1, math.ceil(count / rows))
    dealt = vectors.withColumn("tile", F.pmod(F.xxhash64("vec_id"), F.lit(tiles)))

    def pack_tile(key: tuple, table: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(_pack(table.combine_chunks().to_batches())))

    return dealt.groupBy("tile").applyInArrow(pack_tile, _PACKED)


def _exact_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Integer inner products, in the smallest float type that holds them exactly."""
    bound = float(np.abs(queries).max()) * float(np.abs(candidates).max()) * queries.shape[1]
    if bound < 2**24:
        return queries.astype(np.float32) @ candidates.astype(np.float32).T
    if bound < 2**53:
        return queries @ candidates.T
    wide = [[int(x) for x in row] for row in queries], [[int(x) for x in row] for row in candidates]
    exact = np.array(wide[0], object) @ np.array(wide[1], object).T
    return np.clip(exact, -(2**63) + 1, 2**63 - 1)


def _tile_top(k: int):
    def top(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pairs in batches:
            for row in pairs.itertuples(index=False):
                queries, ids = np.frombuffer(row.query_ids, "<i8"), np.frombuffer(row.ids, "<i8")
                scores = _exact_scores(
                    np.frombuffer(row.query_vectors).reshape(len(queries), row.dim),
                    np.frombuffer(row.vectors).reshape(len(ids), row.dim),
                )
                lowest = -np.inf if scores.dtype != object else -(2**63)
                scores[queries[:, None] == ids[None, :]] = lowest
                every = np.arange(len(queries))
                for _ in range(min(k, len(ids))):
                    # ids ascend within a tile, so the first maximum is the smallest id
                    best = scores.argmax(1)
                    value = scores[every, best]
                    real = value > lowest
                    yield pd.DataFrame({
                        "query_id": queries[real], "vec_id": ids[best[real]], "score": value[real].astype(np.int64),
                    })
                    scores[every, best] = lowest

    return top


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best candidates of every query.

    Both tables hold (vec_id long, vector array). Blocks of queries and groups of
    tiles form a grid: each cell is one join key, so cells spread over the tasks
    and none grows with the input.
    """
    def usable(df: DataFrame) -> DataFrame:
        limits = F.lit(float("inf")), F.lit(float("-inf"))
        fine = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (x != limits[0]) & (x != limits[1]))
        return df.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & fine)

    tiles = stored(packed_vectors(usable(vectors), TILE_ROWS), "tiles")
    blocks = stored(packed_vectors(usable(queries), BLOCK_ROWS), "blocks")
    n_blocks = (blocks.agg(F.max("tile")).first()[0] or 0) + 1
    n_groups = (tiles.agg(F.max("tile")).first()[0] or 0) // TILES_AT_ONCE + 1
    left = blocks.select(
        "dim", F.col("tile").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))).alias("group"),
        F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"),
    )
    right = tiles.select(
        "dim", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"),
        F.floor(F.col("tile") / TILES_AT_ONCE).alias("group"), "ids", "vectors",
    )
    lists = left.join(right, ["dim", "block", "group"]).mapInPandas(
        _tile_top(k), "query_id long, vec_id long, score long"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return nearest_vectors(vectors, vectors.where(F.col("vec_id") % QUERY_EVERY == 0))
