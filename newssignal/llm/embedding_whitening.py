"""Whitened coordinates of embedding vectors along their main components.

The components are the right singular vectors of the centred rows X. A Golub-Kahan-Lanczos
bidiagonalisation finds them: products X v and then Xᵀ u build two orthonormal bases in
which X is a small upper bidiagonal matrix, and that matrix's singular value decomposition
gives components and deviations. The products run in blocks of ``BLOCK`` directions, so the
rows are read once for each ``BLOCK`` dimensions of the vectors. A left vector u has an
entry for each row, so it is never stored: it is X w for a short w, and its products with
other left vectors follow from Xᵀ u. Both bases are orthogonalised in full and cover every
dimension, so equal singular values can't hide each other. Only tables of the size
dimensions x dimensions reach the driver.

Entries become integers, floor(64 * x), and sums of them are exact. Vectors that are null or
hold a null or non-finite entry take no part, nor do vectors of another length than the most
common one. Repeated rows count each time, and a row without an id keeps its null id.
Components without variance are left out, as nothing can be scaled to variance one along
them; so an empty table and a table of equal vectors have no result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newssignal.llm.tables import read_table, slices

SCALE = 64
COMPONENTS = 32
# Directions that one pass over the rows multiplies.
BLOCK = 16
# Singular values below this share of the largest are taken for rounding errors.
NOISE = 1e-7

_WHITENED = (
    "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
)


def _whole_rows(batch: pa.RecordBatch, dim: int) -> tuple[pa.Array, np.ndarray]:
    """Ids and integer entries of a batch's usable vectors."""
    batch = batch.filter(pc.fill_null(pc.equal(pc.list_value_length(batch["vector"]), dim), False))
    entries = batch["vector"].flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dim)
    fine = np.isfinite(entries).all(axis=1)
    return batch["vec_id"].filter(pa.array(fine)), np.floor(SCALE * entries[fine])


def _total(vectors: DataFrame, dim: int, part: Callable[[np.ndarray], np.ndarray], size: int) -> np.ndarray:
    """Sum over all rows of the ``size`` numbers that ``part`` makes of a matrix of rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size)
        for batch in slices(batches):
            total += part(_whole_rows(batch, dim)[1]).ravel()
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size, dtype=np.int32)), pa.array(total)], ["place", "value"])

    summed = vectors.mapInArrow(add, "place int, value double").groupBy("place").agg(F.sum("value").alias("value"))
    total = np.zeros(size)
    for row in summed.collect():
        total[row["place"]] = row["value"]
    return total


def _orthonormal(columns: np.ndarray, basis: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Unit vectors at right angles to ``basis`` and each other that span ``columns``; random ones replace dependent ones."""
    found = basis
    for column in columns.T:
        least = 1e-10 * np.linalg.norm(column)
        for _ in range(4):
            for _ in range(2):
                column = column - found @ (found.T @ column)
            if np.linalg.norm(column) > least:
                break
            column, least = rng.standard_normal(len(column)), 1e-3
        found = np.column_stack((found, column / np.linalg.norm(column)))
    return found[:, basis.shape[1]:]


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], dim: int, block: int = BLOCK) -> tuple[np.ndarray, np.ndarray]:
    """Right basis V and the block-bidiagonal B = Uᵀ X V, given ``product``, which returns Xᵀ X W for a matrix W.

    With U = X W, ``back`` holds Xᵀ U, so that Uᵀ (X w) = backᵀ w needs no column as long as X.
    """
    rng = np.random.default_rng(0)
    right = _orthonormal(rng.standard_normal((dim, min(block, dim))), np.zeros((dim, 0)), rng)
    ways, back = np.zeros((dim, 0)), np.zeros((dim, 0))
    last, largest = right, 0.0
    while True:
        # the new left vectors: X times the last right block, less what earlier left vectors span
        way = last - ways @ (back.T @ last)
        image = product(way)
        drift = ways.T @ image
        way, image = way - ways @ drift, image - back @ drift
        squares, turn = np.linalg.eigh(way.T @ image)
        largest = max(largest, squares.max())
        real = squares > largest * NOISE**2
        scale = np.where(real, 1 / np.sqrt(np.where(real, squares, 1)), 0)
        ways, back = np.column_stack((ways, way @ turn * scale)), np.column_stack((back, image @ turn * scale))
        if right.shape[1] == dim:
            break
        # the new right vectors: Xᵀ times the last left block, less what earlier right vectors span
        rest = back[:, -last.shape[1]:][:, : dim - right.shape[1]]
        last = _orthonormal(rest, right, rng)
        right = np.column_stack((right, last))
    return right, back.T @ right


def whiten(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """Whitened coordinates of ``vectors`` (vec_id long, vector array), a row for each vector and component.

    n: vectors in the fit; deviation: squared distance of n times the vector from the sum of
    all, null where a long can't hold it; whitened: the coordinate, with variance one over all
    rows; explained: the component's share of the variance; identity_error: how far the
    covariance of the whitened coordinates is from the identity at its worst entry.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    lengths = vectors.where(F.size("vector") > 0).groupBy(F.size("vector").alias("dim")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("dim")).first()
    dim = common["dim"] if common else 0
    sums = _total(vectors, dim, lambda rows: np.append(rows.sum(axis=0), len(rows)), dim + 1) if dim else np.zeros(1)
    n, sums = int(sums[-1]), sums[:-1]
    if not n:
        return spark.createDataFrame([], _WHITENED)
    mean = sums / n

    def product(ways: np.ndarray) -> np.ndarray:
        def part(rows: np.ndarray) -> np.ndarray:
            centred = rows - mean
            return centred.T @ (centred @ ways)

        return _total(vectors, dim, part, ways.size).reshape(ways.shape)

    right, small = bidiagonalise(product, dim)
    _, sizes, turns = np.linalg.svd(small)
    kept = int((sizes > NOISE * sizes[0]).sum()) if sizes[0] > 0 else 0
    kept = min(kept, components)
    if not kept:
        return spark.createDataFrame([], _WHITENED)
    explained = sizes[:kept] ** 2 / (sizes**2).sum()
    projection = right @ turns[:kept].T / (sizes[:kept] / np.sqrt(n))

    def square(rows: np.ndarray) -> np.ndarray:
        white = (rows - mean) @ projection
        return white.T @ white

    covariance = _total(vectors, dim, square, kept * kept).reshape(kept, kept) / n
    error = float(np.abs(covariance - np.eye(kept)).max())

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1 << 20):
            ids, rows = _whole_rows(batch, dim)
            white = (rows - mean) @ projection
            apart = n * rows - sums
            fits = (apart**2).sum(axis=1) < 2**62
            exact = (np.where(fits[:, None], apart, 0).astype(np.int64) ** 2).sum(axis=1)
            each = np.repeat(np.arange(len(rows)), kept)
            yield pa.RecordBatch.from_arrays(
                [
                    ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(rows))),
                    pa.array(np.full(len(each), n)), pa.array(exact[each], mask=~fits[each]), pa.array(white.ravel()),
                    pa.array(np.tile(explained, len(rows))), pa.array(np.full(len(each), error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return vectors.mapInArrow(coordinates, _WHITENED)


def run_embedding_whitening(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened coordinates along the 32 main components."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return whiten(vectors)
