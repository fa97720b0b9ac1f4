"""Main directions of a long table seen as a matrix with few rows and very many columns."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions tried beyond those asked for, and the residual at which they count as found.
EXTRA = 8
TOLERANCE = 1e-7


def main_directions(product: Callable[[np.ndarray], np.ndarray], rows: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest singular values of M and M's scores on them, a column each.

    ``product`` returns M Mᵀ Q for a matrix Q. It is applied to random directions and then to
    what that adds, until the best directions within all of them no longer change (a randomised
    block Krylov method). Missing directions have the value 0 and scores of 0.
    """
    rng = np.random.default_rng(0)
    basis, images = np.zeros((rows, 0)), np.zeros((rows, 0))
    block = rng.standard_normal((rows, min(rows, count + EXTRA)))
    while True:
        for _ in range(2):
            block = np.linalg.qr(block - basis @ (basis.T @ block))[0]
        block = block[:, : rows - basis.shape[1]]
        image = product(block)
        basis, images = np.column_stack((basis, block)), np.column_stack((images, image))
        small = basis.T @ images
        squares, turns = np.linalg.eigh((small + small.T) / 2)
        squares, turns = squares[::-1][:count], turns[:, ::-1][:, :count]
        found = basis @ turns
        rest = np.linalg.norm(images @ turns - found * squares, axis=0).max()
        if basis.shape[1] >= rows or rest <= TOLERANCE * squares[0]:
            break
        block = image
    squares = np.where(squares > 1e-12 * max(squares[0], 0), squares, 0)
    values = np.pad(np.sqrt(squares), (0, count - len(squares)))
    return values, np.pad(found, ((0, 0), (0, count - found.shape[1]))) * values


def row_factors(cells: DataFrame, row: str, column: str, value: str, count: int) -> DataFrame:
    """(``row``, factor_1, ...): scores of each row on the ``count`` main directions of a sparse matrix.

    ``cells`` hold each pair of row and column at most once; missing ones are 0. Every pass
    over the columns multiplies in the tasks and returns sums of the size rows x directions, so
    the number of columns is free, while the distinct rows must fit the driver (days do).
    """
    names = [r[0] for r in cells.select(row).distinct().orderBy(row).collect()]
    factors = [f"factor_{i + 1}" for i in range(count)]
    schema = f"{row} {cells.schema[row].dataType.simpleString()}, " + ", ".join(f"{f} double" for f in factors)
    if not names:
        return cells.sparkSession.createDataFrame([], schema)
    places = cells.sparkSession.createDataFrame(list(enumerate(names)), f"place int, {row} {cells.schema[row].dataType.simpleString()}")
    filled = cells.where(F.col(value) != 0).join(F.broadcast(places), row)
    columns = filled.groupBy(column).agg(F.collect_list("place").alias("places"), F.collect_list(F.col(value).cast("double")).alias("values"))
    columns = columns.select("places", "values").persist()

    def product(block: np.ndarray) -> np.ndarray:
        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(block.shape)
            for batch in batches:
                for at, values in zip(batch["places"], batch["values"], strict=True):
                    at, values = at.values.to_numpy(), values.values.to_numpy()
                    total[at] += np.outer(values, values @ block[at])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(total.size, dtype=np.int32)), pa.array(total.ravel())], ["cell", "value"]
            )

        image = np.zeros(block.size)
        for cell in columns.mapInArrow(multiply, "cell int, value double").groupBy("cell").agg(F.sum("value")).collect():
            image[cell[0]] = cell[1]
        return image.reshape(block.shape)

    try:
        _, scores = main_directions(product, len(names), count)
    finally:
        columns.unpersist()
    return cells.sparkSession.createDataFrame([(n, *s) for n, s in zip(names, scores.tolist(), strict=True)], schema)
