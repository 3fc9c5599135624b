"""Whole vectors of a table and their matrices inside Arrow tasks, and sums of matrices over tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BATCH_CELLS = 1 << 20


def is_whole(vector: str) -> Column:
    """Whether a vector is there, has entries and none of them is null, NaN or infinite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce((F.size(vector) > 0) & finite, F.lit(False))


def scaled(vector: str, factor: int, shift: int = 0) -> Column:
    """The vector's entries as whole numbers: floor(factor * entry) + shift."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * factor) + shift)


def matrices(batches: Iterable[pa.RecordBatch], column: str, dimensions: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Slices of the batches with the matrix of their vectors, a row each and of bounded size."""
    rows = max(1, BATCH_CELLS // dimensions)
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            piece = batch.slice(start, rows)
            yield piece, piece.column(column).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def summed(vectors: DataFrame, column: str, dimensions: int, values: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of ``values`` of all matrices: every task adds up its own, Spark adds up the tasks' cells.

    ``kind`` is long or double. The result's size depends on the dimensions only, so it fits the driver.
    """

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for _, matrix in matrices(batches, column, dimensions):
            part = values(matrix)
            total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size)), pa.array(total.ravel())], ["cell", "value"])

    cells = vectors.select(column).mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    order = np.argsort(cells.column("cell").to_numpy())
    return cells.column("value").to_numpy()[order]
