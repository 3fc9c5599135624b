"""Whitening of embeddings: rotated to their principal components and scaled to unit variance.

The fit needs two sums over the distinct vectors, the mean and the scatter around it. The scatter is
factored by Cholesky with pivoting, and one-sided Jacobi rotations then make the factor's columns
orthogonal: their squared norms are the eigenvalues, their directions the components. Working on the
factor instead of the scatter keeps small eigenvalues accurate.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.llm.corpus import saved, table
from shopmarts.llm.vectors import is_whole, matrices, scaled, summed

COMPONENTS = 16


def pivoted_cholesky(a: np.ndarray, tolerance: float = 1e-13) -> np.ndarray:
    """L with L @ L.T equal to the positive semidefinite ``a``; a triangle but for the order of its rows.

    The greatest remaining diagonal entry leads each step; the columns end when it is next to nothing.
    """
    left, used = a.diagonal().copy(), []
    columns, least = np.zeros_like(a), tolerance * left.max(initial=0)
    for k in range(len(a)):
        i = int(left.argmax())
        if left[i] <= least:
            return columns[:, :k]
        column = a[:, i] - columns[:, :k] @ columns[i, :k]
        column[used] = 0
        columns[:, k] = column / np.sqrt(left[i])
        left -= columns[:, k] ** 2
        used.append(i)
        left[used] = 0
    return columns


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """The columns rotated in pairs until all are orthogonal; factor @ factor.T stays the same.

    Every step rotates pairs that have no column in common, as rounds of a tournament do.
    """
    x = np.pad(factor, ((0, 0), (0, factor.shape[1] % 2)))
    half, order = x.shape[1] // 2, np.arange(x.shape[1])
    for _ in range(sweeps):
        worst = 0.0
        for _ in range(x.shape[1] - 1):
            p, q = order[:half], order[half:][::-1]
            a, b, c = (x[:, p] ** 2).sum(0), (x[:, q] ** 2).sum(0), (x[:, p] * x[:, q]).sum(0)
            size = np.sqrt(a * b)
            turn = np.abs(c) > 1e-15 * size
            worst = max(worst, float((np.abs(c[turn]) / size[turn]).max(initial=0)))
            slope = np.divide(b - a, 2 * c, out=np.zeros_like(c), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            x[:, p], x[:, q] = cosine * (x[:, p] - tangent * x[:, q]), cosine * (tangent * x[:, p] + x[:, q])
            order = np.concatenate([order[:1], order[-1:], order[1:-1]])
        if worst < 1e-14:
            break
    return x


@dataclass
class Whitening:
    """What a fit found: number of distinct vectors, sums of their entries, eigenvalues and components in falling order."""

    n: int
    sums: np.ndarray
    eigenvalues: np.ndarray
    components: np.ndarray
    variance: float

    def centred(self, x: np.ndarray) -> np.ndarray:
        """The vectors less their mean, whose whole part goes first so that great offsets cost no digits."""
        whole = np.floor_divide(self.sums, self.n)
        return (x - whole) - (self.sums - whole * self.n) / self.n

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.components / np.sqrt(self.eigenvalues))


def fit(vectors: DataFrame, column: str, dimensions: int, components: int = COMPONENTS) -> Whitening | None:
    """Learn the whitening from vectors of whole numbers, all of ``dimensions`` entries; None without vectors.

    Directions in which the vectors don't differ give no component.
    """
    count_and_sums = summed(vectors, column, dimensions, lambda x: np.append(len(x), x.sum(axis=0)), "long")
    if not len(count_and_sums):
        return None
    model = Whitening(int(count_and_sums[0]), count_and_sums[1:], np.empty(0), np.empty((dimensions, 0)), 0.0)

    def scatter(x: np.ndarray) -> np.ndarray:
        away = model.centred(x)
        return away.T @ away

    spread = summed(vectors, column, dimensions, scatter, "double").reshape(dimensions, dimensions) / model.n
    columns = orthogonal_columns(pivoted_cholesky((spread + spread.T) / 2))
    values = (columns ** 2).sum(axis=0)
    best = np.argsort(-values, kind="stable")[:components]
    best = best[values[best] > 0]
    return Whitening(model.n, model.sums, values[best], columns[:, best] / np.sqrt(values[best]), float(spread.trace()))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity: the greatest difference of an entry."""
    k = len(model.eigenvalues)

    def moments(x: np.ndarray) -> np.ndarray:
        whitened = np.column_stack([np.ones(len(x)), model(x)])
        return whitened.T @ whitened

    found = summed(vectors, column, len(model.sums), moments, "double").reshape(k + 1, k + 1) / model.n
    return float(np.abs(found[1:, 1:] - np.outer(found[0, 1:], found[0, 1:]) - np.eye(k)).max(initial=0))


def whitened(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """The vectors' rows with ``whitened``, an array of their coordinates along the components (it replaces a column of that name)."""
    names = [c for c in vectors.columns if c.lower() != "whitened"]

    def project(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in matrices(batches, column, len(model.sums)):
            yield pa.RecordBatch.from_arrays([*(piece.column(c) for c in names), pa.array(list(model(x)), pa.list_(pa.float64()))], [*names, "whitened"])

    schema = T.StructType([*(vectors.schema[c] for c in names), T.StructField("whitened", T.ArrayType(T.DoubleType()))])
    return vectors.mapInArrow(project, schema)


def usual_length(vectors: DataFrame, column: str) -> int:
    """The length that most vectors have, the greater one of equally frequent lengths; 0 without vectors."""
    first = vectors.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def embedding_whitening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whitened coordinates of every embedding, a row for each component, with the quality of the fit.

    Entries become whole numbers, 64 steps a unit, so that equal vectors are equal and sums exact.
    Vectors of another than the usual length take no part. deviation, the summed squares of n * x - S,
    is null where it exceeds 64 bits.
    """
    usable = table(spark, data_dir, "embeddings").where(is_whole("embedding")).select("vec_id", scaled("embedding", 64, 1_000_000).alias("x"))
    length = usual_length(usable, "x")
    usable = usable.where(F.size("x") == length)
    distinct = saved(usable.select("x").distinct(), "whitening")
    model = fit(distinct, "x", length) if length else None
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    error = identity_error(distinct, "x", model)
    away = F.zip_with("x", F.array(*[F.lit(int(s)) for s in model.sums]), lambda x, s: (x * model.n - s).cast("decimal(19,0)"))
    deviation = F.aggregate(away, F.lit(0).cast("decimal(38,0)"), lambda total, d: (total + d * d).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(e / model.variance)) for e in model.eigenvalues])
    rows = whitened(usable, "x", model).select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
