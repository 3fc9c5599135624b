"""Clusters of vectors around centroids, found exactly with a vantage-point tree over the centroids.

Each round builds the tree anew and broadcasts it. A vector visits the tree's nodes in the order of
the least distance that they allow and stops when that is beyond its best distance so far; nodes just
as far are still visited, as they can hold a centroid of smaller number at equal distance. Distances
are of whole numbers, so they are exact and ties are real.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.corpus import saved, table
from shopmarts.llm.vectors import is_whole, matrices, scaled, summed

LEAF = 8
EXACT = 2.0 ** 53  # whole numbers below are exact as doubles
GREATEST = 2 ** 26  # of an entry: distances of longer vectors may not fit 64 bits


@dataclass
class Node:
    """Centroids to compare with, and the nodes behind them with the least and greatest distance from the first one."""

    members: np.ndarray
    behind: list[tuple[int, float, float]] = field(default_factory=list)


class VantageTree:
    """A vantage-point tree over the rows of a matrix of whole numbers."""

    def __init__(self, points: np.ndarray) -> None:
        self.points, self.squares, self.nodes = points, (points * points).sum(axis=1), []
        if len(points):
            self.grow(np.arange(len(points)))

    def grow(self, members: np.ndarray) -> int:
        """Add a node for some of the points and those behind it; its number."""
        number = len(self.nodes)
        if len(members) <= LEAF:
            self.nodes.append(Node(members))
            return number
        node = Node(members[:1])
        self.nodes.append(node)
        away = np.sqrt(((self.points[members[1:]] - self.points[members[0]]) ** 2).sum(axis=1))
        near = away <= np.median(away)
        for side in (near, ~near):
            if side.any():
                node.behind.append((self.grow(members[1:][side]), float(away[side].min()), float(away[side].max())))
        return number

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each row of ``x`` the number of the nearest point, the smallest of equally near ones, and the squared distance."""
        points, squares = self.points, self.squares
        if 4.0 * x.shape[1] * max(np.abs(x).max(initial=0), np.abs(points).max(initial=0)) ** 2 < EXACT:
            x, points, squares = x.astype(np.float64), points.astype(np.float64), squares.astype(np.float64)
        own = (x * x).sum(axis=1)
        found, distance = np.full(len(x), len(points)), np.full(len(x), np.iinfo(np.int64).max)
        least = np.full((len(x), len(self.nodes)), np.inf)
        least[:, 0] = 0
        going = np.arange(len(x))
        while len(going):
            node = least[going].argmin(axis=1)
            bound = least[going, node]
            open_ = bound <= np.sqrt(distance[going]) * (1 + 1e-9)
            going, node, bound = going[open_], node[open_], bound[open_]
            least[going, node] = np.inf
            for i in np.unique(node):
                here = node == i
                rows, members = going[here], self.nodes[i].members
                away = (own[rows, None] - 2 * (x[rows] @ points[members].T) + squares[members]).astype(np.int64)
                best = away.argmin(axis=1)  # members rise, so the first of equals has the smallest number
                to, number = away[np.arange(len(rows)), best], members[best]
                better = (to < distance[rows]) | ((to == distance[rows]) & (number < found[rows]))
                distance[rows[better]], found[rows[better]] = to[better], number[better]
                first = np.sqrt(away[:, 0])
                for child, low, high in self.nodes[i].behind:
                    least[rows, child] = np.maximum(np.maximum(low - first, first - high) * (1 - 1e-9), bound[here])
        return found, distance


def first_centroids(vectors: DataFrame, k: int, seed: str) -> np.ndarray:
    """The ``k`` vectors whose ids, behind the seed, have the least SHA-256 values; repeated ids go by their vectors."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.select("x", order.alias("order")).orderBy("order", "x").limit(k).collect()
    return np.array([r["x"] for r in rows], np.int64)


def moved(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: the mean of their vectors, rounded down; those without vectors stay."""
    k, dimensions = centroids.shape
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def totals(x: np.ndarray) -> np.ndarray:
        cluster, _ = tree.value.nearest(x)
        order = np.argsort(cluster, kind="stable")
        filled, first = np.unique(cluster[order], return_index=True)
        total = np.zeros((k, dimensions + 1), np.int64)
        total[filled, 0] = np.diff(np.append(first, len(x)))
        total[filled, 1:] = np.add.reduceat(x[order], first, axis=0)
        return total

    found = summed(vectors, "x", dimensions, totals, "long").reshape(k, dimensions + 1)
    tree.unpersist()
    return np.where(found[:, :1] > 0, found[:, 1:] // np.maximum(found[:, :1], 1), centroids)


def assigned(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    """vec_id, cluster and distance (squared) of every vector."""
    tree = vectors.sparkSession.sparkContext.broadcast(VantageTree(centroids))

    def assign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece, x in matrices(batches, "x", centroids.shape[1]):
            cluster, distance = tree.value.nearest(x)
            yield pa.RecordBatch.from_arrays([piece.column("vec_id"), pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(assign, f"vec_id {kind}, cluster int, distance long")


def clusters(vectors: DataFrame, dimensions: int, k: int, rounds: int, seed: str) -> tuple[DataFrame, np.ndarray]:
    """Assign vectors (vec_id, x: whole numbers) to the nearest of ``k`` centroids after ``rounds`` rounds, with these.

    With fewer than ``k`` vectors there are as many centroids. Every row counts, repeated ones too.
    Vectors of other lengths, or with an entry beyond 2**26, whose distances need not fit 64 bits, take no part.
    """
    vectors = vectors.where((F.size("x") == dimensions) & F.forall("x", lambda e: F.abs(e) <= GREATEST))
    centroids = first_centroids(vectors, k, seed).reshape(-1, dimensions)
    for _ in range(rounds if len(centroids) else 0):
        centroids = moved(vectors, centroids)
    return assigned(vectors, centroids), centroids


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding of 64 entries after five rounds with 40 centroids, with each cluster's inertia."""
    usable = table(spark, data_dir, "embeddings").where(is_whole("embedding")).select("vec_id", scaled("embedding", 256).alias("x"))
    rows, centroids = clusters(usable, dimensions=64, k=40, rounds=5, seed="2")
    rows = saved(rows, "clusters")
    sums = {r["cluster"]: r["inertia"] for r in rows.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}  # one row for each centroid
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame([(i, sums.get(i, 0), sum(sums.values()), d) for i, d in enumerate(digests)],
                                  "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return rows.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
