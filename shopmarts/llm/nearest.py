"""Exact top-k search by inner product with cover trees over queries and data.

Vectors become integers first, so scores are exact and ties are real. Data and queries are dealt into
blocks of bounded size, and every pair of blocks is searched on its own: a cover tree of each, walked
together. A pair of nodes is skipped when even the best score that their covering radii allow is
below the worst k-th score of the node's queries so far. Each query's block results meet in a top-k.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.llm.corpus import table

LEAF = 64
DATA_BLOCK = 8_000
QUERY_BLOCK = 1_000


@dataclass
class Node:
    """Points within ``radius`` of a centre; either leaves with their points or inner nodes."""

    centre: np.ndarray
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(x: np.ndarray, points: np.ndarray | None = None) -> Node:
    """A cover tree of the rows of ``x``: the children's centres lie apart by half the radius they cover together."""
    points = np.arange(len(x)) if points is None else points
    centre = x[points[0]]
    away = np.linalg.norm(x[points] - centre, axis=1)
    node = Node(centre, float(away.max()), points)
    if len(points) <= LEAF or node.radius == 0:
        return node
    reach, rest = node.radius / 2, points
    while len(rest):
        near = np.linalg.norm(x[rest] - x[rest[0]], axis=1) <= reach
        node.children.append((rest[near]))
        rest = rest[~near]
    small = [c for c in node.children if len(c) <= LEAF // 4]  # lone points share leaves
    node.children = [cover_tree(x, c) for c in node.children if len(c) > LEAF // 4]
    if small:
        loose = np.concatenate(small)
        for i in range(0, len(loose), LEAF):
            part = loose[i:i + LEAF]
            node.children.append(Node(x[part[0]], float(np.linalg.norm(x[part] - x[part[0]], axis=1).max()), part))
    return node


def bound(q: Node, d: Node) -> float:
    """No inner product of a point under ``q`` and one under ``d`` is greater."""
    return float(q.centre @ d.centre) + q.radius * float(np.linalg.norm(d.centre)) + d.radius * (float(np.linalg.norm(q.centre)) + q.radius)


def search(queries: np.ndarray, query_ids: np.ndarray, data: np.ndarray, data_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best rows of the data (id -1: fewer than k); ties go to smaller ids.

    A row never matches a query of the same id.
    """
    none = np.iinfo(np.int64).min
    scores, ids = np.full((len(queries), k), none), np.full((len(queries), k), -1, np.int64)
    if not len(queries) or not len(data):
        return ids, scores
    exact, exact_data = queries.astype(np.float64), data.astype(np.float64)  # integers below 2**53 stay exact
    waiting = [(cover_tree(exact), cover_tree(exact_data))]
    while waiting:
        q, d = waiting.pop()
        if bound(q, d) * (1 + 1e-12) + 1e-3 < scores[q.points, -1].min():
            continue
        if q.children and (not d.children or q.radius > d.radius):
            waiting += [(c, d) for c in q.children]
        elif d.children:
            waiting += sorted(((q, c) for c in d.children), key=lambda pair: bound(*pair))
        else:
            found = (exact[q.points] @ exact_data[d.points].T).astype(np.int64)
            found[query_ids[q.points][:, None] == data_ids[d.points][None, :]] = none
            both = np.hstack([scores[q.points], found])
            names = np.hstack([ids[q.points], np.where(found == none, -1, data_ids[d.points][None, :])])
            best = np.lexsort((names, -both.astype(np.float64)), axis=1)[:, :k]
            scores[q.points], ids[q.points] = np.take_along_axis(both, best, 1), np.take_along_axis(names, best, 1)
    return ids, scores


def integers(vector: str, scale: int = 1024) -> F.Column:
    """floor(scale * x) of every component; null for vectors that are null or hold null or non-finite components."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))


def nearest(queries: DataFrame, data: DataFrame, k: int = 10) -> DataFrame:
    """The k rows of ``data`` with the highest inner product with each query: query_id, rank, vec_id, score.

    Both sides have vec_id and vector (array of long, all of one length). Rows with a null vector or id
    take no part, and a query doesn't match rows with its own id. Equal scores rank by vec_id. Exact as
    long as inner products stay below 2**53.
    """
    blocks = lambda rows, size: max(1, -(-rows.count() // size))
    queries, data = (x.select("vec_id", "vector").where("vec_id is not null and vector is not null") for x in (queries, data))
    n_queries, n_data = blocks(queries, QUERY_BLOCK), blocks(data, DATA_BLOCK)
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    ranges = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = queries.withColumn("q", block(n_queries)).withColumn("d", ranges(n_data))
    right = data.withColumn("d", block(n_data)).withColumn("q", ranges(n_queries))

    def pair(a: pa.Table, b: pa.Table) -> pa.Table:
        if not a.num_rows or not b.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("query_id", "vec_id", "score")})
        ids, vectors = zip(*((t.column("vec_id").to_numpy(), np.array(t.column("vector").to_pylist(), np.int64).reshape(t.num_rows, -1)) for t in (a, b)), strict=True)
        found, scores = search(vectors[0], ids[0], vectors[1], ids[1], k)
        some = found >= 0 if len(found) else np.zeros((0, k), bool)
        return pa.table({"query_id": np.repeat(ids[0], k).reshape(-1, k)[some], "vec_id": found[some], "score": scores[some]})

    found = left.groupBy("q", "d").cogroup(right.groupBy("q", "d")).applyInArrow(pair, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = table(spark, data_dir, "embeddings").select(F.col("vec_id").cast("long").alias("vec_id"), integers("embedding").alias("vector"))
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)
