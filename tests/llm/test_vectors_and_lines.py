"""Whitening, clustering and line removal against plain versions, on small rows made up for the tests."""

from __future__ import annotations

import collections
import hashlib
import random

import numpy as np
import pytest

from shopmarts.llm import clustering, repeated_lines, whitening
from tests.conftest import spark  # noqa: F811, F401 the session fixture

ODD = [None, [], [None] * 64, [float("nan")] * 64, [float("inf")] + [0.0] * 63, [0.5] * 63]


def embeddings(spark, tmp_path, vectors):  # noqa: F811
    """A data folder with the vectors and some odd ones; returns the usable ones as well."""
    rows = [*enumerate(vectors), *((10_000 + i, v) for i, v in enumerate(ODD))]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    frame.selectExpr("*", "1 as whitened", "2 as cluster").write.parquet(f"{tmp_path}/embeddings.parquet")
    return np.array(vectors, np.float32).astype(np.float64)


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(7, 64)) / 8
    made = (centres[rng.integers(0, 7, 500)] + rng.normal(size=(500, 64)) * np.linspace(0.01, 0.2, 64)).astype(np.float32)
    made[100:160] = made[0]
    return [v.tolist() for v in made]


def test_whitening_equals_eigenvectors_of_the_distinct_vectors(spark, tmp_path, vectors):  # noqa: F811
    x = np.floor(64 * embeddings(spark, tmp_path, vectors)).astype(np.int64) + 1_000_000
    distinct = np.unique(x, axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    values, components = np.linalg.eigh(np.cov(distinct.T, bias=True))
    want = (x - sums / n) @ components[:, ::-1][:, :16] / np.sqrt(values[::-1][:16])
    rows = whitening.embedding_whitening(spark, str(tmp_path)).collect()
    assert len(rows) == 16 * len(x)
    found = np.zeros_like(want)
    for r in rows:
        found[r["vec_id"], r["component"] - 1] = r["whitened"]
        assert r["n"] == n and r["identity_error"] < 1e-9
        assert r["explained"] == pytest.approx(values[::-1][r["component"] - 1] / values.sum(), rel=1e-9)
        assert r["deviation"] == int(((n * x[r["vec_id"]] - sums) ** 2).sum())
    assert np.abs(np.abs(found) - np.abs(want)).max() < 1e-7


def test_whitening_of_equal_and_of_no_vectors_has_no_components(spark, tmp_path):  # noqa: F811
    embeddings(spark, tmp_path / "equal", [[0.25] * 64] * 5)
    embeddings(spark, tmp_path / "none", np.zeros((0, 64)))
    assert whitening.embedding_whitening(spark, f"{tmp_path}/equal").count() == 0
    assert whitening.embedding_whitening(spark, f"{tmp_path}/none").where("vec_id < 10000").count() == 0


def test_factor_of_a_singular_scatter():
    x = np.random.default_rng(1).normal(size=(40, 5)) @ np.random.default_rng(2).normal(size=(5, 9))
    factor = whitening.pivoted_cholesky(x.T @ x)
    assert factor.shape == (9, 5) and np.allclose(factor @ factor.T, x.T @ x)
    rotated = whitening.orthogonal_columns(factor)
    assert np.allclose(rotated @ rotated.T, x.T @ x) and np.allclose(rotated.T @ rotated, np.diag((rotated ** 2).sum(axis=0)))


def test_clusters_equal_all_distances(spark, tmp_path, vectors):  # noqa: F811
    x = np.floor(256 * embeddings(spark, tmp_path, vectors)).astype(np.int64)
    centroids = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:40]]
    for final in [False] * 5 + [True]:
        distance = ((x[:, None] - centroids[None]) ** 2).sum(axis=2)
        cluster = distance.argmin(axis=1)
        if not final:
            centroids = np.array([x[cluster == c].sum(axis=0) // (cluster == c).sum() if (cluster == c).any() else centroids[c] for c in range(40)])
    distance = distance[np.arange(len(x)), cluster]
    rows = clustering.embedding_clusters(spark, str(tmp_path)).collect()
    assert sorted(r["vec_id"] for r in rows) == list(range(len(x)))
    for r in rows:
        assert (r["cluster"], r["distance"]) == (cluster[r["vec_id"]], distance[r["vec_id"]])
        assert r["cluster_inertia"] == distance[cluster == r["cluster"]].sum() and r["inertia"] == distance.sum()
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_the_tree_finds_ties_and_skips_far_nodes():
    rng = np.random.default_rng(0)
    points = np.repeat(rng.integers(-3, 4, (150, 2)), 2, axis=0) * [[1, 1]] + np.repeat([[0, 0], [1000, 0]], 150, axis=0)
    x = rng.integers(-4, 1005, (300, 2)) * [[1, 0]] + rng.integers(-4, 5, (300, 2)) * [[0, 1]]
    distance = ((x[:, None] - points[None]) ** 2).sum(axis=2)
    found, away = clustering.VantageTree(points).nearest(x)
    assert (found == distance.argmin(axis=1)).all() and (away == distance.min(axis=1)).all()


def test_clusters_of_few_and_no_vectors(spark, tmp_path):  # noqa: F811
    embeddings(spark, tmp_path / "few", [[0.25] * 64, [0.5] * 64])
    embeddings(spark, tmp_path / "none", np.zeros((0, 64)))
    assert [r["distance"] for r in clustering.embedding_clusters(spark, f"{tmp_path}/few").collect()] == [0, 0]
    assert clustering.embedding_clusters(spark, f"{tmp_path}/none").count() == 0


def test_common_lines_equal_plain_counts(spark, tmp_path):  # noqa: F811
    rng = random.Random(6)
    shared = [f"{'x' * 30} A common Line number {i}" for i in range(12)] + ["é" * 39, "é" * 40, "short line"]
    texts = {i: "\n".join(rng.choice(["", "  ", "\t\v"]) + (line.upper() if rng.random() < 0.2 and "é" not in line else line) + rng.choice(["", " \r"])
                          for line in rng.choices(shared + ["a line of its own that only some documents hold " + str(i)], k=rng.randint(0, 9))) for i in range(40)}
    texts |= {50: None, 51: "", 52: "\n\n", 53: shared[0], 54: "\n".join([shared[1]] * 3000)}
    lower = lambda s: "".join(c.lower() if c < "\x80" else c for c in s)
    key = lambda line: lower(line.strip("\t\n\v\f\r "))
    holders = collections.defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    rows = [*texts.items(), (3, texts[3])]
    spark.createDataFrame([(i, t, 1, "p") for i, t in rows], "doc_id long, text string, hash int, position string").write.parquet(f"{tmp_path}/documents.parquet")
    found = repeated_lines.document_lines(spark, str(tmp_path)).collect()
    assert len(found) == len(rows)
    for r in found:
        lines = (texts[r["doc_id"]] or "").split("\n")
        kept = [s for s in lines if len(key(s)) < 40 or len(holders[key(s)]) < 5 or r["doc_id"] == max(holders[key(s)])]
        assert (r["n_lines"], r["n_dropped"]) == (len(lines), len(lines) - len(kept))
        assert r["kept_sha256"] == hashlib.sha256("\n".join(kept).encode()).hexdigest()
    whole = repeated_lines.without_common_lines(spark.read.parquet(f"{tmp_path}/documents.parquet").withColumn("kept", repeated_lines.F.lit(1)))
    assert whole.columns == ["doc_id", "text", "hash", "position", "n_lines", "n_dropped", "kept"]
    assert whole.limit(0).count() == 0 and repeated_lines.without_common_lines(whole.limit(0)).count() == 0
