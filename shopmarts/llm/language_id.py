"""Language identification by the nearest of several centroids per language.

A text becomes a TF-IDF vector of hashed byte bigrams and trigrams. Every language has several
centroids, found by clustering its training vectors, so that prose, lists and noisy text of one
language need not share a single mean. A text gets the language of the centroid with the highest
cosine; one that is further from it than training texts ever were is marked as rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.batches import flat, pieces
from shopmarts.llm.corpus import bounded_sample, fold, table

FEATURES = 4096
UNKNOWN = "und"
FULL_LENGTH = 1000


@dataclass(frozen=True)
class Model:
    """Centroids (one row each, unit length), the language and least similarity of each, and the IDF weights."""

    centroids: np.ndarray
    languages: list[str]
    floors: np.ndarray
    idf: np.ndarray


def ngram_counts(texts: pa.Array) -> np.ndarray:
    """Counts of hashed byte bigrams and trigrams, a row for each text.

    A-Z counts as a-z, any other ASCII character as a space; n-grams with two spaces in a row don't count.
    """
    data, offsets = flat(texts)
    kinds = np.arange(256, dtype=np.uint32)
    kinds[65:91] += 32
    kinds[[b for b in range(128) if not chr(b).isalpha()]] = 32
    b = kinds[data]
    row = np.repeat(np.arange(len(texts), dtype=np.int64) * FEATURES, np.diff(offsets))
    counts = np.zeros(len(texts) * FEATURES, np.int64)
    code, wordy = b, np.ones(len(b), bool)
    for n in (2, 3):
        if len(b) < n:
            break
        wordy = wordy[:-1] & ((b[n - 2:-1] != 32) | (b[n - 1:] != 32))
        code = code[:-1] * np.uint32(257) + b[n - 1:]
        same = (row[:len(code)] == row[n - 1:]) & wordy
        slot = ((code * np.uint32(2654435761 + 2 * n)) >> np.uint32(20)).astype(np.int64)
        counts += np.bincount((row[:len(code)] + slot)[same], minlength=len(counts))
    return counts.reshape(len(texts), FEATURES)


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def cluster(x: np.ndarray, k: int, steps: int = 12) -> np.ndarray:
    """Spherical k-means of unit vectors; starts from vectors far from each other, so runs repeat exactly."""
    centres = unit(x.mean(axis=0, keepdims=True))
    while len(centres) < min(k, len(x)):
        centres = np.vstack([centres, x[np.argmin((x @ centres.T).max(axis=1))]])
    for _ in range(steps):
        own = np.argmax(x @ centres.T, axis=1)
        centres = unit(np.vstack([x[own == i].mean(axis=0) if (own == i).any() else centres[i] for i in range(len(centres))]))
    return centres


def fit(labelled: DataFrame, per_language: int = 400, clusters: int = 4) -> Model:
    """Learn the centroids from at most ``per_language`` texts of each language of (doc_id, text, lang).

    Rows without text or language are left out. Without any labelled row the model knows no
    language and every prediction is ``und``.
    """
    usable = labelled.where(F.col("text").isNotNull())
    chosen = F.broadcast(bounded_sample(usable, "lang", per_language).select("doc_id"))

    def vectors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            counts = ngram_counts(piece.column("text")).astype(np.float32)
            yield pa.RecordBatch.from_arrays([piece.column("lang"), pa.array([r.tobytes() for r in counts], pa.binary())], ["lang", "vector"])

    got = (usable.where(F.col("lang").isNotNull()).select("doc_id", "lang", "text").join(chosen, "doc_id", "left_semi")
           .select("lang", "text").mapInArrow(vectors, "lang string, vector binary").toArrow())
    names = np.array(got.column("lang").to_pylist(), object)
    x = np.array([np.frombuffer(v.as_py(), np.float32) for v in got.column("vector")]).reshape(len(names), FEATURES)
    idf = (np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))) + 1).astype(np.float32)
    x = unit(x * idf)
    centroids, languages, floors = [np.empty((0, FEATURES), np.float32)], [], []
    for name in sorted(set(names)):
        own = x[names == name]
        own = own[np.lexsort(own.T[:8])]  # Spark returns the rows in any order
        centroids.append(cluster(own, clusters))
        languages += [name] * len(centroids[-1])
        floors += [float((own @ centroids[-1].T).max(axis=1).min())] * len(centroids[-1])
    return Model(np.vstack(centroids).astype(np.float32), languages, np.array(floors), idf)


def has_letter(texts: pa.Array) -> np.ndarray:
    """Whether each text has a letter of any script."""
    data, offsets = flat(texts)
    seen = np.concatenate([[0], np.cumsum(((data | 32) >= 97) & ((data | 32) <= 122))])
    found = seen[offsets[1:]] > seen[offsets[:-1]]
    for i in np.flatnonzero(~found & (np.diff(offsets) > 1)):
        found[i] = any(map(str.isalpha, texts[int(i)].as_py()))
    return found


def judge(texts: pa.Array, model: Model, slack: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of the nearest centroid (or one past the last), its cosine, and whether the text is rejected."""
    letters = has_letter(texts)
    best, score = np.full(len(texts), len(model.languages)), np.zeros(len(texts))
    if not model.languages or not letters.any():
        return best, score, ~letters
    near = unit(ngram_counts(texts).astype(np.float32) * model.idf) @ model.centroids.T
    best[letters] = near.argmax(axis=1)[letters]
    score[letters] = near.max(axis=1)[letters].clip(0, 1)
    length = np.diff(flat(texts)[1])
    return best, score, ~letters | (score < slack * np.append(model.floors, 0.0)[best] * np.sqrt(length / FULL_LENGTH).clip(0, 1))


def identify(documents: DataFrame, model: Model, slack: float = 0.5) -> DataFrame:
    """Language of each text: doc_id, lang_pred, score (cosine, 0 to 1), rejected.

    ``rejected`` marks texts without any letter and texts whose similarity is below ``slack``
    times the least similarity seen in training for that language; the fewer n-grams a text under
    1,000 bytes has, the less similarity is asked of it. Null and letterless texts get
    ``und`` and score 0. Every row gives one row; other columns are ignored.
    """

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for piece in pieces(batches):
            best, score, rejected = judge(piece.column("text"), model, slack)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(names[best], pa.string()), pa.array(score), pa.array(rejected)],
                                             ["doc_id", "lang_pred", "score", "rejected"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(documents: DataFrame, model: Model, slack: float = 0.5) -> DataFrame:
    """The documents that ``identify`` doesn't reject, with all their columns.

    The texts pass through the task that judges them, so nothing is shuffled.
    """

    def keep(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            yield piece.filter(pa.array(~judge(piece.column("text"), model, slack)[2]))

    return documents.mapInArrow(keep, documents.schema)


def training_rows(documents: DataFrame) -> DataFrame:
    """The two thirds of the labelled documents that models may learn from."""
    return documents.where(fold("doc_id", 3) != 1)



def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document, learned from two of three folds of the labelled ones."""
    documents = table(spark, data_dir, "documents")
    found = identify(documents, fit(training_rows(documents)))
    return found.select("doc_id", (fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "rejected")
