"""Toxicity scores from a weighted lexicon found by an Aho-Corasick automaton.

Texts are folded first: lower case, look-alike letters of other scripts and digits that stand for
letters become plain letters, everything else becomes one space. The lexicon holds words and word
beginnings that labelled toxic texts use far more often than others, each weighted by its
log-odds. Phrases in which such a word is harmless are exceptions and cancel it. The weight found
and the weight per word are turned into a probability.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.batches import pieces
from shopmarts.llm.corpus import bounded_sample, fold, table

# Cyrillic and Greek letters that look like Latin ones, and the digits and signs written for letters.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁɡαεικνορτυχ", "abekmhopctyxijsdgaeikvoptux", strict=True))
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}

_FOREIGN = re.compile(f"[{''.join(LOOKALIKES)}]")
_FOREIGN_FOLD = str.maketrans(LOOKALIKES)
_ASCII_FOLD = bytes(ord(SUBSTITUTES.get(chr(b), chr(b) if b >= 128 or chr(b).isalpha() else " ")) for b in range(128)) + bytes(range(128, 256))
THRESHOLD = 0.3
SHORTEST_STEM = 4


@dataclass(frozen=True)
class Model:
    """Weights of lexicon entries and exceptions, and the coefficients of the final probability."""

    weights: dict[str, float]
    exceptions: frozenset[str]
    coefficients: tuple[float, ...]


def folded(text: str | None) -> str:
    """The words of a text in plain lower-case letters, with spaces before and after each."""
    text = (text or "").lower()
    if _FOREIGN.search(text):
        text = text.translate(_FOREIGN_FOLD)
    return f" {text.encode('utf-8', 'replace').translate(_ASCII_FOLD).decode()} "


def terms(text: str) -> set[str]:
    """Each word of a folded text (as `` word ``) and its beginnings of four letters and more (`` wor``)."""
    words = set(text.split())
    return {f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in range(SHORTEST_STEM, len(w) + 1)}


def automaton(entries: Iterable[str]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for entry in entries:
        found.add_word(entry, entry)
    if len(found):
        found.make_automaton()
    return found


def evidence(text: str, lexicon: ahocorasick.Automaton, model: Model) -> tuple[float, float]:
    """Weight of the lexicon entries in a folded text, and the same per hundred words."""
    if not len(lexicon):
        return 0.0, 0.0
    total = 0.0
    for end, entry in lexicon.iter(text):
        start = end - len(entry) + 2
        if not (model.exceptions and harmless(text, start, model.exceptions)):
            total += model.weights[entry]
    return total, 100 * total / max(len(text.split()), 1) if total else 0.0


def harmless(text: str, start: int, exceptions: frozenset[str]) -> bool:
    """Whether the word at ``start`` forms an exception with the word before or after it."""
    before = text[max(0, start - 100):start].split()
    words = text[start:start + 200].split(None, 2)
    return bool(before) and f"{before[-1]} {words[0]}" in exceptions or len(words) > 1 and f"{words[0]} {words[1]}" in exceptions


def features(total: float, density: float) -> tuple[float, float, float]:
    return 1.0, math.log1p(total), math.log1p(density)


def log_odds(toxic: int, clean: int, toxic_texts: int, clean_texts: int) -> float:
    return math.log((toxic + 0.5) / (toxic_texts + 1)) - math.log((clean + 0.5) / (clean_texts + 1))


def choose(counts: Iterable[tuple[str, int, int]], toxic_texts: int, clean_texts: int, size: int,
           least: float = 3.0, share: float = 0.01) -> dict[str, float]:
    """The strongest entries of those in at least three toxic texts and the given share of them; one that only continues a beginning already taken adds nothing and is left out."""
    weights: dict[str, float] = {}
    for term, toxic, clean in sorted(counts):
        weight = log_odds(toxic, clean, toxic_texts, clean_texts)
        stem = term.rstrip()
        if toxic >= max(3, share * toxic_texts) and weight >= least and not any(stem[:n] in weights for n in range(SHORTEST_STEM + 1, len(stem) + 1)):
            weights[term] = weight
    return dict(sorted(weights.items(), key=lambda x: (-x[1], x[0]))[:size])


def logistic(x: np.ndarray, y: np.ndarray, steps: int = 30, ridge: float = 0.05) -> tuple[float, ...]:
    """Coefficients of a regularised logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (p - y) + ridge * w)
    return tuple(w) if len(y) else (-3.0, 1.0, 1.0)


def least_sentence(text: str) -> Column:
    """The least hash of a text's longer sentences; of the whole text if it has none."""
    sentences = F.filter(F.split(text, r"[.\n]"), lambda x: F.length(x) > 20)
    return F.coalesce(F.array_min(F.transform(sentences, lambda x: F.xxhash64(x))), F.xxhash64(text))


def fit(documents: DataFrame, labels: DataFrame, per_label: int = 4000, lexicon_size: int = 5000) -> Model:
    """Learn from at most ``per_label`` texts of each label of (doc_id, toxic).

    Copies would make any word of theirs look typical, so texts with the same least sentence hash
    (equal ones, and nearly equal ones as a rule) count once.

    Labels other than 0 and 1, null labels and labels without a document are ignored. Without any
    labelled text the lexicon is empty and every text gets the same low score.
    """
    chosen = bounded_sample(labels.where(F.col("toxic").isin(0, 1)), "toxic", per_label)
    texts = (documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
             .groupBy(least_sentence("text").alias("key")).agg(F.min_by("text", "doc_id").alias("text"), F.max("toxic").alias("toxic"))
             .select("text", "toxic").persist())

    def counted(of: object) -> DataFrame:
        def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            both = Counter(), Counter()
            for piece in pieces(batches):
                for text, toxic in zip(piece.column("text").to_pylist(), piece.column("toxic").to_pylist(), strict=True):
                    both[toxic].update(of(folded(text)))
            names = list(both[0] | both[1])
            yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array([both[1][n] for n in names], pa.int64()), pa.array([both[0][n] for n in names], pa.int64())],
                                             ["term", "toxic", "clean"])

        return texts.mapInArrow(count, "term string, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))

    sizes = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    toxic_texts, clean_texts = sizes.get(1, 0), sizes.get(0, 0)
    strong = (F.col("toxic") >= 3) & ((F.col("toxic") + 0.5) * (clean_texts + 1) >= math.exp(3) * (F.col("clean") + 0.5) * (toxic_texts + 1))
    found = counted(terms).where(strong).orderBy(F.desc("toxic"), "term").limit(20 * lexicon_size).collect()
    weights = choose([tuple(r) for r in found], toxic_texts, clean_texts, lexicon_size)
    stems = {w.rstrip() for w in weights}

    def phrases(text: str) -> set[str]:
        words = text.split()
        listed = [any(f" {w}"[:n] in stems for n in range(2, len(w) + 2)) for w in words]
        return {f"{a} {b}" for a, b, x, y in zip(words, words[1:], listed, listed[1:], strict=False) if x or y}

    harmless = counted(phrases).where((F.col("clean") >= 5) & (F.col("toxic") == 0)).orderBy(F.desc("clean"), "term").limit(lexicon_size)
    model = Model(weights, frozenset(r["term"] for r in harmless.collect()), ())
    points = texts.mapInArrow(_measured(model, "toxic"), "toxic int, total double, density double").toPandas()
    texts.unpersist()
    x = np.array([features(*p) for p in zip(points["total"], points["density"], strict=True)]).reshape(-1, 3)
    order = np.lexsort(x.T)
    return Model(weights, model.exceptions, logistic(x[order], points["toxic"].to_numpy(float)[order]))


def _measured(model: Model, key: str):
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = automaton(model.weights)
        for piece in pieces(batches):
            found = [evidence(folded(t), lexicon, model) for t in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([piece.column(key), pa.array([f[0] for f in found], pa.float64()), pa.array([f[1] for f in found], pa.float64())],
                                             [key, "total", "density"])

    return measure


def score(documents: DataFrame, model: Model) -> DataFrame:
    """Toxicity of each text: doc_id, score (0 to 1), weight found, weight per hundred words.

    Null and empty texts hold nothing and get the score of a text without lexicon words.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    found = documents.select("doc_id", "text").mapInArrow(_measured(model, "doc_id"), f"doc_id {kind}, total double, density double")
    a, b, c = model.coefficients
    odds = F.lit(float(a)) + float(b) * F.log1p("total") + float(c) * F.log1p("density")
    return found.select("doc_id", (1 / (1 + F.exp(-odds))).alias("score"), "total", "density")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, learned from three of four folds of the labelled ones."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    found = score(documents, fit(documents, labels.where(fold("doc_id", 4) != 2)))
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score",
                        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), F.col("total").alias("lexicon_weight"))
