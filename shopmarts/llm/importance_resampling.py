"""Quality selection by importance resampling with hashed n-gram models.

Two generative models say how likely each hashed word and word pair is: one learned from texts of
known good quality (the target), one from all texts (the raw corpus). A text's importance is the
log-likelihood ratio of the two per n-gram. Texts are then sampled without replacement in
proportion to their importance by the Gumbel top-k method: add Gumbel noise to the log-importance
and keep the k largest.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.batches import flat, hashed_words, mix, pieces
from shopmarts.llm.corpus import bounded_sample, table

BUCKETS = 10_000


def buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash bucket of every word and of every pair of neighbouring words, and the text each belongs to."""
    words, at = hashed_words(*flat(texts))
    owner = np.repeat(np.arange(len(texts)), np.diff(at))
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[owner[:-1] == owner[1:]]
    return (np.concatenate([words, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([owner, owner[:-1][owner[:-1] == owner[1:]]])


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How often each bucket occurs in all texts; every task sends one count for each bucket it has seen."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for piece in pieces(batches):
            total += np.bincount(buckets(piece.column("text"))[0], minlength=BUCKETS)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["bucket", "n"])

    found = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect()
    counts = np.zeros(BUCKETS)
    for row in found:
        counts[row["bucket"]] = row["n"]
    return counts


def log_ratio(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """Log of target over raw probability of each bucket, both smoothed by one count per bucket."""
    return np.log((target + 1) / (target.sum() + BUCKETS)) - np.log((raw + 1) / (raw.sum() + BUCKETS))


def importance(documents: DataFrame, ratio: np.ndarray) -> DataFrame:
    """doc_id and log_weight, the mean log-ratio over a text's n-grams; 0 without any words."""

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            slots, owner = buckets(piece.column("text"))
            n = np.bincount(owner, minlength=piece.num_rows)
            total = np.bincount(owner, weights=ratio[slots], minlength=piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece.column("doc_id"), pa.array(total / np.maximum(n, 1))], ["doc_id", "log_weight"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(weigh, f"doc_id {kind}, log_weight double")


def kth_largest(keys: DataFrame, column: str, k: int, bins: int = 4096, at_once: int = 10_000) -> float:
    """The k-th largest value of a column, exactly.

    Counts per bin of the value range narrow the range down until few distinct values are left, so
    only counts travel, however many rows there are.
    """
    low, high = keys.agg(F.min(column), F.max(column)).first()
    while low < high:
        inside = keys.where(F.col(column).between(low, high))
        top = inside.groupBy(column).count().orderBy(F.desc(column)).limit(at_once) if k <= at_once else None
        if top is not None:
            for value, n in top.collect():
                k -= n
                if k <= 0:
                    return value
        width = (high - low) / bins
        slot = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        for row in inside.groupBy(slot.alias("slot")).agg(F.count("*").alias("n"), F.min(column).alias("a"), F.max(column).alias("b")).orderBy(F.desc("slot")).collect():
            if k <= row["n"]:
                low, high = row["a"], row["b"]
                break
            k -= row["n"]
    return low


def resample(documents: DataFrame, target: DataFrame, share: float = 0.5, sharpness: float = 20.0, seed: int = 0) -> DataFrame:
    """Sample a share of the texts, likelier the more they resemble the target texts.

    Returns doc_id, log_weight, gumbel_key and selected for every row. The noise follows from the
    key and ``seed``, so a repeated run selects the same rows; rows with equal keys and texts share
    one fate. ``sharpness`` scales the mean log-ratio: 0 samples evenly, larger values follow the
    weights more strictly. Null and empty texts have no evidence and weight 0.
    """
    weights = importance(documents, log_ratio(bucket_counts(target), bucket_counts(documents)))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = weights.withColumn("gumbel_key", sharpness * F.col("log_weight") - F.log(-F.log(uniform))).persist()
    k = math.ceil(share * keyed.count())
    cut = kth_largest(keyed, "gumbel_key", k) if k else math.inf
    return keyed.withColumn("selected", F.col("gumbel_key") >= F.lit(cut))


def resampled_documents(spark: SparkSession, data_dir: str, per_label: int = 4000) -> DataFrame:
    """Importance and selection of every document; the target is a bounded sample of those labelled good."""
    documents, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    good = bounded_sample(labels.where("quality = 1"), "quality", per_label)
    return resample(documents, documents.join(F.broadcast(good.select("doc_id")), "doc_id", "left_semi"))
