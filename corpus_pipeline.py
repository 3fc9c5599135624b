"""Prepares a corpus of documents for language-model training, stage by stage.

Documents of no known language go, one of each group of near duplicates stays, later copies of long
passages are cut out, documents that give away benchmark items go, and the rest becomes token ids.
Every stage works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shopmarts.llm import bpe, decontamination, language_id, near_duplicates, repeated_passages
from shopmarts.llm.corpus import saved, table


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; languages are learned from the labelled documents."""
    return language_id.keep_identified(docs, language_id.fit(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.one_of_each(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of 200 bytes and more that stand elsewhere already; emptied ones go."""
    return repeated_passages.shortened(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that don't give away benchmark items."""
    return decontamination.keep_clean(docs, table(spark, sf_dir, "benchmark"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with the text they decode to."""
    return bpe.encode_documents(docs, digests=False)


STAGES = [
    ("language", identified),
    ("near_duplicates", deduplicated),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", decontaminated),
    ("encoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written and read again."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
