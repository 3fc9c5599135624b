"""Benchmark decontamination: documents that contain word windows of benchmark items.

A prefix-filtered set join made of DataFrame operations. Every item is cut into windows of
consecutive words. Since a window counts only if all of its words are there, its rarest word is the
whole prefix that has to be joined; the word's position fixes where the window would begin and end
in the document, and the words there are compared exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.corpus import table
from shopmarts.llm.phrases import phrase_places, with_places, words

WINDOW = 13


def item_windows(benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Distinct windows (phrase) with the items that have them (items, as strings); shorter items are one window."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item"), words("text").alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    cut = items.select("item", "words", F.explode(starts).alias("start")).select("item", F.slice("words", F.col("start"), window).alias("phrase"))
    return cut.groupBy("phrase").agg(F.collect_set(F.coalesce("item", F.lit(""))).alias("items"))


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, one_in: int = 20) -> DataFrame:
    """How much of each document stands in benchmark windows, and which items it has windows of.

    Returns doc_id, n_words, n_hit (words inside any occurrence), n_items, items (sorted as strings)
    and contaminated (at least one in ``one_in`` words is hit) for every row. Null and empty texts
    have no words and are clean; items without words match nothing; repeated items count once.
    """
    places = phrase_places(documents, item_windows(benchmark, window))
    found = places.groupBy("doc_id", "text_key").agg(F.collect_set(F.struct("start", (F.col("start") + F.col("length")).alias("end"))).alias("spans"),
                                                     F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate(F.array_sort("spans"), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
                          lambda a, s: F.struct((a.n + F.greatest(s.end - F.greatest(a.end, s.start), F.lit(0))).alias("n"), F.greatest(a.end, s.end).alias("end")),
                          lambda a: a.n.cast("long"))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (with_places(documents, found.select("doc_id", "text_key", covered.alias("n_hit"), "items"))
            .select("doc_id", "n_words", hit.alias("n_hit"), F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"), ((hit > 0) & (one_in * hit >= F.col("n_words"))).alias("contaminated")))


def keep_clean(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that are not contaminated, with all their columns. Rows without doc_id stay."""
    found = contamination(documents, benchmark).where("contaminated").select("doc_id").distinct()
    return documents.join(found, "doc_id", "left_anti").select(documents.columns)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark overlap of every document, with a digest of the items found in it."""
    found = contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
