"""Exact places of word phrases in documents, found through each phrase's rarest word.

Built from DataFrame operations only. A phrase can stand only where its rarest word stands, so the
words of a document are joined to a small index of rarest words, and only the few hits are compared
in full. Splitting, joining and comparing happen in one pass over the documents without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD = r"[0-9a-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
INDEX_WORDS = 2_000_000


def words(text: str) -> Column:
    """The words of a text: runs of digits, letters and all non-ASCII characters, A-Z lowered. Null has none."""
    known = F.coalesce(F.col(text), F.lit(""))
    ascii_only = F.octet_length(known) == F.char_length(known)
    lowered = F.when(ascii_only, F.lower(known)).otherwise(F.translate(known, UPPER, LOWER))
    return F.regexp_extract_all(lowered, F.lit(WORD), F.lit(0))


def word_counts(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """How often each word of the phrases occurs in all documents (word, n); absent words have no row."""
    wanted = phrases.select(F.explode("phrase").alias("word")).distinct()
    return documents.select(F.explode_outer(words("text")).alias("word")).join(F.broadcast(wanted), "word").groupBy("word").agg(F.count("*").alias("n"))


def rarest_words(phrases: DataFrame, counts: DataFrame) -> DataFrame:
    """The phrases with their rarest word and its place in them; ties go to the smaller word, then the first place."""
    spread = phrases.select("phrase", F.posexplode("phrase").alias("at", "word"))
    rank = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "word", "at")
    found = spread.join(F.broadcast(counts), "word", "left").groupBy("phrase").agg(F.min(rank).alias("r"))
    return phrases.join(found, "phrase").select(*phrases.columns, F.col("r.word").alias("word"), F.col("r.at").alias("at"))


def phrase_places(documents: DataFrame, phrases: DataFrame) -> DataFrame:
    """Every place where a phrase's words stand consecutively in a document.

    ``phrases`` holds distinct word arrays in ``phrase``; its other columns are passed on. Returns
    the document's doc_id and text_key (a hash that tells rows with equal ids apart), start (in
    words from 0), length and those columns. The index is broadcast in blocks of at most about
    ``INDEX_WORDS`` phrase words, each read against all documents, so any number of phrases works.
    """
    phrases = phrases.where(F.size("phrase") > 0)
    total = phrases.agg(F.sum(F.size("phrase"))).first()[0] or 0
    blocks = 1 + total // INDEX_WORDS
    extra = [c for c in phrases.columns if c != "phrase"]
    source = documents.select("doc_id", F.xxhash64("text").alias("text_key"), words("text").alias("words"))
    found = None
    for block in range(blocks):
        part = phrases.where(F.pmod(F.xxhash64("phrase"), F.lit(blocks)) == block) if blocks > 1 else phrases
        index = rarest_words(part, word_counts(documents, part))
        start = F.col("place") - F.col("at")
        same = (start >= 0) & (F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("phrase")) == F.col("phrase"))
        places = (source.select("*", F.posexplode_outer("words").alias("place", "word")).join(F.broadcast(index), "word").where(same)
                  .select("doc_id", "text_key", start.alias("start"), F.size("phrase").alias("length"), *extra))
        found = places if found is None else found.unionByName(places)
    return found


def with_places(documents: DataFrame, summary: DataFrame) -> DataFrame:
    """doc_id and n_words of every document row, with the columns of its summary row (null without one)."""
    keys = documents.select("doc_id", F.xxhash64("text").alias("text_key"), F.size(words("text")).cast("long").alias("n_words"))
    other = summary.withColumnsRenamed({"doc_id": "_doc_id", "text_key": "_text_key"})
    return (keys.join(other, F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_key") == F.col("_text_key")), "left")
            .drop("_doc_id", "_text_key", "text_key"))
