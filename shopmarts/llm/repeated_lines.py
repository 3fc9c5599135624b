"""Removal of lines that many documents share, such as menus, notices and footers.

Lines are compared without the white space around them and without regard to the case of A-Z. Long
lines are exploded and hashed, documents are counted per hash, and the lines of the common ones are
named by their positions, by which the rest is put together again. All of it is DataFrame functions.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.llm.corpus import saved, table

MIN_CHARS = 40
MIN_DOCUMENTS = 5
SPACES = " \t\n\v\f\r"


def lines_of(text: str) -> Column:
    """The lines of a text column; null and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def common_lines(rows: DataFrame, min_chars: int, min_documents: int) -> DataFrame:
    """Positions of the common lines of every row that has any to lose: row_key, positions.

    ``rows`` has row_key, doc_id and text. A common line stays where doc_id is the greatest.
    """
    trimmed = F.btrim("line", F.lit(SPACES))
    lowered = F.translate("line", string.ascii_uppercase, string.ascii_lowercase)
    # Two hashes with different beginnings, 128 bits together, stand for the line.
    lines = (rows.select("row_key", "doc_id", F.posexplode(lines_of("text")).alias("position", "line"))
             .withColumn("line", trimmed).where(F.char_length("line") >= min_chars)
             .select("row_key", "doc_id", "position", F.xxhash64(lowered).alias("hash"), F.xxhash64(F.lit(1), lowered).alias("other_hash")))
    # Pairs of line and document are made distinct first, so that a line in all documents is counted by many tasks.
    common = (lines.select("hash", "other_hash", "doc_id").distinct().groupBy("hash", "other_hash")
              .agg(F.count(F.lit(1)).alias("documents"), F.max("doc_id").alias("keeper")).where(F.col("documents") >= min_documents))
    common = saved(common, "repeated-lines")  # read again, its size is known: a small one is broadcast, else hot lines can be split
    return (lines.join(common, ["hash", "other_hash"]).where(~F.col("doc_id").eqNullSafe(F.col("keeper")))
            .groupBy("row_key").agg(F.collect_set("position").alias("positions")))


def without_common_lines(documents: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """All columns of the documents, with n_lines, n_dropped and kept (the text without common lines).

    A line of at least ``min_chars`` characters that at least ``min_documents`` documents hold goes from
    all of them but the one with the greatest doc_id, where every occurrence stays. Rows with equal
    doc_id are one document, and so are those without a doc_id. Null counts as an empty text. Columns
    that are named like the new ones give way to them.
    """
    names = [c for c in documents.columns if c.lower() not in ("n_lines", "n_dropped", "kept")]
    rows = documents.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), F.xxhash64("doc_id", "text").alias("row_key"))
    dropped = common_lines(rows.select("row_key", "row.doc_id", "row.text"), min_chars, min_documents)
    lines = lines_of("row.text")
    left = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), "positions")
    kept = F.when(F.col("positions").isNull(), F.coalesce("row.text", F.lit(""))).otherwise(
        F.array_join(F.transform(left, lambda i: F.get("lines", i)), "\n"))
    return (rows.join(dropped, "row_key", "left").withColumn("lines", lines)
            .select(*[F.col(f"row.`{c}`") for c in names], F.size("lines").cast("long").alias("n_lines"),
                    F.coalesce(F.size("positions"), F.lit(0)).cast("long").alias("n_dropped"), kept.alias("kept")))


def document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines every document has and loses, and a digest of the text that stays."""
    found = without_common_lines(table(spark, data_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2("kept", 256).alias("kept_sha256"))
