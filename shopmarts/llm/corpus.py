"""Helpers shared by the corpus operators: tables of a folder, labelled samples, fixed splits."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts.session import new_work_dir


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One Parquet table of a data folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(key: str, folds: int) -> Column:
    """The fold of a row: CRC-32 of its key as text modulo ``folds`` (a null key counts as empty text)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds


def bounded_sample(rows: DataFrame, label: str, per_label: int, key: str = "doc_id") -> DataFrame:
    """At most ``per_label`` keys of each label, chosen by a hash of the key: (key, label).

    Only the two columns are read; each map task passes on at most ``per_label`` rows of a label.
    """
    order = Window.partitionBy(label).orderBy(F.xxhash64(F.col(key)), key)
    return (rows.select(key, label).where(F.col(label).isNotNull() & F.col(key).isNotNull())
            .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= per_label).drop("_place"))


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows written to a fresh folder of the session's shared work folder and read again.

    This cuts their lineage: later jobs read the files, also when executors have been lost.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def part_count(texts: DataFrame, least: int = 4, part_bytes: int = 16 << 20) -> int:
    """Number of parts that values packed from the texts are dealt to.

    One for every ``part_bytes`` of text, so that a part stays the same size when the input grows, and
    at least ``least`` for each shuffle partition, so that small inputs spread evenly.
    """
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(least * int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-total // part_bytes))
