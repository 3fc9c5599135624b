"""Source checks run before a refresh: repeats, versions and keys of each change log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans.context import sources
from shopmarts.sources.schemas import VERSION_COLUMN, VERSIONED_KEYS

PROFILE_METRICS = ["rows", "distinct_rows", "keys", "null_keys", "clashes"]


def row_fingerprint(df: DataFrame) -> list:
    """Two independent hashes of a whole row (96 bits) that also see which columns are NULL.

    Spark's column hashes skip NULLs, so the NULL pattern is hashed alongside;
    two different rows share a fingerprint with probability about 2**-96.
    """
    cols = [F.col(c) for c in df.columns]
    nulls = F.array(*[c.isNull() for c in cols])
    return [F.xxhash64(*cols, nulls).alias("__fp64"), F.hash(*cols, nulls).alias("__fp32")]


def profile_versions(df: DataFrame, table: str, key: list[str], version: str = VERSION_COLUMN) -> DataFrame:
    """Metrics of one change log, as ``(table_name, metric, value)`` rows.

    rows: all rows; distinct_rows: rows without exact copies; keys: distinct
    key values; null_keys: rows with a NULL key column; clashes: (key, version)
    pairs held by two different rows. Every count is a distributed
    aggregation; only one row per metric leaves the executors. Rows are told
    apart by a 96-bit fingerprint.
    """
    any_null = F.greatest(*[F.col(k).isNull() for k in key]) if len(key) > 1 else F.col(key[0]).isNull()
    raw = df.agg(F.count(F.lit(1)).alias("rows"),
                 F.sum(F.when(any_null, 1).otherwise(0)).alias("null_keys"))
    # Distinct rows are counted on (key, version, fingerprint) instead of whole rows, so the
    # shuffle carries a few narrow columns, not wide order rows.
    prints = df.select(*key, version, *row_fingerprint(df)).distinct()
    per_version = (prints.groupBy(*key, version).agg(F.count(F.lit(1)).alias("n"))
                   .agg(F.sum("n").alias("distinct_rows"), F.sum(F.when(F.col("n") > 1, 1).otherwise(0)).alias("clashes")))
    keys = df.select(*key).distinct().agg(F.count(F.lit(1)).alias("keys"))

    def long_form(part: DataFrame) -> DataFrame:
        return part.select(F.lit(table).alias("table_name"),
                           F.explode(F.map_from_arrays(F.array(*[F.lit(c) for c in part.columns]),
                                                       F.array(*[F.coalesce(F.col(c).cast("long"), F.lit(0))
                                                                 for c in part.columns])))
                           .alias("metric", "value"))

    return long_form(raw).unionByName(long_form(per_version)).unionByName(long_form(keys))


def validate_sources(spark: SparkSession, data_dir: str, tables: Sequence[str] = tuple(VERSIONED_KEYS)) -> DataFrame:
    """Profile the versioned sources (all, or only ``tables``); fail when keys are NULL or clash.

    The check runs before this function returns, so no later use of the result can skip it. Each table
    is read with its declared schema. ``superseded`` is the number
    of distinct older versions (distinct rows less keys).
    """
    src = sources(spark, data_dir)
    long = None
    for table in tables:
        part = profile_versions(src[table], table, list(VERSIONED_KEYS[table]))
        long = part if long is None else long.unionByName(part)
    wide = long.groupBy("table_name").pivot("metric", PROFILE_METRICS).agg(F.first("value"))
    profile = wide.select("table_name", "rows", "distinct_rows", "keys", (F.col("distinct_rows") - F.col("keys")).alias("superseded"),
                          "null_keys", "clashes")
    found = profile.collect()  # one row for each table
    bad = [f"{r['table_name']}: null_keys={r['null_keys']}, clashes={r['clashes']}" for r in found if r["null_keys"] or r["clashes"]]
    if bad:
        raise ValueError(f"source check failed for {'; '.join(bad)}")
    return spark.createDataFrame(found, profile.schema)
