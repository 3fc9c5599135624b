"""Keys that hold more rows than one task should take, and how joins and windows spread them.

Shuffles bring all rows of a key to one task. Adaptive execution splits such a task only where a join
reads both its sides straight from shuffles, which the current version of a table, coming from a
window, does not. Here the few hot keys are found first, and only their rows are dealt to slices: on
the side with many rows a key each goes to one slice, the other side's row goes to all slices that
have any. Without hot keys plans stay as they are.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOT_ROWS = 1_000_000  # rows of one key that a task takes without help
MOST_KEYS = 1_000  # hottest keys that are spread; more than these are no exception but the rule
SLICE = "__slice"


def hot_keys(keys: DataFrame, bound: int | None = None) -> DataFrame | None:
    """Keys with about ``bound`` rows or more, with the number of slices for each; None if there are none.

    ``keys`` has a row for each row to count. They are counted in a sample in which a hot key still has
    some thousand rows. A key that it misses or takes in by mistake costs time, never rows.
    """
    bound = bound or HOT_ROWS
    share = min(1.0, 5_000 / bound)
    counts = (keys if share == 1 else keys.sample(share)).groupBy(*keys.columns).agg(F.count(F.lit(1)).alias("n"))
    found = counts.where(F.col("n") >= bound * share).orderBy(F.desc("n")).limit(MOST_KEYS).collect()
    if not found:
        return None
    rows = [(*r[:-1], math.ceil(2 * r["n"] / (bound * share))) for r in found]
    return keys.sparkSession.createDataFrame(rows, keys.selectExpr("*", "0 AS slices").schema)


def sliced(rows: DataFrame, hot: DataFrame, by: Column) -> DataFrame:
    """The rows with their slice: by the hash of ``by`` for hot keys, 0 for all others.

    ``hot`` has the key's columns, named as in ``rows``, and slices.
    """
    key = [c for c in hot.columns if c != "slices"]
    slice_ = F.coalesce(F.pmod(F.xxhash64(by), F.col("slices")), F.lit(0)).cast("int")
    return rows.join(F.broadcast(hot), key, "left").withColumn(SLICE, slice_).select(*rows.columns, SLICE)


def in_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """The rows once for each of their key's ``slices`` (key and slice), those of other keys once, in slice 0."""
    key = [c for c in slices.columns if c != SLICE]
    return rows.join(F.broadcast(slices), key, "left").select(*rows.columns, F.coalesce(SLICE, F.lit(0)).alias(SLICE))


def all_slices(hot: DataFrame) -> DataFrame:
    """Every slice of every hot key."""
    key = [c for c in hot.columns if c != "slices"]
    return hot.select(*key, F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias(SLICE))
