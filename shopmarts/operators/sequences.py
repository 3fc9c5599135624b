"""Consecutive rows per key, split so that one hot key never lands whole in one task.

A plain ``lag`` window partitions by the key, so a key holding a third of all rows is sorted and
scanned by one task. Here the range of every hot key is cut into slices of equal width; ``lag`` runs
within each (slice, key), and the pair across each slice boundary is found from one summary row per
slice. A row's slice follows from its own values alone, so both parts agree on it however they are run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.operators.skew import SLICE, hot_keys


def consecutive_pairs(df: DataFrame, key: Sequence[str], order_by: Sequence[str], value: str,
                      hot_rows: int | None = None) -> DataFrame:
    """``key..., from_value, to_value`` for every row that has a predecessor in its key.

    Rows of a key are ordered by ``order_by`` (which should make the order
    total; its first column is a whole number); ``value`` of the previous row becomes
    ``from_value``. Keys of ``hot_rows`` rows and more are split.
    """
    key, order_by = list(key), list(order_by)
    rows, number = df.select(*dict.fromkeys([*key, *order_by, value])), F.col(order_by[0])
    hot = hot_keys(rows.select(*key), hot_rows)
    if hot is not None:
        span = (rows.join(F.broadcast(hot), key).groupBy(*key, "slices").agg(F.min(order_by[0]).alias("__low"), F.max(order_by[0]).alias("__high")))
        # Half the range at a time: the ends of a range of large numbers can lie further apart than a long can tell.
        part = (number / 2 - F.col("__low") / 2) / (F.col("__high") / 2 - F.col("__low") / 2 + 1) * F.col("slices")
        rows = rows.join(F.broadcast(span), key, "left").withColumn(SLICE, F.coalesce(F.floor(part), F.lit(0))).select(*rows.columns, SLICE)
    parts = [SLICE, *key] if hot is not None else key
    within = Window.partitionBy(*parts).orderBy(*order_by)
    inner = (rows.withColumn("__prev", F.lag(value).over(within)).withColumn("__pos", F.row_number().over(within))
             .where(F.col("__pos") > 1).select(*key, F.col("__prev").alias("from_value"), F.col(value).alias("to_value")))
    if hot is None:
        return inner
    ordered = F.struct(*[F.col(c) for c in order_by], F.col(value).alias("__v"))
    ends = (rows.join(F.broadcast(hot.select(*key)), key, "left_semi").groupBy(SLICE, *key)
            .agg(F.min(ordered)["__v"].alias("__first"), F.max(ordered)["__v"].alias("__last")))
    by_slice = Window.partitionBy(*key).orderBy(SLICE)
    across = (ends.withColumn("__prev_last", F.lag("__last").over(by_slice))
              .withColumn("__slice_pos", F.row_number().over(by_slice))
              .where(F.col("__slice_pos") > 1)
              .select(*key, F.col("__prev_last").alias("from_value"), F.col("__first").alias("to_value")))
    return inner.unionByName(across)
