"""Version resolution for change-log tables.

A change-log table holds several rows per business key; the row with the
highest version is the current one. ``latest_by_key`` keeps exactly that row.

Plan: ``row_number() = 1`` over a window partitioned by the key lets Spark
insert a partial ``WindowGroupLimit`` before the shuffle, so every map task
already keeps one row per key and a hot key with millions of versions ships
one row per map partition, not all of them. The window references only the
key and the ordering columns, so Spark still prunes every column the caller
does not use down to the Parquet scan.

Rows equal in key and version are load retries (exact copies), so any of them
is the same survivor. Tables where that could be violated are checked by the
source validation job; ``tiebreak`` columns make the choice explicit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_RN = "__version_rank"


def latest_by_key(df: DataFrame, key: Sequence[str], order_by: str | Sequence[str] = "version",
                  tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keep the newest row per ``key``: highest ``order_by``, then highest ``tiebreak`` columns."""
    order_cols = [order_by] if isinstance(order_by, str) else list(order_by)
    w = Window.partitionBy(*key).orderBy(*[F.col(c).desc() for c in [*order_cols, *tiebreak]])
    return df.withColumn(_RN, F.row_number().over(w)).where(F.col(_RN) == 1).drop(_RN)
