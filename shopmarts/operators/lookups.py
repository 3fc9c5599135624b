"""Dimension lookups with a checked broadcast.

A dimension is broadcast only after its row count has been checked against a
bound; a larger one falls back to a regular shuffled join, where adaptive
execution can still turn it into a broadcast from runtime sizes. The check is
one small ``count`` over the dimension, never over the fact side.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension, in rows, that is broadcast to every executor (a few MB for these tables).
MAX_BROADCAST_ROWS = 200_000


def is_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether ``dim`` has at most ``max_rows`` rows now.

    Counts at most ``max_rows + 1`` rows, afresh each time: a table can grow within a session.
    """
    return dim.limit(max_rows + 1).count() <= max_rows


def broadcast_if_small(dim: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``F.broadcast(dim)`` when ``dim`` has at most ``max_rows`` rows, else ``dim`` as is."""
    return F.broadcast(dim) if is_small(dim, max_rows) else dim


def lookup(df: DataFrame, dim: DataFrame, on: Column | str | Sequence[str], how: str = "left",
           max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join of a fact ``df`` to a small dimension, broadcast when its size allows."""
    return df.join(broadcast_if_small(dim, max_rows), on=on, how=how)

