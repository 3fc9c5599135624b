"""The ``source / medium`` traffic key and its inverse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SEPARATOR = " / "


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def source_medium(source="utm_source", medium="utm_medium") -> Column:
    """``source / medium``; NULL when either part is NULL."""
    return F.concat(_as_col(source), F.lit(SEPARATOR), _as_col(medium))


def split_source(key="source_medium") -> Column:
    """Text before the first separator, or the whole key if it has none; NULL for NULL."""
    return F.split_part(_as_col(key), F.lit(SEPARATOR), F.lit(1))


def split_medium(key="source_medium") -> Column:
    """Text between the first and second separator (to the end if there is no
    second); empty when there is no separator; NULL for NULL."""
    return F.split_part(_as_col(key), F.lit(SEPARATOR), F.lit(2))


def trimmed(c) -> Column:
    """Strip spaces at both ends."""
    return F.trim(_as_col(c))
