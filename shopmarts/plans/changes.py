"""What has changed in versioned sources since a stored mart was last brought up to date.

Every load gives its rows higher versions than the loads before, so the highest version that a
refresh has seen of each change log marks where the next one goes on. The marks are kept with the
published state.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.plans import refresh
from shopmarts.sources.schemas import VERSION_COLUMN

_NOTE = "shopmarts.seen."


def marks(logs: Mapping[str, DataFrame]) -> dict[str, str]:
    """The highest version of each change log, as notes for the published state."""
    return {_NOTE + name: str(log.agg(F.max(VERSION_COLUMN)).first()[0] or 0) for name, log in logs.items()}


def seen_versions(spark: SparkSession, table: str, names: Sequence[str]) -> dict[str, int] | None:
    """The version up to which each log went into the published state; None if that isn't known for all."""
    notes = refresh.properties(spark, table)
    return {n: int(notes[_NOTE + n]) for n in names} if all(_NOTE + n in notes for n in names) else None


def newer(log: DataFrame, version: int) -> DataFrame:
    """The rows that came after ``version``; the bound reaches the scan."""
    return log.where(F.col(VERSION_COLUMN) > version)


def rows_with_keys(rows: DataFrame, keys: DataFrame, ids: str) -> DataFrame:
    """The rows whose project and ``ids`` are among ``keys`` (columns of the same names).

    Spark reads only the parts of the files whose numbers lie in the keys' range; recent changes mostly
    concern recent numbers.
    """
    low, high = keys.agg(F.min(ids), F.max(ids)).first()
    return rows.where(F.col(ids).between(F.lit(low), F.lit(high))).join(keys, ["project", ids], "left_semi")
