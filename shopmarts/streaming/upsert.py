"""Results kept up to date from Structured Streaming micro-batches, in Parquet.

A micro-batch adds a folder with what it changed, so it writes as much as it brings, whatever the size
of the result. Readers merge: the highest version of a key counts, and changes of sums are added up.
After a number of batches one folder with the merged contents takes the place of all before it.

Exactly-once: every attempt at a batch writes to a folder of its own, and a marker written last names
the attempt that completed. What has no marker is never read. If the job stops anywhere, Structured
Streaming replays the batch on restart: a completed one is skipped, any other is done afresh.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.operators.versions import latest_by_key

MERGE_AFTER = 50  # batches


def exact_file_glob(path: str) -> str:
    """A glob that matches exactly ``path``.

    File stream sources list folders or globs, not single files; bracketing
    the last character of the name turns a single extract file into a glob
    that a stream can read.
    """
    head, _, name = path.rstrip("/").rpartition("/")
    if not name:
        return path
    return f"{head}/{name[:-1]}[{name[-1]}]"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a folder at ``path``, even an empty one; other problems are raised."""
    try:
        spark.read.schema("any int").parquet(path)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return False
        raise
    return True


class ChangeFolders:
    """One folder of changes for each micro-batch, with parts of different schemas that count together."""

    def __init__(self, spark: SparkSession, root: str, schemas: Mapping[str, T.StructType]):
        self.spark, self.root, self.schemas = spark, root, schemas

    def completed(self) -> list[str]:
        """Folders to read, the merged one first: ``epoch=<n>/<attempt>``."""
        return [r["folder"] for r in self._markers()]

    def _markers(self) -> list:
        if not path_exists(self.spark, f"{self.root}/markers"):
            return []
        # Each attempt has a marker folder of its own: one that a stop left unfinished holds no row.
        found = (self.spark.read.schema("epoch long, merged boolean, folder string").option("recursiveFileLookup", True)
                 .parquet(f"{self.root}/markers").groupBy("epoch", "merged").agg(F.min("folder").alias("folder")))
        last = found.where("merged").agg(F.max("epoch").alias("last"))
        since = found.join(F.broadcast(last)).where("(merged AND epoch = last) OR (NOT merged AND epoch > coalesce(last, -1))")
        return since.orderBy("epoch").collect()  # at most as many as batches between two merges

    def has(self, epoch: int) -> bool:
        return any(r["epoch"] >= epoch for r in self._markers())

    def add(self, epoch: int, parts: Mapping[str, DataFrame], merged: bool = False) -> None:
        """Write the changes of a batch, or with ``merged`` the contents up to it; they count from the end of this call."""
        folder = f"epoch={epoch}/{uuid.uuid4().hex}"
        for name, rows in parts.items():
            rows.select(*self.schemas[name].fieldNames()).write.mode("errorifexists").parquet(f"{self.root}/{folder}/{name}")
        marker = self.spark.createDataFrame([(epoch, merged, folder)], "epoch long, merged boolean, folder string")
        marker.coalesce(1).write.mode("errorifexists").parquet(f"{self.root}/markers/{uuid.uuid4().hex}")

    def read(self, part: str) -> DataFrame:
        paths = [f"{self.root}/{folder}/{part}" for folder in self.completed()]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[part])
        return self.spark.read.schema(self.schemas[part]).parquet(*paths)


class LatestRowSink:
    """``foreachBatch`` sink keeping the newest row per key (highest ``version``).

    Rows may arrive in any order and any batch size: a row with a lower version
    never replaces a higher one, and exact copies change nothing.
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], schema: T.StructType,
                 version: str = "version", merge_after: int = MERGE_AFTER):
        self.changes = ChangeFolders(spark, path, {"rows": schema})
        self.key, self.version, self.merge_after = list(key), version, merge_after

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.changes.has(epoch):
            return
        self.changes.add(epoch, {"rows": latest_by_key(batch, self.key, self.version)})
        if len(self.changes.completed()) > self.merge_after:
            self.changes.add(epoch, {"rows": self.result()}, merged=True)

    def result(self) -> DataFrame:
        return latest_by_key(self.changes.read("rows"), self.key, self.version)


class RetractingAggregateSink:
    """``foreachBatch`` sink maintaining an aggregate over the newest row per key.

    Each key's current row contributes to one group of the aggregate. When a
    newer version of a key arrives, its old contribution is withdrawn and the
    new one added, so the aggregate always equals the batch aggregation over
    current rows. Groups left without contributing rows disappear.

    ``contribute(rows)`` maps current rows to ``group_key + measures + [count]``
    columns, one row per contributing input row (rows it filters out
    contribute nothing).
    """

    def __init__(self, spark: SparkSession, path: str, key: Sequence[str], row_schema: T.StructType,
                 contribute: Callable[[DataFrame], DataFrame], group_key: Sequence[str],
                 result_schema: T.StructType, count_col: str, version: str = "version", merge_after: int = MERGE_AFTER):
        self.changes = ChangeFolders(spark, path, {"rows": row_schema, "sums": result_schema})
        self.key, self.version, self.merge_after = list(key), version, merge_after
        self.contribute, self.group_key, self.count_col = contribute, list(group_key), count_col
        self.measures = [f for f in result_schema.fields if f.name not in self.group_key]

    def _summed(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.group_key).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name) for f in self.measures])

    def _signed(self, rows: DataFrame, sign: int) -> DataFrame:
        return self.contribute(rows).select(*self.group_key, *[(F.col(f.name) * sign).cast(f.dataType).alias(f.name) for f in self.measures])

    def __call__(self, batch: DataFrame, epoch: int) -> None:
        if self.changes.has(epoch):
            return
        # The batch is used several times; keep it rather than re-reading its files.
        incoming = latest_by_key(batch, self.key, self.version).persist()
        try:
            same_key = [F.col(f"i.{k}").eqNullSafe(F.col(f"b.{k}")) for k in self.key]
            known = latest_by_key(self.changes.read("rows").alias("b").join(incoming.alias("i"), same_key, "left_semi"), self.key, self.version)
            both = incoming.alias("i").join(known.alias("b"), same_key, "left")
            newer = both.where(F.col(f"b.{self.version}").isNull() | (F.col(f"i.{self.version}") > F.col(f"b.{self.version}")))
            new, old = newer.select("i.*"), newer.where(F.col(f"b.{self.version}").isNotNull()).select("b.*")
            self.changes.add(epoch, {"rows": new, "sums": self._summed(self._signed(new, 1).unionByName(self._signed(old, -1)))})
        finally:
            incoming.unpersist()
        if len(self.changes.completed()) > self.merge_after:
            rows = latest_by_key(self.changes.read("rows"), self.key, self.version)
            self.changes.add(epoch, {"rows": rows, "sums": self.result()}, merged=True)

    def result(self) -> DataFrame:
        return self._summed(self.changes.read("sums")).where(F.col(self.count_col) != 0)
