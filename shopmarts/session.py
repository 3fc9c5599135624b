"""Spark session settings and the shared work folder used by jobs.

Jobs that materialise intermediate tables or keep streaming state write under the folder named by ``spark.checkpoint.dir``; on a cluster
that must be shared storage visible to every executor. Only a local session
without that setting gets a fresh private folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"

# Session setting naming the folder of published tables; without it they stand in the warehouse.
PUBLISH_CONF = "shopmarts.publishDir"

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int = 8, app: str = "shopmarts",
                  checkpoint_dir: str | None = None, extra: dict | None = None) -> SparkSession:
    """A session with the settings the jobs are tuned for (adaptive execution on, UI off).

    ``master=None`` leaves the master to ``spark-submit`` or the environment.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    if checkpoint_dir:
        conf[CHECKPOINT_CONF] = checkpoint_dir
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared work folder (``spark.checkpoint.dir``).

    When unset, a local session gets a new private folder and the setting is
    filled in; a cluster session must name shared storage itself.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder on storage shared by all executors")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shopmarts-work-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def publish_root(spark: SparkSession) -> str:
    """The folder that published tables are written under: lasting storage, unlike the work folder."""
    return (spark.conf.get(PUBLISH_CONF, None) or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/published").rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-used folder under the shared work folder for one run."""
    return f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"


def written(rows: DataFrame, purpose: str) -> DataFrame:
    """The rows, written once to a fresh work folder and read from there by everything that follows."""
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
