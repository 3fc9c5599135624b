"""Scanning the shop's source tables.

Sources are Parquet files or catalog tables. Reads apply the declared schema,
so every job sees the declared types without a schema-inference pass, and
Spark prunes columns and pushes filters into the Parquet scan. A file whose
column has an incompatible type fails the read; a column missing from a file
reads as NULL, which the source validation job reports for key columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.sources.schemas import SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` under a folder of ``<name>.parquet`` files or folders."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def scan(spark: SparkSession, name_or_path: str, schema=None) -> DataFrame:
    """Read a catalog table by name, or Parquet data at a path with an optional schema."""
    if "/" not in name_or_path and spark.catalog.tableExists(name_or_path):
        return spark.table(name_or_path)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(name_or_path)


class Sources:
    """The shop's source tables under one folder, read lazily with their declared schemas.

    ``Sources(spark, "/data/shop")["shop_orders"]`` reads ``/data/shop/shop_orders.parquet``.
    Each table is scanned once per ``Sources`` object, so a plan that uses a
    table twice shares one scan node and Spark can reuse its exchanges.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = scan(self.spark, table_path(self.data_dir, name), SCHEMAS.get(name))
        return self._frames[name]


class CatalogSources(Sources):
    """The shop's source tables as catalog tables of one database, cast to their declared schemas.

    ``CatalogSources(spark, "shop")["shop_orders"]`` reads ``shop.shop_orders``.
    Usable wherever ``Sources`` is, e.g. ``marketing_inputs(CatalogSources(spark, "shop"))``.
    """

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark, database)
        self.database = database

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            df = self.spark.table(f"{self.database}.{name}")
            schema = SCHEMAS.get(name)
            if schema is not None:
                df = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
            self._frames[name] = df
        return self._frames[name]
