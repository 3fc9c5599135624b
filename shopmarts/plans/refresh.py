"""Publishing marts under names that always show one complete state.

A published name is a view. Every refresh writes a table of its own, in a fresh folder, and then lets
the view show that table, in one step of the catalog. Until then readers see the previous state, also
when a refresh stops half way; queries that have begun keep reading the files they began with. A
refresh of single partitions declares a table that has the new folders for these and shares all
others with the state before. Nothing is deleted here: tables and folders that are no longer shown
are left to the storage's retention policy.
"""

from __future__ import annotations

import urllib.parse
import uuid
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.operators.versions import latest_by_key


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_table(spark: SparkSession, name: str, schema: T.StructType, location: str,
                 partition_by: Sequence[str] = (), properties: Mapping[str, str] | None = None) -> None:
    """Create a Parquet table from a declared schema if it does not exist yet."""
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    notes = f" TBLPROPERTIES ({', '.join(f"'{k}' = '{v}'" for k, v in properties.items())})" if properties else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({_ddl(schema)}) USING parquet{parts} LOCATION '{location}'{notes}")


def _described(spark: SparkSession, name: str) -> dict[str, str]:
    return {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}


def shown_table(spark: SparkSession, name: str) -> str | None:
    """The table behind a published name, the name itself for a plain table, None if there is neither."""
    if not spark.catalog.tableExists(name):
        return None
    about = _described(spark, name)
    return about["View Text"].rsplit(" FROM ", 1)[1] if about["Type"] == "VIEW" else name


def show_table(spark: SparkSession, name: str, table: str, schema: T.StructType) -> None:
    """Let the published ``name`` show ``table`` from now on, with the columns of ``schema`` in their order.

    A plain table that has the name is kept under another one first.
    """
    query = f"SELECT {', '.join(f'`{f.name}`' for f in schema.fields)} FROM {table}"
    exists = spark.catalog.tableExists(name)
    if exists and _described(spark, name)["Type"] == "VIEW":
        spark.sql(f"ALTER VIEW {name} AS {query}")  # changes the entry in place; CREATE OR REPLACE drops it first
        return
    if exists:
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_{uuid.uuid4().hex}")
    spark.sql(f"CREATE VIEW {name} AS {query}")


def properties(spark: SparkSession, name: str) -> dict[str, str]:
    """What was noted with the state that a published name shows; nothing if it shows none."""
    table = shown_table(spark, name)
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()} if table else {}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the declared columns by name, in order, cast to their declared types.

    A NULL in a required column fails the job, and so does a value that does
    not fit its type (casts are checked under ANSI mode).
    """
    cols = []
    for f in schema.fields:
        c = F.col(f.name).cast(f.dataType)
        if not f.nullable:
            c = F.when(c.isNull(), F.raise_error(F.lit(f"NULL in required column {f.name}"))).otherwise(c)
        cols.append(c.alias(f.name))
    return df.select(*cols)


def truncate_table(spark: SparkSession, name: str, root: str) -> None:
    """Let the name show an empty table with the same columns, if it exists; the files before stay."""
    if spark.catalog.tableExists(name):
        schema, table = spark.table(name).schema, f"{name}_{uuid.uuid4().hex}"
        create_table(spark, table, schema, f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}")
        show_table(spark, name, table, schema)


def insert_select(df: DataFrame, name: str, schema: T.StructType, batch: str | None = None) -> None:
    """Append a result to a table with the declared schema, matched to its columns by name.

    The stored table can't tell which columns are required (all of its columns are nullable), so the
    declaration does; a NULL there fails the insert. With ``batch``, for tables partitioned by a column
    of that name, the rows take the place of those inserted as this batch before, so that an insert can
    be repeated.
    """
    spark, rows = df.sparkSession, conform(df, schema)
    table = shown_table(spark, name)
    columns = [c for c in spark.table(table).columns if batch is None or c != "batch"]
    if batch is None:
        rows.select(columns).write.insertInto(table)
    else:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION (batch = :batch) SELECT * FROM {{rows}}",
                  args={"batch": batch}, rows=rows.select(columns))


def keyed_rows(df: DataFrame, key: Sequence[str], order_by: str | Sequence[str]) -> DataFrame:
    """Leave one row per unique key: the highest ``order_by``, ties broken by content."""
    plain = [f.name for f in df.schema if not isinstance(f.dataType, T.MapType)]
    return latest_by_key(df, key, order_by, tiebreak=[c for c in plain if c not in key])


def keyed_write(df: DataFrame, path: str, key: Sequence[str], order_by: str | Sequence[str],
                schema: T.StructType | None = None) -> None:
    """Write one row per unique key (highest ``order_by``) to a new Parquet folder."""
    rows = keyed_rows(df, key, order_by)
    (conform(rows, schema) if schema is not None else rows).write.mode("errorifexists").parquet(path)


def _write(rows: DataFrame, location: str, partition_by: Sequence[str], sort_by: Sequence[str]) -> None:
    """Write to a new folder.

    Rows of a partition are brought together, so that it has few files; adaptive execution splits one
    that is too much for a task. NULL and empty text share a partition. Making them equal before the
    rows are moved saves Spark from copying every sorted row to do so.
    """
    texts = [f.name for f in rows.schema.fields if f.name in partition_by and isinstance(f.dataType, T.StringType)]
    rows = rows.withColumns({n: F.coalesce(n, F.lit("")) for n in texts}) if texts else rows
    if partition_by:
        rows = rows.hint("rebalance", *partition_by)
    if sort_by or partition_by:
        rows = rows.sortWithinPartitions(*partition_by, *sort_by)
    rows.write.mode("errorifexists").partitionBy(*partition_by).parquet(location)


def full_refresh(spark: SparkSession, df: DataFrame, name: str, schema: T.StructType, root: str,
                 partition_by: Sequence[str] = (), sort_by: Sequence[str] = (),
                 key: Sequence[str] = (), order_by: str | Sequence[str] = (),
                 notes: Mapping[str, str] | None = None) -> str:
    """Replace the whole contents of the published ``name`` with ``df``; returns the new folder.

    With ``key``, rows are first reduced to one per key (highest ``order_by``);
    otherwise ``df`` must already hold one row per key. Rows are conformed to
    ``schema`` and written to a new folder under ``root``, sorted within files by
    ``sort_by`` so Parquet statistics prune reads by key. ``notes`` are kept with
    the new state. Nothing changes for readers until the write has succeeded.
    """
    location, table = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}", f"{name}_{uuid.uuid4().hex}"
    if key:
        df = keyed_rows(df, key, order_by)
    _write(conform(df, schema), location, partition_by, sort_by)
    create_table(spark, table, schema, location, partition_by, notes)
    if partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    show_table(spark, name, table, schema)
    return location


def partition_folders(spark: SparkSession, table: str, column: str) -> dict[str, str]:
    """The folder of each value of a table's only partition column, as its files tell."""
    folders = {urllib.parse.unquote(f.rsplit("/", 1)[0]) for f in spark.table(table).inputFiles()}
    return {urllib.parse.unquote(f.rsplit(f"/{column}=", 1)[1]): f for f in folders}


def replace_partitions(df: DataFrame, name: str, schema: T.StructType, root: str, column: str, values: Iterable[str],
                       sort_by: Sequence[str] = (), notes: Mapping[str, str] | None = None) -> None:
    """Replace the partitions ``values`` of a published name with ``df``, which holds all of their new rows.

    Only these are written. The state is published by ``full_refresh`` with ``column`` as its only
    partition column. Values without rows disappear, and new ones may come.
    """
    spark, values = df.sparkSession, set(values)
    location, table = f"{root.rstrip('/')}/{name}/{uuid.uuid4().hex}", f"{name}_{uuid.uuid4().hex}"
    folders = {v: f for v, f in partition_folders(spark, shown_table(spark, name), column).items() if v not in values}
    if values:
        _write(conform(df, schema), location, [column], sort_by)
    create_table(spark, table, schema, location, [column], notes)
    if values:
        spark.sql(f"MSCK REPAIR TABLE {table}")
    if folders:
        spark.sql(f"ALTER TABLE {table} ADD " + " ".join(f"PARTITION ({column} = '{v}') LOCATION '{f}'" for v, f in folders.items()))
    show_table(spark, name, table, schema)
