"""Streaming versions of the current-state jobs: results kept up to date by upsert.

Sources are read with ``readStream`` from a landing folder (or a glob) of
Parquet change-log files; rows may arrive in any order and any batch size,
and late rows of any age are accepted, because state is keyed by business
key and version, not by event time. Each stream checkpoints under its work
folder, so a restarted job resumes without losing or double-counting rows.

``start_*`` functions start a stream and return it with its sink; the
``(spark, data_dir)`` jobs run a stream over the whole extract to completion
and return the result table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from shopmarts import rulesets as R
from shopmarts.functions import money, text
from shopmarts.functions.dates import date_lit, local_date
from shopmarts.operators.costs import booking_month
from shopmarts.operators.ledger import RETURN_TYPE_CODE, SHIPMENT_TYPE_CODE
from shopmarts.plans.context import run_date
from shopmarts.session import new_work_dir
from shopmarts.sources import schemas as S
from shopmarts.sources.tables import table_path
from shopmarts.streaming.upsert import LatestRowSink, RetractingAggregateSink, exact_file_glob, path_exists

BATCH_BYTES = 16 << 30  # of source files in one micro-batch, so that a backlog is taken in portions


def _read_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None) -> DataFrame:
    limit = ("maxFilesPerTrigger", max_files) if max_files else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*limit).parquet(source)


def _start(stream: DataFrame, sink, work: str, available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(sink).option("checkpointLocation", f"{work}/checkpoint")
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def start_current_orders(spark: SparkSession, source: str, work: str, max_files: int | None = None, available_now: bool = True):
    """Keep the newest version of every order (key: project, entity_id)."""
    sink = LatestRowSink(spark, f"{work}/sink", S.VERSIONED_KEYS["shop_orders"], S.SHOP_ORDERS)
    return _start(_read_stream(spark, source, S.SHOP_ORDERS, max_files), sink, work, available_now), sink


def start_reported_spend(spark: SparkSession, source: str, work: str, max_files: int | None = None, available_now: bool = True):
    """Keep the latest reported spend per platform feed, store group and day."""
    sink = LatestRowSink(spark, f"{work}/sink", S.VERSIONED_KEYS["ad_spend"], S.AD_SPEND)
    return _start(_read_stream(spark, source, S.AD_SPEND, max_files), sink, work, available_now), sink


MOVEMENT_STATE = T.StructType([
    T.StructField("project", T.StringType()), T.StructField("kind", T.StringType()),
    T.StructField("movement_id", T.LongType()), T.StructField("order_item_id", T.LongType()),
    T.StructField("type", T.IntegerType()), T.StructField("qty", T.IntegerType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("version", T.LongType()),
])


def start_ledger_movements(spark: SparkSession, shipments_source: str, returns_source: str, work: str,
                           max_files: int | None = None,
                           available_now: bool = True):
    """Keep the newest version of every shipment and return line (one stream over both)."""
    ships = _read_stream(spark, shipments_source, S.SHIPMENT_LINES, max_files).select(
        "project", F.lit("shipment").alias("kind"), F.col("shipment_item_id").alias("movement_id"),
        "order_item_id", "type", "qty", "created_at", "version")
    rets = _read_stream(spark, returns_source, S.RETURN_LINES, max_files).select(
        "project", F.lit("return").alias("kind"), F.col("id").alias("movement_id"), "order_item_id",
        F.lit(RETURN_TYPE_CODE).alias("type"), "qty", "created_at", "version")
    sink = LatestRowSink(spark, f"{work}/sink", ["project", "kind", "movement_id"], MOVEMENT_STATE)
    return _start(ships.unionByName(rets), sink, work, available_now), sink


def current_movements(state: DataFrame) -> DataFrame:
    """Movements from the newest shipment and return versions: regular shipments and all returns."""
    return (state.where((F.col("kind") == "return") | (F.col("type") == SHIPMENT_TYPE_CODE))
            .select("project", "order_item_id", F.col("movement_id").alias("shipment_item_id"),
                    F.when(F.col("kind") == "return", F.lit(RETURN_TYPE_CODE)).otherwise(F.col("type"))
                    .cast("int").alias("type"), "qty", "created_at"))


ORDER_STATE_COLUMNS = ["project", "entity_id", "version", "store_name", "status", "created_at",
                       "shipment_created_at", "subtotal", "shipping_amount", "discount_amount",
                       "giftcard_amount", "utm_source", "utm_medium"]
ORDER_STATE = T.StructType([S.SHOP_ORDERS[c] for c in ORDER_STATE_COLUMNS])
DAILY_ORDERS = T.StructType([
    T.StructField("store_name", T.StringType()), T.StructField("date", T.DateType()),
    T.StructField("source_medium", T.StringType()), T.StructField("orders", T.LongType()),
    T.StructField("orders_shipped", T.LongType()), T.StructField("grand_total", T.DecimalType(28, 2)),
    T.StructField("grand_total_shipped", T.DecimalType(28, 2)),
])


def daily_order_contribution(rows: DataFrame, min_date: str = R.MIN_ORDER_DATE,
                             excluded_statuses=R.EXCLUDED_STATUSES) -> DataFrame:
    """What one current order adds to its daily group (the per-order form of ``daily_orders``)."""
    value = money.net_order_value(floor=True)
    shipped = F.col("shipment_created_at").isNotNull()
    return (rows.where((local_date("created_at") >= date_lit(min_date)) & ~F.col("status").isin(*excluded_statuses))
            .select(text.trimmed("store_name").alias("store_name"), local_date("created_at").alias("date"),
                    text.source_medium().alias("source_medium"), F.lit(1).cast("long").alias("orders"),
                    F.when(shipped, 1).otherwise(0).cast("long").alias("orders_shipped"),
                    value.cast("decimal(28,2)").alias("grand_total"),
                    F.when(shipped, value).otherwise(money.money("0.00")).cast("decimal(28,2)")
                    .alias("grand_total_shipped")))


def start_daily_orders(spark: SparkSession, source: str, work: str, max_files: int | None = None, available_now: bool = True):
    """Keep daily order counts and value current as order versions stream in."""
    sink = RetractingAggregateSink(
        spark, f"{work}/sink", S.VERSIONED_KEYS["shop_orders"], ORDER_STATE, daily_order_contribution,
        ["store_name", "date", "source_medium"], DAILY_ORDERS, count_col="orders")
    stream = _read_stream(spark, source, S.SHOP_ORDERS, max_files).select(*ORDER_STATE_COLUMNS)
    return _start(stream, sink, work, available_now), sink


COMMISSION_STATE = T.StructType([S.AFFILIATE_COMMISSIONS[c] for c in
                                 ["id", "store_name", "created_at", "updated_at", "final_commission", "version"]])
MONTHLY_COMMISSION = T.StructType([
    T.StructField("store_name", T.StringType()), T.StructField("yearmonth", T.StringType()),
    T.StructField("commission", T.DecimalType(28, 2)), T.StructField("commissions", T.LongType()),
])


def keep_run_date(spark: SparkSession, work: str, as_of: dt.date) -> None:
    """Store the run date beside a stream's state at its first start, and refuse another one later."""
    path = f"{work}/run_date"
    kept = spark.read.schema("as_of date").parquet(path).first() if path_exists(spark, path) else None
    if kept is None:
        spark.createDataFrame([(as_of,)], "as_of date").coalesce(1).write.mode("append").parquet(path)
    elif kept["as_of"] != as_of:
        raise ValueError(f"the state in {work} was built as of {kept['as_of']}, not {as_of}: keep that date or use a new folder")


def start_monthly_commission(spark: SparkSession, source: str, work: str, as_of: dt.date, max_files: int | None = None,
                             available_now: bool = True):
    """Keep monthly commission per store group current; ``as_of`` is fixed for as long as the state lives."""
    keep_run_date(spark, work, as_of)

    def contribute(rows: DataFrame) -> DataFrame:
        return rows.select("store_name", booking_month(as_of).alias("yearmonth"),
                           F.col("final_commission").cast("decimal(28,2)").alias("commission"),
                           F.lit(1).cast("long").alias("commissions"))

    sink = RetractingAggregateSink(
        spark, f"{work}/sink", S.VERSIONED_KEYS["affiliate_commissions"], COMMISSION_STATE, contribute,
        ["store_name", "yearmonth"], MONTHLY_COMMISSION, count_col="commissions")
    stream = _read_stream(spark, source, S.AFFILIATE_COMMISSIONS, max_files).select(
        *COMMISSION_STATE.fieldNames())
    return _start(stream, sink, work, available_now), sink


def _source(data_dir: str, table: str) -> str:
    return exact_file_glob(table_path(data_dir, table))


def stream_current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order versions maintained from the stream of order versions."""
    query, sink = start_current_orders(spark, _source(data_dir, "shop_orders"), new_work_dir(spark, "stream_current_orders"))
    query.awaitTermination()
    return sink.result()


def stream_reported_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported spend maintained from the stream of loads and restatements."""
    query, sink = start_reported_spend(spark, _source(data_dir, "ad_spend"), new_work_dir(spark, "stream_reported_spend"))
    query.awaitTermination()
    return sink.result().select("feed", "store_name", "date", "clicks", "cost")


def stream_ledger_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current shipments and returns maintained from their change streams."""
    query, sink = start_ledger_movements(spark, _source(data_dir, "shipment_lines"),
                                         _source(data_dir, "return_lines"),
                                         new_work_dir(spark, "stream_ledger_movements"))
    query.awaitTermination()
    return current_movements(sink.result())


def stream_daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily order counts and value maintained as order versions stream in."""
    query, sink = start_daily_orders(spark, _source(data_dir, "shop_orders"), new_work_dir(spark, "stream_daily_orders"))
    query.awaitTermination()
    return sink.result()


def stream_monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly commission per store group maintained as commission versions stream in."""
    query, sink = start_monthly_commission(spark, _source(data_dir, "affiliate_commissions"),
                                           new_work_dir(spark, "stream_monthly_commission"), run_date(spark))
    query.awaitTermination()
    return sink.result().select("store_name", "yearmonth", "commission")


# The batch job whose result each stream equals once the whole table has arrived.
BATCH_EQUIVALENT = {
    "stream_current_orders": "current_orders",
    "stream_daily_orders": "daily_orders",
    "stream_ledger_movements": "movements",
    "stream_reported_spend": "reported_spend",
    "stream_monthly_commission": "monthly_commission",
}
