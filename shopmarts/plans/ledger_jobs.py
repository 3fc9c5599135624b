"""Ready-to-run item-ledger jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators import ledger as L
from shopmarts.plans import marts, refresh
from shopmarts.plans.context import run_date, ledger_inputs, sources
from shopmarts.session import publish_root

LEDGER_TABLE = "item_ledger"
LEDGER_SOURCES = ("order_lines", "shipment_lines", "return_lines", "shop_orders")  # its change logs


def current_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current order lines of the current edition: the line input of the ledger."""
    return L.current_order_lines(sources(spark, data_dir)["order_lines"])


def movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current regular shipments stacked with all current returns."""
    src = sources(spark, data_dir)
    return L.movements(src["shipment_lines"], src["return_lines"])


def _expanded(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = ledger_inputs(sources(spark, data_dir))
    return L.prorate(L.expand_lines(inputs.lines(), inputs.movements()))


def expanded_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines joined to their movements with kind, quantities, signed unit cost and business days."""
    return _expanded(spark, data_dir).select(
        "project", "order_item_id", "shipment_item_id", "shipment_type", "qty", "shipped_qty", "cost",
        "order_created_at", "shipment_created_at")


def line_revenue_proration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line value, cost and margin allocated to each shipment and return."""
    return _expanded(spark, data_dir).select(
        "project", "order_item_id", "shipment_item_id", "shipment_type", "row_total",
        "row_total_with_discount", "grand_total", "total_cost", "margin_rub")


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines the ledger drops because no version of their order is present."""
    src = sources(spark, data_dir)
    known = src["shop_orders"].select(F.col("project").alias("__o_project"),
                                      F.col("entity_id").alias("__o_id")).distinct()
    lines = L.current_order_lines(src["order_lines"])
    return (lines.join(known, (F.col("project") == F.col("__o_project")) & (F.col("order_id") == F.col("__o_id")),
                       "left_anti")
            .select("project", "order_item_id", "order_id", "created_at"))


def partial_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines shipped only in part, with the quantity still open."""
    return (current_order_lines(spark, data_dir)
            .where((F.col("qty_shipped") > 0) & (F.col("qty_shipped") < F.col("qty_ordered")))
            .select("project", "order_item_id", "order_id", "sku", "qty_ordered", "qty_shipped",
                    (F.col("qty_ordered") - F.col("qty_shipped")).alias("open_qty")))


def item_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger row in the 79 published columns, before one-per-key reduction."""
    return marts.item_ledger(ledger_inputs(sources(spark, data_dir)), run_date(spark))


def published_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows a refresh publishes: one per ledger key, conformed to the declared schema."""
    rows = marts.item_ledger(ledger_inputs(sources(spark, data_dir)), run_date(spark), one_per_key=True)
    return refresh.conform(rows, L.LEDGER_SCHEMA)


def ledger_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledger keys held by two or more rows before the one-per-key reduction."""
    return (item_ledger(spark, data_dir)
            .groupBy(*L.LEDGER_KEY)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.array_join(F.array_sort(F.collect_set("shipment_type")), ",").alias("types"))
            .where(F.col("rows") >= 2))


def refresh_ledger(spark: SparkSession, data_dir: str, partition_by: tuple[str, ...] = (),
                   table: str = LEDGER_TABLE, validate: bool = True) -> DataFrame:
    """Rebuild the ledger and publish it as the keyed table ``item_ledger``; returns its contents.

    The new contents go to a fresh folder under the session's publishing
    root; readers see them only after the write succeeded. At large
    sizes pass ``partition_by=("order_yearmonth",)`` so BI reads prune by month.
    The ledger's change logs are checked first (NULL keys, two different rows with one
    key and version), and a failing check stops the refresh before anything is
    written; ``validate=False`` skips this.
    """
    if validate:
        from shopmarts.plans.quality import validate_sources

        validate_sources(spark, data_dir, LEDGER_SOURCES)
    rows = marts.item_ledger(ledger_inputs(sources(spark, data_dir)), run_date(spark), one_per_key=True)
    refresh.full_refresh(spark, rows, table, L.LEDGER_SCHEMA, publish_root(spark),
                         partition_by=partition_by, sort_by=["project", "store_name", "order_item_id"])
    return spark.table(table)
