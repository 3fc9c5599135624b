"""Item-ledger operators: one row per shipment or return of a current order line.

Plan shape at scale: lines and movements are resolved to their current
versions and joined on ``(project, order_item_id)``; the window that resolves
line versions already hash-partitions the lines on that key, so the movement
join shuffles only the (narrow) movements. Revenue is prorated per row with
exact cent arithmetic, then the rows are shuffled once by order to attach the
order attributes, and the calendar labels are added last by broadcast joins.
A line with very many movements, or an order with very many lines, is spread
over several tasks in both joins.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts import rulesets as R
from shopmarts.functions import money
from shopmarts.functions.dates import local_date
from shopmarts.operators import skew
from shopmarts.operators.calendar import with_date_parts
from shopmarts.operators.versions import latest_by_key
from shopmarts.sources.schemas import MONEY, PRICE, VERSIONED_KEYS

SHIPMENT, RETURN, NO_MOVEMENT, OTHER = "shipment", "rma", "w/o shipment", "other"
SHIPMENT_TYPE_CODE, RETURN_TYPE_CODE = 0, 1

MOVEMENT_COLUMNS = ["project", "order_item_id", "shipment_item_id", "type", "qty", "created_at"]

ORDER_ATTRIBUTES = [
    "city", "complete_date", "country_id", "coupon_code", "customer_group", "customer_id",
    "ext_type", "last_order_id", "partner_id", "payment_method", "region", "rule_ids",
    "shipping_description", "shipping_method", "shipping_type", "staff_id", "status", "store_id",
    "tags_customer", "tags_order", "utm_campaign", "utm_content", "utm_medium", "utm_source",
    "utm_term",
]

# The published key of the ledger.
LEDGER_KEY = ["project", "store_name", "status", "last_order_id", "order_item_id", "shipment_item_id"]


def _ledger_schema() -> T.StructType:
    S, D, I = T.StringType(), T.DateType(), T.IntegerType()
    req, opt = False, True
    labels = ["week_from_to", "yearweek", "yearmonth", "yearquarter", "month_year", "year"]
    fields = [
        ("project", S, req), ("order_item_id", S, req), ("shipment_item_id", S, req),
        ("attribute_set", S, opt), ("business_group", S, opt), ("is_gift", S, req),
        ("item_rule_ids", S, opt), ("manufacturer", S, req), ("name", S, req), ("order_id", S, req),
        ("parent_group_product_sku", S, opt), ("price", PRICE, req), ("product_id", S, req),
        ("qty_returned", I, req), ("qty_shipped", I, req), ("retail_price", MONEY, req),
        ("related_order_increment_id", S, req), ("sku", S, req), ("special_price", MONEY, req),
        ("shipment_type", S, req), ("qty", I, req), ("shipped_qty", I, req), ("cost", MONEY, req),
        ("row_total", MONEY, req), ("row_total_with_discount", MONEY, req),
        ("order_created_at", D, req), ("shipment_created_at", D, opt),
        *[(f"order_{l}", S, req) for l in labels],
        *[(f"shipment_{l}", S, opt) for l in labels],
        ("city", S, opt), ("complete_date", S, opt), ("country_id", S, opt), ("coupon_code", S, opt),
        ("customer_group", S, opt), ("customer_id", S, req), ("ext_type", S, req),
        ("last_order_id", S, req), ("partner_id", S, opt), ("payment_method", S, opt),
        ("region", S, opt), ("rule_ids", S, opt), ("shipping_description", S, opt),
        ("shipping_method", S, opt), ("shipping_type", S, opt), ("staff_id", S, opt),
        ("status", S, req), ("store_id", S, opt), ("tags_customer", S, opt), ("tags_order", S, opt),
        ("utm_campaign", S, opt), ("utm_content", S, opt), ("utm_medium", S, opt),
        ("utm_source", S, opt), ("utm_term", S, opt),
        ("grand_total", MONEY, req), ("total_cost", MONEY, req), ("margin_rub", MONEY, req),
        ("real_cost", MONEY, req), ("fifo_cost", MONEY, req), ("invoice_method", S, opt),
        ("store_name", S, req), ("delivery_date", D, opt),
        *[(f"delivery_{l}", S, opt) for l in labels],
        ("updated_at", D, req),
    ]
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


LEDGER_SCHEMA = _ledger_schema()


def current_order_lines(order_lines: DataFrame) -> DataFrame:
    """Current version of each line, kept only when that version is the current edition."""
    return latest_by_key(order_lines, VERSIONED_KEYS["order_lines"]).where(F.col("is_last_edition") == 1)


def movements(shipment_lines: DataFrame, return_lines: DataFrame) -> DataFrame:
    """Current regular shipments (type 0) stacked with all current returns (type 1).

    A shipment whose latest version has another type is dropped. A return's
    ``id`` becomes its movement id; shipment and return ids may coincide and
    stay apart by ``type``.
    """
    ships = (latest_by_key(shipment_lines, VERSIONED_KEYS["shipment_lines"])
             .where(F.col("type") == SHIPMENT_TYPE_CODE)
             .select(*MOVEMENT_COLUMNS))
    rets = (latest_by_key(return_lines, VERSIONED_KEYS["return_lines"])
            .select("project", "order_item_id", F.col("id").alias("shipment_item_id"),
                    F.lit(RETURN_TYPE_CODE).alias("type"), "qty", "created_at"))
    return ships.unionByName(rets)


@dataclass
class HotKeys:
    """Lines with very many movements (project, order_item_id) and orders with very many lines (project, order_id)."""

    lines: DataFrame | None = None
    orders: DataFrame | None = None


def find_hot_keys(order_lines: DataFrame, shipment_lines: DataFrame, return_lines: DataFrame, bound: int | None = None) -> HotKeys:
    """Hot keys of the ledger's two joins, counted in one job over the key columns of the change logs."""
    of = lambda log, kind, key: log.select(F.lit(kind).alias("kind"), "project", F.col(key).alias("id"))
    hot = skew.hot_keys(of(order_lines, "order", "order_id").unionByName(of(shipment_lines, "line", "order_item_id"))
                        .unionByName(of(return_lines, "line", "order_item_id")), bound)
    kinds = {r["kind"] for r in hot.select("kind").collect()} if hot is not None else ()
    of_kind = lambda kind, key: hot.where(F.col("kind") == kind).select("project", F.col("id").alias(key), "slices") if kind in kinds else None
    return HotKeys(of_kind("line", "order_item_id"), of_kind("order", "order_id"))


def expand_lines(lines: DataFrame, moves: DataFrame, offset_hours: int = R.LEDGER_OFFSET_HOURS,
                 hot: DataFrame | None = None) -> DataFrame:
    """Join lines to their movements (one row per movement, or one row without any).

    Adds the movement id as text (empty when absent or 0), the row kind, the
    movement quantity, signed quantity and signed unit cost, and the business
    days of the order and of the movement. Movements of ``hot`` lines are dealt to slices.
    """
    columns, same_slice = [c for c in lines.columns if c != "cost"], F.lit(True)
    if hot is not None:
        moves = skew.sliced(moves, hot, F.struct("shipment_item_id", "type"))
        # A line goes only where it has movements, as it would seem to have none elsewhere.
        filled = moves.join(F.broadcast(hot), ["project", "order_item_id"], "left_semi").select("project", "order_item_id", skew.SLICE).distinct()
        lines, same_slice = skew.in_slices(lines, filled), F.col(skew.SLICE) == F.col("__m_slice")
    m = moves.select(F.col("project").alias("__m_project"), F.col("order_item_id").alias("__m_item"),
                     F.col("shipment_item_id").alias("__m_id"), F.col("type").alias("__m_type"),
                     F.col("qty").alias("__m_qty"), F.col("created_at").alias("__m_created"),
                     F.lit(True).alias("__m_matched"), *([F.col(skew.SLICE).alias("__m_slice")] if hot is not None else []))
    joined = lines.join(m, (F.col("project") == F.col("__m_project"))
                        & (F.col("order_item_id") == F.col("__m_item")) & same_slice, "left")
    matched = F.col("__m_matched").isNotNull()
    kind = (F.when(~matched, F.lit(NO_MOVEMENT))
            .when(F.col("__m_type") == SHIPMENT_TYPE_CODE, F.lit(SHIPMENT))
            .when(F.col("__m_type") == RETURN_TYPE_CODE, F.lit(RETURN))
            .otherwise(F.lit(OTHER)))
    sign = F.when(kind == SHIPMENT, 1).when(kind == RETURN, -1).otherwise(0)
    move_id = F.when(~matched | (F.col("__m_id") == 0), F.lit("")).otherwise(F.col("__m_id").cast("string"))
    # One projection: every derived column is computed from the joined row directly.
    return joined.select(
        *columns,
        kind.alias("shipment_type"),
        move_id.alias("shipment_item_id"),
        F.col("__m_qty").alias("movement_qty"),
        F.when(~matched, F.col("qty_ordered")).otherwise(F.col("__m_qty")).alias("qty"),
        F.when(~matched, F.lit(0)).otherwise(F.col("__m_qty") * sign).alias("shipped_qty"),
        F.col("cost").alias("unit_cost"),
        F.when(kind == RETURN, -F.col("cost")).otherwise(F.col("cost")).cast(MONEY).alias("cost"),
        local_date("created_at", offset_hours).alias("order_created_at"),
        F.when(matched, local_date("__m_created", offset_hours)).alias("shipment_created_at"))


def prorate(expanded: DataFrame) -> DataFrame:
    """Allocate gross and discounted line value, cost and margin to each row.

    ``S``, ``R`` are the line's shipped and returned quantities, ``m`` the
    movement quantity. Shipments take ``m / S`` of the line value, returns
    ``-m / R`` of the returned amount gross and ``-m / S`` discounted; a line
    without movement keeps its value (discounted value 0 when nothing shipped).
    Values truncate toward zero to cents per row.
    """
    kind, m = F.col("shipment_type"), F.col("movement_qty")
    s, r = F.col("qty_shipped"), F.col("qty_returned")
    zero = money.money("0.00")
    row_total = (F.when((kind == SHIPMENT) & (s == 0), zero)
                 .when((kind == RETURN) & (r == 0), zero)
                 .when(kind == SHIPMENT, money.allocate(F.col("row_total"), m, s))
                 .when(kind == RETURN, money.allocate(F.col("returned_amount"), -m, r))
                 .otherwise(F.col("row_total")))
    discounted = (F.when(s == 0, zero)
                  .when(kind == SHIPMENT, money.allocate(F.col("row_total_with_discount"), m, s))
                  .when(kind == RETURN, money.allocate(F.col("returned_amount"), -m, s))
                  .otherwise(F.col("row_total_with_discount")))
    total_cost = (F.col("cost") * F.col("qty")).cast(MONEY)
    no_margin = ((kind == SHIPMENT) & (s == 0)) | ((kind == RETURN) & (r == 0))
    discounted = discounted.cast(MONEY)
    return expanded.withColumns({
        "row_total": row_total.cast(MONEY),
        "row_total_with_discount": discounted,
        "grand_total": discounted,
        "total_cost": total_cost,
        "margin_rub": F.when(no_margin, zero).otherwise(discounted - total_cost).cast(MONEY),
    })


def keep_one_per_ledger_key(rows: DataFrame) -> DataFrame:
    """Leave one row per published key (project, store, status, order, line, movement id).

    Store, status and order are the line's order attributes, so rows can only
    collide within one line: the key is resolved on ``(project, order_item_id,
    shipment_item_id)``, which the line-movement join has already partitioned,
    so no extra shuffle of the wide rows is needed. The later movement day
    wins, then a return, then the smaller values of the remaining columns.
    """
    w = Window.partitionBy("project", "order_item_id", "shipment_item_id").orderBy(
        F.col("shipment_created_at").desc_nulls_last(),
        (F.col("shipment_type") == RETURN).desc(),
        F.col("shipment_type"), F.col("qty"), F.col("shipped_qty"), F.col("cost"),
        F.col("row_total"), F.col("row_total_with_discount"))
    return rows.withColumn("__key_rank", F.row_number().over(w)).where("__key_rank = 1").drop("__key_rank")


def attach_order(items: DataFrame, orders: DataFrame, hot: DataFrame | None = None) -> DataFrame:
    """Inner join to the current order on project and order id, adding its attributes.

    Lines whose order is missing are dropped. Adds the cost and margin
    columns, the invoice method and the trimmed store name. Lines of ``hot`` orders are dealt to slices.
    """
    o = orders.select(F.col("project").alias("__o_project"), F.col("entity_id").alias("__o_id"),
                      *ORDER_ATTRIBUTES,
                      F.trim(F.col("store_name")).alias("__o_store"), "delivery_date")
    same_order = (F.col("project") == F.col("__o_project")) & (F.col("order_id") == F.col("__o_id"))
    if hot is not None:
        items = skew.sliced(items, hot, F.struct("order_item_id", "shipment_item_id"))
        slices = skew.all_slices(hot).select(F.col("project").alias("__o_project"), F.col("order_id").alias("__o_id"), skew.SLICE)
        o = skew.in_slices(o, slices).withColumnRenamed(skew.SLICE, "__o_slice")
        same_order &= F.col(skew.SLICE) == F.col("__o_slice")
    joined = items.join(o, same_order, "inner")
    return joined.withColumns({
        "real_cost": F.col("total_cost"),
        "fifo_cost": F.col("total_cost"),
        "invoice_method": F.col("payment_method"),
        "store_name": F.col("__o_store"),
    }).drop("__o_project", "__o_id", "__o_store", "__o_slice", skew.SLICE)


def ledger_rows(lines: DataFrame, moves: DataFrame, orders: DataFrame, calendar: DataFrame,
                as_of: dt.date, one_per_key: bool = False,
                offset_hours: int = R.LEDGER_OFFSET_HOURS, hot: HotKeys = HotKeys()) -> DataFrame:
    """The item ledger in its 79 published columns.

    ``lines``, ``moves`` and ``orders`` are current versions
    (``current_order_lines``, ``movements``, current orders). With
    ``one_per_key`` the rows are reduced to one per published key, as the
    refreshed table holds them. ``hot`` names the keys to spread.
    """
    items = prorate(expand_lines(lines, moves, offset_hours, hot.lines))
    if one_per_key:
        items = keep_one_per_ledger_key(items)
    items = attach_order(items, orders, hot.orders)
    items = with_date_parts(items, calendar, {"order_created_at": "order_", "shipment_created_at": "shipment_", "delivery_date": "delivery_"})
    items = items.withColumn("updated_at", F.lit(as_of))
    return items.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])
