"""Marketing operators: current orders, daily order facts, traffic facts, channels.

Each function maps DataFrames to a DataFrame and adds no actions; the marts in
``shopmarts.plans`` compose them into one lazy plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions import money, rules, text
from shopmarts.functions.dates import date_lit, local_date
from shopmarts.operators.lookups import broadcast_if_small
from shopmarts.operators.versions import latest_by_key
from shopmarts.sources.schemas import VERSIONED_KEYS

ORDER_MEASURES = ["orders", "orders_shipped", "grand_total", "grand_total_shipped"]
TRAFFIC_MEASURES = ["sessions", "users", "new_users", "pageviews", "session_duration"]
FACT_COLUMNS = ["store_name", "date", "source_medium", *ORDER_MEASURES, *TRAFFIC_MEASURES,
                "short_store_name"]


def current_orders(shop_orders: DataFrame) -> DataFrame:
    """Current version of every order (highest version per project and order id)."""
    return latest_by_key(shop_orders, VERSIONED_KEYS["shop_orders"])


def current_traffic(traffic_daily: DataFrame) -> DataFrame:
    """Current traffic per store group, day and source/medium after restatements."""
    return latest_by_key(traffic_daily, VERSIONED_KEYS["traffic_daily"])


def daily_orders(orders: DataFrame, min_date: str = R.MIN_ORDER_DATE,
                 excluded_statuses: Sequence[str] = R.EXCLUDED_STATUSES) -> DataFrame:
    """Orders, shipped orders and floored order value per trimmed store, day and source/medium.

    ``orders`` must already be the current versions: status and date filters
    only hold for the current row. Shipped means a shipment time exists; the
    shipped value is booked on the order day.
    """
    value = money.net_order_value(floor=True)
    shipped = F.col("shipment_created_at").isNotNull()
    return (
        orders
        .where((local_date("created_at") >= date_lit(min_date))
               & ~F.col("status").isin(*excluded_statuses))
        .groupBy(text.trimmed("store_name").alias("store_name"),
                 local_date("created_at").alias("date"),
                 text.source_medium().alias("source_medium"))
        .agg(F.count(F.lit(1)).alias("orders"),
             F.sum(F.when(shipped, F.lit(1)).otherwise(F.lit(0))).cast("long").alias("orders_shipped"),
             F.sum(value).alias("grand_total"),
             F.sum(F.when(shipped, value).otherwise(money.money("0.00"))).alias("grand_total_shipped"))
    )


def with_store_group(df: DataFrame, store_groups: DataFrame, name_col, out: str = "short_store_name") -> DataFrame:
    """Add the store group of a raw store name (NULL when the name has no group)."""
    dim = store_groups.select(F.col("store_name").alias("__sg_name"), F.col("store_group_nm").alias(out))
    key = F.col(name_col) if isinstance(name_col, str) else name_col
    return df.join(broadcast_if_small(dim), key == F.col("__sg_name"), "left").drop("__sg_name")


def order_fact_rows(daily: DataFrame, store_groups: DataFrame) -> DataFrame:
    """Daily order rows with their store group and zero traffic measures."""
    zero = F.lit(0).cast("long")
    return with_store_group(daily, store_groups, "store_name").select(
        "store_name", "date", "source_medium", *ORDER_MEASURES,
        *[zero.alias(m) for m in TRAFFIC_MEASURES], "short_store_name")


def session_fact_rows(traffic: DataFrame) -> DataFrame:
    """Current traffic rows with no raw store, the group as ``short_store_name`` and zero order measures."""
    return traffic.select(
        F.lit(None).cast("string").alias("store_name"), "date", "source_medium",
        F.lit(0).cast("long").alias("orders"), F.lit(0).cast("long").alias("orders_shipped"),
        money.money("0.00").cast("decimal(28,2)").alias("grand_total"),
        money.money("0.00").cast("decimal(28,2)").alias("grand_total_shipped"),
        *TRAFFIC_MEASURES, F.col("store_name").alias("short_store_name"))


def stack_facts(order_rows: DataFrame, session_rows: DataFrame) -> DataFrame:
    """Bag union of order rows and session rows; rows are never merged."""
    return order_rows.select(*FACT_COLUMNS).unionByName(session_rows.select(*FACT_COLUMNS))


def classify_channel(df: DataFrame, key: str = "source_medium", out: str = "source",
                     channel_rules=None, default: str = R.FALLBACK_LABEL) -> DataFrame:
    """Assign a channel by the first matching ``LIKE`` rule on ``key``."""
    channel_rules = R.TRAFFIC_CHANNEL_RULES if channel_rules is None else channel_rules
    return df.withColumn(out, rules.first_match(key, channel_rules, default))


def traffic_channel(key="source_medium", channel_rules=None, default: str = R.FALLBACK_LABEL):
    """The traffic channel expression on a ``source / medium`` column."""
    channel_rules = R.TRAFFIC_CHANNEL_RULES if channel_rules is None else channel_rules
    return rules.first_match(key, channel_rules, default)


def order_channel(coupon_patterns=None, source_rules=None, partner: str = R.COUPON_PARTNER,
                  default: str = R.FALLBACK_LABEL):
    """Per-order channel: coupon-partner codes outrank ``source / medium`` rules."""
    coupon_patterns = R.COUPON_PARTNER_PATTERNS if coupon_patterns is None else coupon_patterns
    source_rules = R.ORDER_SOURCE_RULES if source_rules is None else source_rules
    return rules.first_match_multi(
        [("lower(`coupon_code`)", [(p, partner) for p in coupon_patterns]),
         (f"concat(`utm_source`, '{text.SEPARATOR}', `utm_medium`)", source_rules)], default)


def attributed_orders(orders: DataFrame, store_groups: DataFrame,
                      excluded_group: str = R.EXCLUDED_STORE_GROUP,
                      excluded_project: str = R.EXCLUDED_PROJECT,
                      coupon_patterns=None, source_rules=None) -> DataFrame:
    """Per current order: store group, key dates, unfloored value, source/medium and channel.

    Orders whose trimmed store has no group, or whose group is ``excluded_group``,
    and orders of ``excluded_project`` are dropped. No status or date filter.
    """
    grouped = with_store_group(orders, store_groups, text.trimmed("store_name"), "__group")
    return (
        grouped
        .where((F.col("__group") != excluded_group) & (F.col("project") != excluded_project))
        .select("project", "entity_id", "status",
                F.col("__group").alias("store_name"), "last_increment_id",
                local_date("created_at").alias("created_at"),
                local_date("shipment_created_at").alias("shipment_created_at"),
                local_date("rma_created_at").alias("rma_created_at"),
                money.net_order_value().alias("grand_total"),
                text.source_medium().alias("source_medium"),
                order_channel(coupon_patterns, source_rules).alias("source"),
                "customer_id", F.col("created_at").alias("created_ts"))
    )


def store_view_projects(groups: DataFrame, group_views: DataFrame, store_views: DataFrame,
                        group_col: str = "store_group_nm", default: str = R.FALLBACK_LABEL) -> DataFrame:
    """Add ``view_name`` (the store view of a group) and ``project`` (the view's owner)."""
    views = group_views.select(F.col("store_group_nm").alias("__gv_group"), F.col("view_name").alias("__gv_view"))
    owners = store_views.select(F.col("name").alias("__sv_name"), F.col("project").alias("project"))
    with_view = (groups.join(broadcast_if_small(views), F.col(group_col) == F.col("__gv_group"), "left")
                 .withColumn("view_name", F.coalesce(F.col("__gv_view"), F.lit(default)))
                 .drop("__gv_group", "__gv_view"))
    return (with_view.join(broadcast_if_small(owners), F.col("view_name") == F.col("__sv_name"), "left")
            .drop("__sv_name"))
