"""BI reports over the marts, the published ledger and the sources.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame. Reports over the
ledger read the rows a refresh publishes (one per ledger key); pass
``ledger=spark.table("item_ledger")`` to run them over the published table
instead of rebuilding it (``mart=`` likewise for the marketing mart). Aggregations
are declared with ``groupBy``/``agg`` so Spark combines map-side before each
shuffle; a hot product or store only adds partial sums, never a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions import money, rules, text
from shopmarts.functions.dates import local_date, yearmonth
from shopmarts.operators import costs as C
from shopmarts.operators import marketing as M
from shopmarts.operators.sequences import consecutive_pairs
from shopmarts.plans import marts
from shopmarts.plans.context import run_date, marketing_inputs, sources
from shopmarts.plans.ledger_jobs import item_ledger, published_ledger
from shopmarts.sources.schemas import VERSIONED_KEYS

GUEST_CUSTOMER = "0"


def _ratio(num, den):
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def _ledger(spark: SparkSession, data_dir: str, ledger: DataFrame | None) -> DataFrame:
    """The given ledger (e.g. the published table), or the rows a refresh would publish."""
    return ledger if ledger is not None else published_ledger(spark, data_dir)


def _revenue_statuses():
    return ~F.col("status").isin(*R.EXCLUDED_STATUSES)


def channel_roi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly attributed revenue against attached cost per store group and channel."""
    inputs = marketing_inputs(sources(spark, data_dir))
    revenue = (inputs.attributed_orders().where(_revenue_statuses())
               .groupBy("store_name", yearmonth("created_at").alias("yearmonth"),
                        F.lower("source").alias("source"))
               .agg(F.count(F.lit(1)).alias("orders"), F.sum("grand_total").alias("revenue")))
    spend = (inputs.channel_costs(run_date(spark))
             .groupBy("store_name", yearmonth("date").alias("yearmonth"), F.lower("source").alias("source"))
             .agg(F.sum("clicks").alias("clicks"), F.sum("cost").alias("cost")))
    both = revenue.join(spend, ["store_name", "yearmonth", "source"], "full")
    zero = F.lit(0).cast("decimal(28,2)")
    out = both.select(
        "store_name", "yearmonth", "source",
        F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("revenue", zero).cast("decimal(28,2)").alias("revenue"),
        F.coalesce("clicks", F.lit(0).cast("long")).alias("clicks"),
        F.coalesce("cost", zero).cast("decimal(28,2)").alias("cost"))
    return out.select("*", _ratio(F.col("cost"), F.col("orders")).alias("cpo"),
                      F.when(F.col("cost") != 0, (F.col("revenue").cast("double") - F.col("cost").cast("double"))
                             / F.col("cost").cast("double")).alias("romi"))


def conversion_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sessions, orders and conversion per store group and traffic channel."""
    facts = marketing_inputs(sources(spark, data_dir)).stacked_facts()
    return (facts.where(F.col("short_store_name").isNotNull())
            .groupBy("short_store_name", yearmonth("date").alias("yearmonth"), M.traffic_channel().alias("source"))
            .agg(F.sum("sessions").alias("sessions"), F.sum("orders").alias("orders"))
            .withColumn("conversion", _ratio(F.col("orders"), F.col("sessions"))))


def daily_channel_summary(spark: SparkSession, data_dir: str, mart: DataFrame | None = None) -> DataFrame:
    """Daily totals per store view, project and channel, read off the marketing mart (or a stored copy)."""
    if mart is None:
        mart = marts.marketing_mart(marketing_inputs(sources(spark, data_dir)), run_date(spark))
    return (mart.groupBy("store_name_filter", "project", "date", "source")
            .agg(F.sum("orders").alias("orders"), F.sum("grand_total").cast("decimal(28,2)").alias("grand_total"),
                 F.sum("sessions").alias("sessions"), F.sum("clicks").alias("clicks"),
                 F.sum("cost").cast("decimal(28,2)").alias("cost"))
            .withColumn("cost_per_order", _ratio(F.col("cost"), F.col("orders"))))


def monthly_store_pnl(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Monthly revenue, cost and margin per store from the published ledger."""
    return (_ledger(spark, data_dir, ledger)
            .groupBy("store_name", "order_yearmonth")
            .agg(F.countDistinct("order_item_id").alias("lines"),
                 F.sum("shipped_qty").cast("long").alias("shipped_units"),
                 F.sum("grand_total").alias("revenue"), F.sum("total_cost").alias("cost"),
                 F.sum("margin_rub").alias("margin")))


def return_rate_by_sku(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Share of shipped units that come back, per product."""
    kind = F.col("shipment_type")
    return (_ledger(spark, data_dir, ledger)
            .where(kind.isin("shipment", "rma"))
            .groupBy("sku")
            .agg(F.sum(F.when(kind == "shipment", 1).otherwise(0)).alias("__shipments"),
                 F.sum(F.when(kind == "shipment", F.col("qty")).otherwise(0)).cast("long").alias("shipped"),
                 F.sum(F.when(kind == "rma", F.col("qty")).otherwise(0)).cast("long").alias("returned"))
            .where(F.col("__shipments") > 0)
            .select("sku", "shipped", "returned", _ratio(F.col("returned"), F.col("shipped")).alias("return_rate")))


def top_skus_by_margin(spark: SparkSession, data_dir: str, top: int = 10, ledger: DataFrame | None = None) -> DataFrame:
    """The products with the highest summed margin per store and month (ranks 1 to ``top``)."""
    per_sku = (_ledger(spark, data_dir, ledger)
               .groupBy("store_name", "order_yearmonth", "sku").agg(F.sum("margin_rub").alias("margin")))
    w = Window.partitionBy("store_name", "order_yearmonth").orderBy(F.col("margin").desc(), F.col("sku"))
    return (per_sku.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("store_name", "order_yearmonth", "rank", "sku", "margin"))


def shipment_lag(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Days from order to shipment per store and order month (mean, max, lower median).

    The lower median uses ``percentile_disc``, whose buffer is a count per
    distinct lag value, so a large store-month costs memory by distinct lags only.
    """
    lags = (_ledger(spark, data_dir, ledger).where(F.col("shipment_type") == "shipment")
            .select("store_name", "order_yearmonth",
                    F.datediff("shipment_created_at", "order_created_at").alias("lag")))
    return (lags.groupBy("store_name", "order_yearmonth")
            .agg(F.count(F.lit(1)).alias("shipments"), F.avg("lag").alias("avg_lag"),
                 F.max("lag").alias("max_lag"),
                 F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY lag)").cast("int").alias("median_lag")))


def delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from shipment to delivery per store and delivery month."""
    orders = M.current_orders(sources(spark, data_dir)["shop_orders"])
    lags = (orders.where(F.col("shipment_created_at").isNotNull() & F.col("delivery_date").isNotNull())
            .select(text.trimmed("store_name").alias("store_name"),
                    yearmonth("delivery_date").alias("yearmonth"),
                    F.datediff("delivery_date", local_date("shipment_created_at")).alias("lag")))
    return (lags.groupBy("store_name", "yearmonth")
            .agg(F.count(F.lit(1)).alias("orders"), F.avg("lag").alias("avg_lag"),
                 F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag")))


def unshipped_backlog(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Open order lines not yet shipped, per store and order status."""
    return (_ledger(spark, data_dir, ledger)
            .where((F.col("shipment_type") == "w/o shipment")
                   & ~F.col("status").isin("canceled", "closed", "complete"))
            .groupBy("store_name", "status")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("qty").cast("long").alias("units"),
                 F.sum("row_total").alias("value"), F.min("order_created_at").alias("oldest")))


def margin_by_manufacturer(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Yearly revenue, cost and margin per manufacturer."""
    return (_ledger(spark, data_dir, ledger)
            .groupBy("manufacturer", "order_year")
            .agg(F.sum("grand_total").alias("revenue"), F.sum("total_cost").alias("cost"),
                 F.sum("margin_rub").alias("margin"))
            .withColumn("margin_share", _ratio(F.col("margin"), F.col("revenue"))))


def repeat_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers and repeat customers (two or more orders) per project and store group."""
    src = sources(spark, data_dir)
    orders = M.current_orders(src["shop_orders"]).where(
        _revenue_statuses() & (F.col("customer_id") != GUEST_CUSTOMER))
    grouped = M.with_store_group(orders, src["store_groups"], text.trimmed("store_name"), "store_group")
    per_customer = grouped.groupBy("project", "store_group", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    return (per_customer.groupBy("project", "store_group")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.sum(F.when(F.col("n") >= 2, 1).otherwise(0)).cast("long").alias("repeat_customers"))
            .withColumn("repeat_share", _ratio(F.col("repeat_customers"), F.col("customers"))))


def coupon_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, customers and value per normalized coupon code, flagging coupon-partner codes."""
    orders = M.current_orders(sources(spark, data_dir)["shop_orders"]).where(F.col("coupon_code").isNotNull())
    return (orders.groupBy(F.lower(F.trim("coupon_code")).alias("code"))
            .agg(F.count(F.lit(1)).alias("orders"), F.countDistinct("customer_id").alias("customers"),
                 F.sum(money.net_order_value(floor=True)).alias("net"))
            .withColumn("partner", rules.any_match("code", R.COUPON_PARTNER_PATTERNS)))


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between consecutive versions of each order.

    An order with a huge number of versions is spread over several tasks.
    """
    key = list(VERSIONED_KEYS["shop_orders"])
    versions = sources(spark, data_dir)["shop_orders"].select(*key, "version", "status").distinct()
    pairs = consecutive_pairs(versions, key, ["version", "status"], "status")
    return (pairs.groupBy(F.col("from_value").alias("from_status"), F.col("to_value").alias("to_status"))
            .agg(F.count(F.lit(1)).alias("transitions"), F.countDistinct(*key).alias("orders")))


def spend_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-platform days restated by later loads: first against final reported figures."""
    key = list(VERSIONED_KEYS["ad_spend"])
    loads = sources(spark, data_dir)["ad_spend"]
    figures = F.struct("clicks", "cost")
    per_key = (loads.groupBy(*key)
               .agg(F.countDistinct("version").alias("versions"),
                    F.min_by(figures, F.col("version")).alias("__first"),
                    F.max_by(figures, F.col("version")).alias("__final"))
               .where(F.col("versions") >= 2))
    return per_key.select(
        *key, "versions", F.col("__first.clicks").alias("first_clicks"),
        F.col("__final.clicks").alias("final_clicks"), F.col("__first.cost").alias("first_cost"),
        F.col("__final.cost").alias("final_cost"),
        (F.col("__final.cost") - F.col("__first.cost")).cast("decimal(18,2)").alias("cost_change"))


def commission_rebooking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commissions booked in a different month from the one they were created in."""
    current = C.current_commissions(sources(spark, data_dir)["affiliate_commissions"])
    return (current.select("id", "store_name", yearmonth("created_at").alias("created_month"),
                           C.booking_month(run_date(spark)).alias("booked_month"), "final_commission")
            .where(F.col("created_month") != F.col("booked_month")))


def unclassified_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic sources that no channel pattern matches, with their weight."""
    traffic = M.current_traffic(sources(spark, data_dir)["traffic_daily"])
    return (traffic.where(M.traffic_channel() == R.FALLBACK_LABEL)
            .groupBy("source_medium")
            .agg(F.count(F.lit(1)).alias("rows"), F.sum("sessions").alias("sessions"),
                 F.countDistinct("store_name").alias("stores")))


def order_revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's net value against the revenue the ledger assigns to its lines."""
    per_order = (item_ledger(spark, data_dir)
                 .groupBy(F.col("project").alias("__l_project"), F.col("order_id").alias("__l_order"))
                 .agg(F.sum("grand_total").alias("ledger_revenue"),
                      F.countDistinct("order_item_id").alias("ledger_lines")))
    orders = M.current_orders(sources(spark, data_dir)["shop_orders"])
    joined = orders.join(per_order, (F.col("project") == F.col("__l_project"))
                         & (F.col("entity_id").cast("string") == F.col("__l_order")), "inner")
    return joined.select(
        "project", "entity_id", money.net_order_value().alias("order_net"), "ledger_revenue", "ledger_lines",
        (F.col("ledger_revenue") - money.net_order_value()).cast("decimal(28,2)").alias("difference"))


def first_order_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """New customers per month by the channel of their first order."""
    attributed = (marketing_inputs(sources(spark, data_dir)).attributed_orders()
                  .where(_revenue_statuses() & (F.col("customer_id") != GUEST_CUSTOMER)))
    w = Window.partitionBy("project", "customer_id").orderBy("created_ts", "entity_id")
    first = attributed.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1)
    return (first.groupBy("project", yearmonth("created_at").alias("yearmonth"), "source")
            .agg(F.count(F.lit(1)).alias("new_customers")))


def customer_ledger_value(spark: SparkSession, data_dir: str, ledger: DataFrame | None = None) -> DataFrame:
    """Lifetime revenue and margin per customer from the published ledger."""
    return (_ledger(spark, data_dir, ledger).where(F.col("customer_id") != GUEST_CUSTOMER)
            .groupBy("project", "customer_id")
            .agg(F.countDistinct("last_order_id").alias("orders"), F.sum("grand_total").alias("revenue"),
                 F.sum("margin_rub").alias("margin"), F.min("order_created_at").alias("first_order"),
                 F.max("order_created_at").alias("last_order")))


def approx_distinct_customers(spark: SparkSession, data_dir: str, rsd: float | None = None) -> DataFrame:
    """Distinct customers per trimmed store and order month.

    By default the count is exact: customers are first de-duplicated per
    store-month (map-side, so the shuffle carries each customer-month once)
    and then counted, which meets any error bound, including on tiny groups
    where a sketch can be off by one. With ``rsd`` set, HyperLogLog++ sketches
    of that relative error are used instead, for very large group counts.
    """
    orders = M.current_orders(sources(spark, data_dir)["shop_orders"]).where(
        F.col("customer_id") != GUEST_CUSTOMER)
    keys = [text.trimmed("store_name").alias("store_name"), yearmonth("created_at").alias("yearmonth")]
    if rsd is not None:
        return orders.groupBy(*keys).agg(F.approx_count_distinct("customer_id", rsd).alias("customers"))
    per_customer = orders.select(*keys, "customer_id").distinct()
    return per_customer.groupBy("store_name", "yearmonth").agg(F.count(F.lit(1)).alias("customers"))


def approx_order_value_quantiles(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per channel and month."""
    attributed = marketing_inputs(sources(spark, data_dir)).attributed_orders().where(_revenue_statuses())
    q = F.percentile_approx("grand_total", [0.5, 0.9, 0.99], accuracy)
    return (attributed.groupBy("source", yearmonth("created_at").alias("yearmonth"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("__q"))
            .select("source", "yearmonth", "orders", F.col("__q")[0].alias("p50"),
                    F.col("__q")[1].alias("p90"), F.col("__q")[2].alias("p99")))


def approx_top_skus(spark: SparkSession, data_dir: str, top: int = 20, ledger: DataFrame | None = None) -> DataFrame:
    """Best-selling products by shipped units per month.

    Units are summed exactly with map-side combining (a hot product adds one
    partial sum per task), so the ranking is exact, well within the allowed error.
    """
    units = (_ledger(spark, data_dir, ledger).where(F.col("shipment_type") == "shipment")
             .groupBy("order_yearmonth", "sku").agg(F.sum("qty").cast("long").alias("units")))
    w = Window.partitionBy("order_yearmonth").orderBy(F.col("units").desc(), F.col("sku"))
    return (units.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
            .select("order_yearmonth", "rank", "sku", "units"))
