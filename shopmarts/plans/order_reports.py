"""Reports that follow orders over time, across baskets and against partners' claims.

Each takes ``(spark, data_dir)`` and returns a lazy DataFrame. Rows are reduced to
customers, months or baskets by map-side aggregation before anything is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions import money, text
from shopmarts.functions.dates import yearmonth
from shopmarts.operators import costs as C
from shopmarts.operators import marketing as M
from shopmarts.operators.ledger import current_order_lines
from shopmarts.plans.context import run_date, sources
from shopmarts.plans.reports import GUEST_CUSTOMER
from shopmarts.sources.schemas import VERSIONED_KEYS

FINISHED_STATUSES = (*R.EXCLUDED_STATUSES, "complete")
COMPANIONS = 10


def _month_number(day: str | Column) -> Column:
    """Months since year 0, so that differences are whole months."""
    return F.year(day) * 12 + F.month(day) - 1


def _live() -> Column:
    return ~F.col("status").isin(*R.EXCLUDED_STATUSES)


def month_end_order_book(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open orders per store and status as they stood at the end of each month before the run date.

    An order's last version of a month stands until a month brings a higher one. Orders are summed by
    the span of months they stood open, and only those sums are spread over the months.
    """
    src = sources(spark, data_dir)
    key = VERSIONED_KEYS["shop_orders"]
    state = F.struct("version", "status", text.trimmed("store_name").alias("store_name"), "created_at", money.net_order_value().alias("value"))
    monthly = (src["shop_orders"].where(F.col("updated_at").isNotNull())
               .groupBy(*key, _month_number("updated_at").alias("since")).agg(F.max_by(state, "version").alias("state")))
    newer = Window.partitionBy(*key).orderBy(F.desc("state.version")).rowsBetween(Window.unboundedPreceding, -1)
    last = F.lit(run_date(spark).year * 12 + run_date(spark).month - 2)
    spans = (monthly.withColumn("until", F.least(F.min("since").over(newer) - 1, last)).select("since", "until", "state.*")
             .where((F.col("since") <= F.col("until")) & ~F.col("status").isin(*FINISHED_STATUSES))
             .groupBy("store_name", "status", "since", "until")
             .agg(F.count(F.lit(1)).alias("orders"), F.sum("value").alias("value"), F.min(F.to_date("created_at")).alias("oldest")))
    months = src["date_parts"].select(_month_number("date").alias("month"), yearmonth("date").alias("yearmonth")).distinct()
    return (spans.withColumn("month", F.explode(F.sequence("since", "until"))).join(months, "month")
            .groupBy("yearmonth", "store_name", "status")
            .agg(F.sum("orders").alias("orders"), F.sum("value").cast("decimal(28,2)").alias("value"), F.min("oldest").alias("oldest")))


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each month's new customers order again in later months, and for how much."""
    orders = M.current_orders(sources(spark, data_dir)["shop_orders"]).where(
        _live() & (F.col("customer_id") != GUEST_CUSTOMER) & F.col("created_at").isNotNull())
    active = (orders.groupBy("project", "customer_id", _month_number("created_at").alias("month"))
              .agg(F.count(F.lit(1)).alias("orders"), F.sum(money.net_order_value()).alias("net")))
    first = F.min("month").over(Window.partitionBy("project", "customer_id"))
    cohorts = (active.withColumn("first", first).groupBy("project", "first", (F.col("month") - F.col("first")).alias("months_later"))
               .agg(F.count(F.lit(1)).alias("customers"), F.sum("orders").alias("orders"), F.sum("net").cast("decimal(28,2)").alias("net")))
    size = F.max(F.when(F.col("months_later") == 0, F.col("customers"))).over(Window.partitionBy("project", "first"))
    label = F.format_string("%04d%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return cohorts.withColumn("cohort_size", size).select(
        "project", label.alias("cohort"), "months_later", "cohort_size", "customers",
        (F.col("customers") / F.col("cohort_size")).alias("retention"), "orders", "net")


def commission_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current affiliate commission against the orders it was claimed for.

    Orders and claims are summed up per order number first, so a number claimed many times
    meets one row.
    """
    src = sources(spark, data_dir)
    orders = M.with_store_group(M.current_orders(src["shop_orders"]), src["store_groups"], text.trimmed("store_name"), "store_group")
    live = F.coalesce(_live(), F.lit(False))
    claimed = (orders.where(F.col("last_increment_id").isNotNull()).groupBy(F.col("last_increment_id").alias("__number"))
               .agg(F.count(F.lit(1)).alias("orders"), F.count_if(live).alias("live"),
                    F.sum(F.when(live, money.net_order_value())).alias("order_net"),
                    F.collect_set(F.when(live, F.col("store_group"))).alias("groups")))  # no more than there are store groups
    current = C.current_commissions(src["affiliate_commissions"])
    claims = current.groupBy(F.col("order_increment_id").alias("__claimed")).agg(F.count(F.lit(1)).alias("claims"))
    numbers = claims.join(claimed, F.col("__claimed") == F.col("__number"), "left")
    verdict = (F.when(F.col("orders").isNull(), "unknown order").when(F.col("live") == 0, "canceled order")
               .when(F.coalesce(F.array_contains("groups", text.trimmed("store_name")), F.lit(False)), "matched").otherwise("other store"))
    return current.join(numbers, F.col("order_increment_id").eqNullSafe(F.col("__claimed"))).select(
        "id", "store_name", "order_increment_id", "final_commission", F.coalesce("orders", F.lit(0).cast("long")).alias("orders"),
        F.coalesce("order_net", money.money("0.00")).cast("decimal(28,2)").alias("order_net"), "claims", verdict.alias("verdict"))


def products_bought_together(spark: SparkSession, data_dir: str, top: int = COMPANIONS) -> DataFrame:
    """The products that most often share an order with each product, with share and lift.

    Pairs are formed within single orders only and counted map-side.
    """
    src = sources(spark, data_dir)
    orders = M.current_orders(src["shop_orders"]).where(_live()).select("project", F.col("entity_id").alias("order_id"))
    baskets = (current_order_lines(src["order_lines"]).where(F.col("sku").isNotNull()).select("project", "order_id", "sku")
               .join(orders, ["project", "order_id"]).groupBy("project", "order_id").agg(F.collect_set("sku").alias("skus")))
    sold = baskets.select(F.explode("skus").alias("sku")).groupBy("sku").agg(F.count(F.lit(1)).alias("sold"))
    together = (baskets.where(F.size("skus") > 1).select("skus", F.explode("skus").alias("sku"))
                .select("sku", F.explode("skus").alias("companion_sku")).where("sku != companion_sku")
                .groupBy("sku", "companion_sku").agg(F.count(F.lit(1)).alias("baskets")))
    best = Window.partitionBy("sku").orderBy(F.desc("baskets"), "companion_sku")
    ranked = together.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    share = F.col("baskets") / F.col("sold")
    return (ranked.join(sold, "sku").join(sold.select(F.col("sku").alias("companion_sku"), F.col("sold").alias("companion_sold")), "companion_sku")
            .select("sku", "rank", "companion_sku", "baskets", share.alias("share"),
                    (share * baskets.agg(F.count(F.lit(1))).scalar() / F.col("companion_sold")).alias("lift")))
