"""What orders, promotions and shipment months earn once returns, discounts and advertising are counted."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions.dates import yearmonth
from shopmarts.operators.ledger import RETURN, SHIPMENT
from shopmarts.plans import marts
from shopmarts.plans.context import ledger_inputs, marketing_inputs, run_date, sources

MONEY = "decimal(28,2)"


def shared_costs(orders: DataFrame, costs: DataFrame) -> DataFrame:
    """Orders (store_name, date, source, project, entity_id) with their part of the costs as ad_cost.

    The cost of a store, day and channel is divided among its orders in whole cents; the first ones by
    project and number take the cents that are left. A cost without any order is a row of its own.
    """
    group = ["store_name", "date", "__channel"]
    sums = (costs.groupBy("store_name", "date", F.lower("source").alias("__channel"))
            .agg(F.min("source").alias("__label"), F.sum(F.coalesce("cost", F.lit(0)) * 100).cast("long").alias("__cents")))
    in_group = Window.partitionBy(*group)
    ranked = (orders.withColumn("__channel", F.lower("source"))
              .withColumn("__orders", F.count(F.lit(1)).over(in_group))
              .withColumn("__rank", F.row_number().over(in_group.orderBy("project", "entity_id"))))
    both = ranked.join(sums, group, "full").withColumn("__cents", F.coalesce("__cents", F.lit(0)))
    # floor, also for negative sums, so that the cents left over are never negative
    even = F.expr("(__cents - pmod(__cents, __orders)) div __orders")
    share = F.when(F.col("__orders").isNull(), F.col("__cents")).otherwise(even + F.when(F.col("__rank") <= F.expr("pmod(__cents, __orders)"), 1).otherwise(0))
    return (both.where(F.col("__orders").isNotNull() | (F.col("__cents") != 0))
            .select("store_name", "date", F.coalesce("source", "__label").alias("source"), "project", "entity_id",
                    (share.cast("decimal(28,0)") / 100).cast(MONEY).alias("ad_cost")))


def order_profit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, margin and share of the day's advertising of every order, and advertising that no order stands for."""
    src, as_of = sources(spark, data_dir), run_date(spark)
    inputs = marketing_inputs(src)
    orders = (inputs.attributed_orders().where(~F.col("status").isin(*R.EXCLUDED_STATUSES))
              .select("store_name", F.col("created_at").alias("date"), "source", "project", "entity_id"))
    earned = (marts.item_ledger(ledger_inputs(src), as_of).groupBy("project", F.col("order_id").cast("long").alias("entity_id"))
              .agg(F.sum("grand_total").alias("revenue"), F.sum("margin_rub").alias("margin")))
    amount = lambda name: F.coalesce(name, F.lit(0)).cast(MONEY)
    return (shared_costs(orders, inputs.channel_costs(as_of)).join(earned, ["project", "entity_id"], "left")
            .select("store_name", "date", "source", "project", "entity_id", amount("revenue").alias("revenue"), amount("margin").alias("margin"),
                    "ad_cost", (amount("margin") - F.col("ad_cost")).cast(MONEY).alias("profit")))


def promotion_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discounts, returns and earnings of the lines under each promotion rule, and of those under none."""
    rows = marts.item_ledger(ledger_inputs(sources(spark, data_dir)), run_date(spark)).where(F.col("shipment_type").isin(SHIPMENT, RETURN))
    rules = F.array_distinct(F.filter(F.transform(F.split("item_rule_ids", ","), F.trim), lambda rule: rule != ""))
    of = lambda kind, value: F.sum(F.when(F.col("shipment_type") == kind, F.col(value) if isinstance(value, str) else value).otherwise(0))
    return (rows.withColumn("rule_id", F.explode_outer(rules)).groupBy("project", "rule_id")
            .agg(F.countDistinct(F.when(F.col("shipment_type") == SHIPMENT, F.col("order_item_id"))).alias("lines"),
                 of(SHIPMENT, "qty").cast("long").alias("units"),
                 of(SHIPMENT, F.col("row_total") - F.col("row_total_with_discount")).cast(MONEY).alias("discount"),
                 of(RETURN, "qty").cast("long").alias("returned_units"),
                 F.sum("grand_total").cast(MONEY).alias("revenue"), F.sum("margin_rub").cast(MONEY).alias("margin")))


def provision(ledger: DataFrame, year_end: dt.date) -> DataFrame:
    """Refunds still to come for what was shipped up to ``year_end``, by project and month of the first shipment.

    How much of a month's goods comes back at each age (in months) is taken from all months of the project
    that have reached that age; a month is provided for the ages it still has ahead.
    """
    number = lambda day: F.year(day) * 12 + F.month(day)
    last, month = year_end.year * 12 + year_end.month, number("shipment_created_at")
    kind = F.col("shipment_type")
    line = Window.partitionBy("project", "order_item_id")
    moved = (ledger.where(F.col("shipment_created_at") <= F.lit(year_end))
             .select("project", "order_item_id", "shipment_type", "grand_total", "shipment_created_at")
             .withColumn("first", F.min(F.when(kind == SHIPMENT, F.col("shipment_created_at"))).over(line))
             .where(F.col("first").isNotNull() & kind.isin(SHIPMENT, RETURN)))
    age = F.when(kind == RETURN, F.greatest(month - number("first"), F.lit(0)))
    sums = (moved.groupBy("project", yearmonth("first").alias("ship_month"), (last - number("first")).alias("reached"), age.alias("age"))
            .agg(F.sum("grand_total").alias("total")))  # from here on there are a few rows for each month
    months = (sums.groupBy("project", "ship_month", "reached")
              .agg(F.sum(F.when(F.col("age").isNull(), F.col("total")).otherwise(0)).cast(MONEY).alias("shipped"),
                   F.sum(F.when(F.col("age").isNotNull(), -F.col("total")).otherwise(0)).cast(MONEY).alias("refunded")))
    refunds = sums.where("age is not null").groupBy("project", "age").agg(F.sum(-F.col("total")).alias("refunds"))
    shares = (months.select("project", "shipped", F.explode(F.sequence(F.lit(0), "reached")).alias("age")).groupBy("project", "age")
              .agg(F.sum("shipped").alias("base")).join(refunds, ["project", "age"])
              .select("project", "age", F.when(F.col("base") != 0, F.col("refunds").cast("double") / F.col("base").cast("double")).otherwise(0.0).alias("share")))
    ahead = (months.alias("m").join(shares.alias("s"), (F.col("m.project") == F.col("s.project")) & (F.col("age") > F.col("reached")), "left")
             .groupBy("m.project", "ship_month", "shipped", "refunded").agg(F.coalesce(F.sum("share"), F.lit(0.0)).alias("share")))
    return ahead.select("project", "ship_month", "shipped", "refunded", (F.col("shipped").cast("double") * F.col("share")).alias("provision"))


def refund_provision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Provision for refunds in the books of the last full year before the run date."""
    as_of = run_date(spark)
    return provision(marts.item_ledger(ledger_inputs(sources(spark, data_dir)), as_of), dt.date(as_of.year - 1, 12, 31))
