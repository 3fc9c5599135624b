"""Brings the stored marketing mart up to date by replacing only the days that changed.

Changed orders, traffic and spend name their days. Commissions are booked by month and spread over
days with a rule that depends on the run date, so their small daily table is built for both states and
compared. Only the named days are computed again, and only those with a difference are written.
"""

from __future__ import annotations

import dataclasses
import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.functions.dates import local_date
from shopmarts.operators import costs
from shopmarts.plans import changes as C
from shopmarts.plans import marts, refresh
from shopmarts.plans.context import marketing_inputs, run_date, sources
from shopmarts.plans.marketing_jobs import MART_SCHEMA, MART_SOURCES
from shopmarts.session import publish_root, written

DAILY_MART_TABLE = "marketing_mart_by_day"
SORT_BY = ["store_name_filter"]
_AS_OF = "shopmarts.as_of"


def commission_days(inputs: marts.MarketingInputs, seen: int, before: dt.date, as_of: dt.date) -> DataFrame:
    """Days on which the daily commission cost differs between the last refresh and now."""
    def daily(log: DataFrame, day: dt.date) -> DataFrame:
        return costs.spread_daily(costs.monthly_commission(costs.current_commissions(log), day), inputs.date_parts, day)

    log = inputs.affiliate_commissions
    old, new = daily(log.where(F.col("version") <= seen), before), daily(log, as_of)
    return old.exceptAll(new).unionAll(new.exceptAll(old)).select("date")


def touched_days(inputs: marts.MarketingInputs, seen: dict[str, int], before: dt.date, as_of: dt.date) -> list[dt.date]:
    """Days whose mart rows the versions after ``seen`` or the new run date can change."""
    orders = inputs.shop_orders
    changed = C.newer(orders, seen["shop_orders"]).select("project", "entity_id").distinct()
    days = [orders.select("project", "entity_id", "created_at").join(changed, ["project", "entity_id"], "left_semi").select(local_date("created_at").alias("date")),
            C.newer(inputs.traffic_daily, seen["traffic_daily"]).select("date"), C.newer(inputs.ad_spend, seen["ad_spend"]).select("date"),
            commission_days(inputs, seen["affiliate_commissions"], before, as_of)]
    return [r["date"] for r in functools.reduce(DataFrame.union, days).distinct().collect()]  # days are few, whatever the size of the logs


def about_days(inputs: marts.MarketingInputs, days: list[dt.date]) -> marts.MarketingInputs:
    """The mart's inputs cut down to what its rows of some days need."""
    orders = inputs.shop_orders
    # An order belongs to the day of its current version, which shows only in all of its versions.
    ids = orders.where(local_date("created_at").isin(days)).select("project", "entity_id").distinct()
    return dataclasses.replace(
        inputs, shop_orders=orders.join(ids, ["project", "entity_id"], "left_semi"),
        traffic_daily=inputs.traffic_daily.where(F.col("date").isin(days)), ad_spend=inputs.ad_spend.where(F.col("date").isin(days)))


def day_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Days on which two sets of mart rows differ in any row or in how often it occurs, with their totals before and after."""
    columns = new.columns
    rows = old.select(*columns, F.lit(0).alias("new")).unionByName(new.select(*columns, F.lit(1).alias("new")))
    is_new = F.col("new") == 1
    count = lambda side: F.sum(F.when(side, F.col("n")).otherwise(0))
    # Equal rows are counted first. What is left per day are sums, which need no further look at the rows.
    kinds = (rows.groupBy(*columns, "new").agg(F.count(F.lit(1)).alias("n")).groupBy(*columns)
             .agg(count(~is_new).alias("before"), count(is_new).alias("after")))
    totals = [F.coalesce(F.sum(F.col(side) * F.col(measure)), F.lit(0)).cast(kind).alias(f"{measure}_{side}")
              for measure, kind in (("orders", "long"), ("sessions", "long"), ("cost", "decimal(28,2)")) for side in ("before", "after")]
    return (kinds.groupBy("date").agg(F.sum("before").alias("rows_before"), F.sum("after").alias("rows_after"), *totals,
                                      F.max(F.col("before") != F.col("after")).alias("differs"))
            .where("differs").drop("differs"))


def update_mart(spark: SparkSession, inputs: marts.MarketingInputs, as_of: dt.date, table: str, root: str) -> DataFrame:
    """Bring the published mart ``table`` up to date and return the days that changed.

    The first run builds it whole, split by day. Later runs go on after the versions and the run date of
    the last one. Dimensions are taken as fixed: after a change there, publish under a new name.
    """
    logs = {name: getattr(inputs, name) for name in MART_SOURCES}
    seen, notes = C.seen_versions(spark, table, MART_SOURCES), C.marks(logs) | {_AS_OF: as_of.isoformat()}
    if seen is None:
        refresh.full_refresh(spark, marts.marketing_mart(inputs, as_of), table, MART_SCHEMA, root, partition_by=["date"], sort_by=SORT_BY, notes=notes)
        stored = spark.table(table)
        return day_differences(stored.limit(0), stored)
    before = dt.date.fromisoformat(refresh.properties(spark, table)[_AS_OF])
    days = touched_days(inputs, seen, before, as_of)
    in_days = F.col("date").isin(days)
    new = written(refresh.conform(marts.marketing_mart(about_days(inputs, days), as_of).where(in_days), MART_SCHEMA), "mart-changes")
    found = written(day_differences(spark.table(refresh.shown_table(spark, table)).where(in_days), new), "mart-changes")
    changed = [r["date"] for r in found.select("date").collect()]
    refresh.replace_partitions(new.where(F.col("date").isin(changed)), table, MART_SCHEMA, root, "date", [d.isoformat() for d in changed],
                               sort_by=SORT_BY, notes=notes)
    return found


def refresh_mart_by_day(spark: SparkSession, data_dir: str, table: str = DAILY_MART_TABLE) -> DataFrame:
    """Bring the stored marketing mart, split by day, up to date with a folder of extracts; returns the days that changed."""
    return update_mart(spark, marketing_inputs(sources(spark, data_dir)), run_date(spark), table, publish_root(spark))
