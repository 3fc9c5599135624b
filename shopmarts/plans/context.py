"""Shared inputs of the ready-to-run jobs: the source folder and the run date."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from shopmarts.plans.marts import LedgerInputs, MarketingInputs
from shopmarts.sources.tables import Sources

# Session setting that overrides the run date, e.g. ``spark.conf.set(RUN_DATE_CONF, "2025-02-01")``.
RUN_DATE_CONF = "shopmarts.runDate"

# Environment variable that sets it for all sessions of a process.
RUN_DATE_VARIABLE = "SHOPMARTS_RUN_DATE"


def run_date(spark: SparkSession) -> dt.date:
    """The run date: the session's ``shopmarts.runDate``, else ``SHOPMARTS_RUN_DATE``, else today."""
    value = spark.conf.get(RUN_DATE_CONF, None) or os.environ.get(RUN_DATE_VARIABLE)
    return dt.date.fromisoformat(value) if value else dt.date.today()


def marketing_inputs(src: Sources) -> MarketingInputs:
    return MarketingInputs(
        shop_orders=src["shop_orders"], store_groups=src["store_groups"],
        traffic_daily=src["traffic_daily"], date_parts=src["date_parts"], ad_spend=src["ad_spend"],
        affiliate_commissions=src["affiliate_commissions"], group_views=src["group_views"],
        store_views=src["store_views"])


def ledger_inputs(src: Sources) -> LedgerInputs:
    return LedgerInputs(
        order_lines=src["order_lines"], shipment_lines=src["shipment_lines"],
        return_lines=src["return_lines"], shop_orders=src["shop_orders"], date_parts=src["date_parts"])


def sources(spark: SparkSession, data_dir: str) -> Sources:
    return Sources(spark, data_dir)
