"""Advertising cost operators: each channel's daily cost per store group and day.

Six cost models feed the marketing mart: reported spend from three ad
platforms, an affiliate commission booked monthly and spread over days, a
revenue share of the coupon partner, and a fixed price per session. All of
them produce ``store_name, date, clicks, cost`` rows, labelled and stacked by
``channel_costs``.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions import money, rules
from shopmarts.functions.dates import date_lit, yearmonth
from shopmarts.operators.lookups import broadcast_if_small
from shopmarts.operators.versions import latest_by_key
from shopmarts.sources.schemas import VERSIONED_KEYS

COST_TYPE = "decimal(28,2)"


def current_commissions(commissions: DataFrame) -> DataFrame:
    return latest_by_key(commissions, VERSIONED_KEYS["affiliate_commissions"])


def booking_month(as_of: dt.date):
    """``YYYYMM`` a commission is booked in: its creation month when that is the
    month of ``as_of``, otherwise the month of its last update."""
    created = F.col("created_at")
    in_run_month = (F.year(created) == as_of.year) & (F.month(created) == as_of.month)
    return yearmonth(F.when(in_run_month, created).otherwise(F.col("updated_at")))


def monthly_commission(commissions: DataFrame, as_of: dt.date) -> DataFrame:
    """Commission per store group (as stored) and booking month; all statuses, negatives included."""
    return (commissions
            .groupBy("store_name", booking_month(as_of).alias("yearmonth"))
            .agg(F.sum("final_commission").alias("commission")))


def spread_daily(monthly: DataFrame, calendar: DataFrame, as_of: dt.date) -> DataFrame:
    """Spread each month's total evenly over its calendar days before ``as_of``.

    The divisor is the month's length, or ``max(day(as_of) - 1, 1)`` in the
    month of ``as_of``; each day's share is truncated to whole cents.
    """
    run_month = f"{as_of.year:04d}{as_of.month:02d}"
    days_so_far = max(as_of.day - 1, 1)
    cal = calendar.select(F.col("date"), F.col("yearmonth").alias("__cal_ym"), "days_in_month")
    divisor = F.when(F.col("yearmonth") == run_month, F.lit(days_so_far)).otherwise(F.col("days_in_month"))
    return (monthly
            .join(broadcast_if_small(cal), F.col("yearmonth") == F.col("__cal_ym"), "inner")
            .where(F.col("date") < date_lit(as_of))
            .select("store_name", "date", F.lit(0).cast("long").alias("clicks"),
                    money.allocate(F.col("commission"), F.lit(1), divisor).alias("cost")))


def revenue_share_cost(attributed: DataFrame, channel: str = R.COUPON_PARTNER,
                       rate: int = R.COUPON_PARTNER_RATE,
                       overrides: Mapping[str, int] | None = None,
                       excluded_statuses: Sequence[str] = R.EXCLUDED_STATUSES) -> DataFrame:
    """Daily revenue share of a partner: a percent of each attributed order's unfloored value.

    Each order is truncated to cents before summing. Excluded statuses add 0
    but still produce their day's row.
    """
    overrides = R.COUPON_PARTNER_RATE_OVERRIDES if overrides is None else overrides
    pct = F.coalesce(rules.lookup_value("store_name", {k: str(v) for k, v in overrides.items()}, None)
                     .cast("int"), F.lit(rate))
    share = F.when(F.col("status").isin(*excluded_statuses), money.money("0.00")) \
             .otherwise(money.percent_of(F.col("grand_total"), pct))
    return (attributed.where(F.col("source") == channel)
            .groupBy("store_name", F.col("created_at").alias("date"))
            .agg(F.lit(0).cast("long").alias("clicks"), F.sum(share).alias("cost")))


def per_click_cost(traffic: DataFrame, pattern: str = R.PER_CLICK_PATTERN,
                   price: str = R.PER_CLICK_PRICE) -> DataFrame:
    """Fixed price per session on matching current traffic rows; not aggregated."""
    return (traffic.where(F.col("source_medium").like(pattern))
            .select("store_name", "date", "source_medium", F.col("sessions").alias("clicks"),
                    (F.col("sessions") * money.money(price)).cast(money.MONEY).alias("cost")))


def reported_spend(ad_spend: DataFrame) -> DataFrame:
    """Latest reported clicks and spend per platform feed, store group and day."""
    return latest_by_key(ad_spend, VERSIONED_KEYS["ad_spend"]).select(
        "feed", "store_name", "date", "clicks", "cost")


def label_costs(costs: DataFrame, label: str) -> DataFrame:
    return costs.select(F.lit(label).alias("source"), "store_name", "date",
                        F.col("clicks").cast("long").alias("clicks"),
                        F.col("cost").cast(COST_TYPE).alias("cost"))


def channel_costs(spend: DataFrame, commission_daily: DataFrame, coupon_cost: DataFrame,
                  click_cost: DataFrame, feed_channels: Mapping[int, str] | None = None,
                  commission_channel: str = R.COMMISSION_CHANNEL,
                  coupon_channel: str = R.COUPON_PARTNER,
                  click_channel: str = R.PER_CLICK_CHANNEL) -> DataFrame:
    """All cost rows labelled by channel and stacked; rows are not merged."""
    feed_channels = R.SPEND_FEED_CHANNELS if feed_channels is None else feed_channels
    # One pass over the spend feeds: each feed number maps to its channel label.
    feed_label = rules.lookup_value(F.col("feed").cast("string"),
                                    {str(k): v for k, v in feed_channels.items()}, None)
    labelled_spend = (spend.withColumn("source", feed_label).where(F.col("source").isNotNull())
                      .select("source", "store_name", "date", F.col("clicks").cast("long").alias("clicks"),
                              F.col("cost").cast(COST_TYPE).alias("cost")))
    parts = [labelled_spend]
    parts += [label_costs(commission_daily, commission_channel),
              label_costs(coupon_cost, coupon_channel),
              label_costs(click_cost, click_channel)]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out

