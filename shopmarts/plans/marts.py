"""The two BI marts as single lazy DataFrame plans.

``marketing_mart``: orders, web traffic and advertising cost per store, day,
traffic source and channel. Order rows and session rows are stacked, never
merged; only session rows carry cost, so a consumer sums across both kinds.

``item_ledger``: one row per shipment or return of each current order line,
with prorated revenue, cost and margin and the order's attributes.

Both read the current version of every change-log source. Shared inputs
(current orders, current traffic) are built once per plan, so Spark reuses
their exchanges instead of shuffling the same data twice.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopmarts.functions import text
from shopmarts.operators import costs as C
from shopmarts.operators import ledger as L
from shopmarts.operators import marketing as M
from shopmarts.operators.calendar import LABELS, with_date_parts
from shopmarts.operators.lookups import broadcast_if_small

MART_CALENDAR = [*LABELS, "days_in_month"]
MART_COLUMNS = [*M.FACT_COLUMNS, *MART_CALENDAR, "utm_source", "utm_medium", "source",
                "clicks", "cost", "store_name_filter", "project"]
AS_WRITTEN, CONSERVE = "as_written", "conserve"


@dataclass
class MarketingInputs:
    """Raw tables the marketing mart reads (change logs are resolved inside)."""

    shop_orders: DataFrame
    store_groups: DataFrame
    traffic_daily: DataFrame
    date_parts: DataFrame
    ad_spend: DataFrame
    affiliate_commissions: DataFrame
    group_views: DataFrame
    store_views: DataFrame
    _cache: dict = field(default_factory=dict, init=False, repr=False)

    def _memo(self, name, build):
        if name not in self._cache:
            self._cache[name] = build()
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self._memo("orders", lambda: M.current_orders(self.shop_orders))

    @property
    def traffic(self) -> DataFrame:
        return self._memo("traffic", lambda: M.current_traffic(self.traffic_daily))

    def daily_orders(self) -> DataFrame:
        return self._memo("daily", lambda: M.daily_orders(self.orders))

    def stacked_facts(self) -> DataFrame:
        return self._memo("facts", lambda: M.stack_facts(
            M.order_fact_rows(self.daily_orders(), self.store_groups),
            M.session_fact_rows(self.traffic)))

    def attributed_orders(self) -> DataFrame:
        return self._memo("attributed", lambda: M.attributed_orders(self.orders, self.store_groups))

    def channel_costs(self, as_of: dt.date) -> DataFrame:
        def build():
            commissions = C.current_commissions(self.affiliate_commissions)
            monthly = C.monthly_commission(commissions, as_of)
            return C.channel_costs(
                C.reported_spend(self.ad_spend),
                C.spread_daily(monthly, self.date_parts, as_of),
                C.revenue_share_cost(self.attributed_orders()),
                C.per_click_cost(self.traffic))
        return self._memo(("costs", as_of), build)


def classified_facts(inputs: MarketingInputs) -> DataFrame:
    """Stacked facts with calendar columns, the split ``source / medium`` and the channel."""
    facts = with_date_parts(inputs.stacked_facts(), inputs.date_parts, "date", labels=MART_CALENDAR)
    return facts.select(
        *M.FACT_COLUMNS, *MART_CALENDAR,
        text.split_source().alias("utm_source"), text.split_medium().alias("utm_medium"),
        M.traffic_channel().alias("source"))


def _cost_side(costs: DataFrame) -> DataFrame:
    return costs.select(F.col("store_name").alias("__c_store"), F.lower("source").alias("__c_source"),
                        F.col("date").alias("__c_date"), F.col("clicks").alias("__c_clicks"),
                        F.col("cost").alias("__c_cost"))


def _cost_key_matches():
    return ((F.col("short_store_name") == F.col("__c_store"))
            & (F.lower(F.col("source")) == F.col("__c_source"))
            & (F.col("date") == F.col("__c_date")))


def attach_costs_as_written(facts: DataFrame, costs: DataFrame) -> DataFrame:
    """Left join every fact row to each matching cost row (store group, channel ignoring case, day).

    A row with k matching cost rows appears k times; session rows take the
    cost row's clicks and cost, order rows get 0. Costs with no session row
    are lost. This is the mart's standard mode.
    """
    zero_cost = F.lit(0).cast(C.COST_TYPE)
    session = F.col("store_name").isNull()
    return (facts.join(_cost_side(costs), _cost_key_matches(), "left")
            .withColumn("clicks", F.when(session, F.col("__c_clicks")).otherwise(F.lit(0).cast("long")))
            .withColumn("cost", F.when(session, F.col("__c_cost")).otherwise(zero_cost))
            .drop("__c_store", "__c_source", "__c_date", "__c_clicks", "__c_cost"))


def attach_costs_conserved(facts: DataFrame, costs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Attach each cost exactly once and keep costs that match no session row.

    Costs are summed per (store group, channel ignoring case, day). Each sum
    goes to the session row with the smallest ``source_medium`` on that key;
    other session rows get NULL, order rows 0. A sum without such a session row
    becomes a cost-only row (no store, no source/medium, zero measures, its
    channel label). Totals of orders, sessions, clicks and cost equal their
    sources.

    Plan: one window over the facts, partitioned by the cost key, marks the
    taking session row; one full outer join on the same key then yields both
    the attached rows and the cost-only rows, so the facts are shuffled once.
    """
    sums = (costs.groupBy(F.col("store_name").alias("__c_store"), F.lower("source").alias("__c_source"),
                          F.col("date").alias("__c_date"))
            .agg(F.min("source").alias("__c_label"), F.sum("clicks").alias("__c_clicks"),
                 F.sum("cost").cast(C.COST_TYPE).alias("__c_cost")))
    session = F.col("store_name").isNull()
    # Session rows sort first in their key, smallest source_medium first.
    w = (Window.partitionBy("short_store_name", F.lower(F.col("source")), "date")
         .orderBy(F.col("store_name").isNotNull(), F.col("source_medium").asc_nulls_last()))
    ranked = facts.withColumn("__taker", session & (F.row_number().over(w) == 1)).withColumn("__fact", F.lit(True))
    joined = ranked.join(sums, _cost_key_matches() & F.col("__taker"), "full")
    is_fact = F.col("__fact").isNotNull()
    zero_l, zero_m = F.lit(0).cast("long"), F.lit(0).cast("decimal(28,2)")
    null_s = F.lit(None).cast("string")

    def fact_or(col: str, cost_only):
        return F.when(is_fact, F.col(col)).otherwise(cost_only).alias(col)

    cal = calendar.select(F.col("date").alias("__k_date"), *[F.col(c).alias(f"__k_{c}") for c in MART_CALENDAR])
    out = joined.select(
        fact_or("store_name", null_s), fact_or("date", F.col("__c_date")), fact_or("source_medium", null_s),
        *[fact_or(m, zero_l) for m in ["orders", "orders_shipped"]],
        *[fact_or(m, zero_m) for m in ["grand_total", "grand_total_shipped"]],
        *[fact_or(m, zero_l) for m in M.TRAFFIC_MEASURES],
        fact_or("short_store_name", F.col("__c_store")),
        *[F.col(c) for c in MART_CALENDAR],
        fact_or("utm_source", null_s), fact_or("utm_medium", null_s), fact_or("source", F.col("__c_label")),
        F.when(~is_fact | session, F.col("__c_clicks")).otherwise(zero_l).alias("clicks"),
        F.when(~is_fact | session, F.col("__c_cost")).otherwise(zero_m).alias("cost"),
        is_fact.alias("__fact"))
    # Calendar columns of cost-only rows come from a broadcast lookup of their day.
    with_cal = out.join(broadcast_if_small(cal), (~F.col("__fact")) & (F.col("date") == F.col("__k_date")), "left")
    return with_cal.select(
        *M.FACT_COLUMNS, *[F.coalesce(F.col(c), F.col(f"__k_{c}")).alias(c) for c in MART_CALENDAR],
        "utm_source", "utm_medium", "source", "clicks", "cost")


def attach_costs(facts: DataFrame, costs: DataFrame, calendar: DataFrame, mode: str = AS_WRITTEN) -> DataFrame:
    """Attach cost rows to classified facts in one of the two modes (see the functions above).

    In ``conserve`` mode, cost-only rows get their calendar columns from ``calendar``.
    """
    if mode == AS_WRITTEN:
        return attach_costs_as_written(facts, costs)
    if mode == CONSERVE:
        return attach_costs_conserved(facts, costs, calendar)
    raise ValueError(f"unknown cost mode {mode!r}")


def marketing_mart(inputs: MarketingInputs, as_of: dt.date, mode: str = AS_WRITTEN) -> DataFrame:
    """The daily marketing mart.

    ``mode='as_written'`` attaches costs by a plain left join (rows repeat when
    several cost rows match; costs without a session row are lost);
    ``mode='conserve'`` attaches each summed cost once and keeps unmatched costs.
    """
    rows = attach_costs(classified_facts(inputs), inputs.channel_costs(as_of), inputs.date_parts, mode)
    viewed = M.store_view_projects(rows, inputs.group_views, inputs.store_views, group_col="short_store_name")
    return viewed.withColumnRenamed("view_name", "store_name_filter").select(*MART_COLUMNS)


@dataclass
class LedgerInputs:
    """Raw tables the item ledger reads (change logs are resolved inside)."""

    order_lines: DataFrame
    shipment_lines: DataFrame
    return_lines: DataFrame
    shop_orders: DataFrame
    date_parts: DataFrame

    def lines(self) -> DataFrame:
        return L.current_order_lines(self.order_lines)

    def movements(self) -> DataFrame:
        return L.movements(self.shipment_lines, self.return_lines)

    def orders(self) -> DataFrame:
        return M.current_orders(self.shop_orders)


def item_ledger(inputs: LedgerInputs, as_of: dt.date, one_per_key: bool = False) -> DataFrame:
    """The item ledger in its 79 published columns; ``one_per_key`` gives the refreshed table's rows."""
    hot = L.find_hot_keys(inputs.order_lines, inputs.shipment_lines, inputs.return_lines)
    return L.ledger_rows(inputs.lines(), inputs.movements(), inputs.orders(), inputs.date_parts,
                         as_of, one_per_key=one_per_key, hot=hot)

