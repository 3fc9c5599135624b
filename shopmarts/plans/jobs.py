"""Catalogue of the ready-to-run jobs, by name, for the command line and tests.

Every job is a function ``(spark, data_dir) -> DataFrame`` over the shop
extracts in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shopmarts.plans import chains as ch
from shopmarts.plans import ledger_jobs as lg
from shopmarts.plans import models as ml
from shopmarts.plans import marketing_jobs as mk
from shopmarts.plans import ledger_changes as lc
from shopmarts.plans import mart_changes as mc
from shopmarts.plans import order_profit as op
from shopmarts.plans import order_reports as orp
from shopmarts.plans import quality as qa
from shopmarts.plans import reports as rp
from shopmarts.streaming import jobs as st

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "current_orders": mk.current_orders,
    "net_order_value": mk.net_order_value,
    "daily_orders": mk.daily_orders,
    "current_traffic": mk.current_traffic,
    "stacked_facts": mk.stacked_facts,
    "source_medium_split": mk.source_medium_split,
    "traffic_channels": mk.traffic_channels,
    "attributed_orders": mk.attributed_orders,
    "store_view_projects": mk.store_view_projects,
    "monthly_commission": mk.monthly_commission,
    "commission_daily_cost": mk.commission_daily_cost,
    "coupon_partner_cost": mk.coupon_partner_cost,
    "per_click_cost": mk.per_click_cost,
    "reported_spend": mk.reported_spend,
    "channel_costs": mk.channel_costs,
    "unattached_costs": mk.unattached_costs,
    "marketing_mart": mk.marketing_mart,
    "marketing_mart_conserved": mk.marketing_mart_conserved,
    "refresh_marketing_mart": mk.refresh_marketing_mart,
    "mart_conservation_check": mk.mart_conservation_check,
    "build_calendar": mk.build_calendar,
    "current_order_lines": lg.current_order_lines,
    "movements": lg.movements,
    "expanded_lines": lg.expanded_lines,
    "line_revenue_proration": lg.line_revenue_proration,
    "orphan_order_lines": lg.orphan_order_lines,
    "partial_shipments": lg.partial_shipments,
    "item_ledger": lg.item_ledger,
    "published_ledger": lg.published_ledger,
    "ledger_key_collisions": lg.ledger_key_collisions,
    "refresh_ledger": lg.refresh_ledger,
    "channel_roi": rp.channel_roi,
    "conversion_by_channel": rp.conversion_by_channel,
    "daily_channel_summary": rp.daily_channel_summary,
    "monthly_store_pnl": rp.monthly_store_pnl,
    "return_rate_by_sku": rp.return_rate_by_sku,
    "top_skus_by_margin": rp.top_skus_by_margin,
    "shipment_lag": rp.shipment_lag,
    "delivery_lag": rp.delivery_lag,
    "unshipped_backlog": rp.unshipped_backlog,
    "margin_by_manufacturer": rp.margin_by_manufacturer,
    "repeat_customers": rp.repeat_customers,
    "coupon_usage": rp.coupon_usage,
    "order_status_transitions": rp.order_status_transitions,
    "spend_restatements": rp.spend_restatements,
    "commission_rebooking": rp.commission_rebooking,
    "unclassified_sources": rp.unclassified_sources,
    "order_revenue_reconciliation": rp.order_revenue_reconciliation,
    "first_order_channel": rp.first_order_channel,
    "customer_ledger_value": rp.customer_ledger_value,
    "approx_distinct_customers": rp.approx_distinct_customers,
    "approx_order_value_quantiles": rp.approx_order_value_quantiles,
    "approx_top_skus": rp.approx_top_skus,
    "month_end_order_book": orp.month_end_order_book,
    "customer_cohorts": orp.customer_cohorts,
    "commission_audit": orp.commission_audit,
    "products_bought_together": orp.products_bought_together,
    "order_profit": op.order_profit,
    "promotion_results": op.promotion_results,
    "refund_provision": op.refund_provision,
    "refresh_ledger_by_month": lc.refresh_ledger_by_month,
    "refresh_mart_by_day": mc.refresh_mart_by_day,
    "validate_sources": qa.validate_sources,
    "related_order_chains": ch.related_order_chains,
    "return_risk_model": ml.return_risk_model,
    "daily_orders_forecast": ml.daily_orders_forecast,
    "stream_current_orders": st.stream_current_orders,
    "stream_daily_orders": st.stream_daily_orders,
    "stream_ledger_movements": st.stream_ledger_movements,
    "stream_reported_spend": st.stream_reported_spend,
    "stream_monthly_commission": st.stream_monthly_commission,
}
