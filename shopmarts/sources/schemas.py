"""Declared schemas of the shop's raw extracts and the keys of their versioned tables.

Fact tables are change logs: a key can appear in several versions, and the row
with the highest ``version`` is the current one. Rows equal in key and version
are load retries (exact copies).
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 2)
PRICE = T.DecimalType(12, 2)


def _struct(fields: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampNTZType()
_D = T.DateType()

SHOP_ORDERS = _struct([
    ("project", _S), ("entity_id", _L), ("version", _L), ("store_name", _S), ("status", _S),
    ("last_order_id", _S), ("last_increment_id", _S), ("created_at", _TS), ("updated_at", _TS),
    ("shipment_created_at", _TS), ("rma_created_at", _TS), ("delivery_date", _D),
    ("complete_date", _S), ("subtotal", MONEY), ("shipping_amount", MONEY),
    ("discount_amount", MONEY), ("giftcard_amount", MONEY), ("coupon_code", _S),
    ("utm_source", _S), ("utm_medium", _S), ("utm_campaign", _S), ("utm_content", _S),
    ("utm_term", _S), ("city", _S), ("region", _S), ("country_id", _S), ("customer_group", _S),
    ("customer_id", _S), ("ext_type", _S), ("partner_id", _S), ("payment_method", _S),
    ("rule_ids", _S), ("shipping_description", _S), ("shipping_method", _S),
    ("shipping_type", _S), ("staff_id", _S), ("store_id", _S), ("tags_customer", _S),
    ("tags_order", _S),
])

ORDER_LINES = _struct([
    ("project", _S), ("order_item_id", _L), ("version", _L), ("order_id", _L),
    ("is_last_edition", _I), ("created_at", _TS), ("qty_ordered", _I), ("qty_shipped", _I),
    ("qty_returned", _I), ("cost", MONEY), ("row_total", MONEY), ("row_total_with_discount", MONEY),
    ("returned_amount", MONEY), ("attribute_set", _S), ("business_group", _S), ("is_gift", _S),
    ("item_rule_ids", _S), ("manufacturer", _S), ("name", _S), ("parent_group_product_sku", _S),
    ("price", PRICE), ("product_id", _S), ("retail_price", MONEY),
    ("related_order_increment_id", _S), ("sku", _S), ("special_price", MONEY),
])

SHIPMENT_LINES = _struct([
    ("shipment_item_id", _L), ("project", _S), ("order_item_id", _L), ("type", _I), ("qty", _I),
    ("created_at", _TS), ("version", _L),
])

RETURN_LINES = _struct([
    ("id", _L), ("project", _S), ("order_item_id", _L), ("qty", _I), ("created_at", _TS),
    ("version", _L),
])

TRAFFIC_DAILY = _struct([
    ("store_name", _S), ("date", _D), ("source_medium", _S), ("sessions", _L), ("users", _L),
    ("new_users", _L), ("pageviews", _L), ("session_duration", _L), ("version", _L),
])

AD_SPEND = _struct([
    ("feed", _I), ("store_name", _S), ("date", _D), ("clicks", _L), ("cost", MONEY),
    ("version", _L),
])

AFFILIATE_COMMISSIONS = _struct([
    ("id", _L), ("store_name", _S), ("created_at", _TS), ("updated_at", _TS),
    ("final_commission", MONEY), ("status", _S), ("order_increment_id", _S), ("version", _L),
])

STORE_GROUPS = _struct([("store_name", _S), ("store_group_nm", _S)])

GROUP_VIEWS = _struct([("store_group_nm", _S), ("view_name", _S)])

STORE_VIEWS = _struct([
    ("store_id", _L), ("name", _S), ("code", _S), ("project", _S), ("is_active", _I),
])

DATE_PARTS = _struct([
    ("date", _D), ("week_from_to", _S), ("yearweek", _S), ("yearmonth", _S), ("yearquarter", _S),
    ("month_year", _S), ("year", _S), ("days_in_month", _I),
])

SCHEMAS: dict[str, T.StructType] = {
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "shipment_lines": SHIPMENT_LINES,
    "return_lines": RETURN_LINES,
    "traffic_daily": TRAFFIC_DAILY,
    "ad_spend": AD_SPEND,
    "affiliate_commissions": AFFILIATE_COMMISSIONS,
    "store_groups": STORE_GROUPS,
    "group_views": GROUP_VIEWS,
    "store_views": STORE_VIEWS,
    "date_parts": DATE_PARTS,
}

# Business key of each versioned change-log table; ``version`` orders its rows.
VERSIONED_KEYS: dict[str, tuple[str, ...]] = {
    "shop_orders": ("project", "entity_id"),
    "order_lines": ("project", "order_item_id"),
    "shipment_lines": ("project", "shipment_item_id"),
    "return_lines": ("project", "id"),
    "traffic_daily": ("store_name", "date", "source_medium"),
    "ad_spend": ("feed", "store_name", "date"),
    "affiliate_commissions": ("id",),
}

VERSION_COLUMN = "version"
