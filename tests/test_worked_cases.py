"""Hand-derived cases for the operators, on small rows built here (all made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shopmarts.functions import money, text
from shopmarts.functions.dates import local_date
from shopmarts.operators import costs as C
from shopmarts.operators import ledger as L
from shopmarts.operators import marketing as M
from shopmarts.operators.calendar import build_calendar
from shopmarts.plans import marts
from shopmarts.sources import schemas as S
from tests.conftest import scale_dir

D = Decimal
TS = dt.datetime(2024, 3, 1, 10, 0)


def _rows(spark, schema, rows):
    names = schema.fieldNames()
    full = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(full, schema)


def _line(item, ordered, shipped, returned, row_total, disc, ret_amount, cost, version=1, edition=1):
    return dict(project="main", order_item_id=item, version=version, order_id=1, is_last_edition=edition,
                created_at=TS, qty_ordered=ordered, qty_shipped=shipped, qty_returned=returned, cost=D(cost),
                row_total=D(row_total), row_total_with_discount=D(disc), returned_amount=D(ret_amount),
                is_gift="0", manufacturer="M", name="N", price=D("1.00"), product_id="P",
                retail_price=D("1.00"), related_order_increment_id="", sku=f"S{item}", special_price=D("1.00"))


def test_ledger_proration_worked_lines(spark):
    lines = _rows(spark, S.ORDER_LINES, [
        _line(1, 3, 3, 1, "100.00", "90.00", "45.00", "20.00"),
        _line(2, 2, 0, 0, "50.00", "45.00", "0.00", "10.00"),
        _line(3, 1, 0, 0, "50.00", "45.00", "0.00", "10.00"),
        _line(4, 2, 2, 0, "50.00", "45.00", "0.00", "10.00"),
    ])
    ships = _rows(spark, S.SHIPMENT_LINES, [
        dict(shipment_item_id=11, project="main", order_item_id=1, type=0, qty=1, created_at=TS, version=1),
        dict(shipment_item_id=12, project="main", order_item_id=1, type=0, qty=2, created_at=TS, version=1),
        dict(shipment_item_id=31, project="main", order_item_id=3, type=0, qty=1, created_at=TS, version=1),
    ])
    rets = _rows(spark, S.RETURN_LINES, [
        dict(id=13, project="main", order_item_id=1, qty=1, created_at=TS, version=1),
        dict(id=41, project="main", order_item_id=4, qty=1, created_at=TS, version=1),
    ])
    out = L.prorate(L.expand_lines(L.current_order_lines(lines), L.movements(ships, rets)))
    got = sorted((r.order_item_id, r.shipment_type, r.qty, r.shipped_qty, r.row_total, r.grand_total,
                  r.total_cost, r.margin_rub) for r in out.collect())
    assert got == sorted([
        (1, "shipment", 1, 1, D("33.33"), D("30.00"), D("20.00"), D("10.00")),
        (1, "shipment", 2, 2, D("66.66"), D("60.00"), D("40.00"), D("20.00")),
        (1, "rma", 1, -1, D("-45.00"), D("-15.00"), D("-20.00"), D("5.00")),
        (2, "w/o shipment", 2, 0, D("50.00"), D("0.00"), D("20.00"), D("-20.00")),
        (3, "shipment", 1, 1, D("0.00"), D("0.00"), D("10.00"), D("0.00")),
        (4, "rma", 1, -1, D("0.00"), D("0.00"), D("-10.00"), D("0.00")),
    ])


def test_latest_version_decides_status(spark):
    base = dict(project="main", entity_id=7, store_name="Kormix", last_order_id="7", last_increment_id="7",
                created_at=TS, updated_at=TS, subtotal=D("10.00"), shipping_amount=D("0.00"),
                discount_amount=D("0.00"), giftcard_amount=D("0.00"), customer_id="1", ext_type="x",
                store_id="1", utm_source="google", utm_medium="cpc")
    orders = _rows(spark, S.SHOP_ORDERS, [dict(base, version=1, status="processing"),
                                          dict(base, version=2, status="canceled")])
    assert M.daily_orders(M.current_orders(orders)).count() == 0


def test_business_day_shift(spark):
    df = spark.createDataFrame([(dt.datetime(2020, 12, 31, 20, 59, 59),), (dt.datetime(2020, 12, 31, 21, 0, 0),)],
                               "ts timestamp_ntz")
    assert [r[0] for r in df.select(local_date("ts", 3)).collect()] == [dt.date(2020, 12, 31), dt.date(2021, 1, 1)]


def test_source_medium_split(spark):
    df = spark.createDataFrame([("abc",), ("a / b / c",), (None,)], "source_medium string")
    got = [(r[0], r[1]) for r in df.select(text.split_source(), text.split_medium()).collect()]
    assert got == [("abc", ""), ("a", "b"), (None, None)]


def test_traffic_channel_rules(spark):
    df = spark.createDataFrame([("google / cpc",), ("Google / cpc",), ("flocktory / cpc",),
                                ("shareXbasket / link",), (None,)], "source_medium string")
    got = [r[0] for r in df.select(M.traffic_channel()).collect()]
    assert got == ["Google Ads", "CPC", "Flocktory", "Share Basket", "Остальное"]


def test_coupon_outranks_source_medium(spark):
    df = spark.createDataFrame([("GFC-10", "google", "cpc"), ("x-G4С", None, None), (None, "google", "cpc")],
                               "coupon_code string, utm_source string, utm_medium string")
    assert [r[0] for r in df.select(M.order_channel()).collect()] == ["Get4Click", "Get4Click", "Google Ads"]


def test_commission_booking_month(spark):
    df = spark.createDataFrame([(dt.datetime(2023, 11, 30, 12), dt.datetime(2023, 12, 2, 9))],
                               "created_at timestamp_ntz, updated_at timestamp_ntz")
    assert df.select(C.booking_month(dt.date(2024, 1, 20))).first()[0] == "202312"


@pytest.mark.parametrize("as_of,expected_days,expected_cost", [
    (dt.date(2024, 1, 20), 31 + 19, {"202312": D("100.00"), "202401": D("100.00")}),
])
def test_spread_over_month_days(spark, as_of, expected_days, expected_cost):
    monthly = spark.createDataFrame([("G", "202312", D("3100.00")), ("G", "202401", D("1900.00"))],
                                    "store_name string, yearmonth string, commission decimal(28,2)")
    cal = build_calendar(spark, dt.date(2023, 12, 1), dt.date(2024, 2, 29))
    rows = C.spread_daily(monthly, cal, as_of).collect()
    assert len(rows) == expected_days
    assert all(r.cost == expected_cost[f"{r.date.year}{r.date.month:02d}"] for r in rows)


def test_spread_current_month_on_the_first_and_closed_month(spark):
    monthly = spark.createDataFrame([("G", "202402", D("100.00"))],
                                    "store_name string, yearmonth string, commission decimal(28,2)")
    cal = build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 3, 31))
    assert C.spread_daily(monthly, cal, dt.date(2024, 2, 1)).count() == 0
    rows = C.spread_daily(monthly, cal, dt.date(2024, 3, 1)).collect()
    assert len(rows) == 29 and {r.cost for r in rows} == {D("3.44")}


def test_revenue_share_truncates_per_order(spark):
    df = spark.createDataFrame(
        [("A", "main", dt.date(2024, 1, 1), D("1000.99"), "complete", "Get4Click"),
         ("Kormix", "main", dt.date(2024, 1, 1), D("1000.99"), "complete", "Get4Click"),
         ("B", "main", dt.date(2024, 1, 2), D("-50.00"), "complete", "Get4Click"),
         ("C", "main", dt.date(2024, 1, 3), D("70.00"), "canceled", "Get4Click")],
        "store_name string, project string, created_at date, grand_total decimal(18,2), status string, source string")
    got = {r.store_name: r.cost for r in C.revenue_share_cost(df).collect()}
    assert got == {"A": D("40.03"), "Kormix": D("60.05"), "B": D("-2.00"), "C": D("0.00")}


def _facts(spark):
    rows = [("Shop", dt.date(2024, 1, 5), "yandex / cpc", 2, 1, D("10.00"), D("5.00"), 0, 0, 0, 0, 0, "G"),
            (None, dt.date(2024, 1, 5), "yandex / cpc", 0, 0, D("0.00"), D("0.00"), 7, 5, 1, 9, 30, "G")]
    schema = ("store_name string, date date, source_medium string, orders long, orders_shipped long, "
              "grand_total decimal(28,2), grand_total_shipped decimal(28,2), sessions long, users long, "
              "new_users long, pageviews long, session_duration long, short_store_name string")
    facts = spark.createDataFrame(rows, schema)
    for c in marts.MART_CALENDAR:
        facts = facts.withColumn(c, F.lit(None).cast("int" if c == "days_in_month" else "string"))
    return facts.select("*", text.split_source().alias("utm_source"), text.split_medium().alias("utm_medium"),
                        M.traffic_channel().alias("source"))


def _calendar(spark):
    return build_calendar(spark, dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def _costs(spark, rows):
    return spark.createDataFrame(rows, "source string, store_name string, date date, clicks long, cost decimal(28,2)")


def test_cost_attachment_modes(spark):
    costs = _costs(spark, [("Яндекс.Директ", "G", dt.date(2024, 1, 5), 3, D("50.00")),
                           ("яндекс.директ", "G", dt.date(2024, 1, 5), 1, D("15.00"))])
    written = marts.attach_costs_as_written(_facts(spark), costs).collect()
    assert len(written) == 4
    assert sum(r.cost for r in written) == D("65.00") and sum(r.orders for r in written) == 4
    assert sum(r.sessions for r in written) == 14
    rows = marts.attach_costs_conserved(_facts(spark), costs, _calendar(spark)).collect()
    assert len(rows) == 2
    assert sum((r.cost or 0) for r in rows) == D("65.00") and sum(r.orders for r in rows) == 2
    assert sum((r.clicks or 0) for r in rows) == 4 and sum(r.sessions for r in rows) == 7


def test_cost_without_session_row(spark):
    costs = _costs(spark, [("Google Ads", "G", dt.date(2024, 1, 5), 3, D("50.00"))])
    written = marts.attach_costs_as_written(_facts(spark), costs).collect()
    assert sum((r.cost or 0) for r in written) == 0
    rows = marts.attach_costs_conserved(_facts(spark), costs, _calendar(spark)).collect()
    extra_rows = [r for r in rows if r.store_name is None and r.source_medium is None]
    assert len(rows) == 3 and len(extra_rows) == 1
    extra = extra_rows[0]
    assert (extra.cost, extra.clicks, extra.source, extra.short_store_name) == (D("50.00"), 3, "Google Ads", "G")
    assert (extra.orders, extra.sessions, extra.yearmonth, extra.days_in_month) == (0, 0, "202401", 31)


def test_one_row_per_ledger_key_prefers_later_return(spark):
    lines = _rows(spark, S.ORDER_LINES, [_line(1, 2, 2, 1, "100.00", "90.00", "45.00", "20.00")])
    ships = _rows(spark, S.SHIPMENT_LINES, [dict(shipment_item_id=5, project="main", order_item_id=1, type=0,
                                                 qty=2, created_at=TS, version=1)])
    rets = _rows(spark, S.RETURN_LINES, [dict(id=5, project="main", order_item_id=1, qty=1,
                                              created_at=TS + dt.timedelta(days=3), version=1)])
    rows = L.prorate(L.expand_lines(L.current_order_lines(lines), L.movements(ships, rets)))
    kept = L.keep_one_per_ledger_key(rows).collect()
    assert [r.shipment_type for r in kept] == ["rma"]
    assert rows.count() == 2


def test_net_order_value_floor(spark):
    df = spark.createDataFrame([(D("10.00"), D("5.00"), D("1.00"), D("20.00"))],
                               "subtotal decimal(18,2), shipping_amount decimal(18,2), "
                               "discount_amount decimal(18,2), giftcard_amount decimal(18,2)")
    r = df.select(money.net_order_value(), money.net_order_value(floor=True)).first()
    assert (r[0], r[1]) == (D("-6.00"), D("0.00"))


def test_generated_calendar_equals_stored_calendar(spark):
    stored = spark.read.parquet(f"{scale_dir('sf0.001')}/date_parts.parquet")
    lo, hi = stored.agg(F.min("date"), F.max("date")).first()
    built = build_calendar(spark, lo, hi)
    assert built.count() == stored.count()
    assert built.exceptAll(stored.select(*built.columns)).count() == 0
    assert stored.select(*built.columns).exceptAll(built).count() == 0


def test_rule_compilers_agree_including_quoted_patterns(spark):
    from shopmarts.functions import rules

    # Made-up values: one pattern holds a quote, which forces the Column-built chain.
    values = [("it's / cpc",), ("a_b / email",), ("axb / email",), ("google / cpc",), (None,)]
    df = spark.createDataFrame(values, "source_medium string")
    plain = [("a_b / %", "Any one character"), ("google / cpc", "Google Ads"), ("% / email", "Email")]
    via_sql = [r[0] for r in df.select(rules.first_match("source_medium", plain, "Other")).collect()]
    via_cols = [r[0] for r in df.select(rules.first_match(F.col("source_medium"), plain, "Other")).collect()]
    assert via_sql == via_cols == ["Other", "Any one character", "Any one character", "Google Ads", "Other"]
    escaped = [("it's%", "Quoted"), ("a\\_b / %", "Literal underscore"), ("% / email", "Email")]
    got = [r[0] for r in df.select(rules.first_match("source_medium", escaped, "Other")).collect()]
    assert got == ["Quoted", "Literal underscore", "Email", "Other", "Other"]
