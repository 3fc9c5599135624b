"""Invariants of the operators on the extracts and on shuffled copies of them."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from shopmarts.operators import costs as C
from shopmarts.operators.versions import latest_by_key
from shopmarts.plans import ledger_jobs, marts
from shopmarts.plans.context import marketing_inputs
from shopmarts.sources.schemas import VERSIONED_KEYS
from shopmarts.sources.tables import Sources
from tests.conftest import RUN_DATE, scale_dir


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_latest_by_key_is_idempotent_and_order_free(spark):
    src = Sources(spark, scale_dir("odd"))
    for table, key in VERSIONED_KEYS.items():
        df = src[table]
        once = latest_by_key(df, key)
        assert _same(latest_by_key(once, key), once)
        shuffled = df.repartition(7, F.rand(seed=11)).sortWithinPartitions(F.rand(seed=5))
        assert _same(latest_by_key(shuffled, key), once)
        assert once.groupBy(*key).count().where("count > 1").count() == 0


def test_stacking_preserves_every_measure(spark):
    inputs = marketing_inputs(Sources(spark, scale_dir("sf0.01")))
    facts = inputs.stacked_facts()
    daily, traffic = inputs.daily_orders(), inputs.traffic
    for m in ["orders", "orders_shipped", "grand_total", "grand_total_shipped"]:
        assert facts.agg(F.sum(m)).first()[0] == daily.agg(F.sum(m)).first()[0]
    for m in ["sessions", "users", "new_users", "pageviews", "session_duration"]:
        assert facts.agg(F.sum(m)).first()[0] == traffic.agg(F.sum(m)).first()[0]


def test_conserved_mart_keeps_totals(spark):
    inputs = marketing_inputs(Sources(spark, scale_dir("sf0.01")))
    mart = marts.marketing_mart(inputs, RUN_DATE, marts.CONSERVE)
    facts, costs = inputs.stacked_facts(), inputs.channel_costs(RUN_DATE)
    for m, src in [("orders", facts), ("sessions", facts), ("grand_total", facts), ("clicks", costs), ("cost", costs)]:
        assert mart.agg(F.sum(m)).first()[0] == src.agg(F.sum(m)).first()[0], m


def test_spread_loses_less_than_a_cent_per_day(spark):
    src = Sources(spark, scale_dir("sf0.01"))
    monthly = C.monthly_commission(C.current_commissions(src["affiliate_commissions"]), RUN_DATE)
    daily = C.spread_daily(monthly, src["date_parts"], RUN_DATE)
    closed = monthly.where(F.col("yearmonth") < "202501")
    per_month = (daily.groupBy("store_name", F.date_format("date", "yyyyMM").alias("yearmonth"))
                 .agg(F.sum("cost").alias("spread"), F.count(F.lit(1)).alias("days")))
    rows = closed.join(per_month, ["store_name", "yearmonth"]).collect()
    assert rows
    for r in rows:
        assert abs(r.commission - r.spread) < Decimal("0.01") * r.days


def test_full_shipments_conserve_line_value_within_a_cent_each(spark):
    from shopmarts.plans import ledger_jobs

    per_line = (ledger_jobs._expanded(spark, scale_dir("sf0.01"))
                .where((F.col("shipment_type") == "shipment") & (F.col("qty_returned") == 0))
                .groupBy("project", "order_item_id")
                .agg(F.sum("movement_qty").alias("moved"), F.count(F.lit(1)).alias("n"),
                     F.sum("row_total").alias("gross"), F.sum("grand_total").alias("net"),
                     F.first("qty_shipped").alias("shipped")))
    lines = ledger_jobs.current_order_lines(spark, scale_dir("sf0.01")).select(
        "project", "order_item_id", F.col("row_total").alias("line_gross"),
        F.col("row_total_with_discount").alias("line_net"))
    # Lines whose shipments add up to the shipped quantity: the parts must add up to the whole.
    full = per_line.where((F.col("moved") == F.col("shipped")) & (F.col("shipped") > 0)).join(
        lines, ["project", "order_item_id"])
    assert full.count() > 100
    drift = full.where((F.col("line_gross") - F.col("gross") < 0) | (F.col("line_gross") - F.col("gross") >= F.col("n") * 0.01)
                       | (F.col("line_net") - F.col("net") < 0) | (F.col("line_net") - F.col("net") >= F.col("n") * 0.01))
    assert drift.where(F.col("line_gross") >= 0).count() == 0


def test_cent_allocation_matches_exact_decimals(spark):
    import random

    from shopmarts.functions import money

    rnd = random.Random(17)
    # Made-up amounts, including negatives, zero and odd cents.
    cases = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, rnd.randint(0, 60), rnd.randint(1, 60)) for _ in range(3000)]
    cases += [(Decimal("100.00"), 1, 3), (Decimal("-45.00"), 1, 3), (Decimal("0.01"), 1, 2), (Decimal("-0.01"), 1, 2)]
    df = spark.createDataFrame(cases, "amount decimal(18,2), m int, s int")
    got = df.select(money.allocate(F.col("amount"), F.col("m"), F.col("s")).alias("v")).collect()
    for (amount, m, s), row in zip(cases, got):
        cents = int(amount * 100) * m
        q = abs(cents) // s * (1 if cents >= 0 else -1)
        assert row.v == Decimal(q) / 100, (amount, m, s, row.v)


def test_consecutive_pairs_split_a_hot_key_correctly(spark):
    from shopmarts.operators.sequences import consecutive_pairs

    # Made-up sequence: one hot key with 3000 steps of version numbers as long as real ones, plus small keys.
    rows = [("hot", 173_500_000_000_000_000 + v * 86_400_000_007, f"s{v % 7}") for v in range(3000)] + [(f"k{i}", v, f"s{(i + v) % 3}")
                                                           for i in range(50) for v in range(3)]
    df = spark.createDataFrame(rows, "k string, v long, s string")
    expected = []
    by_key = {}
    for k, v, s in sorted(rows):
        by_key.setdefault(k, []).append(s)
    for k, seq in by_key.items():
        expected += [(k, a, b) for a, b in zip(seq, seq[1:])]
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            got = consecutive_pairs(df.repartition(16), ["k"], ["v"], "s", hot_rows=400)  # 15 slices of the hot key
            assert sorted(tuple(r) for r in got.collect()) == sorted(expected)
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_run_date_setting_moves_clock_dependent_jobs(spark):
    import datetime as dt

    from shopmarts.plans import marketing_jobs
    from shopmarts.plans.context import RUN_DATE_CONF

    data_dir = scale_dir("sf0.01")
    src = Sources(spark, data_dir)
    spark.conf.set(RUN_DATE_CONF, "2024-10-10")
    try:
        got = marketing_jobs.commission_daily_cost(spark, data_dir)
        expected = C.spread_daily(C.monthly_commission(C.current_commissions(src["affiliate_commissions"]),
                                                       dt.date(2024, 10, 10)), src["date_parts"], dt.date(2024, 10, 10))
        assert _same(got, expected)
        assert got.agg(F.max("date")).first()[0] == dt.date(2024, 10, 9)
    finally:
        spark.conf.unset(RUN_DATE_CONF)
    assert marketing_jobs.commission_daily_cost(spark, data_dir).agg(F.max("date")).first()[0] == dt.date(2025, 1, 14)


def test_source_medium_split_matches_python_on_random_keys(spark):
    import random

    from shopmarts.functions import text

    rnd = random.Random(5)
    # Made-up keys assembled from separator fragments, spaces and empty parts.
    parts = ["a", "bb", " / ", "/", " ", "", " /", "/ ", "(none)"]
    keys = ["".join(rnd.choice(parts) for _ in range(rnd.randint(0, 6))) for _ in range(400)] + [None]
    df = spark.createDataFrame([(k,) for k in keys], "source_medium string")
    got = [(r[0], r[1], r[2]) for r in df.select("source_medium", text.split_source(), text.split_medium()).collect()]
    for key, source, medium in got:
        if key is None:
            assert (source, medium) == (None, None)
        else:
            pieces = key.split(" / ")
            assert (source, medium) == (pieces[0], pieces[1] if len(pieces) > 1 else ""), key


def test_business_day_matches_python_across_time_zones(spark):
    import datetime as dt
    import random

    from shopmarts.functions.dates import local_date

    rnd = random.Random(9)
    # Made-up wall-clock times, including ones near midnight and DST changes in many zones.
    stamps = [dt.datetime(2019, 1, 1) + dt.timedelta(seconds=rnd.randint(0, 8 * 365 * 86400)) for _ in range(500)]
    stamps += [dt.datetime(2024, 3, 31, 1, 30), dt.datetime(2024, 10, 27, 2, 30), dt.datetime(2020, 12, 31, 21, 0)]
    df = spark.createDataFrame([(s,) for s in stamps], "ts timestamp_ntz")
    keep = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ["UTC", "Europe/Moscow", "America/New_York"]:
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = [r[0] for r in df.select(local_date("ts", 3)).collect()]
            assert got == [(s + dt.timedelta(hours=3)).date() for s in stamps], zone
    finally:
        spark.conf.set("spark.sql.session.timeZone", keep)


def test_hot_lines_and_orders_are_spread_without_changing_the_ledger(spark, monkeypatch):
    """One line gets very many movements and one order very many lines; both are copies of real rows with new numbers."""
    from shopmarts.operators import ledger as L
    from shopmarts.operators import skew
    from shopmarts.plans import marts
    from shopmarts.plans.context import ledger_inputs

    inputs = ledger_inputs(Sources(spark, scale_dir("sf0.001")))
    line = inputs.lines().join(inputs.shipment_lines, ["project", "order_item_id"], "left_semi").first()
    numbers = spark.range(3000).select((F.col("id") + 10**9).alias("number"))
    moved = inputs.shipment_lines.where(F.col("order_item_id") == line.order_item_id).limit(1).drop("shipment_item_id")
    inputs.shipment_lines = inputs.shipment_lines.unionByName(moved.crossJoin(numbers.withColumnRenamed("number", "shipment_item_id")))
    more = inputs.order_lines.where(F.col("order_item_id") == line.order_item_id).limit(1).drop("order_item_id").withColumn("is_last_edition", F.lit(1))
    inputs.order_lines = inputs.order_lines.unionByName(more.crossJoin(numbers.withColumnRenamed("number", "order_item_id")))
    assert L.find_hot_keys(inputs.order_lines, inputs.shipment_lines, inputs.return_lines) == L.HotKeys()
    plain = marts.item_ledger(inputs, RUN_DATE, one_per_key=True).collect()
    monkeypatch.setattr(skew, "HOT_ROWS", 500)
    hot = L.find_hot_keys(inputs.order_lines, inputs.shipment_lines, inputs.return_lines)
    assert hot.lines.first().order_item_id == line.order_item_id and hot.orders.first().order_id == line.order_id
    items = skew.sliced(L.movements(inputs.shipment_lines, inputs.return_lines), hot.lines, F.col("shipment_item_id"))
    assert items.where(F.col("order_item_id") == line.order_item_id).select(skew.SLICE).distinct().count() >= 12
    for one_per_key in (True, False):
        spread = marts.item_ledger(inputs, RUN_DATE, one_per_key=one_per_key).collect()
        want = plain if one_per_key else None
        if want is None:
            monkeypatch.undo()
            want = marts.item_ledger(inputs, RUN_DATE).collect()
        assert sorted(map(repr, spread)) == sorted(map(repr, want))
