"""Held-out checks of the return-risk model and the daily order forecast."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from shopmarts.plans import models
from tests.conftest import RUN_DATE, scale_dir


def _log_loss(rows):
    eps = 1e-12
    return -sum(y * math.log(max(p, eps)) + (1 - y) * math.log(max(1 - p, eps)) for y, p in rows) / len(rows)


def test_return_model_learns_a_planted_signal(spark):
    # Made-up lines: one manufacturer is almost always returned, the rest rarely.
    rows = []
    for i in range(2000):
        bad = i % 5 == 0
        rows.append(("main", i, i // 3, f"S{i % 40}", "open", dt.date(2024, 1, 1), "G", "CPC", "Retail",
                     "card", "courier", "Tools", "BadCo" if bad else f"Co{i % 7}", 5.0, 1.0, 0.1, 0.0, 0.0,
                     6.0, 1, 1.0 if (bad and i % 50 != 0) or (not bad and i % 29 == 0) else 0.0))
    cols = ["project", "order_item_id", "order_id", "sku", "status", "order_date", "store_group", "source",
            "customer_group", "payment_method", "shipping_type", "attribute_set", "manufacturer", "log_price",
            "qty_ordered", "discount_share", "gift", "has_coupon", "log_order_value", "shipped", "returned"]
    df = spark.createDataFrame(rows, cols)
    model = models.fit_return_risk(df)
    scored = models.score_return_risk(model, df).groupBy(F.col("manufacturer") == "BadCo").agg(
        F.avg("return_risk").alias("risk")).collect()
    risk = {r[0]: r["risk"] for r in scored}
    assert risk[True] > 0.6 and risk[False] < 0.15


def test_return_model_beats_base_rate_on_held_out_orders(spark):
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    features = models.line_features(spark, scale_dir("sf0.1")).where(F.col("shipped") == 1).cache()
    held_out = F.pmod(F.xxhash64("project", "order_id"), F.lit(5)) == 0
    train, test = features.where(~held_out), features.where(held_out)
    model = models.fit_return_risk(train)
    scored_df = models.score_return_risk(model, test).cache()
    scored = [(r.returned, r.return_risk) for r in scored_df.select("returned", "return_risk").collect()]
    base = train.agg(F.avg("returned")).first()[0]
    assert len(scored) > 5000
    assert _log_loss(scored) < _log_loss([(y, base) for y, _ in scored])
    auc = BinaryClassificationEvaluator(rawPredictionCol="return_risk", labelCol="returned").evaluate(scored_df)
    assert auc > 0.52


def test_forecast_reproduces_a_clean_weekly_pattern(spark):
    # Made-up history: 10 orders every Monday and 2 on other days, for 20 weeks.
    start = dt.date(2024, 1, 1)
    rows = [("G", start + dt.timedelta(days=i), 10 if (start + dt.timedelta(days=i)).weekday() == 0 else 2)
            for i in range(140)]
    daily = spark.createDataFrame(rows, "store_group string, date date, orders long")
    cutoff = start + dt.timedelta(days=140)
    got = {r.date: r.forecast_orders for r in models.forecast_daily_orders(daily, cutoff, 14).collect()}
    assert len(got) == 14
    for d, v in got.items():
        assert abs(v - (10 if d.weekday() == 0 else 2)) < 1e-9


def test_forecast_backtest_on_extract(spark):
    daily = models.daily_group_orders(spark, scale_dir("sf0.1")).cache()
    cutoff = RUN_DATE - dt.timedelta(days=28)
    fc = models.forecast_daily_orders(daily, cutoff, 28)
    actual = daily.where((F.col("date") >= F.lit(cutoff)) & (F.col("date") < F.lit(RUN_DATE)))
    total_fc = fc.agg(F.sum("forecast_orders")).first()[0]
    total_actual = actual.agg(F.sum("orders")).first()[0]
    assert fc.where(F.col("forecast_orders") < 0).count() == 0
    assert fc.groupBy("store_group", "date").count().where("count > 1").count() == 0
    assert 0.5 * total_actual <= total_fc <= 1.5 * total_actual


def test_forecast_job_covers_every_group_and_day(spark):
    fc = models.daily_orders_forecast(spark, scale_dir("sf0.01"))
    rows = fc.collect()
    assert rows and all(r.forecast_orders is None or r.forecast_orders >= 0 for r in rows)
    assert fc.groupBy("store_group", "date").count().where("count > 1").count() == 0
    per_group = fc.groupBy("store_group").count().collect()
    assert all(r["count"] == 28 for r in per_group)
    assert fc.where(F.col("forecast_sessions").isNotNull()).count() > 0


def test_forecast_keeps_old_groups_and_learns_the_season(spark):
    # Made-up history of three years: G sells twice as much in the four weeks after each cutoff day; H stopped long ago.
    cutoff = dt.date(2024, 6, 3)
    days = [cutoff - dt.timedelta(days=i) for i in range(1, 1121)]
    rows = [("G", d, 40 if (d - cutoff).days % 364 < 28 else 20) for d in days] + [("H", days[-1], 5)]
    daily = spark.createDataFrame(rows, "store_group string, date date, orders long")
    got = models.forecast_daily_orders(daily, cutoff, 28).collect()
    assert sum(r.store_group == "H" for r in got) == 28
    middle = [r.forecast_orders for r in got if r.store_group == "G" and 7 <= (r.date - cutoff).days < 21]
    assert all(33 < v < 41 for v in middle)
