"""Predictive jobs: return risk of order lines and a daily order forecast per store group.

Both are built from the same current-version inputs as the marts and run on
Spark end to end: features are DataFrame columns, the return model is Spark
ML logistic regression (gradients aggregated across partitions), and the
forecast is a handful of grouped sums.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions import money, text
from shopmarts.functions.dates import date_lit, local_date
from shopmarts.operators import ledger as L
from shopmarts.operators import marketing as M
from shopmarts.plans.context import run_date, sources
from shopmarts.session import checkpoint_root

CATEGORICAL = ["project", "store_group", "source", "customer_group", "payment_method", "shipping_type",
               "attribute_set", "manufacturer"]
NUMERIC = ["log_price", "qty_ordered", "discount_share", "gift", "has_coupon", "log_order_value"]
OPEN_STATUSES_EXCLUDED = ("canceled", "closed", "complete")


def line_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current lines of current orders with model features and movement flags.

    ``shipped``/``returned``: the line has a current regular shipment / return.
    """
    src = sources(spark, data_dir)
    lines = L.current_order_lines(src["order_lines"])
    flags = (L.movements(src["shipment_lines"], src["return_lines"])
             .groupBy("project", "order_item_id")
             .agg(F.max(F.when(F.col("type") == L.SHIPMENT_TYPE_CODE, 1).otherwise(0)).alias("shipped"),
                  F.max(F.when(F.col("type") == L.RETURN_TYPE_CODE, 1).otherwise(0)).alias("returned")))
    orders = M.with_store_group(M.current_orders(src["shop_orders"]), src["store_groups"],
                                text.trimmed("store_name"), "store_group")
    order_cols = orders.select(
        F.col("project").alias("__o_project"), F.col("entity_id").alias("__o_id"), "store_group", "status",
        M.order_channel().alias("source"), "customer_group", "payment_method", "shipping_type",
        F.col("coupon_code").isNotNull().cast("double").alias("has_coupon"),
        F.log1p(F.greatest(money.net_order_value(), F.lit(0)).cast("double")).alias("log_order_value"),
        local_date("created_at").alias("order_date"))
    row_total = F.col("row_total").cast("double")
    return (lines.join(order_cols, (F.col("project") == F.col("__o_project")) & (F.col("order_id") == F.col("__o_id")),
                       "inner")
            .join(flags, ["project", "order_item_id"], "left")
            .select("project", "order_item_id", "order_id", "sku", "status", "order_date",
                    *[c for c in CATEGORICAL if c != "project"],
                    F.log1p(F.col("price").cast("double")).alias("log_price"),
                    F.col("qty_ordered").cast("double").alias("qty_ordered"),
                    F.when(row_total > 0, 1 - F.col("row_total_with_discount").cast("double") / row_total)
                    .otherwise(0.0).alias("discount_share"),
                    (F.col("is_gift") == "1").cast("double").alias("gift"),
                    "has_coupon", "log_order_value",
                    F.coalesce("shipped", F.lit(0)).alias("shipped"),
                    F.coalesce("returned", F.lit(0)).cast("double").alias("returned")))


def return_risk_pipeline(reg_param: float = 0.05, max_iter: int = 100) -> Pipeline:
    indexers = [StringIndexer(inputCol=c, outputCol=f"{c}__idx", handleInvalid="keep") for c in CATEGORICAL]
    encoder = OneHotEncoder(inputCols=[f"{c}__idx" for c in CATEGORICAL],
                            outputCols=[f"{c}__vec" for c in CATEGORICAL], handleInvalid="keep")
    assembler = VectorAssembler(inputCols=[f"{c}__vec" for c in CATEGORICAL] + NUMERIC, outputCol="features")
    model = LogisticRegression(featuresCol="features", labelCol="returned", regParam=reg_param,
                               maxIter=max_iter, standardization=True)
    return Pipeline(stages=[*indexers, encoder, assembler, model])


def _fill_categories(df: DataFrame) -> DataFrame:
    return df.fillna({c: "(none)" for c in CATEGORICAL})


def fit_return_risk(training: DataFrame) -> PipelineModel:
    """Fit the return model on shipped lines (label: the line has a return)."""
    return return_risk_pipeline().fit(_fill_categories(training.where(F.col("shipped") == 1)))


def score_return_risk(model: PipelineModel, lines: DataFrame) -> DataFrame:
    """Probability that each line is returned once shipped."""
    scored = model.transform(_fill_categories(lines))
    return scored.select(*lines.columns, vector_to_array("probability")[1].alias("return_risk"))


def return_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return risk of every open line (not shipped, order still open), learnt from shipped lines."""
    checkpoint_root(spark)  # the features are checkpointed to the shared work folder
    features = line_features(spark, data_dir).checkpoint()
    model = fit_return_risk(features)
    open_lines = features.where((F.col("shipped") == 0) & ~F.col("status").isin(*OPEN_STATUSES_EXCLUDED))
    return score_return_risk(model, open_lines).select(
        "project", "order_item_id", "order_id", "sku", "store_group", "source", "return_risk")


def daily_group_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per store group and day (current versions, revenue statuses, grouped stores only)."""
    src = sources(spark, data_dir)
    orders = M.current_orders(src["shop_orders"]).where(~F.col("status").isin(*R.EXCLUDED_STATUSES))
    grouped = M.with_store_group(orders, src["store_groups"], text.trimmed("store_name"), "store_group")
    return (grouped.where(F.col("store_group").isNotNull())
            .groupBy("store_group", local_date("created_at").alias("date"))
            .agg(F.count(F.lit(1)).alias("orders")))


def daily_group_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions per store group and day from current traffic rows."""
    traffic = M.current_traffic(sources(spark, data_dir)["traffic_daily"])
    return traffic.groupBy(F.col("store_name").alias("store_group"), "date").agg(F.sum("sessions").alias("sessions"))


def forecast_daily_orders(daily: DataFrame, cutoff: dt.date, horizon_days: int = 28,
                          profile_half_life: float = 26.0, level_half_life: float = 3.0, value: str = "orders",
                          out: str = "forecast_orders") -> DataFrame:
    """Seasonal forecast per store group for the ``horizon_days`` (at most 300) from ``cutoff``.

    forecast(day) = level x weekday factor x season factor, learned from the whole history. The level is
    the mean of all days and the weekday factor a weekday's share of them; both weigh weeks less the
    older they are, by half for every half-life (in weeks). The season factor compares the four weeks
    around the day with the four before the cutoff in all earlier years. Days without orders count as
    0: means are sums over a known number of days, so no calendar grid is built.
    """
    weeks_ahead = range(-(-horizon_days // 7))
    day = F.date_diff("date", F.lit(cutoff))
    year = F.floor((335 - day) / 364)  # 52 weeks each, beginning four weeks before the cutoff's day
    week = F.floor((-day - 1) / 7)
    decayed = lambda half_life: F.col(value) * F.pow(F.lit(0.5), week / half_life)
    around = lambda w: F.sum(F.when(F.abs(day + 364 * year - 7 * w - 3) <= 13, F.col(value)).otherwise(0)) * (28 / 27)
    by_year = (daily.where(F.col("date") < date_lit(cutoff)).groupBy("store_group", year.alias("year"))
               .agg(F.max(week).alias("oldest"), F.sum(decayed(level_half_life)).alias("level"),
                    F.min(day + 364 * year).alias("begin"),
                    F.sum(F.when(day + 364 * year < 0, F.col(value)).otherwise(0)).alias("before"),
                    *[F.sum(F.when(F.weekday("date") == k, decayed(profile_half_life)).otherwise(0)).alias(f"weekday_{k}") for k in range(7)],
                    *[around(w).alias(f"season_{w}") for w in weeks_ahead]))
    # A year tells about the season if it has a following and if its data cover the weeks before the cutoff's day.
    known = (F.col("year") > 0) & (F.col("begin") < -21)
    seasonal = lambda c: F.sum(F.when(known, F.col(c)).otherwise(0)) + 50.0  # few orders move the factor little
    fade = 0.5 ** (1 / level_half_life)
    per_group = by_year.groupBy("store_group").agg(
        (F.sum("level") * (1 - fade) / (7 * (1 - F.pow(F.lit(fade), F.max("oldest") + 1)))).alias("level"),
        F.array(*[F.sum(f"weekday_{k}") for k in range(7)]).alias("weekdays"),
        F.array(*[seasonal(f"season_{w}") / seasonal("before") for w in weeks_ahead]).alias("seasons"))
    days = per_group.select("*", F.posexplode(F.sequence(F.lit(cutoff), F.lit(cutoff + dt.timedelta(days=horizon_days - 1)))).alias("ahead", "date"))
    total = F.aggregate("weekdays", F.lit(0.0), lambda a, x: a + x)
    weekday = F.when(total > 0, 7 * F.col("weekdays")[F.weekday("date")] / total).otherwise(1.0)
    season = F.col("seasons")[F.floor(F.col("ahead") / 7).cast("int")]
    return days.select("store_group", "date", (F.col("level") * weekday * season).alias(out))


def daily_orders_forecast(spark: SparkSession, data_dir: str, horizon_days: int = 28) -> DataFrame:
    """Daily orders and sessions forecast per store group for the four weeks after the run date.

    Orders and sessions are forecast by the same weekday-seasonal method;
    ``forecast_conversion`` is their ratio (NULL without sessions). A group
    with history on only one side gets NULL on the other.
    """
    orders = forecast_daily_orders(daily_group_orders(spark, data_dir), run_date(spark), horizon_days)
    sessions = forecast_daily_orders(daily_group_sessions(spark, data_dir), run_date(spark), horizon_days,
                                     value="sessions", out="forecast_sessions")
    both = orders.join(sessions, ["store_group", "date"], "full")
    return both.select("store_group", "date", "forecast_orders", "forecast_sessions",
                       F.when(F.col("forecast_sessions") > 0, F.col("forecast_orders") / F.col("forecast_sessions"))
                       .alias("forecast_conversion"))
