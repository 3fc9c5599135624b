"""Ready-to-run marketing jobs: each takes ``(spark, data_dir)`` and returns a lazy DataFrame.

``data_dir`` holds the shop's extracts as ``<table>.parquet``. Every job reads
whole tables; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.functions import money, text
from shopmarts.operators import costs as C
from shopmarts.operators import marketing as M
from shopmarts.operators.calendar import calendar_from_span
from shopmarts.plans import marts, refresh
from shopmarts.plans.context import run_date, marketing_inputs, sources
from shopmarts.plans.quality import validate_sources
from shopmarts.session import publish_root

MART_TABLE = "marketing_mart"
MART_SOURCES = ("shop_orders", "traffic_daily", "ad_spend", "affiliate_commissions")  # its change logs
_MONEY = T.DecimalType(28, 2)
_MART_TYPES = {"date": T.DateType(), "days_in_month": T.IntegerType(), "grand_total": _MONEY, "grand_total_shipped": _MONEY, "cost": _MONEY,
               **dict.fromkeys(["orders", "orders_shipped", *M.TRAFFIC_MEASURES, "clicks"], T.LongType())}
MART_SCHEMA = T.StructType([T.StructField(name, _MART_TYPES.get(name, T.StringType())) for name in [
    *M.FACT_COLUMNS, "week_from_to", "yearweek", "yearmonth", "yearquarter", "month_year", "year", "days_in_month",
    "utm_source", "utm_medium", "source", "clicks", "cost", "store_name_filter", "project"]])


def current_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of every order: the order input of both marts."""
    return M.current_orders(sources(spark, data_dir)["shop_orders"])


def net_order_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net value of each current order, unfloored (partner fees) and floored at 0 (reporting)."""
    return current_orders(spark, data_dir).select(
        "project", "entity_id", money.net_order_value().alias("net"),
        money.net_order_value(floor=True).alias("net_floored"))


def daily_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, shipped orders and value per trimmed store, order day and source/medium."""
    return marketing_inputs(sources(spark, data_dir)).daily_orders()


def current_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current daily traffic per store group, day and source/medium after restatements."""
    return M.current_traffic(sources(spark, data_dir)["traffic_daily"])


def stacked_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and session rows stacked with zeroed missing measures."""
    return marketing_inputs(sources(spark, data_dir)).stacked_facts()


def source_medium_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct traffic or order ``source / medium`` key split back into its parts."""
    src = sources(spark, data_dir)
    keys = (src["traffic_daily"].select("source_medium")
            .unionByName(src["shop_orders"].select(text.source_medium().alias("source_medium")))
            .where(F.col("source_medium").isNotNull()).distinct())
    return keys.select("source_medium", text.split_source().alias("utm_source"),
                       text.split_medium().alias("utm_medium"))


def traffic_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel of each distinct traffic ``source / medium`` by the ordered patterns."""
    keys = (sources(spark, data_dir)["traffic_daily"].select("source_medium")
            .where(F.col("source_medium").isNotNull()).distinct())
    return keys.select("source_medium", M.traffic_channel().alias("source"))


ATTRIBUTED_COLUMNS = ["project", "entity_id", "status", "store_name", "last_increment_id", "created_at",
                      "shipment_created_at", "rma_created_at", "grand_total", "source_medium", "source"]


def attributed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-order channel from coupon and source/medium rules, with unfloored value and key dates."""
    return marketing_inputs(sources(spark, data_dir)).attributed_orders().select(*ATTRIBUTED_COLUMNS)


def store_view_projects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each store group's store view and the project that owns the view."""
    src = sources(spark, data_dir)
    groups = (src["store_groups"].select("store_group_nm")
              .unionByName(src["traffic_daily"].select(F.col("store_name").alias("store_group_nm")))
              .distinct())
    return M.store_view_projects(groups, src["group_views"], src["store_views"]).select(
        "store_group_nm", "view_name", "project")


def monthly_commission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Affiliate commission per store group and booking month."""
    commissions = C.current_commissions(sources(spark, data_dir)["affiliate_commissions"])
    return C.monthly_commission(commissions, run_date(spark))


def commission_daily_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's commission spread evenly over its days before the run date."""
    src = sources(spark, data_dir)
    monthly = C.monthly_commission(C.current_commissions(src["affiliate_commissions"]), run_date(spark))
    return C.spread_daily(monthly, src["date_parts"], run_date(spark))


def coupon_partner_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue-share cost of the coupon partner per store group."""
    return C.revenue_share_cost(marketing_inputs(sources(spark, data_dir)).attributed_orders())


def per_click_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost of the per-session traffic partner on matching current traffic."""
    return C.per_click_cost(current_traffic(spark, data_dir))


def reported_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest reported clicks and spend per ad platform, store group and day."""
    return C.reported_spend(sources(spark, data_dir)["ad_spend"])


def channel_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """All advertising costs as one set labelled by channel, store group and day."""
    return marketing_inputs(sources(spark, data_dir)).channel_costs(run_date(spark))


def unattached_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost rows the mart loses because no session row has their store group, day and channel."""
    inputs = marketing_inputs(sources(spark, data_dir))
    # Session rows are exactly the current traffic rows, so the order side of the facts is not built.
    sessions = (M.session_fact_rows(inputs.traffic)
                .select(F.col("short_store_name").alias("__s_store"), F.col("date").alias("__s_date"),
                        F.lower(M.traffic_channel()).alias("__s_source"))
                .distinct().withColumn("__seen", F.lit(True)))
    costs = inputs.channel_costs(run_date(spark))
    # An anti join would be pushed into every kind of cost, each building the session keys again.
    matched = costs.join(sessions, (F.col("store_name") == F.col("__s_store"))
                         & (F.col("date") == F.col("__s_date"))
                         & (F.lower(F.col("source")) == F.col("__s_source")), "left")
    return matched.where(F.col("__seen").isNull()).select(costs.columns)


def marketing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily marketing mart, costs attached by a plain left join (the standard mode)."""
    return marts.marketing_mart(marketing_inputs(sources(spark, data_dir)), run_date(spark), marts.AS_WRITTEN)


def marketing_mart_conserved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The marketing mart attaching each cost exactly once and keeping unmatched costs."""
    return marts.marketing_mart(marketing_inputs(sources(spark, data_dir)), run_date(spark), marts.CONSERVE)


def refresh_marketing_mart(spark: SparkSession, data_dir: str, table: str = MART_TABLE) -> DataFrame:
    """Rebuild the marketing mart and publish it as a stored table; returns the table's contents.

    The mart's change logs are checked first. The table is pointed at the new rows once they are all
    written, so a run that fails leaves the previous contents in place.
    """
    validate_sources(spark, data_dir, MART_SOURCES)
    refresh.full_refresh(spark, marketing_mart(spark, data_dir), table, MART_SCHEMA, publish_root(spark), sort_by=["date", "store_name_filter"])
    return spark.table(table)


CONSERVATION_MEASURES = ["orders", "orders_shipped", "grand_total", "sessions", "users", "pageviews",
                         "clicks", "cost"]


def _measure_totals(df: DataFrame, measures: list[str], out: str) -> DataFrame:
    """One row per measure with its total (NULLs skipped): all are summed in one pass, then the single row is turned."""
    totals = df.agg(*[F.sum(F.col(m).cast("decimal(38,2)")).alias(m) for m in measures])
    return totals.unpivot([], measures, "measure", out)


def mart_conservation_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the mart's totals drift from its inputs through duplicated and lost rows."""
    inputs = marketing_inputs(sources(spark, data_dir))
    mart = marts.marketing_mart(inputs, run_date(spark), marts.AS_WRITTEN)
    facts, costs = inputs.stacked_facts(), inputs.channel_costs(run_date(spark))
    source = _measure_totals(facts, CONSERVATION_MEASURES[:-2], "source_total").unionByName(
        _measure_totals(costs, ["clicks", "cost"], "source_total"))
    in_mart = _measure_totals(mart, CONSERVATION_MEASURES, "mart_total")
    names = spark.createDataFrame([(m,) for m in CONSERVATION_MEASURES], "measure string")
    zero = F.lit(0).cast("decimal(38,2)")
    return (names.join(source, "measure", "left").join(in_mart, "measure", "left")
            .select("measure",
                    F.coalesce("source_total", zero).cast("decimal(38,2)").alias("source_total"),
                    F.coalesce("mart_total", zero).cast("decimal(38,2)").alias("mart_total"))
            .withColumn("difference", (F.col("mart_total") - F.col("source_total")).cast("decimal(38,2)")))


def build_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The day calendar over the span of the stored calendar, with every label derived from the date."""
    return calendar_from_span(spark, sources(spark, data_dir)["date_parts"])
