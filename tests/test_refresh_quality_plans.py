"""Publishing, source validation, approximate reports and plan shape."""

from __future__ import annotations

import math
import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopmarts.operators.ledger import LEDGER_KEY, LEDGER_SCHEMA
from shopmarts.plans import jobs, ledger_jobs, marketing_jobs, marts, quality, refresh, reports
from shopmarts.plans.context import ledger_inputs
from shopmarts.sources.tables import Sources
from tests.conftest import RUN_DATE, duckdb_rows, scale_dir


def _ledger(spark, data_dir, drop_every=None):
    inputs = ledger_inputs(Sources(spark, data_dir))
    if drop_every:
        inputs.order_lines = inputs.order_lines.where(F.col("order_item_id") % drop_every != 0)
    return marts.item_ledger(inputs, RUN_DATE, one_per_key=True)


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_full_refresh_is_repeatable_and_safe(spark):
    data_dir, root = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="publish-")
    first_loc = refresh.full_refresh(spark, _ledger(spark, data_dir), "ledger_t", LEDGER_SCHEMA, root)
    first = spark.read.parquet(first_loc)
    assert first.count() > 0
    assert first.groupBy(*LEDGER_KEY).count().where("count > 1").count() == 0

    refresh.full_refresh(spark, _ledger(spark, data_dir), "ledger_t", LEDGER_SCHEMA, root)
    assert _same(spark.table("ledger_t"), first)

    refresh.full_refresh(spark, _ledger(spark, data_dir, drop_every=3), "ledger_t", LEDGER_SCHEMA, root)
    smaller = spark.table("ledger_t")
    assert smaller.count() < first.count()
    assert smaller.where(F.col("order_item_id").cast("long") % 3 == 0).count() == 0

    # A run that fails while writing leaves the published contents readable.
    broken = _ledger(spark, data_dir).withColumn("project", F.lit(None).cast("string"))
    with pytest.raises(Exception):
        refresh.full_refresh(spark, broken, "ledger_t", LEDGER_SCHEMA, root)
    assert _same(spark.table("ledger_t"), smaller)


def test_insert_and_truncate(spark):
    root = tempfile.mkdtemp(prefix="table-")
    refresh.create_table(spark, "ledger_i", LEDGER_SCHEMA, f"{root}/ledger_i")
    refresh.truncate_table(spark, "ledger_i", root)
    refresh.insert_select(_ledger(spark, scale_dir("sf0.001")), "ledger_i", LEDGER_SCHEMA)
    assert spark.table("ledger_i").count() > 0
    refresh.truncate_table(spark, "ledger_i", root)
    assert spark.table("ledger_i").count() == 0
    refresh.insert_select(_ledger(spark, scale_dir("sf0.001")), "ledger_i", LEDGER_SCHEMA)
    assert spark.table("ledger_i").count() > 0
    refresh.truncate_table(spark, "no_such_table", root)


def test_truncate_partitioned_table_and_required_columns(spark):
    root = tempfile.mkdtemp(prefix="table-")
    rows = _ledger(spark, scale_dir("sf0.001"))
    refresh.full_refresh(spark, rows, "ledger_p", LEDGER_SCHEMA, root, partition_by=["order_yearmonth"])
    assert spark.table("ledger_p").count() > 0
    refresh.truncate_table(spark, "ledger_p", root)
    assert spark.table("ledger_p").count() == 0
    refresh.create_table(spark, "ledger_q", LEDGER_SCHEMA, f"{root}/ledger_q")
    with pytest.raises(Exception, match="NULL in required column"):
        refresh.insert_select(rows.withColumn("project", F.lit(None).cast("string")), "ledger_q", LEDGER_SCHEMA)


def test_a_missing_value_is_reported_with_its_column(spark):
    schema = T.StructType([T.StructField("a", T.LongType(), False), T.StructField("b", T.StringType()), T.StructField("c", T.StringType(), False)])
    rows = spark.createDataFrame([(1, None, "x")], "a long, b string, c string")
    assert [tuple(r) for r in refresh.conform(rows, schema).collect()] == [(1, None, "x")]
    for column in ("a", "c"):
        broken = rows.withColumn(column, F.when(F.col("a") > 1, F.col(column)))
        with pytest.raises(Exception, match=f"NULL in required column {column}"):
            refresh.conform(broken, schema).collect()


def test_null_and_empty_text_share_a_partition(spark):
    rows = spark.createDataFrame([(1, None), (2, ""), (3, "a")], "id long, month string")
    refresh.full_refresh(spark, rows, "blanks", rows.schema, tempfile.mkdtemp(prefix="publish-"), partition_by=["month"])
    assert {(r.id, r.month) for r in spark.table("blanks").collect()} == {(1, None), (2, None), (3, "a")}


def test_partitions_may_come_and_go_between_refreshes(spark):
    root = tempfile.mkdtemp(prefix="publish-")
    schema = spark.range(1).selectExpr("id", "'a' AS month").schema
    for last, parts in ((3, ()), (5, ("month",)), (7, ()), (9, ("month",))):
        reader = spark.table("states") if spark.catalog.tableExists("states") else None
        before = reader.count() if reader else None
        refresh.full_refresh(spark, spark.range(last).selectExpr("id", "string(id % 3) AS month"), "states", schema, root, partition_by=parts)
        assert spark.table("states").count() == last and spark.table("states").columns == ["id", "month"]
        assert reader is None or reader.count() == before  # a query that has begun keeps its state
    shown = refresh.shown_table(spark, "states")
    new = spark.createDataFrame([(100, "1"), (101, "new /=")], "id long, month string")
    refresh.replace_partitions(new, "states", schema, root, "month", ["1", "2", "new /="], notes={"seen": "7"})
    assert {(r.id, r.month) for r in spark.table("states").collect()} == {(0, "0"), (3, "0"), (6, "0"), (100, "1"), (101, "new /=")}
    assert refresh.properties(spark, "states")["seen"] == "7" and spark.table(shown).count() == 9
    refresh.replace_partitions(new.where("id < 0"), "states", schema, root, "month", ["0"])
    assert {r.id for r in spark.table("states").collect()} == {100, 101}


def test_a_stop_at_any_step_leaves_a_complete_state(spark, monkeypatch):
    root, schema = tempfile.mkdtemp(prefix="publish-"), spark.range(1).schema
    refresh.full_refresh(spark, spark.range(4), "steps", schema, root, partition_by=[])
    for step in ("_write", "create_table", "show_table"):
        with monkeypatch.context() as patched, pytest.raises(InterruptedError):
            def stop(*_, **__):
                raise InterruptedError

            patched.setattr(refresh, step, stop)
            refresh.full_refresh(spark, spark.range(9), "steps", schema, root)
        assert spark.table("steps").count() == 4


def test_a_plain_table_with_the_name_is_kept(spark):
    root, schema = tempfile.mkdtemp(prefix="publish-"), spark.range(1).schema
    refresh.create_table(spark, "plain", schema, f"{root}/plain")
    refresh.insert_select(spark.range(2), "plain", schema)
    refresh.full_refresh(spark, spark.range(5), "plain", schema, root)
    assert spark.table("plain").count() == 5
    kept = [t.name for t in spark.catalog.listTables() if t.name.startswith("plain_") and spark.table(t.name).count() == 2]
    assert len(kept) == 1


def test_a_repeated_batch_is_inserted_once(spark):
    root, schema = tempfile.mkdtemp(prefix="table-"), spark.range(1).schema
    refresh.create_table(spark, "batches", schema.add("batch", "string"), f"{root}/batches", ["batch"])
    schema = spark.range(1).schema
    refresh.insert_select(spark.range(3), "batches", schema, batch="monday")
    for _ in range(2):
        refresh.insert_select(spark.range(10, 14), "batches", schema, batch="it's tuesday")
    assert spark.table("batches").count() == 7


def test_validate_sources_fails_on_clashing_versions(spark):
    src_dir, data_dir = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="clash-")
    for name in os.listdir(src_dir):
        if name != "shop_orders.parquet":
            shutil.copy(os.path.join(src_dir, name), os.path.join(data_dir, name))
    orders = spark.read.parquet(os.path.join(src_dir, "shop_orders.parquet"))
    # Made-up clash: a copy of one order version with a different status.
    clash = orders.limit(1).withColumn("status", F.lit("clashing-status"))
    orders.unionByName(clash).write.parquet(os.path.join(data_dir, "shop_orders.parquet"))
    with pytest.raises(Exception, match="source check failed"):
        quality.validate_sources(spark, data_dir)
    with pytest.raises(Exception, match="source check failed"):
        ledger_jobs.refresh_ledger(spark, data_dir)


def test_approx_distinct_customers_within_bound(spark):
    data_dir = scale_dir("sf0.1")
    got = {(r.store_name, r.yearmonth): r.customers
           for r in reports.approx_distinct_customers(spark, data_dir).collect()}
    _, exact = duckdb_rows("""
        WITH cur AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY project, entity_id ORDER BY version DESC) = 1)
        SELECT trim(store_name), strftime(created_at, '%Y%m'), count(DISTINCT customer_id)
        FROM cur WHERE customer_id != '0' GROUP BY 1, 2""", data_dir)
    assert set(got) == {(a, b) for a, b, _ in exact}
    for a, b, n in exact:
        assert abs(got[(a, b)] - n) <= 0.05 * n


def test_approx_quantiles_within_rank_bound(spark):
    data_dir = scale_dir("sf0.1")
    got = {(r.source, r.yearmonth): r for r in reports.approx_order_value_quantiles(spark, data_dir).collect()}
    attributed = jobs.JOBS["attributed_orders"](spark, data_dir).where(~F.col("status").isin("canceled", "closed"))
    values = {}
    for r in attributed.select("source", F.date_format("created_at", "yyyyMM").alias("ym"), "grand_total").collect():
        values.setdefault((r.source, r.ym), []).append(r.grand_total)
    assert set(got) == set(values)
    for k, vs in values.items():
        vs.sort()
        n = len(vs)
        assert got[k].orders == n
        for q, v in ((0.5, got[k].p50), (0.9, got[k].p90), (0.99, got[k].p99)):
            target = math.ceil(q * n)
            lo = vs.index(v) + 1
            hi = n - vs[::-1].index(v)
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9


PLAN_JOBS = ["marketing_mart", "marketing_mart_conserved", "item_ledger", "published_ledger", "channel_roi",
             "daily_channel_summary", "order_revenue_reconciliation"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_and_broadcast_dimensions(spark, name):
    df = jobs.JOBS[name](spark, scale_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan
    if name != "channel_roi":
        assert "BroadcastHashJoin" in plan


def _scans(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan parquet" in line]


def test_scans_prune_columns_and_push_filters(spark):
    data_dir = scale_dir("sf0.001")
    scans = _scans(jobs.JOBS["delivery_lag"](spark, data_dir))
    assert scans and all("tags_order" not in s and "coupon_code" not in s for s in scans)
    scans = _scans(jobs.JOBS["partial_shipments"](spark, data_dir))
    assert scans and all(" name#" not in s and "manufacturer" not in s for s in scans)
    scans = _scans(jobs.JOBS["per_click_cost"](spark, data_dir))
    assert any("PushedFilters" in s and "source_medium" in s for s in scans)


def test_keyed_write_and_keyed_refresh_leave_one_row_per_key(spark):
    data_dir, root = scale_dir("odd"), tempfile.mkdtemp(prefix="keyed-")
    orders = Sources(spark, data_dir)["shop_orders"]
    keys = orders.select("project", "entity_id").distinct().count()
    refresh.keyed_write(orders, f"{root}/orders", ["project", "entity_id"], "version")
    written = spark.read.parquet(f"{root}/orders")
    assert written.count() == keys
    assert _same(written, jobs.JOBS["current_orders"](spark, data_dir))
    loc = refresh.full_refresh(spark, orders, "orders_t", orders.schema, root,
                               key=["project", "entity_id"], order_by="version")
    assert spark.read.parquet(loc).count() == keys


def test_ledger_reports_run_over_the_published_table(spark):
    data_dir = scale_dir("sf0.001")
    from shopmarts.plans import ledger_jobs

    stored = ledger_jobs.refresh_ledger(spark, data_dir)
    for name in ["monthly_store_pnl", "return_rate_by_sku", "top_skus_by_margin", "shipment_lag",
                 "unshipped_backlog", "margin_by_manufacturer", "customer_ledger_value", "approx_top_skus"]:
        assert _same(getattr(reports, name)(spark, data_dir, ledger=stored), jobs.JOBS[name](spark, data_dir)), name


@pytest.mark.parametrize("name,columns", [
    ("marketing_mart", ["grand_total", "grand_total_shipped", "cost"]),
    ("marketing_mart_conserved", ["grand_total", "grand_total_shipped", "cost"]),
    ("daily_channel_summary", ["grand_total", "cost"]),
    ("channel_costs", ["cost"]),
    ("monthly_store_pnl", ["revenue", "cost", "margin"]),
])
def test_summed_money_keeps_its_declared_precision(spark, name, columns):
    schema = jobs.JOBS[name](spark, scale_dir("sf0.001")).schema
    assert all(schema[c].dataType.simpleString() == "decimal(28,2)" for c in columns)


def test_partitioned_refresh_is_repeatable(spark):
    from shopmarts.plans import ledger_jobs

    data_dir = scale_dir("sf0.001")
    first = ledger_jobs.refresh_ledger(spark, data_dir, partition_by=("order_yearmonth",), table="ledger_by_month")
    expected = ledger_jobs.published_ledger(spark, data_dir)
    assert _same(first.select(*expected.columns), expected)
    again = ledger_jobs.refresh_ledger(spark, data_dir, partition_by=("order_yearmonth",), table="ledger_by_month")
    assert _same(again.select(*expected.columns), expected)
    plan = again.where(F.col("order_yearmonth") == "202406")._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_yearmonth" in plan


def test_catalog_sources_feed_the_same_marts(spark):
    from shopmarts.plans.context import marketing_inputs
    from shopmarts.sources.tables import CatalogSources

    data_dir = scale_dir("sf0.001")
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_extract")
    for name in ["shop_orders", "store_groups", "traffic_daily", "date_parts", "ad_spend",
                 "affiliate_commissions", "group_views", "store_views"]:
        spark.sql(f"CREATE TABLE IF NOT EXISTS shop_extract.{name} USING parquet "
                  f"LOCATION '{os.path.join(data_dir, name + '.parquet')}'")
    from_catalog = marts.marketing_mart(marketing_inputs(CatalogSources(spark, "shop_extract")), RUN_DATE)
    assert _same(from_catalog, jobs.JOBS["marketing_mart"](spark, data_dir))


def test_validated_refresh_stops_before_writing(spark):
    from shopmarts.plans import ledger_jobs

    src_dir, data_dir = scale_dir("sf0.001"), tempfile.mkdtemp(prefix="clash-")
    for name in os.listdir(src_dir):
        if name != "order_lines.parquet":
            shutil.copy(os.path.join(src_dir, name), os.path.join(data_dir, name))
    lines = spark.read.parquet(os.path.join(src_dir, "order_lines.parquet"))
    # Made-up clash: one line version repeated with a different quantity.
    lines.unionByName(lines.limit(1).withColumn("qty_ordered", F.lit(999))).write.parquet(
        os.path.join(data_dir, "order_lines.parquet"))
    with pytest.raises(Exception, match="source check failed"):
        ledger_jobs.refresh_ledger(spark, data_dir, table="ledger_validated", validate=True)
    assert not spark.catalog.tableExists("ledger_validated")


@pytest.mark.parametrize("name,most", [("marketing_mart", 11), ("marketing_mart_conserved", 12),
                                       ("item_ledger", 6), ("published_ledger", 6), ("current_orders", 1)])
def test_static_plans_keep_their_shuffle_count(spark, name, most):
    import re

    keep = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = jobs.JOBS[name](spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in keep.items():
            spark.conf.set(k, v)
    shuffles = [line for line in plan.splitlines()
                if re.search(r"\bExchange (hashpartitioning|rangepartitioning|SinglePartition)", line)
                and "ReusedExchange" not in line]
    assert len(shuffles) <= most


@pytest.mark.parametrize("name", ["current_orders", "current_order_lines", "current_traffic", "reported_spend"])
def test_version_resolution_limits_rows_before_the_shuffle(spark, name):
    plan = jobs.JOBS[name](spark, scale_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    assert partial and exchange and min(partial) > min(exchange)


def test_a_dimension_that_grows_is_checked_again(spark):
    from shopmarts.operators.lookups import is_small

    path = tempfile.mkdtemp(prefix="dimension-") + "/d"
    spark.range(10).write.parquet(path)
    assert is_small(spark.read.parquet(path), 20)
    spark.range(50).write.mode("append").parquet(path)
    assert not is_small(spark.read.parquet(path), 20)


def test_stored_mart_holds_every_row_and_survives_a_failed_refresh(spark, monkeypatch):
    data_dir = scale_dir("sf0.001")
    mart = marketing_jobs.marketing_mart(spark, data_dir)
    marketing_jobs.refresh_marketing_mart(spark, data_dir)
    stored = marketing_jobs.refresh_marketing_mart(spark, data_dir)
    assert stored.schema.names == mart.schema.names
    assert _same(stored, mart)
    assert _same(reports.daily_channel_summary(spark, data_dir, mart=stored), reports.daily_channel_summary(spark, data_dir))
    # A refresh that breaks off while it writes.
    broken = mart.withColumn("orders", F.raise_error(F.lit("lost")).cast("long"))
    monkeypatch.setattr(marketing_jobs, "marketing_mart", lambda *_: broken)
    with pytest.raises(Exception, match="lost"):
        marketing_jobs.refresh_marketing_mart(spark, data_dir)
    assert _same(spark.table("marketing_mart"), mart)
