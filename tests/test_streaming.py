"""Streams reach the batch result whatever the arrival order, batch size or restarts."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
import pytest

from shopmarts.plans.reference_sql import reference_sql
from shopmarts.streaming import jobs as SJ
from tests.conftest import RUN_DATE, assert_same_rows, scale_dir


def _landing_slices(table_file: str, n: int, seed: int) -> list[str]:
    """Cut a table into ``n`` shuffled slices (files), so rows arrive out of order."""
    table = pq.read_table(table_file)
    import numpy as np

    order = np.random.default_rng(seed).permutation(table.num_rows)
    shuffled = table.take(order)
    out = tempfile.mkdtemp(prefix="slices-")
    step = max(1, -(-table.num_rows // n))
    paths = []
    for i in range(0, table.num_rows, step):
        p = os.path.join(out, f"part-{i // step:04d}.parquet")
        pq.write_table(shuffled.slice(i, step), p)
        paths.append(p)
    return paths


def _feed(paths, landing):
    for p in paths:
        shutil.copy(p, os.path.join(landing, os.path.basename(p)))


@pytest.mark.parametrize("name", ["daily_orders", "current_orders", "monthly_commission"])
def test_stream_survives_restart_and_any_order(spark, name):
    data_dir = scale_dir("sf0.001")
    table = {"daily_orders": "shop_orders", "current_orders": "shop_orders",
             "monthly_commission": "affiliate_commissions"}[name]
    slices = _landing_slices(os.path.join(data_dir, f"{table}.parquet"), 7, seed=3)
    landing, work = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="work-")

    def run():
        if name == "daily_orders":
            q, sink = SJ.start_daily_orders(spark, landing, work, max_files=2)
        elif name == "current_orders":
            q, sink = SJ.start_current_orders(spark, landing, work, max_files=2)
        else:
            q, sink = SJ.start_monthly_commission(spark, landing, work, RUN_DATE, max_files=2)
        q.awaitTermination()
        return sink

    _feed(slices[:3], landing)
    run()                      # first run stops after the files present so far
    _feed(slices[3:], landing)
    sink = run()               # restart from the checkpoint with the rest
    result = sink.result()
    if name == "monthly_commission":
        result = result.select("store_name", "yearmonth", "commission")
    assert_same_rows(result, reference_sql(name), data_dir)


def test_replayed_epoch_changes_nothing(spark):
    data_dir = scale_dir("sf0.001")
    work = tempfile.mkdtemp(prefix="work-")
    sink = SJ.RetractingAggregateSink(
        spark, f"{work}/sink", ["project", "entity_id"], SJ.ORDER_STATE, SJ.daily_order_contribution,
        ["store_name", "date", "source_medium"], SJ.DAILY_ORDERS, count_col="orders")
    rows = spark.read.parquet(os.path.join(data_dir, "shop_orders.parquet")).select(*SJ.ORDER_STATE_COLUMNS)
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    sink(first, 0)
    sink(second, 1)
    sink(second, 1)            # a replay of the same epoch after a stop
    assert_same_rows(sink.result(), reference_sql("daily_orders"), data_dir)


@pytest.mark.parametrize("name", sorted(SJ.BATCH_EQUIVALENT))
def test_stream_job_equals_batch_on_odd_rows(spark, name):
    data_dir = scale_dir("odd")
    assert_same_rows(getattr(SJ, name)(spark, data_dir), reference_sql(SJ.BATCH_EQUIVALENT[name]), data_dir)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_arrival_converges_to_batch_result(spark, seed):
    import random

    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from shopmarts.operators.versions import latest_by_key
    from shopmarts.streaming.upsert import LatestRowSink, RetractingAggregateSink

    rnd = random.Random(seed)
    # Made-up change log: keys with several versions, exact copies, late low versions.
    rows = []
    for key in range(40):
        for version in rnd.sample(range(1, 9), rnd.randint(1, 4)):
            row = (key % 3, key, version, rnd.choice(["a", "b", "c"]), rnd.randint(-5, 20))
            rows.extend([row] * rnd.randint(1, 2))
    rnd.shuffle(rows)
    schema = T.StructType([T.StructField("grp", T.IntegerType()), T.StructField("id", T.IntegerType()),
                           T.StructField("version", T.LongType()), T.StructField("label", T.StringType()),
                           T.StructField("amount", T.LongType())])
    cuts = sorted(rnd.sample(range(1, len(rows)), 3))
    batches = [rows[a:b] for a, b in zip([0, *cuts], [*cuts, len(rows)])]
    work = tempfile.mkdtemp(prefix="random-")
    latest = LatestRowSink(spark, f"{work}/latest", ["id"], schema)
    totals_schema = T.StructType([T.StructField("label", T.StringType()), T.StructField("amount", T.LongType()),
                                  T.StructField("n", T.LongType())])
    totals = RetractingAggregateSink(
        spark, f"{work}/totals", ["id"], schema,
        lambda df: df.where(F.col("amount") >= 0).select("label", "amount", F.lit(1).cast("long").alias("n")),
        ["label"], totals_schema, count_col="n")
    for epoch, batch in enumerate(batches):
        df = spark.createDataFrame(batch, schema)
        latest(df, epoch)
        totals(df, epoch)
    everything = spark.createDataFrame(rows, schema)
    expected = latest_by_key(everything, ["id"])
    got = latest.result()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    want = {r.label: (r.amount, r.n) for r in expected.where(F.col("amount") >= 0).groupBy("label")
            .agg(F.sum("amount").alias("amount"), F.count(F.lit(1)).alias("n")).collect()}
    assert {r.label: (r.amount, r.n) for r in totals.result().collect()} == want


def _orders_sink(spark, work, **options):
    return SJ.LatestRowSink(spark, work, ["project", "entity_id"], SJ.ORDER_STATE, **options)


def _total_size(folder):
    return sum(os.path.getsize(os.path.join(root, f)) for root, _, files in os.walk(folder) for f in files)


def test_a_stop_while_rows_or_marker_are_written_is_survived(spark, monkeypatch):
    orders = spark.read.parquet(os.path.join(scale_dir("sf0.001"), "shop_orders.parquet")).select(*SJ.ORDER_STATE_COLUMNS)
    work = tempfile.mkdtemp(prefix="stage-")
    sink = _orders_sink(spark, work)
    sink(orders.where("entity_id % 2 = 0"), 0)
    before = sink.result().count()
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        def stop(*_, **__):
            raise InterruptedError

        patched.setattr(spark, "createDataFrame", stop)  # the rows are written, the marker isn't
        sink(orders, 1)
    os.makedirs(f"{work}/markers/unfinished/_temporary/0")  # what an interrupted write of the marker leaves behind
    assert sink.result().count() == before
    _orders_sink(spark, work)(orders, 1)
    assert_same_rows(sink.result().select("project", "entity_id", "version"),
                     "SELECT project, entity_id, max(version) AS version FROM shop_orders GROUP BY ALL", scale_dir("sf0.001"))


def test_a_small_batch_on_a_large_result_writes_little(spark, tmp_path):
    orders = spark.read.parquet(os.path.join(scale_dir("sf0.1"), "shop_orders.parquet")).select(*SJ.ORDER_STATE_COLUMNS)
    totals = SJ.RetractingAggregateSink(spark, f"{tmp_path}/totals", ["project", "entity_id"], SJ.ORDER_STATE, SJ.daily_order_contribution,
                                        ["store_name", "date", "source_medium"], SJ.DAILY_ORDERS, count_col="orders")
    for name, sink in (("latest", _orders_sink(spark, f"{tmp_path}/latest")), ("totals", totals)):
        sink(orders, 0)
        whole = _total_size(tmp_path / name)
        sink(orders.where("entity_id % 5000 = 7"), 1)
        assert _total_size(tmp_path / name) - whole < whole / 20


def test_merged_batches_give_the_same_result(spark, tmp_path):
    data_dir = scale_dir("sf0.001")
    orders = spark.read.parquet(os.path.join(data_dir, "shop_orders.parquet")).select(*SJ.ORDER_STATE_COLUMNS)
    sink = SJ.RetractingAggregateSink(spark, str(tmp_path), ["project", "entity_id"], SJ.ORDER_STATE, SJ.daily_order_contribution,
                                      ["store_name", "date", "source_medium"], SJ.DAILY_ORDERS, count_col="orders", merge_after=2)
    for epoch, batch in enumerate(orders.randomSplit([1.0] * 5, seed=2)):
        sink(batch, epoch)
        sink(batch, epoch)
        assert len(sink.changes.completed()) <= 2
    assert_same_rows(sink.result(), reference_sql("daily_orders"), data_dir)


def test_a_stream_refuses_another_run_date(spark):
    import datetime as dt
    import tempfile

    import pytest

    work = tempfile.mkdtemp(prefix="work-")
    SJ.keep_run_date(spark, work, RUN_DATE)
    SJ.keep_run_date(spark, work, RUN_DATE)
    with pytest.raises(ValueError, match="as of"):
        SJ.keep_run_date(spark, work, RUN_DATE + dt.timedelta(days=31))


def test_a_backlog_is_taken_in_portions(spark, tmp_path, monkeypatch):
    landing = str(tmp_path / "orders")
    spark.read.parquet(f"{scale_dir('sf0.001')}/shop_orders.parquet").repartition(3).write.parquet(landing)
    monkeypatch.setattr(SJ, "BATCH_BYTES", 1)  # a batch takes one file at least
    query, _ = SJ.start_current_orders(spark, landing, str(tmp_path / "work"))
    query.awaitTermination()
    assert sum(p["numInputRows"] > 0 for p in query.recentProgress) == 3
