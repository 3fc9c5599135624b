"""Incremental refreshes equal full rebuilds after every step, and write only what changed."""

from __future__ import annotations

import collections
import dataclasses
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from shopmarts.operators.ledger import LEDGER_KEY, LEDGER_SCHEMA
from shopmarts.plans import ledger_changes, mart_changes, marts, refresh
from shopmarts.plans.context import ledger_inputs, marketing_inputs
from shopmarts.plans.marketing_jobs import MART_SCHEMA
from shopmarts.sources.tables import Sources
from tests.conftest import scale_dir

STEPS = [(0.3, dt.date(2024, 12, 31)), (0.97, dt.date(2025, 1, 2)), (1.0, dt.date(2025, 1, 15)), (1.0, dt.date(2025, 1, 15))]


def up_to(inputs, logs, share):
    """The inputs as they stood when a share of all versions had been loaded."""
    def cut(log):
        bound = log.approxQuantile("version", [share], 0.0)[0]
        return log.where(F.col("version") <= bound)
    return dataclasses.replace(inputs, **{name: cut(getattr(inputs, name)) for name in logs})


def counted(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_ledger_updates_equal_rebuilds(spark):
    inputs, root = ledger_inputs(Sources(spark, scale_dir("sf0.001"))), tempfile.mkdtemp(prefix="publish-")
    columns = [f.name for f in LEDGER_SCHEMA.fields if f.name != "updated_at"]
    before, folders = {}, {}
    for share, as_of in STEPS:
        now = up_to(inputs, ledger_changes.LEDGER_SOURCES, share)
        found = ledger_changes.update_ledger(spark, now, as_of, "monthly_ledger", root)
        assert found.columns == ledger_changes.CHANGED_COLUMNS
        rebuilt = refresh.conform(marts.item_ledger(now, as_of, one_per_key=True), LEDGER_SCHEMA)
        assert counted(spark.table("monthly_ledger").select(columns)) == counted(rebuilt.select(columns))
        rows = {tuple(r[k] for k in LEDGER_KEY): tuple(r[c] for c in columns) for r in rebuilt.collect()}
        money = lambda rows, k: (rows[k][columns.index("grand_total")], rows[k][columns.index("margin_rub")]) if k in rows else (None, None)
        want = {k: ("added" if k not in before else "removed" if k not in rows else "changed", money(before, k), money(rows, k))
                for k in rows.keys() | before.keys() if rows.get(k) != before.get(k)}
        assert {tuple(r)[:6]: (r.change, (r.revenue_before, r.margin_before), (r.revenue_after, r.margin_after)) for r in found.collect()} == want
        months = {r[columns.index("order_yearmonth")] for k in want for r in (rows.get(k), before.get(k)) if r}
        current = refresh.partition_folders(spark, refresh.shown_table(spark, "monthly_ledger"), "order_yearmonth")
        assert {m for m in current if folders.get(m) != current[m]} <= months  # other months keep their files
        before, folders = rows, current
    assert not want


def test_mart_updates_equal_rebuilds(spark):
    inputs, root = marketing_inputs(Sources(spark, scale_dir("sf0.001"))), tempfile.mkdtemp(prefix="publish-")
    before, folders = {}, {}
    for share, as_of in STEPS:
        now = up_to(inputs, mart_changes.MART_SOURCES, share)
        found = mart_changes.update_mart(spark, now, as_of, "daily_mart", root)
        rebuilt = counted(refresh.conform(marts.marketing_mart(now, as_of), MART_SCHEMA))
        assert counted(spark.table("daily_mart")) == rebuilt
        days = collections.defaultdict(collections.Counter)
        for row, n in rebuilt.items():
            days[row[1]][row] = n
        names = [f.name for f in MART_SCHEMA.fields]
        total = lambda rows, name: sum(n * (r[names.index(name)] or 0) for r, n in rows.items())
        nothing = collections.Counter()
        sides = lambda d, f: (f(before.get(d, nothing)), f(days.get(d, nothing)))
        want = {d: (*sides(d, lambda rows: sum(rows.values())), *(x for m in ("orders", "sessions", "cost") for x in sides(d, lambda rows: total(rows, m))))
                for d in days.keys() | before.keys() if days.get(d, nothing) != before.get(d, nothing)}
        assert {r[0]: tuple(r)[1:] for r in found.collect()} == want
        current = refresh.partition_folders(spark, refresh.shown_table(spark, "daily_mart"), "date")
        assert {d for d in current if folders.get(d) != current[d]} == {d.isoformat() for d in want if d in days}
        before, folders = dict(days), current
    assert not want
