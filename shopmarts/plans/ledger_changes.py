"""Brings the stored item ledger up to date from what changed in its sources.

A new version of a line, a movement or an order touches the ledger rows of a few lines. Only these are
computed again and compared with what is stored, and only the order months in which a row differs are
written. Readers see the ledger before or after, never in between.
"""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts import rulesets as R
from shopmarts.functions.dates import local_date, yearmonth
from shopmarts.operators import ledger as L
from shopmarts.plans import changes as C
from shopmarts.plans import marts, refresh
from shopmarts.plans.context import ledger_inputs, run_date, sources
from shopmarts.plans.ledger_jobs import LEDGER_SOURCES
from shopmarts.session import publish_root, written

MONTH = "order_yearmonth"
MONTHLY_LEDGER_TABLE = "item_ledger_by_month"
SORT_BY = ["project", "store_name", "order_item_id"]
LINE, ORDER = ["project", "order_item_id"], ["project", "order_id"]
CHANGED_COLUMNS = [*L.LEDGER_KEY, "change", "revenue_before", "revenue_after", "margin_before", "margin_after"]


def touched_lines(inputs: marts.LedgerInputs, seen: dict[str, int]) -> DataFrame:
    """Order lines whose ledger rows the versions after ``seen`` can change: project, order_item_id.

    A movement touches every line that any of its versions names, as it may have moved between lines.
    """
    lines = inputs.order_lines
    orders = C.newer(inputs.shop_orders, seen["shop_orders"]).select("project", F.col("entity_id").alias("order_id")).distinct()
    found = [C.newer(lines, seen["order_lines"]).select(*LINE), lines.select(*LINE, "order_id").join(orders, ORDER, "left_semi").select(*LINE)]
    for name, moves, key in (("shipment_lines", inputs.shipment_lines, "shipment_item_id"), ("return_lines", inputs.return_lines, "id")):
        moved = C.newer(moves, seen[name]).select("project", key).distinct()
        found.append(moves.select(*LINE, key).join(moved, ["project", key], "left_semi").select(*LINE))
    return functools.reduce(DataFrame.unionByName, found).distinct()


def about_lines(inputs: marts.LedgerInputs, touched: DataFrame) -> marts.LedgerInputs:
    """The ledger's inputs cut down to what the touched lines need: all versions of them, their movements and orders."""
    def moves_of(moves: DataFrame, key: str) -> DataFrame:
        # Which version of a movement is current shows only in all of them, also those that name other lines.
        ids = moves.select(*LINE, key).join(touched, LINE, "left_semi").select("project", key).distinct()
        return moves.join(ids, ["project", key], "left_semi")

    lines = C.rows_with_keys(inputs.order_lines, touched, "order_item_id")
    orders = written(lines.select("project", F.col("order_id").alias("entity_id")).distinct(), "ledger-changes")
    return marts.LedgerInputs(
        order_lines=lines, shipment_lines=moves_of(inputs.shipment_lines, "shipment_item_id"), return_lines=moves_of(inputs.return_lines, "id"),
        shop_orders=C.rows_with_keys(inputs.shop_orders, orders, "entity_id"), date_parts=inputs.date_parts)


def ledger_differences(old: DataFrame, new: DataFrame) -> DataFrame:
    """Keys that two sets of ledger rows don't share or whose rows differ in more than updated_at.

    Returns the key, change (added, removed, changed), revenue and margin before and after, and the
    order month before and after.
    """
    content = [f.name for f in L.LEDGER_SCHEMA.fields if f.name not in (*L.LEDGER_KEY, "updated_at")]
    side = lambda rows, name: rows.select(*L.LEDGER_KEY, F.struct(*content).alias(name))
    both = side(old, "old").join(side(new, "new"), L.LEDGER_KEY, "full").where(~F.col("old").eqNullSafe(F.col("new")))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(*L.LEDGER_KEY, change.alias("change"),
                       F.col("old.grand_total").alias("revenue_before"), F.col("new.grand_total").alias("revenue_after"),
                       F.col("old.margin_rub").alias("margin_before"), F.col("new.margin_rub").alias("margin_after"),
                       F.col(f"old.{MONTH}").alias("month_before"), F.col(f"new.{MONTH}").alias("month_after"))


def update_ledger(spark: SparkSession, inputs: marts.LedgerInputs, as_of: dt.date, table: str, root: str) -> DataFrame:
    """Bring the published ledger ``table`` up to date and return the rows that changed (``CHANGED_COLUMNS``).

    The first run builds it whole, split by order month. Later runs go on after the versions seen by the
    last one; rows that no change touches keep their updated_at. The calendar is taken as fixed: after a
    change there, publish under a new name.
    """
    logs = {name: getattr(inputs, name) for name in LEDGER_SOURCES}
    seen, notes = C.seen_versions(spark, table, LEDGER_SOURCES), C.marks(logs)
    if seen is None:
        rows = marts.item_ledger(inputs, as_of, one_per_key=True)
        refresh.full_refresh(spark, rows, table, L.LEDGER_SCHEMA, root, partition_by=[MONTH], sort_by=SORT_BY, notes=notes)
        stored = spark.table(table)
        return ledger_differences(stored.limit(0), stored).select(*CHANGED_COLUMNS)
    touched = written(touched_lines(inputs, seen), "ledger-changes")
    if touched.isEmpty():
        nothing = spark.createDataFrame([], L.LEDGER_SCHEMA)
        return ledger_differences(nothing, nothing).select(*CHANGED_COLUMNS)
    part = about_lines(inputs, touched)
    new = written(refresh.conform(marts.item_ledger(part, as_of, one_per_key=True), L.LEDGER_SCHEMA), "ledger-changes")
    # Stored rows of a line lie in the month of one of its versions; months are few, whatever the size of the ledger.
    day = local_date("created_at", R.LEDGER_OFFSET_HOURS)
    months = [r[0] for r in part.order_lines.select(yearmonth(day)).distinct().collect()]
    names = touched.select("project", F.col("order_item_id").cast("string").alias("order_item_id"))
    stored = spark.table(refresh.shown_table(spark, table))
    old = stored.where(F.col(MONTH).isin(months)).join(names, LINE, "left_semi")
    found = written(ledger_differences(old, new), "ledger-changes")
    both = found.select(F.explode(F.array("month_before", "month_after")).alias("month"))
    rewritten = [r["month"] for r in both.where("month is not null").distinct().collect()]
    kept = stored.where(F.col(MONTH).isin(rewritten)).join(names, LINE, "left_anti")
    refresh.replace_partitions(kept.unionByName(new.where(F.col(MONTH).isin(rewritten))), table, L.LEDGER_SCHEMA, root, MONTH, rewritten,
                               sort_by=SORT_BY, notes=notes)
    return found.select(*CHANGED_COLUMNS)


def refresh_ledger_by_month(spark: SparkSession, data_dir: str, table: str = MONTHLY_LEDGER_TABLE) -> DataFrame:
    """Bring the stored ledger, split by order month, up to date with a folder of extracts; returns what changed."""
    return update_ledger(spark, ledger_inputs(sources(spark, data_dir)), run_date(spark), table, publish_root(spark))
