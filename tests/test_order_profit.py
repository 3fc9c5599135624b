"""Order profit, promotions and refund provisions against plain sums over the collected ledger."""

from __future__ import annotations

import collections
import datetime as dt
from decimal import Decimal

import pytest

from shopmarts.plans import ledger_jobs, marketing_jobs, order_profit
from tests.conftest import scale_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    data_dir = scale_dir(request.param)
    return data_dir, ledger_jobs.item_ledger(spark, data_dir).collect()


def test_order_profit_divides_all_costs(spark, case):
    data_dir, ledger = case
    earned = collections.defaultdict(lambda: [Decimal(0), Decimal(0)])
    for r in ledger:
        earned[r.project, int(r.order_id)][0] += r.grand_total
        earned[r.project, int(r.order_id)][1] += r.margin_rub
    cents, labels, groups = collections.Counter(), {}, collections.defaultdict(list)
    for c in marketing_jobs.channel_costs(spark, data_dir).collect():
        key = (c.store_name, c.date, c.source.lower())
        cents[key] += int((c.cost or 0) * 100)
        labels[key] = c.source
    for o in marketing_jobs.attributed_orders(spark, data_dir).collect():
        if o.status not in ("canceled", "closed"):
            groups[o.store_name, o.created_at, o.source.lower()].append((o.project, o.entity_id, o.source))
    want = set()
    for key in cents.keys() | groups.keys():
        orders = sorted(groups[key])
        for i, (project, entity, source) in enumerate(orders):
            share = Decimal(cents[key] // len(orders) + (i < cents[key] % len(orders))) / 100
            revenue, margin = earned[project, entity]
            want.add((*key[:2], source, project, entity, revenue, margin, share, margin - share))
        if not orders and cents[key]:
            share = Decimal(cents[key]) / 100
            want.add((*key[:2], labels[key], None, None, Decimal(0), Decimal(0), share, -share))
    found = [tuple(r) for r in order_profit.order_profit(spark, data_dir).collect()]
    assert len(found) == len(want) and set(found) == want


def test_promotion_results_equal_plain_sums(spark, case):
    data_dir, ledger = case
    want = collections.defaultdict(lambda: [set(), 0, Decimal(0), 0, Decimal(0), Decimal(0)])
    for r in ledger:
        if r.shipment_type in ("shipment", "rma"):
            for rule in {x.strip(" ") for x in (r.item_rule_ids or "").split(",")} - {""} or {None}:
                w = want[r.project, rule]
                if r.shipment_type == "shipment":
                    w[0].add(r.order_item_id)
                    w[1] += r.qty
                    w[2] += r.row_total - r.row_total_with_discount
                else:
                    w[3] += r.qty
                w[4] += r.grand_total
                w[5] += r.margin_rub
    found = {tuple(r)[:2]: tuple(r)[2:] for r in order_profit.promotion_results(spark, data_dir).collect()}
    assert found == {k: (len(w[0]), *w[1:]) for k, w in want.items()}


def test_refund_provision_equals_its_definition(spark, case):
    data_dir, ledger = case
    rows = [r for r in ledger if r.shipment_created_at and r.shipment_created_at <= dt.date(2024, 12, 31)]
    number = lambda d: d.year * 12 + d.month
    first = {}
    for r in rows:
        if r.shipment_type == "shipment":
            line = (r.project, r.order_item_id)
            first[line] = min(first.get(line, r.shipment_created_at), r.shipment_created_at)
    shipped, refunds = collections.Counter(), collections.Counter()
    for r in rows:
        start = first.get((r.project, r.order_item_id))
        if start and r.shipment_type == "shipment":
            shipped[r.project, number(start)] += r.grand_total
        elif start and r.shipment_type == "rma":
            refunds[r.project, number(start), max(number(r.shipment_created_at) - number(start), 0)] -= r.grand_total
    end, want = 2024 * 12 + 12, {}
    for (project, month), total in shipped.items():
        share = 0.0
        for age in range(end - month + 1, end - min(m for p, m in shipped if p == project) + 1):
            base = sum(v for (p, m), v in shipped.items() if p == project and end - m >= age)
            back = sum(v for (p, m, a), v in refunds.items() if p == project and a == age)
            share += float(back) / float(base) if base else 0.0
        back = sum(v for (p, m, _), v in refunds.items() if (p, m) == (project, month))
        want[project, f"{(month - 1) // 12}{(month - 1) % 12 + 1:02d}"] = (total, back, pytest.approx(float(total) * share))
    assert {tuple(r)[:2]: tuple(r)[2:] for r in order_profit.refund_provision(spark, data_dir).collect()} == want
