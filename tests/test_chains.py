"""Order chains agree with a brute-force breadth-first search."""

from __future__ import annotations

from collections import deque

from shopmarts.operators.ledger import current_order_lines
from shopmarts.operators.marketing import current_orders
from shopmarts.plans.chains import order_edges, related_order_chains, resolve_roots
from shopmarts.sources.tables import Sources
from tests.conftest import scale_dir


def brute_force(edges):
    """For each node with edges: (smallest reachable root, shortest hops to it) by BFS."""
    out = {}
    adj = {}
    for p, s, d in edges:
        adj.setdefault((p, s), set()).add((p, d))
    for start in adj:
        dist, queue = {start: 0}, deque([start])
        while queue:
            v = queue.popleft()
            for w in adj.get(v, ()):
                if w not in dist:
                    dist[w] = dist[v] + 1
                    queue.append(w)
        roots = [(w[1], d) for w, d in dist.items() if d > 0 and w not in adj]
        if roots:
            r = min(x[0] for x in roots)
            out[start] = (r, min(d for name, d in roots if name == r))
        else:
            out[start] = (None, None)
    return out


def test_small_graph_with_cycle_and_two_roots(spark):
    # Made-up order numbers: a chain, a fork to two roots, and a cycle with no root.
    edges = [("main", "A", "B"), ("main", "B", "C"), ("main", "A", "Z"), ("main", "X", "Y"),
             ("main", "Y", "X"), ("main", "Q", "X"), ("pro", "A", "R"), ("main", "D", "B")]
    df = spark.createDataFrame(edges, "project string, src string, dst string")
    got = {(r.project, r.node): (r.root, r.hops) for r in resolve_roots(df).collect()}
    assert got == brute_force(edges)
    assert got[("main", "A")] == ("C", 2)
    assert got[("main", "Q")] == (None, None)


def test_chains_match_brute_force_on_extract(spark):
    data_dir = scale_dir("sf0.01")
    src = Sources(spark, data_dir)
    edges = [tuple(r) for r in order_edges(current_order_lines(src["order_lines"]),
                                           current_orders(src["shop_orders"])).collect()]
    expected = {k: v for k, v in brute_force(edges).items()}
    got = {(r.project, r.last_increment_id): (r.root_increment_id, r.hops)
           for r in related_order_chains(spark, data_dir).collect()}
    assert got == expected
    assert len(got) > 0
