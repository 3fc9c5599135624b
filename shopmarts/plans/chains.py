"""Chains of related orders (exchanges, re-orders) resolved to their original order.

An order line may name another order of the same project in
``related_order_increment_id``; that is an edge from the line's order to the
named order. A *root* is an order without edges of its own. For every order
with edges we want the smallest reachable root (by text) and the length of
the shortest path to it.

The graph is processed as DataFrames, never collected: each round joins the
edges to the best ``(root, hops)`` known for their targets and keeps the
smallest pair per source. Because the pair is compared root first, the
smallest pair over all paths is exactly (smallest reachable root, shortest
distance to it), and rounds stop when nothing changes, after at most the
length of the longest shortest path. Each round is checkpointed to the shared
work folder, so the lineage stays one round long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopmarts.operators.ledger import current_order_lines
from shopmarts.operators.marketing import current_orders
from shopmarts.plans.context import sources
from shopmarts.session import checkpoint_root


def order_edges(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Distinct ``(project, src, dst)`` edges between order numbers, self-references excluded."""
    names = orders.select("project", F.col("entity_id").alias("__order_id"),
                          F.col("last_increment_id").alias("src"))
    targets = orders.select(F.col("project").alias("__t_project"), F.col("last_increment_id").alias("dst"))
    refs = (lines.where(F.col("related_order_increment_id").isNotNull() & (F.col("related_order_increment_id") != ""))
            .select("project", F.col("order_id").alias("__order_id"), "related_order_increment_id"))
    edges = (refs.join(names, ["project", "__order_id"], "inner")
             .join(targets, (F.col("project") == F.col("__t_project"))
                   & (F.col("related_order_increment_id") == F.col("dst")), "inner"))
    return edges.where(F.col("src") != F.col("dst")).select("project", "src", "dst").distinct()


def resolve_roots(edges: DataFrame) -> DataFrame:
    """Smallest reachable root and shortest hops for every node with edges.

    Returns ``project, node, root, hops``; ``root`` and ``hops`` are NULL when
    no root is reachable (the node only reaches cycles). Rounds go on until nothing improves; each
    one settles at least the nodes one hop further away.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    sources_ = edges.select("project", F.col("src").alias("node")).distinct().checkpoint()
    flagged = edges.join(sources_.select("project", F.col("node").alias("dst"), F.lit(False).alias("__root")),
                         ["project", "dst"], "left").withColumn("__root", F.coalesce("__root", F.lit(True)))
    flagged = flagged.checkpoint()
    direct = (flagged.where("__root").groupBy("project", F.col("src").alias("node"))
              .agg(F.min(F.struct(F.col("dst").alias("root"), F.lit(1).alias("hops"))).alias("best")))
    inner = flagged.where(~F.col("__root")).select("project", "src", "dst")
    best = sources_.join(direct, ["project", "node"], "left").checkpoint()
    changed = 1
    while changed:
        known = best.where(F.col("best").isNotNull()).select("project", F.col("node").alias("dst"), "best")
        offers = (inner.join(known, ["project", "dst"], "inner")
                  .select("project", F.col("src").alias("node"),
                          F.struct(F.col("best.root").alias("root"), (F.col("best.hops") + 1).alias("hops"))
                          .alias("best")))
        improved = (best.unionByName(offers).groupBy("project", "node").agg(F.min("best").alias("best"))
                    .checkpoint())
        changed = (improved.alias("n").join(best.alias("o"), ["project", "node"])
                   .where(~F.col("n.best").eqNullSafe(F.col("o.best"))).limit(1).count())
        best = improved
    return best.select("project", "node", F.col("best.root").alias("root"), F.col("best.hops").alias("hops"))


def related_order_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with related-order edges, its original (root) order and the hops to it."""
    src = sources(spark, data_dir)
    orders = current_orders(src["shop_orders"])
    edges = order_edges(current_order_lines(src["order_lines"]), orders)
    return resolve_roots(edges).select(
        "project", F.col("node").alias("last_increment_id"), F.col("root").alias("root_increment_id"),
        F.col("hops").cast("int").alias("hops"))
