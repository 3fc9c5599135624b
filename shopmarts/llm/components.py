"""Connected components of a graph given as links, in a number of rounds that grows with the logarithm of its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopmarts.llm.corpus import saved


def components(links: DataFrame) -> DataFrame:
    """node and root for every node of the links (a, b); nodes have equal roots when links connect them.

    In each round every node moves to whichever of its neighbours and itself has the least hash, with
    another hash function each time. Links whose ends have met disappear, and the rest form a graph
    that is smaller by a constant factor on average, whatever its shape.
    """
    edges = saved(links.select("a", "b").where("a != b").distinct(), "components")
    roots = saved(edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("root", F.col("node")), "components")
    seed = 0
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(seed), c), F.col(c).alias("id"))
        both = edges.union(edges.select("b", "a"))
        moved = saved(both.groupBy("a").agg(F.least(F.min(rank("b")), F.min(rank("a")))["id"].alias("to")).select(F.col("a").alias("at"), "to"), "components")
        roots = saved(roots.join(moved, F.col("root") == F.col("at"), "left").select("node", F.coalesce("to", "root").alias("root")), "components")
        edges = saved(edges.join(moved, F.col("a") == F.col("at")).select("b", F.col("to").alias("a")).join(moved, F.col("b") == F.col("at"))
                      .select("a", F.col("to").alias("b")).where("a != b").distinct(), "components")
        seed += 1
    return roots


def joined(roots: DataFrame | None, links: DataFrame) -> DataFrame:
    """The components that ``roots`` (node, root; None: none yet) become with further links (a, b).

    Only the links between different components are followed, so later additions cost little.
    """
    if roots is None:
        return components(links)
    at = lambda end: roots.select(F.col("node").alias(end), F.col("root").alias(f"root_{end}"))
    between = (links.join(at("a"), "a", "left").join(at("b"), "b", "left")
               .select(F.coalesce("root_a", "a").alias("a"), F.coalesce("root_b", "b").alias("b")))
    moved = components(between)
    known = roots.join(moved.select(F.col("node").alias("root"), F.col("root").alias("to")), "root", "left").select("node", F.coalesce("to", "root").alias("root"))
    return saved(known.union(moved.join(roots, "node", "left_anti").select("node", "root")), "components")
