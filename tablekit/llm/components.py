"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.llm.scratch import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (a, b); a component is named after its
    smallest node.

    In each pass every node moves to its smallest neighbour, and only links between
    different nodes stay. Smallest means by number in even passes, which joins stars
    around their first node at once, and by a changing hash in odd ones, which merges a
    constant share of any long chain.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct(), "links")
    nodes = links.select(F.col("a").alias("node")).union(links.select("b")).distinct()
    roots, turn = nodes.withColumn("root", F.col("node")), 0
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        key = [F.struct((F.xxhash64(F.lit(turn), c) if turn % 2 else F.lit(0)).alias("h"),
                        F.col(c).alias("id")) for c in "ab"]
        moved = stored(both.groupBy("a").agg(F.min(key[1]).alias("next")).select(
            F.col("a").alias("old"), F.least(key[0], "next")["id"].alias("new")), "moves")
        roots = stored(roots.join(moved, F.col("root") == F.col("old"), "left").select(
            "node", F.coalesce("new", "root").alias("root")), "roots")
        links = (links.join(moved, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                 .join(moved, F.col("b") == F.col("old")).select("a", F.col("new").alias("b")))
        links = stored(links.where("a <> b").distinct(), "links")
        turn += 1
    names = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(names, "root").select("node", "component")
