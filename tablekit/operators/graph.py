"""Property graphs as two DataFrames, and fixed-iteration PageRank."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablekit.session import cut_lineage


@dataclass(frozen=True)
class PropertyGraph:
    """Vertices with an ``id`` column and directed edges with ``src`` and ``dst``.
    Edges may repeat and may be self-loops."""

    vertices: DataFrame
    edges: DataFrame


def property_graph(vertices: DataFrame, edges: DataFrame) -> PropertyGraph:
    """Pair a vertex table (``id``) with an edge table (``src``, ``dst``), checking the columns."""
    missing = {"id"} - set(vertices.columns) | {"src", "dst"} - set(edges.columns)
    if missing:
        raise ValueError(f"graph tables lack columns {sorted(missing)}")
    return PropertyGraph(vertices, edges)


def count_edges(graph: PropertyGraph, relationship: str, column: str = "relationship") -> DataFrame:
    """One row: the number of edges whose label equals ``relationship`` exactly."""
    return (graph.edges.where(F.col(column) == F.lit(relationship))
            .agg(F.count(F.lit(1)).alias("edge_count"))
            .select(F.lit(relationship).alias(column), "edge_count"))


def page_rank(graph: PropertyGraph, reset: float, iterations: int = 20,
              checkpoint_every: int = 5) -> DataFrame:
    """Static PageRank for one reset value; returns ``id, rank``. See
    :func:`page_ranks`."""
    return page_ranks(graph, [reset], iterations, checkpoint_every).drop("reset")


def page_ranks(graph: PropertyGraph, resets, iterations: int = 20,
               checkpoint_every: int = 5) -> DataFrame:
    """Static PageRank for several reset values at once; returns ``reset, id, rank``.

    Every rank starts at 1; each step sets
    ``rank(v) = reset + (1 - reset) * sum(rank(u) / outdegree(u))`` over edges u -> v
    (repeated edges counted); finally ranks are rescaled to sum to the vertex count.

    Repeated edges are first collapsed into weights, so each step is one join of
    ranks to weighted edges and one aggregate by (reset, destination); all reset
    values iterate together in the same jobs. Lineage is cut in the shared checkpoint
    folder every ``checkpoint_every`` steps so the plan stays flat.
    """
    counted = graph.edges.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n"))
    outdeg = counted.groupBy("src").agg(F.sum("n").alias("out"))
    weighted = cut_lineage(
        counted.join(outdeg, "src").select("src", "dst", (F.col("n") / F.col("out")).alias("w"))
    )
    reset_values = F.array(*[F.lit(float(r)) for r in resets])
    start = cut_lineage(graph.vertices.select("id").distinct()
                        .select(F.explode(reset_values).alias("reset"), "id"))
    ranks = start.withColumn("rank", F.lit(1.0))
    for step in range(1, iterations + 1):
        incoming = (weighted.join(ranks.withColumnRenamed("id", "src"), "src")
                    .groupBy("reset", "dst").agg(F.sum(F.col("rank") * F.col("w")).alias("s")))
        ranks = (start.join(incoming.withColumnRenamed("dst", "id"), ["reset", "id"], "left")
                 .select("reset", "id",
                         (F.col("reset") + (F.lit(1.0) - F.col("reset"))
                          * F.coalesce("s", F.lit(0.0))).alias("rank")))
        if step % checkpoint_every == 0 or step == iterations:
            ranks = cut_lineage(ranks)
    # One row per reset value: a broadcast of a size fixed by the argument list.
    totals = ranks.groupBy("reset").agg(F.count(F.lit(1)).alias("n"), F.sum("rank").alias("t"))
    return ranks.join(F.broadcast(totals), "reset").select(
        "reset", "id", (F.col("rank") * F.col("n") / F.col("t")).alias("rank"))
