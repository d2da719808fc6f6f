"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from berthline.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for every node of
    ``edges`` (``a``, ``b``, BIGINT).

    Every node points to its smallest neighbour if that is smaller than
    itself; pointers are followed to their ends, edges are redrawn between
    those ends, and so on until no edge is left. A component's nodes at least
    halve each time, so few passes are needed, each a join of tables.
    """
    roots = None
    edges = stored(edges.where("a != b").select("a", "b"), "edges")
    while not edges.isEmpty():
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        up = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("root")), "pointers")
        while True:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
            jumped = stored(up.join(above, "root").select("node", F.col("top").alias("root"),
                                                          (F.col("top") != F.col("root")).alias("moved")), "pointers")
            up = jumped.select("node", "root")
            if jumped.where("moved").isEmpty():
                break
        if roots is None:
            roots = up
        else:
            above = up.select(F.col("node").alias("root"), F.col("root").alias("top"))
            roots = stored(roots.join(above, "root", "left")
                           .select("node", F.coalesce("top", "root").alias("root")), "roots")
        ends = lambda end: up.select(F.col("node").alias(end), F.col("root").alias(f"{end}_root"))
        edges = stored(edges.join(ends("a"), "a").join(ends("b"), "b").where("a_root != b_root")
                       .select(F.col("a_root").alias("a"), F.col("b_root").alias("b")).distinct(), "edges")
    return roots if roots is not None else edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
