"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorewright.workspace import write_and_read


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, root)`` for every node of ``links(u, v)``; root is its component's least node.

    Each round hangs every node below the least node it can see, first from
    its larger neighbours and then from its smaller ones, until all nodes hang
    directly below their root. Rounds are written to ``folder``, so lost
    executors never force earlier rounds to run again. Null links and links
    from a node to itself are ignored.
    """
    edges = links.where("u <> v").select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("root"))
    before = None
    step = 0
    while True:
        edges = write_and_read(_small_star(_large_star(edges)), f"{folder}/round={step}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return edges
        before = state
        step += 1


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the least node around it."""
    both = edges.union(edges.select("root", "node")).toDF("centre", "other")
    least = both.groupBy("centre").agg(F.least(F.min("other"), F.col("centre")).alias("least"))
    return both.where("other > centre").join(least, "centre").select(F.col("other").alias("node"), "least")


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the least of them."""
    down = edges.toDF("centre", "other").distinct()
    least = down.groupBy("centre").agg(F.min("other").alias("least"))
    moved = down.join(least, "centre").where("other <> least").select(F.col("other").alias("node"), "least")
    return moved.union(least.select("centre", "least")).toDF("node", "root").distinct()
