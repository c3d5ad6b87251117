"""Groups of rows that links join, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reached(links: DataFrame) -> DataFrame:
    """Maps each node of ``links`` (a, b) to the smallest node that it can reach: (node, root).

    In each step a node takes the smallest root among its neighbours', and then that root's own
    root, so a long chain shortens quickly. Only minima are gathered for a node, and they are
    taken before rows are shuffled. Each step is checkpointed, so the plan stays short.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    roots = both.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), F.least("a", "root").alias("root")).checkpoint()
    while True:
        near = both.join(roots, both.b == roots.node).select(F.col("a").alias("node"), "root").union(roots)
        near = near.groupBy("node").agg(F.min("root").alias("root"))
        further = near.select(F.col("node").alias("root"), F.col("root").alias("_further"))
        new = near.join(further, "root").select("node", F.least("root", "_further").alias("root")).checkpoint()
        if not new.join(roots, ["node", "root"], "left_anti").limit(1).count():
            return new
        roots = new
