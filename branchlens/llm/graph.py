"""Connected components of an edge table, by alternating large and small stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def components(edges: DataFrame) -> DataFrame:
    """Maps each node of ``edges`` (a, b) to the smallest node it can reach: (node, root).

    Every round replaces a node's edges by edges to the smallest node nearby, so a chain of
    n nodes takes about log n rounds and the table never grows. Minima are aggregated before
    they are joined back, so a node with very many edges is never gathered in one task. Each
    round is checkpointed, which keeps the plan short and survives lost executors.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    seen = _digest(edges)
    while seen[0]:
        # Large star: a node hands its larger neighbours to the smallest node nearby.
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        # Small star: a node hands itself and its smaller neighbours to the smallest of them.
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array(F.struct("a", "m"), F.struct(F.col("b").alias("a"), "m"))).alias("e"))
        edges = small.select(F.col("e.a").alias("a"), F.col("e.m").alias("b")).where("a <> b").distinct().checkpoint()
        now = _digest(edges)
        if now == seen:
            break
        seen = now
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return pairs.union(edges.select("b", "b").distinct())


def _digest(edges: DataFrame) -> tuple[int, str]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], str(row[1])
