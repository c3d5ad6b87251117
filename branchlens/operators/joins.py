"""Lookup joins that stay fast when one key holds a large share of the rows.

Review tables are skewed: a single branch URL can hold a tenth or more of all
reviews. ``lookup_join`` joins a large table to a lookup keyed by one or more
columns:

1. The lookup is cached and counted. Within ``max_broadcast_rows`` and
   ``MAX_BROADCAST_BYTES`` it is broadcast (a proven bound), so the large side is not shuffled at all.
2. Otherwise a sample of the large side finds the hot keys: keys holding more than
   one shuffle partition's fair share. Only those are salted: their rows are spread
   over ``salts`` tasks and their lookup rows are copied once per salt. Other keys
   join as usual, and adaptive execution can still split any remaining skew. Where a
   task's share of the lookup fits in memory, the large side is hashed against it and not sorted.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_BYTES = 64 << 20
MAX_HOT_KEYS = 10_000
SAMPLE_FRACTION = 0.01


def lookup_join(big: DataFrame, lookup: DataFrame, keys: list[str], how: str = "left",
                max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS, salts: int | None = None,
                salt_source: str | None = None, sample_fraction: float = SAMPLE_FRACTION) -> DataFrame:
    """Join ``big`` to ``lookup`` on ``keys`` (NULL keys never match).

    ``salt_source`` names a column of ``big`` whose hash spreads a hot key's rows;
    without it the row's position is used.
    """
    if how not in ("left", "inner"):
        raise ValueError("lookup_join supports 'left' and 'inner'")
    # The lookup is cached so the size check and the join share one computation.
    lookup = lookup.persist()
    size = lookup.agg(F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    if size["rows"] <= max_broadcast_rows and (size["bytes"] or 0) <= MAX_BROADCAST_BYTES:
        return big.join(F.broadcast(lookup), keys, how)
    spark = big.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    salts = salts or max(2, parts)
    # Cached: the total and the hot keys come from one reading of the large side.
    sample = big.select(*keys).sample(fraction=sample_fraction, seed=17).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).persist()
    share = max(1, (sample.agg(F.sum("_n")).first()[0] or 0) // parts)
    hot = sample.dropna().where(F.col("_n") > share).orderBy(F.col("_n").desc()).limit(MAX_HOT_KEYS).drop("_n")
    hot_rows = hot.collect()
    sample.unpersist()
    hot_df = F.broadcast(spark.createDataFrame(hot_rows, hot.schema).withColumn("_hot", F.lit(True)))
    unmatched = reduce(or_, [F.col(k).isNull() for k in keys])  # such rows match nothing, so they can go anywhere
    source = F.col(salt_source) if salt_source else F.monotonically_increasing_id()
    salted_big = big.join(hot_df, keys, "left").withColumn(
        "_salt", F.when(F.col("_hot") | unmatched, F.pmod(F.xxhash64(source), F.lit(salts))).otherwise(F.lit(0)).cast("int")
    ).drop("_hot")
    copies = lookup.join(hot_df, keys, "left").withColumn(
        "_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(0))))
    ).drop("_hot")
    if how == "left" and lookup.dropna(subset=keys).groupBy(*keys).count().where("count > 1").isEmpty():
        # Changes no row, but tells Spark that a reader of the large side's columns alone needs no join.
        copies = copies.dropDuplicates([*keys, "_salt"])
    if (size["bytes"] or 0) <= MAX_BROADCAST_BYTES * parts:
        copies = copies.hint("shuffle_hash")
    return salted_big.join(copies, keys + ["_salt"], how).drop("_salt")
