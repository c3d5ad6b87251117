"""Dense row ids (1..n) in a given order, computed in parallel.

A global ``row_number()`` without ``PARTITION BY`` pulls every row into one task.
Instead the rows are cut into ordered buckets, each bucket is numbered on its own,
and a bucket's ids are shifted by the row counts of the buckets before it. The
offsets table has one row per bucket, so broadcasting it is bounded by the bucket
count, not by the data.

``dense_ids`` buckets by quantiles of a numeric first sort column (no extra write);
the bucket count grows with the row count, so no bucket outgrows one task.
``dense_ids_sorted`` handles any sort key: it range-sorts once and saves the sorted
rows with ``checkpoint()`` so the counting pass and the numbering pass see the same
partitions.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.session import work_dir

ROWS_PER_BUCKET = 2_000_000
_PROBES = 4096


def _bucket_count(df: DataFrame, buckets: int | None, rows: int | None = None) -> int:
    """Explicit count, else enough buckets for ``ROWS_PER_BUCKET`` rows each, at least the
    shuffle partitions."""
    if buckets:
        return max(1, buckets)
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    if rows is not None:
        n = max(n, -(-rows // ROWS_PER_BUCKET))
    return max(1, n)


def _offsets(counts: DataFrame, bucket_col: str) -> DataFrame:
    # One row per bucket; a single-partition window over these few rows is cheap.
    w = Window.orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(
        bucket_col, F.coalesce(F.sum("_n").over(w), F.lit(0)).cast("long").alias("_offset")
    )


def dense_ids(df: DataFrame, order_cols: list[str | Column], id_col: str = "id",
              buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order_cols``; the first one must be numeric.

    One aggregation pass gives the row count and quantiles of the first column; the
    quantiles become bucket bounds (a fixed list, so every later pass agrees), and a
    binary search (``Bucketizer``) puts each row in its bucket.
    """
    first = F.col(order_cols[0]) if isinstance(order_cols[0], str) else order_cols[0]
    # Cached: the statistics pass and the numbering pass read the same rows once.
    df = df.persist()
    probes = [i / _PROBES for i in range(1, _PROBES)]
    stats = df.agg(F.count(F.lit(1)).alias("n"), F.percentile_approx(first, probes, 4 * _PROBES).alias("q")).first()
    nb = _bucket_count(df, buckets, stats["n"])
    quantiles = stats["q"] or []
    if quantiles and nb > _PROBES:  # finer bounds for very large tables, from a second pass
        quantiles = df.agg(F.percentile_approx(first, [i / nb for i in range(1, nb)], 4 * nb).alias("q")).first()["q"]
    bounds: list = []
    if nb > 1 and quantiles:
        step = len(quantiles) / nb
        bounds = sorted({float(quantiles[min(len(quantiles) - 1, int(i * step))]) for i in range(1, nb)})
    keyed = df.withColumn("_key", first.cast("double"))
    if bounds:
        splitter = Bucketizer(splits=[float("-inf")] + bounds + [float("inf")], inputCol="_key",
                              outputCol="_bucket_d", handleInvalid="keep")
        keyed = splitter.transform(keyed).withColumn("_bucket", F.col("_bucket_d").cast("int")).drop("_bucket_d")
    else:
        keyed = keyed.withColumn("_bucket", F.lit(0))
    keyed = keyed.drop("_key")
    counts = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_bucket")
    w = Window.partitionBy("_bucket").orderBy(*order_cols)
    # One shuffle partition per bucket, so a task numbers about ROWS_PER_BUCKET rows.
    return (
        keyed.join(F.broadcast(offsets), "_bucket").repartition(nb, "_bucket")
        .withColumn(id_col, (F.col("_offset") + F.row_number().over(w)).cast("long"))
        .drop("_bucket", "_offset")
    )


def dense_ids_sorted(df: DataFrame, order_cols: list[Column], id_col: str = "id",
                     buckets: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following any sort key, via a range sort saved once."""
    work_dir(df.sparkSession)
    nb = _bucket_count(df, buckets, None if buckets else df.count())
    ordered = df.repartitionByRange(nb, *order_cols).sortWithinPartitions(*order_cols)
    ordered = ordered.checkpoint(eager=True)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_part", F.shiftright("_mid", 33)).withColumn(
        "_pos", F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1))
    )
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = _offsets(counts, "_part")
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(id_col, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_mid", "_part", "_pos", "_offset")
    )
