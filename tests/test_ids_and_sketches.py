"""Dense ids, approximate statistics and near-duplicate pairs against exact answers."""

import random

from pyspark.sql import functions as F
from branchlens.operators.ids import dense_ids, dense_ids_sorted


def test_dense_ids_are_dense_and_split_independent(spark):
    rng = random.Random(3)
    seqs = rng.sample(range(1, 10_000_000), 3000)
    df = spark.createDataFrame([(s, f"r{s}") for s in seqs], "seq bigint, v string")
    expected = {s: i + 1 for i, s in enumerate(sorted(seqs))}
    for parts, buckets in ((1, 1), (7, 5), (13, 64)):
        got = dense_ids(df.repartition(parts), ["seq"], buckets=buckets).select("seq", "id").collect()
        assert {r["seq"]: r["id"] for r in got} == expected


def test_dense_ids_sorted_on_composite_keys(spark):
    rows = [("b", None, 1), ("a", "x", 2), ("a", None, 3), ("a", "x", 1), (None, "y", 0)]
    df = spark.createDataFrame(rows, "k1 string, k2 string, k3 int")
    order = [F.col(c).asc_nulls_last() for c in ("k1", "k2", "k3")]
    got = dense_ids_sorted(df.repartition(3), order, "id", buckets=3).orderBy("id").collect()
    assert [r["id"] for r in got] == [1, 2, 3, 4, 5]
    assert [(r["k1"], r["k2"], r["k3"]) for r in got] == [("a", "x", 1), ("a", "x", 2), ("a", None, 3),
                                                         ("b", None, 1), (None, "y", 0)]


def _jaccard(a, b):
    return len(a & b) / len(a | b)


def _triples(text):
    import re
    w = re.findall(r"[^\W]+", text.lower())
    return {" ".join(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) >= 30 else None


def test_lookup_join_salts_hot_keys(spark):
    from branchlens.operators.joins import lookup_join
    big = spark.createDataFrame([(i, "hot" if i % 3 else f"k{i % 50}") for i in range(6000)] + [(-1, None)],
                                "seq bigint, key string")
    lookup = spark.createDataFrame([("hot", "H")] + [(f"k{i}", f"v{i}") for i in range(50)] + [(None, "null")],
                                   "key string, value string")
    want = sorted(map(tuple, big.join(lookup, "key", "left").select("seq", "value").collect()))
    for limit in (10_000, 5):
        got = lookup_join(big, lookup, ["key"], "left", max_broadcast_rows=limit, salt_source="seq",
                          sample_fraction=0.5)
        assert sorted(map(tuple, got.select("seq", "value").collect())) == want
        inner = lookup_join(big, lookup, ["key"], "inner", max_broadcast_rows=limit, salt_source="seq",
                            sample_fraction=0.5)
        assert inner.count() == 6000


def test_large_lookup_joins_read_and_join_no_more_than_needed(spark):
    from branchlens.operators.joins import lookup_join

    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(seq):
        read.add(1)
        return f"k{seq % 7}"

    big = spark.range(100).select(F.col("id").alias("seq"), counted("id").alias("key"))
    lookup = spark.createDataFrame([(f"k{i}", i) for i in range(5)] + [(None, 8), (None, 9)], "key string, value int")
    joined = lookup_join(big, lookup, ["key"], "left", max_broadcast_rows=0, salt_source="seq", sample_fraction=1.0)
    assert read.value == 100
    assert joined.where("value is null").count() == sum(i % 7 > 4 for i in range(100))
    # Only the mark of the hot keys is still joined when nobody reads the lookup.
    assert joined.select("seq")._jdf.queryExecution().optimizedPlan().toString().count("Join ") <= 1
    assert joined.select("seq").count() == 100
    twice = lookup_join(big, lookup.union(lookup), ["key"], "left", max_broadcast_rows=0, salt_source="seq", sample_fraction=1.0)
    assert twice.select("seq").count() == 100 + sum(i % 7 <= 4 for i in range(100))
