"""Reading and writing relational tables over JDBC.

For deployments that keep the staged layer in a database. Reads are split into
``num_partitions`` range queries on a numeric column (the staged ``id``), so no
single task pulls a whole table; writes go in batches of ``batch_size`` rows from
every task in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

REVIEW_BATCH_SIZE = 1000


def bounds(spark: SparkSession, url: str, table: str, column: str, properties: dict) -> tuple[int, int]:
    """(min, max) of ``column``, read with one small aggregate query."""
    q = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b"
    row = spark.read.jdbc(url, q, properties=properties).first()
    return int(row["lo"] or 0), int(row["hi"] or 0)


def read_table(spark: SparkSession, url: str, table: str, properties: dict, partition_column: str = "id",
               num_partitions: int = 64) -> DataFrame:
    lo, hi = bounds(spark, url, table, partition_column, properties)
    return spark.read.jdbc(url, table, column=partition_column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict, mode: str = "append",
                batch_size: int = REVIEW_BATCH_SIZE) -> None:
    props = dict(properties)
    props["batchsize"] = str(batch_size)
    df.write.jdbc(url, table, mode=mode, properties=props)
