"""An exactly-once micro-batch sink: a log of batch outputs keyed by batch id.

``foreachBatch`` may call a batch again after a restart. ``BatchLog.append`` writes
each batch to a fresh folder and then records a commit for its batch id; a batch
whose id is already committed is skipped, so a replay neither loses nor repeats
rows. ``read`` returns the rows of every committed batch; ``read_latest`` folds an
upsert log into one row per key (the row of the highest batch id), which is how
running aggregates published in update mode become a result table.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMIT_DDL = "batch_id bigint, path string, committed_at timestamp_ntz"


class BatchLog:
    def __init__(self, spark: SparkSession, root: str, ddl: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.ddl = ddl

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(_COMMIT_DDL).json(f"{self.root}/_commits")
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return None
            raise

    def committed(self, batch_id: int) -> bool:
        c = self._commits()
        return c is not None and c.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Write one batch's rows, unless they are already there."""
        if self.committed(batch_id):
            return
        path = f"{self.root}/data/batch-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(path)
        rec = self.spark.createDataFrame([(batch_id, path, _dt.datetime.now())], _COMMIT_DDL)
        rec.coalesce(1).write.mode("append").json(f"{self.root}/_commits")

    def _paths(self, before: int | None = None) -> list[tuple[int, str]]:
        c = self._commits()
        if c is None:
            return []
        if before is not None:
            c = c.where(F.col("batch_id") < before)
        first = c.groupBy("batch_id").agg(F.min_by("path", "committed_at").alias("path"))
        return [(r["batch_id"], r["path"]) for r in first.orderBy("batch_id").collect()]

    def read(self, with_batch: bool = False, before: int | None = None) -> DataFrame:
        """Rows of all committed batches, or of those with an id below ``before``."""
        paths = self._paths(before)
        if not paths:
            empty = self.spark.createDataFrame([], self.ddl)
            return empty.withColumn("_batch", F.lit(None).cast("long")) if with_batch else empty
        rows = self.spark.read.parquet(*[p for _, p in paths])
        if with_batch:
            batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch-([0-9]+)-", 1).cast("long")
            rows = rows.withColumn("_batch", batch)
        return rows

    def read_latest(self, keys: list[str]) -> DataFrame:
        """One row per key: the row published by the highest batch id."""
        rows = self.read(with_batch=True)
        others = [c for c in rows.columns if c not in keys and c != "_batch"]
        latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), "_batch").alias("r"))
        return latest.select(*keys, *[F.col(f"r.{c}").alias(c) for c in others])
