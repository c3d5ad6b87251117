"""Spark session settings and the shared work folder.

Every job runs on one ``SparkSession``. ``get_spark`` builds a session with the
settings the jobs rely on (UTC session time, adaptive execution with skew-join
splitting, Arrow batches for the few Python steps, UI off). ``work_dir`` returns
the shared folder for checkpoints, stream state and written tables: it is read
from ``spark.checkpoint.dir`` and only invented when that setting is absent in a
local session.
"""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_RUN_TS = _dt.datetime(2025, 6, 4, 0, 0, 0)

_SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Saved pages can be large; smaller Arrow batches bound a parsing task's memory.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
}


def get_spark(master: str | None = None, shuffle_partitions: int | None = None,
              app_name: str = "branchlens", conf: dict[str, str] | None = None) -> SparkSession:
    """Build or reuse a session with the settings the jobs expect, plus any ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**_SESSION_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def work_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local session without the setting gets a fresh scratch folder, which is then
    recorded in the session so later calls agree.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = sc.getCheckpointDir()
    if not path:
        if not (sc.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        path = tempfile.mkdtemp(prefix="branchlens-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path below the work folder for one run of one step."""
    return os.path.join(work_dir(spark).rstrip("/"), f"{name}-{uuid.uuid4().hex[:12]}")
