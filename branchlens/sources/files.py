"""CSV, JSON and text files at the edges of the pipeline.

Run outputs are directories named ``<prefix>_<run stamp>`` (Spark writes one part
file per task, so no single task holds a whole table). CSV keeps quotes, commas,
newlines, tabs and outer spaces: fields are quoted and escaped with double quotes,
the writer keeps white space, and the reader parses multi-line records.
"""

from __future__ import annotations

import datetime as _dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens import schemas

BRANCHES_PREFIX = "final_bank_branches"
REVIEWS_PREFIX = "final_bank_reviews"
_STAMP = r"([0-9]{8}_[0-9]{6})"

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# Stands for a quoted empty field while a file is read, which Spark else takes for NULL.
_EMPTY = "\x1aempty"
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def run_stamp(run_ts: _dt.datetime) -> str:
    return run_ts.strftime("%Y%m%d_%H%M%S")


def is_empty(df: DataFrame) -> bool:
    return df.limit(1).count() == 0


def write_csv(df: DataFrame, path: str) -> str:
    """Write a header CSV directory at ``path`` (a new path; existing data is an error)."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read a header CSV file or directory with a declared schema; NULL and the empty text stay apart."""
    rows = spark.read.options(**CSV_READ_OPTIONS, emptyValue=_EMPTY).schema(schemas.struct(ddl)).csv(path)
    texts = [name for name, kind in rows.dtypes if kind == "string"]
    return rows.withColumns({c: F.when(F.col(c) == _EMPTY, "").otherwise(F.col(c)) for c in texts})


def write_json_lines(df: DataFrame, path: str) -> str:
    """Write one JSON object per record (NULL fields kept) into a directory."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
    return path


def read_json_records(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    """Read JSON records: JSON Lines, or a JSON array file (multi-line)."""
    lines = spark.read.schema(schemas.struct(ddl)).json(path)
    return lines


def read_json_array(spark: SparkSession, path: str, ddl: str) -> DataFrame:
    return spark.read.option("multiLine", "true").schema(schemas.struct(ddl)).json(path)


def write_run_csv(df: DataFrame, out_dir: str, prefix: str, run_ts: _dt.datetime) -> str | None:
    """Write ``<out_dir>/<prefix>_<stamp>`` as header CSV; nothing when ``df`` is empty."""
    if is_empty(df):
        return None
    return write_csv(df, os.path.join(out_dir, f"{prefix}_{run_stamp(run_ts)}"))


def write_run_json(df: DataFrame, out_dir: str, prefix: str, run_ts: _dt.datetime) -> str | None:
    if is_empty(df):
        return None
    return write_json_lines(df, os.path.join(out_dir, f"{prefix}_{run_stamp(run_ts)}.json"))


def write_text_lines(lines: DataFrame, path: str, order_cols: list[str]) -> str:
    """Write a short report (bounded number of lines) as one ordered text file."""
    lines.orderBy(*order_cols).select("line").coalesce(1).write.mode("errorifexists").text(path)
    return path


def list_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """(kind, stamp, path) of every collection run directory in ``folder``.

    Listing goes through Spark's file source, so it works on any file system the
    cluster reads. Only part files are listed; their directory gives kind and stamp.
    """
    pattern = os.path.join(folder, "final_bank_*_*", "part-*")
    try:
        files = spark.read.format("binaryFile").load(pattern).select("path")
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], "kind string, stamp string, path string")
        raise
    d = F.regexp_extract("path", r"^(.*)/[^/]+$", 1)
    name = F.regexp_extract(d, r"([^/]+)$", 1)
    kind = (
        F.when(name.startswith(BRANCHES_PREFIX + "_"), F.lit("branches"))
        .when(name.startswith(REVIEWS_PREFIX + "_"), F.lit("reviews"))
    )
    return (
        files.select(kind.alias("kind"), F.regexp_extract(name, _STAMP, 1).alias("stamp"), d.alias("path"))
        .where(F.col("kind").isNotNull() & (F.col("stamp") != "") & ~F.col("path").endswith(".json"))
        .distinct()
    )


def locate_run_files(spark: SparkSession, folder: str) -> DataFrame:
    """The branch and review directories of the newest run that has both; raises when there is none."""
    runs = list_run_files(spark, folder)
    whole = runs.groupBy("stamp").agg(F.count_distinct("kind").alias("kinds")).where("kinds = 2")
    newest = whole.agg(F.max("stamp")).first()[0]
    if newest is None:
        raise FileNotFoundError(f"no collection run with both branch and review files in {folder}")
    return runs.where(F.col("stamp") == newest).groupBy("kind", "stamp").agg(F.max("path").alias("path"))


def address_map_to_json(address_map: DataFrame, path: str) -> str:
    """Save the URL-to-address lookup as JSON records ``{"url": ..., "address": ...}``."""
    return write_json_lines(address_map.select("url", "address"), path)


def read_address_map(spark: SparkSession, path: str) -> DataFrame:
    """Reload a saved lookup: JSON records, or a single JSON object from URL to address.

    A JSON null, or a bare ``NaN`` (read as the string "NaN"), becomes NULL.
    """
    line = spark.read.text(path).where(F.trim("value") != "").select("value").first()
    if line is None or '"url"' in line["value"]:
        return spark.read.schema("url string, address string").json(path)
    # A single object has to be read as a whole. A bare NaN value (not valid JSON) stands for a missing address.
    text = spark.read.text(path, wholetext=True)
    whole = F.regexp_replace("value", r":\s*NaN\s*([,}])", ": null$1")
    return text.select(F.explode(F.from_json(whole, "map<string,string>")).alias("url", "address"))
