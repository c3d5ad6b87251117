"""Reading the input tables of a data folder.

A data folder holds one Parquet file or directory per table (``raw_reviews.parquet``
and so on). Reads select the declared columns so that column pruning and filter
pushdown reach the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from branchlens import schemas

_DECLARED = {
    "raw_branches": schemas.RAW_BRANCHES_DDL,
    "raw_reviews": schemas.RAW_REVIEWS_DDL,
    "place_details": schemas.PLACE_DETAILS_DDL,
    "saved_pages": schemas.SAVED_PAGES_DDL,
    "lexicon": "word string, polarity double, subjectivity double, intensity double, is_modifier boolean",
    "lemmas": "token string, lemma string",
    "stop_words": "word string, lang string",
    "banks": "bank_name string",
    "cities": "city string",
}


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared columns and types."""
    df = spark.read.parquet(table_path(data_dir, name))
    ddl = _DECLARED.get(name)
    if ddl is None:
        return df
    cols = []
    for field in schemas.struct(ddl).fields:
        cols.append(df[field.name].cast(field.dataType).alias(field.name))
    return df.select(*cols)


class Inputs:
    """Lazy access to the input tables of one data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.data_dir, name)
