"""Cleaning and staging operators.

Pure DataFrame functions: address enrichment and the URL-to-address lookup, the
review text filter, address refresh, relative-date normalisation, and the shaping
of staged branch and review tables with dense load ids.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.functions import columns as C
from branchlens.operators.ids import dense_ids
from branchlens.operators.joins import lookup_join
from branchlens.session import DEFAULT_RUN_TS

RAW_REVIEW_COLS = schemas.column_names(schemas.RAW_REVIEWS_DDL)


def latest_fetch(details: DataFrame) -> DataFrame:
    """One row per fetched URL: address and phone of its fetch with the largest seq.

    A failed fetch (``error`` set) reports NULL address and phone.
    """
    failed = F.col("error").isNotNull()
    return (
        details.where(F.col("url").isNotNull())
        .groupBy("url")
        .agg(
            F.max_by(
                F.struct(
                    F.when(failed, F.lit(None).cast("string")).otherwise(F.col("address")).alias("address"),
                    F.when(failed, F.lit(None).cast("string")).otherwise(F.col("phone")).alias("phone"),
                ),
                F.col("seq"),
            ).alias("f")
        )
        .select("url", F.col("f.address").alias("enriched_address"), F.col("f.phone").alias("phone"))
    )


def enrich_branches(branches: DataFrame, details: DataFrame, limit: int | None = None) -> DataFrame:
    """Give every branch row the full address and phone of its URL's latest fetch."""
    if limit is not None and limit > 0:
        branches = branches.orderBy("seq").limit(limit)
    fetch = latest_fetch(details).withColumnRenamed("url", "branch_url")
    joined = lookup_join(branches, fetch, ["branch_url"], "left")
    return joined.select(
        "seq", "bank_name", "branch_name", "branch_url",
        F.col("address").alias("original_address"), "enriched_address", "phone",
        "rating", "review_count",
    )


def build_address_map(enriched: DataFrame) -> DataFrame:
    """URL to address: the enriched address, else the listed one; the last row per URL wins."""
    e = F.col("enriched_address")
    value = F.when(e.isNull() | (e == ""), F.col("original_address")).otherwise(e)
    return (
        enriched.where(F.col("branch_url").isNotNull())
        .groupBy(F.col("branch_url").alias("url"))
        .agg(F.max_by(value, F.col("seq")).alias("address"))
    )


def valid_review_text(reviews: DataFrame) -> DataFrame:
    """Keep rows whose text is not NULL and holds at least three ASCII letters."""
    return reviews.where(C.is_valid_review_text("review_text"))


def update_addresses(reviews: DataFrame, address_map: DataFrame | None,
                     with_flag: bool = True) -> DataFrame:
    """Take the lookup's address for the review's URL when it is neither NULL nor ''.

    ``address_changed`` compares old and new NULL-safely. Without a lookup the rows
    pass unchanged.
    """
    if address_map is None:
        out = reviews
        if with_flag:
            out = out.withColumn("address_changed", F.lit(False))
        return out
    usable = address_map.where(F.col("address").isNotNull() & (F.col("address") != "")).select(
        F.col("url").alias("branch_url"), F.col("address").alias("_mapped")
    )
    joined = lookup_join(reviews, usable, ["branch_url"], "left", salt_source="seq")
    new_address = F.coalesce(F.col("_mapped"), F.col("branch_address"))
    out = joined.withColumn("_old", F.col("branch_address")).withColumn("branch_address", new_address)
    cols = [c for c in reviews.columns]
    if with_flag:
        return out.select(*cols, (~F.col("branch_address").eqNullSafe(F.col("_old"))).alias("address_changed"))
    return out.select(*cols)


def normalize_review_dates(reviews: DataFrame) -> DataFrame:
    """Add ``review_date_normalized``, ``review_year`` and ``review_month``."""
    staged = reviews.withColumn("_base_ts", C.parse_iso_local("scraped_at"))
    dated = C.with_relative_date(staged, "review_date", "_base_ts", "review_date_normalized").drop("_base_ts")
    return (
        dated
        .withColumn("review_year", F.year("review_date_normalized"))
        .withColumn("review_month", F.month("review_date_normalized"))
    )


def clean_reviews(raw_reviews: DataFrame, address_map: DataFrame | None) -> DataFrame:
    """Valid text, refreshed addresses and normalised dates; repeats are kept."""
    # Spark filters before it joins; in this order the join's look at the keys reads no texts.
    refreshed = update_addresses(raw_reviews, address_map, with_flag=False)
    return normalize_review_dates(valid_review_text(refreshed)).select(
        *RAW_REVIEW_COLS, "review_date_normalized", "review_year", "review_month"
    )


def typed_branches(enriched: DataFrame) -> DataFrame:
    """Branches as staged, without load ids: enriched address or '', real rating, count 0 when missing."""
    return enriched.select(
        "seq", "bank_name", "branch_name", "branch_url",
        F.coalesce(F.col("enriched_address"), F.lit("")).alias("address"),
        C.nan_to_null("rating").alias("rating"),
        F.coalesce(F.col("review_count"), F.lit(0)).cast("int").alias("review_count"),
    )


def stage_branches(enriched: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged branches: typed, with dense ids in seq order."""
    return dense_ids(typed_branches(enriched), ["seq"]).select(
        "id", "bank_name", "branch_name", "branch_url", "address", "rating", "review_count",
        C.ts_literal(run_ts).alias("loaded_at"),
    )


def typed_reviews(cleaned: DataFrame) -> DataFrame:
    """Reviews as staged, without load ids: typed times, filled blanks."""
    return cleaned.select(
        "seq", "bank_name", "branch_name",
        F.coalesce(F.col("branch_address"), F.lit("")).alias("branch_address"),
        "branch_url",
        F.coalesce(F.col("reviewer_name"), F.lit("Anonymous")).alias("reviewer_name"),
        C.nan_to_null("rating").alias("rating"),
        F.coalesce(F.col("review_text"), F.lit("")).alias("review_text"),
        "review_date",
        C.parse_iso_local("scraped_at").alias("scraped_at"),
        "review_date_normalized",
        F.coalesce(F.col("review_year"), F.lit(0)).cast("int").alias("review_year"),
        F.coalesce(F.col("review_month"), F.lit(0)).cast("int").alias("review_month"),
    )


def stage_reviews(cleaned: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Staged reviews: typed, with dense ids in seq order."""
    return dense_ids(typed_reviews(cleaned), ["seq"]).select(
        "id", "bank_name", "branch_name", "branch_address", "branch_url", "reviewer_name",
        "rating", "review_text", "review_date", "scraped_at", "review_date_normalized",
        "review_year", "review_month", C.ts_literal(run_ts).alias("loaded_at"),
    )
