"""Star-schema operators: bank, branch, date and sentiment dimensions and the fact table.

Aggregations run before joins (per-bank and per-branch review statistics are
reduced first, with map-side partial aggregation), and the fact table looks up
dimension keys with size-checked joins.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import columns as C
from branchlens.operators.ids import dense_ids_sorted
from branchlens.operators.joins import lookup_join
from branchlens.session import DEFAULT_RUN_TS

SPINE_START = _dt.date(2013, 1, 1)


def bank_branch_stats(stg_branches: DataFrame) -> DataFrame:
    return stg_branches.groupBy("bank_name").agg(
        F.count_distinct("branch_name").alias("total_branches"),
        F.count_distinct("branch_url").alias("unique_locations"),
        C.exact_mean("rating").alias("_avg_branch"),
    )


def bank_review_stats(stg_reviews: DataFrame) -> DataFrame:
    return stg_reviews.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("total_reviews"),
        C.exact_mean("rating").alias("_avg_review"),
        F.count_distinct("reviewer_name").alias("unique_reviewers"),
    )


def dim_bank(stg_branches: DataFrame, stg_reviews: DataFrame,
             run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """One row per bank of the staged branches, with branch and review statistics.

    Rows are banks, a small bounded set, so the id window runs in one task.
    """
    b = bank_branch_stats(stg_branches)
    r = bank_review_stats(stg_reviews)
    j = b.join(r, "bank_name", "left")
    ts = C.ts_literal(run_ts)
    return j.select(
        F.row_number().over(Window.orderBy("bank_name")).cast("long").alias("bank_id"),
        "bank_name", "total_branches", "unique_locations",
        C.round_half_up("_avg_branch", 2).alias("avg_branch_rating"),
        F.coalesce(F.col("total_reviews"), F.lit(0)).cast("long").alias("total_reviews"),
        F.coalesce(C.round_half_up("_avg_review", 2), F.lit(0.0)).alias("avg_review_rating"),
        F.coalesce(F.col("unique_reviewers"), F.lit(0)).cast("long").alias("unique_reviewers"),
        ts.alias("created_at"), ts.alias("updated_at"),
    )


def distinct_branches(stg_branches: DataFrame) -> DataFrame:
    return stg_branches.select(
        "bank_name", "branch_name", "branch_url", "address",
        F.col("rating").alias("listed_rating"), F.col("review_count").alias("listed_review_count"),
    ).distinct()


def branch_review_stats(stg_reviews: DataFrame) -> DataFrame:
    return (
        stg_reviews.where(F.col("branch_url").isNotNull())
        .groupBy("bank_name", "branch_name", "branch_url")
        .agg(
            F.count(F.lit(1)).alias("actual_review_count"),
            C.exact_mean("rating").alias("_avg_review"),
            F.min("review_date_normalized").alias("first_review_date"),
            F.max("review_date_normalized").alias("last_review_date"),
        )
    )


BRANCH_ORDER = ["bank_name", "branch_name", "branch_url", "address", "listed_rating", "listed_review_count"]


def dim_branch(stg_branches: DataFrame, stg_reviews: DataFrame,
               run_ts: _dt.datetime = DEFAULT_RUN_TS, city_rules=None) -> DataFrame:
    """Distinct staged branch listings with city, postal code and review statistics."""
    listings = distinct_branches(stg_branches)
    stats = branch_review_stats(stg_reviews)
    j = listings.join(stats, ["bank_name", "branch_name", "branch_url"], "left")
    shaped = j.select(
        "bank_name", "branch_name", "branch_url", "address",
        C.classify_city("address", city_rules).alias("city"),
        C.postal_code("address").alias("postal_code"),
        "listed_rating", "listed_review_count",
        F.coalesce(F.col("actual_review_count"), F.lit(0)).cast("long").alias("actual_review_count"),
        C.round_half_up(
            F.coalesce(F.col("_avg_review"), F.col("listed_rating").cast("decimal(20,6)")), 2
        ).alias("avg_review_rating"),
        "first_review_date", "last_review_date",
    )
    ts = C.ts_literal(run_ts)
    order = [F.col(c).asc_nulls_last() for c in BRANCH_ORDER]
    with_ids = dense_ids_sorted(shaped, order, "branch_id")
    return with_ids.select(
        "branch_id", "bank_name", "branch_name", "branch_url", "address", "city", "postal_code",
        "listed_rating", "listed_review_count", "actual_review_count", "avg_review_rating",
        "first_review_date", "last_review_date", ts.alias("created_at"), ts.alias("updated_at"),
    )


def date_spine(spark, start: _dt.date = SPINE_START, as_of: _dt.date | None = None) -> DataFrame:
    """Every day from ``start`` to ``as_of`` plus one year, inclusive."""
    as_of = as_of or DEFAULT_RUN_TS.date()
    end = F.add_months(C.date_literal(as_of), 12)
    return spark.range(1).select(
        F.explode(F.sequence(C.date_literal(start), end, F.expr("interval 1 day"))).alias("date_actual")
    )


def dim_date(spine: DataFrame) -> DataFrame:
    """Calendar attributes of each day; month and day names are padded to nine characters."""
    d = F.col("date_actual")
    m = F.month(d)
    fiscal = (
        F.when(m.isin(1, 2), "Q1").when(m.isin(3, 4, 5), "Q2").when(m.isin(6, 7, 8), "Q3").otherwise("Q4")
    )
    dow = F.dayofweek(d) - 1
    return spine.select(
        F.date_format(d, "yyyyMMdd").cast("int").alias("date_id"),
        d.alias("date_actual"),
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        m.alias("month"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dow.alias("day_of_week"),
        F.rpad(F.date_format(d, "MMMM"), 9, " ").alias("month_name"),
        F.date_format(d, "MMM").alias("month_short"),
        F.rpad(F.date_format(d, "EEEE"), 9, " ").alias("day_name"),
        F.date_format(d, "EEE").alias("day_short"),
        dow.isin(0, 6).alias("is_weekend"),
        fiscal.alias("fiscal_quarter"),
        F.date_format(d, "yyyy-MM").alias("year_month"),
        F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")).alias("year_quarter"),
    )


SENTIMENT_DESCRIPTIONS = {
    "positive": ("Positive customer feedback", 1),
    "negative": ("Negative customer feedback", -1),
    "neutral": ("Neutral or mixed feedback", 0),
}
UNKNOWN_SENTIMENT = "Unknown sentiment"


def dim_sentiment(sentiment: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Labels that occur, with description and score; ids by score descending, NULLs first.

    The distinct labels are a handful of rows, so the id window runs in one task.
    """
    labels = sentiment.select("sentiment_label").where(F.col("sentiment_label").isNotNull()).distinct()
    lab = F.col("sentiment_label")
    desc = F.lit(UNKNOWN_SENTIMENT)
    score = F.lit(None).cast("int")
    for label, (text, value) in SENTIMENT_DESCRIPTIONS.items():
        desc = F.when(lab == label, F.lit(text)).otherwise(desc)
        score = F.when(lab == label, F.lit(value)).otherwise(score)
    shaped = labels.select(lab, desc.alias("description"), score.alias("sentiment_score"))
    w = Window.orderBy(F.col("sentiment_score").desc_nulls_first(), F.col("sentiment_label"))
    return shaped.select(
        F.row_number().over(w).cast("long").alias("sentiment_id"),
        "sentiment_label", "description", "sentiment_score",
        C.ts_literal(run_ts).alias("created_at"),
    )


def reviews_enriched(scored: DataFrame, review_topics: DataFrame | None = None) -> DataFrame:
    """Each scored review with its topic, NULL without ``review_topics``; a missing label is neutral."""
    j = scored.select(
        F.col("id").alias("review_id"), "bank_name", "branch_name", "branch_url", "reviewer_name",
        "rating", "review_text", "review_date", "review_date_normalized", "review_year",
        "review_month", "scraped_at", "sentiment_label", "polarity_score", "subjectivity_score",
    )
    if review_topics is not None:
        t = review_topics.select(
            "review_id", F.col("primary_topic").alias("topic_id"), "topic_score"
        )
        j = j.join(t, "review_id", "left")
    else:
        j = j.withColumn("topic_id", F.lit(None).cast("int")).withColumn(
            "topic_score", F.lit(None).cast("double")
        )
    return j.select(
        "review_id", "bank_name", "branch_name", "branch_url", "reviewer_name", "rating",
        "review_text", "review_date", "review_date_normalized", "review_year", "review_month",
        "scraped_at", F.coalesce(F.col("sentiment_label"), F.lit("neutral")).alias("sentiment_label"),
        "polarity_score", "subjectivity_score", "topic_id", "topic_score",
    )


def fact_reviews(enriched: DataFrame, dim_bank_df: DataFrame, dim_branch_df: DataFrame,
                 dim_sentiment_df: DataFrame, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Fact rows: reviews whose bank and branch key exist, with all dimension keys.

    The bank and sentiment dimensions are tiny; the branch dimension is joined with
    a size-checked lookup join that salts the hot branch keys when it is too large
    to broadcast.
    """
    banks = dim_bank_df.select("bank_name", "bank_id")
    branches = dim_branch_df.select("bank_name", "branch_name", "branch_url", "branch_id")
    sentiments = dim_sentiment_df.select("sentiment_label", "sentiment_id")
    e = enriched.where(F.col("branch_url").isNotNull())
    j = lookup_join(e, banks, ["bank_name"], "inner")
    j = lookup_join(j, branches, ["bank_name", "branch_name", "branch_url"], "inner",
                    salt_source="review_id")
    j = lookup_join(j, sentiments, ["sentiment_label"], "left")
    return j.select(
        "review_id", "bank_id", "branch_id",
        F.date_format("review_date_normalized", "yyyyMMdd").cast("int").alias("date_id"),
        "sentiment_id", "reviewer_name", "rating", "polarity_score", "subjectivity_score",
        "topic_id", "topic_score", F.length("review_text").alias("review_length"),
        "review_text", "scraped_at", C.ts_literal(run_ts).alias("loaded_at"),
    )
