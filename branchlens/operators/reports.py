"""Analytical reports over the staged, sentiment and warehouse tables.

Each report aggregates before it joins, so only per-key figures cross a shuffle.
Grouping keys are branch URLs, reviewers, texts or (bank, month) pairs; the few
per-bank groupings are reduced map-side first, so a bank holding a third of all
rows never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import columns as C
from branchlens.operators.joins import lookup_join

MIN_TEXT_KEY = 30
SKIPPED_REVIEWERS = ["", "Anonymous", "More"]


def cross_branch_duplicates(stg_reviews: DataFrame, min_chars: int = MIN_TEXT_KEY) -> DataFrame:
    """Identical (white-space-normalised) texts posted on two or more branch URLs."""
    keyed = stg_reviews.select(
        C.squeeze_ws("review_text").alias("text_key"), "branch_url", "bank_name", "id"
    ).where(F.length("text_key") >= min_chars)
    g = keyed.groupBy("text_key").agg(
        F.count(F.lit(1)).alias("occurrences"),
        F.count_distinct("branch_url").alias("branches"),
        F.count_distinct("bank_name").alias("banks"),
        F.min("id").alias("first_review_id"),
    )
    return g.where(F.col("branches") >= 2)


def orphan_reviews(stg_reviews: DataFrame, dim_bank: DataFrame, dim_branch: DataFrame) -> DataFrame:
    """Staged reviews the fact table drops, per bank and reason (no_bank, no_branch)."""
    banks = dim_bank.select("bank_name", F.lit(True).alias("_has_bank")).distinct()
    keys = dim_branch.select("bank_name", "branch_name", "branch_url").distinct().withColumn(
        "_has_branch", F.lit(True)
    )
    r = stg_reviews.select("id", "bank_name", "branch_name", "branch_url")
    j = lookup_join(r, banks, ["bank_name"], "left")
    j = lookup_join(j, keys, ["bank_name", "branch_name", "branch_url"], "left", salt_source="id")
    reason = (
        F.when(F.col("_has_bank").isNull(), F.lit("no_bank"))
        .when(F.col("_has_branch").isNull(), F.lit("no_branch"))
    )
    return (
        j.withColumn("reason", reason).where(F.col("reason").isNotNull())
        .groupBy("bank_name", "reason")
        .agg(F.count(F.lit(1)).alias("orphans"), F.min("id").alias("example_review_id"))
    )


def branch_key_conflicts(dim_branch: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Branch keys with several dimension rows and the extra fact rows they create."""
    key = ["bank_name", "branch_name", "branch_url"]
    dims = (
        dim_branch.where(F.col("branch_url").isNotNull()).groupBy(*key)
        .agg(F.count(F.lit(1)).alias("dim_rows")).where(F.col("dim_rows") >= 2)
    )
    revs = stg_reviews.where(F.col("branch_url").isNotNull()).groupBy(*key).agg(
        F.count(F.lit(1)).alias("reviews")
    )
    j = dims.join(revs, key, "left")
    reviews = F.coalesce(F.col("reviews"), F.lit(0)).cast("long")
    return j.select(*key, F.col("dim_rows").cast("long"), reviews.alias("reviews"),
                    (reviews * (F.col("dim_rows") - 1)).cast("long").alias("extra_fact_rows"))


def sentiment_rating_disagreement(scored: DataFrame) -> DataFrame:
    """Per bank: share of labels that contradict the stars (positive at 1-2, negative at 4-5)."""
    j = scored.where(F.col("sentiment_label").isNotNull())
    lab, r = F.col("sentiment_label"), F.col("rating")
    g = j.groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("scored"),
        F.count_if((lab == "positive") & r.isin(1.0, 2.0)).alias("positive_low"),
        F.count_if((lab == "negative") & r.isin(4.0, 5.0)).alias("negative_high"),
    )
    return g.select(
        "bank_name", F.col("scored").cast("long"), F.col("positive_low").cast("long"),
        F.col("negative_high").cast("long"),
        ((F.col("positive_low") + F.col("negative_high")) / F.col("scored")).alias("disagreement_share"),
    )


def bank_monthly_trend(scored: DataFrame) -> DataFrame:
    """Per bank and month: volume, mean rating, positive and negative shares."""
    lab = F.col("sentiment_label")
    # Undated rows are dropped after grouping: a filter on the date would repeat the whole date rule in the scan.
    g = scored.groupBy("bank_name", F.date_format("review_date_normalized", "yyyy-MM").alias("year_month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("rating").alias("avg_rating"),
        F.count_if(lab == "positive").alias("_pos"),
        F.count_if(lab == "negative").alias("_neg"), F.count("review_date_normalized").alias("_dated"),
    ).where("_dated > 0")
    return g.select(
        "bank_name", "year_month", F.col("reviews").cast("long"), "avg_rating",
        (F.col("_pos") / F.col("reviews")).alias("positive_share"),
        (F.col("_neg") / F.col("reviews")).alias("negative_share"),
    )


def branch_leaderboard(stg_reviews: DataFrame, min_reviews: int = 20) -> DataFrame:
    """Branches ranked within their bank by mean review rating, ties sharing a rank.

    The rank window is partitioned by bank but runs over per-branch aggregates
    (one row per branch URL), never over raw reviews.
    """
    g = (
        stg_reviews.where(F.col("branch_url").isNotNull())
        .groupBy("bank_name", "branch_url")
        .agg(
            F.count(F.lit(1)).alias("reviews"),
            F.count("rating").alias("_rated"),
            C.round_half_up(C.exact_mean("rating"), 6).alias("avg_rating"),
            F.min("branch_name").alias("branch_name"),
        )
        .where((F.col("reviews") >= min_reviews) & (F.col("_rated") > 0))
    )
    w = Window.partitionBy("bank_name").orderBy(F.col("avg_rating").desc())
    return g.select(
        "bank_name", "branch_url", "branch_name", F.col("reviews").cast("long"), "avg_rating",
        F.rank().over(w).cast("int").alias("rank_in_bank"),
    )


def listed_vs_actual_rating(dim_branch: DataFrame, min_reviews: int = 10, threshold: float = 1.0) -> DataFrame:
    """Branches whose mean review rating is far from the listed map rating."""
    d = dim_branch.where((F.col("actual_review_count") >= min_reviews) & F.col("listed_rating").isNotNull())
    gap = C.round_half_up(
        F.col("avg_review_rating").cast("decimal(20,6)") - F.col("listed_rating").cast("decimal(20,6)"), 2
    )
    return d.select(
        "branch_id", "bank_name", "branch_name", "listed_rating", "avg_review_rating", "actual_review_count",
        gap.alias("gap"), (F.abs(gap) >= threshold).alias("flagged"),
    )


def city_bank_rollup(fact: DataFrame, dim_branch: DataFrame, dim_bank: DataFrame) -> DataFrame:
    """Fact counts and mean ratings by (city, bank) with city, bank and overall subtotals."""
    f = fact.select("branch_id", "bank_id", "rating")
    f = lookup_join(f, dim_branch.select("branch_id", "city"), ["branch_id"], "left")
    f = lookup_join(f, dim_bank.select("bank_id", "bank_name"), ["bank_id"], "left")
    g = f.cube("city", "bank_name").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating"),
        F.grouping_id("city", "bank_name").alias("_level"),
    )
    levels = F.array(*map(F.lit, ("city_bank", "city", "bank", "all")))
    return g.select(
        F.get(levels, F.col("_level").cast("int")).alias("level"), "city", "bank_name", F.col("reviews").cast("long"), "avg_rating",
    )


def repeat_reviewers(stg_reviews: DataFrame) -> DataFrame:
    """Named reviewers who reviewed two or more branch URLs."""
    r = stg_reviews.select(
        C.strip_ws("reviewer_name").alias("reviewer"), "branch_url", "bank_name", "rating",
        "review_date_normalized",
    ).where(F.col("reviewer").isNotNull() & ~F.col("reviewer").isin(*SKIPPED_REVIEWERS))
    g = r.groupBy("reviewer").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_distinct("branch_url").alias("branches"),
        F.count_distinct("bank_name").alias("banks"),
        F.avg("rating").alias("avg_rating"),
        F.min("review_date_normalized").alias("first_date"),
        F.max("review_date_normalized").alias("last_date"),
    )
    return g.where(F.col("branches") >= 2).select(
        "reviewer", F.col("reviews").cast("long"), F.col("branches").cast("long"),
        F.col("banks").cast("long"), "avg_rating", "first_date", "last_date",
    )


def topic_mix_by_bank(review_topics: DataFrame, stg_reviews: DataFrame) -> DataFrame:
    """Share of each bank's assigned reviews per topic, with the mean rating per topic."""
    j = review_topics.select("review_id", F.col("primary_topic").alias("topic_id")).join(
        stg_reviews.select(F.col("id").alias("review_id"), "bank_name", "rating"), "review_id"
    )
    g = j.groupBy("bank_name", "topic_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("rating").alias("avg_rating")
    )
    # One row per (bank, topic): the per-bank total window runs over aggregates.
    total = F.sum("reviews").over(Window.partitionBy("bank_name"))
    return g.select(
        "bank_name", "topic_id", F.col("reviews").cast("long"),
        (F.col("reviews") / total).alias("share"), "avg_rating",
    )


def sentiment_by_topic(review_topics: DataFrame, sentiment: DataFrame) -> DataFrame:
    """Per topic of a fit: label shares and mean polarity of its assigned reviews.

    Both inputs hold one row per review, so the join is a review-id join and the
    topic grouping (a handful of keys) is reduced map-side before its shuffle.
    """
    j = review_topics.select("review_id", F.col("primary_topic").alias("topic_id")).join(
        sentiment.select("review_id", "sentiment_label", "polarity_score"), "review_id"
    )
    lab = F.col("sentiment_label")
    g = j.groupBy("topic_id").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count_if(lab == "positive").alias("_pos"),
        F.count_if(lab == "negative").alias("_neg"),
        F.count_if(lab == "neutral").alias("_neu"),
        F.avg("polarity_score").alias("avg_polarity"),
    )
    return g.select(
        "topic_id", F.col("reviews").cast("long"),
        (F.col("_pos") / F.col("reviews")).alias("positive_share"),
        (F.col("_neg") / F.col("reviews")).alias("negative_share"),
        (F.col("_neu") / F.col("reviews")).alias("neutral_share"),
        "avg_polarity",
    )


def reviewer_bursts(stg_reviews: DataFrame, min_branches: int = 2) -> DataFrame:
    """Named reviewers whose reviews dated in one week span several branch URLs.

    A week starts on Monday. Counts are per (reviewer, week), so a prolific
    reviewer is split across weeks. Reviews are first counted per branch: the distinct
    counts copy their input rows, and would work out names and weeks anew for each copy.
    """
    r = stg_reviews.select(
        C.strip_ws("reviewer_name").alias("reviewer"), "branch_url", "bank_name",
        F.date_trunc("week", "review_date_normalized").cast("date").alias("week_start"),
    ).where(
        F.col("reviewer").isNotNull() & ~F.col("reviewer").isin(*SKIPPED_REVIEWERS)
        & F.col("week_start").isNotNull()
    )
    visits = r.groupBy("reviewer", "week_start", "branch_url", "bank_name").agg(F.count(F.lit(1)).alias("reviews"))
    g = visits.groupBy("reviewer", "week_start").agg(
        F.sum("reviews").alias("reviews"),
        F.count_distinct("branch_url").alias("branches"),
        F.count_distinct("bank_name").alias("banks"),
    )
    return g.where(F.col("branches") >= min_branches).select(
        "reviewer", "week_start", F.col("reviews").cast("long"), F.col("branches").cast("long"),
        F.col("banks").cast("long"),
    )


def branch_rating_trend(stg_reviews: DataFrame) -> DataFrame:
    """Per branch URL and month: volume, mean rating and its change from the branch's previous month.

    The previous month is the branch's last earlier month with reviews. The lag
    window is partitioned by branch URL and runs over the monthly aggregates, so a
    busy branch contributes one row per month, never its raw reviews.
    """
    g = (
        stg_reviews.where(F.col("branch_url").isNotNull())
        .groupBy("bank_name", "branch_url", F.date_format("review_date_normalized", "yyyy-MM").alias("year_month"))
        .agg(F.count(F.lit(1)).alias("reviews"), C.exact_mean("rating").alias("_avg"), F.count("review_date_normalized").alias("_dated"))
        .where("_dated > 0")
    )
    w = Window.partitionBy("bank_name", "branch_url").orderBy("year_month")
    prev = F.lag("_avg").over(w)
    return g.select(
        "bank_name", "branch_url", "year_month", F.col("reviews").cast("long"),
        C.round_half_up("_avg", 6).alias("avg_rating"),
        C.round_half_up(prev, 6).alias("prev_avg_rating"),
        C.round_half_up(F.col("_avg") - prev, 6).alias("rating_change"),
    )


def complaint_terms(terms: DataFrame, top: int = 20) -> DataFrame:
    """Each bank's terms whose share of its reviews most exceeds their share of all other banks' reviews.

    ``terms`` has one row per review: bank_name and processed_text. Only counts per bank and
    term are compared; both shares come from the same count.
    """
    words = F.array_distinct(F.regexp_extract_all("processed_text", F.lit(C.TERM_PATTERN), 0))
    # The NULL after each review's words counts the review itself, so the texts are read once for both counts.
    marked = F.concat(F.coalesce(words, F.array().cast("array<string>")), F.array(F.lit(None).cast("string")))
    counted = terms.select("bank_name", F.explode(marked).alias("term")).groupBy("bank_name", "term").agg(
        F.count(F.lit(1)).alias("reviews")).persist()
    sizes = counted.where("term IS NULL").select("bank_name", F.col("reviews").alias("_size"))
    counts = counted.where("term IS NOT NULL")
    total = sizes.agg(F.sum("_size")).first()[0] or 0
    counts = lookup_join(counts, sizes, ["bank_name"], "inner")
    elsewhere, others = F.sum("reviews").over(Window.partitionBy("term")) - F.col("reviews"), F.lit(total) - F.col("_size")
    shares = counts.withColumns({"share": F.col("reviews") / F.col("_size"), "other_share": F.when(others > 0, elsewhere / others).otherwise(0.0)})
    shares = shares.withColumn("excess", C.round_half_up(F.col("share") - F.col("other_share"), 9)).where("excess > 0")
    rank = F.row_number().over(Window.partitionBy("bank_name").orderBy(F.desc("excess"), "term"))
    return shares.withColumn("rank", rank).where(F.col("rank") <= top).select(
        "bank_name", "rank", "term", "reviews", "share", "other_share", "excess")
