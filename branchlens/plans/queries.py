"""Named queries over a folder of input tables.

Each function takes a ``SparkSession`` and the folder holding the input tables
and returns a DataFrame. They are thin: the work lives in ``branchlens.operators``
and ``Layers`` wires the layers together.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.functions import columns as C
from branchlens.operators import clean, history, places, quality, reports, sentiment, topics
from branchlens.plans import jobs
from branchlens.plans.layers import Layers
from branchlens.session import scratch_path
from branchlens.sources import files
from branchlens.streaming import jobs as streams


def _layers(spark: SparkSession, data_dir: str) -> Layers:
    return Layers(spark, data_dir)


# Cleaning -----------------------------------------------------------------

def enrich_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected branch row with its latest fetched full address and phone."""
    return _layers(spark, data_dir).branches_enriched


def build_address_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """URL-to-address lookup: enriched address, else the listed one; last row per URL."""
    return _layers(spark, data_dir).address_map


def valid_review_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose text holds at least three ASCII letters."""
    return _layers(spark, data_dir).valid_reviews


def update_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid reviews with the lookup's address for their URL, flagged when it changed."""
    l = _layers(spark, data_dir)
    return clean.update_addresses(l.valid_reviews, l.address_map)


def normalize_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative date texts of valid reviews turned into calendar dates."""
    l = _layers(spark, data_dir)
    return clean.normalize_review_dates(l.valid_reviews).select(
        "seq", "review_date", "scraped_at", "review_date_normalized", "review_year", "review_month"
    )


def clean_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the collected tables as a run's files, clean the newest run, and return the reviews that it wrote."""
    l, folder = _layers(spark, data_dir), scratch_path(spark, "cleaning")
    files.write_run_csv(l.raw_branches, folder, files.BRANCHES_PREFIX, l.run_ts)
    files.write_run_csv(l.raw_reviews, folder, files.REVIEWS_PREFIX, l.run_ts)
    lookup = files.address_map_to_json(l.address_map, f"{folder}/url_address_mapping")
    return jobs.cleaning_job(spark, folder, f"{folder}/cleaned", lookup)["reviews_cleaned"]


def stage_branches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged branch rows with dense ids."""
    return _layers(spark, data_dir).stg_branches


def stage_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged review rows with dense ids."""
    return _layers(spark, data_dir).stg_reviews


# Warehouse ----------------------------------------------------------------

def dim_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bank dimension."""
    return _layers(spark, data_dir).dim_bank


def dim_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch dimension."""
    return _layers(spark, data_dir).dim_branch


def dim_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sentiment dimension."""
    return _layers(spark, data_dir).dim_sentiment


def classify_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """City of every listed branch address by the ordered substring rules."""
    b = _layers(spark, data_dir).raw_branches
    return b.select("seq", "address", C.classify_city("address").alias("city"))


def postal_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-digit postal code of every listed branch address."""
    b = _layers(spark, data_dir).raw_branches
    return b.select("seq", "address", C.postal_code("address").alias("postal_code"))


# Collection ----------------------------------------------------------------


def collect_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect bank by bank with a progress save after each; returns what each save added and held."""
    return jobs.collect_by_bank(_layers(spark, data_dir).table("saved_pages"), scratch_path(spark, "by-bank"))


def collection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches and reviews found per bank and in total."""
    l = _layers(spark, data_dir)
    return quality.collection_summary(l.raw_branches, l.raw_reviews)


# Quality and summaries -------------------------------------------------------

def cleaning_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row summary of the cleaned reviews."""
    return quality.cleaning_summary(_layers(spark, data_dir).reviews_cleaned)


def reviews_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per year of the normalised date."""
    return quality.reviews_by_year(_layers(spark, data_dir).reviews_cleaned)


def reviews_by_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned reviews per star rating."""
    return quality.reviews_by_rating(_layers(spark, data_dir).reviews_cleaned)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows removed by the text filter and addresses changed among the kept rows."""
    l = _layers(spark, data_dir)
    return quality.cleaning_audit(l.raw_reviews, clean.update_addresses(l.valid_reviews, l.address_map))


def load_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and first ids of both staged tables."""
    l = _layers(spark, data_dir)
    return quality.load_verification(l.stg_branches, l.stg_reviews)


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staging key, NOT NULL and length rule violations."""
    l = _layers(spark, data_dir)
    return quality.check_constraints(l.stg_branches, l.stg_reviews)


def raw_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, blanks, NaNs and distinct values of every raw column."""
    l = _layers(spark, data_dir)
    return quality.raw_quality_profile({"raw_branches": l.raw_branches, "raw_reviews": l.raw_reviews})


def unparsed_review_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relative-date texts that fell back to the scrape date, with counts."""
    return quality.unparsed_review_dates(_layers(spark, data_dir).valid_reviews)


def sentiment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of each sentiment label."""
    return quality.sentiment_distribution(
        _layers(spark, data_dir).scored_typed_reviews.where("sentiment_label IS NOT NULL"))


def check_review_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily volume check over the fact table."""
    return quality.check_review_count(_layers(spark, data_dir).facts_without_topics)


def volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weeks in which a bank's collection brought far fewer or far more reviews than before."""
    return quality.volume_anomalies(_layers(spark, data_dir).raw_reviews)


# Text analytics -------------------------------------------------------------

def score_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every staged review longer than ten characters."""
    l = _layers(spark, data_dir)
    return sentiment.score_sentiment(sentiment.sentiment_input(l.stg_reviews), l.table("lexicon"))


def sentiment_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored reviews with their sentiment label."""
    return _layers(spark, data_dir).sentiment_analysis


def topic_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews longer than twenty characters with their sentiment label."""
    return topics.topic_corpus(_layers(spark, data_dir).scored_reviews)


def review_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Processed text of every corpus review."""
    return _layers(spark, data_dir).all_review_terms


def topic_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The all-review segment's vocabulary."""
    return _layers(spark, data_dir).topic_fit(None, 15).vocabulary


def doc_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document-term counts of the all-review segment."""
    fit = _layers(spark, data_dir).topic_fit(None, 15)
    return topics.doc_term_counts(fit.terms, fit.vocabulary)


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic-term weights of the all-review fit with the default ten topics."""
    return _layers(spark, data_dir).topic_fit(None, 10).weights()


def describe_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top terms of each topic of the all-review fit with the default ten topics."""
    return _layers(spark, data_dir).topic_fit(None, 10).describe()


def assign_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely topic of each corpus review under the ten-topic all-review fit."""
    return _layers(spark, data_dir).topic_fit(None, 10).assignments()


def topic_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topics of the positive, negative and all-review fits."""
    return _layers(spark, data_dir).topics


def reviews_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews with sentiment scores and topic assignment."""
    return _layers(spark, data_dir).reviews_enriched


def build_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review fact table linked to all dimensions."""
    return _layers(spark, data_dir).fact_reviews


# Reports ----------------------------------------------------------------------

def cross_branch_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identical review texts on more than one branch."""
    return reports.cross_branch_duplicates(_layers(spark, data_dir).stg_reviews)


def orphan_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged reviews the fact table drops, per bank and reason."""
    l = _layers(spark, data_dir)
    return reports.orphan_reviews(l.stg_reviews, l.dim_bank, l.dim_branch)


def branch_key_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branch keys with several dimension rows."""
    l = _layers(spark, data_dir)
    return reports.branch_key_conflicts(l.dim_branch, l.typed_reviews)


def sentiment_rating_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the text label contradicts the stars, per bank."""
    return reports.sentiment_rating_disagreement(_layers(spark, data_dir).scored_typed_reviews)


def bank_monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly volume, rating and label shares per bank."""
    return reports.bank_monthly_trend(_layers(spark, data_dir).scored_typed_reviews)


def branch_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches ranked by mean review rating within their bank."""
    return reports.branch_leaderboard(_layers(spark, data_dir).typed_reviews)


def listed_vs_actual_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Branches whose listed rating is far from their reviews' mean."""
    return reports.listed_vs_actual_rating(_layers(spark, data_dir).dim_branch)


def city_bank_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact counts and ratings by city and bank with subtotals."""
    l = _layers(spark, data_dir)
    return reports.city_bank_rollup(l.facts_without_topics, l.dim_branch, l.dim_bank)


def repeat_reviewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers of several branches."""
    return reports.repeat_reviewers(_layers(spark, data_dir).typed_reviews)


def topic_mix_by_bank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each bank's reviews per topic of the all-review fit."""
    l = _layers(spark, data_dir)
    return reports.topic_mix_by_bank(l.review_topics, l.stg_reviews)


def sentiment_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label mix and mean polarity per topic of the all-review fit, to name topics by tone."""
    l = _layers(spark, data_dir)
    return reports.sentiment_by_topic(l.review_topics, l.sentiment_analysis)


def reviewer_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewers whose reviews of one week span several branches (a planted-review audit)."""
    return reports.reviewer_bursts(_layers(spark, data_dir).typed_reviews)


def branch_rating_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean rating per branch and its change from the branch's previous month."""
    return reports.branch_rating_trend(_layers(spark, data_dir).typed_reviews)


def bank_complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each bank's negative reviews mention more often than those of all other banks."""
    l = _layers(spark, data_dir)
    corpus = topics.topic_corpus(l.scored_typed_reviews.withColumnRenamed("seq", "id"), "negative")
    return reports.complaint_terms(topics.review_terms(corpus, l.table("stop_words"), l.table("lemmas"), carry=("bank_name",)))


# Places and history ---------------------------------------------------------------


def learn_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Learn from star ratings how good and bad reviews read, save the model, and score every review."""
    reviews = sentiment.sentiment_input(_layers(spark, data_dir).stg_reviews)
    scores = jobs.learn_sentiment_job(reviews, scratch_path(spark, "learned-sentiment"))["scores"]
    return scores.select("review_id", "star_label", "predicted_label", "positive_probability")


# Sketches and near duplicates -------------------------------------------------------


# Jobs ------------------------------------------------------------------------------


def weekly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the whole weekly job from saved pages into a fresh folder; rows per table written."""
    l = _layers(spark, data_dir)
    return jobs.weekly_run(
        spark, l.table("saved_pages"), l.table("lexicon"), l.table("stop_words"), l.table("lemmas"),
        scratch_path(spark, "weekly-run"), l.run_ts,
    )


def locate_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the collected tables as two dated runs and locate the newest run's files."""
    l = _layers(spark, data_dir)
    folder = scratch_path(spark, "runs")
    for stamp in (l.run_ts - _dt.timedelta(days=7), l.run_ts):
        files.write_run_csv(l.raw_branches, folder, files.BRANCHES_PREFIX, stamp)
        files.write_run_csv(l.raw_reviews, folder, files.REVIEWS_PREFIX, stamp)
    return files.locate_run_files(spark, folder)


def reviews_csv_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collected reviews written as header CSV and read back with the declared schema."""
    l = _layers(spark, data_dir)
    path = files.write_csv(l.raw_reviews, scratch_path(spark, "reviews-csv"))
    return files.read_csv(spark, path, schemas.RAW_REVIEWS_DDL)


# Streams -----------------------------------------------------------------------------

def stream_bank_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-bank counts of valid reviews, streamed from the review files."""
    return streams.stream_bank_counts(spark, data_dir, scratch_path(spark, "stream-bank-counts"))


def stream_weekly_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly per-bank review windows by scrape time, streamed."""
    return streams.stream_weekly_windows(spark, data_dir, scratch_path(spark, "stream-weekly"))


def upsert_address_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """The URL-to-address lookup maintained from streamed place-page fetches."""
    return streams.upsert_address_map(spark, data_dir, scratch_path(spark, "stream-address-map"))


def stream_review_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed review dedup: each review key once."""
    return streams.stream_review_dedup(spark, data_dir, scratch_path(spark, "stream-dedup"))


def stream_sentiment_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed sentiment scoring of arriving reviews."""
    l = _layers(spark, data_dir)
    return streams.stream_sentiment_scoring(spark, data_dir, l.table("lexicon"), scratch_path(spark, "stream-sent"))


def stream_topic_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streamed topic assignment under the all-review fit."""
    l = _layers(spark, data_dir)
    fit = l.topic_fit(None, 15)
    return streams.stream_topic_assignment(
        spark, data_dir, fit.model, fit.vocab, fit.k, l.table("stop_words"), l.table("lemmas"),
        scratch_path(spark, "stream-topics"),
    )


def stream_review_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews extracted from streamed saved pages."""
    return streams.stream_review_pages(spark, data_dir, scratch_path(spark, "stream-pages"))


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension from 2013-01-01 to a year after the run date."""
    return _layers(spark, data_dir).dim_date
