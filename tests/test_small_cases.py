"""Queries and jobs on a few made-up rows with answers worked out by hand."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from branchlens.operators import quality, reports, sentiment, topics, warehouse
from branchlens.plans import jobs, queries

DAY = dt.datetime(2025, 6, 4)
SCORED = ("id long, bank_name string, branch_name string, branch_url string, reviewer_name string, rating double, review_text string, "
          "review_date string, review_date_normalized date, review_year int, review_month int, scraped_at timestamp_ntz, "
          "sentiment_label string, polarity_score double, subjectivity_score double")


def scored_row(i, bank, url, rating, label, month=1, text="a text of more than twenty letters"):
    return (i, bank, "Main", url, "Ann", rating, text, "a month ago", dt.date(2025, month, 2), 2025, month, DAY, label, 0.5, 0.5)


@pytest.fixture(scope="module")
def scored(spark):
    return spark.createDataFrame([
        scored_row(1, "A", "u1", 5.0, "positive"), scored_row(2, "A", "u1", 1.0, "positive"),
        scored_row(3, "A", "u2", 4.0, "negative", 2), scored_row(4, "B", "u3", 3.0, None, text="short"),
        scored_row(5, "B", "gone", 2.0, "neutral"), scored_row(6, "B", None, 2.0, "neutral"),
    ], SCORED).persist()


@pytest.fixture(scope="module")
def facts(spark, scored):
    banks = spark.createDataFrame([("A", 1), ("B", 2)], "bank_name string, bank_id long")
    # Branch u1 is listed twice, so each of its reviews counts for both rows.
    branches = spark.createDataFrame([("A", "Main", "u1", 1, "Rabat"), ("A", "Main", "u1", 2, "Rabat"), ("A", "Main", "u2", 3, "Fès"),
                                      ("B", "Main", "u3", 4, "Rabat")],
                                     "bank_name string, branch_name string, branch_url string, branch_id long, city string")
    labels = warehouse.dim_sentiment(scored, DAY)
    fact = warehouse.fact_reviews(warehouse.reviews_enriched(scored), banks, branches, labels, DAY)
    return fact.persist(), banks, branches, labels


def test_fact_rows_follow_the_branch_dimension(facts):
    fact, _, _, labels = facts
    assert [(r.sentiment_id, r.sentiment_label) for r in labels.orderBy("sentiment_id").collect()] == [(1, "positive"), (2, "neutral"), (3, "negative")]
    got = sorted((r.review_id, r.branch_id, r.sentiment_id, r.date_id, r.topic_id) for r in fact.collect())
    assert got == [(1, 1, 1, 20250102, None), (1, 2, 1, 20250102, None), (2, 1, 1, 20250102, None), (2, 2, 1, 20250102, None),
                   (3, 3, 3, 20250202, None), (4, 4, 2, 20250102, None)]


def test_rollup_has_all_four_levels(facts):
    fact, banks, branches, _ = facts
    got = {(r.level, r.city, r.bank_name): (r.reviews, r.avg_rating) for r in reports.city_bank_rollup(fact, branches, banks).collect()}
    assert got == {("city_bank", "Rabat", "A"): (4, 3.0), ("city_bank", "Fès", "A"): (1, 4.0), ("city_bank", "Rabat", "B"): (1, 3.0),
                   ("city", "Rabat", None): (5, 3.0), ("city", "Fès", None): (1, 4.0),
                   ("bank", None, "A"): (5, 3.2), ("bank", None, "B"): (1, 3.0), ("all", None, None): (6, 19 / 6)}


def test_enriched_reviews_take_topics_and_a_neutral_label(spark, scored):
    assigned = spark.createDataFrame([(1, 7, 0.9)], "review_id long, primary_topic int, topic_score double")
    got = {r.review_id: (r.sentiment_label, r.topic_id) for r in warehouse.reviews_enriched(scored, assigned).collect()}
    assert got == {1: ("positive", 7), 2: ("positive", None), 3: ("negative", None), 4: ("neutral", None), 5: ("neutral", None), 6: ("neutral", None)}
    mix = reports.topic_mix_by_bank(assigned, scored).collect()
    assert [tuple(r) for r in mix] == [("A", 7, 1, 1.0, 5.0)]


def test_volume_check_needs_more_than_a_thousand_rows(spark):
    for n, status in ((1000, "FAIL: Less than 1000 reviews"), (1001, "OK")):
        fact = spark.range(n).select(F.lit(DAY).cast("timestamp_ntz").alias("loaded_at"))
        assert tuple(quality.check_review_count(fact, DAY.date()).first()) == (n, status)


def test_label_reports(scored):
    labels = quality.sentiment_distribution(scored.where("sentiment_label IS NOT NULL")).collect()
    assert [tuple(r) for r in labels] == [("neutral", 2, 40.0), ("positive", 2, 40.0), ("negative", 1, 20.0)]
    assert sorted(map(tuple, reports.sentiment_rating_disagreement(scored).collect())) == [("A", 3, 1, 1, 2 / 3), ("B", 2, 0, 0, 0.0)]
    assert sorted(map(tuple, reports.bank_monthly_trend(scored).collect())) == [
        ("A", "2025-01", 2, 3.0, 1.0, 0.0), ("A", "2025-02", 1, 4.0, 0.0, 1.0), ("B", "2025-01", 3, 7 / 3, 0.0, 0.0)]
    assert sorted((r.review_id, r.sentiment) for r in topics.topic_corpus(scored).collect()) == [
        (1, "positive"), (2, "positive"), (3, "negative"), (5, "neutral"), (6, "neutral")]
    assert [r.review_id for r in topics.topic_corpus(scored, "negative").collect()] == [3]


def test_profile_counts_odd_values(spark):
    table = spark.createDataFrame([("x", 1.0), (" ", float("nan")), (None, None), ("x", 1.0)], "name string, stars double")
    got = {r.column_name: tuple(r)[2:] for r in quality.raw_quality_profile({"t": table}).collect()}
    assert got["name"] == (4, 1, 1, 0, 2) and got["stars"] == (4, 1, 0, 1, 2)


def test_volume_queries_fit_no_topics(spark, tiny, monkeypatch):
    monkeypatch.setattr(topics, "fit_topics", lambda *a, **k: pytest.fail("no topic column is read"))
    assert queries.check_review_count(spark, tiny).count() == 1
    assert queries.city_bank_rollup(spark, tiny).where("level = 'all'").count() == 1
