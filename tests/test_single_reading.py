"""Texts are read once per row, also where a later filter or join moves below the step that reads them."""

import datetime as dt

from branchlens.functions import columns as C
from branchlens.operators import clean, reports, sentiment, topics


def readings(df) -> int:
    """How often the optimised plan extracts words from a text."""
    return df._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(")


def test_terms_are_extracted_once_per_review(spark):
    terms = spark.createDataFrame([(1, "agence service lent")], "review_id bigint, processed_text string").repartition(2)
    vocabulary = spark.createDataFrame([("agence service", 0, 1)], "term string, term_index int, n bigint")
    counts = topics.doc_term_counts(terms, vocabulary)
    assert readings(counts) == 1
    assert [tuple(r) for r in counts.collect()] == [(1, "agence service", 0, 1)]


def test_a_filter_on_labels_does_not_multiply_the_scoring(spark):
    reviews = spark.createDataFrame([(1, "service very bad", 1.0), (2, "good service here", 5.0)], "id bigint, review_text string, rating double")
    lexicon = spark.createDataFrame(
        [("bad", -0.7, 0.6, 1.0, False), ("good", 0.7, 0.6, 1.0, False), ("very", 0.0, 0.0, 1.3, True)],
        "word string, polarity double, subjectivity double, intensity double, is_modifier boolean")
    negative = sentiment.scored_reviews(reviews.repartition(2), lexicon).where("sentiment_label = 'negative'")
    assert readings(negative) <= 4  # the filter, the label and the two scores
    assert [(r["id"], r["polarity_score"]) for r in negative.collect()] == [(1, -0.91)]


def test_letters_are_not_listed_to_count_three(spark):
    texts = ["abc", "a1b", "1a-2b é c", "", None, "ab\ncd"]
    df = spark.createDataFrame([(t,) for t in texts], "text string").repartition(2)
    valid = df.where(C.is_valid_review_text("text"))
    assert "regexp_count" not in str(valid._jdf.queryExecution().analyzed()) and readings(valid) == 0
    assert {r["text"] for r in valid.collect()} == {"abc", "1a-2b é c", "ab\ncd"}


def test_a_week_filter_does_not_multiply_the_reading_of_dates(spark):
    reviews = spark.createDataFrame(
        [(i, "Bank", "Branch", f"u{i % 2}", "Sara", "good service", when, "2025-06-04T10:00:00", 4.0)
         for i, when in enumerate(["2 days ago", "a day ago", "3 weeks ago", None, "an hour ago"])],
        "seq bigint, bank_name string, branch_name string, branch_url string, reviewer_name string, review_text string, "
        "review_date string, scraped_at string, rating double").repartition(2)
    dated = clean.normalize_review_dates(reviews)
    bursts = reports.reviewer_bursts(dated)
    # The number and the unit, each for the week and for the filter on it.
    assert str(bursts._jdf.queryExecution().optimizedPlan()).count("regexp_extract(") <= 4
    assert [tuple(r) for r in bursts.collect()] == [("Sara", dt.date(2025, 6, 2), 4, 2, 1)]
