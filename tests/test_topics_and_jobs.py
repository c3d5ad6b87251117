"""Vocabulary and counts against plain Python, LDA laws, and the resumable weekly run."""

import collections
import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from branchlens.operators import topics as T
from branchlens.plans.layers import Layers
from branchlens.sources.tables import read_table

WORD = re.compile(r"[^\W]{2,}")


def test_vocabulary_and_counts_match_python(spark):
    texts = ["agence service lent", "service rapide agence", "guichet", "", "agence agence service"]
    df = spark.createDataFrame(list(enumerate(texts)), "review_id bigint, processed_text string")
    vocab = T.topic_vocabulary(df, size=4)
    counts = collections.Counter()
    for t in texts:
        w = WORD.findall(t)
        counts.update(w + [f"{a} {b}" for a, b in zip(w, w[1:])])
    top = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:4]
    got = [(r["term"], r["term_index"], r["n"]) for r in vocab.orderBy("term_index").collect()]
    assert got == [(t, i, n) for i, (t, n) in enumerate(sorted(top, key=lambda kv: kv[0].encode()))]
    dtc = T.doc_term_counts(df, vocab)
    sums = {r["term"]: r["s"] for r in dtc.groupBy("term").agg(F.sum("n").alias("s")).collect()}
    assert sums == {t: n for t, n in top}


def test_lda_laws_and_planted_topics(spark):
    # Made-up corpus with two planted themes.
    a = "guichet attente ticket queue"
    b = "application carte virement mobile"
    docs = [(i, " ".join([a] * 3) if i % 2 else " ".join([b] * 3)) for i in range(60)] + [(99, "")]
    df = spark.createDataFrame(docs, "review_id bigint, processed_text string")
    vocab = T.vocabulary_list(T.topic_vocabulary(df, size=8))
    feats = T.term_features(df, vocab).persist()
    model = T.fit_topics(feats, k=2, max_passes=30)
    weights = T.topic_weights(model, vocab)
    assert len(weights) == 2 * len(vocab) and all(w > 0 for _, _, w in weights)
    assigned = {r["review_id"]: r for r in T.assign_topics(model, feats, 2).collect()}
    assert assigned[99]["primary_topic"] == 0 and abs(assigned[99]["topic_score"] - 0.5) < 1e-12
    theme_a = {assigned[i]["primary_topic"] for i in range(1, 60, 2)}
    theme_b = {assigned[i]["primary_topic"] for i in range(0, 60, 2)}
    assert len(theme_a) == 1 and len(theme_b) == 1 and theme_a != theme_b
    assert all(0.5 <= r["topic_score"] <= 1.0 for r in assigned.values())
    desc = T.describe_topics(spark, model, vocab).collect()
    assert len(desc) == 2 and all(len(r["top_words"].split(", ")) == len(vocab) for r in desc)
    again = T.topic_weights(T.fit_topics(feats, k=2, max_passes=30), vocab)
    assert again == weights


def test_topics_are_inferred_once_for_all_readers(spark, monkeypatch):
    inferred = spark.sparkContext.accumulator(0)

    @F.udf("int")
    def topic(number):
        inferred.add(1)
        return number % 3

    class Fit:
        def assignments(self):
            return spark.range(20).select(F.col("id").alias("review_id"), topic("id").alias("primary_topic"))

    layers = Layers(spark)
    monkeypatch.setattr(layers, "topic_fit", lambda label, k: Fit())
    assert [layers.review_topics.agg(F.sum("primary_topic")).first()[0] for _ in range(2)] == [19, 19]
    assert inferred.value == 20
    layers.review_topics.unpersist()
