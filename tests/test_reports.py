"""Reports without a SQL statement are checked against a plain-Python count on built rows."""

import collections
import math

from branchlens.operators import reports


def test_sentiment_by_topic_matches_python(spark):
    topics = [(1, 0, 0.9), (2, 0, 0.8), (3, 1, 0.7), (4, 1, 0.6), (5, 1, 0.5), (6, 2, 0.4), (7, 3, 0.3)]
    # Review 7 has no sentiment row and review 8 no topic: neither is counted.
    # Review 5 has a NULL polarity, which the mean skips.
    sent = [
        (1, "positive", 0.5), (2, "negative", -0.25), (3, "neutral", 0.0), (4, "positive", 0.75),
        (5, "negative", None), (6, "neutral", 0.0), (8, "positive", 1.0),
    ]
    got = reports.sentiment_by_topic(
        spark.createDataFrame(topics, "review_id bigint, primary_topic int, topic_score double"),
        spark.createDataFrame(sent, "review_id bigint, sentiment_label string, polarity_score double"),
    ).collect()

    by_id = {r: (lab, pol) for r, lab, pol in sent}
    groups = collections.defaultdict(list)
    for rid, topic, _ in topics:
        if rid in by_id:
            groups[topic].append(by_id[rid])
    want = {}
    for topic, rows in groups.items():
        n = len(rows)
        labels = collections.Counter(lab for lab, _ in rows)
        pols = [p for _, p in rows if p is not None]
        want[topic] = (n, labels["positive"] / n, labels["negative"] / n, labels["neutral"] / n,
                       sum(pols) / len(pols) if pols else None)

    assert {r["topic_id"] for r in got} == set(want)
    for r in got:
        n, pos, neg, neu, pol = want[r["topic_id"]]
        assert r["reviews"] == n
        assert math.isclose(r["positive_share"], pos) and math.isclose(r["negative_share"], neg)
        assert math.isclose(r["neutral_share"], neu)
        assert (r["avg_polarity"] is None and pol is None) or math.isclose(r["avg_polarity"], pol)
