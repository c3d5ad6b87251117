"""Lexicon scoring against a plain-Python statement of the rule, and the label thresholds."""

import re

from hypothesis import given, settings, strategies as st

from branchlens.operators import sentiment as S

# A made-up lexicon for the tests.
LEXICON = [
    ("good", 0.7, 0.6, 1.0, False), ("bad", -0.7, 0.67, 1.0, False), ("slow", -0.3, 0.4, 1.0, False),
    ("friendly", 0.4, 0.5, 1.0, False), ("very", 0.0, 0.3, 1.3, True), ("très", 0.0, 0.3, 1.3, True),
    ("extremely", 0.0, 0.3, 2.0, True),
]
LEX_DDL = "word string, polarity double, subjectivity double, intensity double, is_modifier boolean"
TOKEN = re.compile(r"[^\W]+(?:['-][^\W]+)*")


def brute_score(text):
    toks = TOKEN.findall(text.lower())
    lex = {w: (p, s, i, m) for w, p, s, i, m in LEXICON}
    pols, subs = [], []
    for i, t in enumerate(toks):
        if t not in lex or lex[t][3]:
            continue
        p, s = lex[t][0], lex[t][1]
        prev = toks[i - 1] if i >= 1 else None
        mod = prev is not None and prev in lex and lex[prev][3]
        if mod:
            p = max(-1.0, min(1.0, p * lex[prev][2]))
            s = max(0.0, min(1.0, s * lex[prev][2]))
        neg_at = toks[i - 2] if mod and i >= 2 else prev
        negs = [prev] + ([neg_at] if mod else [])
        if any(n is not None and (n in ("no", "not", "never") or n.endswith("n't")) for n in negs):
            p = p * -0.5
        pols.append(p)
        subs.append(s)
    if not pols:
        return 0.0, 0.0
    return round(sum(pols) / len(pols), 6), round(sum(subs) / len(subs), 6)


WORDS = ["good", "bad", "slow", "friendly", "very", "très", "extremely", "not", "no", "don't", "service", "the"]


@settings(max_examples=25, deadline=None)
@given(st.lists(st.lists(st.sampled_from(WORDS), min_size=0, max_size=8), min_size=1, max_size=6))
def test_scores_match_rule(spark, texts):
    texts = [" ".join(t) + " ok" for t in texts]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "review_id bigint, review_text string")
    lex = spark.createDataFrame(LEXICON, LEX_DDL)
    got = {r["review_id"]: (r["polarity_score"], r["subjectivity_score"])
           for r in S.score_sentiment(df, lex).collect()}
    for i, t in enumerate(texts):
        want = brute_score(t)
        assert abs(got[i][0] - want[0]) < 1e-6 and abs(got[i][1] - want[1]) < 1e-6, (t, got[i], want)


def test_labels(spark):
    cases = [(0.11, 1.0, "positive"), (-0.11, 5.0, "negative"), (0.1, 3.0, "neutral"), (-0.1, 4.0, "positive"),
             (0.0, 2.0, "negative"), (0.0, 0.0, "negative"), (0.0, None, "neutral"), (0.0, float("nan"), "neutral")]
    df = spark.createDataFrame([(p, r) for p, r, _ in cases], "p double, r double")
    got = [x[0] for x in df.select(S.label_expr("p", "r")).collect()]
    assert got == [c[2] for c in cases]


def test_short_reviews_are_not_scored(spark):
    df = spark.createDataFrame([(1, "0123456789", 3.0), (2, "01234567890", 3.0)],
                               "id bigint, review_text string, rating double")
    assert [r[0] for r in S.sentiment_input(df).collect()] == [2]
