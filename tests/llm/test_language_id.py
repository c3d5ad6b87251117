"""The byte network that tells languages, on made-up languages."""

import random

from branchlens.llm.language_id import UNKNOWN, fit_languages, tell_languages

DOCS = "doc_id long, text string, lang string, score string"
SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["schu", "ung", "ber", "ßen"], "cc": ["ция", "ров", "ени", "ско"]}


def text(r, lang, n):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 4))) for _ in range(n))


def test_languages_of_unseen_texts_are_told(spark):
    r = random.Random(3)
    rows = [(i, text(r, lang, r.randint(3, 80)), lang, "x") for i, lang in enumerate(sorted(SYLLABLES) * 80)]
    docs = spark.createDataFrame(rows, DOCS)
    model = fit_languages(docs.where("doc_id % 4 <> 0"))
    told = tell_languages(docs.where("doc_id % 4 = 0"), model).collect()
    assert len(told) == 60 and sum(t.lang == t.lang_pred for t in told) >= 57
    assert all(0 <= t.score <= 1 for t in told)
    odd = [(1, None, "aa", "x"), (2, "", None, "x"), (3, " 12 !?\n", "aa", "x"), (4, text(r, "cc", 60_000), None, "x"), (4, text(r, "bb", 20), None, "x")]
    found = sorted((t.doc_id, t.lang_pred) for t in tell_languages(spark.createDataFrame(odd, DOCS), model).collect())
    assert found == [(1, UNKNOWN), (2, UNKNOWN), (3, UNKNOWN), (4, "bb"), (4, "cc")]


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, "some text", None, "x")], DOCS)
    assert fit_languages(docs) is None
    assert tell_languages(docs, None).first().lang_pred == UNKNOWN
    assert tell_languages(docs.limit(0), None).count() == 0
