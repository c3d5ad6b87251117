"""Ranked lexical search against a plain Python count, on made-up texts."""

import math
import random
import re
from collections import Counter, defaultdict

from branchlens.llm.lexical_search import search, share_terms

DOCS = "doc_id long, text string, rank string, score string"
TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans({c: chr(c + 32) for c in range(65, 91)})


def by_hand(docs, items, top):
    count = lambda text: Counter(TERM.findall((text or "").translate(LOWER)))
    held = [(doc, terms, sum(terms.values())) for doc, terms in ((d[0], count(d[1])) for d in docs) if terms]
    total, df = sum(n for *_, n in held), Counter(t for _, terms, _ in held for t in terms)
    wanted, rows = defaultdict(set), []
    for item, text in items:
        wanted[item] |= set(count(text))
    for item, terms in wanted.items():
        scores = []
        for doc, own, n in held:
            m = 50 + 50 * n * len(held) // total
            score = sum(math.floor(1000 * math.log((2 * len(held) + 2) / (2 * df[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                        for t in terms if t in own)
            scores += [(-score, doc is not None, doc or 0)] if score > 0 else []
        rows += [(item, i + 1, doc if known else None, -score) for i, (score, known, doc) in enumerate(sorted(scores)[:top])]
    return rows


def test_search_equals_a_plain_count(spark):
    r = random.Random(5)
    words = [f"w{i}" for i in range(40)] + ["Élan", "漢字", "A1"]
    text = lambda n: r.choice([" ", "-", "\n", "_"]).join(r.choice(words) for _ in range(n))
    docs = [(i, text(r.randint(1, 60)), "x", "x") for i in range(150)]
    docs += [(i + 500, docs[3][1], "x", "x") for i in range(20)]  # equal scores
    docs += [(900, None, None, None), (901, "", None, None), (902, " \x00!?", None, None), (None, text(9), None, None), (3, text(5), None, None),
             (903, text(400_000), None, None)]
    shared = text(12)
    items = [(i, f"{shared} {text(r.randint(1, 15))}") for i in range(12)] + [(50, None), (51, "nowhere"), (0, text(4)), (None, text(3))]
    made = spark.createDataFrame(docs, DOCS), spark.createDataFrame(items, "item_id long, text string")
    for top in (7, 50):
        assert set(map(tuple, search(*made, top=top).collect())) == set(by_hand(docs, items, top))
    assert search(made[0].limit(0), made[1]).count() == search(made[0], made[1].limit(0)).count() == 0


def test_shared_terms_are_added_once():
    """Eight items share nine of their ten terms, which then take eight additions in all."""
    graph = share_terms([(item, term) for item in range(8) for term in [*range(9), 100 + item]])
    assert graph.nodes() - len(graph.terms) == 8 and len(graph.uses) == 16
    values = (graph.terms[:, None] + 1).astype("i8")
    assert graph.sums(values)[:, 0].tolist() == [45 + 101 + int(item) for item in graph.items]
