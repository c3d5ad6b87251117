"""Places, competitors, review history, learned sentiment and complaint terms on made-up rows."""

import itertools
import math
import random
from collections import defaultdict
from branchlens.operators import history, learned_sentiment, places, reports
from branchlens.plans import jobs

BRANCHES = "seq long, bank_name string, branch_name string, branch_url string, address string, rating double, review_count int"


def km(a, b):
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    bent = math.sin((lat1 - lat2) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon1 - lon2) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(min(1, bent)))


def test_nearest_competitor_equals_brute_force(spark):
    """Made-up branches: a crowded town, one point with many, both sides of the date line, a pole and a lone bank far away."""
    r = random.Random(2)
    points = [(33 + r.random() / 50, -7 + r.random() / 50, r.choice("AB")) for _ in range(150)]
    points += [(10.5, 20.25, b) for b in "AAAABBC"] + [(0.5, 179.999, "A"), (0.5, -179.999, "B"), (0.5, 179.0, "B"), (90, 0, "A"), (-89.5, 3, "A"), (89.9, 170, "C")]
    points += [(-40 + r.random(), 100 + r.random(), "D") for _ in range(40)]
    rows = [(i, bank, "x", f"u{i:03d}!3d{lat:.6f}!4d{lon:.6f}", "", r.choice([None, float("nan"), 3.0, 4.5]), 1) for i, (lat, lon, bank) in enumerate(points)]
    at = {row[3]: (float(f"{lat:.6f}"), float(f"{lon:.6f}")) for row, (lat, lon, _) in zip(rows, points)}
    rows += [(900, "A", "x", None, "", 1.0, 1), (901, "B", "x", "no place", "", 1.0, 1), (902, "B", "x", "!3d91!4d0", "", 1.0, 1)]
    found = {f.branch_url: f for f in places.nearest_competitor(spark.createDataFrame(rows, BRANCHES)).collect()}
    assert set(found) == set(at)
    stars = {row[3]: row[5] if row[5] == row[5] else None for row in rows}
    for _, bank, _, url, *_ in rows[: len(points)]:
        distance, nearest = min((km(at[url], at[o[3]]), o[3]) for o in rows[: len(points)] if o[1] != bank)
        f = found[url]
        assert abs(f.distance_km - distance) < 1e-6 and (f.competitor_url == nearest or abs(km(at[url], at[f.competitor_url]) - distance) < 1e-9)
        both = stars[url], stars[f.competitor_url]
        assert f.rating_gap == (None if None in both else both[0] - both[1])
    assert found["u150!3d10.500000!4d20.250000"].competitor_url.startswith("u154")


def test_a_single_bank_has_no_competitor(spark):
    rows = [(i, "A", "x", f"!3d{i}!4d1", "", 1.0, 1) for i in range(3)]
    made = spark.createDataFrame(rows, BRANCHES)
    assert [tuple(r)[2:] for r in places.nearest_competitor(made).collect()] == [(None,) * 4] * 3
    assert places.nearest_competitor(made.limit(0)).count() == 0


def test_place_names_tell_the_bank(spark):
    names = ["Nord+Bank+Sud", "BANK+NORD%C3%89", "100%+Bank%20Nord", "nothing", "%zz+bank"]
    rows = [(i, "Listed", "x", f"http://m/maps/place/{n}/data=1", "", 1.0, 1) for i, n in enumerate(names)]
    rows += [(9, "Other", "y", rows[3][3], "", 2.0, 2), (10, None, "z", None, "", None, None)]
    banks = spark.createDataFrame([(b,) for b in ["Bank", "Bank Nord", "bank nordé", "", None]], "bank_name string")
    found = {r.seq: r for r in places.consolidate_branches(spark.createDataFrame(rows, BRANCHES), banks).collect()}
    assert {k: v.bank_name for k, v in found.items()} == {0: "Bank", 1: "bank nordé", 2: "Bank Nord", 4: "Bank", 9: "Listed", 10: None}
    assert found[9].listed_banks == ["Listed", "Other"] and sum(r.listings for r in found.values()) == len(rows)
    none = places.consolidate_branches(spark.createDataFrame(rows, BRANCHES), banks.limit(0))
    assert {r.bank_name for r in none.collect()} == {"Listed", None}


def test_sentiment_is_learned_from_other_texts(spark, tmp_path):
    """Made-up reviews whose middle word tells the stars."""
    r, words = random.Random(4), {5.0: ["super", "zwin"], 1.0: ["khayb", "nul"]}
    rows = [(i, f"made up {r.choice(words[stars])} review {r.randint(0, 60)}", stars) for i, stars in enumerate([5.0, 5.0, 1.0] * 150)]
    rows += [(1000, "  MADE up   super review 7 ", None), (1001, "made up super review 7", 0.0)]
    made = spark.createDataFrame(rows, "review_id long, review_text string, rating double")
    done = jobs.learn_sentiment_job(made, str(tmp_path / "job"))
    scores = {s.review_id: s for s in done["scores"].collect()}
    assert len(scores) == len(rows) and scores[1000].positive_probability == scores[1001].positive_probability
    assert scores[1000].star_label is None and scores[1001].star_label is None
    report = {s.star_label: s.correct_share for s in spark.read.json(done["paths"]["report"]).collect()}
    assert set(report) == {"positive", "negative"} and min(report.values()) > 0.9
    new = spark.createDataFrame([(1, "zwin bzaf"), (2, "nul")], "review_id long, review_text string")
    assert [s.predicted_label for s in jobs.score_new_reviews(new, done["paths"]["model"]).orderBy("review_id").collect()] == ["positive", "negative"]
    unrated = learned_sentiment.with_features(made.where("review_id >= 1000").selectExpr("*", "cast(null as string) star_label"))
    assert {s.positive_probability for s in learned_sentiment.cross_scored(unrated).collect()} == {0.5}


def test_complaint_terms_equal_a_plain_count(spark):
    r = random.Random(8)
    rows = [(r.choice("AABC"), " ".join(r.choice(["wait", "queue", "fee", "card", "x", "l'app"]) for _ in range(r.randint(0, 4)))) for _ in range(80)]
    for chosen in (rows, [row for row in rows if row[0] == "A"], []):
        found = reports.complaint_terms(spark.createDataFrame(chosen, "bank_name string, processed_text string"), top=3)
        size, held = defaultdict(int), defaultdict(int)
        for bank, text in chosen:
            size[bank] += 1
            for term in {w for w in text.replace("'", " ").split() if len(w) > 1}:
                held[bank, term] += 1
        expected = []
        for bank, terms in itertools.groupby(sorted(held), key=lambda k: k[0]):
            best = []
            for _, term in terms:
                others = len(chosen) - size[bank]
                other = (sum(n for (_, t), n in held.items() if t == term) - held[bank, term]) / others if others else 0.0
                share = held[bank, term] / size[bank]
                best += [(-round(share - other, 9), term, held[bank, term], share, other)] if round(share - other, 9) > 0 else []
            expected += [(bank, i + 1, term, n, share, other, -excess) for i, (excess, term, n, share, other) in enumerate(sorted(best)[:3])]
        assert sorted(map(tuple, found.collect())) == expected
