"""Progress saves, links to one place, topic matching, volume checks and the cleaning job's files."""

import datetime as dt
import glob
import itertools
import json
import random

import pytest
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.operators import places, quality, topics
from branchlens.plans import jobs
from branchlens.session import DEFAULT_RUN_TS
from branchlens.sources import files
from branchlens.sources.tables import read_table
from test_places_and_history import BRANCHES, km


def _final(spark, folder: str) -> list:
    stamp = files.run_stamp(DEFAULT_RUN_TS)
    tables = [files.read_csv(spark, f"{folder}/{prefix}_{stamp}", ddl) for prefix, ddl in
              ((files.BRANCHES_PREFIX, schemas.RAW_BRANCHES_DDL), (files.REVIEWS_PREFIX, schemas.RAW_REVIEWS_DDL))]
    return [sorted(map(str, t.collect())) for t in tables] + [spark.read.text(f"{folder}/final_scraping_summary_{stamp}").collect()]


def test_collection_resumes_at_the_first_unsaved_bank(spark, tiny, tmp_path):
    pages = read_table(spark, tiny, "saved_pages")
    banks = [r.bank_name for r in pages.groupBy("bank_name").agg(F.min("seq").alias("n")).orderBy("n").limit(3).collect()]
    pages = pages.where(F.col("bank_name").isin(banks)).persist()
    root, stamp = str(tmp_path / "run"), files.run_stamp(DEFAULT_RUN_TS)
    for stop in (1, 2, 3):
        with pytest.raises(jobs.StepFailed):
            jobs.collect_by_bank(pages, root, stop_after=stop)
        assert not glob.glob(f"{root}/final-*") and len(glob.glob(f"{root}/progress_found_branches_{stamp}/*")) == stop
    rows = jobs.collect_by_bank(pages, root).orderBy("save_no").collect()
    assert jobs.collect_by_bank(pages, root).orderBy("save_no").collect() == rows and len(glob.glob(f"{root}/final-*")) == 1
    whole = jobs.collect_run(pages, str(tmp_path / "whole"))
    assert [r.bank_name for r in rows] == banks
    assert (rows[-1].total_branches, rows[-1].total_reviews) == (whole["raw_branches"].count(), whole["raw_reviews"].count())
    assert _final(spark, glob.glob(f"{root}/final-*")[0]) == _final(spark, str(tmp_path / "whole"))
    assert jobs.collect_by_bank(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_links_to_one_place_equal_brute_force(spark):
    """Made-up links: chains of near points, two banks next door, unlisted links and some without a point."""
    r, names = random.Random(5), ["Nord", "Nord+Gare", "Nord+Gare+Centre", "Sud", "Sud+Port", "Gare"]
    made = [(r.choice(names), 34 + r.randint(0, 12) * 0.0006, r.choice([-7, 179.9996, -179.9999])) for _ in range(110)]
    urls = [f"http://m/maps/place/{n}/{i:03d}!3d{lat:.6f}!4d{lon:.6f}" for i, (n, lat, lon) in enumerate(made)] + ["none", "http://m/maps/place/Nord/"]
    at = {u: (float(f"{lat:.6f}"), float(f"{lon:.6f}")) for u, (_, lat, lon) in zip(urls, made)}
    words = {u: set(n.lower().split("+")) for u, (n, _, _) in zip(urls, made)}
    listed = {u for i, u in enumerate(urls) if i % 3}
    branches = spark.createDataFrame([(i, "x", "x", u, "", 1.0, 1) for i, u in enumerate([*sorted(listed), None, urls[1]])], BRANCHES)
    seen = [u for u in urls if u not in listed] + r.choices(urls, k=50) + [None]
    reviews = spark.createDataFrame([(u,) for u in seen], "branch_url string")
    banks = spark.createDataFrame([("Nord",), ("SUD",)], "bank_name string")

    place = {u: {u} for u in urls}
    bank = lambda u: next((b for b in ("nord", "sud") if b in words[u]), None)
    for a, b in itertools.combinations(at, 2):
        if bank(a) and bank(a) == bank(b) and km(at[a], at[b]) <= 0.1 and 2 * len(words[a] & words[b]) >= len(words[a] | words[b]):
            joined = place[a] | place[b]
            for u in joined:
                place[u] = joined
    expected = sorted((u, min(place[u] & listed or place[u]), u in listed, seen.count(u)) for u in urls)
    assert max(map(len, place.values())) > 3
    assert sorted(map(tuple, places.same_places(branches, reviews, banks).collect())) == expected
    assert places.same_places(branches.limit(0), reviews.limit(0), banks).count() == 0


def test_topics_pair_with_the_largest_sum():
    r = random.Random(3)
    for size in range(1, 6):
        for _ in range(40):
            similar = {(a, b): r.choice([0.5, 0.6, 0.75, 0.9, 1.0]) for a in range(size) for b in range(size) if r.random() < 0.6}
            pairs = topics.best_pairs(similar)
            assert len(set(pairs.values())) == len(pairs)
            most = max(sum(similar.get(p, 0) for p in enumerate(order)) for order in itertools.permutations(range(size)))
            assert abs(sum(similar[p] for p in pairs.items()) - most) < 1e-9


def test_missing_and_repeated_collections_are_reported(spark):
    """Made-up weekly counts of one bank, with a gap and a burst; another bank has one week only."""
    counts = [40 + i % 3 for i in range(20)]
    counts[14], counts[17] = 0, 130
    rows = [("A", f"{dt.date(2025, 1, 7) + dt.timedelta(weeks=i)}T10:00:00") for i, n in enumerate(counts) for _ in range(n)]
    made = spark.createDataFrame([*rows, ("B", "2025-01-08T00:00:00"), ("B", "soon"), ("C", None)], "bank_name string, scraped_at string")
    found = quality.volume_anomalies(made).orderBy("bank_name", "week_start").collect()
    assert [r.reviews for r in found] == counts + [1] + [0] * 19
    assert [i for i, r in enumerate(found[:20]) if r.status == "low"] == [14] and [i for i, r in enumerate(found[:20]) if r.status == "high"] == [17]
    assert all(r.status is None for r in found[:12]) and quality.volume_anomalies(made.limit(0)).count() == 0


def test_cleaning_job_writes_reviews_and_summary(spark, tmp_path):
    """Made-up runs; the newest one has no reviews and is passed over."""
    def review(seq, text, rating):
        return dict.fromkeys(schemas.column_names(schemas.RAW_REVIEWS_DDL)) | {
            "seq": seq, "bank_name": "A", "branch_name": "b", "branch_url": "u", "branch_address": "old", "rating": rating, "review_text": text,
            "review_date": "a month ago", "scraped_at": "2025-03-02T00:00:00"}

    reviews = spark.createDataFrame([review(1, "very good", 5.0), review(2, "!!", 1.0), review(3, "bad, \"slow\"\nservice", 1.0)], schemas.struct(schemas.RAW_REVIEWS_DDL))
    branches = spark.createDataFrame([(1, "A", "b", "u", "12 Rue Atlas", 4.0, 2)], schemas.struct(schemas.RAW_BRANCHES_DDL))
    folder = str(tmp_path / "runs")
    files.write_run_csv(branches, folder, files.BRANCHES_PREFIX, dt.datetime(2025, 3, 2))
    files.write_run_csv(reviews, folder, files.REVIEWS_PREFIX, dt.datetime(2025, 3, 2))
    files.write_run_csv(branches, folder, files.BRANCHES_PREFIX, dt.datetime(2025, 3, 9))
    done = jobs.cleaning_job(spark, folder, str(tmp_path / "out"))
    saved = spark.read.options(**files.CSV_READ_OPTIONS).csv(done["paths"]["reviews_cleaned"]).collect()
    assert sorted((r.seq, r.branch_address, r.review_text, r.review_date_normalized) for r in saved) == [
        ("1", "12 Rue Atlas", "very good", "2025-02-02"), ("3", "12 Rue Atlas", "bad, \"slow\"\nservice", "2025-02-02")]
    summary = spark.read.json(done["paths"]["summary"]).first().asDict(recursive=True)
    assert summary["total_reviews"] == 2 and summary["reviews_by_year"] == {"2025": 2} and summary["rating_distribution"] == {"1.0": 1, "5.0": 1}
