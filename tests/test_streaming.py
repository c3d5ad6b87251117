"""Streams give the batch answers for any batch boundaries and survive restarts."""

import os
import tempfile

import pyarrow.parquet as pq

from branchlens import schemas
from branchlens.streaming.jobs import table_stream
from branchlens.plans import queries
from branchlens.sources.tables import read_table
from branchlens.streaming import jobs as S


def land(src_dir: str, table: str, parts: int, folder: str | None = None, only: range | None = None) -> str:
    """Copy a table into a landing folder as ``parts`` files in seq order (oldest first)."""
    folder = folder or tempfile.mkdtemp(prefix="run-landing-")
    t = pq.read_table(os.path.join(src_dir, f"{table}.parquet")).sort_by("seq")
    step = -(-t.num_rows // parts)
    for i in only or range(parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"{table}-{i:04d}.parquet"))
        mtime = 1_700_000_000 + i
        os.utime(os.path.join(folder, f"{table}-{i:04d}.parquet"), (mtime, mtime))
    return folder


def key_rows(df, cols):
    return sorted(tuple(r[c] if r[c] == r[c] else "NaN" for c in cols) for r in df.collect())


def test_bank_counts_and_windows_equal_batch(spark, tiny):
    folder = land(tiny, "raw_reviews", 3)
    counts = S.stream_bank_counts(spark, folder, tempfile.mkdtemp(prefix="run-"), max_files=1)
    batch = queries.stream_bank_counts(spark, tiny)
    assert key_rows(counts, ["bank_name", "valid_reviews"]) == key_rows(batch, ["bank_name", "valid_reviews"])
    windows = S.stream_weekly_windows(spark, folder, tempfile.mkdtemp(prefix="run-"), max_files=1)
    one_batch = S.stream_weekly_windows(spark, folder, tempfile.mkdtemp(prefix="run-"))
    cols = ["bank_name", "window_start", "window_end", "reviews"]
    assert key_rows(windows, cols) == key_rows(one_batch, cols)
    assert all(r["window_start"].weekday() == 0 for r in windows.collect())


def test_address_map_upserts_are_replay_safe(spark, tiny):
    folder = land(tiny, "place_details", 3)
    work = tempfile.mkdtemp(prefix="run-")
    first = S.upsert_address_map(spark, folder, work, max_files=1)
    again = S.upsert_address_map(spark, folder, work, max_files=1)
    cols = ["url", "address", "fetched_seq"]
    assert key_rows(first, cols) == key_rows(again, cols)
    assert first.count() == first.select("url").distinct().count()


def test_sentiment_stream_matches_batch_rule(spark, tiny):
    folder = land(tiny, "raw_reviews", 2)
    lex = read_table(spark, tiny, "lexicon")
    got = S.stream_sentiment_scoring(spark, folder, lex, tempfile.mkdtemp(prefix="run-"), max_files=1)
    raw = read_table(spark, tiny, "raw_reviews")
    want = S.score_review_batch(raw, lex)
    cols = ["seq", "sentiment_label", "polarity_score", "subjectivity_score"]
    assert key_rows(got, cols) == key_rows(want, cols)


def test_a_stream_reads_only_its_own_table(spark, tiny, tmp_path):
    reviews = spark.read.parquet(os.path.join(tiny, "raw_reviews.parquet"))
    for name in ("raw_reviews", "raw_reviews-0001", "raw_reviews_2024", "raw_reviews_old-1"):
        pq.write_table(pq.read_table(os.path.join(tiny, "raw_reviews.parquet")), str(tmp_path / f"{name}.parquet"))
    found = table_stream(spark, str(tmp_path), "raw_reviews", schemas.RAW_REVIEWS_DDL)
    query = found.writeStream.format("memory").queryName("own_rows").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("own_rows").count() == 2 * reviews.count()
