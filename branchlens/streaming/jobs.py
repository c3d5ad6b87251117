"""Structured Streaming versions of the incremental jobs.

Sources are folders where a table lands as Parquet: files named ``<table>.parquet`` or
``<table>-<number>.parquet``, or part files in a directory of such a name. Files are taken oldest first, ``max_files`` per micro-batch. Every query keeps its
progress and state in a checkpoint folder, and publishes through ``BatchLog``, so a
restarted query resumes where it stopped without losing or repeating rows.

* Running aggregates (bank counts, weekly windows, the address lookup) use Spark's
  stateful aggregation in update mode; each batch publishes the keys it changed.
* Review dedup keeps each review key's first row in Spark's state store (a streaming
  aggregation without watermark, so seen keys never expire) and emits new keys only.
* Scoring, topic assignment and page extraction run the batch operators on each
  micro-batch inside ``foreachBatch``.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.functions import columns as C
from branchlens.operators import extract, sentiment, topics
from branchlens.streaming.sink import BatchLog

WEEK_START_OFFSET = "4 days"  # epoch windows start on Thursdays; Mondays are four days later


def table_stream(spark: SparkSession, folder: str, table: str, ddl: str,
                 max_files: int | None = None) -> DataFrame:
    """A stream of the rows arriving in ``folder`` as ``<table>.parquet`` or ``<table>-<number>.parquet``, files or directories."""
    reader = spark.readStream.schema(schemas.struct(ddl))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(os.path.join(folder, f"{table}{{,-[0-9]*}}.parquet"))


def _run(stream_writer, available_now: bool = True):
    writer = stream_writer.trigger(availableNow=True) if available_now else stream_writer
    q = writer.start()
    q.awaitTermination()
    return q


def _publish(log: BatchLog, transform: Callable[[DataFrame], DataFrame] | None = None):
    def handle(batch: DataFrame, batch_id: int) -> None:
        out = transform(batch) if transform else batch
        log.append(out, batch_id)
    return handle


# Running per-bank counts --------------------------------------------------------

BANK_COUNTS_DDL = "bank_name string, valid_reviews bigint, _rating_sum double, _rated bigint"


def stream_bank_counts(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Valid reviews and mean rating per bank, updated after every micro-batch."""
    reviews = table_stream(spark, folder, "raw_reviews", schemas.RAW_REVIEWS_DDL, max_files)
    real = C.real_number("rating")
    agg = reviews.where(C.is_valid_review_text("review_text")).groupBy("bank_name").agg(
        F.count(F.lit(1)).alias("valid_reviews"),
        F.sum(F.when(real, F.col("rating"))).alias("_rating_sum"),
        F.count(F.when(real, F.lit(1))).alias("_rated"),
    )
    log = BatchLog(spark, os.path.join(work, "bank_counts"), BANK_COUNTS_DDL)
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(_publish(log)))
    latest = log.read_latest(["bank_name"])
    return latest.select(
        "bank_name", F.col("valid_reviews").cast("long"),
        F.when(F.col("_rated") > 0, F.col("_rating_sum") / F.col("_rated")).alias("avg_rating"),
    )


# Weekly windows ----------------------------------------------------------------------

WINDOW_DDL = (
    "bank_name string, window_start timestamp_ntz, window_end timestamp_ntz, reviews bigint, "
    "_rating_sum double, _rated bigint"
)


def stream_weekly_windows(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Reviews and mean rating per bank in Monday-aligned seven-day windows of scrape time.

    No watermark: a row that arrives months late still updates its own window.
    """
    reviews = table_stream(spark, folder, "raw_reviews", schemas.RAW_REVIEWS_DDL, max_files)
    timed = reviews.withColumn("_ts", C.parse_iso_local("scraped_at")).where(F.col("_ts").isNotNull())
    real = C.real_number("rating")
    agg = timed.groupBy("bank_name", F.window("_ts", "7 days", "7 days", WEEK_START_OFFSET).alias("w")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum(F.when(real, F.col("rating"))).alias("_rating_sum"),
        F.count(F.when(real, F.lit(1))).alias("_rated"),
    ).select(
        "bank_name", F.col("w.start").cast("timestamp_ntz").alias("window_start"),
        F.col("w.end").cast("timestamp_ntz").alias("window_end"), "reviews", "_rating_sum", "_rated",
    )
    log = BatchLog(spark, os.path.join(work, "windows"), WINDOW_DDL)
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(_publish(log)))
    latest = log.read_latest(["bank_name", "window_start"])
    return latest.select(
        "bank_name", "window_start", "window_end", F.col("reviews").cast("long"),
        F.when(F.col("_rated") > 0, F.col("_rating_sum") / F.col("_rated")).alias("avg_rating"),
    )


# Address lookup upserts ----------------------------------------------------------------

ADDRESS_MAP_DDL = "url string, address string, fetched_seq bigint, scraped_at string"


def upsert_address_map(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """URL-to-address lookup kept current as place-page fetches arrive.

    A successful fetch with a non-blank address replaces its URL's entry unless the
    entry came from a later fetch; the merge is a max by fetch seq, so replaying a
    batch leaves the table unchanged.
    """
    details = table_stream(spark, folder, "place_details", schemas.PLACE_DETAILS_DDL, max_files)
    updates = details.where(
        F.col("error").isNull() & F.col("address").isNotNull() & ~C.is_blank("address") & F.col("url").isNotNull()
    )
    agg = updates.groupBy("url").agg(
        F.max_by(F.struct("address", F.col("seq").alias("fetched_seq"), "scraped_at"), "seq").alias("r")
    ).select("url", "r.address", "r.fetched_seq", "r.scraped_at")
    log = BatchLog(spark, os.path.join(work, "address_map"), ADDRESS_MAP_DDL)
    _run(agg.writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(_publish(log)))
    return log.read_latest(["url"]).select("url", "address", "fetched_seq", "scraped_at")


# Review dedup with per-key state ------------------------------------------------------------

def stream_review_dedup(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Each review key emitted once, as the smallest-seq row of the batch that brought it.

    Spark's state store keeps, per review key, when its first batch began (a streaming
    aggregation in update mode, without a watermark, so keys never expire). A batch
    emits the keys that it saw first, whatever order files arrive in. Spark logs each
    batch's time, so a replayed batch emits exactly the same rows.
    """
    reviews = table_stream(spark, folder, "raw_reviews", schemas.RAW_REVIEWS_DDL, max_files)
    cols = [c for c in schemas.column_names(schemas.RAW_REVIEWS_DDL) if c != "seq"]
    keyed = reviews.withColumn("_text50", F.substring("review_text", 1, 50))
    firsts = keyed.withColumn("_batch_time", F.current_timestamp()).groupBy(*extract.REVIEW_KEY).agg(
        F.min(F.struct("_batch_time", "seq", *cols)).alias("r"))
    fresh = firsts.where(F.col("r._batch_time") == F.current_timestamp())
    log = BatchLog(spark, os.path.join(work, "deduped"), schemas.RAW_REVIEWS_DDL)

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.committed(batch_id):
            return
        log.append(batch.select("r.*").select(*schemas.column_names(schemas.RAW_REVIEWS_DDL)), batch_id)

    _run(fresh.writeStream.outputMode("update").option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(handle))
    return log.read()


# Sentiment scoring --------------------------------------------------------------------

SCORED_DDL = "seq bigint, sentiment_label string, polarity_score double, subjectivity_score double"


def score_review_batch(batch: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Score and label valid reviews longer than ten characters, keyed by seq."""
    rows = batch.where(C.is_valid_review_text("review_text") & (F.length("review_text") > 10)).select(
        "seq", "review_text", "rating"
    )
    scored = sentiment.score_sentiment(rows, lexicon, id_col="seq", carry=("rating",))
    return scored.select(
        "seq", sentiment.label_expr("polarity_score", "rating").alias("sentiment_label"),
        "polarity_score", "subjectivity_score",
    )


def stream_sentiment_scoring(spark: SparkSession, folder: str, lexicon: DataFrame, work: str,
                             max_files: int | None = None) -> DataFrame:
    reviews = table_stream(spark, folder, "raw_reviews", schemas.RAW_REVIEWS_DDL, max_files)
    lex = lexicon.persist()
    log = BatchLog(spark, os.path.join(work, "scored"), SCORED_DDL)
    _run(reviews.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(_publish(log, lambda b: score_review_batch(b, lex))))
    return log.read()


# Topic assignment with a fixed model -------------------------------------------------------

ASSIGNED_DDL = "seq bigint, primary_topic int, topic_score double"


def assign_review_batch(batch: DataFrame, model, vocab: list[str], k: int, stop_words: DataFrame,
                        lemmas: DataFrame) -> DataFrame:
    rows = batch.where(C.is_valid_review_text("review_text") & (F.length("review_text") > 20)).select(
        "seq", "review_text"
    )
    terms = topics.review_terms(rows, stop_words, lemmas, id_col="seq")
    if model is None:
        return terms.select("seq", F.lit(0).alias("primary_topic"), F.lit(1.0 / k).alias("topic_score"))
    feats = topics.term_features(terms, vocab, id_col="seq")
    return topics.assign_topics(model, feats, k, id_col="seq")


def stream_topic_assignment(spark: SparkSession, folder: str, model, vocab: list[str], k: int,
                            stop_words: DataFrame, lemmas: DataFrame, work: str,
                            max_files: int | None = None) -> DataFrame:
    """Assign arriving reviews to the topics of a fixed, already fitted model."""
    reviews = table_stream(spark, folder, "raw_reviews", schemas.RAW_REVIEWS_DDL, max_files)
    sw, lm = stop_words.persist(), lemmas.persist()
    log = BatchLog(spark, os.path.join(work, "assigned"), ASSIGNED_DDL)
    _run(reviews.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(_publish(log, lambda b: assign_review_batch(b, model, vocab, k, sw, lm))))
    return log.read()


# Review extraction from arriving pages ----------------------------------------------------

PAGE_REVIEW_DDL = (
    "page_seq bigint, card_pos int, bank_name string, branch_name string, branch_address string, "
    "branch_url string, reviewer_name string, rating double, review_text string, review_date string, "
    "scraped_at string"
)
BRANCH_LIST_DDL = (
    "bank_name string, branch_url string, branch_name string, address string, page_seq bigint, card_pos int"
)
PENDING_DDL = (
    "page_seq bigint, card_pos int, bank_name string, branch_url string, reviewer_name string, rating double, "
    "review_text string, review_date string, fetched_at timestamp_ntz"
)


class _PageState:
    """Branch list and held review cards, each kept as an exactly-once batch log."""

    def __init__(self, spark: SparkSession, work: str):
        self.branches = BatchLog(spark, os.path.join(work, "branch_list"), BRANCH_LIST_DDL)
        self.pending = BatchLog(spark, os.path.join(work, "pending"), PENDING_DDL + ", _resolved boolean")
        self.out = BatchLog(spark, os.path.join(work, "reviews"), PAGE_REVIEW_DDL)

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        if self.out.committed(batch_id):
            return
        batch = batch.persist()
        cards = extract.branch_cards(batch)
        first = cards.groupBy("bank_name", "branch_url").agg(
            F.min(F.struct("page_seq", "card_pos", "branch_name", "address")).alias("r")
        ).select("bank_name", "branch_url", "r.branch_name", "r.address", "r.page_seq", "r.card_pos")
        # State is read as of the batches before this one, so a replayed batch
        # computes exactly what it computed the first time.
        known = self.branches.read(before=batch_id)
        new_branches = first.join(known.select("bank_name", "branch_url"), ["bank_name", "branch_url"], "left_anti")
        new_branches = new_branches.persist()
        self.branches.append(new_branches, batch_id)
        all_branches = self.branches.read(before=batch_id + 1)

        fresh = extract.dedup_page_cards(extract.filter_review_cards(extract.review_cards_with_time(batch)))
        held = self.pending.read(before=batch_id)
        # A held card is still waiting when no later batch marked it resolved.
        waiting = held.groupBy("page_seq", "card_pos").agg(
            F.max_by(F.struct(*[c for c in held.columns if c not in ("page_seq", "card_pos")]),
                     F.col("_resolved").cast("int")).alias("r")
        ).select("page_seq", "card_pos", "r.*").where(~F.col("_resolved")).drop("_resolved")
        candidates = fresh.unionByName(waiting).persist()
        matched = extract.attach_branch(candidates, all_branches.drop("page_seq", "card_pos"))
        emitted = matched.select(
            "page_seq", "card_pos", "bank_name", "branch_name", "branch_address", "branch_url", "reviewer_name",
            "rating", "review_text", "review_date", C.iso_text("fetched_at").alias("scraped_at"),
        ).persist()
        done_keys = emitted.select("page_seq", "card_pos", F.lit(True).alias("_done"))
        flagged = candidates.join(done_keys, ["page_seq", "card_pos"], "left").select(
            *candidates.columns, F.coalesce(F.col("_done"), F.lit(False)).alias("_resolved")
        )
        # Rows held before stay held unless resolved now; new unresolved rows are added.
        changes = flagged.join(
            waiting.select("page_seq", "card_pos", F.lit(True).alias("_was_held")), ["page_seq", "card_pos"], "left"
        ).where(F.col("_was_held").isNotNull() | ~F.col("_resolved")).drop("_was_held")
        self.pending.append(changes, batch_id)
        self.out.append(emitted, batch_id)
        batch.unpersist()


def stream_review_pages(spark: SparkSession, folder: str, work: str, max_files: int | None = None) -> DataFrame:
    """Reviews extracted from arriving pages, attached to branches once their card arrives."""
    pages = table_stream(spark, folder, "saved_pages", schemas.SAVED_PAGES_DDL, max_files)
    state = _PageState(spark, work)
    _run(pages.writeStream.option("checkpointLocation", os.path.join(work, "checkpoint"))
         .foreachBatch(state.handle))
    return state.out.read()
