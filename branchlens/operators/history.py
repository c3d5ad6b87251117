"""The lasting record of each review: its versions, merged from one collection run after another.

A review is known by its branch URL and reviewer. The stored table has one row per version
with every time it was seen, so that a late, older run finds its place between or inside
the versions already there. Merging a run reads its own rows and the stored versions of the
reviews it touches, never the rows of earlier runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.functions import columns as C
from branchlens.operators.reports import SKIPPED_REVIEWERS
from branchlens.sources.store import TableStore

KEY = ["branch_url", "reviewer_name"]
HISTORY_DDL = ("branch_url string, reviewer_name string, rating double, review_text string, "
               "seen array<struct<scraped_at: timestamp_ntz, seq: bigint>>")
#: Where the store keeps the history.
TABLE = ("cleaned", "review_history")


def observed_states(rows: DataFrame) -> DataFrame:
    """One state per review and scrape time: that of the largest seq, then of the largest rating and text."""
    return rows.groupBy(*KEY, "scraped_at").agg(F.max(F.struct("seq", "rating", "review_text")).alias("state"))


def _run_states(raw_reviews: DataFrame) -> DataFrame:
    """The states that a run saw of reviews whose branch, reviewer and time are known."""
    named = raw_reviews.select("branch_url", C.strip_ws("reviewer_name").alias("reviewer_name"), C.parse_iso_local("scraped_at").alias("scraped_at"),
                               "seq", C.nan_to_null("rating").alias("rating"), "review_text")
    known = named.where(F.col("branch_url").isNotNull() & F.col("scraped_at").isNotNull() & ~F.col("reviewer_name").isin(*SKIPPED_REVIEWERS))
    return observed_states(known)


def _stored_states(history: DataFrame) -> DataFrame:
    return history.withColumn("at", F.explode("seen")).select(
        *KEY, "at.scraped_at", F.struct("at.seq", "rating", "review_text").alias("state"))


def _versions(states: DataFrame) -> DataFrame:
    """Joins neighbouring equal states. A review has at most one state for each run, so its window is short."""
    in_time = Window.partitionBy(*KEY).orderBy("scraped_at")
    same = lambda name: F.col(f"state.{name}").eqNullSafe(F.lag(f"state.{name}").over(in_time))
    starts = F.when((F.row_number().over(in_time) > 1) & same("rating") & same("review_text"), 0).otherwise(1)
    numbered = states.withColumn("_starts", starts).withColumn("_version", F.sum("_starts").over(in_time))
    return numbered.groupBy(*KEY, "_version").agg(
        F.first("state.rating").alias("rating"), F.first("state.review_text").alias("review_text"),
        F.array_sort(F.collect_list(F.struct("scraped_at", "state.seq"))).alias("seen")).drop("_version")


def merge_run(store: TableStore, raw_reviews: DataFrame) -> bool:
    """Merges the reviews of one run, or of several, into the stored history; False if it held them already.

    Runs may come in any order and more than once. Reviews that the run says nothing new about
    are carried over as they are.
    """
    store.create_if_absent(*TABLE, HISTORY_DDL)
    history, states = store.read(*TABLE), _run_states(raw_reviews)
    stored = _stored_states(history.join(states.select(*KEY).distinct(), KEY, "left_semi")).withColumnRenamed("state", "_known")
    news = states.join(stored, [*KEY, "scraped_at"], "left").where(F.col("_known").isNull() | (F.col("state") > F.col("_known"))).drop("_known")
    news = news.checkpoint()
    if news.isEmpty():
        return False
    touched = news.select(*KEY).distinct()
    both = _stored_states(history.join(touched, KEY, "left_semi")).unionByName(news)
    latest = both.groupBy(*KEY, "scraped_at").agg(F.max("state").alias("state"))
    store.replace(history.join(touched, KEY, "left_anti").unionByName(_versions(latest)), *TABLE)
    return True


def review_versions(history: DataFrame) -> DataFrame:
    """The stored history as numbered versions with the time from and until which each was current."""
    begin = F.col("seen")[0]["scraped_at"]
    in_time = Window.partitionBy(*KEY).orderBy("valid_from")
    return history.withColumn("valid_from", begin).select(
        *KEY, F.row_number().over(in_time).alias("version"), "rating", "review_text", "valid_from",
        F.lead("valid_from").over(in_time).alias("valid_to"), F.size("seen").cast("long").alias("times_seen"))
