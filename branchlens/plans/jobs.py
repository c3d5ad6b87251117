"""The pipeline's jobs: collection, enrichment, cleaning, loading, NLP and warehouse.

Each job reads its inputs as DataFrames (or from the table store), does its work as
Spark operators, writes its outputs, and returns DataFrames describing what it
wrote. ``weekly_run`` chains them with one ``run_ts`` and records each finished
step, so a restarted run skips what is already done and ends with the same tables.
"""

from __future__ import annotations

import datetime as _dt
import logging
import os

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens import schemas
from branchlens.functions import columns as C
from branchlens.operators import clean, extract, learned_sentiment, quality, sentiment, topics, warehouse
from branchlens.plans.layers import Layers
from branchlens.session import DEFAULT_RUN_TS
from branchlens.sources import files
from branchlens.sources.store import TableStore

log = logging.getLogger("branchlens")


class StepFailed(RuntimeError):
    pass


# Collection -----------------------------------------------------------------

def collect_run(pages: DataFrame, out_dir: str, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> dict:
    """Turn saved pages into the run's branch and review files and its text summary.

    Returns ``{"raw_branches": df, "raw_reviews": df, "paths": {...}}``; empty outputs
    write no file.
    """
    # Parsed cards are cached: numbering and the branch join read them more than once.
    cards = extract.branch_cards(pages).persist()
    branches = extract.collect_branches(cards).persist()
    reviews = extract.collect_reviews(extract.review_cards_with_time(pages).persist(), branches).persist()
    return {"raw_branches": branches, "raw_reviews": reviews, "paths": _write_final(branches, reviews, out_dir, run_ts)}


def _write_final(branches: DataFrame, reviews: DataFrame, out_dir: str, run_ts: _dt.datetime) -> dict:
    paths = {
        "branches_csv": files.write_run_csv(branches, out_dir, files.BRANCHES_PREFIX, run_ts),
        "reviews_csv": files.write_run_csv(reviews, out_dir, files.REVIEWS_PREFIX, run_ts),
        "reviews_json": files.write_run_json(reviews, out_dir, files.REVIEWS_PREFIX, run_ts),
    }
    summary = quality.collection_summary(branches, reviews)
    paths["summary"] = files.write_text_lines(
        quality.collection_summary_lines(summary),
        os.path.join(out_dir, f"final_scraping_summary_{files.run_stamp(run_ts)}"),
        ["order", "_bank"],
    )
    return paths


def collect_by_bank(pages: DataFrame, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS, stop_after: int | None = None) -> DataFrame:
    """Collect bank by bank and save after each, so that a stopped run loses at most one bank.

    Banks follow each other as their first pages do. What is found so far are the folders
    ``progress_<what>_<run stamp>`` below ``root``: each save adds one subfolder with its own
    bank's rows and rewrites nothing. Only a save whose every part is written is recorded; called again with the same ``run_ts``,
    the job goes on with the first bank that has none. The ``final_`` files are written once,
    from the saves, and equal those of ``collect_run``. Progress rows carry the page and card
    they come from; row numbers exist only over the whole run.

    Returns a row for each bank: save_no, bank_name, branches, reviews, total_branches and
    total_reviews. ``stop_after`` stops after so many banks (for drills of a restart).
    """
    spark, stamp = pages.sparkSession, files.run_stamp(run_ts)
    store = TableStore(spark, os.path.join(root, "progress"), stamp)
    banks = pages.groupBy("bank_name").agg(F.min("seq").alias("first")).orderBy("first").collect()  # a row for each bank
    saved = {int(name.partition("-")[0]): name for name in store.finished_steps(stamp)}

    def progress(what: str, name: str) -> str:
        return os.path.join(root, f"progress_{what}_{stamp}", name)

    def found(what: str, upto: int) -> DataFrame:
        schema = spark.read.parquet(progress(f"found_{what}", saved[1])).schema
        return spark.read.schema(schema).parquet(*[progress(f"found_{what}", saved[n]) for n in range(1, upto + 1)])

    for number, bank in enumerate(banks, 1):
        if number not in saved:
            name, own = f"{number}-{_attempt()}", pages.where(F.col("bank_name").eqNullSafe(F.lit(bank.bank_name)))
            saved[number] = name
            extract.first_branch_cards(extract.branch_cards(own)).write.parquet(progress("found_branches", name))
            branches = spark.read.parquet(progress("found_branches", name))
            extract.branch_reviews(extract.review_cards_with_time(own), branches).write.parquet(progress("found_reviews", name))
            reviews = spark.read.parquet(progress("found_reviews", name))
            if not files.is_empty(branches):
                files.write_csv(branches, progress("bank_branches", name))
            if not files.is_empty(reviews):
                files.write_csv(reviews, progress("bank_reviews", name))
                files.write_json_lines(reviews, progress("bank_reviews", f"{name}.json"))
            every = found("reviews", number)
            if not files.is_empty(every):
                lines = quality.collection_summary_lines(quality.collection_summary(found("branches", number), every))
                files.write_text_lines(lines, progress("scraping_summary", name), ["order", "_bank"])
            store.mark_finished(stamp, name)
        if stop_after == number:
            raise StepFailed(f"stopped after bank {number} of {len(banks)}")

    rows, totals = [], (0, 0)
    if banks and 0 not in saved:
        branches = extract.number_branches(found("branches", len(banks))).persist()
        reviews = extract.number_reviews(found("reviews", len(banks))).persist()
        name = f"0-{_attempt()}"
        _write_final(branches, reviews, os.path.join(root, f"final-{name}"), run_ts)
        store.mark_finished(stamp, name)
    for number, bank in enumerate(banks, 1):
        own = [spark.read.parquet(progress(f"found_{what}", saved[number])).count() for what in ("branches", "reviews")]
        totals = (totals[0] + own[0], totals[1] + own[1])
        rows.append((number, bank.bank_name, *own, *totals))
    return spark.createDataFrame(rows, "save_no int, bank_name string, branches long, reviews long, total_branches long, total_reviews long")


# Enrichment and cleaning ----------------------------------------------------------

def enrichment_job(raw_branches: DataFrame, place_details: DataFrame, out_dir: str,
                   limit: int | None = None) -> dict:
    """Enrich branches, write branches_enriched as CSV and save the address lookup."""
    enriched = clean.enrich_branches(raw_branches, place_details, limit).persist()
    amap = clean.build_address_map(enriched)
    paths = {
        "branches_enriched": files.write_csv(enriched, os.path.join(out_dir, "branches_enriched")),
        "address_map": files.address_map_to_json(amap, os.path.join(out_dir, "url_address_mapping")),
    }
    return {"branches_enriched": enriched, "address_map": amap, "paths": paths}


def cleaning_job(spark: SparkSession, run_dir: str, out_dir: str, address_map_path: str | None = None) -> dict:
    """Clean the newest run's reviews found in ``run_dir``; write the CSV and the summary JSON."""
    newest = {r["kind"]: r["path"] for r in files.locate_run_files(spark, run_dir).collect()}
    raw_reviews = files.read_csv(spark, newest["reviews"], schemas.RAW_REVIEWS_DDL)
    amap = None
    if address_map_path:
        amap = files.read_address_map(spark, address_map_path)
    else:
        # Without an enrichment run the lookup comes from the listed addresses alone.
        raw_branches = files.read_csv(spark, newest["branches"], schemas.RAW_BRANCHES_DDL)
        amap = clean.build_address_map(
            raw_branches.select("seq", "branch_url", F.lit(None).cast("string").alias("enriched_address"),
                                F.col("address").alias("original_address"))
        )
    cleaned = clean.clean_reviews(raw_reviews, amap).persist()
    paths = {"reviews_cleaned": files.write_csv(cleaned, os.path.join(out_dir, "reviews_cleaned"))}
    summary = cleaning_summary_document(cleaned)
    paths["summary"] = os.path.join(out_dir, "cleaning_summary")
    summary.coalesce(1).write.mode("errorifexists").option("ignoreNullFields", "false").json(paths["summary"])
    return {"reviews_cleaned": cleaned, "paths": paths}


def cleaning_summary_document(cleaned: DataFrame) -> DataFrame:
    """One row: the summary figures plus year and rating histograms as maps."""
    s = quality.cleaning_summary(cleaned)
    years = quality.reviews_by_year(cleaned).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("review_year").cast("string"), "n"))).alias("reviews_by_year")
    )
    ratings = quality.reviews_by_rating(cleaned).agg(
        F.map_from_entries(F.collect_list(F.struct(F.col("rating").cast("string"), "n"))).alias("rating_distribution")
    )
    # Three one-row aggregates stacked and folded into one row.
    parts = [
        s.select("*", F.lit(None).cast("map<string,bigint>").alias("reviews_by_year"),
                 F.lit(None).cast("map<string,bigint>").alias("rating_distribution")),
        years.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in s.schema.fields], "reviews_by_year",
                     F.lit(None).cast("map<string,bigint>").alias("rating_distribution")),
        ratings.select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in s.schema.fields],
                       F.lit(None).cast("map<string,bigint>").alias("reviews_by_year"), "rating_distribution"),
    ]
    stacked = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return stacked.agg(*[F.first(c, ignorenulls=True).alias(c) for c in stacked.columns])


def learn_sentiment_job(reviews: DataFrame, out_dir: str) -> dict:
    """Learn sentiment from stars; save the model of all labelled reviews and the share it gets right per label.

    ``scores`` are the reviews scored by models that have not seen their text, and ``report``
    measures those. ``score_new_reviews`` applies the saved model.
    """
    read = learned_sentiment.with_features(reviews.withColumn("star_label", learned_sentiment.star_label("rating"))).persist()
    scores = learned_sentiment.cross_scored(read).drop("features", "text_key")
    paths = {"model": os.path.join(out_dir, "sentiment_model"), "report": os.path.join(out_dir, "sentiment_report")}
    model = learned_sentiment.fit_stars(read)
    if model is not None:
        model.save(paths["model"])
    report = learned_sentiment.correct_shares(scores)
    report.coalesce(1).write.mode("errorifexists").json(paths["report"])
    return {"scores": scores, "paths": paths}


def score_new_reviews(reviews: DataFrame, model_path: str) -> DataFrame:
    """Reviews with ``positive_probability`` and ``predicted_label`` by a saved model, without training."""
    model = LogisticRegressionModel.load(model_path)
    return learned_sentiment.score_stars(learned_sentiment.with_features(reviews), model).drop("features", "text_key")


# Staging ---------------------------------------------------------------------

REQUIRED = ["bank_name_null", "branch_name_null"]


def load_valid_reviews(store: TableStore, raw_reviews: DataFrame) -> dict:
    """Load the raw reviews that break no staging rule into ``raw.raw_reviews``.

    The other rows go to ``raw.rejected_reviews`` with their reasons. If one of them lacks
    a required name, the job fails after that, and the loaded table stays as it was.
    """
    checked = quality.raw_review_violations(raw_reviews)
    rejected = store.replace(checked.where(F.size("reasons") > 0), "raw", "rejected_reviews")
    missing = store.read("raw", "rejected_reviews").where(
        F.arrays_overlap("reasons", F.array(*map(F.lit, REQUIRED)))).count()
    if missing:
        raise StepFailed(f"{missing} reviews lack a bank or branch name; nothing was loaded")
    loaded = store.replace(checked.where(F.size("reasons") == 0).drop("reasons"), "raw", "raw_reviews")
    return {"raw_reviews": loaded, "rejected_reviews": rejected}


ANALYTICS_TABLES = {
    "sentiment_analysis": schemas.SENTIMENT_DDL,
    "topics": schemas.TOPICS_DDL,
    "review_topics": schemas.REVIEW_TOPICS_DDL,
}


def load_staging(store: TableStore, branches_enriched: DataFrame, reviews_cleaned: DataFrame,
                 run_ts: _dt.datetime = DEFAULT_RUN_TS) -> DataFrame:
    """Validate inputs, recreate staging, write stg_branches and stg_reviews, check and report."""
    for name, df in (("branches_enriched", branches_enriched), ("reviews_cleaned", reviews_cleaned)):
        try:
            df.schema
            df.limit(1).count()
        except Exception as exc:
            raise StepFailed(f"input {name} is missing or unreadable: {exc}") from exc
    store.create_namespaces()
    counts = {
        "stg_branches": store.replace(clean.stage_branches(branches_enriched, run_ts), "staging", "stg_branches"),
        "stg_reviews": store.replace(clean.stage_reviews(reviews_cleaned, run_ts), "staging", "stg_reviews"),
    }
    for name, ddl in ANALYTICS_TABLES.items():
        store.create_if_absent("analytics", name, ddl)
    b, r = store.read("staging", "stg_branches"), store.read("staging", "stg_reviews")
    checks = quality.check_constraints(b, r).where(F.col("violations") > 0).collect()
    for row in checks:
        log.warning("staging check %s.%s: %d violations", row["table_name"], row["rule"], row["violations"])
    for row in quality.load_verification(b, r).collect():
        log.info("loaded %s: %d rows, first ids %s", row["table_name"], row["row_count"], row["sample_ids"])
    for name, staged in (("stg_branches", b), ("stg_reviews", r)):
        for row in staged.where("id <= 5").collect():
            log.info("sample of %s: %s", name, row.asDict())
    return store.spark.createDataFrame(list(counts.items()), "table_name string, row_count bigint")


# Text analytics ---------------------------------------------------------------------

def sentiment_job(store: TableStore, lexicon: DataFrame) -> int:
    """Score and label the staged reviews; replace analytics.sentiment_analysis."""
    stg = store.read("staging", "stg_reviews")
    n = store.replace(sentiment.sentiment_analysis(stg, lexicon), "analytics", "sentiment_analysis")
    for row in quality.sentiment_distribution(store.read("analytics", "sentiment_analysis")).collect():
        log.info("sentiment %s: %d (%.2f%%)", row["sentiment_label"], row["count"], row["percentage"])
    return n


def topic_job(store: TableStore, stop_words: DataFrame, lemmas: DataFrame,
              run_ts: _dt.datetime = DEFAULT_RUN_TS) -> dict:
    """Fit the positive, negative and all-review models; store topics and assignments.

    The text is prepared once for all three fits. Topics of other runs are kept;
    topics of this ``run_ts`` are replaced, so a rerun never duplicates them.
    """
    spark = store.spark
    layers = Layers(spark, None, run_ts, tables={
        "stop_words": stop_words, "lemmas": lemmas,
    })
    layers.__dict__["stg_reviews"] = store.read("staging", "stg_reviews")
    layers.__dict__["sentiment_analysis"] = store.read("analytics", "sentiment_analysis")
    new_topics = layers.topics
    assignments = layers.review_topics
    previous = store.read("analytics", "topics", any_run=True) if store.exists("analytics", "topics") else None
    combined = new_topics
    if previous is not None:
        kept = previous.where(~F.col("created_at").eqNullSafe(C.ts_literal(run_ts)))
        combined = kept.unionByName(new_topics)
    n_all = store.replace(combined, "analytics", "topics")
    n_assigned = store.replace(assignments, "analytics", "review_topics")
    n_new = store.read("analytics", "topics").where(
        F.col("created_at") == C.ts_literal(run_ts)
    ).count()
    return {"topics": n_new, "topics_all_runs": n_all, "review_topics": n_assigned}


def compare_topic_runs(store: TableStore, previous: _dt.datetime, current: _dt.datetime, segment: str = "all") -> DataFrame:
    """Which stored topics of one run continue in another, are new or have ended; nothing is fitted again."""
    stored = store.read("analytics", "topics", any_run=True).where(F.col("sentiment_filter") == segment)
    of = lambda run_ts: stored.where(F.col("created_at") == C.ts_literal(run_ts))
    return topics.match_topics(of(previous), of(current))


# Warehouse -------------------------------------------------------------------------

def warehouse_job(store: TableStore, run_ts: _dt.datetime = DEFAULT_RUN_TS) -> dict:
    """Build the dimensions, then the fact table; replace all five warehouse tables."""
    spark = store.spark
    b, r = store.read("staging", "stg_branches"), store.read("staging", "stg_reviews")
    s = store.read("analytics", "sentiment_analysis")
    t = store.read("analytics", "review_topics")
    counts = {
        "dim_bank": store.replace(warehouse.dim_bank(b, r, run_ts), "warehouse", "dim_bank"),
        "dim_branch": store.replace(warehouse.dim_branch(b, r, run_ts), "warehouse", "dim_branch"),
        "dim_date": store.replace(warehouse.dim_date(warehouse.date_spine(spark, as_of=run_ts.date())),
                                  "warehouse", "dim_date"),
        "dim_sentiment": store.replace(warehouse.dim_sentiment(s, run_ts), "warehouse", "dim_sentiment"),
    }
    enriched = warehouse.reviews_enriched(sentiment.attach_sentiment(r, s), t)
    fact = warehouse.fact_reviews(
        enriched, store.read("warehouse", "dim_bank"), store.read("warehouse", "dim_branch"),
        store.read("warehouse", "dim_sentiment"), run_ts,
    )
    counts["fact_reviews"] = store.replace(fact, "warehouse", "fact_reviews")
    return counts


# The weekly run ----------------------------------------------------------------------

WEEKLY_TABLES = [
    "raw_branches", "raw_reviews", "branches_enriched", "reviews_cleaned", "stg_branches", "stg_reviews",
    "sentiment_analysis", "topics", "review_topics", "dim_bank", "dim_branch", "dim_date", "dim_sentiment",
    "fact_reviews",
]


def weekly_run(spark: SparkSession, pages: DataFrame, lexicon: DataFrame, stop_words: DataFrame,
               lemmas: DataFrame, root: str, run_ts: _dt.datetime = DEFAULT_RUN_TS,
               fail_on_low_volume: bool = False, stop_after: str | None = None) -> DataFrame:
    """Collect, enrich, clean, stage, analyse and model one week; resumable by ``run_ts``.

    Every layer is written to the table store under ``root``. Each finished step is
    recorded; a rerun with the same ``run_ts`` skips finished steps and reads their
    tables. ``stop_after`` stops after the named step (for drills of a restart).
    """
    run_key = files.run_stamp(run_ts)
    store = TableStore(spark, os.path.join(root, "store"), run_key)
    out_dir = os.path.join(root, "files", run_key)
    done = store.finished_steps(run_key)
    counts: dict[str, int] = {}

    def step(name, fn):
        if name not in done:
            fn()
            store.mark_finished(run_key, name)
        if stop_after == name:
            raise StepFailed(f"stopped after {name}")

    def collect():
        res = collect_run(pages, os.path.join(out_dir, f"collect-{_attempt()}"), run_ts)
        store.replace(res["raw_branches"], "raw", "raw_branches")
        store.replace(res["raw_reviews"], "raw", "raw_reviews")

    def details():
        store.replace(extract.place_details_from_pages(pages), "raw", "place_details")

    def enrich():
        res = enrichment_job(store.read("raw", "raw_branches"), store.read("raw", "place_details"),
                             os.path.join(out_dir, f"enrich-{_attempt()}"))
        store.replace(res["branches_enriched"], "cleaned", "branches_enriched")
        store.replace(res["address_map"], "cleaned", "address_map")

    def clean_step():
        cleaned = clean.clean_reviews(store.read("raw", "raw_reviews"), store.read("cleaned", "address_map"))
        store.replace(cleaned, "cleaned", "reviews_cleaned")
        summary_dir = os.path.join(out_dir, f"clean-{_attempt()}")
        files.write_csv(store.read("cleaned", "reviews_cleaned"), os.path.join(summary_dir, "reviews_cleaned"))
        cleaning_summary_document(store.read("cleaned", "reviews_cleaned")).coalesce(1).write.option(
            "ignoreNullFields", "false").json(os.path.join(summary_dir, "cleaning_summary"))

    def load():
        load_staging(store, store.read("cleaned", "branches_enriched"), store.read("cleaned", "reviews_cleaned"),
                     run_ts)

    def analyse():
        sentiment_job(store, lexicon)

    def model_topics():
        topic_job(store, stop_words, lemmas, run_ts)

    def build():
        warehouse_job(store, run_ts)

    def checks():
        fact = store.read("warehouse", "fact_reviews")
        status = quality.check_review_count(fact, run_ts.date()).first()
        log.info("daily volume check: %s (%d rows)", status["status"], status["loaded_today"])
        if fail_on_low_volume and status["status"] != "OK":
            raise StepFailed(status["status"])
        quality.sentiment_distribution(store.read("analytics", "sentiment_analysis")).collect()

    for name, fn in (("collect", collect), ("place_details", details), ("enrich", enrich),
                     ("clean", clean_step), ("load_staging", load), ("sentiment", analyse),
                     ("topics", model_topics), ("warehouse", build), ("checks", checks)):
        step(name, fn)

    where = {
        "raw_branches": "raw", "raw_reviews": "raw", "branches_enriched": "cleaned",
        "reviews_cleaned": "cleaned", "stg_branches": "staging", "stg_reviews": "staging",
        "sentiment_analysis": "analytics", "topics": "analytics", "review_topics": "analytics",
    }
    for name in WEEKLY_TABLES:
        ns = where.get(name, "warehouse")
        df = store.read(ns, name)
        if name == "topics":
            df = df.where(F.col("created_at") == C.ts_literal(run_ts))
        counts[name] = df.count()
    return spark.createDataFrame([(k, counts[k]) for k in WEEKLY_TABLES], "table_name string, row_count bigint")


def _attempt() -> str:
    return _dt.datetime.now().strftime("%Y%m%d%H%M%S%f")
