"""The layered tables of one run, built lazily from a folder of input tables.

``Layers`` wires the operators together the way the weekly job does: raw tables,
enriched branches and the address lookup, cleaned reviews, staged tables,
sentiment, topics and the warehouse. Each attribute is built on first use and
then reused, so a query only pays for the layers it needs.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import clean, sentiment, topics, warehouse
from branchlens.session import DEFAULT_RUN_TS
from branchlens.sources.tables import Inputs


DOCS_PER_PARTITION = 200_000


class TopicFit:
    """One segment's fit: vocabulary, model and the review-level inputs."""

    def __init__(self, layers: "Layers", label: str | None, k: int):
        self.layers = layers
        self.label = label
        self.k = k
        spark = layers.spark
        if label is None:
            self.terms = layers.all_review_terms
        else:
            labelled = layers.sentiment_analysis.where(F.col("sentiment_label") == label)
            self.terms = layers.all_review_terms.join(labelled, "review_id", "left_semi")
        self.vocabulary = topics.topic_vocabulary(self.terms)
        self.vocab = topics.vocabulary_list(self.vocabulary)
        self.spark = spark
        self._model = None

    @property
    def features(self) -> DataFrame:
        """Count vectors in the order of the fit, which packs and caches them for its passes.

        Every pass of the fit is one job over these partitions, so there are at least
        as many as task slots (all cores work on every pass), and more when partitions
        would exceed about DOCS_PER_PARTITION reviews. Rows are sorted within them, so
        that a rerun adds the same numbers in the same order.
        """
        n = self.terms.count()
        slots = max(1, self.spark.sparkContext.defaultParallelism)
        parts = max(slots, -(-n // DOCS_PER_PARTITION))
        spread = self.terms.repartition(parts, "review_id").sortWithinPartitions("review_id")
        return topics.term_features(spread, self.vocab)

    @property
    def model(self):
        """The fitted model, fitted on first use; None when the segment has no terms."""
        if self._model is None and self.vocab:
            self._model = topics.fit_topics(self.features, self.k)
        return self._model

    def describe(self) -> DataFrame:
        if self.model is None:
            return self.spark.createDataFrame([], topics_schema())
        return topics.describe_topics(self.spark, self.model, self.vocab, self.label, self.layers.run_ts)

    def weights(self) -> DataFrame:
        if self.model is None:
            return self.spark.createDataFrame([], "topic_id int, term string, weight double")
        return topics.topic_weights_df(self.spark, self.model, self.vocab)

    def assignments(self) -> DataFrame:
        if self.model is None:
            return self.terms.select(
                "review_id", F.lit(0).alias("primary_topic"), F.lit(1.0 / self.k).alias("topic_score")
            )
        return topics.assign_topics(self.model, topics.term_features(self.terms, self.vocab), self.k)


def topics_schema() -> str:
    return "topic_id int, sentiment_filter string, top_words string, word_weights string, created_at timestamp_ntz"


class Layers:
    def __init__(self, spark: SparkSession, data_dir: str | None = None,
                 run_ts: _dt.datetime = DEFAULT_RUN_TS, tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.run_ts = run_ts
        self._inputs = Inputs(spark, data_dir) if data_dir else None
        self._given = dict(tables or {})
        self._fits: dict = {}

    def table(self, name: str) -> DataFrame:
        if name in self._given:
            return self._given[name]
        if self._inputs is None:
            raise KeyError(f"no input table {name}")
        return getattr(self._inputs, name)

    # Inputs
    @cached_property
    def raw_branches(self) -> DataFrame:
        return self.table("raw_branches")

    @cached_property
    def raw_reviews(self) -> DataFrame:
        return self.table("raw_reviews")

    @cached_property
    def place_details(self) -> DataFrame:
        return self.table("place_details")

    # Cleaning
    @cached_property
    def branches_enriched(self) -> DataFrame:
        return clean.enrich_branches(self.raw_branches, self.place_details)

    @cached_property
    def address_map(self) -> DataFrame:
        return clean.build_address_map(self.branches_enriched)

    @cached_property
    def valid_reviews(self) -> DataFrame:
        return clean.valid_review_text(self.raw_reviews)

    @cached_property
    def reviews_cleaned(self) -> DataFrame:
        return clean.clean_reviews(self.raw_reviews, self.address_map)

    # Staging
    @cached_property
    def typed_branches(self) -> DataFrame:
        """Staged branches for readers that need no load ids."""
        return clean.typed_branches(self.branches_enriched)

    @cached_property
    def typed_reviews(self) -> DataFrame:
        """Staged reviews for readers that need no load ids."""
        return clean.typed_reviews(self.reviews_cleaned)

    @cached_property
    def stg_branches(self) -> DataFrame:
        return clean.stage_branches(self.branches_enriched, self.run_ts).persist()

    @cached_property
    def stg_reviews(self) -> DataFrame:
        # Reused by sentiment, topics, the warehouse and most reports.
        return clean.stage_reviews(self.reviews_cleaned, self.run_ts).persist()

    # Text analytics
    @cached_property
    def scored_reviews(self) -> DataFrame:
        """Staged reviews with their sentiment in the same row."""
        return sentiment.scored_reviews(self.stg_reviews, self.table("lexicon"))

    @cached_property
    def scored_typed_reviews(self) -> DataFrame:
        """The same without load ids."""
        return sentiment.scored_reviews(self.typed_reviews, self.table("lexicon"))

    @cached_property
    def sentiment_analysis(self) -> DataFrame:
        return sentiment.sentiment_analysis(self.stg_reviews, self.table("lexicon")).persist()

    @cached_property
    def all_review_terms(self) -> DataFrame:
        """Prepared text of every corpus review, computed once for all segments."""
        corpus = topics.corpus_texts(self.stg_reviews).withColumnRenamed("id", "review_id")
        return topics.review_terms(corpus, self.table("stop_words"), self.table("lemmas")).persist()

    def topic_fit(self, label: str | None, k: int) -> TopicFit:
        key = (label, k)
        if key not in self._fits:
            self._fits[key] = TopicFit(self, label, k)
        return self._fits[key]

    @cached_property
    def review_topics(self) -> DataFrame:
        # The fact table's joins look at its keys first, and would infer every topic again.
        return self.topic_fit(None, 15).assignments().persist()

    def fit_segments(self) -> list[TopicFit]:
        """The positive, negative and all-review fits, fitted concurrently.

        The fits are independent, and each pass of one fit ends with a few straggling
        tasks and driver-side work; submitting the three fits' jobs at once lets the
        scheduler fill those idle task slots with the other fits' tasks. Vocabularies
        are built first, one after another, so the shared term table is computed once.
        """
        fits = [self.topic_fit(label, k) for label, k in topics.SEGMENTS]
        with ThreadPoolExecutor(max_workers=len(fits)) as pool:
            list(pool.map(lambda f: f.model, fits))
        return fits

    @cached_property
    def topics(self) -> DataFrame:
        out = None
        for fit in self.fit_segments():
            d = fit.describe()
            out = d if out is None else out.unionByName(d)
        return out

    # Warehouse
    @cached_property
    def dim_bank(self) -> DataFrame:
        return warehouse.dim_bank(self.typed_branches, self.typed_reviews, self.run_ts)

    @cached_property
    def dim_branch(self) -> DataFrame:
        return warehouse.dim_branch(self.typed_branches, self.typed_reviews, self.run_ts)

    @cached_property
    def dim_date(self) -> DataFrame:
        return warehouse.dim_date(warehouse.date_spine(self.spark, as_of=self.run_ts.date()))

    @cached_property
    def dim_sentiment(self) -> DataFrame:
        return warehouse.dim_sentiment(self.sentiment_analysis, self.run_ts)

    @cached_property
    def reviews_enriched(self) -> DataFrame:
        return warehouse.reviews_enriched(self.scored_reviews, self.review_topics)

    @cached_property
    def fact_reviews(self) -> DataFrame:
        return self._facts(self.reviews_enriched)

    @cached_property
    def facts_without_topics(self) -> DataFrame:
        """Fact rows for readers of other columns, which need no topic model."""
        return self._facts(warehouse.reviews_enriched(self.scored_reviews))

    def _facts(self, enriched: DataFrame) -> DataFrame:
        return warehouse.fact_reviews(
            enriched, self.dim_bank, self.dim_branch, self.dim_sentiment, self.run_ts
        )
