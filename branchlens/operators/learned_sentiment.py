"""A sentiment model learned from star ratings, for reviews in any language.

Words and pairs of neighbouring words are hashed into a fixed number of features, and a
logistic regression learns which of them come with four or five stars and which with one
or two. To score the reviews it learned from, texts are dealt into folds and each fold is
scored by a model of the others, so no text is judged by a model that has seen it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions import columns as C

FEATURES = 1 << 18
FOLDS = 3


def star_label(rating) -> Column:
    """'positive' from four stars, 'negative' for one and two, else NULL."""
    stars = C.nan_to_null(rating)
    return F.when(stars >= 4, "positive").when((stars >= 1) & (stars <= 2), "negative")


def with_features(reviews: DataFrame) -> DataFrame:
    """Adds ``features`` and ``text_key``, which texts share that differ only in case and white space."""
    keyed = reviews.withColumn("_text", C.squeeze_ws(F.lower("review_text")))
    words = keyed.withColumn("_words", F.regexp_extract_all("_text", F.lit(C.TOKEN_PATTERN), 0))
    pairs = F.zip_with("_words", F.slice("_words", 2, F.greatest(F.size("_words"), F.lit(1))), lambda a, b: F.concat_ws(" ", a, b))
    counted = HashingTF(numFeatures=FEATURES, binary=True, inputCol="_terms", outputCol="features").transform(
        words.withColumn("_terms", F.concat("_words", pairs)))
    return counted.withColumn("text_key", F.xxhash64("_text")).drop("_text", "_words", "_terms")


def fit_stars(reviews: DataFrame) -> LogisticRegressionModel | None:
    """Learns ``star_label`` from ``features``; None without labelled rows. Both labels weigh the same."""
    labelled = reviews.where("star_label is not null").withColumn("label", (F.col("star_label") == "positive").cast("double"))
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if not counts:
        return None
    weight = reduce(lambda w, item: F.when(F.col("label") == item[0], sum(counts.values()) / (2 * item[1])).otherwise(w), counts.items(), F.lit(1.0))
    return LogisticRegression(maxIter=30, regParam=0.01, weightCol="weight").fit(labelled.withColumn("weight", weight))


def score_stars(reviews: DataFrame, model: LogisticRegressionModel | None) -> DataFrame:
    """Adds ``positive_probability`` and ``predicted_label`` to rows with ``features``; one half without a model."""
    if model is None:
        scored = reviews.withColumn("positive_probability", F.lit(0.5))
    else:
        scored = model.transform(reviews).withColumn("positive_probability", vector_to_array("probability")[1])
        scored = scored.drop("rawPrediction", "probability", "prediction")
    return scored.withColumn("predicted_label", F.when(F.col("positive_probability") >= 0.5, "positive").otherwise("negative"))


def cross_scored(reviews: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Scores rows with ``features``, ``text_key`` and ``star_label``, each by a model of the other folds."""
    fold = F.pmod("text_key", F.lit(folds))
    return reduce(DataFrame.unionByName, [score_stars(reviews.where(fold == i), fit_stars(reviews.where(fold != i))) for i in range(folds)])


def correct_shares(scored: DataFrame) -> DataFrame:
    """For each star label: its reviews, and the share of them that are predicted rightly."""
    right = (F.col("star_label") == F.col("predicted_label")).cast("double")
    return scored.where("star_label is not null").groupBy("star_label").agg(F.count("*").alias("reviews"), F.avg(right).alias("correct_share"))
