"""Topic modelling: corpus selection, term preparation, vocabulary, LDA fits.

Text preparation runs as array expressions per row (tokenise, drop stop words and
short tokens, map lemmas) with the size-checked word tables as lookup maps, so it
needs no shuffle. The vocabulary (the top terms by total count) is the only
text-derived data that reaches the driver, and its size is the fixed ``size``.
The model is latent Dirichlet allocation (``operators.topic_model``).
"""

from __future__ import annotations

import datetime as _dt
import json

from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import columns as C
from branchlens.operators import topic_model
from branchlens.operators.topic_model import TopicModel
from branchlens.session import DEFAULT_RUN_TS

VOCABULARY_SIZE = 100
TOP_WORDS = 10


def corpus_texts(reviews: DataFrame) -> DataFrame:
    """The reviews that topics are learned from: texts longer than twenty characters."""
    return reviews.where(F.length("review_text") > 20)


def topic_corpus(scored: DataFrame, label: str | None = None) -> DataFrame:
    """Scored reviews longer than twenty characters; a missing label is neutral."""
    kept = corpus_texts(scored) if label is None else corpus_texts(scored).where(F.col("sentiment_label") == label)
    return kept.select(
        F.col("id").alias("review_id"), "review_text", "rating", "bank_name",
        F.coalesce(F.col("sentiment_label"), F.lit("neutral")).alias("sentiment"),
    )


MAX_WORD_MAP_ENTRIES = 200_000


def word_maps(stop_words: DataFrame, lemmas: DataFrame):
    """Stop words, tokens with a lemma, and the token-to-lemma map; None when either table is too large."""
    stops = [r["word"] for r in stop_words.select("word").distinct().limit(MAX_WORD_MAP_ENTRIES + 1).collect()]
    lems = lemmas.select("token", "lemma").limit(MAX_WORD_MAP_ENTRIES + 1).collect()
    if len(stops) > MAX_WORD_MAP_ENTRIES or len(lems) > MAX_WORD_MAP_ENTRIES:
        return None
    lemma_of = {r["token"]: r["lemma"] for r in lems if r["token"] is not None}
    keys, values = (F.lit(list(x)).cast("array<string>") for x in (lemma_of, lemma_of.values()))
    lemma_map = F.map_from_arrays(keys, values) if lemma_of else F.create_map().cast("map<string,string>")
    return [s for s in stops if s is not None], list(lemma_of), lemma_map


def review_terms(corpus: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
                 id_col: str = "review_id", text_col: str = "review_text", carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, processed_text), after the ``carry`` columns: tokens without stop words or short tokens, lemmatised, rejoined.

    With word tables small enough for lookup maps this is a narrow, map-side
    transformation (filter and transform over each review's token array, no
    shuffle). Larger tables are joined to exploded tokens, which are gathered back
    per review in position order.
    """
    maps = word_maps(stop_words, lemmas)
    if maps is None:
        return _review_terms_by_join(corpus, stop_words, lemmas, id_col, text_col, carry)
    stops, lemmatised, lemma_map = maps
    toks = corpus.select(id_col, *carry, F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(C.TOKEN_PATTERN), 0).alias("_t"))
    kept = F.filter("_t", lambda t: (F.length(t) > 3) & ~t.isin(*stops))
    # Membership is a hash lookup; the map, which is searched in order, is read for hits only.
    mapped = F.transform(kept, lambda t: F.coalesce(F.when(t.isin(*lemmatised), lemma_map[t]), t))
    return toks.select(id_col, *carry, F.array_join(mapped, " ").alias("processed_text"))


def _review_terms_by_join(corpus: DataFrame, stop_words: DataFrame, lemmas: DataFrame,
                          id_col: str, text_col: str, carry: tuple[str, ...]) -> DataFrame:
    toks = corpus.select(
        id_col,
        F.posexplode_outer(F.regexp_extract_all(F.lower(F.col(text_col)), F.lit(C.TOKEN_PATTERN), 0)).alias(
            "_pos", "_tok"
        ),
    )
    stops = stop_words.select(F.col("word").alias("_tok")).distinct()
    lem = lemmas.select(F.col("token").alias("_tok"), F.col("lemma").alias("_lemma"))
    kept = toks.where(F.length("_tok") > 3).join(stops, "_tok", "left_anti")
    mapped = kept.join(lem, "_tok", "left").select(
        id_col, "_pos", F.coalesce(F.col("_lemma"), F.col("_tok")).alias("_w")
    )
    gathered = mapped.groupBy(id_col).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_w"))), lambda s: s["_w"]), " "
        ).alias("processed_text")
    )
    return corpus.select(id_col, *carry).join(gathered, id_col, "left").select(
        id_col, *carry, F.coalesce(F.col("processed_text"), F.lit("")).alias("processed_text")
    )


def terms_of(text_col: str = "processed_text"):
    """The words (runs of two or more word characters) then adjacent-word bigrams of a text."""
    def with_bigrams(w):
        following = F.slice(w, 2, F.greatest(F.size(w), F.lit(1)))
        return F.concat(w, F.transform(following, lambda nxt, i: F.concat(F.get(w, i), F.lit(" "), nxt)))

    return C.computed_once(F.regexp_extract_all(F.col(text_col), F.lit(C.TERM_PATTERN), 0), with_bigrams)


def topic_vocabulary(terms: DataFrame, size: int = VOCABULARY_SIZE) -> DataFrame:
    """The ``size`` terms of largest total count, ties by term; indexed alphabetically."""
    counts = terms.select(F.explode(terms_of()).alias("term")).groupBy("term").agg(
        F.count(F.lit(1)).alias("n")
    )
    top = counts.orderBy(F.col("n").desc(), F.col("term")).limit(size)
    rows = top.collect()
    spark = terms.sparkSession
    ordered = sorted(rows, key=lambda r: r["term"].encode("utf-8"))
    data = [(r["term"], i, int(r["n"])) for i, r in enumerate(ordered)]
    return spark.createDataFrame(data, "term string, term_index int, n bigint")


def doc_term_counts(terms: DataFrame, vocabulary: DataFrame, id_col: str = "review_id") -> DataFrame:
    """(review_id, term, term_index, n) for vocabulary terms occurring in a review."""
    exploded = terms.select(id_col, F.explode(terms_of()).alias("term"))
    vocab = F.broadcast(vocabulary.select("term", "term_index"))
    return exploded.join(vocab, "term").groupBy(id_col, "term", "term_index").agg(
        F.count(F.lit(1)).alias("n")
    )


def vocabulary_list(vocabulary: DataFrame) -> list[str]:
    return [r["term"] for r in vocabulary.orderBy("term_index").collect()]


def term_features(terms: DataFrame, vocab: list[str], id_col: str = "review_id") -> DataFrame:
    """Raw count vectors over the vocabulary, one per review (empty when no term occurs)."""
    cv = CountVectorizerModel.from_vocabulary(vocab, inputCol="_terms", outputCol="features")
    return cv.transform(terms.select(id_col, terms_of().alias("_terms"))).select(
        id_col, "features"
    )


def fit_topics(features: DataFrame, k: int = 10, max_passes: int = 50, seed: int = 42,
               subsampling_rate: float = 1.0) -> TopicModel:
    """Online LDA with priors 1/k, learning decay 0.7 and offset 10."""
    return topic_model.fit(features, k, max_passes, seed, subsampling_rate)


def topic_weights(model: TopicModel, vocab: list[str]) -> list[tuple[int, str, float]]:
    """(topic_id, term, weight) from the unnormalised topic matrix (vocabulary x k)."""
    m = model.weights.T
    return [(t, vocab[i], float(m[i, t])) for t in range(m.shape[1]) for i in range(m.shape[0])]


def topic_weights_df(spark, model: TopicModel, vocab: list[str]) -> DataFrame:
    return spark.createDataFrame(topic_weights(model, vocab), "topic_id int, term string, weight double")


def describe_topics(spark, model: TopicModel, vocab: list[str], label: str | None = None,
                    run_ts: _dt.datetime = DEFAULT_RUN_TS, top: int = TOP_WORDS) -> DataFrame:
    """Ten heaviest terms per topic as a ', ' list and as a JSON object of weights."""
    m = model.weights.T
    rows = []
    for t in range(m.shape[1]):
        pairs = sorted(((float(m[i, t]), vocab[i]) for i in range(m.shape[0])),
                       key=lambda p: (-p[0], p[1].encode("utf-8")))[:top]
        rows.append((
            t, label or "all", ", ".join(w for _, w in pairs),
            json.dumps({w: v for v, w in pairs}, ensure_ascii=False), run_ts,
        ))
    return spark.createDataFrame(
        rows, "topic_id int, sentiment_filter string, top_words string, word_weights string, created_at timestamp_ntz"
    )


def assign_topics(model: TopicModel, features: DataFrame, k: int, id_col: str = "review_id") -> DataFrame:
    """Most likely topic (lowest index on ties) and its share; empty reviews get 0 and 1/k."""
    return topic_model.assign(model, features, id_col)


SEGMENTS = [("positive", 10), ("negative", 10), (None, 15)]


#: Topics less similar than this are never taken for one another.
SAME_TOPIC = 0.5


def best_pairs(similar: dict[tuple[int, int], float]) -> dict[int, int]:
    """Pairs first with second members, each at most once, so that their similarities have the largest sum.

    Each step adds one pair by the best chain of changed pairs. The input is one value for two
    topics of two fits, so it is small.
    """
    partner: dict[int, int] = {}
    while True:
        gains = {a: (0.0, ()) for a in {a for a, _ in similar} - set(partner.values())}
        best, better = (1e-12, ()), True
        while better:
            better = False
            for (a, b), value in similar.items():
                if a not in gains or partner.get(b) == a:
                    continue
                total, chain = gains[a][0] + value, (*gains[a][1], (a, b))
                if b not in partner:
                    best = max(best, (total, chain))
                elif total - similar[partner[b], b] > gains.get(partner[b], (float("-inf"),))[0] + 1e-12:
                    gains[partner[b]], better = (total - similar[partner[b], b], chain), True
        if not best[1]:
            return {a: b for b, a in partner.items()}
        partner.update({b: a for a, b in best[1]})


def match_topics(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Which topics of one fit continue in the next: both need topic_id and word_weights, as ``describe_topics`` gives.

    Topics are compared by the cosine of their word weights and paired one to one. Those left
    over have ended or are new.
    """
    def read(topics: DataFrame) -> DataFrame:
        words = topics.select("topic_id", F.explode(F.from_json("word_weights", "map<string,double>")).alias("term", "weight"))
        length = words.groupBy("topic_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
        return words.join(length, "topic_id").select("topic_id", "term", (F.col("weight") / F.col("length")).alias("weight"))

    old, new = read(previous).toDF("old", "term", "_weight"), read(current).toDF("new", "term", "weight")
    alike = old.join(new, "term").groupBy("old", "new").agg(F.sum(F.col("weight") * F.col("_weight")).alias("similarity"))
    similar = {(r.old, r.new): r.similarity for r in alike.where(F.col("similarity") >= SAME_TOPIC).collect()}
    pairs = [(a, b, similar[a, b]) for a, b in best_pairs(similar).items()]
    pairs = previous.sparkSession.createDataFrame(pairs, "previous_topic_id int, topic_id int, similarity double")
    old = previous.select(F.col("topic_id").alias("previous_topic_id"), F.col("word_weights").alias("previous_word_weights"))
    joined = old.join(pairs, "previous_topic_id", "left").join(current.select("topic_id", "word_weights"), "topic_id", "full")
    status = F.when(F.col("topic_id").isNull(), "ended").when(F.col("previous_topic_id").isNull(), "new").otherwise("continued")
    return joined.select("previous_topic_id", "topic_id", status.alias("status"), "similarity", "previous_word_weights", "word_weights")
