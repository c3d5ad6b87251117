"""Lexicon sentiment scoring and labelling.

Scoring follows the pattern-lexicon method (De Smedt and Daelemans, 2012): every
non-modifier lexicon word in a review is a hit; a modifier directly before a hit
scales it by its intensity; a negator before the hit (or before its modifier)
flips and halves the polarity; the review scores are the means over its hits.

Scoring is a narrow, map-side transformation: each review's tokens are looked up in
lexicon sets and maps (built once from the size-checked lexicon table) and folded with
higher-order array functions, so no token is shuffled. A lexicon too large for
lookup maps is joined to exploded tokens instead, with the hits averaged per review.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.functions import columns as C

NEGATORS = ["no", "not", "never"]


def sentiment_input(stg_reviews: DataFrame) -> DataFrame:
    """Staged reviews with text longer than ten characters."""
    return stg_reviews.where(F.col("review_text").isNotNull() & (F.length("review_text") > 10)).select(
        F.col("id").alias("review_id"), "review_text", "rating"
    )


def tokens(text) -> "F.Column":
    """Lower-cased word tokens, in order."""
    return F.regexp_extract_all(F.lower(C.col(text)), F.lit(C.TOKEN_PATTERN), 0)


def _is_negator(tok) -> "F.Column":
    return tok.isin(*NEGATORS) | tok.endswith("n't")


def score_sentiment(reviews: DataFrame, lexicon: DataFrame, id_col: str = "review_id",
                    text_col: str = "review_text", carry: tuple[str, ...] = ()) -> DataFrame:
    """(id, polarity_score, subjectivity_score) for every input row; no hits gives 0, 0.

    ``carry`` names input columns to pass through next to the scores. A lexicon
    within ``MAX_LEXICON_MAP_ENTRIES`` words is applied map-side from lookup maps
    (no shuffle at all); a larger one is joined to exploded tokens.
    """
    lex = lexicon.select("word", "polarity", "subjectivity", "intensity", "is_modifier")
    maps = lookup_maps(lex)
    if maps is None:
        return _score_by_join(reviews, lex, id_col, text_col, carry)
    words, pol_map, sub_map, mod_map = maps

    def per_token(toks, t, i):
        p1 = F.get(toks, i - 1)
        p2 = F.get(toks, i - 2)
        intensity = mod_map[p1]
        has_mod = intensity.isNotNull()
        pol = pol_map[t]
        sub = sub_map[t]
        pol = F.when(has_mod, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), pol * intensity))).otherwise(pol)
        sub = F.when(has_mod, F.least(F.lit(1.0), F.greatest(F.lit(0.0), sub * intensity))).otherwise(sub)
        negated = F.coalesce(_is_negator(p1) | (has_mod & _is_negator(p2)), F.lit(False))
        # Membership is a hash lookup; the maps, which are searched in order, are read for hits only.
        return F.when(t.isin(*words), F.struct(F.when(negated, pol * -0.5).otherwise(pol).alias("p"), sub.alias("s")))

    def totals(toks):
        hits = F.filter(F.transform(toks, lambda t, i: per_token(toks, t, i)), lambda h: h["p"].isNotNull())
        return F.aggregate(
            hits, F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s"), F.lit(0).alias("n")),
            lambda acc, h: F.struct((acc["p"] + h["p"]).alias("p"), (acc["s"] + h["s"]).alias("s"),
                                    (acc["n"] + 1).alias("n")),
        )

    def means(total):
        n = total["n"]
        return F.struct(*(C.round_half_up(F.when(n > 0, total[x] / n).otherwise(F.lit(0.0)), 6).alias(x) for x in "ps"))

    scored = reviews.select(id_col, *carry, C.computed_once(C.computed_once(tokens(text_col), totals), means).alias("_s"))
    return scored.select(id_col, *carry, F.col("_s.p").alias("polarity_score"), F.col("_s.s").alias("subjectivity_score"))


MAX_LEXICON_MAP_ENTRIES = 200_000


def lookup_maps(lexicon: DataFrame):
    """A lexicon's words and its (polarity, subjectivity, modifier-intensity) maps, or None when too large.

    The lexicon is read once, after checking its size, and the maps travel inside
    the plan as literals, so scoring needs no join.
    """
    rows = lexicon.limit(MAX_LEXICON_MAP_ENTRIES + 1).collect()
    if len(rows) > MAX_LEXICON_MAP_ENTRIES:
        return None
    words = [r for r in rows if not r["is_modifier"]]
    mods = [r for r in rows if r["is_modifier"]]

    def lit_map(keys, values, value_type):
        if not keys:
            return F.create_map().cast(f"map<string,{value_type}>")
        return F.map_from_arrays(F.lit(keys).cast("array<string>"), F.lit(values).cast(f"array<{value_type}>"))

    return (
        [r["word"] for r in words],
        lit_map([r["word"] for r in words], [float(r["polarity"]) for r in words], "double"),
        lit_map([r["word"] for r in words], [float(r["subjectivity"]) for r in words], "double"),
        lit_map([r["word"] for r in mods], [float(r["intensity"]) for r in mods], "double"),
    )


def _score_by_join(reviews: DataFrame, lex: DataFrame, id_col: str, text_col: str,
                   carry: tuple[str, ...]) -> DataFrame:
    toks = reviews.select(id_col, tokens(text_col).alias("_t"))
    exploded = toks.select(
        id_col,
        F.explode(
            F.transform(
                "_t",
                lambda t, i: F.struct(
                    t.alias("tok"),
                    F.get("_t", i - 1).alias("p1"),
                    F.get("_t", i - 2).alias("p2"),
                ),
            )
        ).alias("x"),
    ).select(id_col, "x.tok", "x.p1", "x.p2")
    words = lex.where(~F.col("is_modifier")).select(
        F.col("word").alias("tok"), F.col("polarity").alias("_pol"), F.col("subjectivity").alias("_sub")
    )
    mods = lex.where(F.col("is_modifier")).select(
        F.col("word").alias("p1"), F.col("intensity").alias("_int")
    )
    hits = exploded.join(words, "tok", "inner").join(mods, "p1", "left")
    has_mod = F.col("_int").isNotNull()
    pol = F.when(has_mod, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col("_pol") * F.col("_int")))).otherwise(
        F.col("_pol")
    )
    sub = F.when(has_mod, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("_sub") * F.col("_int")))).otherwise(
        F.col("_sub")
    )
    negated = F.coalesce(
        _is_negator(F.col("p1")) | (has_mod & _is_negator(F.col("p2"))), F.lit(False)
    )
    pol = F.when(negated, pol * -0.5).otherwise(pol)
    per_review = hits.groupBy(id_col).agg(
        F.avg(pol).alias("_p"), F.avg(sub).alias("_s")
    )
    return (
        reviews.select(id_col, *carry)
        .join(per_review, id_col, "left")
        .select(
            id_col, *carry,
            C.round_half_up(F.coalesce(F.col("_p"), F.lit(0.0)), 6).alias("polarity_score"),
            C.round_half_up(F.coalesce(F.col("_s"), F.lit(0.0)), 6).alias("subjectivity_score"),
        )
    )


def label_expr(polarity, rating) -> "F.Column":
    """Polarity beyond +-0.1 decides; otherwise rating >= 4 is positive, <= 2 negative."""
    r = C.nan_to_null(rating)
    return C.computed_once(C.col(polarity), lambda p: (
        F.when(p > 0.1, "positive")
        .when(p < -0.1, "negative")
        .when(r >= 4, "positive")
        .when(r <= 2, "negative")
        .otherwise("neutral")
    ))


def scored_reviews(reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Every review with its label and scores beside its own columns; NULL for texts of up to ten characters."""
    first, *others = reviews.columns
    scores = score_sentiment(reviews, lexicon, first, carry=tuple(others))
    scored = F.length("review_text") > 10
    return scores.select(
        *reviews.columns, F.when(scored, label_expr("polarity_score", "rating")).alias("sentiment_label"),
        F.when(scored, F.col("polarity_score")).alias("polarity_score"),
        F.when(scored, F.col("subjectivity_score")).alias("subjectivity_score"),
    )


def attach_sentiment(stg_reviews: DataFrame, sentiment: DataFrame) -> DataFrame:
    """The same columns as ``scored_reviews``, from a stored table of scores."""
    s = sentiment.select(F.col("review_id").alias("id"), "sentiment_label", "polarity_score", "subjectivity_score")
    return stg_reviews.join(s, "id", "left")


def sentiment_analysis(stg_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Scored and labelled reviews: (review_id, sentiment_label, polarity, subjectivity)."""
    inp = sentiment_input(stg_reviews)
    scores = score_sentiment(inp, lexicon, carry=("rating",))
    return (
        scores.select(
            "review_id", label_expr("polarity_score", "rating").alias("sentiment_label"),
            "polarity_score", "subjectivity_score",
        )
    )
