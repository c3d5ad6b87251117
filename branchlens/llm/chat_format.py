"""Preference examples from pairs of conversations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _parts(turns: Column) -> Column:
    """Rendered parts of a completion; only what an assistant says, and its end mark, is trained."""
    said = lambda t: F.coalesce(t["text"], F.lit(""))
    parts = lambda t: F.array(
        F.struct(F.concat(F.lit(OPEN), t["role"], F.lit("\n")).alias("text"), F.lit(False).alias("train")),
        F.struct(F.concat(said(t), F.lit(CLOSE)).alias("text"), (t["role"] == "assistant").alias("train")),
        F.struct(F.lit("\n").alias("text"), F.lit(False).alias("train")))
    return F.flatten(F.transform(turns, parts))


def preference_format(turns: DataFrame) -> DataFrame:
    """Renders each pair of conversations as one prompt and two masked completions.

    ``turns`` has pair_id, chosen (boolean: which conversation of the pair), turn, role and text.
    The prompt is the longest run of first turns that both conversations share, in role and
    text. Returns pair_id, prompt, n_prompt_turns, and ``chosen`` and ``rejected``: arrays of
    (text, train) parts that continue the prompt; joined, their texts are the completion.

    Turns are ordered by ``turn``; of turns that repeat a number the first by role and text
    counts. A null role reads as ``user``, a null text as empty. Rows without pair_id, chosen or
    turn are left out, as are pairs that lack a conversation or whose conversations are equal.
    All turns of a pair meet in one row, because that row is the result.
    """
    own = F.struct(F.coalesce("role", F.lit("user")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    usable = turns.where("pair_id is not null and chosen is not null and turn is not null")
    each = usable.groupBy("pair_id", "turn").agg(F.min(F.when(F.col("chosen"), own)).alias("a"), F.min(F.when(~F.col("chosen"), own)).alias("b"))
    pairs = each.groupBy("pair_id").agg(F.array_sort(F.collect_list(F.struct("turn", "a", "b"))).alias("t"),
                                        F.min(F.when(~F.col("a").eqNullSafe(F.col("b")), F.col("turn"))).alias("split"),
                                        F.count("a").alias("n_a"), F.count("b").alias("n_b"))
    pairs = pairs.where("split is not null and n_a > 0 and n_b > 0")
    side = lambda name: F.transform(F.filter("t", lambda t: (t["turn"] >= F.col("split")) & t[name].isNotNull()), lambda t: t[name])
    shared = F.transform(F.filter("t", lambda t: t["turn"] < F.col("split")), lambda t: t["a"])
    return pairs.select(
        "pair_id", F.array_join(F.transform(_parts(shared), lambda p: p["text"]), "").alias("prompt"), F.size(shared).alias("n_prompt_turns"),
        _parts(side("a")).alias("chosen"), _parts(side("b")).alias("rejected"))
