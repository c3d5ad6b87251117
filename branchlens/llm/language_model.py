"""A hierarchical Pitman-Yor language model of words after words, and of their spelling.

Seating follows the Chinese-restaurant metaphor. Each word has a restaurant that seats the
words which follow it in the training texts, and each table there sends one customer to the
restaurant of all words. Each table of that one ordered its word once from the spelling
model, whose restaurants stand for the last two bytes, the last byte and no context; contexts with the
same ending share a parent, to which each table sends one customer. All words that training has never seen are one event, "another word": it gets what
the spelling model leaves over after the known ones.

The words' own restaurants are seated once, with the words' shares of the training texts as
what they expect. Gibbs sweeps then seat the restaurant of all words anew, each task its share, then all letters; only the letter
restaurants, of bounded number, are held in one place. The predictive probabilities of the
last ``KEPT`` sweeps are averaged. Scoring looks up the most frequent words and pairs in tables of
fixed size that every task has, and joins the others with the full counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.words import Words, lowered, mix, slices, words_of

SWEEPS = 3
KEPT = 2
#: Discount and strength of each word's own restaurant, of that of all words and of each letter restaurant.
FOLLOWING_PRIOR = (0.8, 5.0)
WORD_PRIOR = (0.7, 10.0)
LETTER_PRIOR = (0.5, 2.0)
FREQUENT = 1 << 16
#: Word tables of up to so many rows are sent to every task, so that pairs need not move to meet them.
SENT_WORDS = 1 << 19
_GAP = 32
#: Stands for the end of a text, which counts as a word without letters.
END = 0


class Spelling(NamedTuple):
    """log10 probabilities of the next byte; ``row`` finds the line of the two bytes before it."""

    row: np.ndarray
    table: np.ndarray
    #: What the word restaurant gives to the spelling model: log10(strength + discount * tables).
    share: float


def seated(customers: np.ndarray, pull: np.ndarray, discount: float, chance: np.random.Generator) -> np.ndarray:
    """Tables that each dish's customers take, if ``pull`` is the weight of opening a new one.

    Customers come one by one at first, then in parties of a sixteenth of those seated, so
    that a dish with millions of customers takes a few hundred steps.
    """
    tables, came = np.minimum(customers, 1).astype("f8"), np.minimum(customers, 1).astype("f8")
    at = np.flatnonzero(customers > 1)
    while len(at):
        party = np.minimum(np.maximum(1, came[at] // 16), customers[at] - came[at])
        new = chance.binomial(party.astype("i8"), np.clip(pull[at] / (pull[at] + came[at] - discount * tables[at]), 0, 1))
        tables[at] += new
        came[at] += party
        at = at[came[at] < customers[at]]
    return tables


def _letters(words: Words, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each chosen word's letters and its end as codes of three bytes, and where words begin."""
    size = words.end[chosen] - words.begin[chosen]
    first = np.concatenate([[0], np.cumsum(size + 1)])
    place = np.arange(first[-1]) - np.repeat(first[:-1], size + 1)
    source = np.repeat(words.begin[chosen], size + 1) + place
    data = np.append(lowered(words.data), np.uint8(_GAP)).astype("i8")
    this = np.where(place < np.repeat(size, size + 1), data[np.minimum(source, len(data) - 1)], _GAP)
    last = np.where(place >= 1, data[source - 1], _GAP)
    before = np.where(place >= 2, data[source - 2], _GAP)
    return before << 16 | last << 8 | this, first[:-1]


def _spelled(models: list[Spelling], codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """log10 of the mean weight that the models give to new tables of each word."""
    weights = [m.share + np.add.reduceat(m.table[m.row[codes >> 8], codes & 255], first) for m in models]
    top = np.max(weights, axis=0)
    return top + np.log10(np.mean([10 ** (w - top) for w in weights], axis=0))


def _learn_letters(codes: np.ndarray, customers: np.ndarray, tables: float, chance: np.random.Generator, rounds: int = 3) -> Spelling:
    """Seats the letters of all words and returns their predictive probabilities."""
    discount, strength = LETTER_PRIOR
    levels = [(codes, customers.astype("f8"))]
    for mask in (0xFFFF, 0xFF):
        below, group = np.unique(levels[-1][0] & mask, return_inverse=True)
        levels.append((below, np.bincount(group).astype("f8")))
    taken = [np.ones(len(c)) for c, _ in levels]

    def predicted(level: int, asked: np.ndarray) -> np.ndarray:
        if level == 3:
            return np.full(len(asked), 1 / 256)
        known, count = levels[level]
        place = np.minimum(np.searchsorted(known, asked), len(known) - 1)
        hit = known[place] == asked
        rooms, room = np.unique(known >> 8, return_inverse=True)
        total, open_ = np.bincount(room, count), np.bincount(room, taken[level])
        own = np.minimum(np.searchsorted(rooms, asked >> 8), len(rooms) - 1)
        there = rooms[own] == asked >> 8
        seats = np.where(hit, count[place] - discount * taken[level][place], 0)
        parent = predicted(level + 1, asked & (0xFFFF if level == 0 else 0xFF))
        return np.where(there, (seats + (strength + discount * open_[own]) * parent) / (total[own] + strength), parent)

    for _ in range(rounds):
        for level, (known, count) in enumerate(levels):
            rooms, room = np.unique(known >> 8, return_inverse=True)
            parent = predicted(level + 1, known & (0xFFFF if level == 0 else 0xFF))
            pull = (strength + discount * np.bincount(room, taken[level])[room]) * parent
            taken[level] = seated(count, pull, discount, chance)
            if level < 2:
                below, group = np.unique(known & (0xFFFF, 0xFF)[level], return_inverse=True)
                levels[level + 1] = (below, np.bincount(group, taken[level]))
    seen = np.unique(codes >> 8)
    lines = np.concatenate([np.arange(256) << 8, seen << 8])
    # A context of one byte stands for all longer ones that training lacks; 0 can't come before it.
    asked = (lines[:, None] + np.arange(256)).ravel()
    table = np.log10(np.concatenate([predicted(1, ((np.arange(256) << 8)[:, None] + np.arange(256)).ravel()), predicted(0, asked[65536:])])).reshape(-1, 256)
    row = np.tile(np.arange(256, dtype="i4"), 256)
    row[seen] = 256 + np.arange(len(seen))
    discount, strength = WORD_PRIOR
    return Spelling(row, table.astype("f4"), float(np.log10(strength + discount * tables)))


def _vocabulary(docs: DataFrame) -> DataFrame:
    """Each distinct word of ``docs`` with its hash and count, the end of texts included."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = 0
        for batch in batches:
            ends += batch.num_rows
            for rows in slices(batch, "text", 4 << 20):
                words = words_of(rows.column("text"))
                hashes, chosen, count = np.unique(words.hashes, return_index=True, return_counts=True)
                data = lowered(words.data)
                spelled = [data[a:b].tobytes() for a, b in zip(words.begin[chosen].tolist(), words.end[chosen].tolist())]
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view("i8")), pa.array(spelled, pa.binary()), pa.array(count)], names=["word", "spelled", "n"])
        yield pa.RecordBatch.from_pydict({"word": [END], "spelled": [b""], "n": [ends]})

    found = docs.select("text").mapInArrow(run, "word long, spelled binary, n long").where("n > 0")
    return found.groupBy("word").agg(F.first("spelled").alias("spelled"), F.sum("n").alias("n"))


def _following(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, word before, word, and a hash of both, for all words and end marks; a text begins after an end mark."""
    word = np.insert(words.hashes, words.first[1:], np.uint64(END))
    before = np.roll(word, 1)
    text = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first) + 1)
    return text, before.view("i8"), word.view("i8"), mix(before * np.uint64(0x9E3779B97F4A7C15) + word).view("i8")


def _pairs(docs: DataFrame) -> DataFrame:
    """Each distinct pair of a word and the one before it, with its count."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text", 4 << 20):
                _, before, word, pair = _following(words_of(rows.column("text")))
                pair, chosen, count = np.unique(pair, return_index=True, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(pair), pa.array(before[chosen]), pa.array(word[chosen]), pa.array(count)], names=["pair", "before", "word", "n"])

    found = docs.select("text").mapInArrow(run, "pair long, before long, word long, n long")
    return found.groupBy("pair").agg(F.first("before").alias("before"), F.first("word").alias("word"), F.sum("n").alias("n"))


def _sent(words: DataFrame, types: int) -> DataFrame:
    return F.broadcast(words) if types <= SENT_WORDS else words


def _seated_pairs(pairs: DataFrame, words: DataFrame, tokens: int, types: int) -> DataFrame:
    """Adds the tables that each pair's customers take in the restaurant of the word before."""
    discount, strength = FOLLOWING_PRIOR

    def seat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                chance = np.random.default_rng(int(batch.column("pair").to_numpy()[0]) & 0xFFFFFFFF)
                tables = seated(batch.column("n").to_numpy(), batch.column("pull").to_numpy(), discount, chance)
                yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(tables)], names=["pair", "before", "word", "n", "tables"])

    kinds = pairs.groupBy("before").agg(F.count("*").alias("kinds"))
    shares = words.select("word", (F.col("n") / max(1, tokens)).alias("share"))
    pull = (strength + discount * F.col("kinds")) * F.col("share")
    several = pairs.where("n > 1").join(_sent(shares, types), "word").join(_sent(kinds, types), "before").select("pair", "before", "word", "n", pull.alias("pull"))
    # A single customer takes one table.
    return pairs.where("n = 1").withColumn("tables", F.lit(1.0)).union(several.mapInArrow(seat, "pair long, before long, word long, n long, tables double"))


def _as_words(spelled: pa.BinaryArray) -> Words:
    ends = np.asarray(pa.Array.from_buffers(pa.int32(), len(spelled) + 1, [None, spelled.buffers()[1]], offset=spelled.offset)).astype("i8")
    data = np.frombuffer(spelled.buffers()[2] or b"", np.uint8)
    return Words(np.empty(0, "u8"), ends, ends[:-1], ends[1:], data, ends)


def _weights(batch: pa.RecordBatch, sweep: int, models: list[Spelling]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One sweep's tables for a batch of words, and the words' letters."""
    words, count = _as_words(batch.column("spelled")), batch.column("customers").to_numpy()
    codes, first = _letters(words, np.arange(len(count)))
    # The same words get the same seats whenever the sweep is run again.
    chance = np.random.default_rng([sweep, int(batch.column("word").to_numpy()[0]) & 0xFFFFFFFF])
    pull = 10 ** _spelled(models[-1:], codes, first) if models else np.ones(len(count))
    return seated(count, pull, WORD_PRIOR[0], chance), codes, first


def score_texts(docs: DataFrame, training: DataFrame) -> DataFrame:
    """log10 probability of each whole text of ``docs``, learned from the texts of ``training``.

    Words are runs without ASCII white space, A-Z read as a-z, and each text ends with one end
    mark, which counts as a word; a null or empty text is only that. Returns doc_id, n_tokens,
    n_known (words that training has), train_tokens, base_score (an add-0.1 unigram model, for
    comparison) and score. Rows that share a doc_id are scored as one; without any training
    text the spelling is all that counts.
    """
    spark = docs.sparkSession
    words = _vocabulary(training).checkpoint()
    tokens, types = words.select(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    pairs = _seated_pairs(_pairs(training).checkpoint(), words, tokens, types).checkpoint()
    words = words.join(pairs.groupBy("word").agg(F.sum("tables").cast("long").alias("customers")), "word").repartition("word").sortWithinPartitions("word").checkpoint()
    served = words.select(F.coalesce(F.sum("customers"), F.lit(0))).first()[0]
    models: list[Spelling] = []
    for sweep in range(SWEEPS):
        sent = spark.sparkContext.broadcast(list(models[-1:]))

        def seat(batches: Iterator[pa.RecordBatch], sweep: int = sweep, sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    tables, codes, first = _weights(batch, sweep, sent.value)
                    seen, group = np.unique(codes, return_inverse=True)
                    size = np.diff(np.append(first, len(codes)))
                    yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(np.bincount(group, np.repeat(tables, size)), tables.sum()))],
                                                     names=["code", "n"])

        letters = words.mapInArrow(seat, "code long, n double").groupBy("code").agg(F.sum("n").alias("n")).toPandas().sort_values("code")
        codes, count = letters["code"].to_numpy(), letters["n"].to_numpy()
        if not len(codes):
            codes, count = np.array([-1, _GAP << 16 | _GAP << 8 | _GAP]), np.array([0.0, 1.0])
        models.append(_learn_letters(codes[1:], count[1:], float(count[0]), np.random.default_rng(sweep)))
    sent = spark.sparkContext.broadcast(models)

    def average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                tables = np.mean([_weights(batch, s, sent.value[:s])[0] for s in range(SWEEPS - KEPT, SWEEPS)], axis=0)
                count = batch.column("customers").to_numpy()
                letters = _letters(_as_words(batch.column("spelled")), np.arange(len(count)))
                ordered = 10.0 ** _spelled(sent.value[-KEPT:], *letters).astype("f8")
                yield pa.RecordBatch.from_arrays([batch.column("word"), batch.column("n"), pa.array(count - WORD_PRIOR[0] * tables + ordered), pa.array(ordered)],
                                                 names=["word", "n", "weight", "ordered"])

    counts = words.mapInArrow(average, "word long, n long, weight double, ordered double").checkpoint()
    spent = counts.agg(F.coalesce(F.sum("ordered"), F.lit(0.0))).first()[0]
    unknown = max(1e-9, float(np.mean([10.0**m.share for m in models[-KEPT:]])) - spent)
    base = float(np.log10(tokens + 0.1 * (types + 1)))
    # A text's words and end mark are also the words before its words and end mark. So each one
    # counts with its own chance and with what its restaurant leaves to the one of all words,
    # and a known pair adds what it gains over that.
    discount, strength = FOLLOWING_PRIOR
    room = pairs.groupBy("before").agg(F.sum("n").alias("visits"), F.sum("tables").alias("open"))
    left = (strength + discount * F.col("open")) / (F.col("visits") + strength)
    counts = counts.join(room.withColumnRenamed("before", "word"), "word").select(
        "word", "n", (F.col("weight") / (served + WORD_PRIOR[1])).alias("chance"), left.alias("left"), "visits").checkpoint()
    seats = (F.col("n") - discount * F.col("tables")) / (F.col("visits") + strength)
    gains = (pairs.join(_sent(counts.select("word", "chance"), types), "word")
             .join(_sent(counts.select(F.col("word").alias("before"), "left", "visits"), types), "before")
             .select("pair", "n", F.log10(1 + seats / (F.col("left") * F.col("chance"))).alias("gain")).checkpoint())
    score = F.log10(F.col("chance") * F.col("left"))
    frequent = counts.select("word", "n", score.alias("score")).orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
    table = spark.sparkContext.broadcast((frequent["word"].to_numpy(), frequent["score"].to_numpy(), np.log10(frequent["n"].to_numpy() + 0.1) - base))
    usual = gains.orderBy(F.desc("n"), "pair").limit(FREQUENT).toPandas().sort_values("pair")
    sent_pairs = spark.sparkContext.broadcast((usual["pair"].to_numpy(), usual["gain"].to_numpy()))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the sums of each text's frequent words, and one for each of its other words."""
        known, score, plain = table.value
        for batch in batches:
            for rows in slices(batch, "text"):
                found, n = words_of(rows.column("text")), rows.num_rows
                word = np.append(found.hashes.view("i8"), np.full(n, END))
                text = np.append(found.rows(), np.arange(n))
                place = np.minimum(np.searchsorted(known, word), max(0, len(known) - 1))
                own = known[place] == word if len(known) else np.zeros(len(word), bool)
                rare = np.sort(np.rec.fromarrays([text[~own], word[~own]], names="text,word"), order=("text", "word"))
                first = np.flatnonzero(np.append(True, rare[1:] != rare[:-1])) if len(rare) else np.empty(0, "i8")
                zero = np.zeros(len(first))
                sums = [np.bincount(text[own], x[place[own]] if len(known) else None, n).astype("f8") for x in (score, plain)]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(np.append(np.arange(n), rare["text"][first]))),
                    pa.array(np.append(np.zeros(n, "i8"), rare["word"][first]), mask=np.arange(n + len(first)) < n),
                    pa.array(np.append(np.bincount(text[own], minlength=n), np.diff(np.append(first, len(rare))))),
                    pa.array(np.append(sums[0], zero)), pa.array(np.append(sums[1], zero))], names=["doc_id", "word", "times", "score", "base"])

    def look_up_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row with the gain of each text's frequent pairs, and one for each of its other pairs."""
        known, gain = sent_pairs.value
        for batch in batches:
            for rows in slices(batch, "text"):
                text, _, _, pair = _following(words_of(rows.column("text")))
                place = np.minimum(np.searchsorted(known, pair), max(0, len(known) - 1))
                own = known[place] == pair if len(known) else np.zeros(len(pair), bool)
                sums = np.bincount(text[own], gain[place[own]] if len(known) else None, rows.num_rows).astype("f8")
                other = np.flatnonzero(~own)
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id").take(pa.array(np.append(np.arange(rows.num_rows), text[other]))),
                    pa.array(np.append(np.zeros(rows.num_rows, "i8"), pair[other]), mask=np.arange(rows.num_rows + len(other)) < rows.num_rows),
                    pa.array(np.append(sums, np.zeros(len(other))))], names=["doc_id", "pair", "gain"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    followed = texts.mapInArrow(look_up_pairs, "doc_id long, pair long, gain double")
    gained = followed.where("pair is null").select("doc_id", "gain").union(
        followed.where("pair is not null").select("doc_id", "pair").join(gains.select("pair", "gain"), "pair").select("doc_id", "gain"))
    gained = gained.select("doc_id", F.lit(0).alias("times"), F.lit(0).alias("known"), F.col("gain").alias("score"), F.lit(0.0).alias("base"))
    parts = texts.mapInArrow(look_up, "doc_id long, word long, times long, score double, base double")
    done = parts.where("word is null").select("doc_id", "times", F.col("times").alias("known"), "score", "base")
    rare = parts.where("word is not null").select("doc_id", "word", "times").join(counts.select("word", "n", score.alias("score")), "word", "left")
    rare = rare.select(
        "doc_id", "times", F.when(F.col("n") > 0, F.col("times")).otherwise(0).alias("known"),
        (F.col("times") * F.coalesce("score", F.lit(float(np.log10(unknown / (served + WORD_PRIOR[1])))))).alias("score"),
        (F.col("times") * (F.log10(F.coalesce("n", F.lit(0)) + 0.1) - base)).alias("base"))
    return done.union(rare).union(gained).groupBy("doc_id").agg(
        F.sum("times").alias("n_tokens"), F.sum("known").alias("n_known"), F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum("base").alias("base_score"), F.sum("score").alias("score"))
