"""Benchmark leaks, also reworded ones, by exact counts of shared words.

Documents are read as overlapping passages, each long enough to hold a whole benchmark item.
A passage that has at least ``LEAST_COMMON`` of an item's words in order can lack only a few
of them, so it has most of any larger choice. The choice is each item's rarest words, and
passages with too few of them are ruled out; no match is lost by that, however many documents
hold the item. For the others the longest common subsequence of words decides. Where words
were changed, the item's answer, its last part, must be there too.

Items are handled in blocks of similar length and bounded number, so what is sent to the
tasks has a fixed size however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.words import Words, slices, words_of

ITEMS_EACH = 512
#: An item must match within a stretch of so many times its own length, as words meet by chance in longer ones.
SPREAD = 3
#: Passages whose counts are held at a time.
PASSAGES_EACH = 4096
LEAST_COMMON = 0.7
VERBATIM = 0.95


class _Items(NamedTuple):
    """A block of items: their ids and words, and the sorted vocabulary of all their words."""

    ids: list[int]
    words: list[np.ndarray]
    terms: np.ndarray
    stride: int


def _blocks(benchmark: DataFrame) -> Iterator[_Items]:
    """Reads the items block by block; the length class of a block is a power of two from 64 on."""
    length = F.size(F.split(F.trim("text"), r"\s+"))
    ranked = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("long").alias("item_id"), "text", F.greatest(F.lit(6), F.ceil(F.log2(length))).cast("int").alias("size"),
        F.pmod(F.xxhash64("item_id"), F.lit(max(1, -(-benchmark.count() // ITEMS_EACH)))).alias("part")).checkpoint()
    for key in sorted(ranked.select("size", "part").distinct().collect()):
        rows = sorted(ranked.where((F.col("size") == key.size) & (F.col("part") == key.part)).select("item_id", "text").collect())
        words = words_of(pa.array([r.text for r in rows], pa.string()), letters_only=True)
        each = [words.hashes[a:b] for a, b in zip(words.first, words.first[1:])]
        found = [(r.item_id, w) for r, w in zip(rows, each) if len(w)]
        if found:
            yield _Items([i for i, _ in found], [w for _, w in found], np.unique(words.hashes), max(64, *(len(w) for _, w in found)))


def _terms(words: Words, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the words that are in the vocabulary, and their numbers there."""
    number = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    at = np.flatnonzero(terms[number] == words.hashes)
    return at, number[at]


def _document_counts(docs: DataFrame, terms: np.ndarray) -> np.ndarray:
    """How many documents have each word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = np.zeros(len(terms), np.int64)
        for batch in batches:
            for rows in slices(batch, "text"):
                words = words_of(rows.column("text"), letters_only=True)
                at, number = _terms(words, terms)
                count += np.bincount(np.unique(words.rows()[at] * len(terms) + number) % len(terms), minlength=len(terms))
        yield pa.RecordBatch.from_pydict({"term": np.flatnonzero(count), "n": count[count > 0]})

    found = docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect()
    count = np.zeros(len(terms), np.int64)
    for r in found:
        count[r.term] = r.n
    return count


class _Chosen(NamedTuple):
    """Each item's rarest words, listed by word: ``first`` finds a word's entries in ``item`` and ``times``."""

    first: np.ndarray
    item: np.ndarray
    times: np.ndarray
    #: How many of its chosen words a passage that matches an item has at least.
    least: np.ndarray


def _rarest(items: _Items, count: np.ndarray) -> _Chosen:
    keys, least = [], []
    for i, words in enumerate(items.words):
        number = np.searchsorted(items.terms, words)
        lacking = int(len(words) * (1 - LEAST_COMMON) + 1e-9)
        chosen = number[np.argsort(count[number], kind="stable")][: 2 * lacking + 2]
        keys.append(chosen * len(items.words) + i)
        least.append(len(chosen) - lacking)
    key, times = np.unique(np.concatenate(keys), return_counts=True)
    term, item = np.divmod(key, len(items.words))
    return _Chosen(np.searchsorted(term, np.arange(len(items.terms) + 1)), item, times, np.array(least))


def _candidates(words: Words, items: _Items, chosen: _Chosen) -> Iterator[tuple[int, int, int]]:
    """Text, first word and item of each passage that has enough of the item's chosen words.

    A passage covers two steps of ``stride`` words, and one begins at every step.
    """
    at, number = _terms(words, items.terms)
    used = chosen.first[number] < chosen.first[number + 1]
    at, number = at[used], number[used]
    before = np.concatenate([[0], np.cumsum(-(-np.diff(words.first) // items.stride))])
    row = words.rows()[at]
    step = (at - words.first[row]) // items.stride
    passage, later = before[row] + step, step > 0
    n_terms, n_items = len(items.terms), len(items.words)
    pairs = np.unique(np.concatenate([passage, passage[later] - 1]) * n_terms + np.concatenate([number, number[later]]))
    for start in range(0, int(before[-1]), PASSAGES_EACH):
        a, b = np.searchsorted(pairs, [start * n_terms, (start + PASSAGES_EACH) * n_terms])
        passage, number = np.divmod(pairs[a:b], n_terms)
        size = chosen.first[number + 1] - chosen.first[number]
        entry = np.repeat(chosen.first[number] - np.cumsum(size) + size, size) + np.arange(size.sum())
        cell = np.repeat(passage - start, size) * n_items + chosen.item[entry]
        found = np.bincount(cell, chosen.times[entry], PASSAGES_EACH * n_items).reshape(-1, n_items) >= chosen.least
        for p, item in zip(*(x.tolist() for x in np.nonzero(found))):
            text = int(np.searchsorted(before, p + start, side="right")) - 1
            yield text, int(words.first[text] + (p + start - before[text]) * items.stride), item


def common_words(item: np.ndarray, passage: np.ndarray) -> int:
    """Length of the longest common subsequence, with one bit for each word of the item."""
    places: dict[int, int] = {}
    for i, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    every = (1 << len(item)) - 1
    open_ = every
    for word in passage.tolist():
        if hit := open_ & places.get(word, 0):
            open_ = (open_ + hit | open_ - hit) & every
    return len(item) - open_.bit_count()


def _similarity(item: np.ndarray, passage: np.ndarray) -> float:
    """Share of the item's words that the passage has in order; 0 if that makes no match."""
    share = common_words(item, passage) / len(item)
    answer = item[-max(1, len(item) // 4) :]
    return share if share >= VERBATIM or share >= LEAST_COMMON and 2 * common_words(answer, passage) >= len(answer) else 0.0


def benchmark_matches(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Finds documents that contain an item of ``benchmark`` (item_id, text), exactly or reworded.

    ``docs`` needs doc_id (integer) and text. Returns each document and item that match, with
    ``similarity``: the largest share of the item's words that one passage has in the same
    order. Case, punctuation and white space do not count. Null and empty texts match nothing.
    Other words may stand between the item's, up to ``SPREAD`` times its length in all; how many
    documents hold an item makes no difference. Repeated items are reported under each id; rows
    without an id are left out.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, item_id long, similarity double"
    result = spark.createDataFrame([], schema)
    for items in _blocks(benchmark):
        result = result.union(docs.mapInArrow(_search(docs, items), schema))
    return result.groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def _search(docs: DataFrame, items: _Items):
    reach = [min(items.stride, SPREAD * len(w)) for w in items.words]
    shared = docs.sparkSession.sparkContext.broadcast((items, _rarest(items, _document_counts(docs, items.terms)), reach))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, chosen, reach = shared.value
        for batch in batches:
            for rows in slices(batch, "text"):
                words, found = words_of(rows.column("text"), letters_only=True), []
                for text, begin, item in _candidates(words, items, chosen):
                    end = min(begin + 2 * items.stride, int(words.first[text + 1]))
                    parts = range(begin, max(begin + 1, end - reach[item]), reach[item])
                    share = max(_similarity(items.words[item], words.hashes[a : min(a + 2 * reach[item], end)]) for a in parts)
                    if share:
                        found.append((text, items.ids[item], share))
                if found:
                    yield pa.RecordBatch.from_arrays([rows.column("doc_id").take(pa.array([f[0] for f in found])), pa.array([f[1] for f in found], pa.int64()),
                                                      pa.array([f[2] for f in found], pa.float64())], names=["doc_id", "item_id", "similarity"])

    return run
