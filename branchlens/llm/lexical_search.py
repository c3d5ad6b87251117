"""Ranked lexical search for many queries at once, which share their common work.

Items (questions, say) that are searched together have many terms in common. Their shared
term sets are mined first: terms are put in one order, most widely held first, and two
neighbours that stand together in several items become a new node, again and again. The
result is a graph in which an item is the sum of a few nodes, and a node the sum of two
others. For each run of documents every node's scores are then computed once, however many
items use it, and each item adds up its own nodes.

Documents are split into terms once for all items and kept as a table of the items' terms in
each. Tasks return only the best documents that they saw for each item.
"""

from __future__ import annotations

import math
import pickle
from collections import Counter, defaultdict
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.words import parts, words_of
from branchlens.session import scratch_path

#: Documents returned for each item.
TOP = 50
#: Items' terms (one for each item that holds it) that share a graph, and that are searched in one pass.
GRAPH_TERMS = 50_000
PASS_TERMS = 2_000_000
#: Numbers in the table of node scores that a task holds at a time.
_CELLS = 4_000_000
#: An item's candidates are ranked in so many groups before they meet in one task.
_GROUPS = 32
#: Stands for a null id, which sorts first.
_NO_ID = -(1 << 63)


class Graph(NamedTuple):
    """``terms``: hashes of the first nodes. Each of ``rounds`` adds nodes as sums of two earlier ones.

    ``items[i]`` is the sum of the nodes ``uses[first[i]:first[i + 1]]``.
    """

    terms: np.ndarray
    rounds: list[np.ndarray]
    items: np.ndarray
    uses: np.ndarray
    first: np.ndarray

    def nodes(self) -> int:
        return len(self.terms) + sum(map(len, self.rounds))

    def sums(self, of_terms: np.ndarray) -> np.ndarray:
        """Each item's sum, given a row of numbers for each term."""
        held = np.empty((self.nodes(), of_terms.shape[1]), "i8")
        at = len(of_terms)
        held[:at] = of_terms
        for pairs in self.rounds:
            np.add(held[pairs[:, 0]], held[pairs[:, 1]], out=held[at : at + len(pairs)])
            at += len(pairs)
        return np.add.reduceat(held[self.uses], self.first, axis=0)


def share_terms(pairs: list[tuple[int, int]]) -> Graph:
    """Builds the graph from different (item, term) pairs."""
    holders = defaultdict(list)
    for item, term in sorted(pairs):
        holders[term].append(item)
    # Terms of the same items stand side by side.
    terms = sorted(holders, key=lambda t: (-len(holders[t]), holders[t], t))
    uses: dict[int, list[int]] = defaultdict(list)
    for node, term in enumerate(terms):
        for item in holders[term]:
            uses[item].append(node)
    rounds, nodes = [], len(terms)
    while True:
        together = Counter(pair for held in uses.values() for pair in zip(held, held[1:]))
        made: dict[tuple[int, int], int] = {}
        for item, held in uses.items():
            joined, at = [], 0
            while at < len(held):
                pair = tuple(held[at : at + 2])
                if together[pair] > 1:
                    joined.append(made.setdefault(pair, nodes + len(made)))
                    at += 2
                else:
                    joined.append(held[at])
                    at += 1
            uses[item] = joined
        if not made:
            break
        rounds.append(np.array(list(made), "i8"))
        nodes += len(made)
    sizes = [len(held) for held in uses.values()]
    return Graph(np.array(terms, "i8"), rounds, np.array(list(uses), "i8"), np.concatenate([np.array(u, "i8") for u in uses.values()]),
                 np.cumsum([0, *sizes[:-1]]))


def _item_terms(items: DataFrame) -> DataFrame:
    """Each item's different terms, as hashes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in parts(batch, "text"):
                words = words_of(texts, letters_only=True)
                yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(row + words.rows())), pa.array(words.hashes.view("i8"))],
                                                 names=["item_id", "term"])

    named = items.select(F.coalesce(F.col("item_id").cast("long"), F.lit(_NO_ID)).alias("item_id"), "text")
    return named.mapInArrow(run, "item_id long, term long").distinct()


def _postings(docs: DataFrame, terms: np.ndarray) -> DataFrame:
    """For each document with terms: their number ``n``, and which of ``terms`` it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            n, keys, counts = np.zeros(batch.num_rows, "i8"), [np.empty(0, "i8")], [np.empty(0, "i8")]
            for row, texts in parts(batch, "text"):
                words = words_of(texts, letters_only=True)
                n[row : row + len(texts)] += np.diff(words.first)
                hashes = words.hashes.view("i8")
                at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
                hit = known[at] == hashes
                key, count = np.unique((row + words.rows())[hit] * len(known) + at[hit], return_counts=True)
                keys.append(key)
                counts.append(count)
            # A long text comes in several parts, so its terms may have several counts.
            key, where = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.bincount(where, np.concatenate(counts), len(key)).astype("i8")
            first = pa.array(np.searchsorted(key // len(known), np.arange(batch.num_rows + 1)).astype("i4"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(n), pa.ListArray.from_arrays(first, pa.array((key % len(known)).astype("i4"))),
                 pa.ListArray.from_arrays(first, pa.array(count))], names=["doc_id", "n", "terms", "counts"])

    named = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    path = scratch_path(docs.sparkSession, "postings")
    found = named.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>").where("n > 0")
    found.write.parquet(path)
    return docs.sparkSession.read.schema(found.schema).parquet(path)


class _Best:
    """The best documents seen so far for each item of a graph."""

    def __init__(self, items: int, top: int):
        self.top, self.least = top, np.ones(items, "i8")
        self.rows, self.limit = np.empty((3, 0), "i8"), 4 * top * items
        self.new: list[np.ndarray] = []
        self.waiting = 0

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        item, doc = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([item, docs[doc], scores[item, doc]]))
        self.waiting += len(item)
        if self.waiting > self.limit:
            self.settle()

    def settle(self) -> np.ndarray:
        """Rows of item, document and score: the ``top`` of each item."""
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        rank = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        last = rows[:, rank == self.top - 1]
        self.least[last[0]] = last[2]
        self.rows, self.new, self.waiting = rows[:, rank < self.top], [], 0
        return self.rows


def _search(postings: DataFrame, terms: np.ndarray, graphs: list[bytes], top: int) -> DataFrame:
    """Each task's best documents for each item."""
    spark = postings.sparkSession
    n_docs, n_terms = postings.agg(F.count("*"), F.sum("n")).first()
    held = np.zeros(len(terms), "i8")
    for r in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most a row for each of terms
        held[r["term"]] = r["count"]
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], "i8")
    shared = spark.sparkContext.broadcast((terms, weights, graphs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, weights, packed = shared.value
        loaded = [Graph(*pickle.loads(g)) for g in packed]
        best = [_Best(len(g.items), top) for g in loaded]
        # Where each term stands in each graph, -1 if nowhere.
        places = np.full((len(loaded), len(terms)), -1, "i4")
        for place, graph in zip(places, loaded):
            place[np.searchsorted(terms, graph.terms)] = np.arange(len(graph.terms))
        for batch in batches:
            docs, n = (np.asarray(batch.column(c)) for c in ("doc_id", "n"))
            first = np.asarray(batch.column("terms").offsets).astype("i8")
            term, tf = (np.asarray(batch.column(c).flatten()) for c in ("terms", "counts"))
            first = first - first[0]
            row = np.repeat(np.arange(len(docs)), np.diff(first))
            m = 100 - 50 + 50 * n * n_docs // n_terms
            gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 20 * m[row]))
            for graph, place, found in zip(loaded, places, best):
                step = max(1, _CELLS // (graph.nodes() + len(graph.uses)))
                for at in range(0, len(docs), step):
                    end = min(at + step, len(docs))
                    part = slice(first[at], first[end])
                    node = place[term[part]]
                    of_terms = np.zeros((len(graph.terms), end - at), "i8")
                    of_terms[node[node >= 0], (row[part] - at)[node >= 0]] = gain[part][node >= 0]
                    found.add(graph.sums(of_terms), docs[at:end])
        for graph, found in zip(loaded, best):
            item, doc, score = found.settle()
            yield pa.RecordBatch.from_arrays([pa.array(graph.items[item]), pa.array(doc), pa.array(score)], names=["item_id", "doc_id", "score"])

    return postings.mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` documents of ``docs`` for each of ``items``: item_id, rank, doc_id, score.

    ``docs`` has doc_id and text, ``items`` item_id and text; ids are integers, other columns are
    not read. Terms are runs of letters, digits and non-ASCII characters, A-Z read as a-z. With N
    documents that have terms, L terms in them, n in this one and df documents holding the term,
    each of an item's different terms that occurs tf times adds, in whole numbers,
    ``w * (10**9 * tf // (1000 * tf + 20 * m))``, where ``w = floor(1000 * ln((2N + 2) / (2df + 1)))``
    and ``m = 50 + 50 * n * N // L``. Equal scores rank by doc_id, null first.

    Documents that score 0 are left out, so items without terms, or without a document that
    shares one, have no rows; null and empty texts have no terms. Rows of one item_id, or of none,
    are one item. Repeated documents each take a rank. Terms are compared by 64-bit hashes.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "item-terms")
    _item_terms(items).write.parquet(path)
    pairs = spark.read.schema("item_id long, term long").parquet(path)
    total = pairs.count()
    passes = -(-total // PASS_TERMS)
    graphs = -(-total // (GRAPH_TERMS * max(1, passes)))

    def build(held: pa.Table) -> pa.Table:
        graph = share_terms(list(zip(held["item_id"].to_pylist(), held["term"].to_pylist())))
        return pa.table({"graph": pa.array([pickle.dumps(tuple(graph))], pa.binary())})

    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for i in range(passes):
        own = pairs.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == i)
        # What comes to the driver is bounded by PASS_TERMS.
        built = [bytes(r.graph) for r in own.groupBy(F.pmod(F.hash("item_id"), F.lit(graphs))).applyInArrow(build, "graph binary").collect()]
        if built:
            terms = np.unique(np.concatenate([pickle.loads(g)[0] for g in built]))
            found.append(_search(_postings(docs, terms), terms, built, top))
    rank = lambda *group: F.row_number().over(Window.partitionBy("item_id", *group).orderBy(F.desc("score"), "doc_id"))
    best = reduce(DataFrame.unionAll, found).withColumn("_group", F.pmod(F.xxhash64("doc_id"), F.lit(_GROUPS)))
    best = best.withColumn("rank", rank("_group")).where(F.col("rank") <= top)
    best = best.withColumn("rank", rank()).where(F.col("rank") <= top)
    own_id = lambda name: F.nullif(F.col(name), F.lit(_NO_ID)).alias(name)
    return best.select(own_id("item_id"), "rank", own_id("doc_id"), "score")
