"""Latent Dirichlet allocation by online variational Bayes (Hoffman, Blei and Bach, 2010).

The documents' term counts are packed into blocks once and cached. Each pass is one Spark
job over the blocks: a task finds the topic shares of its documents with matrix products over
many documents at a time, and returns one matrix of expected counts per topic and term.
Documents whose shares have settled leave the working set and others take their places.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents worked on at a time, and how many join at once.
WORKING_SET, JOINING = 1024, 256
#: A document has settled when its topic counts change by less than this on average.
SETTLED = 1e-3


@dataclass(frozen=True)
class TopicModel:
    """``weights``: each topic's unnormalised term weights (topics x terms); ``prior``: that of a document's topics."""

    weights: np.ndarray
    prior: float


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """exp(digamma(x)) for x > 0: the asymptotic series at x + 3, led back by the recurrence."""
    near = (x * (3 * x + 6) + 2) / (x * (x + 1) * (x + 2))
    r = 1 / (x + 3)
    q = r * r
    return (x + 3) * np.exp(-near - r / 2 - q * (1 / 12 - q * (1 / 120 - q * (1 / 252 - q / 240))))


def expected_topics(weights: np.ndarray) -> np.ndarray:
    """exp(E[log p(term | topic)]); in single precision unless many topics make the numbers too small for it."""
    return (exp_digamma(weights) / exp_digamma(weights.sum(1, keepdims=True))).astype("f4" if len(weights) <= 30 else "f8")


def row_product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b``, adding in the same order for every row, so that equal rows give equal results."""
    a = np.ascontiguousarray(a.T)  # numpy is fastest along the many rows
    out = b[0][:, None] * a[0]
    part = np.empty_like(out)
    for column, weights in zip(a[1:], b[1:], strict=True):
        out += np.multiply(weights[:, None], column, out=part)
    return np.ascontiguousarray(out.T)


def settle(documents: Iterable[tuple[np.ndarray, np.ndarray]], topics: np.ndarray, prior: float,
           product: Callable = np.matmul) -> Iterator[tuple[np.ndarray, ...]]:
    """Infers topic counts for (numbers, term counts) of documents.

    Yields, as documents settle, their numbers, topic counts, and the two factors whose product
    with ``topics`` is the expected count of each topic and term.
    """
    k, terms = topics.shape
    back, ones = np.ascontiguousarray(topics.T), np.ones((k, 1), topics.dtype)
    prior, tiny = topics.dtype.type(prior), topics.dtype.type(1e-30)
    rows, counts, shares = np.empty(0, "i8"), np.empty((0, terms), topics.dtype), np.empty((0, k), topics.dtype)
    limit = np.empty(0, topics.dtype)
    for new_rows, new in chain(documents, [(rows, counts)]):  # the empty last one lets the rest settle
        new = new.astype(topics.dtype)
        rows, counts = np.concatenate((rows, new_rows)), np.concatenate((counts, new))
        shares = np.concatenate((shares, np.ones((len(new), k), topics.dtype)))
        # Rounding alone moves the counts of very long texts.
        limit = np.concatenate((limit, k * np.maximum(SETTLED, 1e-6 * new.sum(1))))
        while len(rows) > (WORKING_SET - JOINING if len(new) else 0):
            theta = exp_digamma(shares)
            # In place: these matrices are large, and new ones for each step cost more than the sums.
            ratio = product(theta, topics)
            ratio += tiny
            np.divide(counts, ratio, out=ratio)
            following = product(ratio, back)
            following *= theta
            following += prior
            moving = product(np.abs(following - shares), ones)[:, 0] >= limit
            shares = following
            if not moving.all():
                done, moving = np.flatnonzero(~moving), np.flatnonzero(moving)
                yield rows[done], shares[done], theta[done], ratio[done]
                rows, counts, shares, limit = (a.take(moving, 0) for a in (rows, counts, shares, limit))


def _dense(sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and term counts of the documents that have terms, a few at a time."""
    ends = np.cumsum(sizes)
    filled = np.flatnonzero(sizes)
    for at in range(0, len(filled), JOINING):
        rows = filled[at:at + JOINING]
        start, end = ends[rows[0]] - sizes[rows[0]], ends[rows[-1]]
        dense = np.zeros((len(rows), width), "f4")
        dense[np.repeat(np.arange(len(rows)), sizes[rows]), terms[start:end]] = counts[start:end]
        yield rows, dense


def _sparse(features: DataFrame, *others: str | Column) -> DataFrame:
    vector = F.unwrap_udt("features")
    return features.select(*others, vector["indices"].alias("terms"), vector["values"].alias("counts"))


def _arrays(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    terms, counts = batch.column("terms"), batch.column("counts")
    return tuple(a.to_numpy(zero_copy_only=False) for a in (terms.value_lengths(), terms.flatten(), counts.flatten()))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, terms, counts = _arrays(batch)
        packed = {"sizes": sizes.astype("i4"), "terms": terms.astype("i4"), "counts": counts.astype("f4")}
        width = pa.array([pc.max(batch.column("width")).as_py()], pa.int32())
        yield pa.RecordBatch.from_pydict({"width": width, **{name: pa.array([a.tobytes()], pa.binary()) for name, a in packed.items()}})


def fit(features: DataFrame, k: int, max_passes: int, seed: int, subsampling_rate: float = 1.0) -> TopicModel:
    """Fits ``k`` topics with priors 1/k, learning decay 0.7 and offset 10 to sparse count vectors (``features``).

    With a ``subsampling_rate`` below 1 each step reads that share of the documents, and there
    are as many more steps.
    """
    sized = _sparse(features, F.unwrap_udt("features")["size"].alias("width"))
    blocks = sized.mapInArrow(_pack, "width int, sizes binary, terms binary, counts binary").persist()
    width = blocks.agg(F.max("width")).first()[0]  # fills the cache, so the texts are read only once
    weights = np.random.RandomState(seed).gamma(100, 0.01, (k, width))
    for step in range(1, max(1, round(max_passes / subsampling_rate)) + 1):
        found = blocks.mapInArrow(_expected_counts(expected_topics(weights), 1 / k, subsampling_rate, (seed, step)), "counts binary")
        counts = sum(np.frombuffer(r["counts"]).reshape(k, width) for r in found.collect())
        rate = (10.0 + step) ** -0.7
        weights = (1 - rate) * weights + rate * (1 / k + counts / subsampling_rate)
    blocks.unpersist()
    return TopicModel(weights, 1 / k)


def _expected_counts(topics: np.ndarray, prior: float, share: float, seed: tuple[int, int]) -> Callable:
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        chance = np.random.default_rng((*seed, TaskContext.get().partitionId()))

        def documents():
            for batch in batches:
                for row in batch.to_pylist():
                    sizes, terms = (np.frombuffer(row[name], "i4") for name in ("sizes", "terms"))
                    for rows, dense in _dense(sizes, terms, np.frombuffer(row["counts"], "f4"), topics.shape[1]):
                        read = chance.random(len(rows)) < share if share < 1 else slice(None)
                        if len(rows[read]):
                            yield rows[read], dense[read]

        total = np.zeros(topics.shape)
        for _, _, theta, ratio in settle(documents(), topics, prior):
            total += theta.T @ ratio
        yield pa.RecordBatch.from_pydict({"counts": pa.array([(total * topics).tobytes()], pa.binary())})

    return task


def assign(model: TopicModel, features: DataFrame, id_col: str) -> DataFrame:
    """(id, primary_topic, topic_score): the largest topic share, the lowest topic on ties; 0 and 1/k without terms."""
    topics, prior = expected_topics(model.weights), model.prior
    k = len(topics)

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            topic, score = np.zeros(batch.num_rows, "i4"), np.full(batch.num_rows, 1 / k)
            for rows, shares, _, _ in settle(_dense(*_arrays(batch), topics.shape[1]), topics, prior, row_product):
                topic[rows] = shares.argmax(1)
                score[rows] = np.clip(shares.max(1) / shares.sum(1, dtype="f8"), 1 / k, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(topic), pa.array(score)], [id_col, "primary_topic", "topic_score"])

    id_type = features.schema[id_col].dataType.simpleString()
    return _sparse(features, id_col).mapInArrow(task, f"`{id_col}` {id_type}, primary_topic int, topic_score double")
