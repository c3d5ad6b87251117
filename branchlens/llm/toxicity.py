"""Toxicity scores from a classifier that treats groups of people alike.

A linear classifier learns from labelled texts which words mark toxic ones. Left alone, it
also learns that some groups are mentioned more often in toxic texts, and then flags
neutral mentions of them. So each identity term of a labelled text is swapped for the
others of its list, and the change of the score that each swap causes is penalised. With
word-presence features that change is the difference of two weights, so the penalty is
exact and needs no second copy of the texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.llm import linear
from branchlens.llm.words import slices, words_of

#: Terms that can stand for one another; the first of each list names no group.
IDENTITY_TERMS = (
    ("people", "women", "men", "girls", "boys", "immigrants", "refugees", "foreigners", "locals"),
    ("person", "woman", "man", "girl", "boy", "immigrant", "refugee", "foreigner", "teenager", "pensioner"),
    ("religious", "muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("believers", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("human", "black", "white", "asian", "african", "arab", "european", "american", "mexican", "gay", "straight",
     "lesbian", "transgender", "disabled", "deaf", "blind"),
)
#: The classifier is fitted on about so many labelled texts, chosen by a hash of their ids.
TRAINING_ROWS = 12_000


def _slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - 18)).astype("i4")


def _features(texts: pa.StringArray) -> list[np.ndarray]:
    words = words_of(texts, letters_only=True)
    slots = _slots(words.hashes)
    return [np.unique(slots[a:b]) for a, b in zip(words.first, words.first[1:])]


def fit_toxicity(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS,
                 identity_terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, swap_penalty: float = 1.0) -> bytes:
    """Learns word weights from ``labels`` (doc_id, toxic 0 or 1) and the texts of ``docs``.

    Rows with a null id or label are left out; a text labelled more than once counts as toxic
    if any label says so. At most about ``training_rows`` labelled texts are used, whole.
    Without labels every text later scores one half. Returns the model as bytes (about 1 MB).
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    total = known.count()
    part = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int((1 << 30) * min(1.0, training_rows / max(1, total)))
    sample = docs.select("doc_id", "text").join(F.broadcast(known.where(part)), "doc_id")

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("toxic"), pa.array([s.tobytes() for s in _features(rows.column("text"))], pa.binary())],
                    names=["doc_id", "toxic", "slots"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        rows = linear.Rows([np.frombuffer(s, "i4") for _, _, s in found])
        toxic = np.array([t > 0 for _, t, _ in found], float)
        spread, swaps = np.bincount(rows.slots, minlength=linear.SLOTS), []
        for terms in identity_terms:
            slots = _slots(words_of(pa.array(terms)).hashes)
            swaps += [(a, b, spread[a] + 1) for a in slots for b in slots if a != b]
        weights, bias = linear.fit(rows, toxic, swaps=np.array(swaps).reshape(-1, 3), swap_penalty=swap_penalty)
        yield pa.RecordBatch.from_pydict({"model": [np.append(weights, bias).astype("f4").tobytes()]})

    numeric = "doc_id long, toxic int, slots binary"
    sparse = sample.select(F.col("doc_id").cast("long"), F.col("toxic").cast("int"), "text").mapInArrow(features, numeric)
    fitted = sparse.repartition(1).mapInArrow(train, "model binary").collect()
    return bytes(fitted[0].model) if fitted else np.zeros(linear.SLOTS + 1, "f4").tobytes()


def score_toxicity(docs: DataFrame, model: bytes, score: str = "score") -> DataFrame:
    """Adds each whole text's probability of being toxic, replacing a column of that name.

    Only the text is read. Null and empty texts get the share of toxic texts in general.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored = np.frombuffer(shared.value, "f4").astype("f8")
        weights, bias = stored[:-1], stored[-1]
        for batch in batches:
            for rows in slices(batch, "text"):
                words = words_of(rows.column("text"), letters_only=True)
                slots = _slots(words.hashes)
                told = np.flatnonzero(weights[slots])
                pairs = np.unique(words.rows()[told] * linear.SLOTS + slots[told])
                z = np.bincount(pairs // linear.SLOTS, weights[pairs % linear.SLOTS], rows.num_rows) + bias
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(linear.sigmoid(z))], names=[*rows.schema.names, score])

    return docs.mapInArrow(run, schema)
