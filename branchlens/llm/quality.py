"""Text quality by co-training two views of a document.

One classifier reads the text (its words and its shape), the other only what is known about
the page (language, source, length). In each round both label the unlabelled documents they
are surest about, and each learns from the other's labels. Afterwards both are calibrated on
labelled documents that were held back, and the calibrated scores are combined with weights
that were fitted there too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.llm import linear
from branchlens.llm.words import mix, slices, words_of

#: The classifiers are fitted on about so many labelled and as many unlabelled documents, chosen by a hash of their ids.
TRAINING_ROWS = 8_000
ROUNDS = 4
#: In each round a view labels this share of the unlabelled documents.
SHARE = 0.05
_LETTER, _UPPER, _DIGIT, _SIGN, _SPACE = range(5)
_KIND = np.array([_UPPER if chr(b).isupper() and b < 128 else _DIGIT if chr(b).isdigit() and b < 128 else _SPACE if b in (9, 10, 11, 12, 13, 32)
                  else _LETTER if b >= 128 or chr(b).isalpha() else _SIGN for b in range(256)], "u1")


def _slot(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(64 - 18)).astype("i4")


def _text_view(texts: pa.StringArray) -> list[np.ndarray]:
    """Words that occur, and steps of a sixteenth of: each kind of character, and words said before."""
    words = words_of(texts, letters_only=True)
    kinds, known = _KIND[words.data], _slot(words.hashes)
    size = np.maximum(1, np.diff(words.text_begin))
    text = np.repeat(np.arange(len(texts)), np.diff(words.text_begin))
    share = np.bincount(text * 5 + kinds, minlength=5 * len(texts)).reshape(-1, 5) / size[:, None]
    out = []
    for i, (a, b) in enumerate(zip(words.first.tolist(), words.first[1:].tolist())):
        own = np.unique(known[a:b])
        steps = np.append(np.sqrt(share[i]) * 16, 16 * (1 - len(own) / max(1, b - a))).astype(np.uint64)
        out.append(np.append(own, _slot(steps + np.arange(6, dtype=np.uint64) * np.uint64(1000) + np.uint64(7_000_000))))
    return out


def _page_view(rows: pa.RecordBatch) -> list[np.ndarray]:
    length = np.log2(1 + np.diff(words_of(rows.column("text")).text_begin)).astype(int)
    told = [[f"lang={a}", f"source={b}", f"length={c}"] for a, b, c in zip(rows.column("lang").to_pylist(), rows.column("source").to_pylist(), length)]
    words = words_of(pa.array([w.replace(" ", "_") for t in told for w in t], pa.string()))
    return list(_slot(words.hashes).reshape(-1, 3))


def _calibrated(z: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Slopes and offset that turn the views' scores (columns of ``z``) into a probability."""
    x = np.column_stack([np.clip(z, -15, 15), np.ones(len(z))])
    w = np.append(np.full(z.shape[1], 0.5), 0.0)
    for _ in range(30):
        p = linear.sigmoid(x @ w)
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.5 * np.eye(len(w))
        w = w - np.linalg.solve(curve, x.T @ (p - labels) + 0.5 * (w - np.append(np.full(z.shape[1], 0.5), 0.0)))
    return w


def _co_train(views: list[linear.Rows], labels: np.ndarray, held: np.ndarray) -> np.ndarray:
    """``labels``: 0, 1 or -1 for none. Returns both views' weights and biases, then the combination."""
    own = [np.where(held, -1, labels), np.where(held, -1, labels)]
    share = float(np.mean(labels[labels >= 0])) if (labels >= 0).any() else 0.5
    for turn in range(ROUNDS + 1):
        models = []
        for view, known in zip(views, own):
            at = np.flatnonzero(known >= 0)
            models.append(linear.fit(linear.Rows([view.slots[view.first[i] : view.first[i + 1]] for i in at]), known[at], steps=60 if turn == ROUNDS else 20))
        scores = [view.scores(*model) for view, model in zip(views, models)]
        if turn == ROUNDS:
            break
        for teacher, pupil in ((0, 1), (1, 0)):
            open_ = np.flatnonzero((own[pupil] < 0) & (labels < 0))
            order = open_[np.argsort(scores[teacher][open_], kind="stable")]
            count = int(SHARE * len(open_))
            low, high = int(count * (1 - share)), int(count * share)
            sure = order[:low][scores[teacher][order[:low]] < -1], order[len(order) - high :][scores[teacher][order[len(order) - high :]] > 1]
            own[pupil][sure[0]], own[pupil][sure[1]] = 0, 1
    test = np.flatnonzero(held & (labels >= 0))
    joint = _calibrated(np.column_stack(scores)[test], labels[test])
    return np.concatenate([np.append(*m) for m in models] + [joint]).astype("f4")


def fit_quality(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> bytes:
    """Learns from ``labels`` (doc_id, quality 0 or 1) and from documents without a label.

    ``docs`` needs doc_id, text, lang and source. A fifth of the labelled documents is held back
    for calibration. Null ids and labels are left out, of several labels the lowest counts.
    Returns the model as bytes (about 2 MB).
    """
    known = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    place = lambda name: F.pmod(F.xxhash64(name), F.lit(1 << 30))
    share = lambda rows: int((1 << 30) * min(1.0, training_rows / max(1, rows)))
    told = known.where(place("doc_id") < share(known.count()))
    every = docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text", F.col("lang").cast("string"), F.col("source").cast("string"))
    # Bounded by training_rows, like the sample without labels.
    marked = every.join(F.broadcast(told.select("doc_id", F.col("quality").cast("int").alias("quality"))), "doc_id")
    fresh = every.where(place("doc_id") < share(docs.count())).join(known.select("doc_id"), "doc_id", "left_anti").withColumn("quality", F.lit(-1))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                both = _text_view(rows.column("text")), _page_view(rows)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("quality"), *(pa.array([s.tobytes() for s in v], pa.binary()) for v in both)],
                                                 names=["doc_id", "quality", "words", "page"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = sorted(r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        views = [linear.Rows([np.frombuffer(r[i], "i4") for r in found]) for i in (2, 3)]
        held = mix(np.array([r[0] for r in found], "i8").view("u8")) % np.uint64(5) == 0
        yield pa.RecordBatch.from_pydict({"model": [_co_train(views, np.array([r[1] for r in found]), held).tobytes()]})

    rows = marked.unionByName(fresh).mapInArrow(features, "doc_id long, quality int, words binary, page binary")
    fitted = rows.repartition(1).mapInArrow(train, "model binary").collect()
    return bytes(fitted[0].model) if fitted else np.zeros(2 * linear.SLOTS + 5, "f4").tobytes()


def score_quality(docs: DataFrame, model: bytes, score: str = "score") -> DataFrame:
    """Adds the probability that each whole document is good, replacing a column of that name.

    Null and empty texts are judged by their shape and page data like any other.
    """
    docs = docs.drop(score)
    schema = T.StructType([*docs.schema.fields, T.StructField(score, T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stored, size = np.frombuffer(shared.value, "f4").astype("f8"), linear.SLOTS + 1
        for batch in batches:
            for rows in slices(batch, "text"):
                views = _text_view(rows.column("text")), _page_view(rows)
                z = [linear.Rows(v).scores(stored[i * size : (i + 1) * size - 1], stored[(i + 1) * size - 1]) for i, v in enumerate(views)]
                joint = np.clip(np.column_stack(z), -15, 15) @ stored[-3:-1] + stored[-1]
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(linear.sigmoid(joint))], names=[*rows.schema.names, score])

    return docs.mapInArrow(run, schema)
