"""The language of each text, told by a small convolutional network over its bytes.

Texts are cut into windows of fixed length. Filters of several widths slide over a window's
bytes, the strongest answer of each filter in the window is kept, and a softmax layer turns
these into a probability for each language. The network is fitted with numpy on a bounded
sample of labelled texts; every window of every text is then scored, in batches.

A filter's answer is a sum of one weight for each byte it covers, so it is read from tables:
one weight for each byte while fitting, one for each pair of bytes while scoring.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.llm.words import lowered, slices

#: The language of texts that are null or have no letter.
UNKNOWN = "und"
#: Bytes in a window, the widths of the filters and the number of filters of each width.
WINDOW = 192
WIDTHS = (2, 3, 4)
FILTERS = 16
#: The network is fitted on at most about so many texts, dealt evenly to the languages, and so many windows of each.
TRAINING_TEXTS = 8_000
WINDOWS_EACH = 4
#: Windows that are worked on at a time.
_AT_ONCE = 512


def _cut(texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of some texts, and for each window its text, first byte and end."""
    offsets = np.frombuffer(texts.buffers()[1], "i4", len(texts) + 1, 4 * texts.offset).astype("i8")
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    length = np.diff(offsets)
    if texts.null_count:
        length = np.where(np.asarray(texts.is_valid()), length, 0)
    count = -(-length // WINDOW)
    text = np.repeat(np.arange(len(length)), count)
    begin = offsets[text] + WINDOW * (np.arange(len(text)) - np.repeat(np.cumsum(count) - count, count))
    return data, text, begin, np.minimum(begin + WINDOW, (offsets[:-1] + length)[text])


def _windows(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A row of bytes for each window, A-Z read as a-z, filled up with zeros."""
    at = begin[:, None] + np.arange(WINDOW)
    return np.where(at < end[:, None], lowered(data[np.minimum(at, len(data) - 1)]), 0).astype(np.uint8)


class Network:
    """Filter tables ``filters[width][place]`` of shape (256, FILTERS), and the layer above them."""

    def __init__(self, languages: list[str], filters: dict[int, np.ndarray], weights: np.ndarray, bias: np.ndarray):
        self.languages, self.filters, self.weights, self.bias = languages, filters, weights, bias
        self._pairs: dict[int, list[np.ndarray]] = {}

    def to_bytes(self) -> bytes:
        held = io.BytesIO()
        np.savez(held, languages=np.array(self.languages, "U"), weights=self.weights, bias=self.bias, **{f"w{w}": t for w, t in self.filters.items()})
        return held.getvalue()

    @classmethod
    def from_bytes(cls, model: bytes) -> "Network":
        held = np.load(io.BytesIO(model))
        filters = {int(name[1:]): held[name] for name in held.files if name[1:].isdigit()}
        return cls(held["languages"].tolist(), filters, held["weights"], held["bias"])

    def _pooled(self, pairs: np.ndarray, bytes_: np.ndarray) -> np.ndarray:
        """Each filter's strongest answer in each window."""
        if not self._pairs:
            for width, table in self.filters.items():
                both = [(table[i][:, None] + table[i + 1][None]).reshape(65536, -1) for i in range(0, width - 1, 2)]
                self._pairs[width] = both + ([table[-1]] if width % 2 else [])
        best = []
        for width, tables in self._pairs.items():
            places = WINDOW - width + 1
            answer = np.take(tables[0], pairs[:, :places], axis=0)
            for i, table in enumerate(tables[1:], 1):
                source = pairs if len(table) > 256 else bytes_
                answer += np.take(table, source[:, 2 * i : 2 * i + places], axis=0)
            best.append(answer.max(axis=1))
        return np.concatenate(best, axis=1)

    def chances(self, windows: np.ndarray) -> np.ndarray:
        """The probability of each language for each window."""
        pairs = windows[:, :-1].astype("i4") * 256 + windows[:, 1:]
        return _softmax(np.maximum(self._pooled(pairs, windows), 0) @ self.weights + self.bias)


def _softmax(z: np.ndarray) -> np.ndarray:
    grown = np.exp(z - z.max(axis=1, keepdims=True))
    return grown / grown.sum(axis=1, keepdims=True)


def fit_network(windows: np.ndarray, label: np.ndarray, languages: list[str], epochs: int = 12, batch: int = 64, pace: float = 4e-3) -> Network:
    """Fits the network by Adam on rows of bytes and the number of each one's language."""
    chance = np.random.default_rng(11)
    tables = {w: chance.normal(0, 0.3, (w, 256, FILTERS)).astype("f4") for w in WIDTHS}
    above = [chance.normal(0, 0.1, (FILTERS * len(WIDTHS), len(languages))).astype("f4"), np.zeros(len(languages), "f4")]
    held = [*tables.values(), *above]
    mean, spread, step = [np.zeros_like(p) for p in held], [np.zeros_like(p) for p in held], 0
    # Languages with few windows count as much as the others.
    worth = len(label) / (len(languages) * np.maximum(1, np.bincount(label, minlength=len(languages))))
    for epoch in range(epochs):
        order = chance.permutation(len(label))
        for at in range(0, len(order), batch):
            rows = order[at : at + batch]
            x, y, n = windows[rows].astype("i8"), label[rows], len(rows)
            pooled, where = [], []
            for width, table in tables.items():
                places = WINDOW - width + 1
                answer = sum(np.take(table[i], x[:, i : i + places], axis=0) for i in range(width))
                where.append(answer.argmax(axis=1))
                pooled.append(np.take_along_axis(answer, where[-1][:, None], axis=1)[:, 0])
            hidden = np.maximum(np.concatenate(pooled, axis=1), 0)
            error = _softmax(hidden @ above[0] + above[1])
            error[np.arange(n), y] -= 1
            error *= worth[y, None] / n
            back, slopes = (error @ above[0].T) * (hidden > 0), []
            for j, (width, best) in enumerate(zip(WIDTHS, where)):
                push, slot = back[:, j * FILTERS : (j + 1) * FILTERS].ravel(), np.tile(np.arange(FILTERS), n)
                slopes.append(np.stack([
                    np.bincount(np.take_along_axis(x, best + i, axis=1).ravel() * FILTERS + slot, push, 256 * FILTERS).reshape(256, FILTERS)
                    for i in range(width)]))
            slopes += [hidden.T @ error, error.sum(axis=0)]
            step += 1
            for p, g, m, v in zip(held, slopes, mean, spread):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                p -= pace * (1 - epoch / epochs) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Network(languages, tables, *above)


def fit_languages(docs: DataFrame, training_texts: int = TRAINING_TEXTS) -> bytes | None:
    """Fits the network on texts of ``docs`` whose ``lang`` is not null; None if there are none.

    At most about ``training_texts`` different texts are used, as many of each language as of
    the others where it has them, and ``WINDOWS_EACH`` windows spread over each.
    """
    known = docs.where("lang is not null and text <> ''").select("lang", "text", F.xxhash64("text").alias("key"))
    found = known.groupBy("lang").agg(F.approx_count_distinct("key").alias("n")).collect()  # a row for each language
    if not found:
        return None
    share = docs.sparkSession.createDataFrame([(r.lang, min(1.0, training_texts / len(found) / max(1, r.n))) for r in found], "lang string, share double")
    chosen = known.join(F.broadcast(share), "lang").where(F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < F.col("share") * (1 << 30))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                data, text, begin, end = _cut(rows.column("text"))
                first, count = np.searchsorted(text, np.arange(rows.num_rows)), np.bincount(text, minlength=rows.num_rows)
                spread = np.arange(WINDOWS_EACH) * count[:, None] // WINDOWS_EACH + first[:, None]
                used = np.unique(spread[count > 0])
                yield pa.RecordBatch.from_arrays(
                    [rows.column("lang").take(pa.array(text[used])), rows.column("key").take(pa.array(text[used])),
                     pa.array([w.tobytes() for w in _windows(data, begin[used], end[used])], pa.binary())], names=["lang", "key", "bytes"])

    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = sorted({r for b in batches for r in zip(*(c.to_pylist() for c in b.columns))})
        languages = sorted({lang for lang, _, _ in rows})
        label = np.array([languages.index(lang) for lang, _, _ in rows])
        windows = np.frombuffer(b"".join(w for _, _, w in rows), np.uint8).reshape(-1, WINDOW)
        yield pa.RecordBatch.from_pydict({"model": [fit_network(windows, label, languages).to_bytes()]})

    # Copies of a text fall together, however many there are.
    windows = chosen.select("lang", "key", "text").mapInArrow(cut, "lang string, key long, bytes binary").distinct()
    return bytes(windows.repartition(1).mapInArrow(train, "model binary").collect()[0].model)


def tell_languages(docs: DataFrame, model: bytes | None) -> DataFrame:
    """Adds ``lang_pred`` and ``score`` to ``docs``, replacing columns of these names.

    Only the text is read, and all of it. The probabilities of a text's windows are averaged,
    each counting by its letters. ``score`` is that of the language found. Texts that are null
    or hold no letter are ``UNKNOWN`` with score 0; so are all without a model.
    """
    docs = docs.drop("lang_pred", "score")
    lettered = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    if model is None:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    schema = T.StructType([*docs.schema.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType())])
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network = Network.from_bytes(shared.value)
        names = pa.array(network.languages)
        for batch in batches:
            for rows in slices(batch, "text"):
                data, text, begin, end = _cut(rows.column("text"))
                total = np.zeros((rows.num_rows, len(names)))
                for at in range(0, len(text), _AT_ONCE):
                    part = slice(at, at + _AT_ONCE)
                    windows = _windows(data, begin[part], end[part])
                    letters = (windows > 0x60).sum(axis=1)
                    np.add.at(total, text[part], network.chances(windows) * letters[:, None])
                best, weight = total.argmax(axis=1), total.sum(axis=1)
                score = total[np.arange(len(best)), best] / np.maximum(weight, 1e-9)
                yield pa.RecordBatch.from_arrays([*rows.columns, names.take(pa.array(best)), pa.array(np.minimum(score, 1.0))],
                                                 names=[*rows.schema.names, "lang_pred", "score"])

    told = docs.mapInArrow(run, schema)
    return told.withColumns({"lang_pred": F.when(lettered, F.col("lang_pred")).otherwise(UNKNOWN), "score": F.when(lettered, F.col("score")).otherwise(0.0)})
