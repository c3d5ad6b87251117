"""Repeated passages by sparse suffix arrays.

Suffixes start at minimisers: of every ``SPAN`` neighbouring grams of ``GRAM`` words, the one
with the smallest hash. Where a passage of ``PASSAGE`` words occurs twice, both places pick
the same minimiser inside it, so one suffix in about eighteen is enough to find all repeats.

Suffixes whose first gram occurs once are dropped after a count. Those with the same words on
both sides are then counted as one kind, so that copies and endless repetition cost little.
The kinds meet by their gram, are sorted by the words that follow and compared with their
neighbours; then they are extended word by word to the left, sorted anew and compared again.
Bit masks say which of the windows around a kind occur elsewhere, and earlier. Groups larger
than ``BLOCK`` are dealt out as pairs of blocks, whose masks add up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from branchlens.llm.near_dedup import dealt, whole_keys
from branchlens.llm.words import Words, mix, slices, words_of

PASSAGE = 50
GRAM = 16
SPAN = PASSAGE - GRAM + 1
BLOCK = 8192

_TURN = np.uint64(0x9E3779B97F4A7C15)


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words, by doubling."""
    out, have, whole, done = hashes, 1, None, 0
    while True:
        if size & have:
            whole = out if whole is None else mix(whole[: len(out) - done] * _TURN + out[done:][: len(whole)]) if len(out) > done else whole[:0]
            done += have
        if done == size:
            return whole[: max(0, len(hashes) - size + 1)]
        out = mix(out[:-have] * _TURN + out[have:] + np.uint64(have)) if len(out) > have else out[:0]
        have *= 2


def _minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Places (among all words) and gram hashes of the suffixes to keep; none for short texts."""
    grams = _runs(words.hashes, GRAM)
    if len(grams) < SPAN:
        return np.empty(0, np.int64), grams[:0]
    windows = np.lib.stride_tricks.sliding_window_view(grams, SPAN)
    start = np.arange(len(windows))
    rows = words.rows()
    inside = rows[start] == rows[start + PASSAGE - 1]
    start = start[inside]
    picked = np.unique(start + np.concatenate([w.argmin(1) for w in np.array_split(windows[inside], len(start) // 65536 + 1)])) if len(start) else start
    return picked, grams[picked]


def _around(words: Words, row: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Hashes of the windows around each place: window s starts s words before it; 0 where the text has none."""
    windows = np.append(_runs(words.hashes, PASSAGE), np.zeros(PASSAGE, np.uint64))
    begin = at[:, None] - np.arange(SPAN)
    fits = (begin >= words.first[row][:, None]) & (begin + PASSAGE <= words.first[row + 1][:, None])
    return np.where(fits, windows[np.clip(begin, 0, len(windows) - 1)], np.uint64(0))


def _suffixes(docs: DataFrame) -> DataFrame:
    """The kept suffixes with their first gram, a hash of the words around, and a bit for each window they have."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words = words_of(rows.column("text"))
                at, grams = _minimisers(words)
                row = np.searchsorted(words.first, at, side="right") - 1
                around, kind, whole = _around(words, row, at), np.zeros(len(at), np.uint64), np.zeros(len(at), np.int64)
                for s in range(SPAN):
                    kind = mix(kind * _TURN + around[:, s])
                    whole |= (around[:, s] != 0).astype(np.int64) << s
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array((at - words.first[row]).astype("i4")), pa.array(grams.view("i8")),
                     pa.array(kind.view("i8")), pa.array(whole)], names=["doc_id", "place", "gram", "kind", "whole"])

    return docs.mapInArrow(run, "doc_id long, place int, gram long, kind long, whole long")


def _with_context(docs: DataFrame) -> DataFrame:
    """The window hashes of the places listed in ``found``."""
    names = "gram", "deal", "kind"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                words, found = words_of(rows.column("text")), rows.column("found")
                row = np.repeat(np.arange(rows.num_rows), np.diff(np.asarray(found.offsets)))
                place = np.asarray(found.flatten().field("place")).astype("i8")
                around = _around(words, row, words.first[row] + place)
                context = pa.array([a.tobytes() for a in around], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id").take(pa.array(row)), pa.array(place.astype("i4")), *(found.flatten().field(n) for n in names), context],
                    names=["doc_id", "place", *names, "context"])

    return docs.mapInArrow(run, "doc_id long, place int, gram long, deal int, kind long, context binary")


def _compared(suffixes: DataFrame) -> DataFrame:
    """Bit s of ``again``: window s occurs in another kind too; of ``later``: in one that begins earlier."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, ("gram", "deal")):
            kind, deal = rows.column("kind").to_numpy(), rows.column("deal").to_numpy().astype(np.uint64)
            order = np.lexsort((rows.column("place").to_numpy(), rows.column("doc_id").to_numpy()))
            around = np.frombuffer(b"".join(rows.column("context").to_pylist()), "u8").reshape(-1, SPAN)
            again, later = np.zeros(len(kind), np.int64), np.zeros(len(kind), np.int64)
            for s in range(SPAN):
                # The array of the suffixes extended by s words: equal ones are neighbours, in order of place.
                key = np.where(around[:, s] == 0, np.uint64(0), mix(around[:, s] + deal))[order]
                array = order[np.argsort(key, kind="stable")]
                left, right = array[:-1], array[1:]
                same = (around[left, s] == around[right, s]) & (deal[left] == deal[right]) & (around[left, s] != 0)
                bit = np.int64(1 << s)
                again[left[same]] |= bit
                again[right[same]] |= bit
                later[right[same]] |= bit
            hit = again != 0
            if hit.any():
                yield pa.RecordBatch.from_arrays([pa.array(x[hit]) for x in (kind, again, later)], names=["kind", "again", "later"])

    columns = "gram", "deal", "kind", "doc_id", "place", "context"
    grouped = suffixes.repartition("gram", "deal").sortWithinPartitions("gram", "deal").select(*columns)
    found = grouped.mapInArrow(run, "kind long, again long, later long")
    return found.groupBy("kind").agg(F.bit_or("again").alias("again"), F.bit_or("later").alias("later"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Finds every run of 50 or more words that occurs more than once in ``docs`` (doc_id, text).

    Words are separated by ASCII white space, and A-Z equals a-z. Returns a row for each
    document with such runs: doc_id, ``spans`` (all repeated runs) and ``later`` (the parts that
    occurred before, in order of doc_id and place), both arrays of word ranges (start, end).
    Every repeated run has one first place, which is in no ``later``. Texts of fewer than 50
    words, null texts and rows without a doc_id have none. Rows that share a doc_id are taken
    as one place: they are no repeats of each other.
    """
    docs = docs.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    suffixes = _suffixes(docs)
    common = suffixes.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram")
    suffixes = suffixes.join(common, "gram").select("doc_id", "place", "gram", "kind", "whole").checkpoint()
    place = F.struct("doc_id", "place")
    kinds = suffixes.groupBy("kind", "gram", "whole").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    # Only the first place of each kind is compared, and only if its gram has other kinds.
    met = dealt(kinds.select("kind", "gram", "first.*"), "gram", F.col("kind"), BLOCK)
    by_doc = met.groupBy("doc_id").agg(F.collect_list(F.struct("place", "gram", F.col("deal").cast("int").alias("deal"), "kind")).alias("found"))
    masks = _compared(_with_context(docs.join(by_doc, "doc_id").select("doc_id", "text", "found")))
    told = kinds.select("kind", "first", (F.col("first") != F.col("last")).alias("many")).join(masks, "kind", "left").where("many or again is not null")
    # All windows of a kind with several places are repeated, and from its second place on they have occurred before.
    none = F.lit(0).cast("long")
    joined = suffixes.join(told, "kind").select(
        "doc_id", "place", F.when(F.col("many"), F.col("whole")).otherwise(F.coalesce("again", none)).alias("again"),
        F.when(place == F.col("first"), F.coalesce("later", none)).otherwise(F.col("whole")).alias("later"))
    return _spans(joined.groupBy("doc_id").agg(F.collect_list(F.struct("place", "again", "later")).alias("masks")))


def _spans(masked: DataFrame) -> DataFrame:
    kind = "array<struct<start:int,end:int>>"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            out: dict[str, list] = {"again": [], "later": []}
            for masks in batch.column("masks"):
                place = np.asarray(masks.values.field("place")).astype("i8")
                for name, spans in out.items():
                    bits = np.asarray(masks.values.field(name))
                    row, s = np.nonzero(bits[:, None] >> np.arange(SPAN) & 1)
                    begin = np.unique(place[row] - s)
                    if not len(begin):
                        spans.append([])
                        continue
                    gap = np.flatnonzero(begin[1:] > begin[:-1] + PASSAGE)
                    spans.append([{"start": int(a), "end": int(b) + PASSAGE} for a, b in
                                  zip(begin[np.append(0, gap + 1)], begin[np.append(gap, len(begin) - 1)])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(x, names) for x in out.values())], names=["doc_id", "spans", "later"])

    return masked.mapInArrow(run, f"doc_id long, spans {kind}, later {kind}")


def remove_repeats(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Cuts the ``later`` ranges of ``spans`` out of each text; all rows and columns stay.

    The text on both sides of a cut is left as it was. A text that only repeats earlier ones
    becomes empty, and null texts stay null.
    """
    cuts = spans.where(F.size("later") > 0).select(F.col("doc_id").alias("_cut_id"), F.col("later").alias("_cuts"))
    joined = docs.join(cuts, F.col("doc_id") == F.col("_cut_id"), "left").drop("_cut_id")
    schema = T.StructType(docs.schema.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                texts = rows.column("text")
                hit = np.flatnonzero(rows.column("_cuts").is_valid().to_numpy(zero_copy_only=False))
                changed = {}
                for i in hit.tolist():
                    words, at, parts = words_of(texts.slice(i, 1)), 0, []
                    for cut in rows.column("_cuts")[i].as_py():
                        if cut["start"] < len(words.begin):
                            parts.append(words.data[at : words.begin[cut["start"]]].tobytes())
                            at = words.end[min(cut["end"], len(words.end)) - 1]
                    changed[i] = b"".join([*parts, words.data[at:].tobytes()]).decode()
                if changed:
                    texts = pa.array([changed.get(i, t) for i, t in enumerate(texts.to_pylist())], pa.string())
                columns = [texts if n == "text" else rows.column(n) for n in schema.names]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return joined.mapInArrow(run, schema)
