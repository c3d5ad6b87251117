"""Near-duplicate documents by an inverted join of MinHash signatures.

1. Each document becomes the set of its word shingles, and a signature of ``COORDINATES``
   minima. Documents with equal sets form one class from here on, so copies cost nothing.
2. A class is posted under its coordinate-value pairs. Two classes that are to agree on at
   least ``LEAST_EQUAL`` coordinates must share one of the ``COORDINATES - LEAST_EQUAL + 1``
   rarest pairs of either, so only that prefix is posted and the long lists are skipped.
3. Within a list the collisions of the whole signatures are counted. Classes above the
   match threshold are joined into families; a list returns a spanning forest, not its pairs.
4. Each family's texts meet once, and links are confirmed on the full shingle sets.

Lists and families larger than ``BLOCK`` are dealt out as pairs of blocks, so that no task
holds more than two blocks, whatever the size of a group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens.llm.graph import components
from branchlens.llm.words import mix, slices, words_of

COORDINATES = 32
#: A pair of similarity 0.8 agrees on fewer coordinates about three times in a million.
LEAST_EQUAL = 14
BLOCK = 1024

_FACTORS = np.random.default_rng(32).integers(1, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.StringArray, words_each: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    words = words_of(texts)
    hashes = words.hashes
    sets = []
    joined = hashes
    for _ in range(words_each - 1):
        joined = mix(joined[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[len(hashes) - len(joined) + 1 :]) if len(joined) > 1 else joined[:0]
    for a, b in zip(words.first.tolist(), words.first[1:].tolist()):
        if b - a >= words_each:
            sets.append(np.unique(joined[a : b - words_each + 1]))
        elif b > a:
            whole = hashes[a]
            for h in hashes[a + 1 : b]:
                whole = mix(np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + h)[0]
            sets.append(np.array([whole]))
        else:
            sets.append(np.empty(0, np.uint64))
    return sets


def _sketches(docs: DataFrame, words_each: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slices(batch, "text"):
                sets = shingle_sets(rows.column("text"), words_each)
                marks = [mix((s[None, :] * _FACTORS[:, None]).min(1)).tobytes() if len(s) else b"" for s in sets]
                yield pa.RecordBatch.from_arrays([
                    rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array(marks, pa.binary())], names=["doc_id", "n_shingles", "set_id", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n_shingles long, set_id binary, signature binary")


def dealt(rows: DataFrame, key: str, member: Column, block: int) -> DataFrame:
    """Adds ``deal`` and ``side``: members of a large group go to every pair of blocks that includes their own.

    Groups of one are left out. A pair of members meets in every case, and no deal holds more
    than about two blocks."""
    size = rows.groupBy(key).agg(F.count("*").alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / block).cast("int")
    own = F.pmod(member, blocks).cast("int")
    rows = rows.join(size, key).withColumn("blocks", blocks).withColumn("side", own)
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    rows = rows.withColumn("other", other)
    pair = F.least("side", "other") * F.col("blocks") + F.greatest("side", "other")
    return rows.withColumn("deal", pair).drop("size", "blocks", "other")


def _families(classes: DataFrame) -> DataFrame:
    """Edges between classes that agree on at least LEAST_EQUAL coordinates, as spanning forests."""
    values = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES - 1)), lambda i: F.xxhash64(F.substring("signature", i * 8 + 1, F.lit(8)), i))
    posted = classes.select("rep", F.explode(values).alias("pair"))
    common = posted.groupBy("pair").agg(F.count("*").alias("spread")).where("spread > 1")
    shared = posted.join(common, "pair")
    # Pairs that only one class has come first in every prefix and can't meet another.
    rank = F.row_number().over(Window.partitionBy("rep").orderBy("spread", "pair"))
    alone = COORDINATES - F.count("*").over(Window.partitionBy("rep"))
    prefix = shared.select("rep", "pair", rank.alias("rank"), alone.alias("alone")).where(F.col("rank") + F.col("alone") <= COORDINATES - LEAST_EQUAL + 1)
    lists = dealt(prefix.select("rep", "pair"), "pair", F.xxhash64("rep"), BLOCK).join(classes.select("rep", "signature"), "rep")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, ("pair", "deal")):
            rep, side = rows.column("rep").to_numpy(), rows.column("side").to_numpy()
            marks = np.frombuffer(b"".join(rows.column("signature").to_pylist()), "u8").reshape(-1, COORDINATES)
            key = _key(rows, ("pair", "deal"))
            ends = np.append(np.flatnonzero(key[1:] != key[:-1]) + 1, len(key))
            last = ends[np.searchsorted(ends, np.arange(len(key)), side="right")]
            label, step = np.unique(rep, return_inverse=True)[1], 1
            tree = np.arange(label.max() + 1)
            at = np.arange(len(key))
            while len(at := at[at + step < last[at]]):
                open_ = at[tree[label[at]] != tree[label[at + step]]]
                near = open_[(marks[open_] == marks[open_ + step]).sum(1) >= LEAST_EQUAL]
                for a, b in zip(tree[label[near]], tree[label[near + step]]):
                    a, b = tree[a], tree[b]
                    if a != b:
                        tree[tree == max(a, b)] = min(a, b)
                step += 1
            nodes = np.unique(rep)
            moved = tree != np.arange(len(tree))
            if moved.any():
                yield pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(nodes[tree[moved]])], names=["a", "b"])

    return lists.repartition("pair", "deal").sortWithinPartitions("pair", "deal").select("rep", "pair", "deal", "side", "signature").mapInArrow(run, "a long, b long")


def _key(rows: pa.Table | pa.RecordBatch, names: tuple[str, ...]) -> np.ndarray:
    out = np.zeros(rows.num_rows, np.uint64)
    for name in names:
        out = mix(out + rows.column(name).to_numpy().astype(np.uint64) + np.uint64(1))
    return out


def whole_keys(batches: Iterator[pa.RecordBatch], names: tuple[str, ...], rows_each: int = 20_000) -> Iterator[pa.Table]:
    """Joins sorted batches into tables of about ``rows_each`` rows that never split a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.num_rows for b in held) < rows_each:
            continue
        table = pa.Table.from_batches(held).combine_chunks()
        key = _key(table, names)
        cut = np.flatnonzero(key[1:] != key[:-1])
        if len(cut):
            yield table.slice(0, int(cut[-1]) + 1)
            held = table.slice(int(cut[-1]) + 1).to_batches()
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


def similar_pairs(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """Matrix of which sets have ``100 * intersection >= percent * union``, counted exactly."""
    size = np.array([len(s) for s in sets], "f8")
    flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, spread = np.unique(flat, return_inverse=True, return_counts=True)
    shared = spread > 1
    column, row = (np.cumsum(shared) - 1)[column][keep := shared[column]], row[keep]
    order = np.argsort(column, kind="stable")
    column, row, common = column[order], row[order], np.zeros((len(sets), len(sets)), "f4")
    width = 2048
    for start in range(0, int(shared.sum()), width):
        a, b = np.searchsorted(column, [start, start + width])
        part = np.zeros((len(sets), width), "f4")
        part[row[a:b], column[a:b] - start] = 1
        common += part @ part.T
    return 100 * common >= percent * (size[:, None] + size[None, :] - common)


def _confirmed(docs: DataFrame, families: DataFrame, words_each: int, percent: int) -> DataFrame:
    """Links within families, as spanning forests of the exact similarity graph."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_keys(batches, ("family", "deal"), 500):
            key, found = _key(rows, ("family", "deal")), []
            cuts = np.concatenate([[0], np.flatnonzero(key[1:] != key[:-1]) + 1, [len(key)]]).tolist()
            for a, b in zip(cuts, cuts[1:]):
                group = rows.slice(a, b - a).combine_chunks()
                reps = group.column("rep").to_numpy()
                order = np.argsort(reps)
                sets = []
                for part in group.select(["text"]).to_batches():
                    for piece in slices(part, "text"):
                        sets += shingle_sets(piece.column("text"), words_each)
                near, reps = similar_pairs([sets[i] for i in order], percent), reps[order]
                left = np.ones(len(reps), bool)
                for root in range(len(reps)):
                    if left[root]:
                        reached = edge = np.arange(len(reps)) == root
                        while edge.any():
                            edge = near[edge].any(0) & ~reached
                            reached = reached | edge
                        left &= ~reached
                        found += [(int(x), int(reps[root])) for x in reps[reached] if x != reps[root]]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], names=["a", "b"])

    texts = docs.select(F.col("doc_id").cast("long").alias("rep"), "text")
    members = texts.join(dealt(families, "family", F.xxhash64("rep"), BLOCK), "rep").repartition("family", "deal").sortWithinPartitions("family", "deal")
    return members.select("rep", "family", "deal", "text").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, words_each: int = 5, percent: int = 80) -> DataFrame:
    """Groups documents whose word-shingle sets have a Jaccard similarity of ``percent`` or more.

    ``docs`` needs ``doc_id`` (integer) and ``text``. Returns for each row doc_id, n_shingles
    (the size of its set), component_id (the smallest doc_id that links reach from it, itself
    included) and kept (whether that is its own). A text with fewer words than a shingle is
    one shingle as a whole; null, empty and blank texts have no shingle and no links. Rows
    that repeat a doc_id stay and share its group; rows without a doc_id are left out.
    """
    sketches = _sketches(docs.where("doc_id is not null"), words_each).checkpoint()
    classes = (sketches.where("n_shingles > 0").groupBy("set_id")
               .agg(F.min("doc_id").alias("rep"), F.first("signature").alias("signature")).checkpoint())
    families = components(_families(classes)).select(F.col("node").alias("rep"), F.col("root").alias("family"))
    links = components(_confirmed(docs, families, words_each, percent))
    named = classes.join(links.withColumnRenamed("node", "rep"), "rep", "left").select("set_id", F.coalesce("root", "rep").alias("component_id"))
    own: Column = F.coalesce("component_id", "doc_id")
    return (sketches.join(named, "set_id", "left")
            .select("doc_id", "n_shingles", own.alias("component_id"), (own == F.col("doc_id")).alias("kept")))
