"""Token ids in Arrow files of equal-length sequences.

Each file holds the ids of a run of documents, packed without gaps into sequences of one
length. A sequence is a row of three columns:

* ``ids``: its token ids, a fixed-size list,
* ``mask``: true for a token, false for padding, a fixed-size list of the same length,
* ``ends``: the documents that end in it, each with the position after its last token.

Only the last sequence of a file is padded. Fixed-size lists lie in one flat buffer, so a
reader that maps the file into memory gets any sequence or mask without copying, see
``open_sequences``.
"""

from __future__ import annotations

import os
import uuid
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Words whose ids a worker remembers; beyond this it starts afresh.
REMEMBERED = 700_000
#: Texts are encoded, and sequences written, in steps of about so many bytes.
_STEP = 4 << 20


class WordEncoder:
    """Whole-text ids of a tokenizer whose pre-tokeniser drops white space.

    Such a tokenizer treats what stands between two spaces alike wherever it occurs, so
    the library is asked once for each distinct word and its answer is remembered.
    """

    def __init__(self, tokenizer_json: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # a task has one core
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.dtype = np.dtype("<u2" if self._tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self._known: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as little-endian integers of ``dtype``."""
        words = [t.replace("\n", " ").split(" ") for t in texts]
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = list(set(chain.from_iterable(words)).difference(self._known))
        kind = "H" if self.dtype.itemsize == 2 else "I"
        for word, found in zip(new, self._tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            self._known[word] = array(kind, found.ids).tobytes()
        known = self._known.__getitem__
        return [b"".join(map(known, w)) for w in words]


@lru_cache(2)
def _encoder(tokenizer_json: str) -> WordEncoder:
    return WordEncoder(tokenizer_json)


def _schema(length: int, dtype: np.dtype) -> pa.Schema:
    return pa.schema([
        ("ids", pa.list_(pa.from_numpy_dtype(dtype), length)),
        ("mask", pa.list_(pa.bool_(), length)),
        ("ends", pa.list_(pa.struct([("doc_id", pa.int64()), ("end", pa.int32())]))),
    ])


def _sequences(ids: np.ndarray, ends: list[tuple[int, int]], length: int) -> pa.RecordBatch:
    """Packs ids and document ends, given as (doc_id, tokens up to there), into rows."""
    rows = -(-len(ids) // length)
    flat, mask = np.zeros(rows * length, ids.dtype), np.zeros(rows * length, bool)
    flat[: len(ids)], mask[: len(ids)] = ids, True
    at = np.array([end for _, end in ends], np.int64)
    row = (at - 1) // length
    offsets = np.searchsorted(row, np.arange(rows + 1)).astype("i4")
    struct = pa.StructArray.from_arrays(
        [pa.array([d for d, _ in ends], pa.int64()), pa.array(at - row * length, pa.int32())], names=["doc_id", "end"])
    return pa.RecordBatch.from_arrays(
        [pa.FixedSizeListArray.from_arrays(pa.array(flat), length), pa.FixedSizeListArray.from_arrays(pa.array(mask), length),
         pa.ListArray.from_arrays(pa.array(offsets), struct)], schema=_schema(length, ids.dtype))


def write_sequences(docs: DataFrame, tokenizer_json: str, folder: str, length: int = 2048, end_id: int = 1) -> DataFrame:
    """Encodes every whole text and writes the ids, in ascending doc_id order, below ``folder``.

    ``docs`` needs ``doc_id`` (integer) and ``text``; a null text counts as empty, and each
    document gets ``end_id`` after its tokens. Repeated ids stay, ordered by a hash of their text. Rows
    without a doc_id come first. Returns one row for each file: its place in the order,
    its path, and its documents and tokens; no rows for an empty table.

    ``folder`` must be storage that all executors reach (a local mount, HDFS or an object
    store). A task writes under a name of its own attempt, and only files of successful
    attempts are returned, so lost or repeated tasks leave no trace in the result.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(tokenizer_json)
    run = f"{folder.rstrip('/')}/tokens-{uuid.uuid4().hex}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, n_docs, n_tokens = _encoder(shared.value), TaskContext.get().partitionId(), 0, 0
        store, path = _store(f"{run}/{part:06d}-{uuid.uuid4().hex[:8]}.arrow")
        end, left, ends, sink = np.array([end_id], encoder.dtype).tobytes(), b"", [], None
        size = encoder.dtype.itemsize

        for batch in batches:
            texts, doc_ids = batch.column("text"), batch.column("doc_id").to_pylist()
            share = max(1, batch.num_rows * _STEP // max(_STEP, texts.nbytes))
            for at in range(0, batch.num_rows, share):
                if sink is None:
                    store.create_dir(path.rpartition("/")[0], recursive=True)
                    stream = store.open_output_stream(path)
                    sink = pa.ipc.new_file(stream, _schema(length, encoder.dtype))
                found, held = [left], len(left) // size
                for doc_id, ids in zip(doc_ids[at:], encoder.encode([t or "" for t in texts.slice(at, share).to_pylist()])):
                    found += [ids, end]
                    held += len(ids) // size + 1
                    n_tokens += len(ids) // size + 1
                    n_docs += 1
                    ends.append((doc_id, held))
                flat = np.frombuffer(b"".join(found), encoder.dtype)
                full = held // length * length
                if full:
                    sink.write_batch(_sequences(flat[:full], [e for e in ends if e[1] <= full], length))
                left = flat[full:].tobytes()
                ends = [(d, e - full) for d, e in ends if e > full]
        if sink is not None:
            if left:
                sink.write_batch(_sequences(np.frombuffer(left, encoder.dtype), ends, length))
            sink.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [f"{run}/{path.rpartition('/')[2]}"], "n_docs": [n_docs], "n_tokens": [n_tokens]})

    # The hash splits a much repeated id, and keeps whole texts out of the sample that sets the ranges.
    order = [F.col("doc_id"), F.xxhash64("text")]
    ordered = docs.select("doc_id", "text").repartitionByRange(*order).sortWithinPartitions(*order)
    files = ordered.mapInArrow(write, "part long, path string, n_docs long, n_tokens long")
    return files.checkpoint()


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":" in path.partition("/")[0] else (fs.LocalFileSystem(), path)


def open_sequences(path: str) -> pa.RecordBatchFileReader:
    """A file's record batches: mapped into memory where it is local, so that nothing is copied."""
    store, inner = _store(path)
    return pa.ipc.open_file(pa.memory_map(inner) if isinstance(store, fs.LocalFileSystem) else store.open_input_file(inner))


def read_documents(spark: SparkSession, files: DataFrame) -> DataFrame:
    """Reads the documents back from the files that ``write_sequences`` returned.

    Per document: doc_id, ``start`` (the ids of all documents before it), and its ``ids`` as
    little-endian unsigned 32-bit integers in one binary value.
    """
    listed, start, starts = sorted(files.collect()), 0, []  # a row for each file
    for f in listed:
        starts.append((f.path, start))
        start += f.n_tokens

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(*(c.to_pylist() for c in batch.columns)):
                reader, left = open_sequences(path), np.empty(0, "<u4")
                for i in range(reader.num_record_batches):
                    rows = reader.get_batch(i)
                    ids, mask, ends = rows.column("ids"), rows.column("mask"), rows.column("ends")
                    length = ids.type.list_size
                    flat = np.asarray(ids.flatten())[mask.flatten().to_numpy(zero_copy_only=False)].astype("<u4")
                    flat = np.concatenate([left, flat])
                    row = np.repeat(np.arange(len(ends)), np.diff(np.asarray(ends.offsets)))
                    stops = len(left) + row * length + np.asarray(ends.flatten().field("end"))
                    cut = np.concatenate([[0], stops]).astype("i8")
                    used = flat[: cut[-1]].tobytes()
                    values = pa.array([used[4 * a : 4 * b] for a, b in zip(cut, cut[1:])], pa.binary())
                    yield pa.RecordBatch.from_arrays([ends.flatten().field("doc_id"), pa.array(start + cut[:-1]), values], names=["doc_id", "start", "ids"])
                    left, start = flat[cut[-1] :], start + int(cut[-1])

    paths = spark.createDataFrame(starts, "path string, start long")
    return paths.repartition(max(1, len(starts))).mapInArrow(read, "doc_id long, start long, ids binary")
