"""Byte-level BPE by longest match, checked against the merge list.

A word is read from its start: take the longest token that fits, and step back when no token
fits any more. Two tokens may be neighbours only if applying the merges in order would leave
them so. ``_is_open`` decides that from the merge list alone: it follows both tokens back
through the merges that made them and looks for an earlier merge across their boundary.
Each prefix of a word has exactly one tokenisation of that kind, so the result is the one
that the merges give. It can be seen as the walk through a deterministic automaton whose
states are tokens, but no states or transition table are built; what is kept is as small as
the merge list. Decoding joins the tokens' bytes.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: The pre-tokeniser's split pattern of byte-level BPE vocabularies, white space spelled out.
_SPLIT = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)
#: No pre-token reaches across a space that follows a visible character.
_GAP = re.compile(r"(?<=\S) ")
#: Chunks whose ids a worker remembers; beyond this it starts afresh.
REMEMBERED = 700_000


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class MergeAutomaton:
    """The tokens and merges of one tokenizer file, and which tokens can be neighbours."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters, vocab = _byte_letters(), spec["model"]["vocab"]
        spelled = {token: bytes(letters[c] for c in token) for token in vocab if all(c in letters for c in token)}
        self.arcs = {label: vocab[token] for token, label in spelled.items()}
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels = {i: label for label, i in self.arcs.items()} | {i: s.encode() for s, i in self.specials.items()}
        self.reach: dict[bytes, int] = {}  # the longest label by its first two bytes
        for label in self.arcs:
            self.reach[label[:2]] = max(len(label), self.reach.get(label[:2], 1))
        size = max(self.labels) + 1
        self.born, self.head, self.tail = [-1] * size, [-1] * size, [-1] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(spec["model"]["merges"]):
            left, right = pair if isinstance(pair, list) else pair.split(" ")
            self._add_merge(rank, vocab[left], vocab[right], vocab[left + right])
        self._is_open = lru_cache(1 << 17)(self._is_open)
        self._special = re.compile("(" + "|".join(map(re.escape, sorted(self.specials, key=len, reverse=True))) + ")") if self.specials else None
        self._first: dict[str, bytes] = {}
        self._later: dict[str, bytes] = {}

    def _add_merge(self, rank: int, left: int, right: int, token: int) -> None:
        self.merged[left, right] = rank
        self.born[token], self.head[token], self.tail[token] = rank, left, right

    def _is_open(self, state: int, arc: int) -> bool:
        """Whether token ``state`` can be followed by token ``arc``.

        Goes back in time across the boundary of the two: at each moment the tokens that
        touched there must not have been merged before either became part of a larger one.
        """
        until = len(self.born)
        while True:
            if self.merged.get((state, arc), until) < until:
                return False
            if self.born[state] < 0 and self.born[arc] < 0:
                return True
            if self.born[state] > self.born[arc]:
                until, state = self.born[state], self.tail[state]
            else:  # a merge takes the leftmost pair first, so it can also rule out the token it is made of
                until, arc = self.born[arc] + 1, self.head[arc]

    def encode_word(self, word: bytes) -> list[int]:
        """The only path whose labels spell the word.

        ``starts`` holds where each token of the path begins. A position that no path
        can leave is dead for good, because only one path leads to each position.
        """
        arc, is_open, size, reach = self.arcs.get, self._is_open, len(word), self.reach
        path: list[int] = []
        starts, dead = [0], set()
        at, state, end = 0, None, min(size, reach.get(word[:2], 1))
        while at < size:
            for end in range(end, at, -1):
                token = arc(word[at:end])
                if token is not None and (state is None or is_open(state, token)) and end not in dead:
                    path.append(token)
                    starts.append(end)
                    at, state = end, token
                    end = min(size, at + reach.get(word[at : at + 2], 1))
                    break
            else:
                if not path:
                    raise ValueError("the vocabulary lacks a byte of this word")
                dead.add(at)
                end = starts.pop() - 1
                path.pop()
                at, state = starts[-1], path[-1] if path else None
        return path

    def _chunk(self, chunk: str) -> bytes:
        return array("i", [i for word in _SPLIT.findall(chunk) for i in self.encode_word(word.encode())]).tobytes()

    def _plain(self, text: str) -> bytes:
        if len(self._later) > REMEMBERED:
            self._later.clear()
        if len(self._first) > REMEMBERED:
            self._first.clear()
        first, *later = _GAP.split(text)
        if first not in self._first:
            self._first[first] = self._chunk(first)
        known, out = self._later, [self._first[first]]
        for chunk in later:
            ids = known.get(chunk)
            if ids is None:
                ids = known[chunk] = self._chunk(" " + chunk)
            out.append(ids)
        return b"".join(out)

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text; the strings of special tokens become their ids."""
        if self._special is None or not self._special.search(text):
            return np.frombuffer(self._plain(text), "i4")
        parts = self._special.split(text)
        return np.concatenate([np.array([self.specials[p]], "i4") if i % 2 else np.frombuffer(self._plain(p), "i4") for i, p in enumerate(parts)])

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.labels.__getitem__, ids.tolist())).decode("utf-8", errors="replace")


@lru_cache(2)
def _automaton(tokenizer_json: str) -> MergeAutomaton:
    return MergeAutomaton(tokenizer_json)


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file, which travels with the tasks (about 1.5 MB)."""
    with open(path, encoding="utf-8") as file:
        return file.read()


#: Texts or ids of a batch are handled in steps of about so many bytes, which bounds a worker's memory.
_STEP = 4 << 20


def _steps(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """Slices of a batch whose column holds about _STEP bytes each; one long row may exceed it."""
    at = batch.schema.get_field_index(column)
    share = max(1, batch.num_rows * _STEP // max(_STEP, batch.column(at).nbytes))
    for start in range(0, batch.num_rows, share):
        yield batch.slice(start, share)


def encode(docs: DataFrame, tokenizer_json: str, text: str = "text", ids: str = "ids") -> DataFrame:
    """Adds the token ids of each whole text as an array column, replacing one of that name.

    A null text is read as empty; an empty text has an empty array. Repeated rows stay.
    """
    docs = docs.drop(ids) if ids != text else docs
    schema = T.StructType([*docs.schema.fields, T.StructField(ids, T.ArrayType(T.IntegerType()))])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            for rows in _steps(batch, text):
                found = [automaton.encode(t or "") for t in rows.column(text).to_pylist()]
                ends = np.cumsum([0, *map(len, found)]).astype("i4")
                flat = np.concatenate([np.empty(0, "i4"), *found])
                column = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat, pa.int32()))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, ids])

    return docs.mapInArrow(run, schema)


def decode(docs: DataFrame, tokenizer_json: str, ids: str = "ids", text: str = "decoded") -> DataFrame:
    """Adds the text that each row's token ids spell, replacing a column of that name.

    Null ids give an empty text. Ids that the vocabulary lacks fail the job.
    """
    docs = docs.drop(text)
    schema = T.StructType([*docs.schema.fields, T.StructField(text, T.StringType())])
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            for rows in _steps(batch, ids):
                column = rows.column(ids)
                flat, ends = np.asarray(column.values), np.asarray(column.offsets)
                if column.null_count:
                    column = column.fill_null([])
                    flat, ends = np.asarray(column.values), np.asarray(column.offsets)
                texts = pa.array([automaton.decode(flat[a:b]) for a, b in zip(ends, ends[1:])], pa.string())
                yield pa.RecordBatch.from_arrays([*rows.columns, texts], names=[*rows.schema.names, text])

    return docs.mapInArrow(run, schema)
