"""Word hashes of whole text columns, computed on Arrow's buffers without Python strings."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Texts are handled in slices of about so many bytes, which bounds a task's memory.
SLICE_BYTES = 1 << 20

_SPACES = np.zeros(256, bool)
_SPACES[[0x20, *range(0x09, 0x0E)]] = True
_MARKS = np.zeros(256, bool)
_MARKS[:128] = [not chr(b).isalnum() for b in range(128)]
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_ODD = np.random.default_rng(20240607)
_BYTE = _ODD.integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values evenly (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def lowered(data: np.ndarray) -> np.ndarray:
    """The bytes of a text with A-Z read as a-z."""
    return _LOWER[data]


class Words(NamedTuple):
    """The words of a slice of texts: hash and byte range of each, and where each text's words begin."""

    hashes: np.ndarray
    first: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    data: np.ndarray
    text_begin: np.ndarray

    def rows(self) -> np.ndarray:
        """The text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def slices(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose column holds about ``size`` bytes each; a longer text stands alone."""
    if not batch.num_rows:
        return
    values = batch.column(column)
    width = np.frombuffer(values.buffers()[1], "i4", len(values) + 1, 4 * values.offset).astype("i8")
    part = (width[:-1] - width[0] + np.diff(width)) // size
    cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
    for a, b in zip(cuts, cuts[1:]):
        yield batch.slice(a, b - a)


def parts(batch: pa.RecordBatch, column: str, size: int = SLICE_BYTES) -> Iterator[tuple[int, pa.StringArray]]:
    """A batch's texts in runs of about ``size`` bytes, each with the row of its first text.

    A longer text comes in several parts, cut at white space, so that no word is split.
    """
    row = 0
    for rows in slices(batch, column, size):
        texts = rows.column(column)
        begin, end = np.frombuffer(texts.buffers()[1], "i4", 2, 4 * texts.offset).tolist()
        if rows.num_rows > 1 or end - begin <= 2 * size or texts.null_count:
            yield row, texts
        else:
            data = np.frombuffer(texts.buffers()[2], np.uint8)
            while begin < end:
                cut = min(begin + size, end)
                while cut < end and not (found := np.flatnonzero(_SPACES[data[cut : min(cut + size, end)]])[:1]).size:
                    cut = min(cut + size, end)
                cut += int(found[0]) if cut < end else 0
                yield row, pa.StringArray.from_buffers(1, pa.py_buffer(np.array([begin, cut], "i4")), texts.buffers()[2])
                begin = cut
        row += rows.num_rows


def words_of(texts: pa.StringArray, letters_only: bool = False) -> Words:
    """Hashes the words of each text, A-Z read as a-z; a null text has none.

    Words are runs without ASCII white space, or with ``letters_only`` runs of letters,
    digits and non-ASCII characters.
    """
    if texts.null_count:
        texts = texts.fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], "i4", len(texts) + 1, 4 * texts.offset).astype("i8")
    source = texts.buffers()[2]
    data = np.frombuffer(source, np.uint8)[offsets[0] : offsets[-1]] if source and offsets[-1] > offsets[0] else np.empty(0, np.uint8)
    bounds = offsets - offsets[0]
    inside = ~(_MARKS if letters_only else _SPACES)[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    begin = np.flatnonzero(inside & np.concatenate([[True], ~inside[:-1]]) | inside & edge[:-1])
    end = np.flatnonzero(inside & np.concatenate([~inside[1:], [True]]) | inside & edge[1:]) + 1
    first = np.searchsorted(begin, bounds)
    if not len(begin):
        return Words(np.empty(0, np.uint64), first, begin, end, data, bounds)
    length = end - begin
    at = np.concatenate([[0], np.cumsum(length)[:-1]])
    place = np.arange(at[-1] + length[-1]) - np.repeat(at, length)
    powers = np.cumprod(np.full(length.max(), _STEP))
    hashes = np.add.reduceat(_BYTE[_LOWER[data[inside]]] * powers[place], at)
    return Words(mix(hashes + length.astype(np.uint64)), first, begin, end, data, bounds)
