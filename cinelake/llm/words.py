"""Words of whole Arrow text columns, found and hashed with array arithmetic.

A word is a longest run of characters other than space and the control
characters tab to carriage return. All of those are single bytes in UTF-8, so
words are found on the raw bytes of a column, many texts at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20  # text handled at once; bounds the working arrays, a longer text is taken whole

_MIX1, _MIX2 = np.uint64(0xFF51AFD7ED558CCD), np.uint64(0xC4CEB9FE1A85EC53)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
BLANK = np.zeros(256, bool)
BLANK[[9, 10, 11, 12, 13, 32]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (a bijection)."""
    x = (x ^ (x >> np.uint64(33))) * _MIX1
    x = (x ^ (x >> np.uint64(33))) * _MIX2
    return x ^ (x >> np.uint64(33))


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_LOWER = _BYTE[LOWER]


_tables = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash base and of its inverse; the tables grow as longer texts come."""
    if len(_tables[0]) < n:
        for i, base in enumerate((_BASE, _INVERSE)):
            table = np.full(max(n, CHUNK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _tables[i] = np.multiply.accumulate(table)
    return _tables[0][:n], _tables[1][:n]


class Words(NamedTuple):
    """Words of some texts: byte spans in ``data``, 64-bit hashes, and where each text's words begin."""

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray  # words of text i are first[i]:first[i + 1]
    offsets: np.ndarray  # bytes of text i are offsets[i]:offsets[i + 1]

    def rows(self) -> np.ndarray:
        """The text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a text column and each text's offsets in them; null reads as empty."""
    texts = (texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts).cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def chunks(batch: pa.RecordBatch, column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``size`` bytes of text each, at least one row."""
    lengths = text_bytes(batch.column(column))[1]
    at = 0
    while at < batch.num_rows:
        to = max(at + 1, int(np.searchsorted(lengths, lengths[at] + size, "right")) - 1)
        yield batch.slice(at, to - at)
        at = to


def span_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """A 64-bit hash of the bytes in every span ``start:end``, from running sums over the data."""
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((_BYTE_LOWER if lower else _BYTE)[data] * up[: len(data)], out=sums[1:])
    return mix((sums[end] - sums[start]) * down[start])


def split_words(texts: pa.Array, lower: bool = False) -> Words:
    """Find and hash the words of every text; ``lower`` folds A-Z before hashing."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if not n:
        none = np.zeros(0, np.int64)
        return Words(data, none, none, np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64), offsets)
    inside = ~BLANK[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    opens = inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes = inside
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(data, start, end, span_hashes(data, start, end, lower), np.searchsorted(start, offsets), offsets)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words and where each text's runs begin.

    A text of fewer words gives one run of all its words, a text without
    words none.
    """
    count = np.diff(words.first)
    runs = np.where(count >= size, count - size + 1, np.minimum(count, 1))
    first = np.concatenate([[0], np.cumsum(runs)])
    at = np.arange(first[-1]) - np.repeat(first[:-1] - words.first[:-1], runs)
    stop = np.repeat(words.first[1:], runs)
    out = np.zeros(first[-1], np.uint64)
    padded = np.concatenate([words.hash, np.zeros(size, np.uint64)])
    for k in range(size):
        part = padded[at + k]
        out = np.where(at + k < stop, mix(out * np.uint64(_BASE) + part), out)
    return out, first
