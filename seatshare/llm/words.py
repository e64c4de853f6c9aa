"""Vectorised word and word-window hashes over Arrow text columns.

A word is a maximal run of bytes other than space and ``\\t`` to ``\\r``.  The
functions work on whole Arrow batches with numpy, so a Spark task that hashes
text spends no Python step on a single word.  All hashes are 64-bit polynomial
(Rabin-Karp) hashes with fixed constants: every task, retry and run gives the
same value for the same words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BYTE_BASE = 0x9E3779B97F4A7C15
_WORD_BASE = 0xC2B2AE3D27D4EB4F
_MASK = (1 << 64) - 1
# Words hashed at a time: bounds the temporary arrays whatever the batch holds.
_WORDS_PER_BLOCK = 1 << 16
# Longest table of powers that a worker keeps: four of 8 MB each.
_KEPT_POWERS = 1 << 20


@dataclass(frozen=True)
class Words:
    """Words of a text column: ``first[d]`` to ``first[d + 1]`` belong to row ``d``.

    ``start`` and ``end`` are byte positions in ``data``, the column's UTF-8 bytes.
    """

    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def of(self, row: int) -> np.ndarray:
        """Word hashes of one row."""
        return self.hash[self.first[row] : self.first[row + 1]]


def _powers(base: int, count: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for ``i`` below ``count``."""
    factors = np.full(count, base, dtype=np.uint64)
    factors[:1] = 1
    return np.multiply.accumulate(factors)


class _PowerTable:
    """Powers of an odd base and of its inverse; those for very long input are not kept."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.up = self.down = np.ones(0, dtype=np.uint64)

    def upto(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        if count > _KEPT_POWERS:
            return _powers(self.base, count), _powers(self.inverse, count)
        if len(self.up) < count:
            size = 1 << (count - 1).bit_length()
            self.up, self.down = _powers(self.base, size), _powers(self.inverse, size)
        return self.up[:count], self.down[:count]


_BYTES, _WINDOWS = _PowerTable(_BYTE_BASE), _PowerTable(_WORD_BASE)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits (a bijection)."""
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    values = values ^ (values >> np.uint64(32))
    values = values * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets (one more than rows) and bytes of a string column; nulls become empty."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if data is None or not len(texts):
        return np.zeros(len(texts) + 1, dtype=np.int64), np.zeros(0, dtype=np.uint8)
    bounds = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    bounds = bounds[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[bounds[0] : bounds[-1]]
    return bounds - bounds[0], raw


def word_bounds(data: np.ndarray, bounds: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Start and end positions of all words; no word runs across ``bounds``."""
    inside = ~WHITE_SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    if bounds is not None:
        edge[bounds] = True
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1] | edge[1:-1]
    closes[:-1] &= ~inside[1:] | edge[1:-1]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def row_slices(batch: pa.RecordBatch, text: int, most_bytes: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``most_bytes`` of text in column ``text``."""
    bounds, _ = utf8_bytes(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(bounds, bounds[begin] + most_bytes, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def split_words(texts: pa.Array, fold_case: bool = False) -> Words:
    """Find and hash the words of every row; ``fold_case`` lower-cases A to Z first."""
    bounds, data = utf8_bytes(texts)
    if fold_case:
        data = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
    start, end = word_bounds(data, bounds)
    hashes = np.empty(len(start), dtype=np.uint64)
    for lo in range(0, len(start), _WORDS_PER_BLOCK):
        s, e = start[lo : lo + _WORDS_PER_BLOCK], end[lo : lo + _WORDS_PER_BLOCK]
        base = s[0]
        up, down = _BYTES.upto(int(e[-1] - base))
        sums = np.zeros(len(up) + 1, dtype=np.uint64)
        np.cumsum((data[base : e[-1]].astype(np.uint64) + np.uint64(1)) * up, out=sums[1:])
        hashes[lo : lo + _WORDS_PER_BLOCK] = (sums[e - base] - sums[s - base]) * down[s - base]
    return Words(data, start, end, mix(hashes), np.searchsorted(start, bounds))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Rolling hash of every run of ``size`` consecutive word hashes (none if shorter)."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, dtype=np.uint64)
    if size <= 8:
        out = words[:count].copy()
        for k in range(1, size):
            out = out * np.uint64(_WORD_BASE) + words[k : k + count]
        return mix(out)
    up, down = _WINDOWS.upto(len(words))
    sums = np.zeros(len(words) + 1, dtype=np.uint64)
    np.cumsum(words * up, out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:count])


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size``-word shingles; fewer words form one shingle."""
    if not len(words):
        return np.zeros(0, dtype=np.uint64)
    return np.unique(window_hashes(words, min(size, len(words))))
