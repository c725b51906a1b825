"""Vectorised access to the words of a batch of texts.

The functions work on the byte buffer of an Arrow string column, so a batch of
documents is split, hashed and grouped by numpy without a Python string per
word. Offsets follow Arrow's layout: item ``i`` of a group covers
``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Bytes of text that one pass of the numpy code handles at a time.
SLICE_BYTES = 2_000_000
# Spans that are hashed together; small enough for the processor's cache.
_SPANS = 1 << 15

_PRIME = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and its offsets; a null is an empty text."""
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    if not len(offsets):
        return data[:0], np.zeros(1, np.int64)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def slices(batch: pa.RecordBatch, name: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``limit`` bytes."""
    if not batch.num_rows:
        return
    _, offsets = text_buffer(batch.column(name))
    start = 0
    while start < batch.num_rows:
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1)
        yield batch.slice(start, end - start)
        start = end


def split_spans(data: np.ndarray, offsets: np.ndarray,
                breaks: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of bytes that are no ``breaks``, never across two texts: their
    starts, their ends, and the offsets of each text's runs."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~breaks[data]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | first))
    ends = np.flatnonzero(inside[:-1] & (~inside[1:] | first))
    return starts, ends, np.searchsorted(starts, offsets)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all input bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the hash's odd base and of its inverse, modulo 2**64."""
    if len(_powers.table[0]) < n:
        size = max(n, 1 << 20)
        tables = []
        for base in (_PRIME, pow(_PRIME, -1, 1 << 64)):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            tables.append(np.cumprod(factors, dtype=np.uint64))
        _powers.table = tuple(tables)
    return _powers.table[0][:n], _powers.table[1][:n]


_powers.table = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each byte span, the same wherever the span stands.

    A polynomial hash by prefix sums: the base is odd, so the position can be
    divided out again.
    """
    out = np.empty(len(starts), np.uint64)
    for a in range(0, len(starts), _SPANS):
        s, e = starts[a:a + _SPANS], ends[a:a + _SPANS]
        base = s[0]
        part = data[base:e[-1]]
        up, down = _powers(len(part) + 1)
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum((part.astype(np.uint64) + np.uint64(1)) * up[:-1], out=sums[1:])
        s, e = s - base, e - base
        out[a:a + _SPANS] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
    return out


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``size`` words of each text, and their offsets.

    A text of fewer words gives its whole sequence as one shingle, and a text
    without words gives none.
    """
    counts = np.diff(offsets)
    made = np.where(counts >= size, counts - size + 1, (counts > 0).astype(counts.dtype))
    to = np.concatenate(([0], np.cumsum(made)))
    if not len(words):
        return np.zeros(0, np.uint64), to
    padded = np.concatenate((words, np.zeros(size, np.uint64)))
    total = np.zeros(len(words), np.uint64)
    for i in range(size):
        total += padded[i:i + len(words)] * np.uint64(pow(_PRIME, 2 * i + 1, 1 << 64))
    at = np.repeat(offsets[:-1] - to[:-1], made) + np.arange(to[-1])
    out = mix(total[at])
    for i in np.flatnonzero((counts > 0) & (counts < size)):
        own = int(counts[i])
        for w in words[offsets[i]:offsets[i + 1]].tolist():
            own = (own * _PRIME + w) % (1 << 64)
        out[to[i]] = mix(np.array([own], np.uint64))[0]
    return out, to
