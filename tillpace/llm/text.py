"""Vectorised work on the UTF-8 bytes of Arrow text columns.

Texts of a batch stay end to end in one byte array, so words and n-grams of
thousands of documents are found and hashed without making Python strings.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes handled at once: bounds the memory of temporary arrays, whatever the batch holds.
BLOCK_BYTES = 1 << 20

# White space between words: blank, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Everything in ASCII that is neither letter nor digit also parts words here.
PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts as one byte array, and the offsets at which they begin and end; null is empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
    if data is None or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0] : at[-1]], at - at[0]


def blocks(at: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Runs of consecutive texts of at most ``most`` bytes together, or one longer text."""
    i, n = 0, len(at) - 1
    while i < n:
        j = max(i + 1, int(np.searchsorted(at, at[i] + most, "right")) - 1)
        yield i, min(j, n)
        i = min(j, n)


def word_spans(data: np.ndarray, at: np.ndarray, parts: np.ndarray = WHITE_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words begin and end, and the index of each text's first word (with the total last)."""
    if not len(data):
        none = np.zeros(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    inside = ~parts[data]
    edge = at[at < len(data)]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    begins[edge] = inside[edge]
    ends = inside.copy()
    ends[:-1] &= ~inside[1:]
    last = at[at > 0] - 1
    ends[last] = inside[last]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, at)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values one to one, so that every bit depends on all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
_BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the base modulo 2**64, and those of its inverse."""
    out = []
    for base in (_BASE, pow(_BASE, -1, 1 << 64)):
        steps = np.full(n, base, np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span; spans must be in order and not overlap."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        n = int(ends[j - 1] - base)
        up, down = _powers(max(BLOCK_BYTES, 1 << (n - 1).bit_length()))
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_CODES[data[base : base + n]] * up[:n], out=total[1:])
        out[i:j] = (total[ends[i:j] - base] - total[starts[i:j] - base]) * down[starts[i:j] - base]
        i = j
    return mix(out)


def within(first: np.ndarray, width: int) -> np.ndarray:
    """Positions at which ``width`` consecutive words all lie in one text.

    ``first`` holds the index of each text's first word, with the total last.
    """
    n = int(first[-1])
    if n < width:
        return np.zeros(0, np.int64)
    fits = np.ones(n, bool)
    for k in range(1, width):
        edge = first[1:] - k
        fits[edge[edge >= 0]] = False
    # A text shorter than the width would clear places before its start, which end there as well.
    return np.flatnonzero(fits)
