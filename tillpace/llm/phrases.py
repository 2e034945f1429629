"""Document fingerprints by locally consistent parsing.

A text is parsed into phrases, the phrases into longer phrases, and so on. Where a
phrase ends depends only on a few symbols around it: deterministic coin tossing
compares each symbol with its left neighbour until small labels are left, and local
maxima of the labels begin phrases. A phrase is named by a hash of what it holds.
Equal passages thus get equal names inside, wherever they stand. The fingerprint is
a min-wise sample of the names of longer phrases.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tillpace.llm.text import blocks, mix, utf8

BINS = 64
EMPTY = 0xFFFF
# Phrases of the first levels are parts of words that all texts share.
FIRST_LEVEL = 3
_PLACES = mix(np.arange(1, 4097, dtype=np.uint64)) | np.uint64(1)
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _toss(symbols: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Label by the lowest bit in which a symbol differs from the one on its left, and that bit's value."""
    left = np.empty_like(symbols)
    left[1:] = symbols[:-1]
    left[first] = ~symbols[first]
    differ = symbols ^ left
    lowest = differ & (~differ + symbols.dtype.type(1))
    return (2 * np.bitwise_count(lowest - symbols.dtype.type(1)) + ((symbols & lowest) != 0)).astype(np.uint8)


def _named(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Names of the phrases that begin at ``starts``."""
    sizes = np.diff(np.append(starts, len(symbols)))
    place = np.arange(len(symbols)) - np.repeat(starts, sizes)
    if symbols.itemsize == 1:
        symbols = _BYTES[symbols]
    return mix(np.add.reduceat(symbols * _PLACES[np.minimum(place, len(_PLACES) - 1)], starts) + sizes.astype(np.uint64))


def parse_level(symbols: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Phrases of all texts and where each text's begin; ``first`` are the texts' first symbols.

    A run of one symbol has one label, so no phrase begins inside it.
    """
    labels = symbols
    for _ in range(4 if symbols.itemsize > 1 else 3):
        labels = _toss(labels, first)
    begins = np.zeros(len(labels), bool)
    begins[1:-1] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] >= labels[2:])
    # The last symbol of a text has no right neighbour; that of the next text must not count.
    begins[first[1:] - 1] = False
    begins[first] = True
    starts = np.flatnonzero(begins)
    return _named(symbols, starts), np.searchsorted(starts, first)


def sketches(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """A row of BINS 16-bit values for each text: the smallest name that falls into each bin."""
    out = np.full((len(at) - 1, BINS), EMPTY, np.uint16)
    some = np.flatnonzero(np.diff(at))
    if not len(some):
        return out
    symbols, first, level = data, at[some], 0
    while True:
        symbols, first = parse_level(symbols, first)
        level += 1
        sizes = np.diff(np.append(first, len(symbols)))
        done = sizes == 1
        # The name of a whole text counts at any level, so that short texts have a fingerprint too.
        counts = np.repeat(done | (level >= FIRST_LEVEL), sizes)
        names, owner = symbols[counts], np.repeat(some, sizes)[counts]
        cell = owner * BINS + (names >> np.uint64(58)).astype(np.int64)
        value = ((names >> np.uint64(40)) & np.uint64(0xFFFF)).astype(np.uint16) % EMPTY
        order = np.lexsort((value, cell))
        cell, value = cell[order], value[order]
        least = np.flatnonzero(np.append(True, cell[1:] != cell[:-1])) if len(cell) else np.zeros(0, np.int64)
        flat = out.reshape(-1)
        flat[cell[least]] = np.minimum(flat[cell[least]], value[least])
        if done.all():
            return out
        keep = np.repeat(~done, sizes)
        some, sizes = some[~done], sizes[~done]
        symbols, first = symbols[keep], np.cumsum(sizes) - sizes


def column_sketches(texts: pa.Array) -> np.ndarray:
    data, at = utf8(texts)
    found = [sketches(data[at[i] : at[j]], at[i : j + 1] - at[i]) for i, j in blocks(at, 1 << 17)]
    return np.concatenate(found) if found else np.zeros((0, BINS), np.uint16)


def as_text(sketch: np.ndarray) -> list[str]:
    return [row.astype(">u2").tobytes().hex() for row in sketch]


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal bins among those that either fingerprint fills; 1 if both are empty."""
    filled = ((a != EMPTY) | (b != EMPTY)).sum(1)
    equal = ((a == b) & (a != EMPTY)).sum(1)
    return np.where(filled, equal / np.maximum(filled, 1), 1.0)


def fingerprint(text: Column | str) -> Column:
    """Fingerprint of a whole text as 256 hexadecimal digits; null counts as empty.

    Equal texts have equal fingerprints, and what two texts share shows in both.
    """

    @F.arrow_udf("string")
    def whole(texts: pa.Array) -> pa.Array:
        return pa.array(as_text(column_sketches(texts)), pa.string())

    return whole(text)


def fingerprint_likeness(a: Column | str, b: Column | str) -> Column:
    """Likeness of two fingerprints, from 0 to 1: that of their sketches."""
    empty = F.lit(f"{EMPTY:04x}")
    bins = [F.regexp_extract_all(c, F.lit("[0-9a-f]{4}"), F.lit(0)) for c in (a, b)]
    # Null for a bin that neither fingerprint fills, otherwise 1 if it is equal in both and 0 if not.
    equal = F.zip_with(*bins, lambda x, y: F.when((x != empty) | (y != empty), (x == y).cast("int")))
    counts = F.struct(F.lit(0).alias("filled"), F.lit(0).alias("equal"))
    return F.aggregate(
        equal, counts,
        lambda n, e: F.struct((n["filled"] + e.isNotNull().cast("int")).alias("filled"), (n["equal"] + F.coalesce(e, F.lit(0))).alias("equal")),
        lambda n: F.when(n["filled"] > 0, n["equal"] / n["filled"]).otherwise(1.0),
    )
