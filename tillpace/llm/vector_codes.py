"""Short codes for embeddings: each part of a vector becomes the number of its nearest codebook entry.

Distances are compared exactly, without floating point. Parts and entries are padded
with zeros to a power of two and go through an integer Walsh-Hadamard transform, which
multiplies every squared distance by the padded length. Squared differences are then
added up coefficient by coefficient, slowest sign changes first, and an entry is out as
soon as its sum exceeds the distance of an entry known in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm.vectors import matrix, whole_vectors

# Entries are counted in units of 1 / SCALE. With any beyond LIMIT treated as infinite, all
# squared distances of vectors of up to 1,024 entries fit into a long.
SCALE = 4096
LIMIT = 2.0**11


def walsh(values: np.ndarray) -> np.ndarray:
    """Walsh-Hadamard transform of the last axis, padded to a power of two, by rising number of sign changes."""
    size = 1 << max(values.shape[-1] - 1, 0).bit_length()
    x = np.zeros((*values.shape[:-1], size), np.int64)
    x[..., : values.shape[-1]] = values
    step = 1
    while step < size:
        pairs = x.reshape(*x.shape[:-1], -1, 2, step)
        x = np.stack([pairs[..., 0, :] + pairs[..., 1, :], pairs[..., 0, :] - pairs[..., 1, :]], -2).reshape(x.shape)
        step *= 2
    # The coefficient with k sign changes stands where the bits of k's Gray code say, read in reverse.
    bits = size.bit_length() - 1
    order = [int(f"{k ^ k >> 1:0{bits}b}"[::-1], 2) for k in range(size)]
    return x[..., order]


def nearest(parts: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of each part, the first of equally near ones, and the squared distance; both sides transformed."""
    size = parts.shape[1]
    head = max(size // 4, 1)
    begun = np.zeros((len(parts), len(entries)), np.int64)
    for k in range(head):
        begun += (parts[:, k, None] - entries[:, k]) ** 2
    lead = begun.argmin(1)
    reached = begun[np.arange(len(parts)), lead] + ((parts[:, head:] - entries[lead, head:]) ** 2).sum(1)
    row, entry = np.nonzero(begun <= reached[:, None])
    total = begun[row, entry]
    for k in range(head, size):
        total += (parts[row, k] - entries[entry, k]) ** 2
        alive = total <= reached[row]
        row, entry, total = row[alive], entry[alive], total[alive]
    first = np.searchsorted(row, np.arange(len(parts)))
    least = np.minimum.reduceat(total, first) if len(parts) else total
    best = np.flatnonzero(total == least[row])[::-1]
    found = np.empty(len(parts), np.int64)
    found[row[best]] = entry[best]  # the first entry of a row is written last
    return found, least // size


@dataclass
class Codebooks:
    """Entries in whole units, as an array of parts x entries x positions, for vectors of ``length`` entries."""

    length: int
    entries: np.ndarray

    def parts(self, vectors: pa.Array) -> np.ndarray:
        """Vectors as rows x parts x positions; zeros fill up the last part."""
        values = np.floor(SCALE * matrix(vectors, self.length)).astype(np.int64)
        n, _, width = self.entries.shape
        return np.pad(values, ((0, 0), (0, n * width - self.length))).reshape(-1, n, width)

    @cached_property
    def transformed(self) -> np.ndarray:
        return walsh(self.entries)

    def assign(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of every part, each as rows x parts."""
        found = [nearest(walsh(parts[:, p]), entries) for p, entries in enumerate(self.transformed)]
        return np.column_stack([f[0] for f in found]), np.column_stack([f[1] for f in found])


def fit(
    vectors: DataFrame, column: str, order: str, parts: int = 8, entries: int = 16, rounds: int = 6
) -> tuple[DataFrame, Codebooks | None]:
    """Learn a codebook of at most 256 ``entries`` for each of ``parts`` equal parts from all vectors.

    They start as the vectors that come first by the column ``order`` (nulls last, ties by
    the vector). Each round replaces every entry by the mean of the parts nearest to it,
    rounded down. Returns the rows that have a usable vector, too (see ``whole_vectors``),
    and no codebooks if there are none. Every round reads all vectors once.
    """
    vectors, length = whole_vectors(vectors, column, LIMIT)
    start = vectors.select(F.col(column).alias("v"), F.col(order).alias("k")).orderBy(F.col("k").asc_nulls_last(), "v").limit(entries).collect()
    if not start:
        return vectors, None
    width = -(-length // parts)
    books = Codebooks(length, np.zeros((parts, len(start), width), np.int64))
    books.entries = np.ascontiguousarray(books.parts(pa.array([r.v for r in start], pa.list_(pa.float64()))).swapaxes(0, 1))
    for _ in range(rounds):
        books = Codebooks(length, _means(vectors, column, books))
    return vectors, books


def _means(vectors: DataFrame, column: str, books: Codebooks) -> np.ndarray:
    """Entries replaced by the mean of their parts over all vectors; unused ones stay."""
    shape = books.entries.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        for batch in batches:
            parts = books.parts(batch.column(0))
            found, _ = books.assign(parts)
            for p in range(shape[0]):
                np.add.at(sums[p], found[:, p], parts[:, p])
                counts[p] += np.bincount(found[:, p], minlength=shape[1])[:, None]
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(sums.ravel()[at]), pa.array(counts.ravel()[at])], ["at", "total", "n"])

    added = vectors.select(column).mapInArrow(add, "at long, total long, n long").groupBy("at").agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    means = books.entries.copy()
    for r in added.collect():
        means.flat[r.at] = r.total // r.n
    return means


def encode(books: Codebooks, column: Column | str) -> Column:
    """Struct of ``code``, one byte for each part, and ``error``, the squared distance in squared units."""

    @F.arrow_udf("code binary, error long")
    def codes(vectors: pa.Array) -> pa.Array:
        found, distance = books.assign(books.parts(vectors))
        rows = [row.tobytes() for row in found.astype(np.uint8)]
        return pa.StructArray.from_arrays([pa.array(rows, pa.binary()), pa.array(distance.sum(1))], ["code", "error"])

    return codes(column)
