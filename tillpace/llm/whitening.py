"""Whitening of embeddings, with components from an exact characteristic polynomial.

Entries become whole numbers, so the scatter matrix of all rows is summed exactly and
does not depend on how Spark deals the rows. Its characteristic polynomial is computed
modulo many primes, one per Spark row, and put together by Chinese remaindering. The
polynomial's largest roots are isolated to far more digits than a double has; inverse
iteration in decimals of as many digits then finds the null space of the shifted
matrix, which gives the components. Work after the sums grows with the fourth power of
the vectors' length and not with the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal, localcontext

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillpace.llm import polynomials
from tillpace.llm.vectors import matrix, summed_products, whole_vectors

# Entries are counted in units of 1 / SCALE. Any beyond LIMIT is treated as infinite, so that all sums stay exact.
SCALE = 64
LIMIT = 2.0**32
# Binary digits of the roots, and decimal digits of the inverse iteration, which must exceed them.
ROOT_BITS = 150
DIGITS = 100


def null_space(scatter: np.ndarray, root: Decimal, size: int) -> np.ndarray:
    """``size`` orthonormal vectors that the matrix stretches by ``root``, as columns of doubles."""
    with localcontext(prec=DIGITS):
        a = np.array([[Decimal(x) for x in row] for row in scatter.tolist()], object)
        d = len(a)
        a[np.arange(d), np.arange(d)] -= root
        tiny = abs(root).scaleb(-DIGITS)
        swaps, factors = [], []
        for k in range(d):
            pivot = k + int(np.argmax(np.abs(a[k:, k])))
            a[[k, pivot]] = a[[pivot, k]]
            a[k, k] = a[k, k] or tiny
            factor = a[k + 1 :, k] / a[k, k]
            a[k + 1 :, k:] -= factor[:, None] * a[k, k:]
            swaps.append(pivot)
            factors.append(factor)
        # Any start will do that is not orthogonal to the space.
        x = np.array([[Decimal((i + 2) ** (j + 2) % 10007 + 1) for j in range(size)] for i in range(d)], object)
        for _ in range(3):
            for k in range(d):
                x[[k, swaps[k]]] = x[[swaps[k], k]]
                x[k + 1 :] -= factors[k][:, None] * x[k]
            for k in range(d - 1, -1, -1):
                x[k] = (x[k] - a[k, k + 1 :] @ x[k + 1 :]) / a[k, k]
            for j in range(size):
                x[:, j] /= np.abs(x[:, j]).max()
                for _ in range(2):
                    for i in range(j):
                        x[:, j] -= (x[:, i] @ x[:, j]) * x[:, i]
                x[:, j] /= (x[:, j] @ x[:, j]).sqrt()
        return x.astype(float)


@dataclass
class Whitening:
    """The law that whitens a vector.

    mean: sums of all entries in whole units, by dimension; rows: vectors summed;
    components: unit vectors as columns, by falling eigenvalue; eigenvalues: of the
    covariance in squared units; explained: each one's share of the total variance.
    """

    length: int
    rows: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    explained: np.ndarray

    def centred(self, values: np.ndarray) -> np.ndarray:
        """rows * x - sums, exact: whole numbers as longs, or as Python integers where those are too small."""
        x = np.floor(SCALE * values).astype(np.int64)
        most = self.rows * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if self.length * most**2 < 1 << 63:
            return self.rows * x - self.sums.astype(np.int64)
        return self.rows * x.astype(object) - self.sums

    def project(self, values: np.ndarray) -> np.ndarray:
        return self.centred(values).astype(float) / self.rows @ (self.components / np.sqrt(self.eigenvalues))


def fit(vectors: DataFrame, column: str, components: int = 32) -> tuple[DataFrame, Whitening]:
    """Learn the largest components of all vectors; returns the rows that have a usable vector, too.

    A component without variance cannot be whitened and is left out, so equal vectors, a
    single one or an empty table have none. See ``whole_vectors`` for rows without a usable vector.
    """
    spark = vectors.sparkSession
    vectors, length = whole_vectors(vectors, column, LIMIT)

    def units(values: pa.Array) -> np.ndarray:
        x = np.floor(SCALE * matrix(values, length))
        return np.column_stack([x, np.ones(len(x))])

    sums = summed_products(vectors, F.col(column), units, "decimal(38,0)") if length else {}
    n = sums.get((length, length), 0)
    total = np.array([sums[i, length] for i in range(length)] if n else [], object)
    none = np.zeros(0)
    if not n:
        return vectors, Whitening(length, 0, total, np.zeros((length, 0)), none, none)
    scatter = np.array([[n * sums[min(i, j), max(i, j)] for j in range(length)] for i in range(length)], object) - np.outer(total, total)
    trace = int(scatter.trace())

    @F.udf("array<long>")
    def residues(p):
        return polynomials.characteristic_residues(scatter, p)

    primes = [(p,) for p in polynomials.primes_needed(scatter)]
    by_prime = spark.createDataFrame(primes, "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism)).select("p", residues("p"))
    coefficients = polynomials.from_residues(dict(map(tuple, by_prime.collect())))
    bits = max(0, ROOT_BITS - trace.bit_length())
    roots = polynomials.largest_roots(coefficients, components, bits)

    @F.udf("array<array<double>>")
    def space(root, size):
        return null_space(scatter, Decimal(root), size).T.tolist()

    with localcontext(prec=DIGITS):
        values = [Decimal(root) / (1 << bits) for root, _ in roots]
        shares = [float(value / trace) for value, (_, size) in zip(values, roots) for _ in range(size)][:components]
        eigenvalues = [float(value / n**2) for value, (_, size) in zip(values, roots) for _ in range(size)][:components]
    if not roots:
        return vectors, Whitening(length, n, total, np.zeros((length, 0)), none, none)
    tasks = [(k, format(value, "f"), size) for k, (value, (_, size)) in enumerate(zip(values, roots))]
    found = (
        spark.createDataFrame(tasks, "k int, root string, size int")
        .repartition(min(len(tasks), spark.sparkContext.defaultParallelism))
        .select("k", space("root", "size").alias("columns"))
        .collect()
    )
    axes = np.array([axis for r in sorted(found) for axis in r.columns][:components]).T
    return vectors, Whitening(length, n, total, axes, np.array(eigenvalues), np.array(shares))


def whiten(law: Whitening, column: Column | str) -> Column:
    """Struct of ``whitened``, the whitened vector, and ``deviation``.

    deviation is the squared distance from the mean in whole units, times the squared number of rows: an exact number.
    """

    @F.arrow_udf("whitened array<double>, deviation decimal(38,0)")
    def apply(vectors: pa.Array) -> pa.Array:
        values = matrix(vectors, law.length)
        k = law.components.shape[1]
        offsets = np.arange(0, len(values) * k + 1, max(k, 1), np.int32) if k else np.zeros(len(values) + 1, np.int32)
        projected = pa.ListArray.from_arrays(pa.array(offsets), pa.array(law.project(values).ravel()))
        squares = (law.centred(values) ** 2).sum(1)
        return pa.StructArray.from_arrays([projected, pa.array([Decimal(int(x)) for x in squares], pa.decimal128(38, 0))], ["whitened", "deviation"])

    return apply(column)


def identity_error(law: Whitening, vectors: DataFrame, column: str) -> float | None:
    """How far the covariance of all whitened vectors is from the identity: its largest difference in any entry."""
    if not law.components.size:
        return None
    sums = summed_products(vectors, F.col(column), lambda values: law.project(matrix(values, law.length)), "double")
    return max(abs(total / law.rows - (i == j)) for (i, j), total in sums.items())
