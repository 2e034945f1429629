"""Exact characteristic polynomials of integer matrices, and their real roots."""

from __future__ import annotations

from math import isqrt, prod

import numpy as np


def large_primes(count: int) -> list[int]:
    """The ``count`` largest primes below 2**31, largest first."""
    top = 1 << 31
    width = 64 * count + 1024
    small = np.ones(isqrt(top) + 1, bool)
    small[:2] = False
    for p in range(2, isqrt(len(small)) + 1):
        if small[p]:
            small[p * p :: p] = False
    here = np.ones(width, bool)
    for p in np.flatnonzero(small).tolist():
        here[-(top - width) % p :: p] = False
    found = (np.flatnonzero(here)[::-1] + top - width).tolist()
    return found[:count]


def characteristic_residues(matrix: np.ndarray, p: int) -> list[int]:
    """Coefficients of det(x I - matrix) modulo a prime below 2**31, constant term first.

    The matrix is brought to Hessenberg form by steps that keep the polynomial: a row is
    subtracted from those below it, and the same columns are added back.
    """
    d = len(matrix)
    a = (matrix % p).astype(np.int64)
    for k in range(d - 2):
        below = np.flatnonzero(a[k + 1 :, k])
        if not len(below):
            continue
        pivot = k + 1 + int(below[0])
        a[[k + 1, pivot]] = a[[pivot, k + 1]]
        a[:, [k + 1, pivot]] = a[:, [pivot, k + 1]]
        factor = a[k + 2 :, k] * pow(int(a[k + 1, k]), -1, p) % p
        a[k + 2 :] = (a[k + 2 :] - factor[:, None] * a[k + 1] % p) % p
        a[:, k + 1] = (a[:, k + 1] + (a[:, k + 2 :] * factor % p).sum(1)) % p
    # Row k: the polynomial of the leading k x k block, from those of the smaller blocks.
    blocks = np.zeros((d + 1, d + 1), np.int64)
    blocks[0, 0] = 1
    for k in range(d):
        weights, path = np.empty(k + 1, np.int64), 1
        for i in range(k, -1, -1):
            weights[i] = int(a[i, k]) * path % p
            path = path * int(a[i, i - 1]) % p if i else path
        blocks[k + 1, 1:] = blocks[k, :-1]
        blocks[k + 1] = (blocks[k + 1] - (weights[:, None] * blocks[: k + 1] % p).sum(0)) % p
    return blocks[d].tolist()


def primes_needed(matrix: np.ndarray) -> list[int]:
    """Primes whose product exceeds twice every coefficient, for a matrix without negative eigenvalues.

    By the inequality of arithmetic and geometric means no coefficient exceeds (1 + trace / d) ** d.
    """
    d = len(matrix)
    bits = d * (int(matrix.trace()) // d + 2).bit_length() + 1
    return large_primes(bits // 30 + 1)


def from_residues(residues: dict[int, list[int]]) -> list[int]:
    """The integers, of either sign, that have these remainders modulo each prime."""
    whole = prod(residues)
    weights = {p: whole // p * pow(whole // p, -1, p) for p in residues}
    sums = (sum(weights[p] * r[k] for p, r in residues.items()) % whole for k in range(len(next(iter(residues.values())))))
    return [x - whole if 2 * x > whole else x for x in sums]


def largest_roots(coefficients: list[int], count: int, bits: int) -> list[tuple[int, int]]:
    """The largest positive roots of a polynomial that has only real roots, largest first.

    Returns (root, multiplicity) until ``count`` roots are found, multiplicities counted.
    A root comes as a whole number of units of 2**-bits, rounded up. By Descartes' rule,
    which is exact if all roots are real, the sign changes of p(x + a) count the roots
    above a. Halving by these counts isolates each root; then the sign of p alone
    halves further. Roots within one unit of each other are returned as one.
    """
    d = len(coefficients) - 1
    scaled = [c << bits * (d - k) for k, c in enumerate(coefficients)][::-1]

    def above(a: int) -> int:
        row, shifted = scaled[:], []
        for n in range(d, -1, -1):
            for k in range(1, n + 1):
                row[k] += a * row[k - 1]
            shifted.append(row[n])
        signs = [c > 0 for c in shifted if c]
        return sum(s != t for s, t in zip(signs, signs[1:]))

    def sign(a: int) -> int:
        value = 0
        for c in scaled:
            value = value * a + c
        return (value > 0) - (value < 0)

    high = 1 << max(abs(c).bit_length() for c in scaled[1:2] or [1]) if d else 1
    todo, found = [(0, high, above(0), 0)], []
    while todo and sum(m for _, m in found) < count:
        low, high, over_low, over_high = todo.pop()
        inside = over_low - over_high
        if not inside:
            continue
        if inside == 1:
            right = sign(high)
            while right and high - low > 1:
                middle = (low + high) // 2
                here = sign(middle)
                if here in (0, right):
                    high, right = middle, here
                else:
                    low = middle
        if inside == 1 or high - low == 1:
            found.append((high, inside))
            continue
        middle = (low + high) // 2
        over = above(middle)
        todo += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found
