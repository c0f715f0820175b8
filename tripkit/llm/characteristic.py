"""Exact characteristic polynomials of integer matrices, and eigenvalues and eigenvectors from them.

The polynomial is found modulo many primes at once, from a Hessenberg form,
and put together by the Chinese remainder theorem.  As all roots of a
symmetric matrix's polynomial are real, the signs of its coefficients after a
shift say how many roots lie beyond the shift; halving intervals by that count
finds each root to any precision.
"""

from __future__ import annotations

import math

import numpy as np

#: Primes are taken downwards from here, so that products of remainders fit in 64 bits.
LARGEST_PRIME = 2**31
#: Bits after the point that eigenvectors are computed with.
BITS = 256


def _primes(bits: int) -> np.ndarray:
    """The largest primes below LARGEST_PRIME whose product has more than ``bits`` bits."""
    found, have, width = [], 0.0, 1 << 16
    small = [p for p in range(2, math.isqrt(LARGEST_PRIME) + 1) if all(p % q for q in range(2, math.isqrt(p) + 1))]
    top = LARGEST_PRIME
    while True:
        prime = np.ones(width, bool)
        for p in small:
            prime[-(top - width) % p :: p] = False
        for p in np.flatnonzero(prime)[::-1].tolist():
            found.append(top - width + p)
            have += math.log2(found[-1])
            if have > bits + 1:
                return np.array(found)
        top -= width


def _hessenberg(a: np.ndarray, p: np.ndarray) -> np.ndarray:
    """Matrices similar to ``a``, one modulo each of ``p``, that are zero below the first subdiagonal."""
    n, each = a.shape[1], np.arange(len(p))
    for m in range(1, n - 1):
        pivot = m + (a[:, m:, m - 1] != 0).argmax(axis=1)
        a[each, m], a[each, pivot] = a[each, pivot], a[each, m]
        a[each, :, m], a[each, :, pivot] = a[each, :, pivot], a[each, :, m]
        inverse = np.array([pow(x, -1, q) if x else 0 for x, q in zip(a[:, m, m - 1].tolist(), p.tolist())])
        factor = a[:, m + 1 :, m - 1] * inverse[:, None] % p[:, None]
        a[:, m + 1 :] = (a[:, m + 1 :] - factor[:, :, None] * a[:, m, None] % p[:, None, None]) % p[:, None, None]
        a[:, :, m] = (a[:, :, m] + (a[:, :, m + 1 :] * factor[:, None] % p[:, None, None]).sum(axis=2)) % p[:, None]
    return a


def characteristic_polynomial(matrix: list[list[int]]) -> list[int]:
    """The coefficients of det(x I - matrix), constant first, for a symmetric matrix without negative eigenvalues."""
    n, trace = len(matrix), sum(matrix[i][i] for i in range(len(matrix)))
    # The k-th coefficient is at most C(n, k) (trace / n)^k, and has a sign.
    bits = max((math.comb(n, k) * trace**k // n**k).bit_length() for k in range(n + 1)) + 1
    p = _primes(bits)
    a = _hessenberg(np.array([[[x % q for x in row] for row in matrix] for q in p.tolist()], np.int64), p)
    polynomials = np.zeros((n + 1, len(p), n + 1), np.int64)  # of the leading parts of ``a``
    polynomials[0, :, 0] = 1
    for k in range(1, n + 1):
        last = polynomials[k - 1]
        new = np.roll(last, 1, axis=1) - a[:, k - 1, k - 1, None] * last % p[:, None]
        below = np.ones(len(p), np.int64)
        for i in range(k - 1, 0, -1):
            below = below * a[:, i, i - 1] % p
            new -= (a[:, i - 1, k - 1] * below % p)[:, None] * polynomials[i - 1] % p[:, None]
        polynomials[k] = new % p[:, None]
    product = math.prod(p.tolist())
    parts = [product // q * pow(product // q, -1, q) for q in p.tolist()]
    whole = [sum(r * part for r, part in zip(row, parts)) % product for row in polynomials[n].T.tolist()]
    return [c - product if 2 * c > product else c for c in whole]


def _roots_beyond(polynomial: list[int], at: int, bits: int) -> int:
    """How many of the polynomial's roots, all real, are greater than ``at`` / 2^``bits``."""
    n = len(polynomial) - 1
    c = [x << bits * (n - k) for k, x in enumerate(polynomial)]
    for i in range(n):
        for k in range(n - 1, i - 1, -1):
            c[k] += at * c[k + 1]
    signs = [x > 0 for x in c if x]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, bits: int) -> list[int]:
    """The ``count`` largest roots above zero, times 2^``bits`` and rounded up; repeated roots occur as often.

    All roots must be real and none negative.
    """
    zeros = next(k for k, c in enumerate(polynomial) if c)
    polynomial = polynomial[zeros:]
    roots: list[int] = []
    # No root is greater than the sum of all.
    high = (-polynomial[-2] if len(polynomial) > 1 else 0) << bits
    while len(roots) < min(count, len(polynomial) - 1):
        low = 0
        while high - low > 1:  # more roots lie beyond ``low`` than are known, and not beyond ``high``
            middle = (low + high) // 2
            if _roots_beyond(polynomial, middle, bits) > len(roots):
                low = middle
            else:
                high = middle
        roots += [high] * (_roots_beyond(polynomial, low, bits) - len(roots))
    return roots[:count]


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The solution of a nearly singular system of integers that stand for multiples of 2^-BITS."""
    a, n = np.column_stack([matrix, right]), len(right)
    for k in range(n):
        pivot = k + int(np.abs(a[k:, k]).argmax())
        a[[k, pivot]] = a[[pivot, k]]
        a[k, k] = a[k, k] or 1
        factor = (a[k + 1 :, k] << BITS) // a[k, k]
        a[k + 1 :, k:] -= (factor[:, None] * a[k, k:]) >> BITS
    x = np.zeros(n, object)
    for k in reversed(range(n)):
        x[k] = ((a[k, n] - ((a[k, k + 1 : n] * x[k + 1 :]).sum() >> BITS)) << BITS) // a[k, k]
    return x


def _unit(x: np.ndarray) -> np.ndarray:
    return (x << BITS) // math.isqrt(int((x * x).sum()))


def eigenvectors(matrix: list[list[int]], roots: list[int], bits: int) -> np.ndarray:
    """A unit vector for each of ``roots`` (eigenvalues times 2^``bits``), as rows in double precision.

    Solves twice with the matrix less the root, which is singular but for the
    root's last bit, and keeps each vector at right angles to earlier ones.
    """
    n = len(matrix)
    scale = max(matrix[i][i] for i in range(n))
    whole = np.array([[(x << BITS) // scale for x in row] for row in matrix], object).reshape(n, n)
    found: list[np.ndarray] = []
    draw = np.random.default_rng(5)
    for root in roots:
        shifted = whole.copy()
        shifted[np.arange(n), np.arange(n)] -= (root << BITS - bits) // scale
        x = _unit(np.array([int(v) << BITS - 30 for v in draw.integers(-(2**30), 2**30, n)], object))
        for _ in range(2):
            x = _unit(_solve(shifted, x))
            for other in found:
                x = x - ((x * other).sum() >> BITS) * other // (1 << BITS)
            x = _unit(x)
        found.append(x)
    return np.array([[int(v) / (1 << BITS) for v in x] for x in found], float).reshape(len(found), n)
