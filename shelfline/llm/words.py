"""Words of a UTF-8 text as numpy arrays of positions and 64-bit hashes.

A word is a run of characters other than ASCII white space. Word hashes are
polynomials over the bytes modulo 2**64, all taken from one running sum: the
difference between two prefixes, scaled back by the inverse of the base.
"""

from __future__ import annotations

import numpy as np

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
CHUNK = 1 << 16
BASE = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, size: int) -> np.ndarray:
    out = np.ones(size, np.uint64)
    out[1:] = np.uint64(base)
    return np.multiply.accumulate(out)


POWERS, INVERSES = _powers(BASE, CHUNK), _powers(INVERSE, CHUNK)
# One odd 64-bit value for each byte value, so that short words spread over all bits.
BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)


def mix(h: np.ndarray) -> np.ndarray:
    """``h`` with every input bit spread over all output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for texts of ``size`` bytes."""
    return (POWERS, INVERSES) if size <= CHUNK else (_powers(BASE, size), _powers(INVERSE, size))


def word_spans(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets where each word starts and ends."""
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~WHITE[np.frombuffer(data, np.uint8)]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def hashes(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One 64-bit hash for each span of ``data``; equal bytes, equal hashes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    up, down = powers(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUES[np.frombuffer(data, np.uint8)] * up[:len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def windows(items: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of ``size`` consecutive item hashes."""
    n = len(items) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    up, down = powers(len(items) + 1)
    sums = np.zeros(len(items) + 1, np.uint64)
    np.cumsum(items * up[:len(items)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[:n])


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values)
    ordered = values[order]
    same = ordered[1:] == ordered[:-1]
    out = np.zeros(len(values), bool)
    out[order[1:]] = same
    out[order[:-1]] |= same
    return out


def covered(marks: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of ``n`` items lie in a window of ``size`` items that is marked
    at its start."""
    steps = np.zeros(n + 1, np.int32)
    at = np.flatnonzero(marks)
    steps[at] += 1
    steps[at + size] -= 1  # starts are distinct, so each place changes once
    return np.cumsum(steps[:-1]) > 0
