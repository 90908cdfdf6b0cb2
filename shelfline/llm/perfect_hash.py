"""A minimal perfect hash over integer keys, built and read with numpy.

Keys are hashed into a bit array; those alone at their place set its bit, the
others move on to a smaller array with another seed, until none are left. A
key's number is the count of set bits before its own, so ``n`` keys get the
numbers 0 to ``n - 1`` and a lookup takes a few steps at any ``n``.
"""

from __future__ import annotations

import numpy as np

from shelfline.llm.words import mix

ROOM = 1.5  # bits for each key still without a place
FINGERPRINT_SEED = 0x5851F42D4C957F2D


def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def fingerprints(keys: np.ndarray) -> np.ndarray:
    """32 further hash bits, to tell keys of the index from all others."""
    return (mix(keys ^ np.uint64(FINGERPRINT_SEED)) >> np.uint64(32)).astype(np.uint32)


def build(keys: np.ndarray) -> dict[str, np.ndarray]:
    """The hash of distinct 64-bit ``keys`` as plain arrays."""
    keys, sizes, bits = keys.astype(np.uint64), [], []
    while len(keys):
        size = -(-int(len(keys) * ROOM + 1) // 64) * 64
        at = _places(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        bits.append(np.packbits(alone, bitorder="little").view("<u8"))
        keys = keys[~alone[at]]
    words = np.concatenate(bits) if bits else np.zeros(0, "<u8")
    ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    return {"sizes": np.array(sizes, np.int64), "words": words, "ranks": ranks}


def numbers(index: dict[str, np.ndarray], keys: np.ndarray) -> np.ndarray:
    """The number of each key. Keys that were not in the build get -1 or the
    number of another key, which its fingerprint then tells apart."""
    keys = keys.astype(np.uint64)
    out, open_, first = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
    for level, size in enumerate(index["sizes"].tolist()):
        at = _places(keys[open_], level, size) + first
        word, bit = index["words"][at >> 6], (at & 63).astype(np.uint64)
        hit = (word >> bit) & np.uint64(1) == 1
        below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
        out[open_[hit]] = (index["ranks"][at >> 6] + below)[hit]
        open_, first = open_[~hit], first + size
    return out
