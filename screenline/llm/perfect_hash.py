"""A minimal perfect hash over 64-bit keys, built and probed with numpy.

Level by level, keys that alone hit a bit of the level's bit array keep it and the others go on
to the next level. A key's index is the number of set bits before its own.
"""

from __future__ import annotations

import numpy as np

from screenline.llm.words import mix

BITS_PER_KEY = 2
LEVELS = 48


def _position(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix(keys + np.uint64((level + 1) * 0xD6E8FEB86659FD93 % (1 << 64))) % np.uint64(size)).astype(np.int64)


def build(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(sizes, bits)`` for distinct ``keys``: bits per level, and all levels' bits packed."""
    sizes, levels = [], []
    while len(keys):
        if len(sizes) == LEVELS:
            raise ValueError("keys are not distinct")
        size = max(64, BITS_PER_KEY * len(keys))
        at = _position(keys, len(sizes), size)
        alone = np.bincount(at, minlength=size) == 1
        sizes.append(size)
        levels.append(alone)
        keys = keys[~alone[at]]
    return np.array(sizes, np.int64), np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8)


def index(sizes: np.ndarray, bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Each key's index, from 0 to the number of built keys; -1 for some keys never built.

    A key that wasn't built may get any index: compare a stored fingerprint.
    """
    flat = np.unpackbits(bits, count=int(sizes.sum())).astype(bool)
    rank = np.cumsum(flat)
    out = np.full(len(keys), -1, np.int64)
    open_, start = np.arange(len(keys)), 0
    for level, size in enumerate(sizes):
        at = start + _position(keys[open_], level, int(size))
        hit = flat[at]
        out[open_[hit]] = rank[at[hit]] - 1
        open_, start = open_[~hit], start + int(size)
    return out
