"""Arrow and numpy helpers shared by the corpus operators: slices, words, lines and hashes.

Documents reach Python in Arrow batches. Each helper works on a slice of a few megabytes of
text, so memory stays bounded however long single documents are, and on integer ids of the
slice's distinct words, so the work per occurrence stays inside numpy.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SLICE_BYTES = 4 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)


def in_slices(batches: Iterable[pa.RecordBatch], column: str, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in order, cut so that ``column`` holds about ``limit`` bytes per slice.

    A single value above the limit gets a slice of its own; nulls count as empty.
    """
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // limit
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
        for a, b in zip(cuts, cuts[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> pa.Array:
    """The text column without nulls: a missing text is an empty one."""
    return pc.fill_null(batch.column(column).cast(pa.string()), "")


def word_ids(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(starts, ids, words)``: document ``i`` has the words ``words[ids[starts[i]:starts[i + 1]]]``.

    Words are runs of characters other than ASCII white space.
    """
    parts = pc.ascii_split_whitespace(texts)
    flat = parts.flatten()
    keep = pc.binary_length(flat).to_numpy(zero_copy_only=False) > 0
    before = np.concatenate([[0], np.cumsum(keep)])
    starts = before[parts.offsets.to_numpy() - parts.offsets[0].as_py()]
    coded = flat.filter(pa.array(keep)).dictionary_encode()
    return starts, coded.indices.to_numpy().astype(np.int64), coded.dictionary


def owner(starts: np.ndarray) -> np.ndarray:
    """For each flattened element the number of the row that holds it."""
    return np.repeat(np.arange(len(starts) - 1), np.diff(starts))


def hashes(values: pa.Array, seed: int = 0) -> np.ndarray:
    """A 64-bit hash of each value's bytes."""
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter((digest(v, seed) for v in values.cast(pa.binary()).to_pylist()), np.uint64, len(values))


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(starts: np.ndarray, word_hash: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, hashes)`` of each row's distinct word shingles, sorted within the row.

    A row with fewer words than ``width`` has its whole word sequence as its only shingle; a
    row without words has none. ``word_hash`` holds one hash per word occurrence.
    """
    count = np.diff(starts)
    n = len(word_hash)
    row, at = owner(starts), np.arange(n)
    code = np.zeros(n, np.uint64)
    for k in range(width):
        code[: n - k] = code[: n - k] * MIX + word_hash[k:]
    full = at + width <= starts[1:][row]
    short = np.flatnonzero((count > 0) & (count < width))
    for i in short:
        c = np.uint64(count[i])
        for h in word_hash[starts[i]:starts[i + 1]]:
            c = np.uint64((int(c) * int(MIX) + int(h)) & 0xFFFFFFFFFFFFFFFF)
        code[starts[i]] = c
        full[starts[i]] = True
    row, code = row[full], mix(code[full])
    order = np.lexsort((code, row))
    row, code = row[order], code[order]
    first = np.ones(len(row), bool)
    first[1:] = (row[1:] != row[:-1]) | (code[1:] != code[:-1])
    row, code = row[first], code[first]
    return np.concatenate([[0], np.cumsum(np.bincount(row, minlength=len(count)))]).astype(np.int64), code


def codes(*columns: np.ndarray) -> np.ndarray:
    """One integer per position that is equal where all ``columns`` are equal."""
    out = columns[0]
    for column in columns[1:]:
        out = pd.factorize(out)[0].astype(np.int64) * (int(column.max(initial=0)) + 1) + column
    return out
