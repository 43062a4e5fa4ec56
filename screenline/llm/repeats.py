"""Removing long passages that occur more than once, byte for byte, anywhere in a corpus.

A sparse suffix array finds them. Of the windows of ``length`` bytes, those that share the smallest
hash of a short gram form one record; equal windows have equal grams, so only the suffixes that
start at these grams are sorted. Tasks write sorted runs in which each suffix keeps what differs
from the one before it. Runs are merged by a loser tree that carries the known common prefixes and
compares bytes only after them, and neighbours that share a gram are checked for equal windows.

Grams that very many records share would fill one task. Their windows are dealt by a hash of the
whole window instead, each once per slice of text, so they spread over all tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.tables import written
from screenline.llm.words import in_slices, mix, texts_of
from screenline.tables import read_table

GRAM = 20
SLICE = 1 << 20
RUN = 60_000                  # suffixes per sorted run
BYTES_PER_PART = 24 << 20     # text whose suffixes meet in one merge
BATCH = 4 << 20               # bytes of repeated suffixes that are checked at once
FREQUENT = 20_000             # records of one gram, above which its windows are dealt by themselves
COUNTED = 16                  # one in so many records is counted to find these grams
WINDOWS_PER_SHARD = 2_000_000

_FACTOR = 0x5851F42D4C957F2D
_BYTE = np.random.default_rng(13).integers(0, 1 << 63, 256).astype(np.uint64) * np.uint64(2) + np.uint64(1)


def packer() -> pa.Codec:
    """Compression of the runs; made where it is used, as it can't travel with a task."""
    return pa.Codec("zstd", compression_level=7)


def rolling(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of ``data[i:i + length]`` for every ``i``."""
    n = len(data)
    if n < length:
        return np.zeros(0, np.uint64)
    power = np.full(n + 1, _FACTOR, np.uint64)
    power[0] = 1
    np.multiply.accumulate(power, out=power)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[data] * power[:-1], out=total[1:])
    # Every start is brought to the power of the last one, and from there to power zero.
    back = np.uint64(pow(_FACTOR, length - n, 1 << 64))
    return mix((total[length:] - total[:-length]) * power[: n - length + 1][::-1] * back)


def _sliding(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def records(data: np.ndarray, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(text, first, last, gram)`` of runs of windows with the same smallest gram.

    Windows that start at ``first`` to ``last`` in ``data`` lie in one text and hold the gram at
    ``gram``. Texts are ``data[at[i]:at[i + 1]]``.
    """
    hashed = rolling(data, GRAM)
    bits = np.uint64(max(1, len(data)).bit_length())
    least = _sliding(hashed >> bits << bits | np.arange(len(hashed), dtype=np.uint64), length - GRAM + 1) if len(data) >= length else hashed[:0]
    gram = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    start = np.arange(len(gram))
    text = np.searchsorted(at, start, "right") - 1
    inside = start + length <= at[1:][text] if len(start) else np.zeros(0, bool)
    start, text, gram = start[inside], text[inside], gram[inside]
    new = np.flatnonzero(np.r_[True, (gram[1:] != gram[:-1]) | (text[1:] != text[:-1])]) if len(start) else np.zeros(0, np.int64)
    last = np.r_[new[1:], len(start)] - 1
    return text[new], start[new], start[last] if len(new) else start[:0], gram[new]


def common(a: bytes, b: bytes, known: int) -> int:
    """The length of the common prefix of ``a`` and ``b``, of which ``known`` bytes are known."""
    end = min(len(a), len(b))
    if a[known:end] == b[known:end]:
        return end
    while a[known:known + 16] == b[known:known + 16]:
        known += 16
    while a[known] == b[known]:
        known += 1
    return known


def encode_run(suffixes: list[bytes]) -> bytes:
    """Sorted suffixes as common prefix lengths, lengths and what follows the prefix, compressed."""
    shared = [0, *(common(a, b, 0) for a, b in zip(suffixes, suffixes[1:]))]
    head = np.array([shared[: len(suffixes)], [len(s) for s in suffixes]], np.int32)
    body = head.tobytes() + b"".join(s[k:] for s, k in zip(suffixes, shared))
    return len(suffixes).to_bytes(4, "little") + len(body).to_bytes(8, "little") + packer().compress(body, asbytes=True)


def decode_run(run: bytes) -> Iterator[tuple[int, bytes]]:
    """``(bytes shared with the suffix before, suffix)`` in order."""
    n, size = int.from_bytes(run[:4], "little"), int.from_bytes(run[4:12], "little")
    body = packer().decompress(run[12:], size, asbytes=True)
    head = np.frombuffer(body, np.int32, 2 * n).tolist()
    at, suffix = 8 * n, b""
    for shared, length in zip(head[:n], head[n:]):
        suffix = suffix[:shared] + body[at:at + length - shared]
        at += length - shared
        yield shared, suffix


def merge(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """``(bytes shared with the suffix before, run, suffix)`` of all runs in one order.

    A loser tree. Every waiting suffix knows how much it shares with the last winner that passed
    it. Of two suffixes the one that shares more with the last output comes first; only if both
    share equally much are bytes compared, and only from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, -1, b"")
    streams = [iter(r) for r in runs]

    def following(run: int):
        found = next(streams[run], None) if 0 <= run < len(streams) else None
        return (found[0], run, found[1]) if found else done

    def play(a, b):
        """``(winner, loser)``, the loser with what it shares with the winner."""
        if a[1] < 0 or b[1] < 0:
            return (b, a) if a[1] < 0 else (a, b)
        if a[0] != b[0]:
            return (a, b) if a[0] > b[0] else (b, a)
        x, y = a[2], b[2]
        k = common(x, y, a[0])
        first = k == len(x) or (k < len(y) and x[k] < y[k])
        return (a, (k, b[1], y)) if first else (b, (k, a[1], x))

    waiting = [done] * size
    level = [following(r) for r in range(size)]
    while len(level) > 1:
        half = len(level) // 2
        for i in range(half):
            level[i], waiting[half + i] = play(level[2 * i], level[2 * i + 1])
        level = level[:half]
    top = level[0]
    while top[1] >= 0:
        yield top
        node, top = (size + top[1]) // 2, following(top[1])
        while node:
            top, waiting[node] = play(top, waiting[node])
            node //= 2


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(data, at, row)`` of each slice: text ``i`` is ``data[at[i]:at[i + 1]]`` and stands in ``row[i]``."""
    for batch in in_slices(batches, "text", SLICE):
        texts = texts_of(batch)
        _, offsets, body = texts.buffers()
        at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
        yield np.frombuffer(body or b"", np.uint8)[at[0]:at[-1]], at - at[0], batch.column("row").to_numpy()


def frequent_grams(keyed: DataFrame, length: int) -> frozenset[bytes]:
    """The grams of about ``FREQUENT`` records or more in ``keyed(row, text)``. They only decide how work is dealt."""
    every = COUNTED

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for data, at, row in _cut(batches):
            text, first, _, gram = records(data, at, length)
            chosen = gram[mix(row[text].view(np.uint64) + first.astype(np.uint64)) % np.uint64(every) == 0]
            raw = data.tobytes()
            yield pa.RecordBatch.from_arrays([pa.array([raw[g:g + GRAM] for g in chosen.tolist()], pa.binary())], names=["gram"])

    found = keyed.select("row", "text").mapInArrow(run, "gram binary").groupBy("gram").count().where(F.col("count") * every >= FREQUENT)
    return frozenset(bytes(r.gram) for r in found.collect())


def _windows(length: int, frequent: frozenset[bytes]):
    """One row per slice: the records of frequent grams and the hashes of all their windows, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (data, at, row) in enumerate(_cut(batches)):
            text, first, last, gram = records(data, at, length)
            raw = data.tobytes()
            chosen = np.array([raw[g:g + GRAM] in frequent for g in gram.tolist()], bool)
            if chosen.any():
                text, first, size = text[chosen], first[chosen], (last - first + 1)[chosen]
                start = np.arange(size.sum()) + np.repeat(first - np.cumsum(size) + size, size)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([(TaskContext.get().partitionId() << 32) + i]), pa.array([len(start)])] + [
                        pa.array([x.tobytes()], pa.binary()) for x in (row[text], first - at[text], size, rolling(data, length)[start])],
                    names=["slice", "n", "rows", "firsts", "sizes", "hashes"])

    return run


def _deal(shards: int):
    """A slice's distinct windows by shard of the hash range, and whether they occur in it more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
        for batch in batches:
            for name, hashed in zip(batch.column("slice").to_pylist(), batch.column("hashes").to_pylist()):
                kinds, count = np.unique(np.frombuffer(hashed, np.uint64), return_counts=True)
                cuts = np.searchsorted(kinds, borders)
                part = lambda x: pa.array([v.tobytes() for v in np.split(x, cuts)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(range(shards), pa.int64()), pa.array([name] * shards, pa.int64()), part(kinds), part(count > 1)],
                                                 names=["shard", "slice", "hashes", "many"])

    return run


def _again(rows: pa.Table) -> pa.Table:
    """For every slice those of its windows in a shard that occur more than once anywhere."""
    parts = [np.frombuffer(x, np.uint64) for x in rows["hashes"].to_pylist()]
    kinds, at, count = np.unique(np.concatenate(parts), return_inverse=True, return_counts=True)
    again = count > 1
    again[at[np.frombuffer(b"".join(rows["many"].to_pylist()), bool)]] = True
    masks = np.split(again[at], np.cumsum([len(p) for p in parts])[:-1])
    return pa.table({"slice": rows["slice"], "again": pa.array([p[m].tobytes() for p, m in zip(parts, masks)], pa.binary())})


def _covered(length: int):
    """What the repeated windows of each record cover; they all hold its gram, so it is one stretch."""
    def run(rows: pa.Table, again: pa.Table) -> pa.Table:
        out = [np.zeros((0, 3), np.int64)]
        known = np.frombuffer(b"".join(again["again"].to_pylist()), np.uint64)
        for row in rows.to_pylist():
            where, first, size = (np.frombuffer(row[c], np.int64) for c in ("rows", "firsts", "sizes"))
            start = np.cumsum(size) - size
            found = np.flatnonzero(np.isin(np.frombuffer(row["hashes"], np.uint64), known))
            low, high = np.searchsorted(found, start), np.searchsorted(found, start + size)
            some = high > low
            a, b = found[low[some]] - start[some], found[high[some] - 1] - start[some]
            out.append(np.column_stack([where[some], first[some] + a, first[some] + b + length]))
        found = np.concatenate(out)
        return pa.table({"row": found[:, 0], "first": found[:, 1], "end": found[:, 2]})

    return run


def frequent_stretches(keyed: DataFrame, length: int, frequent: frozenset[bytes]) -> DataFrame:
    """``(row, first, end)``: what repeated windows with one of the ``frequent`` grams cover."""
    slices = written(keyed.select("row", "text").mapInArrow(_windows(length, frequent), "slice long, n long, rows binary, firsts binary, sizes binary, hashes binary"),
                     "frequent-windows")
    shards = max(1, -(-(slices.agg(F.sum("n")).first()[0] or 0) // WINDOWS_PER_SHARD))
    again = (slices.select("slice", "hashes").mapInArrow(_deal(shards), "shard long, slice long, hashes binary, many binary")
             .groupBy("shard").applyInArrow(_again, "slice long, again binary"))
    return slices.groupBy("slice").cogroup(again.groupBy("slice")).applyInArrow(_covered(length), "row long, first long, end long")


def _runs(length: int, parts: int, frequent: frozenset[bytes]):
    """Sorted runs of a task's records without those of ``frequent`` grams, one row per run and part.

    Records with the same bytes are written once, with all their places.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[bytes, bytes], list[tuple[int, int]]] = {}

        def flush():
            by_part: dict[int, list] = {}
            for key in sorted(held):
                part = int.from_bytes(hashlib.blake2b(key[0][:GRAM], digest_size=8).digest(), "little") % parts
                by_part.setdefault(part, []).append(key)
            for part, keys in by_part.items():
                places = [held[k] for k in keys]
                before = b"".join(k[1] for k in keys)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part], pa.int64())] + [pa.array([v], pa.binary()) for v in (
                        encode_run([k[0] for k in keys]), np.array([len(k[1]) for k in keys], np.int32).tobytes(),
                        packer().compress(before, asbytes=True), np.array([len(p) for p in places], np.int32).tobytes(),
                        np.array([x for p in places for x in p], np.int64).tobytes())],
                    names=["part", "suffixes", "before_sizes", "before", "counts", "places"])
            held.clear()

        for data, at, row in _cut(batches):
            raw = data.tobytes()
            for text, first, last, gram in zip(*(x.tolist() for x in records(data, at, length))):
                if raw[gram:gram + GRAM] not in frequent:
                    held.setdefault((raw[gram:last + length], raw[first:gram]), []).append((row[text], first - at[text]))
            if len(held) > RUN:
                yield from flush()
        yield from flush()

    return run


def _equal_windows(found: list[tuple[bytes, bool]], length: int) -> Iterator[tuple[int, int] | None]:
    """For each record the first and the end of what its repeated windows cover, or None."""
    size = np.array([len(text) for text, _ in found])
    ends = np.cumsum(size)
    hashed = rolling(np.frombuffer(b"".join(text for text, _ in found), np.uint8), length)
    owner = np.repeat(np.arange(len(found)), size)[: len(hashed)]
    inside = np.flatnonzero(np.arange(len(hashed)) + length <= ends[owner])
    _, code, count = np.unique(hashed[inside], return_inverse=True, return_counts=True)
    again = inside[(count[code] > 1) | np.array([many for _, many in found])[owner[inside]]]
    who = owner[again]
    low, high = np.searchsorted(who, np.arange(len(found))), np.searchsorted(who, np.arange(len(found)), "right")
    for i, (a, b) in enumerate(zip(low, high)):
        start = ends[i] - size[i]
        yield (int(again[a] - start), int(again[b - 1] - start + length)) if b > a else None


def _find(length: int):
    """Merges the runs of a part and returns the covered stretches, as places in texts."""
    def run(rows: pa.Table) -> pa.Table:
        before, places = [], []
        for row in rows.select(["before_sizes", "before", "counts", "places"]).to_pylist():
            cut = np.concatenate([[0], np.cumsum(np.frombuffer(row["before_sizes"], np.int32))])
            before.append((cut, packer().decompress(row["before"], int(cut[-1]), asbytes=True)))
            cut = np.concatenate([[0], np.cumsum(np.frombuffer(row["counts"], np.int32))])
            places.append((cut, np.frombuffer(row["places"], np.int64).reshape(-1, 2)))
        out, group, held, size, next_ = [], [], [], 0, [0] * len(places)

        def settle():
            for (_, where), span in zip(held, _equal_windows([(text, len(where) > 1) for text, where in held], length)):
                if span:
                    out.append(np.column_stack([where[:, 0], where[:, 1] + span[0], where[:, 1] + span[1]]))

        def close():
            if len(group) > 1 or (group and places[group[0][0]][0][group[0][1] + 1] - places[group[0][0]][0][group[0][1]] > 1):
                for r, i, suffix in group:
                    (cut, text), (spots, where) = before[r], places[r]
                    held.append((text[cut[i]:cut[i + 1]] + suffix, where[spots[i]:spots[i + 1]]))
                    yield len(held[-1][0])

        for shared, r, suffix in merge([decode_run(x) for x in rows["suffixes"].to_pylist()]):
            if shared < GRAM:
                size += sum(close())
                group = []
                if size > BATCH:
                    settle()
                    held, size = [], 0
            group.append((r, next_[r], suffix))
            next_[r] += 1
        sum(close())
        if held:
            settle()
        found = np.concatenate(out) if out else np.zeros((0, 3), np.int64)
        return pa.table({"row": found[:, 0], "first": found[:, 1], "end": found[:, 2]})

    return run


def drop_repeats(docs: DataFrame, length: int = 200, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept``, the bytes that are left.

    A byte goes if it lies in a string of ``length`` bytes that also starts anywhere else, in the
    same text or another. Strings are judged on the texts as they are, never across texts, and
    overlaps count. Null texts are empty. ``n_spans`` counts the removed stretches. Cuts may fall
    inside a character, so ``kept`` is binary. Columns of ``docs`` with these names are replaced.
    """
    if length < 2 * GRAM:
        raise ValueError(f"length must be at least {2 * GRAM}")
    added = ("n_bytes", "n_removed", "n_spans", "kept")
    carried = [c for c in docs.columns if c not in added]
    schema = docs.select(*carried).schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    # Rows that are alike in every column share their stretches.
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("doc"), F.col(f"`{text}`").alias("text"))
    keyed = whole.withColumn("row", F.xxhash64("doc"))
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = frequent_grams(keyed, length)
    runs = keyed.select("row", "text").mapInArrow(_runs(length, max(1, -(-size // BYTES_PER_PART)), frequent),
                                                  "part long, suffixes binary, before_sizes binary, before binary, counts binary, places binary")
    found = runs.groupBy("part").applyInArrow(_find(length), "row long, first long, end long")
    if frequent:
        found = found.union(frequent_stretches(keyed, length, frequent))
    found = written(found, "repeated-stretches")
    stretches = found.groupBy("row").agg(F.collect_set(F.struct("first", "end")).alias("stretches")).select(
        F.col("row").alias("of"), F.col("stretches.first").alias("firsts"), F.col("stretches.end").alias("ends"))
    joined = keyed.join(stretches, F.col("row") == F.col("of"), "left").select("doc.*", F.col("firsts").alias("_firsts"), F.col("ends").alias("_ends"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            out = []
            for value, firsts, ends in zip(texts_of(batch, text).to_pylist(), *(batch.column(c) for c in ("_firsts", "_ends"))):
                data = value.encode()
                removed, spans, kept, at = 0, 0, [], 0
                if firsts.is_valid:
                    a, b = np.sort(firsts.values.to_numpy()), np.sort(ends.values.to_numpy())
                    opens = np.flatnonzero(np.r_[True, a[1:] > b[:-1]])
                    for first, end in zip(a[opens].tolist(), b[np.r_[opens[1:] - 1, len(b) - 1]].tolist()):
                        kept.append(data[at:first])
                        removed, spans, at = removed + end - first, spans + 1, end
                out.append((len(data), removed, spans, b"".join([*kept, data[at:]])))
            columns = zip(*out)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *(pa.array(c, k) for c, k in zip(columns, (pa.int64(), pa.int64(), pa.int64(), pa.binary())))],
                names=schema.names)

    return joined.mapInArrow(run, schema)


def repeat_digest(spark: SparkSession, folder: str) -> DataFrame:
    """What each document loses to passages of 200 bytes that occur elsewhere, and the hash of the rest."""
    left = drop_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
