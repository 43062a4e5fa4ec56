"""Scoring texts by how likely they are, against word counts and a subword model.

Texts are read once: each slice of a few megabytes keeps its distinct words and how often every
document uses them. The words' counts are summed in shards of the hash range and travel back to
the slices as arrays, one entry per slice and word, so even the most frequent word stays small.

The subword model learns from every training text. Its piece statistics are summed over all tasks;
its weights are trained in rounds, in which each task goes on from the same weights over its own
texts and the results are averaged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm import attention, pieces
from screenline.llm.language import part_of
from screenline.llm.tables import written
from screenline.llm.words import hashes, in_slices, owner, texts_of, word_ids
from screenline.tables import read_table

SLICE = 1 << 20
STEPS = 1_200             # training steps of the subword model, at least; small corpora are read repeatedly
WIDEST = 256              # windows per training step, at most
ROUNDS = 6                # how often the tasks' weights are averaged
BYTES_PER_TASK = 8 << 20  # of piece ids that a task learns from, at least: each task passes on whole arrays
PARTS = 16                # pieces in which arrays are summed over the tasks
FAN = 64                  # arrays that are summed at once
WORDS_PER_SHARD = 1_000_000


def subwords(texts: pa.Array, vocab: pieces.Vocabulary) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """``(starts, ids, words, piece_starts, piece_ids)``: words, and the pieces of every text."""
    starts, ids, words = word_ids(pc.ascii_lower(texts))
    cuts, flat = pieces.segment(pc.binary_join_element_wise(b" ", words.cast(pa.binary()), b""), vocab)
    size = np.diff(cuts)[ids]
    ends = np.concatenate([[0], np.cumsum(size)])
    spelled = flat[np.arange(ends[-1]) + np.repeat(cuts[ids] - ends[:-1], size)]
    return starts, ids, words, ends[starts], spelled


def summed(rows: DataFrame, tasks: int, fold: Callable[[Iterator[pa.RecordBatch]], np.ndarray | None]) -> np.ndarray | None:
    """The sum of the flat arrays that ``fold`` makes of the rows of up to ``tasks`` tasks, in the tasks' order; None if there are none.

    Arrays are summed in ``PARTS`` pieces and in levels of ``FAN`` tasks, so no group grows with the number of tasks.
    """
    schema = "part long, task long, sums binary"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = fold(batches)
        if found is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(PARTS), pa.int64()), pa.array([TaskContext.get().partitionId()] * PARTS, pa.int64()),
                                              pa.array([x.tobytes() for x in np.array_split(found, PARTS)], pa.binary())], names=["part", "task", "sums"])

    def add(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("task")
        total = sum(np.frombuffer(x.as_py()) for x in rows["sums"])
        return pa.table({"part": rows["part"][:1], "task": pc.divide(rows["task"][:1], FAN), "sums": pa.array([total.tobytes()], pa.binary())})

    sums = rows.mapInArrow(run, schema)
    while True:
        sums = sums.groupBy("part", F.floor(F.col("task") / FAN)).applyInArrow(add, schema)
        tasks = -(-tasks // FAN)
        if tasks <= 1:
            break
    found = sums.collect()
    return np.concatenate([np.frombuffer(r.sums) for r in sorted(found, key=lambda r: r.part)]) if found else None


def _pieces(batch: pa.RecordBatch, end: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``(starts, ids, held_out)`` of each slice in ``batch``."""
    kind = np.min_scalar_type(end)
    for ids, sizes, held in zip(*(batch.column(c) for c in ("pieces", "piece_sizes", "held_out"))):
        yield (np.concatenate([[0], np.cumsum(np.frombuffer(sizes.as_py(), np.int64))]), np.frombuffer(ids.as_py(), kind).astype(np.int64),
               np.array(held.as_py(), bool))


def _lines(batches: Iterator[pa.RecordBatch], end: int) -> Iterator[np.ndarray]:
    """The training texts of each slice as one sequence, with ``end`` before and after each."""
    for batch in batches:
        for starts, ids, held in _pieces(batch, end):
            if not held.all():
                yield np.concatenate([[end], *(x for i in np.flatnonzero(~held) for x in (ids[starts[i]:starts[i + 1]], [end]))]).astype(np.int64)


def learn(slices: DataFrame, end: int, steps: int = STEPS) -> attention.Model:
    """A subword model from all texts of ``slices`` that are not held out, each piece predicted at least once."""
    size = slices.agg(F.sum(F.octet_length("pieces"))).first()[0] or 0
    tasks = max(1, -(-size // BYTES_PER_TASK))
    texts = slices.select("pieces", "piece_sizes", "held_out").coalesce(tasks)
    window = attention.WINDOW

    def count(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
        total = None
        for line in _lines(batches, end):
            found = np.append(attention.tally(line, end + 1), -(-(len(line) - 1) // window))
            total = found if total is None else total + found
        return total

    found = summed(texts, tasks, count)
    if found is None:
        return attention.untrained(np.zeros((end + 1, 1 + attention.SIGNS)))
    model, windows = attention.untrained(found[:-1].reshape(end + 1, -1)), int(found[-1])
    batch = min(WIDEST, max(attention.BATCH, windows // max(1, steps)))
    passes = max(1, -(-steps * batch // windows))

    def descent(turn: int, model: attention.Model):
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
            """Batches of windows; over all rounds each window comes ``passes`` times."""
            left = np.zeros((0, window + 1), np.int64)
            for i, line in enumerate(_lines(batches, end)):
                # A sequence shorter than a window goes round, from its last end to its first text.
                line = np.resize(line[:-1], max(len(line), window + 1))
                at = np.minimum(np.arange(0, len(line) - 1, window), len(line) - 1 - window)
                order = np.random.default_rng(i).permutation(len(at) * passes)[turn::ROUNDS] % len(at)
                left = np.concatenate([left, line[at[order][:, None] + np.arange(window + 1)]])
                full = len(left) // batch * batch
                yield from left[:full].reshape(-1, batch, window + 1)
                left = left[full:]
            if len(left):
                yield left

        def run(batches: Iterator[pa.RecordBatch]) -> np.ndarray | None:
            own = attention.Model([w.copy() for w in model.weights], model.group, model.within)
            done = attention.descend(own, rows(batches))
            return np.concatenate([[1.0], *(w.reshape(-1) for w in own.weights)]) * done if done else None

        return run

    for turn in range(ROUNDS):
        total = summed(texts, tasks, descent(turn, model))
        if total is not None:
            cuts = np.cumsum([w.size for w in model.weights])[:-1]
            flat = (total[1:] / total[0]).astype(np.float32)
            model = attention.Model([x.reshape(w.shape) for x, w in zip(np.split(flat, cuts), model.weights)], model.group, model.within)
    return model


def _with_scores(model: attention.Model):
    """The slices with the subword model's score of each document instead of its pieces."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [(attention.log_probabilities(model, starts, ids) / np.log(10)).tobytes() for starts, ids, _ in _pieces(batch, model.end)]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in KEPT), pa.array(scores, pa.binary())], names=[*KEPT, "scores"])

    return run


def _slices(vocab: pieces.Vocabulary):
    """One row per slice: its documents, their pieces, its sorted distinct words and who uses them how often."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, batch in enumerate(in_slices(batches, "text", SLICE)):
            starts, ids, words, piece_starts, piece_ids = subwords(texts_of(batch), vocab)
            hashed, at = np.unique(hashes(words), return_inverse=True)
            ids = at[ids] if len(ids) else ids
            used, times = np.unique(owner(starts) * max(1, len(hashed)) + ids, return_counts=True)
            user, word = used // max(1, len(hashed)), used % max(1, len(hashed))
            train = ~batch.column("held_out").to_numpy(zero_copy_only=False)
            learned = np.bincount(word[train[user]], times[train[user]], len(hashed)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (
                (TaskContext.get().partitionId() << 32) + i, len(hashed), int(learned.sum() + train.sum()), int(train.sum()))] + [
                pa.array([v], pa.binary()) for v in (
                    hashed.tobytes(), learned.tobytes(), np.bincount(user, minlength=len(starts) - 1).astype(np.int32).tobytes(),
                    word.astype(np.int32).tobytes(), times.astype(np.int32).tobytes(), np.diff(starts).tobytes(),
                    piece_ids.astype(np.min_scalar_type(len(vocab.text))).tobytes(), np.diff(piece_starts).astype(np.int64).tobytes())] + [
                pa.array([batch.column("doc_id").to_pylist()], pa.list_(pa.int64())), pa.array([(~train).tolist()], pa.list_(pa.bool_()))],
                names=["slice", "n_words", "train_tokens", "train_docs", "words", "learned", "users", "used", "times", "sizes", "pieces",
                       "piece_sizes", "doc_ids", "held_out"])

    return run


SLICES = ("slice long, n_words long, train_tokens long, train_docs long, words binary, learned binary, users binary, used binary, "
          "times binary, sizes binary, pieces binary, piece_sizes binary, doc_ids array<long>, held_out array<boolean>")
KEPT = ["slice", "users", "used", "times", "sizes", "doc_ids", "held_out"]


def _deal(shards: int):
    """A slice's words by shard of the hash range, in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        borders = np.array([(k << 64) // shards for k in range(1, shards)], np.uint64)
        for batch in batches:
            for name, words, learned in zip(*(batch.column(c).to_pylist() for c in ("slice", "words", "learned"))):
                words, learned = np.frombuffer(words, np.uint64), np.frombuffer(learned, np.int64)
                cuts = [0, *np.searchsorted(words, borders), len(words)]
                full = [k for k in range(shards) if cuts[k + 1] > cuts[k]]
                part = lambda x: pa.array([x[cuts[k]:cuts[k + 1]].tobytes() for k in full], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(full, pa.int64()), pa.array([name] * len(full), pa.int64()), part(words), part(learned)],
                                                 names=["shard", "slice", "words", "learned"])

    return run


def _count(rows: pa.Table) -> pa.Table:
    """Every slice's words of a shard with their counts over all slices; the number of known words in the first row."""
    parts = [np.frombuffer(x, np.uint64) for x in rows["words"].to_pylist()]
    kinds, at = np.unique(np.concatenate(parts), return_inverse=True)
    count = np.zeros(len(kinds), np.int64)
    np.add.at(count, at, np.frombuffer(b"".join(rows["learned"].to_pylist()), np.int64))
    ends = np.cumsum([len(p) for p in parts])
    known = [int((count > 0).sum())] + [0] * (len(parts) - 1)
    return pa.table({"shard": rows["shard"], "slice": rows["slice"], "known": pa.array(known, pa.int64()),
                     "counts": pa.array([x.tobytes() for x in np.split(count[at], ends[:-1])], pa.binary())})


def _score(tokens: int, kinds: int, ends: int):
    """Per document the sums over its words, from a slice and the counts that came back to it."""
    def run(rows: pa.Table, counts: pa.Table) -> pa.Table:
        out = []
        back = counts.sort_by("shard")["counts"].to_pylist() if counts.num_rows else []
        count = np.frombuffer(b"".join(back), np.int64)
        value = np.log10((count + 1) / (tokens + kinds + 1))
        for row in rows.to_pylist():
            get = lambda name, kind: np.frombuffer(row[name], kind)
            user, used, times = np.repeat(np.arange(len(row["doc_ids"])), get("users", np.int32)), get("used", np.int32), get("times", np.int32)
            total = lambda weight: np.bincount(user, weight, len(row["doc_ids"]))
            out.append(pa.table({
                "doc_id": pa.array(row["doc_ids"], pa.int64()), "held_out": pa.array(row["held_out"], pa.bool_()), "n_tokens": get("sizes", np.int64) + 1,
                "n_known": total(times * (count[used] > 0)).astype(np.int64) + int(ends > 0), "train_tokens": np.full(len(row["doc_ids"]), tokens),
                "base_score": total(times * value[used]) + np.log10((ends + 1) / (tokens + kinds + 1)), "score": get("scores", np.float64)}))
        return pa.concat_tables(out)

    return run


SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


def score_texts(docs: DataFrame, model_path: str, steps: int = STEPS) -> DataFrame:
    """One row of ``SCORES`` for each row of ``docs(doc_id, text, held_out)``.

    Tokens are the white-space separated words with A-Z in lower case and one end per text; null
    texts have the end only. Both models learn from the rows that are not ``held_out``.
    ``base_score`` is the log10 probability of the tokens by their counts with one added;
    ``score`` is that of the subword model, which takes at least ``steps`` training steps. A word's
    count is kept by a 64-bit hash.
    """
    docs = docs.select("doc_id", "text", F.coalesce("held_out", F.lit(False)).alias("held_out"))
    vocab = pieces.load(model_path)
    slices = written(docs.mapInArrow(_slices(vocab), SLICES), "text-slices")
    model = learn(slices, len(vocab.text), steps)
    words, tokens, ends = (int(v or 0) for v in slices.agg(F.sum("n_words"), F.sum("train_tokens"), F.sum("train_docs")).first())
    shards = max(1, -(-words // WORDS_PER_SHARD))
    dealt = slices.select("slice", "words", "learned").mapInArrow(_deal(shards), "shard long, slice long, words binary, learned binary")
    counts = written(dealt.groupBy("shard").applyInArrow(_count, "shard long, slice long, known long, counts binary"), "word-counts")
    kinds = int(counts.agg(F.sum("known")).first()[0] or 0) + int(ends > 0)
    kept = slices.select(*KEPT, "pieces", "piece_sizes").mapInArrow(_with_scores(model), slices.select(*KEPT).schema.add("scores", "binary"))
    return kept.groupBy("slice").cogroup(counts.groupBy("slice")).applyInArrow(_score(tokens, kinds, ends), SCORES)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's scores, learned from six sevenths of the documents."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", (part_of("doc_id", 7) == 2).alias("held_out"))
    return score_texts(docs, pieces.default_model())
