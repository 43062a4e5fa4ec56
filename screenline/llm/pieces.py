"""Unigram segmentation of texts into SentencePiece pieces, and back.

The pieces of a ``.model`` file become a double-array trie. Texts are cut where a space follows
another character, which no piece spans, and each distinct unit of a slice is segmented once by a
Viterbi search that walks all units together. Characters without a piece fall back to bytes.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType
from sentencepiece import SentencePieceProcessor

from screenline.llm.words import in_slices, texts_of
from screenline.tables import read_table

MARKER = "▁"
SLICE = 1 << 20      # of text; a task's arrays take some hundred times as much
UNKNOWN_PENALTY = 10.0


@dataclass
class Vocabulary:
    """Pieces as bytes with a space for the marker, their log scores, and the trie over them.

    From trie state ``s`` byte ``c`` leads to ``t = base[s] + c + 1`` if ``check[t] == s``;
    ``piece[t]`` is the id of the piece that ends there, or -1. ``byte_ids[c]`` is byte ``c``'s piece.
    """

    text: list[bytes]
    score: np.ndarray
    byte_ids: np.ndarray
    base: np.ndarray
    check: np.ndarray
    piece: np.ndarray

    @property
    def unknown(self) -> float:
        return float(self.score.min()) - UNKNOWN_PENALTY


def double_array(entries: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(base, check, piece)`` of a trie over the keys of ``entries``."""
    children: list[dict[int, int]] = [{}]
    ends = {}
    for key, value in entries.items():
        node = 0
        for byte in key:
            node = children[node].setdefault(byte + 1, len(children))
            if node == len(children):
                children.append({})
        ends[node] = value
    size = 4 * len(children) + 1024
    base, check, piece = np.zeros(size, np.int32), np.full(size, -1, np.int32), np.full(size, -1, np.int32)
    used = bytearray(size)
    used[0] = 1
    # Single children fill the first gap; nodes with more look from ``wide`` on, which moves up
    # as the part before it gets crowded.
    free, wide, queue = 257, 257, [(0, 0)]
    for node, state in queue:
        labels = sorted(children[node])
        if not labels:
            continue
        while used[free]:
            free += 1
        start = tried = free if len(labels) == 1 else max(free, wide)
        while used[start] or any(used[start - labels[0] + c] for c in labels[1:]):
            start += 1
        if len(labels) > 1 and start - tried > 12:
            wide = start
        base[state] = start - labels[0]
        for c in labels:
            target = int(base[state]) + c
            used[target], check[target] = 1, state
            piece[target] = ends.get(children[node][c], -1)
            queue.append((children[node][c], target))
    return base, check, piece


def vocabulary(pieces: list[tuple[str, float]], byte_ids: list[int], skip: frozenset[int] = frozenset()) -> Vocabulary:
    """A vocabulary of ``(piece, log score)`` by id; ids in ``skip`` are never produced from text.

    ``byte_ids`` are the ids of the 256 byte pieces. A marker after another character raises
    ``ValueError``: texts are cut there.
    """
    text = [piece.replace(MARKER, " ").encode() for piece, _ in pieces]
    for value, i in enumerate(byte_ids):
        text[i] = bytes([value])
    never = skip | set(byte_ids)
    entries = {key: i for i, key in enumerate(text) if i not in never}
    if any(b" " in key.lstrip(b" ") for key in entries):
        raise ValueError("a piece holds a space after another character")
    score = np.array([s for _, s in pieces], np.float64)
    ordinary = [i for i in range(len(text)) if i not in never]
    score[list(never)] = score[ordinary].min()
    return Vocabulary(text, score, np.array(byte_ids, np.int32), *double_array(entries))


def load(path: str) -> Vocabulary:
    """The vocabulary of a ``.model`` file with byte pieces.

    Unigram models hold log probabilities. In merge models the score is the order of merging,
    which becomes a log probability by Zipf's law.
    """
    model = SentencePieceProcessor(model_file=path)
    ids = range(len(model))
    score = np.array([model.get_score(i) for i in ids])
    bytes_ = [i for i in ids if model.is_byte(i)]
    skip = frozenset(i for i in ids if model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
    ordinary = [i for i in ids if not model.is_byte(i) and i not in skip and score[i] > -1e8]
    if all(score[i] == round(score[i]) for i in ordinary):
        rank = np.where(score > -1e8, -score, 0)
        score = -np.log(rank + 2) - np.log(np.log(len(model)))
    return vocabulary([(model.id_to_piece(i), float(score[i])) for i in ids], bytes_, skip)


def segment(units: pa.Array, vocab: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """``(starts, ids)``: the best-scoring pieces of each unit; of equal ones, longer pieces come last."""
    _, offsets, data = units.buffers()
    at = np.frombuffer(offsets, np.int32)[units.offset:units.offset + len(units) + 1].astype(np.int64)
    text = np.frombuffer(data, np.uint8)[at[0]:at[-1]].astype(np.int32) if data is not None else np.zeros(0, np.int32)
    at = at - at[0]
    n, lengths = len(text), np.diff(at)
    unit = np.repeat(np.arange(len(units)), lengths)
    end = at[1:][unit]
    starts_char = (text & 0xC0) != 0x80
    char_bytes = np.select([text < 0x80, text < 0xE0, text < 0xF0], [1, 2, 3], 4)

    # All pieces that start at each character, found by walking the trie from everywhere at once.
    begin = np.flatnonzero(starts_char)
    state, edges, alone = np.zeros(len(begin), np.int64), [], ~starts_char
    depth = 0
    while len(begin):
        target = vocab.base[state] + text[begin + depth] + 1
        ok = vocab.check[target] == state
        begin, state = begin[ok], target[ok].astype(np.int64)
        depth += 1
        found = vocab.piece[state]
        hit = found >= 0
        edges.append((begin[hit], begin[hit] + depth, found[hit]))
        alone[begin[hit][char_bytes[begin[hit]] == depth]] = True
        more = begin + depth < end[begin]
        begin, state = begin[more], state[more]
    lost = np.flatnonzero(~alone)
    edges.append((lost, lost + char_bytes[lost], np.full(len(lost), -1, np.int32)))
    source, target, piece = (np.concatenate(x) for x in zip(*edges))

    # Best score up to each position, one step per position inside the units.
    local = target - at[:-1][unit[source]]
    # One number per edge sorts by place in the unit, then end, then start: faster than three keys.
    order = np.argsort((local * (n + 1) + target) * (depth + 5) - (target - source))
    source, target, piece, local = source[order], target[order], piece[order], local[order]
    gain = np.where(piece < 0, vocab.unknown, vocab.score[piece])
    first = np.flatnonzero(np.r_[True, target[1:] != target[:-1]]) if len(target) else np.zeros(0, np.int64)
    group = np.cumsum(np.r_[True, target[1:] != target[:-1]]) - 1 if len(target) else first
    steps = np.searchsorted(local[first], np.arange(1, int(lengths.max(initial=0)) + 2))
    # Units follow each other without a gap, so a position is both an end and the next start:
    # a start's score counts as zero at the beginning of its unit.
    best, back = np.zeros(n + 1), np.zeros(n + 1, np.int64)
    opens = np.zeros(n + 1, bool)
    opens[at[:-1][lengths > 0]] = True
    for a, b in zip(steps, steps[1:]):
        if a == b:
            continue
        low, high = first[a], first[b] if b < len(first) else len(target)
        value = np.where(opens[source[low:high]], 0.0, best[source[low:high]]) + gain[low:high]
        top = np.maximum.reduceat(value, first[a:b] - low)
        winner = np.where(value == top[group[low:high] - a], np.arange(low, high), len(target))
        to = target[first[a:b]]
        best[to], back[to] = top, np.minimum.reduceat(winner, first[a:b] - low)

    chosen = np.zeros(n + 1, bool)
    here = at[1:][lengths > 0]
    while len(here):
        chosen[here] = True
        before = source[back[here]]
        here = before[~opens[before]]
    ends = np.flatnonzero(chosen)
    edge = back[ends]
    ids, from_ = piece[edge], source[edge]
    size = np.where(ids < 0, char_bytes[from_] if n else 0, 1)
    out = np.repeat(ids, size)
    inner = np.arange(len(out)) - np.repeat(np.cumsum(size) - size, size)
    spelled = out < 0
    out[spelled] = vocab.byte_ids[text[(np.repeat(from_, size) + inner)[spelled]]]
    count = np.bincount(unit[from_], size, len(units)).astype(np.int64)
    return np.concatenate([[0], np.cumsum(count)]), out


def encode(texts: pa.Array, vocab: Vocabulary) -> pa.ListArray:
    """The piece ids of each text, as if a space stood before it; none for an empty text."""
    parts = pc.split_pattern(texts, " ")
    words = parts.flatten()
    starts = parts.offsets.to_numpy() - parts.offsets[0].as_py()
    # Runs of spaces belong to the word after them, or end the text as a unit of their own.
    last = np.zeros(len(words), bool)
    last[starts[1:] - 1] = True
    closes = last | (pc.binary_length(words).to_numpy(zero_copy_only=False) > 0)
    at = np.flatnonzero(closes)
    spaces = np.diff(np.r_[-1, at])
    units = pc.binary_join_element_wise(pc.binary_repeat(pa.array([b" "]).take(pa.array(np.zeros(len(at), np.int64))), pa.array(spaces)),
                                        words.take(pa.array(at)).cast(pa.binary()), b"").dictionary_encode()
    row_starts = np.concatenate([[0], np.cumsum(closes)])[starts]
    cuts, ids = segment(units.dictionary, vocab)
    code = units.indices.to_numpy().astype(np.int64)
    size = np.diff(cuts)[code]
    empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    size[row_starts[:-1][empty]] = 0
    ends = np.cumsum(size)
    flat = ids[np.arange(int(ends[-1]) if len(ends) else 0) + np.repeat(cuts[code] - (ends - size), size)]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], ends])[row_starts], pa.int32()), pa.array(flat, pa.int32()))


def decode(ids: pa.ListArray, vocab: Vocabulary) -> pa.Array:
    """The texts that the pieces spell, without the space before the first; binary, as bytes may be cut off."""
    pieces = pa.array(vocab.text, pa.binary()).take(ids.flatten())
    ends = np.frombuffer(pieces.buffers()[1], np.int32)[: len(pieces) + 1] if len(pieces) else np.zeros(1, np.int32)
    starts = ids.offsets.to_numpy() - ids.offsets[0].as_py()
    at = ends[starts].astype(np.int64)
    full = np.diff(at) > 0
    data = np.delete(np.frombuffer(pieces.buffers()[2] or b"", np.uint8)[: at[-1]], at[:-1][full])
    at -= np.concatenate([[0], np.cumsum(full)])
    return pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(at.astype(np.int32)), pa.py_buffer(data)])


def encode_texts(docs: DataFrame, model_path: str, text: str = "text", keep: Sequence[str] | None = None) -> DataFrame:
    """``docs`` with ``piece_ids``, ``n_pieces`` and ``exact``, which says that decoding gives the text back.

    The model file is read once here and its pieces travel with the tasks. Null texts count as
    empty and have no pieces. Columns of ``docs`` with these names are replaced.
    """
    vocab = load(model_path)
    added = ("piece_ids", "n_pieces", "exact")
    carried = [c for c in (docs.columns if keep is None else keep) if c not in added]
    schema = docs.select(*carried).schema.add("piece_ids", ArrayType(IntegerType())).add("n_pieces", "long").add("exact", "boolean")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text, SLICE):
            texts = texts_of(batch, text)
            ids = encode(texts, vocab)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), ids, pc.list_value_length(ids).cast(pa.int64()),
                 pc.equal(decode(ids, vocab), texts.cast(pa.binary()))], names=schema.names)

    return docs.select(*dict.fromkeys([*carried, text])).mapInArrow(run, schema)


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's pieces."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return encode_texts(docs, default_model(), keep=["doc_id"]).select("doc_id", "n_pieces", "exact", "piece_ids")
