"""Language identification by a small convolutional network over bytes.

Filters of several widths slide over byte embeddings of a fixed-length window, each keeps its
largest response, and a softmax turns them into probabilities. The network is trained here with
numpy on labelled texts; a text's languages are averaged over windows that cover all of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.words import in_slices, texts_of
from screenline.tables import read_table

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12            # per width
DIMENSIONS = 6          # of a byte's embedding
SAMPLE = 6_000          # labelled texts to learn from, at most
UNKNOWN = "und"


def windows(data: np.ndarray, start: int, length: int) -> np.ndarray:
    """Windows over ``data[start:start + length]``; the last ends with the text, a short text is padded with zeros."""
    if length < WINDOW:
        return np.pad(data[start:start + length], (0, WINDOW - length))[None]
    at = np.minimum(np.arange(0, length, WINDOW), length - WINDOW) + start
    return data[at[:, None] + np.arange(WINDOW)]


@dataclass
class Network:
    """All filters as one matrix over the widest span; narrower ones have zeros at its end."""

    languages: list[str]
    bytes_: np.ndarray      # (256, DIMENSIONS)
    filters: np.ndarray     # (max(WIDTHS) * DIMENSIONS, len(WIDTHS) * FILTERS)
    offset: np.ndarray
    out: np.ndarray
    bias: np.ndarray

    def pooled(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``(largest response, where, spans)`` of every filter in every window."""
        x = self.bytes_[rows]
        x = np.pad(x, ((0, 0), (0, max(WIDTHS) - 1), (0, 0)))
        spans = np.lib.stride_tricks.sliding_window_view(x.reshape(len(rows), -1), max(WIDTHS) * DIMENSIONS, axis=1)[:, ::DIMENSIONS]
        response = spans.reshape(-1, spans.shape[-1]) @ self.filters
        response = response.reshape(len(rows), WINDOW, -1)
        return response.max(1), response, spans

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        logit = np.maximum(self.pooled(rows)[0] + self.offset, 0) @ self.out + self.bias
        logit = np.exp(logit - logit.max(1, keepdims=True))
        return logit / logit.sum(1, keepdims=True)


def train(rows: np.ndarray, language: np.ndarray, steps: int = 900, batch: int = 64, seed: int = 5) -> Network:
    """A network from windows and their languages; every language is drawn equally often."""
    names, label = np.unique(language.astype(str), return_inverse=True)
    rng = np.random.default_rng(seed)
    span, count = max(WIDTHS) * DIMENSIONS, len(WIDTHS) * FILTERS
    allowed = np.concatenate([np.repeat(np.arange(span)[:, None] < w * DIMENSIONS, FILTERS, 1) for w in WIDTHS], 1)
    net = Network([str(n) for n in names], rng.normal(0, 0.5, (256, DIMENSIONS)).astype(np.float32),
                  (rng.normal(0, 0.3, (span, count)) * allowed).astype(np.float32), np.zeros(count, np.float32),
                  rng.normal(0, 0.1, (count, len(names))).astype(np.float32), np.zeros(len(names), np.float32))
    weights = [net.bytes_, net.filters, net.offset, net.out, net.bias]
    first, second = ([np.zeros_like(w) for w in weights] for _ in range(2))
    members = [np.flatnonzero(label == k) for k in range(len(names))]
    for t in range(1, steps + 1 if len(names) > 1 else 1):
        chosen = np.array([rng.choice(members[k]) for k in rng.integers(0, len(names), batch)])
        x, y = rows[chosen], label[chosen]
        top, response, spans = net.pooled(x)
        where = response.argmax(1)
        hidden = np.maximum(top + net.offset, 0)
        p = hidden @ net.out + net.bias
        p = np.exp(p - p.max(1, keepdims=True))
        p /= p.sum(1, keepdims=True)
        p[np.arange(batch), y] -= 1
        p /= batch
        back = (p @ net.out.T) * (hidden > 0)
        picked = spans[np.arange(batch)[:, None], where]                       # (batch, filters, span)
        to_bytes = np.zeros_like(net.bytes_)
        share = back[..., None] * net.filters.T                                # gradient of every picked span
        for j in range(max(WIDTHS)):
            inside = where + j < WINDOW
            np.add.at(to_bytes, x[np.arange(batch)[:, None], np.minimum(where + j, WINDOW - 1)][inside],
                      share[..., j * DIMENSIONS:(j + 1) * DIMENSIONS][inside])
        grads = [to_bytes, np.einsum("bfs,bf->sf", picked, back) * allowed, back.sum(0), hidden.T @ p, p.sum(0)]
        for w, g, m, v in zip(weights, grads, first, second):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= (0.01 * m / (1 - 0.9 ** t) / (np.sqrt(v / (1 - 0.99 ** t)) + 1e-8)).astype(np.float32)
    return net


def learn(docs: DataFrame, sample: int = SAMPLE) -> Network:
    """A network from ``docs(doc_id, text, lang)``; beyond ``sample`` rows, those with the smallest hash of their id.

    Each text gives up to four windows from anywhere in it. Languages are balanced in training.
    """
    chosen = (docs.where("lang is not null and doc_id is not null").select("doc_id", F.xxhash64("doc_id").alias("order")).distinct()
              .orderBy("order", "doc_id").limit(sample).select("doc_id"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, lang = [], []
            for text, language in zip(batch.column("text").to_pylist(), batch.column("lang").to_pylist()):
                data = np.frombuffer(text.encode(), np.uint8)
                cut = windows(data, 0, len(data))
                cut = cut[:: -(-len(cut) // 4)]
                kept += [row.tobytes() for row in cut]
                lang += [language] * len(cut)
            yield pa.RecordBatch.from_arrays([pa.array(kept, pa.binary()), pa.array(lang, pa.string())], names=["window", "lang"])

    found = (docs.where(r"text rlike '\\p{L}' and lang is not null").select("doc_id", "text", "lang").join(F.broadcast(chosen), "doc_id")
             .select("text", "lang").mapInArrow(run, "window binary, lang string").orderBy("window", "lang").toPandas())
    rows = np.frombuffer(b"".join(found.window), np.uint8).reshape(-1, WINDOW)
    return train(rows, found.lang.to_numpy())


def identify(docs: DataFrame, net: Network, text: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the language's mean probability over the whole text.

    Texts that are null or have no letter are ``und`` with score 0, and so is every text if the
    network knows no language. Columns of ``docs`` with these names are replaced.
    """
    carried = [c for c in docs.columns if c not in ("lang_pred", "score")]
    schema = docs.select(*carried).schema.add("lang_pred", "string").add("score", "double")
    names = np.array([*net.languages, UNKNOWN], object)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text, 1 << 20):
            texts = texts_of(batch, text)
            lettered = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False) & bool(net.languages)
            _, offsets, data = texts.buffers()
            at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
            flat = np.frombuffer(data or b"", np.uint8)
            best, score = np.full(len(texts), len(names) - 1), np.zeros(len(texts))
            rows = np.flatnonzero(lettered)
            if len(rows):
                cut = [windows(flat, at[i], at[i + 1] - at[i]) for i in rows]
                first = np.cumsum([0, *map(len, cut)])
                cut = np.concatenate(cut)
                p = np.concatenate([net.probabilities(cut[i:i + 64]) for i in range(0, len(cut), 64)])
                mean = np.add.reduceat(p.astype(np.float64), first[:-1]) / np.diff(first)[:, None]
                best[rows], score[rows] = mean.argmax(1), np.minimum(mean.max(1), 1.0)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), pa.array(names[best], pa.string()), pa.array(score)], names=schema.names)

    return docs.select(*carried).mapInArrow(run, schema)


def part_of(doc_id: str, parts: int) -> Column:
    """Which of ``parts`` parts a document belongs to, by its id."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), F.lit(parts))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, folder, "documents")
    net = learn(docs.select("doc_id", "text", "lang").where(part_of("doc_id", 4) != 2))
    return identify(docs.select("doc_id", (part_of("doc_id", 4) == 2).alias("held_out"), "text"), net).select("doc_id", "held_out", "lang_pred", "score")
