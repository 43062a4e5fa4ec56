"""Mixing documents to target token totals with soft domain membership.

A softmax classifier learns domains from a labelled table and gives every document posterior
probabilities. Projected-gradient least squares then finds a rate per document, at least zero, so
that the expected tokens of each domain match their targets. Each step is one aggregate over a
narrow table; rates are never collected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from screenline.llm.tables import written
from screenline.llm.words import hashes, in_slices, owner, texts_of, word_ids
from screenline.tables import read_table

BUCKETS = 1 << 18          # hashed lower-case words, and the last SHAPES for the shape of a text
SHAPES = 64
SYMBOLS = r"[#*$%&|<>]"
FEATURES = 256             # words kept per domain, by how much their presence tells
SAMPLE = 20_000            # labelled documents that the classifier learns from, at most
STEPS = 40
TOKENS_KEPT = {"good": 1.0, "poor": 0.25, "toxic": 0.0}


def presence(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(rows, buckets, n_words)``: each text's distinct hashed words, letters and digits only, and its shape.

    The shape is the number of words, the share of distinct ones and that of symbols, in steps.
    """
    starts, ids, words = word_ids(texts)
    bucket = (hashes(pc.replace_substring_regex(pc.utf8_lower(words), r"^[^\pL\pN]+|[^\pL\pN]+$", "")) % np.uint64(BUCKETS - SHAPES)).astype(np.int64)
    pair, n = np.unique(owner(starts) * BUCKETS + bucket[ids]), np.diff(starts)
    worded = np.flatnonzero(n)
    count, distinct = n[worded], np.bincount(pair // BUCKETS, minlength=len(n))[worded]
    symbols = pc.count_substring_regex(texts, SYMBOLS).to_numpy(zero_copy_only=False)[worded]
    steps = [np.minimum(np.log2(count), 20), 21 + 10 * distinct / count, 32 + np.minimum(10 * symbols / count, 30)]
    shape = [worded * BUCKETS + BUCKETS - SHAPES + step.astype(np.int64) for step in steps]
    pair = np.sort(np.concatenate([pair, *shape]))
    return pair // BUCKETS, pair % BUCKETS, n


@dataclass
class Classifier:
    """Softmax regression over the presence of selected hashed words and shapes."""

    domains: list[str]
    column: np.ndarray     # by bucket: its feature, or -1
    weight: np.ndarray
    bias: np.ndarray

    def posteriors(self, rows: np.ndarray, buckets: np.ndarray, n: int) -> np.ndarray:
        feature = self.column[buckets]
        known = feature >= 0
        logit = np.tile(self.bias, (n, 1))
        for k in range(len(self.domains)):
            logit[:, k] += np.bincount(rows[known], self.weight[feature[known], k], n)
        logit = np.exp(logit - logit.max(1, keepdims=True))
        return logit / logit.sum(1, keepdims=True)


def fit(buckets: list[np.ndarray], domain: np.ndarray, steps: int = 300, decay: float = 1e-3) -> Classifier:
    """A classifier from each document's buckets and its domain. Without documents there are no domains."""
    names, label = np.unique(domain.astype(str), return_inverse=True)
    if not len(names):
        return Classifier([], np.full(BUCKETS, -1), np.zeros((0, 0)), np.zeros(0))
    row = np.repeat(np.arange(len(buckets)), [len(b) for b in buckets])
    flat = np.concatenate(buckets).astype(np.int64) if len(row) else row
    share = np.zeros((len(names), BUCKETS))
    size = np.bincount(label, minlength=len(names))
    for k in range(len(names)):
        share[k] = np.bincount(flat[label[row] == k], minlength=BUCKETS)
    rest = (share.sum(0) - share) / np.maximum(size.sum() - size, 1)[:, None]
    share /= size[:, None]
    telling = (share - rest) ** 2 / (share + rest + 1 / len(buckets))
    chosen = np.unique(np.argsort(-telling, axis=1, kind="stable")[:, :FEATURES])
    column = np.full(BUCKETS, -1)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(buckets), len(chosen)), np.float32)
    known = column[flat] >= 0
    x[row[known], column[flat[known]]] = 1
    y = np.eye(len(names), dtype=np.float32)[label]
    each = np.float32(1 / len(buckets))
    w, b = np.zeros((len(chosen), len(names)), np.float32), np.zeros(len(names), np.float32)
    moments = [np.zeros_like(w), np.zeros_like(w), np.zeros_like(b), np.zeros_like(b)]
    for t in range(1, steps + 1):
        p = x @ w + b
        p = np.exp(p - p.max(1, keepdims=True))
        error = (p / p.sum(1, keepdims=True) - y) * each
        for value, grad, i in ((w, x.T @ error + decay * w / len(names), 0), (b, error.sum(0), 2)):
            moments[i] = 0.9 * moments[i] + 0.1 * grad
            moments[i + 1] = 0.99 * moments[i + 1] + 0.01 * grad ** 2
            value -= 0.05 * moments[i] / (1 - 0.9 ** t) / (np.sqrt(moments[i + 1] / (1 - 0.99 ** t)) + 1e-8)
    return Classifier([str(n) for n in names], column, w.astype(np.float64), b.astype(np.float64))


def learn(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Classifier:
    """A classifier from at most ``sample`` documents with a domain in ``labels(doc_id, domain)``.

    Beyond that many, those with the smallest hash of their id. Only the hashed words of these
    documents reach the driver.
    """
    chosen = (labels.where("domain is not null and doc_id is not null").groupBy("doc_id").agg(F.min("domain").alias("domain"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows, buckets, n = presence(texts_of(batch))
            cuts = np.searchsorted(rows, np.arange(len(n) + 1))
            parts = [buckets[a:b].astype(np.int32).tobytes() for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("domain"), pa.array(parts, pa.binary())], names=["domain", "buckets"])

    known = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "domain")
    found = known.mapInArrow(run, "domain string, buckets binary").toPandas()
    return fit([np.frombuffer(b, np.int32) for b in found.buckets], found.domain.to_numpy())


def with_posteriors(docs: DataFrame, model: Classifier) -> DataFrame:
    """``docs`` with ``_tokens``, the number of words, and ``_domains``, the posteriors in the model's order."""
    schema = docs.select("*").schema.add("_tokens", "long").add("_domains", ArrayType(DoubleType()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            rows, buckets, n = presence(texts_of(batch))
            p = model.posteriors(rows, buckets, len(n)) if model.domains else np.zeros((len(n), 0))
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(n) + 1) * p.shape[1], pa.int32()), pa.array(p.reshape(-1)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(n, pa.int64()), lists], names=schema.names)

    return docs.mapInArrow(run, schema)


def rate(residuals: list[list[float]]) -> Column:
    """A document's rate after the steps so far, from its posteriors."""
    moves = np.array(residuals)

    @F.arrow_udf("double")
    def value(domains: pa.Array) -> pa.Array:
        out = np.ones(len(domains))
        shares = domains.flatten().to_numpy().reshape(len(out), -1)
        for move in moves:
            out = np.maximum(0.0, out - shares @ move)
        return pa.array(out)

    return value("_domains") if len(moves) else F.lit(1.0)


def solve(rows: DataFrame, domains: list[str], kept: dict[str, float], steps: int = STEPS) -> tuple[Column, dict[str, tuple[float, float]]]:
    """``(rate, totals)`` for rows with ``_tokens`` and ``_domains``.

    Minimises the squared relative distance between each domain's expected tokens and its target,
    ``kept`` times the expected tokens at hand; domains missing in ``kept`` stay as they are.
    Starts from one copy of every document, so documents of domains on target keep a rate near
    one. ``totals`` holds the reached and the wanted tokens per domain.
    """
    sums = lambda r: [F.coalesce(F.sum(r * F.col("_tokens") * F.col("_domains")[k]), F.lit(0.0)).alias(str(k)) for k in range(len(domains))]
    if not domains:
        return F.lit(1.0), {}
    mass = np.array(rows.agg(*sums(F.lit(1.0))).first(), float)
    target = mass * [kept.get(d, 1.0) for d in domains]
    scale = np.where(mass > 0, mass, 1.0)
    residuals: list[list[float]] = []
    reached = mass
    for _ in range(steps):
        gap = (reached - target) / scale
        if np.abs(gap).max() < 1e-3:
            break
        # With relative residuals the curvature is at most one, so the step is the gap itself.
        residuals.append([float(g) for g in gap])
        reached = np.array(rows.agg(*sums(rate(residuals))).first(), float)
    return rate(residuals), {d: (float(a), float(b)) for d, a, b in zip(domains, reached, target)}


def document_rates(docs: DataFrame, labels: DataFrame, kept: dict[str, float] = TOKENS_KEPT, sample: int = SAMPLE) -> DataFrame:
    """``docs`` with ``_tokens``, ``_domains`` and ``rate``, the expected copies in the mixture.

    ``labels`` has ``doc_id`` and ``domain``. Without a labelled document every rate is one. Null
    and empty texts have no tokens and the posteriors of a text without known words.
    """
    model = learn(docs, labels, sample)
    rows = written(with_posteriors(docs, model), "posteriors")
    found, _ = solve(rows.select("_tokens", "_domains"), model.domains, kept)
    names = F.array(*[F.lit(d) for d in model.domains]) if model.domains else F.lit(None).cast("array<string>")
    return rows.withColumn("rate", found).withColumn("_names", names)


def mixed(docs: DataFrame, labels: DataFrame, kept: dict[str, float] = TOKENS_KEPT, near: float = 0.1) -> DataFrame:
    """The mixture: every document as often as its rate says, with its columns unchanged.

    The fraction of a rate is drawn by the hash of the document's id, so a run repeats itself.
    Rates less than ``near`` below one are one: documents that belong clearly to a domain on target
    stay.
    """
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), "doc_id", "text")
    rows = document_rates(packed, labels, kept)
    drawn = F.floor(F.col("rate") + F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 20)) / (1 << 20))
    copies = F.when(F.col("rate").between(1 - near, 1), 1).otherwise(drawn).cast("int")
    return rows.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), copies))).select("row.*")


def label_domains(labels: DataFrame) -> DataFrame:
    """``(doc_id, domain)`` from quality and toxicity labels: toxic, poor or good."""
    domain = F.when(F.col("toxic") == 1, "toxic").when(F.col("quality") == 0, "poor").when(F.col("quality") == 1, "good")
    return labels.select("doc_id", domain.alias("domain"))


def domain_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's domain posteriors and its rate in the mixture."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = document_rates(docs, label_domains(read_table(spark, folder, "labels")))
    return rows.select("doc_id", F.col("_tokens").alias("n_tokens"), F.map_from_arrays("_names", "_domains").alias("domains"), "rate")
