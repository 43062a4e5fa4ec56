"""How the sources of a language differ in their use of terms.

Terms are counted by 64-bit digests: the shuffle of the counts moves fixed-width rows and no text.
A second look at the documents finds each digest's smallest and largest string. If they differ, the
digest stands for several terms and is split; otherwise the string is the term's name, which is
joined only to the rows that are returned.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from screenline.llm.tables import written
from screenline.llm.words import hashes, in_slices, owner, texts_of, word_ids
from screenline.operators.lookups import bounded_broadcast
from screenline.tables import read_table

MIN_DOCS = 10
TOP = 10
SLOTS = 1 << 20      # digests of common terms are told from others by a table of at most so many remainders
SEEN_TERMS = 1 << 18
CELLS = 1 << 20      # shares that are compared at once

# What each byte of a text becomes: A-Z in lower case, a blank where no term goes on.
TERM_BYTES = bytes(c + 32 if 0x41 <= c <= 0x5A else c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256))


def terms_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """``(starts, ids, terms)`` as in :func:`word_ids`; terms are runs of ASCII letters and characters beyond ASCII."""
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1]
    spaced = bytes(memoryview(data or b"")[ends[0]:ends[-1]]).translate(TERM_BYTES)
    return word_ids(pa.StringArray.from_buffers(len(texts), pa.py_buffer((ends - ends[0]).tobytes()), pa.py_buffer(spaced)))


def digests(terms: pa.Array, split: np.ndarray, bits: int) -> np.ndarray:
    """``bits`` bits of each term's hash, and a full second hash for digests in ``split``."""
    first = (hashes(terms) >> np.uint64(64 - bits)).view(np.int64)
    clash = np.isin(first, split)
    if clash.any():
        first[clash] = hashes(terms.filter(pa.array(clash)), seed=1).view(np.int64)
    return first


def _counts(split: np.ndarray, bits: int) -> Callable:
    """Occurrences and documents of every term by source, summed within each slice of text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            starts, ids, terms = terms_of(texts_of(batch))
            n_terms, who = max(len(terms), 1), batch.column("who").to_numpy()
            pairs, often = np.unique(owner(starts) * n_terms + ids, return_counts=True)
            sources, at = np.unique(who, return_inverse=True)
            cells, cell = np.unique(at[pairs // n_terms] * n_terms + pairs % n_terms, return_inverse=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(sources[cells // n_terms]), pa.array(digests(terms, split, bits)[cells % n_terms]),
                 pa.array(np.bincount(cell, often, len(cells)).astype(np.int64)), pa.array(np.bincount(cell, minlength=len(cells)))],
                names=["who", "digest", "n", "docs"])

    return run


def _names(split: np.ndarray, bits: int) -> Callable:
    """Each term with its digest, once for many slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[str] = set()
        for batch in in_slices(batches, "text"):
            terms = terms_of(texts_of(batch))[2]
            values = terms.to_pylist()
            terms = terms.filter(pa.array([v not in seen for v in values], pa.bool_()))
            if len(seen) > SEEN_TERMS:
                seen.clear()
            seen.update(values)
            yield pa.RecordBatch.from_arrays([pa.array(digests(terms, split, bits)), terms], names=["digest", "term"])

    return run


def _distances(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every two sources of a language the sum over the task's terms of how far their shares are apart."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = batch.column("lang").to_numpy(zero_copy_only=False)
        for lang in dict.fromkeys(langs):
            rows = batch.filter(pa.array(langs == lang))
            absent = np.array(rows.column("absent")[0].as_py(), np.int64)
            total = sums.setdefault(lang, np.zeros((len(absent), len(absent)), np.int64))
            height = max(1, CELLS // len(absent))
            for start in range(0, rows.num_rows, height):
                uses = rows.column("uses").slice(start, height)
                shares = np.tile(absent, (len(uses), 1))
                flat = uses.flatten()
                shares[owner(uses.offsets.to_numpy()), flat.field("at").to_numpy()] = flat.field("p").to_numpy()
                for i in range(1, len(absent)):
                    one, others = shares[:, i:i + 1], shares[:, :i]
                    total[i, :i] += ((one - others) ** 2 // (one + others)).sum(0)
    for lang, total in sums.items():
        a, b = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(a), pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])],
                                         names=["lang", "a", "b", "value"])


def _common_terms(docs: DataFrame, groups: DataFrame, min_docs: int, bits: int) -> tuple[DataFrame, DataFrame]:
    """``(terms, names)``: the terms kept by language with their uses by source, and the string of each digest."""
    docs = docs.join(bounded_broadcast(groups), ["lang", "source"]).select("who", "text")
    split = np.zeros(0, np.int64)
    while True:
        counts = docs.mapInArrow(_counts(split, bits), "who long, digest long, n long, docs long").groupBy("who", "digest").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
        terms = written(counts.join(bounded_broadcast(groups), "who").groupBy("lang", "digest")
                        .agg(F.sum("docs").alias("docs"), F.sum("n").alias("n"), F.collect_list(F.struct("at", "n")).alias("uses"))
                        .where(F.col("docs") >= min_docs), "terms")
        slots = terms.select(F.pmod("digest", F.lit(SLOTS)).alias("slot")).distinct()
        names = written(docs.mapInArrow(_names(split, bits), "digest long, term string").withColumn("slot", F.pmod("digest", F.lit(SLOTS)))
                        .join(F.broadcast(slots), "slot", "left_semi").groupBy("digest").agg(F.min("term").alias("term"), F.max("term").alias("last")), "term-names")
        clashes = names.where("term <> last").join(terms, "digest", "left_semi").select("digest").toPandas().digest.to_numpy(np.int64)
        if not len(clashes):
            return terms, names.select("digest", "term")
        split = np.union1d(split, clashes)


def source_divergence(docs: DataFrame, min_docs: int = MIN_DOCS, top: int = TOP, digest_bits: int = 64) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for the sources in ``docs(lang, source, text)``.

    A term is kept in a language if at least ``min_docs`` of its documents have it. A source's share of a
    term is one more than the whole part of 10**9 * (count + 2) / (N + 2 * V), for N uses of V kept terms;
    shares p and q are the whole part of (p - q)**2 / (p + q) apart. Part ``pair`` ranks a source's fellow
    sources by their summed distance over all terms. Part ``term`` names the ``top`` terms that the source
    uses more than its language does. Ranks go by falling value, then by item.

    Null texts, languages and sources are empty ones. Repeated rows count as documents of their own. A
    source without terms is compared like any other; an empty table gives no rows. Other columns are left
    out. Two terms that share a digest are told apart, so ``digest_bits`` changes the work, not the result.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    listed = docs.groupBy("lang").agg(F.array_sort(F.collect_set("source")).alias("sources"))
    groups = written(listed.select("lang", F.posexplode("sources").alias("at", "source")).withColumn("who", F.monotonically_increasing_id()), "sources")
    terms, names = _common_terms(docs, groups, min_docs, digest_bits)

    share = lambda n, total, v: f"1 + (1000000000 * cast({n} + 2 as decimal(20, 0))) div ({total} + 2 * {v})"
    used = terms.select("lang", F.explode("uses").alias("use")).groupBy("lang", "use.at").agg(F.sum("use.n").alias("total"))
    kept = terms.groupBy("lang").agg(F.count(F.lit(1)).alias("v"), F.sum("n").alias("n_lang"))
    totals = (groups.join(used, ["lang", "at"], "left").groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("at", "source", F.coalesce("total", F.lit(0)).alias("total")))).alias("sources"))
              .join(kept, "lang", "left"))
    totals = written(totals, "source-totals")
    shares = (terms.join(bounded_broadcast(totals), "lang")
              .select("lang", "digest", F.expr(share("n", "n_lang", "v")).alias("q"),
                      F.expr(f"transform(uses, u -> struct(u.at as at, {share('u.n', 'sources[u.at].total', 'v')} as p))").alias("uses"),
                      F.expr(f"transform(sources, s -> {share('0', 's.total', 'v')})").alias("absent")))

    half = shares.select("lang", "uses", "absent").mapInArrow(_distances, "lang string, a int, b int, value long").groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    both = half.union(half.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value"))
    named = totals.select("lang", F.explode("sources").alias("one"), "sources").select("lang", "one", F.explode("sources").alias("other")).where("one.at <> other.at")
    pairs = (named.select("lang", F.col("one.source").alias("source"), F.col("other.source").alias("item"), F.col("one.at").alias("a"), F.col("other.at").alias("b"))
             .join(both, ["lang", "a", "b"], "left").select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value")))

    ahead = (shares.select("lang", "digest", "q", F.explode("uses").alias("use")).where("use.p > q")
             .select("lang", F.col("use.at").alias("at"), "digest", F.expr("(use.p - q) * (use.p - q) div (use.p + q)").alias("value")))
    by_value = Window.partitionBy("lang", "at").orderBy(F.desc("value"))
    best = ahead.withColumn("place", F.rank().over(by_value)).where(F.col("place") <= top)
    best = (best.join(names, "digest").join(bounded_broadcast(groups), ["lang", "at"])
            .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item"))
    return pairs.unionByName(best).withColumn("rank", rank).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that mark each of them."""
    return source_divergence(read_table(spark, folder, "documents"))
