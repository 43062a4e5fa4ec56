"""Removing lines that many documents share.

The distinct hashes of shared lines are split into shards. Each shard is a minimal perfect hash
over compact arrays (fingerprint, document count, last document), and documents look their line
hashes up in those arrays; line texts are never joined or shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm import perfect_hash
from screenline.llm.tables import written
from screenline.llm.words import hashes, in_slices, owner, texts_of
from screenline.operators.lookups import bounded_broadcast
from screenline.tables import read_table

WHITE = " \t\n\x0b\f\r"
KEYS_PER_SHARD = 250_000
PROBES_PER_TASK = 250_000


def line_keys(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """``(starts, keys)``: the lines of each text, stripped at both ends, A-Z in lower case."""
    lines = pc.split_pattern(texts, "\n")
    return lines.offsets.to_numpy() - lines.offsets[0].as_py(), pc.ascii_lower(pc.utf8_trim(lines.flatten(), WHITE))


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """``(doc, key, mark)``: two independent hashes of every line key that is long enough."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, "text"):
            starts, keys = line_keys(texts_of(batch))
            long = pc.greater_equal(pc.utf8_length(keys), min_chars)
            row, keys = owner(starts)[long.to_numpy(zero_copy_only=False)], keys.filter(long)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc").take(pa.array(row)), pa.array(hashes(keys).view(np.int64)),
                 pa.array(hashes(keys, 1).view(np.int64))], names=["doc", "key", "mark"])

    return docs.mapInArrow(run, "doc long, key long, mark long").distinct()


def _build_shard(rows: pa.Table) -> pa.Table:
    """One row with a shard's perfect hash and the arrays that it indexes."""
    keys = rows["key"].to_numpy().view(np.uint64)
    sizes, bits = perfect_hash.build(keys)
    at = perfect_hash.index(sizes, bits, keys)
    arrays = []
    for name in ("mark", "n_docs", "last_doc"):
        out = np.empty(len(keys), np.int64)
        out[at] = rows[name].to_numpy()
        arrays.append(out.tobytes())
    return pa.table({"shard": rows["shard"][:1], "sizes": [sizes.tobytes()], "bits": [bits.tobytes()],
                     "marks": [arrays[0]], "counts": [arrays[1]], "last_docs": [arrays[2]]})


INDEX_SCHEMA = "shard long, sizes binary, bits binary, marks binary, counts binary, last_docs binary"


def _probe(lines: pa.Table, shard: pa.Table) -> pa.Table:
    """The lines whose key is in the shard and that stand in another document than the last."""
    if not shard.num_rows or not lines.num_rows:
        return lines.select(["doc", "key"]).slice(0, 0)
    part = {name: np.frombuffer(shard[name][0].as_py(), np.uint8 if name == "bits" else np.int64)
            for name in ("sizes", "bits", "marks", "last_docs")}
    at = perfect_hash.index(part["sizes"], part["bits"], lines["key"].to_numpy().view(np.uint64))
    known = (at >= 0) & (part["marks"][at] == lines["mark"].to_numpy())
    last = pc.equal(lines["doc"], pa.array(part["last_docs"][at]))
    return lines.select(["doc", "key"]).filter(pc.and_(pa.array(known), pc.invert(pc.fill_null(last, False))))


def shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``(doc, gone)``: for each document the hashes of the line keys that it must lose.

    ``docs`` has ``doc`` (long) and ``text``.
    """
    lines = written(_line_hashes(docs, min_chars), "line-hashes")
    total = lines.count()
    keys = written(lines.groupBy("key", "mark").agg(F.count(F.lit(1)).alias("n_docs"), F.max("doc").alias("last_doc"))
                   .where(F.col("n_docs") >= min_docs), "shared-lines")
    shards = max(1, -(-keys.count() // KEYS_PER_SHARD))
    shard = F.pmod(F.col("key"), F.lit(shards)).alias("shard")
    # Every line is looked up, and one line may stand in a third of all documents: a shard is
    # copied to as many tasks as its lookups need.
    copies = bounded_broadcast(written(
        keys.groupBy(shard).agg(F.ceil((F.sum("n_docs") + total / shards) / PROBES_PER_TASK).alias("copies")), "line-shards"))
    index = (keys.select(shard, "*").groupBy("shard").applyInArrow(_build_shard, INDEX_SCHEMA)
             .join(copies, "shard").withColumn("copy", F.explode(F.sequence(F.lit(0).cast("long"), F.col("copies") - 1))).drop("copies"))
    lookups = (lines.select(shard, "*").join(copies, "shard")
               .withColumn("copy", F.pmod(F.xxhash64("doc"), F.col("copies"))).drop("copies"))
    found = (lookups.groupBy("shard", "copy").cogroup(index.groupBy("shard", "copy"))
             .applyInArrow(_probe, "doc long, key long"))
    return found.groupBy("doc").agg(F.collect_set("key").alias("gone"))


def _without(text: str, keys: list[int], hashed: np.ndarray) -> tuple[str, int]:
    gone = np.isin(hashed, keys)
    return "\n".join(line for line, g in zip(text.split("\n"), gone) if not g), int(gone.sum())


def drop_shared_lines(docs: DataFrame, min_chars: int = 20, min_docs: int = 3, doc_id: str = "doc_id",
                      text: str = "text") -> DataFrame:
    """``docs`` without shared lines, and ``n_lines``, ``n_dropped`` as two more columns.

    A line's key is the line without ASCII white space at both ends and with A-Z in lower case.
    Keys of at least ``min_chars`` code points found in at least ``min_docs`` documents lose all
    their lines except in the document with the largest id; the other lines stay as they are,
    joined by ``\\n``. ``n_lines`` counts the lines before that. Null and empty texts are one
    empty line. Rows with the same id are one document; rows without an id are one document that
    never is the last. Columns of ``docs`` named ``n_lines`` or ``n_dropped`` are replaced.
    """
    carried = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    schema = docs.select(*carried).schema.add("n_lines", "long").add("n_dropped", "long")
    gone = shared_lines(docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text")), min_chars, min_docs)
    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in carried]).alias("row"), F.col(doc_id).cast("long").alias("id"))
    joined = whole.join(gone, F.col("id").eqNullSafe(F.col("doc")), "left").select("row.*", F.col("gone").alias("_gone"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            texts = texts_of(batch, text)
            starts, keys = line_keys(texts)
            dropped = np.zeros(len(texts), np.int64)
            losing = np.flatnonzero(batch.column("_gone").is_valid().to_numpy(zero_copy_only=False))
            if len(losing):
                new = batch.column(text).to_pylist()
                for i in losing:
                    hashed = hashes(keys.slice(starts[i], starts[i + 1] - starts[i])).view(np.int64)
                    new[i], dropped[i] = _without(texts[int(i)].as_py(), batch.column("_gone")[int(i)].as_py(), hashed)
                texts = pa.array(new, pa.string())
            else:
                texts = batch.column(text)
            yield pa.RecordBatch.from_arrays(
                [*(texts if c == text else batch.column(c) for c in carried), pa.array(np.diff(starts), pa.int64()),
                 pa.array(dropped)], names=schema.names)

    return joined.mapInArrow(run, schema)


def line_dedup_digest(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's line counts and the hash of what is left of it."""
    kept = drop_shared_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
