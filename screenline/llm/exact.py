"""Exact duplicates by radix partitioning: texts are split by successive bytes, most significant first.

A text is read as its length in bytes followed by the bytes themselves. Every pass takes the next
bytes of the texts that still share a part with another one and splits the parts by them. A text
alone in its part is unique; when a part's texts have ended, they are equal. Equality is decided by
the bytes, never by a digest, and only texts that still resemble another reach the next pass.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.tables import written
from screenline.llm.words import in_slices, texts_of
from screenline.tables import read_table

WIDTH = 32             # bytes that split the parts in the first pass; each later pass takes GROWTH times as many
GROWTH = 8
HOT_PARTS = 200        # a part with more than this fraction of the rows is dealt over several tasks
HOT_BYTES = 8 << 20    # the bytes of those parts that are broadcast, at most


def _normalised(batch: pa.RecordBatch) -> pa.Array:
    return pc.ascii_lower(texts_of(batch)).cast(pa.binary())


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        texts = _normalised(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pc.binary_length(texts).cast(pa.int64()), texts,
             pa.array([sha256(t.as_buffer() or b"").digest() for t in texts], pa.binary())],
            names=["doc", "part", "rest", "digest"])


def _heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches, "text"):
        texts = _normalised(batch)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), pc.binary_length(texts).cast(pa.int64()), pc.binary_slice(texts, 0, WIDTH)],
            names=["doc", "part", "digit"])


def _split(rows: DataFrame, heads: DataFrame, n_rows: int, width: int) -> DataFrame:
    """``rows(doc, part, rest, digest)`` after one more pass over the next ``width`` bytes.

    ``rest`` is null where the text is settled; ``keep_id`` and ``group_size`` then describe its copies.
    Parts that hold many of the rows are joined in pieces, so that no task gets a whole one.
    """
    hot = max(1, min(HOT_PARTS, HOT_BYTES // width))
    shared = written(heads.groupBy("part", "digit").agg(F.count(F.lit(1)).alias("n"), F.max("doc").alias("last")).where("n > 1")
                     .select("*", F.ceil(F.col("n") * hot / n_rows).cast("int").alias("pieces"),
                             F.monotonically_increasing_id().alias("next")), "parts")
    frequent = shared.where("pieces > 1").select("part", "digit", F.col("pieces").alias("of"))
    pieces = shared.withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1))).drop("pieces")
    at = (rows.withColumn("digit", F.substring("rest", 1, width))
          .join(F.broadcast(frequent), ["part", "digit"], "left")
          .withColumn("piece", F.pmod(F.xxhash64("doc"), F.coalesce("of", F.lit(1))).cast("int"))
          .join(pieces.hint("merge"), ["part", "digit", "piece"], "left"))
    going_on = F.col("n").isNotNull() & (F.octet_length("rest") > width)
    return at.select("doc", "digest", F.col("next").alias("part"), F.when(going_on, F.substring("rest", width + 1, 2**31 - 1)).alias("rest"),
                     F.when(F.col("n").isNull(), F.col("doc")).otherwise(F.col("last")).alias("keep_id"),
                     F.coalesce("n", F.lit(1)).alias("group_size"))


def exact_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, keep_id, group_size, kept, text_sha256)`` for every row of ``docs``.

    Texts are equal if they are identical after lower-casing A-Z; null counts as empty. Of equal texts
    the row with the largest id stays: ``keep_id`` names it and ``kept`` marks it. Rows without an id
    lose against rows with one; rows that repeat both id and text count one by one in ``group_size``
    and share their fate. ``text_sha256`` is the digest of the lower-cased text, for later use. Other
    columns play no part. An empty table gives no rows.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc"), F.col(text).alias("text"))
    rows = docs.mapInArrow(_texts, "doc long, part long, rest binary, digest binary")
    heads = docs.mapInArrow(_heads, "doc long, part long, digit binary")
    passes, width, n_rows = [], WIDTH, docs.count()
    while n_rows or not passes:
        split = written(_split(rows, heads, max(n_rows, 1), width), "split-texts")
        passes.append(split.where("rest is null"))
        rows, width = split.where("rest is not null").select("doc", "part", "rest", "digest"), width * GROWTH
        heads, n_rows = rows.select("doc", "part", F.substring("rest", 1, width).alias("digit")), rows.count()
    return reduce(DataFrame.unionByName, passes).select(
        F.col("doc").alias(doc_id), "keep_id", "group_size", F.col("doc").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's group of exact copies and which of them stays."""
    return exact_groups(read_table(spark, folder, "documents"))
