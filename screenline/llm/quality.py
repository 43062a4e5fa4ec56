"""Quality rules as a bitmask ledger.

Every document is measured once and every rule is evaluated once; the ledger keeps the
measurements and one bit per failed rule. A policy is a named set of rules, so changing the
policy, comparing two versions or asking what a single rule costs reads the ledger only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.words import codes, in_slices, owner, texts_of, word_ids
from screenline.tables import read_table

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_marks",
            "n_alpha_words")
SYMBOLS = b"#*$%&|<>"
MARKS = b"!?"

# Rules in bit order: a document fails a rule when the condition holds. New rules go to the end,
# so the bits of stored ledgers keep their meaning.
RULES: dict[str, str] = {
    "few_words": "n_words < 50",
    "repeated_phrases": "100 * n_repeat_words > 50 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 20 * n_words",
    "repeated_lines": "10 * n_dup_lines > 6 * n_lines",
    "shouting_marks": "10 * n_marks > 3 * n_words",
    "few_letters": "10 * n_alpha_words < 6 * n_words",
}
BASE = ("few_words", "repeated_phrases")
POLICIES: dict[str, tuple[str, ...]] = {
    "base": BASE,
    "v1": (*BASE, "symbols", "short_words", "long_words", "repeated_lines"),
    "v2": tuple(RULES),
}


def _count_bytes(texts: pa.Array, wanted: bytes) -> np.ndarray:
    """How many bytes of ``wanted`` each text holds."""
    table = np.zeros(256, np.uint8)
    table[list(wanted)] = 1
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    if data is None or at[-1] == at[0]:
        return np.zeros(len(texts), np.int64)
    hit = np.flatnonzero(table[np.frombuffer(data, np.uint8)[at[0]:at[-1]]])
    return np.diff(np.searchsorted(hit, at - at[0]))


def _measure(texts: pa.Array) -> dict[str, np.ndarray]:
    n = len(texts)
    starts, ids, words = word_ids(texts)
    row = owner(starts)
    total = lambda rows, weight=None: np.bincount(rows, weight, minlength=n).astype(np.int64)
    length = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    alpha = pc.match_substring_regex(words, r"\pL").to_numpy(zero_copy_only=False)

    repeated = np.zeros(len(ids), bool)
    whole = np.flatnonzero(row[2:] == row[:-2]) if len(ids) > 2 else np.zeros(0, np.int64)
    twice = whole[pd.Series(codes(ids[whole], ids[whole + 1], ids[whole + 2], row[whole])).duplicated(keep=False)]
    for k in range(3):
        repeated[twice + k] = True

    lines = pc.split_pattern(texts, "\n")
    line_row = owner(lines.offsets.to_numpy())
    coded = lines.flatten().dictionary_encode()
    line_id = coded.indices.to_numpy().astype(np.int64)
    worded = pc.match_substring_regex(coded.dictionary, r"[^\x20\x09-\x0D]").to_numpy(zero_copy_only=False)[line_id]
    again = pd.Series(codes(line_id, line_row)).duplicated().to_numpy() & worded
    return {
        "n_words": np.diff(starts), "word_chars": total(row, length[ids]), "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_dup_lines": total(line_row[again]), "n_repeat_words": total(row[repeated]),
        "n_lines": total(line_row[worded]), "n_marks": _count_bytes(texts, MARKS), "n_alpha_words": total(row[alpha[ids]]),
    }


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the columns of ``MEASURES`` instead of the text.

    ``n_words`` white-space separated words, ``word_chars`` their code points, ``n_symbols`` the
    characters ``#*$%&|<>``, ``n_dup_lines`` lines with a word that repeat an earlier line,
    ``n_repeat_words`` words inside three-word windows that occur twice or more in the text,
    ``n_lines`` lines with a word, ``n_marks`` exclamation and question marks, ``n_alpha_words``
    words with a letter. Null and empty texts measure zero throughout; columns of ``docs`` named
    like a measure are replaced.
    """
    carried = [c for c in docs.columns if c != text and c not in MEASURES]
    schema = docs.select(*carried).schema
    for name in MEASURES:
        schema = schema.add(name, "long")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches, text):
            found = _measure(texts_of(batch, text))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in carried), *(pa.array(found[m], pa.int64()) for m in MEASURES)],
                names=[*carried, *MEASURES])

    return docs.select(*carried, text).mapInArrow(run, schema)


def ledger(docs: DataFrame, rules: dict[str, str] = RULES, text: str = "text") -> DataFrame:
    """``measure(docs)`` with ``fail_bits``: bit ``i`` is set if the ``i``-th rule fails."""
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)).cast("long")
            for i, condition in enumerate(rules.values())]
    return measure(docs, text).withColumn("fail_bits", reduce(Column.bitwiseOR, bits))


def policy_mask(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> int:
    """The bits of the rules that ``policy`` names; an unknown name raises ``ValueError``."""
    order = list(rules)
    return sum(1 << order.index(name) for name in set(policy))


def passes(policy: tuple[str, ...], rules: dict[str, str] = RULES) -> Column:
    """True where the ledger row fails none of the policy's rules."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy_mask(policy, rules))) == 0


def ablation(ledger_rows: DataFrame, policy: tuple[str, ...], rules: dict[str, str] = RULES) -> DataFrame:
    """One row per rule of ``policy``: what it rejects and what dropping it would bring back.

    ``failed`` documents fail the rule, ``failed_alone`` fail no other rule of the policy and
    would be kept without it, ``kept_without`` is the number then kept. An empty ledger gives
    zeros. The ledger is first counted per distinct bit pattern, so the rest is a few rows.
    """
    mask = policy_mask(policy, rules)
    patterns = (ledger_rows.groupBy(F.col("fail_bits").bitwiseAND(F.lit(mask)).alias("bits"))
                .agg(F.count(F.lit(1)).alias("n")))
    named = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(policy_mask((r,), rules)).cast("long").alias("bit"))
                      for r in rules if r in policy])
    total = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).alias
    empty = ledger_rows.sparkSession.range(1).select(F.lit(0).cast("long").alias("bits"), F.lit(0).cast("long").alias("n"))
    return (patterns.union(empty).select("bits", "n", F.inline(named)).groupBy("rule", "bit").agg(
        total(F.col("bits").bitwiseAND(F.col("bit")) != 0)("failed"),
        total(F.col("bits") == F.col("bit"))("failed_alone"),
        total((F.col("bits") == F.col("bit")) | (F.col("bits") == 0))("kept_without")).drop("bit"))


def keep_good(docs: DataFrame, policy: tuple[str, ...] = POLICIES["v2"]) -> DataFrame:
    """The documents that pass ``policy``, with their columns unchanged.

    The text is measured where it is read: it is carried through the measuring task instead of
    being joined back.
    """
    marked = ledger(docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), "text"))
    return marked.where(passes(policy)).select("doc.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's measurements and its verdict under the current policy."""
    rows = ledger(read_table(spark, folder, "documents").select("doc_id", "text"))
    return rows.select(
        "doc_id", *MEASURES[:5], (~passes(BASE)).alias("base_failed"), passes(POLICIES["v2"]).alias("kept"),
        "fail_bits", *MEASURES[5:])
