"""The corpus pipeline: documents from quality rules to piece ids, stage by stage.

Each stage takes ``(spark, docs, folder)``, where ``docs`` has the columns of the documents table
and ``folder`` holds the landed tables, and works on everything that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm import line_dedup, minhash, mixing, pieces, quality
from screenline.llm.tables import written
from screenline.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the current quality policy."""
    return quality.keep_good(docs)


def drop_shared_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Lines that many documents share stay in one of them only; ``n_chars`` follows the text."""
    left = line_dedup.drop_shared_lines(docs)
    return left.withColumn("n_chars", F.char_length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return minhash.keep_one(docs)


def mix_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as their domains' target tokens ask for: good ones about once, toxic ones not at all."""
    return mixing.mixed(docs, mixing.label_domains(read_table(spark, folder, "labels")))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document's piece ids for training."""
    encoded = pieces.encode_texts(docs, pieces.default_model(), keep=["doc_id", "lang", "source"])
    return encoded.select("doc_id", "lang", "source", "n_pieces", "exact", "piece_ids")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_shared_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("domain mixing", mix_domains),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents table; each result but the last is written and read again.

    Null and empty texts fail the quality rules. Repeated rows are near duplicates of each other, so one
    stays. Empty tables give no rows; without labels every document stays in the mixture.
    """
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
