"""The corpus pipeline from documents to piece ids, on landed, odd and empty tables."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from screenline.tables import read_table


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_clean_documents_come_through(spark, name):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], name)
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    pieces = corpus_pipeline.run(spark, folder).cache()
    assert pieces.columns == ["doc_id", "lang", "source", "n_pieces", "exact", "piece_ids"]
    assert pieces.where("not exact or n_pieces <> size(piece_ids)").isEmpty()
    assert pieces.join(docs, "doc_id", "left_anti").isEmpty()
    share = labels.join(pieces.select("doc_id").distinct().withColumn("kept", F.lit(1)), "doc_id", "left").groupBy("toxic", "quality").agg(F.avg(F.coalesce("kept", F.lit(0))))
    kept = {(r[0], r[1]): r[2] for r in share.collect()}
    assert kept[0, 1] > 0.6 and kept[0, 1] > 2 * max(v for (toxic, quality), v in kept.items() if toxic == 1 or quality == 0)


def test_empty_tables(spark, tmp_path):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    for table in ("documents", "labels"):
        read_table(spark, folder, table).limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
