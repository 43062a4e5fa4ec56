"""Language identification: held-out accuracy on landed documents, and odd texts."""

import os

from pyspark.sql import functions as F

from screenline.llm import language


def test_held_out_accuracy(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    found = language.document_languages(spark, folder).where("held_out")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    right, low, high = found.join(truth, "doc_id").select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.min("score"), F.max("score")).first()
    assert right > 0.97 and 0 <= low and high <= 1


def test_odd_texts(spark):
    rows = [(i, t, lang, "clash") for i, (t, lang) in enumerate(
        [("aba bab aab " * 30, "x"), ("cdc dcd ccd " * 30, "y"), ("abab", "x"), ("cdcd", "y"), (None, "x"), ("", "y"), ("123 !", None), ("ab" * 100_000, None)] * 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert [got[i].lang_pred for i in range(8)] == ["x", "y", "x", "y", "und", "und", "und", "x"]
    none = language.learn(docs.limit(0))
    assert {r.lang_pred for r in language.identify(docs, none).collect()} == {"und"}
