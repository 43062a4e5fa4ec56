"""Domain mixing: held-out accuracy, targets reached, and defined results for odd tables."""

import os
import random

from pyspark.sql import functions as F

from screenline.llm import mixing
from screenline.tables import read_table


def corpus(spark, n=600):
    rnd = random.Random(4)
    rows = []
    for i in range(n):
        kind = i % 3
        words = [f"w{rnd.randrange(3000)}" for _ in range(80)] + [f"{'abc'[kind]}{rnd.randrange(8)}!" for _ in range(6)]
        rnd.shuffle(words)
        rows.append((i, " ".join(words), "xyz"[kind]))
    return spark.createDataFrame(rows, "doc_id long, text string, truth string")


def test_targets_and_held_out_accuracy(spark):
    docs = corpus(spark)
    labels = docs.where("doc_id < 300").select("doc_id", F.col("truth").alias("domain"))
    model = mixing.learn(docs, labels)
    rows = mixing.with_posteriors(docs, model).cache()
    best = F.element_at(F.array(*[F.lit(d) for d in model.domains]), F.array_position("_domains", F.array_max("_domains")).cast("int"))
    assert rows.where("doc_id >= 300").select(F.avg((best == F.col("truth")).cast("int"))).first()[0] > 0.95
    rate, totals = mixing.solve(rows, model.domains, {"x": 0.0, "y": 2.0, "z": 1.0})
    assert all(abs(a - b) < 0.05 * 86 * 200 for a, b in totals.values())
    by = {r.truth: r.r for r in rows.groupBy("truth").agg(F.avg(rate).alias("r")).collect()}
    assert by["x"] < 0.1 and 1.8 < by["y"] < 2.2 and 0.9 < by["z"] < 1.1
    assert rows.select(F.min(rate)).first()[0] >= 0


def test_held_out_labels_by_domain(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), mixing.label_domains(read_table(spark, folder, "labels"))
    model = mixing.learn(docs, labels.where("doc_id % 2 = 0"))
    best = F.element_at(F.array(*[F.lit(d) for d in model.domains]), F.array_position("_domains", F.array_max("_domains")).cast("int"))
    judged = mixing.with_posteriors(docs.join(labels.where("doc_id % 2 = 1"), "doc_id"), model).select("domain", (best == F.col("domain")).cast("int").alias("hit"))
    right = {r.domain: r.hit for r in judged.groupBy("domain").agg(F.avg("hit").alias("hit")).collect()}
    assert right["good"] > 0.98 and right["poor"] > 0.85 and right["toxic"] > 0.6


def test_mixture_keeps_columns(spark):
    docs = corpus(spark, 300).withColumn("rate", F.lit("clash")).drop("truth").withColumn("domain", F.lit("x"))
    labels = docs.selectExpr("doc_id", "case doc_id % 3 when 0 then 'toxic' else 'good' end as domain")
    kept = mixing.mixed(docs, labels)
    assert kept.columns == docs.columns
    ids = [r.doc_id for r in kept.collect()]
    assert {r.rate for r in kept.collect()} == {"clash"}
    assert len(set(ids)) == len(ids) and {i for i in range(300) if i % 3} == set(ids)


def test_small_share_of_a_domain_is_drawn(spark):
    docs = corpus(spark)
    kept = mixing.mixed(docs, docs.select("doc_id", F.col("truth").alias("domain")), {"x": 0.05})
    assert 3 <= kept.where("truth = 'x'").count() <= 20


def test_without_labels_or_rows(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (None, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "doc_id long, domain string")
    assert mixing.mixed(docs, none).count() == 3
    assert mixing.mixed(docs.limit(0), none).count() == 0
