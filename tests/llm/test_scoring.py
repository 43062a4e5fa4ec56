"""Word counts against a plain version; the subword model is causal, normalised and better than counts on unseen texts."""

import math
import os
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from screenline.llm import attention, pieces, scoring


def plain(rows):
    tokens = {i: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [None] for i, t, _ in rows}
    count = Counter(w for i, _, held in rows if not held for w in tokens[i])
    n, v = sum(count.values()), len(count)
    return {i: (len(t), sum(count[w] > 0 for w in t), n, sum(math.log10((count[w] + 1) / (n + v + 1)) for w in t)) for i, t in tokens.items()}


def test_counts_match_plain_version(spark, monkeypatch):
    monkeypatch.setattr(scoring, "WORDS_PER_SHARD", 40)
    rows = [(i, f"The cat no. {i % 7} sat\non THE mat {i}" * (1 + i % 3), i % 5 == 0) for i in range(60)]
    rows += [(100, None, False), (101, "", True), (102, "unseen only", True), (103, "long " * 30_000, False)]
    got = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string, held_out boolean").repartition(5), pieces.default_model(), 20).collect()
    want = plain(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_tokens, r.n_known, r.train_tokens) == want[r.doc_id][:3]
        assert math.isclose(r.base_score, want[r.doc_id][3], rel_tol=1e-9) and r.score < 0


def test_subword_model_counts_every_training_text(spark):
    last = {r.id for r in spark.range(2000).orderBy(F.xxhash64("id"), "id").collect()[1500:]}
    rows = [(i, "zebra" if i in last else "plain words", False) for i in range(2000)] + [(5000, "zebra", True), (5001, "quartz", True)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held_out boolean")
    score = {r.doc_id: r.score for r in scoring.score_texts(docs, pieces.default_model()).where("held_out").collect()}
    assert score[5000] > -1.5 and score[5000] > score[5001] + 2


def test_empty_table(spark):
    assert scoring.score_texts(spark.createDataFrame([], "doc_id long, text string, held_out boolean"), pieces.default_model()).collect() == []


def test_model_is_normalised_and_scores_each_piece_once():
    rng = np.random.default_rng(1)
    flat = np.array([(i * 7) % 30 if rng.random() < 0.9 else rng.integers(0, 30) for i in range(6000)])
    model = attention.train(flat, 101, steps=300)
    total = sum(math.exp(attention.log_probabilities(model, np.array([0, 1]), np.array([i]))[0]) for i in range(100))
    assert 0 < total < 1          # what is left belongs to longer texts and the empty one
    text = flat[:200]
    whole = attention.log_probabilities(model, np.array([0, 200, 200, 205]), np.concatenate([text, text[:5]]))
    assert whole[0] > -200 * math.log(30) * 0.6      # the order of the ids was learned
    alone = attention.log_probabilities(model, np.array([0, 5]), text[:5])
    assert math.isclose(whole[2], alone[0], rel_tol=1e-4)


def test_unseen_documents_score_like_seen_ones(spark):
    found = scoring.document_scores(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    rate = {r.held_out: r.rate for r in found.groupBy("held_out").agg((F.sum("score") / F.sum("n_tokens")).alias("rate")).collect()}
    assert rate[False] < 0 and abs(rate[True] / rate[False] - 1) < 0.05


def test_arrays_are_summed_in_levels(spark, monkeypatch):
    monkeypatch.setattr(scoring, "FAN", 3)

    def fold(batches):
        ids = [i for b in batches for i in b.column("id").to_pylist()]
        return np.arange(40) * float(sum(ids)) if ids else None

    found = scoring.summed(spark.range(0, 100, 1, 11), 11, fold)
    assert (found == np.arange(40) * 4950.0).all()
    assert scoring.summed(spark.range(0, 0, 1, 2), 2, fold) is None


def test_large_logits_do_not_overflow():
    flat = np.arange(400) % 7
    model = attention.train(flat, 30, steps=5)
    model.weights[0] *= 1000
    assert np.isfinite(attention.log_probabilities(model, np.array([0, 100]), flat[:100])).all()
