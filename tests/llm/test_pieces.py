"""Segmentation against a plain Viterbi search and exact round trips."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from screenline.llm import pieces

SMALL = [(f"<0x{b:02X}>", 0.0) for b in range(256)] + [
    (p, s) for p, s in {"▁": -4.0, "▁▁": -5.0, "▁a": -2.0, "a": -3.1, "b": -3.2, "ab": -4.5, "aba": -5.5, "▁ba": -4.1,
                        "bab": -6.3, "é": -5.0, "éa": -5.1, "\n": -3.0}.items()]


@pytest.fixture(scope="module")
def small():
    return pieces.vocabulary(SMALL, list(range(256)))


def best_score(text, vocab):
    text, scores = (" " + text).replace(" ", "▁"), dict(SMALL[256:])
    best = [0.0] + [float("-inf")] * len(text)
    for i in range(len(text)):
        for j in range(i + 1, len(text) + 1):
            gain = scores.get(text[i:j], vocab.unknown if j == i + 1 else float("-inf"))
            best[j] = max(best[j], best[i] + gain)
    return best[-1]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text("ab éx\n▁😀", max_size=14), min_size=1, max_size=6))
def test_best_segmentation_and_round_trip(small, texts):
    array = pa.array(texts, pa.string())
    ids = pieces.encode(array, small)
    assert [x.decode() for x in pieces.decode(ids, small).to_pylist()] == texts
    for text, found in zip(texts, ids.to_pylist()):
        if "▁" in text or not text:
            continue
        lost = sum(c in "x😀" for c in text)
        score = sum(small.score[i] for i in found if i >= 256) + lost * small.unknown
        assert abs(score - best_score(text, small)) < 1e-9


def test_documents_with_the_public_model(spark):
    texts = [None, "", " ", "Hello  world\n x ", "né à 門 😀▁", "word " * 20_000, "x" * 30_000]
    docs = spark.createDataFrame([(i, t, 7) for i, t in enumerate(texts)], "doc_id long, text string, n_pieces long")
    rows = {r.doc_id: r for r in pieces.encode_texts(docs, pieces.default_model()).collect()}
    assert all(r.exact and r.n_pieces == len(r.piece_ids) for r in rows.values())
    assert rows[0].piece_ids == rows[1].piece_ids == [] and rows[5].n_pieces <= 20_001
    assert pieces.encode_texts(docs.limit(0), pieces.default_model()).collect() == []
