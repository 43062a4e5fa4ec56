"""Exact duplicates against a plain dictionary of texts, on documents that the test builds."""

import hashlib
import random
import re
from collections import defaultdict

from screenline.llm import exact


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "").encode()


def plain(rows):
    groups = defaultdict(list)
    for doc, text in rows:
        groups[lowered(text)].append(doc)
    keep = {t: max((d for d in docs if d is not None), default=None) for t, docs in groups.items()}
    return sorted(((d, keep[lowered(t)], len(groups[lowered(t)]), d == keep[lowered(t)], hashlib.sha256(lowered(t)).hexdigest())
                   for d, t in rows), key=str)


def test_groups_match_plain_python(spark):
    rnd = random.Random(3)
    long = "".join(rnd.choice("abcdeł \n") for _ in range(40_000))
    texts = [None, "", " ", "a", "A", "Ł", "ł", "x" * 32, "X" * 32, "x" * 33, "x" * 31 + "y", "\0", "\0\0",
             long, long.upper().replace("Ł", "ł"), long[:-1] + "z", "z" + long[1:], long[:300] + "z" + long[301:], *["the hot text " * 30] * 200]
    ids = list(range(len(texts)))
    rnd.shuffle(ids)
    rows = [*zip(ids, texts), (ids[20], texts[20]), (None, "a"), (None, "only rows without an id"), (ids[3], "another text, same id")]
    docs = spark.createDataFrame([(d, t, 0, "x") for d, t in rows], "doc_id long, text string, part int, digest string").repartition(5)
    assert sorted((tuple(r) for r in exact.exact_groups(docs).collect()), key=str) == plain(rows)


def test_frequent_parts_are_dealt_in_pieces(spark, monkeypatch):
    monkeypatch.setattr(exact, "HOT_PARTS", 8)
    rows = [(i, "the same long start of many texts, " + ("same end" if i % 3 else f"own end {i % 7}")) for i in range(300)]
    got = exact.exact_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain(rows)


def test_no_documents(spark):
    assert exact.exact_groups(spark.createDataFrame([], "doc_id long, text string")).collect() == []
