"""Repeated passages against every window compared in plain Python, and the merge against sorting."""

import random
from collections import Counter

from screenline.llm import repeats


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + length] for d in data for i in range(len(d) - length + 1))
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - length + 1):
            if seen[d[i:i + length]] > 1:
                gone[i:i + length] = b"\1" * length
        yield len(d), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), bytes(b for b, g in zip(d, gone) if not g)


def test_matches_every_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "BYTES_PER_PART", 20_000)
    rnd = random.Random(8)
    prose = lambda n: " ".join(rnd.choice(["ab", "é", "cde", "word", "x"]) + str(rnd.randrange(99)) for _ in range(n))
    passage, other = prose(60), prose(300)
    texts = [None, "", "short", "x" * 900, "ab" * 120, *(prose(30) + passage + prose(rnd.randrange(60)) for _ in range(25)),
             other, other, other[:400] + "!" + other[401:], other[100:350], prose(20) + other[50:260], prose(2000), "x" * 199, passage[:150] + passage[:150]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, kept string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs).collect()}
    assert got == dict(enumerate(plain(texts, 200)))
    assert sum(r[1] > 0 for r in got.values()) > 25


def test_frequent_phrase_is_dealt_by_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "FREQUENT", 12)
    monkeypatch.setattr(repeats, "COUNTED", 1)
    monkeypatch.setattr(repeats, "WINDOWS_PER_SHARD", 900)
    rnd = random.Random(6)
    prose = lambda n: "".join(rnd.choice("abcdefgh ") for _ in range(n))
    phrase, passage = prose(150), prose(260)
    texts = [prose(200) + phrase + prose(200) for _ in range(30)] + [prose(90) + passage + prose(90) for _ in range(20)]
    texts += [texts[0][100:420], texts[1], prose(300) * 2, "x" * 700, None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    frequent = repeats.frequent_grams(docs.selectExpr("doc_id as row", "text"), 200)
    assert any(g.decode() in phrase for g in frequent) and any(g.decode() in passage for g in frequent)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.drop_repeats(docs).collect()}
    assert got == dict(enumerate(plain(texts, 200)))


def test_repeated_rows_and_empty_table(spark):
    text = "some text of which two rows are made " * 9
    docs = spark.createDataFrame([(1, text[:250]), (1, text[:250])], "doc_id long, text string")
    assert [r.n_removed for r in repeats.drop_repeats(docs).collect()] == [250, 250]
    assert repeats.drop_repeats(docs.limit(0)).collect() == []


def test_merge_gives_sorted_order_and_prefixes():
    rnd = random.Random(2)
    runs = [sorted(bytes(rnd.choice(b"ab") for _ in range(rnd.randrange(1, 40))) for _ in range(rnd.randrange(0, 60))) for _ in range(7)]
    merged = list(repeats.merge([repeats.decode_run(repeats.encode_run(r)) for r in runs]))
    assert [s for _, _, s in merged] == sorted(s for r in runs for s in r)
    assert all(k == repeats.common(a, b, 0) for (_, _, a), (k, _, b) in zip(merged, merged[1:]))
