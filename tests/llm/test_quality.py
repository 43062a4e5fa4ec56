"""Quality measurements against a plain Python version; policies and ablations over the bits."""

import re
from collections import Counter

from screenline.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    windows = Counter(tuple(words[i:i + 3]) for i in range(len(words) - 2))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_match_plain_version(spark):
    texts = [None, "", " ", "one", "a b c a b c", "a a a a", "x # $ <tag>\nx # $ <tag>\n\n \n", "né à b\x0bc d e",
             "word " * 30_000, "a b\nb a b\na b", *[f"text {i} with some words {i % 3}" for i in range(50)]]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, n_words string")
    got = {r.doc_id: tuple(r[m] for m in quality.MEASURES[:5]) for r in quality.measure(docs).collect()}
    assert got == {i: plain(t) for i, t in enumerate(texts)}


def test_policies_and_ablation_read_the_bits(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, clean), (2, "short"), (3, clean + " #" * 30), (4, "# " * 40), (5, None)], "doc_id long, text string")
    rows = quality.ledger(docs)
    kept = lambda version: {r.doc_id for r in rows.where(quality.passes(quality.POLICIES[version])).collect()}
    assert kept("base") == {1, 3} and kept("v2") == {1}
    found = {r.rule: (r.failed, r.failed_alone, r.kept_without) for r in quality.ablation(rows, quality.POLICIES["v1"]).collect()}
    assert set(found) == set(quality.POLICIES["v1"])
    assert found["few_words"] == (3, 2, 3)
    assert found["symbols"][1:] == (1, 2)
    assert {r.doc_id for r in quality.keep_good(docs).collect()} == {1}


def test_empty_ledger(spark):
    rows = quality.ledger(spark.createDataFrame([], "doc_id long, text string"))
    assert all(r.failed == 0 and r.kept_without == 0 for r in quality.ablation(rows, quality.BASE).collect())
