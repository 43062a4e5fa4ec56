"""Line removal against a plain Python version, on documents that the test builds."""

import hashlib
import re
from collections import defaultdict

import numpy as np

from screenline.llm import perfect_hash
from screenline.llm.line_dedup import drop_shared_lines

SCHEMA = "doc_id long, text string, n_lines string, other string"


def plain(rows, min_chars=20, min_docs=3):
    key = lambda line: re.sub(r"[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\x0b\f\r"))
    seen = defaultdict(set)
    for doc, text in rows:
        for line in (text or "").split("\n"):
            seen[key(line)].add(doc)
    out = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(key(x)) < min_chars or len(seen[key(x)]) < min_docs
                or doc == max(d for d in seen[key(x)] if d is not None)]
        out.append((doc, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()))
    return sorted(out, key=str)


def test_matches_plain_version(spark):
    shared, accents = "This line stands in many documents.", "Éà çédille über straße, ñandú"
    rows = [(i, f"{shared}\nown line number {i} of this text\n\t{accents.upper() if i % 2 else accents} ") for i in range(40)]
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, f"{shared}\n{shared}"), (103, f"{shared}\n{shared}"),
             (None, f"{shared}\nx"), (104, "in two documents only, so kept"), (105, "in two documents only, so kept"),
             (106, "short\n" * 5000 + shared), (107, "short line")]
    docs = spark.createDataFrame([(d, t, "clash", "x") for d, t in rows], SCHEMA)
    got = drop_shared_lines(docs)
    assert got.columns == ["doc_id", "text", "other", "n_lines", "n_dropped"]
    found = [(r.doc_id, r.n_lines, r.n_dropped, hashlib.sha256((r.text or "").encode()).hexdigest()) for r in got.collect()]
    assert sorted(found, key=str) == plain(rows)


def test_empty_table(spark):
    assert drop_shared_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_perfect_hash_is_minimal_and_perfect():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64))
    built = perfect_hash.build(keys)
    assert sorted(perfect_hash.index(*built, keys)) == list(range(len(keys)))
