"""Source divergence against exact integers in plain Python, on documents that the test builds."""

import random
import re
from collections import Counter, defaultdict

import pytest

from screenline.llm.divergence import source_divergence

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def plain(rows, min_docs, top):
    uses, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]
        uses[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, often in docs.items():
        kept = [t for t, n in often.items() if n >= min_docs]
        sources = {s: c for (l, s), c in uses.items() if l == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 2) // (total + 2 * len(kept)) for t in kept}

        apart = lambda p, q: (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in sources.items()}, shares(sum(sources.values(), Counter()))
        for s in sources:
            pairs = sorted((-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s)
            terms = sorted((-apart(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t])[:top]
            for part, ranked in (("pair", pairs), ("term", terms)):
                out += [(lang, s, part, item.decode(), -value, i + 1) for i, (value, item) in enumerate(ranked)]
    return sorted(out)


@pytest.mark.parametrize("digest_bits", [64, 6])
def test_matches_plain_python(spark, digest_bits):
    rnd = random.Random(2)
    words = ["Ala", "ala", "żółw", "Żółw", "x1y", "don't", "a_b", "naïve", "\x80\x85", "[z]", "日本", *(f"w{chr(97 + i % 26) * (i // 26 + 1)}" for i in range(90))]
    rows = [(rnd.choice(["pl", "en", None]), rnd.choice(["web", "news", "books", None]), " ".join(rnd.choices(words, k=rnd.randrange(60))))
            for _ in range(160)]
    rows += [("pl", "silent", None), ("de", "one", "Wort"), ("de", "two", ""), ("pl", "web", "ala " * 3000), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, source string, text string, digest int").repartition(4)
    assert sorted(tuple(r) for r in source_divergence(docs, 5, 7, digest_bits).collect()) == plain(rows, 5, 7)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).collect() == []
