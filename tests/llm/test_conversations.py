"""Repairs against a search through all edits, on made-up and deliberately damaged chat turns."""

import hashlib
import random
import re

from screenline.llm import conversations as C

NAMES = {"u": "user", "a": "assistant"}


def cheapest(rows, cap=6):
    """``(cost, audit, repaired)`` found by trying every sequence of edits with up to ``cap`` resulting turns."""
    found, work = [], [(0, "", ())]
    for role, text, fault in rows:
        extra, following = 5 * (fault == "truncated"), []
        ahead = list(work)
        while ahead:
            work += (ahead := [(c + 5, e + "I", out + ((r, ""),)) for c, e, out in ahead for r in NAMES.values() if len(out) < cap])
        for c, e, out in work:
            following.append((c + 2, e + "D", out))
            if fault not in ("blank", "duplicate"):
                following += [(c + extra, e + "K", out + ((role, text),))] + [(c + 1 + extra, e + "R", out + ((r, text),)) for r in NAMES.values()]
        work = [w for w in following if re.fullmatch("s?(ua)*u?", "".join(r[:1] or "-" for r, _ in w[2]))]
    ahead = list(work)
    while ahead:
        work += (ahead := [(c + 5, e + "I", out + ((r, ""),)) for c, e, out in ahead for r in NAMES.values() if len(out) < cap])
    found = [w for w in work if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in w[2]))]
    return min(found)


def faults(rows):
    seen = set()
    for _, role, text in rows:
        inner = text.strip(" \t\n\v\f\r")
        fault = "blank" if not inner else "duplicate" if (role, text) in seen else None if inner[-1] in ".!?" else "truncated"
        seen.add((role, text))
        yield role, text, fault


def summary(conv_id, rows):
    judged = list(faults(rows))
    cost, audit, out = cheapest(judged)
    turns = [t for t, _, _ in rows if t is not None]
    roles = [r[:1] for r, _, _ in judged]
    return (conv_id, max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0,
            *(sum(f == kind for _, _, f in judged) for kind in ("blank", "duplicate", "truncated")),
            sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])), cost, audit,
            hashlib.sha256("\n".join(f"{r}:{t}" for r, t in out).encode()).hexdigest())


def made_up(seed, n):
    rnd = random.Random(seed)
    for conv_id in range(n):
        turns = sorted((rnd.choice([None, *range(7)]) for _ in range(rnd.randrange(1, 5))), key=lambda t: (t is not None, t))
        rows = [(t, rnd.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]), rnd.choice(["", " \t", "Yes.", "No!", "and then", "Why?\n"])) for t in turns]
        yield conv_id, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_are_the_cheapest(spark):
    talks = dict(made_up(11, 120))
    turns = spark.createDataFrame([(c, *r, 1) for c, rows in talks.items() for r in rows], "conv_id long, turn long, role string, text string, fault int")
    got = {r.conv_id: tuple(r) for r in C.repair_summary(turns.repartition(3)).collect()}
    assert got == {c: summary(c, rows) for c, rows in talks.items()}


def test_long_conversation_goes_through_the_temporary_file(spark):
    rows = [(7, i, "user" if i % 2 == 0 else "assistant", f"Turn {i}.") for i in range(5000)]
    kept = C.repair(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), backlog_bytes=10_000).collect()
    assert [(r.turn, r.edit, r.text) for r in kept] == [(i, "K", f"Turn {i}.") for i in range(5000)]


def test_backlog_returns_rows_last_first():
    backlog = C.Backlog(30)
    for i in range(25):
        backlog.add((i,), 7)
    assert len(backlog.starts) == 5
    assert [i for i, in backlog.last_first()] == list(range(24, -1, -1))


def test_nulls_and_no_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert C.repair_summary(spark.createDataFrame([], schema)).collect() == []
    row, = C.repair_summary(spark.createDataFrame([(None, None, None, None)], schema)).collect()
    assert (row.conv_id, row.gaps, row.blank, row.cost, row.audit) == (None, 0, 1, 2, "D")
    assert row.repaired_sha256 == hashlib.sha256(b"").hexdigest()
