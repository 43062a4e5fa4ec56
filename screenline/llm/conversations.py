"""Repair of conversation structure with the cheapest edits.

A good conversation is an optional system turn followed by pairs of a user and an assistant turn.
Each conversation goes through one task as a stream, last turn first, so that every row knows the
cost of finishing from each state. The choices wait in a backlog, which moves to a temporary file
when a conversation is very long, and are then followed from the first turn on.
"""

from __future__ import annotations

import pickle
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import groupby, islice

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
REROLE, DELETE, INSERT, CUT_SHORT = 1, 2, 5, 5    # costs; CUT_SHORT is that of leaving a truncated turn in

# States: nothing yet, or the last turn was a system, user or assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
ROLES = {USER: "user", ASSISTANT: "assistant"}
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
FOLLOWS = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)

BACKLOG_BYTES = 8 << 20
BATCH_ROWS = 2000

TURNS = "conv_id long, turn long, fault string, edit string, was string, role string, text string"


@lru_cache(maxsize=None)
def choices(after: tuple[int, ...], initial: str, fault: str | None) -> tuple[tuple[int, ...], str]:
    """``(costs, edits)`` by state in front of a row, given the costs of finishing behind it.

    Costs are relative to the smallest, so there are few distinct ones. Of equally cheap edits the
    first in the alphabet (Delete, Insert, Keep, Rerole) is taken: an edit leaves one state to go on
    from, so this also gives the first of all cheapest sequences.
    """
    extra = CUT_SHORT if fault == TRUNCATED else 0
    options = []
    for state in range(4):
        costs = {"D": DELETE + after[state]}
        if fault not in (BLANK, DUPLICATE):
            costs["R"] = REROLE + extra + after[FOLLOWS[state]]
            if (state, initial) in KEPT:
                costs["K"] = extra + after[KEPT[state, initial]]
        options.append(costs)
    best = [min(costs.values()) for costs in options]
    for _ in range(3):
        best = [min(best[state], INSERT + best[FOLLOWS[state]]) for state in range(4)]
    for state, costs in enumerate(options):
        costs["I"] = INSERT + best[FOLLOWS[state]]
    edits = "".join(min(e for e, cost in costs.items() if cost == least) for costs, least in zip(options, best))
    return tuple(cost - min(best) for cost in best), edits


class Backlog:
    """Rows given back last first. All but the newest few megabytes lie in a temporary file."""

    def __init__(self, limit: int = BACKLOG_BYTES) -> None:
        self.limit = limit
        self.rows, self.size, self.starts, self.file = [], 0, [], None

    def add(self, row: tuple, size: int) -> None:
        self.rows.append(row)
        self.size += size
        if self.size > self.limit:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.seek(0, 2)
            self.starts.append(self.file.tell())
            pickle.dump(self.rows, self.file)
            self.rows, self.size = [], 0

    def last_first(self) -> Iterator[tuple]:
        yield from reversed(self.rows)
        for start in reversed(self.starts):
            self.file.seek(start)
            yield from reversed(pickle.load(self.file))


def _edited(conv_id, backlog: Backlog) -> Iterator[tuple]:
    """The conversation's rows from the first turn on, each with its edit, and the inserted ones."""
    state = START

    def inserted() -> tuple:
        nonlocal state
        state = FOLLOWS[state]
        return conv_id, None, None, "I", None, ROLES[state], ""

    for edits, turn, role, text, fault in backlog.last_first():
        while edits[state] == "I":
            yield inserted()
        edit, now = edits[state], role
        if edit == "K":
            state = KEPT[state, role[:1]]
        elif edit == "R":
            state = FOLLOWS[state]
            now = ROLES[state]
        yield conv_id, turn, fault, edit, role, now, text
    while state in (SYSTEM, USER):
        yield inserted()


def _repaired(batches: Iterator[pd.DataFrame], backlog_bytes: int) -> Iterator[tuple]:
    rows = (row for batch in batches for row in zip(*(batch[c] for c in ("conv_id", "turn", "role", "text", "fault"))))
    for conv_id, turns in groupby(rows, key=lambda row: row[0]):
        backlog, after = Backlog(backlog_bytes), AT_END
        for _, turn, role, text, fault in turns:
            after, edits = choices(after, role[:1], fault)
            backlog.add((edits, turn, role, text, fault), len(text) + 100)
        yield from _edited(conv_id, backlog)


def _in_frames(rows: Iterator[tuple], columns: list[str]) -> Iterator[pd.DataFrame]:
    while part := list(islice(rows, BATCH_ROWS)):
        yield pd.DataFrame(part, columns=columns, dtype=object)


def with_faults(turns: DataFrame) -> DataFrame:
    """``(conv_id, turn, role, text, fault)``: each row with the first fault that applies, or null.

    Blank: no character but ASCII white space. Duplicate: the same role and text came earlier in the
    conversation. Truncated: the last other character is no ``.``, ``!`` or ``?``.
    """
    turns = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"),
                         *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())) > 1
    return turns.select("*", F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(BLANK)).when(again, F.lit(DUPLICATE))
                        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), F.lit(TRUNCATED)).alias("fault"))


def repair(turns: DataFrame, backlog_bytes: int = BACKLOG_BYTES) -> DataFrame:
    """The rows of ``turns(conv_id, turn, role, text)`` with the edits that repair their conversation.

    Kept turns cost nothing, a new role 1, a deleted turn 2, an inserted empty one 5, and a truncated
    turn that stays 5. Blank and duplicate turns have to go. Of equally cheap repairs the first one in
    the alphabet is chosen. ``edit`` is K, R, D or I; ``was`` holds the role before and ``role`` the one
    after. Each conversation's rows are together and in order within their partition.

    Turns are read by number, those without one first and equal numbers by role and text. Null roles and
    texts are empty ones. Rows without a conversation id form one conversation. Other columns are left out.
    ``backlog_bytes`` is what a task holds of one conversation before it uses its temporary file.
    """
    order = [F.col("turn").desc_nulls_last(), F.desc("role"), F.desc("text"), F.col("fault").eqNullSafe(DUPLICATE).desc()]
    streamed = with_faults(turns).repartition("conv_id").sortWithinPartitions("conv_id", *order)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = (batch.astype(object).where(batch.notna(), None) for batch in batches)
        return _in_frames(_repaired(plain, backlog_bytes), [field.split()[0] for field in TURNS.split(", ")])

    return streamed.mapInPandas(run, TURNS)


SUMMARY = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
           "audit string, repaired_sha256 string")


def _summary(conv_id, rows: Iterator[tuple]) -> tuple:
    faults, audit, digest = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, [], sha256()
    first = last = before = None
    numbers = illegal = cost = written = 0
    for _, turn, fault, edit, was, role, text in rows:
        audit.append(edit)
        cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (CUT_SHORT if fault == TRUNCATED and edit != "D" else 0)
        if edit != "D":
            digest.update(("\n" * (written > 0) + f"{role}:{text}").encode())
            written += 1
        if edit != "I":
            illegal += before is not None and before + was[:1] not in ("su", "ua", "au")
            before = was[:1]
            if fault:
                faults[fault] += 1
            if turn is not None:
                first = turn if first is None else first
                numbers += turn != last
                last = turn
    gaps = 0 if first is None else last - first + 1 - numbers
    return conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()


def repair_summary(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns``: its faults, the repair's cost and edits, and a digest of the result.

    ``gaps`` counts the turn numbers missing between the first and the last, ``illegal`` the neighbours
    whose roles can't follow each other. ``repaired_sha256`` is taken over the repaired ``role:text`` lines.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        plain = (batch.astype(object).where(batch.notna(), None) for batch in batches)
        rows = (row for batch in plain for row in batch.itertuples(index=False, name=None))
        done = (_summary(conv_id, part) for conv_id, part in groupby(rows, key=lambda row: row[0]))
        return _in_frames(done, [field.split()[0] for field in SUMMARY.split(", ")])

    return repair(turns).mapInPandas(run, SUMMARY)
