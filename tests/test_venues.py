"""Venues linked across feeds, against a plain union of equal names and ids, and what is counted by venue."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest

from screenline.operators import venues as V
from screenline.operators.api import resolve_city
from screenline.plans import merge, venues

FOLD = str.maketrans("ąćęłńóśźż", "acelnoszz")


def words(city, name):
    found = re.findall(r"[^\W_]+", f"{city or ''} {name or ''}".lower().translate(FOLD))
    return " ".join(sorted(set(found))) if re.search(r"[^\W_]", name or "") else None


def test_links_carry_on_over_long_chains(spark):
    members = [(f"n{i:03}", f"l{j}") for i in range(200) for j in (i, i + 1) if i != 120]
    roots = {r.node: r.root for r in V.smallest_linked(spark.createDataFrame(members, "node string, link string")).collect()}
    assert roots == {n: "n000" if n < "n120" else "n121" for n, _ in members}


def test_city_in_a_very_long_venue_name(spark):
    aliases = spark.createDataFrame([(2, "Łódź", "lodz"), (1, "Stare Miasto", "krakow"), (3, "Gdynia", "gdynia")], "alias_ord long, alias string, city string")
    long = "Kino ż" * 3000
    names = [long + "w ŁÓDŹ " + long + " stare miasto", long + "gdynia", long, "x" * 193 + "Stare Miasto", "Ł", "", None]
    rows = [("r", i, str(i), n, None, None, "absent", None, None) for i, n in enumerate(names)]
    venues_ = spark.createDataFrame(rows, "run_id string, pos int, venue_id string, display_name string, name string, group_id string, "
                                          "address_kind string, address_text string, address_city string")
    got = {r.pos: (r.city, r.stage) for r in resolve_city(venues_, aliases).collect()}
    assert [got[i] for i in range(7)] == [("krakow", 1), ("gdynia", 1), ("unknown", 4), ("krakow", 1), *[("unknown", 4)] * 3]
