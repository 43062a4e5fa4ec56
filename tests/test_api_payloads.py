"""API payloads built in the test: venue cities by stage, event times, and the screening rows."""

from __future__ import annotations

import datetime as dt
import json

import pyarrow as pa
import pytest

from screenline.plans import api
from tests.fixtures import fetch, write_fetches, write_table

ALIASES = [(1, "Warszawa", "warszawa"), (2, "Kraków", "kraków"), (3, "Bonarka", "kraków"), (4, "Łódź", "łódź")]

# Made-up venue list: one venue per city-resolution stage and fallback.
VENUES = [
    {"id": "v1", "displayName": "Cinema City Bonarka", "address": "ul. X 1, 30-001 Kraków"},
    {"id": "v2", "name": "Cinema City Mokotów", "address": "ul. Y, 02-001 WARSZAWA"},
    {"id": "v3", "displayName": "Cinema City Zielona", "address": "ul. Z, Zielona Góra"},
    {"id": "v4", "displayName": "CC Galeria", "address": {"city": "Łódź"}},
    {"id": "v5", "displayName": "CC Park", "address": {"city": "łódź"}},
    {"id": "v6", "displayName": "CC Nowe", "address": {"street": "x"}},
    {"id": "v7", "displayName": "CC Sky", "address": "  ,  ", "groupId": "group-kraków-1"},
    {"id": "v8", "displayName": "CC Nowhere", "groupId": "xyz"},
]
FILMS = [{"id": "f1", "name": "Film dubbing"}, {"id": "f2", "name": "Old"}, {"id": "f2", "name": "New"}]
EVENTS = [
    {"filmId": "f1", "eventDateTime": "2026-03-07T10:30:00+02:00", "attributeIds": ["2d", "imax"],
     "soldOutStatus": {"availabilityRatio": 0.5}, "bookingLink": "http://b"},
    {"filmId": "f2", "eventDateTime": "2026-13-45T25:61:00", "attributeIds": []},
    {"filmId": "f9", "eventDateTime": "soon", "soldOutStatus": None},
    {"filmId": "f1"},
    {"filmId": "f1", "eventDateTime": "2026-03-07"},
    {"filmId": "f1", "eventDateTime": "20260307T101500Z"},
]


def payload(key, items):
    return json.dumps({"body": {key: items}})


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("api"))
    common = {"source": "api", "city": None, "date_token": "2026-03-07",
              "fetched_at": dt.datetime(2026, 3, 7, 6)}
    rows = [
        fetch(1, run_id="r1", request_ord=1, kind="venues", body=payload("cinemas", VENUES), **common),
        fetch(2, run_id="r1", request_ord=2, kind="films", body=payload("films", FILMS), **common),
        fetch(3, run_id="r1", request_ord=3, kind="events", venue_id="v1", body=payload("events", EVENTS), **common),
        # run r2 has an empty film list, so none of its events become screenings
        fetch(4, run_id="r2", request_ord=1, kind="venues", body=payload("cinemas", VENUES), **common),
        fetch(5, run_id="r2", request_ord=2, kind="films", body=payload("films", []), **common),
        fetch(6, run_id="r2", request_ord=3, kind="events", venue_id="v1", body=payload("events", EVENTS), **common),
        # a truncated body is an error, not a payload
        fetch(7, run_id="r3", request_ord=1, kind="venues", body='{"body": {"cinemas": [', **common),
    ]
    write_fetches(folder, rows)
    write_table(folder, "city_aliases", [{"alias_ord": o, "alias": a, "city": c} for o, a, c in ALIASES],
                [("alias_ord", pa.int32()), ("alias", pa.string()), ("city", pa.string())])
    return folder


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_resolve_city_stages(spark, root):
    got = [r for r in rows_of(api.resolve_city(spark, root)) if r[0] == "r1"]
    assert [(r[2], r[3], r[4]) for r in got] == [
        ("v1", "kraków", 1), ("v2", "warszawa", 2), ("v3", "góra", 2), ("v4", "łódź", 3),
        ("v5", "łódź", 3), ("v6", None, 3), ("v7", "kraków", 4), ("v8", "unknown", 4)]


def test_wall_clock_time(spark, root):
    got = {r[1]: r[2] for r in api.wall_clock_time(spark, root).collect() if r[0] == 3}
    assert got == {0: "10:30", 1: "25:61", 2: None, 4: "00:00", 5: "10:15"}


def test_dimension_last_wins(spark, root):
    assert rows_of(api.dimension_last_wins(spark, root)) == [("r1", "f1", "Film dubbing"), ("r1", "f2", "New")]


def test_api_screenings(spark, root):
    got = rows_of(api.api_screenings(spark, root))
    assert {r[0] for r in got} == {3}
    shaped = [(r[1], r[4], r[5], r[6], r[7], r[8], r[9], r[10], r[11], r[12]) for r in got]
    assert shaped == [
        (0, "kraków", "Film dubbing", "Cinema City Bonarka", "10:30", "IMAX", "dubbing", "regular", 0.5, "http://b"),
        (1, "kraków", "New", "Cinema City Bonarka", "25:61", "2D", "", "regular", 1.0, ""),
        (2, "kraków", "Unknown", "Cinema City Bonarka", None, "2D", "", "regular", 1.0, ""),
        (4, "kraków", "Film dubbing", "Cinema City Bonarka", "00:00", "2D", "dubbing", "regular", 1.0, ""),
        (5, "kraków", "Film dubbing", "Cinema City Bonarka", "10:15", "2D", "dubbing", "regular", 1.0, ""),
    ]
    assert {r[3] for r in got} == {dt.date(2026, 3, 7)}


def test_truncated_payload_gives_no_rows(spark, root):
    assert [r for r in api.api_venues(spark, root).collect() if r[0] == "r3"] == []
