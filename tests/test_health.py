"""Health on fetches built in the test: canary gate, manifest, registry and run statistics."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from screenline.plans import health
from tests.fixtures import fetch, write_fetches, write_table
from tests.test_listing_pages import EMPTY_PAGE, PAGE

D6, D7, D8 = dt.datetime(2026, 3, 6, 8), dt.datetime(2026, 3, 7, 8), dt.datetime(2026, 3, 8, 8)


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("health"))
    rows = [
        # run a: the first two requests give nothing (a 500 three times, an empty page): gated
        fetch(1, run_id="a", request_ord=1, attempt=1, status=500, fetched_at=D6),
        fetch(2, run_id="a", request_ord=1, attempt=2, status=500, fetched_at=D6),
        fetch(3, run_id="a", request_ord=1, attempt=3, status=500, fetched_at=D6),
        fetch(4, run_id="a", request_ord=2, city="krakow", body=EMPTY_PAGE, fetched_at=D6),
        fetch(5, run_id="a", request_ord=3, city="gdansk", body=PAGE, fetched_at=D6),
        # run b: a good page, a 404 and a timeout: not gated
        fetch(6, run_id="b", request_ord=1, body=PAGE, fetched_at=D7, date_token="2026-03-07"),
        fetch(7, run_id="b", request_ord=2, city="krakow", status=404, fetched_at=D7, date_token="2026-03-07"),
        fetch(8, run_id="b", request_ord=3, city="gdansk", status=None, error="timeout", fetched_at=D7,
              date_token="2026-03-07"),
        # run c: every request failed
        fetch(9, run_id="c", request_ord=1, status=None, error="transport", fetched_at=D8, date_token="2026-03-08"),
        fetch(10, run_id="c", request_ord=2, city="krakow", status=503, fetched_at=D8, date_token="2026-03-08"),
    ]
    write_fetches(folder, rows)
    write_table(folder, "incomplete_days",
                [{"date": dt.date(2026, 1, 1), "reason": "older", "screenings": 0, "errors": 0, "empty_cities": 20,
                  "sources_present": ["listing"], "detected_at": dt.datetime(2026, 1, 1, 9)}],
                [("date", pa.date32()), ("reason", pa.string()), ("screenings", pa.int64()),
                 ("errors", pa.int64()), ("empty_cities", pa.int64()), ("sources_present", pa.list_(pa.string())),
                 ("detected_at", pa.timestamp("us"))])
    write_table(folder, "city_dim",
                [{"city": c, "display_name": c.title(), "slug": c, "tier": t, "population": n}
                 for c, t, n in [("warszawa", "metro", 1_860_000), ("krakow", "large", 800_000),
                                 ("gdansk", "medium", 486_000)]],
                [("city", pa.string()), ("display_name", pa.string()), ("slug", pa.string()),
                 ("tier", pa.string()), ("population", pa.int64())])
    write_table(folder, "chain_venues", [], [("venue_ord", pa.int32()), ("city", pa.string()), ("slug", pa.string())])
    write_table(folder, "city_aliases", [], [("alias_ord", pa.int32()), ("alias", pa.string()), ("city", pa.string())])
    return folder


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_canary_gate(spark, root):
    assert rows_of(health.canary_gate(spark, root)) == [
        ("a", 1, "warszawa", True), ("a", 2, "krakow", True),
        ("b", 1, "warszawa", False), ("b", 2, "krakow", False), ("b", 3, "gdansk", False),
        ("c", 1, "warszawa", True), ("c", 2, "krakow", True)]


def test_health_manifest(spark, root):
    assert rows_of(health.health_manifest(spark, root)) == [
        (dt.date(2026, 3, 6), "listing", "incomplete", 2, 1, 0, 0, 1, 1),
        (dt.date(2026, 3, 7), "listing", "ok", 3, 1, 1, 2, 1, 0),
        (dt.date(2026, 3, 8), "listing", "incomplete", 2, 2, 0, 0, 0, 0)]


def test_register_incomplete_days(spark, root):
    got = rows_of(health.register_incomplete_days(spark, root))
    assert got == [
        (dt.date(2026, 3, 6), "no movie containers for 1/2 cities", 0, 1, 1, ["listing"]),
        (dt.date(2026, 3, 8), "request failures (2 errors)", 0, 2, 0, [])]


def test_run_stats(spark, root):
    assert rows_of(health.run_stats(spark, root)) == [
        ("listing", "a", 3, 1, 2, 1), ("listing", "b", 3, 1, 2, 1), ("listing", "c", 2, 2, 0, 0)]


def test_low_volume_alerts_include_absent_days(spark, root):
    d = [dt.date(2026, 3, 6), dt.date(2026, 3, 7), dt.date(2026, 3, 8)]
    assert rows_of(health.low_volume_alerts(spark, root)) == [
        ("krakow", d[0], 0), ("krakow", d[1], 0), ("krakow", d[2], 0),
        ("warszawa", d[0], 0), ("warszawa", d[1], 2), ("warszawa", d[2], 0)]


def test_daily_summary(spark, root):
    assert rows_of(health.daily_summary(spark, root)) == [
        (dt.date(2026, 3, 6), "incomplete", 0, ["krakow:0", "warszawa:0"]),
        (dt.date(2026, 3, 7), "ok", 2, ["krakow:0", "warszawa:2"]),
        (dt.date(2026, 3, 8), "incomplete", 0, ["krakow:0", "warszawa:0"])]
