"""Jobs with a lasting target: what they write, what they leave alone, and that running again changes nothing."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter

import pytest

from screenline.operators.catalog import feed_request_plan, newest_venue_ids
from screenline.plans import api, archive
from screenline.sources.fetches import fetch_outcomes
from screenline.tables import read_table
from tests.compare import spark_rows
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.001")
DAYS = ["poniedzialek", "wtorek", "sroda", "czwartek", "piatek", "sobota", "niedziela"]


def page_date(token, day):
    if token in DAYS:
        return day + dt.timedelta((DAYS.index(token) - day.weekday()) % 7)
    try:
        return dt.datetime.strptime(token, "%Y-%m-%d").date()
    except ValueError:
        return None


def test_backfilled_dates_do_not_depend_on_each_other(spark, tmp_path):
    path, columns = str(tmp_path / "archive"), archive.BACKFILLED_COLUMNS
    every = archive.backfill_archive(spark, ROOT, path)
    rows = Counter(spark_rows(every))
    days = sorted({r.archive_date for r in every.select("archive_date").distinct().collect()})
    some = [days[3], days[-1]]
    again = archive.backfill_archive(spark, ROOT, path, dates=some)
    assert Counter(spark_rows(again)) == Counter({r: n for r, n in rows.items() if r[1] in {d.isoformat() for d in some}})
    assert Counter(spark_rows(spark.read.schema(every.schema).parquet(path).select(*columns))) == rows
    with pytest.raises(ValueError, match="no date to process"):
        archive.backfill_archive(spark, ROOT, path, dates=["1999-01-01"])


def test_backfill_takes_a_named_feed_file(spark, tmp_path):
    landed = read_table(spark, ROOT, "snapshot_rows")
    files = read_table(spark, ROOT, "snapshots").where("source = 'chain' and header is not null").select("file_path")
    oldest = landed.join(files, "file_path").agg({"file_path": "min"}).first()[0]
    got = archive.backfill_archive(spark, ROOT, str(tmp_path / "a"), chain_file=oldest).join(landed.select("row_id", "file_path"), "row_id").join(files, "file_path")
    assert {r.file_path for r in got.select("file_path").distinct().collect()} == {oldest}


def test_merged_days_are_published_once(spark, tmp_path):
    target, report, undated = (str(tmp_path / name) for name in ("target", "report", "undated"))
    once = Counter(spark_rows(archive.publish_merged_days(spark, ROOT, target, report, undated)))
    first = {(r.chain, r.date): r for r in spark.read.parquet(report).collect()}
    before = Counter((r.chain, r.date) for r in read_table(spark, ROOT, "published").select("chain", "date").collect())
    assert {r.action for r in first.values()} <= {"appended", "skipped"}
    assert all((r.action == "skipped") == (group in before) for group, r in first.items())
    assert sum(once.values()) == sum(before.values()) + sum(r.added for r in first.values())
    assert spark.read.parquet(undated).where("date is not null").isEmpty()
    assert Counter(spark_rows(archive.publish_merged_days(spark, ROOT, target, report, undated))) == once
    assert {r.action for r in spark.read.parquet(report).collect()} == {"skipped"}


def test_feed_requests(spark):
    catalog = spark.createDataFrame([("chain", "https://c.test", True), ("api", "https://a.test", True)], "name string, base_url string, enabled boolean")
    cinemas = spark.createDataFrame([("lodz", "kino-a"), ("lodz", "kino-a"), ("opole", "kino-b")], "city string, slug string")
    venues = spark.createDataFrame([("old", 1, "1"), ("new", 1, "7"), ("new", 1, "7"), ("new", 1, None)], "run_id string, request_ord long, venue_id string")
    day = dt.datetime(2026, 3, 1)
    outcomes = spark.createDataFrame([("old", 1, "venues", day), ("new", 1, "venues", day)], "run_id string, request_ord long, kind string, fetched_at timestamp_ntz")
    ids = newest_venue_ids(venues, outcomes)
    assert [r.venue_id for r in ids.collect()] == ["1"]
    plan = feed_request_plan(catalog, cinemas, ids, "2026-02-27", n=2).collect()
    d1, d2 = dt.date(2026, 2, 27), dt.date(2026, 2, 28)
    assert {tuple(r) for r in plan} == {
        *(("chain", "repertoire", c, s, d, f"https://c.test/{c}/{s}/repertuar") for c, s in (("lodz", "kino-a"), ("opole", "kino-b")) for d in (d1, d2)),
        *(("chain", "kids", None, None, d, "https://c.test/helios-dla-dzieci") for d in (d1, d2)),
        ("api", "venues", None, None, d1, "https://a.test/cinemas/with-event/until/2026-03-01"),
        ("api", "films", None, None, d1, "https://a.test/films/until/2026-03-01"),
        *(("api", "events", None, "1", d, f"https://a.test/film-events/in-cinema/1/at-date/{d}") for d in (d1, d2))}
    assert len(plan) == 10
    closed = catalog.selectExpr("name", "base_url", "name <> 'api' as enabled")
    assert {r.source for r in feed_request_plan(closed, cinemas, ids, "2026-02-27").collect()} == {"chain"}
