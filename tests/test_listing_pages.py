"""Listing pages built in the test: extraction, guards, flat rows, nesting and counts."""

from __future__ import annotations

import datetime as dt

import pytest

from screenline.plans import listing
from tests.fixtures import fetch, write_fetches

# Made-up listing page with the awkward parts real pages have: a script and a comment that
# look like blocks, nested tags and entities in a title, a badge without data-time, a venue
# without a name, a one-letter title and a block without venues.
PAGE = """<html><head><script>var x = "<div class='movie'><h2>Fake</h2></div>";</script></head><body>
<!-- <div class="movie"><h2>Commented</h2></div> -->
<ul><li class="tab">6.03</li><li class="tab active">Pt 7.03</li></ul>
<div class="movie">
  <h2>Film <b>3D</b> &amp; Co</h2>
  <p class="info"> 2025 | 120 min | Dramat </p>
  <div class="cinema row"><a class="cinemaname" href="/kino/1">Kino Łódź</a>
    <span class="badge" data-time="10:30">10:30</span><span class="badge" data-time="9:15">x</span>
    <span class="badge">12:00</span><span class="badge" data-time="21:45 dubbing">.</span>
  </div>
  <div class="cinema row"><a class="cinemaname"></a><span class="badge" data-time="11:00"></span></div>
  <div class="cinema"><a class="cinemaname" href="/x">Not a row</a><span class="badge" data-time="11:00"></span></div>
</div>
<div class="movie"><h2>X</h2><div class="cinema row"><a class="cinemaname">Kino</a>
  <span class="badge" data-time="13:00"></span></div></div>
<div class="movie"><h3>Napisy film</h3></div>
</body></html>"""

EMPTY_PAGE = "<html><body><p>Brak seansów</p></body></html>"


@pytest.fixture(scope="module")
def root(tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("listing"))
    rows = [
        # request 1: a 500, then a 200 that landed twice (identical but for fetch_id)
        fetch(10, request_ord=1, attempt=1, status=500, body="<html>error</html>"),
        fetch(11, request_ord=1, attempt=2, body=PAGE),
        fetch(12, request_ord=1, attempt=2, body=PAGE),
        # request 2: an empty page on a weekday-name token
        fetch(13, request_ord=2, city="krakow", date_token="sobota", body=EMPTY_PAGE),
        # request 3: not found
        fetch(14, request_ord=3, city="gdansk", status=404, body=None),
    ]
    return write_fetches(folder, rows)


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_extract_listing_pages(spark, root):
    got = rows_of(listing.extract_listing_pages(spark, root))
    title = "Film3D& Co"
    info = "2025 | 120 min | Dramat"
    assert got == sorted([
        (11, 0, title, info, 0, "Kino Łódź", "/kino/1", 0, "10:30"),
        (11, 0, title, info, 0, "Kino Łódź", "/kino/1", 1, "9:15"),
        (11, 0, title, info, 0, "Kino Łódź", "/kino/1", 2, "21:45 dubbing"),
        (11, 0, title, info, 1, "", None, 0, "11:00"),
        (11, 1, "X", None, 0, "Kino", None, 0, "13:00"),
        (11, 2, None, None, None, None, None, None, None),
    ])


def test_prune_keeps_timed_named_titled(spark, root):
    got = rows_of(listing.prune_empty_listings(spark, root))
    assert got == [
        (11, 0, 0, 0, "Film3D& Co", "Kino Łódź", "10:30", "3D", None),
        (11, 0, 0, 2, "Film3D& Co", "Kino Łódź", "21:45", "3D", None),
    ]


def test_flatten_schedules(spark, root):
    got = rows_of(listing.flatten_schedules(spark, root))
    stamp = dt.datetime(2026, 3, 6, 8, 0, 0)
    assert got == [
        ("r1", 1, 0, 0, 0, dt.date(2026, 3, 6), "piatek", "warszawa", "Film3D& Co", "Kino Łódź", "10:30", "3D", None, stamp),
        ("r1", 1, 0, 0, 2, dt.date(2026, 3, 6), "piatek", "warszawa", "Film3D& Co", "Kino Łódź", "21:45", "3D", None, stamp),
    ]


def test_schedule_counts_include_empty_pages(spark, root):
    got = rows_of(listing.schedule_counts(spark, root))
    assert got == [("r1", 1, "warszawa", "2026-03-06", 1, 1, 2), ("r1", 2, "krakow", "sobota", 0, 0, 0)]


def test_nest_schedules(spark, root):
    got = {r["request_ord"]: r for r in listing.nest_schedules(spark, root).collect()}
    assert set(got) == {1, 2}
    page = got[1]
    assert (page["movie_count"], page["cinema_count"], page["screening_count"]) == (1, 1, 2)
    movie = page["movies"][0]
    assert (movie["title"], movie["year"], movie["genre"]) == ("Film3D& Co", "2025", "Dramat")
    cinema = movie["cinemas"][0]
    assert cinema["cinema_name"] == "Kino Łódź"
    assert cinema["cinema_url"] == listing.LISTING_SITE + "/kino/1"
    assert [tuple(s) for s in cinema["screenings"]] == [("10:30", "3D", None), ("21:45", "3D", None)]
    assert got[2]["movies"] == [] and got[2]["day_name"] == "sobota"


def test_zero_screening_entities(spark, root):
    assert rows_of(listing.zero_screening_entities(spark, root)) == [(11, "movie", 2, None, None)]


def test_title_with_fallbacks(spark, root):
    assert rows_of(listing.title_with_fallbacks(spark, root)) == [
        (11, 0, "Film3D& Co"), (11, 1, None), (11, 2, "Napisy film")]


def test_quarantine_empty_pages(spark, root):
    got = rows_of(listing.quarantine_empty_pages(spark, root))
    assert got == [(13, "r1", "krakow", None, "empty", EMPTY_PAGE)]


def test_fetch_outcomes_choose_final_attempt(spark, root):
    got = rows_of(listing.fetch_outcomes(spark, root))
    assert got == [("listing", "r1", 1, 11, "listing", 2, 200, "ok"),
                   ("listing", "r1", 2, 13, "listing", 1, 200, "ok"),
                   ("listing", "r1", 3, 14, "listing", 1, 404, "skipped")]


def test_split_info_and_extract_times(spark, root):
    assert rows_of(listing.split_info(spark, root)) == [(11, 0, "2025", "Dramat")]
    times = {(r[1], r[2], r[3]): r[4] for r in listing.extract_times(spark, root).collect()}
    assert times[(0, 0, 1)] == ["09:15"]
    assert times[(0, 0, 2)] == ["21:45"]


def test_extract_times_bounds(spark):
    from pyspark.sql import functions as F
    from screenline.functions import text as T
    df = spark.createDataFrame([("9:30, 10:15",), ("ż9:30",), ("10:15ą",), ("29:59 30:00",), ("10:75",), ("12:345",)],
                               "t string")
    got = [r[0] for r in df.select(T.extract_times(F.col("t"))).collect()]
    assert got == [["09:30", "10:15"], [], [], ["29:59"], [], []]


def test_quarantine_written_by_date(spark, root, tmp_path):
    path = str(tmp_path / "quarantine")
    listing.quarantine_empty_pages(spark, root, path)
    listing.quarantine_empty_pages(spark, root, path)
    back = spark.read.parquet(path)
    assert back.count() == 1 and back.first()["body"] == EMPTY_PAGE
