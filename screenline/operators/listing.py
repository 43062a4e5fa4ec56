"""Listing pages: raw candidates, page guards, flat rows, nested schedules and page counts.

Input is the parsed page table (one row per ok listing page with its nested ``blocks``). Every
step is a higher-order array expression on that row, so nesting, pruning and counting need
no shuffle; flat rows come from ``posexplode``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import day_name, loose_date
from screenline.sources.fetches import bodies, ok_requests
from screenline.sources.pages import parse_pages

# Places of a flat row: its request, then block, venue and badge on the page.
ROW_ORDER = ["request_ord", "block_pos", "venue_pos", "badge_pos"]

REQUEST_FIELDS = ["fetch_id", "source", "run_id", "request_ord", "city", "date_token", "fetched_at"]


def listing_pages(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Parsed ok listing pages (final attempts) with their request fields."""
    parsed = parse_pages(bodies(fetches, "listing", "listing"))
    ok = ok_requests(outcomes, "listing", "listing").select(*REQUEST_FIELDS)
    return parsed.join(ok, "fetch_id")


def extract_listing_pages(pages: DataFrame) -> DataFrame:
    """One row per (page, block, venue, badge) before any guard.

    A venue without badges gives one row with null badge fields; a block without venues one
    row with null venue fields.
    """
    b = pages.select("fetch_id", F.posexplode("blocks").alias("block_pos", "b"))
    v = b.select("fetch_id", "block_pos", F.col("b.title").alias("title"), F.col("b.info").alias("info"),
                 F.posexplode_outer("b.venues").alias("venue_pos", "v"))
    t = v.select("fetch_id", "block_pos", "title", "info", "venue_pos",
                 F.col("v.name").alias("cinema_name"), F.col("v.href").alias("href"),
                 F.posexplode_outer("v.badges").alias("badge_pos", "data_time"))
    return t.select("fetch_id", F.col("block_pos").cast("int"), "title", "info",
                    F.col("venue_pos").cast("int"), "cinema_name", "href",
                    F.col("badge_pos").cast("int"), "data_time")


def pruned_blocks(blocks="blocks") -> F.Column:
    """Blocks after the page guards, innermost first, with their original positions.

    Showtimes without a ``dd:dd`` in ``data-time`` go; then venues without a name or without
    showtimes; then blocks whose title is under two characters or that lost every venue.
    Each kept block carries its title's format and language.
    """
    def badges(v):
        timed = F.transform(v["badges"], lambda t, k: F.struct(k.alias("badge_pos"), T.first_time(t).alias("time")))
        return F.filter(timed, lambda x: x["time"].isNotNull())

    def venues(b):
        shaped = F.transform(b["venues"], lambda v, j: F.struct(
            j.alias("venue_pos"), v["name"].alias("name"), v["href"].alias("href"), badges(v).alias("badges")))
        return F.filter(shaped, lambda v: (F.coalesce(v["name"], F.lit("")) != "") & (F.size(v["badges"]) > 0))

    shaped = F.transform(F.col(blocks) if isinstance(blocks, str) else blocks, lambda b, i: F.struct(
        i.alias("block_pos"), b["title"].alias("title"), b["info"].alias("info"),
        T.title_format(b["title"]).alias("format"), T.title_language(b["title"]).alias("language"),
        venues(b).alias("venues")))
    return F.filter(shaped, lambda b: (F.coalesce(F.length(b["title"]), F.lit(0)) >= 2) & (F.size(b["venues"]) > 0))


def with_kept(pages: DataFrame) -> DataFrame:
    """Pages with a ``kept`` column of pruned blocks.

    A column of its own is pruned once per page, however often later columns use it.
    """
    return pages.withColumn("kept", pruned_blocks("blocks"))


def _kept_showtimes(pages: DataFrame, carry=()) -> DataFrame:
    """One row per showtime that survives the page guards, with ``carry`` page columns."""
    carry = list(carry)
    b = with_kept(pages).select("fetch_id", *carry, F.explode("kept").alias("b"))
    v = b.select("fetch_id", *carry, "b.block_pos", F.col("b.title").alias("movie_title"), "b.format", "b.language",
                 F.explode("b.venues").alias("v"))
    t = v.select("fetch_id", *carry, "block_pos", "movie_title", "format", "language", "v.venue_pos",
                 F.col("v.name").alias("cinema_name"), F.explode("v.badges").alias("s"))
    return t.select("fetch_id", *carry, F.col("block_pos").cast("int"), F.col("venue_pos").cast("int"),
                    F.col("s.badge_pos").cast("int").alias("badge_pos"), "movie_title", "cinema_name",
                    F.col("s.time").alias("time"), "format", "language")


def prune_empty_listings(pages: DataFrame) -> DataFrame:
    """One row per showtime that survives the page guards."""
    return _kept_showtimes(pages)


def flatten_schedules(pages: DataFrame) -> DataFrame:
    """Flat listing rows, one per kept showtime, with the request's date, city and day.

    The request fields ride along through the explode, so each page is parsed once and no
    join back to the pages is needed.
    """
    showtimes = _kept_showtimes(pages, carry=["run_id", "request_ord", "city", "date_token", "fetched_at"])
    date = loose_date("date_token")
    return showtimes.select("run_id", "request_ord", "block_pos", "venue_pos", "badge_pos",
                            date.alias("date"), day_name("date_token").alias("day"), "city", "movie_title",
                            "cinema_name", "time", "format", "language", F.col("fetched_at").alias("scraped_at"))


def _page_counts(kept: F.Column):
    names = F.flatten(F.transform(kept, lambda b: F.transform(b["venues"], lambda v: v["name"])))
    shows = F.aggregate(kept, F.lit(0).cast("bigint"), lambda acc, b: acc + F.aggregate(
        b["venues"], F.lit(0).cast("bigint"), lambda a2, v: a2 + F.size(v["badges"])))
    return (F.size(kept).cast("bigint"), F.size(F.array_distinct(names)).cast("bigint"), shows)


def schedule_counts(pages: DataFrame) -> DataFrame:
    """Per ok listing page: kept movie blocks, distinct venue names and kept showtimes."""
    movies, venues, shows = _page_counts(F.col("kept"))
    return with_kept(pages).select("run_id", "request_ord", "city", "date_token", "fetch_id",
                                   movies.alias("movies"), venues.alias("venues"), shows.alias("screenings"))


def nest_schedules(pages: DataFrame, site: str) -> DataFrame:
    """The nested daily schedule of every ok listing page, empty pages included."""
    kept = F.col("kept")

    def movie(b):
        year, genre = T.split_info(b["info"])
        cinemas = F.transform(b["venues"], lambda v: F.struct(
            v["name"].alias("cinema_name"), T.venue_url(site, v["href"]).alias("cinema_url"),
            F.transform(v["badges"], lambda s: F.struct(
                s["time"].alias("time"), b["format"].alias("format"), b["language"].alias("language")))
            .alias("screenings")))
        return F.struct(b["title"].alias("title"), year.alias("year"), genre.alias("genre"),
                        cinemas.alias("cinemas"))

    movies, venues, shows = _page_counts(kept)
    return with_kept(pages).select("run_id", "request_ord", "city", "date_token", day_name("date_token").alias("day_name"),
                                   F.transform(kept, movie).alias("movies"), movies.alias("movie_count"),
                                   venues.alias("cinema_count"), shows.alias("screening_count"))


def split_info(pages: DataFrame) -> DataFrame:
    """Year and genre of every block with an info line."""
    b = pages.select("fetch_id", F.posexplode("blocks").alias("block_pos", "b")).where(F.col("b.info").isNotNull())
    year, genre = T.split_info(F.col("b.info"))
    return b.select("fetch_id", F.col("block_pos").cast("int"), year.alias("year"), genre.alias("genre"))


def venue_urls(pages: DataFrame, site: str) -> DataFrame:
    """Link of every venue entry on a listing page."""
    b = pages.select("fetch_id", F.posexplode("blocks").alias("block_pos", "b"))
    v = b.select("fetch_id", "block_pos", F.posexplode("b.venues").alias("venue_pos", "v"))
    return v.select("fetch_id", F.col("block_pos").cast("int"), F.col("venue_pos").cast("int"),
                    T.venue_url(site, F.col("v.href")).alias("cinema_url"))


def badge_times(candidates: DataFrame) -> DataFrame:
    """Every word-bounded time in each badge's ``data-time``."""
    return (candidates.where(F.col("data_time").isNotNull())
            .select("fetch_id", "block_pos", "venue_pos", "badge_pos", T.extract_times("data_time").alias("times")))


def zero_screening_entities(pages: DataFrame) -> DataFrame:
    """Venue entries without any readable time, and movie blocks none of whose venues has one.

    Both kinds come out of one pass over each page's blocks.
    """
    def timed(v):
        return F.exists(v["badges"], lambda t: F.coalesce(t.rlike(r"\d{2}:\d{2}"), F.lit(False)))

    entity = "struct<kind:string,venue_pos:int,name:string>"
    b = pages.select("fetch_id", F.posexplode("blocks").alias("block_pos", "b"))
    movie = F.when(~F.exists("b.venues", timed),
                   F.array(F.struct(F.lit("movie").alias("kind"), F.lit(None).cast("int").alias("venue_pos"),
                                    F.col("b.title").alias("name")))).otherwise(F.array().cast(f"array<{entity}>"))
    venues = F.filter(F.transform("b.venues", lambda v, j: F.when(~timed(v), F.struct(
        F.lit("venue").alias("kind"), j.cast("int").alias("venue_pos"), v["name"].alias("name")))),
        lambda e: e.isNotNull())
    e = b.select("fetch_id", "block_pos", F.explode(F.concat(movie, venues)).alias("e"))
    return e.select("fetch_id", F.col("e.kind").alias("kind"), F.col("block_pos").cast("int"),
                    F.col("e.venue_pos").alias("venue_pos"), F.col("e.name").alias("name"))


def quarantine_empty_pages(pages: DataFrame) -> DataFrame:
    """Ok listing pages without any movie block, with their HTML unchanged."""
    return (pages.where(F.col("movie_divs") == 0)
            .select("fetch_id", "run_id", "city", loose_date("date_token").alias("date"),
                    F.lit("empty").alias("status"), F.col("empty_body").alias("body")))


def title_with_fallbacks(pages: DataFrame) -> DataFrame:
    """Each block's title: the first candidate heading longer than two characters."""
    b = pages.select("fetch_id", F.posexplode("blocks").alias("block_pos", "b"))
    title = F.get(F.filter("b.candidates", lambda c: F.length(c) > 2), 0)
    return b.select("fetch_id", F.col("block_pos").cast("int"), title.alias("title"))


def resolve_tab_date(pages: DataFrame, year=None, fallback=None) -> DataFrame:
    """The page date from the active tab's ``D.M`` text in ``year``, else ``fallback``.

    Defaults: the year and the date of the page's fetch.
    """
    year = F.year("fetched_at") if year is None else F.lit(year)
    fallback = F.to_date("fetched_at") if fallback is None else F.lit(fallback).cast("date")
    pattern = r"(\d{1,2})\.(\d{1,2})"
    day = F.regexp_extract("active_tab", pattern, 1)
    month = F.regexp_extract("active_tab", pattern, 2)
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.when(day != "", F.try_to_date(text, "yyyy-MM-dd"))
    return pages.select("fetch_id", F.coalesce(parsed, fallback).alias("page_date"))
