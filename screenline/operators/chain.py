"""Chain screenings: special-event rules, repertoire pages, embedded state and kids pages.

Repertoire pages are read once: the embedded-state regexes run natively on the body in the
same projection that feeds the page parser, and the parser passes their arrays through, so
choosing block rows or embedded-state rows per page needs no join and no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import is_weekend, loose_date
from screenline.operators.lookups import bounded_broadcast
from screenline.operators.merge import DENY_WORDS, KIDS_TITLES
from screenline.sources.fetches import bodies, ok_requests
from screenline.sources.pages import parse_pages

# Titles kept on the children's events page (case-sensitive) and the fixed times each gets.
KIDS_PAGE_TITLES = ["Miss Moxy", "Mała Amelia", "SpongeBob", "Zwierzogród", "Rufus", "Bluey", "Bing"]
KIDS_TIMES = ["10:30", "12:30"]
EMBEDDED_TIMES_PER_PAGE = 10

NAME_VALUES = r'"name"\s*:\s*"([^"]{3,100})"'
TIME_FROM_VALUES = r'"timeFrom"\s*:\s*"([^"]*)"'
# Embedded application state in object form or in function form.
EMBEDDED_STATE = r"(?s)window\.__NUXT__\s*=\s*(\{|\(?\s*function\b)"

CHAIN_COLUMNS = ["date", "city", "cinema_name", "movie_title", "time", "format", "language", "event_type"]


def expand_event_rules(rules: DataFrame, dates: Sequence | None = None) -> DataFrame:
    """Each rule's requested dates x its venues x its times, as 2D dubbing rows.

    The date filter runs before the venue and time explodes; a repeated date gives its rows
    twice and a rule without venues gives nothing.
    """
    d = rules.select("rule_ord", "movie", "times", "event_type", "cinemas",
                     F.posexplode("dates").alias("date_pos", "date"))
    if dates is not None:
        d = d.where(F.col("date").isin([F.lit(x).cast("date") for x in dates]))
    c = d.select("*", F.posexplode("cinemas").alias("cinema_pos", "venue"))
    t = c.select("*", F.posexplode("times").alias("time_pos", "time"))
    return t.select(
        "rule_ord", F.col("date_pos").cast("int"), F.col("cinema_pos").cast("int"), F.col("time_pos").cast("int"),
        "date", F.col("venue.city").alias("city"),
        T.venue_name_from_slug(F.col("venue.city"), F.col("venue.slug")).alias("cinema_name"),
        F.col("movie").alias("movie_title"), "time", F.lit("2D").alias("format"),
        F.lit("dubbing").alias("language"), "event_type")


def first_n(df: DataFrame, order: str, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ``order`` (a distributed top-k)."""
    return df.orderBy(order).limit(n)


REQUEST = ["fetch_id", "run_id", "request_ord", "city", "venue_id", "date_token", "fetched_at"]


def _with_state(fetches: DataFrame) -> DataFrame:
    """Repertoire bodies with the values of their embedded state, read by native expressions."""
    return bodies(fetches, "chain", "repertoire").select(
        "fetch_id", "kind", "body",
        F.regexp_extract_all("body", F.lit(NAME_VALUES), 1).alias("state_names"),
        F.regexp_extract_all("body", F.lit(TIME_FROM_VALUES), 1).alias("state_times"),
        F.coalesce(F.col("body").rlike(EMBEDDED_STATE), F.lit(False)).alias("has_state"))


def repertoire_states(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ok repertoire pages with their embedded state only; no HTML is parsed."""
    return _with_state(fetches).drop("kind", "body").join(ok_requests(outcomes, "chain", "repertoire").select(*REQUEST), "fetch_id")


def repertoire_pages(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ok repertoire pages parsed once, with the embedded-state arrays computed natively."""
    parsed = parse_pages(_with_state(fetches), keep=["fetch_id", "state_names", "state_times", "has_state"])
    ok = ok_requests(outcomes, "chain", "repertoire").select(*REQUEST)
    return parsed.join(ok, "fetch_id")


def _block_rows(pages: DataFrame) -> F.Column:
    """Per page, the (block, time) rows of titled blocks with a readable time."""
    blocks = F.filter(F.transform("rep_blocks", lambda b, i: F.struct(i.alias("block_pos"), b["title"].alias("title"),
                                                                      b["times"].alias("times"))),
                      lambda b: b["title"].isNotNull())
    per_block = F.transform(blocks, lambda b: F.filter(
        F.transform(b["times"], lambda t, k: F.struct(
            b["block_pos"].alias("pos_a"), k.alias("pos_b"), b["title"].alias("movie_title"),
            T.first_short_time(t).alias("time"))),
        lambda r: r["time"].isNotNull()))
    return F.flatten(per_block)


def _state_rows() -> F.Column:
    """Per page, kept embedded-state titles x the date's first ten times."""
    titles = F.filter("state_names", lambda n: _kids_title(n))
    times = F.slice(F.transform(F.filter("state_times", lambda t: F.substring(t, 1, 10) == F.col("date_token")),
                                lambda t: F.substring(t, 12, 5)), 1, EMBEDDED_TIMES_PER_PAGE)
    pairs = F.transform(titles, lambda title, i: F.transform(times, lambda tm, j: F.struct(
        i.alias("pos_a"), j.alias("pos_b"), title.alias("movie_title"), tm.alias("time"))))
    return F.flatten(pairs)


def _kids_title(n: F.Column) -> F.Column:
    low = F.lower(n)
    allow = F.exists(F.array(*[F.lit(w.lower()) for w in KIDS_TITLES]), lambda w: low.contains(w))
    deny = F.exists(F.array(*[F.lit(w) for w in DENY_WORDS]), lambda w: low.contains(w))
    return ~deny & allow


def extract_repertoire_pages(pages: DataFrame) -> DataFrame:
    """Block-based rows of each ok repertoire page: one per (block, readable time)."""
    rows = pages.select("fetch_id", "date_token", "city", "venue_id", F.explode(_block_rows(pages)).alias("r"))
    return rows.select("fetch_id", F.col("r.pos_a").cast("int").alias("block_pos"),
                       F.col("r.pos_b").cast("int").alias("time_pos"), loose_date("date_token").alias("date"),
                       "city", F.col("venue_id").alias("venue_slug"), F.col("r.movie_title").alias("movie_title"),
                       F.col("r.time").alias("time"), F.lit("regular").alias("event_type"))


def _state_language(title: F.Column) -> F.Column:
    return F.when(F.lower(title).contains("dub"), F.lit("dubbing"))


def extract_embedded_state(pages: DataFrame) -> DataFrame:
    """Embedded-state rows of each ok repertoire page: kept titles x first ten times."""
    rows = pages.select("fetch_id", F.explode(_state_rows()).alias("r"))
    return rows.select("fetch_id", F.col("r.pos_a").cast("int").alias("title_pos"),
                       F.col("r.pos_b").cast("int").alias("time_pos"), F.col("r.movie_title").alias("movie_title"),
                       F.col("r.time").alias("time"), F.lit("2D").alias("format"),
                       _state_language(F.col("r.movie_title")).alias("language"),
                       F.lit("regular").alias("event_type"))


def fallback_extraction(pages: DataFrame) -> DataFrame:
    """Per page, the block rows, or the embedded-state rows when blocks gave none; never both."""
    blocks = _block_rows(pages)
    chosen = pages.select(
        "fetch_id", "run_id", "date_token", "city", "venue_id",
        F.when(F.size(blocks) > 0, F.lit("repertoire")).otherwise(F.lit("embedded")).alias("method"),
        F.when(F.size(blocks) > 0, blocks).otherwise(_state_rows()).alias("rows"))
    rows = chosen.select("*", F.explode("rows").alias("r"))
    is_blocks = F.col("method") == "repertoire"
    return rows.select(
        "fetch_id", "method", F.col("r.pos_a").cast("int").alias("pos_a"), F.col("r.pos_b").cast("int").alias("pos_b"),
        loose_date("date_token").alias("date"), "city",
        T.repertoire_venue_name(F.col("city"), F.col("venue_id")).alias("cinema_name"),
        F.col("r.movie_title").alias("movie_title"), F.col("r.time").alias("time"),
        F.when(~is_blocks, F.lit("2D")).alias("format"),
        F.when(~is_blocks, _state_language(F.col("r.movie_title"))).alias("language"),
        F.lit("regular").alias("event_type"), "run_id")


def has_embedded_state(pages: DataFrame) -> DataFrame:
    """Whether each ok repertoire page carries embedded state."""
    return pages.select("fetch_id", F.col("has_state"))


def kids_pages(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Ok children's events pages, parsed."""
    parsed = parse_pages(bodies(fetches, "chain", "kids"))
    ok = ok_requests(outcomes, "chain", "kids").select(*REQUEST)
    return parsed.join(ok, "fetch_id")


def extract_kids_events(pages: DataFrame, venues: DataFrame) -> DataFrame:
    """Weekend children's events: kept titles x every chain venue x the fixed times."""
    dated = pages.withColumn("date", loose_date("date_token")).where(is_weekend("date"))
    blocks = dated.select("fetch_id", "date", "run_id", F.posexplode("kid_titles").alias("block_pos", "title"))
    kept = blocks.where(T.contains_any(F.coalesce("title", F.lit("")), KIDS_PAGE_TITLES))
    listed = venues.select(F.struct(F.col("venue_ord").alias("ord"), "city", "slug").alias("venue"))
    v = kept.join(bounded_broadcast(listed), F.lit(True))
    t = v.select("*", F.explode(F.array(*[F.lit(x) for x in KIDS_TIMES])).alias("time"))
    return t.select(
        "fetch_id", F.col("block_pos").cast("int"), F.col("venue.ord").alias("venue_ord"), "time", "date",
        F.col("venue.city").alias("city"),
        T.venue_name_from_slug(F.col("venue.city"), F.col("venue.slug")).alias("cinema_name"),
        F.col("title").alias("movie_title"), F.lit("2D").alias("format"), F.lit("dubbing").alias("language"),
        F.lit("helios-dla-dzieci").alias("event_type"), "run_id")


def combine_batches(rule_rows: DataFrame | None, page_rows: DataFrame, as_of, dates: Sequence | None = None) -> DataFrame:
    """Rule rows first (batch 0), then page rows of requested dates on or after ``as_of`` (batch 1).

    Nothing is deduplicated; ``rule_rows=None`` leaves the rules out.
    """
    pages = page_rows.where(F.col("date") >= F.lit(as_of).cast("date"))
    if dates is not None:
        pages = pages.where(F.col("date").isin([F.lit(x).cast("date") for x in dates]))
    out = pages.select(F.lit(1).alias("batch"), *CHAIN_COLUMNS)
    if rule_rows is not None:
        out = rule_rows.select(F.lit(0).alias("batch"), *CHAIN_COLUMNS).unionByName(out)
    return out
