"""The programme over time, and gaps between request and publication: (spark, root) -> DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators import api as A
from screenline.operators import chain as C
from screenline.operators import listing as L
from screenline.operators import merge as M
from screenline.operators import trace as Tr
from screenline.plans.merge import CONFORMED_ROWS_SQL
from screenline.sources import api as SA
from screenline.sources.fetches import fetch_outcomes
from screenline.tables import Tables


def programme_history(spark: SparkSession, root: str) -> DataFrame:
    """Every screening's versions over all landed files, from announcement through changes to removal."""
    t = Tables(spark, root)
    return Tr.programme_history(M.conformed_rows(t.snapshots, t.snapshot_rows), t.snapshots)


def refetch_plan(spark: SparkSession, root: str, earliest: str | None = None) -> DataFrame:
    """Listing pages, venue pages and API showtimes that no run has got a screening from yet."""
    t = Tables(spark, root)
    outcomes = fetch_outcomes(t.fetches).checkpoint()
    pages = L.schedule_counts(L.listing_pages(t.fetches, outcomes)).where("screenings > 0")
    chain = C.fallback_extraction(C.repertoire_pages(t.fetches, outcomes))
    events = SA.api_events(t.fetches, outcomes).where("event_date_time <> ''")
    fruitful = pages.select("fetch_id").union(chain.select("fetch_id")).union(events.select("fetch_id"))
    return Tr.refetch_plan(outcomes, fruitful, t.source_catalog, earliest)


def city_day_trace(spark: SparkSession, root: str) -> DataFrame:
    """Every city's day followed from the request to the published table."""
    t = Tables(spark, root)
    outcomes = fetch_outcomes(t.fetches).checkpoint()
    venues = A.resolve_city(SA.api_venues(t.fetches, outcomes), t.city_aliases)
    api = A.api_screenings(SA.api_events(t.fetches, outcomes), venues, SA.api_films(t.fetches, outcomes))
    listing = L.prune_empty_listings(L.listing_pages(t.fetches, outcomes)).join(outcomes.select("fetch_id", "city"), "fetch_id")
    chain = C.fallback_extraction(C.repertoire_pages(t.fetches, outcomes))
    rows = [r.select("fetch_id", "city", "movie_title", "cinema_name", "time") for r in (listing, chain, api)]
    dates = Tr.with_request_date(outcomes).select("fetch_id", "date")
    extracted = rows[0].union(rows[1]).union(rows[2]).join(dates, "fetch_id")
    return Tr.city_day_trace(outcomes, extracted, M.conformed_rows(t.snapshots, t.snapshot_rows), t.published, t.source_catalog)


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

PROGRAMME_HISTORY_SQL = "WITH" + CONFORMED_ROWS_SQL + r""",
rows AS (
  SELECT c.source, replace(translate(lower(regexp_replace(c.city, '^\s+|\s+$', '', 'g')), 'ąćęłńóśźż', 'acelnoszz'), ' ', '-') AS city,
         c.cinema_name, c.date, c.movie_title, c.time, c.format, c.language, c.file_path, c.line_no, s.modified_at
  FROM conformed c JOIN snapshots s USING (file_path)
  WHERE c.source <> 'merged' AND c.date IS NOT NULL AND c.cinema_name IS NOT NULL),
readings AS (
  SELECT *, row_number() OVER w AS reading, lead(modified_at) OVER w AS until
  FROM (SELECT DISTINCT source, city, cinema_name, date, modified_at FROM rows WHERE city <> '')
  WINDOW w AS (PARTITION BY source, city, cinema_name, date ORDER BY modified_at)),
looks AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, city, cinema_name, date, modified_at, movie_title, time
                                              ORDER BY file_path, line_no) AS pos FROM rows)
  WHERE pos = 1),
shown AS (
  SELECT l.*, r.reading, r.until,
         r.reading - row_number() OVER (PARTITION BY source, city, cinema_name, date, movie_title, time, format, language ORDER BY reading) AS run
  FROM looks l JOIN readings r USING (source, city, cinema_name, date, modified_at))
SELECT source, city, cinema_name, date, movie_title, time, format, language, min(modified_at) AS valid_from,
       arg_max_null(until, reading) AS valid_to, count(*) AS readings
FROM shown GROUP BY source, city, cinema_name, date, movie_title, time, format, language, run"""
