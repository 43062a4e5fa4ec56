"""Listing-side queries over landed fetches: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.functions import dates as D
from screenline.operators import listing as L
from screenline.session import shared_dir
from screenline.sinks import writers as W
from screenline.sources import fetches as Fe
from screenline.tables import Tables

# Base address of the listing site; venue links on its pages are relative to it.
LISTING_SITE = "https://listing.example.test"


def _pages(spark: SparkSession, root: str) -> DataFrame:
    fetches = Tables(spark, root).fetches
    return L.listing_pages(fetches, Fe.fetch_outcomes(fetches))


def fetch_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """One outcome per request from its landed attempts."""
    return Fe.fetch_outcomes(Tables(spark, root).fetches).select(*Fe.OUTCOME_COLUMNS)


def http_error_report(spark: SparkSession, root: str) -> DataFrame:
    """Non-200 attempts by source, date, status and error."""
    return Fe.http_error_report(Tables(spark, root).fetches)


def _listing_fetches(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).fetches.where(F.col("source") == "listing")


def day_name(spark: SparkSession, root: str) -> DataFrame:
    """Weekday name of every listing request's date token."""
    return _listing_fetches(spark, root).select("fetch_id", D.day_name("date_token").alias("day_name"))


def resolve_day_name(spark: SparkSession, root: str) -> DataFrame:
    """Weekday-name tokens resolved to their next date on or after the fetch date."""
    return _listing_fetches(spark, root).select(
        "fetch_id", D.resolve_day_name("date_token", F.to_date("fetched_at")).alias("date"))


def date_range(spark: SparkSession, root: str, n: int = 7) -> DataFrame:
    """Seven consecutive dates from each distinct listing fetch date."""
    starts = _listing_fetches(spark, root).select(F.to_date("fetched_at").alias("start")).distinct()
    return starts.select("start", F.posexplode(D.date_sequence("start", n)).alias("offset", "date")).select(
        "start", F.col("offset").cast("int"), "date")


def extract_listing_pages(spark: SparkSession, root: str) -> DataFrame:
    """Raw showtime candidates of every ok listing page."""
    return L.extract_listing_pages(_pages(spark, root))


def prune_empty_listings(spark: SparkSession, root: str) -> DataFrame:
    """Showtimes that survive the page guards."""
    return L.prune_empty_listings(_pages(spark, root))


def flatten_schedules(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """Flat listing rows with the request's date, city and day name, also written as one CSV per run.

    ``csv_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    rows = L.flatten_schedules(_pages(spark, root)).checkpoint()
    W.write_run_csv(rows, csv_path or shared_dir(spark, "listing-csv"), "listing", L.ROW_ORDER)
    return rows


def nest_schedules(spark: SparkSession, root: str, json_path: str | None = None) -> DataFrame:
    """Nested daily schedule per ok listing page, empty pages included, also written as JSON.

    ``json_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    nested = L.nest_schedules(_pages(spark, root), LISTING_SITE).checkpoint()
    W.write_nested_json(nested, json_path or shared_dir(spark, "schedules"))
    return nested


def schedule_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per ok listing page: kept movie blocks, distinct venues and showtimes."""
    return L.schedule_counts(_pages(spark, root)).drop("fetch_id")


def split_info(spark: SparkSession, root: str) -> DataFrame:
    """Year and genre from each movie block's info line."""
    return L.split_info(_pages(spark, root))


def venue_url(spark: SparkSession, root: str) -> DataFrame:
    """Link of every venue entry on the listing pages."""
    return L.venue_urls(_pages(spark, root), LISTING_SITE)


def extract_times(spark: SparkSession, root: str) -> DataFrame:
    """Every time in each badge's data-time value."""
    return L.badge_times(L.extract_listing_pages(_pages(spark, root)))


def zero_screening_entities(spark: SparkSession, root: str) -> DataFrame:
    """Movies and venues listed without any readable showtime."""
    return L.zero_screening_entities(_pages(spark, root))


def quarantine_empty_pages(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Ok listing pages without movie blocks, with their HTML, also written by date to ``path``.

    ``path`` defaults to a fresh folder under the shared checkpoint folder; each date's
    partition is replaced whole, so a re-run writes the same pages again.
    """
    pages = L.quarantine_empty_pages(_pages(spark, root)).checkpoint()
    W.write_partitioned(pages, path or shared_dir(spark, "quarantine"), ["date"])
    return pages


def title_with_fallbacks(spark: SparkSession, root: str) -> DataFrame:
    """Each movie block's title from the first heading longer than two characters."""
    return L.title_with_fallbacks(_pages(spark, root))


def resolve_tab_date(spark: SparkSession, root: str) -> DataFrame:
    """Each page's date from its active tab, in the fetch year, else the fetch date."""
    return L.resolve_tab_date(_pages(spark, root))


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

FETCH_OUTCOMES_SQL = """
WITH counted AS (
  SELECT source, run_id, request_ord, count(DISTINCT attempt) AS attempts FROM fetches GROUP BY ALL),
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, run_id, request_ord
                                              ORDER BY attempt DESC, fetch_id) AS pos FROM fetches)
  WHERE pos = 1)
SELECT c.source, c.run_id, c.request_ord, c.fetch_id, c.kind, CAST(n.attempts AS INT) AS attempts, c.status,
  CASE WHEN c.source = 'listing' THEN
         CASE WHEN c.status = 200 THEN 'ok' WHEN c.status = 404 THEN 'skipped' ELSE 'error' END
       WHEN c.status = 200 AND c.source = 'api' AND NOT coalesce(json_valid(c.body), false) THEN 'error'
       WHEN c.status = 200 THEN 'ok'
       WHEN c.status IS NULL AND c.error IS NOT NULL THEN 'error'
       ELSE 'skipped' END AS outcome
FROM chosen c JOIN counted n USING (source, run_id, request_ord)"""

HTTP_ERROR_REPORT_SQL = """
WITH once AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, run_id, request_ord, attempt
                                              ORDER BY fetch_id) AS pos
                 FROM fetches WHERE status IS DISTINCT FROM 200)
  WHERE pos = 1)
SELECT source, CAST(fetched_at AS DATE) AS date, status, error, CAST(count(*) AS BIGINT) AS attempts
FROM once GROUP BY ALL"""

# A date token of year-month-day with one- or two-digit month and day, as a date.
_TOKEN_DATE = r"""CASE WHEN regexp_full_match(date_token, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
  try_cast(regexp_extract(date_token, '^([0-9]{4})-', 1) || '-'
           || lpad(regexp_extract(date_token, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-'
           || lpad(regexp_extract(date_token, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) END"""

_DAY_NAMES = "['poniedzialek', 'wtorek', 'sroda', 'czwartek', 'piatek', 'sobota', 'niedziela']"

DAY_NAME_SQL = f"""
SELECT fetch_id, coalesce(list_extract({_DAY_NAMES}, isodow({_TOKEN_DATE})), date_token) AS day_name
FROM fetches WHERE source = 'listing'"""

RESOLVE_DAY_NAME_SQL = f"""
WITH t AS (
  SELECT fetch_id, {_TOKEN_DATE} AS token_date, list_position({_DAY_NAMES}, date_token) AS target,
         CAST(fetched_at AS DATE) AS run_day
  FROM fetches WHERE source = 'listing')
SELECT fetch_id, CAST(coalesce(token_date, CASE WHEN target IS NOT NULL THEN
         run_day + CAST(((target - isodow(run_day)) % 7 + 7) % 7 AS INTEGER) END) AS DATE) AS date
FROM t"""

DATE_RANGE_SQL = """
SELECT s.start, CAST(o.i AS INT) AS "offset", CAST(s.start + CAST(o.i AS INTEGER) AS DATE) AS date
FROM (SELECT DISTINCT CAST(fetched_at AS DATE) AS start FROM fetches WHERE source = 'listing') s,
     range(7) o(i)"""
