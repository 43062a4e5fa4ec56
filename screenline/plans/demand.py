"""Demand queries over landed snapshots: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenline.operators import demand as Dm
from screenline.operators import merge as M
from screenline.plans.merge import CONFORMED_ROWS_SQL, NORMALIZED_MERGE_SQL
from screenline.sources import snapshots as S
from screenline.tables import Tables


def seat_sales_history(spark: SparkSession, root: str) -> DataFrame:
    """How each screening sold: its free seats over all API snapshots."""
    t = Tables(spark, root)
    return Dm.seat_sales_history(S.read_screenings_csv(t.snapshots.where("source = 'api'"), t.snapshot_rows))


def seat_demand_by_slot(spark: SparkSession, root: str) -> DataFrame:
    """The share of seats sold by city, weekday and hour, with all subtotals."""
    return Dm.seat_demand_by_slot(seat_sales_history(spark, root))


def film_weekly_chart(spark: SparkSession, root: str) -> DataFrame:
    """All films ranked by their screenings in each week."""
    t = Tables(spark, root)
    return Dm.film_weekly_chart(M.normalized_merge(M.conformed_rows(t.snapshots, t.snapshot_rows)))


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

_HISTORY = "WITH" + CONFORMED_ROWS_SQL + """,
readings AS (
  SELECT date, city, movie_title, cinema_name, time, scraped_at, min(availability) AS free
  FROM typed WHERE source = 'api' AND scraped_at IS NOT NULL AND isfinite(availability) GROUP BY ALL),
steps AS (
  SELECT *, lag(free) OVER (PARTITION BY date, city, movie_title, cinema_name, time ORDER BY scraped_at) - free AS fall
  FROM readings),
history AS (
  SELECT date, city, movie_title, cinema_name, time, count(*) AS readings, min(scraped_at) AS first_seen,
         max(scraped_at) AS last_seen, arg_min(free, scraped_at) AS first_availability,
         arg_max(free, scraped_at) AS last_availability, greatest(0.0, max(fall)) AS largest_drop,
         min(scraped_at) FILTER (WHERE free <= 0) AS sold_out_at
  FROM steps GROUP BY ALL)"""

SEAT_SALES_HISTORY_SQL = _HISTORY + "SELECT * FROM history"

SEAT_DEMAND_BY_SLOT_SQL = _HISTORY + r""",
slots AS (
  SELECT replace(translate(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), 'ąćęłńóśźż', 'acelnoszz'), ' ', '-') AS city,
         isodow(date) AS weekday, CAST(split_part(time, ':', 1) AS INT) AS hour, 1 - last_availability AS sold, last_availability = 0 AS gone
  FROM history WHERE date IS NOT NULL AND regexp_full_match(time, '[0-2]?[0-9]:[0-5][0-9]') AND last_availability BETWEEN 0 AND 1)
SELECT city, weekday, hour, count(*) AS screenings, avg(sold) AS average_sold, median(sold) AS median_sold,
       count(*) FILTER (WHERE gone) AS sold_out
FROM slots WHERE city <> '' GROUP BY CUBE (city, weekday, hour) HAVING count(*) > 0"""

FILM_WEEKLY_CHART_SQL = "WITH rows AS (" + NORMALIZED_MERGE_SQL + """),
films AS (
  SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, canonical_title AS film, count(*) AS screenings,
         count(DISTINCT coalesce(slug, '<none>')) AS cities,
         count(DISTINCT coalesce(slug, '<none>') || '/' || coalesce(cinema_name, '<none>')) AS venues
  FROM rows WHERE date IS NOT NULL AND canonical_title <> '' GROUP BY ALL),
ranked AS (SELECT *, rank() OVER (PARTITION BY week_start ORDER BY screenings DESC) AS rank FROM films)
SELECT r.week_start, r.film, r.screenings, r.cities, r.venues, r.rank, p.rank AS previous_rank,
       row_number() OVER (PARTITION BY r.film ORDER BY r.week_start) AS weeks_shown
FROM ranked r LEFT JOIN ranked p ON p.film = r.film AND p.week_start = r.week_start - INTERVAL 7 DAY"""
