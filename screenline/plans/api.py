"""API-side queries over landed fetches: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from screenline.functions import text as T
from screenline.functions.dates import wall_clock_time as wall_clock
from screenline.operators import api as A
from screenline.session import shared_dir
from screenline.sinks import writers as W
from screenline.sources import api as SA
from screenline.sources.fetches import fetch_outcomes
from screenline.tables import Tables


class _Api:
    def __init__(self, spark: SparkSession, root: str):
        self.t = Tables(spark, root)
        self.outcomes = fetch_outcomes(self.t.fetches)

    def venues(self) -> DataFrame:
        return SA.api_venues(self.t.fetches, self.outcomes)

    def films(self) -> DataFrame:
        return SA.api_films(self.t.fetches, self.outcomes)

    def events(self) -> DataFrame:
        return SA.api_events(self.t.fetches, self.outcomes)

    def venues_with_city(self) -> DataFrame:
        return A.resolve_city(self.venues(), self.t.city_aliases)


def api_venues(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the venue list in each ok venues payload."""
    return _Api(spark, root).venues().drop("request_ord")


def api_films(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the film list in each ok films payload."""
    return _Api(spark, root).films().drop("request_ord")


def api_events(spark: SparkSession, root: str) -> DataFrame:
    """Rows of the event list in each ok events payload."""
    return _Api(spark, root).events().select(*SA.EVENT_COLUMNS)


def dimension_last_wins(spark: SparkSession, root: str) -> DataFrame:
    """One film per id per run, the last occurrence winning."""
    return A.dimension_last_wins(_Api(spark, root).films())


def resolve_city(spark: SparkSession, root: str) -> DataFrame:
    """City of each API venue by name alias, address, then group id."""
    return _Api(spark, root).venues_with_city().select("run_id", "pos", "venue_id", "city", "stage")


def join_events_films(spark: SparkSession, root: str) -> DataFrame:
    """Events with their film title."""
    a = _Api(spark, root)
    return A.join_events_films(a.events(), A.dimension_last_wins(a.films())).select(
        "fetch_id", "pos", "film_id", "movie_title")


def join_events_venues(spark: SparkSession, root: str) -> DataFrame:
    """Events joined to their run's venue rows."""
    a = _Api(spark, root)
    return A.join_events_venues(a.events(), a.venues_with_city()).select(
        "fetch_id", "pos", "venue_pos", "cinema_name", "city")


def api_screenings(spark: SparkSession, root: str, csv_path: str | None = None) -> DataFrame:
    """The eleven-column API screening rows with defaults, also written as one CSV per run.

    ``csv_path`` defaults to a fresh folder under the shared checkpoint folder.
    """
    a = _Api(spark, root)
    rows = A.api_screenings(a.events(), a.venues_with_city(), a.films()).checkpoint()
    W.write_run_csv(rows, csv_path or shared_dir(spark, "api-csv"), "api", A.ROW_ORDER)
    return rows.select(*A.SCREENING_COLUMNS)


def attribute_format(spark: SparkSession, root: str) -> DataFrame:
    """Screen format of each API event from its attributes."""
    return _Api(spark, root).events().select("fetch_id", "pos", T.attribute_format("attributes").alias("format"))


def attribute_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each API event from its attributes and film title."""
    a = _Api(spark, root)
    joined = A.join_events_films(a.events(), A.dimension_last_wins(a.films()))
    return joined.select("fetch_id", "pos", T.attribute_language("attributes", "movie_title").alias("language"))


def wall_clock_time(spark: SparkSession, root: str) -> DataFrame:
    """HH:MM as written in each API event's timestamp."""
    ev = _Api(spark, root).events()
    return ev.where(ev.event_date_time != "").select("fetch_id", "pos", wall_clock("event_date_time").alias("time"))


def city_fallback_venues(spark: SparkSession, root: str) -> DataFrame:
    """API venues whose city came from a fallback stage (address or group id), not a name alias.

    One row per (venue id, venue name, stage, city) with the number of runs it was seen in:
    the list to grow the alias table from.
    """
    return A.city_fallback_venues(_Api(spark, root).venues_with_city())


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

# Elements of one list in the ok payloads of one API kind: (fetch, run, request, pos, element).
_PAYLOAD_ELEMENTS = """
chosen AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY source, run_id, request_ord
                                              ORDER BY attempt DESC, fetch_id) AS p FROM fetches)
  WHERE p = 1 AND source = 'api' AND status = 200 AND json_valid(body)),
lists AS (
  SELECT fetch_id, run_id, request_ord, kind, venue_id, date_token, fetched_at,
         json_extract(body, CASE kind WHEN 'films' THEN '$.body.films' WHEN 'events' THEN '$.body.events'
                                      ELSE '$.body.cinemas' END) AS arr
  FROM chosen),
items AS (
  SELECT *, unnest(range(CAST(json_array_length(arr) AS BIGINT))) AS i FROM lists WHERE json_type(arr) = 'ARRAY'),
elements AS (SELECT *, CAST(i AS INT) AS pos, json_extract(arr, '$[' || i || ']') AS e FROM items)"""

API_FILMS_SQL = "WITH" + _PAYLOAD_ELEMENTS + """
SELECT run_id, pos, e->>'$.id' AS film_id, e->>'$.name' AS name FROM elements WHERE kind = 'films'"""

DIMENSION_LAST_WINS_SQL = "WITH" + _PAYLOAD_ELEMENTS + """
SELECT run_id, film_id, name FROM (
  SELECT run_id, e->>'$.id' AS film_id, e->>'$.name' AS name,
         row_number() OVER (PARTITION BY run_id, e->>'$.id' ORDER BY request_ord DESC, pos DESC) AS last
  FROM elements WHERE kind = 'films' AND e->>'$.id' IS NOT NULL)
WHERE last = 1"""

_EVENTS = """,
events AS (
  SELECT fetch_id, pos, run_id, venue_id,
    CASE WHEN regexp_full_match(date_token, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}') THEN
      try_cast(regexp_extract(date_token, '^([0-9]{4})-', 1) || '-'
               || lpad(regexp_extract(date_token, '^[0-9]{4}-([0-9]{1,2})-', 1), 2, '0') || '-'
               || lpad(regexp_extract(date_token, '-([0-9]{1,2})$', 1), 2, '0') AS DATE) END AS date,
    e->>'$.filmId' AS film_id, e->>'$.eventDateTime' AS event_date_time,
    CASE WHEN json_type(e, '$.attributeIds') = 'ARRAY'
         THEN list_transform(CAST(json_extract(e, '$.attributeIds') AS JSON[]), lambda x: x->>'$')
         ELSE CAST([] AS VARCHAR[]) END AS attributes,
    try_cast(e->>'$.soldOutStatus.availabilityRatio' AS DOUBLE) AS availability,
    e->>'$.bookingLink' AS booking_link
  FROM elements WHERE kind = 'events')"""

API_EVENTS_SQL = "WITH" + _PAYLOAD_ELEMENTS + _EVENTS + """
SELECT fetch_id, pos, run_id, venue_id, date, film_id, event_date_time, attributes, availability, booking_link
FROM events"""

ATTRIBUTE_FORMAT_SQL = "WITH" + _PAYLOAD_ELEMENTS + _EVENTS + """
SELECT fetch_id, pos,
  CASE WHEN contains(lower(array_to_string(attributes, ',')), 'imax') THEN 'IMAX'
       WHEN contains(lower(array_to_string(attributes, ',')), '4dx') THEN '4DX'
       WHEN contains(lower(array_to_string(attributes, ',')), 'screenx') THEN 'ScreenX'
       WHEN contains(lower(array_to_string(attributes, ',')), '3d') THEN '3D'
       WHEN contains(lower(array_to_string(attributes, ',')), 'dolby') THEN 'Dolby Atmos'
       ELSE '2D' END AS format
FROM events"""

JOIN_EVENTS_FILMS_SQL = "WITH" + _PAYLOAD_ELEMENTS + _EVENTS + """,
films AS (
  SELECT run_id, e->>'$.id' AS film_id, e->>'$.name' AS name,
         row_number() OVER (PARTITION BY run_id, e->>'$.id' ORDER BY request_ord DESC, pos DESC) AS last
  FROM elements WHERE kind = 'films' AND e->>'$.id' IS NOT NULL)
SELECT v.fetch_id, v.pos, v.film_id, coalesce(f.name, 'Unknown') AS movie_title
FROM events v LEFT JOIN films f ON f.run_id = v.run_id AND f.film_id = v.film_id AND f.last = 1"""

ATTRIBUTE_LANGUAGE_SQL = JOIN_EVENTS_FILMS_SQL.rsplit("SELECT v.fetch_id", 1)[0] + """
SELECT fetch_id, pos,
  CASE WHEN regexp_matches(a, 'dubbed|dubbing') OR regexp_matches(t, 'dubbed|dubbing') THEN 'dubbing'
       WHEN regexp_matches(a, 'subbed|napisy') OR regexp_matches(t, 'subbed|napisy') THEN 'napisy'
       WHEN contains(a, 'lektor') THEN 'lektor'
       WHEN contains(a, 'original') THEN 'original' ELSE '' END AS language
FROM (SELECT v.fetch_id, v.pos, lower(array_to_string(v.attributes, ',')) AS a,
             lower(coalesce(f.name, 'Unknown')) AS t
      FROM events v LEFT JOIN films f ON f.run_id = v.run_id AND f.film_id = v.film_id AND f.last = 1)"""

_VENUES = """,
venues AS (
  SELECT run_id, pos, e->>'$.id' AS venue_id, e->>'$.displayName' AS display_name, e->>'$.name' AS name,
         e->>'$.groupId' AS group_id,
         CASE WHEN json_type(e, '$.address') IS NULL THEN 'absent'
              WHEN json_type(e, '$.address') = 'VARCHAR' THEN 'string'
              WHEN json_type(e, '$.address') = 'OBJECT' THEN 'object'
              WHEN json_type(e, '$.address') = 'NULL' THEN 'null'
              ELSE lower(json_type(e, '$.address')) END AS address_kind,
         CASE WHEN json_type(e, '$.address') = 'VARCHAR' THEN e->>'$.address' END AS address_text,
         CASE WHEN json_type(e, '$.address') = 'OBJECT' THEN e->>'$.address.city' END AS address_city
  FROM elements WHERE kind = 'venues')"""

API_VENUES_SQL = "WITH" + _PAYLOAD_ELEMENTS + _VENUES + """
SELECT run_id, pos, venue_id, display_name, name, group_id, address_kind, address_text, address_city
FROM venues"""

# City of each venue by the first stage that returns: name alias, string address, object
# address, group id.
_RESOLVED = r""",
named AS (
  SELECT v.run_id, v.pos, arg_min(a.city, a.alias_ord) AS city
  FROM venues v JOIN city_aliases a ON contains(lower(coalesce(v.display_name, v.name)), lower(a.alias))
  GROUP BY v.run_id, v.pos),
addressed AS (
  SELECT run_id, pos, address_kind, address_city, group_id,
         regexp_replace(string_split(address_text, ',')[-1], '^\s+|\s+$', '', 'g') AS last_part
  FROM venues),
worded AS (SELECT *, regexp_split_to_array(last_part, '\s+')[-1] AS word FROM addressed),
by_word AS (
  SELECT w.run_id, w.pos, arg_min(a.city, a.alias_ord) AS city
  FROM worded w JOIN city_aliases a ON lower(a.alias) = lower(w.word) GROUP BY w.run_id, w.pos),
by_object AS (
  SELECT w.run_id, w.pos, arg_min(a.city, a.alias_ord) AS city
  FROM worded w JOIN city_aliases a ON a.alias = w.address_city GROUP BY w.run_id, w.pos),
by_group AS (
  SELECT w.run_id, w.pos, arg_min(a.city, a.alias_ord) AS city
  FROM worded w JOIN city_aliases a ON contains(lower(w.group_id), lower(a.alias)) GROUP BY w.run_id, w.pos),
resolved AS (
  SELECT v.run_id, v.pos, v.venue_id,
    CASE WHEN n.city IS NOT NULL THEN 1
         WHEN w.address_kind = 'string' AND coalesce(w.last_part, '') <> '' THEN 2
         WHEN w.address_kind = 'object' THEN 3 ELSE 4 END AS stage,
    CASE WHEN n.city IS NOT NULL THEN n.city
         WHEN w.address_kind = 'string' AND coalesce(w.last_part, '') <> '' THEN coalesce(bw.city, lower(w.word))
         WHEN w.address_kind = 'object' THEN coalesce(bo.city, lower(w.address_city))
         ELSE coalesce(bg.city, 'unknown') END AS city
  FROM venues v
  JOIN worded w ON w.run_id = v.run_id AND w.pos = v.pos
  LEFT JOIN named n ON n.run_id = v.run_id AND n.pos = v.pos
  LEFT JOIN by_word bw ON bw.run_id = v.run_id AND bw.pos = v.pos
  LEFT JOIN by_object bo ON bo.run_id = v.run_id AND bo.pos = v.pos
  LEFT JOIN by_group bg ON bg.run_id = v.run_id AND bg.pos = v.pos)"""

RESOLVE_CITY_SQL = "WITH" + _PAYLOAD_ELEMENTS + _VENUES + _RESOLVED + """
SELECT run_id, pos, venue_id, city, CAST(stage AS INT) AS stage FROM resolved"""

JOIN_EVENTS_VENUES_SQL = "WITH" + _PAYLOAD_ELEMENTS + _EVENTS + _VENUES + _RESOLVED + """
SELECT e.fetch_id, e.pos, v.pos AS venue_pos, coalesce(v.display_name, v.name, 'Unknown') AS cinema_name, r.city
FROM events e
JOIN venues v ON v.run_id = e.run_id AND v.venue_id = e.venue_id
JOIN resolved r ON r.run_id = v.run_id AND r.pos = v.pos"""

CITY_FALLBACK_VENUES_SQL = "WITH" + _PAYLOAD_ELEMENTS + _VENUES + _RESOLVED + """
SELECT r.venue_id, coalesce(v.display_name, v.name) AS venue_name, CAST(r.stage AS INT) AS stage, r.city,
       CAST(count(DISTINCT r.run_id) AS BIGINT) AS runs
FROM resolved r JOIN venues v ON v.run_id = r.run_id AND v.pos = r.pos
WHERE r.stage > 1
GROUP BY ALL"""
