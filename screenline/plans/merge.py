"""Merge-side queries over landed CSV snapshots: each takes (spark, root) and returns a DataFrame.

``root`` is a folder holding the landed tables as ``{name}.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.operators import merge as M
from screenline.operators.lookups import bounded_broadcast
from screenline.session import shared_dir
from screenline.sources import snapshots as S
from screenline.tables import Tables


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return M.conformed_rows(t.snapshots, t.snapshot_rows)


def read_screenings_csv(spark: SparkSession, root: str) -> DataFrame:
    """Typed screening rows of every non-blank snapshot file."""
    t = Tables(spark, root)
    return S.read_screenings_csv(t.snapshots, t.snapshot_rows).select(*S.READ_COLUMNS)


def conform_columns(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Snapshot rows in the merged column set; files lacking a key column are left out.

    Those files are listed with their missing columns at ``rejected_path`` (default: a fresh folder
    under the shared checkpoint folder).
    """
    rejected_files(spark, root).write.mode("overwrite").parquet(rejected_path or shared_dir(spark, "rejected-files"))
    return _conformed(spark, root).select(
        "row_id", "file_path", "date", "day_name", "city", "movie_title", "cinema_name", "time",
        "format", "language", "event_type")


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    """Files left out of the merge because their header lacks a key column."""
    return M.rejected_files(Tables(spark, root).snapshots)


def default_event_type(spark: SparkSession, root: str) -> DataFrame:
    """Event type of every conformed row after source defaults."""
    return _conformed(spark, root).select("row_id", "event_type")


def dedupe_keep_first(spark: SparkSession, root: str) -> DataFrame:
    """One row per screening key: the first by source rank, file path and line."""
    columns = ["row_id", "source_rank", *M.KEY, "format", "language"]
    return M.dedupe_keep_first(_conformed(spark, root).select(*columns, "file_path", "line_no")).select(*columns)


def merge_sources(spark: SparkSession, root: str) -> DataFrame:
    """Flagship merge of every snapshot file: conform, union in rank order, keep first per key."""
    return M.merge_sources(_conformed(spark, root).select(*M.MERGED_COLUMNS))


def merge_report(spark: SparkSession, root: str) -> DataFrame:
    """Per date: conformed rows in by source rank, rows kept and duplicates removed."""
    return M.merge_report(_conformed(spark, root))


def chain_screening_counts(spark: SparkSession, root: str) -> DataFrame:
    """After merging all feeds, surviving screenings and input rows per date and chain."""
    return M.chain_screening_counts(_conformed(spark, root))


def normalized_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge keyed on ASCII city slug and canonical title."""
    return M.normalized_merge(_conformed(spark, root))


def schedule_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per source, screening keys kept, dropped and added between consecutive snapshot files."""
    t = Tables(spark, root)
    return M.schedule_churn(t.snapshots, M.conformed_rows(t.snapshots, t.snapshot_rows))


def venue_daily_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and day of the merged rows: screenings, films and whether the day collapsed."""
    return M.venue_daily_capacity(_conformed(spark, root).select(*M.KEY).distinct())


def title_alias_groups(spark: SparkSession, root: str) -> DataFrame:
    """Merged titles that differ only by format or language tags, case or punctuation."""
    return M.title_alias_groups(_conformed(spark, root).select(*M.KEY).distinct())


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """The newest chain file and the newest API file, blank or not."""
    return S.latest_snapshot(Tables(spark, root).snapshots)


def first_available_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Per date, the listing-day snapshot chosen from ranked locations."""
    return S.first_available_snapshot(Tables(spark, root).snapshots)


def processing_dates(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct dates of the newest chain and API files; none is an error."""
    t = Tables(spark, root)
    return M.require_rows(M.processing_dates(t.snapshots, t.snapshot_rows), "processing dates")


def filter_dates(spark: SparkSession, root: str) -> DataFrame:
    """Chain and API rows kept only on the processing dates."""
    t = Tables(spark, root)
    typed = S.read_screenings_csv(t.snapshots, t.snapshot_rows)
    dates = M.processing_dates(t.snapshots, t.snapshot_rows)
    return M.filter_dates(typed, dates).select("row_id", "date")


# The day from which screenings count as upcoming in the registered query.
UPCOMING_AS_OF = "2026-04-15"


def filter_upcoming(spark: SparkSession, root: str, as_of: str = UPCOMING_AS_OF) -> DataFrame:
    """Snapshot rows dated on or after ``as_of``."""
    t = Tables(spark, root)
    return M.filter_upcoming(S.read_screenings_csv(t.snapshots, t.snapshot_rows), as_of).select("row_id", "date")


def filter_weekend(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows dated on a Saturday or Sunday."""
    t = Tables(spark, root)
    return M.filter_weekend(S.read_screenings_csv(t.snapshots, t.snapshot_rows)).select("row_id", "date")


def weekly_diff(spark: SparkSession, root: str) -> DataFrame:
    """Weekly merged screening totals against the previous calendar week."""
    return M.weekly_diff(_conformed(spark, root).select(*M.KEY).distinct())


def _snapshot_rows(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).snapshot_rows


def title_format(spark: SparkSession, root: str) -> DataFrame:
    """Format of each snapshot title by the first-hit ladder."""
    return _snapshot_rows(spark, root).select("row_id", T.title_format("movie_title").alias("format"))


def title_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of each snapshot title by the first-hit ladder."""
    return _snapshot_rows(spark, root).select("row_id", T.title_language("movie_title").alias("language"))


def first_time(spark: SparkSession, root: str) -> DataFrame:
    """The first two-digit time in each snapshot time value."""
    return _snapshot_rows(spark, root).select("row_id", T.first_time("time").alias("time"))


def canonical_title(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot title without its trailing format and language tags."""
    return _snapshot_rows(spark, root).select("row_id", T.canonical_title("movie_title").alias("canonical_title"))


def leftmost_format(spark: SparkSession, root: str) -> DataFrame:
    """The leftmost format token of each snapshot title."""
    return _snapshot_rows(spark, root).select("row_id", T.leftmost_format("movie_title").alias("format"))


def classify_chain(spark: SparkSession, root: str) -> DataFrame:
    """Cinema chain of each snapshot row's venue name."""
    return _snapshot_rows(spark, root).select("row_id", T.classify_chain("cinema_name").alias("chain"))


def filter_title_keywords(spark: SparkSession, root: str) -> DataFrame:
    """Snapshot rows whose title names a children's film and no web address."""
    return M.filter_title_keywords(_snapshot_rows(spark, root)).select("row_id", "movie_title")


def city_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Each snapshot row's ASCII city slug and the slug's population tier."""
    t = Tables(spark, root)
    rows = t.snapshot_rows.select("row_id", T.city_slug("city").alias("slug"))
    tiers = bounded_broadcast(t.city_dim.select("slug", "tier").dropDuplicates(["slug"]))
    return rows.join(tiers, "slug", "left").select("row_id", "slug", "tier")


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

# Typed, conformed snapshot rows: blank files and files lacking a key column give nothing.
CONFORMED_ROWS_SQL = r"""
files AS (
  SELECT file_path, source, location_rank, file_date, modified_at, string_split(header, ',') AS cols
  FROM snapshots WHERE header IS NOT NULL),
typed AS (
  SELECT r.row_id, r.file_path, r.line_no, f.source, f.cols,
    CASE WHEN regexp_full_match(r.date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_cast(r.date AS DATE) END AS date,
    nullif(r.day, '') AS day, nullif(r.day_name, '') AS day_name_text, nullif(r.city, '') AS city,
    nullif(r.movie_title, '') AS movie_title, nullif(r.cinema_name, '') AS cinema_name,
    nullif(r.time, '') AS time, nullif(r.format, '') AS format, nullif(r.language, '') AS language,
    nullif(r.event_type, '') AS event_type, try_cast(nullif(r.availability, '') AS DOUBLE) AS availability,
    nullif(r.booking_url, '') AS booking_url, nullif(r.scraped_at, '') AS scraped_at_text,
    try_cast(regexp_replace(nullif(r.scraped_at, ''), 'Z$', '') AS TIMESTAMP) AS scraped_at
  FROM snapshot_rows r JOIN files f USING (file_path)),
conformed AS (
  SELECT row_id,
    CASE source WHEN 'listing' THEN 1 WHEN 'merged' THEN 1 WHEN 'chain' THEN 2 WHEN 'api' THEN 3 END AS source_rank,
    source, file_path, line_no, date,
    CASE WHEN list_contains(cols, 'day_name') THEN day_name_text WHEN list_contains(cols, 'day') THEN day END AS day_name,
    city, movie_title, cinema_name, time,
    CASE WHEN list_contains(cols, 'format') THEN format END AS format,
    CASE WHEN list_contains(cols, 'language') THEN language END AS language,
    CASE WHEN list_contains(cols, 'event_type') THEN event_type
         ELSE CASE source WHEN 'listing' THEN 'regular' WHEN 'chain' THEN 'helios-event'
                          WHEN 'api' THEN 'cinema-city' END END AS event_type,
    availability, booking_url, scraped_at, scraped_at_text
  FROM typed
  WHERE list_contains(cols, 'date') AND list_contains(cols, 'city') AND list_contains(cols, 'movie_title')
    AND list_contains(cols, 'cinema_name') AND list_contains(cols, 'time')),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY date, city, movie_title, cinema_name, time
                               ORDER BY source_rank, file_path, line_no) AS key_pos,
            count(*) OVER (PARTITION BY date, city, movie_title, cinema_name, time) AS key_rows
  FROM conformed),
merged AS (SELECT * FROM ranked WHERE key_pos = 1)
"""

READ_SCREENINGS_CSV_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT row_id, file_path, line_no, date, city, movie_title, cinema_name, time, format, language,
       event_type, availability, booking_url, scraped_at
FROM typed"""

CONFORM_COLUMNS_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT row_id, file_path, date, day_name, city, movie_title, cinema_name, time, format, language, event_type
FROM conformed"""

DEFAULT_EVENT_TYPE_SQL = "WITH" + CONFORMED_ROWS_SQL + "SELECT row_id, event_type FROM conformed"

DEDUPE_KEEP_FIRST_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT row_id, source_rank, date, city, movie_title, cinema_name, time, format, language FROM merged"""

MERGE_SOURCES_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT row_id, source_rank, file_path, line_no, date, day_name, city, movie_title, cinema_name, time,
       format, language, event_type
FROM merged"""

MERGE_REPORT_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT date,
  CAST(count(*) FILTER (WHERE source_rank = 1) AS BIGINT) AS listing_in,
  CAST(count(*) FILTER (WHERE source_rank = 2) AS BIGINT) AS chain_in,
  CAST(count(*) FILTER (WHERE source_rank = 3) AS BIGINT) AS api_in,
  CAST(count(*) FILTER (WHERE key_pos = 1) AS BIGINT) AS kept,
  CAST(count(*) - count(*) FILTER (WHERE key_pos = 1) AS BIGINT) AS duplicates
FROM ranked GROUP BY date"""

# Cinema chain of a venue name: first brand contained (case-sensitive), else Inne.
CHAIN_OF_SQL = """CASE WHEN contains({c}, 'Multikino') THEN 'Multikino'
  WHEN contains({c}, 'Cinema City') THEN 'Cinema City'
  WHEN contains({c}, 'Helios') THEN 'Helios' ELSE 'Inne' END"""

CHAIN_SCREENING_COUNTS_SQL = "WITH" + CONFORMED_ROWS_SQL + f"""
SELECT date, {CHAIN_OF_SQL.format(c='cinema_name')} AS chain,
  CAST(count(*) FILTER (WHERE key_pos = 1) AS BIGINT) AS screenings, CAST(count(*) AS BIGINT) AS rows_in
FROM ranked GROUP BY ALL"""

LATEST_SNAPSHOT_SQL = """
SELECT source, file_path, modified_at, header IS NULL AS blank
FROM (SELECT *, row_number() OVER (PARTITION BY source ORDER BY modified_at DESC, file_path DESC) AS pos
      FROM snapshots WHERE source IN ('chain', 'api'))
WHERE pos = 1"""

FIRST_AVAILABLE_SNAPSHOT_SQL = """
WITH tried AS (
  SELECT file_date, location_rank, file_path, header
  FROM (SELECT *, row_number() OVER (PARTITION BY file_date, location_rank ORDER BY file_path DESC) AS pos
        FROM snapshots WHERE location_rank BETWEEN 1 AND 4 AND file_date IS NOT NULL)
  WHERE pos = 1)
SELECT file_date, file_path, location_rank
FROM (SELECT *, row_number() OVER (PARTITION BY file_date ORDER BY location_rank) AS pos
      FROM tried WHERE header IS NOT NULL)
WHERE pos = 1"""

PROCESSING_DATES_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
newest AS (""" + LATEST_SNAPSHOT_SQL + """),
dates AS (SELECT DISTINCT date FROM typed WHERE file_path IN (SELECT file_path FROM newest) AND date IS NOT NULL)
SELECT date, CAST(row_number() OVER (ORDER BY date) AS BIGINT) AS ord FROM dates"""

FILTER_DATES_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
newest AS (""" + LATEST_SNAPSHOT_SQL + """),
dates AS (SELECT DISTINCT date FROM typed WHERE file_path IN (SELECT file_path FROM newest) AND date IS NOT NULL)
SELECT row_id, date FROM typed WHERE source IN ('chain', 'api') AND date IN (SELECT date FROM dates)"""

FILTER_UPCOMING_SQL = "WITH" + CONFORMED_ROWS_SQL + f"""
SELECT row_id, date FROM typed WHERE date >= DATE '{UPCOMING_AS_OF}'"""

FILTER_WEEKEND_SQL = "WITH" + CONFORMED_ROWS_SQL + """
SELECT row_id, date FROM typed WHERE isodow(date) IN (6, 7)"""

WEEKLY_DIFF_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
weeks AS (SELECT CAST(date_trunc('week', date) AS DATE) AS week_start, count(*) AS total
          FROM merged WHERE date IS NOT NULL GROUP BY 1)
SELECT w.week_start, CAST(w.total AS BIGINT) AS total, CAST(p.total AS BIGINT) AS previous,
       CAST(w.total - p.total AS BIGINT) AS change
FROM weeks w LEFT JOIN weeks p ON p.week_start = w.week_start - INTERVAL 7 DAY"""

TITLE_FORMAT_SQL = """
SELECT row_id, CASE WHEN contains(lower(movie_title), 'imax') THEN 'IMAX'
  WHEN contains(lower(movie_title), '4dx') THEN '4DX' WHEN contains(lower(movie_title), '3d') THEN '3D'
  WHEN contains(lower(movie_title), '2d') THEN '2D' END AS format
FROM snapshot_rows"""

TITLE_LANGUAGE_SQL = """
SELECT row_id, CASE WHEN contains(lower(movie_title), 'dub') THEN 'dubbing'
  WHEN contains(lower(movie_title), 'napisy') OR contains(lower(movie_title), 'sub') THEN 'napisy'
  WHEN contains(lower(movie_title), 'lektor') THEN 'lektor'
  WHEN contains(lower(movie_title), 'original') OR contains(lower(movie_title), 'oryginał') THEN 'original'
  END AS language
FROM snapshot_rows"""

FIRST_TIME_SQL = """
SELECT row_id, nullif(regexp_extract(time, '[0-9]{2}:[0-9]{2}'), '') AS time FROM snapshot_rows"""

CANONICAL_TITLE_SQL = r"""
SELECT row_id,
  regexp_replace(regexp_replace(regexp_replace(movie_title, '\s+(2d|3d|4dx|imax)\s*$', '', 'i'),
                                '\s*\((dubbing|napisy|lektor)\)\s*$', '', 'i'),
                 '^\s+|\s+$', '', 'g') AS canonical_title
FROM snapshot_rows"""

LEFTMOST_FORMAT_SQL = r"""
SELECT row_id, upper(nullif(regexp_extract(movie_title,
  '(?i)(?:^|[^\p{L}\p{N}_])(2d|3d|4dx|imax)(?:$|[^\p{L}\p{N}_])', 1), '')) AS format
FROM snapshot_rows"""

CLASSIFY_CHAIN_SQL = f"SELECT row_id, {CHAIN_OF_SQL.format(c='cinema_name')} AS chain FROM snapshot_rows"

FILTER_TITLE_KEYWORDS_SQL = """
SELECT row_id, movie_title FROM snapshot_rows
WHERE (contains(lower(movie_title), 'miss moxy') OR contains(lower(movie_title), 'spongebob')
       OR contains(lower(movie_title), 'zwierzogród') OR contains(lower(movie_title), 'rufus')
       OR contains(lower(movie_title), 'mała amelia'))
  AND NOT (contains(lower(movie_title), 'http') OR contains(lower(movie_title), 'www')
           OR contains(lower(movie_title), '.pl') OR contains(lower(movie_title), '.com')
           OR contains(lower(movie_title), 'cloudflare'))"""

CITY_DIMENSION_SQL = r"""
WITH slugs AS (
  SELECT row_id, replace(translate(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), 'ąćęłńóśźż', 'acelnoszz'),
                         ' ', '-') AS slug
  FROM snapshot_rows)
SELECT s.row_id, s.slug, d.tier FROM slugs s LEFT JOIN city_dim d ON d.slug = s.slug"""

NORMALIZED_MERGE_SQL = "WITH" + CONFORMED_ROWS_SQL + r""",
keyed AS (
  SELECT *,
    replace(translate(lower(regexp_replace(city, '^\s+|\s+$', '', 'g')), 'ąćęłńóśźż', 'acelnoszz'), ' ', '-') AS slug,
    lower(regexp_replace(regexp_replace(regexp_replace(movie_title, '\s+(2d|3d|4dx|imax)\s*$', '', 'i'),
                                        '\s*\((dubbing|napisy|lektor)\)\s*$', '', 'i'),
                         '^\s+|\s+$', '', 'g')) AS canonical_title
  FROM conformed)
SELECT row_id, date, slug, canonical_title, cinema_name, time
FROM (SELECT *, row_number() OVER (PARTITION BY date, slug, canonical_title, cinema_name, time
                                   ORDER BY source_rank, file_path, line_no) AS pos FROM keyed)
WHERE pos = 1"""

TYPED_SCREENINGS_SQL = "WITH" + CONFORMED_ROWS_SQL + r""",
timed AS (
  SELECT *, CASE WHEN regexp_full_match(time, '[0-9]{1,2}:[0-9]{2}')
                  AND CAST(split_part(time, ':', 1) AS INT) <= 23 AND CAST(split_part(time, ':', 2) AS INT) <= 59
                 THEN CAST(split_part(time, ':', 1) AS INT) * 60 + CAST(split_part(time, ':', 2) AS INT) END AS minutes
  FROM typed),
started AS (SELECT *, CASE WHEN date IS NOT NULL AND minutes IS NOT NULL
                           THEN CAST(date AS TIMESTAMP) + to_minutes(minutes) END AS starts_at FROM timed),
checked AS (
  SELECT *, list_filter([CASE WHEN movie_title IS NULL THEN 'missing_title' END,
                         CASE WHEN cinema_name IS NULL THEN 'missing_cinema' END,
                         CASE WHEN city IS NULL THEN 'missing_city' END,
                         CASE WHEN starts_at IS NULL THEN 'bad_start' END], lambda e: e IS NOT NULL) AS errors
  FROM started)
SELECT row_id, movie_title, {'cinema_name': cinema_name, 'city': city} AS venue, starts_at,
       coalesce(format, '2D') AS format, coalesce(language, 'pl') AS language, errors, len(errors) = 0 AS valid
FROM checked"""

REJECTED_FILES_SQL = """
SELECT file_path, source, missing FROM (
  SELECT file_path, source,
         list_filter(['date', 'city', 'movie_title', 'cinema_name', 'time'],
                     lambda c: NOT list_contains(string_split(header, ','), c)) AS missing
  FROM snapshots WHERE header IS NOT NULL)
WHERE len(missing) > 0"""

SCHEDULE_CHURN_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
accepted AS (SELECT DISTINCT file_path FROM conformed),
churn_files AS (SELECT s.file_path, s.source, s.modified_at FROM snapshots s JOIN accepted USING (file_path)),
pairs AS (
  SELECT * FROM (SELECT source, file_path,
                        lead(file_path) OVER (PARTITION BY source ORDER BY modified_at, file_path) AS next_file_path
                 FROM churn_files)
  WHERE next_file_path IS NOT NULL),
keys AS (SELECT DISTINCT file_path, date, city, movie_title, cinema_name, time FROM conformed WHERE date IS NOT NULL),
e AS (SELECT p.file_path, p.next_file_path, k.date, k.city, k.movie_title, k.cinema_name, k.time
      FROM keys k JOIN pairs p ON p.file_path = k.file_path),
l AS (SELECT p.file_path, p.next_file_path, k.date, k.city, k.movie_title, k.cinema_name, k.time
      FROM keys k JOIN pairs p ON p.next_file_path = k.file_path),
common AS (SELECT DISTINCT e.file_path, e.next_file_path, e.date FROM e
           JOIN l ON l.file_path = e.file_path AND l.next_file_path = e.next_file_path AND l.date = e.date),
e2 AS (SELECT * FROM e WHERE (file_path, next_file_path, date) IN (SELECT (file_path, next_file_path, date) FROM common)),
l2 AS (SELECT * FROM l WHERE (file_path, next_file_path, date) IN (SELECT (file_path, next_file_path, date) FROM common)),
joined AS (
  SELECT coalesce(e2.file_path, l2.file_path) AS file_path, coalesce(e2.next_file_path, l2.next_file_path) AS next_file_path,
         e2.date IS NOT NULL AS in_e, l2.date IS NOT NULL AS in_l
  FROM e2 FULL OUTER JOIN l2
    ON e2.file_path = l2.file_path AND e2.next_file_path = l2.next_file_path AND e2.date = l2.date
   AND e2.city IS NOT DISTINCT FROM l2.city AND e2.movie_title IS NOT DISTINCT FROM l2.movie_title
   AND e2.cinema_name IS NOT DISTINCT FROM l2.cinema_name AND e2.time IS NOT DISTINCT FROM l2.time),
counts AS (SELECT file_path, next_file_path, count(*) FILTER (WHERE in_e AND in_l) AS kept,
                  count(*) FILTER (WHERE NOT in_l) AS dropped, count(*) FILTER (WHERE NOT in_e) AS added
           FROM joined GROUP BY ALL),
dates AS (SELECT file_path, next_file_path, count(*) AS n FROM common GROUP BY ALL)
SELECT p.source, p.file_path, p.next_file_path, CAST(coalesce(d.n, 0) AS BIGINT) AS dates,
       CAST(coalesce(c.kept, 0) AS BIGINT) AS kept, CAST(coalesce(c.dropped, 0) AS BIGINT) AS dropped,
       CAST(coalesce(c.added, 0) AS BIGINT) AS added
FROM pairs p LEFT JOIN dates d USING (file_path, next_file_path) LEFT JOIN counts c USING (file_path, next_file_path)"""

VENUE_DAILY_CAPACITY_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
daily AS (
  SELECT cinema_name, date, count(*) AS screenings, count(DISTINCT movie_title) AS films
  FROM merged WHERE date IS NOT NULL AND cinema_name IS NOT NULL GROUP BY ALL),
usual AS (SELECT cinema_name, median(screenings) AS usual FROM daily GROUP BY ALL)
SELECT d.cinema_name, d.date, CAST(d.screenings AS BIGINT) AS screenings, CAST(d.films AS BIGINT) AS films,
       CAST(u.usual AS DOUBLE) AS usual, d.screenings < u.usual * 0.5 AS collapsed
FROM daily d JOIN usual u USING (cinema_name)"""

TITLE_ALIAS_GROUPS_SQL = "WITH" + CONFORMED_ROWS_SQL + r""",
per_title AS (
  SELECT movie_title, count(*) AS n,
    trim(regexp_replace(regexp_replace(lower(
      regexp_replace(regexp_replace(regexp_replace(movie_title, '\s+(2d|3d|4dx|imax)\s*$', '', 'i'),
                                    '\s*\((dubbing|napisy|lektor)\)\s*$', '', 'i'),
                     '^\s+|\s+$', '', 'g')),
      '[^\p{L}\p{N}\s]', '', 'g'), '\s+', ' ', 'g')) AS title_key
  FROM merged WHERE movie_title IS NOT NULL GROUP BY movie_title),
variants AS (SELECT title_key, count(*) AS v FROM per_title WHERE title_key <> '' GROUP BY title_key)
SELECT p.title_key, p.movie_title, CAST(p.n AS BIGINT) AS "rows", CAST(v.v AS BIGINT) AS variants
FROM per_title p JOIN variants v USING (title_key) WHERE v.v > 1"""
