"""Jobs that bring lasting tables up to date: each takes (spark, root) and the places to write to.

Without a given place a job writes to a fresh folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators import archive as Ar
from screenline.operators import merge as M
from screenline.operators import publish as P
from screenline.plans.merge import CONFORMED_ROWS_SQL, FIRST_AVAILABLE_SNAPSHOT_SQL
from screenline.session import shared_dir
from screenline.sinks import writers as W
from screenline.sources.fetches import fetch_outcomes
from screenline.tables import Tables

BACKFILLED_COLUMNS = ["row_id", "archive_date", "date", "day_name", "city", "movie_title", "cinema_name", "time", "format",
                      "language", "event_type", "scraped_at"]


def rebuild_from_responses(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The screening archive rebuilt from the landed responses, as after a parser fix.

    The newest response to each target counts, even if it gives no screenings. The archive at ``path``
    is written by date; dates without rows keep theirs, and a second run changes nothing.
    """
    t = Tables(spark, root)
    outcomes = fetch_outcomes(t.fetches).checkpoint()
    newest = Ar.newest_responses(outcomes).checkpoint()
    rows = Ar.rebuild_screenings(t.fetches, outcomes, newest, t.event_rules, t.city_aliases).checkpoint()
    W.write_partitioned(rows, path or shared_dir(spark, "rebuilt-archive"), ["date"])
    return rows


def backfill_archive(spark: SparkSession, root: str, path: str | None = None, dates: Sequence | None = None,
                     chain_file: str | None = None, api_file: str | None = None) -> DataFrame:
    """Any past dates merged again and written to the lasting archive at ``path``, by ``archive_date``.

    ``dates`` defaults to every date that has files; ``chain_file`` and ``api_file`` replace the newest
    file of their feed. Only dates with merged rows are overwritten. Nothing to process is an error.
    """
    t = Tables(spark, root)
    merged = Ar.backfill_days(t.snapshots, t.snapshot_rows, dates, chain_file, api_file)
    rows = (merged.drop("scraped_at").withColumnRenamed("scraped_at_text", "scraped_at").select(*BACKFILLED_COLUMNS).checkpoint())
    M.require_rows(rows, "date to process")
    W.write_partitioned(rows, path or shared_dir(spark, "backfilled-archive"), ["archive_date"])
    return rows


def publish_merged_days(spark: SparkSession, root: str, target: str | None = None, report: str | None = None,
                        undated: str | None = None) -> DataFrame:
    """The published table after adding the (chain, date) groups of the merged files that it lacks.

    ``target`` is a lasting table partitioned by chain and date; a new one starts as the landed published
    table. Its groups are never rewritten: new ones are appended whole, so running again adds nothing.
    ``report`` receives the groups appended and skipped, ``undated`` the merged rows without a date.
    """
    t = Tables(spark, root)
    target = target or shared_dir(spark, "published-days")
    landed = t.published.select(*P.TARGET_COLUMNS)
    before = W.read_or_start(landed, target, P.GROUP)
    files = t.snapshots.join(Ar.merged_day_files(t.snapshots), "file_path", "left_semi")
    merged = M.conformed_rows(files, t.snapshot_rows).checkpoint()
    merged.where("date is null").write.mode("overwrite").parquet(undated or shared_dir(spark, "undated-rows"))
    rows = P.target_rows(merged.where("date is not null"), ignore_case=True)
    (P.publish_report(before, rows, "skip").where("action <> 'untouched'")
     .write.mode("overwrite").parquet(report or shared_dir(spark, "published-days-report")))
    W.append_partitioned(P.groups_to_append(before, rows).checkpoint(), target, P.GROUP)
    return spark.read.schema(landed.schema).parquet(target).select(*P.TARGET_COLUMNS)


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

BACKFILL_ARCHIVE_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
feed_files AS (
  SELECT source, date, file_path FROM (
    SELECT c.source, c.date, c.file_path,
           row_number() OVER (PARTITION BY c.source, c.date ORDER BY s.modified_at DESC, c.file_path DESC) AS newest
    FROM conformed c JOIN snapshots s USING (file_path) WHERE c.source IN ('chain', 'api') AND c.date IS NOT NULL)
  WHERE newest = 1),
chosen AS (
  SELECT f.file_date AS archive_date, c.* FROM conformed c JOIN (""" + FIRST_AVAILABLE_SNAPSHOT_SQL + """) f USING (file_path)
  UNION ALL
  SELECT c.date AS archive_date, c.* FROM conformed c SEMI JOIN feed_files f
    ON f.source = c.source AND f.date = c.date AND f.file_path = c.file_path)
SELECT row_id, archive_date, date, day_name, city, movie_title, cinema_name, time, format, language, event_type,
       scraped_at_text AS scraped_at
FROM (SELECT *, row_number() OVER (PARTITION BY archive_date, date, city, movie_title, cinema_name, time
                                   ORDER BY source_rank, line_no) AS pos FROM chosen)
WHERE pos = 1"""

PUBLISH_MERGED_DAYS_SQL = "WITH" + CONFORMED_ROWS_SQL + """,
day_files AS (
  SELECT file_path FROM (
    SELECT file_path, row_number() OVER (PARTITION BY file_date ORDER BY location = 'work_merged' DESC, file_path DESC) AS pos
    FROM snapshots WHERE location IN ('work_merged', 'archive_merged') AND file_date IS NOT NULL)
  WHERE pos = 1),
rows AS (
  SELECT CASE WHEN contains(lower(cinema_name), 'multikino') THEN 'Multikino'
              WHEN contains(lower(cinema_name), 'cinema city') THEN 'Cinema City'
              WHEN contains(lower(cinema_name), 'helios') THEN 'Helios' ELSE 'Inne' END AS chain,
         date, coalesce(city, '') AS city, coalesce(movie_title, '') AS movie, coalesce(cinema_name, '') AS cinema,
         coalesce(time, '') AS time, coalesce(format, '') AS format, coalesce(language, '') AS language
  FROM conformed WHERE date IS NOT NULL AND file_path IN (SELECT file_path FROM day_files))
SELECT chain, date, city, movie, cinema, time, format, language FROM published
UNION ALL
SELECT * FROM rows r WHERE NOT EXISTS (SELECT 1 FROM published p WHERE p.chain = r.chain AND p.date = r.date)"""
