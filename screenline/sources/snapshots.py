"""Landed CSV snapshots: typed rows per file and the choice of snapshot files.

``snapshots`` has one row per landed file (path, location, source, rank, file date,
modification time and header line); ``snapshot_rows`` one row per data line, with each
column as text exactly as in the CSV. Files are chosen from the small ``snapshots`` table
first and the large row table is then semi-joined to the chosen paths, so only chosen rows
are read past the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions.dates import iso_date, parse_timestamp

TEXT_COLUMNS = ["date", "day", "day_name", "city", "movie_title", "cinema_name", "time", "format",
                "language", "event_type", "availability", "booking_url", "scraped_at"]

# Column order of each CSV layout, by source.
LAYOUTS = {
    "listing": ["date", "day", "city", "movie_title", "cinema_name", "time", "format", "language",
                "scraped_at"],
    "chain": ["date", "city", "movie_title", "cinema_name", "time", "format", "language", "event_type",
              "scraped_at"],
    "api": ["date", "city", "movie_title", "cinema_name", "time", "format", "language", "event_type",
            "availability", "booking_url", "scraped_at"],
    "merged": ["date", "day_name", "city", "movie_title", "cinema_name", "time", "format", "language",
               "event_type", "scraped_at"],
}

# Merge rank of each file source: listing days (raw or merged) win, then chain, then API.
SOURCE_RANKS = {"listing": 1, "merged": 1, "chain": 2, "api": 3}


def source_rank(source) -> F.Column:
    """1 for listing and merged files, 2 for chain, 3 for API files."""
    s = F.col(source) if isinstance(source, str) else source
    expr = None
    for name, rank in SOURCE_RANKS.items():
        expr = F.when(s == name, F.lit(rank)) if expr is None else expr.when(s == name, F.lit(rank))
    return expr.cast("int")


def header_columns(header="header") -> F.Column:
    """The file's column names from its header line."""
    h = F.col(header) if isinstance(header, str) else header
    return F.split(h, ",")


def with_files(rows: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Rows of non-blank files with their file's source, rank, location and header columns."""
    files = (snapshots.where(F.col("header").isNotNull())
             .select("file_path", "source", "location", "location_rank", "file_date", "modified_at",
                     header_columns().alias("columns")))
    return rows.join(files, "file_path")


def read_screenings_csv(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Typed screening rows of every non-blank file; empty strings become null.

    ``date`` is a strict ``YYYY-MM-DD`` date, ``scraped_at`` a timestamp (a trailing Z is
    ignored), ``availability`` a double; other values stay text as written. The file's
    source, rank and header columns come along for the merge.
    """
    joined = with_files(rows, snapshots)
    cleaned = [F.when(F.col(c) != "", F.col(c)).alias(c) for c in TEXT_COLUMNS]
    base = joined.select("row_id", "file_path", "line_no", "source", "location", "location_rank",
                         "file_date", "modified_at", "columns", *cleaned)
    return (base
            .withColumn("date_text", F.col("date"))
            .withColumn("scraped_at_text", F.col("scraped_at"))
            .withColumn("date", iso_date("date_text"))
            .withColumn("scraped_at", parse_timestamp("scraped_at_text"))
            .withColumn("availability", F.col("availability").try_cast("double")))


READ_COLUMNS = ["row_id", "file_path", "line_no", "date", "city", "movie_title", "cinema_name", "time",
                "format", "language", "event_type", "availability", "booking_url", "scraped_at"]


def latest_snapshot(snapshots: DataFrame, sources=("chain", "api")) -> DataFrame:
    """Per source, the file with the greatest modification time (ties: greatest path).

    A blank newest file is still chosen; it simply yields no rows.
    """
    newest = (snapshots.where(F.col("source").isin(*sources))
              .groupBy("source")
              .agg(F.max_by(F.struct("file_path", "modified_at", "header"),
                            F.struct("modified_at", "file_path")).alias("f")))
    return newest.select("source", "f.file_path", "f.modified_at",
                         F.col("f.header").isNull().alias("blank"))


def first_available_snapshot(snapshots: DataFrame) -> DataFrame:
    """Per file date, the listing-day file chosen from ranked locations.

    Ranks 1 to 4 are tried in order; within a rank only the greatest path is tried, and a
    blank file there moves on to the next rank. Dates whose tried files are all blank give
    no row.
    """
    per_rank = (snapshots
                .where(F.col("location_rank").between(1, 4) & F.col("file_date").isNotNull())
                .groupBy("file_date", "location_rank")
                .agg(F.max_by(F.struct("file_path", "header"), F.col("file_path")).alias("f")))
    usable = per_rank.where(F.col("f.header").isNotNull())
    chosen = (usable.groupBy("file_date")
              .agg(F.min_by(F.struct(F.col("f.file_path").alias("file_path"), "location_rank"),
                            F.col("location_rank")).alias("c")))
    return chosen.select("file_date", "c.file_path", "c.location_rank")


def rows_of_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    """Snapshot rows of the chosen files (a semi-join on path; the file list is small)."""
    return rows.join(files.select("file_path").distinct(), "file_path", "left_semi")
