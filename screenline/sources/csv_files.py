"""Landed CSV snapshot files on disk, read into the ``snapshots`` and ``snapshot_rows`` shapes.

The merge works on two tables: one row per landed file (location, source, rank, file date,
modification time and header line) and one row per data line with every column as text. This
module builds both from a folder of CSV files, so the merge runs on files as they land:

* files are listed with the ``binaryFile`` source without reading their content, so empty
  files are listed too, with their modification times;
* each file's header is its first line, taken from a text scan of the first split of each
  file; a file whose first line is blank has no header and gives no rows;
* rows are read once per distinct header layout (there are a handful), with every column as a
  string bound by name (``enforceSchema=False``), so files of different layouts are never
  misread by position;
* line numbers come from the order of the scan inside each file (split start, then position
  in the split), captured before any shuffle and numbered without gathering a file into one
  task; the data lines of a file are numbered from 2. Quoted values may span lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as St

from screenline.operators.numbering import number_within_groups
from screenline.sources.snapshots import TEXT_COLUMNS

# How a landed file's path names its location, source and listing-day rank, in the order the
# rules are tried; the first group of each pattern is the file's date.
FILE_RULES = [
    (r"/archive/daily/merged_(\d{4}-\d{2}-\d{2})\.csv$", "archive_merged", "merged", 1),
    (r"/archive/daily/listing_(\d{4}-\d{2}-\d{2})_\d+\.csv$", "archive_raw", "listing", 2),
    (r"/work/merged_(\d{4}-\d{2}-\d{2})\.csv$", "work_merged", "merged", 3),
    (r"/work/listing_(\d{4}-\d{2}-\d{2})_\d+\.csv$", "work_raw", "listing", 4),
    (r"/work/chain_events_(\d{4}-\d{2}-\d{2})_\d+\.csv$", "chain", "chain", None),
    (r"/work/api_showtimes_(\d{4}-\d{2}-\d{2})_\d+\.csv$", "api", "api", None),
]

# The layout the collection jobs write their per-run snapshots in:
# ``{source}/file_date=YYYY-MM-DD/run_id=.../part-*.csv``.
WRITTEN_FILE_RULES = [
    (r"/listing/file_date=(\d{4}-\d{2}-\d{2})/run_id=[^/]*/[^/]+\.csv$", "work_raw", "listing", 4),
    (r"/chain/file_date=(\d{4}-\d{2}-\d{2})/run_id=[^/]*/[^/]+\.csv$", "chain", "chain", None),
    (r"/api/file_date=(\d{4}-\d{2}-\d{2})/run_id=[^/]*/[^/]+\.csv$", "api", "api", None),
]

# Options for reading landed CSV: doubled quotes escape, values kept exactly (no trimming,
# empty strings stay empty).
READ_OPTIONS = {"header": "true", "escape": '"', "ignoreLeadingWhiteSpace": "false",
                "ignoreTrailingWhiteSpace": "false", "nullValue": "\u0000", "emptyValue": "",
                "enforceSchema": "false", "mode": "FAILFAST", "encoding": "UTF-8", "multiLine": "true"}


def _norm_path(c) -> F.Column:
    """A file URI in one spelling (``file:/x`` and ``file:///x`` are the same file)."""
    return F.regexp_replace(c, r"^file:/+", "file:/")


def _classify(path: F.Column, rules=FILE_RULES):
    location = source = rank = date = None
    for pattern, loc, src, rnk in reversed(rules):
        hit = path.rlike(pattern)
        d = F.try_to_date(F.regexp_extract(path, pattern, 1), "yyyy-MM-dd")
        r = F.lit(rnk).cast("int")
        location = F.when(hit, F.lit(loc)) if location is None else F.when(hit, F.lit(loc)).otherwise(location)
        source = F.when(hit, F.lit(src)) if source is None else F.when(hit, F.lit(src)).otherwise(source)
        rank = F.when(hit, r) if rank is None else F.when(hit, r).otherwise(rank)
        date = F.when(hit, d) if date is None else F.when(hit, d).otherwise(date)
    return location, source, rank, date


def landed_snapshots(spark: SparkSession, root: str, rules=FILE_RULES) -> DataFrame:
    """One row per landed CSV file under ``root`` that a rule recognises, in ``snapshots`` shape."""
    listed = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*.csv").load(root)
              .select(_norm_path(F.col("path")).alias("file_path"),
                      F.col("modificationTime").cast("timestamp_ntz").alias("modified_at")))
    lines = (spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(root)
             .select(_norm_path(F.col("_metadata.file_path")).alias("file_path"),
                     F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("pos"), "value")
             .where(F.col("block") == 0))
    headers = (lines.groupBy("file_path").agg(F.min_by("value", "pos").alias("first_line"))
               .select("file_path", F.when(F.trim(F.regexp_replace("first_line", "\r$", "")) != "",
                                           F.regexp_replace("first_line", "\r$", "")).alias("header")))
    location, source, rank, date = _classify(F.col("file_path"), rules)
    return (listed.join(headers, "file_path", "left")
            .select("file_path", location.alias("location"), source.alias("source"),
                    rank.alias("location_rank"), date.alias("file_date"), "modified_at", "header")
            .where(F.col("location").isNotNull()))


def landed_snapshot_rows(spark: SparkSession, snapshots: DataFrame) -> DataFrame:
    """Every data line of the non-blank files in ``snapshots``, in ``snapshot_rows`` shape.

    The distinct header layouts and their file lists are small (paths only) and drive one CSV
    read per layout; the rows themselves never leave the executors.
    """
    layouts = (snapshots.where(F.col("header").isNotNull())
               .groupBy("header").agg(F.collect_list("file_path").alias("paths")).collect())
    parts = []
    for layout in layouts:
        columns = layout["header"].split(",")
        schema = St.StructType([St.StructField(c, St.StringType()) for c in columns])
        read = (spark.read.options(**READ_OPTIONS).schema(schema).csv(list(layout["paths"]))
                .select(*columns, _norm_path(F.col("_metadata.file_path")).alias("file_path"),
                        F.col("_metadata.file_block_start").alias("_block"),
                        F.monotonically_increasing_id().alias("_pos")))
        parts.append(read.select("file_path", "_block", "_pos",
                                 *[(F.col(c) if c in columns else F.lit(None).cast("string")).alias(c)
                                   for c in TEXT_COLUMNS]))
    if not parts:
        schema = St.StructType([St.StructField("row_id", St.LongType()), St.StructField("file_path", St.StringType()),
                                St.StructField("line_no", St.LongType())]
                               + [St.StructField(c, St.StringType()) for c in TEXT_COLUMNS])
        return spark.createDataFrame([], schema)
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = number_within_groups(rows, ["file_path"], ["_block", "_pos"], name="_n")
    numbered = numbered.withColumn("line_no", (F.col("_n") + 1).cast("bigint"))
    return numbered.select(F.xxhash64("file_path", "line_no").alias("row_id"), "file_path", "line_no",
                           *TEXT_COLUMNS)


def read_landed(spark: SparkSession, root: str, rules: Sequence = FILE_RULES) -> tuple[DataFrame, DataFrame]:
    """``(snapshots, snapshot_rows)`` of the CSV files landed under ``root``."""
    files = landed_snapshots(spark, root, rules).cache()
    return files, landed_snapshot_rows(spark, files)
