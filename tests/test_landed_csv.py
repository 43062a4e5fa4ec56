"""Landed CSV files round trip: snapshot tables written as files read back unchanged."""

from __future__ import annotations

import csv
import os

import duckdb
import pytest

from screenline.operators import merge as M
from screenline.sources.csv_files import read_landed
from screenline.sources.snapshots import TEXT_COLUMNS
from tests.compare import diff, spark_rows
from tests.conftest import data_root

ODD = os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def landed(tmp_path_factory):
    """The odd snapshot tables written out as CSV files with their modification times."""
    folder = str(tmp_path_factory.mktemp("landed"))
    con = duckdb.connect()
    files = con.sql(f"SELECT file_path, header, epoch(modified_at) AS mtime "
                    f"FROM read_parquet('{ODD}/snapshots.parquet')").fetchall()
    rows = con.sql(f"SELECT * FROM read_parquet('{ODD}/snapshot_rows.parquet') ORDER BY file_path, line_no")
    by_file = {}
    cols = rows.columns
    for r in rows.fetchall():
        rec = dict(zip(cols, r))
        by_file.setdefault(rec["file_path"], []).append(rec)
    for path, header, mtime in files:
        target = os.path.join(folder, path)
        os.makedirs(os.path.dirname(target), exist_ok=True)
        with open(target, "w", newline="", encoding="utf-8") as fh:
            if header is None:
                fh.write("\n")
            else:
                names = header.split(",")
                w = csv.writer(fh, lineterminator="\n")
                w.writerow(names)
                for rec in by_file.get(path, []):
                    w.writerow(["" if rec[c] is None else rec[c] for c in names])
        os.utime(target, (mtime, mtime))
    return folder


def _relative(df, folder):
    prefix = "file:" + os.path.abspath(folder) + "/"
    from pyspark.sql import functions as F
    return df.withColumn("file_path", F.regexp_replace("file_path", "^" + prefix.replace("/", "\\/"), ""))


def test_files_and_headers(spark, landed):
    files, _ = read_landed(spark, landed)
    files = _relative(files, landed)
    table = spark.read.parquet(f"{ODD}/snapshots.parquet")
    cols = ["file_path", "location", "source", "file_date", "modified_at", "header"]
    assert diff(spark_rows(files.select(*cols)), spark_rows(table.select(*cols))) == ([], [])
    # The rank follows from the path; the odd table leaves it out for one file.
    ranked = table.where("location_rank IS NOT NULL").select("file_path", "location_rank")
    got = files.join(ranked.select("file_path"), "file_path", "left_semi").select("file_path", "location_rank")
    assert diff(spark_rows(got), spark_rows(ranked)) == ([], [])


def test_rows_round_trip(spark, landed):
    from pyspark.sql import functions as F
    _, rows = read_landed(spark, landed)
    blank = [F.coalesce(F.col(c), F.lit("")).alias(c) for c in TEXT_COLUMNS]
    got = spark_rows(_relative(rows, landed).select("file_path", "line_no", *blank))
    want = spark_rows(spark.read.parquet(f"{ODD}/snapshot_rows.parquet").select("file_path", "line_no", *blank))
    assert diff(got, want) == ([], [])


def test_merge_on_landed_files_matches_tables(spark, landed):
    files, rows = read_landed(spark, landed)
    on_files = M.merge_sources(M.conformed_rows(_relative(files, landed), _relative(rows, landed)))
    t_files = spark.read.parquet(f"{ODD}/snapshots.parquet")
    t_rows = spark.read.parquet(f"{ODD}/snapshot_rows.parquet")
    on_tables = M.merge_sources(M.conformed_rows(t_files, t_rows))
    cols = ["file_path", "line_no", "date", "city", "movie_title", "cinema_name", "time", "event_type"]
    assert diff(spark_rows(on_files.select(*cols)), spark_rows(on_tables.select(*cols))) == ([], [])


def test_written_snapshots_read_back_per_run(spark):
    from pyspark.sql import functions as F
    from screenline.plans import jobs
    root = os.path.join(data_root(), "sf0.01")
    got = spark_rows(jobs.write_source_csv(spark, root))
    produced = (jobs.listing_collection(spark, root).select(F.lit("listing").alias("source"), "run_id")
                .unionByName(jobs.chain_collection(spark, root).select(F.lit("chain").alias("source"), "run_id"))
                .unionByName(jobs.api_collection(spark, root).select(F.lit("api").alias("source"), "run_id"))
                .groupBy("source", "run_id").agg(F.count(F.lit(1)).cast("bigint").alias("rows")))
    assert diff(got, spark_rows(produced)) == ([], [])
