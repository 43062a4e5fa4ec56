"""Incremental merge on snapshot rows built in the test: first arrival wins, re-runs change nothing."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow as pa
import pytest

from screenline.streaming import incremental as I
from tests.fixtures import write_table

SNAPSHOT_FIELDS = [("file_path", pa.string()), ("location", pa.string()), ("source", pa.string()),
                   ("location_rank", pa.int32()), ("file_date", pa.date32()), ("modified_at", pa.timestamp("us")),
                   ("header", pa.string())]
LISTING = "date,day,city,movie_title,cinema_name,time,format,language,scraped_at"
CHAIN = "date,city,movie_title,cinema_name,time,format,language,event_type,scraped_at"


def row(row_id, path, line, date, city, title, cinema, time, fmt="2D", event_type=None, day=None):
    r = {f.name: None for f in I.SNAPSHOT_ROW_SCHEMA.fields}
    r.update(row_id=row_id, file_path=path, line_no=line, date=date, city=city, movie_title=title,
             cinema_name=cinema, time=time, format=fmt, event_type=event_type, day=day, scraped_at="2026-03-06T08:00:00")
    return r


# Made-up rows: the listing file and the chain file share one screening key with a different
# format; the chain file adds one more.
LISTING_ROWS = [row(1, "a.csv", 2, "2026-03-06", "lodz", "Film", "Helios Lodz", "10:00", "3D", day="piatek"),
                row(2, "a.csv", 3, "2026-03-06", "lodz", "Film", "Multikino Lodz", "12:00", day="piatek")]
CHAIN_ROWS = [row(3, "b.csv", 2, "2026-03-06", "lodz", "Film", "Helios Lodz", "10:00", "2D", "helios-event"),
              row(4, "b.csv", 3, "2026-03-07", "lodz", "Film", "Helios Lodz", "18:00", "2D", "helios-event")]


@pytest.fixture()
def work(tmp_path, spark):
    folder = str(tmp_path)
    write_table(folder, "snapshots", [
        {"file_path": "a.csv", "location": "work_raw", "source": "listing", "location_rank": 4,
         "file_date": dt.date(2026, 3, 6), "modified_at": dt.datetime(2026, 3, 6, 9), "header": LISTING},
        {"file_path": "b.csv", "location": "chain", "source": "chain", "location_rank": None,
         "file_date": dt.date(2026, 3, 6), "modified_at": dt.datetime(2026, 3, 7, 9), "header": CHAIN}],
        SNAPSHOT_FIELDS)
    return folder


def _batch(spark, rows):
    return spark.createDataFrame(rows, I.SNAPSHOT_ROW_SCHEMA)


def _archive(spark, path):
    return sorted((str(r["date"]), r["cinema_name"], r["time"], r["format"], r["event_type"])
                  for r in spark.read.parquet(path).collect())


EXPECTED = [("2026-03-06", "Helios Lodz", "10:00", "3D", "regular"),
            ("2026-03-06", "Multikino Lodz", "12:00", "2D", "regular"),
            ("2026-03-07", "Helios Lodz", "18:00", "2D", "helios-event")]


def test_batches_fold_first_arrival_wins_and_reruns_change_nothing(spark, work):
    snapshots = spark.read.parquet(os.path.join(work, "snapshots.parquet"))
    archive, staging, published = (os.path.join(work, n) for n in ("archive", "staging", "published"))
    job = I.IncrementalMerge(snapshots, archive, staging, published)
    job(_batch(spark, LISTING_ROWS), 0)
    job(_batch(spark, CHAIN_ROWS), 1)
    assert _archive(spark, archive) == EXPECTED
    job(_batch(spark, CHAIN_ROWS), 1)      # the same batch again, as after a failure
    job(_batch(spark, LISTING_ROWS), 2)    # a file that was already seen
    assert _archive(spark, archive) == EXPECTED
    shown = spark.read.parquet(published)
    assert shown.count() == 3
    assert sorted(r["chain"] for r in shown.select("chain").collect()) == ["Helios", "Helios", "Multikino"]


def test_archived_rows_are_shuffled_once_and_published_in_order(spark, work):
    snapshots = spark.read.parquet(os.path.join(work, "snapshots.parquet"))
    archive, staging, published = (os.path.join(work, n) for n in ("archive", "staging", "published"))
    job = I.IncrementalMerge(snapshots, archive, staging, published)
    # Made-up rows: the second batch puts rows before, between and after those of the first, one without a city.
    cities = [["gdansk", "krakow"], ["bielsko", "gniezno", None, "lodz"]]
    for n, names in enumerate(cities):
        job(_batch(spark, [row(10 * n + i, "a.csv", i, "2026-03-06", c, "Film", "Helios", "10:00") for i, c in enumerate(names)]), n)
    shown = spark.read.parquet(published).orderBy("ord").collect()
    assert [(r["ord"], r["city"]) for r in shown] == list(enumerate(["bielsko", "gdansk", "gniezno", "krakow", "lodz", ""], 1))
    folded = I.fold_batch(_batch(spark, LISTING_ROWS), I.read_archive(spark, archive), snapshots)
    text = folded._jdf.queryExecution().executedPlan().toString()
    assert re.findall(r"Exchange (\w+)partitioning", text) == ["range", "hash"]    # all rows; the batch's own duplicates


def test_stream_restarts_from_its_checkpoint(spark, work):
    snapshots = spark.read.parquet(os.path.join(work, "snapshots.parquet"))
    landing, archive, checkpoint, staging = (os.path.join(work, n) for n in ("landing", "archive", "ckpt", "staging"))
    for rows in (LISTING_ROWS, CHAIN_ROWS):
        _batch(spark, rows).write.mode("append").parquet(landing)
        query = I.start_incremental_merge(spark, landing, snapshots, archive, checkpoint, staging)
        query.awaitTermination()
        assert query.exception() is None
    assert _archive(spark, archive) == EXPECTED
    batches = sorted(os.listdir(staging))
    assert batches == ["batch=0", "batch=1"]


def test_rows_wait_for_their_file_to_be_listed(spark, work, tmp_path):
    listed = spark.read.parquet(f"{work}/snapshots.parquet")
    known = ["b.csv"]
    merge = I.IncrementalMerge(lambda s: listed.where(listed.file_path.isin(known)), f"{tmp_path}/archive", f"{tmp_path}/staging")
    merge(_batch(spark, LISTING_ROWS), 0)
    known.append("a.csv")
    merge(_batch(spark, CHAIN_ROWS), 1)
    assert _archive(spark, f"{tmp_path}/archive") == EXPECTED


def test_waiting_rows_get_in_without_another_landing(spark, work, tmp_path):
    listed = spark.read.parquet(f"{work}/snapshots.parquet")
    known = ["b.csv"]
    merge = I.IncrementalMerge(lambda s: listed.where(listed.file_path.isin(known)), f"{tmp_path}/archive", f"{tmp_path}/staging")
    merge(_batch(spark, LISTING_ROWS), 0)
    known.append("a.csv")
    for _ in range(2):
        merge.catch_up(spark)
    assert spark.read.parquet(f"{tmp_path}/archive").count() == len({r[1:] for r in _archive(spark, f"{tmp_path}/archive")}) > 0
