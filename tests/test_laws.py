"""Laws the merge and listing queries obey on the landed tables."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from screenline.operators import merge as M
from screenline.plans import listing, merge
from screenline.tables import Tables
from tests.compare import diff, spark_rows
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")
ODD = os.path.join(data_root(), "odd")


def _conformed(spark, root):
    t = Tables(spark, root)
    return M.conformed_rows(t.snapshots, t.snapshot_rows)


def test_merging_the_merge_changes_nothing(spark):
    conformed = _conformed(spark, ODD)
    once = M.merge_sources(conformed)
    twice = M.merge_sources(once)
    assert diff(spark_rows(once.select("row_id")), spark_rows(twice.select("row_id"))) == ([], [])


def test_rows_in_equal_kept_plus_duplicates(spark):
    report = merge.merge_report(spark, ODD)
    totals = report.agg(*[F.sum(c).alias(c) for c in ["listing_in", "chain_in", "api_in", "kept", "duplicates"]]).first()
    assert totals["listing_in"] + totals["chain_in"] + totals["api_in"] == _conformed(spark, ODD).count()
    assert totals["kept"] == merge.merge_sources(spark, ODD).count()
    assert totals["kept"] + totals["duplicates"] == totals["listing_in"] + totals["chain_in"] + totals["api_in"]
    counts = merge.chain_screening_counts(spark, ODD).agg(F.sum("screenings")).first()[0]
    assert counts == totals["kept"]


def test_result_does_not_depend_on_partitioning(spark):
    base = spark_rows(merge.merge_sources(spark, ROOT))
    conformed = _conformed(spark, ROOT)
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        shuffled = M.merge_sources(conformed.repartition(17)).select(*M.MERGED_COLUMNS)
        assert diff(spark_rows(shuffled), base) == ([], [])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_dates_do_not_depend_on_session_time_zone(spark):
    before = (spark_rows(merge.filter_weekend(spark, ROOT)), spark_rows(listing.day_name(spark, ROOT)),
              spark_rows(listing.resolve_day_name(spark, ROOT)))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = (spark_rows(merge.filter_weekend(spark, ROOT)), spark_rows(listing.day_name(spark, ROOT)),
                 spark_rows(listing.resolve_day_name(spark, ROOT)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    for a, b in zip(before, after):
        assert diff(a, b) == ([], [])


def test_nest_then_flatten_gives_the_flat_rows(spark):
    nested = listing.nest_schedules(spark, ROOT)
    m = nested.select("run_id", "request_ord", F.explode("movies").alias("m"))
    c = m.select("run_id", "request_ord", F.col("m.title").alias("movie_title"), F.explode("m.cinemas").alias("c"))
    s = c.select("run_id", "request_ord", "movie_title", F.col("c.cinema_name").alias("cinema_name"),
                 F.explode("c.screenings").alias("s"))
    from_nested = s.select("run_id", "request_ord", "movie_title", "cinema_name", "s.time", "s.format", "s.language")
    flat = listing.flatten_schedules(spark, ROOT).select(
        "run_id", "request_ord", "movie_title", "cinema_name", "time", "format", "language")
    assert diff(spark_rows(from_nested), spark_rows(flat)) == ([], [])
    counts = listing.schedule_counts(spark, ROOT).agg(F.sum("screenings")).first()[0]
    assert counts == flat.count()
