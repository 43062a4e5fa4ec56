"""Physical plans: Python only where HTML is parsed, one shuffle for the merge, pruned archive reads."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import os
import re

from screenline.operators import listing as L
from screenline.plans import merge
from screenline.sources.fetches import fetch_outcomes
from screenline.sources.pages import spread
from screenline.streaming import incremental as I
from screenline.tables import read_table
from tests.conftest import data_root

ROOT = os.path.join(data_root(), "sf0.01")
PYTHON_NODES = re.compile(r"BatchEvalPython|ArrowEvalPython|MapInArrow|MapInPandas|FlatMapGroupsInPandas"
                          r"|FlatMapCoGroupsInPandas|PythonUDF")


def plan(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_merge_side_runs_without_python(spark):
    for fn in (merge.merge_sources, merge.merge_report, merge.chain_screening_counts, merge.normalized_merge,
               merge.conform_columns, merge.filter_dates, merge.city_dimension, merge.weekly_diff):
        assert not PYTHON_NODES.search(plan(fn(spark, ROOT))), fn.__name__


def test_flagship_merge_shuffles_once_on_the_key(spark):
    text = plan(merge.merge_sources(spark, ROOT))
    shuffles = re.findall(r"Exchange\s*\n\s*Input \[\d+\]: .*\nArguments: hashpartitioning\(([^)]*)\)", text)
    assert len(re.findall(r"^\(\d+\) Exchange$", text, re.M)) == 1
    assert "ObjectHashAggregate" in text or "SortAggregate" in text or "HashAggregate" in text
    assert shuffles == [] or all("city" in s and "cinema_name" in s for s in shuffles)


def test_listing_pages_parse_in_one_python_stage(spark):
    fetches = read_table(spark, ROOT, "fetches")
    pages = L.listing_pages(fetches, fetch_outcomes(fetches))
    for fn in (L.extract_listing_pages, L.flatten_schedules, L.schedule_counts):
        text = plan(fn(pages))
        assert set(PYTHON_NODES.findall(text)) == {"MapInArrow"}, fn.__name__
        assert len(re.findall(r"^\(\d+\) MapInArrow", text, re.M)) == 1, fn.__name__


def test_page_blocks_are_pruned_once_per_page(spark):
    fetches = read_table(spark, ROOT, "fetches")
    pages = L.listing_pages(fetches, fetch_outcomes(fetches))
    assert len(re.findall(r"filter\(transform\(blocks", plan(L.schedule_counts(pages), "simple"))) == 1


def test_pages_in_few_files_are_parsed_in_several_tasks_per_core(spark):
    cores = spark.sparkContext.defaultParallelism
    pages = spark.range(0, 100, 1, cores + 1).withColumnRenamed("id", "fetch_id")
    assert spread(pages).rdd.getNumPartitions() >= 3 * cores
    many = spark.range(0, 100, 1, 5 * cores).withColumnRenamed("id", "fetch_id")
    assert "Exchange" not in plan(spread(many))


def test_archive_reads_only_touched_dates(spark, tmp_path):
    path = str(tmp_path / "archive")
    rows = [(i, dt.date(2026, 3, 1 + i % 5), "lodz", "Film", "Kino", "10:00") for i in range(20)]
    df = spark.createDataFrame(rows, "row_id bigint, date date, city string, movie_title string, "
                                     "cinema_name string, time string")
    df.write.partitionBy("date").parquet(path)
    archived = I.archive_partitions(spark.read.parquet(path), [dt.date(2026, 3, 2), None])
    text = plan(archived)
    assert re.search(r"PartitionFilters: \[.*date", text)
    assert sorted({r["date"] for r in archived.collect()}) == [dt.date(2026, 3, 2)]
