"""Files that queries write beside their result, on pages built in the test, and small page queries by hand."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pytest

from screenline.plans import api, listing, merge
from screenline.sources.snapshots import LAYOUTS
from tests.fixtures import  write_table
from tests.test_archive_jobs import ROOT

SITE = listing.LISTING_SITE


def test_api_rows_come_back_from_their_csv(spark, tmp_path):
    rows = api.api_screenings(spark, ROOT, str(tmp_path / "csv")).collect()
    back = spark.read.option("header", True).csv(str(tmp_path / "csv"))
    assert back.columns == [*LAYOUTS["api"], "run_id"] and back.count() == len(rows) > 0
