"""Shared fixtures: one local Spark session, the test-data folder and DuckDB views of it."""

from __future__ import annotations

import os

import duckdb
import pytest

from screenline.session import build_session

TABLES = ["fetches", "snapshots", "snapshot_rows", "published", "event_rules", "chain_venues",
          "city_aliases", "city_dim", "source_catalog", "incomplete_days"]


def data_root() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", 8, app_name="screenline-tests")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def duck_views():
    """A DuckDB connection per folder, with each landed table as a view of its own name."""
    cache = {}

    def get(folder: str):
        if folder not in cache:
            con = duckdb.connect()
            for name in TABLES:
                path = os.path.join(folder, f"{name}.parquet")
                if os.path.exists(path):
                    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
            cache[folder] = con
        return cache[folder]

    yield get
    for con in cache.values():
        con.close()
