"""Small landed tables built inside a test, written as Parquet folders the queries read."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow as pa
import pyarrow.parquet as pq

FETCH_FIELDS = [("fetch_id", pa.int64()), ("source", pa.string()), ("run_id", pa.string()),
                ("request_ord", pa.int64()), ("attempt", pa.int32()), ("kind", pa.string()),
                ("url", pa.string()), ("city", pa.string()), ("venue_id", pa.string()),
                ("date_token", pa.string()), ("status", pa.int32()), ("error", pa.string()),
                ("body", pa.string()), ("fetched_at", pa.timestamp("us"))]


def fetch(fetch_id, source="listing", run_id="r1", request_ord=1, attempt=1, kind="listing", city="warszawa",
          venue_id=None, date_token="2026-03-06", status=200, error=None, body=None,
          fetched_at=dt.datetime(2026, 3, 6, 8, 0, 0)):
    return {"fetch_id": fetch_id, "source": source, "run_id": run_id, "request_ord": request_ord,
            "attempt": attempt, "kind": kind, "url": f"https://example.test/{fetch_id}", "city": city,
            "venue_id": venue_id, "date_token": date_token, "status": status, "error": error, "body": body,
            "fetched_at": fetched_at}


def write_table(folder: str, name: str, rows: list, fields: list) -> None:
    os.makedirs(folder, exist_ok=True)
    schema = pa.schema(fields)
    table = pa.Table.from_pylist(rows, schema=schema)
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def write_fetches(folder: str, rows: list) -> str:
    write_table(folder, "fetches", rows, FETCH_FIELDS)
    return folder
