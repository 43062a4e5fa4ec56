"""The chain job's CSV lines follow the rules' own order, which decides the duplicate that a merge keeps."""

import csv
import datetime as dt
import glob

import pyarrow as pa

from screenline.plans import jobs
from tests.fixtures import fetch, write_fetches, write_table


def test_rule_rows_are_written_in_rule_order(spark, tmp_path):
    root, day = str(tmp_path / "tables"), dt.date(2026, 3, 6)
    write_fetches(root, [fetch(1, source="chain", kind="repertoire", status=404)])
    venue = pa.struct([("city", pa.string()), ("slug", pa.string())])
    # Made up for the test: the second rule is stored first, and no list is in alphabetical order.
    rules = [{"rule_ord": n, "movie": movie, "times": ["18:00", "10:00"], "event_type": "special", "dates": [day],
              "cinemas": [{"city": c, "slug": "kino-helios"} for c in ("opole", "lublin")]} for n, movie in [(2, "A"), (1, "B")]]
    write_table(root, "event_rules", rules, [
        ("rule_ord", pa.int64()), ("movie", pa.string()), ("times", pa.list_(pa.string())), ("event_type", pa.string()),
        ("dates", pa.list_(pa.date32())), ("cinemas", pa.list_(venue))])
    write_table(root, "chain_venues", [], [("venue_ord", pa.int64()), ("city", pa.string()), ("slug", pa.string())])
    jobs.chain_collection(spark, root, str(tmp_path / "out"))
    [file] = glob.glob(f"{tmp_path}/out/csv/run_id=r1/*.csv")
    with open(file, newline="", encoding="utf-8") as lines:
        got = [(r["movie_title"], r["city"], r["time"]) for r in csv.DictReader(lines)]
    assert got == [(m, c, t) for m in "BA" for c in ("opole", "lublin") for t in ("18:00", "10:00")]
