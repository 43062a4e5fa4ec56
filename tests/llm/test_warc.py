"""Round trips through archives, and captures assembled from records in any order."""

import base64
import gzip
import hashlib
import os

from screenline.llm import warc


def test_round_trip(spark, tmp_path):
    pages = [(3, "http://a.example/x?y=1", "<p>same</p>"), (1, "http://b.example", "<p>same</p>"), (2, None, None), (9, "u", ""),
             (5, "http://c.example/", "WARC/1.1\r\nContent-Length: 5\r\n\r\ninner\r\n\r\nWARC/1.1\r\n\r\n"), (6, "http://d.example/", "é" * 200_000),
             (7, "http://e.example/", "<p>same</p>")]
    spark.createDataFrame(pages, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: r for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    digest = lambda s: base64.b32encode(hashlib.sha1((s or "").encode()).digest()).decode()
    assert {(i, r.payload_bytes, r.payload_digest) for i, r in got.items()} == {(i, len((h or "").encode()), digest(h)) for i, _, h in pages}
    assert {i: r.refers_to for i, r in got.items() if r.record_type == "revisit"} == {3: 1, 7: 1, 9: 2}


def test_payload_and_links(spark, tmp_path):
    docs = spark.createDataFrame([(1, "http://a.example/", "text")], "page_id long, url string, html string")
    warc.write_archives(docs, f"{tmp_path}/a")
    records = warc.read_records(spark, f"{tmp_path}/a")
    row = warc.assemble(records).first()
    assert bytes(row.response.payload) == b"text" and row.request.target_uri == "http://a.example/"
    loose = spark.createDataFrame([("m", "metadata", "q"), ("q", "request", "r"), ("r", "response", None), ("x", "request", None)],
                                  "record_id string, record_type string, concurrent_to string")
    found = {r.capture_id: (r.response and r.response.record_id, r.request and r.request.record_id, r.metadata and r.metadata.record_id)
             for r in warc.assemble(loose).collect()}
    assert found == {"r": ("r", "q", "m"), "x": (None, "x", None)}


def test_equal_pages_at_other_addresses_are_captures_of_their_own(spark, tmp_path):
    pages = [(None, "http://a.example/", "same"), (None, "http://b.example/", "same"), (4, "http://c.example/", "same"), (4, "http://d.example/", "same"),
             (4, "http://d.example/", "same")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/a")
    found = warc.assemble(warc.read_records(spark, f"{tmp_path}/a")).collect()
    assert sorted(r.response.target_uri for r in found) == [f"http://{x}.example/" for x in "abcd"]
    original = next(r.capture_id for r in found if r.response.target_uri == "http://c.example/")
    assert {r.response.refers_to for r in found if r.response.record_type == "revisit"} == {original}


def test_no_pages(spark, tmp_path):
    spark.createDataFrame([], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    assert warc.archived_pages(spark, str(tmp_path)).collect() == []


def test_records_in_pieces_of_any_size(monkeypatch):
    record = lambda body: b"WARC/1.1\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(body), body)
    bodies = [b"", b"WARC/1.1 inside", b"x" * 300, b"\r\n\r\n", "é".encode()]
    whole = b"".join(map(record, bodies))
    files = [whole, gzip.compress(whole), b"".join(gzip.compress(record(b)) for b in bodies), gzip.compress(record(bodies[0])) + b"".join(map(record, bodies[1:]))]
    for size in (1, 2, 7, 64, 1000):
        monkeypatch.setattr(warc, "PIECE", size)
        for data in files:
            assert [block for _, block in warc.parse(warc.inflated(data))] == bodies
        assert [block for _, block in warc.parse(warc.inflated(whole[:-8]))] == bodies[:-1]


def test_large_pages_spread_over_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warc, "BYTES_PER_FILE", 100_000)
    pages = spark.range(40).selectExpr("id as page_id", "concat('http://a.example/', id) as url", "repeat(cast(id % 10 as string), 20000) as html").coalesce(1)
    warc.write_archives(pages, f"{tmp_path}/a")
    assert sum(name.endswith(".gz") for name in os.listdir(f"{tmp_path}/a")) >= 10
    assert warc.assemble(warc.read_records(spark, f"{tmp_path}/a", payload=False)).count() == 40
