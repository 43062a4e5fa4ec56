"""Web archives: pages written as WARC records and captures assembled from them.

A capture is a response (or a revisit, if its payload was archived before), its request and its
metadata. The records name each other by ``WARC-Concurrent-To``; assembling joins them into one
nested row per capture, from any archives that ``read_records`` can read.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.llm.tables import written
from screenline.session import shared_dir
from screenline.tables import read_table

END = "\r\n"
CAPTURES_PER_FILE = 2000     # at most; an archive file is read by one task
BYTES_PER_FILE = 64 << 20    # of payloads, by the pages' mean size
PIECE = 1 << 16              # compressed bytes that are inflated at once
HEADERS = {
    "record_id": "warc-record-id", "record_type": "warc-type", "concurrent_to": "warc-concurrent-to", "date": "warc-date",
    "target_uri": "warc-target-uri", "refers_to": "warc-refers-to", "declared_digest": "warc-payload-digest", "content_type": "content-type",
}
RECORDS = ", ".join(f"{name} string" for name in HEADERS) + ", payload_bytes long, payload_digest string, fields map<string,string>"
PAYLOAD = "payload"


def base32_sha1(payload: Column) -> Column:
    """The upper-case base32 SHA-1 of a string's or binary's bytes."""
    digest = F.sha1(payload)
    fives = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.upper(F.concat(*fives)), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _record(kind: str, identity: Column, headers: list[tuple[str, Column]], block: Column) -> Column:
    """One record as a string; headers with a null value are left out."""
    lines = [F.lit(f"WARC/1.1{END}WARC-Type: {kind}{END}WARC-Record-ID: "), identity, F.lit(END)]
    for name, value in headers:
        lines.append(F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(END)), F.lit("")))
    return F.concat(*lines, F.lit("Content-Length: "), F.octet_length(block).cast("string"), F.lit(END + END), block)


def write_archives(pages: DataFrame, path: str, min_bytes: int = 0, date: str = "2026-01-01T00:00:00Z") -> None:
    """``pages(page_id, url, html)`` as gzip-compressed WARC files in the new folder ``path``.

    Of pages with equal payloads of at least ``min_bytes`` bytes the one with the smallest id
    becomes a response and the others revisit it. A null ``html`` is an empty payload. Rows that
    repeat a page with the same address and payload are one capture. The larger the pages, the
    fewer share a file.
    """
    html = F.coalesce(F.col("html"), F.lit(""))
    sized = pages.select("page_id", F.regexp_replace("url", r"[\r\n]", "").alias("url"), html.alias("html"), F.octet_length(html).alias("size"),
                         base32_sha1(html).alias("digest"))
    first = written(sized.where(F.col("size") >= min_bytes).groupBy("digest")
                    .agg(F.min(F.when(F.col("page_id").isNotNull(), F.struct("page_id", "url"))).alias("page"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("digest", F.col("page.page_id").alias("first"), F.col("page.url").alias("first_url")), "repeated-payloads")
    identity = lambda kind, page="page_id", url="url": F.concat(
        F.lit("<urn:sha1:"), F.sha1(F.concat_ws("\n", F.lit(kind), F.to_json(F.struct(F.col(page).alias("page"), F.col(url).alias("url"))), F.col("digest"))),
        F.lit(">"))
    again = F.coalesce(F.col("first") < F.col("page_id"), F.col("first").isNotNull() & F.col("page_id").isNull())
    main, original = identity("response"), identity("response", "first", "first_url")
    common = [("WARC-Date", F.lit(date)), ("WARC-Target-URI", F.col("url"))]
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{END}Content-Type: text/html; charset=utf-8{END}Content-Length: "), F.col("size").cast("string"), F.lit(END + END))
    answer = [*common, ("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))), ("Content-Type", F.lit("application/http;msgtype=response"))]
    host, rest = F.regexp_extract("url", r"^[a-zA-Z]+://([^/?#]*)", 1), F.regexp_extract("url", r"^[a-zA-Z]+://[^/?#]*([^#]*)", 1)
    get = F.concat(F.lit("GET "), F.coalesce(rest, F.lit("/")), F.lit(f" HTTP/1.1{END}Host: "), F.coalesce(host, F.lit("")), F.lit(END + END))
    notes = F.concat(F.coalesce(F.concat(F.lit("page-id: "), F.col("page_id").cast("string"), F.lit(END)), F.lit("")),
                     F.lit("payload-length: "), F.col("size").cast("string"), F.lit(END),
                     F.when(again, F.concat(F.lit("refers-to-page: "), F.col("first").cast("string"), F.lit(END))).otherwise(""))
    beside = [*common, ("WARC-Concurrent-To", main)]
    records = F.array(
        _record("request", identity("request"), [*beside, ("Content-Type", F.lit("application/http;msgtype=request"))], get),
        F.when(again, _record("revisit", main, [*answer, ("WARC-Refers-To", original), (
            "WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))], http))
        .otherwise(_record("response", main, answer, F.concat(http, F.col("html")))),
        _record("metadata", identity("metadata"), [*beside, ("Content-Type", F.lit("application/warc-fields"))], notes))
    mean = pages.agg(F.avg(F.octet_length("html"))).first()[0] or 0
    captures = max(1, min(CAPTURES_PER_FILE, int(BYTES_PER_FILE / (mean + 1))))
    (sized.join(first, "digest", "left").select(F.explode(records).alias("value")).write
     .option("lineSep", END + END).option("compression", "gzip").option("maxRecordsPerFile", 3 * captures).text(path))


def inflated(data: bytes) -> Iterator[bytes]:
    """The content of a gzip file of one or many members, piece by piece; what isn't compressed comes as it is."""
    at = 0
    while data[at:at + 2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        while at < len(data) and not member.eof:
            yield member.decompress(data[at:at + PIECE])
            at = min(at + PIECE, len(data)) - len(member.unused_data)
    for start in range(at, len(data), PIECE):
        yield data[start:start + PIECE]


def parse(pieces: Iterable[bytes]) -> Iterator[tuple[dict[str, str], bytes]]:
    """``(headers, block)`` of each record, by its declared length; a cut-off last record is left out.

    Holds one record and one piece at a time, however large the archive is.
    """
    held, needed = bytearray(), 0
    for piece in pieces:
        held += piece
        if len(held) < needed:
            continue
        at = needed = 0
        while (start := held.find(b"WARC/", at)) >= 0:
            at = start
            head = held.find(b"\r\n\r\n", start)
            if head < 0:
                break
            lines = held[start:head].decode("utf-8", "replace").split(END)[1:]
            headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
            end = head + 4 + int(headers.get("content-length", 0))
            if end > len(held):
                needed = end - start
                break
            yield headers, bytes(held[head + 4:end])
            at = end
        else:
            at = max(at, len(held) - len(b"WARC"))     # the next record's first letters may be here
        del held[:at]


def read_records(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """All records of the WARC files in ``path``, compressed or not, without ``payload`` if not wanted.

    ``payload_bytes`` and ``payload_digest`` are those of the block without its HTTP header.
    ``fields`` holds the lines of an ``application/warc-fields`` block.
    """
    schema = RECORDS + (f", {PAYLOAD} binary" if payload else "")
    names = [part.split()[0] for part in schema.replace("map<string,string>", "map").split(", ")]
    kinds = [*[pa.string()] * len(HEADERS), pa.int64(), pa.string(), pa.map_(pa.string(), pa.string()), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column("content"):
                rows, size = [], 0
                for headers, block in parse(inflated(content.as_py())):
                    kind = headers.get("content-type", "")
                    body = block.partition(b"\r\n\r\n")[2] if kind.startswith("application/http") else block
                    fields = [(k.strip(), v.strip()) for k, _, v in (x.partition(":") for x in body.decode("utf-8", "replace").split(END) if x)] \
                        if kind == "application/warc-fields" else None
                    rows.append([*(headers.get(h) for h in HEADERS.values()), len(body), base64.b32encode(hashlib.sha1(body).digest()).decode(), fields, body])
                    size += len(body)
                    if size > 8 << 20:
                        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)][: len(names)], names=names)
                        rows, size = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)][: len(names)], names=names)

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(run, schema)


def assemble(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response``, ``request`` and ``metadata`` as nested records.

    A request or metadata record belongs to the record that it is concurrent to, or, if that one
    names another in turn, to that. ``response`` is the response or revisit. Captures that lack
    one of the three have null there; of several, the one with the smallest record id is taken.
    """
    links = records.where("concurrent_to is not null").select(F.col("record_id").alias("via"), F.col("concurrent_to").alias("root")).distinct()
    placed = (records.join(links, records.concurrent_to == links.via, "left")
              .withColumn("capture_id", F.coalesce("root", "concurrent_to", "record_id")))
    whole = F.struct(*records.columns)
    one = lambda *kinds: F.min_by(F.when(F.col("record_type").isin(*kinds), whole), F.when(F.col("record_type").isin(*kinds), F.col("record_id")))
    return placed.groupBy("capture_id").agg(one("response", "revisit").alias("response"), one("request").alias("request"), one("metadata").alias("metadata"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page after a round trip through archives: its payload and whether it revisits another."""
    path = shared_dir(spark, "archives") + "/warc"
    write_archives(read_table(spark, folder, "pages").select("page_id", "url", "html"), path)
    captures = assemble(read_records(spark, path, payload=False))
    revisit = F.col("response.record_type") == "revisit"
    return captures.select(
        F.col("metadata.fields")["page-id"].cast("long").alias("page_id"),
        F.when(revisit, F.col("metadata.fields")["payload-length"].cast("long")).otherwise(F.col("response.payload_bytes")).alias("payload_bytes"),
        F.when(revisit, F.substring_index("response.declared_digest", ":", -1)).otherwise(F.col("response.payload_digest")).alias("payload_digest"),
        F.col("response.record_type").alias("record_type"), F.col("metadata.fields")["refers-to-page"].cast("long").alias("refers_to"),
        F.col("response.target_uri").alias("url"))
