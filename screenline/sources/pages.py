"""The one Python stage: page bodies to nested raw records, in Arrow batches.

Each page is parsed once where it lies (``mapInArrow``, no shuffle before it). The stage emits
only what the page rules read -- block titles, info lines, venue names and links, badge
``data-time`` values, repertoire titles and time texts, children's event titles, the active
tab text -- as nested arrays. Pruning, classification, flattening and counting then run as
native Spark expressions over those arrays. Requested columns are passed through unchanged
(zero-copy), and the body itself leaves the stage only for listing pages without any movie
block, which are kept for inspection.

Bodies run to 100 KB and parsed pages take several times their size, so a batch is parsed and
handed on in slices of about ``SLICE_BYTES`` of page text, however many pages it holds.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import types as St

from screenline.sources.html import Selector, parse

# Listing page rules.
LISTING_BLOCK = Selector("div.movie")
LISTING_TITLE = Selector("h2")
LISTING_INFO = Selector("p.info")
LISTING_VENUE = Selector("div.cinema.row")
LISTING_VENUE_LINK = Selector("a.cinemaname")
LISTING_BADGE = Selector("span.badge[data-time]")
ACTIVE_TAB = Selector("li.active")
# Title candidates tried in order when the first heading is too short.
TITLE_CANDIDATES = [Selector("h2"), Selector("h3"), Selector(".title"), Selector(".movie-title")]

# Repertoire page rules.
REPERTOIRE_BLOCK = Selector('div.movie-item, div.film-item, article.film, div[class*="movie"]')
REPERTOIRE_TITLE = Selector("h2, h3, .title, .film-title")
REPERTOIRE_TIME = Selector("time, .time, .showtime, span[data-time]")

# Children's events page rules.
KIDS_BLOCK = Selector('div.event, article.event, div[class*="event"], div.film-card, div.movie-card')
KIDS_TITLE = Selector("h2, h3, .title, .event-title")

SLICE_BYTES = 1 << 20
TASKS_PER_CORE = 3

BADGES = St.ArrayType(St.StringType())
VENUE = St.StructType([St.StructField("name", St.StringType()), St.StructField("href", St.StringType()),
                       St.StructField("badges", BADGES)])
BLOCK = St.StructType([
    St.StructField("title", St.StringType()), St.StructField("info", St.StringType()),
    St.StructField("candidates", St.ArrayType(St.StringType())),
    St.StructField("venues", St.ArrayType(VENUE))])
REP_BLOCK = St.StructType([St.StructField("title", St.StringType()),
                           St.StructField("times", St.ArrayType(St.StringType()))])
PARSED_FIELDS = [
    St.StructField("movie_divs", St.IntegerType()),
    St.StructField("active_tab", St.StringType()),
    St.StructField("blocks", St.ArrayType(BLOCK)),
    St.StructField("rep_blocks", St.ArrayType(REP_BLOCK)),
    St.StructField("kid_titles", St.ArrayType(St.StringType())),
    St.StructField("empty_body", St.StringType()),
]


def _text_or_none(node):
    return None if node is None else node.text()


def parse_listing(html: str) -> dict:
    root = parse(html)
    blocks = []
    for b in root.select(LISTING_BLOCK):
        venues = []
        for v in b.select(LISTING_VENUE):
            link = v.select_one(LISTING_VENUE_LINK)
            venues.append({
                "name": _text_or_none(link),
                "href": None if link is None else link.get("href"),
                "badges": [s.get("data-time") for s in v.select(LISTING_BADGE)],
            })
        blocks.append({
            "title": _text_or_none(b.select_one(LISTING_TITLE)),
            "info": _text_or_none(b.select_one(LISTING_INFO)),
            "candidates": [_text_or_none(b.select_one(c)) for c in TITLE_CANDIDATES],
            "venues": venues,
        })
    tab = root.select_one(ACTIVE_TAB)
    return {"movie_divs": len(blocks), "active_tab": _text_or_none(tab), "blocks": blocks,
            "empty_body": html if not blocks else None}


def parse_repertoire(html: str) -> dict:
    rep = []
    for b in parse(html).select(REPERTOIRE_BLOCK):
        times = [t.get("data-time") or t.text() for t in b.select(REPERTOIRE_TIME)]
        rep.append({"title": _text_or_none(b.select_one(REPERTOIRE_TITLE)), "times": times})
    return {"rep_blocks": rep}


def parse_kids(html: str) -> dict:
    root = parse(html)
    return {"kid_titles": [_text_or_none(b.select_one(KIDS_TITLE)) for b in root.select(KIDS_BLOCK)]}


PARSERS = {"listing": parse_listing, "repertoire": parse_repertoire, "kids": parse_kids}


def _arrow_type(dt):
    import pyarrow as pa
    if isinstance(dt, St.StringType):
        return pa.string()
    if isinstance(dt, St.IntegerType):
        return pa.int32()
    if isinstance(dt, St.ArrayType):
        return pa.list_(_arrow_type(dt.elementType))
    if isinstance(dt, St.StructType):
        return pa.struct([pa.field(f.name, _arrow_type(f.dataType)) for f in dt.fields])
    raise TypeError(dt)


def page_slices(batch, body: str, limit: int = SLICE_BYTES):
    """The rows of an Arrow batch in order, each slice ending with the page that brings it to ``limit`` bytes."""
    import pyarrow.compute as pc
    start = size = 0
    for i, n in enumerate(pc.binary_length(batch.column(body)).to_pylist()):
        size += n or 0
        if size >= limit:
            yield batch.slice(start, i + 1 - start)
            start, size = i + 1, 0
    if start < batch.num_rows:
        yield batch.slice(start)


def _ship_by_value() -> None:
    """Serialize the parser code with the task, so executors need no installed package."""
    from screenline.sources import html as html_module
    for module in (html_module, sys.modules[__name__]):
        cloudpickle.register_pickle_by_value(module)


def spread(pages: DataFrame, key: str = "fetch_id") -> DataFrame:
    """Pages spread over at least ``TASKS_PER_CORE`` partitions for each core of the cluster.

    Parsing is the costly step. A scan that yields fewer partitions (a few large files) would
    leave cores idle while its last partitions are parsed, so it is hash-partitioned on ``key``
    first; a scan that already has enough is left as it lies and no page body is shuffled.
    """
    if pages.isStreaming:
        return pages
    try:
        wanted = TASKS_PER_CORE * pages.sparkSession.sparkContext.defaultParallelism
        partitions = pages.rdd.getNumPartitions()
    except Exception:  # a session without RDD access (Spark Connect): leave the pages as they lie
        return pages
    if partitions >= wanted:
        return pages
    return pages.repartition(wanted, key)


def parse_pages(pages: DataFrame, keep: Sequence[str] = ("fetch_id",), body: str = "body",
                kind: str = "kind") -> DataFrame:
    """Parse each page body by its kind (listing, repertoire, kids) into nested raw records.

    ``keep`` columns pass through unchanged; fields a kind does not produce are null. A missing
    body is an empty page.
    """
    _ship_by_value()
    keep = list(keep)
    in_schema = pages.select(*keep).schema
    out_schema = St.StructType(list(in_schema.fields) + PARSED_FIELDS)
    field_types = [(f.name, _arrow_type(f.dataType)) for f in PARSED_FIELDS]

    def run(batches):
        import pyarrow as pa
        for batch in (part for whole in batches for part in page_slices(whole, body)):
            bodies = batch.column(body).to_pylist()
            kinds = batch.column(kind).to_pylist()
            columns = {name: [] for name, _ in field_types}
            for html, k in zip(bodies, kinds):
                parser = PARSERS.get(k)
                parsed = parser(html or "") if parser else {}
                for name in columns:
                    columns[name].append(parsed.get(name))
            arrays = [batch.column(c) for c in keep]
            arrays += [pa.array(columns[name], type=t) for name, t in field_types]
            yield pa.RecordBatch.from_arrays(arrays, names=keep + [n for n, _ in field_types])

    return spread(pages.select(*keep, body, kind), keep[0]).mapInArrow(run, out_schema)
