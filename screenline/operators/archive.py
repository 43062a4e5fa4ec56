"""Building archived days again: from the landed responses, or from the landed files of any dates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import resolve_day_name
from screenline.operators import api as A
from screenline.operators import chain as C
from screenline.operators import listing as L
from screenline.operators import merge as M
from screenline.operators.lookups import bounded_broadcast
from screenline.sources import api as SA
from screenline.sources.snapshots import first_available_snapshot

REBUILT_COLUMNS = [*M.KEY, "format", "language", "event_type", "source_rank"]

# What identifies the target of a request: city and day of a listing page, venue and day of the others.
TARGET_PARTS = {"listing": ["city"], "repertoire": ["city", "venue_id"], "events": ["venue_id"]}


def newest_responses(outcomes: DataFrame) -> DataFrame:
    """``(fetch_id, page_date)`` of the newest ok response to each target with a date.

    A weekday name is the next such day from the response's own date on.
    """
    part = lambda c: F.when(F.col("kind").isin([k for k, parts in TARGET_PARTS.items() if c in parts]), F.col(c)).alias(c)
    dated = (outcomes.where((F.col("outcome") == "ok") & F.col("kind").isin(list(TARGET_PARTS)))
             .select("fetch_id", "fetched_at", "kind", part("city"), part("venue_id"),
                     resolve_day_name("date_token", F.to_date("fetched_at")).alias("page_date"))
             .where("page_date is not null"))
    return (dated.groupBy("kind", "city", "venue_id", "page_date").agg(F.max_by("fetch_id", F.struct("fetched_at", "fetch_id")).alias("fetch_id"))
            .select("fetch_id", "page_date"))


def rebuild_screenings(fetches: DataFrame, outcomes: DataFrame, newest: DataFrame, rules: DataFrame, aliases: DataFrame) -> DataFrame:
    """Screenings of all sources from the newest responses, the first row by source for each key.

    Only the chosen pages are parsed. Listing pages come first, then event rules and chain pages, then
    the API; within a source the order is that of rules or responses and of the places in them.
    """
    chosen = fetches.join(bounded_broadcast(newest.select("fetch_id")), "fetch_id", "left_semi")

    def placed(rows: DataFrame, rank: int, pages: int, order: Sequence[str]) -> DataFrame:
        key = [(T.blank_to_null(c) if c != "date" else F.col(c)).alias(c) for c in M.KEY]
        place = F.struct(F.lit(pages).alias("pages"), *[F.col(c).cast("bigint").alias(f"p{i}") for i, c in enumerate(order)])
        return rows.select(*key, "format", "language", "event_type", F.lit(rank).alias("source_rank"), place.alias("place"))

    dated = lambda rows: rows.drop("date").join(newest.withColumnRenamed("page_date", "date"), "fetch_id")
    pages = L.listing_pages(chosen, outcomes)
    listing = dated(L.prune_empty_listings(pages).join(outcomes.select("fetch_id", "city"), "fetch_id")).withColumn("event_type", F.lit("regular"))
    chain = dated(C.fallback_extraction(C.repertoire_pages(chosen, outcomes)).withColumn("none", F.lit(0)))
    venues = A.resolve_city(SA.api_venues(fetches, outcomes), aliases)
    api = A.api_screenings(dated(SA.api_events(chosen, outcomes)), venues, SA.api_films(fetches, outcomes))
    every = (placed(listing, 1, 1, ["fetch_id", "block_pos", "venue_pos", "badge_pos"])
             .unionByName(placed(C.expand_event_rules(rules), 2, 0, ["rule_ord", "date_pos", "cinema_pos", "time_pos"]))
             .unionByName(placed(chain, 2, 1, ["fetch_id", "pos_a", "pos_b", "none"]))
             .unionByName(placed(api.withColumn("none", F.lit(0)), 3, 1, ["fetch_id", "pos", "venue_pos", "none"])))
    return M.dedupe_keep_first(every, M.KEY, ["source_rank", "place"]).select(*REBUILT_COLUMNS)


def backfill_days(snapshots: DataFrame, rows: DataFrame, dates: Sequence | None = None, chain_file: str | None = None,
                  api_file: str | None = None) -> DataFrame:
    """Each chosen date merged on its own, keyed by ``archive_date``; all dates in one plan.

    A date takes every row of its first available listing file, and the rows with that date in each
    feed's newest file that has any, or in ``chain_file`` and ``api_file`` if named. ``dates`` defaults to
    all dates that any of these files can serve. The first row per key stays, by source and line.
    """
    conformed = M.conformed_rows(snapshots, rows)
    wanted = lambda c: F.lit(True) if dates is None else F.col(c).isin([F.lit(d).cast("date") for d in dates])
    files = first_available_snapshot(snapshots).where(wanted("file_date")).select("file_path", F.col("file_date").alias("archive_date"))
    listing = conformed.join(bounded_broadcast(files), "file_path")

    feeds = conformed.where(F.col("source").isin("chain", "api") & F.col("date").isNotNull() & wanted("date"))
    for source, path in (("chain", chain_file), ("api", api_file)):
        if path is not None:
            feeds = feeds.where((F.col("source") != source) | (F.col("file_path") == path))
    age = snapshots.select("file_path", "modified_at")
    newest = (feeds.select("source", "date", "file_path").distinct().join(age, "file_path")
              .groupBy("source", "date").agg(F.max_by("file_path", F.struct("modified_at", "file_path")).alias("file_path")))
    feed_rows = feeds.join(newest, ["source", "date", "file_path"], "left_semi").withColumn("archive_date", F.col("date"))
    return M.dedupe_keep_first(listing.unionByName(feed_rows), ["archive_date", *M.KEY], ["source_rank", "line_no"])


def merged_day_files(snapshots: DataFrame) -> DataFrame:
    """``file_path`` of each day's merged file: the working copy before the archived one, then the greatest path.

    A blank file is chosen like any other and gives no rows.
    """
    merged = snapshots.where(F.col("location").isin("work_merged", "archive_merged") & F.col("file_date").isNotNull())
    return (merged.groupBy("file_date").agg(F.max_by("file_path", F.struct(F.col("location") == "work_merged", "file_path")).alias("file_path"))
            .select("file_path"))
