"""Health queries over landed fetches: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators import api as A
from screenline.operators import chain as C
from screenline.operators import health as H
from screenline.operators import listing as L
from screenline.session import shared_dir
from screenline.sinks import writers as W
from screenline.sources import api as SA
from screenline.sources import fetches as Fe
from screenline.tables import Tables


class _Health:
    """The shared inputs of the health queries for one folder of tables."""

    def __init__(self, spark: SparkSession, root: str, reuse_pages: bool = False):
        self.t = Tables(spark, root)
        self.fetches = self.t.fetches
        self.outcomes = Fe.fetch_outcomes(self.fetches)
        self.pages = L.listing_pages(self.fetches, self.outcomes)
        if reuse_pages:
            # Several branches read the parsed pages: parse once and cut the lineage there.
            self.pages = self.pages.checkpoint()

    def counts(self) -> DataFrame:
        return L.schedule_counts(self.pages)

    def requests(self) -> DataFrame:
        return H.listing_requests(self.outcomes, self.counts())

    def manifest(self) -> DataFrame:
        return H.health_manifest(H.canary_gate(self.requests()), Fe.run_dates(self.fetches))

    def alerts(self) -> DataFrame:
        listing = self.fetches.where(F.col("source") == "listing")
        return H.low_volume_alerts(listing, self.t.city_dim, L.flatten_schedules(self.pages))


def canary_gate(spark: SparkSession, root: str) -> DataFrame:
    """Listing requests kept by the canary gate, with the run's gate flag."""
    return H.canary_gate(_Health(spark, root).requests()).select("run_id", "request_ord", "city", "gated")


def health_manifest(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Daily listing health per date and source, also written as JSON by source and date.

    ``path`` defaults to a fresh folder under the shared checkpoint folder; a run replaces the
    manifests of its dates, failed runs included.
    """
    manifest = _Health(spark, root).manifest().select(*H.MANIFEST_COLUMNS).checkpoint()
    W.write_manifest(manifest, path or shared_dir(spark, "manifest"))
    return manifest


def extend_registry(landed: DataFrame, manifest: DataFrame, outcomes: DataFrame, registry: str | None = None, detected_at=None) -> DataFrame:
    """Append new incomplete days to the registry at ``registry`` and return them.

    The registry is read before it is extended, so the next run knows these days. A new one starts
    as the ``landed`` table; without a path it lies in a fresh folder under the shared checkpoint folder.
    """
    path = registry or shared_dir(landed.sparkSession, "registry")
    known = W.read_or_start(landed, path)
    found = H.register_incomplete_days(manifest, known, outcomes, detected_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)).checkpoint()
    W.append_table(found.select(*known.columns), path)
    return found


def register_incomplete_days(spark: SparkSession, root: str, registry: str | None = None, detected_at=None) -> DataFrame:
    """New incomplete-day entries, appended to the registry that the next run reads."""
    h = _Health(spark, root)
    return extend_registry(h.t.incomplete_days, h.manifest(), h.outcomes, registry, detected_at).drop("detected_at")


def low_volume_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Major city-days with under 50 listing screenings."""
    return _Health(spark, root).alerts()


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily listing totals with that day's low-volume warnings."""
    h = _Health(spark, root, reuse_pages=True)
    return H.daily_summary(h.manifest(), h.alerts())


def run_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per source and run: requests, errors, rows produced and movie blocks."""
    h = _Health(spark, root, reuse_pages=True)
    listing_rows = L.flatten_schedules(h.pages).select(F.lit("listing").alias("source"), "run_id")
    rep = C.repertoire_pages(h.fetches, h.outcomes)
    chain_rows = C.fallback_extraction(rep).select(F.lit("chain").alias("source"), "run_id")
    kids = C.extract_kids_events(C.kids_pages(h.fetches, h.outcomes), h.t.chain_venues)
    kids_rows = kids.select(F.lit("chain").alias("source"), "run_id")
    venues = A.resolve_city(SA.api_venues(h.fetches, h.outcomes), h.t.city_aliases)
    api_rows = A.api_screenings(SA.api_events(h.fetches, h.outcomes), venues,
                                SA.api_films(h.fetches, h.outcomes)).select(F.lit("api").alias("source"), "run_id")
    produced = listing_rows.unionByName(chain_rows).unionByName(kids_rows).unionByName(api_rows)
    return H.run_stats(h.outcomes, produced, h.counts())
