"""Venue queries across all feeds: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from screenline.operators import api as A
from screenline.operators import merge as M
from screenline.operators import venues as V
from screenline.session import shared_dir
from screenline.sources import api as SA
from screenline.sources.fetches import fetch_outcomes
from screenline.tables import Tables


def _records(t: Tables) -> DataFrame:
    """What the API, the chain's venue list and the landed files call their venues, computed once."""
    api = A.resolve_city(SA.api_venues(t.fetches, fetch_outcomes(t.fetches)), t.city_aliases)
    return V.venue_records(api, t.chain_venues, t.snapshot_rows).checkpoint()


def _screenings(t: Tables, sources: list[str] | None = None) -> DataFrame:
    files = t.snapshots if sources is None else t.snapshots.where(F.col("source").isin(sources))
    return V.by_venue(M.conformed_rows(files, t.snapshot_rows), V.linked_keys(_records(t)))


def venue_dimension(spark: SparkSession, root: str, lookup_path: str | None = None) -> DataFrame:
    """One row per physical venue with its API ids, chain slugs and landed names.

    The venue of each landed city and cinema name is written to ``lookup_path`` (default: a fresh
    folder under the shared checkpoint folder), so that screenings can be keyed by venue.
    """
    t = Tables(spark, root)
    records = _records(t)
    linked = V.linked_keys(records)
    V.venue_lookup(t.snapshot_rows, linked).write.mode("overwrite").parquet(lookup_path or shared_dir(spark, "venue-lookup"))
    return V.venue_dimension(records, linked)


def feed_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per venue and date, screenings on the listing site only, in the cinemas' feeds only, or in both."""
    return V.feed_coverage(_screenings(Tables(spark, root), ["listing", "chain", "api"]))


def film_runs(spark: SparkSession, root: str, gap: int = 7) -> DataFrame:
    """How long each film stays at each venue; dates up to ``gap`` days apart belong to one run."""
    return V.film_runs(_screenings(Tables(spark, root)), gap)
