"""Landed fetch attempts: one outcome per request, and the ok responses later steps read.

A request is ``(source, run_id, request_ord)``. Outcomes are computed from narrow columns
only; the only body read here is an API body answered with 200, whose JSON validity decides
between ``ok`` and ``error``. Page bodies are never shuffled: extractors parse every 200 body
where it lies and keep the parsed rows of chosen attempts by a join on ``fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NARROW = ["fetch_id", "source", "run_id", "request_ord", "attempt", "kind", "url", "city", "venue_id",
          "date_token", "status", "error", "fetched_at"]


def attempts(fetches: DataFrame) -> DataFrame:
    """Every landed attempt without its body, plus ``json_ok`` for API 200 responses."""
    is_api_200 = (F.col("source") == "api") & (F.col("status") == 200)
    plain = fetches.where(~is_api_200 | is_api_200.isNull()).select(*NARROW, F.lit(None).cast("boolean").alias("json_ok"))
    api = fetches.where(is_api_200).select(*NARROW, F.try_parse_json("body").isNotNull().alias("json_ok"))
    return plain.unionByName(api)


def _outcome() -> F.Column:
    status, error, source = F.col("c.status"), F.col("c.error"), F.col("source")
    listing = (F.when(status == 200, F.lit("ok"))
               .when(status == 404, F.lit("skipped"))
               .otherwise(F.lit("error")))
    other = (F.when((status == 200) & (source == "api") & ~F.coalesce(F.col("c.json_ok"), F.lit(False)),
                    F.lit("error"))
             .when(status == 200, F.lit("ok"))
             .when(status.isNull() & error.isNotNull(), F.lit("error"))
             .otherwise(F.lit("skipped")))
    return F.when(source == "listing", listing).otherwise(other)


def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """One row per request: the chosen attempt and its outcome (ok, skipped or error).

    The chosen attempt has the greatest attempt number; among repeated landings of it, the
    lowest fetch id. ``attempts`` counts distinct attempt numbers. The chosen attempt's
    request fields (url, city, venue, date token, fetched_at) come along for later joins.
    """
    chosen = F.struct("fetch_id", "kind", "url", "city", "venue_id", "date_token", "status", "error",
                      "fetched_at", "json_ok")
    grouped = (attempts(fetches)
               .groupBy("source", "run_id", "request_ord")
               .agg(F.max_by(chosen, F.struct(F.col("attempt"), -F.col("fetch_id"))).alias("c"),
                    F.size(F.collect_set("attempt")).alias("attempts"),
                    F.min("fetched_at").alias("first_fetched_at")))
    return grouped.select(
        "source", "run_id", "request_ord", F.col("c.fetch_id").alias("fetch_id"), F.col("c.kind").alias("kind"),
        F.col("attempts").cast("int"), F.col("c.status").alias("status"), _outcome().alias("outcome"),
        F.col("c.error").alias("error"), F.col("c.url").alias("url"), F.col("c.city").alias("city"),
        F.col("c.venue_id").alias("venue_id"), F.col("c.date_token").alias("date_token"),
        F.col("c.fetched_at").alias("fetched_at"))


OUTCOME_COLUMNS = ["source", "run_id", "request_ord", "fetch_id", "kind", "attempts", "status", "outcome"]


def ok_requests(outcomes: DataFrame, source: str | None = None, kind: str | None = None) -> DataFrame:
    """Requests whose outcome is ok, optionally of one source and kind."""
    df = outcomes.where(F.col("outcome") == "ok")
    if source:
        df = df.where(F.col("source") == source)
    if kind:
        df = df.where(F.col("kind") == kind)
    return df


def bodies(fetches: DataFrame, source: str, kinds) -> DataFrame:
    """Bodies of 200 responses of a source and kinds, read in place (no shuffle)."""
    kinds = [kinds] if isinstance(kinds, str) else list(kinds)
    return (fetches.where((F.col("source") == source) & F.col("kind").isin(*kinds) & (F.col("status") == 200))
            .select("fetch_id", "kind", "body"))


def run_dates(fetches: DataFrame) -> DataFrame:
    """Each run's date: the date of its first fetched_at."""
    return (fetches.groupBy("source", "run_id")
            .agg(F.to_date(F.min("fetched_at")).alias("run_date")))


def http_error_report(fetches: DataFrame) -> DataFrame:
    """Non-200 attempts (null status included) by source, date, status and error.

    Repeated landings of one attempt count once.
    """
    bad = fetches.where((F.col("status") != 200) | F.col("status").isNull())
    once = (bad.groupBy("source", "run_id", "request_ord", "attempt")
            .agg(F.min_by(F.struct("fetched_at", "status", "error"), F.col("fetch_id")).alias("a")))
    return (once.groupBy("source", F.to_date("a.fetched_at").alias("date"),
                         F.col("a.status").alias("status"), F.col("a.error").alias("error"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("attempts")))
