"""API payloads (venues, films, events) as rows, read with Spark's variant JSON functions.

Bodies are parsed where they lie (``try_parse_json``) and only the chosen ok attempts are kept
by a join on ``fetch_id`` with the outcome table. A missing envelope, a missing list or a
value that is not a list gives no rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions.dates import loose_date
from screenline.sources.fetches import bodies, ok_requests


def _payload_elements(fetches: DataFrame, outcomes: DataFrame, kind: str, path: str) -> DataFrame:
    docs = bodies(fetches, "api", kind).select(
        "fetch_id", F.try_variant_get(F.try_parse_json("body"), path, "array<variant>").alias("items"))
    ok = ok_requests(outcomes, "api", kind).select("fetch_id", "run_id", "request_ord", "venue_id",
                                                   "date_token", "fetched_at")
    return (docs.join(ok, "fetch_id")
            .select("fetch_id", "run_id", "request_ord", "venue_id", "date_token", "fetched_at",
                    F.posexplode("items").alias("pos", "e"))
            .withColumn("pos", F.col("pos").cast("int")))


def _str(path: str) -> F.Column:
    return F.try_variant_get("e", path, "string")


def api_venues(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per element of ``body.cinemas``; repeats kept.

    ``address`` may be a string, an object, JSON null or absent: ``address_kind`` says which,
    ``address_text`` holds a string address and ``address_city`` an object's city field.
    """
    e = _payload_elements(fetches, outcomes, "venues", "$.body.cinemas")
    addr = F.variant_get("e", "$.address", "variant")
    shape = F.schema_of_variant(addr)
    kind = (F.when(addr.isNull(), F.lit("absent"))
            .when(F.is_variant_null(addr), F.lit("null"))
            .when(shape == "STRING", F.lit("string"))
            .when(shape.startswith("OBJECT"), F.lit("object"))
            .otherwise(F.lower(shape)))
    return e.select(
        "run_id", "pos", _str("$.id").alias("venue_id"), _str("$.displayName").alias("display_name"),
        _str("$.name").alias("name"), _str("$.groupId").alias("group_id"), kind.alias("address_kind"),
        F.when(shape == "STRING", F.try_variant_get(addr, "$", "string")).alias("address_text"),
        F.when(shape.startswith("OBJECT"), F.try_variant_get(addr, "$.city", "string")).alias("address_city"),
        "request_ord")


def api_films(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per element of ``body.films``, in order, repeated ids kept."""
    e = _payload_elements(fetches, outcomes, "films", "$.body.films")
    return e.select("run_id", "pos", _str("$.id").alias("film_id"), _str("$.name").alias("name"), "request_ord")


def api_events(fetches: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per element of ``body.events``, tagged with the request's venue and date."""
    e = _payload_elements(fetches, outcomes, "events", "$.body.events")
    attrs = F.coalesce(F.try_variant_get("e", "$.attributeIds", "array<string>"), F.array().cast("array<string>"))
    return e.select(
        "fetch_id", "pos", "run_id", "venue_id", loose_date("date_token").alias("date"),
        _str("$.filmId").alias("film_id"), _str("$.eventDateTime").alias("event_date_time"),
        attrs.alias("attributes"),
        F.try_variant_get("e", "$.soldOutStatus.availabilityRatio", "double").alias("availability"),
        _str("$.bookingLink").alias("booking_link"), "fetched_at")


EVENT_COLUMNS = ["fetch_id", "pos", "run_id", "venue_id", "date", "film_id", "event_date_time", "attributes",
                 "availability", "booking_link"]
