"""Following the programme through time and through the steps of its processing."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import resolve_day_name
from screenline.operators.catalog import request_url
from screenline.operators.lookups import bounded_broadcast

# What a request of each kind can't do without.
NEEDED = {"listing": ["city"], "repertoire": ["city", "venue_id"], "events": ["venue_id"]}

# The steps a screening passes, in order.
STEPS = ["requests", "pages", "extracted", "landed", "merged", "published"]


def with_request_date(outcomes: DataFrame) -> DataFrame:
    """Requests with the ``date`` they ask for; a weekday name is the next such day from the request on."""
    return outcomes.withColumn("date", resolve_day_name("date_token", F.to_date("fetched_at")))


def programme_history(conformed: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each screening's versions over all landed files, from its announcement to its removal.

    A reading is what a source's files of one moment say about a cinema's day; files without rows for
    it say nothing. A version lasts over successive readings that show the screening with the same
    format and language, and ends with the next reading that doesn't. Readings are numbered in their own
    small table, so the windows see one row per screening and reading.
    """
    place, shown = ["source", "city", "cinema_name", "date"], ["movie_title", "time"]
    rows = (conformed.where(F.col("source").isin("listing", "chain", "api") & F.col("date").isNotNull() & F.col("cinema_name").isNotNull())
            .withColumn("city", T.city_slug("city")).where("city <> ''")
            .join(snapshots.select("file_path", "modified_at"), "file_path"))
    looks = (rows.groupBy(*place, "modified_at", *shown)
             .agg(F.min_by(F.struct("format", "language"), F.struct("file_path", "line_no")).alias("look")))
    in_order = Window.partitionBy(*place).orderBy("modified_at")
    readings = (rows.select(*place, "modified_at").distinct()
                .select("*", F.row_number().over(in_order).alias("reading"), F.lead("modified_at").over(in_order).alias("until")))
    one = Window.partitionBy(*place, *shown).orderBy("reading")
    same_look = lambda field: F.lag(f"look.{field}").over(one).eqNullSafe(F.col(f"look.{field}"))
    goes_on = (F.lag("reading").over(one) == F.col("reading") - 1) & same_look("format") & same_look("language")
    versions = (looks.join(readings, [*place, "modified_at"]).withColumn("starts", ~F.coalesce(goes_on, F.lit(False)))
                .withColumn("version", F.count_if("starts").over(one)))
    return (versions.groupBy(*place, *shown, "version", "look")
            .agg(F.min("modified_at").alias("valid_from"), F.max_by("until", "reading").alias("valid_to"), F.count(F.lit(1)).alias("readings"))
            .select(*place, *shown, "look.format", "look.language", "valid_from", "valid_to", "readings"))


def refetch_plan(outcomes: DataFrame, fruitful: DataFrame, catalog: DataFrame, earliest=None) -> DataFrame:
    """Pages that no run has got a screening from yet, each to be requested once more.

    ``fruitful`` holds the ``fetch_id`` of every response that gave a screening. A target that has one
    is done, whatever later requests brought. Disabled sources, requests without a date and those that
    lack a part of their address are left out, like dates before ``earliest``.
    """
    target = ["source", "kind", "city", "venue_id", "date"]
    complete = reduce(Column.__or__, [(F.col("kind") == kind) & reduce(Column.__and__, [F.col(c).isNotNull() for c in parts]) for kind, parts in NEEDED.items()])
    asked = with_request_date(outcomes).where(complete & F.col("date").isNotNull())
    if earliest is not None:
        asked = asked.where(F.col("date") >= F.lit(earliest).cast("date"))
    done = fruitful.select("fetch_id", F.lit(True).alias("_done")).distinct()
    open_ = (asked.join(done, "fetch_id", "left").groupBy(*target)
             .agg(F.count(F.lit(1)).alias("requests"), F.max("fetched_at").alias("last_tried"),
                  F.max_by("outcome", F.struct("fetched_at", "fetch_id")).alias("outcome"), F.bool_or(F.coalesce("_done", F.lit(False))).alias("done"))
             .where("not done"))
    sources = catalog.where("enabled").select(F.col("name").alias("source"), "base_url")
    url = reduce(lambda rest, kind: F.when(F.col("kind") == kind, request_url(kind)).otherwise(rest), NEEDED, F.lit(None))
    return open_.join(bounded_broadcast(sources), "source").select(
        *target, "requests", "last_tried", F.when(F.col("outcome") == "ok", "empty").otherwise(F.col("outcome")).alias("reason"), url.alias("url"))


def city_day_trace(outcomes: DataFrame, extracted: DataFrame, conformed: DataFrame, published: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each city's day still has after every step from the request to the published table.

    ``extracted`` holds the screenings read from pages and payloads. Screenings are counted once per
    title, cinema and time. Cities of the enabled listing source appear with every requested day, also
    those that have nothing; ``reached`` names the last step with something.
    """
    requests = with_request_date(outcomes.where("source = 'listing'"))
    seen = lambda rows, step, *what: rows.select(T.city_slug("city").alias("city"), "date", (F.lit(step) if isinstance(step, str) else step).alias("step"),
                                                 *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(f"w{i}") for i, c in enumerate(what)])
    title = ["movie_title", "cinema_name", "time"]
    every = reduce(DataFrame.unionByName, [
        seen(requests, "requests", "run_id", "request_ord", "source"),
        seen(requests.where("outcome = 'ok'"), "pages", "run_id", "request_ord", "source"),
        seen(extracted, "extracted", *title),
        seen(conformed, F.when(F.col("source") == "merged", "merged").otherwise("landed"), *title),
        seen(published, "published", "movie", "cinema", "time")]).where("city <> '' and date is not null").distinct()
    counts = every.groupBy("city", "date").agg(*[F.count_if(F.col("step") == s).alias(s) for s in STEPS])

    days = requests.agg(F.sequence(F.min("date"), F.max("date"))).scalar()
    grid = (catalog.where("enabled and name = 'listing'").select(F.explode("cities").alias("city")).select(T.city_slug("city").alias("city"))
            .where("city <> ''").distinct().withColumn("days", days).select("city", F.explode("days").alias("date")))
    full = grid.join(counts, ["city", "date"], "full").fillna(0, STEPS)
    last = reduce(lambda rest, s: F.when(F.col(s) > 0, s).otherwise(rest), STEPS, F.lit(None).cast("string"))
    return full.select("city", "date", *STEPS, last.alias("reached"))
