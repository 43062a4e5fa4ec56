"""Source catalogue, request plans and typed screening records."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions.dates import date_sequence

REQUEST_DAYS = 7


def select_sources(catalog: DataFrame) -> DataFrame:
    """One row per (enabled source, distinct city in its list)."""
    return (catalog.where(F.col("enabled"))
            .select(F.col("name").alias("source"), F.explode(F.array_distinct("cities")).alias("city")))


def request_plan(catalog: DataFrame, start, n: int = REQUEST_DAYS) -> DataFrame:
    """The listing URLs a run needs: each enabled source's cities x ``n`` dates from ``start``.

    ``request_ord`` numbers a source's requests from 1 by city position, then date, computed
    from the positions alone (no window, no shuffle).
    """
    cities = (catalog.where(F.col("enabled"))
              .select(F.col("name").alias("source"), "base_url",
                      F.posexplode(F.array_distinct("cities")).alias("city_pos", "city")))
    dated = cities.select("*", F.posexplode(date_sequence(F.lit(start).cast("date"), n)).alias("offset", "date"))
    return dated.select(
        "source", "city", "date",
        F.concat("base_url", F.lit("/"), "city", F.lit("/"), F.date_format("date", "yyyy-MM-dd")).alias("url"),
        (F.col("city_pos") * n + F.col("offset") + 1).cast("bigint").alias("request_ord"))


def request_url(kind: str, city="city", venue="venue_id", date="date") -> F.Column:
    """Address of a dated request: a city's listing page, a venue's programme or its API showtimes."""
    day = F.date_format(date, "yyyy-MM-dd")
    path = {"listing": [city, day], "repertoire": [city, venue, F.lit("repertuar")],
            "events": [F.lit("film-events/in-cinema"), venue, F.lit("at-date"), day]}
    return F.concat_ws("/", "base_url", *path[kind])


def newest_venue_ids(venues: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Distinct venue ids of the newest run whose API payload lists venues (ties: greatest run id)."""
    payloads = outcomes.where("kind = 'venues'").select("run_id", "request_ord", "fetched_at")
    newest = (venues.join(payloads, ["run_id", "request_ord"])
              .agg(F.max(F.struct("fetched_at", "run_id")).alias("run")).select("run.run_id"))
    return venues.join(newest, "run_id", "left_semi").select("venue_id").where("venue_id is not null").distinct()


def feed_request_plan(catalog: DataFrame, chain_venues: DataFrame, venue_ids: DataFrame, start, n: int = REQUEST_DAYS) -> DataFrame:
    """All requests of the next chain and API runs for ``n`` days from ``start`` (a date or a date column).

    Each enabled feed asks for its venue pages or showtimes by venue and day, and once for what holds for
    all venues. Disabled or missing feeds give no rows; a request that is listed twice is made once.
    """
    first = start if isinstance(start, F.Column) else F.lit(start).cast("date")
    bases = (catalog.where("enabled").select(F.col("name").alias("source"), "base_url", first.alias("start"))
             .withColumn("day", F.explode(date_sequence("start", n))))
    chain, api = bases.where("source = 'chain'"), bases.where("source = 'api'")
    none = F.lit(None).cast("string")

    def requests(rows: DataFrame, kind: str, date: str, url: F.Column, city=none, venue=none) -> DataFrame:
        return rows.select("source", F.lit(kind).alias("kind"), city.alias("city"), venue.alias("venue_id"), F.col(date).alias("date"), url.alias("url"))

    def for_each(rows: DataFrame, venues: DataFrame) -> DataFrame:
        """Every venue with the feed's address and days, which travel with it as one small array."""
        days = rows.groupBy("source", "base_url").agg(F.collect_list("day").alias("days"))
        return venues.withColumn("feed", days.select(F.struct("source", "base_url", "days")).scalar()).select("*", "feed.*").withColumn("day", F.explode("days"))

    once, until = api.where("day = start"), F.date_format(F.date_add("start", n), "yyyy-MM-dd")
    city, slug, venue = F.col("city"), F.col("slug"), F.col("venue_id")
    at = lambda path, *rest: F.concat_ws("/", "base_url", F.lit(path), *rest)
    plans = [
        requests(for_each(chain, chain_venues.select("city", "slug")), "repertoire", "day", request_url("repertoire", city, slug), city, slug),
        requests(chain, "kids", "day", at("helios-dla-dzieci")),
        requests(once, "venues", "start", at("cinemas/with-event/until", until)),
        requests(once, "films", "start", at("films/until", until)),
        requests(for_each(api, venue_ids), "events", "day", request_url("events", date="day"), venue=venue)]
    return reduce(DataFrame.unionByName, plans).dropDuplicates(["kind", "url", "date"])


ERROR_CHECKS = [("missing_title", "movie_title"), ("missing_cinema", "cinema_name"), ("missing_city", "city")]


def typed_screenings(typed: DataFrame) -> DataFrame:
    """Typed records: a nested venue, a start timestamp and defaults; failed checks listed.

    ``starts_at`` is the date plus an ``H:MM``/``HH:MM`` time with hour 0-23 and minute 0-59,
    built without any time-zone conversion. ``valid`` is true when ``errors`` is empty.
    """
    t = F.col("time")
    shaped = F.coalesce(t.rlike(r"^\d{1,2}:\d{2}$"), F.lit(False))
    hour = F.regexp_extract(t, r"^(\d{1,2}):", 1).cast("int")
    minute = F.regexp_extract(t, r":(\d{2})$", 1).cast("int")
    ok_time = shaped & (hour <= 23) & (minute <= 59)
    starts = F.when(ok_time & F.col("date").isNotNull(),
                    F.col("date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour, minute, F.lit(0)))
    checks = [F.when(F.col(c).isNull(), F.lit(name)) for name, c in ERROR_CHECKS]
    checks.append(F.when(starts.isNull(), F.lit("bad_start")))
    errors = F.filter(F.array(*checks), lambda e: e.isNotNull())
    return typed.select(
        "row_id", "movie_title", F.struct("cinema_name", "city").alias("venue"), starts.alias("starts_at"),
        F.coalesce("format", F.lit("2D")).alias("format"), F.coalesce("language", F.lit("pl")).alias("language"),
        errors.alias("errors"), (F.size(errors) == 0).alias("valid"))


def rejected_screenings(typed_records: DataFrame) -> DataFrame:
    """Typed records that failed a check, with their errors."""
    return typed_records.where(~F.col("valid"))
