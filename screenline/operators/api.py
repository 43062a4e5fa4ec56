"""API screenings: film catalogue, venue cities, event joins and the eleven-column rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import wall_clock_time


PIECE = 200      # characters by which a venue name is cut to look for aliases


def dimension_last_wins(films: DataFrame) -> DataFrame:
    """One film per (run, id): the last occurrence wins, later payloads over earlier ones."""
    return (films.where(F.col("film_id").isNotNull())
            .groupBy("run_id", "film_id")
            .agg(F.max_by("name", F.struct("request_ord", "pos")).alias("name")))


def resolve_city(venues: DataFrame, aliases: DataFrame) -> DataFrame:
    """City of each venue row by the first stage that returns.

    1. the lowest-ordered alias contained in the venue name, ignoring case;
    2. a string address: the last word of its last comma-separated part, through an alias
       equal to it ignoring case, else lower-cased (a blank last part goes to stage 4);
    3. an object address: its city through an exact alias match, else lower-cased -- this
       returns even when the city is missing;
    4. the lowest-ordered alias contained in the group id, else ``unknown``.

    Each distinct name is cut into short overlapping pieces, and those into the substrings that are
    as long as some alias; an equality join finds the aliases among them. The work grows with the
    length of a name, and its pieces carry a digest instead of the name.
    """
    first = lambda key: aliases.groupBy(key.alias("_key")).agg(F.min_by("city", "alias_ord").alias("_hit"))
    name_text, group = F.lower(F.coalesce("display_name", "name")), F.lower("group_id")
    last_part = T.strip_ws(F.element_at(F.split("address_text", ","), -1))
    word = F.lower(F.element_at(F.split(last_part, r"(?U)\s+"), -1))

    digest = lambda text: F.sha2(text, 256)
    texts = venues.select(F.explode(F.array(name_text, group)).alias("_text")).where("length(_text) > 0").distinct()
    sized = texts.withColumn("_sizes", aliases.agg(F.collect_set(F.length(F.lower("alias")))).scalar())
    pieces = sized.select(digest("_text").alias("_key"), "_sizes", F.explode(F.expr(
        f"transform(sequence(1, length(_text), {PIECE}), at -> substring(_text, at, {PIECE} + array_max(_sizes)))")).alias("_piece"))
    inside = (pieces.select("_key", F.explode(F.array_distinct(F.expr(
        "flatten(transform(_sizes, n -> transform(sequence(1, greatest(1, length(_piece) - n + 1)), i -> substring(_piece, i, n))))"))).alias("_part"))
        .join(aliases.select(F.lower("alias").alias("_part"), "alias_ord", "city"), "_part")
        .groupBy("_key").agg(F.min_by("city", "alias_ord").alias("_hit")))
    v = venues
    for name, value, table in (("_s1", digest(name_text), inside), ("_s2", word, first(F.lower("alias"))),
                               ("_s3", F.col("address_city"), first(F.col("alias"))), ("_s4", digest(group), inside)):
        v = (v.withColumn("_text", value).join(table.select(F.col("_key").alias("_text"), F.col("_hit").alias(name)), "_text", "left")
             .drop("_text"))
    s1, s3 = F.col("_s1"), F.coalesce("_s3", F.lower("address_city"))
    s2 = F.when((F.col("address_kind") == "string") & (F.coalesce(last_part, F.lit("")) != ""), F.coalesce("_s2", word))
    s4 = F.coalesce("_s4", F.lit("unknown"))

    stage = (F.when(s1.isNotNull(), F.lit(1))
             .when(s2.isNotNull(), F.lit(2))
             .when(F.col("address_kind") == "object", F.lit(3))
             .otherwise(F.lit(4)))
    city = (F.when(stage == 1, s1).when(stage == 2, s2).when(stage == 3, s3).otherwise(s4))
    return v.withColumn("stage", stage).withColumn("city", city).drop("_s1", "_s2", "_s3", "_s4")


def city_fallback_venues(resolved: DataFrame) -> DataFrame:
    """Venues resolved by a fallback stage (2 to 4), with the number of runs each was seen in."""
    return (resolved.where(F.col("stage") > 1)
            .groupBy("venue_id", F.coalesce("display_name", "name").alias("venue_name"),
                     F.col("stage").cast("int").alias("stage"), "city")
            .agg(F.count_distinct("run_id").cast("bigint").alias("runs")))


def join_events_venues(events: DataFrame, venues_with_city: DataFrame) -> DataFrame:
    """Events joined to their run's venue rows; a venue listed twice doubles its events."""
    v = venues_with_city.select("run_id", "venue_id", F.col("pos").alias("venue_pos"),
                                F.coalesce("display_name", "name", F.lit("Unknown")).alias("cinema_name"), "city")
    return events.join(v, ["run_id", "venue_id"])


def join_events_films(events: DataFrame, films: DataFrame) -> DataFrame:
    """Events with their film title; an unknown id or null name gives ``Unknown``."""
    dims = films.select("run_id", "film_id", F.col("name").alias("film_name"))
    return (events.join(dims, ["run_id", "film_id"], "left")
            .withColumn("movie_title", F.coalesce("film_name", F.lit("Unknown"))).drop("film_name"))


def api_screenings(events: DataFrame, venues_with_city: DataFrame, films_raw: DataFrame) -> DataFrame:
    """The eleven-column API rows, for runs whose venue and film lists both have rows.

    Events without a time are dropped; availability defaults to 1.0 and the booking link to
    an empty string; ``scraped_at`` is the events payload's fetch time.
    """
    runs = (venues_with_city.select("run_id").distinct()
            .join(films_raw.select("run_id").distinct(), "run_id"))
    timed = events.where(F.coalesce(F.col("event_date_time"), F.lit("")) != "").join(runs, "run_id", "left_semi")
    joined = join_events_films(join_events_venues(timed, venues_with_city), dimension_last_wins(films_raw))
    return joined.select(
        "fetch_id", "pos", F.col("venue_pos").cast("int"), "date", "city", "movie_title", "cinema_name",
        wall_clock_time("event_date_time").alias("time"), T.attribute_format("attributes").alias("format"),
        T.attribute_language("attributes", "movie_title").alias("language"),
        F.lit("regular").alias("event_type"), F.coalesce("availability", F.lit(1.0)).alias("availability"),
        F.coalesce("booking_link", F.lit("")).alias("booking_url"), F.col("fetched_at").alias("scraped_at"),
        "run_id")


ROW_ORDER = ["fetch_id", "pos", "venue_pos"]

SCREENING_COLUMNS = ["fetch_id", "pos", "venue_pos", "date", "city", "movie_title", "cinema_name", "time",
                     "format", "language", "event_type", "availability", "booking_url", "scraped_at"]
