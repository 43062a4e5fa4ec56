"""One identity per physical venue across API ids, chain slugs and landed names.

A record's key is the set of words in its city and name, so spelling, case and word order do not
matter. Records with one API id are one venue as well, whatever they are called. Only keys and ids
take part in linking; screenings get their venue by a join on their own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.util import col_of
from screenline.operators.lookups import bounded_broadcast

# Brand that the API leaves out of its venue names.
API_BRAND = "Cinema City"
WORD = r"[\p{L}\p{Nd}]+"


def _folded(text: Column) -> Column:
    return F.translate(F.lower(text), T.POLISH_LETTERS, T.ASCII_LETTERS)


def word_key(city, name) -> Column:
    """The distinct words of city and name in code-point order; null if the name has no word."""
    name = col_of(name)
    words = F.regexp_extract_all(_folded(F.concat_ws(" ", col_of(city), name)), F.lit(WORD), 0)
    return F.when(name.rlike(WORD), F.array_join(F.array_sort(F.array_distinct(words)), " "))


def venue_records(api_venues: DataFrame, chain_venues: DataFrame, landed: DataFrame) -> DataFrame:
    """``(key, api_id, chain_slug, name)``: what each source calls its venues, each distinct record once.

    ``api_venues`` have their city resolved, where ``unknown`` counts as none; ``landed`` holds the
    ``city`` and ``cinema_name`` of screenings. Records without a word in their name are left out.
    """
    none = F.lit(None).cast("string")
    api_name = F.concat(F.lit(API_BRAND + " "), F.coalesce("display_name", "name"))
    api = api_venues.select(word_key(F.nullif("city", F.lit("unknown")), api_name).alias("key"),
                            T.blank_to_null("venue_id").alias("api_id"), none.alias("chain_slug"), none.alias("name"))
    chain = chain_venues.select(word_key("city", T.venue_name_from_slug("city", "slug")).alias("key"), none.alias("api_id"),
                                F.concat_ws("/", "city", "slug").alias("chain_slug"), none.alias("name"))
    named = (landed.select("city", "cinema_name").distinct()
             .select(word_key("city", "cinema_name").alias("key"), none.alias("api_id"), none.alias("chain_slug"),
                     F.col("cinema_name").alias("name")))
    return api.unionByName(chain).unionByName(named).where("key is not null").distinct()


def smallest_linked(members: DataFrame) -> DataFrame:
    """``(node, root)``: the smallest node that each node of ``members(node, link)`` reaches over shared links.

    Every round takes the smallest root around each link and then that root's own root, so the
    distance covered doubles.
    """
    members = members.distinct().checkpoint()
    roots = members.select("node", F.col("node").alias("root")).distinct()
    while True:
        around = members.join(roots, "node").groupBy("link").agg(F.min("root").alias("root"))
        nearest = members.join(around, "link").groupBy("node").agg(F.min("root").alias("near"))
        onward = nearest.select(F.col("node").alias("near"), F.col("near").alias("next"))
        moved = (roots.join(nearest.join(onward, "near", "left").select("node", F.least("near", "next").alias("near")), "node")
                 .select("node", F.col("near").alias("root"), (F.col("near") < F.col("root")).alias("moved")).checkpoint())
        roots = moved.select("node", "root")
        if moved.where("moved").isEmpty():
            return roots


def linked_keys(records: DataFrame) -> DataFrame:
    """``(key, venue_key)`` for the keys that an API id links with a smaller one."""
    by_id = records.where("api_id is not null").select(F.col("key").alias("node"), F.col("api_id").alias("link"))
    return smallest_linked(by_id).where("node <> root").select(F.col("node").alias("key"), F.col("root").alias("venue_key"))


def _named(rows: DataFrame, linked: DataFrame) -> DataFrame:
    """``rows(key, ...)`` with ``venue_key`` instead of ``key``."""
    return (rows.join(bounded_broadcast(linked.withColumnRenamed("venue_key", "_linked")), "key", "left")
            .withColumn("venue_key", F.coalesce("_linked", "key")).drop("key", "_linked"))


def venue_dimension(records: DataFrame, linked: DataFrame) -> DataFrame:
    """One row per venue with its distinct API ids, chain slugs and landed names, each sorted."""
    distinct = lambda c: F.array_sort(F.collect_set(c))
    return (_named(records, linked).groupBy("venue_key")
            .agg(distinct("api_id").alias("api_ids"), distinct("chain_slug").alias("chain_slugs"), distinct("name").alias("names")))


def venue_lookup(landed: DataFrame, linked: DataFrame) -> DataFrame:
    """``(city, cinema_name, venue_key)`` for every landed pair whose name has a word."""
    pairs = landed.select("city", "cinema_name").distinct().withColumn("key", word_key("city", "cinema_name"))
    return _named(pairs.where("key is not null"), linked).select("city", "cinema_name", "venue_key")


def by_venue(conformed: DataFrame, linked: DataFrame) -> DataFrame:
    """Conformed rows with ``venue_key``, ``film`` and the padded ``time``; rows lacking one of them or a date are left out."""
    keyed = conformed.select("source", "date", "format", word_key("city", "cinema_name").alias("key"),
                             T.film_of("movie_title").alias("film"), T.padded_time("time").alias("time"))
    return _named(keyed.dropna(subset=["date", "key", "film", "time"]), linked)


def feed_coverage(screenings: DataFrame) -> DataFrame:
    """Per venue and date: screenings that only the listing site has, only the cinemas' own feeds, or both.

    ``screenings`` come from :func:`by_venue`, without merged files. A format conflict is a screening
    in both for which each side names formats but none in common. One aggregate per screening collects
    both sides, so repeated rows and files change nothing.
    """
    listed = F.col("source") == "listing"
    formats = lambda side: F.collect_set(F.when(side, F.lower("format")))
    each = (screenings.groupBy("venue_key", "date", "film", "time")
            .agg(F.bool_or(listed).alias("site"), F.bool_or(~listed).alias("feed"), formats(listed).alias("a"), formats(~listed).alias("b")))
    both = F.col("site") & F.col("feed")
    conflict = both & (F.size("a") > 0) & (F.size("b") > 0) & ~F.arrays_overlap("a", "b")
    return each.groupBy("venue_key", "date").agg(
        F.count_if(~F.col("feed")).alias("listing_only"), F.count_if(~F.col("site")).alias("feed_only"),
        F.count_if(both).alias("in_both"), F.count_if(conflict).alias("format_conflicts"))


def film_runs(screenings: DataFrame, gap: int = 7) -> DataFrame:
    """A film's runs of play at each venue: dates at most ``gap`` days apart form one run.

    Screenings are counted per day first, so the windows see one row per day of a film at a venue.
    ``opening_week`` and ``closing_week`` count the screenings of a run's first and last seven days.
    """
    place = ["venue_key", "film"]
    days = (screenings.select(*place, "date", "time").distinct().groupBy(*place, "date").agg(F.count(F.lit(1)).alias("n")))
    partition = ", ".join(place)
    runs = (days.withColumn("starts", F.expr(f"coalesce(date_diff(date, lag(date) over (partition by {partition} order by date)) > {gap}, true)"))
            .withColumn("run", F.expr(f"count_if(starts) over (partition by {partition} order by date)"))
            .withColumns({"first_date": F.expr(f"min(date) over (partition by {partition}, run)"),
                          "last_date": F.expr(f"max(date) over (partition by {partition}, run)")}))
    in_week = lambda days_off: F.sum(F.when(days_off < 7, F.col("n")))
    found = runs.groupBy(*place, "first_date", "last_date").agg(
        F.count(F.lit(1)).alias("play_dates"), F.sum("n").alias("screenings"),
        in_week(F.date_diff("date", "first_date")).alias("opening_week"), in_week(F.date_diff("last_date", "date")).alias("closing_week"))
    premieres = days.groupBy("film").agg(F.min("date").alias("premiere"))
    return found.join(premieres, "film").select(
        *place, "first_date", "last_date", "play_dates", "screenings", "opening_week", "closing_week",
        F.date_diff("first_date", "premiere").alias("days_after_premiere"))
