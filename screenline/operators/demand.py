"""How screenings sell and which films lead: readings over time, slots and weekly charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.operators.merge import KEY
from screenline.operators.numbering import number_within_groups

SLOT = ["city", "weekday", "hour"]


def seat_sales_history(typed: DataFrame) -> DataFrame:
    """One row per screening whose free seats were read at least once, with how they fell.

    ``typed`` holds snapshot rows of API files. Rows read at the same moment are one reading with the
    lowest availability, which is settled before the readings are put in order; so repeated rows and
    files change nothing, and a window holds one row per reading.
    """
    finite = ~F.isnan("availability") & (F.abs("availability") < float("inf"))
    readings = (typed.where((F.col("source") == "api") & F.col("scraped_at").isNotNull() & finite)
                .groupBy(*KEY, "scraped_at").agg(F.min("availability").alias("free")))
    before = F.lag("free").over(Window.partitionBy(*KEY).orderBy("scraped_at"))
    return (readings.withColumn("drop", before - F.col("free")).groupBy(*KEY)
            .agg(F.count(F.lit(1)).alias("readings"), F.min("scraped_at").alias("first_seen"), F.max("scraped_at").alias("last_seen"),
                 F.min_by("free", "scraped_at").alias("first_availability"), F.max_by("free", "scraped_at").alias("last_availability"),
                 F.greatest(F.lit(0.0), F.max("drop")).alias("largest_drop"),
                 F.min(F.when(F.col("free") <= 0, F.col("scraped_at"))).alias("sold_out_at")))


def seat_demand_by_slot(history: DataFrame) -> DataFrame:
    """The share of seats sold by city, weekday and hour, with all subtotals; null means all.

    The exact median comes from each row's number in its group, so the grand total is sorted by many
    tasks. Hours beyond midnight (24:15) stay on their date.
    """
    slug, time = T.city_slug("city"), T.extract_times("time")
    whole = (F.size(time) == 1) & (time[0] == T.padded_time("time"))
    sold = (history.where(F.col("date").isNotNull() & (slug != "") & F.col("last_availability").between(0, 1) & whole)
            .select(slug.alias("city"), (F.weekday("date") + 1).alias("weekday"), F.substring(time[0], 1, 2).cast("int").alias("hour"),
                    (1 - F.col("last_availability")).alias("sold"), (F.col("last_availability") == 0).alias("gone")))
    kinds = F.expr("transform(sequence(0, 7), k -> struct(if(k & 1 > 0, city, null) as city, if(k & 2 > 0, weekday, null) as weekday, "
                   "if(k & 4 > 0, hour, null) as hour))")
    each = number_within_groups(sold.select(F.explode(kinds).alias("slot"), "sold", "gone").select("slot.*", "sold", "gone"), SLOT, [F.col("sold")])
    sizes = (each.groupBy(*SLOT).agg(F.count(F.lit(1)).alias("screenings"), F.avg("sold").alias("average_sold"),
                                     F.count_if("gone").alias("sold_out")))
    of = sizes.select(*[F.col(c).alias(f"_{c}") for c in SLOT], "screenings")
    middle = (each.join(of, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SLOT])
              .where("ord in ((screenings + 1) div 2, (screenings + 2) div 2)")
              .groupBy(*[F.col(c).alias(f"_{c}") for c in SLOT]).agg(F.avg("sold").alias("median_sold")))
    return (sizes.join(middle, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SLOT])
            .select(*SLOT, "screenings", "average_sold", "median_sold", "sold_out"))


def film_weekly_chart(merged: DataFrame) -> DataFrame:
    """Every film's place among all films of its week by screenings, with its place the week before.

    ``merged`` is the normalised merge. Equal films share a rank: it is counted from the few distinct
    numbers of screenings in a week, so no task sorts a week's films.
    """
    titled = merged.where(F.col("date").isNotNull() & (F.col("canonical_title") != ""))
    films = (titled.groupBy(F.date_trunc("week", "date").cast("date").alias("week_start"), F.col("canonical_title").alias("film"))
             .agg(F.count(F.lit(1)).alias("screenings"), F.count_distinct(F.struct("slug")).alias("cities"),
                  F.count_distinct(F.struct("slug", "cinema_name")).alias("venues")))
    better = Window.partitionBy("week_start").orderBy(F.desc("screenings")).rowsBetween(Window.unboundedPreceding, -1)
    ranks = (films.groupBy("week_start", "screenings").agg(F.count(F.lit(1)).alias("films"))
             .select("week_start", "screenings", (F.coalesce(F.sum("films").over(better), F.lit(0)) + 1).alias("rank")))
    ranked = films.join(ranks, ["week_start", "screenings"])
    shown = Window.partitionBy("film").orderBy("week_start")
    last_week = F.lag("week_start").over(shown) == F.date_sub("week_start", 7)
    return ranked.select("week_start", "film", "screenings", "cities", "venues", "rank",
                         F.when(last_week, F.lag("rank").over(shown)).alias("previous_rank"),
                         F.row_number().over(shown).cast("bigint").alias("weeks_shown"))
