"""Conforming and merging screening feeds with first-wins deduplication.

The surviving row of each screening key is chosen with ``min_by`` in a grouped aggregate
rather than ``row_number`` over a window: the aggregate combines map-side, so a hot key (one
repeated screening, or one busy venue) sends at most one row per map task through the shuffle
instead of all of its rows to one reducer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from screenline.functions import text as T
from screenline.functions.dates import is_weekend, iso_date
from screenline.operators.numbering import number_within_groups
from screenline.sources.snapshots import (first_available_snapshot, latest_snapshot, read_screenings_csv,
                                          rows_of_files, source_rank)

KEY = ["date", "city", "movie_title", "cinema_name", "time"]
REQUIRED = list(KEY)
ORDER = ["source_rank", "file_path", "line_no"]

# Event type given to rows of files whose header has no event_type column.
EVENT_TYPE_DEFAULTS = {"listing": "regular", "chain": "helios-event", "api": "cinema-city"}

CONFORMED = ["row_id", "source_rank", "source", "file_path", "line_no", "date", "date_text", "day_name",
             "city", "movie_title", "cinema_name", "time", "format", "language", "event_type",
             "availability", "booking_url", "scraped_at", "scraped_at_text"]


def _has(column: str) -> F.Column:
    return F.array_contains(F.col("columns"), column)


def rejected_files(snapshots: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Non-blank files whose header lacks a key column, with the missing column names."""
    cols = F.split(F.col("header"), ",")
    missing = F.filter(F.array(*[F.lit(c) for c in required]), lambda c: ~F.array_contains(cols, c))
    return (snapshots.where(F.col("header").isNotNull())
            .select("file_path", "source", missing.alias("missing"))
            .where(F.size("missing") > 0))


def default_event_type(source="source") -> F.Column:
    """Event type of a file whose header lacks the column: by source, null for merged files."""
    s = F.col(source) if isinstance(source, str) else source
    expr = None
    for name, value in EVENT_TYPE_DEFAULTS.items():
        expr = F.when(s == name, F.lit(value)) if expr is None else expr.when(s == name, F.lit(value))
    return expr


def conform_columns(typed: DataFrame, required: Sequence[str] = REQUIRED) -> DataFrame:
    """Rows in the merged column set; files lacking a key column contribute nothing.

    ``day`` becomes ``day_name``; absent format and language are null; event type takes its
    source default only when the file has no such column (empty cells stay null). Extra
    columns (availability, booking URL, scraped_at) are kept.
    """
    accepted = typed
    for c in required:
        accepted = accepted.where(_has(c))
    return accepted.select(
        "row_id", source_rank("source").alias("source_rank"), "source", "file_path", "line_no",
        "date", "date_text",
        F.when(_has("day_name"), F.col("day_name")).when(_has("day"), F.col("day")).alias("day_name"),
        "city", "movie_title", "cinema_name", "time",
        F.when(_has("format"), F.col("format")).alias("format"),
        F.when(_has("language"), F.col("language")).alias("language"),
        F.when(_has("event_type"), F.col("event_type"))
         .otherwise(default_event_type("source")).alias("event_type"),
        "availability", "booking_url", "scraped_at", "scraped_at_text")


def conformed_rows(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """``read_screenings_csv`` followed by ``conform_columns``."""
    return conform_columns(read_screenings_csv(snapshots, rows))


def dedupe_keep_first(df: DataFrame, key: Sequence[str] = KEY, order: Sequence[str] = ORDER,
                      count_as: str | None = None, keep: Sequence[str] | None = None) -> DataFrame:
    """One whole row per key: the first by ``order``. Null keys equal null keys.

    ``count_as`` adds the number of input rows of the key, for reports. ``keep`` names the columns
    to return, all by default; key columns travel once, as the group's key.
    """
    cols = df.columns if keep is None else list(keep)
    grouped_as = {k: f"_k{i}" for i, k in enumerate(key)}
    rest = [c for c in cols if c not in grouped_as]
    aggs = [F.min_by(F.struct(*(rest or cols)), F.struct(*order)).alias("_first")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    grouped = df.groupBy(*[F.col(k).alias(name) for k, name in grouped_as.items()]).agg(*aggs)
    out = [F.col(grouped_as.get(c, f"_first.{c}")).alias(c) for c in cols]
    if count_as:
        out.append(F.col(count_as))
    return grouped.select(*out)


def merge_sources(conformed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Union of all conformed feeds reduced to the first row per screening key."""
    return dedupe_keep_first(conformed, key)


MERGED_COLUMNS = ["row_id", "source_rank", "file_path", "line_no", "date", "day_name", "city",
                  "movie_title", "cinema_name", "time", "format", "language", "event_type"]


def merge_report(conformed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per date: conformed rows in by rank, rows kept and duplicates removed.

    The date is part of the key, so per-key counts roll up to dates after one shuffle.
    """
    per_key = (conformed.groupBy(*key)
               .agg(*[F.count_if(F.col("source_rank") == r).alias(n)
                      for r, n in [(1, "listing_in"), (2, "chain_in"), (3, "api_in")]]))
    return (per_key.groupBy("date")
            .agg(F.sum("listing_in").alias("listing_in"), F.sum("chain_in").alias("chain_in"),
                 F.sum("api_in").alias("api_in"), F.count(F.lit(1)).alias("kept"))
            .withColumn("duplicates", F.col("listing_in") + F.col("chain_in") + F.col("api_in") - F.col("kept"))
            .select("date", *[F.col(c).cast("bigint").alias(c)
                              for c in ["listing_in", "chain_in", "api_in", "kept", "duplicates"]]))


def chain_screening_counts(conformed: DataFrame) -> DataFrame:
    """Surviving screenings and conformed input rows per date and cinema chain.

    The chain depends on the venue name, which is part of the key, so both counts come from
    one per-key aggregate.
    """
    per_key = conformed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n_in"))
    return (per_key.withColumn("chain", T.classify_chain("cinema_name"))
            .groupBy("date", "chain")
            .agg(F.count(F.lit(1)).alias("screenings"), F.sum("n_in").alias("rows_in"))
            .select("date", "chain", F.col("screenings").cast("bigint"), F.col("rows_in").cast("bigint")))


def normalized_merge(conformed: DataFrame, city_dim: DataFrame | None = None) -> DataFrame:
    """Merge keyed on ASCII city slug and lower-cased canonical title.

    Spelling variants of one screening (``Łódź``/``lodz``, ``Film 3D``/``film``) collapse;
    survivor order stays rank, file path, line.
    """
    keyed = (conformed
             .withColumn("slug", T.city_slug("city"))
             .withColumn("canonical_title", F.lower(T.canonical_title("movie_title"))))
    key = ["date", "slug", "canonical_title", "cinema_name", "time"]
    return dedupe_keep_first(keyed.select("row_id", *key, *ORDER), key).select("row_id", *key)


def processing_dates(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Distinct parsed dates of the rows in the newest chain and newest API files, ascending.

    ``ord`` numbers them from 1 through a sorted numbering rather than an unpartitioned
    window, so no step gathers every row into one task.
    """

    newest = latest_snapshot(snapshots).where(~F.col("blank"))
    dates = (rows_of_files(rows, newest)
             .select(iso_date(F.when(F.col("date") != "", F.col("date"))).alias("date"))
             .where(F.col("date").isNotNull()).distinct())
    return (number_within_groups(dates.withColumn("_all", F.lit(1)), ["_all"], [F.col("date")])
            .select("date", "ord"))


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise when ``df`` is empty (one row is fetched, nothing collected)."""
    if df.isEmpty():
        raise ValueError(f"no {what}")
    return df


def filter_dates(typed: DataFrame, dates: DataFrame, sources=("chain", "api")) -> DataFrame:
    """Rows of the given sources whose parsed date is in ``dates``; null dates never match."""
    return (typed.where(F.col("source").isin(*sources))
            .join(dates.select("date").distinct(), "date", "left_semi"))


def filter_upcoming(typed: DataFrame, as_of) -> DataFrame:
    """Rows dated on or after ``as_of``; null dates are dropped."""
    return typed.where(F.col("date") >= F.lit(as_of).cast("date"))


def filter_weekend(typed: DataFrame) -> DataFrame:
    """Rows dated on a Saturday or Sunday."""
    return typed.where(is_weekend("date"))


KIDS_TITLES = ["Miss Moxy", "SpongeBob", "Zwierzogród", "Rufus", "Mała Amelia"]
DENY_WORDS = ["http", "www", ".pl", ".com", "cloudflare"]


def keyword_filter(title, allow: Sequence[str] = KIDS_TITLES, deny: Sequence[str] = DENY_WORDS) -> F.Column:
    """Lower-cased title contains an allowed word and no denied word (case-insensitive)."""
    t = F.lower(title if not isinstance(title, str) else F.col(title))
    allow_hit = F.exists(F.array(*[F.lit(w.lower()) for w in allow]), lambda w: t.contains(w))
    deny_hit = F.exists(F.array(*[F.lit(w.lower()) for w in deny]), lambda w: t.contains(w))
    return t.isNotNull() & allow_hit & ~deny_hit


def filter_title_keywords(df: DataFrame, allow=KIDS_TITLES, deny=DENY_WORDS) -> DataFrame:
    """Rows whose title passes the allow list and avoids the deny list."""
    return df.where(keyword_filter("movie_title", allow, deny))


def weekly_diff(merged: DataFrame) -> DataFrame:
    """Weekly totals (weeks start Monday) against the week exactly seven days earlier."""
    weeks = (merged.where(F.col("date").isNotNull())
             .groupBy(F.date_trunc("week", F.col("date")).cast("date").alias("week_start"))
             .agg(F.count(F.lit(1)).alias("total")))
    # Each week's total counts for itself and as the previous one of the next week.
    both = weeks.select(F.explode(F.array(
        F.struct("week_start", "total", F.lit(None).cast("bigint").alias("previous")),
        F.struct(F.date_add("week_start", 7).alias("week_start"), F.lit(None).cast("bigint").alias("total"), F.col("total").alias("previous")))).alias("w"))
    return (both.groupBy("w.week_start").agg(F.max("w.total").alias("total"), F.max("w.previous").alias("previous"))
            .where("total is not null").withColumn("change", F.col("total") - F.col("previous")))


def daily_merge_rows(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """The daily merge over all processing dates in one plan.

    Processing dates come from the newest chain and API files. Per date, listing rows come from
    the first available listing-day file (all of its rows); chain and API rows from the newest
    files, on processing dates only. The union is deduplicated as :func:`merge_sources`.
    Raises when there is no processing date.
    """
    dates = require_rows(processing_dates(snapshots, rows).select("date"), "processing dates")
    listing_files = (first_available_snapshot(snapshots)
                     .join(dates.withColumnRenamed("date", "file_date"), "file_date", "left_semi")
                     .select("file_path"))
    newest = latest_snapshot(snapshots).select("file_path")
    conformed = conformed_rows(snapshots, rows)
    listing = conformed.join(listing_files, "file_path", "left_semi")
    chain_api = conformed.join(newest, "file_path", "left_semi").join(dates, "date", "left_semi")
    return merge_sources(listing.unionByName(chain_api))


def schedule_churn(snapshots: DataFrame, conformed: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Per source, each snapshot file against the next one (by modification time, then path).

    Over the dates both files cover, screening keys are ``kept`` (in both), ``dropped`` (only in
    the earlier file) or ``added`` (only in the later one); ``dates`` counts the common dates.
    One row per consecutive pair of accepted files, also when they share no date. Feeds that
    rewrite their past show up as dropped keys on dates both snapshots cover.

    The file pairs come from the small file table; keys are made distinct per file first
    (map-side), and each key row joins the two pairs its file belongs to.
    """
    accepted = conformed.select("file_path").distinct()
    files = snapshots.join(accepted, "file_path", "left_semi").select("file_path", "source", "modified_at")
    order = Window.partitionBy("source").orderBy("modified_at", "file_path")
    pairs = (files.withColumn("next_file_path", F.lead("file_path").over(order))
             .where(F.col("next_file_path").isNotNull()).select("source", "file_path", "next_file_path"))
    keys = conformed.where(F.col("date").isNotNull()).select("file_path", *key).distinct()
    earlier = keys.join(pairs.select("file_path", "next_file_path"), "file_path")
    later = (keys.withColumnRenamed("file_path", "next_file_path")
             .join(pairs.select("file_path", "next_file_path"), "next_file_path"))
    pair = ["file_path", "next_file_path"]
    common = (earlier.select(*pair, "date").distinct()
              .join(later.select(*pair, "date").distinct(), [*pair, "date"]))
    e = earlier.join(common, [*pair, "date"], "left_semi").withColumn("_e", F.lit(1))
    cols = [*pair, *key]
    l_ = (later.join(common, [*pair, "date"], "left_semi")
          .select(*[F.col(c).alias(f"_l_{c}") for c in cols], F.lit(1).alias("_l")))
    rest = [k for k in key if k != "date"]
    cond = ([F.col(c) == F.col(f"_l_{c}") for c in [*pair, "date"]]
            + [F.col(c).eqNullSafe(F.col(f"_l_{c}")) for c in rest])
    both = e.join(l_, cond, "full").select(F.coalesce("file_path", "_l_file_path").alias("file_path"),
                                            F.coalesce("next_file_path", "_l_next_file_path").alias("next_file_path"),
                                            "_e", "_l")
    counts = (both.groupBy(*pair)
              .agg(F.count_if(F.col("_e").isNotNull() & F.col("_l").isNotNull()).alias("kept"),
                   F.count_if(F.col("_l").isNull()).alias("dropped"),
                   F.count_if(F.col("_e").isNull()).alias("added")))
    dates = common.groupBy(*pair).agg(F.count(F.lit(1)).alias("dates"))
    return (pairs.join(dates, pair, "left").join(counts, pair, "left")
            .select("source", *pair, *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                       for c in ["dates", "kept", "dropped", "added"]]))


def venue_daily_capacity(merged: DataFrame, collapse_ratio: float = 0.5) -> DataFrame:
    """Per venue and day: screenings and distinct films, against the venue's median day.

    ``usual`` is the exact median of the venue's daily screening counts (one value per day it
    has rows, so the per-venue list is bounded by the calendar); ``collapsed`` flags days with
    fewer than ``collapse_ratio`` times that.
    """
    daily = (merged.where(F.col("date").isNotNull() & F.col("cinema_name").isNotNull())
             .groupBy("cinema_name", "date")
             .agg(F.count(F.lit(1)).alias("screenings"), F.count_distinct("movie_title").alias("films")))
    usual = daily.groupBy("cinema_name").agg(F.percentile("screenings", 0.5).alias("usual"))
    return (daily.join(usual, "cinema_name")
            .select("cinema_name", "date", F.col("screenings").cast("bigint"), F.col("films").cast("bigint"),
                    F.col("usual").cast("double"),
                    (F.col("screenings") < F.col("usual") * F.lit(collapse_ratio)).alias("collapsed")))


def title_key(title) -> F.Column:
    """A title's grouping key: canonical title, lower-cased, punctuation dropped, spaces collapsed."""
    t = F.lower(T.canonical_title(title))
    t = F.regexp_replace(t, r"[^\p{L}\p{N}\s]", "")
    return F.trim(F.regexp_replace(t, r"\s+", " "))


def title_alias_groups(merged: DataFrame) -> DataFrame:
    """Raw titles that share a grouping key with at least one other raw title.

    One row per (key, raw title) with its row count and the number of raw variants of the key;
    nothing is gathered per group, so a key with many variants spreads like any other.
    Titles whose key is empty (punctuation only) are left out.
    """
    per_title = (merged.where(F.col("movie_title").isNotNull())
                 .groupBy("movie_title").agg(F.count(F.lit(1)).alias("rows"))
                 .withColumn("title_key", title_key("movie_title"))
                 .where(F.col("title_key") != ""))
    variants = per_title.groupBy("title_key").agg(F.count(F.lit(1)).alias("variants"))
    return (per_title.join(variants.where(F.col("variants") > 1), "title_key")
            .select("title_key", "movie_title", F.col("rows").cast("bigint"), F.col("variants").cast("bigint")))
