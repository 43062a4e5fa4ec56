"""Whole jobs: collection per source, the health job and the writers; (spark, root) -> DataFrame.

Each job computes its rows once (checkpointed, so the several writes that follow reuse them
without recomputing the page parse) and writes its outputs into a fresh folder under the
session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as St

from screenline.functions.dates import loose_date
from screenline.operators import api as A
from screenline.operators import catalog as Cat
from screenline.operators import chain as C
from screenline.operators import health as H
from screenline.operators import listing as L
from screenline.plans.health import extend_registry
from screenline.plans.listing import LISTING_SITE
from screenline.session import shared_dir
from screenline.sinks import writers as W
from screenline.sources import api as SA
from screenline.sources import fetches as Fe
from screenline.sources import snapshots as S
from screenline.sources.csv_files import WRITTEN_FILE_RULES, read_landed
from screenline.tables import Tables

CHAIN_CSV = S.LAYOUTS["chain"]

# First day of the request plan built by the registered query.
PLAN_START = "2026-03-02"


def _listing(spark: SparkSession, root: str):
    t = Tables(spark, root)
    outcomes = Fe.fetch_outcomes(t.fetches)
    pages = L.listing_pages(t.fetches, outcomes).checkpoint()
    return t, outcomes, pages


def _manifest(t: Tables, outcomes: DataFrame, pages: DataFrame) -> DataFrame:
    requests = H.listing_requests(outcomes, L.schedule_counts(pages))
    return H.health_manifest(H.canary_gate(requests), Fe.run_dates(t.fetches))


def listing_collection(spark: SparkSession, root: str, out: str | None = None, registry: str | None = None) -> DataFrame:
    """Listing job: flat rows, nested schedules, one CSV per run, the manifest and registry entries.

    Everything is written below ``out``, by default a fresh folder under the shared checkpoint folder.
    ``registry`` is the lasting table of incomplete days; it defaults to one below ``out``.
    """
    t, outcomes, pages = _listing(spark, root)
    out = out or shared_dir(spark, "listing")
    flat = L.flatten_schedules(pages).checkpoint()
    W.write_run_csv(flat, f"{out}/csv", "listing", L.ROW_ORDER)
    W.write_nested_json(L.nest_schedules(pages, LISTING_SITE), f"{out}/schedules")
    manifest = _manifest(t, outcomes, pages).checkpoint()
    W.write_manifest(manifest, f"{out}/manifest")
    extend_registry(t.incomplete_days, manifest, outcomes, registry or f"{out}/registry")
    return flat


def _chain_rows(t: Tables, outcomes: DataFrame) -> DataFrame:
    """Rule rows for the dates the chain run requested, then page rows, then kids rows.

    ``order`` holds each row's place within its batch: rule or page first, then the positions in it.
    """
    requested = (t.fetches.where(F.col("source") == "chain")
                 .select("run_id", loose_date("date_token").alias("date")).where(F.col("date").isNotNull())
                 .distinct())
    rules = C.expand_event_rules(t.event_rules).join(requested, "date")
    pages = C.fallback_extraction(C.repertoire_pages(t.fetches, outcomes))
    kids = C.extract_kids_events(C.kids_pages(t.fetches, outcomes), t.chain_venues)

    def placed(rows: DataFrame, batch: int, *places) -> DataFrame:
        order = F.array(*[F.col(c).cast("bigint") if isinstance(c, str) else c for c in places])
        return rows.select(F.lit(batch).alias("batch"), order.alias("order"), "run_id", *C.CHAIN_COLUMNS)

    time = F.replace("time", F.lit(":"), F.lit("")).cast("bigint")
    return (placed(rules, 0, "rule_ord", "date_pos", "cinema_pos", "time_pos")
            .unionByName(placed(pages, 1, "fetch_id", "pos_a", "pos_b"))
            .unionByName(placed(kids, 2, "fetch_id", "block_pos", "venue_ord", time)))


def _with_run_time(rows: DataFrame, fetches: DataFrame, source: str) -> DataFrame:
    """Rows with ``scraped_at``: the time their run started (its first fetch).

    One row per run on the small side; adaptive execution broadcasts it when its measured
    size allows and shuffles otherwise.
    """
    started = (fetches.where(F.col("source") == source).groupBy("run_id")
               .agg(F.min("fetched_at").alias("scraped_at")))
    return rows.join(started, "run_id", "left")


def chain_collection(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Chain job: rule, repertoire (with embedded-state fallback) and kids rows, one CSV per run.

    The files go to ``out/csv``; ``out`` defaults to a fresh folder under the shared checkpoint folder.
    """
    t = Tables(spark, root)
    outcomes = Fe.fetch_outcomes(t.fetches)
    rows = _with_run_time(_chain_rows(t, outcomes), t.fetches, "chain").checkpoint()
    W.write_csv_per_group(rows, f"{out or shared_dir(spark, 'chain')}/csv", "run_id", CHAIN_CSV, order=["batch", "order"])
    return rows.drop("scraped_at", "order")


def _api_rows(t: Tables, outcomes: DataFrame) -> DataFrame:
    venues = A.resolve_city(SA.api_venues(t.fetches, outcomes), t.city_aliases)
    return A.api_screenings(SA.api_events(t.fetches, outcomes), venues, SA.api_films(t.fetches, outcomes))


def api_collection(spark: SparkSession, root: str) -> DataFrame:
    """API job: eleven-column screening rows, one CSV per run in the API column order."""
    t = Tables(spark, root)
    rows = _api_rows(t, Fe.fetch_outcomes(t.fetches)).checkpoint()
    W.write_run_csv(rows, f"{shared_dir(spark, 'api')}/csv", "api", A.ROW_ORDER)
    return rows


def daily_health(spark: SparkSession, root: str, out: str | None = None, registry: str | None = None) -> DataFrame:
    """Health job: the manifest per (source, date), written, plus new registry entries appended.

    ``out`` and ``registry`` are as in :func:`listing_collection`.
    """
    t, outcomes, pages = _listing(spark, root)
    out = out or shared_dir(spark, "health")
    manifest = _manifest(t, outcomes, pages).checkpoint()
    W.write_manifest(manifest, f"{out}/manifest")
    extend_registry(t.incomplete_days, manifest, outcomes, registry or f"{out}/registry")
    return manifest


def write_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest table read back after writing every run's manifest (twice: a re-run)."""
    t, outcomes, pages = _listing(spark, root)
    path = shared_dir(spark, "manifest")
    manifest = _manifest(t, outcomes, pages).checkpoint()
    W.write_manifest(manifest, path)
    W.write_manifest(manifest, path)
    schema = St.StructType([f for f in manifest.schema.fields if f.name not in ("source", "date")])
    back = spark.read.schema(schema).json(path)
    return back.select(*H.MANIFEST_COLUMNS)


def write_nested_json(spark: SparkSession, root: str) -> DataFrame:
    """Nested schedules read back from their JSON files, empty schedules included."""
    _, _, pages = _listing(spark, root)
    nested = L.nest_schedules(pages, LISTING_SITE)
    path = shared_dir(spark, "schedules")
    W.write_nested_json(nested, path)
    return spark.read.schema(nested.schema).json(path)


def write_source_snapshots(spark: SparkSession, root: str, out: str) -> None:
    """Each source's rows as one headered CSV per run under ``out/{source}/file_date=.../run_id=.../``.

    The file date is the run's date (its first fetch), as in a snapshot's file name, so the
    merge can read the files back with :data:`screenline.sources.csv_files.WRITTEN_FILE_RULES`.
    """
    t = Tables(spark, root)
    outcomes = Fe.fetch_outcomes(t.fetches)
    runs = Fe.run_dates(t.fetches).select("source", "run_id", F.col("run_date").alias("file_date"))

    def dated(rows: DataFrame, source: str) -> DataFrame:
        return rows.join(runs.where(F.col("source") == source).drop("source"), "run_id")

    pages = L.listing_pages(t.fetches, outcomes)
    W.write_run_csv(dated(L.flatten_schedules(pages), "listing"), f"{out}/listing", "listing", L.ROW_ORDER, dated_by="file_date")
    chain = _with_run_time(_chain_rows(t, outcomes), t.fetches, "chain")
    W.write_csv_per_group(dated(chain, "chain"), f"{out}/chain", "run_id", CHAIN_CSV, order=["batch", "order"],
                          dated_by="file_date")
    W.write_run_csv(dated(_api_rows(t, outcomes), "api"), f"{out}/api", "api", A.ROW_ORDER, dated_by="file_date")


def write_source_csv(spark: SparkSession, root: str) -> DataFrame:
    """Rows per source and run, read back through the landed-file reader from the CSVs written."""
    out = shared_dir(spark, "snapshots")
    write_source_snapshots(spark, root, out)
    files, rows = read_landed(spark, out, WRITTEN_FILE_RULES)
    run = F.regexp_extract("file_path", r"/run_id=([^/]*)/", 1)
    return (rows.join(files.select("file_path", "source"), "file_path")
            .groupBy("source", run.alias("run_id")).agg(F.count(F.lit(1)).cast("bigint").alias("rows")))


def select_sources(spark: SparkSession, root: str) -> DataFrame:
    """Cities each enabled source covers."""
    return Cat.select_sources(Tables(spark, root).source_catalog)


def request_plan(spark: SparkSession, root: str, start: str = PLAN_START) -> DataFrame:
    """The listing URLs of a run starting on ``start``."""
    return Cat.request_plan(Tables(spark, root).source_catalog, start)


def feed_request_plan(spark: SparkSession, root: str, start: str | None = None) -> DataFrame:
    """The requests of the next chain and API runs; they start on the day of the newest response by default."""
    t = Tables(spark, root)
    outcomes = Fe.fetch_outcomes(t.fetches)
    ids = Cat.newest_venue_ids(SA.api_venues(t.fetches, outcomes), outcomes)
    first = start or t.fetches.agg(F.to_date(F.max("fetched_at"))).scalar()
    return Cat.feed_request_plan(t.source_catalog, t.chain_venues, ids, first)


def typed_screenings(spark: SparkSession, root: str, rejected_path: str | None = None) -> DataFrame:
    """Typed screening records with their check errors; rejected ones are also written apart.

    Records that fail a check go to ``rejected_path`` (default: a fresh folder under the shared
    checkpoint folder) with their errors, so they can be inspected without the valid ones.
    """
    t = Tables(spark, root)
    records = Cat.typed_screenings(S.read_screenings_csv(t.snapshots, t.snapshot_rows))
    Cat.rejected_screenings(records).write.mode("overwrite").parquet(rejected_path or shared_dir(spark, "rejected"))
    return records


# Reference SQL (DuckDB dialect) over the landed tables, used by the tests as an independent
# statement of what the queries above return.

SELECT_SOURCES_SQL = """
SELECT DISTINCT source, city
FROM (SELECT name AS source, unnest(cities) AS city FROM source_catalog WHERE enabled)"""

REQUEST_PLAN_SQL = f"""
WITH listed AS (
  SELECT name AS source, base_url, unnest(cities) AS city, generate_subscripts(cities, 1) AS pos
  FROM source_catalog WHERE enabled),
firsts AS (SELECT source, base_url, city, min(pos) AS pos FROM listed GROUP BY ALL),
dated AS (SELECT f.*, CAST(DATE '{PLAN_START}' + CAST(o.i AS INTEGER) AS DATE) AS date FROM firsts f, range(7) o(i))
SELECT source, city, date, base_url || '/' || city || '/' || strftime(date, '%Y-%m-%d') AS url,
       CAST(row_number() OVER (PARTITION BY source ORDER BY pos, date) AS BIGINT) AS request_ord
FROM dated"""
