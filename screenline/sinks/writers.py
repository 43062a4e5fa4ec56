"""Writers: CSV snapshots per run, nested JSON, the daily archive, manifests and published groups.

Partitioned outputs use dynamic partition overwrite, so a write replaces exactly the
partitions present in its input and a re-run with the same input changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as St

from screenline.sources.snapshots import LAYOUTS

# CSV options that keep empty strings empty and values unpadded and untrimmed.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "emptyValue": "",
    "nullValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
    "encoding": "UTF-8",
}

ARCHIVE_COLUMNS = ["date", "day_name", "city", "movie_title", "cinema_name", "time", "format", "language",
                   "event_type", "scraped_at"]


def write_csv_per_group(df: DataFrame, path: str, group: str, columns: Sequence[str],
                        order: Sequence[str] = (), dated_by: str | None = None) -> None:
    """One headered CSV file per ``group`` value, rows in ``order``, columns in ``columns`` order.

    Rows of one group go to one task so that each group gets exactly one file; a group is one
    collection run, which one crawl bounds. With ``dated_by`` (a date column constant within a
    group) the files land under ``file_date=YYYY-MM-DD/{group}=value/``, the layout the landed
    file reader recognises.
    """
    parts = ([dated_by] if dated_by else []) + [group]
    extra = [c for c in order if c not in columns and c not in parts]
    (df.select(*parts, *columns, *extra)
     .repartition(group).sortWithinPartitions(*parts, *order)
     .select(*parts, *columns)
     .write.mode("overwrite").options(**CSV_OPTIONS).partitionBy(*parts).csv(path))


def write_run_csv(rows: DataFrame, path: str, source: str, order: Sequence[str], dated_by: str | None = None) -> None:
    """Each run's rows as one headered CSV in the column order of ``source``, sorted by the ``order`` columns."""
    placed = rows.withColumn("_order", F.struct(*order))
    write_csv_per_group(placed, path, "run_id", LAYOUTS[source], order=["_order"], dated_by=dated_by)


def read_csv_tree(spark: SparkSession, path: str, columns: Sequence[str], group: str) -> DataFrame:
    """Read back CSVs written by :func:`write_csv_per_group`, every value as text."""
    schema = St.StructType([St.StructField(c, St.StringType()) for c in columns])
    return spark.read.options(**CSV_OPTIONS).option("enforceSchema", "false").schema(schema).csv(path)


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet",
                      **options) -> None:
    """Overwrite only the partitions present in ``df``.

    Rows are rebalanced on the partition columns first, so each partition folder gets one
    file per task that holds it instead of one per input task; adaptive execution still
    splits a partition that is too large.
    """
    (df.hint("rebalance", *partition_by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").options(**options)
     .partitionBy(*partition_by).format(fmt).save(path))


def write_clustered(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """As :func:`write_partitioned`, for rows that already lie together by partition: none is shuffled."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(path))


def append_partitioned(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Add ``df`` to a partitioned table without touching the files it has."""
    df.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)


def read_or_start(start: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """The table at ``path``; if nothing was written there yet, it begins as a copy of ``start``."""
    spark = start.sparkSession
    written = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")
    if not written.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(written):
        start.hint("rebalance", *partition_by).write.mode("append").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(start.schema).parquet(path).select(*start.columns)


def write_daily_archive(merged: DataFrame, path: str) -> None:
    """Each merged date's archive partition, columns in the fixed order (no availability or links).

    Rows whose date did not parse are kept in the null-date partition rather than dropped.
    """
    write_partitioned(merged.select(*ARCHIVE_COLUMNS), path, ["date"])


def export_archive_csv(archive: DataFrame, path: str) -> None:
    """The archive as headered CSV per date, keeping empty strings and spaces."""
    write_partitioned(archive.select(*ARCHIVE_COLUMNS), path, ["date"], fmt="csv", **CSV_OPTIONS)


def write_nested_json(nested: DataFrame, path: str) -> None:
    """Nested schedules as UTF-8 JSON Lines, null fields and empty schedules kept."""
    nested.write.mode("overwrite").option("ignoreNullFields", "false").option("encoding", "UTF-8").json(path)


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Manifests as JSON, each (source, date) partition overwritten on every run."""
    write_partitioned(manifest, path, ["source", "date"], fmt="json", ignoreNullFields="false")


def write_published(rows: DataFrame, path: str) -> None:
    """Replace each (chain, date) group present in ``rows``; other groups survive."""
    write_partitioned(rows, path, ["chain", "date"])


def append_table(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Append rows to a table."""
    df.write.mode("append").format(fmt).save(path)
