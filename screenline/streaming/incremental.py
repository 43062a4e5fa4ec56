"""Incremental merge: fold arriving snapshot rows into the daily archive and republish.

Snapshot rows land as files in a folder. A file-source stream picks up what is new on each
trigger (``availableNow`` for a daily run), and ``foreachBatch`` folds the batch in:

1. conform the batch (blank files and files lacking a key column give nothing) and keep the
   first row per screening key inside the batch (rank, file path, line);
2. read the archive partitions of the dates the batch touches and keep archived rows over
   batch rows for the same key, so the earliest arrival always wins and a replayed file
   changes nothing;
3. stage these dates under the batch id in publish order, then overwrite exactly the date
   partitions of the archive that gained a row from the staged copy (dynamic partition overwrite);
4. republish every (chain, date) group that gained a row from the staged copy. A batch that
   adds nothing -- a replay, or copies of files already seen -- writes nothing.

Archived rows are shuffled once in a batch: one exchange brings equal keys together and puts the
rows in publish order, so that the archive and the published groups are plain copies of staged rows.

A batch that fails after staging is redone from its staged copy, so a restart never folds
against a half-written archive, and the stream's checkpoint makes every batch count once.
No watermark is needed: the state is the archive, so no row is ever too late.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as St
from pyspark.sql.streaming import StreamingQuery

from screenline.functions.dates import iso_date
from screenline.operators import merge as M
from screenline.operators import publish as P
from screenline.operators.lookups import bounded_broadcast
from screenline.operators.numbering import number_by_place, with_places
from screenline.sinks import writers as W

KEY = M.KEY
ARCHIVE_COLUMNS = ["row_id", "date", "day_name", "city", "movie_title", "cinema_name", "time", "format",
                   "language", "event_type", "scraped_at"]

SNAPSHOT_ROW_SCHEMA = St.StructType(
    [St.StructField("row_id", St.LongType()), St.StructField("file_path", St.StringType()),
     St.StructField("line_no", St.LongType())]
    + [St.StructField(c, St.StringType()) for c in
       ["date", "day", "day_name", "city", "movie_title", "cinema_name", "time", "format", "language",
        "event_type", "availability", "booking_url", "scraped_at"]])

ARCHIVE_SCHEMA = St.StructType([
    St.StructField("row_id", St.LongType()), St.StructField("day_name", St.StringType()),
    St.StructField("city", St.StringType()), St.StructField("movie_title", St.StringType()),
    St.StructField("cinema_name", St.StringType()), St.StructField("time", St.StringType()),
    St.StructField("format", St.StringType()), St.StructField("language", St.StringType()),
    St.StructField("event_type", St.StringType()), St.StructField("scraped_at", St.StringType()),
    St.StructField("date", St.DateType())])


# Staged rows carry whether the batch added them, their chain and their place in publish order.
STAGED_SCHEMA = St.StructType(ARCHIVE_SCHEMA.fields + [
    St.StructField("added", St.BooleanType()), St.StructField("chain", St.StringType()),
    St.StructField("_row", St.LongType()), St.StructField("_task", St.IntegerType())])
# Staged files are read in pieces small enough to be sorted by partition folder in memory.
STAGED_SPLIT = "16m"


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_archive(spark: SparkSession, archive_path: str) -> DataFrame:
    """The archive table, or an empty one before the first write."""
    if _path_exists(spark, archive_path):
        return spark.read.schema(ARCHIVE_SCHEMA).parquet(archive_path)
    return spark.createDataFrame([], ARCHIVE_SCHEMA)


def touched_dates(batch: DataFrame) -> list:
    """Distinct parsed dates of a batch's rows (at most one per calendar day, so few)."""
    return [r[0] for r in batch.select(iso_date(F.col("date")).alias("d")).distinct().collect()]


def archive_partitions(archive: DataFrame, dates: list) -> DataFrame:
    """Archive rows of the given dates as a literal partition filter, so only they are listed."""
    return archive.where(_on(dates))


def _on(dates: list) -> Column:
    known = [d for d in dates if d is not None]
    cond = F.col("date").isin(known) if known else F.lit(False)
    return cond | F.col("date").isNull() if None in dates else cond


def fold_batch(batch: DataFrame, archive: DataFrame, snapshots: DataFrame) -> DataFrame:
    """The archive rows of every date the batch touches, after folding the batch in, in publish order.

    ``archive`` should already be cut to the touched dates (:func:`archive_partitions`).
    Within the batch the merge order is source rank, file path, line; an archived row then wins
    over the batch's row of the same key.
    """
    conformed = M.conformed_rows(snapshots, batch).withColumn("scraped_at", F.col("scraped_at_text"))
    batch_rows = M.dedupe_keep_first(conformed, keep=ARCHIVE_COLUMNS)
    both = (archive.select(*ARCHIVE_COLUMNS, F.lit(False).alias("added"))
            .unionByName(batch_rows.withColumn("added", F.lit(True))))
    chain = P.T.classify_chain("cinema_name")
    order = [F.col("date").asc_nulls_last(), chain.asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in P.SORT_KEYS]]
    # The ranges are made of the key and what follows from it, so equal keys meet in one task.
    same_key = Window.partitionBy("date", chain, *P.SORT_KEYS).orderBy("added")
    folded = both.repartitionByRange(*order).withColumn("_nth", F.row_number().over(same_key)).where("_nth = 1")
    return with_places(folded.drop("_nth").withColumn("chain", chain).sortWithinPartitions(*order))


def gained_groups(staged: DataFrame) -> list[tuple]:
    """The (chain, date) groups that gained a row: at most one per chain and calendar day."""
    return [tuple(r) for r in staged.where("added").select("chain", "date").distinct().collect()]


def republish(staged: DataFrame, groups: list[tuple], published_path: str) -> None:
    """Replace the (chain, date) ``groups`` in the published target.

    Folding only adds keys, so a group without an added row is unchanged and is not rewritten.
    """
    days = {chain: [day for c, day in groups if c == chain] for chain, _ in groups}
    gained = reduce(Column.__or__, [(F.col("chain") == chain) & _on(dates) for chain, dates in days.items()])
    ordered = number_by_place(staged.where(gained), P.GROUP)
    W.write_clustered(P.target_rows(ordered, keep=["ord"]), published_path, P.GROUP)


class IncrementalMerge:
    """The ``foreachBatch`` body, bound to the archive, staging and published folders.

    ``snapshots`` is the table of landed files, or a function that reads it anew for every batch.
    Rows whose file isn't listed yet wait beside the staging folder. They join the next batch, or
    :meth:`catch_up` when a run starts, so they get in even if nothing else lands.
    """

    def __init__(self, snapshots: DataFrame | Callable[[SparkSession], DataFrame], archive_path: str, staging_path: str,
                 published_path: str | None = None):
        self.snapshots = snapshots
        self.archive_path = archive_path
        self.staging_path = staging_path.rstrip("/")
        self.published_path = published_path

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        staged_path = f"{self.staging_path}/batch={batch_id}"
        if not _path_exists(spark, f"{staged_path}/_SUCCESS"):
            waiting = f"{self.staging_path}-waiting/batch="
            if _path_exists(spark, f"{waiting}{batch_id - 1}/_SUCCESS"):
                batch = batch.unionByName(spark.read.schema(batch.schema).parquet(f"{waiting}{batch_id - 1}"))
            batch = batch.persist()
            late = batch.join(self._files(spark).select("file_path"), "file_path", "left_anti").select(*batch.columns)
            if not late.isEmpty():
                late.write.mode("overwrite").parquet(f"{waiting}{batch_id}")
            self._stage(batch, staged_path)
            batch.unpersist()
        self._merge_staged(spark, staged_path)

    def _files(self, spark: SparkSession) -> DataFrame:
        return bounded_broadcast(self.snapshots(spark) if callable(self.snapshots) else self.snapshots)

    def _stage(self, batch: DataFrame, staged_path: str) -> None:
        archived = archive_partitions(read_archive(batch.sparkSession, self.archive_path), touched_dates(batch))
        fold_batch(batch, archived, self._files(batch.sparkSession)).write.mode("overwrite").parquet(staged_path)

    def _merge_staged(self, spark: SparkSession, staged_path: str) -> None:
        """Overwrite the archive dates and published groups that gained a row; without one nothing is written."""
        reader = spark.newSession()
        reader.conf.set("spark.sql.files.maxPartitionBytes", STAGED_SPLIT)
        staged = reader.read.schema(STAGED_SCHEMA).parquet(staged_path)
        groups = gained_groups(staged)
        if not groups:
            return
        changed = archive_partitions(staged, list({day for _, day in groups}))
        W.write_clustered(changed.select(*ARCHIVE_COLUMNS), self.archive_path, ["date"])
        if self.published_path:
            republish(changed, groups, self.published_path)

    def catch_up(self, spark: SparkSession) -> None:
        """Merge waiting rows whose file has been listed since. Rows merged before change nothing."""
        waiting = f"{self.staging_path}-waiting"
        if not _path_exists(spark, waiting):
            return
        rows = spark.read.schema(SNAPSHOT_ROW_SCHEMA).option("recursiveFileLookup", "true").parquet(waiting)
        listed = rows.join(self._files(spark).select("file_path"), "file_path", "left_semi").select(*rows.columns).distinct()
        if not listed.isEmpty():
            staged_path = f"{self.staging_path}/caught-up-{uuid.uuid4().hex}"
            self._stage(listed, staged_path)
            self._merge_staged(spark, staged_path)


def start_incremental_merge(spark: SparkSession, landing_path: str,
                            snapshots: DataFrame | Callable[[SparkSession], DataFrame], archive_path: str,
                            checkpoint_path: str, staging_path: str, published_path: str | None = None,
                            available_now: bool = True, max_files_per_trigger: int | None = None
                            ) -> StreamingQuery:
    """Start the stream over ``landing_path`` (Parquet files of snapshot rows).

    With ``available_now`` the query processes what has landed and stops, as a scheduled
    daily run does; restarting it with the same checkpoint continues where it stopped.
    """
    reader = spark.readStream.schema(SNAPSHOT_ROW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.parquet(landing_path)
    merge = IncrementalMerge(snapshots, archive_path, staging_path, published_path)
    merge.catch_up(spark)
    writer = (stream.writeStream.foreachBatch(merge)
              .option("checkpointLocation", checkpoint_path))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
