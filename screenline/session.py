"""Session helpers: a configured session and the shared folder for written tables."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job in this package relies on. Arrow batches and Parquet reader batches stay
# small because page bodies run to 100 KB (4,096 bodies per reader batch would hold 400 MB);
# adaptive execution re-plans joins from measured sizes and splits skewed partitions.
RECOMMENDED_CONF = {
    "spark.sql.parquet.columnarReaderBatchSize": "256",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    # Outputs partitioned by day (and chain) have many small folders; letting adaptive
    # execution keep small coalesced partitions spreads their writers over the cores instead of
    # one task creating every folder in turn. Large shuffles are unaffected.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "screenline",
                  extra: dict | None = None) -> SparkSession:
    """A session with the package's recommended settings and the web UI off."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf["spark.ui.enabled"] = "false"
    if master.startswith("local"):
        # One JVM runs every task: give it a heap sized for the machine, not the 1 GB default.
        conf.setdefault("spark.driver.memory", "12g")
        # Local folders need no checksum sidecar files; writing them doubles the file
        # operations of every partitioned write.
        conf.setdefault("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
    conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    On a cluster it must be set (``spark.checkpoint.dir``); only a local session gets a
    fresh folder of its own when none is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
        configured = tempfile.mkdtemp(prefix="screenline-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def shared_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for tables a job writes."""
    base = ensure_checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/screenline/{name}-{uuid.uuid4().hex[:12]}"
    if path.startswith("file:"):
        os.makedirs(path[len("file:"):], exist_ok=True)
    return path
