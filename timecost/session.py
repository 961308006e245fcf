"""Session settings and the storage folder that jobs write their tables to."""

from __future__ import annotations

import os
import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

#: Settings the jobs are designed for.  AQE re-plans joins from runtime sizes
#: (broadcast only when a side is measured small, skew splitting of hot keys).
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # A unit can have a tenth of all lines: split it even where the next step then needs another shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

#: Whether Spark deletes a query's shuffle files when it ends.
FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(master: str | None = None, app_name: str = "timecost",
                  shuffle_partitions: int | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def storage_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    On a cluster this must be configured (``spark.checkpoint.dir``); only a
    local-mode session without one gets a fresh local folder.
    """
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:
        root = None
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running jobs")
        root = tempfile.mkdtemp(prefix="timecost-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(storage_root(spark), "timecost-runs", f"{job}-{stamp}-{uuid.uuid4().hex[:8]}")


def stage(df):
    """Materialize a table shared by several downstream steps and cut its lineage.

    The table is written once as Parquet under the session's checkpoint folder
    (shared on a cluster) and read back: later steps scan the stored files, and
    a lost executor re-reads them instead of recomputing from the raw feeds.
    Shuffle files of the write are of no use afterwards and are given back at once.
    """
    spark = df.sparkSession
    path = os.path.join(storage_root(spark), "timecost-stage", uuid.uuid4().hex)
    before = spark.conf.get(FREE_SHUFFLES, "false")
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
