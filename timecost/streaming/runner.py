"""Run a file-source stream to completion with checkpointed progress."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from timecost.sources.storage import path_exists
from timecost.sources.tables import materialize


def drain(spark: SparkSession, source: str, schema: StructType, checkpoint: str,
          handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None) -> None:
    """Process every file now under ``source`` in micro-batches, then stop.

    Without ``max_files_per_trigger`` one batch takes all files that landed since the last run: tasks share its rows
    however many they are, while each further batch starts its own jobs and reads what earlier ones stored.

    Progress is kept in ``checkpoint``: a restarted run skips committed
    batches and replays at most the last one, which ``handle`` must tolerate.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if source.endswith(".parquet") and not _is_dir(spark, source):
        # A single landed file: stream its folder, filtered to that file name.
        reader = reader.option("pathGlobFilter", os.path.basename(source))
        source = os.path.dirname(source)
    stream = reader.parquet(source)
    query = (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def write_epoch(df: DataFrame, folder: str, epoch_id: int) -> DataFrame:
    """Store a batch's rows and return a scan of them."""
    return materialize(df, os.path.join(folder, f"epoch={epoch_id}"), "overwrite")


def read_epochs(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """All epochs' candidates (empty when no batch has run)."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(folder).select(*schema.fieldNames())


def feed_source(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")
