"""Typed scans of the landed feeds (one Parquet dataset per feed)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from timecost.schemas import FEEDS


def read_feed(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(FEEDS[name]).parquet(os.path.join(tables_dir, f"{name}.parquet"))


class Tables:
    """Lazy accessor for the feeds of one folder: ``Tables(spark, d).user_feed``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS:
            return read_feed(self.spark, self.dir, name)
        raise AttributeError(name)
