"""Writing managed tables and reading them back.

Maintenance never updates Parquet in place: every changed table is written to
a fresh folder.  Reading the written table back cuts the lineage, so a lost
executor recomputes from stored files instead of from the raw feeds.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    df.write.mode(mode).parquet(path)


def materialize(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` to ``path`` and return a scan of what was written."""
    write_table(df, path, mode)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(tables: dict[str, DataFrame], run_dir: str) -> dict[str, DataFrame]:
    """Write each table to its own folder under ``run_dir`` and return scans of what was written."""
    return {name: materialize(df, os.path.join(run_dir, name)) for name, df in tables.items()}


def table_path(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, name)


def read_table(spark, path: str, schema=None):
    """Scan a managed table, with its declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
