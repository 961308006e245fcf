"""Folder-level helpers for managed tables (Hadoop file system, any scheme)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's file system of that path."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a table write to ``path`` finished (its commit marker exists)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path``; none if it doesn't exist."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    system = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in system.listStatus(p) if s.isDirectory()] if system.exists(p) else []
