"""Stored tables that a batch changes only where it must, without touching what is stored.

A table lies in one folder per version and part of it (all rows with one value of a column, such as a job):
``<path>/version=<n>/part=<value>``.  Every part has folders and files of its own, so where values grow in number with
the table, rows are better cut by a group of values.  A write adds a version that holds the whole rows of the changed parts, and of each
part the newest version counts.  So a batch for one job reads and writes that job alone, and writing the same rows again
writes nothing.  A version counts once its commit marker exists: a stopped write leaves the table as it was.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from timecost.session import stage
from timecost.sources.storage import committed, list_folders

_PARTITION = [StructField("version", IntegerType()), StructField("part", StringType())]


class VersionedTable:
    """A table at ``path``, cut into parts by ``by`` (a column or what follows from columns), or whole without it."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, by: str | Column | None = None):
        self.spark, self.path, self.schema = spark, path, schema
        # A folder can't be named by an empty text: Spark reads it back as null.
        self.part = F.lit("all") if by is None else F.nullif((F.col(by) if isinstance(by, str) else by).cast("string"), F.lit(""))

    def versions(self) -> list[int]:
        found = [int(name.split("=")[1]) for name in list_folders(self.spark, self.path) if name.startswith("version=")]
        return sorted(n for n in found if committed(self.spark, os.path.join(self.path, f"version={n}")))

    def _stored(self) -> DataFrame:
        """The newest rows of each part, with ``part``."""
        versions = self.versions()
        if not versions:
            return self.spark.createDataFrame([], StructType([*self.schema.fields, _PARTITION[1]]))
        folders = [os.path.join(self.path, f"version={n}") for n in versions]
        rows = self.spark.read.schema(StructType([*self.schema.fields, *_PARTITION])).option("basePath", self.path).parquet(*folders)
        if len(versions) == 1:
            return rows.drop("version")
        # Both columns are folder names, so finding the newest versions reads no rows.
        newest = rows.groupBy("part").agg(F.max("version").alias("version")).select(F.col("part").alias("_part"), F.col("version").alias("_version"))
        return rows.join(newest, rows["part"].eqNullSafe(newest["_part"]) & (rows["version"] == newest["_version"]), "left_semi").drop("version")

    def read(self) -> DataFrame:
        return self._stored().select(*self.schema.fieldNames())

    def replace(self, rows: DataFrame) -> DataFrame:
        """Store ``rows`` as the whole content of the parts they are in, where it differs; return the table."""
        versions = self.versions()
        new = rows.select(*self.schema.fieldNames(), self.part.alias("part"))
        if versions:
            new = stage(new)
            stored, given = self._digests(self._stored(), "_stored"), self._digests(new, "_given")
            same = given.join(stored, given["part_given"].eqNullSafe(stored["part_stored"]) & (given["_given"] == stored["_stored"]))
            new = new.join(same.select("part_given"), new["part"].eqNullSafe(F.col("part_given")), "left_anti")
            if new.isEmpty():
                return self.read()
        target = os.path.join(self.path, f"version={self._next_version()}")
        # Rebalancing brings a part's rows together, but splits a part that is too large for one task.
        new.hint("rebalance", "part").write.partitionBy("part").parquet(target)
        return self.read()

    def merge(self, batch: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert the rows of ``batch``, which has one row per key, and replace stored rows with the same keys."""
        batch = stage(batch.select(*self.schema.fieldNames(), self.part.alias("part")))
        touched = batch.select(F.col("part").alias("_part")).distinct()
        stored = self._stored()
        kept = stored.join(touched, stored["part"].eqNullSafe(touched["_part"]), "left_semi").join(batch.select(*keys), list(keys), "left_anti")
        return self.replace(kept.select(*batch.columns).unionByName(batch).drop("part"))

    def _digests(self, rows: DataFrame, name: str) -> DataFrame:
        """Per part a digest that doesn't depend on the order of rows."""
        hashes = [F.xxhash64(F.lit(seed), *self.schema.fieldNames()).cast("decimal(38,0)") for seed in (1, 2)]
        digest = F.struct(F.count(F.lit(1)).alias("rows"), *[F.sum(h).alias(f"h{k}") for k, h in enumerate(hashes)])
        return rows.groupBy(F.col("part").alias(f"part{name}")).agg(digest.alias(name))

    def _next_version(self) -> int:
        """One above every version, also those that a stopped write left behind."""
        used = [int(name.split("=")[1]) for name in list_folders(self.spark, self.path) if name.startswith("version=")]
        return max(used, default=0) + 1
