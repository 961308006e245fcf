"""Exact deduplication of texts with Spark's own functions only.

Texts are equal when they are identical after each run of ASCII white space becomes one space.  Digests
find the groups that may hold copies; the copies themselves are combined by their full content, first
within each task, then per salted share of a group, then over the shares.  A text that fills a third of
the table therefore reaches the last step as a handful of rows.

Edge cases: a null text counts as empty, and empty texts are copies of each other; a null ``doc_id`` never
wins over another; rows that repeat a ``doc_id`` share its verdict; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.session import stage

#: Shares into which each group of copies is dealt before its winners meet.
SALTS = 32


def normalized(text: Column) -> Column:
    """``text`` with each run of ASCII white space replaced by one space; null becomes empty."""
    spaces = F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", "     ")
    return F.regexp_replace(spaces, " {2,}", " ")


def find_copies(documents: DataFrame) -> DataFrame:
    """One row per document: ``keep_id`` (smallest doc_id with that text), ``group_size``, ``kept``, ``text_sha256``."""
    texts = documents.select("doc_id", normalized(F.col("text")).alias("content"))
    hashed = texts.withColumn("digest", F.unhex(F.sha2("content", 256)))

    groups = stage(hashed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("n")))
    single = groups.where("n = 1").select("doc_id", "digest", F.col("doc_id").alias("keep_id"), F.col("n").alias("group_size"))

    suspects = stage(hashed.join(groups.where("n > 1").select("digest"), "digest", "left_semi"))
    shares = (suspects.groupBy("digest", "content", F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"))
              .agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("n")))
    # Stored, so that the join below reads both sides from exchanges and can split a large group of copies.
    winners = stage(shares.groupBy("digest", "content").agg(F.min("first_id").alias("keep_id"), F.sum("n").alias("group_size")))
    copies = suspects.join(winners, ["digest", "content"]).select("doc_id", "digest", "keep_id", "group_size")

    return single.unionByName(copies).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(documents: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns; among them those with a null doc_id."""
    dropped = find_copies(documents).where(~F.col("kept")).select(F.col("doc_id").alias("_dropped"))
    return documents.join(dropped, documents["doc_id"] == F.col("_dropped"), "left_anti")


def run_exact_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of equal texts of every document under ``tables_dir``."""
    return find_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
