"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept and returns documents with the same columns; the last
returns the packed pieces.  ``run`` writes every stage's result as Parquet under the session's shared folder and
reads it back, so a stage that fails can be repeated without the ones before it.

Edge cases: an empty table gives no pieces; null and empty texts are too short for the quality rules; a row with a null
``doc_id`` can't be named for removal and stays; rows that repeat a ``doc_id`` stay or go together; other columns are
kept up to packing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from timecost.llm import exact_dedup, near_dedup, packing, passage_dedup, quality_rules
from timecost.session import stage


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    return quality_rules.filter_documents(docs)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text."""
    return exact_dedup.drop_copies(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, on five-word shingles."""
    return near_dedup.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts without the passages that an earlier document has."""
    return passage_dedup.drop_repeats(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token pieces of all documents and their places in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", keep_good),
    ("exact dedup", keep_first_copies),
    ("near dedup", keep_one_per_group),
    ("passage dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, step in STAGES:
        docs = stage(step(spark, docs, sf_dir))
    return docs
