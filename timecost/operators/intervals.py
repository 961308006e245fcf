"""Range joins on day intervals without comparing every pair of a key.

Periods are cut into fixed-size day buckets and equi-joined on
``(key, bucket)``; each overlapping pair is reported only from the bucket
holding its first shared day.  Only pairs that share a bucket are compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPOCH = "1970-01-01"


def _bucket(day, size: int):
    return F.floor(F.datediff(day, F.lit(EPOCH).cast("date")) / F.lit(size)).cast("bigint")


def overlapping_pairs(periods: DataFrame, key: str, start: str, end: str,
                      bucket_days: int = 64) -> DataFrame:
    """Pairs ``start_a < start_b`` of one key whose inclusive periods share days.

    ``periods`` has one row per ``(key, start)`` and a non-NULL ``end``.
    Returns ``key, start_a, start_b, shared_days``.
    """
    valid = periods.filter(F.col(end) >= F.col(start)).select(
        F.col(key), F.col(start).alias("s"), F.col(end).alias("e"))
    spread = valid.withColumn(
        "bucket", F.explode(F.sequence(_bucket(F.col("s"), bucket_days), _bucket(F.col("e"), bucket_days))))
    a = spread.select(F.col(key), "bucket", F.col("s").alias("start_a"), F.col("e").alias("end_a"))
    b = spread.select(F.col(key), "bucket", F.col("s").alias("start_b"), F.col("e").alias("end_b"))
    pairs = a.join(b, [key, "bucket"]).filter(F.col("start_a") < F.col("start_b"))
    first_shared = F.greatest("start_a", "start_b")
    last_shared = F.least("end_a", "end_b")
    pairs = pairs.filter((last_shared >= first_shared) & (F.col("bucket") == _bucket(first_shared, bucket_days)))
    return pairs.select(key, "start_a", "start_b",
                        (F.datediff(last_shared, first_shared) + F.lit(1)).alias("shared_days"))
