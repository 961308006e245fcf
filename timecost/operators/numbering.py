"""Dense 1-based numbering in a total order without a single-task window.

``Window.orderBy`` without a partition moves every row to one task.  Here the
rows are range-partitioned on the order, numbered inside each partition, and
shifted by the row counts of the partitions before it (a table with one row
per partition, broadcast back).  The partition-local numbers are stored
before counting, so counts and numbers come from the same rows even though
range bounds are sampled and a recomputed shuffle may order ties differently.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecost.session import stage

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in its low 33 bits


def _cols(items) -> list[Column]:
    return [F.col(i) if isinstance(i, str) else i for i in items]


def global_row_number(df: DataFrame, order: Sequence, name: str = "n",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = position of each row in ``order`` (1-based, no gaps).

    Ties are numbered in arbitrary order; pass a total order for stable output.
    """
    order = _cols(order)
    # Without an explicit count, adaptive execution may merge adjacent ranges of a small input.
    ranged = (df.repartitionByRange(num_partitions, *order) if num_partitions
              else df.repartitionByRange(*order)).sortWithinPartitions(*order)
    tagged = stage(ranged.withColumn("_mid", F.monotonically_increasing_id())
                   .withColumn("_part", F.shiftright("_mid", _LOW_BITS))
                   .withColumn("_idx", F.col("_mid").bitwiseAND(F.lit((1 << _LOW_BITS) - 1))))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(name, F.col("_off") + F.col("_idx") + F.lit(1)).drop("_mid", "_part", "_idx", "_off")


def rank_within(df: DataFrame, group: Sequence[str], order: Sequence, name: str = "n",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name`` = 1-based position inside each ``group`` in ``order``.

    Equivalent to ``row_number`` over ``partitionBy(group)``, but a group that
    holds a large share of the rows is spread over many range partitions.
    """
    group = list(group)
    numbered = global_row_number(df, [*group, *order], "_g", num_partitions)
    firsts = numbered.groupBy(*group).agg(F.min("_g").alias("_first"))
    out = numbered.join(firsts, [numbered[g].eqNullSafe(firsts[g]) for g in group])
    for g in group:
        out = out.drop(firsts[g])
    return out.withColumn(name, F.col("_g") - F.col("_first") + F.lit(1)).drop("_g", "_first")
