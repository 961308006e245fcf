"""One row per key ("first write wins", "latest entry wins").

The pick is an aggregate (``min`` / ``max`` over a struct), not a
window: Spark combines it map-side before the shuffle, so a key holding a
large share of all rows is reduced in every task instead of being sorted in
one.  Order structs compare field by field with NULL lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_ID = "_row_id"


def with_row_id(df: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Tag rows of a scan with a unique id (stable for a given input layout)."""
    return df.withColumn(name, F.monotonically_increasing_id())


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence, *, latest: bool = False,
                 values: Sequence[str] | None = None) -> DataFrame:
    """Keep, per ``keys``, the row with the smallest (or ``latest``: greatest) ``order``.

    ``values`` are the carried columns (default: all others).  The pick is
    ``min``/``max`` of a struct that leads with the order fields, so ties on
    the order are broken by the carried values and the result is stable.
    """
    keys = list(keys)
    values = list(values) if values is not None else [c for c in df.columns if c not in keys]
    ranked = [o.alias(f"_o{i}") if not isinstance(o, str) else F.col(o).alias(f"_o{i}")
              for i, o in enumerate(order)]
    packed = F.struct(*ranked, *[F.col(c).alias(f"_v_{c}") for c in values])
    pick = (F.max if latest else F.min)(packed).alias("_pick")
    out = df.groupBy(*keys).agg(pick)
    return out.select(*keys, *[F.col(f"_pick._v_{c}").alias(c) for c in values])


def split_winners(df: DataFrame, keys: Sequence[str], order: Sequence, *,
                  latest: bool = False) -> tuple[DataFrame, DataFrame]:
    """``(winners, losers)``: the picked row per key, and every other row.

    Rows are told apart by a row id, so exact repeats count as separate rows.
    """
    tagged = df if ROW_ID in df.columns else with_row_id(df)
    order = list(order) + [F.col(ROW_ID)]
    winners = pick_per_key(tagged, keys, order, latest=latest)
    losers = tagged.join(winners.select(ROW_ID), ROW_ID, "left_anti")
    return winners, losers
