"""Key changes that are judged together, before any of them is made."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mark_conflicts(changes: DataFrame, old: Sequence[str], new: Sequence[str], flag: str = "_conflict") -> DataFrame:
    """Distinct changes, with ``flag`` true where another one has the same old key or the same new key."""
    changes = changes.select(*old, *new).distinct()
    for key, name in ((old, "_same_old"), (new, "_same_new")):
        changes = changes.join(changes.groupBy(*key).agg(F.count(F.lit(1)).alias(name)), list(key))
    return changes.select(*old, *new, ((F.col("_same_old") > 1) | (F.col("_same_new") > 1)).alias(flag))
