"""Set-based constraint checks: rows split into admitted and rejected-with-reason."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REASON = "reason"


@dataclass
class Checked:
    """A validated batch: rows to store and rows quarantined with a reason."""

    rows: DataFrame
    rejects: DataFrame


def reject_when(df: DataFrame, rules: Sequence[tuple[str, Column]]) -> Checked:
    """Reject a row at the first rule whose condition is true.

    ``rules`` is a list of ``(reason, condition)``; NULL conditions count as
    false.  Rejected rows keep all columns plus ``reason``.
    """
    reason = F.lit(None).cast("string")
    for label, cond in reversed(list(rules)):
        reason = F.when(F.coalesce(cond, F.lit(False)), F.lit(label)).otherwise(reason)
    tagged = df.withColumn(REASON, reason)
    return Checked(tagged.filter(F.col(REASON).isNull()).drop(REASON),
                   tagged.filter(F.col(REASON).isNotNull()))


def check_lengths(limits: Mapping[str, int]) -> list[tuple[str, Column]]:
    """Rules for string columns longer than their declared width."""
    return [(f"{col} longer than {n}", F.length(F.col(col)) > n) for col, n in limits.items()]


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row (NULLs compare equal)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1)


def check_references(child: DataFrame, parent: DataFrame, fk: Sequence[str],
                     pk: Sequence[str] | None = None) -> DataFrame:
    """Child rows whose non-NULL foreign key has no parent row."""
    pk = list(pk or fk)
    cond = [child[f] == parent[p] for f, p in zip(fk, pk)]
    return child.dropna(subset=list(fk)).join(parent.select(*pk), cond, "left_anti")
