"""Deletes along declared references between tables.

A reference says which column of a child table names a row of a parent table, and what a delete of the parent does:
take the child rows along, or refuse.  Requests are followed from parents to children, table by table: each step joins
a table with the rows already found, so only rows that requests reach are carried.  A refusing child is looked for by
the distinct values of its column, however many rows have them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecost.session import stage

_REQUEST = ["table_name", "id"]


@dataclass(frozen=True)
class Reference:
    """``child.column`` names the key of a row of ``parent``."""

    child: str
    column: str
    parent: str
    cascades: bool = False


def judge_deletes(tables: Mapping[str, DataFrame], requests: DataFrame, references: Sequence[Reference],
                  key: str = "id") -> tuple[DataFrame, dict[str, DataFrame]]:
    """``(report, remaining tables)`` for requested ``table_name`` and ``id``, each judged as if it were the only one.

    ``outcome`` is unknown (no such table or row), refused (a row that refers to the record, or to one that would go
    with it, doesn't allow it) or deleted; ``rows_removed`` counts the record and the rows that go with it.
    """
    asked = stage(requests.select(*_REQUEST).distinct())
    parents = {name: {r.parent for r in references if r.child == name} for name in tables}
    reached: dict[str, DataFrame] = {}  # per table: request and key of each row that it would remove
    for name in TopologicalSorter(parents).static_order():
        own = F.col(key).alias("_key")
        found = [tables[name].select(own).join(asked.where(F.col("table_name") == name).withColumn("_key", F.col("id")), "_key")]
        for r in (r for r in references if r.child == name and r.cascades):
            above = reached[r.parent].withColumnRenamed("_key", "_parent")
            found.append(tables[name].select(own, F.col(r.column).alias("_parent")).join(above, "_parent").drop("_parent"))
        rows = reduce(DataFrame.unionByName, found)
        reached[name] = stage(rows.distinct() if len(found) > 1 else rows)

    refused = [reached[r.parent].join(tables[r.child].select(F.col(r.column).alias("_key")).distinct(), "_key", "left_semi").select(*_REQUEST)
               for r in references if not r.cascades]
    refused = reduce(DataFrame.unionByName, refused, asked.limit(0)).distinct().withColumn("_refused", F.lit(True))
    removed = reduce(DataFrame.unionByName, reached.values()).groupBy(*_REQUEST).agg(F.count(F.lit(1)).alias("_rows"))
    outcome = F.when(F.col("_rows").isNull(), "unknown").when(F.col("_refused"), "refused").otherwise("deleted")
    report = stage(asked.join(removed, _REQUEST, "left").join(refused, _REQUEST, "left").select(
        *_REQUEST, outcome.alias("outcome"), F.when(outcome == "deleted", F.col("_rows")).otherwise(0).alias("rows_removed")))

    granted = report.where(F.col("outcome") == "deleted")
    remaining = {}
    for name, table in tables.items():
        gone = reached[name].join(granted, _REQUEST, "left_semi").select(F.col("_key").alias(key))
        remaining[name] = table.join(gone, key, "left_anti").select(*table.columns)
    return report, remaining
