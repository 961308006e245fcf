"""Groups of similar rows: pairwise comparison within bounded parts, and connected components of the links."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecost.session import stage

#: Rows of one group that are compared in one task.
BLOCK = 2048


def in_blocks(members: DataFrame, group: str, by: str = "doc_id") -> DataFrame:
    """Deal groups into tasks: ``part`` is the group, or for a group over BLOCK rows a pair of its blocks."""
    sizes = members.groupBy(group).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("_blocks"))
    own = F.pmod(F.xxhash64(by), F.col("_blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1))
    return (members.join(sizes, group).withColumn("_own", own).withColumn("_other", other)
            .withColumn("part", F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other")))
            .drop("_blocks", "_own", "_other"))


def spanning_links(part: np.ndarray, similar: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the similar pairs of rows that share a ``part``; rows are sorted by it.

    ``similar`` says for two arrays of row numbers which pairs are links.  Rows that are connected already
    aren't compared any more.
    """
    parent, found = np.arange(len(part)), []
    left = np.arange(len(part))
    for step in range(1, len(part)):
        left = left[left + step < len(part)]
        left = left[part[left] == part[left + step]]
        if not len(left):
            break
        apart = left[parent[left] != parent[left + step]]
        for at in range(0, len(apart), 8192):
            a = apart[at:at + 8192]
            links = a[similar(a, a + step)].tolist()
            for i, j in ((i, i + step) for i in links):
                while parent[i] != i:
                    i = parent[i]
                while parent[j] != j:
                    j = parent[j]
                if i != j:
                    parent[max(i, j)] = min(i, j)
                    found.append((i, j))
        while (parent != (up := parent[parent])).any():
            parent = up
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its smallest node.

    Each round maps every node to the smallest of itself and its neighbours and keeps the edges that still
    join two different nodes.  Stars vanish in one round and long chains shrink by a constant factor.
    """
    maps = []
    edges = stage(edges.select("a", "b").where("a <> b").distinct())
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")))
        maps.append(nearest)
        left = nearest.select(F.col("node").alias("a"), F.col("component").alias("ca"))
        right = nearest.select(F.col("node").alias("b"), F.col("component").alias("cb"))
        edges = stage(edges.join(left, "a").join(right, "b").where("ca <> cb")
                      .select(F.least("ca", "cb").alias("a"), F.greatest("ca", "cb").alias("b")).distinct())
        if edges.isEmpty():
            break
    labels = maps.pop()
    while maps:
        later = labels.select(F.col("node").alias("component"), F.col("component").alias("final"))
        labels = maps.pop().join(later, "component", "left").select("node", F.coalesce("final", "component").alias("component"))
    return labels
