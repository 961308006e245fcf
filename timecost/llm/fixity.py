"""Fixity audit of archived web records: Merkle trees over two replicas, compared from the root down.

The records of an archive file are hashed and gathered in ordered ranges of offsets; ranges form files, and
files form ever larger runs until one root is left.  Replicas with equal roots are equal.  Otherwise only the
children of nodes that differ are compared, level by level, down to the damaged records.

Edge cases: a null payload counts as empty; a record that only one replica has is ``missing`` or ``extra``;
records stored twice at one place count once, and those without a file or an offset take no part; two empty replicas
are equal, and extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from timecost.session import stage

#: Bytes of an archive file that one leaf range spans, and files or runs of files below one node.
RANGE_BYTES = 1 << 20
FANOUT = 64


def archive_records(pages: DataFrame, per_file: int = 1000) -> DataFrame:
    """``pages`` as response records: (file, offset, page_id, payload), laid out by page_id.

    A file holds the pages of ``per_file`` neighbouring ids, and each record starts where the one before it ends.
    """
    body = F.coalesce("html", F.lit(""))
    head = F.concat(F.lit("WARC/1.1\r\nWARC-Type: response\r\nWARC-Target-URI: "), F.coalesce("url", F.lit("")),
                    F.lit("\r\nContent-Length: "), F.octet_length(body).cast("string"), F.lit("\r\n\r\n"))
    records = pages.select("page_id", F.floor(F.col("page_id") / per_file).alias("file"), F.concat(head, body, F.lit("\r\n\r\n")).alias("payload"))
    sizes = records.select("file", "page_id", F.octet_length("payload").cast("long").alias("size"))
    before = Window.partitionBy("file").orderBy("page_id").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("page_id", F.coalesce(F.sum("size").over(before), F.lit(0).cast("long")).alias("offset"))
    return records.join(offsets, "page_id").select("file", "offset", "page_id", "payload")


def _combined(*key: str) -> Column:
    """One digest over the digests of a node's children in their order."""
    children = F.array_sort(F.collect_set(F.struct(*key, "digest")))
    return F.sha2(F.concat_ws(",", F.transform(children, lambda c: F.concat_ws(":", *(c[k].cast("string") for k in key), c["digest"]))), 256)


def hash_tree(records: DataFrame) -> list[DataFrame]:
    """The levels of the tree from the records up; each has ``digest`` and, but for the top, the key of its parent."""
    leaves = stage(records.where("file is not null and offset is not null").select("file", "offset", F.floor(F.col("offset") / RANGE_BYTES).alias("range"),
                                  F.sha2(F.coalesce("payload", F.lit("")), 256).alias("digest")))
    ranges = leaves.groupBy("file", "range").agg(_combined("offset").alias("digest"))
    files = stage(ranges.groupBy(F.col("file").alias("node")).agg(_combined("range").alias("digest")))
    return [leaves, ranges, files]


def _grown(level: DataFrame) -> DataFrame:
    return stage(level.groupBy(F.floor(F.col("node") / FANOUT).alias("parent")).agg(_combined("node").alias("digest")).withColumnRenamed("parent", "node"))


def _differing(a: DataFrame, b: DataFrame, key: list[str], within: DataFrame | None, parent: Column | None) -> DataFrame:
    """Keys whose digests differ between the replicas, among the children of ``within``."""
    if within is not None:
        a, b = (t.withColumn("_up", parent).join(within.withColumnRenamed("node", "_up"), "_up", "left_semi") for t in (a, b))
    one, other = (t.select(*key, F.col("digest").alias(name)) for t, name in ((a, "_a"), (b, "_b")))
    return one.join(other, key, "full").where(~F.col("_a").eqNullSafe(F.col("_b")))


def audit(original: DataFrame, replica: DataFrame) -> DataFrame:
    """One row per record of (file, offset, payload) that differs: file, offset and status damaged, missing or extra."""
    one, other = hash_tree(original), hash_tree(replica)
    tops = [(one[2], other[2])]
    # Runs of files end up below node 0, and those with negative numbers below node -1.
    while any(not t.where("node not in (0, -1)").isEmpty() for t in tops[-1]):
        tops.append(tuple(_grown(t) for t in tops[-1]))
    nodes = None
    for a, b in reversed(tops):
        nodes = stage(_differing(a, b, ["node"], nodes, F.floor(F.col("node") / FANOUT)).select("node"))
    in_files = nodes.withColumnRenamed("node", "file")
    ranges = stage(reduce(lambda x, y: x.join(y, ["file", "range"], "full"), (
        t[1].join(in_files, "file", "left_semi").withColumnRenamed("digest", name) for t, name in ((one, "_a"), (other, "_b"))))
        .where(~F.col("_a").eqNullSafe(F.col("_b"))).select("file", "range"))
    records = [t[0].join(ranges, ["file", "range"], "left_semi").select("file", "offset", F.col("digest").alias(name)).distinct()
               for t, name in ((one, "_a"), (other, "_b"))]
    status = F.when(F.col("_b").isNull(), "missing").when(F.col("_a").isNull(), "extra").otherwise("damaged")
    return (records[0].join(records[1], ["file", "offset"], "full").where(~F.col("_a").eqNullSafe(F.col("_b")))
            .select("file", "offset", status.alias("status")))
