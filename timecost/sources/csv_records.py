"""Reading CSV files whose records must keep their order and may hold line breaks.

Spark's CSV source reads files in parallel only if every line is a record, and gives no order.  Here the lines are read
in parallel, and whether a line begins a record follows from the number of quotes before it: lines are counted within
their split of a file, and splits are shifted by the totals of the ones before them (a table with one row per split).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.session import stage

_SPLIT = ["file", "block"]


def _totals_before(lines: DataFrame, **values: Column) -> DataFrame:
    """Add the totals of ``values`` over all lines before each line."""
    lines = lines.withColumns({f"_{name}": v for name, v in values.items()})
    before = Window.partitionBy(*_SPLIT).orderBy("line").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.orderBy(*_SPLIT).rowsBetween(Window.unboundedPreceding, -1)
    splits = lines.groupBy(*_SPLIT).agg(*[F.sum(f"_{name}").alias(f"_{name}") for name in values])
    splits = splits.select(*_SPLIT, *[F.coalesce(F.sum(f"_{name}").over(earlier), F.lit(0)).alias(f"_{name}_before") for name in values])
    counted = lines.withColumns({name: F.coalesce(F.sum(f"_{name}").over(before), F.lit(0)) for name in values}).join(F.broadcast(splits), _SPLIT)
    return counted.withColumns({name: F.col(name) + F.col(f"_{name}_before") for name in values}).drop(*[f"_{n}{end}" for n in values for end in ("", "_before")])


def read_csv_records(spark: SparkSession, path: str) -> DataFrame:
    """The records of the files at ``path``, in order of file names: ``record`` from 0, ``breaks`` and ``text``.

    A blank line between records isn't one; ``breaks`` counts those before the record.
    """
    text = F.col("value")
    lines = stage(spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("line"), "value"))
    lines = _totals_before(lines, quotes=F.length(text) - F.length(F.replace(text, F.lit('"'), F.lit(""))))
    outside = F.col("quotes") % 2 == 0
    blank = outside & (text == "")
    lines = _totals_before(lines.withColumn("_begins", outside & ~blank), record=F.col("_begins").cast("long"), breaks=blank.cast("long"))
    # A record's further lines come after its first one was counted.
    number = F.when(F.col("_begins"), F.col("record")).otherwise(F.col("record") - 1)
    parts = lines.where(~blank).groupBy(number.alias("record")).agg(
        F.min("breaks").alias("breaks"), F.sort_array(F.collect_list(F.struct(*_SPLIT, "line", "value"))).alias("_lines"))
    return parts.select("record", "breaks", F.array_join("_lines.value", "\n").alias("text"))


def csv_fields(text: Column | str, schema: str) -> Column:
    """The fields of one record as a struct; empty fields are null."""
    return F.from_csv(text, schema, {"quote": '"', "escape": '"', "multiLine": "true", "emptyValue": ""})
