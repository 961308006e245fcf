"""Landed calendar samples: JSON arrays of midnight timestamps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

CALENDAR_JSON = StructType([StructField("CALENDAR_DAY", StringType())])


def read_calendar_json(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read JSON arrays of ``{"CALENDAR_DAY": "2024-01-23T00:00:00"}`` into calendar days.

    A top-level array yields one row per element.  Use ``multi_line`` for
    pretty-printed files holding one array each.
    """
    raw = spark.read.schema(CALENDAR_JSON).option("multiLine", multi_line).json(path)
    text = F.col("CALENDAR_DAY")
    day = F.when(text.rlike(r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}:\d{2}(\.\d+)?)?$"),
                 F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd"))
    return raw.select(day.alias("calendar_day"))
