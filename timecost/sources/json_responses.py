"""Responses of the web service as JSON text, one object each, in the service's own field names.

A text is read with the schema that its feed declares, so the order of fields, unknown fields and white space don't
matter.  Texts that aren't one whole JSON object, such as those of a broken transfer, are set apart as they landed.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from timecost.operators.constraints import Checked
from timecost.schemas import FEEDS
from timecost.session import stage

#: Columns that the landing adds to a response.
LANDING_COLUMNS = ["fetched_at", "workspace_id", "position"]


def service_names(kind: DataType) -> DataType:
    """A type with its field names in the service's camel case: ``date_range`` is ``dateRange``."""
    if isinstance(kind, ArrayType):
        return ArrayType(service_names(kind.elementType), kind.containsNull)
    if not isinstance(kind, StructType):
        return kind
    first_rest = [(f, *f.name.split("_")) for f in kind.fields]
    return StructType([StructField(first + "".join(r.capitalize() for r in rest), service_names(f.dataType), True) for f, first, *rest in first_rest])


def response_schema(feed: str) -> StructType:
    """What a response of ``feed`` holds, under the feed's own names."""
    return StructType([f for f in FEEDS[feed].fields if f.name not in LANDING_COLUMNS])


def is_one_object(text: Column) -> Column:
    """Whether a text is one whole JSON object and nothing else: then it is the only element of an array."""
    listed = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    return F.coalesce(text.rlike(r"^\s*\{") & (listed == 1), F.lit(False))


def read_responses(landed: DataFrame, feed: str) -> Checked:
    """Rows of ``feed`` from landed texts (``response`` beside the landing's columns), and the damaged texts.

    Both come from one stored table, so each text is checked and parsed once.
    """
    schema = response_schema(feed)
    checked = landed.withColumn("_whole", is_one_object(F.col("response")))
    read = checked.withColumn("_read", F.from_json(F.when(F.col("_whole"), F.col("response")), service_names(schema)).cast(schema))
    columns = [F.col(f.name) if f.name in LANDING_COLUMNS else F.col(f"_read.{f.name}") for f in FEEDS[feed].fields]
    stored = stage(read.select(*columns, F.when(~F.col("_whole"), F.struct(*landed.columns)).alias("_damaged")))
    damaged = stored.where("_damaged is not null").select("_damaged.*", F.lit("not one JSON object").alias("reason"))
    return Checked(stored.where("_damaged is null").drop("_damaged"), damaged)


class JsonTables:
    """Feeds read from landed JSON: ``JsonTables({"user_feed": texts, ...}).user_feed``.  Each text is parsed once."""

    def __init__(self, landed: dict[str, DataFrame]):
        self.landed = landed

    @cached_property
    def loads(self) -> dict[str, Checked]:
        return {feed: read_responses(texts, feed) for feed, texts in self.landed.items()}

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEEDS and name in self.loads:
            return self.loads[name].rows
        raise AttributeError(name)
