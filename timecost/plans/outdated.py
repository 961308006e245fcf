"""Stored time-tracking records that the service has changed since they first landed.

A sync inserts a record once and never updates it, so this is the list of what to correct by hand.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.plans import timetracking as tt
from timecost.plans.stores import TimeTracking


def _value(column: str) -> Column:
    """A value as text in which null differs from every other value."""
    return F.coalesce(F.concat(F.lit("="), F.col(column).cast("string")), F.lit(""))


def changed_records(landed: DataFrame, stored: DataFrame, columns: list[str]) -> DataFrame:
    """Records of ``stored`` (id) whose latest landing differs from the earliest: id, changed and latest_fetched.

    ``landed`` has id, fetched_at and ``columns`` as a load reads them.  A fetch can bring a record several times; a
    column has changed if none of the latest fetch's values is among those of the earliest.
    """
    landings = landed.groupBy("id", "fetched_at").agg(*[F.collect_set(_value(c)).alias(c) for c in columns])
    landing = F.struct("fetched_at", *columns)
    ends = landings.groupBy("id").agg(F.min(landing).alias("first"), F.max(landing).alias("last"))
    names = F.array_compact(F.array(*[F.when(~F.arrays_overlap(F.col("first")[c], F.col("last")[c]), F.lit(c)) for c in sorted(columns)]))
    return (ends.select("id", F.array_join(names, ",").alias("changed"), F.col("last.fetched_at").alias("latest_fetched"))
            .where("changed != ''").join(stored.select("id"), "id", "left_semi"))


def outdated_records(t: TimeTracking) -> DataFrame:
    """Changed records of all tables: table_name, id, changed (column names, joined by commas) and latest_fetched."""
    feeds = t.feeds
    people = tt.pay_fields(feeds.user_feed)
    tables = {
        "employee_user": (people, t.users, ["email", "name"]),
        "payroll_rates": (people, t.users, ["hourly", "rate_cost"]),
        "client": (feeds.client_feed, t.clients, None),
        "project": (tt.project_fields(feeds.project_feed, "fetched_at"), t.projects, None),
        "time_off_policies": (tt.policy_fields(feeds.policy_feed, "fetched_at"), t.policies, None),
        "timesheet": (tt.timesheet_occurrences(feeds.approval_feed), t.timesheets, None),
    }
    found = [changed_records(landed, stored, columns or [c for c in stored.columns if c != "id"]).select(F.lit(name).alias("table_name"), "*")
             for name, (landed, stored, columns) in tables.items()]
    return reduce(DataFrame.unionByName, found)


def run_outdated_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return outdated_records(TimeTracking(spark, tables_dir))
