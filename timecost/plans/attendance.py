"""Hours that employees worked and were on leave, per local day."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from timecost.plans import timetracking as tt
from timecost.plans.stores import TimeTracking

LOCAL_ZONE = "US/Mountain"
WORK_TYPE = "REGULAR"
WORK_COLUMNS = ["id", "time_sheet_id", "project_id", "type", "start_time", "end_time"]


def split_days(periods: DataFrame, zone: str = LOCAL_ZONE, first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    """``periods`` (start_time and end_time in UTC, any other columns) cut at each local midnight, with their ``day``.

    A day lasts from one local midnight to the next, so it has 23 or 25 hours when clocks change.  Periods that lack a
    time or don't end after their start give no rows.
    """
    def local_day(time: str) -> Column:
        return F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), F.col(time)))

    def midnight(day: Column) -> Column:
        return F.convert_timezone(F.lit(zone), F.lit("UTC"), day.cast("timestamp_ntz"))

    # greatest and least skip nulls, so a missing bound restricts nothing
    ranged = periods.where(F.col("end_time") > F.col("start_time")).withColumns({
        "_first": F.greatest(local_day("start_time"), F.lit(first_day).cast("date")),
        "_last": F.least(local_day("end_time"), F.lit(last_day).cast("date"))})
    days = ranged.where("_first <= _last").withColumn("day", F.explode(F.sequence("_first", "_last"))).drop("_first", "_last")
    cut = days.withColumns({"start_time": F.greatest("start_time", midnight(F.col("day"))),
                            "end_time": F.least("end_time", midnight(F.date_add("day", 1)))})
    return cut.where(F.col("end_time") > F.col("start_time"))


def _hours(condition: Column) -> Column:
    """Summed microseconds ``_span`` as hours, rounded half-up once: a millionth of an hour has 3600 of them."""
    micros = F.coalesce(F.sum(F.when(condition, F.col("_span"))), F.lit(0)) + 1800
    return (F.floor(micros / 3600).cast("decimal(18,0)") / 1_000_000).cast("decimal(12,6)")


def attendance_calendar(work: DataFrame, leave: DataFrame, members: Sequence[str] | None = None, first_day: date | None = None,
                        last_day: date | None = None, zone: str = LOCAL_ZONE) -> DataFrame:
    """Hours worked, entered twice, on leave, and worked while on leave, per employee and local day.

    ``work`` and ``leave`` hold periods: emp_id, start_time and end_time.  Starts and ends are counted per moment and
    added up in order of time, so overlapping periods are never paired with each other.
    """
    both = (work.select("emp_id", "start_time", "end_time", F.lit(1).alias("_work"), F.lit(0).alias("_leave"))
            .unionByName(leave.select("emp_id", "start_time", "end_time", F.lit(0).alias("_work"), F.lit(1).alias("_leave")))
            .where(F.col("emp_id").isNotNull()))
    if members is not None:
        both = both.where(F.col("emp_id").isin(list(members)))
    ends = F.explode(F.array(F.struct(F.col("start_time").alias("at"), F.lit(1).alias("step")), F.struct(F.col("end_time").alias("at"), F.lit(-1).alias("step"))))
    moments = (split_days(both, zone, first_day, last_day).select("emp_id", "day", "_work", "_leave", ends.alias("e"))
               .groupBy("emp_id", "day", F.col("e.at").alias("at"))
               .agg(F.sum(F.col("_work") * F.col("e.step")).alias("_work"), F.sum(F.col("_leave") * F.col("e.step")).alias("_leave")))
    in_order = Window.partitionBy("emp_id", "day").orderBy("at")
    spans = moments.select("emp_id", "day", F.sum("_work").over(in_order).alias("_work"), F.sum("_leave").over(in_order).alias("_leave"),
                           F.timestamp_diff("MICROSECOND", F.col("at"), F.lead("at").over(in_order)).alias("_span"))
    works, away = F.col("_work") > 0, F.col("_leave") > 0
    return spans.groupBy("emp_id", "day").agg(_hours(works).alias("worked"), _hours(F.col("_work") > 1).alias("doubled"),
                                              _hours(away).alias("on_leave"), _hours(works & away).alias("conflict"))


def run_attendance_calendar(spark: SparkSession, tables_dir: str, members: Sequence[str] | None = None,
                            first_day: date | None = None, last_day: date | None = None) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    entries = tt.load_entries(t.feeds.approval_feed, t.timesheets, t.projects, WORK_COLUMNS).rows.where(F.col("type") == WORK_TYPE)
    work = entries.join(t.timesheets.select(F.col("id").alias("time_sheet_id"), "emp_id"), "time_sheet_id")
    leave = t.time_off_load.rows.select(F.col("e_id").alias("emp_id"), F.col("start_date").alias("start_time"), F.col("end_date").alias("end_time"))
    return attendance_calendar(work, leave, members, first_day, last_day)
