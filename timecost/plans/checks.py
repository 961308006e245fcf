"""Per-row normalisation views and consistency checks over the landed and loaded tables."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.functions.parsing import (
    elapsed_days, iso_duration_hours, service_time, utc_wall_clock, wall_clock_literal,
)
from timecost.functions.text import split_title_code, split_title_name
from timecost.plans import timetracking as tt
from timecost.plans.stores import TimeTracking
from timecost.sources.feeds import Tables

RUN_AS_OF = datetime(2026, 7, 1)
TIME_OFF_WINDOW_DAYS = 14


def split_project_titles(project_feed: DataFrame) -> DataFrame:
    return project_feed.select("id", F.col("name").alias("title"), split_title_code("name").alias("code"),
                               split_title_name("name").alias("name"))


def extract_pay_fields(user_feed: DataFrame) -> DataFrame:
    return tt.pay_fields(user_feed).select("id", "fetched_at", "hourly", "rate_cost")


def _entry_occurrences(approval_feed: DataFrame) -> DataFrame:
    return approval_feed.select(F.explode("entries").alias("e"))


def normalize_durations(approval_feed: DataFrame) -> DataFrame:
    text = F.col("e")["time_interval"]["duration"]
    return _entry_occurrences(approval_feed).select(
        F.col("e")["id"].alias("entry_id"), text.alias("duration_text"), iso_duration_hours(text).alias("hours"))


def normalize_timestamps(approval_feed: DataFrame) -> DataFrame:
    ti = F.col("e")["time_interval"]
    return _entry_occurrences(approval_feed).select(
        F.col("e")["id"].alias("entry_id"), ti["start"].alias("start_text"), ti["end"].alias("end_text"),
        service_time(ti["start"]).alias("start_time"), service_time(ti["end"]).alias("end_time"))


def timesheet_reconciliation(timesheets: DataFrame, entries: DataFrame) -> DataFrame:
    """Timesheets whose reported approved hours differ from their stored entries' hours."""
    hours = entries.groupBy(F.col("time_sheet_id").alias("id")).agg(F.sum("duration").alias("_h"))
    out = timesheets.select("id", F.col("approved_time").alias("reported")).join(hours, "id", "left")
    out = out.select("id", "reported",
                     F.coalesce("_h", F.lit(0)).cast("decimal(22,6)").alias("entry_hours"))
    out = out.withColumn("diff", (F.col("reported") - F.col("entry_hours")).cast("decimal(23,6)"))
    return out.filter(F.col("diff").isNull() | (F.col("diff") != 0))


def expense_total_check(timesheets: DataFrame, expenses: DataFrame) -> DataFrame:
    sums = expenses.groupBy(F.col("timesheet_id").alias("id")).agg(F.sum("total").alias("_s"))
    out = timesheets.select("id", F.col("expense_total").alias("reported")).join(sums, "id", "left")
    out = out.select("id", "reported", F.coalesce("_s", F.lit(0)).cast("decimal(20,2)").alias("summed"))
    out = out.withColumn("diff", (F.col("reported") - F.col("summed")).cast("decimal(21,2)"))
    return out.filter(F.col("diff").isNull() | (F.col("diff") != 0))


def late_approvals(approval_feed: DataFrame) -> DataFrame:
    """Approved records never loaded: every landing came after the look-back."""
    ar = F.col("approval_request")
    rows = approval_feed.filter((ar["status"] == F.lit(tt.APPROVED)) & ar["id"].isNotNull()).select(
        ar["id"].alias("id"), ar["creator"]["user_id"].alias("emp_id"),
        service_time(ar["date_range"]["start"]).alias("start_time"),
        utc_wall_clock("fetched_at").alias("fetched"))
    passes = F.coalesce(F.col("start_time") >= F.timestamp_add("DAY", F.lit(-tt.LOOK_BACK_DAYS), F.col("fetched")),
                        F.lit(False))
    agg = rows.groupBy("id").agg(
        F.max(passes.cast("int")).alias("_passes"),
        F.min_by(F.struct("emp_id", "start_time", "fetched"), F.struct("fetched", "emp_id", "start_time")).alias("_f"))
    late = agg.filter(F.col("_passes") == 0)
    return late.select("id", F.col("_f.emp_id").alias("emp_id"), F.col("_f.start_time").alias("start_time"),
                       F.col("_f.fetched").alias("first_fetched"),
                       elapsed_days(F.col("_f.start_time"), F.col("_f.fetched")).alias("days_late"))


def time_off_in_window(requests: DataFrame, as_of: datetime = RUN_AS_OF,
                       days: int = TIME_OFF_WINDOW_DAYS) -> DataFrame:
    lo = wall_clock_literal(as_of - timedelta(days=days))
    hi = wall_clock_literal(as_of)
    hit = (F.col("start_date") <= hi) & (F.col("end_date") >= lo)
    return requests.filter(hit).select("id", "e_id", "p_id", "start_date", "end_date")


# --- jobs --------------------------------------------------------------------

def run_split_project_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_project_titles(Tables(spark, tables_dir).project_feed)


def run_extract_pay_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    return extract_pay_fields(Tables(spark, tables_dir).user_feed)


def run_normalize_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_durations(Tables(spark, tables_dir).approval_feed)


def run_normalize_timestamps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_timestamps(Tables(spark, tables_dir).approval_feed)


def run_timesheet_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return timesheet_reconciliation(t.timesheets, t.billed_entries)


def run_expense_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return expense_total_check(t.timesheets, t.expense_load.expenses)


def run_late_approvals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_approvals(Tables(spark, tables_dir).approval_feed)


def run_time_off_in_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return time_off_in_window(TimeTracking(spark, tables_dir).time_off_load.rows)
