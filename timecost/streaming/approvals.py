"""Streaming ingestion of landed approvals into timesheets and entries."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.plans import timetracking as tt
from timecost.schemas import APPROVAL_FEED
from timecost.session import new_run_dir
from timecost.sources.feeds import Tables
from timecost.sources.tables import materialize
from timecost.streaming.runner import drain, feed_source, read_epochs, write_epoch


def ingest_approvals(spark: SparkSession, source: str, users: DataFrame, projects: DataFrame, state_dir: str,
                     max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream ``source`` (landed approvals) into stored ``(timesheets, entries)``."""
    ts_dir = os.path.join(state_dir, "timesheet_candidates")
    en_dir = os.path.join(state_dir, "entry_candidates")
    empty = spark.createDataFrame([], APPROVAL_FEED)
    ts_schema = tt.earliest_timesheets(tt.timesheet_occurrences(empty)).schema
    en_schema = tt.earliest_entries(tt.entry_occurrences(empty)).schema

    def handle(batch: DataFrame, epoch_id: int) -> None:
        write_epoch(tt.earliest_timesheets(tt.timesheet_occurrences(batch)), ts_dir, epoch_id)
        write_epoch(tt.earliest_entries(tt.entry_occurrences(batch)), en_dir, epoch_id)

    drain(spark, source, APPROVAL_FEED, os.path.join(state_dir, "checkpoint"), handle, max_files_per_trigger)
    timesheets = tt.validate_timesheets(tt.earliest_timesheets(read_epochs(spark, ts_dir, ts_schema)), users).rows
    timesheets = materialize(timesheets, os.path.join(state_dir, "timesheet"), "overwrite")
    entries = tt.validate_entries(tt.earliest_entries(read_epochs(spark, en_dir, en_schema)), timesheets, projects).rows
    entries = materialize(entries, os.path.join(state_dir, "entry"), "overwrite")
    return timesheets, entries


def timesheet_entry_counts(timesheets: DataFrame, entries: DataFrame) -> DataFrame:
    counts = entries.groupBy(F.col("time_sheet_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    return timesheets.join(counts, "id", "left").select(
        "id", "emp_id", "start_time", F.coalesce("_n", F.lit(0)).cast("bigint").alias("entry_count"))


def run_stream_approval_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    """Load reference tables as batch tables, stream the approvals, report entries per timesheet."""
    state_dir = state_dir or new_run_dir(spark, "stream_approval_ingest")
    feeds = Tables(spark, tables_dir)
    users = materialize(tt.load_users_and_rates(feeds.user_feed).users, os.path.join(state_dir, "employee_user"),
                        "overwrite")
    clients = tt.load_clients(feeds.client_feed).rows
    projects = materialize(tt.load_projects(feeds.project_feed, clients).rows, os.path.join(state_dir, "project"),
                           "overwrite")
    timesheets, entries = ingest_approvals(spark, source or feed_source(tables_dir, "approval_feed"),
                                           users, projects, state_dir)
    return timesheet_entry_counts(timesheets, entries)
