"""Streaming ingestion of landed time-off responses into requests and balances."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from timecost.plans import timetracking as tt
from timecost.schemas import TIME_OFF_FEED
from timecost.session import new_run_dir
from timecost.sources.feeds import Tables
from timecost.sources.tables import materialize
from timecost.streaming.runner import drain, feed_source, read_epochs, write_epoch


def ingest_time_off(spark: SparkSession, source: str, users: DataFrame, policies: DataFrame, state_dir: str,
                    max_files_per_trigger: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Stream ``source`` into stored ``(requests, balances)``."""
    req_dir = os.path.join(state_dir, "request_candidates")
    bal_dir = os.path.join(state_dir, "balance_candidates")
    empty = tt.approved_time_off(spark.createDataFrame([], TIME_OFF_FEED))
    req_schema = tt.earliest_requests(empty).schema
    bal_schema = tt.earliest_balances(empty).schema

    def handle(batch: DataFrame, epoch_id: int) -> None:
        occ = tt.approved_time_off(batch)
        write_epoch(tt.earliest_requests(occ), req_dir, epoch_id)
        # Users are looked up once, when the table is read: here every batch would send them to all tasks.
        write_epoch(tt.earliest_balances(occ), bal_dir, epoch_id)

    drain(spark, source, TIME_OFF_FEED, os.path.join(state_dir, "checkpoint"), handle, max_files_per_trigger)
    requests = tt.validate_requests(tt.earliest_requests(read_epochs(spark, req_dir, req_schema)), users, policies).rows
    requests = materialize(requests, os.path.join(state_dir, "time_off_requests"), "overwrite")
    balances = tt.balance_rows(tt.first_balances(read_epochs(spark, bal_dir, bal_schema), users))
    balances = materialize(balances, os.path.join(state_dir, "time_off_accrual"), "overwrite")
    return requests, balances


def run_stream_time_off_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None,
                               source: str | None = None) -> DataFrame:
    state_dir = state_dir or new_run_dir(spark, "stream_time_off_ingest")
    feeds = Tables(spark, tables_dir)
    users = materialize(tt.load_users_and_rates(feeds.user_feed).users, os.path.join(state_dir, "employee_user"),
                        "overwrite")
    policies = materialize(tt.load_policies(feeds.policy_feed).rows, os.path.join(state_dir, "time_off_policies"),
                           "overwrite")
    requests, _ = ingest_time_off(spark, source or feed_source(tables_dir, "time_off_feed"), users, policies, state_dir)
    return requests
