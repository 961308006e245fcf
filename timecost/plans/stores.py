"""The loaded time-tracking and daily-sheet tables of one feed folder, derived lazily.

Jobs ask for the tables they need; each is a DataFrame plan over the landed
feeds, built once per job so shared inputs are planned (and reused) once.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from timecost.plans import timetracking as tt
from timecost.session import stage
from timecost.sources.feeds import Tables


class TimeTracking:
    """Loaded time-tracking tables of one folder of landed feeds."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.feeds = Tables(spark, tables_dir)

    @cached_property
    def workspace_load(self):
        return tt.load_workspaces(self.feeds.workspace_feed)

    @cached_property
    def user_load(self) -> tt.UserLoad:
        return tt.load_users_and_rates(self.feeds.user_feed)

    @cached_property
    def users(self) -> DataFrame:
        return stage(self.user_load.users)

    @cached_property
    def client_load(self):
        return tt.load_clients(self.feeds.client_feed)

    @property
    def clients(self) -> DataFrame:
        return self.client_load.rows

    @cached_property
    def project_load(self):
        return tt.load_projects(self.feeds.project_feed, self.clients)

    @cached_property
    def projects(self) -> DataFrame:
        return stage(self.project_load.rows)

    @cached_property
    def policy_load(self):
        return tt.load_policies(self.feeds.policy_feed)

    @property
    def policies(self) -> DataFrame:
        return self.policy_load.rows

    @cached_property
    def timesheet_load(self):
        return tt.load_timesheets(self.feeds.approval_feed, self.users)

    @cached_property
    def timesheets(self) -> DataFrame:
        return stage(self.timesheet_load.rows)

    @cached_property
    def entry_load(self):
        return tt.load_entries(self.feeds.approval_feed, self.timesheets, self.projects)

    @cached_property
    def entries(self) -> DataFrame:
        return stage(self.entry_load.rows)

    @cached_property
    def billed_entries(self) -> DataFrame:
        """Stored entries with the columns that billing needs."""
        return stage(tt.load_entries(self.feeds.approval_feed, self.timesheets, self.projects, tt.BILLED_COLUMNS).rows)

    @cached_property
    def expense_load(self) -> tt.ExpenseLoad:
        return tt.load_expenses(self.feeds.approval_feed, self.timesheets, self.projects)

    @cached_property
    def time_off_load(self):
        return tt.load_time_off(self.feeds.time_off_feed, self.users, self.policies)

    @cached_property
    def balances(self) -> DataFrame:
        return tt.time_off_balances(self.feeds.time_off_feed, self.users)
