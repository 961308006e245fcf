"""Requested deletes of time-tracking records, with the rows that go with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.operators.references import Reference, judge_deletes
from timecost.plans.sync import stored_tables, sync_all
from timecost.session import new_run_dir
from timecost.sources.feeds import Tables
from timecost.sources.tables import materialize_all

#: What the time-tracking tables refer to.
REFERENCES = [
    Reference("payroll_rates", "id", "employee_user", cascades=True),
    Reference("time_off_accrual", "id", "employee_user", cascades=True),
    Reference("timesheet", "emp_id", "employee_user"),
    Reference("time_off_requests", "e_id", "employee_user"),
    Reference("time_off_requests", "p_id", "time_off_policies", cascades=True),
    Reference("time_off_policies", "w_id", "workspace", cascades=True),
    Reference("project", "client_id", "client"),
    Reference("entry", "project_id", "project"),
    Reference("expense", "project_id", "project"),
    Reference("entry", "time_sheet_id", "timesheet"),
    Reference("expense", "timesheet_id", "timesheet"),
    Reference("expense", "category_id", "expense_category", cascades=True),
]
#: Requests about units of the daily sheets are another register's.
UNIT_TABLE = "working_unit"


def run_delete_records(spark: SparkSession, tables_dir: str, state_dir: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Judge the landed delete requests against the synced tables, and write the report and the remaining tables.

    ``state_dir`` holds a sync's tables, which stay as they are; without it the feeds are synced first.
    """
    if state_dir is None:
        state_dir = new_run_dir(spark, "sync")
        sync_all(spark, tables_dir, state_dir)
    requests = Tables(spark, tables_dir).record_requests.where(F.col("new_id").isNull() & (F.col("table_name") != UNIT_TABLE))
    report, remaining = judge_deletes(stored_tables(spark, state_dir), requests, REFERENCES)
    return materialize_all({"delete_report": report, **remaining}, out_dir or new_run_dir(spark, "delete_records"))["delete_report"]
