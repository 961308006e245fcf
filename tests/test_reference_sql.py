"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, data_dir, duck
from timecost.plans import billing, checks, reference_sql as ref, sheet_jobs, sync
from timecost.streaming import approvals as stream_approvals
from timecost.streaming import sheet_lines as stream_lines
from timecost.streaming import time_off as stream_time_off

CASES = {
    "load_users_and_rates": (sync.run_load_users_and_rates, ref.LOAD_USERS_AND_RATES),
    "load_clients": (sync.run_load_clients, ref.LOAD_CLIENTS),
    "load_projects": (sync.run_load_projects, ref.LOAD_PROJECTS),
    "load_timesheets": (sync.run_load_timesheets, ref.LOAD_TIMESHEETS),
    "load_entries": (sync.run_load_entries, ref.LOAD_ENTRIES),
    "billable_lines": (billing.run_billable_lines, ref.BILLABLE_LINES),
    "invoice_lines": (billing.run_invoice_lines, ref.INVOICE_LINES),
    "load_workspaces": (sync.run_load_workspaces, ref.LOAD_WORKSPACES),
    "lookup_workspace": (sync.run_lookup_workspace, ref.LOOKUP_WORKSPACE),
    "load_policies": (sync.run_load_policies, ref.LOAD_POLICIES),
    "load_expenses": (sync.run_load_expenses, ref.LOAD_EXPENSES),
    "load_time_off": (sync.run_load_time_off, ref.LOAD_TIME_OFF),
    "time_off_balances": (sync.run_time_off_balances, ref.TIME_OFF_BALANCES),
    "time_off_in_window": (checks.run_time_off_in_window, ref.TIME_OFF_IN_WINDOW),
    "expense_total_check": (checks.run_expense_total_check, ref.EXPENSE_TOTAL_CHECK),
    "late_approvals": (checks.run_late_approvals, ref.LATE_APPROVALS),
    "active_projects": (billing.run_active_projects, ref.ACTIVE_PROJECTS),
    "billing_by_client_month": (billing.run_billing_by_client_month, ref.BILLING_BY_CLIENT_MONTH),
    "timesheet_reconciliation": (checks.run_timesheet_reconciliation, ref.TIMESHEET_RECONCILIATION),
    "employee_timesheets": (billing.run_employee_timesheets, ref.EMPLOYEE_TIMESHEETS),
    "split_project_titles": (checks.run_split_project_titles, ref.SPLIT_PROJECT_TITLES),
    "normalize_durations": (checks.run_normalize_durations, ref.NORMALIZE_DURATIONS),
    "current_sheets": (sheet_jobs.run_current_sheets, ref.CURRENT_SHEETS),
    "next_sheet_numbers": (sheet_jobs.run_next_sheet_numbers, ref.NEXT_SHEET_NUMBERS),
    "duplicate_sheet_keys": (sheet_jobs.run_duplicate_sheet_keys, ref.DUPLICATE_SHEET_KEYS),
    "calendar_days": (sheet_jobs.run_calendar_days, ref.CALENDAR_DAYS),
    "rate_history": (sheet_jobs.run_rate_history, ref.RATE_HISTORY),
    "current_rates": (sheet_jobs.run_current_rates, ref.CURRENT_RATES),
    "duplicate_open_rates": (sheet_jobs.run_duplicate_open_rates, ref.DUPLICATE_OPEN_RATES),
    "merged_rate_book": (sheet_jobs.run_merged_rate_book, ref.MERGED_RATE_BOOK),
    "unit_domain_violations": (sheet_jobs.run_unit_domain_violations, ref.UNIT_DOMAIN_VIOLATIONS),
    "register_units": (sheet_jobs.run_register_units, ref.REGISTER_UNITS),
    "unit_titles": (sheet_jobs.run_unit_titles, ref.UNIT_TITLES),
    "route_subtypes": (sheet_jobs.run_route_subtypes, ref.ROUTE_SUBTYPES),
    "append_sheet_lines": (sheet_jobs.run_append_sheet_lines, ref.APPEND_SHEET_LINES),
    "orphan_sheet_lines": (sheet_jobs.run_orphan_sheet_lines, ref.ORPHAN_SHEET_LINES),
    "subcontract_amounts": (sheet_jobs.run_subcontract_amounts, ref.SUBCONTRACT_AMOUNTS),
    "employee_rates": (sheet_jobs.run_employee_rates, ref.EMPLOYEE_RATES),
    "current_employee_rates": (sheet_jobs.run_current_employee_rates, ref.CURRENT_EMPLOYEE_RATES),
    "employee_roster": (sheet_jobs.run_employee_roster, ref.EMPLOYEE_ROSTER),
    "equipment_roster": (sheet_jobs.run_equipment_roster, ref.EQUIPMENT_ROSTER),
    "third_party_roster": (sheet_jobs.run_third_party_roster, ref.THIRD_PARTY_ROSTER),
    "labour_sheet": (sheet_jobs.run_labour_sheet, ref.LABOUR_SHEET),
    "equipment_sheet": (sheet_jobs.run_equipment_sheet, ref.EQUIPMENT_SHEET),
    "rate_as_of_day": (sheet_jobs.run_rate_as_of_day, ref.RATE_AS_OF_DAY),
    "daily_hours": (sheet_jobs.run_daily_hours, ref.DAILY_HOURS),
    "lines_outside_rates": (sheet_jobs.run_lines_outside_rates, ref.LINES_OUTSIDE_RATES),
    "top_units_by_hours": (sheet_jobs.run_top_units_by_hours, ref.TOP_UNITS_BY_HOURS),
    "period_payout": (sheet_jobs.run_period_payout, ref.PERIOD_PAYOUT),
    "sheet_payout": (sheet_jobs.run_sheet_payout, ref.SHEET_PAYOUT),
    "open_rates": (sheet_jobs.run_open_rates, ref.OPEN_RATES),
    "version_rates": (sheet_jobs.run_version_rates, ref.VERSION_RATES),
    "delete_idle_units": (sheet_jobs.run_delete_idle_units, ref.DELETE_IDLE_UNITS),
    "purge_sheets_before": (sheet_jobs.run_purge_sheets_before, ref.PURGE_SHEETS_BEFORE),
    "number_sheets": (sheet_jobs.run_number_sheets, ref.NUMBER_SHEETS),
    "overlapping_rate_periods": (sheet_jobs.run_overlapping_rate_periods, ref.OVERLAPPING_RATE_PERIODS),
    "update_current_rates": (sheet_jobs.run_update_current_rates, ref.UPDATE_CURRENT_RATES),
    "delete_orphan_rates": (sheet_jobs.run_delete_orphan_rates, ref.DELETE_ORPHAN_RATES),
    "role_rates": (sheet_jobs.run_role_rates, ref.ROLE_RATES),
    "days_with_sheets": (sheet_jobs.run_days_with_sheets, ref.DAYS_WITH_SHEETS),
    "project_sheet_dates": (sheet_jobs.run_project_sheet_dates, ref.PROJECT_SHEET_DATES),
    "sheets_for_day": (sheet_jobs.run_sheets_for_day, ref.SHEETS_FOR_DAY),
    "stream_approval_ingest": (stream_approvals.run_stream_approval_ingest, ref.STREAM_APPROVAL_INGEST),
    "stream_time_off_ingest": (stream_time_off.run_stream_time_off_ingest, ref.STREAM_TIME_OFF_INGEST),
    "stream_sheet_lines_costing": (stream_lines.run_stream_sheet_lines_costing, ref.STREAM_SHEET_LINES_COSTING),
    "resync_after_stop": (sync.run_resync_after_stop, ref.RESYNC_AFTER_STOP),
    "extract_pay_fields": (checks.run_extract_pay_fields, ref.EXTRACT_PAY_FIELDS),
    "normalize_timestamps": (checks.run_normalize_timestamps, ref.NORMALIZE_TIMESTAMPS),
    "sheet_costing_run": (sheet_jobs.run_sheet_costing_run, ref.SHEET_COSTING_RUN),
    "sync_all_workspaces": (sync.run_sync_all_workspaces, ref.SYNC_ALL_WORKSPACES),
    "export_invoices": (billing.run_export_invoices, ref.EXPORT_INVOICES),
    "job_cost_summary": (sheet_jobs.run_job_cost_summary, ref.JOB_COST_SUMMARY),
}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, name, scale):
    job, sql = CASES[name]
    folder = data_dir(scale)
    actual = job(spark, folder).collect()
    expected = duck(folder).execute(sql).fetchall()
    assert_same_rows(actual, expected)
