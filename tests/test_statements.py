"""Payroll, margins and client statements on hand-made rows, and their totals on whole tables."""

from datetime import date, datetime
from decimal import Decimal as D

from tests.conftest import assert_same_rows, data_dir
from timecost.plans import sheet_jobs, statements

WEEK, END = datetime(2026, 1, 5, 7), datetime(2026, 1, 12, 6, 59)
RATES = "id string, hourly boolean, rate_cost decimal(10,2)"


def test_payroll_adds_up_a_period_and_rounds_once(spark):
    sheets = [("U1", WEEK, END, D("1.005")), ("U1", WEEK, END, D("0.1")), ("U1", WEEK, None, None), ("U2", WEEK, END, D(8)), ("U3", WEEK, END, D(8)), (None, WEEK, END, D(8))]
    timesheets = spark.createDataFrame(sheets, "emp_id string, start_time timestamp_ntz, end_time timestamp_ntz, approved_time decimal(12,6)")
    users = spark.createDataFrame([("U1", "Ann"), ("U2", "Ann"), ("U3", "Bob")], "id string, name string")
    rates = spark.createDataFrame([("U1", True, D("10.10")), ("U2", False, D(50)), ("U3", True, None)], RATES)
    assert_same_rows(statements.payroll(timesheets, users, rates).collect(), [
        ("U1", WEEK, END, "Ann", True, D("1.105"), D("10.10"), D("11.16")), ("U1", WEEK, None, "Ann", True, None, D("10.10"), None),
        ("U2", WEEK, END, "Ann", False, D(8), D(50), None), ("U3", WEEK, END, "Bob", True, D(8), None, None)])


def test_margin_sums_entries_and_expenses_apart(spark):
    entries = spark.createDataFrame([("T1", "P", D(2)), ("T1", "P", D(1)), ("T2", "P", D(4)), ("T1", None, None), (None, "P", D(100))],
                                    "time_sheet_id string, project_id string, duration decimal(12,6)")
    timesheets = spark.createDataFrame([("T1", "U1"), ("T2", "U2")], "id string, emp_id string")
    rates = spark.createDataFrame([("U1", True, D("5.55")), ("U2", False, D(9))], RATES)
    expenses = spark.createDataFrame([("P", D(7)), ("P", D(3)), ("Q", None)], "project_id string, total decimal(10,2)")
    assert_same_rows(statements.project_margin(entries, timesheets, rates, expenses).collect(), [
        ("P", D(7), D("70.70"), D("16.65"), D(4), D(10), D("44.05")), ("Q", D(0), D(0), D(0), D(0), D(0), D(0)), (None, D(0), D(0), D(0), D(0), D(0), D(0))])


def test_statement_counts_sheets_without_lines_or_client(spark):
    sheets = spark.createDataFrame([("J1", 0, "J1-000", date(2026, 1, 5)), ("J1", 1, "J1-001", date(2026, 1, 31)), ("J2", 0, "J2-000", date(2026, 2, 1)), ("J9", 0, "J9-000", date(2026, 1, 1))],
                                   "proj_num string, lem_number int, lem_id string, calendar_day date")
    payout = spark.createDataFrame([("J1-000", "Employee", D(10)), ("J1-000", "Employee", None), ("J1-000", "Equipment", D(5)), ("J2-000", "Equipment", D(1))],
                                   "lem_id string, category string, total_pay decimal(38,10)")
    amounts = spark.createDataFrame([("J1", 1, D(3)), ("J1", 1, D(4))], "proj_num string, lem_number int, amount decimal(25,10)")
    clients = spark.createDataFrame([("J1", "Acme"), ("J2", "Acme")], "proj_num string, client_name string")
    assert_same_rows(statements.client_statement(sheets, payout, amounts, clients).collect(), [
        ("Acme", date(2026, 1, 1), 2, D(10), D(5), D(7), D(22)), ("Acme", date(2026, 2, 1), 1, D(0), D(1), D(0), D(1)), (None, date(2026, 1, 1), 1, D(0), D(0), D(0), D(0))])


def test_statements_hold_every_cost(spark):
    folder = data_dir("odd")
    found = statements.run_client_statement(spark, folder).collect()
    payout = sheet_jobs.run_sheet_payout(spark, folder).collect()
    amounts = sheet_jobs.run_subcontract_amounts(spark, folder).collect()
    assert sum(r.sheets for r in found) == sheet_jobs.run_current_sheets(spark, folder).count()
    assert sum(r.total_pay for r in found) == sum(r.total_pay or 0 for r in payout) + sum(r.amount or 0 for r in amounts)
