"""Money per employee, project and client, from the time-tracking tables and the daily sheets."""

from __future__ import annotations

from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.functions.text import sheet_id
from timecost.plans import costing, job_register, sheets
from timecost.plans.billing import FLAT_RATE
from timecost.plans.sheet_jobs import SheetStore
from timecost.plans.stores import TimeTracking
from timecost.session import new_run_dir
from timecost.sources.tables import materialize

HOURS = "decimal(22,6)"
PAY = "decimal(38,10)"


def _sum(column: str, kind: str) -> Column:
    """The sum of a column, 0 if there is nothing to add up."""
    return F.coalesce(F.sum(column), F.lit(0)).cast(kind)


def payroll(timesheets: DataFrame, users: DataFrame, rates: DataFrame) -> DataFrame:
    """Approved hours and gross pay per employee and timesheet period; only hourly employees have a gross pay."""
    period = ["emp_id", "start_time", "end_time"]
    hours = timesheets.where(F.col("emp_id").isNotNull()).groupBy(*period).agg(F.sum("approved_time").cast(HOURS).alias("hours"))
    people = users.select(F.col("id").alias("emp_id"), "name").join(rates.withColumnRenamed("id", "emp_id"), "emp_id")
    gross = F.when(F.col("hourly"), F.round(F.col("hours") * F.col("rate_cost"), 2)).cast("decimal(30,2)")
    return hours.join(people, "emp_id").select(*period, "name", "hourly", "hours", "rate_cost", gross.alias("gross"))


def project_margin(entries: DataFrame, timesheets: DataFrame, rates: DataFrame, expenses: DataFrame, rate: Decimal = FLAT_RATE) -> DataFrame:
    """What each project is billed, less the pay of its hours and its expenses.

    Entries and expenses are put below each other and summed once, so that neither multiplies the other.
    """
    employees = timesheets.select(F.col("id").alias("time_sheet_id"), F.col("emp_id").alias("id")).join(rates, "id")
    costed = F.col("hourly") & F.col("rate_cost").isNotNull()
    worked = entries.join(employees, "time_sheet_id").select(
        "project_id", "duration", F.when(costed, F.col("duration") * F.col("rate_cost")).alias("cost"),
        F.when(~costed, F.col("duration")).alias("uncosted"))
    rows = worked.unionByName(expenses.select("project_id", "total"), allowMissingColumns=True)
    sums = rows.groupBy("project_id").agg(
        _sum("duration", HOURS).alias("hours"), _sum("cost", "decimal(38,8)").alias("cost"), _sum("uncosted", HOURS).alias("uncosted_hours"),
        _sum("total", "decimal(20,2)").alias("expenses"))
    sums = sums.withColumns({"billed": F.round(F.col("hours") * F.lit(rate), 2).cast("decimal(30,2)"), "labour_cost": F.round("cost", 2).cast("decimal(30,2)")})
    margin = (F.col("billed") - F.col("labour_cost") - F.col("expenses")).cast("decimal(32,2)")
    return sums.select("project_id", "hours", "billed", "labour_cost", "uncosted_hours", "expenses", margin.alias("margin"))


def client_statement(register: DataFrame, payout: DataFrame, amounts: DataFrame, clients: DataFrame) -> DataFrame:
    """Sheets and their costs per client and month.

    ``payout`` and ``amounts`` hold priced hours and subcontracts by sheet, ``clients`` the client of each job.  Costs
    are summed per sheet before sheets are joined to clients, so sheets without lines count as well.
    """
    pay = payout.groupBy("lem_id").agg(*[F.sum(F.when(F.col("category") == category, F.col("total_pay"))).alias(name)
                                         for category, name in (("Employee", "labour_pay"), ("Equipment", "equipment_pay"))])
    subcontracts = amounts.groupBy(sheet_id("proj_num", "lem_number").alias("lem_id")).agg(F.sum("amount").alias("subcontract_pay"))
    costed = register.join(pay, "lem_id", "left").join(subcontracts, "lem_id", "left").join(clients, "proj_num", "left")
    parts = ["labour_pay", "equipment_pay", "subcontract_pay"]
    sums = costed.groupBy("client_name", F.trunc("calendar_day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("sheets"), *[_sum(p, PAY).alias(p) for p in parts])
    return sums.withColumn("total_pay", reduce(Column.__add__, map(F.col, parts)).cast(PAY))


def run_payroll(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return materialize(payroll(t.timesheets, t.users, t.user_load.rates), (out_dir or new_run_dir(spark, "payroll")) + "/payroll")


def run_project_margin(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return project_margin(t.billed_entries, t.timesheets, t.user_load.rates, t.expense_load.expenses)


def run_client_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = SheetStore(spark, tables_dir)
    payout = costing.sheet_payout(s.hours_lines(), s.sheets, s.feeds.unit_rates, s.units)
    amounts = sheets.subcontract_amounts(s.lines("subcontract", values=["qty", "unit_price", "ref_num"]))
    return client_statement(s.sheets, payout, amounts, job_register.clients_of_jobs(s.feeds))
