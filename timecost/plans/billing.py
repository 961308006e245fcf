"""Billing: invoice lines from stored timesheet hours, and their CSV export.

Detail lines (hours per code, employee, period and project) and lump-sum
header lines share one aggregate; invoice numbering and export ordering use
distributed numbering, so no step gathers lines on one machine.
"""

from __future__ import annotations

import os
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.functions.parsing import wall_clock_literal
from timecost.functions.text import csv_field, invoice_number, padded_number
from timecost.operators.numbering import global_row_number, rank_within
from timecost.operators.sketches import approx_distinct_exact_small
from timecost.plans.stores import TimeTracking
from timecost.session import new_run_dir, stage
from timecost.sources.csv_records import csv_fields, read_csv_records
from timecost.sources.tables import materialize

FLAT_RATE = Decimal("10.10")  # flat hourly billing rate
RUN_AS_OF = datetime(2026, 7, 1)
INVOICE_PREFIX = "INV"
CSV_HEADER = "Number,Number,Name,Supplier,Qty,Unit,Unit Cost,Amount"
LINE_COLUMNS = ["number", "row", "name", "supplier", "qty", "unit", "unit_cost", "amount"]

MONEY = "decimal(10,2)"


def _window_start(as_of: datetime, days: int):
    return wall_clock_literal(as_of - timedelta(days=days)), wall_clock_literal(as_of)


def billed_hours(timesheets: DataFrame, users: DataFrame, entries: DataFrame,
                 projects: DataFrame, clients: DataFrame) -> DataFrame:
    """Hours per (code, project name, employee name, client name, period, project id)."""
    ts = timesheets.select(F.col("id").alias("_ts"), "emp_id", "start_time", "end_time")
    us = users.select(F.col("id").alias("emp_id"), F.col("name").alias("emp_name"))
    en = entries.select(F.col("time_sheet_id").alias("_ts"), "duration", "project_id")
    pr = projects.select(F.col("id").alias("project_id"), "code", F.col("name").alias("project_name"), "client_id")
    cl = clients.select(F.col("id").alias("client_id"), F.col("name").alias("client_name"))
    joined = (ts.join(us, "emp_id").join(en, "_ts")
              .join(pr, "project_id", "left").join(cl, "client_id", "left"))
    keys = ["code", "project_name", "emp_name", "client_name", "start_time", "end_time", "project_id"]
    return joined.groupBy(*keys).agg(F.sum("duration").alias("hours"))


def billable_lines(timesheets: DataFrame, users: DataFrame, entries: DataFrame, projects: DataFrame,
                   clients: DataFrame, rate: Decimal = FLAT_RATE) -> DataFrame:
    """Invoice detail lines plus one lump-sum header line per detail group.

    The project id fixes the project and client names, so header groups equal
    detail groups: one aggregate feeds both, and each aggregated row is
    expanded into its detail and header line.  ``row`` numbers detail lines
    per code over all history, before any date filter.
    """
    hours = billed_hours(timesheets, users, entries, projects, clients)
    # Position within the code, spread over range partitions so a large code is not one task.
    order = [F.col(c).asc_nulls_first() for c in ("start_time", "end_time", "emp_name", "project_id")]
    numbered = rank_within(hours, ["code"], order, "_row").withColumn("_row", F.col("_row") - F.lit(1))
    amount = F.round(F.col("hours") * F.lit(rate), 2).cast(MONEY)
    null = F.lit(None).cast("string")
    detail = F.struct(
        null.alias("number"), padded_number(F.col("_row")).alias("row"), F.col("emp_name").alias("name"),
        null.alias("supplier"), F.round("hours", 2).cast(MONEY).alias("qty"), F.lit("hr").alias("unit"),
        F.lit(rate).cast(MONEY).alias("unit_cost"), amount.alias("amount"))
    header = F.struct(
        F.col("code").alias("number"), null.alias("row"), F.col("project_name").alias("name"),
        F.col("client_name").alias("supplier"), F.lit(1).cast(MONEY).alias("qty"), F.lit("ls").alias("unit"),
        amount.alias("unit_cost"), F.lit(None).cast(MONEY).alias("amount"))
    lines = numbered.select(F.explode(F.array(detail, header)).alias("_l"), "start_time", "end_time", "project_id")
    return lines.select("_l.*", "start_time", "end_time", "project_id")


def active_projects(timesheets: DataFrame, entries: DataFrame, as_of: datetime = RUN_AS_OF,
                    days: int = 10) -> DataFrame:
    """Project ids with entries on timesheets starting in ``[as_of - days, as_of]``."""
    lo, hi = _window_start(as_of, days)
    recent = timesheets.filter(F.col("start_time").between(lo, hi)).select(F.col("id").alias("time_sheet_id"))
    return entries.join(recent, "time_sheet_id").select("project_id").distinct()


def invoice_lines(lines: DataFrame, active: DataFrame, as_of: datetime = RUN_AS_OF, lookback_days: int = 60,
                  prefix: str = INVOICE_PREFIX, project_id: str | None = None) -> DataFrame:
    """Lines of active projects, or of one, over the look-back, numbered by run month, with export position."""
    lo, hi = _window_start(as_of, lookback_days)
    ids = active.filter(F.col("project_id").isNotNull()).select("project_id").distinct()
    if project_id is not None:
        ids = ids.filter(F.col("project_id") == project_id)
    chosen = (lines.filter(F.col("start_time").between(lo, hi)).join(ids, "project_id", "left_semi")
              .withColumn("number", invoice_number(prefix, as_of, F.col("number"))))
    order = [F.col("project_id").asc_nulls_first(), F.col("number").desc_nulls_last(),
             F.col("start_time").asc_nulls_first(), F.col("end_time").asc_nulls_first(),
             F.col("name").asc_nulls_first(), F.col("row").asc_nulls_first(),
             F.col("supplier").asc_nulls_first(), F.col("unit_cost").asc_nulls_first(),
             F.col("qty").asc_nulls_first(), F.col("amount").asc_nulls_first()]
    numbered = global_row_number(chosen, order, "position")
    return numbered.select(*LINE_COLUMNS, "project_id", "position")


def project_invoice(lines: DataFrame, project_id: str, as_of: datetime = RUN_AS_OF, days: int = 10) -> DataFrame:
    """One project's billable lines of the last ``days`` days, with bare project codes as numbers; headers come first."""
    lo, hi = _window_start(as_of, days)
    chosen = lines.filter((F.col("project_id") == project_id) & F.col("start_time").between(lo, hi))
    order = [F.col("number").desc_nulls_last(), *(F.col(c).asc_nulls_first() for c in ("start_time", "end_time", "name", "row", "unit_cost"))]
    return global_row_number(chosen, order, "position").select("position", *LINE_COLUMNS)


def invoice_csv_lines(invoice: DataFrame) -> DataFrame:
    """The export as numbered text lines: header, each project's rows, then a blank line."""
    body = invoice.select(F.lit(1).alias("_grp"), "project_id", F.col("position").alias("_pos"),
                          F.concat_ws(",", *[csv_field(c) for c in LINE_COLUMNS]).alias("text"))
    blanks = invoice.select("project_id").distinct().select(
        F.lit(1).alias("_grp"), "project_id", F.lit((1 << 62)).cast("bigint").alias("_pos"), F.lit("").alias("text"))
    spark = invoice.sparkSession
    header = spark.range(1).select(F.lit(0).alias("_grp"), F.lit(None).cast("string").alias("project_id"),
                                   F.lit(0).cast("bigint").alias("_pos"), F.lit(CSV_HEADER).alias("text"))
    allrows = header.unionByName(body).unionByName(blanks)
    numbered = global_row_number(allrows, ["_grp", F.col("project_id").asc_nulls_first(), "_pos"], "line_no")
    return numbered.select("line_no", "text")


def write_invoice_csv(lines: DataFrame, path: str) -> None:
    """Write the numbered lines as text part files whose name order is line order."""
    (lines.repartitionByRange("line_no").sortWithinPartitions("line_no")
     .select("text").write.text(path))


def compare_invoice_csv(spark: SparkSession, path: str, invoice: DataFrame) -> DataFrame:
    """Every record of a written invoice CSV, as read back, and whether it equals the invoice line at its position.

    ``block`` numbers the file's projects.  Empty text counts as null on both sides.
    """
    schema = "number string, row string, name string, supplier string, qty decimal(10,2), unit string, unit_cost decimal(10,2), amount decimal(10,2)"
    records = read_csv_records(spark, path).filter(F.col("record") > 0)  # the first one is the header
    read = records.select(F.col("record").alias("position"), (F.col("breaks") + 1).alias("block"), csv_fields("text", schema).alias("_read"))
    text = {"number", "row", "name", "supplier", "unit"}
    known = invoice.select("position", F.struct(*[F.nullif(F.col(c), F.lit("")).alias(c) if c in text else F.col(c) for c in LINE_COLUMNS]).alias("_known"))
    both = read.join(known, "position", "full")
    same = F.col("_read").isNotNull() & F.col("_known").isNotNull()
    for c in LINE_COLUMNS:
        same = same & F.col(f"_read.{c}").eqNullSafe(F.col(f"_known.{c}"))
    return both.select("position", "block", "_read.*", same.alias("matches"))


def employee_timesheets(timesheets: DataFrame, users: DataFrame, name: str) -> DataFrame:
    """All timesheets of employees with exactly this name, with the employee's details."""
    who = users.filter(F.col("name") == F.lit(name)).select(
        F.col("id").alias("user_id"), F.col("email"), F.col("name"))
    return timesheets.join(who, timesheets["emp_id"] == who["user_id"]).select(
        *[timesheets[c] for c in timesheets.columns], "user_id", "email", "name")


def billing_by_client_month(entries: DataFrame, timesheets: DataFrame, projects: DataFrame,
                            rate: Decimal = FLAT_RATE) -> DataFrame:
    ts = timesheets.select(F.col("id").alias("time_sheet_id"), "start_time")
    pr = projects.select(F.col("id").alias("project_id"), "client_id")
    joined = entries.select("time_sheet_id", "project_id", "duration").join(ts, "time_sheet_id") \
        .join(pr, "project_id", "left")
    month = F.trunc(F.to_date("start_time"), "month")
    out = joined.groupBy("client_id", month.alias("month")).agg(
        F.sum("duration").alias("hours"), F.count(F.lit(1)).alias("entries"))
    return out.select("client_id", "month", F.col("hours").cast("decimal(22,6)").alias("hours"),
                      F.round(F.col("hours") * F.lit(rate), 2).cast("decimal(20,2)").alias("amount"),
                      "entries")


def employees_per_project(entries: DataFrame, timesheets: DataFrame) -> DataFrame:
    ts = timesheets.select(F.col("id").alias("time_sheet_id"), "emp_id")
    joined = entries.filter(F.col("project_id").isNotNull()).join(ts, "time_sheet_id")
    return joined.groupBy("project_id").agg(
        approx_distinct_exact_small("emp_id").cast("bigint").alias("employees"))


def entry_hours_quantiles(entries: DataFrame, accuracy: int = 10000) -> DataFrame:
    rows = entries.filter(F.col("duration").isNotNull() & F.col("project_id").isNotNull())
    q = F.percentile_approx(F.col("duration").cast("double"), [0.5, 0.9], accuracy)
    out = rows.groupBy("project_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return out.select("project_id", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


# --- jobs over a folder of landed feeds --------------------------------------

def run_billable_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return billable_lines(t.timesheets, t.users, t.billed_entries, t.projects, t.clients)


def run_active_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return active_projects(t.timesheets, t.billed_entries)


def run_invoice_lines(spark: SparkSession, tables_dir: str, project_id: str | None = None) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    lines = billable_lines(t.timesheets, t.users, t.billed_entries, t.projects, t.clients)
    return invoice_lines(lines, active_projects(t.timesheets, t.billed_entries), project_id=project_id)


def run_project_invoice(spark: SparkSession, tables_dir: str, project_id: str = "64a40404947f189a016c6290") -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return project_invoice(billable_lines(t.timesheets, t.users, t.billed_entries, t.projects, t.clients), project_id)


def run_export_invoices(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write ``invoices.csv`` (ordered text part files) and return its numbered lines."""
    out_dir = out_dir or new_run_dir(spark, "export_invoices")
    t = TimeTracking(spark, tables_dir)
    lines = billable_lines(t.timesheets, t.users, t.billed_entries, t.projects, t.clients)
    numbered = materialize(invoice_csv_lines(invoice_lines(lines, active_projects(t.timesheets, t.billed_entries))),
                           os.path.join(out_dir, "invoice_lines"))
    write_invoice_csv(numbered, os.path.join(out_dir, "invoices.csv"))
    return numbered


def run_invoice_csv_round_trip(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the invoice CSV, read the file back, and compare it with the invoice lines."""
    out_dir = out_dir or new_run_dir(spark, "invoice_csv_round_trip")
    t = TimeTracking(spark, tables_dir)
    lines = billable_lines(t.timesheets, t.users, t.billed_entries, t.projects, t.clients)
    invoice = stage(invoice_lines(lines, active_projects(t.timesheets, t.billed_entries)))
    path = os.path.join(out_dir, "invoices.csv")
    write_invoice_csv(invoice_csv_lines(invoice), path)
    return compare_invoice_csv(spark, path, invoice)


def run_employee_timesheets(spark: SparkSession, tables_dir: str, name: str = "Crew Timekeeper") -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return employee_timesheets(t.timesheets, t.users, name)


def run_billing_by_client_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return billing_by_client_month(t.billed_entries, t.timesheets, t.projects)


def run_employees_per_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return employees_per_project(t.billed_entries, t.timesheets)


def run_entry_hours_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = TimeTracking(spark, tables_dir)
    return entry_hours_quantiles(t.billed_entries)
