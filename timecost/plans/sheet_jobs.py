"""Jobs over a folder of daily-sheet logs: each reads the logs, derives what it needs and
returns one DataFrame; jobs that maintain tables also write them to a fresh folder.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from timecost.functions.text import sheet_id
from timecost.operators.constraints import Checked
from timecost.plans import costing, job_register, maintenance, rates, sheets
from timecost.session import new_run_dir, stage
from timecost.sources.feeds import Tables
from timecost.sources.versioned import VersionedTable


HOURS = ["reg_hrs", "ot_hrs", "hrs"]
#: Groups of jobs in which costing tables are stored: a folder for each job would be tens of thousands in a long log.
JOB_GROUPS = 64


class SheetStore:
    """Resolved daily-sheet tables of one folder of logs, derived lazily."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.feeds = Tables(spark, tables_dir)

    @cached_property
    def unit_load(self) -> Checked:
        return sheets.register_units(self.feeds.work_units)

    @cached_property
    def units(self) -> DataFrame:
        return stage(self.unit_load.rows)

    @cached_property
    def sheets(self) -> DataFrame:
        return stage(sheets.current_sheets(self.feeds.day_sheets))

    @cached_property
    def register(self) -> DataFrame:
        """The current sheets together with the newly numbered ones."""
        numbered = sheets.number_sheets(self.feeds.day_sheets)
        return stage(self.sheets.unionByName(numbered.select(*self.sheets.columns)))

    @cached_property
    def line_load(self) -> Checked:
        return sheets.append_sheet_lines(self.feeds.sheet_lines, self.sheets, self.units, stage_winners=stage)

    @property
    def admitted(self) -> DataFrame:
        return self.line_load.rows

    def lines(self, *kinds: str, values: list[str], start=None, end=None) -> DataFrame:
        """Admitted lines of some kinds and days with ``values`` only, for reports: rejected lines aren't stored.

        Kind and sheet are part of a line's key, so filters before the pick can't change who wins.
        """
        chosen = self.sheets if start is None else self.sheets.where(F.col("calendar_day").between(F.lit(start), F.lit(end)))
        feed = self.feeds.sheet_lines.where(F.col("kind").isin(*kinds))
        return stage(sheets.earliest_lines(sheets.validate_lines(feed, chosen, self.units).rows, values))

    def hours_lines(self, start=None, end=None) -> DataFrame:
        return self.lines("labour", "equipment", values=HOURS, start=start, end=end)

    @cached_property
    def history(self) -> DataFrame:
        return stage(rates.rate_history(self.feeds.unit_rates))

    @cached_property
    def employee_rates(self) -> DataFrame:
        return rates.employee_rates(self.history, self.units)

    @cached_property
    def current_employee_rates(self) -> DataFrame:
        return rates.current_employee_rates(self.employee_rates)


def _write(spark: SparkSession, job: str, out_dir: str | None, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out_dir = out_dir or new_run_dir(spark, job)
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return written


# --- sheet register -----------------------------------------------------------

def run_current_sheets(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    return _write(spark, "current_sheets", out_dir, {"sheets": s.sheets})["sheets"]


def run_duplicate_sheet_keys(spark, tables_dir):
    return sheets.duplicate_sheet_keys(Tables(spark, tables_dir).day_sheets)


def run_number_sheets(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    numbered = sheets.number_sheets(s.feeds.day_sheets)
    out_dir = out_dir or new_run_dir(spark, "number_sheets")
    w = _write(spark, "number_sheets", out_dir, {"numbered": numbered})
    register = s.sheets.unionByName(w["numbered"].select(*s.sheets.columns))
    _write(spark, "number_sheets", out_dir, {"sheets": register})
    return w["numbered"]


def run_next_sheet_numbers(spark, tables_dir):
    return sheets.next_sheet_numbers(Tables(spark, tables_dir).day_sheets)


def run_calendar_days(spark, tables_dir):
    return sheets.calendar_days(Tables(spark, tables_dir).day_sheets)


def run_days_with_sheets(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return sheets.days_with_sheets(sheets.calendar_days(s.feeds.day_sheets), s.sheets)


def run_project_sheet_dates(spark, tables_dir):
    return sheets.project_sheet_dates(SheetStore(spark, tables_dir).sheets)


def run_sheets_for_day(spark, tables_dir):
    return sheets.sheets_for_day(SheetStore(spark, tables_dir).sheets)


# --- units -----------------------------------------------------------------------

def run_register_units(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    tables = {"units": s.units, "quarantine_units": s.unit_load.rejects}
    tables.update({f"subtype_{k.lower()}": v for k, v in sheets.subtype_tables(s.units).items()})
    return _write(spark, "register_units", out_dir, tables)["units"]


def run_route_subtypes(spark, tables_dir):
    return sheets.route_subtypes(SheetStore(spark, tables_dir).units)


def run_unit_titles(spark, tables_dir):
    return sheets.unit_titles(SheetStore(spark, tables_dir).units)


def run_unit_domain_violations(spark, tables_dir):
    return sheets.unit_domain_violations(Tables(spark, tables_dir).work_units)


# --- lines -----------------------------------------------------------------------

def run_append_sheet_lines(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    tables = {"admitted_lines": s.admitted, "quarantine_lines": s.line_load.rejects}
    tables.update(sheets.line_tables(s.admitted))
    return _write(spark, "append_sheet_lines", out_dir, tables)["admitted_lines"]


def run_orphan_sheet_lines(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return sheets.orphan_sheet_lines(s.feeds.sheet_lines, s.sheets, s.units)


def run_subcontract_amounts(spark, tables_dir):
    return sheets.subcontract_amounts(SheetStore(spark, tables_dir).lines("subcontract", values=["qty", "unit_price", "ref_num"]))


def run_units_per_job(spark, tables_dir):
    return costing.units_per_job(SheetStore(spark, tables_dir).lines(*sheets.LINE_KINDS, values=["entered_at"]))


def run_top_units_by_hours(spark, tables_dir):
    return costing.top_units_by_hours(SheetStore(spark, tables_dir).hours_lines())


# --- rates -------------------------------------------------------------------------

def run_rate_history(spark, tables_dir, out_dir=None):
    return _write(spark, "rate_history", out_dir, {"rates": SheetStore(spark, tables_dir).history})["rates"]


def run_current_rates(spark, tables_dir):
    return rates.current_rates(SheetStore(spark, tables_dir).history)


def run_employee_rates(spark, tables_dir):
    return SheetStore(spark, tables_dir).employee_rates


def run_current_employee_rates(spark, tables_dir):
    return SheetStore(spark, tables_dir).current_employee_rates


def run_employee_roster(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.employee_roster(s.units, s.current_employee_rates)


def run_equipment_roster(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.equipment_roster(s.units, s.feeds.unit_rates)


def run_third_party_roster(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.third_party_roster(s.units, s.feeds.unit_rates)


def run_role_rates(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.role_rates(s.history, s.employee_rates, s.units, s.feeds.work_units)


def run_duplicate_open_rates(spark, tables_dir):
    return rates.duplicate_open_rates(SheetStore(spark, tables_dir).history)


def run_open_rates(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    result = rates.open_rates(s.history, s.feeds.rate_changes)
    return _write(spark, "open_rates", out_dir, {"rates": result.rows, "quarantine_changes": result.rejects})["rates"]


def run_version_rates(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    result = rates.version_rates(s.history, s.feeds.rate_changes)
    return _write(spark, "version_rates", out_dir,
                  {"rates": result.rows, "quarantine_changes": result.rejects})["rates"]


def run_rate_change_rejects(spark, tables_dir):
    """The rate changes that versioning doesn't apply, each with its first reason."""
    s = SheetStore(spark, tables_dir)
    return rates.version_rates(s.history, s.feeds.rate_changes).rejects


def run_sequential_rate_versioning(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.sequential_rate_versioning(s.history, s.feeds.rate_changes)


def run_update_current_rates(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return rates.update_current_rates(s.history, s.feeds.rate_changes)


def run_delete_orphan_rates(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    removed, remaining = rates.delete_orphan_rates(s.history, s.units)
    return _write(spark, "delete_orphan_rates", out_dir, {"removed": removed, "rates": remaining})["removed"]


def run_merged_rate_book(spark, tables_dir):
    return rates.merged_rate_book(Tables(spark, tables_dir).unit_rates)


def run_overlapping_rate_periods(spark, tables_dir):
    return rates.overlapping_rate_periods(SheetStore(spark, tables_dir).history)


# --- costing -------------------------------------------------------------------------

def run_labour_sheet(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.labour_sheet(s.lines("labour", values=HOURS[:2]), s.sheets, s.units, s.current_employee_rates)


def run_equipment_sheet(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.equipment_sheet(s.lines("equipment", values=HOURS), s.sheets, s.units, rates.current_rates(s.history))


def run_rate_as_of_day(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    out = costing.rate_as_of_day(s.hours_lines(), s.sheets, s.feeds.unit_rates)
    return out.select("kind", "wid", "proj_num", "lem_number", "calendar_day", "rate_start", "reg_rate", "book")


def run_sheet_payout(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.sheet_payout(s.hours_lines(), s.sheets, s.feeds.unit_rates, s.units)


def run_job_sheet_payout(spark, tables_dir, proj_num: str | None = "J25-000-0000", calendar_day=None, lem_id: str | None = None):
    """Priced lines of the sheets with this job, day and id; what isn't given restricts nothing.

    Logs of one job are read alone, as sheets and lines of other jobs can't change its result.
    """
    feeds = Tables(spark, tables_dir)
    of_job = F.lit(True) if proj_num is None else F.col("proj_num") == proj_num
    chosen = sheets.current_sheets(feeds.day_sheets.where(of_job))
    for column, value in (("calendar_day", calendar_day), ("lem_id", lem_id)):
        chosen = chosen if value is None else chosen.where(F.col(column) == F.lit(value))
    chosen, units = stage(chosen), stage(sheets.register_units(feeds.work_units).rows)
    lines = feeds.sheet_lines.where(of_job & F.col("kind").isin("labour", "equipment"))
    admitted = sheets.earliest_lines(sheets.validate_lines(lines, chosen, units).rows, HOURS)
    return costing.sheet_payout(admitted, chosen, feeds.unit_rates, units)


def run_daily_hours(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.daily_hours(s.hours_lines(costing.PERIOD_START, costing.PERIOD_END), s.sheets, s.units)


def run_period_payout(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.period_payout(s.hours_lines(costing.PERIOD_START, costing.PERIOD_END), s.sheets, s.units, s.feeds.unit_rates)


def run_lines_outside_rates(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.lines_outside_rates(s.hours_lines(), s.sheets, s.history)


# --- maintenance -------------------------------------------------------------------------

def run_purge_sheets_before(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    report, kept_sheets, kept_lines = maintenance.purge_sheets_before(s.sheets, s.admitted)
    return _write(spark, "purge_sheets_before", out_dir,
                  {"report": report, "sheets": kept_sheets, "admitted_lines": kept_lines})["report"]


def run_sheet_key_moves(spark, tables_dir, out_dir=None):
    """Apply the landed key requests; write sheets and lines under their new keys, and the refused requests."""
    s = SheetStore(spark, tables_dir)
    report, moved_sheets, moved_lines = maintenance.move_sheet_keys(s.register, s.admitted, s.feeds.sheet_key_requests)
    return _write(spark, "sheet_key_moves", out_dir, {
        "report": report, "sheets": moved_sheets, "admitted_lines": moved_lines,
        "quarantine_requests": report.where(F.col("outcome") != "moved").withColumnRenamed("outcome", "reason")})["report"]


def run_cascade_key_update(spark, tables_dir):
    """What every accepted key change carries along: equipment lines for sheets, jobs for representatives' e-mails."""
    s = SheetStore(spark, tables_dir)
    moves, _, _ = maintenance.move_sheet_keys(s.register, s.admitted, s.feeds.sheet_key_requests)
    sheet_moves = moves.where(F.col("outcome") == "moved").select(
        F.lit("sheet").alias("record"), sheet_id("proj_num", "lem_number").alias("old_key"),
        sheet_id("new_proj_num", "new_lem_number").alias("new_key"), F.col("equipment_lines").alias("rows_carried"))
    return sheet_moves.unionByName(job_register.email_moves(s.feeds))


def run_delete_idle_units(spark, tables_dir, out_dir=None):
    s = SheetStore(spark, tables_dir)
    report, kept = maintenance.delete_idle_units(s.units, s.admitted, s.feeds.unit_rates)
    tables = {"report": report, "units": kept}
    tables.update({f"subtype_{k.lower()}": v for k, v in sheets.subtype_tables(kept).items()})
    return _write(spark, "delete_idle_units", out_dir, tables)["report"]


def run_sheet_costing_run(spark, tables_dir, out_dir=None):
    """Number sheets, register units, version rates, admit lines, then price labour and equipment.

    Every step works on the current sheets together with the newly numbered ones.  The tables are kept in ``out_dir``,
    those with sheets and lines by groups of jobs: a further run there stores only groups that changed, and the costing
    reads what is stored.
    """
    s = SheetStore(spark, tables_dir)
    out_dir = out_dir or new_run_dir(spark, "sheet_costing_run")
    load = sheets.append_sheet_lines(s.feeds.sheet_lines, s.register, s.units, stage_winners=stage)
    versioned = rates.version_rates(s.history, s.feeds.rate_changes)
    by_job = {"sheets": s.register, "admitted_lines": load.rows, "quarantine_lines": load.rejects, **sheets.line_tables(load.rows)}
    whole = {"units": s.units, "quarantine_units": s.unit_load.rejects, "rates": versioned.rows, "quarantine_changes": versioned.rejects,
             **{f"subtype_{k.lower()}": v for k, v in sheets.subtype_tables(s.units).items()}}
    group = F.pmod(F.xxhash64("proj_num"), F.lit(JOB_GROUPS))
    stored = {}
    for name, rows in (by_job | whole).items():
        table = VersionedTable(spark, os.path.join(out_dir, name), rows.schema, group if name in by_job else None)
        stored[name] = table.replace(rows)
    register, history, units, admitted = (stored[name] for name in ("sheets", "rates", "units", "admitted_lines"))
    employees = rates.current_employee_rates(rates.employee_rates(history, units))
    labour = costing.labour_sheet(admitted, register, units, employees).select(
        F.lit("labour").alias("kind"), "lem_id", "wid", "name", F.col("total_hrs").alias("hours"), "total_pay")
    equip = costing.equipment_sheet(admitted, register, units, rates.current_rates(history)).select(
        F.lit("equipment").alias("kind"), "lem_id", F.col("unit_no").alias("wid"), "name",
        F.col("hrs").cast("decimal(23,6)").alias("hours"), F.col("total_pay").cast("decimal(38,11)").alias("total_pay"))
    return labour.unionByName(equip)


def run_job_cost_summary(spark, tables_dir):
    s = SheetStore(spark, tables_dir)
    return costing.job_cost_summary(s.lines(*sheets.LINE_KINDS, values=[*HOURS, "qty", "unit_price"]), s.sheets, s.units, s.current_employee_rates,
                                    rates.current_rates(s.history))
