"""Costing of admitted sheet lines against the rate history.

``labour_sheet`` / ``equipment_sheet`` price at the open rate whatever the
sheet's day; ``rate_as_of_day`` / ``sheet_payout`` at the latest rate starting
on or before the day (as-of join); ``period_payout`` at the period containing
the day (interval join).  As-of and interval joins keep the unit equality so
they run as hash or sort-merge joins with a residual condition.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from timecost.operators.numbering import global_row_number
from timecost.operators.sketches import approx_distinct_exact_small
from timecost.plans.rates import RUN_DATE, merged_rate_book
from timecost.plans.sheets import SHEET_KEY, unit_title, unit_titles
from timecost.session import stage

SUBTOTAL_ID = "----"
SUBTOTAL_LABEL = "Total Regular Hrs"
GRAND_TOTAL_LABEL = "TOTAL AMOUNT"
PERIOD_OT_FACTOR = Decimal("1.5")  # overtime premium on the overtime rate in period payouts
PERIOD_START = date(2026, 1, 1)
PERIOD_END = date(2026, 3, 31)


def _hours_lines(admitted: DataFrame, sheets: DataFrame) -> DataFrame:
    """Labour and equipment lines with their sheet's id, description and day."""
    lines = admitted.filter(F.col("kind").isin("labour", "equipment"))
    sh = sheets.select(*SHEET_KEY, "lem_id", F.col("description").alias("sheet_description"), "calendar_day")
    return lines.join(sh, SHEET_KEY)


def labour_sheet(admitted: DataFrame, sheets: DataFrame, units: DataFrame, cur_emp_rates: DataFrame) -> DataFrame:
    lab = admitted.filter(F.col("kind") == "labour").select("wid", *SHEET_KEY, "reg_hrs", "ot_hrs")
    emp = units.filter(F.col("subtype") == "Employee").select("wid", "name", "role")
    rates = cur_emp_rates.select("wid", "reg_rate", "ot_rate")
    j = lab.join(sheets.select(*SHEET_KEY, "lem_id"), SHEET_KEY).join(emp.join(rates, "wid"), "wid")
    lines = j.select(
        "lem_id", "wid", "name", "role",
        F.col("reg_hrs").cast("decimal(22,6)").alias("reg_hrs"), F.col("reg_rate").cast("decimal(15,5)").alias("reg_rate"),
        F.col("ot_hrs").cast("decimal(22,6)").alias("ot_hrs"), F.col("ot_rate").cast("decimal(15,5)").alias("ot_rate"),
        (F.col("reg_hrs") + F.col("ot_hrs")).cast("decimal(23,6)").alias("total_hrs"),
        (F.col("reg_hrs") * F.col("reg_rate") + F.col("ot_hrs") * F.col("ot_rate")).cast("decimal(38,11)").alias("total_pay"))
    zero = F.lit(0).cast("decimal(15,5)")
    subtotal = lines.groupBy("lem_id").agg(
        F.sum("reg_hrs").alias("reg_hrs"), F.sum("ot_hrs").alias("ot_hrs"),
        F.sum("total_hrs").alias("total_hrs"), F.sum("total_pay").alias("total_pay"))
    subtotal = subtotal.select(
        "lem_id", F.lit(SUBTOTAL_ID).alias("wid"), F.lit(SUBTOTAL_ID).alias("name"), F.lit(SUBTOTAL_LABEL).alias("role"),
        F.col("reg_hrs").cast("decimal(22,6)").alias("reg_hrs"), zero.alias("reg_rate"),
        F.col("ot_hrs").cast("decimal(22,6)").alias("ot_hrs"), zero.alias("ot_rate"),
        F.col("total_hrs").cast("decimal(23,6)").alias("total_hrs"),
        F.col("total_pay").cast("decimal(38,11)").alias("total_pay"))
    return lines.unionByName(subtotal)


def equipment_sheet(admitted: DataFrame, sheets: DataFrame, units: DataFrame, cur_rates: DataFrame) -> DataFrame:
    eq = admitted.filter(F.col("kind") == "equipment").select("wid", *SHEET_KEY, "hrs")
    units_eq = units.filter(F.col("subtype") == "Equipment").select("wid", "name", "description")
    rates = cur_rates.select("wid", "reg_rate")
    j = eq.join(sheets.select(*SHEET_KEY, "lem_id"), SHEET_KEY).join(units_eq.join(rates, "wid"), "wid")
    lines = j.select("lem_id", F.col("wid").alias("unit_no"), "name", "description",
                     F.col("hrs").cast("decimal(22,6)").alias("hrs"), "reg_rate",
                     (F.col("hrs") * F.col("reg_rate")).cast("decimal(38,10)").alias("total_pay"))
    subtotal = lines.groupBy("lem_id").agg(F.sum("hrs").alias("hrs"), F.sum("total_pay").alias("total_pay"))
    subtotal = subtotal.select(
        "lem_id", F.lit(SUBTOTAL_ID).alias("unit_no"), F.lit(SUBTOTAL_ID).alias("name"),
        F.lit(SUBTOTAL_LABEL).alias("description"), F.col("hrs").cast("decimal(22,6)").alias("hrs"),
        F.lit(0).cast("decimal(12,4)").alias("reg_rate"), F.col("total_pay").cast("decimal(38,10)").alias("total_pay"))
    return lines.unionByName(subtotal)


def as_of_periods(unit_rates: DataFrame) -> DataFrame:
    """Each unit's rates as periods that don't overlap: wid, rate_start, _until (exclusive), reg_rate, book.

    From a unit's first equipment rate on, only its equipment rates count, so
    any day falls in one period at most and a line meets a single rate.
    """
    unit = Window.partitionBy("wid")
    own = F.coalesce(F.col("book") == "equipment", F.lit(False))
    rates = (unit_rates.select("wid", F.col("calendar_day_start").alias("rate_start"), "book", "recorded_at", "reg_rate")
             .filter(F.col("rate_start").isNotNull())
             .withColumn("_first", F.min(F.when(own, F.col("rate_start"))).over(unit))
             .filter(own | F.col("_first").isNull() | (F.col("rate_start") < F.col("_first"))))
    latest = rates.groupBy("wid", "rate_start").agg(
        F.max_by(F.struct("reg_rate", "book"), F.struct("recorded_at", "reg_rate")).alias("_r"))
    return latest.select("wid", "rate_start", F.lead("rate_start").over(unit.orderBy("rate_start")).alias("_until"),
                         "_r.reg_rate", "_r.book")


def rate_as_of_day(admitted: DataFrame, sheets: DataFrame, unit_rates: DataFrame, units: DataFrame | None = None) -> DataFrame:
    """Each labour/equipment line with the unit's latest rate starting on or before its day.

    The equipment book wins over the live book; ends are ignored; lines with
    no candidate drop out.  Columns of ``units`` are joined to the rates, so that
    lines, of which one unit can have many, are joined by unit only once.
    """
    lines = _hours_lines(admitted, sheets).select("kind", "wid", "proj_num", "lem_number", "calendar_day", "lem_id",
                                                  "sheet_description", "reg_hrs", "ot_hrs", "hrs")
    periods = as_of_periods(unit_rates)
    of_unit = []
    if units is not None:
        periods = periods.join(units, "wid")
        of_unit = [c for c in units.columns if c != "wid"]
    day, until = F.col("calendar_day"), F.col("_until")
    return lines.join(periods, "wid").filter((F.col("rate_start") <= day) & (until.isNull() | (day < until))).select(
        "kind", "wid", "proj_num", "lem_number", "rate_start", "reg_rate", "book", "calendar_day", "lem_id",
        "sheet_description", "reg_hrs", "ot_hrs", "hrs", *of_unit)


def sheet_payout(admitted: DataFrame, sheets: DataFrame, unit_rates: DataFrame, units: DataFrame) -> DataFrame:
    """Lines priced at the as-of rate, overtime at the regular rate, with the unit's title.

    A unit has one line a sheet, as its category fits one kind, and a line one rate: no two rows are alike.
    """
    titles = units.select("wid", "category", unit_title().alias("title"), "name")
    titled = rate_as_of_day(admitted, sheets, unit_rates, titles)
    labour = F.col("kind") == "labour"
    reg = F.when(labour, F.col("reg_hrs")).otherwise(F.col("hrs"))
    ot = F.when(labour, F.col("ot_hrs"))
    total_hrs = F.when(labour, F.col("reg_hrs") + F.col("ot_hrs")).otherwise(F.col("hrs"))
    total_pay = F.when(labour, F.col("reg_hrs") * F.col("reg_rate") + F.col("ot_hrs") * F.col("reg_rate")) \
        .otherwise(F.col("hrs") * F.col("reg_rate"))
    return titled.select(
        "lem_id", F.col("sheet_description").alias("description"), "category", "wid", "title", "name",
        reg.cast("decimal(12,6)").alias("reg_hrs"), "reg_rate", ot.cast("decimal(12,6)").alias("ot_hrs"),
        F.col("reg_rate").alias("ot_rate"), total_hrs.cast("decimal(13,6)").alias("total_hrs"),
        total_pay.cast("decimal(38,10)").alias("total_pay"))


def _line_hours():
    return F.when(F.col("kind") == "labour", F.col("reg_hrs") + F.col("ot_hrs")).otherwise(F.col("hrs"))


def daily_hours(admitted: DataFrame, sheets: DataFrame, units: DataFrame,
                start: date = PERIOD_START, end: date = PERIOD_END) -> DataFrame:
    lines = _hours_lines(admitted, sheets).filter(F.col("calendar_day").between(F.lit(start), F.lit(end)))
    titled = lines.join(unit_titles(units), "wid")
    out = titled.groupBy(F.col("calendar_day").alias("day"), "category", "title").agg(
        F.sum(_line_hours()).alias("total_hrs"))
    return out.select("day", "category", "title", F.col("total_hrs").cast("decimal(23,6)").alias("total_hrs"))


def period_payout(admitted: DataFrame, sheets: DataFrame, units: DataFrame, unit_rates: DataFrame,
                  start: date = PERIOD_START, end: date = PERIOD_END, as_of: date = RUN_DATE) -> DataFrame:
    """Hours and pay per unit at the rate whose period holds each work day, plus a grand total."""
    lines = _hours_lines(admitted, sheets).filter(F.col("calendar_day").between(F.lit(start), F.lit(end)))
    labour = F.col("kind") == "labour"
    # A unit's hours are summed per day before they are priced: one unit can have a tenth of all lines.
    work = lines.groupBy("wid", "calendar_day").agg(
        F.sum(F.when(labour, F.col("reg_hrs")).otherwise(F.col("hrs"))).alias("reg"),
        F.sum(F.when(labour, F.col("ot_hrs")).otherwise(F.lit(0).cast("decimal(12,6)"))).alias("ot"))
    book = merged_rate_book(unit_rates).select(
        F.col("wid").alias("_rwid"), F.col("calendar_day_start").alias("_s"),
        F.coalesce("calendar_day_end", F.lit(as_of)).alias("_e"), "reg_rate", "ot_rate")
    priced = work.join(book, (work["wid"] == book["_rwid"]) & work["calendar_day"].between(book["_s"], book["_e"]))
    titled = priced.join(unit_titles(units).select("wid", "title"), "wid", "left")
    per_unit = titled.groupBy("wid", "title").agg(
        F.sum("reg").alias("total_regular"), F.sum("ot").alias("total_overtime"),
        (F.sum(F.col("reg") * F.col("reg_rate"))
         + F.sum(F.col("ot") * F.col("ot_rate") * F.lit(PERIOD_OT_FACTOR))).alias("total_paid"))
    per_unit = stage(per_unit.select("wid", "title", F.col("total_regular").cast("decimal(38,6)").alias("total_regular"),
                                     F.col("total_overtime").cast("decimal(38,6)").alias("total_overtime"),
                                     F.col("total_paid").cast("decimal(38,10)").alias("total_paid")))
    total = per_unit.agg(F.sum("total_regular").alias("total_regular"),
                         F.sum("total_overtime").alias("total_overtime"),
                         F.sum("total_paid").alias("total_paid")).select(
        F.lit(SUBTOTAL_ID).alias("wid"), F.lit(GRAND_TOTAL_LABEL).alias("title"),
        F.col("total_regular").cast("decimal(38,6)").alias("total_regular"),
        F.col("total_overtime").cast("decimal(38,6)").alias("total_overtime"),
        F.col("total_paid").cast("decimal(38,10)").alias("total_paid"))
    rows = per_unit.unionByName(total)
    return global_row_number(rows, [F.lower("title").asc_nulls_first(), "wid"],
                             "position")


def lines_outside_rates(admitted: DataFrame, sheets: DataFrame, history: DataFrame,
                        as_of: date = RUN_DATE) -> DataFrame:
    lines = _hours_lines(admitted, sheets)
    periods = history.select(F.col("wid").alias("_rwid"), F.col("calendar_day_start").alias("_s"),
                             F.coalesce("calendar_day_end", F.lit(as_of)).alias("_e"))
    outside = lines.join(periods, (lines["wid"] == periods["_rwid"])
                         & lines["calendar_day"].between(periods["_s"], periods["_e"]), "left_anti")
    return outside.select("kind", "wid", "proj_num", "lem_number", "calendar_day",
                          _line_hours().cast("decimal(13,6)").alias("hours"))


def top_units_by_hours(admitted: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` units with most labour and equipment hours (NULL hours count as 0)."""
    z = lambda c: F.coalesce(F.col(c), F.lit(0))
    hours = F.when(F.col("kind") == "labour", z("reg_hrs") + z("ot_hrs")).otherwise(z("hrs"))
    per_unit = admitted.filter(F.col("kind").isin("labour", "equipment")).groupBy("wid").agg(
        F.sum(hours).cast("decimal(38,6)").alias("hours"))
    top = per_unit.orderBy(F.col("hours").desc(), F.col("wid").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("hours").desc(), F.col("wid").asc()))
    return top.select(rank.cast("int").alias("rank"), "wid", "hours")


def units_per_job(admitted: DataFrame) -> DataFrame:
    return admitted.groupBy("proj_num").agg(approx_distinct_exact_small("wid").cast("bigint").alias("units"))


def job_cost_summary(admitted: DataFrame, sheets: DataFrame, units: DataFrame, cur_emp_rates: DataFrame,
                     cur_rates: DataFrame) -> DataFrame:
    """Per job: labour and equipment hours and pay at the open rates, subcontract amounts, material quantity.

    Hours are those of the admitted lines, so a unit with no or several open
    rates counts once; pay follows the open rates.

    Each kind contributes one wide row per line; a single aggregate sums them
    per job, so no join between the kinds is needed.
    """
    by_sheet = sheets.select("lem_id", "proj_num")
    lab = labour_sheet(admitted, sheets, units, cur_emp_rates).filter(F.col("wid") != SUBTOTAL_ID) \
        .join(by_sheet, "lem_id")
    eqp = equipment_sheet(admitted, sheets, units, cur_rates).filter(F.col("unit_no") != SUBTOTAL_ID) \
        .join(by_sheet, "lem_id")
    sub = admitted.filter(F.col("kind") == "subcontract")
    mat = admitted.filter(F.col("kind") == "material")
    cols = {"labour_hours": "decimal(23,6)", "labour_pay": "decimal(38,11)", "equipment_hours": "decimal(22,6)",
            "equipment_pay": "decimal(38,10)", "subcontract_amount": "decimal(25,10)", "material_qty": "decimal(12,6)"}

    def wide(df, **values):
        return df.select("proj_num", *[(values[c] if c in values else F.lit(None)).cast(t).alias(c)
                                       for c, t in cols.items()])

    worked = F.coalesce("reg_hrs", F.lit(0)) + F.coalesce("ot_hrs", F.lit(0))
    parts = (wide(lab, labour_pay=F.col("total_pay"))
             .unionByName(wide(eqp, equipment_pay=F.col("total_pay")))
             .unionByName(wide(admitted.filter(F.col("kind") == "labour"), labour_hours=worked))
             .unionByName(wide(admitted.filter(F.col("kind") == "equipment"), equipment_hours=F.col("hrs")))
             .unionByName(wide(sub, subcontract_amount=F.col("qty") * F.col("unit_price")))
             .unionByName(wide(mat, material_qty=F.col("qty"))))
    out = parts.groupBy("proj_num").agg(*[F.sum(c).alias(c) for c in cols])
    sums = {"labour_hours": "decimal(38,6)", "labour_pay": "decimal(38,11)", "equipment_hours": "decimal(38,6)",
            "equipment_pay": "decimal(38,10)", "subcontract_amount": "decimal(38,10)", "material_qty": "decimal(38,6)"}
    return out.select("proj_num", *[F.col(c).cast(t).alias(c) for c, t in sums.items()])
