"""Effective-dated rate history: resolution, current rates, rosters and versioning.

Three meanings of "the rate" stay separate operators: the open rate (NULL
end), the latest start on or before a day, and the period containing a day.
"""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DecimalType, StringType, StructField, StructType

from timecost.functions.parsing import utc_wall_clock
from timecost.operators.constraints import Checked, reject_when
from timecost.operators.dedupe import pick_per_key, split_winners
from timecost.operators.intervals import overlapping_pairs
from timecost.plans.sheets import member

RUN_DATE = date(2026, 7, 1)
OT_FACTOR = Decimal("1.5")   # overtime multiple of the regular rate
X2_FACTOR = Decimal("2")     # double-time multiple of the regular rate
HISTORY_COLUMNS = ["wid", "calendar_day_start", "calendar_day_end", "reg_rate"]
HISTORY_SCHEMA = StructType([
    StructField("wid", StringType()), StructField("calendar_day_start", DateType()),
    StructField("calendar_day_end", DateType()), StructField("reg_rate", DecimalType(12, 4)),
])


def _book_rank():
    return F.when(F.col("book") == "live", 2).when(F.col("book") == "equipment", 1).otherwise(0)


def rate_history(unit_rates: DataFrame) -> DataFrame:
    """One row per (wid, start): the live book first, then the latest record."""
    ranked = unit_rates.withColumn("_book", _book_rank())
    out = pick_per_key(ranked, ["wid", "calendar_day_start"],
                       ["_book", "recorded_at", "reg_rate", "calendar_day_end"], latest=True,
                       values=["calendar_day_end", "reg_rate"])
    return out.select(*HISTORY_COLUMNS)


def _newest_first():
    return Window.partitionBy("wid").orderBy(F.col("start_date").desc())


def current_rates(history: DataFrame) -> DataFrame:
    """All open rows per unit, ranked newest start first (not cut to one)."""
    open_rows = history.filter(F.col("calendar_day_end").isNull()).select(
        "wid", F.col("calendar_day_start").alias("start_date"), F.col("calendar_day_end").alias("end_date"),
        "reg_rate")
    return open_rows.withColumn("rownum", F.row_number().over(_newest_first()))


def employee_rates(history: DataFrame, units: DataFrame) -> DataFrame:
    emp = units.filter(F.col("subtype") == "Employee").select("wid")
    return history.join(emp, "wid").select(
        *HISTORY_COLUMNS,
        (F.col("reg_rate") * F.lit(OT_FACTOR)).alias("ot_rate"),
        (F.col("reg_rate") * F.lit(X2_FACTOR)).alias("x2_rate"))


def current_employee_rates(emp_rates: DataFrame) -> DataFrame:
    open_rows = emp_rates.filter(F.col("calendar_day_end").isNull()).select(
        "wid", F.col("calendar_day_start").alias("start_date"), F.col("calendar_day_end").alias("end_date"),
        "reg_rate", "ot_rate", "x2_rate")
    return open_rows.withColumn("rownum", F.row_number().over(_newest_first()))


def employee_roster(units: DataFrame, cur_emp_rates: DataFrame, as_of: date = RUN_DATE) -> DataFrame:
    emp = units.filter(F.col("category") == "Employee").select("wid", "name", "role")
    top = cur_emp_rates.filter(F.col("rownum") == 1).select("wid", "start_date", "reg_rate", "ot_rate", "x2_rate")
    out = emp.join(top, "wid", "left")
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("decimal(15,5)").alias(c)
    return out.select("wid", "name", "role", "start_date", F.lit(as_of).alias("end_date"),
                      zero("reg_rate"), zero("ot_rate"), zero("x2_rate"))


def _newest_in_book(unit_rates: DataFrame, book: str, values: list[str]) -> DataFrame:
    rows = unit_rates.filter(F.col("book") == F.lit(book))
    return pick_per_key(rows, ["wid"], ["calendar_day_start", "recorded_at", "reg_rate", *values], latest=True,
                        values=["calendar_day_start", "calendar_day_end", *values])


def _zero(col: str, dtype: str):
    return F.coalesce(F.col(col), F.lit(0).cast(dtype)).cast(dtype).alias(col)


def equipment_roster(units: DataFrame, unit_rates: DataFrame, as_of: date = RUN_DATE) -> DataFrame:
    """Equipment units with their newest equipment-book rate; units without one drop out."""
    newest = _newest_in_book(unit_rates, "equipment", ["reg_rate", "rate_cost", "fuel_burn", "eqp_time"])
    eq = units.filter(F.col("category") == "Equipment").select("wid", "name", F.col("description").alias("type"))
    out = eq.join(newest, "wid")
    return out.select("wid", "name", "type", F.col("calendar_day_start").alias("start_date"),
                      F.coalesce("calendar_day_end", F.lit(as_of)).alias("end_date"),
                      _zero("reg_rate", "decimal(12,4)"), _zero("rate_cost", "decimal(12,4)"),
                      _zero("fuel_burn", "decimal(12,6)"), _zero("eqp_time", "decimal(12,6)"))


def third_party_roster(units: DataFrame, unit_rates: DataFrame, as_of: date = RUN_DATE) -> DataFrame:
    """Subcontractor units with their newest live rate; units without one stay, zero-filled."""
    newest = _newest_in_book(unit_rates, "live", ["reg_rate", "ot_rate", "rate_cost"])
    sub = units.filter(F.col("category") == "SubContractor").select("wid", "name", "unit_class", "ticket")
    out = sub.join(newest, "wid", "left")
    return out.select("wid", "name", "unit_class", "ticket", F.col("calendar_day_start").alias("start_date"),
                      F.coalesce("calendar_day_end", F.lit(as_of)).alias("end_date"),
                      _zero("reg_rate", "decimal(12,4)"), _zero("ot_rate", "decimal(12,4)"),
                      F.coalesce(F.col("reg_rate") * F.lit(X2_FACTOR), F.lit(0)).cast("decimal(14,4)").alias("x2_rate"),
                      _zero("rate_cost", "decimal(12,4)"))


def role_rates(history: DataFrame, emp_rates: DataFrame, units: DataFrame, work_units: DataFrame,
               as_of: date = RUN_DATE) -> DataFrame:
    """Employee rates starting on the single latest start (up to ``as_of``) of all rates."""
    latest_start = history.filter(F.col("calendar_day_start") <= F.lit(as_of)) \
        .agg(F.max("calendar_day_start")).scalar()
    chosen = emp_rates.filter(F.col("calendar_day_start") == latest_start)
    shift = pick_per_key(work_units, ["wid"], ["registered_at", "shift", "hourly"], latest=True,
                         values=["shift", "hourly"])
    return chosen.join(units.select("wid", "role"), "wid").join(shift, "wid", "left").select(
        "wid", "role", "reg_rate", "ot_rate", "shift", "hourly")


def duplicate_open_rates(history: DataFrame) -> DataFrame:
    out = history.filter(F.col("calendar_day_end").isNull()).groupBy("wid").agg(
        F.count(F.lit(1)).alias("open_rows"))
    return out.filter(F.col("open_rows") >= 2)


def merged_rate_book(unit_rates: DataFrame) -> DataFrame:
    """Live and equipment books full-outer-joined on unit alone, live values first."""
    cols = ["wid", "calendar_day_start", "calendar_day_end", "reg_rate", "ot_rate", "rate_cost", "fuel_burn", "eqp_time"]
    live = unit_rates.filter(F.col("book") == "live").select(*[F.col(c).alias("l_" + c) for c in cols])
    eqp = unit_rates.filter(F.col("book") == "equipment").select(*[F.col(c).alias("e_" + c) for c in cols])
    both = live.join(eqp, live["l_wid"] == eqp["e_wid"], "full")
    first = lambda c: F.coalesce(F.col("l_" + c), F.col("e_" + c)).alias(c)
    return both.select(first("wid"), first("calendar_day_start"), first("calendar_day_end"), first("reg_rate"),
                       F.coalesce(F.col("l_ot_rate"), F.lit(0)).cast("decimal(12,4)").alias("ot_rate"),
                       first("rate_cost"), F.col("e_fuel_burn").alias("fuel_burn"),
                       F.col("e_eqp_time").alias("eqp_time"))


def overlapping_rate_periods(history: DataFrame, as_of: date = RUN_DATE) -> DataFrame:
    periods = history.select("wid", "calendar_day_start",
                             F.coalesce("calendar_day_end", F.lit(as_of)).alias("_end"))
    out = overlapping_pairs(periods, "wid", "calendar_day_start", "_end")
    return out.select("wid", "start_a", "start_b", F.col("shared_days").cast("int"))


# --- maintenance of the history ------------------------------------------------

def open_rates(history: DataFrame, changes: DataFrame) -> Checked:
    """Append requested open-ended rates; existing rows never change."""
    opening = changes.filter(F.col("old_start").isNull())
    complete = F.col("new_start").isNotNull() & F.col("new_rate").isNotNull()
    incomplete = opening.filter(~complete).withColumn("reason", F.lit("incomplete request"))
    winners, losers = split_winners(opening.filter(complete), ["wid", "new_start"],
                                    ["requested_at", "new_rate", "new_end"])
    flagged = member(winners, ["wid", "new_start"], history, ["wid", "calendar_day_start"], "_exists")
    checked = reject_when(flagged, [("rate already exists", F.col("_exists"))])
    appended = checked.rows.select("wid", F.col("new_start").alias("calendar_day_start"),
                                   F.lit(None).cast("date").alias("calendar_day_end"),
                                   F.col("new_rate").alias("reg_rate"))
    cols = changes.columns
    rejects = (incomplete.select(*cols, "reason")
               .unionByName(losers.select(*cols).withColumn("reason", F.lit("superseded request")))
               .unionByName(checked.rejects.select(*cols, "reason")))
    return Checked(history.select(*HISTORY_COLUMNS).unionByName(appended), rejects)


def version_rates(history: DataFrame, changes: DataFrame, as_of: date = RUN_DATE) -> Checked:
    """Apply each unit's first requested change: close its open rows at ``as_of``, append the new rate."""
    versioning = changes.filter(F.col("old_start").isNotNull())
    winners, losers = split_winners(versioning, ["wid"],
                                    ["requested_at", "new_start", "old_start", "new_end", "new_rate"])
    matched = history.select("wid", F.col("calendar_day_start").alias("old_start"),
                             F.col("reg_rate").alias("_old_rate"), F.lit(True).alias("_matched"))
    cand = winners.join(matched, ["wid", "old_start"], "left").withColumn(
        "_start", F.coalesce("new_start", F.lit(as_of)))
    cand = member(cand, ["wid", "_start"], history, ["wid", "calendar_day_start"], "_exists")
    checked = reject_when(cand, [
        ("no match", F.col("_matched").isNull()),
        ("no change", F.col("new_start").isNull() & F.col("new_rate").isNull()),
        ("key exists", F.col("_exists")),
    ])
    accepted = checked.rows
    closed_units = accepted.select("wid", F.lit(True).alias("_close"))
    kept = history.join(closed_units, "wid", "left").select(
        "wid", "calendar_day_start",
        F.when(F.col("_close") & F.col("calendar_day_end").isNull(), F.lit(as_of))
        .otherwise(F.col("calendar_day_end")).alias("calendar_day_end"), "reg_rate")
    appended = accepted.select("wid", F.col("_start").alias("calendar_day_start"),
                               F.col("new_end").alias("calendar_day_end"),
                               F.coalesce("new_rate", "_old_rate").alias("reg_rate"))
    cols = changes.columns
    rejects = losers.select(*cols).withColumn("reason", F.lit("not first")).unionByName(
        checked.rejects.select(*cols, "reason"))
    return Checked(kept.unionByName(appended), rejects)


def _replay_unit(history: pd.DataFrame, changes: pd.DataFrame) -> pd.DataFrame:
    """Apply one unit's changes in request order to its history (both pandas)."""
    if changes.empty:
        return history[HISTORY_COLUMNS]
    wid = changes["wid"].iloc[0]
    rows: dict = {}
    for r in history.itertuples(index=False):
        rows[r.calendar_day_start] = [None if pd.isna(r.calendar_day_end) else r.calendar_day_end, r.reg_rate]
    ordered = changes.sort_values(["_order", "_new_start_key", "_tie"], kind="stable")
    for c in ordered.itertuples(index=False):
        new_start = None if pd.isna(c.new_start) else c.new_start
        new_rate = None if c.new_rate is None or pd.isna(c.new_rate) else c.new_rate
        new_end = None if pd.isna(c.new_end) else c.new_end
        if pd.isna(c.old_start):
            if new_start is None or new_rate is None or new_start in rows:
                continue
            rows[new_start] = [None, new_rate]
            continue
        if c.old_start not in rows or (new_start is None and new_rate is None):
            continue
        key = new_start if new_start is not None else c.run_date
        if key in rows:
            continue
        rate = new_rate if new_rate is not None else rows[c.old_start][1]
        for version in rows.values():
            if version[0] is None:
                version[0] = c.run_date
        rows[key] = [new_end, rate]
    return pd.DataFrame([(wid, s, e, r) for s, (e, r) in rows.items()], columns=HISTORY_COLUMNS)


def sequential_rate_versioning(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Replay every change in request order, each against the history the earlier ones left.

    A unit's changes depend on each other but never on another unit, so the
    replay runs per unit (cogrouped history and changes) and only units with
    changes leave the JVM.
    """
    staged = changes.select(
        "wid", "old_start", "new_start", "new_end", "new_rate",
        F.to_date(utc_wall_clock("requested_at")).alias("run_date"),
        F.unix_micros("requested_at").alias("_order"),
        F.coalesce(F.datediff("new_start", F.lit("1970-01-01").cast("date")), F.lit(-(1 << 30))).alias("_new_start_key"),
        F.hash("old_start", "new_end", "new_rate").alias("_tie"))
    touched = history.select(*HISTORY_COLUMNS).join(staged.select("wid").distinct(), "wid", "left_semi")
    untouched = history.select(*HISTORY_COLUMNS).join(staged.select("wid").distinct(), "wid", "left_anti")
    replayed = touched.groupBy("wid").cogroup(staged.groupBy("wid")).applyInPandas(_replay_unit, HISTORY_SCHEMA)
    return untouched.unionByName(replayed)


def update_current_rates(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Overwrite the rate of each unit's open rows with its latest requested rate."""
    latest = pick_per_key(changes.filter(F.col("new_rate").isNotNull()), ["wid"], ["requested_at", "new_rate"],
                          latest=True, values=["new_rate"])
    out = history.join(latest, "wid", "left")
    return out.select("wid", "calendar_day_start", "calendar_day_end",
                      F.when(F.col("calendar_day_end").isNull() & F.col("new_rate").isNotNull(), F.col("new_rate"))
                      .otherwise(F.col("reg_rate")).alias("reg_rate"))


def delete_rates(history: DataFrame, wids: DataFrame) -> DataFrame:
    """The history without the whole rate history of the given units."""
    return history.join(wids.select("wid").distinct(), "wid", "left_anti")


def delete_orphan_rates(history: DataFrame, units: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(removed, remaining)``: per unregistered wid its removed row count, and the kept history."""
    orphans = history.join(units.select("wid"), "wid", "left_anti")
    removed = orphans.groupBy("wid").agg(F.count(F.lit(1)).alias("rows_removed"))
    return removed, history.join(units.select("wid"), "wid", "left_semi")
