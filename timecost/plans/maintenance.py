"""Set-based deletes and key updates along the declared cascade and restrict edges.

Sheet lines reference their sheet: equipment, material and subcontract lines
cascade on delete, labour lines restrict; only equipment lines follow a
changed sheet key.  Unit subtype rows cascade with their unit; the rate
history has no reference to units and is kept.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from timecost.functions.text import sheet_id
from timecost.operators.renames import mark_conflicts
from timecost.plans.sheets import SHEET_KEY, member
from timecost.session import stage

PURGE_BEFORE = date(2025, 3, 1)
# Units a guard lets through: legacy People/ThirdParty map to these categories.
MEMBER_CATEGORIES = ["Employee", "SubContractor"]


def purge_sheets_before(sheets: DataFrame, admitted: DataFrame, before: date = PURGE_BEFORE):
    """``(report, remaining_sheets, remaining_lines)`` for sheets dated before ``before``."""
    targets = sheets.filter(F.col("calendar_day") < F.lit(before)).select(*SHEET_KEY)
    with_labour = admitted.filter(F.col("kind") == "labour").select(*SHEET_KEY).distinct() \
        .withColumn("_labour", F.lit(True))
    cascading = admitted.filter(F.col("kind") != "labour").groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("_n"))
    report = targets.join(with_labour, SHEET_KEY, "left").join(cascading, SHEET_KEY, "left").select(
        *SHEET_KEY,
        F.when(F.col("_labour"), F.lit("refused")).otherwise(F.lit("deleted")).alias("outcome"),
        F.when(F.col("_labour"), F.lit(0)).otherwise(F.coalesce("_n", F.lit(0))).cast("bigint").alias("lines_removed"))
    deleted = report.filter(F.col("outcome") == "deleted").select(*SHEET_KEY)
    return (report, sheets.join(deleted, SHEET_KEY, "left_anti"), admitted.join(deleted, SHEET_KEY, "left_anti"))


def delete_idle_units(units: DataFrame, admitted: DataFrame, unit_rates: DataFrame):
    """``(report, remaining_units)``: units on no admitted line, with the rate rows they keep."""
    idle = units.join(admitted.select("wid"), "wid", "left_anti")
    rate_rows = unit_rates.groupBy("wid").agg(F.count(F.lit(1)).alias("rate_rows_kept"))
    report = idle.join(rate_rows, "wid", "left").select(
        "wid", "subtype", F.coalesce("rate_rows_kept", F.lit(0)).cast("bigint").alias("rate_rows_kept"))
    return report, units.join(idle.select("wid"), "wid", "left_anti")


def delete_units_guarded(units: DataFrame, requests: DataFrame, guard: str = "member"):
    """``(report, remaining_units)`` for requested wids.

    ``guard="member"`` deletes only employees and subcontractors;
    ``guard="not_equipment"`` deletes only units that are not equipment.
    """
    req = requests.select("wid").distinct()
    found = req.join(units.select("wid", "category"), "wid", "left")
    if guard == "member":
        allowed = F.coalesce(F.col("category").isin(MEMBER_CATEGORIES), F.lit(False))
    elif guard == "not_equipment":
        allowed = F.col("category").isNotNull() & (F.col("category") != F.lit("Equipment"))
    else:
        raise ValueError(f"unknown guard {guard!r}")
    report = found.select("wid", F.lit(guard).alias("guard"),
                          F.when(F.col("category").isNull(), F.lit("not found"))
                          .when(allowed, F.lit("deleted")).otherwise(F.lit("kept")).alias("outcome"))
    gone = report.filter(F.col("outcome") == "deleted").select("wid")
    return report, units.join(gone, "wid", "left_anti")


def move_sheet_keys(sheets: DataFrame, admitted: DataFrame, requests: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(report, sheets, lines)`` after moving sheets to requested new keys.

    ``requests`` holds ``proj_num, lem_number, new_proj_num, new_lem_number``; repeated ones count once.  All are judged
    against the sheets as they are: a sheet moves if no other request has its old or new key, no sheet has the new key,
    and it has no labour, material or subcontract line.  Its equipment lines take the new key.
    """
    new_key = ["new_proj_num", "new_lem_number"]
    equipment = F.col("kind") == "equipment"
    lines = admitted.groupBy(*SHEET_KEY).agg(F.count_if(equipment).alias("_equipment"), F.count_if(~equipment).alias("_other"))
    judged = member(mark_conflicts(requests, SHEET_KEY, new_key), SHEET_KEY, sheets, SHEET_KEY, "_known")
    judged = member(judged, new_key, sheets, SHEET_KEY, "_taken").join(lines, SHEET_KEY, "left")
    outcome = (F.when(~F.col("_known"), "unknown sheet").when(F.col("_conflict"), "conflict").when(F.col("_taken"), "key taken")
               .when(F.col("_other") > 0, "has lines").otherwise("moved"))
    report = stage(judged.select(*SHEET_KEY, *new_key, outcome.alias("outcome"),
                                 F.when(outcome == "moved", F.coalesce("_equipment", F.lit(0))).otherwise(0).cast("bigint").alias("equipment_lines")))
    moves = report.where(F.col("outcome") == "moved").select(*SHEET_KEY, *new_key)

    def moved(table: DataFrame) -> DataFrame:
        keyed = table.join(moves, SHEET_KEY, "left")
        return keyed.withColumns({k: F.coalesce(n, k) for k, n in zip(SHEET_KEY, new_key)}).select(*table.columns)

    return report, moved(sheets).withColumn("lem_id", sheet_id("proj_num", "lem_number")), moved(admitted)
