"""Daily sheets (labour, equipment, materials): register, numbering, units and lines.

A sheet is keyed by ``(proj_num, lem_number)`` and shown as ``PROJ-007``.
The latest entry of a sheet wins; new sheets are numbered per job after the
job's highest number, as if entered one at a time.  Units register once
(name and category fixed by the first registration) and lines are admitted
only for existing sheets and units of a fitting category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timecost.functions.text import day_label, sheet_id
from timecost.operators.constraints import Checked, check_lengths, reject_when
from timecost.operators.dedupe import ROW_ID, pick_per_key, with_row_id
from timecost.operators.numbering import global_row_number, rank_within
from timecost.session import stage

SHEET_KEY = ["proj_num", "lem_number"]
LINE_KEY = ["kind", "wid", "proj_num", "lem_number"]
# The allowed unit categories, compared exactly.
CATEGORIES = ["Employee", "Equipment", "Materials", "SubContractor"]
# Unit category each line kind needs; subcontract lines accept any category.
KIND_CATEGORY = {"labour": "Employee", "equipment": "Equipment", "material": "Materials"}
LINE_KINDS = ["labour", "equipment", "material", "subcontract"]
# Attribute that titles a unit, per category.
TITLE_ATTRIBUTE = {"Employee": "role", "Equipment": "description", "Materials": "vendor",
                   "SubContractor": "unit_class"}
SUBTYPE_ATTRIBUTE = {"Employee": "role", "Equipment": "description", "Materials": "vendor"}
LINE_COLUMNS = ["kind", "wid", "proj_num", "lem_number", "reg_hrs", "ot_hrs", "hrs", "qty",
                "ref_num", "description", "unit_price", "entered_at"]


def member(df: DataFrame, cols: list[str], keys: DataFrame, key_cols: list[str], flag: str) -> DataFrame:
    """Add boolean ``flag``: is ``df[cols]`` a row of ``keys[key_cols]`` (NULL never matches).

    ``keys`` is a resolved table, unique in ``key_cols`` by construction.
    """
    alias = [f"{flag}_{i}" for i in range(len(cols))]
    ks = keys.select(*[F.col(k).alias(a) for k, a in zip(key_cols, alias)]).withColumn(flag, F.lit(True))
    cond = [df[c] == ks[a] for c, a in zip(cols, alias)]
    out = df.join(ks, cond, "left").drop(*alias)
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# --- sheet register ---------------------------------------------------------

def current_sheets(day_sheets: DataFrame) -> DataFrame:
    """One row per numbered sheet: its latest entry, with the formatted sheet id."""
    numbered = day_sheets.filter(F.col("lem_number").isNotNull())
    latest = pick_per_key(numbered, SHEET_KEY,
                          ["entered_at", "calendar_day", "description", "lid"], latest=True,
                          values=["lid", "description", "calendar_day"])
    return latest.select("proj_num", "lem_number", "lid", sheet_id("proj_num", "lem_number").alias("lem_id"),
                         "description", "calendar_day")


def upsert_sheets(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Insert new sheets and overwrite stored ones by key (a NULL description overwrites too)."""
    return target.join(batch.select(*SHEET_KEY), SHEET_KEY, "left_anti").unionByName(batch.select(*target.columns))


def duplicate_sheet_keys(day_sheets: DataFrame) -> DataFrame:
    numbered = day_sheets.filter(F.col("lem_number").isNotNull())
    version = F.struct("lid", "description", "calendar_day")
    out = numbered.groupBy(*SHEET_KEY).agg(F.count(F.lit(1)).alias("entries"),
                                           F.count_distinct(version).alias("versions"))
    return out.filter(F.col("entries") > 1)


def next_sheet_numbers(day_sheets: DataFrame) -> DataFrame:
    out = day_sheets.groupBy("proj_num").agg(F.max("lem_number").alias("_max"))
    return out.select("proj_num", F.coalesce(F.col("_max") + F.lit(1), F.lit(0)).cast("int").alias("next_number"))


def number_sheets(day_sheets: DataFrame) -> DataFrame:
    """Number unnumbered sheets per job after its highest number, and give global ids.

    Each job continues at 1 + its highest number (0 if none), new sheets in
    entry order; ids continue after the highest stored id in entry order
    across jobs.  Both orders end in the same row id, so repeated rows get
    numbers and ids in the same order and a split into batches agrees.
    """
    base = next_sheet_numbers(day_sheets).withColumnRenamed("next_number", "_base")
    top_lid = day_sheets.agg(F.coalesce(F.max("lid"), F.lit(0)).alias("m")).scalar()
    new = with_row_id(day_sheets.filter(F.col("lem_number").isNull()))
    desc = F.col("description").asc_nulls_first()
    per_job = rank_within(new, ["proj_num"], ["entered_at", "calendar_day", desc, ROW_ID], "_k")
    ranked = global_row_number(per_job, ["entered_at", "proj_num", "calendar_day", desc, ROW_ID], "_g")
    out = ranked.join(base, "proj_num").select(
        (top_lid + F.col("_g")).cast("bigint").alias("lid"), "proj_num",
        (F.col("_base") + F.col("_k") - F.lit(1)).cast("int").alias("lem_number"),
        "calendar_day", "description", "entered_at")
    return out.select("lid", "proj_num", "lem_number", sheet_id("proj_num", "lem_number").alias("lem_id"),
                      "calendar_day", "description", "entered_at")


def calendar_days(day_sheets: DataFrame) -> DataFrame:
    """Every day from the earliest to the latest sheet day (none for an empty register)."""
    span = day_sheets.agg(F.min("calendar_day").alias("lo"), F.max("calendar_day").alias("hi"))
    return span.filter(F.col("lo").isNotNull()).select(
        F.explode(F.sequence("lo", "hi")).alias("calendar_day"))


def days_with_sheets(calendar: DataFrame, sheets: DataFrame) -> DataFrame:
    return calendar.join(sheets.select("calendar_day"), "calendar_day", "left_semi")


def project_sheet_dates(sheets: DataFrame) -> DataFrame:
    return sheets.select("proj_num", day_label("calendar_day").alias("date_label")).distinct()


def sheets_for_day(sheets: DataFrame) -> DataFrame:
    return sheets.select("proj_num", "calendar_day", "lem_id")


# --- units ------------------------------------------------------------------

UNIT_ATTRIBUTES = ["role", "description", "vendor", "unit_class", "ticket"]


def register_units(work_units: DataFrame) -> Checked:
    """One unit per wid: first registration fixes name and category, the latest sets attributes.

    Of rows registered at the same time, the one with the greatest attributes counts for both.
    """
    earliest = [-F.unix_micros("registered_at"), *UNIT_ATTRIBUTES]
    first = pick_per_key(work_units, ["wid"], earliest, latest=True,
                         values=["name", "category", "registered_at"]).withColumnRenamed("registered_at", "_first_at")
    latest = pick_per_key(work_units, ["wid"], ["registered_at", *UNIT_ATTRIBUTES], latest=True,
                          values=UNIT_ATTRIBUTES)
    units = first.join(latest, "wid")
    checked = reject_when(units, [
        ("category", ~F.coalesce(F.col("category").isin(CATEGORIES), F.lit(False))),
        ("name null", F.col("name").isNull()),
        ("name length", F.length("name") > 50),
    ])
    holders = checked.rows.groupBy("name").agg(
        F.min_by("wid", F.struct("_first_at", "wid")).alias("_holder"))
    named = checked.rows.join(holders, "name")
    taken = reject_when(named, [("name taken", F.col("wid") != F.col("_holder"))])
    subtype = F.when(F.col("category").isin(list(SUBTYPE_ATTRIBUTE)), F.col("category"))
    cols = ["wid", "name", "category", subtype.alias("subtype"), *UNIT_ATTRIBUTES]
    rows = taken.rows.select(*cols)
    rejects = checked.rejects.select("wid", "name", "category", "reason").unionByName(
        taken.rejects.select("wid", "name", "category", "reason"))
    return Checked(rows, rejects)


def route_subtypes(units: DataFrame) -> DataFrame:
    """Key rows of the Employee, Equipment and Materials tables."""
    return units.filter(F.col("subtype").isNotNull()).select("subtype", "wid")


def subtype_tables(units: DataFrame) -> dict[str, DataFrame]:
    """One table per subtype, keyed by wid with its attribute."""
    return {cat: units.filter(F.col("subtype") == F.lit(cat)).select("wid", attr)
            for cat, attr in SUBTYPE_ATTRIBUTE.items()}


def unit_title(category: Column | None = None) -> Column:
    cat = category if category is not None else F.col("category")
    expr = None
    for name, attr in TITLE_ATTRIBUTE.items():
        expr = (F.when(cat == F.lit(name), F.col(attr)) if expr is None
                else expr.when(cat == F.lit(name), F.col(attr)))
    return expr


def unit_titles(units: DataFrame) -> DataFrame:
    return units.select("wid", "category", unit_title().alias("title"))


def unit_domain_violations(work_units: DataFrame) -> DataFrame:
    """One row per registration row and broken declared domain."""
    rules = [
        ("category", ~F.coalesce(F.col("category").isin(CATEGORIES), F.lit(False))),
        ("name null", F.col("name").isNull()),
        ("name length", F.length("name") > 50),
        ("wid length", F.length("wid") > 50),
    ]
    broken = F.filter(F.array(*[F.when(cond, F.lit(label)) for label, cond in rules]),
                      lambda r: r.isNotNull())
    return work_units.select("wid", "registered_at", F.explode(broken).alias("rule"))


# --- lines --------------------------------------------------------------------

def _kind_fits() -> Column:
    fits = F.lit(False)
    for kind, cat in KIND_CATEGORY.items():
        fits = F.when(F.col("kind") == F.lit(kind), F.col("_unit_category") == F.lit(cat)).otherwise(fits)
    return F.when(F.col("kind") == F.lit("subcontract"), F.col("_unit_category").isNotNull()).otherwise(fits)


# Earliest entry first; NULL sorts lowest in the tie-breaking amounts.
LINE_ORDER = ["entered_at", "reg_hrs", "ot_hrs", "hrs", "qty", "unit_price", "ref_num", "description"]


def validate_lines(lines: DataFrame, sheets: DataFrame, units: DataFrame) -> Checked:
    """Lines whose sheet exists and whose unit exists with a category fitting the kind."""
    unit_cat = units.select(F.col("wid").alias("_uwid"), F.col("category").alias("_unit_category"))
    joined = member(lines, SHEET_KEY, sheets, SHEET_KEY, "_sheet_known")
    joined = joined.join(unit_cat, joined["wid"] == unit_cat["_uwid"], "left").drop("_uwid")
    checked = reject_when(joined, [
        ("unknown kind", ~F.coalesce(F.col("kind").isin(LINE_KINDS), F.lit(False))),
        ("missing sheet", ~F.col("_sheet_known")),
        ("missing unit", F.col("_unit_category").isNull()),
        ("unit category does not fit kind", ~_kind_fits()),
        *check_lengths({"ref_num": 15, "description": 50}),
    ])
    keep = [c for c in lines.columns]
    return Checked(checked.rows.select(*keep), checked.rejects.select(*keep, "reason"))


def earliest_lines(valid: DataFrame, values: list[str] | None = None) -> DataFrame:
    """Per line key the earliest entry (associative: batches merge), with all columns or only ``values``.

    Entries that agree up to the last value asked for can't differ in the result, so later columns aren't carried.
    """
    values = values or LINE_COLUMNS[4:]
    order = LINE_ORDER[:max(map(LINE_ORDER.index, values)) + 1]
    return pick_per_key(valid, LINE_KEY, order, values=values)


def append_sheet_lines(lines: DataFrame, sheets: DataFrame, units: DataFrame,
                       stage_winners=None) -> Checked:
    """Admit lines whose sheet and fitting unit exist, one per (kind, wid, sheet).

    The earliest entry of a line key wins; later entries are duplicates.
    Row ids depend on how a scan is split, so the valid lines are stored with
    their ids before winners and duplicates are told apart by them.
    ``stage_winners`` may materialize the winners too, so they are picked once.
    """
    checked = validate_lines(with_row_id(lines), sheets, units)
    valid = stage(checked.rows)
    winners = pick_per_key(valid, LINE_KEY, [*LINE_ORDER, ROW_ID])
    if stage_winners is not None:
        winners = stage_winners(winners)
    losers = valid.join(winners.select(ROW_ID), ROW_ID, "left_anti")
    rejects = checked.rejects.select(*LINE_COLUMNS, "reason").unionByName(
        losers.select(*LINE_COLUMNS).withColumn("reason", F.lit("duplicate")))
    return Checked(winners.select(*LINE_COLUMNS), rejects)


def line_tables(admitted: DataFrame) -> dict[str, DataFrame]:
    """The four line tables of admitted lines."""
    key = ["wid", "proj_num", "lem_number"]
    kind = F.col("kind")
    return {
        "labour_lines": admitted.filter(kind == "labour").select(*key, "reg_hrs", "ot_hrs"),
        "equipment_lines": admitted.filter(kind == "equipment").select(*key, "hrs"),
        "material_lines": admitted.filter(kind == "material").select(*key, "qty"),
        "subcontract_lines": subcontract_amounts(admitted, keep=["description", "qty", "unit_price"]),
    }


def orphan_sheet_lines(lines: DataFrame, sheets: DataFrame, units: DataFrame) -> DataFrame:
    """One row per line and missing reference (sheet, unit)."""
    flagged = member(member(lines, SHEET_KEY, sheets, SHEET_KEY, "_sheet_known"),
                     ["wid"], units, ["wid"], "_unit_known")
    reasons = F.filter(F.array(F.when(~F.col("_sheet_known"), F.lit("missing sheet")),
                               F.when(~F.col("_unit_known"), F.lit("missing unit"))), lambda r: r.isNotNull())
    return flagged.select("kind", "wid", "proj_num", "lem_number", "entered_at", F.explode(reasons).alias("reason"))


def subcontract_amounts(admitted: DataFrame, keep: list[str] | None = None) -> DataFrame:
    sub = admitted.filter(F.col("kind") == F.lit("subcontract"))
    return sub.select("wid", "proj_num", "lem_number", "ref_num", *(keep or []),
                      (F.col("qty") * F.col("unit_price")).cast("decimal(25,10)").alias("amount"))
