"""Sheets, units, lines, rates and costing on small hand-built registers."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

from timecost.plans import costing, rates, sheets
from timecost.schemas import DAY_SHEETS, RATE_CHANGES, SHEET_LINES, UNIT_RATES, WORK_UNITS


def ts(day, hour=0):
    return datetime(2024, 2, day, hour, tzinfo=timezone.utc)


def units_df(spark):
    rows = [
        ("WID_EMP001", "Employee 1", "Employee", "Developer", None, None, None, None, "Day", "Y", ts(1)),
        ("WID_M001", "Materials 1", "Materials", None, None, "Vendor A", None, None, None, None, ts(1)),
        ("WID_S001", "SubContractor 1", "SubContractor", None, None, None, "Class S", "T-1", None, None, ts(1)),
        ("WID_E001", "Equipment 1", "Equipment", None, "Excavator", None, None, None, None, None, ts(1)),
        ("WID_EMP002", "Employee 1", "Employee", "Namesake", None, None, None, None, None, None, ts(2)),
        ("WID_BAD", "Bad", " Employee", None, None, None, None, None, None, None, ts(1)),
        ("WID_EMP001", "Renamed", "Equipment", "Lead", None, None, None, None, "Night", "N", ts(3)),
    ]
    return spark.createDataFrame(rows, WORK_UNITS)


def test_register_units_first_fixes_name_latest_sets_attributes(spark):
    checked = sheets.register_units(units_df(spark))
    got = {r.wid: (r.name, r.category, r.subtype, r.role) for r in checked.rows.collect()}
    assert got["WID_EMP001"] == ("Employee 1", "Employee", "Employee", "Lead")
    assert got["WID_S001"][2] is None
    assert "WID_EMP002" not in got and "WID_BAD" not in got
    reasons = {r.wid: r.reason for r in checked.rejects.collect()}
    assert reasons == {"WID_EMP002": "name taken", "WID_BAD": "category"}
    routed = {(r.subtype, r.wid) for r in sheets.route_subtypes(checked.rows).collect()}
    assert routed == {("Employee", "WID_EMP001"), ("Materials", "WID_M001"), ("Equipment", "WID_E001")}


def sheet_rows(spark):
    rows = [(1, "A23", 0, "first", date(2024, 2, 15), ts(15, 1)),
            (2, "A23", 1, "second", date(2024, 2, 15), ts(15, 2)),
            (2, "A23", 1, None, date(2024, 2, 16), ts(15, 5)),       # re-entered: NULL description wins
            (3, "A24", 0, "x", date(2024, 2, 15), ts(15, 3)),
            (7, "A24", 4, "gap", date(2024, 2, 15), ts(15, 4)),
            (None, "A24", None, "new b", date(2024, 2, 15), ts(16, 2)),
            (None, "A24", None, "new a", date(2024, 2, 15), ts(16, 1)),
            (None, "A25", None, "fresh", date(2024, 2, 15), ts(16, 1))]
    return spark.createDataFrame(rows, DAY_SHEETS)


def test_current_sheets_latest_entry_wins(spark):
    got = {(r.proj_num, r.lem_number): (r.lem_id, r.description, r.calendar_day)
           for r in sheets.current_sheets(sheet_rows(spark)).collect()}
    assert got[("A23", 1)] == ("A23-001", None, date(2024, 2, 16))
    assert len(got) == 4


def test_number_sheets_continues_and_batches_agree(spark):
    df = sheet_rows(spark)
    got = sorted((r.lid, r.proj_num, r.lem_number, r.lem_id) for r in sheets.number_sheets(df).collect())
    assert got == [(8, "A24", 5, "A24-005"), (9, "A25", 0, "A25-000"), (10, "A24", 6, "A24-006")]
    # Numbering the first new sheet alone, then the rest, gives the same numbers.
    first = sheets.number_sheets(df.filter("lid is not null or entered_at < '2024-02-16 01:30:00'"))
    stored = df.filter("lid is not null").unionByName(first.select(*df.columns))
    second = sheets.number_sheets(stored.unionByName(df.filter("lid is null and entered_at > '2024-02-16 01:30:00'")))
    both = sorted((r.lid, r.proj_num, r.lem_number) for r in first.unionByName(second).collect())
    assert both == [(g[0], g[1], g[2]) for g in got]


def line_rows(spark):
    rows = [
        ("labour", "WID_EMP001", "A23", 1, D(8), D(2), None, None, None, None, None, ts(15, 6)),
        ("labour", "WID_EMP001", "A23", 1, D(9), D(1), None, None, None, None, None, ts(15, 7)),   # duplicate
        ("material", "WID_M001", "A23", 1, None, None, None, D(100), None, None, None, ts(15, 6)),
        ("equipment", "WID_E001", "A24", 0, None, None, D(5), None, None, None, None, ts(15, 6)),
        ("subcontract", "WID_S001", "A24", 0, None, None, None, D(3), "R1", "d", D(150), ts(15, 6)),
        ("labour", "WID_E001", "A24", 0, D(1), D(0), None, None, None, None, None, ts(15, 6)),      # wrong kind
        ("labour", "WID_EMP001", "A99", 3, D(1), D(0), None, None, None, None, None, ts(15, 6)),    # no sheet
        ("labour", "NOPE", "A24", 0, D(1), None, None, None, None, None, None, ts(15, 6)),          # no unit
    ]
    return spark.createDataFrame(rows, SHEET_LINES)


def registers(spark):
    units = sheets.register_units(units_df(spark)).rows
    shts = sheets.current_sheets(sheet_rows(spark))
    return units, shts


def test_append_sheet_lines_admits_and_quarantines(spark):
    units, shts = registers(spark)
    checked = sheets.append_sheet_lines(line_rows(spark), shts, units)
    admitted = {(r.kind, r.wid): r.reg_hrs for r in checked.rows.collect()}
    assert admitted == {("labour", "WID_EMP001"): D(8), ("material", "WID_M001"): None,
                        ("equipment", "WID_E001"): None, ("subcontract", "WID_S001"): None}
    reasons = sorted(r.reason for r in checked.rejects.collect())
    assert reasons == ["duplicate", "missing sheet", "missing unit", "unit category does not fit kind"]
    amount = sheets.subcontract_amounts(checked.rows).first().amount
    assert amount == D(450)


def rate_rows(spark, extra=()):
    base = [("WID_EMP001", date(2024, 2, 2), None, D(20), D(30), None, None, None, "live", ts(2)),
            ("WID_E001", date(2024, 2, 2), None, D(20), None, None, None, None, "live", ts(2))]
    return spark.createDataFrame(base + list(extra), UNIT_RATES)


def test_version_rates_golden_scenario(spark):
    history = rates.rate_history(rate_rows(spark))
    changes = spark.createDataFrame(
        [("WID_EMP001", date(2024, 2, 2), date(2024, 3, 1), None, D(25), ts(15)),
         ("WID_E001", date(2023, 1, 1), date(2024, 5, 1), None, D(30), ts(15))], RATE_CHANGES)
    out = rates.version_rates(history, changes, as_of=date(2024, 2, 15))
    got = sorted((r.wid, r.calendar_day_start, r.calendar_day_end, r.reg_rate) for r in out.rows.collect())
    assert got == [("WID_E001", date(2024, 2, 2), None, D(20)),
                   ("WID_EMP001", date(2024, 2, 2), date(2024, 2, 15), D(20)),
                   ("WID_EMP001", date(2024, 3, 1), None, D(25))]
    assert [r.reason for r in out.rejects.collect()] == ["no match"]


def test_version_rates_rate_only_and_end_only(spark):
    history = rates.rate_history(rate_rows(spark))
    changes = spark.createDataFrame(
        [("WID_EMP001", date(2024, 2, 2), None, None, D(22), ts(15)),
         ("WID_E001", date(2024, 2, 2), None, date(2024, 9, 1), None, ts(15))], RATE_CHANGES)
    out = rates.version_rates(history, changes, as_of=date(2024, 2, 15))
    got = sorted((r.wid, r.calendar_day_start, r.calendar_day_end, r.reg_rate) for r in out.rows.collect())
    assert ("WID_EMP001", date(2024, 2, 15), None, D(22)) in got
    assert [r.reason for r in out.rejects.collect()] == ["no change"]


def test_sequential_versioning_sees_earlier_changes(spark):
    history = rates.rate_history(rate_rows(spark))
    changes = spark.createDataFrame(
        [("WID_EMP001", date(2024, 2, 2), date(2024, 3, 1), None, D(25), ts(10)),
         ("WID_EMP001", date(2024, 3, 1), date(2024, 4, 1), None, D(27), ts(12)),     # targets the row just added
         ("WID_E001", None, date(2024, 6, 1), None, D(21), ts(11))], RATE_CHANGES)
    got = sorted((r.wid, r.calendar_day_start, r.calendar_day_end, r.reg_rate)
                 for r in rates.sequential_rate_versioning(history, changes).collect())
    assert got == [("WID_E001", date(2024, 2, 2), None, D(20)), ("WID_E001", date(2024, 6, 1), None, D(21)),
                   ("WID_EMP001", date(2024, 2, 2), date(2024, 2, 10), D(20)),
                   ("WID_EMP001", date(2024, 3, 1), date(2024, 2, 12), D(25)),
                   ("WID_EMP001", date(2024, 4, 1), None, D(27))]


def test_labour_and_equipment_sheets_golden(spark):
    units, shts = registers(spark)
    admitted = sheets.append_sheet_lines(line_rows(spark), shts, units).rows
    history = rates.rate_history(rate_rows(spark, [
        ("WID_EMP001", date(2024, 3, 1), None, D(25), None, None, None, None, "live", ts(15))]))
    history = history.filter("not (wid = 'WID_EMP001' and calendar_day_start = date'2024-02-02')")
    cur_emp = rates.current_employee_rates(rates.employee_rates(history, units))
    lab = {r.wid: (r.reg_hrs, r.reg_rate, r.ot_hrs, r.ot_rate, r.total_hrs, r.total_pay)
           for r in costing.labour_sheet(admitted, shts, units, cur_emp).collect()}
    assert lab["WID_EMP001"] == (D(8), D(25), D(2), D("37.5"), D(10), D(275))
    assert lab["----"] == (D(8), D(0), D(2), D(0), D(10), D(275))
    eq = {r.unit_no: (r.hrs, r.reg_rate, r.total_pay)
          for r in costing.equipment_sheet(admitted, shts, units, rates.current_rates(history)).collect()}
    assert eq == {"WID_E001": (D(5), D(20), D(100)), "----": (D(5), D(0), D(100))}


def test_two_open_rates_double_a_line(spark):
    units, shts = registers(spark)
    admitted = sheets.append_sheet_lines(line_rows(spark), shts, units).rows
    history = rates.rate_history(rate_rows(spark, [
        ("WID_EMP001", date(2024, 1, 1), None, D(10), None, None, None, None, "live", ts(1))]))
    cur_emp = rates.current_employee_rates(rates.employee_rates(history, units))
    lines = [r for r in costing.labour_sheet(admitted, shts, units, cur_emp).collect() if r.wid == "WID_EMP001"]
    assert sorted(r.total_pay for r in lines) == [D(110), D(220)]
    assert [r.wid for r in rates.duplicate_open_rates(history).collect()] == ["WID_EMP001"]


def test_period_payout_counts_shared_day_twice_and_keeps_total_row(spark):
    units, shts = registers(spark)
    admitted = sheets.append_sheet_lines(line_rows(spark), shts, units).rows
    rate_df = rate_rows(spark, [
        ("WID_EMP001", date(2024, 1, 1), date(2024, 2, 15), D(10), D(15), None, None, None, "live", ts(1))])
    out = costing.period_payout(admitted, shts, units, rate_df, date(2024, 2, 1), date(2024, 2, 28),
                                as_of=date(2024, 2, 20))
    got = {r.wid: (r.total_regular, r.total_overtime, r.total_paid, r.position) for r in out.collect()}
    # Sheet A23-001 now falls on 2024-02-16 (re-entered), so only the open rate contains it.
    assert got["WID_EMP001"][:2] == (D(8), D(2))
    assert got["WID_EMP001"][2] == D(8) * D(20) + D(2) * D(30) * D("1.5")
    assert "----" in got
    empty = costing.period_payout(admitted, shts, units, rate_df, date(2030, 1, 1), date(2030, 1, 2))
    assert [(r.wid, r.title, r.total_paid) for r in empty.collect()] == [("----", "TOTAL AMOUNT", None)]


def test_merged_rate_book_pairs_every_row(spark):
    rows = [("U", date(2024, 1, d), None, D(10 + d), D(1), None, None, None, "live", ts(1)) for d in (1, 2)]
    rows += [("U", date(2024, 1, d), None, D(20 + d), None, D(5), D(2), D(8), "equipment", ts(1)) for d in (3, 4, 5)]
    out = rates.merged_rate_book(spark.createDataFrame(rows, UNIT_RATES)).collect()
    assert len(out) == 6 and all(r.fuel_burn == D(2) for r in out)


def test_upsert_sheets_overwrites_with_null(spark):
    stored = sheets.current_sheets(sheet_rows(spark))
    batch = stored.filter("proj_num = 'A24' and lem_number = 0").selectExpr(
        "proj_num", "lem_number", "lid", "lem_id", "cast(null as string) as description", "calendar_day")
    out = {(r.proj_num, r.lem_number): r.description for r in sheets.upsert_sheets(stored, batch).collect()}
    assert out[("A24", 0)] is None and len(out) == 4


def test_delete_rates_removes_whole_history(spark):
    history = rates.rate_history(rate_rows(spark))
    left = rates.delete_rates(history, spark.createDataFrame([("WID_E001",)], "wid string"))
    assert [r.wid for r in left.collect()] == ["WID_EMP001"]


def test_rate_of_a_day_prefers_equipment_rates_then_the_latest_start(spark):
    day = lambda d: date(2025, 1, d)
    rates = spark.createDataFrame(
        [("u", day(1), "live", 1, 10), ("u", day(3), "live", 1, 11), ("u", day(3), "live", 2, 12),
         ("u", day(5), "equipment", 1, 20), ("u", day(5), "live", 9, 13), ("u", day(7), "live", 9, 14),
         ("u", day(8), "equipment", 1, 21), ("u", None, "equipment", 1, 99), ("v", day(4), "live", 1, 30)],
        "wid string, calendar_day_start date, book string, recorded_at int, reg_rate int")
    sheets = spark.createDataFrame([("p", n, f"p-{n}", "made up", day(n)) for n in range(1, 10)],
                                   "proj_num string, lem_number int, lem_id string, description string, calendar_day date")
    lines = spark.createDataFrame([("equipment", u, "p", n, None, None, 1) for u in "uv" for n in range(1, 10)],
                                  "kind string, wid string, proj_num string, lem_number int, reg_hrs int, ot_hrs int, hrs int")
    found = {(r.wid, r.lem_number): r.reg_rate for r in costing.rate_as_of_day(lines, sheets, rates).collect()}
    expected = dict(enumerate([10, 10, 12, 12, 20, 20, 20, 21, 21], 1))
    assert found == {("u", n): rate for n, rate in expected.items()} | {("v", n): 30 for n in range(4, 10)}
