"""Requested deletes and key changes, on hand-made tables."""

from datetime import datetime

import pytest

from tests.conftest import assert_same_rows, data_dir
from timecost.operators.references import judge_deletes
from timecost.plans import billing, job_register, maintenance, record_deletes, sheet_jobs, sync
from timecost.plans.record_deletes import REFERENCES

TABLES = {
    "workspace": ("id string", [("W1",), ("W2",), ("W3",)]),
    "employee_user": ("id string", [("U1",), ("U2",), ("U3",), ("U4",)]),
    "payroll_rates": ("id string", [("U1",), ("U2",), ("U3",), ("U4",)]),
    "time_off_accrual": ("id string", [("U2",), ("U4",)]),
    "client": ("id string", [("C1",), ("C2",)]),
    "project": ("id string, client_id string", [("P1", "C1"), ("P2", None), ("P3", "C1"), ("P4", None)]),
    "time_off_policies": ("id string, w_id string", [("L1", "W1"), ("L2", "W1"), ("L3", "W2"), ("L4", None)]),
    "timesheet": ("id string, emp_id string", [("T1", "U1"), ("T2", None), ("T3", None)]),
    "entry": ("id string, time_sheet_id string, project_id string", [("E1", "T1", "P1"), ("E2", None, None)]),
    "expense": ("id string, timesheet_id string, project_id string, category_id string", [("X1", "T3", "P3", "G1"), ("X2", "T3", None, "G1")]),
    "expense_category": ("id string", [("G1",), ("G2",)]),
    "time_off_requests": ("id string, e_id string, p_id string", [("R1", "U3", "L1"), ("R2", "U3", "L1"), ("R3", "U3", "L3")]),
}
# (table, id): outcome, rows removed
EXPECTED = {
    ("employee_user", "U1"): ("refused", 0),  # has a timesheet
    ("employee_user", "U2"): ("deleted", 3),  # with rate and balance
    ("employee_user", "U3"): ("refused", 0),  # has time off
    ("employee_user", "u2"): ("unknown", 0),
    ("client", "C1"): ("refused", 0), ("client", "C2"): ("deleted", 1),
    ("project", "P1"): ("refused", 0), ("project", "P2"): ("deleted", 1), ("project", "P3"): ("refused", 0),
    ("timesheet", "T1"): ("refused", 0), ("timesheet", "T2"): ("deleted", 1), ("timesheet", "T3"): ("refused", 0),
    ("time_off_policies", "L1"): ("deleted", 3), ("time_off_policies", "L4"): ("deleted", 1),
    ("workspace", "W1"): ("deleted", 5),  # two policies, two requests
    ("workspace", "W3"): ("deleted", 1),
    ("expense_category", "G1"): ("deleted", 3), ("expense_category", "G2"): ("deleted", 1),
    ("no_such_table", "U1"): ("unknown", 0), ("entry", "E2"): ("deleted", 1), ("time_off_requests", "R3"): ("deleted", 1),
}


def test_each_table_refuses_or_cascades(spark):
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    requests = spark.createDataFrame([*EXPECTED, ("client", "C2")], "table_name string, id string")
    report, remaining = judge_deletes(tables, requests, REFERENCES)
    assert {(r.table_name, r.id): (r.outcome, r.rows_removed) for r in report.collect()} == EXPECTED
    left = {name: {r.id for r in t.collect()} for name, t in remaining.items()}
    assert left["workspace"] == {"W2"} and left["time_off_policies"] == {"L3"} and left["time_off_requests"] == set()
    assert left["employee_user"] == left["payroll_rates"] == {"U1", "U3", "U4"} and left["time_off_accrual"] == {"U4"}
    assert left["expense"] == set() and left["expense_category"] == set() and left["project"] == {"P1", "P3", "P4"}


def test_no_requests_remove_nothing(spark):
    tables = {name: spark.createDataFrame(rows, schema) for name, (schema, rows) in TABLES.items()}
    report, remaining = judge_deletes(tables, spark.createDataFrame([], "table_name string, id string"), REFERENCES)
    assert report.count() == 0 and all(remaining[n].count() == len(TABLES[n][1]) for n in TABLES)


def test_deletes_leave_no_dangling_reference(spark, scratch):
    folder = data_dir("odd")
    report = record_deletes.run_delete_records(spark, folder, out_dir=scratch).collect()
    assert {"deleted", "refused"} <= {r.outcome for r in report}
    left = {r.child: spark.read.parquet(f"{scratch}/{r.child}") for r in REFERENCES}
    for r in REFERENCES:
        gone = {x.id for x in report if x.outcome == "deleted" and x.table_name == r.parent}
        assert left[r.child].where(left[r.child][r.column].isin(gone)).count() == 0


def test_job_register(spark):
    day = lambda n: datetime(2025, 1, n)
    long = "x" * 51
    people = [("a@x", "Ann", "1", "Acme", day(1)), ("a@x", "Ann again", "9", "Acme", day(2)), ("a@x", "Ann", "1", "Acme", day(1)),
              ("b@x", "Bob", "1", "Acme", day(3)),      # Ann's number
              ("c@x", None, "3", "Acme", day(1)), ("d@x", "Dee", "3", "Best", day(4)),  # a rejected entry holds no number
              ("e@x", "Eve", "5", None, day(1)), (long, "Fay", "6", "Best", day(1)), ("A@x", "Other", "7", "Acme", day(1))]
    people = spark.createDataFrame(people, "email string, rep_name string, phone_num string, client_name string, entered_at timestamp")
    found = job_register.load_representatives(people)
    assert {r.email for r in found.rows.collect()} == {"a@x", "d@x", "A@x"}
    assert {r.email: r.reason for r in found.rejects.collect()} == {
        "b@x": "phone number taken", "c@x": "name missing", "e@x": "client missing", long: "email longer than 50"}
    codes = [("J1", "One", "a@x", day(1)), ("J1", "Later", "d@x", day(2)), ("J2", "Two", "b@x", day(1)), ("J3", None, "a@x", day(1)), ("J4", "Four", None, day(1))]
    jobs = job_register.load_jobs(spark.createDataFrame(codes, "proj_num string, proj_name string, email string, entered_at timestamp"), found.rows)
    assert [tuple(r) for r in jobs.rows.collect()] == [("J1", "One", "a@x")]
    assert {r.proj_num: r.reason for r in jobs.rejects.collect()} == {"J2": "unknown representative", "J3": "name missing", "J4": "unknown representative"}
    moved = job_register.change_emails(jobs.rows, spark.createDataFrame([("a@x", "z@x")], "id string, new_id string"))
    assert [tuple(r) for r in moved.collect()] == [("J1", "One", "z@x")]


@pytest.mark.parametrize("asked, applied", [
    ([("a", "n"), ("a", "n")], {("a", "n")}),            # repeated
    ([("a", "b"), ("b", "a")], set()),                   # swapped: both are taken
    ([("a", "n"), ("b", "n")], set()),                   # two want one
    ([("a", "n"), ("a", "m"), ("b", "k")], {("b", "k")}),  # one wants two
    ([("a", "n"), ("nobody", "n")], set()),              # an unknown one clashes too
    ([("a", "x" * 51), ("b", "x" * 50)], {("b", "x" * 50)}),
])
def test_email_changes_are_judged_together(spark, asked, applied):
    known = spark.createDataFrame([("a",), ("b",)], "email string")
    judged = job_register.judge_email_changes(spark.createDataFrame(asked, "id string, new_id string"), known)
    assert {tuple(r) for r in judged.rows.collect()} == applied
    assert judged.rejects.count() == len(set(asked)) - len(applied)


def test_one_workspace_is_synced_alone(spark, scratch):
    folder = data_dir("odd")
    names = [r.name for r in spark.read.parquet(f"{folder}/workspace_feed.parquet").collect()]
    first = {r.table_name: r.inserted for r in sync.run_sync_workspace(spark, folder, scratch, names[0]).collect()}
    again = {r.table_name: r.inserted for r in sync.run_sync_workspace(spark, folder, scratch, names[0], run=2).collect()}
    assert set(first) == set(sync.SYNC_TABLES) and first["employee_user"] > 0 and not any(again.values())
    none = {r.table_name: r.inserted for r in sync.run_sync_workspace(spark, folder, scratch, names[0] + " ").collect()}
    assert none.pop("workspace") == first["workspace"] and not any(none.values())


def test_payout_of_one_job_is_a_part_of_the_whole(spark):
    folder = data_dir("odd")
    whole = sheet_jobs.run_sheet_payout(spark, folder).collect()
    assert_same_rows(sheet_jobs.run_job_sheet_payout(spark, folder, proj_num=None).collect(), whole)
    sheets = {r.lem_id: r for r in sheet_jobs.run_current_sheets(spark, folder).collect()}
    one = sheets[whole[0].lem_id]
    for asked in ({"proj_num": one.proj_num}, {"proj_num": None, "calendar_day": one.calendar_day}, {"proj_num": one.proj_num, "lem_id": one.lem_id}):
        wanted = [r for r in whole if all(v is None or sheets[r.lem_id][k] == v for k, v in asked.items())]
        assert wanted
        assert_same_rows(sheet_jobs.run_job_sheet_payout(spark, folder, **asked).collect(), wanted)
    assert sheet_jobs.run_job_sheet_payout(spark, folder, proj_num="none").count() == 0


def test_project_invoice_keeps_bare_codes_and_history_numbers(spark):
    time = datetime(2026, 6, 25, 7)
    rows = [("A", None, "p", "P", datetime(2026, 6, 21)), (None, "004", "Ann", "P", time), ("A", None, "p", "P", time), (None, "003", "Ann", "P", datetime(2026, 6, 20, 23)),
            ("B", None, "q", "Q", time), (None, "001", "Bob", "P", time)]
    lines = spark.createDataFrame([(n, r, name, None, None, "hr", None, None, t, t, p) for n, r, name, p, t in rows],
                                  "number string, row string, name string, supplier string, qty decimal(10,2), unit string, unit_cost decimal(10,2), "
                                  "amount decimal(10,2), start_time timestamp_ntz, end_time timestamp_ntz, project_id string")
    found = billing.project_invoice(lines, "P").orderBy("position").collect()
    assert [(r.position, r.number, r.row, r.name) for r in found] == [(1, "A", None, "p"), (2, "A", None, "p"), (3, None, "004", "Ann"), (4, None, "001", "Bob")]
    assert billing.project_invoice(lines, "none").count() == 0


def test_sheet_moves_are_judged_together(spark):
    sheets = spark.createDataFrame([("J", n, f"J-00{n}") for n in range(7)], "proj_num string, lem_number int, lem_id string")
    lines = spark.createDataFrame([("equipment", "Q1", "J", 0), ("equipment", "Q2", "J", 0), ("labour", "E1", "J", 1), ("equipment", "Q1", "J", 1), ("material", "M1", "J", 2)],
                                  "kind string, wid string, proj_num string, lem_number int")
    asked = {(0, 10): ("moved", 2), (1, 11): ("has lines", 0), (2, 12): ("has lines", 0), (3, 0): ("key taken", 0), (4, 14): ("conflict", 0),
             (4, 15): ("conflict", 0), (5, 16): ("conflict", 0), (9, 16): ("unknown sheet", 0), (6, 17): ("moved", 0)}
    requests = spark.createDataFrame([("J", a, "J", b) for a, b in [*asked, (0, 10)]], "proj_num string, lem_number int, new_proj_num string, new_lem_number int")
    report, moved_sheets, moved_lines = maintenance.move_sheet_keys(sheets, lines, requests)
    assert {(r.lem_number, r.new_lem_number): (r.outcome, r.equipment_lines) for r in report.collect()} == asked
    keys = [r.lem_id for r in moved_sheets.collect()]
    assert sorted(keys) == ["J-001", "J-002", "J-003", "J-004", "J-005", "J-010", "J-017"]
    assert sorted((r.wid, r.lem_number) for r in moved_lines.collect()) == [("E1", 1), ("M1", 2), ("Q1", 1), ("Q1", 10), ("Q2", 10)]
