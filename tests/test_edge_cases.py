"""Edge cases of loads, constraints and maintenance on hand-built rows (all values made up)."""

from datetime import date, datetime, timezone
from decimal import Decimal as D

from timecost.operators.constraints import check_references, check_unique
from timecost.plans import maintenance, sheets
from timecost.plans import timetracking as tt
from timecost.schemas import (
    APPROVAL_FEED, CLIENT_FEED, DAY_SHEETS, PROJECT_FEED, SHEET_LINES, TIME_OFF_FEED, UNIT_RATES, USER_FEED,
    WORK_UNITS,
)


def utc(y, m, d, h=0):
    return datetime(y, m, d, h, tzinfo=timezone.utc)


def test_first_write_wins_and_stored_rows_never_change(spark):
    feed = spark.createDataFrame([("c1", "Old name", "a@x.invalid", None, "w", utc(2025, 1, 1)),
                                  ("c1", "New name", "b@x.invalid", None, "w", utc(2025, 2, 1))], CLIENT_FEED)
    loaded = tt.load_clients(feed).rows
    assert [(r.id, r.name) for r in loaded.collect()] == [("c1", "Old name")]
    stored = loaded
    again = tt.insert_if_absent(stored, tt.load_clients(feed).rows, ["id"])
    assert again.count() == 0


def test_project_admitted_when_client_in_feed_rejected_when_nowhere(spark):
    clients = tt.load_clients(spark.createDataFrame([("c1", "C", None, None, "w", utc(2025, 1, 1))], CLIENT_FEED)).rows
    projects = spark.createDataFrame([("p1", "A1 - Road", "c1", "w", utc(2025, 1, 1)),
                                      ("p2", "B2 - Bridge", "c9", "w", utc(2025, 1, 1)),
                                      ("p3", "Admin", None, "w", utc(2025, 1, 1))], PROJECT_FEED)
    checked = tt.load_projects(projects, clients)
    assert sorted((r.id, r.code, r.name) for r in checked.rows.collect()) == [("p1", "A1", "Road"), ("p3", "Admin", "")]
    assert [(r.id, r.reason) for r in checked.rejects.collect()] == [("p2", "unknown client")]


def test_pay_fields_last_entry_and_plain_numbers(spark):
    rows = [("u1", "A", "a@x.invalid", None, "w", utc(2025, 1, 1)),
            ("u2", "B", "b@x.invalid", [("Unit Type", "hourly"), ("Unit Cost", "10"), ("Unit Cost", "12.345")], "w",
             utc(2025, 1, 1)),
            ("u3", "C", "c@x.invalid", [("Unit Type", "HOURLY"), ("unit cost", "5"), ("Unit Cost", "1,250.00")], "w",
             utc(2025, 1, 1))]
    users = tt.load_users_and_rates(spark.createDataFrame(rows, USER_FEED))
    got = {r.id: (r.hourly, r.rate_cost) for r in users.rates.collect()}
    assert got == {"u1": (False, None), "u2": (False, D("12.35")), "u3": (True, None)}


def approval(aid, user, start, fetched, status="APPROVED", entries=(), expenses=()):
    return ((aid, (user,), (start, "2025-03-09T06:59:59.999Z"), status), "PT8H", "PT8H", D("1"), D("1"), D("0"),
            list(entries), list(expenses), "w", fetched)


def test_look_back_is_one_sided_and_exact(spark):
    users = spark.createDataFrame([("u1", None, "A")], "id string, email string, name string")
    rows = [approval("a1", "u1", "2025-03-02T07:00:00Z", utc(2025, 3, 16, 7)),        # exactly 14 days: kept
            approval("a2", "u1", "2025-03-02T06:59:59Z", utc(2025, 3, 16, 7)),        # one second older: dropped
            approval("a3", "u1", "2025-04-02T07:00:00Z", utc(2025, 3, 16, 7)),        # future start: kept
            approval("a4", "u1", "2025-03-10T07:00:00Z", utc(2025, 3, 16, 7), "approved")]
    ids = sorted(r.id for r in tt.load_timesheets(spark.createDataFrame(rows, APPROVAL_FEED), users).rows.collect())
    assert ids == ["a1", "a3"]


def test_duplicate_time_off_request_keeps_first_balance(spark):
    period = (("2025-03-03T07:00:00Z", "2025-03-05T07:00:00Z"),)
    feed = spark.createDataFrame([
        (utc(2025, 3, 1), "w", [("r1", "u1", "p1", 5.7, "APPROVED", period)]),
        (utc(2025, 3, 2), "w", [("r1", "u1", "p1", 3.0, "APPROVED", period), ("r2", "u9", "p1", 1.0, "APPROVED", period)]),
    ], TIME_OFF_FEED)
    users = spark.createDataFrame([("u1",)], "id string")
    policies = spark.createDataFrame([("p1",)], "id string")
    checked = tt.load_time_off(feed, users, policies)
    assert [(r.id, r.duration) for r in checked.rows.collect()] == [("r1", 2)]
    assert [(r.id, r.reason) for r in checked.rejects.collect()] == [("r2", "unknown user")]
    assert [(r.id, r.balance) for r in tt.time_off_balances(feed, users).collect()] == [("u1", 5)]


def test_unique_and_reference_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("b", None), ("b", None)], "k string, n int")
    dupes = [(r.k, r.n, r.rows) for r in check_unique(df, ["k", "n"]).collect()]
    assert sorted(dupes, key=str) == sorted([("a", 1, 2), ("b", None, 2)], key=str)
    parent = spark.createDataFrame([("a",)], "k string")
    child = spark.createDataFrame([("a",), ("z",), (None,)], "k string")
    assert [r.k for r in check_references(child, parent, ["k"]).collect()] == ["z"]


def sheet_state(spark):
    units = sheets.register_units(spark.createDataFrame([
        ("E1", "Emp", "Employee", "Op", None, None, None, None, None, None, utc(2025, 1, 1)),
        ("Q1", "Eqp", "Equipment", None, "Loader", None, None, None, None, None, utc(2025, 1, 1)),
        ("Q2", "Idle", "Equipment", None, "Spare", None, None, None, None, None, utc(2025, 1, 1))], WORK_UNITS)).rows
    shts = sheets.current_sheets(spark.createDataFrame([
        (1, "J1", 0, "only equipment", date(2025, 2, 1), utc(2025, 2, 1)),
        (2, "J1", 1, "has labour", date(2025, 2, 2), utc(2025, 2, 2)),
        (3, "J1", 2, "recent", date(2025, 6, 1), utc(2025, 6, 1))], DAY_SHEETS))
    lines = spark.createDataFrame([
        ("equipment", "Q1", "J1", 0, None, None, D(4), None, None, None, None, utc(2025, 2, 1)),
        ("labour", "E1", "J1", 1, D(8), D(0), None, None, None, None, None, utc(2025, 2, 2)),
        ("equipment", "Q1", "J1", 1, None, None, D(2), None, None, None, None, utc(2025, 2, 2))], SHEET_LINES)
    admitted = sheets.append_sheet_lines(lines, shts, units).rows
    return units, shts, admitted


def test_purge_cascades_or_refuses(spark):
    units, shts, admitted = sheet_state(spark)
    report, kept_sheets, kept_lines = maintenance.purge_sheets_before(shts, admitted, date(2025, 3, 1))
    assert sorted((r.lem_number, r.outcome, r.lines_removed) for r in report.collect()) == [
        (0, "deleted", 1), (1, "refused", 0)]
    assert sorted(r.lem_number for r in kept_sheets.collect()) == [1, 2]
    assert sorted((r.kind, r.lem_number) for r in kept_lines.collect()) == [("equipment", 1), ("labour", 1)]


def test_idle_unit_deleted_and_rates_kept(spark):
    units, shts, admitted = sheet_state(spark)
    rates_df = spark.createDataFrame([("Q2", date(2025, 1, 1), None, D(5), None, None, None, None, "equipment",
                                       utc(2025, 1, 1))], UNIT_RATES)
    report, kept = maintenance.delete_idle_units(units, admitted, rates_df)
    assert [(r.wid, r.subtype, r.rate_rows_kept) for r in report.collect()] == [("Q2", "Equipment", 1)]
    assert sorted(r.wid for r in kept.collect()) == ["E1", "Q1"]


def test_guarded_deletes(spark):
    units, _, _ = sheet_state(spark)
    req = spark.createDataFrame([("E1",), ("Q1",), ("NOPE",)], "wid string")
    member, _ = maintenance.delete_units_guarded(units, req, "member")
    not_eq, _ = maintenance.delete_units_guarded(units, req, "not_equipment")
    assert {(r.wid, r.outcome) for r in member.collect()} == {("E1", "deleted"), ("Q1", "kept"), ("NOPE", "not found")}
    assert {(r.wid, r.outcome) for r in not_eq.collect()} == {("E1", "deleted"), ("Q1", "kept"), ("NOPE", "not found")}


def test_sheet_key_update_moves_equipment_lines_or_refuses(spark):
    units, shts, admitted = sheet_state(spark)
    mapping = spark.createDataFrame([("J1", 0, "J1", 10), ("J1", 1, "J1", 11), ("J1", 2, "J1", 0)],
                                    "proj_num string, lem_number int, new_proj_num string, new_lem_number int")
    report, new_sheets, new_lines = maintenance.move_sheet_keys(shts, admitted, mapping)
    assert {(r.lem_number, r.outcome) for r in report.collect()} == {
        (0, "moved"), (1, "has lines"), (2, "key taken")}
    assert sorted(r.lem_id for r in new_sheets.collect()) == ["J1-001", "J1-002", "J1-010"]
    assert sorted((r.kind, r.lem_number) for r in new_lines.collect()) == [
        ("equipment", 1), ("equipment", 10), ("labour", 1)]
