"""Tables that several runs keep in one folder."""

import os
from datetime import date, datetime

import pytest

from tests.conftest import assert_same_rows, data_dir
from timecost.plans import sheet_jobs
from timecost.sources.versioned import VersionedTable

ROWS = [("J1", 1, "a"), ("J1", 2, "b"), ("J/2", 1, "c"), ("", 1, "d"), (None, 1, None), ("J1", 2, "b")]


def files(folder):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(folder) for f in names}


@pytest.fixture
def table(spark, scratch):
    rows = spark.createDataFrame(ROWS, "job string, n int, text string")
    stored = VersionedTable(spark, os.path.join(scratch, "t"), rows.schema, "job")
    assert stored.read().count() == 0
    assert_same_rows(stored.replace(rows).collect(), ROWS)
    return stored


def test_same_rows_write_nothing(spark, table):
    before = files(table.path)
    assert_same_rows(table.replace(spark.createDataFrame(ROWS[::-1], table.schema)).collect(), ROWS)
    assert files(table.path) == before


def test_a_batch_leaves_other_jobs_alone(spark, table):
    before = files(table.path)
    merged = table.merge(spark.createDataFrame([("J/2", 1, "changed"), ("J/2", 2, "new"), ("J3", 1, None)], table.schema), ["job", "n"])
    assert_same_rows(merged.collect(), [r for r in ROWS if r[0] != "J/2"] + [("J/2", 1, "changed"), ("J/2", 2, "new"), ("J3", 1, None)])
    after = files(table.path)
    assert before.items() <= after.items()
    assert {p.split("part=")[1].split("/")[0] for p in after.keys() - before.keys() if "part=" in p} == {"J%2F2", "J3"}


def test_a_stopped_write_does_not_count(spark, table):
    os.makedirs(os.path.join(table.path, "version=2", "part=J1"))
    assert_same_rows(table.read().collect(), ROWS)
    changed = [("J1", 1, "a")]
    assert_same_rows(table.replace(spark.createDataFrame(changed, table.schema)).collect(), [r for r in ROWS if r[0] != "J1"] + changed)
    assert table.versions() == [1, 3]


def test_costing_twice_in_one_folder_changes_nothing(spark, scratch):
    first = sheet_jobs.run_sheet_costing_run(spark, data_dir("odd"), scratch).collect()
    before = files(scratch)
    assert_same_rows(sheet_jobs.run_sheet_costing_run(spark, data_dir("odd"), scratch).collect(), first)
    assert files(scratch) == before


def test_costing_folders_do_not_grow_with_jobs(spark, scratch):
    sheet_jobs.run_sheet_costing_run(spark, data_dir("sf0.1"), scratch)
    jobs = spark.read.parquet(os.path.join(scratch, "sheets")).select("proj_num").distinct().count()
    assert len(os.listdir(os.path.join(scratch, "sheets", "version=1"))) < jobs > sheet_jobs.JOB_GROUPS


def test_costing_admits_lines_on_newly_numbered_sheets(spark, scratch):
    from timecost import schemas

    at = datetime(2025, 1, 1)
    logs = {
        "day_sheets": [(1, "J1", 0, "old", date(2025, 1, 1), at), (None, "J1", None, "new", date(2025, 1, 2), at)],
        "work_units": [("E1", "Ann", "Employee", "Lead", None, None, None, None, None, None, at)],
        "unit_rates": [("E1", date(2025, 1, 1), None, 10, None, None, None, None, "live", at)],
        "sheet_lines": [("labour", "E1", "J1", n, 8, 0, None, None, None, None, None, at) for n in (0, 1, 2)],
        "rate_changes": [],
    }
    from decimal import Decimal
    for name, rows in logs.items():
        rows = [tuple(Decimal(v) if f.dataType.typeName() == "decimal" and v is not None else v for v, f in zip(r, schemas.FEEDS[name])) for r in rows]
        spark.createDataFrame(rows, schemas.FEEDS[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    found = sheet_jobs.run_sheet_costing_run(spark, scratch, os.path.join(scratch, "out")).collect()
    assert {(r.lem_id, r.wid, int(r.hours), int(r.total_pay)) for r in found} == {
        ("J1-000", "E1", 8, 80), ("J1-001", "E1", 8, 80), ("J1-000", "----", 8, 80), ("J1-001", "----", 8, 80)}
