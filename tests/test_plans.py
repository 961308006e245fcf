"""Physical plans: no Cartesian products, nested-loop joins or row-at-a-time Python UDFs."""

import pytest

from tests.conftest import data_dir
from timecost.plans import billing, checks, sheet_jobs, sync

JOBS = {
    "billable_lines": billing.run_billable_lines,
    "invoice_lines": billing.run_invoice_lines,
    "billing_by_client_month": billing.run_billing_by_client_month,
    "timesheet_reconciliation": checks.run_timesheet_reconciliation,
    "late_approvals": checks.run_late_approvals,
    "load_entries": sync.run_load_entries,
    "labour_sheet": sheet_jobs.run_labour_sheet,
    "equipment_sheet": sheet_jobs.run_equipment_sheet,
    "rate_as_of_day": sheet_jobs.run_rate_as_of_day,
    "period_payout": sheet_jobs.run_period_payout,
    "lines_outside_rates": sheet_jobs.run_lines_outside_rates,
    "overlapping_rate_periods": sheet_jobs.run_overlapping_rate_periods,
    "version_rates": sheet_jobs.run_version_rates,
    "role_rates": sheet_jobs.run_role_rates,
}
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plan_has_no_pairwise_or_python_operators(spark, name):
    plan = physical_plan(JOBS[name](spark, data_dir("sf0.001")))
    for node in FORBIDDEN:
        assert node not in plan, f"{name} plans a {node}"


def test_billing_reads_no_descriptions(spark, monkeypatch):
    """Of a feed's entries, billing reads and stores only what it needs."""
    from timecost.plans import stores

    stored = []
    keep = stores.stage
    monkeypatch.setattr(stores, "stage", lambda df: stored.append(df) or keep(df))
    billing.run_billable_lines(spark, data_dir("sf0.001"))
    assert stored and all("description" not in physical_plan(df) for df in stored)


def test_no_task_gets_all_lines_of_a_unit(spark, monkeypatch):
    """One unit can have a tenth of all lines: its hours are summed per day before rates are joined by unit, and
    priced lines aren't grouped by unit after their join, which leaves Spark free to split it."""
    from timecost.plans import costing

    stored = []
    monkeypatch.setattr(costing, "stage", lambda df: stored.append(physical_plan(df)) or df)
    broadcasts = ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold")
    for conf in broadcasts:
        spark.conf.set(conf, "-1")
    try:
        sheet_jobs.run_period_payout(spark, data_dir("sf0.001"))
        _, below = stored[0].split("SortMergeJoin [wid#", 1)
        assert any("keys=[wid#" in line and "calendar_day#" in line and "partial_sum(" in line for line in below.splitlines())
        assert "Aggregate" not in physical_plan(sheet_jobs.run_sheet_payout(spark, data_dir("sf0.001"))).split("SortMergeJoin")[0]
    finally:
        for conf in broadcasts:
            spark.conf.unset(conf)


def test_scans_prune_columns(spark):
    from timecost.sources.feeds import Tables

    df = Tables(spark, data_dir("sf0.001")).sheet_lines.select("wid", "hrs").filter("kind = 'equipment'")
    plan = physical_plan(df)
    assert "ReadSchema: struct<kind:string,wid:string,hrs:decimal(12,6)>" in plan
    assert "PushedFilters: [IsNotNull(kind), EqualTo(kind,equipment)]" in plan
