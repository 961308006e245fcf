"""Approximate per-project statistics against exact values computed the slow way."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from timecost.plans import billing
from timecost.plans.stores import TimeTracking


def test_employee_counts_and_hour_quantiles_within_tolerance(spark):
    t = TimeTracking(spark, data_dir("sf0.01"))
    est = {r.project_id: r.employees for r in billing.employees_per_project(t.entries, t.timesheets).collect()}
    ts = t.timesheets.select(F.col("id").alias("time_sheet_id"), "emp_id")
    exact = {r.project_id: r.n for r in t.entries.filter("project_id is not null").join(ts, "time_sheet_id")
             .groupBy("project_id").agg(F.count_distinct("emp_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for k, n in exact.items():
        assert est[k] == n if n <= 20 else abs(est[k] - n) <= 0.05 * n

    quant = {r.project_id: r for r in billing.entry_hours_quantiles(t.entries).collect()}
    values = {}
    rows = t.entries.filter("duration is not null and project_id is not null") \
        .select("project_id", F.col("duration").cast("double").alias("d")).collect()
    for r in rows:
        values.setdefault(r.project_id, []).append(r.d)
    assert set(values) == set(quant)
    for k, xs in values.items():
        xs.sort()
        n = len(xs)
        assert quant[k].n == n
        for q, v in ((0.5, quant[k].p50), (0.9, quant[k].p90)):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(r - math.ceil(q * n)) for r in ranks) <= max(1, 0.01 * n)
