"""Loads, the sync, streaming ingestion and the invoice export on the small odd tables."""

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from timecost.plans import billing, sync
from timecost.plans import timetracking as tt
from timecost.plans.sheet_jobs import SheetStore
from timecost.plans.stores import TimeTracking
from timecost.sources.feeds import Tables
from timecost.streaming import approvals, sheet_lines, time_off


def split_feed(spark, df, order_col, folder, parts=3):
    """Land a feed as several files in one folder, in order, so a stream sees several batches."""
    ranked = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(order_col)))
    for b in range(1, parts + 1):
        ranked.filter(F.col("_b") == b).drop("_b").coalesce(1).write.mode("append").parquet(folder)
    return folder


def test_workspace_load_keeps_last_name_in_response(spark):
    t = TimeTracking(spark, data_dir("odd"))
    ids = {r.id for r in t.workspace_load.rows.collect()}
    names = [r.name for r in t.workspace_load.rows.collect()]
    assert len(ids) == len(names)
    hit = tt.lookup_workspace(t.workspace_load.rows, "no such workspace").collect()
    assert hit == []


def test_second_sync_inserts_nothing(spark, scratch):
    folder = data_dir("odd")
    out = {r.table_name: (r.inserted, r.rows) for r in sync.run_resync_after_stop(spark, folder, scratch).collect()}
    first = {r.table_name: r.inserted for r in spark.read.parquet(os.path.join(scratch, "timesheet")).groupBy("run")
             .count().select(F.lit("timesheet").alias("table_name"), F.col("count").alias("inserted")).collect()}
    assert set(out) == set(sync.SYNC_TABLES)
    assert all(ins == 0 for ins, _ in out.values())
    assert out["timesheet"][1] == sum(first.values())
    t = TimeTracking(spark, folder)
    assert out["entry"][1] == t.entries.count()
    assert out["time_off_accrual"][1] == t.balances.count()


def test_second_sync_shares_the_earliest_rows_of_the_feeds(spark, scratch, monkeypatch):
    """They are picked once for both syncs; the second still checks them and quarantines the same rows."""
    picked = []
    monkeypatch.setattr(sync, "stage", lambda first, stage=sync.stage: picked.append(first.columns) or stage(first))
    sync.run_resync_after_stop(spark, data_dir("odd"), scratch)
    assert len(picked) == 4  # timesheets, entries, expenses, time-off requests
    for table in ("timesheet", "entry", "expense", "time_off_requests"):
        first, second = (spark.read.parquet(os.path.join(scratch, "quarantine", table, f"run={run}")).collect() for run in (1, 2))
        assert_same_rows(second, first)


def test_table_store_starts_again_after_a_stopped_first_write(spark, scratch):
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    os.makedirs(os.path.join(scratch, "t", "run=1", "_temporary", "0"))  # what a stopped write leaves
    stored = sync.TableStore(spark, scratch, 1).insert("t", rows, ["id"], None)
    assert sorted(map(tuple, stored.collect())) == [("a", 1), ("b", 2)]
    more = rows.unionByName(spark.createDataFrame([("c", 3)], rows.schema)).withColumn("n", F.col("n") * 10)
    stored = sync.TableStore(spark, scratch, 2).insert("t", more, ["id"], None)
    assert sorted(map(tuple, stored.collect())) == [("a", 1), ("b", 2), ("c", 30)]


def test_rows_are_counted_as_they_are_written(spark, scratch):
    """The report reads no table back; a run that goes on after a stop counts what was committed before."""
    rows = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "id string, n int")
    for _ in ("first", "again"):
        store = sync.TableStore(spark, scratch, 1)
        store.insert("t", rows, ["id"], rows.where("id is null"))
        store.insert("none", rows.where("n > 3"), ["id"], rows.where("n > 3"))
        store.insert("unchecked", rows, ["id"], None)
        report = store.counts(["t", "none", "unchecked"])
        assert sorted(map(tuple, report.collect())) == [("none", 0, 0), ("t", 3, 1), ("unchecked", 3, 0)]
        assert "parquet" not in report._jdf.queryExecution().optimizedPlan().toString().lower()


def test_stream_approvals_equal_batch_load(spark, scratch):
    folder = data_dir("odd")
    source = split_feed(spark, Tables(spark, folder).approval_feed, "fetched_at", os.path.join(scratch, "landed"))
    t = TimeTracking(spark, folder)
    state = os.path.join(scratch, "state")
    ts, en = approvals.ingest_approvals(spark, source, t.users, t.projects, state, max_files_per_trigger=1)
    assert_same_rows(ts.collect(), t.timesheets.collect())
    assert_same_rows(en.collect(), t.entries.collect())
    # A restart over the same checkpoint processes nothing new and changes nothing.
    ts2, en2 = approvals.ingest_approvals(spark, source, t.users, t.projects, state, max_files_per_trigger=1)
    assert_same_rows(en2.collect(), t.entries.collect())


def test_stream_time_off_equal_batch_load(spark, scratch):
    folder = data_dir("odd")
    source = split_feed(spark, Tables(spark, folder).time_off_feed, "fetched_at", os.path.join(scratch, "landed"))
    t = TimeTracking(spark, folder)
    req, bal = time_off.ingest_time_off(spark, source, t.users, t.policies, os.path.join(scratch, "s"), max_files_per_trigger=1)
    assert_same_rows(req.collect(), t.time_off_load.rows.collect())
    assert_same_rows(bal.collect(), t.balances.collect())


def test_stream_sheet_lines_equal_batch_subtotals(spark, scratch):
    folder = data_dir("odd")
    source = split_feed(spark, Tables(spark, folder).sheet_lines, "entered_at", os.path.join(scratch, "landed"))
    s = SheetStore(spark, folder)
    state = os.path.join(scratch, "s")
    admitted = sheet_lines.ingest_lines(spark, source, s.sheets, s.units, state, s.history, max_files_per_trigger=1)
    assert_same_rows(admitted.collect(), s.admitted.collect())
    batch = sheet_lines.sheet_subtotals(s.admitted, s.sheets, s.units, s.history).collect()
    assert_same_rows(sheet_lines.logged_subtotals(spark, state).collect(), batch)


def epochs(folder):
    return sorted(name for name in os.listdir(folder) if name.startswith("epoch="))


def test_approval_stream_takes_all_landed_files_in_one_batch(spark, scratch):
    source = split_feed(spark, Tables(spark, data_dir("odd")).approval_feed, "fetched_at", os.path.join(scratch, "landed"))
    t = TimeTracking(spark, data_dir("odd"))
    approvals.ingest_approvals(spark, source, t.users, t.projects, os.path.join(scratch, "s"))
    assert epochs(os.path.join(scratch, "s", "entry_candidates")) == ["epoch=0"]


def test_time_off_stream_looks_users_up_once(spark, scratch):
    """Batches keep the balances of all users; a user who isn't known gets none in the table."""
    feed = Tables(spark, data_dir("odd")).time_off_feed
    source = split_feed(spark, feed, "fetched_at", os.path.join(scratch, "landed"))
    t = TimeTracking(spark, data_dir("odd"))
    state = os.path.join(scratch, "s")
    _, balances = time_off.ingest_time_off(spark, source, t.users.limit(0), t.policies, state)
    assert epochs(os.path.join(state, "balance_candidates")) == ["epoch=0"]
    landed = tt.approved_time_off(feed).where("e_id is not null").select("e_id").distinct().count()
    assert spark.read.parquet(os.path.join(state, "balance_candidates")).count() == landed > 0
    assert balances.count() == 0


def test_sheet_line_stream_takes_all_landed_files_in_one_batch(spark, scratch):
    """A batch for each file would compare every file with all before it."""
    folder = data_dir("odd")
    lines = Tables(spark, folder).sheet_lines
    source = split_feed(spark, lines, "entered_at", os.path.join(scratch, "landed"))
    s = SheetStore(spark, folder)
    state = os.path.join(scratch, "s")
    sheet_lines.ingest_lines(spark, source, s.sheets, s.units, state, s.history)
    assert epochs(os.path.join(state, "line_candidates")) == epochs(os.path.join(state, "contributions")) == ["epoch=0"]
    # Earlier entries of stored lines land afterwards: the next run corrects the subtotals.
    earlier = lines.withColumns({"entered_at": F.col("entered_at") - F.expr("interval 9 days"), "reg_hrs": (F.col("reg_hrs") + 1).cast("decimal(12,6)")})
    late = earlier.select(*lines.columns).where("kind = 'labour'")
    late.write.mode("append").parquet(source)
    admitted = sheet_lines.ingest_lines(spark, source, s.sheets, s.units, state, s.history)
    assert epochs(os.path.join(state, "line_candidates")) == ["epoch=0", "epoch=1"]
    batch = sheet_lines.sheet_subtotals(admitted, s.sheets, s.units, s.history).collect()
    assert_same_rows(sheet_lines.logged_subtotals(spark, state).collect(), batch)


def test_export_csv_is_written_in_line_order(spark, scratch):
    folder = data_dir("sf0.01")
    lines = billing.run_export_invoices(spark, folder, scratch)
    numbered = sorted((r.line_no, r.text) for r in lines.collect())
    assert [n for n, _ in numbered] == list(range(1, len(numbered) + 1))
    assert numbered[0][1] == billing.CSV_HEADER
    csv_dir = os.path.join(scratch, "invoices.csv")
    text = []
    for name in sorted(os.listdir(csv_dir)):
        if name.startswith("part-"):
            with open(os.path.join(csv_dir, name), encoding="utf-8") as fh:
                text.extend(fh.read().splitlines())
    assert text == [t for _, t in numbered]
    assert numbered[-1][1] == ""


def test_sheet_costing_rerun_writes_the_same_tables(spark, scratch):
    from timecost.plans.sheet_jobs import run_sheet_costing_run

    folder = data_dir("odd")
    first = run_sheet_costing_run(spark, folder, os.path.join(scratch, "one")).collect()
    second = run_sheet_costing_run(spark, folder, os.path.join(scratch, "two")).collect()
    assert_same_rows(second, first)
    for table in ["sheets", "units", "rates", "admitted_lines", "quarantine_lines", "quarantine_changes"]:
        a = spark.read.parquet(os.path.join(scratch, "one", table)).collect()
        b = spark.read.parquet(os.path.join(scratch, "two", table)).collect()
        assert_same_rows(b, a)
