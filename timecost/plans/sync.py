"""The sync: load every landed feed into the time-tracking tables, in dependency order.

Tables live under a state folder as append-only runs
(``<state>/<table>/run=<n>``).  A run inserts only keys not stored before and
never changes stored rows, so running it again over the same feeds inserts
nothing; a run stopped part way resumes at the first table whose write has
not committed.
"""

from __future__ import annotations

import os
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from timecost.plans import timetracking as tt
from timecost.plans.stores import TimeTracking
from timecost.session import new_run_dir, stage
from timecost.sources.feeds import Tables
from timecost.sources.json_responses import JsonTables
from timecost.sources.storage import committed, path_exists
from timecost.sources.tables import materialize

SYNC_TABLES = ["workspace", "employee_user", "payroll_rates", "client", "project", "time_off_policies",
               "timesheet", "entry", "expense", "expense_category", "time_off_requests", "time_off_accrual"]


class TableStore:
    """Append-only managed tables in one state folder."""

    def __init__(self, spark: SparkSession, state_dir: str, run: int):
        self.spark = spark
        self.state_dir = state_dir
        self.run = run
        self.written: dict[str, int] = {}  # rows of each folder that this store wrote

    def _write(self, rows: DataFrame, path: str) -> None:
        """Write a folder and count its rows on the way, so that no report has to read it back."""
        seen = Observation()
        rows.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("overwrite").parquet(path)
        self.written[path] = seen.get["rows"]

    def _rows(self, path: str) -> int:
        """Rows of a run's folder; one that an earlier, stopped run committed is read for it."""
        if path not in self.written:
            self.written[path] = self.spark.read.parquet(path).count() if path_exists(self.spark, path) else 0
        return self.written[path]

    def _run_path(self, name: str, quarantine: bool = False) -> str:
        base = os.path.join(self.state_dir, "quarantine", name) if quarantine else os.path.join(self.state_dir, name)
        return os.path.join(base, f"run={self.run}")

    def stored(self, name: str, schema) -> DataFrame | None:
        path = os.path.join(self.state_dir, name)
        if not path_exists(self.spark, path):
            return None
        return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())

    def insert(self, name: str, candidates: DataFrame, keys: list[str], rejects: DataFrame | None) -> DataFrame:
        """Write this run's new rows and rejects (unless already committed); return the whole table."""
        target = self._run_path(name)
        if not committed(self.spark, target):
            prior = self._prior(name, candidates.schema)
            self._write(tt.insert_if_absent(prior, candidates, keys), target)
        qpath = self._run_path(name, quarantine=True)
        if rejects is not None and not committed(self.spark, qpath):
            self._write(rejects, qpath)
        return self.stored(name, candidates.schema)

    def _prior(self, name: str, schema) -> DataFrame | None:
        """Rows stored by earlier runs (never this run's own partial output)."""
        path = os.path.join(self.state_dir, name)
        if not path_exists(self.spark, path):
            return None
        # A write that was stopped can leave a folder without any table file, so the schema is declared.
        df = self.spark.read.schema(StructType([*schema.fields, StructField("run", IntegerType())])).parquet(path)
        return df.filter(F.col("run") < F.lit(self.run)).select(*schema.fieldNames())

    def counts(self, names: list[str]) -> DataFrame:
        """Rows that this run inserted and rejected, per table."""
        rows = [(name, self._rows(self._run_path(name)), self._rows(self._run_path(name, quarantine=True))) for name in names]
        return self.spark.createDataFrame(rows, "table_name string, inserted bigint, rejected bigint")


class EarliestRows:
    """The earliest landed row per key of a table, stored once.

    They depend on the feeds alone, not on stored tables, so syncs of the same feeds can share them.
    """

    def __init__(self):
        self.stored: dict[str, DataFrame] = {}

    def keep(self, table: str, first: DataFrame) -> DataFrame:
        if table not in self.stored:
            self.stored[table] = stage(first)
        return self.stored[table]


def sync_all(spark: SparkSession, feeds_dir: str, state_dir: str, run: int = 1, feeds: Tables | JsonTables | None = None,
             earliest: EarliestRows | None = None) -> DataFrame:
    """Load every feed in dependency order; return rows inserted and rejected per table.

    ``earliest`` carries what one sync has found in the feeds to the next sync of the same feeds.
    """
    feeds = feeds or Tables(spark, feeds_dir)
    earliest = earliest or EarliestRows()
    store = TableStore(spark, state_dir, run)

    ws = tt.load_workspaces(feeds.workspace_feed)
    store.insert("workspace", ws.rows, ["id"], ws.rejects)

    users = tt.load_users_and_rates(feeds.user_feed)
    employee = store.insert("employee_user", users.users, ["id"], users.rejects)
    store.insert("payroll_rates", users.rates, ["id"], users.rejects)

    clients = tt.load_clients(feeds.client_feed)
    client = store.insert("client", clients.rows, ["id"], clients.rejects)

    projects = tt.load_projects(feeds.project_feed, client)
    project = store.insert("project", projects.rows, ["id"], projects.rejects)

    policies = tt.load_policies(feeds.policy_feed)
    policy = store.insert("time_off_policies", policies.rows, ["id"], policies.rejects)

    # The earliest candidates are stored once, so stored rows and rejects come from one pick.
    first_sheets = earliest.keep("timesheet", tt.earliest_timesheets(tt.timesheet_occurrences(feeds.approval_feed)))
    sheets = tt.validate_timesheets(first_sheets, employee)
    timesheet = store.insert("timesheet", sheets.rows, ["id"], sheets.rejects)

    first_entries = earliest.keep("entry", tt.earliest_entries(tt.entry_occurrences(feeds.approval_feed)))
    entries = tt.validate_entries(first_entries, timesheet, project)
    store.insert("entry", entries.rows, ["id"], entries.rejects)

    expenses = tt.load_expenses(feeds.approval_feed, timesheet, project, stage_first=partial(earliest.keep, "expense"))
    store.insert("expense_category", expenses.categories, ["id"], None)
    store.insert("expense", expenses.expenses, ["id"], expenses.rejects)

    first_requests = earliest.keep("time_off_requests", tt.earliest_requests(tt.approved_time_off(feeds.time_off_feed)))
    time_off = tt.validate_requests(first_requests, employee, policy)
    store.insert("time_off_requests", time_off.rows, ["id"], time_off.rejects)
    store.insert("time_off_accrual", tt.time_off_balances(feeds.time_off_feed, employee), ["id"], None)

    return store.counts(SYNC_TABLES)


class WorkspaceTables(Tables):
    """The feeds of one workspace; the workspace feed itself stays whole, as names are looked up there."""

    def __init__(self, spark: SparkSession, tables_dir: str, workspace_id: str | None):
        super().__init__(spark, tables_dir)
        self.workspace_id = workspace_id

    def __getattr__(self, name: str) -> DataFrame:
        feed = super().__getattr__(name)
        if name == "workspace_feed":
            return feed
        return feed.where(F.lit(False) if self.workspace_id is None else F.col("workspace_id") == self.workspace_id)


def sync_workspace(spark: SparkSession, feeds_dir: str, state_dir: str, name: str, run: int = 1) -> DataFrame:
    """Sync the workspace with exactly this name into its own tables; an unknown name leaves them empty.

    Each workspace keeps its tables in a folder of its own, so a sync reads and writes nothing of the others.
    """
    found = tt.lookup_workspace(tt.load_workspaces(Tables(spark, feeds_dir).workspace_feed).rows, name).first()
    workspace_id = found.id if found else None
    own_dir = os.path.join(state_dir, f"workspace={workspace_id}" if found else "no_workspace")
    return sync_all(spark, feeds_dir, own_dir, run, WorkspaceTables(spark, feeds_dir, workspace_id))


#: The feed that each table loads from.
SOURCE_FEED = {
    "workspace": "workspace_feed", "employee_user": "user_feed", "payroll_rates": "user_feed", "client": "client_feed", "project": "project_feed",
    "time_off_policies": "policy_feed", "timesheet": "approval_feed", "entry": "approval_feed", "expense": "approval_feed",
    "expense_category": "approval_feed", "time_off_requests": "time_off_feed", "time_off_accrual": "time_off_feed"}


def sync_json_responses(spark: SparkSession, landed: dict[str, DataFrame], state_dir: str, run: int = 1) -> DataFrame:
    """Sync from JSON texts by feed; damaged ones are quarantined as landed and counted for each table of their feed."""
    feeds = JsonTables(landed)
    damaged = {feed: load.rejects for feed, load in feeds.loads.items()}
    stored = {feed: materialize(rows, os.path.join(state_dir, "quarantine", "responses", feed, f"run={run}"), "ignore") for feed, rows in damaged.items()}
    of_table = spark.createDataFrame(list(SOURCE_FEED.items()), "table_name string, feed string")
    counts = reduce(DataFrame.unionByName, [rows.agg(F.count(F.lit(1)).alias("damaged")).withColumn("feed", F.lit(feed)) for feed, rows in stored.items()])
    report = sync_all(spark, "", state_dir, run, feeds)
    return report.join(of_table, "table_name").join(counts, "feed").select("table_name", "inserted", "rejected", "damaged")


def stored_tables(spark: SparkSession, state_dir: str) -> dict[str, DataFrame]:
    """Every table of a sync's state folder."""
    return {name: spark.read.parquet(os.path.join(state_dir, name)).drop("run") for name in SYNC_TABLES}


def stored_row_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    out = None
    for name in SYNC_TABLES:
        part = spark.read.parquet(os.path.join(state_dir, name)).agg(F.count(F.lit(1)).alias("rows")) \
            .select(F.lit(name).alias("table_name"), "rows")
        out = part if out is None else out.unionByName(part)
    return out


# --- jobs --------------------------------------------------------------------

def run_sync_all_workspaces(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    state_dir = state_dir or new_run_dir(spark, "sync")
    return sync_all(spark, tables_dir, state_dir, run=1)


def run_sync_workspace(spark: SparkSession, tables_dir: str, state_dir: str | None = None, name: str = "Harrow Ridge Shop",
                       run: int = 1) -> DataFrame:
    return sync_workspace(spark, tables_dir, state_dir or new_run_dir(spark, "sync_workspace"), name, run)


def run_resync_after_stop(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Sync, then sync again over the same feeds on the stored tables; report the second run."""
    state_dir = state_dir or new_run_dir(spark, "resync")
    earliest = EarliestRows()
    sync_all(spark, tables_dir, state_dir, run=1, earliest=earliest)
    second = sync_all(spark, tables_dir, state_dir, run=2, earliest=earliest)
    return second.join(stored_row_counts(spark, state_dir), "table_name").select(
        "table_name", "inserted", F.col("rows").cast("bigint").alias("rows"))


def _write_load(spark, job: str, out_dir: str | None, tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    out_dir = out_dir or new_run_dir(spark, job)
    written = {}
    for name, df in tables.items():
        path = os.path.join(out_dir, name)
        df.write.parquet(path)
        written[name] = spark.read.schema(df.schema).parquet(path)
    return written


def run_load_workspaces(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).workspace_load
    return _write_load(spark, "load_workspaces", out_dir,
                       {"workspace": load.rows, "quarantine_workspace": load.rejects})["workspace"]


def run_lookup_workspace(spark, tables_dir, name: str = "Harrow Ridge Field Ops"):
    return tt.lookup_workspace(TimeTracking(spark, tables_dir).workspace_load.rows, name)


def run_load_users_and_rates(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).user_load
    users = load.users.join(load.rates, "id")
    w = _write_load(spark, "load_users_and_rates", out_dir,
                    {"employee_user": load.users, "payroll_rates": load.rates, "quarantine_users": load.rejects})
    return w["employee_user"].join(w["payroll_rates"], "id").select(*users.columns)


def run_load_clients(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).client_load
    return _write_load(spark, "load_clients", out_dir,
                       {"client": load.rows, "quarantine_client": load.rejects})["client"]


def run_load_projects(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).project_load
    return _write_load(spark, "load_projects", out_dir,
                       {"project": load.rows, "quarantine_project": load.rejects})["project"]


def run_load_policies(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).policy_load
    return _write_load(spark, "load_policies", out_dir,
                       {"time_off_policies": load.rows, "quarantine_policies": load.rejects})["time_off_policies"]


def run_load_timesheets(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).timesheet_load
    return _write_load(spark, "load_timesheets", out_dir,
                       {"timesheet": load.rows, "quarantine_timesheet": load.rejects})["timesheet"]


def run_load_entries(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).entry_load
    return _write_load(spark, "load_entries", out_dir,
                       {"entry": load.rows, "quarantine_entry": load.rejects})["entry"]


def run_load_expenses(spark, tables_dir, out_dir=None):
    load = TimeTracking(spark, tables_dir).expense_load
    return _write_load(spark, "load_expenses", out_dir,
                       {"expense": load.expenses, "expense_category": load.categories,
                        "quarantine_expense": load.rejects})["expense"]


def run_load_time_off(spark, tables_dir, out_dir=None):
    t = TimeTracking(spark, tables_dir)
    load = t.time_off_load
    return _write_load(spark, "load_time_off", out_dir,
                       {"time_off_requests": load.rows, "time_off_accrual": t.balances,
                        "quarantine_time_off": load.rejects})["time_off_requests"]


def run_time_off_balances(spark, tables_dir, out_dir=None):
    t = TimeTracking(spark, tables_dir)
    return _write_load(spark, "time_off_balances", out_dir, {"time_off_accrual": t.balances})["time_off_accrual"]
