"""Loads of the time-tracking tables from landed service responses.

Each loader takes whole landed feeds and returns the candidate rows of one
table plus the rejected rows with a reason.  First write wins: per key the
row from the earliest fetch is the candidate, and rows already stored are
never changed (``insert_if_absent``).  References are checked against the
parent tables, so loading a parent feed in full replaces the per-row
"load the missing parent and retry" loop.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from timecost.functions.parsing import elapsed_days, iso_duration_hours, service_date, service_time, utc_wall_clock
from timecost.functions.text import split_title_code, split_title_name
from timecost.operators.constraints import Checked, check_lengths, reject_when
from timecost.operators.dedupe import pick_per_key

LOOK_BACK_DAYS = 14
APPROVED = "APPROVED"
# Pay fields in a user's custom-field list, matched exactly.
UNIT_TYPE_FIELD = "Unit Type"
UNIT_COST_FIELD = "Unit Cost"
HOURLY_VALUE = "HOURLY"
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?\z"


def _null_string() -> Column:
    return F.lit(None).cast("string")


@dataclass
class UserLoad:
    users: DataFrame
    rates: DataFrame
    rejects: DataFrame


@dataclass
class ExpenseLoad:
    expenses: DataFrame
    categories: DataFrame
    rejects: DataFrame


def _member(df: DataFrame, col: str, keys: DataFrame, key: str, flag: str) -> DataFrame:
    """Left-join a flag telling whether ``df[col]`` is among ``keys[key]``.

    ``keys`` is a loaded table, unique in ``key`` by construction, so no
    de-duplication pass is needed before the join.
    """
    ks = keys.select(F.col(key).alias(flag + "_key")).withColumn(flag, F.lit(True))
    out = df.join(ks, df[col] == ks[flag + "_key"], "left").drop(flag + "_key")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def insert_if_absent(stored: DataFrame | None, candidates: DataFrame, keys: list[str]) -> DataFrame:
    """Candidates whose key is not stored yet (stored rows never change)."""
    if stored is None:
        return candidates
    return candidates.join(stored.select(*keys), keys, "left_anti")


# --- workspaces -------------------------------------------------------------

def load_workspaces(feed: DataFrame) -> Checked:
    """Per response, a repeated name keeps its last entry; then first write wins per id."""
    per_response = pick_per_key(feed, ["fetched_at", "name"], ["position", "id"], latest=True,
                                values=["position", "id"])
    first = pick_per_key(per_response, ["id"], ["fetched_at", "position", "name"], values=["name"])
    return reject_when(first.select("id", "name"), check_lengths({"name": 50}))


def lookup_workspace(workspaces: DataFrame, name: str) -> DataFrame:
    """The smallest stored id with exactly this name: one row, or none."""
    hit = workspaces.filter(F.col("name") == F.lit(name)).agg(F.min("id").alias("id"))
    return hit.filter(F.col("id").isNotNull())


# --- users and payroll rates ------------------------------------------------

def _last_field(fields: Column, name: str) -> Column:
    return F.try_element_at(F.filter(fields, lambda f: f["custom_field_name"] == F.lit(name)), F.lit(-1))


def pay_fields(df: DataFrame) -> DataFrame:
    """Add ``hourly`` and ``rate_cost`` from the last matching custom fields."""
    unit_type = _last_field(F.col("custom_fields"), UNIT_TYPE_FIELD)["value"]
    unit_cost = _last_field(F.col("custom_fields"), UNIT_COST_FIELD)["value"]
    # The cast rounds the whole text once, half up.
    cost = F.when(unit_cost.rlike(PLAIN_DECIMAL), unit_cost.try_cast("decimal(10,2)"))
    return df.withColumns({
        "hourly": F.coalesce(unit_type == F.lit(HOURLY_VALUE), F.lit(False)),
        "rate_cost": cost,
    })


def load_users_and_rates(feed: DataFrame) -> UserLoad:
    first = pick_per_key(feed, ["id"], ["fetched_at", "email", "name"],
                         values=["email", "name", "custom_fields", "fetched_at"])
    checked = reject_when(pay_fields(first), check_lengths({"email": 255}))
    users = checked.rows.select("id", "email", "name")
    rates = checked.rows.select("id", "hourly", "rate_cost")
    rejects = checked.rejects.select("id", "email", "name", "reason")
    return UserLoad(users, rates, rejects)


# --- clients, projects, policies --------------------------------------------

def load_clients(feed: DataFrame) -> Checked:
    first = pick_per_key(feed, ["id"], ["fetched_at", "email", "address", "name"],
                         values=["email", "address", "name"])
    return reject_when(first.select("id", "email", "address", "name"),
                       check_lengths({"email": 50, "address": 100, "name": 255}))


def project_fields(landed: DataFrame, *more: str) -> DataFrame:
    """Landed projects as stored: the title split in code and name. ``more`` names further columns to keep."""
    return landed.select("id", split_title_code("name").alias("code"), split_title_name("name").alias("name"), "client_id", *more)


def load_projects(feed: DataFrame, clients: DataFrame) -> Checked:
    first = pick_per_key(feed, ["id"], ["fetched_at", "name", "client_id"], values=["name", "client_id"])
    flagged = _member(project_fields(first), "client_id", clients, "id", "_client_known")
    rules = [("unknown client", F.col("client_id").isNotNull() & ~F.col("_client_known")),
             *check_lengths({"name": 100, "code": 50})]
    checked = reject_when(flagged, rules)
    return Checked(checked.rows.drop("_client_known"), checked.rejects.drop("_client_known"))


def policy_fields(landed: DataFrame, *more: str) -> DataFrame:
    """Landed time-off policies as stored, with their accrual in columns. ``more`` names further columns to keep."""
    acc = F.col("automatic_accrual")
    return landed.select(
        "id", F.col("name").alias("policy_name"),
        acc["amount"].try_cast("int").alias("accrual_amount"),
        acc["period"].alias("accrual_period"), acc["time_unit"].alias("time_unit"),
        F.col("workspace_id").alias("w_id"), *more)


def load_policies(feed: DataFrame) -> Checked:
    first = pick_per_key(feed, ["id"], ["fetched_at", "name", "workspace_id"],
                         values=["name", "automatic_accrual", "workspace_id"])
    return reject_when(policy_fields(first), check_lengths({"policy_name": 50, "accrual_period": 15, "time_unit": 14}))


# --- approvals: timesheets, entries, expenses -------------------------------

def passing_approvals(feed: DataFrame) -> DataFrame:
    """Landed approvals that are APPROVED and start within the fetch's look-back."""
    ar = F.col("approval_request")
    fetched = utc_wall_clock("fetched_at")
    start = service_time(ar["date_range"]["start"])
    out = feed.withColumns({"_start": start, "_fetched": fetched})
    keep = (ar["status"] == F.lit(APPROVED)) & (
        F.col("_start") >= F.timestamp_add("DAY", F.lit(-LOOK_BACK_DAYS), F.col("_fetched")))
    return out.filter(keep)


TIMESHEET_VALUES = ["emp_id", "start_time", "end_time", "approved_time", "billable_time", "billable_amount",
                    "cost_amount", "expense_total", "workspace_id"]


def timesheet_occurrences(feed: DataFrame) -> DataFrame:
    """Passing landed approvals as timesheet rows, with their ``fetched_at``."""
    ar = F.col("approval_request")
    return passing_approvals(feed).select(
        ar["id"].alias("id"),
        ar["creator"]["user_id"].alias("emp_id"),
        F.col("_start").alias("start_time"),
        service_time(ar["date_range"]["end"]).alias("end_time"),
        iso_duration_hours("approved_time").alias("approved_time"),
        iso_duration_hours("billable_time").alias("billable_time"),
        "billable_amount", "cost_amount", "expense_total",
        _null_string().alias("workspace_id"),
        "fetched_at")


def earliest_timesheets(occurrences: DataFrame) -> DataFrame:
    """Per approval id the occurrence from the earliest fetch (associative: batches merge)."""
    return pick_per_key(occurrences, ["id"], ["fetched_at", *TIMESHEET_VALUES],
                        values=[*TIMESHEET_VALUES, "fetched_at"])


def validate_timesheets(first: DataFrame, users: DataFrame) -> Checked:
    flagged = _member(first.drop("fetched_at"), "emp_id", users, "id", "_user_known")
    rules = [("missing id", F.col("id").isNull()),
             ("unknown employee", F.col("emp_id").isNotNull() & ~F.col("_user_known"))]
    checked = reject_when(flagged, rules)
    return Checked(checked.rows.drop("_user_known"), checked.rejects.drop("_user_known"))


def load_timesheets(feed: DataFrame, users: DataFrame) -> Checked:
    return validate_timesheets(earliest_timesheets(timesheet_occurrences(feed)), users)


ENTRY_COLUMNS = ["id", "time_sheet_id", "duration", "description", "billable", "project_id",
                 "task_id", "type", "rate", "start_time", "end_time"]


def landed_entries(passing: DataFrame) -> DataFrame:
    """Entry occurrences of passing approvals, one row each, in table columns."""
    e = F.col("e")
    hr = e["hourly_rate"]
    return passing.select("fetched_at", F.col("approval_request")["id"].alias("_parent"),
                          F.posexplode("entries").alias("_pos", "e")).select(
        e["id"].alias("id"),
        e["approval_request_id"].alias("time_sheet_id"),
        iso_duration_hours(e["time_interval"]["duration"]).alias("duration"),
        e["description"].alias("description"),
        e["billable"].alias("billable"),
        e["project"]["id"].alias("project_id"),
        _null_string().alias("task_id"),
        e["type"].alias("type"),
        F.when(hr.isNull(), F.lit(0)).otherwise(hr["amount"]).cast("decimal(10,2)").alias("rate"),
        service_time(e["time_interval"]["start"]).alias("start_time"),
        service_time(e["time_interval"]["end"]).alias("end_time"),
        "fetched_at", "_parent", "_pos")


ENTRY_ORDER = ["fetched_at", "_parent", "_pos"]
# What billing needs of an entry, and what its checks read.  Descriptions, of up to several KB, aren't among it.
BILLED_COLUMNS = ["id", "time_sheet_id", "project_id", "duration", "type"]


def entry_occurrences(feed: DataFrame) -> DataFrame:
    return landed_entries(passing_approvals(feed))


def earliest_entries(occurrences: DataFrame, columns: list[str] = ENTRY_COLUMNS) -> DataFrame:
    """Per entry id the occurrence from the earliest fetch (associative: batches merge).

    Billed columns break ties first, so a pick without the others takes the same occurrence.
    """
    return pick_per_key(occurrences, ["id"], [*ENTRY_ORDER, *BILLED_COLUMNS[1:]], values=[*columns[1:], *ENTRY_ORDER])


def validate_entries(first: DataFrame, timesheets: DataFrame, projects: DataFrame, columns: list[str] = ENTRY_COLUMNS) -> Checked:
    first = first.select(*columns)
    flagged = _member(_member(first, "time_sheet_id", timesheets, "id", "_ts_known"),
                      "project_id", projects, "id", "_project_known")
    rules = [("missing id", F.col("id").isNull()),
             *check_lengths({"type": 20}),
             ("unknown timesheet", F.col("time_sheet_id").isNotNull() & ~F.col("_ts_known")),
             ("unknown project", F.col("project_id").isNotNull() & ~F.col("_project_known"))]
    checked = reject_when(flagged, rules)
    drop = ["_ts_known", "_project_known"]
    return Checked(checked.rows.drop(*drop), checked.rejects.drop(*drop))


def load_entries(feed: DataFrame, timesheets: DataFrame, projects: DataFrame, columns: list[str] = ENTRY_COLUMNS) -> Checked:
    return validate_entries(earliest_entries(entry_occurrences(feed), columns), timesheets, projects, columns)


EXPENSE_COLUMNS = ["id", "billable", "timesheet_id", "category_id", "date", "notes", "project_id",
                   "quantity", "total"]


def load_expenses(feed: DataFrame, timesheets: DataFrame, projects: DataFrame, stage_first=None) -> ExpenseLoad:
    """Expenses, their categories and rejects; ``stage_first`` may materialize the earliest expenses that all three read."""
    x = F.col("x")
    occurrences = passing_approvals(feed).select(
        "fetched_at", F.col("approval_request")["id"].alias("_parent"),
        F.posexplode("expenses").alias("_pos", "x")).select(
        x["id"].alias("id"), x["billable"].alias("billable"),
        F.col("_parent").alias("timesheet_id"),
        x["category"]["id"].alias("category_id"),
        service_date(x["date"]).alias("date"),
        x["notes"].alias("notes"),
        x["project"]["id"].alias("project_id"),
        x["quantity"].try_cast("int").alias("quantity"),
        x["total"].alias("total"),
        "fetched_at", "_parent", "_pos")
    first = pick_per_key(occurrences, ["id"], ["fetched_at", "_parent", "_pos"], values=EXPENSE_COLUMNS[1:])
    if stage_first is not None:
        first = stage_first(first)
    categories = (first.select(F.col("category_id").alias("id")).filter(F.col("id").isNotNull()).distinct()
                  .select("id", _null_string().alias("name"), _null_string().alias("unit"),
                          F.lit(None).cast("decimal(10,2)").alias("price_in_cents"),
                          F.lit(None).cast("boolean").alias("billable"), _null_string().alias("workspace_id")))
    flagged = _member(_member(first, "timesheet_id", timesheets, "id", "_ts_known"),
                      "project_id", projects, "id", "_project_known")
    rules = [("missing id", F.col("id").isNull()),
             ("unknown timesheet", ~F.col("_ts_known")),
             ("unknown project", F.col("project_id").isNotNull() & ~F.col("_project_known"))]
    checked = reject_when(flagged, rules)
    drop = ["_ts_known", "_project_known"]
    return ExpenseLoad(checked.rows.drop(*drop), categories, checked.rejects.drop(*drop))


# --- time off ---------------------------------------------------------------

def approved_time_off(feed: DataFrame) -> DataFrame:
    """Approved request occurrences with their fetch order (fetched_at, position)."""
    r = F.col("r")
    period = r["time_off_period"]["period"]
    flat = feed.select("fetched_at", "workspace_id", F.posexplode("requests").alias("_pos", "r"))
    return flat.filter(r["status"] == F.lit(APPROVED)).select(
        r["id"].alias("id"), r["user_id"].alias("e_id"), r["policy_id"].alias("p_id"),
        r["balance"].alias("balance"),
        service_time(period["start"]).alias("start_date"),
        service_time(period["end"]).alias("end_date"),
        "fetched_at", "workspace_id", "_pos")


REQUEST_ORDER = ["fetched_at", "_pos", "workspace_id", "e_id", "p_id", "balance", "start_date", "end_date"]


def earliest_requests(occurrences: DataFrame) -> DataFrame:
    """Per request id its first approved occurrence (associative: batches merge)."""
    return pick_per_key(occurrences, ["id"], REQUEST_ORDER, values=REQUEST_ORDER[1:] + ["fetched_at"])


def validate_requests(first: DataFrame, users: DataFrame, policies: DataFrame) -> Checked:
    rows = first.withColumn("duration", elapsed_days("start_date", "end_date"))
    flagged = _member(_member(rows, "e_id", users, "id", "_user_known"), "p_id", policies, "id", "_policy_known")
    rules = [("missing id", F.col("id").isNull()),
             ("unknown user", ~F.col("_user_known")),
             ("unknown policy", ~F.col("_policy_known"))]
    checked = reject_when(flagged, rules)
    cols = ["id", "e_id", "p_id", "start_date", "end_date", "duration"]
    return Checked(checked.rows.select(*cols), checked.rejects.select(*cols, "reason"))


def load_time_off(feed: DataFrame, users: DataFrame, policies: DataFrame) -> Checked:
    return validate_requests(earliest_requests(approved_time_off(feed)), users, policies)


BALANCE_ORDER = ["fetched_at", "_pos", "workspace_id", "id", "balance"]


def earliest_balances(occurrences: DataFrame) -> DataFrame:
    """Per user, known or not, its first approved occurrence (associative: batches merge)."""
    return pick_per_key(occurrences.filter(F.col("e_id").isNotNull()), ["e_id"], BALANCE_ORDER, values=BALANCE_ORDER)


def first_balances(occurrences: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user its first approved occurrence."""
    return earliest_balances(occurrences).join(users.select(F.col("id").alias("e_id")), "e_id", "left_semi")


def balance_rows(first: DataFrame) -> DataFrame:
    return first.select(F.col("e_id").alias("id"), F.col("balance").try_cast("int").alias("balance"))


def time_off_balances(feed: DataFrame, users: DataFrame) -> DataFrame:
    """Per known user, the balance of its first-seen approved request (truncated)."""
    return balance_rows(first_balances(approved_time_off(feed), users))
