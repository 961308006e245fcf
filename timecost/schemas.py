"""Declared schemas of the landed feeds and daily-sheet logs.

Feeds are read with these schemas rather than inferred, so a malformed file
fails loudly and the nested structure is fixed at the edge.
"""

from pyspark.sql.types import (
    ArrayType, BooleanType, DateType, DecimalType, DoubleType, IntegerType, LongType,
    StringType, StructField, StructType, TimestampType,
)

S = StringType()
TS = TimestampType()
MONEY = DecimalType(10, 2)
QTY = DecimalType(12, 6)
PRICE = DecimalType(12, 4)


def _struct(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


WORKSPACE_FEED = _struct(("id", S), ("name", S), ("position", IntegerType()), ("fetched_at", TS))

USER_FEED = _struct(
    ("id", S), ("name", S), ("email", S),
    ("custom_fields", ArrayType(_struct(("custom_field_name", S), ("value", S)))),
    ("workspace_id", S), ("fetched_at", TS),
)

CLIENT_FEED = _struct(("id", S), ("name", S), ("email", S), ("address", S),
                      ("workspace_id", S), ("fetched_at", TS))

PROJECT_FEED = _struct(("id", S), ("name", S), ("client_id", S), ("workspace_id", S), ("fetched_at", TS))

POLICY_FEED = _struct(
    ("id", S), ("name", S),
    ("automatic_accrual", _struct(("amount", DoubleType()), ("period", S), ("time_unit", S))),
    ("workspace_id", S), ("fetched_at", TS),
)

ENTRY = _struct(
    ("id", S), ("approval_request_id", S), ("description", S), ("billable", BooleanType()), ("type", S),
    ("project", _struct(("id", S))),
    ("time_interval", _struct(("start", S), ("end", S), ("duration", S))),
    ("hourly_rate", _struct(("amount", MONEY))),
    ("task_id", S),
)

EXPENSE = _struct(
    ("id", S), ("billable", BooleanType()), ("date", S), ("notes", S),
    ("project", _struct(("id", S))), ("quantity", DoubleType()), ("total", MONEY),
    ("category", _struct(("id", S))),
)

APPROVAL_FEED = _struct(
    ("approval_request", _struct(
        ("id", S), ("creator", _struct(("user_id", S))),
        ("date_range", _struct(("start", S), ("end", S))), ("status", S))),
    ("approved_time", S), ("billable_time", S),
    ("billable_amount", MONEY), ("cost_amount", MONEY), ("expense_total", MONEY),
    ("entries", ArrayType(ENTRY)), ("expenses", ArrayType(EXPENSE)),
    ("workspace_id", S), ("fetched_at", TS),
)

TIME_OFF_FEED = _struct(
    ("fetched_at", TS), ("workspace_id", S),
    ("requests", ArrayType(_struct(
        ("id", S), ("user_id", S), ("policy_id", S), ("balance", DoubleType()), ("status", S),
        ("time_off_period", _struct(("period", _struct(("start", S), ("end", S)))))))),
)

WORK_UNITS = _struct(
    ("wid", S), ("name", S), ("category", S), ("role", S), ("description", S), ("vendor", S),
    ("unit_class", S), ("ticket", S), ("shift", S), ("hourly", S), ("registered_at", TS),
)

DAY_SHEETS = _struct(("lid", LongType()), ("proj_num", S), ("lem_number", IntegerType()),
                     ("description", S), ("calendar_day", DateType()), ("entered_at", TS))

SHEET_LINES = _struct(
    ("kind", S), ("wid", S), ("proj_num", S), ("lem_number", IntegerType()),
    ("reg_hrs", QTY), ("ot_hrs", QTY), ("hrs", QTY), ("qty", QTY),
    ("ref_num", S), ("description", S), ("unit_price", PRICE), ("entered_at", TS),
)

UNIT_RATES = _struct(
    ("wid", S), ("calendar_day_start", DateType()), ("calendar_day_end", DateType()),
    ("reg_rate", PRICE), ("ot_rate", PRICE), ("rate_cost", PRICE),
    ("fuel_burn", QTY), ("eqp_time", QTY), ("book", S), ("recorded_at", TS),
)

RATE_CHANGES = _struct(("wid", S), ("old_start", DateType()), ("new_start", DateType()),
                       ("new_end", DateType()), ("new_rate", PRICE), ("requested_at", TS))

REPRESENTATIVES = _struct(("email", S), ("rep_name", S), ("phone_num", S), ("client_name", S), ("entered_at", TS))

JOB_CODES = _struct(("proj_num", S), ("proj_name", S), ("email", S), ("entered_at", TS))

SHEET_KEY_REQUESTS = _struct(("proj_num", S), ("lem_number", IntegerType()), ("new_proj_num", S),
                             ("new_lem_number", IntegerType()), ("requested_at", TS))

RECORD_REQUESTS = _struct(("table_name", S), ("id", S), ("new_id", S), ("requested_at", TS))

FEEDS = {
    "workspace_feed": WORKSPACE_FEED,
    "user_feed": USER_FEED,
    "client_feed": CLIENT_FEED,
    "project_feed": PROJECT_FEED,
    "policy_feed": POLICY_FEED,
    "approval_feed": APPROVAL_FEED,
    "time_off_feed": TIME_OFF_FEED,
    "work_units": WORK_UNITS,
    "day_sheets": DAY_SHEETS,
    "sheet_lines": SHEET_LINES,
    "unit_rates": UNIT_RATES,
    "rate_changes": RATE_CHANGES,
    "representatives": REPRESENTATIVES,
    "job_codes": JOB_CODES,
    "sheet_key_requests": SHEET_KEY_REQUESTS,
    "record_requests": RECORD_REQUESTS,
}
