"""Reference SQL (DuckDB dialect) for jobs whose result SQL can state exactly.

Each statement reads the landed tables registered as views under their own
names.  The shared time-tracking loads are common table expressions kept in
``time_tracking_reference.sql`` beside this module.
"""

from __future__ import annotations

import os

_HERE = os.path.dirname(os.path.abspath(__file__))

with open(os.path.join(_HERE, "time_tracking_reference.sql"), encoding="utf-8") as _f:
    LOADED_TIME_TRACKING = "\n".join(l for l in _f.read().splitlines() if not l.startswith("--"))


with open(os.path.join(_HERE, "daily_sheets_reference.sql"), encoding="utf-8") as _f:
    RESOLVED_DAILY_SHEETS = "\n".join(l for l in _f.read().splitlines() if not l.startswith("--"))


def _over_loads(select: str) -> str:
    return LOADED_TIME_TRACKING + "\n" + select


def _over_sheets(select: str) -> str:
    return RESOLVED_DAILY_SHEETS + "\n" + select


LOAD_USERS_AND_RATES = _over_loads("SELECT id, email, name, hourly, rate_cost FROM users")
LOAD_CLIENTS = _over_loads("SELECT * FROM clients")
LOAD_PROJECTS = _over_loads("SELECT id, code, name, client_id FROM projects")
LOAD_TIMESHEETS = _over_loads("SELECT * FROM timesheets")
LOAD_ENTRIES = _over_loads("SELECT * FROM entries")

_BILLABLE_CTES = """
, j AS (
  SELECT t.start_time, t.end_time, u.name AS emp_name, e.duration, e.project_id, p.code, p.name AS project_name,
         c.name AS client_name
  FROM timesheets t JOIN users u ON t.emp_id = u.id JOIN entries e ON e.time_sheet_id = t.id
  LEFT JOIN projects p ON e.project_id = p.id LEFT JOIN clients c ON p.client_id = c.id),
d AS (
  SELECT code, emp_name, start_time, end_time, project_id, sum(duration) AS hours FROM j
  GROUP BY code, emp_name, start_time, end_time, project_id),
h AS (
  SELECT code, project_name, emp_name, client_name, start_time, end_time, project_id, sum(duration * 10.10) AS amt
  FROM j GROUP BY code, project_name, emp_name, client_name, start_time, end_time, project_id),
bl AS (
  SELECT NULL::VARCHAR AS number,
         printf('%03d', row_number() OVER (PARTITION BY code ORDER BY start_time NULLS FIRST, end_time NULLS FIRST,
                                            emp_name NULLS FIRST, project_id NULLS FIRST) - 1) AS "row",
         emp_name AS name, NULL::VARCHAR AS supplier, round(hours, 2)::DECIMAL(10,2) AS qty, 'hr' AS unit,
         10.10::DECIMAL(10,2) AS unit_cost, round(hours * 10.10, 2)::DECIMAL(10,2) AS amount,
         start_time, end_time, project_id
  FROM d
  UNION ALL
  SELECT code, NULL, project_name, client_name, 1::DECIMAL(10,2), 'ls', round(amt, 2)::DECIMAL(10,2), NULL::DECIMAL(10,2),
         start_time, end_time, project_id
  FROM h)
"""

BILLABLE_LINES = _over_loads(_BILLABLE_CTES + "SELECT * FROM bl")

_INVOICE_CTES = _BILLABLE_CTES + """
, act AS (
  SELECT DISTINCT e.project_id FROM entries e JOIN timesheets t ON e.time_sheet_id = t.id
  WHERE t.start_time BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 10 DAY AND TIMESTAMP '2026-07-01 00:00:00'),
chosen AS (
  SELECT CASE WHEN number IS NOT NULL THEN 'INV-26-07-' || number END AS number, "row", name, supplier, qty, unit,
         unit_cost, amount, project_id, start_time, end_time
  FROM bl
  WHERE start_time BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 60 DAY AND TIMESTAMP '2026-07-01 00:00:00'
    AND project_id IN (SELECT project_id FROM act WHERE project_id IS NOT NULL)),
inv AS (
  SELECT number, "row", name, supplier, qty, unit, unit_cost, amount, project_id,
         row_number() OVER (ORDER BY project_id NULLS FIRST, number DESC NULLS LAST, start_time NULLS FIRST,
                            end_time NULLS FIRST, name NULLS FIRST, "row" NULLS FIRST, supplier NULLS FIRST,
                            unit_cost NULLS FIRST, qty NULLS FIRST, amount NULLS FIRST) AS position
  FROM chosen)
"""

INVOICE_LINES = _over_loads(_INVOICE_CTES + "SELECT * FROM inv")

EXPORT_INVOICES = _over_loads(_INVOICE_CTES + """
, body AS (
  SELECT 1 AS g, project_id, position AS pos,
         array_to_string(list_transform(
           [number, "row", name, supplier, CAST(qty AS VARCHAR), unit, CAST(unit_cost AS VARCHAR), CAST(amount AS VARCHAR)],
           lambda v: CASE WHEN v IS NULL THEN '' WHEN regexp_matches(v, '[,"\r\n]')
                          THEN '"' || replace(v, '"', '""') || '"' ELSE v END), ',') AS text
  FROM inv),
blank AS (SELECT DISTINCT 1 AS g, project_id, 9223372036854775807 AS pos, '' AS text FROM inv),
header AS (SELECT 0 AS g, NULL::VARCHAR AS project_id, 0 AS pos,
                  'Number,Number,Name,Supplier,Qty,Unit,Unit Cost,Amount' AS text),
all_lines AS (SELECT * FROM header UNION ALL SELECT * FROM body UNION ALL SELECT * FROM blank)
SELECT row_number() OVER (ORDER BY g, project_id NULLS FIRST, pos) AS line_no, text FROM all_lines
""")

LOAD_WORKSPACES = _over_loads("SELECT * FROM workspaces")
LOOKUP_WORKSPACE = _over_loads("""
SELECT min(id) AS id FROM workspaces WHERE name = 'Harrow Ridge Field Ops' HAVING min(id) IS NOT NULL
""")
LOAD_POLICIES = _over_loads("SELECT * FROM policies")
LOAD_EXPENSES = _over_loads("SELECT * FROM expenses")
LOAD_TIME_OFF = _over_loads("SELECT * FROM time_off")
TIME_OFF_BALANCES = _over_loads("SELECT * FROM balances")
TIME_OFF_IN_WINDOW = _over_loads("""
SELECT id, e_id, p_id, start_date, end_date FROM time_off
WHERE start_date <= TIMESTAMP '2026-07-01 00:00:00' AND end_date >= TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 14 DAY
""")
EXPENSE_TOTAL_CHECK = _over_loads("""
, s AS (SELECT timesheet_id AS id, sum(total) AS summed FROM expenses GROUP BY 1)
SELECT t.id, t.expense_total AS reported, coalesce(s.summed, 0)::DECIMAL(20,2) AS summed,
       (t.expense_total - coalesce(s.summed, 0))::DECIMAL(21,2) AS diff
FROM timesheets t LEFT JOIN s ON t.id = s.id
WHERE t.expense_total IS NULL OR t.expense_total - coalesce(s.summed, 0) <> 0
""")
LATE_APPROVALS = _over_loads("""
, ap AS (
  SELECT aid AS id, approval_request.creator.user_id AS emp_id, st AS start_time, fet AS first_fetched,
         row_number() OVER (PARTITION BY aid ORDER BY fet, approval_request.creator.user_id NULLS FIRST, st NULLS FIRST) AS rn,
         max(CASE WHEN st >= fet - INTERVAL 14 DAY THEN 1 ELSE 0 END) OVER (PARTITION BY aid) AS passes
  FROM appr WHERE approval_request.status = 'APPROVED' AND aid IS NOT NULL)
SELECT id, emp_id, start_time, first_fetched,
       CAST(floor((epoch_us(first_fetched) - epoch_us(start_time)) / 86400000000.0) AS INTEGER) AS days_late
FROM ap WHERE rn = 1 AND passes = 0
""")

ACTIVE_PROJECTS = _over_loads("""
SELECT DISTINCT e.project_id FROM entries e JOIN timesheets t ON e.time_sheet_id = t.id
WHERE t.start_time BETWEEN TIMESTAMP '2026-07-01 00:00:00' - INTERVAL 10 DAY AND TIMESTAMP '2026-07-01 00:00:00'
""")

BILLING_BY_CLIENT_MONTH = _over_loads("""
SELECT p.client_id, CAST(date_trunc('month', t.start_time) AS DATE) AS month,
       sum(e.duration)::DECIMAL(22,6) AS hours, round(sum(e.duration) * 10.10, 2)::DECIMAL(20,2) AS amount,
       count(*) AS entries
FROM entries e JOIN timesheets t ON e.time_sheet_id = t.id LEFT JOIN projects p ON e.project_id = p.id
GROUP BY ALL
""")

TIMESHEET_RECONCILIATION = _over_loads("""
, h AS (SELECT time_sheet_id AS id, sum(duration) AS s FROM entries GROUP BY 1)
SELECT t.id, t.approved_time AS reported, coalesce(h.s, 0)::DECIMAL(22,6) AS entry_hours,
       (t.approved_time - coalesce(h.s, 0))::DECIMAL(23,6) AS diff
FROM timesheets t LEFT JOIN h ON t.id = h.id
WHERE t.approved_time IS NULL OR t.approved_time - coalesce(h.s, 0) <> 0
""")

EMPLOYEE_TIMESHEETS = _over_loads("""
SELECT t.*, u.id AS user_id, u.email, u.name FROM timesheets t JOIN users u ON t.emp_id = u.id
WHERE u.name = 'Crew Timekeeper'
""")

SPLIT_PROJECT_TITLES = """
SELECT id, name AS title,
  CASE WHEN name IS NULL THEN NULL WHEN position(' - ' IN name) > 0 THEN substr(name, 1, position(' - ' IN name) - 1) ELSE name END AS code,
  CASE WHEN name IS NULL THEN NULL WHEN position(' - ' IN name) > 0 THEN substr(name, position(' - ' IN name) + 3) ELSE '' END AS name
FROM project_feed
"""

NORMALIZE_DURATIONS = """
SELECT e.id AS entry_id, e.time_interval.duration AS duration_text,
  CASE WHEN regexp_full_match(e.time_interval.duration, 'PT(\\d+H)?(\\d+M)?(\\d+S)?') AND e.time_interval.duration <> 'PT' THEN
    round(coalesce(TRY_CAST(nullif(regexp_extract(e.time_interval.duration, '(\\d+)H', 1), '') AS DECIMAL(20,0)), 0)
        + coalesce(TRY_CAST(nullif(regexp_extract(e.time_interval.duration, '(\\d+)M', 1), '') AS DECIMAL(20,0)), 0) / 60, 6)::DECIMAL(12,6) END AS hours
FROM (SELECT unnest(entries) AS e FROM approval_feed)
"""

# --- daily sheets -------------------------------------------------------------

CURRENT_SHEETS = """
SELECT proj_num, lem_number, lid, proj_num || '-' || printf('%03d', lem_number) AS lem_id, description, calendar_day
FROM (SELECT *, row_number() OVER (PARTITION BY proj_num, lem_number
                                   ORDER BY entered_at DESC, calendar_day DESC, description DESC NULLS LAST, lid DESC) AS rn
      FROM day_sheets WHERE lem_number IS NOT NULL)
WHERE rn = 1
"""

NEXT_SHEET_NUMBERS = """
SELECT proj_num, coalesce(max(lem_number) + 1, 0)::INTEGER AS next_number FROM day_sheets GROUP BY proj_num
"""

DUPLICATE_SHEET_KEYS = """
SELECT proj_num, lem_number, count(*) AS entries,
       count(DISTINCT struct_pack(l := lid, d := description, c := calendar_day)) AS versions
FROM day_sheets WHERE lem_number IS NOT NULL GROUP BY proj_num, lem_number HAVING count(*) > 1
"""

CALENDAR_DAYS = """
SELECT CAST(d AS DATE) AS calendar_day
FROM (SELECT min(calendar_day) AS lo, max(calendar_day) AS hi FROM day_sheets) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
WHERE s.lo IS NOT NULL
"""

RATE_HISTORY = """
SELECT wid, calendar_day_start, calendar_day_end, reg_rate
FROM (SELECT *, row_number() OVER (PARTITION BY wid, calendar_day_start
         ORDER BY CASE book WHEN 'live' THEN 2 WHEN 'equipment' THEN 1 ELSE 0 END DESC, recorded_at DESC,
                  reg_rate DESC, calendar_day_end DESC NULLS LAST) AS rn FROM unit_rates)
WHERE rn = 1
"""

CURRENT_RATES = f"""
SELECT wid, calendar_day_start AS start_date, calendar_day_end AS end_date, reg_rate,
       row_number() OVER (PARTITION BY wid ORDER BY calendar_day_start DESC)::INTEGER AS rownum
FROM ({RATE_HISTORY}) WHERE calendar_day_end IS NULL
"""

DUPLICATE_OPEN_RATES = f"""
SELECT wid, count(*) AS open_rows FROM ({RATE_HISTORY}) WHERE calendar_day_end IS NULL GROUP BY wid HAVING count(*) >= 2
"""

MERGED_RATE_BOOK = """
SELECT coalesce(l.wid, e.wid) AS wid, coalesce(l.calendar_day_start, e.calendar_day_start) AS calendar_day_start,
       coalesce(l.calendar_day_end, e.calendar_day_end) AS calendar_day_end, coalesce(l.reg_rate, e.reg_rate) AS reg_rate,
       coalesce(l.ot_rate, 0)::DECIMAL(12,4) AS ot_rate, coalesce(l.rate_cost, e.rate_cost) AS rate_cost,
       e.fuel_burn, e.eqp_time
FROM (SELECT * FROM unit_rates WHERE book = 'live') l
FULL OUTER JOIN (SELECT * FROM unit_rates WHERE book = 'equipment') e ON l.wid = e.wid
"""

UNIT_DOMAIN_VIOLATIONS = """
SELECT wid, registered_at, rule FROM (
  SELECT wid, registered_at, 'category' AS rule FROM work_units
    WHERE category IS NULL OR category NOT IN ('Employee', 'Equipment', 'Materials', 'SubContractor')
  UNION ALL SELECT wid, registered_at, 'name null' FROM work_units WHERE name IS NULL
  UNION ALL SELECT wid, registered_at, 'name length' FROM work_units WHERE length(name) > 50
  UNION ALL SELECT wid, registered_at, 'wid length' FROM work_units WHERE length(wid) > 50)
"""

REGISTER_UNITS = _over_sheets("SELECT * FROM units")
UNIT_TITLES = _over_sheets("SELECT * FROM titles")
ROUTE_SUBTYPES = _over_sheets("SELECT subtype, wid FROM units WHERE subtype IS NOT NULL")
APPEND_SHEET_LINES = _over_sheets("SELECT * FROM admitted")
ORPHAN_SHEET_LINES = _over_sheets("""
SELECT kind, wid, proj_num, lem_number, entered_at, 'missing sheet' AS reason FROM sheet_lines l
WHERE NOT EXISTS (SELECT 1 FROM sheets s WHERE s.proj_num = l.proj_num AND s.lem_number = l.lem_number)
UNION ALL
SELECT kind, wid, proj_num, lem_number, entered_at, 'missing unit' FROM sheet_lines l
WHERE NOT EXISTS (SELECT 1 FROM units u WHERE u.wid = l.wid)
""")
SUBCONTRACT_AMOUNTS = _over_sheets("""
SELECT wid, proj_num, lem_number, ref_num, (qty * unit_price)::DECIMAL(25,10) AS amount FROM admitted
WHERE kind = 'subcontract'
""")
EMPLOYEE_RATES = _over_sheets("SELECT * FROM emp_rates")
CURRENT_EMPLOYEE_RATES = _over_sheets("""
SELECT wid, calendar_day_start AS start_date, calendar_day_end AS end_date, reg_rate, ot_rate, x2_rate,
       row_number() OVER (PARTITION BY wid ORDER BY calendar_day_start DESC)::INTEGER AS rownum
FROM emp_rates WHERE calendar_day_end IS NULL
""")
EMPLOYEE_ROSTER = _over_sheets("""
, cur AS (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY calendar_day_start DESC) AS rownum
          FROM emp_rates WHERE calendar_day_end IS NULL)
SELECT u.wid, u.name, u.role, c.calendar_day_start AS start_date, DATE '2026-07-01' AS end_date,
       coalesce(c.reg_rate, 0)::DECIMAL(15,5) AS reg_rate, coalesce(c.ot_rate, 0)::DECIMAL(15,5) AS ot_rate,
       coalesce(c.x2_rate, 0)::DECIMAL(15,5) AS x2_rate
FROM units u LEFT JOIN cur c ON u.wid = c.wid AND c.rownum = 1 WHERE u.category = 'Employee'
""")
EQUIPMENT_ROSTER = _over_sheets("""
, newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY calendar_day_start DESC,
               recorded_at DESC, reg_rate DESC, rate_cost DESC NULLS LAST, fuel_burn DESC NULLS LAST,
               eqp_time DESC NULLS LAST) AS rn FROM unit_rates WHERE book = 'equipment') WHERE rn = 1)
SELECT u.wid, u.name, u.description AS type, n.calendar_day_start AS start_date,
       coalesce(n.calendar_day_end, DATE '2026-07-01') AS end_date, coalesce(n.reg_rate, 0)::DECIMAL(12,4) AS reg_rate,
       coalesce(n.rate_cost, 0)::DECIMAL(12,4) AS rate_cost, coalesce(n.fuel_burn, 0)::DECIMAL(12,6) AS fuel_burn,
       coalesce(n.eqp_time, 0)::DECIMAL(12,6) AS eqp_time
FROM units u JOIN newest n ON u.wid = n.wid WHERE u.category = 'Equipment'
""")
THIRD_PARTY_ROSTER = _over_sheets("""
, newest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY calendar_day_start DESC,
               recorded_at DESC, reg_rate DESC, ot_rate DESC NULLS LAST, rate_cost DESC NULLS LAST) AS rn
             FROM unit_rates WHERE book = 'live') WHERE rn = 1)
SELECT u.wid, u.name, u.unit_class, u.ticket, n.calendar_day_start AS start_date,
       coalesce(n.calendar_day_end, DATE '2026-07-01') AS end_date, coalesce(n.reg_rate, 0)::DECIMAL(12,4) AS reg_rate,
       coalesce(n.ot_rate, 0)::DECIMAL(12,4) AS ot_rate, coalesce(n.reg_rate * 2, 0)::DECIMAL(14,4) AS x2_rate,
       coalesce(n.rate_cost, 0)::DECIMAL(12,4) AS rate_cost
FROM units u LEFT JOIN newest n ON u.wid = n.wid WHERE u.category = 'SubContractor'
""")
LABOUR_SHEET = _over_sheets("""
, lab AS (
  SELECT h.lem_id, h.wid, u.name, u.role, h.reg_hrs, r.reg_rate, h.ot_hrs, r.ot_rate FROM hours_lines h
  JOIN units u ON h.wid = u.wid AND u.subtype = 'Employee'
  JOIN (SELECT * FROM emp_rates WHERE calendar_day_end IS NULL) r ON h.wid = r.wid
  WHERE h.kind = 'labour'),
lines AS (
  SELECT lem_id, wid, name, role, reg_hrs::DECIMAL(22,6) AS reg_hrs, reg_rate::DECIMAL(15,5) AS reg_rate,
         ot_hrs::DECIMAL(22,6) AS ot_hrs, ot_rate::DECIMAL(15,5) AS ot_rate, (reg_hrs + ot_hrs)::DECIMAL(23,6) AS total_hrs,
         (reg_hrs * reg_rate + ot_hrs * ot_rate)::DECIMAL(38,11) AS total_pay FROM lab)
SELECT * FROM lines
UNION ALL
SELECT lem_id, '----', '----', 'Total Regular Hrs', sum(reg_hrs)::DECIMAL(22,6), 0::DECIMAL(15,5),
       sum(ot_hrs)::DECIMAL(22,6), 0::DECIMAL(15,5), sum(total_hrs)::DECIMAL(23,6), sum(total_pay)::DECIMAL(38,11)
FROM lines GROUP BY lem_id
""")
EQUIPMENT_SHEET = _over_sheets("""
, eq AS (
  SELECT h.lem_id, h.wid AS unit_no, u.name, u.description, h.hrs::DECIMAL(22,6) AS hrs, r.reg_rate,
         (h.hrs * r.reg_rate)::DECIMAL(38,10) AS total_pay FROM hours_lines h
  JOIN units u ON h.wid = u.wid AND u.subtype = 'Equipment'
  JOIN (SELECT * FROM history WHERE calendar_day_end IS NULL) r ON h.wid = r.wid
  WHERE h.kind = 'equipment')
SELECT * FROM eq
UNION ALL
SELECT lem_id, '----', '----', 'Total Regular Hrs', sum(hrs)::DECIMAL(22,6), 0::DECIMAL(12,4), sum(total_pay)::DECIMAL(38,10)
FROM eq GROUP BY lem_id
""")
RATE_AS_OF_DAY = _over_sheets("""
, cand AS (
  SELECT h.kind, h.wid, h.proj_num, h.lem_number, h.calendar_day, r.calendar_day_start AS rate_start, r.reg_rate, r.book,
         row_number() OVER (PARTITION BY h.kind, h.wid, h.proj_num, h.lem_number
           ORDER BY (r.book = 'equipment') DESC, r.calendar_day_start DESC, r.recorded_at DESC, r.reg_rate DESC) AS rn
  FROM hours_lines h JOIN unit_rates r ON h.wid = r.wid AND r.calendar_day_start <= h.calendar_day)
SELECT kind, wid, proj_num, lem_number, calendar_day, rate_start, reg_rate, book FROM cand WHERE rn = 1
""")
DAILY_HOURS = _over_sheets("""
SELECT h.calendar_day AS day, t.category, t.title,
       sum(CASE WHEN h.kind = 'labour' THEN h.reg_hrs + h.ot_hrs ELSE h.hrs END)::DECIMAL(23,6) AS total_hrs
FROM hours_lines h JOIN titles t ON h.wid = t.wid
WHERE h.calendar_day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'
GROUP BY ALL
""")
LINES_OUTSIDE_RATES = _over_sheets("""
SELECT kind, wid, proj_num, lem_number, calendar_day,
       (CASE WHEN kind = 'labour' THEN reg_hrs + ot_hrs ELSE hrs END)::DECIMAL(13,6) AS hours
FROM hours_lines h
WHERE NOT EXISTS (SELECT 1 FROM history r WHERE r.wid = h.wid AND r.calendar_day_start <= h.calendar_day
                  AND coalesce(r.calendar_day_end, DATE '2026-07-01') >= h.calendar_day)
""")
TOP_UNITS_BY_HOURS = _over_sheets("""
, per_unit AS (
  SELECT wid, sum(CASE WHEN kind = 'labour' THEN coalesce(reg_hrs, 0) + coalesce(ot_hrs, 0) ELSE coalesce(hrs, 0) END)
              ::DECIMAL(38,6) AS hours
  FROM admitted WHERE kind IN ('labour', 'equipment') GROUP BY wid)
SELECT (row_number() OVER (ORDER BY hours DESC, wid))::INTEGER AS rank, wid, hours FROM per_unit
ORDER BY hours DESC, wid LIMIT 10
""")
PERIOD_PAYOUT = _over_sheets("""
, book AS (
  SELECT coalesce(l.wid, e.wid) AS wid, coalesce(l.calendar_day_start, e.calendar_day_start) AS s,
         coalesce(coalesce(l.calendar_day_end, e.calendar_day_end), DATE '2026-07-01') AS e,
         coalesce(l.reg_rate, e.reg_rate) AS reg_rate, coalesce(l.ot_rate, 0) AS ot_rate
  FROM (SELECT * FROM unit_rates WHERE book = 'live') l
  FULL OUTER JOIN (SELECT * FROM unit_rates WHERE book = 'equipment') e ON l.wid = e.wid),
work AS (
  SELECT wid, calendar_day, CASE WHEN kind = 'labour' THEN reg_hrs ELSE hrs END AS reg,
         CASE WHEN kind = 'labour' THEN ot_hrs ELSE 0 END AS ot
  FROM hours_lines WHERE calendar_day BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'),
per_unit AS (
  SELECT w.wid, t.title, sum(w.reg)::DECIMAL(38,6) AS total_regular, sum(w.ot)::DECIMAL(38,6) AS total_overtime,
         (sum(w.reg * b.reg_rate) + sum(w.ot * b.ot_rate * 1.5))::DECIMAL(38,10) AS total_paid
  FROM work w JOIN book b ON w.wid = b.wid AND w.calendar_day BETWEEN b.s AND b.e
  LEFT JOIN titles t ON w.wid = t.wid
  GROUP BY w.wid, t.title),
rows_ AS (
  SELECT * FROM per_unit
  UNION ALL
  SELECT '----', 'TOTAL AMOUNT', sum(total_regular)::DECIMAL(38,6), sum(total_overtime)::DECIMAL(38,6),
         sum(total_paid)::DECIMAL(38,10) FROM per_unit)
SELECT *, row_number() OVER (ORDER BY lower(title) NULLS FIRST, wid) AS position FROM rows_
""")
SHEET_PAYOUT = _over_sheets("""
, cand AS (
  SELECT h.*, r.reg_rate AS rate,
         row_number() OVER (PARTITION BY h.kind, h.wid, h.proj_num, h.lem_number
           ORDER BY (r.book = 'equipment') DESC, r.calendar_day_start DESC, r.recorded_at DESC, r.reg_rate DESC) AS rn
  FROM hours_lines h JOIN unit_rates r ON h.wid = r.wid AND r.calendar_day_start <= h.calendar_day)
SELECT DISTINCT c.lem_id, c.sheet_description AS description, t.category, c.wid, t.title, u.name,
       (CASE WHEN c.kind = 'labour' THEN c.reg_hrs ELSE c.hrs END)::DECIMAL(12,6) AS reg_hrs, c.rate AS reg_rate,
       (CASE WHEN c.kind = 'labour' THEN c.ot_hrs END)::DECIMAL(12,6) AS ot_hrs, c.rate AS ot_rate,
       (CASE WHEN c.kind = 'labour' THEN c.reg_hrs + c.ot_hrs ELSE c.hrs END)::DECIMAL(13,6) AS total_hrs,
       (CASE WHEN c.kind = 'labour' THEN c.reg_hrs * c.rate + c.ot_hrs * c.rate ELSE c.hrs * c.rate END)::DECIMAL(38,10) AS total_pay
FROM cand c JOIN titles t ON c.wid = t.wid JOIN units u ON c.wid = u.wid WHERE c.rn = 1
""")
OPEN_RATES = _over_sheets("""
, req AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid, new_start ORDER BY requested_at, new_rate,
                                                new_end NULLS FIRST) AS rn
                 FROM rate_changes WHERE old_start IS NULL AND new_start IS NOT NULL AND new_rate IS NOT NULL)
  WHERE rn = 1)
SELECT * FROM history
UNION ALL
SELECT wid, new_start, NULL::DATE, new_rate FROM req r
WHERE NOT EXISTS (SELECT 1 FROM history h WHERE h.wid = r.wid AND h.calendar_day_start = r.new_start)
""")
VERSION_RATES = _over_sheets("""
, first_change AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY requested_at, new_start NULLS FIRST,
                                                new_end NULLS FIRST, new_rate NULLS FIRST, old_start) AS rn
                 FROM rate_changes WHERE old_start IS NOT NULL) WHERE rn = 1),
accepted AS (
  SELECT c.wid, coalesce(c.new_start, DATE '2026-07-01') AS s, c.new_end AS e, coalesce(c.new_rate, h.reg_rate) AS r
  FROM first_change c JOIN history h ON h.wid = c.wid AND h.calendar_day_start = c.old_start
  WHERE NOT (c.new_start IS NULL AND c.new_rate IS NULL)
    AND NOT EXISTS (SELECT 1 FROM history x WHERE x.wid = c.wid
                    AND x.calendar_day_start = coalesce(c.new_start, DATE '2026-07-01')))
SELECT h.wid, h.calendar_day_start,
       CASE WHEN h.calendar_day_end IS NULL AND h.wid IN (SELECT wid FROM accepted) THEN DATE '2026-07-01'
            ELSE h.calendar_day_end END AS calendar_day_end, h.reg_rate
FROM history h
UNION ALL
SELECT wid, s, e, r FROM accepted
""")
DELETE_IDLE_UNITS = _over_sheets("""
SELECT u.wid, u.subtype, (SELECT count(*) FROM unit_rates r WHERE r.wid = u.wid) AS rate_rows_kept
FROM units u WHERE NOT EXISTS (SELECT 1 FROM admitted a WHERE a.wid = u.wid)
""")
PURGE_SHEETS_BEFORE = _over_sheets("""
SELECT s.proj_num, s.lem_number,
       CASE WHEN EXISTS (SELECT 1 FROM admitted a WHERE a.kind = 'labour' AND a.proj_num = s.proj_num
                         AND a.lem_number = s.lem_number) THEN 'refused' ELSE 'deleted' END AS outcome,
       CASE WHEN EXISTS (SELECT 1 FROM admitted a WHERE a.kind = 'labour' AND a.proj_num = s.proj_num
                         AND a.lem_number = s.lem_number) THEN 0
            ELSE (SELECT count(*) FROM admitted a WHERE a.kind <> 'labour' AND a.proj_num = s.proj_num
                  AND a.lem_number = s.lem_number) END AS lines_removed
FROM sheets s WHERE s.calendar_day < DATE '2025-03-01'
""")


NUMBER_SHEETS = """
WITH base AS (SELECT proj_num, coalesce(max(lem_number) + 1, 0) AS b FROM day_sheets GROUP BY proj_num),
top AS (SELECT coalesce(max(lid), 0) AS m FROM day_sheets),
new AS (SELECT *, row_number() OVER () AS rid FROM day_sheets WHERE lem_number IS NULL),
ranked AS (
  SELECT n.*, row_number() OVER (PARTITION BY n.proj_num ORDER BY n.entered_at, n.calendar_day,
                                   n.description NULLS FIRST, n.rid) AS k,
         row_number() OVER (ORDER BY n.entered_at, n.proj_num, n.calendar_day, n.description NULLS FIRST, n.rid) AS g
  FROM new n)
SELECT (top.m + g)::BIGINT AS lid, r.proj_num, (base.b + k - 1)::INTEGER AS lem_number,
       r.proj_num || '-' || printf('%03d', base.b + k - 1) AS lem_id, r.calendar_day, r.description, r.entered_at
FROM ranked r JOIN base ON r.proj_num = base.proj_num, top
"""

OVERLAPPING_RATE_PERIODS = f"""
WITH h AS (SELECT wid, calendar_day_start AS s, coalesce(calendar_day_end, DATE '2026-07-01') AS e FROM ({RATE_HISTORY}))
SELECT a.wid, a.s AS start_a, b.s AS start_b,
       (datediff('day', greatest(a.s, b.s), least(a.e, b.e)) + 1)::INTEGER AS shared_days
FROM h a JOIN h b ON a.wid = b.wid AND a.s < b.s
WHERE a.e >= a.s AND b.e >= b.s AND least(a.e, b.e) >= greatest(a.s, b.s)
"""

UPDATE_CURRENT_RATES = f"""
WITH c AS (SELECT wid, new_rate FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY requested_at DESC,
             new_rate DESC) AS rn FROM rate_changes WHERE new_rate IS NOT NULL) WHERE rn = 1)
SELECT h.wid, h.calendar_day_start, h.calendar_day_end,
       CASE WHEN h.calendar_day_end IS NULL AND c.new_rate IS NOT NULL THEN c.new_rate ELSE h.reg_rate END AS reg_rate
FROM ({RATE_HISTORY}) h LEFT JOIN c ON h.wid = c.wid
"""

DELETE_ORPHAN_RATES = _over_sheets("""
SELECT wid, count(*) AS rows_removed FROM history WHERE wid NOT IN (SELECT wid FROM units) GROUP BY wid
""")

ROLE_RATES = _over_sheets("""
, d AS (SELECT max(calendar_day_start) AS d FROM history WHERE calendar_day_start <= DATE '2026-07-01'),
shift AS (SELECT wid, shift, hourly FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY registered_at DESC,
            shift DESC NULLS LAST, hourly DESC NULLS LAST) AS rn FROM work_units) WHERE rn = 1)
SELECT e.wid, u.role, e.reg_rate, e.ot_rate, s.shift, s.hourly
FROM emp_rates e JOIN d ON e.calendar_day_start = d.d JOIN units u ON e.wid = u.wid LEFT JOIN shift s ON e.wid = s.wid
""")

DAYS_WITH_SHEETS = _over_sheets("""
SELECT CAST(g.d AS DATE) AS calendar_day
FROM (SELECT min(calendar_day) AS lo, max(calendar_day) AS hi FROM day_sheets) s,
     generate_series(s.lo, s.hi, INTERVAL 1 DAY) g(d)
WHERE CAST(g.d AS DATE) IN (SELECT calendar_day FROM sheets)
""")

PROJECT_SHEET_DATES = _over_sheets("SELECT DISTINCT proj_num, strftime(calendar_day, '%m-%d-%y') AS date_label FROM sheets")

SHEETS_FOR_DAY = _over_sheets("SELECT proj_num, calendar_day, lem_id FROM sheets")

STREAM_APPROVAL_INGEST = _over_loads("""
, n AS (SELECT time_sheet_id AS id, count(*) AS c FROM entries GROUP BY 1)
SELECT t.id, t.emp_id, t.start_time, coalesce(n.c, 0) AS entry_count FROM timesheets t LEFT JOIN n ON t.id = n.id
""")

STREAM_TIME_OFF_INGEST = _over_loads("SELECT * FROM time_off")

STREAM_SHEET_LINES_COSTING = _over_sheets("""
, lab AS (
  SELECT h.lem_id, (h.reg_hrs + h.ot_hrs) AS total_hrs, (h.reg_hrs * r.reg_rate + h.ot_hrs * r.ot_rate) AS total_pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Employee'
  JOIN (SELECT * FROM emp_rates WHERE calendar_day_end IS NULL) r ON h.wid = r.wid WHERE h.kind = 'labour'),
eq AS (
  SELECT h.lem_id, h.hrs AS total_hrs, h.hrs * r.reg_rate AS total_pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Equipment'
  JOIN (SELECT * FROM history WHERE calendar_day_end IS NULL) r ON h.wid = r.wid WHERE h.kind = 'equipment')
SELECT 'labour' AS kind, lem_id, sum(total_hrs)::DECIMAL(23,6) AS total_hrs, sum(total_pay)::DECIMAL(38,11) AS total_pay
FROM lab GROUP BY lem_id
UNION ALL
SELECT 'equipment', lem_id, sum(total_hrs)::DECIMAL(23,6), sum(total_pay)::DECIMAL(38,11) FROM eq GROUP BY lem_id
""")

RESYNC_AFTER_STOP = _over_loads("""
, cats AS (SELECT DISTINCT x.category.id AS id FROM x_first WHERE x.category.id IS NOT NULL)
SELECT table_name, 0::BIGINT AS inserted, n::BIGINT AS rows FROM (
  SELECT 'workspace' AS table_name, count(*) AS n FROM workspaces
  UNION ALL SELECT 'employee_user', count(*) FROM users
  UNION ALL SELECT 'payroll_rates', count(*) FROM users
  UNION ALL SELECT 'client', count(*) FROM clients
  UNION ALL SELECT 'project', count(*) FROM projects
  UNION ALL SELECT 'time_off_policies', count(*) FROM policies
  UNION ALL SELECT 'timesheet', count(*) FROM timesheets
  UNION ALL SELECT 'entry', count(*) FROM entries
  UNION ALL SELECT 'expense', count(*) FROM expenses
  UNION ALL SELECT 'expense_category', count(*) FROM cats
  UNION ALL SELECT 'time_off_requests', count(*) FROM time_off
  UNION ALL SELECT 'time_off_accrual', count(*) FROM balances)
""")

EXTRACT_PAY_FIELDS = """
SELECT id, fetched_at,
  coalesce(list_filter(custom_fields, lambda f: f.custom_field_name = 'Unit Type')[-1].value = 'HOURLY', false) AS hourly,
  CASE WHEN regexp_full_match(list_filter(custom_fields, lambda f: f.custom_field_name = 'Unit Cost')[-1].value,
                              '-?[0-9]+(\\.[0-9]+)?')
       THEN round(CAST(list_filter(custom_fields, lambda f: f.custom_field_name = 'Unit Cost')[-1].value
                       AS DECIMAL(38,12)), 2)::DECIMAL(10,2) END AS rate_cost
FROM user_feed
"""

NORMALIZE_TIMESTAMPS = """
SELECT e.id AS entry_id, e.time_interval.start AS start_text, e.time_interval."end" AS end_text,
  CASE WHEN regexp_full_match(e.time_interval.start, '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
       THEN TRY_CAST(replace(replace(e.time_interval.start, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start_time,
  CASE WHEN regexp_full_match(e.time_interval."end", '\\d{4}-\\d{2}-\\d{2}T\\d{2}:\\d{2}:\\d{2}(\\.\\d{1,6})?Z')
       THEN TRY_CAST(replace(replace(e.time_interval."end", 'T', ' '), 'Z', '') AS TIMESTAMP) END AS end_time
FROM (SELECT unnest(entries) AS e FROM approval_feed)
"""


SHEET_COSTING_RUN = _over_sheets("""
, first_change AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY requested_at, new_start NULLS FIRST,
                                                new_end NULLS FIRST, new_rate NULLS FIRST, old_start) AS rn
                 FROM rate_changes WHERE old_start IS NOT NULL) WHERE rn = 1),
accepted AS (
  SELECT c.wid, coalesce(c.new_start, DATE '2026-07-01') AS s, c.new_end AS e, coalesce(c.new_rate, h.reg_rate) AS r
  FROM first_change c JOIN history h ON h.wid = c.wid AND h.calendar_day_start = c.old_start
  WHERE NOT (c.new_start IS NULL AND c.new_rate IS NULL)
    AND NOT EXISTS (SELECT 1 FROM history x WHERE x.wid = c.wid
                    AND x.calendar_day_start = coalesce(c.new_start, DATE '2026-07-01'))),
versioned AS (
  SELECT h.wid, h.calendar_day_start,
         CASE WHEN h.calendar_day_end IS NULL AND h.wid IN (SELECT wid FROM accepted) THEN DATE '2026-07-01'
              ELSE h.calendar_day_end END AS calendar_day_end, h.reg_rate
  FROM history h
  UNION ALL SELECT wid, s, e, r FROM accepted),
open_emp AS (
  SELECT v.wid, v.reg_rate, v.reg_rate * 1.5 AS ot_rate FROM versioned v JOIN units u ON v.wid = u.wid
  WHERE u.subtype = 'Employee' AND v.calendar_day_end IS NULL),
lab AS (
  SELECT h.lem_id, h.wid, u.name, (h.reg_hrs + h.ot_hrs) AS hours, (h.reg_hrs * r.reg_rate + h.ot_hrs * r.ot_rate) AS pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Employee' JOIN open_emp r ON h.wid = r.wid
  WHERE h.kind = 'labour'),
eq AS (
  SELECT h.lem_id, h.wid, u.name, h.hrs AS hours, h.hrs * r.reg_rate AS pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Equipment'
  JOIN (SELECT * FROM versioned WHERE calendar_day_end IS NULL) r ON h.wid = r.wid WHERE h.kind = 'equipment')
SELECT 'labour' AS kind, lem_id, wid, name, hours::DECIMAL(23,6) AS hours, pay::DECIMAL(38,11) AS total_pay FROM lab
UNION ALL SELECT 'labour', lem_id, '----', '----', sum(hours)::DECIMAL(23,6), sum(pay)::DECIMAL(38,11) FROM lab GROUP BY lem_id
UNION ALL SELECT 'equipment', lem_id, wid, name, hours::DECIMAL(23,6), pay::DECIMAL(38,11) FROM eq
UNION ALL SELECT 'equipment', lem_id, '----', '----', sum(hours)::DECIMAL(23,6), sum(pay)::DECIMAL(38,11) FROM eq GROUP BY lem_id
""")


SYNC_ALL_WORKSPACES = _over_loads("""
, cats AS (SELECT DISTINCT x.category.id AS id FROM x_first WHERE x.category.id IS NOT NULL),
counts AS (
  SELECT 'workspace' AS table_name, (SELECT count(*) FROM workspaces) AS inserted,
         (SELECT count(*) FROM ws_first WHERE length(name) > 50) AS rejected
  UNION ALL SELECT 'employee_user', (SELECT count(*) FROM users),
         (SELECT count(*) FROM u_first WHERE length(email) > 255)
  UNION ALL SELECT 'payroll_rates', (SELECT count(*) FROM users),
         (SELECT count(*) FROM u_first WHERE length(email) > 255)
  UNION ALL SELECT 'client', (SELECT count(*) FROM clients), (SELECT count(*) FROM c_first) - (SELECT count(*) FROM clients)
  UNION ALL SELECT 'project', (SELECT count(*) FROM projects), (SELECT count(*) FROM p_split) - (SELECT count(*) FROM projects)
  UNION ALL SELECT 'time_off_policies', (SELECT count(*) FROM policies),
         (SELECT count(*) FROM pol_first) - (SELECT count(*) FROM policies)
  UNION ALL SELECT 'timesheet', (SELECT count(*) FROM timesheets),
         (SELECT count(*) FROM ts_first) - (SELECT count(*) FROM timesheets)
  UNION ALL SELECT 'entry', (SELECT count(*) FROM entries), (SELECT count(*) FROM en_first) - (SELECT count(*) FROM entries)
  UNION ALL SELECT 'expense', (SELECT count(*) FROM expenses), (SELECT count(*) FROM x_first) - (SELECT count(*) FROM expenses)
  UNION ALL SELECT 'expense_category', (SELECT count(*) FROM cats), 0
  UNION ALL SELECT 'time_off_requests', (SELECT count(*) FROM time_off),
         (SELECT count(*) FROM r_first) - (SELECT count(*) FROM time_off)
  UNION ALL SELECT 'time_off_accrual', (SELECT count(*) FROM balances), 0)
SELECT table_name, inserted::BIGINT AS inserted, rejected::BIGINT AS rejected FROM counts
""")


JOB_COST_SUMMARY = _over_sheets("""
, lab AS (
  SELECT h.proj_num, (h.reg_hrs * r.reg_rate + h.ot_hrs * r.ot_rate) AS pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Employee'
  JOIN (SELECT * FROM emp_rates WHERE calendar_day_end IS NULL) r ON h.wid = r.wid WHERE h.kind = 'labour'),
eq AS (
  SELECT h.proj_num, h.hrs * r.reg_rate AS pay
  FROM hours_lines h JOIN units u ON h.wid = u.wid AND u.subtype = 'Equipment'
  JOIN (SELECT * FROM history WHERE calendar_day_end IS NULL) r ON h.wid = r.wid WHERE h.kind = 'equipment'),
parts AS (
  SELECT proj_num, NULL AS lh, pay AS lp, NULL AS eh, NULL AS ep, NULL AS sa, NULL AS mq FROM lab
  UNION ALL SELECT proj_num, NULL, NULL, NULL, pay, NULL, NULL FROM eq
  UNION ALL SELECT proj_num, coalesce(reg_hrs, 0) + coalesce(ot_hrs, 0), NULL, NULL, NULL, NULL, NULL FROM admitted WHERE kind = 'labour'
  UNION ALL SELECT proj_num, NULL, NULL, hrs, NULL, NULL, NULL FROM admitted WHERE kind = 'equipment'
  UNION ALL SELECT proj_num, NULL, NULL, NULL, NULL, qty * unit_price, NULL FROM admitted WHERE kind = 'subcontract'
  UNION ALL SELECT proj_num, NULL, NULL, NULL, NULL, NULL, qty FROM admitted WHERE kind = 'material')
SELECT proj_num, sum(lh)::DECIMAL(38,6) AS labour_hours, sum(lp)::DECIMAL(38,11) AS labour_pay,
       sum(eh)::DECIMAL(38,6) AS equipment_hours, sum(ep)::DECIMAL(38,10) AS equipment_pay,
       sum(sa)::DECIMAL(38,10) AS subcontract_amount, sum(mq)::DECIMAL(38,6) AS material_qty
FROM parts GROUP BY proj_num
""")


ORACLE_SQL = {
    "load_users_and_rates": LOAD_USERS_AND_RATES,
    "load_clients": LOAD_CLIENTS,
    "load_projects": LOAD_PROJECTS,
    "load_timesheets": LOAD_TIMESHEETS,
    "load_entries": LOAD_ENTRIES,
    "billable_lines": BILLABLE_LINES,
    "invoice_lines": INVOICE_LINES,
    "load_workspaces": LOAD_WORKSPACES,
    "lookup_workspace": LOOKUP_WORKSPACE,
    "load_policies": LOAD_POLICIES,
    "load_expenses": LOAD_EXPENSES,
    "load_time_off": LOAD_TIME_OFF,
    "time_off_balances": TIME_OFF_BALANCES,
    "time_off_in_window": TIME_OFF_IN_WINDOW,
    "expense_total_check": EXPENSE_TOTAL_CHECK,
    "late_approvals": LATE_APPROVALS,
    "active_projects": ACTIVE_PROJECTS,
    "billing_by_client_month": BILLING_BY_CLIENT_MONTH,
    "timesheet_reconciliation": TIMESHEET_RECONCILIATION,
    "employee_timesheets": EMPLOYEE_TIMESHEETS,
    "split_project_titles": SPLIT_PROJECT_TITLES,
    "normalize_durations": NORMALIZE_DURATIONS,
    "current_sheets": CURRENT_SHEETS,
    "next_sheet_numbers": NEXT_SHEET_NUMBERS,
    "duplicate_sheet_keys": DUPLICATE_SHEET_KEYS,
    "calendar_days": CALENDAR_DAYS,
    "rate_history": RATE_HISTORY,
    "current_rates": CURRENT_RATES,
    "duplicate_open_rates": DUPLICATE_OPEN_RATES,
    "merged_rate_book": MERGED_RATE_BOOK,
    "unit_domain_violations": UNIT_DOMAIN_VIOLATIONS,
    "register_units": REGISTER_UNITS,
    "unit_titles": UNIT_TITLES,
    "route_subtypes": ROUTE_SUBTYPES,
    "append_sheet_lines": APPEND_SHEET_LINES,
    "orphan_sheet_lines": ORPHAN_SHEET_LINES,
    "subcontract_amounts": SUBCONTRACT_AMOUNTS,
    "employee_rates": EMPLOYEE_RATES,
    "current_employee_rates": CURRENT_EMPLOYEE_RATES,
    "employee_roster": EMPLOYEE_ROSTER,
    "equipment_roster": EQUIPMENT_ROSTER,
    "third_party_roster": THIRD_PARTY_ROSTER,
    "labour_sheet": LABOUR_SHEET,
    "equipment_sheet": EQUIPMENT_SHEET,
    "rate_as_of_day": RATE_AS_OF_DAY,
    "daily_hours": DAILY_HOURS,
    "lines_outside_rates": LINES_OUTSIDE_RATES,
    "top_units_by_hours": TOP_UNITS_BY_HOURS,
    "period_payout": PERIOD_PAYOUT,
    "sheet_payout": SHEET_PAYOUT,
    "open_rates": OPEN_RATES,
    "version_rates": VERSION_RATES,
    "delete_idle_units": DELETE_IDLE_UNITS,
    "purge_sheets_before": PURGE_SHEETS_BEFORE,
    "number_sheets": NUMBER_SHEETS,
    "overlapping_rate_periods": OVERLAPPING_RATE_PERIODS,
    "update_current_rates": UPDATE_CURRENT_RATES,
    "delete_orphan_rates": DELETE_ORPHAN_RATES,
    "role_rates": ROLE_RATES,
    "days_with_sheets": DAYS_WITH_SHEETS,
    "project_sheet_dates": PROJECT_SHEET_DATES,
    "sheets_for_day": SHEETS_FOR_DAY,
    "stream_approval_ingest": STREAM_APPROVAL_INGEST,
    "stream_time_off_ingest": STREAM_TIME_OFF_INGEST,
    "stream_sheet_lines_costing": STREAM_SHEET_LINES_COSTING,
    "resync_after_stop": RESYNC_AFTER_STOP,
    "extract_pay_fields": EXTRACT_PAY_FIELDS,
    "normalize_timestamps": NORMALIZE_TIMESTAMPS,
    "sheet_costing_run": SHEET_COSTING_RUN,
    "sync_all_workspaces": SYNC_ALL_WORKSPACES,
    "export_invoices": EXPORT_INVOICES,
    "job_cost_summary": JOB_COST_SUMMARY,
}
