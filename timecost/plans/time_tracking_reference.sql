-- Reference statement of the loaded time-tracking tables (DuckDB dialect), as
-- common table expressions over the landed feeds.  Used to test the loads and
-- the billing reports; ties are broken as the loads document.
WITH
appr AS (
  SELECT *, approval_request.id AS aid,
    CASE WHEN regexp_full_match(approval_request.date_range.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(approval_request.date_range.start, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS st,
    CASE WHEN regexp_full_match(approval_request.date_range."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(approval_request.date_range."end", 'T', ' '), 'Z', '') AS TIMESTAMP) END AS en,
    (fetched_at AT TIME ZONE 'UTC') AS fet
  FROM approval_feed),
passing AS (
  SELECT * FROM appr WHERE approval_request.status = 'APPROVED' AND st >= fet - INTERVAL 14 DAY),
u_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, email NULLS FIRST, name NULLS FIRST) AS rn FROM user_feed) WHERE rn = 1),
u_fields AS (
  SELECT id, email, name,
    list_filter(custom_fields, lambda f: f.custom_field_name = 'Unit Type')[-1].value AS unit_type,
    list_filter(custom_fields, lambda f: f.custom_field_name = 'Unit Cost')[-1].value AS unit_cost
  FROM u_first),
users AS (
  SELECT id, email, name, coalesce(unit_type = 'HOURLY', false) AS hourly,
    CASE WHEN regexp_full_match(unit_cost, '-?[0-9]+(\.[0-9]+)?')
         THEN round(CAST(unit_cost AS DECIMAL(38,12)), 2)::DECIMAL(10,2) END AS rate_cost
  FROM u_fields WHERE email IS NULL OR length(email) <= 255),
c_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn FROM client_feed) WHERE rn = 1),
clients AS (
  SELECT id, email, address, name FROM c_first
  WHERE coalesce(length(email), 0) <= 50 AND coalesce(length(address), 0) <= 100 AND coalesce(length(name), 0) <= 255),
p_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at) AS rn FROM project_feed) WHERE rn = 1),
p_split AS (
  SELECT id,
    CASE WHEN name IS NULL THEN NULL WHEN position(' - ' IN name) > 0 THEN substr(name, 1, position(' - ' IN name) - 1) ELSE name END AS code,
    CASE WHEN name IS NULL THEN NULL WHEN position(' - ' IN name) > 0 THEN substr(name, position(' - ' IN name) + 3) ELSE '' END AS name,
    client_id
  FROM p_first),
projects AS (
  SELECT * FROM p_split
  WHERE (client_id IS NULL OR client_id IN (SELECT id FROM clients))
    AND coalesce(length(name), 0) <= 100 AND coalesce(length(code), 0) <= 50),
ts_occ AS (
  SELECT aid AS id, approval_request.creator.user_id AS emp_id, st AS start_time, en AS end_time,
    CASE WHEN regexp_full_match(approved_time, 'PT(\d+H)?(\d+M)?(\d+S)?') AND approved_time <> 'PT' THEN
      round(coalesce(TRY_CAST(nullif(regexp_extract(approved_time, '(\d+)H', 1), '') AS DECIMAL(20,0)), 0)
          + coalesce(TRY_CAST(nullif(regexp_extract(approved_time, '(\d+)M', 1), '') AS DECIMAL(20,0)), 0) / 60, 6)::DECIMAL(12,6) END AS approved_time,
    CASE WHEN regexp_full_match(billable_time, 'PT(\d+H)?(\d+M)?(\d+S)?') AND billable_time <> 'PT' THEN
      round(coalesce(TRY_CAST(nullif(regexp_extract(billable_time, '(\d+)H', 1), '') AS DECIMAL(20,0)), 0)
          + coalesce(TRY_CAST(nullif(regexp_extract(billable_time, '(\d+)M', 1), '') AS DECIMAL(20,0)), 0) / 60, 6)::DECIMAL(12,6) END AS billable_time,
    billable_amount, cost_amount, expense_total, NULL::VARCHAR AS workspace_id, fetched_at
  FROM passing),
ts_first AS (
  SELECT * EXCLUDE (rn, fetched_at) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, emp_id NULLS FIRST, start_time NULLS FIRST,
      end_time NULLS FIRST, approved_time NULLS FIRST, billable_time NULLS FIRST, billable_amount NULLS FIRST,
      cost_amount NULLS FIRST, expense_total NULLS FIRST) AS rn FROM ts_occ)
  WHERE rn = 1),
timesheets AS (
  SELECT * FROM ts_first WHERE id IS NOT NULL AND (emp_id IS NULL OR emp_id IN (SELECT id FROM users))),
en_raw AS (
  SELECT fetched_at, aid, unnest(entries) AS e, generate_subscripts(entries, 1) AS pos FROM passing),
en_occ AS (
  SELECT e.id AS id, e.approval_request_id AS time_sheet_id,
    CASE WHEN regexp_full_match(e.time_interval.duration, 'PT(\d+H)?(\d+M)?(\d+S)?') AND e.time_interval.duration <> 'PT' THEN
      round(coalesce(TRY_CAST(nullif(regexp_extract(e.time_interval.duration, '(\d+)H', 1), '') AS DECIMAL(20,0)), 0)
          + coalesce(TRY_CAST(nullif(regexp_extract(e.time_interval.duration, '(\d+)M', 1), '') AS DECIMAL(20,0)), 0) / 60, 6)::DECIMAL(12,6) END AS duration,
    e.description AS description, e.billable AS billable, e.project.id AS project_id, NULL::VARCHAR AS task_id,
    e.type AS type, (CASE WHEN e.hourly_rate IS NULL THEN 0 ELSE e.hourly_rate.amount END)::DECIMAL(10,2) AS rate,
    CASE WHEN regexp_full_match(e.time_interval.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(e.time_interval.start, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start_time,
    CASE WHEN regexp_full_match(e.time_interval."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(e.time_interval."end", 'T', ' '), 'Z', '') AS TIMESTAMP) END AS end_time,
    fetched_at, aid, pos
  FROM en_raw),
en_first AS (
  SELECT * EXCLUDE (rn, fetched_at, aid, pos) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, aid, pos) AS rn FROM en_occ)
  WHERE rn = 1),
entries AS (
  SELECT * FROM en_first
  WHERE id IS NOT NULL AND coalesce(length(type), 0) <= 20
    AND (time_sheet_id IS NULL OR time_sheet_id IN (SELECT id FROM timesheets))
    AND (project_id IS NULL OR project_id IN (SELECT id FROM projects))),
pol_first AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, name NULLS FIRST, workspace_id NULLS FIRST) AS rn
    FROM policy_feed) WHERE rn = 1),
policies AS (
  SELECT id, name AS policy_name, TRY_CAST(trunc(automatic_accrual.amount) AS INTEGER) AS accrual_amount,
         automatic_accrual.period AS accrual_period, automatic_accrual.time_unit AS time_unit, workspace_id AS w_id
  FROM pol_first
  WHERE coalesce(length(name), 0) <= 50 AND coalesce(length(automatic_accrual.period), 0) <= 15
    AND coalesce(length(automatic_accrual.time_unit), 0) <= 14),
x_raw AS (
  SELECT fetched_at, aid, unnest(expenses) AS x, generate_subscripts(expenses, 1) AS pos FROM passing),
x_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY x.id ORDER BY fetched_at, aid, pos) AS rn FROM x_raw)
  WHERE rn = 1),
expenses AS (
  SELECT x.id AS id, x.billable AS billable, aid AS timesheet_id, x.category.id AS category_id,
         CASE WHEN regexp_full_match(substr(x.date, 1, 10), '\d{4}-\d{2}-\d{2}') THEN TRY_CAST(substr(x.date, 1, 10) AS DATE) END AS date,
         x.notes AS notes, x.project.id AS project_id, TRY_CAST(trunc(x.quantity) AS INTEGER) AS quantity, x.total AS total
  FROM x_first
  WHERE x.id IS NOT NULL AND aid IN (SELECT id FROM timesheets)
    AND (x.project.id IS NULL OR x.project.id IN (SELECT id FROM projects))),
r_raw AS (
  SELECT fetched_at, workspace_id, unnest(requests) AS r, generate_subscripts(requests, 1) AS pos FROM time_off_feed),
r_occ AS (
  SELECT r.id AS id, r.user_id AS e_id, r.policy_id AS p_id, r.balance AS balance,
    CASE WHEN regexp_full_match(r.time_off_period.period.start, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(r.time_off_period.period.start, 'T', ' '), 'Z', '') AS TIMESTAMP) END AS start_date,
    CASE WHEN regexp_full_match(r.time_off_period.period."end", '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?Z')
         THEN TRY_CAST(replace(replace(r.time_off_period.period."end", 'T', ' '), 'Z', '') AS TIMESTAMP) END AS end_date,
    fetched_at, pos, workspace_id
  FROM r_raw WHERE r.status = 'APPROVED'),
r_first AS (
  SELECT id, e_id, p_id, start_date, end_date,
         CAST(floor((epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0) AS INTEGER) AS duration
  FROM (SELECT *, row_number() OVER (PARTITION BY id ORDER BY fetched_at, pos, workspace_id, e_id NULLS FIRST,
                                      p_id NULLS FIRST, balance NULLS FIRST, start_date NULLS FIRST, end_date NULLS FIRST) AS rn
        FROM r_occ)
  WHERE rn = 1),
time_off AS (
  SELECT * FROM r_first
  WHERE id IS NOT NULL AND e_id IN (SELECT id FROM users) AND p_id IN (SELECT id FROM policies)),
balances AS (
  SELECT e_id AS id, TRY_CAST(trunc(balance) AS INTEGER) AS balance
  FROM (SELECT *, row_number() OVER (PARTITION BY e_id ORDER BY fetched_at, pos, workspace_id, id NULLS FIRST,
                                      balance NULLS FIRST) AS rn
        FROM r_occ WHERE e_id IN (SELECT id FROM users)) WHERE rn = 1),
ws_resp AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY fetched_at, name ORDER BY position DESC, id DESC) AS rn
                 FROM workspace_feed) WHERE rn = 1),
ws_first AS (
  SELECT id, name FROM (SELECT id, name, row_number() OVER (PARTITION BY id ORDER BY fetched_at, position, name) AS rn
                        FROM ws_resp) WHERE rn = 1),
workspaces AS (SELECT * FROM ws_first WHERE length(name) <= 50)
