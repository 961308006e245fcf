-- Reference statement of the resolved daily-sheet tables (DuckDB dialect), as common
-- table expressions over the sheet logs: registered units, current sheets, the rate
-- history and admitted lines.  Ties are broken as the jobs document.
WITH
wu_first AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY registered_at, role DESC NULLS LAST,
      description DESC NULLS LAST, vendor DESC NULLS LAST, unit_class DESC NULLS LAST, ticket DESC NULLS LAST, name DESC NULLS LAST) AS rn FROM work_units) WHERE rn = 1),
wu_last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY wid ORDER BY registered_at DESC, role DESC NULLS LAST,
      description DESC NULLS LAST, vendor DESC NULLS LAST, unit_class DESC NULLS LAST, ticket DESC NULLS LAST) AS rn
    FROM work_units) WHERE rn = 1),
unit_cand AS (
  SELECT f.wid, f.name, f.category, f.registered_at AS first_at, l.role, l.description, l.vendor, l.unit_class, l.ticket
  FROM wu_first f JOIN wu_last l ON f.wid = l.wid
  WHERE f.category IN ('Employee', 'Equipment', 'Materials', 'SubContractor') AND f.name IS NOT NULL AND length(f.name) <= 50),
units AS (
  SELECT wid, name, category, CASE WHEN category IN ('Employee', 'Equipment', 'Materials') THEN category END AS subtype,
         role, description, vendor, unit_class, ticket
  FROM (SELECT *, row_number() OVER (PARTITION BY name ORDER BY first_at, wid) AS rn FROM unit_cand) WHERE rn = 1),
titles AS (
  SELECT wid, category, CASE category WHEN 'Employee' THEN role WHEN 'Equipment' THEN description
                                      WHEN 'Materials' THEN vendor WHEN 'SubContractor' THEN unit_class END AS title
  FROM units),
sheets AS (
  SELECT proj_num, lem_number, lid, proj_num || '-' || printf('%03d', lem_number) AS lem_id, description, calendar_day
  FROM (SELECT *, row_number() OVER (PARTITION BY proj_num, lem_number
                                     ORDER BY entered_at DESC, calendar_day DESC, description DESC NULLS LAST, lid DESC) AS rn
        FROM day_sheets WHERE lem_number IS NOT NULL) WHERE rn = 1),
history AS (
  SELECT wid, calendar_day_start, calendar_day_end, reg_rate
  FROM (SELECT *, row_number() OVER (PARTITION BY wid, calendar_day_start
           ORDER BY CASE book WHEN 'live' THEN 2 WHEN 'equipment' THEN 1 ELSE 0 END DESC, recorded_at DESC,
                    reg_rate DESC, calendar_day_end DESC NULLS LAST) AS rn FROM unit_rates) WHERE rn = 1),
lines_valid AS (
  SELECT l.* FROM sheet_lines l
  JOIN sheets s ON l.proj_num = s.proj_num AND l.lem_number = s.lem_number
  JOIN units u ON l.wid = u.wid
  WHERE ((l.kind = 'labour' AND u.category = 'Employee') OR (l.kind = 'equipment' AND u.category = 'Equipment')
         OR (l.kind = 'material' AND u.category = 'Materials') OR l.kind = 'subcontract')
    AND coalesce(length(l.ref_num), 0) <= 15 AND coalesce(length(l.description), 0) <= 50),
admitted AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY kind, wid, proj_num, lem_number
      ORDER BY entered_at, reg_hrs NULLS FIRST, ot_hrs NULLS FIRST, hrs NULLS FIRST, qty NULLS FIRST,
               unit_price NULLS FIRST, ref_num NULLS FIRST, description NULLS FIRST) AS rn FROM lines_valid) WHERE rn = 1),
emp_rates AS (
  SELECT h.wid, h.calendar_day_start, h.calendar_day_end, h.reg_rate, h.reg_rate * 1.5 AS ot_rate, h.reg_rate * 2 AS x2_rate
  FROM history h JOIN units u ON h.wid = u.wid AND u.subtype = 'Employee'),
hours_lines AS (
  SELECT a.*, s.lem_id, s.description AS sheet_description, s.calendar_day FROM admitted a
  JOIN sheets s ON a.proj_num = s.proj_num AND a.lem_number = s.lem_number
  WHERE a.kind IN ('labour', 'equipment'))
