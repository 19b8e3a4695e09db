"""Plain-SQL statements of what the jobs compute, for checking them with DuckDB.

Each constant is one self-contained SQL query over the input tables, registered
as views under their names (arrivals_raw, stored_visitors, code_list_lines,
dictionary_lines, airline_csv_lines). They restate each result directly, in
the most literal form (window functions, DISTINCT, GROUP BY), with none of the
scale-oriented choices of the Spark jobs, so a disagreement points at a bug.
They are written for DuckDB: `trunc` before casts (DuckDB rounds), `arg_max`
for last-wins, and binary string order.
"""

from __future__ import annotations

from landfall.model import RAW_ARRIVAL_SCHEMA

_WS = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Cleaning: one row per distinct cleaned record.
_CLEANED = rf"""
_typed AS (
  SELECT
    COALESCE(TRY_CAST(trunc(cicid) AS INTEGER), -1) AS cicid,
    COALESCE(TRY_CAST(trunc(i94yr) AS INTEGER), -1) AS i94yr,
    COALESCE(TRY_CAST(trunc(i94mon) AS INTEGER), -1) AS i94mon,
    COALESCE(TRY_CAST(trunc(i94cit) AS INTEGER), 999) AS i94cit,
    COALESCE(TRY_CAST(trunc(i94res) AS INTEGER), 239) AS i94res,
    COALESCE(i94port, 'XXX') AS i94port,
    COALESCE(TRY_CAST(trunc(arrdate) AS INTEGER), -1) AS arrdays,
    COALESCE(TRY_CAST(trunc(i94mode) AS INTEGER), 9) AS i94mode,
    COALESCE(i94addr, '99') AS i94addr,
    COALESCE(TRY_CAST(trunc(depdate) AS INTEGER), -1) AS depdays,
    COALESCE(TRY_CAST(trunc(i94bir) AS INTEGER), -1) AS i94bir,
    COALESCE(TRY_CAST(trunc(i94visa) AS INTEGER), -1) AS i94visa,
    COALESCE(occup, 'unknown') AS occup,
    COALESCE(gender, 'U') AS gender,
    COALESCE(airline, 'unknown') AS airline,
    COALESCE(fltno, 'unknown') AS fltno,
    COALESCE(visatype, 'unknown') AS visatype,
    dtaddto
  FROM arrivals_raw
),
_texted AS (
  SELECT *,
    CASE WHEN arrdays = -1 OR arrdays < -715510 OR arrdays > 2936549 THEN '19000101'
         ELSE strftime(DATE '1960-01-01' + arrdays, '%Y%m%d') END AS arrdate,
    CASE WHEN depdays = -1 OR depdays < -715510 OR depdays > 2936549 THEN '19000101'
         ELSE strftime(DATE '1960-01-01' + depdays, '%Y%m%d') END AS depdate
  FROM _typed
),
cleaned AS (
  SELECT DISTINCT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate,
    i94bir, i94visa, occup, gender, airline, fltno, visatype,
    i94yr AS year, i94mon AS month, arrdate AS date
  FROM _texted
)"""

# Lookups parsed from code-list lines.
_ENTRY = r"""^\s*('[^']*'|\d+)\s*=\s*('(?:[^']|'')*'|"[^"]*"|[^'";]+?)\s*;?\s*$"""

_LOOKUPS = rf"""
_entries AS (
  SELECT list_name, line_no,
    regexp_extract(line, '{_ENTRY.replace("'", "''")}', 1) AS ktok,
    regexp_extract(line, '{_ENTRY.replace("'", "''")}', 2) AS ltok
  FROM code_list_lines
  WHERE regexp_matches(line, '{_ENTRY.replace("'", "''")}')
),
_parsed AS (
  SELECT list_name, line_no,
    CASE WHEN starts_with(ktok, '''') THEN substr(ktok, 2, length(ktok) - 2) ELSE ktok END AS key,
    trim(CASE WHEN starts_with(ltok, '''') THEN replace(substr(ltok, 2, length(ltok) - 2), '''''', '''')
              WHEN starts_with(ltok, '"') THEN substr(ltok, 2, length(ltok) - 2)
              ELSE ltok END, {_WS}) AS label
  FROM _entries
),
_int_latest AS (
  SELECT list_name, TRY_CAST(key AS INTEGER) AS k, arg_max(label, line_no) AS label
  FROM _parsed WHERE list_name IN ('mode', 'location', 'visa') AND TRY_CAST(key AS INTEGER) IS NOT NULL
  GROUP BY list_name, TRY_CAST(key AS INTEGER)
),
_text_latest AS (
  SELECT list_name, key AS k, arg_max(label, line_no) AS label
  FROM _parsed WHERE list_name IN ('port', 'address') GROUP BY list_name, key
),
dim_mode AS (SELECT k AS mode_id, label AS mode_name FROM _int_latest WHERE list_name = 'mode'),
dim_location AS (SELECT k AS location_id, label AS location_name FROM _int_latest WHERE list_name = 'location'),
dim_visa AS (SELECT k AS visa_id, label AS visa_category FROM _int_latest WHERE list_name = 'visa'),
dim_port AS (
  SELECT replace(k, '''', '') AS port_code, replace(label, '''', '') AS port_name
  FROM _text_latest WHERE list_name = 'port'
),
dim_address AS (SELECT k AS address_code, label AS address_name FROM _text_latest WHERE list_name = 'address'),
_airline_fields AS (
  SELECT
    NULLIF(regexp_extract(line, '^([^,]*)', 1), '') AS f1,
    NULLIF(regexp_extract(line, '^[^,]*,([^,]*)', 1), '') AS f2,
    NULLIF(regexp_extract(line, '^[^,]*,[^,]*,([^,]*)', 1), '') AS f3,
    NULLIF(regexp_extract(line, '^[^,]*,[^,]*,[^,]*,([^,]*)', 1), '') AS f4,
    NULLIF(regexp_extract(line, '^[^,]*,[^,]*,[^,]*,[^,]*,(.*)$', 1), '') AS f5
  FROM airline_csv_lines
  WHERE line_no <> 1 AND trim(line, {_WS}) <> ''
),
dim_airline AS (
  SELECT
    CASE WHEN f1 IS NULL OR f1 IN ('-', '\N') THEN 'unknown' ELSE f1 END AS airline_name,
    CASE WHEN f2 IS NULL OR f2 = '\N' THEN 'unknown' ELSE f2 END AS iata_designator,
    f3 AS digit_code, f4 AS icao_designator, f5 AS country_or_territory
  FROM _airline_fields
)"""

# The star a backfill of 2016 builds.
_STAR = r"""
staged AS (
  SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate,
    i94bir, i94visa, occup, gender, airline, fltno, visatype
  FROM cleaned WHERE date BETWEEN '20160101' AND '20161231'
),
visits AS (
  SELECT cicid AS visitor_id, i94cit AS cit_id, i94res AS res_id, i94port AS port_code,
    i94addr AS address_code, i94mode AS mode_id, i94visa AS visa_id, visatype, fltno,
    airline AS airline_iata, CAST(arrdate AS INTEGER) AS arrdate_id, CAST(depdate AS INTEGER) AS depdate_id
  FROM staged
),
fact AS (
  SELECT CAST(arrdate_id AS BIGINT) * 100000000 + row_number() OVER (
      PARTITION BY arrdate_id ORDER BY visitor_id, cit_id, res_id, port_code, address_code, mode_id,
      visa_id, visatype, fltno, airline_iata, depdate_id) AS event_id, *
  FROM visits
),
dim_time AS (
  SELECT DISTINCT CAST(d AS INTEGER) AS time_id, CAST(substr(d, 1, 4) AS INTEGER) AS time_year,
    CAST(substr(d, 5, 2) AS INTEGER) AS time_month, CAST(substr(d, 7, 2) AS INTEGER) AS time_day
  FROM (SELECT arrdate AS d FROM staged UNION SELECT depdate FROM staged)
),
_first_rows AS (
  SELECT cicid, i94bir, gender, occup,
    row_number() OVER (PARTITION BY cicid ORDER BY arrdate, i94bir, gender, occup) AS rn
  FROM staged
),
dim_visitor AS (
  SELECT visitor_id, age, gender, occup FROM stored_visitors
  UNION ALL
  SELECT CAST(cicid AS BIGINT), i94bir, gender, occup FROM _first_rows
  WHERE rn = 1 AND CAST(cicid AS BIGINT) NOT IN (SELECT visitor_id FROM stored_visitors)
),
fact_times AS (
  SELECT v.*, t.time_year AS year, t.time_month AS month
  FROM visits v JOIN (SELECT DISTINCT time_id, time_year, time_month FROM dim_time) t ON v.arrdate_id = t.time_id
),
valid_stays AS (
  SELECT *, date_diff('day', strptime(CAST(arrdate_id AS VARCHAR), '%Y%m%d'),
                       strptime(CAST(depdate_id AS VARCHAR), '%Y%m%d')) AS stay
  FROM fact_times
  WHERE depdate_id <> 19000101
    AND date_diff('day', strptime(CAST(arrdate_id AS VARCHAR), '%Y%m%d'),
                  strptime(CAST(depdate_id AS VARCHAR), '%Y%m%d')) >= 0
)"""

_WITH_CLEANED = "WITH" + _CLEANED
_WITH_LOOKUPS = "WITH" + _LOOKUPS
_WITH_STAR = "WITH" + _CLEANED + "," + _LOOKUPS + "," + _STAR

CLEAN_ARRIVALS_SQL = _WITH_CLEANED + "\nSELECT * FROM cleaned"

LAND_RAW_PARQUET_SQL = "SELECT * FROM arrivals_raw"

DAILY_ARRIVALS_SQL = _WITH_CLEANED + """
SELECT date, count(*) AS arrivals, count(DISTINCT cicid) AS visitors FROM cleaned GROUP BY date"""

DISTINCT_VISITOR_ROWS_SQL = _WITH_CLEANED + """
SELECT DISTINCT cicid AS visitor_id, i94bir AS age, gender, occup FROM cleaned"""

VISITOR_CONFLICTS_SQL = _WITH_CLEANED + """
SELECT cicid AS visitor_id, count(DISTINCT (i94bir, gender, occup)) AS variants, count(*) AS rows,
  min(i94bir) AS min_age, max(i94bir) AS max_age
FROM cleaned GROUP BY cicid HAVING count(DISTINCT (i94bir, gender, occup)) > 1"""

DUPLICATE_REPORT_SQL = _WITH_CLEANED + """,
raw_days AS (SELECT arrdate AS date, count(*) AS raw_rows FROM _texted GROUP BY arrdate),
clean_days AS (SELECT date, count(*) AS clean_rows FROM cleaned GROUP BY date)
SELECT c.date, r.raw_rows, c.clean_rows, r.raw_rows - c.clean_rows AS removed_rows
FROM clean_days c JOIN raw_days r ON r.date = c.date"""

LATE_ARRIVAL_DAYS_SQL = """
WITH days AS (
  SELECT strftime(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), '%Y%m%d') AS date, dtadfile
  FROM arrivals_raw
  WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND dtadfile IS NOT NULL
)
SELECT date, count(*) AS late_rows, min(dtadfile) AS first_filed, max(dtadfile) AS last_filed
FROM days WHERE dtadfile > '20160915' AND date <= '20160915' GROUP BY date"""

REBUILD_TIME_DIMENSION_SQL = _WITH_CLEANED + """
SELECT DISTINCT CAST(d AS INTEGER) AS time_id, CAST(substr(d, 1, 4) AS INTEGER) AS time_year,
  CAST(substr(d, 5, 2) AS INTEGER) AS time_month, CAST(substr(d, 7, 2) AS INTEGER) AS time_day
FROM (SELECT arrdate AS d FROM cleaned UNION SELECT depdate FROM cleaned)"""

REBUILD_VISITOR_DIMENSION_SQL = _WITH_CLEANED + """,
ranked AS (
  SELECT cicid, i94bir, gender, occup,
    row_number() OVER (PARTITION BY cicid ORDER BY arrdate, i94bir, gender, occup) AS rn
  FROM cleaned
)
SELECT CAST(cicid AS BIGINT) AS visitor_id, i94bir AS age, gender, occup FROM ranked WHERE rn = 1"""

STAGE_DAY_SQL = _WITH_CLEANED + """
SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode, i94addr, depdate,
  i94bir, i94visa, occup, gender, airline, fltno, visatype
FROM cleaned WHERE date = '20160401'"""

LOAD_TIME_DIMENSION_SQL = _WITH_CLEANED + """
SELECT DISTINCT CAST(d AS INTEGER) AS time_id, CAST(substr(d, 1, 4) AS INTEGER) AS time_year,
  CAST(substr(d, 5, 2) AS INTEGER) AS time_month, CAST(substr(d, 7, 2) AS INTEGER) AS time_day
FROM (SELECT arrdate AS d FROM cleaned WHERE date = '20160401'
      UNION SELECT depdate FROM cleaned WHERE date = '20160401')"""

LOAD_VISITOR_DIMENSION_SQL = _WITH_CLEANED + """,
ranked AS (
  SELECT cicid, i94bir, gender, occup,
    row_number() OVER (PARTITION BY cicid ORDER BY i94bir, gender, occup) AS rn
  FROM cleaned WHERE date = '20160401'
)
SELECT visitor_id, age, gender, occup FROM stored_visitors
UNION ALL
SELECT CAST(cicid AS BIGINT), i94bir, gender, occup FROM ranked
WHERE rn = 1 AND CAST(cicid AS BIGINT) NOT IN (SELECT visitor_id FROM stored_visitors)"""

LOAD_FACT_DAY_SQL = _WITH_CLEANED + """,
visits AS (
  SELECT cicid AS visitor_id, i94cit AS cit_id, i94res AS res_id, i94port AS port_code,
    i94addr AS address_code, i94mode AS mode_id, i94visa AS visa_id, visatype, fltno,
    airline AS airline_iata, CAST(arrdate AS INTEGER) AS arrdate_id, CAST(depdate AS INTEGER) AS depdate_id
  FROM cleaned WHERE date = '20160401'
)
SELECT CAST(arrdate_id AS BIGINT) * 100000000 + row_number() OVER (
    PARTITION BY arrdate_id ORDER BY visitor_id, cit_id, res_id, port_code, address_code, mode_id,
    visa_id, visatype, fltno, airline_iata, depdate_id) AS event_id, *
FROM visits"""

LOAD_STAR_DAY_SQL = LOAD_FACT_DAY_SQL

BACKFILL_STAR_SQL = _WITH_STAR + "\nSELECT * FROM fact"

CONFORM_ADDRESS_CODES_SQL = "WITH" + _CLEANED + "," + _LOOKUPS + """
SELECT cicid, i94yr, i94mon, i94cit, i94res, i94port, arrdate, i94mode,
  CASE WHEN i94addr IN (SELECT address_code FROM dim_address) THEN i94addr ELSE '99' END AS i94addr,
  depdate, i94bir, i94visa, occup, gender, airline, fltno, visatype, year, month, date
FROM cleaned"""

BUILD_MODE_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_mode"
BUILD_LOCATION_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_location"
BUILD_PORT_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_port"
BUILD_ADDRESS_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_address"
BUILD_VISA_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_visa"
BUILD_AIRLINE_LOOKUP_SQL = _WITH_LOOKUPS + "\nSELECT * FROM dim_airline"

EXPORT_LOOKUPS_JSON_SQL = _WITH_LOOKUPS + """
SELECT 'dim_mode' AS lookup, CAST(mode_id AS VARCHAR) AS code, mode_name AS label FROM dim_mode
UNION ALL SELECT 'dim_location', CAST(location_id AS VARCHAR), location_name FROM dim_location
UNION ALL SELECT 'dim_port', port_code, port_name FROM dim_port
UNION ALL SELECT 'dim_address', address_code, address_name FROM dim_address
UNION ALL SELECT 'dim_visa', CAST(visa_id AS VARCHAR), visa_category FROM dim_visa
UNION ALL SELECT 'dim_airline', iata_designator, airline_name FROM dim_airline"""

NORMALIZE_CODE_KEYS_SQL = _WITH_LOOKUPS + r"""
SELECT lookup, code, min(name) AS name, count(*) AS raw_codes FROM (
  SELECT 'port' AS lookup, regexp_replace(port_code, '^\s+|[\s*]+$', '', 'g') AS code, port_name AS name
  FROM dim_port
  UNION ALL
  SELECT 'airline', regexp_replace(iata_designator, '^\s+|[\s*]+$', '', 'g'), airline_name FROM dim_airline
) GROUP BY lookup, code"""

AVERAGE_STAY_SQL = _WITH_STAR + """
SELECT count(*) AS stays, avg(stay) AS mean_days FROM valid_stays
WHERE arrdate_id BETWEEN 20160400 AND 20160499"""

BUSINESS_VISITORS_SQL = _WITH_STAR + """
SELECT count(DISTINCT visitor_id) AS visitors FROM fact_times
WHERE year = 2016 AND visa_id IN (SELECT visa_id FROM dim_visa WHERE visa_category = 'Business')"""

TOP_AIRLINE_SQL = _WITH_STAR + """,
counts AS (
  SELECT airline_iata, count(DISTINCT visitor_id) AS visitors FROM fact_times
  WHERE year = 2016 AND month = 4 AND airline_iata <> 'unknown' GROUP BY airline_iata
),
best AS (SELECT * FROM counts ORDER BY visitors DESC, airline_iata LIMIT 1)
SELECT b.airline_iata,
  (SELECT min(airline_name) FROM dim_airline a WHERE a.iata_designator = b.airline_iata) AS airline_name,
  b.visitors
FROM best b"""

TOP_PORTS_SQL = _WITH_STAR + """,
counts AS (
  SELECT port_code, count(DISTINCT visitor_id) AS visitors FROM fact_times
  WHERE year = 2016 AND port_code NOT IN ('XXX', '888', 'UNK') GROUP BY port_code
),
ranked AS (
  SELECT CAST(row_number() OVER (ORDER BY visitors DESC, port_code) AS INTEGER) AS rank, port_code, visitors
  FROM counts
)
SELECT r.rank, r.port_code,
  (SELECT min(port_name) FROM dim_port p WHERE p.port_code = r.port_code) AS port_name, r.visitors
FROM ranked r WHERE r.rank <= 3"""

VISITOR_AGE_PROFILE_SQL = _WITH_STAR + """
SELECT CAST(CASE WHEN age BETWEEN 0 AND 119 THEN (age // 10) * 10 ELSE -1 END AS INTEGER) AS age_band,
  gender, count(DISTINCT visitor_id) AS visitors
FROM dim_visitor GROUP BY ALL"""

REPEAT_VISITORS_SQL = _WITH_STAR + """
SELECT visitor_id, count(*) AS visits, min(arrdate_id) AS first_arrival, max(arrdate_id) AS last_arrival,
  count(DISTINCT port_code) AS ports
FROM visits GROUP BY visitor_id HAVING count(*) > 1"""

PORT_STATE_FLOWS_SQL = _WITH_STAR + """
SELECT port_code, address_code, count(*) AS arrivals, count(DISTINCT visitor_id) AS visitors
FROM fact_times WHERE year = 2016 GROUP BY port_code, address_code"""

MODE_MIX_BY_MONTH_SQL = _WITH_STAR + """,
counts AS (SELECT year, month, mode_id, count(*) AS arrivals FROM fact_times GROUP BY ALL)
SELECT c.year, c.month, c.mode_id,
  (SELECT min(mode_name) FROM dim_mode m WHERE m.mode_id = c.mode_id) AS mode_name,
  c.arrivals, c.arrivals / sum(c.arrivals) OVER (PARTITION BY c.year, c.month) AS share
FROM counts c"""

BUSIEST_DAYS_PER_PORT_SQL = _WITH_STAR + """,
daily AS (SELECT port_code, arrdate_id, count(*) AS arrivals FROM visits GROUP BY ALL),
ranked AS (
  SELECT port_code, CAST(row_number() OVER (PARTITION BY port_code ORDER BY arrivals DESC, arrdate_id)
    AS INTEGER) AS rank, arrdate_id, arrivals FROM daily
)
SELECT * FROM ranked WHERE rank <= 3"""

ARRIVAL_ROLLUP_SQL = _WITH_STAR + """
SELECT CAST(3 - bit_count(CAST(GROUPING(month, mode_id, visa_id) AS INTEGER)) AS INTEGER) AS level,
  month, mode_id, visa_id, count(*) AS arrivals
FROM fact_times WHERE year = 2016 GROUP BY ROLLUP (month, mode_id, visa_id)"""

STAY_LENGTH_HISTOGRAM_SQL = _WITH_STAR + """,
buckets(bucket, lo, hi) AS (VALUES ('0', 0, 0), ('1-3', 1, 3), ('4-7', 4, 7), ('8-14', 8, 14),
  ('15-30', 15, 30), ('31-90', 31, 90), ('91-180', 91, 180), ('181-365', 181, 365), ('366+', 366, NULL))
SELECT b.bucket, count(s.stay) AS facts
FROM buckets b LEFT JOIN (SELECT stay FROM valid_stays WHERE year = 2016) s
  ON s.stay >= b.lo AND (b.hi IS NULL OR s.stay <= b.hi)
GROUP BY b.bucket"""

STAY_LENGTH_BY_VISA_SQL = _WITH_STAR + """,
stats AS (
  SELECT visa_id, mode_id, count(*) AS stays, avg(stay) AS mean_days,
    CAST(min(stay) AS INTEGER) AS min_days, CAST(max(stay) AS INTEGER) AS max_days
  FROM valid_stays WHERE year = 2016 GROUP BY visa_id, mode_id
)
SELECT s.visa_id, s.mode_id,
  (SELECT min(visa_category) FROM dim_visa v WHERE v.visa_id = s.visa_id) AS visa_category,
  (SELECT min(mode_name) FROM dim_mode m WHERE m.mode_id = s.mode_id) AS mode_name,
  s.stays, s.mean_days, s.min_days, s.max_days
FROM stats s"""

MONTHLY_PORT_VISITORS_SQL = _WITH_STAR + """,
counts AS (
  SELECT year, month, port_code, count(*) AS arrivals, count(DISTINCT visitor_id) AS visitors
  FROM fact_times GROUP BY ALL
)
SELECT c.year, c.month, c.port_code,
  (SELECT min(port_name) FROM dim_port p WHERE p.port_code = c.port_code) AS port_name,
  c.arrivals, c.visitors
FROM counts c"""

ARRIVALS_BY_COUNTRY_SQL = _WITH_STAR + """,
counts AS (
  SELECT year, month, cit_id, count(*) AS arrivals, count(DISTINCT visitor_id) AS visitors,
    count(*) FILTER (WHERE res_id <> cit_id) AS resident_elsewhere
  FROM fact_times GROUP BY ALL
)
SELECT c.year, c.month, c.cit_id,
  (SELECT min(location_name) FROM dim_location l WHERE l.location_id = c.cit_id) AS country_name,
  c.arrivals, c.visitors, c.resident_elsewhere
FROM counts c"""

AIRLINE_MONTHLY_SHARE_SQL = _WITH_STAR + """,
flown AS (SELECT * FROM fact_times WHERE airline_iata <> 'unknown'),
per_airline AS (SELECT year, month, airline_iata, count(DISTINCT visitor_id) AS visitors FROM flown GROUP BY ALL),
per_month AS (SELECT year, month, count(DISTINCT visitor_id) AS total FROM flown GROUP BY ALL)
SELECT a.year, a.month, a.airline_iata, a.visitors, a.visitors / m.total AS share
FROM per_airline a JOIN per_month m USING (year, month)"""

DENORMALIZE_VISITS_SQL = _WITH_STAR + """,
v1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY visitor_id
       ORDER BY age NULLS FIRST, gender NULLS FIRST, occup NULLS FIRST) AS rn FROM dim_visitor) WHERE rn = 1),
l1 AS (SELECT location_id, min(location_name) AS location_name FROM dim_location GROUP BY ALL),
p1 AS (SELECT port_code, min(port_name) AS port_name FROM dim_port GROUP BY ALL),
a1 AS (SELECT address_code, min(address_name) AS address_name FROM dim_address GROUP BY ALL),
m1 AS (SELECT mode_id, min(mode_name) AS mode_name FROM dim_mode GROUP BY ALL),
s1 AS (SELECT visa_id, min(visa_category) AS visa_category FROM dim_visa GROUP BY ALL),
r1 AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY iata_designator ORDER BY airline_name NULLS FIRST,
       digit_code NULLS FIRST, icao_designator NULLS FIRST, country_or_territory NULLS FIRST) AS rn
       FROM dim_airline) WHERE rn = 1)
SELECT f.event_id, v1.age, v1.gender, v1.occup, lc.location_name AS cit_name, lr.location_name AS res_name,
  p1.port_name, a1.address_name, m1.mode_name, s1.visa_category, r1.airline_name,
  ta.time_year AS arr_year, ta.time_month AS arr_month, ta.time_day AS arr_day,
  td.time_year AS dep_year, td.time_month AS dep_month, td.time_day AS dep_day
FROM fact f
LEFT JOIN v1 ON v1.visitor_id = f.visitor_id
LEFT JOIN l1 lc ON lc.location_id = f.cit_id
LEFT JOIN l1 lr ON lr.location_id = f.res_id
LEFT JOIN p1 ON p1.port_code = f.port_code
LEFT JOIN a1 ON a1.address_code = f.address_code
LEFT JOIN m1 ON m1.mode_id = f.mode_id
LEFT JOIN s1 ON s1.visa_id = f.visa_id
LEFT JOIN r1 ON r1.iata_designator = f.airline_iata
LEFT JOIN dim_time ta ON ta.time_id = f.arrdate_id
LEFT JOIN dim_time td ON td.time_id = f.depdate_id"""

RECONCILE_ROW_COUNTS_SQL = _WITH_STAR + """,
src AS (SELECT date, count(*) AS n FROM cleaned GROUP BY date),
ld AS (SELECT CAST(arrdate_id AS VARCHAR) AS date, count(*) AS n FROM fact GROUP BY ALL)
SELECT COALESCE(src.date, ld.date) AS date, COALESCE(src.n, 0) AS source_rows, COALESCE(ld.n, 0) AS loaded_rows,
  COALESCE(src.n, 0) = COALESCE(ld.n, 0) AS matched
FROM src FULL OUTER JOIN ld ON src.date = ld.date"""

# Foreign keys as (fact column, dimension key values as text).
_FK_KEYS = """,
fk_keys(column_name, code) AS (
  SELECT 'visitor_id', CAST(visitor_id AS VARCHAR) FROM dim_visitor
  UNION SELECT 'cit_id', CAST(location_id AS VARCHAR) FROM dim_location
  UNION SELECT 'res_id', CAST(location_id AS VARCHAR) FROM dim_location
  UNION SELECT 'port_code', port_code FROM dim_port
  UNION SELECT 'address_code', address_code FROM dim_address
  UNION SELECT 'mode_id', CAST(mode_id AS VARCHAR) FROM dim_mode
  UNION SELECT 'visa_id', CAST(visa_id AS VARCHAR) FROM dim_visa
  UNION SELECT 'airline_iata', iata_designator FROM dim_airline
  UNION SELECT 'arrdate_id', CAST(time_id AS VARCHAR) FROM dim_time
  UNION SELECT 'depdate_id', CAST(time_id AS VARCHAR) FROM dim_time
),
fk_values(column_name, code) AS (
  SELECT 'visitor_id', CAST(visitor_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'cit_id', CAST(cit_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'res_id', CAST(res_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'port_code', port_code FROM fact
  UNION ALL SELECT 'address_code', address_code FROM fact
  UNION ALL SELECT 'mode_id', CAST(mode_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'visa_id', CAST(visa_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'airline_iata', airline_iata FROM fact
  UNION ALL SELECT 'arrdate_id', CAST(arrdate_id AS VARCHAR) FROM fact
  UNION ALL SELECT 'depdate_id', CAST(depdate_id AS VARCHAR) FROM fact
),
orphans AS (
  SELECT column_name, code, count(*) AS facts FROM fk_values v
  WHERE code IS NOT NULL
    AND NOT EXISTS (SELECT 1 FROM fk_keys k WHERE k.column_name = v.column_name AND k.code = v.code)
  GROUP BY column_name, code
)"""

ORPHAN_CODE_REPORT_SQL = _WITH_STAR + _FK_KEYS + "\nSELECT column_name, code, facts FROM orphans"

CHECK_FOREIGN_KEYS_SQL = _WITH_STAR + _FK_KEYS + """,
fk_names(column_name) AS (VALUES ('visitor_id'), ('cit_id'), ('res_id'), ('port_code'), ('address_code'),
  ('mode_id'), ('visa_id'), ('airline_iata'), ('arrdate_id'), ('depdate_id'))
SELECT 'foreign_key' AS "check", 'fact_visit_event' AS table_name, n.column_name,
  CAST(COALESCE(sum(o.facts), 0) AS BIGINT) AS observed, COALESCE(sum(o.facts), 0) = 0 AS passed
FROM fk_names n LEFT JOIN orphans o ON o.column_name = n.column_name
GROUP BY n.column_name"""

CHECK_NOT_EMPTY_SQL = _WITH_STAR + """
SELECT 'not_empty' AS "check", table_name, CAST(NULL AS VARCHAR) AS column_name, observed, observed >= 1 AS passed
FROM (
  SELECT 'dim_mode' AS table_name, count(*) AS observed FROM dim_mode
  UNION ALL SELECT 'dim_location', count(*) FROM dim_location
  UNION ALL SELECT 'dim_port', count(*) FROM dim_port
  UNION ALL SELECT 'dim_address', count(*) FROM dim_address
  UNION ALL SELECT 'dim_visa', count(*) FROM dim_visa
  UNION ALL SELECT 'dim_airline', count(*) FROM dim_airline
  UNION ALL SELECT 'dim_visitor', count(*) FROM dim_visitor
  UNION ALL SELECT 'dim_time', count(*) FROM dim_time
  UNION ALL SELECT 'fact_visit_event', count(*) FROM fact
)"""

CHECK_VISITOR_MATCH_SQL = _WITH_STAR + """,
vc AS (SELECT visitor_id, count(*) AS n FROM dim_visitor GROUP BY visitor_id)
SELECT 'visitor_match' AS "check", 'fact_visit_event' AS table_name, 'visitor_id' AS column_name,
  count(*) AS observed, count(*) = 0 AS passed
FROM fact f LEFT JOIN vc ON vc.visitor_id = f.visitor_id
WHERE vc.n IS NULL OR vc.n <> 1"""

CHECK_PRIMARY_KEYS_SQL = _WITH_STAR + """,
dupes AS (
  SELECT 'dim_mode' AS table_name, 'mode_id' AS column_name,
    (SELECT count(*) FROM (SELECT mode_id FROM dim_mode GROUP BY mode_id HAVING count(*) > 1)) AS observed
  UNION ALL SELECT 'dim_location', 'location_id',
    (SELECT count(*) FROM (SELECT location_id FROM dim_location GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_port', 'port_code',
    (SELECT count(*) FROM (SELECT port_code FROM dim_port GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_address', 'address_code',
    (SELECT count(*) FROM (SELECT address_code FROM dim_address GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_visa', 'visa_id',
    (SELECT count(*) FROM (SELECT visa_id FROM dim_visa GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_airline', 'iata_designator',
    (SELECT count(*) FROM (SELECT iata_designator FROM dim_airline GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_visitor', 'visitor_id',
    (SELECT count(*) FROM (SELECT visitor_id FROM dim_visitor GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'dim_time', 'time_id',
    (SELECT count(*) FROM (SELECT time_id FROM dim_time GROUP BY 1 HAVING count(*) > 1))
  UNION ALL SELECT 'fact_visit_event', 'event_id',
    (SELECT count(*) FROM (SELECT event_id FROM fact GROUP BY 1 HAVING count(*) > 1))
)
SELECT 'primary_key' AS "check", table_name, column_name, observed, observed = 0 AS passed FROM dupes"""

SLICE_CODE_LIST_SQL = r"""
WITH s AS (
  SELECT list_name, line_no,
    trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS t FROM code_list_lines
),
cut AS (
  SELECT list_name, line_no,
    CASE list_name WHEN 'mode' THEN t[1:1] WHEN 'location' THEN t[1:3] WHEN 'port' THEN t[2:4]
      WHEN 'address' THEN t[2:3] WHEN 'visa' THEN t[1:1] END AS raw_key,
    CASE list_name WHEN 'mode' THEN t[6:length(t) - 1] WHEN 'location' THEN t[9:length(t) - 1]
      WHEN 'port' THEN t[10:length(t) - 1] WHEN 'address' THEN t[7:length(t) - 1]
      WHEN 'visa' THEN t[6:length(t) - 1] END AS raw_label
  FROM s
),
keyed AS (
  SELECT list_name, line_no,
    CASE WHEN list_name IN ('mode', 'location', 'visa') THEN
      CASE WHEN regexp_matches(trim(raw_key, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                               '^[+-]?[0-9]+$')
           THEN CAST(TRY_CAST(trim(raw_key, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))
                     AS INTEGER) AS VARCHAR) END
    ELSE raw_key END AS key,
    trim(raw_label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS label
  FROM cut
)
SELECT list_name, key, arg_max(label, line_no) AS label FROM keyed
WHERE key IS NOT NULL AND key <> '' GROUP BY list_name, key"""

CLEAN_NEW_FILINGS_SQL = CLEAN_ARRIVALS_SQL

RELOAD_LATE_DAYS_SQL = _WITH_STAR + """,
late AS (
  SELECT DISTINCT strftime(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), '%Y%m%d') AS date
  FROM arrivals_raw
  WHERE arrdate IS NOT NULL AND NOT isnan(arrdate) AND dtadfile IS NOT NULL AND dtadfile > '20160915'
    AND strftime(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), '%Y%m%d') <= '20160915'
)
SELECT * FROM fact WHERE CAST(arrdate_id AS VARCHAR) IN (SELECT date FROM late)"""

CHECK_COLUMN_RULES_SQL = _WITH_STAR + """,
rules AS (
  SELECT 'not_null' AS "check", 'dim_mode' AS table_name, 'mode_id' AS column_name,
    count(*) FILTER (WHERE mode_id IS NULL) AS observed FROM dim_mode
  UNION ALL SELECT 'not_null', 'dim_mode', 'mode_name', count(*) FILTER (WHERE mode_name IS NULL) FROM dim_mode
  UNION ALL SELECT 'max_length', 'dim_mode', 'mode_name', count(*) FILTER (WHERE octet_length(encode(mode_name)) > 256) FROM dim_mode
  UNION ALL SELECT 'not_null', 'dim_location', 'location_id', count(*) FILTER (WHERE location_id IS NULL) FROM dim_location
  UNION ALL SELECT 'not_null', 'dim_location', 'location_name', count(*) FILTER (WHERE location_name IS NULL) FROM dim_location
  UNION ALL SELECT 'max_length', 'dim_location', 'location_name', count(*) FILTER (WHERE octet_length(encode(location_name)) > 256) FROM dim_location
  UNION ALL SELECT 'not_null', 'dim_port', 'port_code', count(*) FILTER (WHERE port_code IS NULL) FROM dim_port
  UNION ALL SELECT 'max_length', 'dim_port', 'port_code', count(*) FILTER (WHERE octet_length(encode(port_code)) > 256) FROM dim_port
  UNION ALL SELECT 'not_null', 'dim_port', 'port_name', count(*) FILTER (WHERE port_name IS NULL) FROM dim_port
  UNION ALL SELECT 'max_length', 'dim_port', 'port_name', count(*) FILTER (WHERE octet_length(encode(port_name)) > 256) FROM dim_port
  UNION ALL SELECT 'not_null', 'dim_address', 'address_code', count(*) FILTER (WHERE address_code IS NULL) FROM dim_address
  UNION ALL SELECT 'max_length', 'dim_address', 'address_code', count(*) FILTER (WHERE octet_length(encode(address_code)) > 256) FROM dim_address
  UNION ALL SELECT 'not_null', 'dim_address', 'address_name', count(*) FILTER (WHERE address_name IS NULL) FROM dim_address
  UNION ALL SELECT 'max_length', 'dim_address', 'address_name', count(*) FILTER (WHERE octet_length(encode(address_name)) > 256) FROM dim_address
  UNION ALL SELECT 'not_null', 'dim_visa', 'visa_id', count(*) FILTER (WHERE visa_id IS NULL) FROM dim_visa
  UNION ALL SELECT 'not_null', 'dim_visa', 'visa_category', count(*) FILTER (WHERE visa_category IS NULL) FROM dim_visa
  UNION ALL SELECT 'max_length', 'dim_visa', 'visa_category', count(*) FILTER (WHERE octet_length(encode(visa_category)) > 256) FROM dim_visa
  UNION ALL SELECT 'max_length', 'dim_airline', 'airline_name', count(*) FILTER (WHERE octet_length(encode(airline_name)) > 256) FROM dim_airline
  UNION ALL SELECT 'not_null', 'dim_airline', 'iata_designator', count(*) FILTER (WHERE iata_designator IS NULL) FROM dim_airline
  UNION ALL SELECT 'max_length', 'dim_airline', 'iata_designator', count(*) FILTER (WHERE octet_length(encode(iata_designator)) > 256) FROM dim_airline
  UNION ALL SELECT 'max_length', 'dim_airline', 'digit_code', count(*) FILTER (WHERE octet_length(encode(digit_code)) > 256) FROM dim_airline
  UNION ALL SELECT 'max_length', 'dim_airline', 'icao_designator', count(*) FILTER (WHERE octet_length(encode(icao_designator)) > 256) FROM dim_airline
  UNION ALL SELECT 'max_length', 'dim_airline', 'country_or_territory', count(*) FILTER (WHERE octet_length(encode(country_or_territory)) > 256) FROM dim_airline
  UNION ALL SELECT 'not_null', 'dim_visitor', 'visitor_id', count(*) FILTER (WHERE visitor_id IS NULL) FROM dim_visitor
  UNION ALL SELECT 'not_null', 'dim_visitor', 'age', count(*) FILTER (WHERE age IS NULL) FROM dim_visitor
  UNION ALL SELECT 'max_length', 'dim_visitor', 'gender', count(*) FILTER (WHERE octet_length(encode(gender)) > 256) FROM dim_visitor
  UNION ALL SELECT 'max_length', 'dim_visitor', 'occup', count(*) FILTER (WHERE octet_length(encode(occup)) > 256) FROM dim_visitor
  UNION ALL SELECT 'not_null', 'dim_time', 'time_id', count(*) FILTER (WHERE time_id IS NULL) FROM dim_time
  UNION ALL SELECT 'not_null', 'dim_time', 'time_year', count(*) FILTER (WHERE time_year IS NULL) FROM dim_time
  UNION ALL SELECT 'not_null', 'dim_time', 'time_month', count(*) FILTER (WHERE time_month IS NULL) FROM dim_time
  UNION ALL SELECT 'not_null', 'dim_time', 'time_day', count(*) FILTER (WHERE time_day IS NULL) FROM dim_time
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'event_id', count(*) FILTER (WHERE event_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'visitor_id', count(*) FILTER (WHERE visitor_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'cit_id', count(*) FILTER (WHERE cit_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'res_id', count(*) FILTER (WHERE res_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'port_code', count(*) FILTER (WHERE port_code IS NULL) FROM fact
  UNION ALL SELECT 'max_length', 'fact_visit_event', 'port_code', count(*) FILTER (WHERE octet_length(encode(port_code)) > 256) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'address_code', count(*) FILTER (WHERE address_code IS NULL) FROM fact
  UNION ALL SELECT 'max_length', 'fact_visit_event', 'address_code', count(*) FILTER (WHERE octet_length(encode(address_code)) > 256) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'mode_id', count(*) FILTER (WHERE mode_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'visa_id', count(*) FILTER (WHERE visa_id IS NULL) FROM fact
  UNION ALL SELECT 'max_length', 'fact_visit_event', 'visatype', count(*) FILTER (WHERE octet_length(encode(visatype)) > 256) FROM fact
  UNION ALL SELECT 'max_length', 'fact_visit_event', 'fltno', count(*) FILTER (WHERE octet_length(encode(fltno)) > 256) FROM fact
  UNION ALL SELECT 'max_length', 'fact_visit_event', 'airline_iata', count(*) FILTER (WHERE octet_length(encode(airline_iata)) > 256) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'arrdate_id', count(*) FILTER (WHERE arrdate_id IS NULL) FROM fact
  UNION ALL SELECT 'not_null', 'fact_visit_event', 'depdate_id', count(*) FILTER (WHERE depdate_id IS NULL) FROM fact
)
SELECT "check", table_name, column_name, observed, observed = 0 AS passed FROM rules"""

STREAM_CLEAN_ARRIVALS_SQL = CLEAN_ARRIVALS_SQL

STREAM_LOAD_FACTS_SQL = BACKFILL_STAR_SQL

STREAM_ARRIVAL_TIMELINESS_SQL = """
WITH marked AS (
  SELECT
    CASE WHEN arrdate IS NULL OR isnan(arrdate) THEN '19000101'
         ELSE strftime(DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER), '%Y%m%d') END AS date,
    COALESCE(date_diff('day', DATE '1960-01-01' + CAST(trunc(arrdate) AS INTEGER),
                       TRY_CAST(try_strptime(dtadfile, '%Y%m%d') AS DATE)) <= 7, false) AS on_time
  FROM arrivals_raw
)
SELECT date, count(*) FILTER (WHERE on_time) AS on_time_rows, count(*) FILTER (WHERE NOT on_time) AS late_rows
FROM marked GROUP BY date"""

STREAM_PORT_VISITORS_SQL = _WITH_CLEANED + """
SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, CAST(substr(date, 5, 2) AS INTEGER) AS month,
  i94port AS port_code, count(*) AS arrivals, count(DISTINCT cicid) AS visitors
FROM cleaned WHERE date <> '19000101' GROUP BY ALL"""

DISTINCT_ARRIVAL_DATES_SQL = _WITH_CLEANED + """
SELECT DISTINCT CAST(arrdate AS INTEGER) AS time_id, CAST(substr(arrdate, 1, 4) AS INTEGER) AS time_year,
  CAST(substr(arrdate, 5, 2) AS INTEGER) AS time_month, CAST(substr(arrdate, 7, 2) AS INTEGER) AS time_day
FROM cleaned"""

DISTINCT_DEPARTURE_DATES_SQL = _WITH_CLEANED + """
SELECT DISTINCT CAST(depdate AS INTEGER) AS time_id, CAST(substr(depdate, 1, 4) AS INTEGER) AS time_year,
  CAST(substr(depdate, 5, 2) AS INTEGER) AS time_month, CAST(substr(depdate, 7, 2) AS INTEGER) AS time_day
FROM cleaned"""

JOIN_FACT_VISITOR_SQL = _WITH_STAR + """
SELECT v.visitor_id, v.arrdate_id, v.port_code, d.age, d.gender, d.occup
FROM visits v JOIN dim_visitor d ON d.visitor_id = v.visitor_id"""

LOAD_WINDOW_REPORT_SQL = """
WITH tasks AS (
    SELECT load_date, step, start_ms, start_ms // 86400000 AS night,
           CASE WHEN end_ms >= start_ms THEN end_ms END AS ended
    FROM load_step_log WHERE start_ms IS NOT NULL
)
SELECT load_date, strftime(DATE '1970-01-01' + CAST(night AS INT), '%Y%m%d') AS night, step,
       min(start_ms) AS first_start_ms, max(ended) AS last_end_ms, max(ended) - min(start_ms) AS wall_ms,
       count(*) - count(ended) AS open_tasks, max(ended) <= tasks.night * 86400000 + 7 * 3600000 AS in_window
FROM tasks GROUP BY load_date, tasks.night, step
"""

BUILD_VISITOR_HISTORY_SQL = _WITH_CLEANED + """,
days AS (
  SELECT DISTINCT ON (cicid, date) cicid, date, i94bir, gender, occup
  FROM cleaned WHERE date <> '19000101' ORDER BY cicid, date, i94bir, gender, occup
),
marked AS (
  SELECT *, lag((i94bir, gender, occup)) OVER (PARTITION BY cicid ORDER BY date) AS before FROM days
),
versions AS (SELECT * FROM marked WHERE before IS NULL OR before <> (i94bir, gender, occup))
SELECT cicid AS visitor_id, row_number() OVER (PARTITION BY cicid ORDER BY date) AS version, i94bir AS age,
  gender, occup, date AS valid_from, lead(date) OVER (PARTITION BY cicid ORDER BY date) AS valid_to
FROM versions"""

VISITORS_PRESENT_SQL = _WITH_CLEANED + """,
stays AS (
  SELECT cicid, arrdate, depdate FROM cleaned WHERE arrdate <> '19000101' AND depdate <> '19000101' AND depdate >= arrdate
),
calendar AS (
  SELECT strftime(d, '%Y%m%d') AS date FROM generate_series(DATE '2016-01-01', DATE '2016-12-31', INTERVAL 1 DAY) t(d)
)
SELECT date, count(*) FILTER (arrdate = date) AS arrivals, count(*) FILTER (depdate = date) AS departures,
  count(DISTINCT cicid) AS visitors
FROM calendar LEFT JOIN stays ON arrdate <= date AND depdate >= date GROUP BY date"""

OVERSTAY_REPORT_SQL = _WITH_CLEANED + """,
visits AS (SELECT DISTINCT * FROM (SELECT * EXCLUDE (arrdays, depdays) FROM _texted)),
limits AS (
  SELECT *, CASE WHEN regexp_full_match(dtaddto, '[0-9]{8}')
                 THEN strftime(try_strptime(dtaddto, '%m%d%Y'), '%Y%m%d') END AS until
  FROM visits
)
SELECT visatype, count(*) AS visits,
  count(*) FILTER (dtaddto = 'D/S') AS no_limit,
  count(*) FILTER (until IS NULL AND dtaddto IS DISTINCT FROM 'D/S') AS unclear,
  count(*) FILTER (depdate <> '19000101' AND depdate > until) AS left_late,
  count(*) FILTER (depdate = '19000101' AND until < '20161231') AS not_left,
  count(*) FILTER (CASE WHEN depdate = '19000101' THEN until >= '20161231' ELSE depdate <= until END) AS within_limit
FROM limits GROUP BY visatype"""

_NUMBER_PROFILE = """
SELECT '{c}' AS column_name, count(*) FILTER ({c} IS NULL) AS null_rows, count(*) FILTER (isnan({c})) AS nan_rows,
  0 AS blank_rows, count(DISTINCT {c}) AS distinct_values, min({c}) FILTER (NOT isnan({c})) AS min_number,
  max({c}) FILTER (NOT isnan({c})) AS max_number, NULL AS longest_text FROM arrivals_raw"""

_TEXT_PROFILE = """
SELECT '{c}', count(*) FILTER ({c} IS NULL), 0, count(*) FILTER (trim({c}, ' ') = ''), count(DISTINCT {c}),
  NULL, NULL, max(length({c})) FROM arrivals_raw"""

PROFILE_RAW_ARRIVALS_SQL = " UNION ALL ".join(
    (_TEXT_PROFILE if f.dataType.simpleString() == "string" else _NUMBER_PROFILE).format(c=f.name)
    for f in RAW_ARRIVAL_SCHEMA.fields
)

VISITS_AS_OF_ARRIVAL_SQL = f"""
SELECT f.event_id, f.visitor_id, f.arrdate_id, h.version, h.age, h.gender, h.occup
FROM ({BACKFILL_STAR_SQL}) f LEFT JOIN ({BUILD_VISITOR_HISTORY_SQL}) h
ON f.visitor_id = h.visitor_id AND f.arrdate_id >= CAST(h.valid_from AS INTEGER)
  AND (h.valid_to IS NULL OR f.arrdate_id < CAST(h.valid_to AS INTEGER))"""

OVERLAPPING_STAYS_SQL = f"""
WITH stays AS (
  SELECT event_id, visitor_id, arrdate_id, depdate_id FROM ({BACKFILL_STAR_SQL})
  WHERE depdate_id <> 19000101 AND depdate_id > arrdate_id AND visitor_id <> -1
)
SELECT a.event_id, a.visitor_id, a.arrdate_id, a.depdate_id, count(*) AS overlaps
FROM stays a JOIN stays b ON a.visitor_id = b.visitor_id AND a.event_id <> b.event_id
  AND a.arrdate_id < b.depdate_id AND b.arrdate_id < a.depdate_id
GROUP BY ALL"""

STAY_SURVIVAL_SQL = f"""
WITH stays AS (
  SELECT visa_id, depdate_id <> 19000101 AND depdate_id <= 20161231 AS has_ended,
    date_diff('day', strptime(CAST(arrdate_id AS VARCHAR), '%Y%m%d'),
      strptime(CAST(CASE WHEN depdate_id <> 19000101 AND depdate_id <= 20161231 THEN depdate_id ELSE 20161231 END AS VARCHAR), '%Y%m%d')) AS days
  FROM ({BACKFILL_STAR_SQL}) WHERE arrdate_id <= 20161231 AND (depdate_id = 19000101 OR depdate_id >= arrdate_id)
),
ends AS (
  SELECT e.visa_id, e.days, (SELECT count(*) FROM stays s WHERE s.visa_id = e.visa_id AND s.days >= e.days) AS at_risk, e.ended
  FROM (SELECT visa_id, days, count(*) AS ended FROM stays WHERE has_ended GROUP BY ALL) e
)
SELECT visa_id, days, at_risk, ended, product(1 - ended / at_risk) OVER (PARTITION BY visa_id ORDER BY days) AS staying FROM ends"""

INCOMPLETE_ARRIVAL_DAYS_SQL = "WITH" + _CLEANED.replace("FROM arrivals_raw", "FROM arrivals_raw WHERE dtadfile <= '20160915'") + """,
counts AS (
  SELECT i94port AS port_code, strptime(date, '%Y%m%d') AS day, count(*) AS n
  FROM cleaned WHERE date BETWEEN '20160101' AND '20160915' GROUP BY ALL
),
grid AS (
  SELECT p.port_code, d.day, coalesce(c.n, 0) AS arrivals
  FROM (SELECT DISTINCT port_code FROM counts) p
  CROSS JOIN (SELECT unnest(generate_series(TIMESTAMP '2016-01-01', TIMESTAMP '2016-09-15', INTERVAL 1 DAY)) AS day) d
  LEFT JOIN counts c ON c.port_code = p.port_code AND c.day = d.day
),
compared AS (
  SELECT g.port_code, g.day, g.arrivals, median(e.arrivals) AS expected, list(e.arrivals) FILTER (e.arrivals IS NOT NULL) AS earlier
  FROM grid g LEFT JOIN grid e ON e.port_code = g.port_code AND date_diff('day', e.day, g.day) IN (7, 14, 21, 28) GROUP BY ALL
),
spreads AS (SELECT *, list_median(list_transform(earlier, lambda x: abs(x - expected))) AS spread FROM compared)
SELECT port_code, strftime(day, '%Y%m%d') AS date, arrivals, expected, spread,
  coalesce(expected - arrivals > 4 * greatest(sqrt(expected), 1.5 * spread), false) AS incomplete FROM spreads"""

SUGGEST_LISTED_CODES_SQL = _WITH_STAR + _FK_KEYS + r""",
carried AS (
  SELECT column_name, code, count(*) AS facts FROM (
    SELECT 'port_code' AS column_name, port_code AS code FROM fact UNION ALL
    SELECT 'address_code', address_code FROM fact UNION ALL SELECT 'airline_iata', airline_iata FROM fact) GROUP BY ALL
),
listed AS (
  SELECT DISTINCT column_name, code FROM (
    SELECT 'port_code' AS column_name, port_code AS code FROM dim_port UNION ALL
    SELECT 'address_code', address_code FROM dim_address UNION ALL SELECT 'airline_iata', iata_designator FROM dim_airline)
  WHERE code NOT IN ('XXX', '888', 'UNK', '99', 'unknown')
),
pairs AS (
  SELECT o.column_name, o.code, o.facts, l.code AS listed, coalesce(c.facts, 0) AS carried,
    levenshtein(upper(regexp_replace(o.code, '^\s+|[\s*]+$', '', 'g')), upper(regexp_replace(l.code, '^\s+|[\s*]+$', '', 'g'))) AS distance
  FROM orphans o JOIN listed l USING (column_name) LEFT JOIN carried c ON c.column_name = l.column_name AND c.code = l.code
),
ranked AS (
  SELECT *, count(*) OVER (PARTITION BY column_name, code, distance) AS candidates,
    row_number() OVER (PARTITION BY column_name, code ORDER BY distance, carried DESC, listed) AS place FROM pairs
)
SELECT column_name, code, facts, listed AS suggested, distance, candidates FROM ranked WHERE place = 1"""
