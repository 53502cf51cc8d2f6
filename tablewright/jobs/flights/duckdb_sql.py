"""What the flight jobs return, stated independently in DuckDB's SQL. The tests compare the two."""

from __future__ import annotations

from tablewright.jobs.flights.inputs import FLIGHT_COLUMNS

_TYPES = {column.split()[0]: column.split()[1] for column in FLIGHT_COLUMNS.split(",")}
_FIELDS = {name: f"f[{place}]" for place, name in enumerate(_TYPES, start=1)}
_INTEGER_COLUMNS = [name for name, data_type in _TYPES.items() if data_type == "int"]
_STRING_COLUMNS = [name for name in _TYPES if name not in _INTEGER_COLUMNS]
_ALL_COLUMNS = ", ".join(_TYPES)
_DATE_COLUMNS = "yeari, monthi, dayofmonth"
_LEG_KEY = f"{_DATE_COLUMNS}, uniquecarrier, flightnum, tailnum, crsdeptime"
_DELAY_BIN_EXPR = "(abs(coalesce(arrdelay, 0)::BIGINT) // 10)::INT AS arrdelayslot"

_PARSE_EXPRS = ", ".join(
    (
        f"CASE WHEN regexp_full_match({field}, '-?[0-9]+') THEN try_cast({field} AS INT) END AS {name}"
        if name in _INTEGER_COLUMNS
        else f"{field} AS {name}"
    )
    for name, field in _FIELDS.items()
)
_PARSE_ERROR_EXPRS = ", ".join(
    f"CASE WHEN {name} IS NULL AND ({_FIELDS[name]} != 'NA' OR {name in _INTEGER_COLUMNS[:4]}) "
    f"THEN {{'name': '{name}', 'text': {_FIELDS[name]}}} END"
    for name in _INTEGER_COLUMNS
)
_WITH_FEED = f"""
WITH parsed AS MATERIALIZED (SELECT *, {_PARSE_EXPRS} FROM (SELECT *, string_split(line, ',') AS f FROM flight_lines)),
checked AS MATERIALIZED (
    SELECT *, coalesce({_PARSE_ERROR_EXPRS}) AS fault, len(f) = 29 AND fault IS NULL AS valid FROM parsed),
feed AS (SELECT * FROM checked WHERE valid)
"""

VALID_FEED_ROWS = f"{_WITH_FEED} SELECT {_ALL_COLUMNS}, {_DELAY_BIN_EXPR} FROM feed"

LENIENT_FEED_ROWS = (
    f"{_WITH_FEED} SELECT line_id, {_ALL_COLUMNS}, {_DELAY_BIN_EXPR} FROM parsed"
)

FEED_ROWS_WITH_CARRIER_NAME = f"""{_WITH_FEED}
SELECT line_id, {_ALL_COLUMNS}, {_DELAY_BIN_EXPR}, carrier_name
FROM feed LEFT JOIN carriers AS c(code, carrier_name) ON code = rtrim(uniquecarrier, ' ')
"""

REJECTED_LINES = f"""{_WITH_FEED}
SELECT line_id, file_name, line, len(f)::INT AS field_count,
    CASE WHEN len(f) != 29 THEN 'field_count' WHEN fault.text = 'NA' THEN 'required_null'
         WHEN regexp_full_match(fault.text, '-?[0-9]+') THEN 'overflow' ELSE 'not_integer' END AS reason,
    CASE WHEN len(f) = 29 THEN fault.name END AS column_name
FROM checked WHERE NOT valid
"""

FILE_VALIDATION_RESULTS = f"""{_WITH_FEED}
SELECT file_name, count(*) AS line_count, count(*) FILTER (NOT valid) AS invalid_lines,
    min(line_id) FILTER (NOT valid) AS first_invalid_line_id,
    CASE WHEN bool_and(valid) THEN count(*) ELSE 0 END AS stored_rows
FROM checked GROUP BY file_name
"""

FILES_BY_RUN = f"""{_WITH_FEED}
SELECT file_name, (ntile(2) OVER (ORDER BY file_name))::INT AS run_no, count(*) FILTER (valid) AS stored_rows
FROM checked GROUP BY file_name
"""

FIELD_AUDIT = """
WITH fields AS (
    SELECT unnest(f) AS field, generate_subscripts(f, 1)::INT AS field_no
    FROM (SELECT string_split(line, ',') AS f FROM flight_lines)),
numbers AS (SELECT *, CASE WHEN regexp_full_match(field, '-?[0-9]+') THEN try_cast(field AS INT) END AS n FROM fields)
SELECT field_no, count(*) AS field_count, count(*) FILTER (field = '') AS empty_fields,
    count(*) FILTER (field = 'NA') AS na_fields, count(n) AS integer_fields,
    min(n) AS min_integer, max(n) AS max_integer, max(length(field))::INT AS max_length
FROM numbers GROUP BY field_no
"""

VALID_ARCHIVE_ROWS = f"""
SELECT *, {_DELAY_BIN_EXPR} FROM flights WHERE {" AND ".join(f"coalesce(length({name}), 0) <= 20" for name in _STRING_COLUMNS)}
"""

COMBINED_MONTHLY_TOTALS = f"""{_WITH_FEED}
SELECT yeari, monthi, count(*) AS flight_rows, count(arrdelay) AS delay_rows,
    sum(arrdelay)::BIGINT AS delay_sum, sum(arrdelayslot)::BIGINT AS slot_sum
FROM (SELECT {_ALL_COLUMNS}, {_DELAY_BIN_EXPR} FROM feed UNION ALL SELECT *, {_DELAY_BIN_EXPR} FROM flights) GROUP BY yeari, monthi
"""

FEED_DIFFERENCES = f"""{_WITH_FEED},
shared AS (SELECT {_DATE_COLUMNS} FROM flights INTERSECT SELECT {_DATE_COLUMNS} FROM feed)
SELECT * FROM (
    SELECT 'archive' AS found_in, * FROM (SELECT * FROM flights EXCEPT SELECT {_ALL_COLUMNS} FROM feed)
    UNION ALL SELECT 'feed', * FROM (SELECT {_ALL_COLUMNS} FROM feed EXCEPT SELECT * FROM flights)
) SEMI JOIN shared USING ({_DATE_COLUMNS})
"""

MERGED_ARCHIVE = f"""{_WITH_FEED}
SELECT {_ALL_COLUMNS}, came_from FROM (
    SELECT *, 'archive' AS came_from, NULL AS line_id FROM flights
    UNION ALL SELECT {_ALL_COLUMNS}, 'feed', line_id FROM feed)
QUALIFY line_id IS NOT DISTINCT FROM max(line_id) OVER (PARTITION BY {_LEG_KEY})
"""

DUPLICATE_LEGS = f"""
SELECT {_LEG_KEY}, count(*) AS report_rows, count(DISTINCT ({_ALL_COLUMNS})) AS distinct_reports
FROM flights GROUP BY {_LEG_KEY} HAVING count(*) > 1
"""

KEY_SKEW = " UNION ALL ".join(
    f"""(SELECT '{name}' AS key_column, count(*) OVER () AS distinct_values, {name}::VARCHAR AS top_value,
        count(*) AS top_rows, count(*) / sum(count(*)) OVER () AS top_share
    FROM flights GROUP BY {name} ORDER BY top_rows DESC, top_value NULLS FIRST LIMIT 1)"""
    for name in ("dayofmonth", "uniquecarrier", "origin", "tailnum")
)

REQUIRED_COLUMN_NULLS = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) - count({name}) AS null_rows,
        count(uniquecarrier) < count(*) AS strict_refused, count(uniquecarrier) AS stored_rows FROM flights"""
    for name in ("yeari", "monthi", "dayofmonth", "uniquecarrier")
)

PADDED_CODE_PAIRS = """
SELECT rpad(uniquecarrier, 6, ' ') AS uniquecarrier,
    CASE WHEN length(tailnum) > 20 THEN rpad(tailnum, 20, ' ') ELSE tailnum END AS tailnum, count(*) AS flight_rows
FROM flights
WHERE coalesce(length(rtrim(uniquecarrier, ' ')), 0) <= 6 AND coalesce(length(rtrim(tailnum, ' ')), 0) <= 20
GROUP BY 1, 2
"""

DATABASE_ROWS = f"""
SELECT {_DATE_COLUMNS}, deptime, arrtime, rpad(uniquecarrier, 6, ' ') AS uniquecarrier
FROM flights WHERE length(rtrim(uniquecarrier, ' ')) <= 6
"""

DEPARTURE_BOARD = f"""
SELECT row_number() OVER (ORDER BY origin NULLS FIRST, {_DATE_COLUMNS}, crsdeptime NULLS FIRST,
        uniquecarrier NULLS FIRST, flightnum NULLS FIRST) AS row_no,
    origin, {_DATE_COLUMNS}, crsdeptime, uniquecarrier, flightnum
FROM flights
"""

TIMETABLE = """
SELECT uniquecarrier, flightnum, origin || '-' || dest AS route,
    CASE WHEN yeari BETWEEN 1900 AND 2100 THEN try(make_date(yeari, monthi, dayofmonth)) END AS flight_date,
    CASE WHEN crsdeptime BETWEEN 0 AND 2400 AND crsdeptime % 100 < 60
        THEN flight_date + to_hours(crsdeptime // 100) + to_minutes(crsdeptime % 100) END AS planned_departure
FROM flights
"""

LATE_SHARE = """
SELECT count(*) AS flight_rows, count(*) FILTER (arrdelay >= 15) AS late_rows,
    late_rows / nullif(flight_rows, 0) AS late_share
FROM flights
"""

WORST_DELAYS = f"""
SELECT (row_number() OVER (ORDER BY arrdelay DESC, {_DATE_COLUMNS}, uniquecarrier NULLS FIRST, flightnum NULLS FIRST,
        origin NULLS FIRST, dest NULLS FIRST))::INT AS place,
    arrdelay, {_DATE_COLUMNS}, uniquecarrier, flightnum, origin, dest
FROM flights WHERE arrdelay IS NOT NULL QUALIFY place <= 100
"""

DIVERTED_DAYS = f"""
SELECT tailnum, {_DATE_COLUMNS}, crsdeptime, uniquecarrier, flightnum, origin, dest, arrdelay, diverted
FROM flights WHERE tailnum NOT IN ('', 'NA') QUALIFY bool_or(diverted = 1) OVER (PARTITION BY tailnum, {_DATE_COLUMNS})
"""

DELAY_HISTOGRAM = f"""
SELECT uniquecarrier, {_DELAY_BIN_EXPR}, count(*) AS flight_rows,
    count(*) / sum(count(*)) OVER (PARTITION BY uniquecarrier) AS carrier_share
FROM flights GROUP BY 1, 2
"""

CARRIER_MONTHS = """
SELECT rtrim(f.uniquecarrier, ' ') AS uniquecarrier, yeari, monthi, carrier_name, count(*) AS flight_rows,
    count(*) FILTER (cancelled = 1) AS cancelled_rows, count(*) FILTER (arrdelay >= 15) AS late_rows,
    avg(arrdelay) AS mean_arrdelay
FROM flights f LEFT JOIN carriers c ON c.uniquecarrier = rtrim(f.uniquecarrier, ' ') GROUP BY 1, 2, 3, 4
"""

WORST_ROUTES = """
SELECT origin, (row_number() OVER (PARTITION BY origin ORDER BY delay_minutes DESC, dest))::INT AS place,
    dest, flight_rows, delay_minutes
FROM (SELECT origin, dest, count(*) AS flight_rows, sum(greatest(arrdelay, 0))::BIGINT AS delay_minutes
      FROM flights WHERE origin IS NOT NULL AND dest IS NOT NULL AND arrdelay IS NOT NULL GROUP BY 1, 2)
QUALIFY place <= 3
"""

DELAY_CAUSE_TOTALS = """
SELECT CASE grouping(uniquecarrier, yeari) WHEN 0 THEN 'month' WHEN 1 THEN 'carrier' ELSE 'all' END AS row_level,
    uniquecarrier, yeari, monthi, count(*) AS flight_rows,
    coalesce(sum(carrierdelay), 0)::BIGINT AS carrier_minutes,
    coalesce(sum(weatherdelay), 0)::BIGINT AS weather_minutes,
    coalesce(sum(nasdelay), 0)::BIGINT AS nas_minutes,
    coalesce(sum(securitydelay), 0)::BIGINT AS security_minutes,
    coalesce(sum(lateaircraftdelay), 0)::BIGINT AS aircraft_minutes
FROM flights GROUP BY GROUPING SETS ((uniquecarrier, yeari, monthi), (uniquecarrier), ())
"""

DELAY_CARRYOVER = f"""
WITH legs AS (
    SELECT tailnum, {_DATE_COLUMNS}, max(arrdelay) AS arrdelay, max(depdelay) AS depdelay,
        row_number() OVER (PARTITION BY tailnum, {_DATE_COLUMNS} ORDER BY crsdeptime) AS leg_no
    FROM flights WHERE crsdeptime IS NOT NULL AND tailnum NOT IN ('', 'NA') GROUP BY tailnum, {_DATE_COLUMNS}, crsdeptime)
SELECT tailnum, count(*) AS turns, count(*) FILTER (a.arrdelay >= 15) AS late_arrivals,
    count(*) FILTER (a.arrdelay >= 15 AND b.depdelay >= 15) AS carried_over
FROM legs a JOIN legs b USING (tailnum, {_DATE_COLUMNS}) WHERE b.leg_no = a.leg_no + 1 GROUP BY tailnum
"""

FEWEST_LEGS = """
WITH RECURSIVE routes AS (SELECT DISTINCT origin, dest FROM flights WHERE cancelled = 0 AND origin != dest),
trips(origin, dest, min_legs) USING KEY (origin, dest) AS (
    SELECT origin, dest, 1 FROM routes
    UNION ALL
    SELECT DISTINCT trips.origin, routes.dest, trips.min_legs + 1
    FROM trips JOIN routes ON routes.origin = trips.dest
    WHERE trips.origin != routes.dest AND NOT EXISTS (
        SELECT 1 FROM recurring.trips known WHERE known.origin = trips.origin AND known.dest = routes.dest))
SELECT * FROM trips
"""

DELAY_PERCENTILES = """
SELECT origin, len(delays) AS delay_rows, delays[(50 * delay_rows + 99) // 100] AS p50,
    delays[(90 * delay_rows + 99) // 100] AS p90, delays[(99 * delay_rows + 99) // 100] AS p99
FROM (SELECT origin, list(arrdelay ORDER BY arrdelay) AS delays
      FROM flights WHERE origin IS NOT NULL AND arrdelay IS NOT NULL GROUP BY origin)
"""

CARRIER_TOTALS_BY_STAGE = """
SELECT stage, uniquecarrier, carrier_name, count(*) AS flight_rows, sum(arrdelay)::BIGINT AS delay_sum
FROM (FROM flights SELECT *,
    unnest([IF(monthi <= 6, 'attached', NULL), 'appended', 'compacted', IF(cancelled = 0, 'replaced', NULL)]) AS stage)
LEFT JOIN carriers USING (uniquecarrier) WHERE stage IS NOT NULL GROUP BY ALL
"""
