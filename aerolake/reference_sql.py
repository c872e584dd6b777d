"""Reference SQL for the jobs, in DuckDB's dialect, over the raw feed tables
registered as views under their own names (``checkin_lines``, ``checkin_files``,
``tickets``, ``weather_pages``, ``ingest_control``).

Every statement restates what a job returns in plain SQL, written independently of
the Spark plans, so tests can compare the two.  All timestamps are returned as
naive UTC values.  The statements share their building blocks as common table
expressions.
"""

from __future__ import annotations

EPOCH = "TIMESTAMP '1970-01-01 00:00:00'"

# The time rule: a strict pattern, then a cast with an explicit zone.
_TIME_PATTERN = r"(\d{4}-\d{2}-\d{2})(?:[ T](\d{2}:\d{2}(?::\d{2}(?:\.\d+)?)?))?(Z|[+-]\d{2}:\d{2})?"


def _instant(x: str) -> str:
    t = f"trim({x})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{_TIME_PATTERN}') THEN timezone('UTC', TRY_CAST("
        f"regexp_extract({t}, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1) || ' ' || "
        f"coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T](\\d{{2}}:\\d{{2}})', 1), ''), '00:00') || "
        f"coalesce(nullif(regexp_extract({t}, '^\\d{{4}}-\\d{{2}}-\\d{{2}}[ T]\\d{{2}}:\\d{{2}}(:\\d{{2}}(?:\\.\\d+)?)', 1), ''), ':00') || "
        f"coalesce(nullif(regexp_extract({t}, '(Z|[+-]\\d{{2}}:\\d{{2}})$', 1), ''), '+00:00') AS TIMESTAMPTZ)) END)"
    )


def _unquote(f: str) -> str:
    return (
        f"(CASE WHEN {f} IS NULL OR {f} = '' THEN NULL "
        f"WHEN length({f}) >= 2 AND {f} LIKE '\"%\"' THEN nullif(replace(substr({f}, 2, length({f}) - 2), '\"\"', '\"'), '') "
        f"ELSE {f} END)"
    )


def _mark(source: str) -> str:
    return (
        f"coalesce((SELECT max(timezone('UTC', ultima_fecha)) FROM ingest_control "
        f"WHERE fuente = '{source}'), {EPOCH})"
    )


_FIELDS = ("passenger_id", "name", "flight_id", "origin", "destination", "created_at")

CTE_SCAN = (
    "good_files AS (SELECT file_name FROM checkin_lines WHERE line_no = 1 "
    "AND line = 'passenger_id,name,flight_id,origin,destination,created_at'),\n"
    "split_lines AS (SELECT l.file_name, l.line_no, "
    "regexp_extract_all(',' || l.line, ',(\"(?:[^\"]|\"\")*\"|[^,]*)', 1) AS f "
    "FROM checkin_lines l WHERE l.line_no > 1 AND NOT regexp_matches(l.line, '^\\s*$') "
    "AND l.file_name IN (SELECT file_name FROM good_files)),\n"
    "scan AS (SELECT file_name, line_no, "
    + ", ".join(f"{_unquote(f'f[{i + 1}]')} AS {name}" for i, name in enumerate(_FIELDS))
    + " FROM split_lines),\n"
    "timed AS (SELECT file_name, line_no, passenger_id, name, flight_id, origin, destination, "
    f"{_instant('created_at')} AS created_at, created_at AS created_text FROM scan),\n"
    f"first_checkins AS (SELECT * EXCLUDE (created_text) FROM timed WHERE created_at > {EPOCH})"
)

CTE_TICKETS = (
    "all_tickets AS (SELECT passenger_id, name, flight_id, ticket_price, "
    "timezone('UTC', fecha_actualizacion) AS fecha_actualizacion FROM tickets),\n"
    f"first_tickets AS (SELECT * FROM all_tickets WHERE fecha_actualizacion > {EPOCH})"
)

CTE_WEATHER = (
    "attempts AS (SELECT *, timezone('UTC', fetched_at) AS fetched_utc, "
    "(status = 200 AND coalesce(CASE WHEN json_valid(body) THEN json_type(body::JSON) = 'ARRAY' END, false)) AS accepted "
    "FROM weather_pages),\n"
    "chosen AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_url "
    "ORDER BY fetched_utc DESC, response_id DESC) AS rn FROM attempts WHERE accepted) WHERE rn = 1),\n"
    "elements AS (SELECT response_id, request_url, fetched_utc, unnest(range(1, json_array_length(body::JSON)::BIGINT + 1)) AS record_no, "
    "body FROM chosen),\n"
    "elems AS (SELECT response_id, request_url, fetched_utc, record_no, "
    "json_extract(body::JSON, '$[' || (record_no - 1) || ']') AS el FROM elements),\n"
    "records AS (SELECT response_id, request_url, fetched_utc, record_no::INTEGER AS record_no, "
    + ", ".join(
        f"(CASE json_type(el -> '{k}') WHEN 'VARCHAR' THEN el ->> '{k}' WHEN 'NULL' THEN NULL "
        f"ELSE CAST(el -> '{k}' AS VARCHAR) END) AS {k}"
        for k in ("flight_id", "weather_conditions", "updated_at")
    )
    + ", (CASE WHEN json_type(el -> 'delay_minutes') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    "THEN CAST(el ->> 'delay_minutes' AS DOUBLE) END) AS delay_minutes "
    "FROM elems WHERE json_type(el) = 'OBJECT'),\n"
    f"timed_records AS (SELECT *, {_instant('updated_at')} AS instant FROM records),\n"
    f"first_weather AS (SELECT * FROM timed_records WHERE instant > {EPOCH})"
)


def _reconcile_cte(name: str, checkins: str, tickets: str, on_flight: bool = False) -> str:
    cond = "c.passenger_id = CAST(t.passenger_id AS VARCHAR)"
    if on_flight:
        cond += " AND c.flight_id = t.flight_id"
    return (
        f"{name} AS (SELECT coalesce(c.passenger_id, CAST(t.passenger_id AS VARCHAR)) AS passenger_id, "
        "coalesce(c.name, t.name) AS name, coalesce(c.flight_id, t.flight_id) AS flight_id, "
        "c.origin, c.destination, CAST(t.ticket_price AS DOUBLE) AS ticket_price, "
        "coalesce(c.created_at, t.fecha_actualizacion) AS created_at "
        f"FROM {checkins} c FULL OUTER JOIN {tickets} t ON {cond})"
    )


def _silver_cte(name: str, reconciled: str, weather: str) -> str:
    return (
        f"{name} AS (SELECT p.flight_id, p.passenger_id, p.name, p.origin, p.destination, p.ticket_price, "
        f"p.created_at, w.weather_conditions, w.instant AS updated_at "
        f"FROM {reconciled} p LEFT JOIN {weather} w ON p.flight_id = w.flight_id)"
    )


def _gold_cte(name: str, silver: str) -> str:
    return f"{name} AS (SELECT *, CAST(created_at AS DATE) AS fecha FROM {silver})"


CTE_FIRST_LAYERS = ",\n".join([
    CTE_SCAN,
    CTE_TICKETS,
    CTE_WEATHER,
    _reconcile_cte("reconciled", "first_checkins", "first_tickets"),
    _silver_cte("silver", "reconciled", "first_weather"),
    _gold_cte("gold", "silver"),
])

SILVER_COLUMNS = "flight_id, passenger_id, name, origin, destination, ticket_price, created_at, weather_conditions, updated_at"

SCAN_CHECKIN_CSV = f"WITH {CTE_SCAN}\nSELECT * FROM scan"

CHECKIN_HEADERS_NOT_EXPECTED = """
SELECT file_name, header, n_lines FROM (
  SELECT file_name, max(CASE WHEN line_no = 1 THEN line END) AS header, count(*) AS n_lines
  FROM checkin_lines GROUP BY file_name)
WHERE header IS NULL OR header <> 'passenger_id,name,flight_id,origin,destination,created_at'
"""

FIRST_LOAD_CHECKINS = f"WITH {CTE_SCAN}\nSELECT * FROM first_checkins"

FIRST_LOAD_TICKETS = f"WITH {CTE_TICKETS}\nSELECT * FROM first_tickets"

INGEST_CHECKINS_AFTER_MARK = (
    f"WITH {CTE_SCAN}\nSELECT * EXCLUDE (created_text) FROM timed WHERE created_at > {_mark('csv')}"
)

INGEST_TICKETS_AFTER_MARK = (
    f"WITH {CTE_TICKETS}\nSELECT * FROM all_tickets WHERE fecha_actualizacion > {_mark('sql')}"
)

WEATHER_RECORDS = (
    f"WITH {CTE_WEATHER}\nSELECT response_id, request_url, record_no, flight_id, weather_conditions, "
    "updated_at, delay_minutes FROM records"
)

INGEST_WEATHER_AFTER_MARK = (
    f"WITH {CTE_WEATHER}\nSELECT response_id, record_no, flight_id, weather_conditions, updated_at, "
    f"delay_minutes FROM timed_records WHERE instant > {_mark('api')}"
)

WEATHER_PAGE_REJECTS = f"""WITH {CTE_WEATHER}
SELECT a.response_id, a.request_url, a.status,
       CASE WHEN a.status <> 200 THEN 'status' ELSE 'not_array' END AS reason,
       a.request_url IN (SELECT request_url FROM chosen) AS recovered
FROM attempts a WHERE NOT a.accepted
"""

LATEST_WATERMARKS = f"""
SELECT s.fuente, coalesce(m.mark, {EPOCH}) AS watermark, m.mark IS NULL AS from_default
FROM (VALUES ('csv'), ('sql'), ('api')) s(fuente)
LEFT JOIN (SELECT fuente, max(timezone('UTC', ultima_fecha)) AS mark FROM ingest_control
           WHERE ultima_fecha IS NOT NULL GROUP BY fuente) m ON s.fuente = m.fuente
"""

CHECKIN_REJECTS = f"""WITH {CTE_SCAN}
SELECT file_name, line_no, created_text AS created_at,
       CASE WHEN created_text IS NULL THEN 'missing_time'
            WHEN created_at IS NULL THEN 'bad_time'
            ELSE 'not_newer' END AS reason
FROM timed WHERE created_text IS NULL OR created_at IS NULL OR created_at <= {_mark('csv')}
"""

FUTURE_DATED_CHECKINS = f"""WITH {CTE_SCAN}
SELECT file_name, line_no, passenger_id, created_at FROM timed
WHERE created_at > TIMESTAMP '2024-04-01 00:00:00'
"""

RECONCILED_PASSENGERS = (
    f"WITH {CTE_SCAN},\n{CTE_TICKETS},\n{_reconcile_cte('reconciled', 'first_checkins', 'first_tickets')}\n"
    "SELECT * FROM reconciled"
)

RECONCILED_ON_PASSENGER_AND_FLIGHT = (
    f"WITH {CTE_SCAN},\n{CTE_TICKETS},\n"
    f"{_reconcile_cte('reconciled', 'first_checkins', 'first_tickets', on_flight=True)}\n"
    "SELECT * FROM reconciled"
)

FARE_FLIGHT_CONFLICTS = f"""WITH {CTE_SCAN},
{CTE_TICKETS}
SELECT c.passenger_id, c.flight_id AS checkin_flight_id, t.flight_id AS ticket_flight_id,
       CAST(t.ticket_price AS DOUBLE) AS ticket_price, t.fecha_actualizacion AS ticket_time
FROM first_checkins c JOIN first_tickets t ON c.passenger_id = CAST(t.passenger_id AS VARCHAR)
WHERE c.flight_id IS NOT NULL AND t.flight_id IS NOT NULL AND c.flight_id <> t.flight_id
"""

SILVER_PASSENGERS = f"WITH {CTE_FIRST_LAYERS}\nSELECT {SILVER_COLUMNS} FROM silver"

SILVER_WITHOUT_TICKETS = (
    f"WITH {CTE_SCAN},\n{CTE_WEATHER},\n"
    "checkins_alone AS (SELECT passenger_id, name, flight_id, origin, destination, "
    "CAST(NULL AS DOUBLE) AS ticket_price, created_at FROM first_checkins),\n"
    f"{_silver_cte('silver', 'checkins_alone', 'first_weather')}\n"
    f"SELECT {SILVER_COLUMNS} FROM silver"
)

GOLD_PASSENGER_SUMMARY = f"WITH {CTE_FIRST_LAYERS}\nSELECT * FROM gold"

PASSENGER_SUMMARY_DECLARED = f"""WITH {CTE_FIRST_LAYERS}
SELECT passenger_id, name, flight_id, origin, destination, fecha AS flight_date, ticket_price,
       weather_conditions, created_at FROM gold
"""

GOLD_ONE_DAY = f"WITH {CTE_FIRST_LAYERS}\nSELECT * FROM gold WHERE fecha = DATE '2024-02-15'"

FLIGHT_STATS = f"""WITH {CTE_FIRST_LAYERS}
SELECT s.flight_id, s.origin, s.destination, d.average_delay_minutes, s.num_passengers,
       TIMESTAMP '2024-04-01 00:00:00' AS processed_at
FROM (SELECT flight_id, origin, destination, count(DISTINCT passenger_id) AS num_passengers
      FROM silver WHERE flight_id IS NOT NULL GROUP BY ALL) s
LEFT JOIN (SELECT flight_id,
                  avg(delay_minutes) AS average_delay_minutes
           FROM first_weather WHERE flight_id IS NOT NULL GROUP BY flight_id) d ON s.flight_id = d.flight_id
"""

GOLD_UNTIL_LAST_DAY = f"""WITH {CTE_FIRST_LAYERS}
SELECT * FROM gold WHERE fecha <= DATE '2024-03-31'
"""

FLIGHT_REVENUE = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
latest AS (SELECT passenger_id, flight_id, ticket_price FROM first_tickets WHERE passenger_id <> 0
           QUALIFY row_number() OVER (PARTITION BY passenger_id ORDER BY fecha_actualizacion DESC,
                                      flight_id DESC NULLS LAST, ticket_price DESC NULLS LAST) = 1),
seats AS (SELECT flight_id, ticket_price,
                 EXISTS (FROM first_checkins c WHERE c.flight_id = l.flight_id
                         AND c.passenger_id = CAST(l.passenger_id AS VARCHAR)) AS present
          FROM latest l
          UNION ALL
          SELECT flight_id, ticket_price, false
          FROM (SELECT DISTINCT * FROM first_tickets WHERE passenger_id = 0 OR passenger_id IS NULL))
SELECT flight_id, count(*) AS seats, count(*) FILTER (present) AS checked_in, sum(ticket_price) AS revenue
FROM seats WHERE flight_id IS NOT NULL GROUP BY flight_id
"""

WAREHOUSE_WEATHER_DELAYS = f"""WITH summary AS (
{PASSENGER_SUMMARY_DECLARED}),
stats AS ({FLIGHT_STATS}),
known AS (SELECT translate(trim(weather_conditions, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS condition,
                 flight_id, passenger_id FROM summary)
SELECT condition, count(DISTINCT flight_id) AS num_flights, count(DISTINCT passenger_id) AS num_passengers,
       (SELECT avg(average_delay_minutes) FROM (SELECT DISTINCT flight_id, average_delay_minutes FROM stats) s
        WHERE s.flight_id IN (SELECT flight_id FROM known o WHERE o.condition = k.condition)) AS average_delay_minutes
FROM known k WHERE condition <> '' GROUP BY condition
"""

UNMATCHED_WEATHER_REPORTS = f"""WITH {CTE_FIRST_LAYERS}
SELECT response_id, record_no, flight_id, weather_conditions, updated_at FROM first_weather
WHERE flight_id IS NULL
   OR flight_id NOT IN (SELECT flight_id FROM reconciled WHERE flight_id IS NOT NULL)
"""

GOLD_FARE_OVERCOUNT = f"""WITH {CTE_FIRST_LAYERS}
SELECT g.fecha, g.gold_rows, coalesce(r.reconciled_rows, 0) AS reconciled_rows,
       g.gold_fare_sum, r.reconciled_fare_sum
FROM (SELECT fecha, count(*) AS gold_rows,
             CAST(sum(CAST(ticket_price AS DECIMAL(38, 2))) AS DOUBLE) AS gold_fare_sum
      FROM gold GROUP BY fecha) g
LEFT JOIN (SELECT CAST(created_at AS DATE) AS fecha, count(*) AS reconciled_rows,
                  CAST(sum(CAST(ticket_price AS DECIMAL(38, 2))) AS DOUBLE) AS reconciled_fare_sum
           FROM reconciled GROUP BY 1) r ON g.fecha = r.fecha
"""

_BATCHES = f"""csv_batch AS (SELECT * EXCLUDE (created_text) FROM timed WHERE created_at > {_mark('csv')}),
sql_batch AS (SELECT * FROM all_tickets WHERE fecha_actualizacion > {_mark('sql')}),
api_batch AS (SELECT * FROM timed_records WHERE instant > {_mark('api')})"""

INGEST_BATCH_STATS = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
{CTE_WEATHER},
{_BATCHES}
SELECT 'csv' AS fuente, {_mark('csv')} AS low_mark, count(*) AS n_rows, max(created_at) AS max_change FROM csv_batch
UNION ALL
SELECT 'sql', {_mark('sql')}, count(*), max(fecha_actualizacion) FROM sql_batch
UNION ALL
SELECT 'api', {_mark('api')}, count(*), max(instant) FROM api_batch
"""

CONTROL_AFTER_ONE_RUN = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
{CTE_WEATHER},
{_BATCHES}
SELECT fuente, timezone('UTC', ultima_fecha) AS ultima_fecha FROM ingest_control
UNION ALL SELECT 'csv', max(created_at) FROM csv_batch HAVING count(*) > 0
UNION ALL SELECT 'sql', max(fecha_actualizacion) FROM sql_batch HAVING count(*) > 0
UNION ALL SELECT 'api', max(instant) FROM api_batch HAVING count(*) > 0
"""

DAILY_RUN_GOLD = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
{CTE_WEATHER},
{_BATCHES},
{_reconcile_cte('reconciled', 'csv_batch', 'sql_batch')},
{_silver_cte('silver', 'reconciled', 'api_batch')},
{_gold_cte('gold', 'silver')}
SELECT * FROM gold
"""

# Day-by-day simulation of the strict-mark check-in load: the mark of every run is
# computed by recursion over the run days; a row is loaded by the first run that sees
# its file when its time is after the mark that run starts from.
_REPLAY = f"""{CTE_SCAN},
arrived AS (SELECT t.*, timezone('UTC', f.arrived_at) AS arrived_at FROM timed t
            JOIN checkin_files f USING (file_name) WHERE t.created_at IS NOT NULL),
bounds AS (SELECT DATE '2024-01-02' AS first_day,
                  CAST(date_trunc('day', max(timezone('UTC', arrived_at))) + INTERVAL 1 DAY AS DATE) AS last_day
           FROM checkin_files),
runs AS (SELECT CAST(d AS DATE) AS d FROM bounds, range(CAST(first_day AS TIMESTAMP), CAST(last_day AS TIMESTAMP) + INTERVAL 1 DAY, INTERVAL 1 DAY) r(d)),
marks AS (
  WITH RECURSIVE m(d, mark_before, mark_after) AS (
    SELECT (SELECT min(d) FROM runs), {EPOCH},
           greatest({EPOCH}, coalesce((SELECT max(created_at) FROM arrived WHERE arrived_at < (SELECT min(d) FROM runs)), {EPOCH}))
    UNION ALL
    SELECT CAST(m.d + INTERVAL 1 DAY AS DATE), m.mark_after,
           greatest(m.mark_after, coalesce((SELECT max(created_at) FROM arrived a
                                            WHERE a.arrived_at < m.d + INTERVAL 1 DAY AND a.created_at > m.mark_after), {EPOCH}))
    FROM m WHERE m.d < (SELECT max(d) FROM runs))
  SELECT * FROM m),
first_seen AS (SELECT a.*, (SELECT min(r.d) FROM runs r WHERE a.arrived_at < r.d) AS first_run FROM arrived a),
with_marks AS (SELECT f.*, m.mark_before FROM first_seen f JOIN marks m ON m.d = f.first_run)"""

REPLAY_DAILY_INGEST = f"""WITH {_REPLAY}
SELECT first_run AS run_date, file_name, line_no, passenger_id, created_at FROM with_marks
WHERE created_at > mark_before
"""

LOST_LATE_CHECKINS = f"""WITH {_REPLAY}
SELECT file_name, line_no, created_at, arrived_at, mark_before AS mark_at_arrival FROM with_marks
WHERE created_at > {EPOCH} AND created_at <= mark_before
"""

STREAMED_CHECKINS = f"""WITH {CTE_SCAN}
SELECT t.file_name, t.line_no, t.passenger_id, t.name, t.flight_id, t.origin, t.destination, t.created_at,
       timezone('UTC', f.arrived_at) AS arrived_at
FROM timed t JOIN checkin_files f USING (file_name)
"""

# Two daily runs from an empty lake, split at 2024-02-01: run 1 sees what had arrived
# by the split; run 2 sees everything and starts from the marks run 1 committed.
_TWO_RUNS = f"""{CTE_SCAN},
{CTE_TICKETS},
{CTE_WEATHER},
split AS (SELECT TIMESTAMP '2024-02-01 00:00:00' AS t),
run1_csv AS (SELECT x.* EXCLUDE (created_text) FROM timed x JOIN checkin_files f USING (file_name)
             WHERE timezone('UTC', f.arrived_at) <= (SELECT t FROM split) AND x.created_at > {EPOCH}),
run1_sql AS (SELECT * FROM all_tickets WHERE fecha_actualizacion > {EPOCH}
             AND fecha_actualizacion <= (SELECT t FROM split)),
run1_api AS (SELECT * FROM timed_records WHERE fetched_utc <= (SELECT t FROM split) AND instant > {EPOCH}),
marks1 AS (SELECT coalesce((SELECT max(created_at) FROM run1_csv), {EPOCH}) AS csv_mark,
                  coalesce((SELECT max(fecha_actualizacion) FROM run1_sql), {EPOCH}) AS sql_mark,
                  coalesce((SELECT max(instant) FROM run1_api), {EPOCH}) AS api_mark),
run2_csv AS (SELECT * EXCLUDE (created_text) FROM timed WHERE created_at > (SELECT csv_mark FROM marks1)),
run2_sql AS (SELECT * FROM all_tickets WHERE fecha_actualizacion > (SELECT sql_mark FROM marks1)),
run2_api AS (SELECT * FROM timed_records WHERE instant > (SELECT api_mark FROM marks1)),
all_csv AS (SELECT * FROM run1_csv UNION ALL SELECT * FROM run2_csv),
all_sql AS (SELECT * FROM run1_sql UNION ALL SELECT * FROM run2_sql),
all_api AS (SELECT * FROM run1_api UNION ALL SELECT * FROM run2_api)"""

INCREMENTAL_TWO_RUNS = f"""WITH {_TWO_RUNS},
{_reconcile_cte('reconciled', 'all_csv', 'all_sql')},
{_silver_cte('silver', 'reconciled', 'all_api')},
{_gold_cte('gold', 'silver')}
SELECT * FROM gold
"""

# Silver after the first and after the second run, compared row by row.
SILVER_CHANGES_OF_SECOND_RUN = f"""WITH {_TWO_RUNS},
{_reconcile_cte('reconciled_before', 'run1_csv', 'run1_sql')},
{_silver_cte('silver_before', 'reconciled_before', 'run1_api')},
{_reconcile_cte('reconciled_after', 'all_csv', 'all_sql')},
{_silver_cte('silver_after', 'reconciled_after', 'all_api')}
SELECT {SILVER_COLUMNS}, CAST(sum(b) AS BIGINT) AS copies_before, CAST(sum(a) AS BIGINT) AS copies_after
FROM (SELECT *, 1 AS b, 0 AS a FROM silver_before UNION ALL SELECT *, 0, 1 FROM silver_after)
GROUP BY {SILVER_COLUMNS} HAVING sum(b) <> sum(a)
"""

POINT_IN_TIME_SILVER = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
{CTE_WEATHER},
numbered AS (SELECT *, row_number() OVER () AS n FROM first_checkins),
booked AS (
  SELECT c.* EXCLUDE (name, flight_id), coalesce(c.name, t.name) AS name, coalesce(c.flight_id, t.flight_id) AS flight_id,
         CAST(t.ticket_price AS DOUBLE) AS ticket_price
  FROM numbered c LEFT JOIN first_tickets t
    ON c.passenger_id = CAST(t.passenger_id AS VARCHAR) AND t.fecha_actualizacion <= c.created_at
  QUALIFY row_number() OVER (PARTITION BY n ORDER BY t.fecha_actualizacion DESC NULLS LAST, t.flight_id DESC NULLS LAST,
                             t.ticket_price DESC NULLS LAST, t.name DESC NULLS LAST) = 1)
SELECT b.file_name, b.line_no, b.flight_id, b.passenger_id, b.name, b.origin, b.destination, b.ticket_price, b.created_at,
       w.weather_conditions, w.instant AS updated_at
FROM booked b LEFT JOIN first_weather w ON b.flight_id = w.flight_id AND w.instant <= b.created_at
QUALIFY row_number() OVER (PARTITION BY n ORDER BY w.instant DESC NULLS LAST, w.response_id DESC, w.record_no DESC) = 1
"""

_PERIODS = f"""{CTE_TICKETS},
versions AS (
  SELECT * FROM first_tickets WHERE passenger_id <> 0
  QUALIFY row_number() OVER (PARTITION BY passenger_id, fecha_actualizacion ORDER BY flight_id DESC NULLS LAST,
                             ticket_price DESC NULLS LAST, name DESC NULLS LAST) = 1),
starts AS (
  SELECT * FROM versions
  WINDOW held AS (PARTITION BY passenger_id ORDER BY fecha_actualizacion)
  QUALIFY lag(1) OVER held IS NULL OR lag(name) OVER held IS DISTINCT FROM name OR lag(flight_id) OVER held IS DISTINCT FROM flight_id
       OR lag(ticket_price) OVER held IS DISTINCT FROM ticket_price),
periods AS (
  SELECT passenger_id, name, flight_id, ticket_price, fecha_actualizacion AS valid_from,
         lead(fecha_actualizacion) OVER (PARTITION BY passenger_id ORDER BY fecha_actualizacion) AS valid_to
  FROM starts)"""

TICKET_HISTORY = f"WITH {_PERIODS}\nSELECT *, valid_to IS NULL AS is_current FROM periods"

FLIGHT_BOOKING_CURVE = f"""WITH {_PERIODS},
dates AS (
  SELECT flight_id, CAST(valid_from AS DATE) AS fecha FROM periods WHERE flight_id IS NOT NULL
  UNION SELECT flight_id, CAST(valid_to AS DATE) FROM periods WHERE flight_id IS NOT NULL AND valid_to IS NOT NULL)
SELECT d.flight_id, d.fecha, count(p.passenger_id) AS seats, CAST(coalesce(sum(p.ticket_price), 0) AS DECIMAL(22, 2)) AS revenue
FROM dates d LEFT JOIN periods p ON p.flight_id = d.flight_id AND p.valid_from < d.fecha + INTERVAL 1 DAY
  AND (p.valid_to IS NULL OR p.valid_to >= d.fecha + INTERVAL 1 DAY)
GROUP BY d.flight_id, d.fecha
"""

CHECKINS_BY_FILE = f"""WITH {CTE_SCAN},
contents AS (SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS content FROM checkin_lines GROUP BY file_name),
originals AS (
  SELECT file_name, timezone('UTC', arrived_at) AS arrived_at FROM checkin_files JOIN contents USING (file_name)
  QUALIFY row_number() OVER (PARTITION BY content ORDER BY arrived_at, file_name) = 1)
SELECT greatest(CAST(o.arrived_at AS DATE) + 1, DATE '2024-01-02') AS run_date, c.*
FROM first_checkins c JOIN originals o USING (file_name)
"""

WEATHER_SCHEMA_DRIFT = f"""WITH {CTE_WEATHER},
objects AS (SELECT fetched_utc, el FROM elems WHERE json_type(el) = 'OBJECT'),
declared AS (SELECT * FROM (VALUES ('flight_id', 'string'), ('weather_conditions', 'string'), ('updated_at', 'string'), ('delay_minutes', 'number')) d(field, kind)),
present AS (SELECT fetched_utc, el, unnest(json_keys(el)) AS field FROM objects),
typed AS (
  SELECT fetched_utc, field, CASE json_type(el, '$."' || field || '"') WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean'
         WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' WHEN 'NULL' THEN 'null' ELSE 'number' END AS found FROM present
  UNION ALL
  SELECT fetched_utc, field, 'missing' FROM objects, declared WHERE NOT list_contains(json_keys(el), field))
SELECT t.field, t.found,
       CASE WHEN d.kind IS NULL THEN 'new' WHEN d.kind = t.found THEN 'expected' WHEN t.found IN ('null', 'missing') THEN t.found ELSE 'retyped' END AS status,
       count(*) AS n_records, min(fetched_utc) AS first_seen, max(fetched_utc) AS last_seen
FROM typed t LEFT JOIN declared d USING (field) GROUP BY ALL
"""

ROLLING_PASSENGERS_EXACT = f"""WITH {CTE_FIRST_LAYERS},
daily AS (SELECT DISTINCT fecha, passenger_id FROM gold WHERE fecha IS NOT NULL),
dates AS (SELECT DISTINCT fecha FROM daily)
SELECT d.fecha, count(DISTINCT passenger_id) FILTER (p.fecha = d.fecha) AS passengers_1d,
       count(DISTINCT passenger_id) FILTER (p.fecha > d.fecha - 7) AS passengers_7d,
       count(DISTINCT passenger_id) FILTER (p.fecha > d.fecha - 30) AS passengers_30d,
       count(DISTINCT passenger_id) AS passengers_total
FROM dates d JOIN daily p ON p.fecha <= d.fecha GROUP BY d.fecha
"""

PARSED_CHECKINS = f"WITH {CTE_SCAN}\nSELECT * EXCLUDE (created_text) FROM timed"

CONFORMED_CHECKINS = (
    f"WITH {CTE_SCAN}\nSELECT passenger_id, name, flight_id, origin, destination, created_at FROM first_checkins"
)

CONFORMED_TICKETS = f"""WITH {CTE_TICKETS}
SELECT CAST(passenger_id AS VARCHAR) AS passenger_id, name AS sql_name, flight_id AS sql_flight_id,
       CAST(ticket_price AS DOUBLE) AS ticket_price, fecha_actualizacion AS created_at
FROM first_tickets
"""

CONFORMED_WEATHER = f"WITH {CTE_WEATHER}\nSELECT flight_id, weather_conditions, instant AS updated_at FROM first_weather"

PASSENGER_KEY_CONCENTRATION = f"""WITH {CTE_SCAN},
{CTE_TICKETS},
c AS (SELECT passenger_id, count(*) AS checkins FROM first_checkins WHERE passenger_id IS NOT NULL GROUP BY 1),
t AS (SELECT CAST(passenger_id AS VARCHAR) AS passenger_id, count(*) AS tickets FROM first_tickets
      WHERE passenger_id IS NOT NULL GROUP BY 1),
both_sides AS (SELECT coalesce(c.passenger_id, t.passenger_id) AS passenger_id,
                      coalesce(c.checkins, 0) AS checkins, coalesce(t.tickets, 0) AS tickets
               FROM c FULL OUTER JOIN t ON c.passenger_id = t.passenger_id)
SELECT passenger_id, checkins, tickets,
       CASE WHEN checkins > 0 AND tickets > 0 THEN checkins * tickets ELSE checkins + tickets END AS reconciled_rows
FROM both_sides ORDER BY reconciled_rows DESC, passenger_id ASC LIMIT 20
"""
