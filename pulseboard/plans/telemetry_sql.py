"""Reference SQL (DuckDB dialect) for the device-topic jobs.

Each constant states what a job returns over the landed tables registered as
views under their own names.  The test suite runs them in DuckDB and compares
with the Spark jobs; the jobs themselves never run this SQL.
"""

from pulseboard.plans import dashboard_sql, weblogs_sql

#: Every distinct device message classified as reading, other type or reject.
DEVICE_OUTCOMES_CTE = r"""
device_msgs AS (SELECT DISTINCT seq, arrival_time, value FROM device_messages),
device_obj AS (
  SELECT seq, arrival_time, value FROM device_msgs
  WHERE coalesce(json_type(CASE WHEN json_valid(value) THEN value ELSE 'null' END), '')
        = 'OBJECT'),
device_env AS (
  SELECT seq, arrival_time, value,
         json_type(value, '$.deviceGuid') AS t_guid,
         json_type(value, '$.notification') AS t_note,
         json_type(value, '$.timestamp') AS t_ts,
         json_type(value, '$.parameters') AS t_par,
         json_type(value, '$.parameters.jsonString') AS t_js,
         json_extract_string(value, '$.deviceGuid') AS deviceGuid,
         json_extract_string(value, '$.notification') AS notification,
         json_extract_string(value, '$.timestamp') AS ts,
         coalesce(json_extract_string(value, '$.parameters.jsonString'), '{}') AS parameters
  FROM device_obj),
device_env_checked AS (
  SELECT *,
    CASE
      WHEN coalesce(t_guid, 'NULL') = 'NULL' OR coalesce(t_note, 'NULL') = 'NULL'
        OR coalesce(t_ts, 'NULL') = 'NULL' OR coalesce(t_par, 'NULL') = 'NULL'
        THEN 'missing_field'
      WHEN t_guid <> 'VARCHAR' OR t_note <> 'VARCHAR' OR t_ts <> 'VARCHAR' OR t_par <> 'OBJECT'
        OR (t_js IS NOT NULL AND t_js <> 'VARCHAR') THEN 'malformed'
    END AS env_reason
  FROM device_env),
device_kept AS (
  SELECT *, coalesce(json_valid(parameters)
                     AND json_type(CASE WHEN json_valid(parameters) THEN parameters
                                        ELSE 'null' END) = 'OBJECT', false) AS p_ok
  FROM device_env_checked
  WHERE env_reason IS NULL
    AND translate(notification, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        = 'notificationtemperaturepressure'),
device_payload AS (
  SELECT *,
         json_type(CASE WHEN p_ok THEN parameters ELSE '{}' END, '$.state') AS t_state,
         json_type(CASE WHEN p_ok THEN parameters ELSE '{}' END, '$.county') AS t_county,
         json_type(CASE WHEN p_ok THEN parameters ELSE '{}' END, '$.pressure') AS t_pressure,
         json_type(CASE WHEN p_ok THEN parameters ELSE '{}' END, '$.temp') AS t_temp
  FROM device_kept WHERE p_ok),
device_payload_checked AS (
  SELECT *,
    CASE
      WHEN length(ts) < 19 THEN 'short_timestamp'
      WHEN coalesce(t_state, 'NULL') = 'NULL' OR coalesce(t_county, 'NULL') = 'NULL'
        OR coalesce(t_pressure, 'NULL') = 'NULL' OR coalesce(t_temp, 'NULL') = 'NULL'
        THEN 'missing_field'
      WHEN t_state NOT IN ('VARCHAR', 'BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_county NOT IN ('BIGINT', 'UBIGINT')
        OR TRY_CAST(json_extract_string(parameters, '$.county') AS INTEGER) IS NULL
        OR t_pressure NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_temp NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'malformed'
    END AS reason
  FROM device_payload),
device_readings AS (
  SELECT seq, arrival_time, deviceGuid, ts,
         json_extract_string(parameters, '$.state') AS state,
         CAST(json_extract_string(parameters, '$.county') AS INTEGER) AS county,
         CAST(json_extract_string(parameters, '$.pressure') AS DOUBLE) AS pressure,
         CAST(json_extract_string(parameters, '$.temp') AS DOUBLE) AS temperature
  FROM device_payload_checked WHERE reason IS NULL),
device_rejects AS (
  SELECT seq, arrival_time, value, 'malformed' AS reason FROM device_msgs
  WHERE seq NOT IN (SELECT seq FROM device_obj)
  UNION ALL
  SELECT seq, arrival_time, value, env_reason FROM device_env_checked WHERE env_reason IS NOT NULL
  UNION ALL
  SELECT seq, arrival_time, value, 'malformed' FROM device_kept WHERE NOT p_ok
  UNION ALL
  SELECT seq, arrival_time, value, reason FROM device_payload_checked WHERE reason IS NOT NULL),
readings AS (
  SELECT seq, arrival_time, deviceGuid, substring(ts, 12, 8) AS timestamp, state, county,
         pressure, temperature
  FROM device_readings)
"""

PARSE_READINGS = "WITH " + DEVICE_OUTCOMES_CTE + "SELECT * FROM readings"

MESSAGE_REJECTS = "WITH " + DEVICE_OUTCOMES_CTE + "SELECT * FROM device_rejects"

PARSE_ENVELOPES = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT seq, arrival_time, deviceGuid, notification, ts AS timestamp, parameters
FROM device_env_checked WHERE env_reason IS NULL"""

FILTER_NOTIFICATION_TYPE = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT seq, arrival_time, deviceGuid, notification, ts AS timestamp, parameters
FROM device_kept"""

READING_TIME_OF_DAY = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT seq, substring(ts, 12, 8) AS time_of_day
FROM device_env_checked WHERE env_reason IS NULL AND length(ts) >= 19"""

STATE_TOTALS = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT state, arg_min(county, seq) AS county, count(*) AS count,
       sum(pressure) AS pressure, sum(temperature) AS temperature
FROM readings GROUP BY state"""

#: Windows [s, s + 30 s) for s a whole multiple of 2 s: each reading in 15 of them.
SLIDING_STATE_TOTALS = "WITH " + DEVICE_OUTCOMES_CTE + """,
slotted AS (
  SELECT r.*, epoch_us(arrival_time) // 2000000 - i AS slot
  FROM readings r CROSS JOIN range(15) t(i))
SELECT make_timestamp(slot * 2000000) AS window_start,
       make_timestamp(slot * 2000000 + 30000000) AS window_end,
       state, arg_min(county, seq) AS county, count(*) AS count,
       sum(pressure) AS pressure, sum(temperature) AS temperature
FROM slotted GROUP BY slot, state"""

SLIDING_READINGS_REPLAY = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT make_timestamp((epoch_us(arrival_time) // 2000000 - i) * 2000000) AS window_start,
       make_timestamp((epoch_us(arrival_time) // 2000000 - i) * 2000000 + 30000000)
         AS window_end,
       r.*
FROM readings r CROSS JOIN range(15) t(i)"""

STATE_NAMES = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT r.*, n.state_name FROM readings r LEFT JOIN region_names n ON r.state = n.state"""

UNKNOWN_REGION_CODES = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT state, count(*) AS readings, min(seq) AS first_seq FROM readings
WHERE state NOT IN (SELECT state FROM region_names) GROUP BY state"""

INGEST_AUDIT = "WITH " + DEVICE_OUTCOMES_CTE + """,
per_minute AS (
  SELECT date_trunc('minute', arrival_time AT TIME ZONE 'UTC') AS minute, seq FROM device_msgs),
acc AS (SELECT seq FROM readings), rej AS (SELECT seq FROM device_rejects)
SELECT minute, count(*) AS messages,
       count(*) FILTER (WHERE seq IN (SELECT seq FROM acc)) AS accepted,
       count(*) FILTER (WHERE seq IN (SELECT seq FROM rej)) AS rejected,
       count(*) - count(*) FILTER (WHERE seq IN (SELECT seq FROM acc))
                - count(*) FILTER (WHERE seq IN (SELECT seq FROM rej)) AS other_types
FROM per_minute GROUP BY minute"""

DUPLICATE_DELIVERIES = """
SELECT source, seq, count(*) AS copies,
       count(DISTINCT (arrival_time, value)) = 1 AS same_value
FROM (SELECT 'device' AS source, * FROM device_messages
      UNION ALL SELECT 'aggregate', * FROM agg_messages)
GROUP BY source, seq HAVING count(*) > 1"""

NOTIFICATION_SOURCE = "SELECT DISTINCT seq, arrival_time, value FROM device_messages"

#: Flat JSON of a reading in the feed's field order.
ENCODE_MESSAGES = "WITH " + DEVICE_OUTCOMES_CTE + """
SELECT seq, json_object('deviceGuid', deviceGuid, 'timestamp', timestamp, 'state', state,
                        'county', county, 'pressure', pressure,
                        'temperature', temperature)::VARCHAR AS value
FROM readings"""

STATE_MONITOR = "WITH totals AS (" + SLIDING_STATE_TOTALS + """)
SELECT window_start, window_end, state,
       json_object('state', state, 'county', county, 'count', count, 'pressure', pressure,
                   'temperature', temperature)::VARCHAR AS value
FROM totals"""

PUBLISH_FEED = "WITH published AS (" + STATE_MONITOR + ") SELECT value FROM published"

READINGS_FEED = "WITH replay AS (" + SLIDING_READINGS_REPLAY + """)
SELECT window_start, window_end, seq,
       json_object('deviceGuid', deviceGuid, 'timestamp', timestamp, 'state', state,
                   'county', county, 'pressure', pressure,
                   'temperature', temperature)::VARCHAR AS value
FROM replay"""

#: The device's own timestamp (first 23 characters, UTC) in place of arrival time.
EVENT_TIME_STATE_TOTALS = "WITH " + DEVICE_OUTCOMES_CTE + r""",
stamped AS (
  SELECT seq, state, county, pressure, temperature,
         CASE WHEN regexp_full_match(substring(ts, 1, 23),
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
              THEN try_strptime(substring(ts, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS event_time
  FROM device_readings),
slotted AS (
  SELECT s.*, epoch_us(event_time) // 2000000 - i AS slot
  FROM stamped s CROSS JOIN range(15) t(i) WHERE event_time IS NOT NULL)
SELECT make_timestamp(slot * 2000000) AS window_start,
       make_timestamp(slot * 2000000 + 30000000) AS window_end,
       state, arg_min(county, seq) AS county, count(*) AS count,
       sum(pressure) AS pressure, sum(temperature) AS temperature
FROM slotted GROUP BY slot, state"""

#: Window totals with guarded detail metrics.
STATE_WINDOW_METRICS = "WITH w AS (" + SLIDING_STATE_TOTALS + """)
SELECT window_start, window_end, state, count,
  CASE WHEN count <> 0 AND temperature <> 0 THEN (temperature / count) * 9 / 5 + 32 END
    AS temperature_f,
  CASE WHEN count <> 0 AND temperature <> 0 AND pressure <> 0 AND pressure / count > 0 THEN
    (237.7 * (17.27 * (temperature / count) / (237.7 + temperature / count)
              + ln(pressure / count / 100))
     / (17.27 - (17.27 * (temperature / count) / (237.7 + temperature / count)
                 + ln(pressure / count / 100)))) * 9 / 5 + 32 END AS dew_point_f,
  CASE WHEN count <> 0 AND pressure <> 0 THEN pressure / count END AS humidity
FROM w"""

WINDOW_HEAT_MAP = "WITH w AS (" + SLIDING_STATE_TOTALS + """)
SELECT window_start, window_end, w.state, n.state_name,
  temperature / count AS avg_temperature,
  printf('#%02x%02x%02x',
    least(greatest(floor(111 + 121 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(190 - 57 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(253 - 116 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER)
    AS color
FROM w LEFT JOIN region_names n ON w.state = n.state"""

#: Per state its latest window ending at or before the last whole 2 s of arrivals.
MONITOR_BOARD = "WITH w AS (" + SLIDING_STATE_TOTALS + """),
cut AS (SELECT make_timestamp(max(epoch_us(arrival_time)) // 2000000 * 2000000) AS as_of
        FROM device_messages
        WHERE seq IN (SELECT seq FROM (""" + PARSE_READINGS + """))),
latest AS (
  SELECT DISTINCT ON (state) * FROM w, cut WHERE window_end <= as_of
  ORDER BY state, window_end DESC)
SELECT l.state, n.state_name, window_end,
  CAST(floor(((temperature / count)::VARCHAR::DECIMAL(33,18) + 0.05) * 10) / 10 AS DOUBLE)
    AS temperature,
  CAST(floor(((pressure / count)::VARCHAR::DECIMAL(33,18) + 0.005) * 100) / 100 AS DOUBLE)
    AS pressure,
  printf('#%02x%02x%02x',
    least(greatest(floor(111 + 121 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(190 - 57 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(253 - 116 * ((temperature / count - 22) / 8) + 0.5), 0), 255)::INTEGER)
    AS color
FROM latest l LEFT JOIN region_names n ON l.state = n.state"""

#: Window totals taken as aggregates arriving at window_end, ordered by (end, state).
MONITOR_DETAIL = "WITH w AS (" + SLIDING_STATE_TOTALS + """),
metrics AS (
  SELECT {'e': window_end, 's': state} AS seq, window_end AS arrival_time, state,
    CASE WHEN count <> 0 AND temperature <> 0 THEN (temperature / count) * 9 / 5 + 32 END
      AS temperature_f,
    CASE WHEN count <> 0 AND temperature <> 0 AND pressure <> 0 AND pressure / count > 0 THEN
      (237.7 * (17.27 * (temperature / count) / (237.7 + temperature / count)
                + ln(pressure / count / 100))
       / (17.27 - (17.27 * (temperature / count) / (237.7 + temperature / count)
                   + ln(pressure / count / 100)))) * 9 / 5 + 32 END AS dew_point_f,
    CASE WHEN count <> 0 AND pressure <> 0 THEN pressure / count END AS humidity
  FROM w)""" + dashboard_sql.TICKED_CTE + dashboard_sql.DETAIL_TAIL

#: Rejects of the three inputs counted per source and reason.
REJECT_SUMMARY = ("WITH " + DEVICE_OUTCOMES_CTE + "," + dashboard_sql.AGGREGATES_CTE + ","
                  + weblogs_sql.VISITS_CTE + """
SELECT source, reason, count(*) AS rows FROM (
  SELECT 'device' AS source, reason FROM device_rejects
  UNION ALL SELECT 'aggregate', reason FROM agg_checked WHERE reason IS NOT NULL
  UNION ALL SELECT 'visit', reason FROM checked WHERE reason IS NOT NULL)
GROUP BY source, reason""")

#: Arrival time minus the device's own timestamp, per region.
DEVICE_CLOCK_SKEW = "WITH " + DEVICE_OUTCOMES_CTE + r""",
stamped AS (
  SELECT state, arrival_time,
         CASE WHEN regexp_full_match(substring(ts, 1, 23),
                                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{3}')
              THEN try_strptime(substring(ts, 1, 23), '%Y-%m-%dT%H:%M:%S.%g') END AS event_time
  FROM device_readings),
b AS (SELECT state, event_time IS NOT NULL AS ok,
             (epoch_us(arrival_time) - epoch_us(event_time)) / 1e6 AS behind FROM stamped)
SELECT state, count(*) AS readings, count(*) FILTER (WHERE ok) AS stamped,
       count(*) FILTER (WHERE behind > 60) AS behind_over_1m,
       max(behind) AS max_behind_s, avg(behind) AS mean_behind_s
FROM b GROUP BY state"""
