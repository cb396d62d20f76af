"""Reference SQL (DuckDB dialect) for the aggregate-feed jobs.

Each constant states what a job returns over the landed tables registered as
views under their own names; the test suite compares the Spark jobs with it.
"""

#: Every distinct aggregate message, decoded or rejected with a reason.
AGGREGATES_CTE = r"""
agg_msgs AS (SELECT DISTINCT seq, arrival_time, value FROM agg_messages),
agg_obj AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(value) THEN value ELSE 'null' END), '')
            = 'OBJECT' AS ok
  FROM agg_msgs),
agg_typed AS (
  SELECT *,
    json_type(CASE WHEN ok THEN value ELSE '{}' END, '$.state') AS t_state,
    json_type(CASE WHEN ok THEN value ELSE '{}' END, '$.county') AS t_county,
    json_type(CASE WHEN ok THEN value ELSE '{}' END, '$.count') AS t_count,
    json_type(CASE WHEN ok THEN value ELSE '{}' END, '$.pressure') AS t_pressure,
    json_type(CASE WHEN ok THEN value ELSE '{}' END, '$.temperature') AS t_temperature,
    json_extract_string(CASE WHEN ok THEN value ELSE '{}' END, '$.count') AS s_count,
    json_extract_string(CASE WHEN ok THEN value ELSE '{}' END, '$.county') AS s_county
  FROM agg_obj),
agg_checked AS (
  SELECT *,
    CASE
      WHEN NOT ok THEN 'malformed'
      WHEN coalesce(t_state, 'NULL') = 'NULL' OR coalesce(t_count, 'NULL') = 'NULL'
        OR coalesce(t_pressure, 'NULL') = 'NULL' OR coalesce(t_temperature, 'NULL') = 'NULL'
        THEN 'missing_field'
      WHEN t_state <> 'VARCHAR'
        OR t_count NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(s_count AS BIGINT) IS NULL
        OR TRY_CAST(s_count AS BIGINT) < 0
        OR t_pressure NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR t_temperature NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        OR (coalesce(t_county, 'NULL') <> 'NULL'
            AND (t_county NOT IN ('BIGINT', 'UBIGINT') OR TRY_CAST(s_county AS INTEGER) IS NULL))
        THEN 'malformed'
    END AS reason
  FROM agg_typed),
aggregates AS (
  SELECT seq, arrival_time,
         json_extract_string(value, '$.state') AS state,
         CASE WHEN coalesce(t_county, 'NULL') <> 'NULL' THEN TRY_CAST(s_county AS INTEGER) END
           AS county,
         TRY_CAST(s_count AS BIGINT) AS count,
         TRY_CAST(json_extract_string(value, '$.pressure') AS DOUBLE) AS pressure,
         TRY_CAST(json_extract_string(value, '$.temperature') AS DOUBLE) AS temperature
  FROM agg_checked WHERE reason IS NULL),
averages AS (
  SELECT *,
    CASE WHEN count = 0 THEN pressure ELSE pressure / count END AS avg_pressure,
    CASE WHEN count = 0 THEN temperature ELSE temperature / count END AS avg_temperature
  FROM aggregates),
metrics AS (
  SELECT seq, arrival_time, state,
    CASE WHEN count <> 0 AND temperature <> 0 THEN (temperature / count) * 9 / 5 + 32 END
      AS temperature_f,
    CASE WHEN count <> 0 AND temperature <> 0 AND pressure <> 0 AND pressure / count > 0 THEN
      (237.7 * (17.27 * (temperature / count) / (237.7 + temperature / count)
                + ln(pressure / count / 100))
       / (17.27 - (17.27 * (temperature / count) / (237.7 + temperature / count)
                   + ln(pressure / count / 100)))) * 9 / 5 + 32 END AS dew_point_f,
    CASE WHEN count <> 0 AND pressure <> 0 THEN pressure / count END AS humidity
  FROM aggregates)
"""

AGGREGATE_SOURCE = "WITH " + AGGREGATES_CTE + "SELECT * FROM aggregates"

AGGREGATE_REJECTS = "WITH " + AGGREGATES_CTE + """
SELECT seq, arrival_time, value, reason FROM agg_checked WHERE reason IS NOT NULL"""

STATE_AVERAGES = "WITH " + AGGREGATES_CTE + """
SELECT seq, state, count, avg_pressure, avg_temperature FROM averages"""

LATEST_PER_STATE = "WITH " + AGGREGATES_CTE + """
SELECT DISTINCT ON (state) * FROM aggregates ORDER BY state, seq DESC"""

FILTER_STATE = "WITH " + AGGREGATES_CTE + """
SELECT * FROM aggregates WHERE state = (
  SELECT state FROM aggregates GROUP BY state ORDER BY count(*) DESC, state LIMIT 1)"""

DECIMATE_FEED = """
WITH m AS (SELECT DISTINCT seq, arrival_time, value FROM agg_messages),
n AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM m)
SELECT seq, arrival_time, value FROM n WHERE (n - 1) % 3 = 0"""

FEED_FANOUT = """
WITH m AS (SELECT DISTINCT seq, arrival_time, value FROM agg_messages),
n AS (SELECT *, row_number() OVER (ORDER BY seq) AS n FROM m)
SELECT 'full' AS feed, seq, arrival_time, value FROM m
UNION ALL
SELECT 'partial', seq, arrival_time, value FROM n WHERE (n - 1) % 3 = 0"""

DECIMATE_FEED_PER_STATE = "WITH " + AGGREGATES_CTE + """,
n AS (SELECT *, row_number() OVER (PARTITION BY state ORDER BY seq) AS n FROM aggregates)
SELECT seq, state, n, count, pressure, temperature FROM n WHERE (n - 1) % 3 = 0"""

VALID_METRICS = "WITH " + AGGREGATES_CTE + "SELECT * FROM metrics"

TEMPERATURE_FAHRENHEIT = "WITH " + AGGREGATES_CTE + """
SELECT seq, state, avg_temperature * 9 / 5 + 32 AS temperature_f FROM averages"""

DEW_POINT = "WITH " + AGGREGATES_CTE + """,
g AS (SELECT seq, state, avg_pressure AS h,
             CASE WHEN avg_pressure > 0 THEN 17.27 * avg_temperature / (237.7 + avg_temperature)
                  + ln(avg_pressure / 100) END AS g
      FROM averages)
SELECT seq, state,
       CASE WHEN h > 0 AND 17.27 - g <> 0 THEN 237.7 * g / (17.27 - g) END AS dew_point_c,
       CASE WHEN h > 0 AND 17.27 - g <> 0 THEN (237.7 * g / (17.27 - g)) * 9 / 5 + 32 END
         AS dew_point_f
FROM g"""

#: Rounding of the shortest decimal text of a double, ties toward +infinity.
ROUNDED_AVERAGES = "WITH " + AGGREGATES_CTE + """
SELECT seq, state,
  CAST(floor((avg_temperature::VARCHAR::DECIMAL(33,18) + 0.05) * 10) / 10 AS DOUBLE)
    AS temperature,
  CAST(floor((avg_pressure::VARCHAR::DECIMAL(33,18) + 0.005) * 100) / 100 AS DOUBLE)
    AS pressure
FROM averages"""

HEAT_SCALE = "WITH " + AGGREGATES_CTE + """
SELECT seq, state,
  CASE WHEN count <> 0 THEN (avg_temperature - 22) / 8 END AS heat,
  CASE WHEN count <> 0 THEN printf('#%02x%02x%02x',
    least(greatest(floor(111 + 121 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(190 - 57 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(253 - 116 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER)
  END AS color
FROM averages"""

METRIC_LABELS = "WITH " + AGGREGATES_CTE + """,
y AS (SELECT seq,
        floor(temperature_f * 100 + 0.5) / 100 AS yt,
        floor(dew_point_f * 100 + 0.5) / 100 AS yd,
        floor(humidity * 100 + 0.5) / 100 AS yh
      FROM metrics)
SELECT seq,
  CASE WHEN yt < 0 AND round(yt) = 0 THEN '-0' ELSE CAST(round(yt)::BIGINT AS VARCHAR) END
    || ' F' AS temperature_label,
  CASE WHEN yd < 0 AND round(yd) = 0 THEN '-0' ELSE CAST(round(yd)::BIGINT AS VARCHAR) END
    AS dew_point_label,
  CASE WHEN yh < 0 AND round(yh) = 0 THEN '-0' ELSE CAST(round(yh)::BIGINT AS VARCHAR) END
    || ' %' AS humidity_label
FROM y"""

STATE_BOARD = "WITH " + AGGREGATES_CTE + """,
latest AS (SELECT DISTINCT ON (state) * FROM averages ORDER BY state, seq DESC)
SELECT l.state, n.state_name,
  CAST(floor((avg_temperature::VARCHAR::DECIMAL(33,18) + 0.05) * 10) / 10 AS DOUBLE)
    AS temperature,
  CAST(floor((avg_pressure::VARCHAR::DECIMAL(33,18) + 0.005) * 100) / 100 AS DOUBLE)
    AS pressure,
  CASE WHEN count <> 0 THEN printf('#%02x%02x%02x',
    least(greatest(floor(111 + 121 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(190 - 57 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER,
    least(greatest(floor(253 - 116 * ((avg_temperature - 22) / 8) + 0.5), 0), 255)::INTEGER)
  END AS color
FROM latest l LEFT JOIN region_names n ON l.state = n.state"""

#: Tick k holds arrivals in [(k-1)*750, k*750) ms; first non-null value per tick, held.
TICKED_CTE = """,
ticked AS (SELECT *, epoch_ms(arrival_time) // 750 + 1 AS tick FROM metrics),
firsts AS (
  SELECT state, tick,
    arg_min(temperature_f, seq) FILTER (WHERE temperature_f IS NOT NULL) AS temperature_f,
    arg_min(dew_point_f, seq) FILTER (WHERE dew_point_f IS NOT NULL) AS dew_point_f,
    arg_min(humidity, seq) FILTER (WHERE humidity IS NOT NULL) AS humidity
  FROM ticked GROUP BY state, tick)
"""

SAMPLE_AND_HOLD = "WITH " + AGGREGATES_CTE + TICKED_CTE + """,
bounds AS (SELECT min(tick) AS lo, max(tick) AS hi FROM ticked),
grid AS (SELECT s.state, g.tick FROM (SELECT DISTINCT state FROM ticked) s,
         bounds, range(bounds.lo, bounds.hi + 1) g(tick)),
filled AS (
  SELECT g.state, g.tick,
    coalesce(last_value(f.temperature_f IGNORE NULLS) OVER w, 0) AS temperature_f,
    coalesce(last_value(f.dew_point_f IGNORE NULLS) OVER w, 0) AS dew_point_f,
    coalesce(last_value(f.humidity IGNORE NULLS) OVER w, 0) AS humidity
  FROM grid g LEFT JOIN firsts f ON g.state = f.state AND g.tick = f.tick
  WINDOW w AS (PARTITION BY g.state ORDER BY g.tick
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT state, tick, make_timestamp(tick * 750000) AS tick_time,
       temperature_f, dew_point_f, humidity
FROM filled"""

DETAIL_TAIL = """,
bounds AS (SELECT max(tick) AS hi FROM ticked),
grid AS (SELECT s.state, g.tick FROM (SELECT DISTINCT state FROM ticked) s,
         bounds, range(bounds.hi - 59, bounds.hi + 1) g(tick)),
seeded AS (
  SELECT state, tick, temperature_f, dew_point_f, humidity FROM firsts
  UNION ALL SELECT state, tick, NULL, NULL, NULL FROM grid),
filled AS (
  SELECT state, tick,
    coalesce(last_value(temperature_f IGNORE NULLS) OVER w, 0) AS temperature_f,
    coalesce(last_value(dew_point_f IGNORE NULLS) OVER w, 0) AS dew_point_f,
    coalesce(last_value(humidity IGNORE NULLS) OVER w, 0) AS humidity,
    temperature_f IS NULL AND dew_point_f IS NULL AND humidity IS NULL AS blank
  FROM seeded
  WINDOW w AS (PARTITION BY state ORDER BY tick, temperature_f IS NULL AND dew_point_f IS NULL
               AND humidity IS NULL ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
points AS (
  SELECT DISTINCT ON (f.state, f.tick) f.* FROM filled f JOIN grid g
    ON f.state = g.state AND f.tick = g.tick
  ORDER BY f.state, f.tick, f.blank DESC),
y AS (SELECT *, floor(temperature_f * 100 + 0.5) / 100 AS yt,
             floor(dew_point_f * 100 + 0.5) / 100 AS yd,
             floor(humidity * 100 + 0.5) / 100 AS yh FROM points)
SELECT state, CAST(tick - (SELECT hi FROM bounds) + 59 AS INTEGER) AS position,
  make_timestamp(tick * 750000) AS tick_time, temperature_f, dew_point_f, humidity,
  CASE WHEN yt < 0 AND round(yt) = 0 THEN '-0' ELSE CAST(round(yt)::BIGINT AS VARCHAR) END
    || ' F' AS temperature_label,
  CASE WHEN yd < 0 AND round(yd) = 0 THEN '-0' ELSE CAST(round(yd)::BIGINT AS VARCHAR) END
    AS dew_point_label,
  CASE WHEN yh < 0 AND round(yh) = 0 THEN '-0' ELSE CAST(round(yh)::BIGINT AS VARCHAR) END
    || ' %' AS humidity_label
FROM y"""

STATE_DETAIL = "WITH " + AGGREGATES_CTE + TICKED_CTE + DETAIL_TAIL

PACED_SERIES = "WITH " + AGGREGATES_CTE + """,
long AS (
  SELECT state, 'temperature_f' AS metric, seq, temperature_f AS value,
         epoch_ms(arrival_time) // 750 + 1 AS arrival_tick FROM metrics
  WHERE temperature_f IS NOT NULL
  UNION ALL SELECT state, 'dew_point_f', seq, dew_point_f, epoch_ms(arrival_time) // 750 + 1
  FROM metrics WHERE dew_point_f IS NOT NULL
  UNION ALL SELECT state, 'humidity', seq, humidity, epoch_ms(arrival_time) // 750 + 1
  FROM metrics WHERE humidity IS NOT NULL),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY state, metric ORDER BY seq) AS i FROM long),
released AS (
  SELECT *, i + max(arrival_tick - i) OVER (PARTITION BY state, metric ORDER BY seq
                                           ROWS UNBOUNDED PRECEDING) AS release_tick
  FROM numbered)
SELECT r.state, r.metric, r.seq, r.value, r.arrival_tick, r.release_tick,
       (SELECT count(*) FROM long l WHERE l.state = r.state AND l.metric = r.metric
          AND l.arrival_tick <= r.release_tick) - r.i AS backlog
FROM released r"""


#: Values shown and waiting at every tick of the paced series.
LIVE_PLAYBACK = "WITH paced AS (" + PACED_SERIES + """),
spans AS (SELECT state, min(release_tick) AS first, max(release_tick) AS last FROM paced GROUP BY state),
grid AS (SELECT state, unnest(range(first, last + 1)) AS tick FROM spans),
shown AS (
  SELECT state, release_tick AS tick, max(value) FILTER (metric = 'temperature_f') AS t,
         max(value) FILTER (metric = 'dew_point_f') AS d, max(value) FILTER (metric = 'humidity') AS h
  FROM paced GROUP BY ALL),
moves AS (SELECT state, metric, arrival_tick AS tick, 1 AS n FROM paced
          UNION ALL SELECT state, metric, release_tick, -1 FROM paced),
queued AS (
  SELECT state, tick, sum(n) FILTER (metric = 'temperature_f') AS tq,
         sum(n) FILTER (metric = 'dew_point_f') AS dq, sum(n) FILTER (metric = 'humidity') AS hq
  FROM moves GROUP BY ALL)
SELECT state, tick, make_timestamp(tick * 750000) AS tick_time,
       coalesce(last_value(t IGNORE NULLS) OVER w, 0) AS temperature_f,
       coalesce(last_value(d IGNORE NULLS) OVER w, 0) AS dew_point_f,
       coalesce(last_value(h IGNORE NULLS) OVER w, 0) AS humidity,
       coalesce(sum(tq) OVER w, 0)::BIGINT AS temperature_waiting,
       coalesce(sum(dq) OVER w, 0)::BIGINT AS dew_point_waiting,
       coalesce(sum(hq) OVER w, 0)::BIGINT AS humidity_waiting
FROM grid LEFT JOIN shown USING (state, tick) LEFT JOIN queued USING (state, tick)
WINDOW w AS (PARTITION BY state ORDER BY tick ROWS UNBOUNDED PRECEDING)"""


def _over(source_sql: str) -> str:
    """The aggregates CTE over another raw-message relation instead of the feed table."""
    return AGGREGATES_CTE.replace(
        "agg_msgs AS (SELECT DISTINCT seq, arrival_time, value FROM agg_messages)",
        "agg_msgs AS (SELECT DISTINCT seq, arrival_time, value FROM (" + source_sql + "))")


#: The detail series as seen through the one-in-three feed.
STATE_DETAIL_PARTIAL_FEED = STATE_DETAIL.replace(AGGREGATES_CTE, _over(DECIMATE_FEED), 1)

#: Newest 60 held values per state and tick, oldest first, zero-padded on the left.
TRAILING_SERIES = SAMPLE_AND_HOLD.replace("""SELECT state, tick, make_timestamp(tick * 750000) AS tick_time,
       temperature_f, dew_point_f, humidity
FROM filled""", """SELECT state, tick,
  list_concat(list_transform(range(60 - len(t)), lambda x: 0.0::DOUBLE), t) AS temperature_f,
  list_concat(list_transform(range(60 - len(d)), lambda x: 0.0::DOUBLE), d) AS dew_point_f,
  list_concat(list_transform(range(60 - len(h)), lambda x: 0.0::DOUBLE), h) AS humidity
FROM (
  SELECT state, tick, list(temperature_f) OVER w AS t, list(dew_point_f) OVER w AS d,
         list(humidity) OVER w AS h
  FROM filled
  WINDOW w AS (PARTITION BY state ORDER BY tick ROWS BETWEEN 59 PRECEDING AND CURRENT ROW))""")
