-- Numeric 144-slot profile per sensor and day.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
latest AS (
  SELECT sensor, ts, arg_max(value, reading_id) AS value, max(reading_id) AS reading_id,
         arg_max(ts_text, reading_id) AS ts_text, count(*) AS deliveries
  FROM valid GROUP BY sensor, ts
),
grid AS (
  SELECT sensor, CAST(ts AS DATE) AS d, hour(ts) * 6 + minute(ts) // 10 AS slot, CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS x
  FROM latest WHERE minute(ts) % 10 = 0
),
days AS (SELECT sensor, d, count(*) AS n_slots FROM grid GROUP BY sensor, d),
cells AS (
  SELECT days.sensor, days.d, days.n_slots, s.slot, grid.x
  FROM days CROSS JOIN range(144) s(slot)
  LEFT JOIN grid ON grid.sensor = days.sensor AND grid.d = days.d AND grid.slot = s.slot
)
SELECT sensor, d AS date, list(x ORDER BY slot) AS "values", CAST(n_slots AS INTEGER) AS n_slots
FROM cells GROUP BY sensor, d, n_slots
