-- Day mean over 144 slots (gaps as zero) and the next available day's mean.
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
  SELECT sensor, CAST(ts AS DATE) AS d, hour(ts) * 6 + minute(ts) // 10 AS slot,
         coalesce(CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END, 0.0) AS x
  FROM latest WHERE minute(ts) % 10 = 0
),
days AS (
  SELECT sensor, d, CAST(count(*) AS INTEGER) AS n_slots, sum(x ORDER BY slot) / 144.0 AS day_mean
  FROM grid GROUP BY sensor, d
)
SELECT sensor, d AS date, n_slots, day_mean,
       coalesce(lead(day_mean) OVER (PARTITION BY sensor ORDER BY d), 0.0) AS next_day_mean
FROM days
