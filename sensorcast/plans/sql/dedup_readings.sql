-- Latest delivery per sensor and minute.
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
)
SELECT sensor, ts, reading_id, ts_text, value, deliveries FROM latest
