-- Readings at the instant clocks in Paris show their minute, three row copies and two value copies.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
zoned AS (SELECT *, timezone('Europe/Paris', ts) AS later, later - INTERVAL 1 HOUR AS earlier FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
valid AS (
  -- Clocks show some minutes twice; the earlier instant counts.
  SELECT * REPLACE (timezone('UTC', CASE WHEN timezone('Europe/Paris', earlier) = ts THEN earlier ELSE later END) AS ts) FROM zoned
),
latest AS (
  SELECT sensor, ts, arg_max(value, reading_id) AS value, max(reading_id) AS reading_id,
         arg_max(ts_text, reading_id) AS ts_text
  FROM valid GROUP BY sensor, ts
)
SELECT CAST(r.replica AS VARCHAR) || '-' || sensor || CAST(CAST(epoch(ts) AS BIGINT) AS VARCHAR) AS row_key,
       CAST(r.replica AS INTEGER) AS replica, CAST(r.replica AS VARCHAR) || sensor AS tagged_sensor, ts_text, ts, value AS measure_0, value AS measure_1
FROM latest CROSS JOIN range(3) r(replica)
