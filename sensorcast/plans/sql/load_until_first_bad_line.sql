-- Lines before the first invalid line, latest delivery per reading, three row copies.
WITH checks AS (
  SELECT reading_id,
         NOT (sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
              AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
              AND try_strptime(ts_text, '%Y-%m-%d %H:%M') IS NOT NULL
              AND year(try_strptime(ts_text, '%Y-%m-%d %H:%M')) >= 1) AS bad
  FROM readings
),
cut AS (SELECT coalesce(min(reading_id) FILTER (WHERE bad), 9223372036854775807) AS b FROM checks),
parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
    AND reading_id < (SELECT b FROM cut)
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
latest AS (
  SELECT sensor, ts, arg_max(value, reading_id) AS value, max(reading_id) AS reading_id,
         arg_max(ts_text, reading_id) AS ts_text
  FROM valid GROUP BY sensor, ts
)
SELECT CAST(r.replica AS VARCHAR) || '-' || sensor || CAST(CAST(epoch(ts) AS BIGINT) AS VARCHAR) AS row_key,
       CAST(r.replica AS INTEGER) AS replica, CAST(r.replica AS VARCHAR) || sensor AS tagged_sensor, ts_text, value AS measure_0, value AS measure_1
FROM latest CROSS JOIN range(3) r(replica)
