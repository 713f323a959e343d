-- Completeness of each sensor-day's 10-minute record.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
mins AS (SELECT DISTINCT sensor, ts FROM valid)
SELECT sensor, CAST(ts AS DATE) AS date,
       CAST(count(*) FILTER (WHERE minute(ts) % 10 = 0) AS INTEGER) AS grid_slots,
       CAST(count(*) FILTER (WHERE minute(ts) % 10 <> 0) AS INTEGER) AS off_grid,
       count(*) FILTER (WHERE minute(ts) % 10 = 0) = 144 AS complete,
       count(*) FILTER (WHERE hour(ts) = 23 AND minute(ts) = 50) > 0 AS closed
FROM mins GROUP BY sensor, CAST(ts AS DATE)
