-- Span, days seen, missing and complete days, and valid lines per sensor.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
days AS (
  SELECT sensor, CAST(ts AS DATE) AS d,
         count(DISTINCT ts) FILTER (WHERE minute(ts) % 10 = 0) AS grid_slots
  FROM valid GROUP BY sensor, CAST(ts AS DATE)
),
lines AS (SELECT sensor, count(*) AS lines FROM valid GROUP BY sensor)
SELECT days.sensor, min(d) AS first_day, max(d) AS last_day, CAST(count(*) AS INTEGER) AS days_seen,
       CAST(date_diff('day', min(d), max(d)) + 1 - count(*) AS INTEGER) AS missing_days,
       CAST(count(*) FILTER (WHERE grid_slots = 144) AS INTEGER) AS complete_days,
       any_value(lines.lines) AS lines
FROM days JOIN lines ON lines.sensor = days.sensor
GROUP BY days.sensor
