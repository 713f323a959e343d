-- Readings delivered more than once with differing value texts.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1)
SELECT sensor, ts, count(*) AS deliveries, count(DISTINCT value) AS distinct_values,
       arg_min(value, reading_id) AS first_value, arg_max(value, reading_id) AS winning_value
FROM valid GROUP BY sensor, ts HAVING count(DISTINCT value) >= 2
