-- Lines at least a day behind the latest minute already delivered for their sensor.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
ahead AS (
  SELECT reading_id, sensor, ts,
         max(ts) OVER (PARTITION BY sensor ORDER BY reading_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS ahead
  FROM valid
)
SELECT reading_id, sensor, ts, CAST((epoch(ahead) - epoch(ts)) // 60 AS BIGINT) AS lateness_minutes
FROM ahead WHERE epoch(ahead) - epoch(ts) >= 86400
