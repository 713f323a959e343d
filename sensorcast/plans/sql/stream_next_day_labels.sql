-- Streamed day means (gaps and non-numeric slots as 0) and the next streamed day's mean.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
marked AS (
  SELECT *, coalesce(epoch(CAST(CAST(ts AS DATE) AS TIMESTAMP)) + 86400
                     <= max(epoch(ts)) OVER (ORDER BY reading_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - 172800,
                     false) AS too_late
  FROM valid
),
latest AS (
  SELECT sensor, ts, arg_max(value, reading_id) AS value
  FROM marked WHERE NOT too_late AND minute(ts) % 10 = 0 GROUP BY sensor, ts
),
days AS (
  SELECT sensor, CAST(ts AS DATE) AS d, sum(coalesce(CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END, 0.0) ORDER BY ts) / 144.0 AS day_mean
  FROM latest GROUP BY sensor, CAST(ts AS DATE)
)
SELECT sensor, d AS date, day_mean, lead(day_mean) OVER (PARTITION BY sensor ORDER BY d) AS next_day_mean FROM days
