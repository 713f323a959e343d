-- Positional segments: values in time order, cut after each 23:50 reading.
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
marked AS (
  SELECT sensor, ts, value,
         CASE WHEN hour(ts) = 23 AND minute(ts) = 50 THEN 1 ELSE 0 END AS is_close
  FROM latest
),
seg AS (
  SELECT *, coalesce(sum(is_close) OVER (PARTITION BY sensor ORDER BY ts
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg_no
  FROM marked
),
closed AS (
  SELECT sensor, seg_no, max(CASE WHEN is_close = 1 THEN CAST(ts AS DATE) END) AS d,
         list(value ORDER BY ts) AS "values", CAST(count(*) AS INTEGER) AS n
  FROM seg GROUP BY sensor, seg_no
)
SELECT sensor, d AS date, "values", n FROM closed WHERE d IS NOT NULL
