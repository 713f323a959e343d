-- Positional days of replica 1: measure texts in time order, cut at each 23:50 row.
WITH rows AS (
  SELECT CASE WHEN starts_with(tagged_sensor, '1') THEN substr(tagged_sensor, 2) ELSE tagged_sensor END AS sensor,
         ts, measure_0 AS value, CASE WHEN ends_with(ts_text, '23:50') THEN 1 ELSE 0 END AS is_close
  FROM keyed_readings WHERE replica = 1
),
seg AS (
  SELECT *, coalesce(sum(is_close) OVER (PARTITION BY sensor ORDER BY ts
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS seg_no
  FROM rows
),
closed AS (
  SELECT sensor, seg_no, max(CASE WHEN is_close = 1 THEN CAST(timezone('UTC', ts) AS DATE) END) AS d,
         list(value ORDER BY ts) AS "values"
  FROM seg GROUP BY sensor, seg_no
)
SELECT sensor, d AS date, "values" FROM closed WHERE d IS NOT NULL
