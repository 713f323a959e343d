-- Text profiles of replica 1, value copy 0: measure text per 10-minute slot.
WITH rows AS (
  SELECT CASE WHEN starts_with(tagged_sensor, '1') THEN substr(tagged_sensor, 2) ELSE tagged_sensor END AS sensor,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS t, measure_0 AS value
  FROM keyed_readings WHERE replica = 1
),
grid AS (SELECT sensor, CAST(t AS DATE) AS d, hour(t) * 6 + minute(t) // 10 AS slot, value
         FROM rows WHERE t IS NOT NULL AND minute(t) % 10 = 0),
days AS (SELECT sensor, d, count(*) AS n FROM grid GROUP BY sensor, d),
cells AS (
  SELECT days.sensor, days.d, days.n, s.slot, grid.value
  FROM days CROSS JOIN range(144) s(slot)
  LEFT JOIN grid ON grid.sensor = days.sensor AND grid.d = days.d AND grid.slot = s.slot
)
SELECT sensor, d AS date, list(value ORDER BY slot) AS "values", CAST(n AS INTEGER) AS n_filled
FROM cells GROUP BY sensor, d, n
