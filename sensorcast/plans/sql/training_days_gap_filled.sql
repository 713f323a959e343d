-- Day profiles with gaps of up to 6 slots on a straight line, labelled with the next day's mean reading.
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
numbers AS (
  SELECT sensor, CAST(epoch(ts) AS BIGINT) // 600 AS tick, CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS x FROM latest WHERE minute(ts) % 10 = 0
),
own AS (
  SELECT *, lead(tick) OVER w AS next_at, lead(x) OVER w AS next_x FROM numbers WHERE x IS NOT NULL WINDOW w AS (PARTITION BY sensor ORDER BY tick)
),
filled AS (
  SELECT sensor, tick AS k, x, 0 AS made FROM own
  UNION ALL
  SELECT sensor, tick + i, x + (next_x - x) * i / (next_at - tick), 1 FROM own CROSS JOIN range(1, 7) r(i) WHERE next_at - tick <= 7 AND i < next_at - tick
),
days AS (
  SELECT sensor, k // 144 AS day, map_from_entries(list((k % 144, x))) AS slots, CAST(sum(made) AS INTEGER) AS n_interpolated, avg(x) AS mean
  FROM filled GROUP BY sensor, day HAVING min(made) = 0
)
SELECT sensor, DATE '1970-01-01' + CAST(day AS INTEGER) AS date, list_transform(range(144), lambda i: slots[i]) AS "values", n_interpolated,
       coalesce(lead(mean) OVER (PARTITION BY sensor ORDER BY day), 0.0) AS average
FROM days
