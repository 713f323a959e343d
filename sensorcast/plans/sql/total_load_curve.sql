-- Each meter's mean reading in every 10-minute interval, added up over all meters.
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
  SELECT sensor, time_bucket(INTERVAL 10 MINUTE, ts) AS slot_start, CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END AS x FROM latest
),
loads AS (SELECT sensor, slot_start, avg(x) AS load FROM numbers WHERE x IS NOT NULL GROUP BY sensor, slot_start)
SELECT slot_start, count(*) AS meters, sum(load) AS total FROM loads GROUP BY slot_start
