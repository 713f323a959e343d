-- Rows whose key starts with '1', untagged at the first '1', in row-key byte order.
WITH rows AS (
  SELECT row_key, replica,
         CASE WHEN strpos(tagged_sensor, '1') > 0
              THEN substr(tagged_sensor, 1, strpos(tagged_sensor, '1') - 1) || substr(tagged_sensor, strpos(tagged_sensor, '1') + 1)
              ELSE tagged_sensor END AS sensor,
         ts_text, measure_0 AS value
  FROM keyed_readings WHERE starts_with(row_key, '1')
)
SELECT CAST(row_number() OVER (ORDER BY row_key COLLATE C) - 1 AS BIGINT) AS position,
       row_key, replica, sensor, ts_text, value
FROM rows
