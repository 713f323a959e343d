-- Replica 1, value copy 2, sensor untagged from the start.
SELECT row_key,
       CASE WHEN starts_with(tagged_sensor, '1') THEN substr(tagged_sensor, 2) ELSE tagged_sensor END AS sensor,
       ts_text, measure_2 AS value
FROM keyed_readings WHERE replica = 1
