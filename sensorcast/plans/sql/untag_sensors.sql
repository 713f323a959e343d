-- Exact and first-occurrence untagging of each tagged sensor id.
SELECT DISTINCT tagged_sensor, replica,
       CASE WHEN starts_with(tagged_sensor, CAST(replica AS VARCHAR))
            THEN substr(tagged_sensor, length(CAST(replica AS VARCHAR)) + 1) ELSE tagged_sensor END AS exact_sensor,
       CASE WHEN strpos(tagged_sensor, '1') > 0
            THEN substr(tagged_sensor, 1, strpos(tagged_sensor, '1') - 1) || substr(tagged_sensor, strpos(tagged_sensor, '1') + 1)
            ELSE tagged_sensor END AS first_occurrence
FROM keyed_readings
