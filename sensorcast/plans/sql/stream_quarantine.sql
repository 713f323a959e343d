-- Quarantine of the stream: every invalid line with its first failed check.
SELECT reading_id,
       CASE WHEN sensor IS NULL OR sensor = '' THEN 'empty_sensor'
            WHEN ts_text IS NULL OR value IS NULL THEN 'too_few_fields'
            ELSE 'bad_time' END AS reason
FROM readings
WHERE sensor IS NULL OR sensor = '' OR ts_text IS NULL OR value IS NULL
   OR NOT regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
   OR try_strptime(ts_text, '%Y-%m-%d %H:%M') IS NULL
   OR year(try_strptime(ts_text, '%Y-%m-%d %H:%M')) < 1
