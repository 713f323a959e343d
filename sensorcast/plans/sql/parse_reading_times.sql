-- Epoch seconds, day and zero-padded HH:mm of every line with a real minute.
WITH p AS (
  SELECT reading_id, try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts FROM readings
  WHERE regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
)
SELECT reading_id, CAST(epoch(ts) AS BIGINT) AS epoch_seconds, CAST(ts AS DATE) AS date,
       strftime(ts, '%H:%M') AS hhmm
FROM p WHERE ts IS NOT NULL AND year(ts) >= 1
