-- Position of each row's date among the distinct dates; the earliest is the baseline.
WITH levels AS (SELECT date, CAST(row_number() OVER (ORDER BY date) - 1 AS INTEGER) AS level_index
                FROM (SELECT DISTINCT date FROM labelled_days))
SELECT l.sensor, l.date, levels.level_index FROM labelled_days l JOIN levels USING (date)
WHERE levels.level_index >= 1
