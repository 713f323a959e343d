-- Rows whose (sensor, date) is not among the even-day-of-month training rows.
WITH train AS (SELECT sensor, date FROM labelled_days WHERE day(date) % 2 = 0)
SELECT sensor, date, average FROM labelled_days l
WHERE NOT EXISTS (SELECT 1 FROM train t WHERE t.sensor = l.sensor AND t.date = l.date)
