-- Each label over the table's largest label.
WITH s AS (SELECT max(average) AS scale FROM labelled_days)
SELECT sensor, date, average, CASE WHEN s.scale <> 0 THEN average / s.scale END AS scaled, s.scale AS scale
FROM labelled_days CROSS JOIN s
