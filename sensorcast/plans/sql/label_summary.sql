-- Exact six-number summary of the label (linear interpolation between order statistics).
SELECT CAST(min(average) AS DOUBLE) AS min, quantile_cont(average, 0.25) AS q1, quantile_cont(average, 0.5) AS median,
       avg(average) AS mean, quantile_cont(average, 0.75) AS q3, CAST(max(average) AS DOUBLE) AS max
FROM labelled_days
