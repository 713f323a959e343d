-- Error metrics of the day's last slot as the forecast of its label, pairs with a missing value dropped.
WITH p AS (SELECT average AS o, v144 AS p FROM labelled_days WHERE average IS NOT NULL AND v144 IS NOT NULL),
e AS (SELECT o, o - p AS err, 100.0 * (o - p) / greatest(o, pow(2, -26)) AS perr FROM p)
SELECT avg(err) AS me, sqrt(avg(err * err)) AS rmse, avg(abs(err)) AS mae, avg(perr) AS mpe, avg(abs(perr)) AS mape,
       CASE WHEN var_pop(o) * count(o) > 0 THEN 1 - sum(err * err) / (var_pop(o) * count(o)) END AS r_squared
FROM e
