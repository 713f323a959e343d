-- Quartile bins of the label; ceil(0.7 m) rows of each bin train, in keyed-draw order.
WITH q AS (
  SELECT list_sort(list_distinct([quantile_cont(average, 0.0), quantile_cont(average, 0.25), quantile_cont(average, 0.5),
                                  quantile_cont(average, 0.75), quantile_cont(average, 1.0)])) AS c
  FROM labelled_days
),
binned AS (
  SELECT sensor, date, average, (('0x' || substr(md5(concat_ws('|', '42', sensor, CAST(date AS VARCHAR))), 1, 8))::BIGINT / 4294967296.0) AS u,
         CASE WHEN len(c) <= 2 THEN 1
              ELSE coalesce(list_position(list_transform(c[2:len(c) - 1], lambda x: average <= x), true), len(c) - 1) END AS bin
  FROM labelled_days CROSS JOIN q
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY bin ORDER BY u, sensor, date) AS k, count(*) OVER (PARTITION BY bin) AS m
  FROM binned
)
SELECT sensor, date, CAST(bin AS INTEGER) AS bin, k <= ceil(0.7 * m) AS is_train FROM ranked
