-- Per delivery file: lines, invalid lines, and problems among the valid ones.
WITH parsed AS (
  SELECT reading_id, source_file, sensor, ts_text, value,
         try_strptime(ts_text, '%Y-%m-%d %H:%M') AS ts
  FROM readings
  WHERE sensor IS NOT NULL AND sensor <> '' AND ts_text IS NOT NULL AND value IS NOT NULL
    AND regexp_full_match(ts_text, '[0-9]{1,4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}')
),
valid AS (SELECT * FROM parsed WHERE ts IS NOT NULL AND year(ts) >= 1),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY sensor, ts ORDER BY reading_id) AS k FROM valid
),
good AS (
  SELECT source_file, count(*) AS n,
         count(*) FILTER (WHERE CASE WHEN regexp_full_match(trim(value, ' '||chr(9)||chr(10)||chr(13)), '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
     THEN CAST(trim(value, ' '||chr(9)||chr(10)||chr(13)) AS DOUBLE) END IS NULL) AS non_numeric,
         count(*) FILTER (WHERE minute(ts) % 10 <> 0) AS off_grid,
         count(*) FILTER (WHERE k > 1) AS repeats
  FROM ranked GROUP BY source_file
),
alll AS (SELECT source_file, count(*) AS lines FROM readings GROUP BY source_file)
SELECT alll.source_file, alll.lines, alll.lines - coalesce(good.n, 0) AS invalid,
       coalesce(good.non_numeric, 0) AS non_numeric, coalesce(good.off_grid, 0) AS off_grid,
       coalesce(good.repeats, 0) AS repeats
FROM alll LEFT JOIN good ON good.source_file = alll.source_file
