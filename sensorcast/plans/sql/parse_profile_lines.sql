-- Good data lines of the wide profile files as numeric profiles.
WITH raw AS (
  SELECT line_id, file_name,
         list_transform(string_split(line, ','), lambda x: trim(x, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS r
  FROM profile_lines WHERE line_no <> 0
),
split AS (
  SELECT line_id, file_name,
         r[1:len(r) - coalesce(list_position(list_transform(list_reverse(r), lambda x: x <> ''), true) - 1, len(r))] AS f
  FROM raw
),
good AS (
  SELECT line_id, f[1] AS sensor, try_strptime(f[2], '%Y-%m-%d')::DATE AS d,
         list_transform(f[3:], lambda x: CASE WHEN x = '' THEN 0.0 ELSE TRY_CAST(x AS DOUBLE) END) AS vals
  FROM split
  WHERE len(list_filter(f[3:], lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) = 0
)
SELECT line_id, sensor, d AS date, vals AS "values", CAST(len(vals) AS INTEGER) AS n FROM good
