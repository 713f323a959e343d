-- Data lines refused for a value field that is neither blank nor a number.
WITH raw AS (
  SELECT line_id, file_name, line,
         list_transform(string_split(line, ','), lambda x: trim(x, ' '||chr(9)||chr(10)||chr(11)||chr(12)||chr(13))) AS r
  FROM profile_lines WHERE line_no <> 0
),
split AS (
  SELECT line_id, file_name, line,
         r[1:len(r) - coalesce(list_position(list_transform(list_reverse(r), lambda x: x <> ''), true) - 1, len(r))] AS f
  FROM raw
),
bad AS (
  SELECT line_id, file_name, line,
         len(list_filter(f[3:], lambda x: x <> '' AND NOT regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?'))) AS n_bad
  FROM split
)
SELECT line_id, file_name, line, CAST(n_bad AS INTEGER) AS n_bad FROM bad WHERE n_bad > 0
