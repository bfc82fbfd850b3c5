WITH l AS (
  SELECT delivery_id, file_name, landed_at, line,
         line = '' OR line = chr(13) AS is_empty,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^\x{FEFF}', ''), ',') AS f
  FROM bar_lines
), k AS (
  SELECT *, len(f) AS n,
    ((f[5] IS NOT NULL AND f[5] <> '' AND NOT regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')) OR (f[6] IS NOT NULL AND f[6] <> '' AND NOT regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')) OR (f[7] IS NOT NULL AND f[7] <> '' AND NOT regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')) OR (f[8] IS NOT NULL AND f[8] <> '' AND NOT regexp_full_match(f[8], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *')) OR (f[9] IS NOT NULL AND f[9] <> '' AND NOT regexp_full_match(f[9], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *'))) AS bad
  FROM l
)
SELECT delivery_id, file_name, landed_at, count(*) AS total_lines,
  count(*) FILTER (WHERE is_empty) AS empty_lines,
  count(*) FILTER (WHERE NOT is_empty AND n < 9) AS short_lines,
  count(*) FILTER (WHERE NOT is_empty AND n > 9) AS long_lines,
  count(*) FILTER (WHERE NOT is_empty AND n >= 9 AND bad) AS bad_number_lines,
  count(*) FILTER (WHERE NOT is_empty AND (f[2] IS NULL OR f[2] = '')) AS null_ticker_lines,
  count(*) FILTER (WHERE NOT is_empty AND f[1] = 'id') AS header_lines
FROM k GROUP BY delivery_id, file_name, landed_at
