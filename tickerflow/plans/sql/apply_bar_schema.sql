WITH chosen AS (
  SELECT file_name, delivery_id FROM (
    SELECT file_name, delivery_id,
           row_number() OVER (PARTITION BY file_name ORDER BY landed_at DESC, delivery_id DESC) AS pick
    FROM (SELECT DISTINCT file_name, delivery_id, landed_at FROM bar_lines)) WHERE pick = 1
), picked AS (
  SELECT l.* FROM bar_lines l JOIN chosen c ON l.file_name = c.file_name AND l.delivery_id = c.delivery_id
), fields AS (
  SELECT file_name, line_no,
         string_split(regexp_replace(regexp_replace(line, '\r$', ''), CASE WHEN line_no = 1 THEN '^\x{FEFF}' ELSE '^$' END, ''), ',') AS f
  FROM picked WHERE line <> '' AND line <> chr(13)
), parsed AS (
  SELECT file_name, line_no,
    nullif(f[1], '') AS transid, nullif(f[2], '') AS ticker, nullif(f[3], '') AS datetrans, nullif(f[4], '') AS timetrans,
    CASE WHEN regexp_full_match(f[5], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(f[5]) AS DOUBLE) END AS openprice,
    CASE WHEN regexp_full_match(f[6], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(f[6]) AS DOUBLE) END AS highprice,
    CASE WHEN regexp_full_match(f[7], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(f[7]) AS DOUBLE) END AS lowprice,
    CASE WHEN regexp_full_match(f[8], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(f[8]) AS DOUBLE) END AS closeprice,
    CASE WHEN regexp_full_match(f[9], ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *') THEN CAST(trim(f[9]) AS DOUBLE) END AS volume
  FROM fields
)
SELECT transid, ticker, datetrans, timetrans, openprice, highprice, lowprice, closeprice, volume FROM parsed
