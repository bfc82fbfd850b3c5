WITH b AS (SELECT * FROM minute_bars WHERE ticker IS NOT NULL),
minutes AS (
  SELECT ticker, datetrans, timetrans, count(*) AS bars,
         count(*) - count(DISTINCT (transid, openprice, highprice, lowprice, closeprice, volume)) AS copies,
         count(DISTINCT (transid, openprice, highprice, lowprice, closeprice, volume)) AS distinct_bars
  FROM b GROUP BY ticker, datetrans, timetrans
)
SELECT d.ticker, d.datetrans, d.bar_count, m.copy_rows, m.multi_bar_minutes, d.swapped_bars, d.off_session_bars,
       d.zero_volume_bars, d.null_field_bars, d.flat_day
FROM (
  SELECT ticker, datetrans, count(*) AS bar_count,
         count(*) FILTER (WHERE highprice < lowprice) AS swapped_bars,
         count(*) FILTER (WHERE timetrans IS NULL OR timetrans < '09:16:00' OR timetrans > '15:30:00') AS off_session_bars,
         count(*) FILTER (WHERE volume = 0) AS zero_volume_bars,
         count(*) FILTER (WHERE datetrans IS NULL OR timetrans IS NULL OR openprice IS NULL OR highprice IS NULL
                          OR lowprice IS NULL OR closeprice IS NULL OR volume IS NULL) AS null_field_bars,
         max(highprice) = min(lowprice) AS flat_day
  FROM b GROUP BY ticker, datetrans
) d JOIN (
  SELECT ticker, datetrans, sum(copies) AS copy_rows, count(*) FILTER (WHERE distinct_bars > 1) AS multi_bar_minutes
  FROM minutes GROUP BY ticker, datetrans
) m ON d.ticker = m.ticker AND d.datetrans IS NOT DISTINCT FROM m.datetrans
