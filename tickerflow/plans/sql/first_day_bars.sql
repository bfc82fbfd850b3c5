WITH firsts AS (
  SELECT ticker, min(datetrans) AS first_date FROM minute_bars
  WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ticker
)
SELECT b.ticker, b.datetrans, b.timetrans, b.openprice, b.highprice, b.lowprice, b.closeprice, b.volume
FROM minute_bars b JOIN firsts f ON b.ticker = f.ticker AND b.datetrans = f.first_date
ORDER BY b.ticker, b.timetrans ASC NULLS LAST
