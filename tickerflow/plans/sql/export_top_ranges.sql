WITH widest AS (
  SELECT ticker, max(day_range) AS max_daily_range FROM (
    SELECT ticker, datetrans, max(highprice) - min(lowprice) AS day_range
    FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans)
  WHERE day_range IS NOT NULL GROUP BY ticker
  ORDER BY max_daily_range DESC, ticker ASC LIMIT 3
)
SELECT ticker, datetrans, max(highprice) - min(lowprice) AS daily_tr, avg(volume) AS avg_volume, avg(closeprice) AS avg_close
FROM minute_bars WHERE ticker IN (SELECT ticker FROM widest)
GROUP BY ticker, datetrans
ORDER BY daily_tr DESC NULLS LAST, ticker ASC NULLS LAST, datetrans ASC NULLS LAST LIMIT 10
