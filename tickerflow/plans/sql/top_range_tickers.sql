WITH widest AS (
  SELECT ticker, max(day_range) AS max_daily_range FROM (
    SELECT ticker, datetrans, max(highprice) - min(lowprice) AS day_range
    FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans)
  WHERE day_range IS NOT NULL GROUP BY ticker
  ORDER BY max_daily_range DESC, ticker ASC LIMIT 3
)
SELECT ticker, max_daily_range FROM widest ORDER BY max_daily_range DESC, ticker
