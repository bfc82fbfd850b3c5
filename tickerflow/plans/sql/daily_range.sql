SELECT ticker, datetrans, max(highprice) AS day_high, min(lowprice) AS day_low, max(highprice) - min(lowprice) AS daily_atr
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans ORDER BY ticker, datetrans ASC NULLS LAST
