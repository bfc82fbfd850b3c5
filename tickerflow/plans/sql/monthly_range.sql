SELECT ticker, substr(datetrans, 1, 6) AS month, max(highprice) - min(lowprice) AS monthly_atr, avg(closeprice) AS avg_close
FROM minute_bars WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ticker, substr(datetrans, 1, 6)
