SELECT ticker, datetrans, max(highprice) AS day_high, min(lowprice) AS day_low,
       max(highprice) - min(lowprice) AS daily_range, avg(closeprice) AS avg_close, avg(volume) AS avg_volume,
       avg(closeprice) * avg(volume) AS avg_liquidity, count(*) AS bar_count
FROM minute_bars GROUP BY ticker, datetrans
