SELECT ticker, datetrans, daily_range AS daily_tr, (daily_range / nullif(avg_close, 0)) * 100 AS daily_tr_pct
FROM (SELECT ticker, datetrans, max(highprice) - min(lowprice) AS daily_range, avg(closeprice) AS avg_close,
       avg(volume) AS avg_volume, avg(closeprice) * avg(volume) AS avg_liquidity
FROM minute_bars GROUP BY ticker, datetrans)
ORDER BY daily_tr_pct DESC NULLS LAST, ticker ASC NULLS LAST, datetrans ASC NULLS LAST LIMIT 10
