SELECT * FROM (SELECT ticker, avg(volume) AS avg_volume, avg(closeprice) AS avg_close, avg(closeprice) * avg(volume) AS avg_liquidity
FROM minute_bars GROUP BY ticker) ORDER BY avg_liquidity DESC NULLS LAST, ticker ASC NULLS LAST
