SELECT ticker, avg(volume) AS avg_volume_per_min FROM minute_bars GROUP BY ticker
ORDER BY avg_volume_per_min DESC NULLS LAST, ticker ASC NULLS LAST LIMIT 10
