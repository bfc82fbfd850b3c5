SELECT ticker, avg(volume) AS avg_volume_per_min FROM minute_bars WHERE ticker = 'ORVAFUT' GROUP BY ticker
