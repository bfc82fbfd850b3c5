SELECT ticker, avg(volume) AS avg_volume_per_min, min(volume) AS min_volume, max(volume) AS max_volume
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker
