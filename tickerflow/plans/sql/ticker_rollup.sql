SELECT ticker, count(*) AS bar_count, min(datetrans) AS first_trade_date, max(datetrans) AS last_trade_date,
       max(closeprice) AS max_close, avg(closeprice) AS avg_close,
       avg(volume) AS avg_volume, min(volume) AS min_volume, max(volume) AS max_volume
FROM minute_bars GROUP BY ticker
