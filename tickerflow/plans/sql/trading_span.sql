SELECT ticker, min(datetrans) AS first_trade_date, max(datetrans) AS last_trade_date, count(*) AS total_records
FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker
