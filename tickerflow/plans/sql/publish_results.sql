WITH widest AS (
  SELECT ticker, max(day_range) AS max_daily_range FROM (
    SELECT ticker, datetrans, max(highprice) - min(lowprice) AS day_range
    FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans)
  WHERE day_range IS NOT NULL GROUP BY ticker
  ORDER BY max_daily_range DESC, ticker ASC LIMIT 1
), days AS (
  SELECT ticker, datetrans, avg(closeprice) AS daily_avg_close, avg(volume) AS daily_avg_volume
  FROM (SELECT * FROM minute_bars WHERE ticker IN (SELECT ticker FROM widest)) WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ticker, datetrans
), averaged AS (
  SELECT *, avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
            avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
  FROM days
), series AS (
  SELECT ticker, datetrans, daily_avg_close, daily_avg_volume, ma_10 AS ma_10day_close FROM averaged
)
SELECT 'backup' AS copy, * FROM series
UNION ALL
SELECT 'publish' AS copy, * FROM series
