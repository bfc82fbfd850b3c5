WITH widest AS (
  SELECT ticker, max(day_range) AS max_daily_range FROM (
    SELECT ticker, datetrans, max(highprice) - min(lowprice) AS day_range
    FROM minute_bars WHERE ticker IS NOT NULL GROUP BY ticker, datetrans)
  WHERE day_range IS NOT NULL GROUP BY ticker
  ORDER BY max_daily_range DESC, ticker ASC LIMIT 1
), intraday AS (
  SELECT transid, ticker, datetrans, timetrans, closeprice, volume,
         avg(closeprice) OVER (PARTITION BY ticker, datetrans ORDER BY timetrans ASC NULLS LAST, transid ASC
                               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma,
         avg(volume) OVER (PARTITION BY ticker, datetrans ORDER BY timetrans ASC NULLS LAST, transid ASC
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_volume
  FROM (SELECT * FROM minute_bars WHERE ticker IN (SELECT ticker FROM widest)) WHERE ticker IS NOT NULL
), states AS (
  SELECT *, CASE WHEN closeprice - ma > 1e-9 * abs(closeprice) THEN 'entry'
                 WHEN ma - closeprice > 1e-9 * abs(closeprice) THEN 'exit' END AS signal
  FROM intraday
)
SELECT transid, ticker, datetrans, timetrans, closeprice, volume, ma AS ma_10min_price, ma_volume AS ma_10min_volume
FROM states
