WITH intraday AS (
  SELECT transid, ticker, datetrans, timetrans, closeprice, volume,
         avg(closeprice) OVER (PARTITION BY ticker, datetrans ORDER BY timetrans ASC NULLS LAST, transid ASC
                               ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma,
         avg(volume) OVER (PARTITION BY ticker, datetrans ORDER BY timetrans ASC NULLS LAST, transid ASC
                           ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_volume
  FROM minute_bars WHERE ticker IS NOT NULL
), states AS (
  SELECT *, CASE WHEN closeprice - ma > 1e-9 * abs(closeprice) THEN 'entry'
                 WHEN ma - closeprice > 1e-9 * abs(closeprice) THEN 'exit' END AS signal
  FROM intraday
)
SELECT transid, ticker, datetrans, timetrans, closeprice, ma AS ma_10min, closeprice - ma AS price_above_ma
FROM states WHERE signal = 'entry'
