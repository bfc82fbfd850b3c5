WITH days AS (
  SELECT ticker, datetrans, avg(closeprice) AS daily_avg_close, avg(volume) AS daily_avg_volume
  FROM minute_bars WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ticker, datetrans
), averaged AS (
  SELECT *, avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
            avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
  FROM days
), sig AS (
  SELECT ticker, datetrans, daily_avg_close, ma_10 AS ma,
         CASE WHEN daily_avg_close - ma_10 > 1e-9 * abs(daily_avg_close) THEN 'entry'
              WHEN ma_10 - daily_avg_close > 1e-9 * abs(daily_avg_close) THEN 'exit' END AS signal
  FROM averaged
)
SELECT ticker, datetrans, daily_avg_close, ma, signal,
       coalesce(signal IS NOT NULL AND signal <> last_value(signal IGNORE NULLS) OVER (
         PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_crossover
FROM sig
