WITH days AS (
  SELECT ticker, datetrans, avg(closeprice) AS daily_avg_close, avg(volume) AS daily_avg_volume
  FROM minute_bars WHERE ticker IS NOT NULL AND datetrans IS NOT NULL GROUP BY ticker, datetrans
), averaged AS (
  SELECT *, avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS ma_10,
            avg(daily_avg_close) OVER (PARTITION BY ticker ORDER BY datetrans ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS ma_30
  FROM days
), stacked AS (
  SELECT ticker, datetrans, daily_avg_close, CAST(10 AS INTEGER) AS window_days, ma_10 AS ma FROM averaged
  UNION ALL
  SELECT ticker, datetrans, daily_avg_close, CAST(30 AS INTEGER) AS window_days, ma_30 AS ma FROM averaged
), sig AS (
  SELECT *, CASE WHEN daily_avg_close - ma > 1e-9 * abs(daily_avg_close) THEN 'entry'
                 WHEN ma - daily_avg_close > 1e-9 * abs(daily_avg_close) THEN 'exit' END AS signal
  FROM stacked
), flagged AS (
  SELECT *, coalesce(signal IS NOT NULL AND signal <> last_value(signal IGNORE NULLS) OVER (
              PARTITION BY ticker, window_days ORDER BY datetrans ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS is_crossover,
            ma - lag(ma) OVER (PARTITION BY ticker, window_days ORDER BY datetrans) AS change
  FROM sig
)
SELECT ticker, window_days,
       count(*) FILTER (WHERE signal = 'entry') AS entries,
       count(*) FILTER (WHERE signal = 'exit') AS exits,
       count(*) FILTER (WHERE is_crossover) AS transactions,
       stddev_samp(change) AS ma_volatility
FROM flagged GROUP BY ticker, window_days
