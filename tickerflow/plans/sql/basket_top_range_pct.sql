WITH members AS (SELECT DISTINCT watchlist_id, ticker FROM watchlists),
days AS (SELECT ticker, datetrans, daily_range AS daily_tr, (daily_range / nullif(avg_close, 0)) * 100 AS daily_tr_pct FROM (SELECT ticker, datetrans, max(highprice) - min(lowprice) AS daily_range, avg(closeprice) AS avg_close,
       avg(volume) AS avg_volume, avg(closeprice) * avg(volume) AS avg_liquidity
FROM minute_bars GROUP BY ticker, datetrans)),
ranked AS (
  SELECT m.watchlist_id, d.ticker, d.datetrans, d.daily_tr, d.daily_tr_pct,
         row_number() OVER (PARTITION BY m.watchlist_id ORDER BY d.daily_tr_pct DESC NULLS LAST, d.ticker ASC NULLS LAST, d.datetrans ASC NULLS LAST) AS rk
  FROM members m JOIN days d ON d.ticker = m.ticker
)
SELECT watchlist_id, ticker, datetrans, daily_tr, daily_tr_pct FROM ranked WHERE rk <= 10 ORDER BY watchlist_id, rk
