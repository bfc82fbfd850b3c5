WITH listed AS (
  SELECT watchlist_id, ticker, min(watchlist_name) AS watchlist_name FROM watchlists GROUP BY watchlist_id, ticker
), bar_tickers AS (SELECT DISTINCT ticker FROM minute_bars WHERE ticker IS NOT NULL)
SELECT l.watchlist_id, l.ticker, l.watchlist_name,
       EXISTS (SELECT 1 FROM bar_tickers b
               WHERE upper(regexp_replace(b.ticker, '^\s+|\s+$', '', 'g')) = upper(regexp_replace(l.ticker, '^\s+|\s+$', '', 'g'))) AS near_match
FROM listed l WHERE l.ticker NOT IN (SELECT ticker FROM bar_tickers)
