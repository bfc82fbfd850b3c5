WITH members AS (SELECT DISTINCT watchlist_id, ticker FROM watchlists)
SELECT m.watchlist_id, m.ticker, min(b.datetrans) AS first_trade_date, max(b.datetrans) AS last_trade_date
FROM members m JOIN minute_bars b ON b.ticker = m.ticker
GROUP BY m.watchlist_id, m.ticker
