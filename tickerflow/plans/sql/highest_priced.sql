SELECT ticker, max(closeprice) AS max_close_price FROM minute_bars GROUP BY ticker
ORDER BY max_close_price DESC NULLS LAST, ticker ASC NULLS LAST LIMIT 10
