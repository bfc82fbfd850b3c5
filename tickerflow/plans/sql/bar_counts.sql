SELECT ticker, count(*) AS cnt FROM minute_bars GROUP BY ticker
ORDER BY cnt DESC, ticker ASC NULLS LAST LIMIT 10
