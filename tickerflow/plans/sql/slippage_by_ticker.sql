WITH f AS (SELECT DISTINCT * FROM fills)
SELECT ticker, count(DISTINCT fill_id) AS fill_count, avg(actual_price - target_price) AS avg_slippage,
       max(abs(actual_price - target_price)) AS max_abs_slippage
FROM f GROUP BY ticker
