WITH f AS (SELECT DISTINCT * FROM fills),
traded AS (
  SELECT f.fill_id, sum(b.closeprice * b.volume) AS bar_liquidity
  FROM f JOIN minute_bars b ON b.ticker = f.ticker AND b.datetrans = f.datetrans AND b.timetrans = substr(f.timetrans, 1, 5) || ':00'
  GROUP BY f.fill_id
)
SELECT f.fill_id, f.ticker, f.datetrans, f.timetrans, f.quantity * f.target_price AS order_value, t.bar_liquidity,
       t.bar_liquidity >= f.quantity * f.target_price AS is_liquid
FROM f LEFT JOIN traded t ON t.fill_id = f.fill_id
