SELECT fill_id, ticker, side, target_price, actual_price, actual_price - target_price AS slippage FROM fills
