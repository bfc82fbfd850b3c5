SELECT transid, ticker, datetrans, timetrans, openprice, highprice, lowprice, closeprice, volume, closeprice * volume AS liquidity FROM minute_bars
