SELECT transid, ticker, datetrans, timetrans, openprice, highprice, lowprice, closeprice, volume FROM minute_bars
