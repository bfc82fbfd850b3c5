"""Small hand-checkable bar sets.  All values are made up for the tests."""

from __future__ import annotations

from tickerflow.sources.schema import BAR_SCHEMA

# A small market: AAA crosses a month boundary, BBB skips a day and falls,
# CCC has a day just outside each end of the fixed return period, ZZZ starts at zero.
SMALL_MARKET = """\
1,AAA,20150630,09:16:00,100,102,99,101,1000
2,AAA,20150630,09:17:00,101,104,100,103,3000
3,AAA,20150701,09:16:00,110,111,106,108,2000
4,AAA,20150701,09:17:00,108,113,107,112,4000
5,AAA,20150702,09:16:00,120,125,115,122,500
6,AAA,20150702,09:17:00,122,123,117,118,1500
7,BBB,20150630,09:16:00,50,51,49,50,100
8,BBB,20150702,09:16:00,40,44,38,40,300
9,CCC,20141217,09:16:00,5,5,5,5,10
10,CCC,20150701,09:16:00,10,11,9,10,20
11,CCC,20151001,09:16:00,20,21,18,20,30
12,CCC,20151002,09:16:00,80,80,80,80,60
13,ZZZ,20150701,09:16:00,0,0,0,0,0
14,ZZZ,20150702,09:16:00,1,1,1,1,8
"""

# One ticker, open = high = low = close, volume 100; bar 12 follows a long gap
# and bar 13 starts a new day.
WINDOW_CLOSES = [10, 12, 14, 12, 8, 8, 14, 16, 18, 18, 6, 20]
WINDOW_TIMES = [f"09:{16 + i:02d}:00" for i in range(11)] + ["11:00:00"]


def bars_from_csv(spark, text: str):
    rows = []
    for line in text.strip().splitlines():
        f = line.split(",")
        rows.append((f[0], f[1], f[2], f[3], *[float(x) for x in f[4:9]]))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def window_bars(spark):
    rows = [
        (f"{i + 1:03d}", "WIN", "20150701", t, float(c), float(c), float(c), float(c), 100.0)
        for i, (c, t) in enumerate(zip(WINDOW_CLOSES, WINDOW_TIMES))
    ]
    rows.append(("013", "WIN", "20150702", "09:16:00", 50.0, 50.0, 50.0, 50.0, 100.0))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def ramp_bars(spark, days: int = 31):
    """One bar a day on weekdays from 20150701, closing at the day's number."""
    import datetime

    out, day, i = [], datetime.date(2015, 7, 1), 0
    while i < days:
        if day.weekday() < 5:
            i += 1
            out.append((str(i), "RMP", day.strftime("%Y%m%d"), "09:16:00", float(i), float(i), float(i), float(i), 1.0))
        day += datetime.timedelta(days=1)
    return spark.createDataFrame(out, BAR_SCHEMA)
