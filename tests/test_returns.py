"""Start and end prices, and what is built on them, recomputed in plain Python from the raw tables."""

from __future__ import annotations

import os
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.conftest import assert_same_rows, data_dir
from tickerflow import jobs


def rows(folder, name):
    return pq.read_table(os.path.join(data_dir(folder), f"{name}.parquet")).to_pylist()


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def change(start, end):
    return None if start is None or end is None else end - start


def percent(start, end):
    return None if not start or end is None else (end - start) / start * 100


class Market:
    """First and last day of every ticker, with the mean close of each."""

    def __init__(self, folder, start="", end="~"):
        closes = defaultdict(lambda: defaultdict(list))
        self.ranges = defaultdict(lambda: ([], []))
        for bar in rows(folder, "minute_bars"):
            ticker, day = bar["ticker"], bar["datetrans"]
            if ticker is None:
                continue
            high, low = self.ranges[ticker, day]
            high.append(bar["highprice"])
            low.append(bar["lowprice"])
            if day is not None and start <= day <= end:
                closes[ticker][day].append(bar["closeprice"])
        self.ends = {t: (min(d), max(d), mean(d[min(d)]), mean(d[max(d)])) for t, d in closes.items()}
        self.listed = sorted({(w["watchlist_id"], w["ticker"]) for w in rows(folder, "watchlists") if w["ticker"] in self.ends})

    def widest(self, ticker):
        found = []
        for (name, _), (high, low) in self.ranges.items():
            high, low = [v for v in high if v is not None], [v for v in low if v is not None]
            if name == ticker and high and low:
                found.append(max(high) - min(low))
        return max(found, default=None)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def market(request):
    return request.param, Market(request.param)


def test_ticker_endpoints(spark, market):
    folder, known = market
    got = jobs.ticker_endpoints(spark, data_dir(folder)).collect()
    assert_same_rows(got, [(t, *ends) for t, ends in known.ends.items()])


def test_watchlist_changes(spark, market):
    folder, known = market
    path = data_dir(folder)
    prices = [(w, t, *known.ends[t][2:]) for w, t in known.listed]
    assert_same_rows(jobs.absolute_increase(spark, path).collect(), [(*p, change(*p[2:])) for p in prices])
    assert_same_rows(jobs.percent_increase(spark, path).collect(), [(*p, percent(*p[2:])) for p in prices])
    report = [(w, t, *known.ends[t], change(*known.ends[t][2:]), percent(*known.ends[t][2:])) for w, t in known.listed]
    assert_same_rows(jobs.watchlist_returns(spark, path).collect(), report)


def test_top_gainers(spark, market):
    folder, _ = market
    ends = Market(folder, "20141218", "20151001").ends
    gains = [(t, a, b, percent(a, b)) for t, (_, _, a, b) in ends.items() if a is not None and a > 0]
    gains.sort(key=lambda g: (g[3] is None, -(g[3] or 0), g[0]))
    assert_same_rows(jobs.top_gainers(spark, data_dir(folder)).collect(), gains[:20], ordered=True)


def test_widest_range_report(spark, market):
    folder, known = market
    widest = [(t, known.widest(t)) for t in {t for t, _ in known.ranges}]
    widest = sorted((w for w in widest if w[1] is not None), key=lambda w: (-w[1], w[0]))[:3]
    expected = [(t, w, *known.ends[t], change(*known.ends[t][2:]), percent(*known.ends[t][2:])) for t, w in widest]
    assert_same_rows(jobs.top_range_basket_report(spark, data_dir(folder)).collect(), expected, ordered=True)
