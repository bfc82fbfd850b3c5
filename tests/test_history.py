"""Steady spans and similar days, recomputed in plain Python."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_returns import mean, rows
from tickerflow import jobs
from tickerflow.plans.history import steady_spans

FOLDERS = ["sf0.001", "odd"]


def spread(values):
    return sum((v - sum(values) / len(values)) ** 2 for v in values)


def price_of_span(values):
    n = len(values)
    return 2 * math.log(n) * sum((a - b) ** 2 for a, b in zip(values, values[1:])) / (2 * (n - 1)) if n > 1 else 0


def every_division(values):
    """The best of all divisions, tried one by one."""
    price, n = price_of_span(values), len(values)
    tried = []
    for k in range(n):
        for cuts in combinations(range(1, n), k):
            spans = list(zip((0, *cuts), (*cuts, n)))
            tried.append((sum(spread(values[a:b]) + price for a, b in spans), len(spans), cuts, spans))
    least = min(t[0] for t in tried)
    return min((t for t in tried if t[0] <= least * (1 + 1e-9) + 1e-12), key=lambda t: t[1:3])[3]


def test_spans_match_every_division():
    rng = random.Random(6)
    for _ in range(150):
        levels = [rng.choice([1.0, 2.0, 8.0]) for _ in range(rng.randrange(1, 4))]
        values = [level + rng.choice([0, 0.05, 0.5, -0.5]) for level in levels for _ in range(rng.randrange(1, 5))]
        assert steady_spans(np.array(values)) == every_division(values)
    assert steady_spans(np.array([0.1] * 40)) == [(0, 40)]


def unpruned(values):
    """Least total cost, with every place tried as a cut."""
    price, best = price_of_span(values), [0.0]
    for end in range(1, len(values) + 1):
        best.append(min(best[first] + spread(values[first:end]) + price for first in range(max(0, end - 120), end)))
    return best[-1]


@pytest.mark.parametrize("folder", FOLDERS)
def test_range_regimes(spark, folder):
    highs, lows = defaultdict(list), defaultdict(list)
    for b in rows(folder, "minute_bars"):
        if b["ticker"] is not None and b["datetrans"] is not None:
            highs[b["ticker"], b["datetrans"]].append(b["highprice"])
            lows[b["ticker"], b["datetrans"]].append(b["lowprice"])
    days = defaultdict(list)
    for (ticker, day), high in sorted(highs.items()):
        high, low = [v for v in high if v is not None], [v for v in lows[ticker, day] if v is not None]
        if high and low:
            days[ticker].append((day, max(high) - min(low)))
    got = defaultdict(list)
    for r in jobs.range_regimes(spark, data_dir(folder)).orderBy("ticker", "first_date").collect():
        got[r.ticker].append(r)
    assert set(got) == set(days)
    for ticker, found in got.items():
        ranges, place = days[ticker], 0
        for r in found:
            span = ranges[place : place + r.day_count]
            assert (r.first_date, r.last_date) == (span[0][0], span[-1][0])
            assert r.avg_range == pytest.approx(mean([v for _, v in span]))
            place += r.day_count
        assert place == len(ranges)
    for ticker in sorted(days)[:3]:
        values = [v for _, v in days[ticker]][:110]
        cost = sum(spread(values[a:b]) + price_of_span(values) for a, b in steady_spans(np.array(values)))
        assert cost == pytest.approx(unpruned(values))


@pytest.mark.parametrize("folder", FOLDERS)
def test_similar_days(spark, folder):
    open_days = {c["datetrans"] for c in rows(folder, "market_calendar") if c["session"] == "open"}
    minutes = [f"{m // 60:02d}:{m % 60:02d}:00" for m in range(9 * 60 + 16, 15 * 60 + 31)]
    closes = defaultdict(lambda: defaultdict(lambda: defaultdict(list)))
    for b in rows(folder, "minute_bars"):
        if b["ticker"] is not None and b["datetrans"] in open_days and b["closeprice"] is not None:
            closes[b["ticker"]][b["datetrans"]][b["timetrans"]].append(b["closeprice"])
    want = []
    for ticker, days in closes.items():
        paths = {}
        for day, prices in sorted(days.items()):
            known = [mean(prices[m]) for m in minutes if m in prices]
            if known and known[0] > 0:
                last, path = known[0], []
                for m in minutes:
                    last = mean(prices[m]) if m in prices else last
                    path.append(last / known[0])
                paths[day] = path
        if paths:
            latest = max(paths)
            found = [(math.dist(paths[latest], path), day) for day, path in sorted(paths.items(), reverse=True) if day != latest]
            found.sort(key=lambda f: round(f[0], 9))
            want += [(ticker, latest, day, rank, distance) for rank, (distance, day) in enumerate(found[:10], 1)]
    assert want
    assert_same_rows(jobs.similar_days(spark, data_dir(folder)).collect(), want)
