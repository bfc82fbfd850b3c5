"""Windows chosen from the past, co-moving tickers, basket histories and execution costs, recomputed in plain Python."""

from __future__ import annotations

import math
import statistics
from collections import defaultdict

import numpy as np
import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_returns import mean, rows
from tickerflow import jobs
from tickerflow.plans.liquidity import execution_costs
from tickerflow.plans.moves import co_moving_tickers, correlations
from tickerflow.sources.schema import BAR_SCHEMA

FOLDERS = ["sf0.001", "odd"]


def daily_closes(folder):
    closes = defaultdict(lambda: defaultdict(list))
    for b in rows(folder, "minute_bars"):
        if b["ticker"] is not None and b["datetrans"] is not None:
            closes[b["ticker"]][b["datetrans"]].append(b["closeprice"])
    return {ticker: [(day, mean(found)) for day, found in sorted(days.items())] for ticker, days in closes.items()}


def states(prices, window):
    """After each day, whether the latest signal is an entry."""
    state, out = False, []
    for i, price in enumerate(prices):
        if price is not None:
            gap = price - mean(prices[max(0, i - window + 1) : i + 1])
            state = gap > 0 if abs(gap) > 1e-9 * abs(price) else state
        out.append(state)
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_walk_forward_windows(spark, folder):
    want = []
    for ticker, days in daily_closes(folder).items():
        prices = [price for _, price in days]
        priced = [i for i, price in enumerate(prices) if price is not None and price > 0]
        steps = [(days[b][0][:6], a, prices[b] / prices[a]) for a, b in zip(priced, priced[1:])]
        held = {w: states(prices, w) for w in range(2, 61)}
        for month in sorted({m for m, _, _ in steps})[1:]:
            past = {w: math.prod(s for m, a, s in steps if m < month and held[w][a]) for w in held}
            best = min(w for w in past if past[w] >= max(past.values()) * (1 - 1e-9))
            now = [(held[best][a], s) for m, a, s in steps if m == month]
            want.append((ticker, month, best, past[best], math.prod(s for h, s in now if h), math.prod(s for _, s in now)))
    assert want
    assert_same_rows(jobs.walk_forward_windows(spark, data_dir(folder)).collect(), want)


def changes_of(days):
    priced = [(day, price) for day, price in days if price is not None and price > 0]
    found = {day: price / before - 1 for (_, before), (day, price) in zip(priced, priced[1:])}
    return {day: 0.0 if abs(change) < 1e-9 else change for day, change in found.items()}


def most_alike(changes, k, min_days):
    want = []
    for ticker, own in changes.items():
        found = []
        for other, theirs in changes.items():
            common = sorted(own.keys() & theirs.keys())
            x, y = [own[d] for d in common], [theirs[d] for d in common]
            if other != ticker and len(common) >= min_days and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((ticker, other, len(common), statistics.correlation(x, y)))
        want += sorted(found, key=lambda f: (-round(f[3], 12), f[1]))[:k]
    return want


@pytest.mark.parametrize("block_tickers", [1000, 7])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_co_moving_tickers(spark, folder, block_tickers):
    want = most_alike({ticker: changes_of(days) for ticker, days in daily_closes(folder).items()}, 10, 60)
    assert want
    bars = spark.read.parquet(f"{data_dir(folder)}/minute_bars.parquet")
    got = co_moving_tickers(bars, block_tickers=block_tickers).collect()
    assert_same_rows(got, want)
    both = {(r.ticker, r.other_ticker): r.correlation for r in got}
    assert all(both.get((b, a), value) == value for (a, b), value in both.items())


def test_correlations_of_flat_and_nearly_flat_rows():
    gap = np.nan
    table = np.array([[0, 0, 0, 0], [1, 1, 1, gap], [5, 5, 5, 9], [1, 2, 3, gap], [1e3, 1e3 + 1e-6, 1e3 + 2e-6, gap]])
    found, days = correlations(table, table, 3)
    assert found[3, 4] == pytest.approx(1, abs=1e-4) and days[3, 4] == 3
    assert np.isnan(found[0]).all() and np.isnan(found[1]).all() and np.isnan(found[2, 3])
    assert np.isnan(correlations(table, table, 4)[0][3, 4])


@pytest.mark.parametrize("folder", FOLDERS)
def test_basket_history(spark, folder):
    open_days = sorted({c["datetrans"] for c in rows(folder, "market_calendar") if c["session"] == "open"})
    closes = {ticker: [(d, p) for d, p in days if p is not None] for ticker, days in daily_closes(folder).items()}
    prices = {ticker: {day: next((p for d, p in reversed(days) if d <= day), None) for day in open_days} for ticker, days in closes.items()}
    added = defaultdict(dict)
    for w in rows(folder, "watchlists"):
        mine = added[w["watchlist_id"]]
        mine[w["ticker"]] = min(w["added_on"], mine.get(w["ticker"], "~"))
    want = []
    for watchlist, tickers in added.items():
        value, best, before, held = 1.0, 1.0, None, []
        for day in open_days:
            pairs = [(prices[t][before], prices[t][day]) for t in held if t in prices]
            ratios = [b / a for a, b in pairs if a is not None and a > 0 and b is not None and b > 0]
            value *= mean(ratios) if ratios else 1
            best = max(best, value)
            before, held = day, [t for t, first in tickers.items() if first <= day]
            if held:
                want.append((watchlist, day, len(held), value, (value / best - 1) * 100))
    assert want
    assert_same_rows(jobs.basket_history(spark, data_dir(folder)).collect(), want)


def seconds(time):
    return sum(int(part) * unit for part, unit in zip(time.split(":"), (3600, 60, 1)))


@pytest.mark.parametrize("folder", FOLDERS)
def test_execution_costs(spark, folder):
    closes = defaultdict(lambda: defaultdict(list))
    for b in rows(folder, "minute_bars"):
        if b["closeprice"] is not None and b["timetrans"] is not None:
            closes[b["ticker"], b["datetrans"]][seconds(b["timetrans"])].append(b["closeprice"])
    want = []
    for f in {f["fill_id"]: f for f in rows(folder, "fills")}.values():
        minute, found = seconds(f["timetrans"][:5]), closes.get((f["ticker"], f["datetrans"]), {})
        before = max((t for t in found if t < minute), default=None)
        after = max((t for t in found if minute < t <= minute + 600), default=None)
        before, after = (None if t is None else mean(found[t]) for t in (before, after))
        sign = {"buy": 1, "sell": -1}.get((f["side"] or "").lower())
        known = None not in (sign, f["quantity"], f["actual_price"])
        cost = sign * f["quantity"] * (f["actual_price"] - before) if known and before is not None else None
        gain = sign * f["quantity"] * (after - f["actual_price"]) if known and after is not None else None
        want.append((f["fill_id"], f["ticker"], before, after, cost, gain))
    assert any(w[4] is not None for w in want)
    assert_same_rows(jobs.execution_costs(spark, data_dir(folder)).collect(), want)


def test_costs_of_odd_times_and_sides(spark):
    """Made-up bars and fills: times that don't exist, an unknown side, nothing within ten minutes."""
    bars = [("1", "AAA", "20150701", time, *[close] * 4, 1.0) for time, close in [("09:59:00", 10.0), ("10:10:00", 12.0), ("10:11:00", 99.0), ("9:xx", 5.0)]]
    fills = [(1, "10:00:59", "Sell"), (2, "10:00:00", "swap"), (3, "25:00:00", "buy"), (4, "10:11:00", "BUY"), (4, "10:11:00", "BUY")]
    fills = [(i, "AAA", "20150701", time, side, 10, 11.0) for i, time, side in fills]
    schema = "fill_id long, ticker string, datetrans string, timetrans string, side string, quantity long, actual_price double"
    got = execution_costs(spark.createDataFrame(fills, schema), spark.createDataFrame(bars, BAR_SCHEMA)).collect()
    want = [(1, "AAA", 10.0, 12.0, -10.0, -10.0), (2, "AAA", 10.0, 12.0, None, None), (3, "AAA", None, None, None, None), (4, "AAA", 12.0, None, -10.0, None)]
    assert_same_rows(got, want)
