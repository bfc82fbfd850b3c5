"""Repairs, trades, profit and the client briefing, recomputed in plain Python."""

from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir
from tests.test_returns import mean, percent, rows
from tickerflow import jobs
from tickerflow.plans import repairs
from tickerflow.sources.bar_files import first_deliveries, latest_deliveries, parse_bar_lines
from tickerflow.sources.schema import BAR_COLUMNS
from tickerflow.sources.tables import load_bar_lines

FOLDERS = ["sf0.001", "odd"]


def daily_closes(bars):
    closes = defaultdict(lambda: defaultdict(list))
    for bar in bars:
        if bar["ticker"] is not None and bar["datetrans"] is not None:
            closes[bar["ticker"]][bar["datetrans"]].append(bar["closeprice"])
    return {t: {d: mean(v) for d, v in sorted(days.items())} for t, days in closes.items()}


def daily_signals(closes, window):
    """(day, price, signal) in date order."""
    out, prices = [], []
    for day, price in closes.items():
        prices.append(price)
        average = mean(prices[-window:])
        gap = 0 if price is None or average is None else price - average
        signal = None if abs(gap) <= 1e-9 * abs(price or 0) else "entry" if gap > 0 else "exit"
        out.append((day, price, signal))
    return out


def open_days(folder):
    return sorted({c["datetrans"] for c in rows(folder, "market_calendar") if c["session"] == "open"})


@pytest.mark.parametrize("folder", FOLDERS)
def test_clean_bars(spark, folder):
    bars = {b["transid"]: tuple(b[c] for c in BAR_COLUMNS) for b in rows(folder, "minute_bars")}
    notices = {(n["corrected_transid"], n["correction_transid"]) for n in rows(folder, "bar_corrections")}
    replaced = {a for a, b in notices if a != b and b in bars}
    assert replaced & set(bars)
    expected = [bar for transid, bar in bars.items() if transid not in replaced]
    assert_same_rows(jobs.clean_bars(spark, data_dir(folder)).collect(), expected)


def test_clean_bars_deals_more_bars_over_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(repairs, "ROWS_PER_TASK", 10)
    bars = spark.range(1_000).select(*(F.col("id").cast("string").alias(name) for name in BAR_COLUMNS))
    notices = spark.createDataFrame([("3", "4")], "corrected_transid string, correction_transid string")
    counts = [r["count"] for r in repairs.clean_bars(bars.union(bars), notices).groupBy(F.spark_partition_id()).count().collect()]
    assert sum(counts) == 999
    assert max(counts) < 30


@pytest.mark.parametrize("folder", FOLDERS)
def test_missing_trading_days(spark, folder):
    expected = [
        (ticker, day)
        for ticker, days in daily_closes(rows(folder, "minute_bars")).items()
        for day in open_days(folder)
        if min(days) < day < max(days) and day not in days
    ]
    assert expected
    assert_same_rows(jobs.missing_trading_days(spark, data_dir(folder)).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_signal_trades_and_backtest(spark, folder):
    trades, tests = [], []
    for ticker, closes in daily_closes(rows(folder, "minute_bars")).items():
        for window in (10, 30):
            last, flips, state, held = None, [], None, []
            for day, price, signal in daily_signals(closes, window):
                if signal and last and signal != last:
                    flips.append((day, price, signal))
                last = signal or last
                if price is not None and price > 0:
                    held.append((day, price, last))
            for (day, price, signal), following in zip(flips, [*flips[1:], (None, None, None)]):
                later = following[1]
                difference = None if later is None else later - price
                trades.append((ticker, window, day, signal, price, following[0], later, difference, percent(price, later)))
            if held:
                growth = 1.0
                for (_, price, state), (_, later, _) in zip(held, held[1:]):
                    growth *= later / price if state == "entry" else 1
                date = lambda text: datetime.datetime.strptime(text, "%Y%m%d")
                days = (date(held[-1][0]) - date(held[0][0])).days
                yearly = growth ** (365 / days) if days else None
                tests.append((ticker, window, growth, held[-1][1] / held[0][1], yearly, None if yearly is None else yearly > 1.2))
    assert trades
    assert_same_rows(jobs.signal_trades(spark, data_dir(folder)).collect(), trades)
    assert_same_rows(jobs.signal_backtest(spark, data_dir(folder)).collect(), tests)


@pytest.mark.parametrize("folder", FOLDERS)
def test_desk_profit(spark, folder):
    closes = daily_closes(rows(folder, "minute_bars"))
    fills = {f["fill_id"]: f for f in rows(folder, "fills")}.values()
    used = [f for f in fills if f["side"].upper() in ("BUY", "SELL") and None not in (f["quantity"], f["actual_price"])]
    expected = []
    for ticker in {f["ticker"] for f in used}:
        own = [f for f in used if f["ticker"] == ticker]
        for day in open_days(folder):
            past = [(f["quantity"] * (1 if f["side"].upper() == "BUY" else -1), f["actual_price"]) for f in own if f["datetrans"] <= day]
            if past:
                position, cash = sum(q for q, _ in past), -sum(q * p for q, p in past)
                prices = [p for d, p in closes.get(ticker, {}).items() if d <= day and p is not None]
                price = prices[-1] if prices else None
                expected.append((ticker, day, position, cash, price, None if price is None else cash + position * price))
    assert_same_rows(jobs.desk_profit(spark, data_dir(folder)).collect(), expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_repairs_turn_the_first_delivery_into_the_latest(spark, folder):
    lines = load_bar_lines(spark, data_dir(folder))
    count = lambda df: Counter(map(str, df.collect()))
    first = count(parse_bar_lines(first_deliveries(lines), keep=("file_name",)))
    latest = count(parse_bar_lines(latest_deliveries(lines), keep=("file_name",)))
    repairs = jobs.redelivery_repairs(spark, data_dir(folder))
    removed, added = (count(repairs.where(f"action = '{a}'").drop("action")) for a in ("remove", "add"))
    assert not removed & added
    assert first - removed + added == latest and not removed - first


@pytest.mark.parametrize("folder", FOLDERS)
def test_client_briefing(spark, folder):
    parsed = [r.asDict() for r in jobs.read_bar_lines(spark, data_dir(folder)).collect()]
    bars = [b for b in parsed if None not in (b["ticker"], b["datetrans"], b["closeprice"])]
    closes, expected = daily_closes(bars), []
    for watchlist, ticker in {(w["watchlist_id"], w["ticker"]) for w in rows(folder, "watchlists")}:
        if ticker not in closes:
            expected.append((watchlist, ticker, *[None] * 7))
            continue
        own, days = [b for b in bars if b["ticker"] == ticker], closes[ticker]
        spans = []
        for day in days:
            high = [b["highprice"] for b in own if b["datetrans"] == day and b["highprice"] is not None]
            low = [b["lowprice"] for b in own if b["datetrans"] == day and b["lowprice"] is not None]
            spans += [max(high) - min(low)] if high and low else []
        volume = mean([b["volume"] for b in own])
        liquidity = None if volume is None else mean([b["closeprice"] for b in own]) * volume
        first, last = days[min(days)], days[max(days)]
        signals = [daily_signals(days, window)[-1][2] for window in (10, 30)]
        expected.append((watchlist, ticker, max(days), last, percent(first, last), max(spans, default=None), liquidity, *signals))
    assert_same_rows(jobs.client_briefing(spark, data_dir(folder)).collect(), expected)
