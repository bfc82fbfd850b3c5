"""Hand-checked results on small bar sets: the meanings the analyses must keep."""

from __future__ import annotations

import pytest

from tests.fixtures import SMALL_MARKET, bars_from_csv, ramp_bars, window_bars
from tickerflow.plans import averages, coverage, liquidity, ranges, rankings, returns, signals


@pytest.fixture(scope="module")
def market(spark):
    return bars_from_csv(spark, SMALL_MARKET).cache()


def by_ticker(df, *cols):
    return {r["ticker"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_rollup_per_ticker(market):
    got = by_ticker(coverage.ticker_rollup(market), "bar_count", "first_trade_date", "last_trade_date", "max_close", "avg_volume")
    assert got["AAA"] == (6, "20150630", "20150702", 122.0, 2000.0)
    assert got["CCC"] == (4, "20141217", "20151002", 80.0, 30.0)


def test_liquidity_is_a_product_of_means(market):
    got = by_ticker(rankings.most_liquid(market, None), "avg_liquidity")
    assert got["AAA"][0] == pytest.approx(221333.333333)
    assert got["CCC"][0] == pytest.approx(862.5)


def test_lowest_priced_ranks_by_highest_close(market):
    assert [r.ticker for r in rankings.lowest_priced(market).collect()] == ["ZZZ", "BBB", "CCC", "AAA"]


def test_ranges_are_highest_high_minus_lowest_low(market):
    aaa = [r.daily_atr for r in ranges.daily_range(market, "AAA").collect()]
    assert aaa == [5.0, 7.0, 10.0]
    month = ranges.monthly_range(market, "AAA", "201507").collect()[0]
    assert (month.monthly_atr, month.avg_close) == (19.0, 115.0)


def test_top_ranges_rank_ticker_days_with_tie_breakers(market):
    rows = [(r.ticker, r.datetrans, r.daily_range) for r in ranges.top_daily_ranges(market).collect()]
    assert rows[:4] == [("AAA", "20150702", 10.0), ("AAA", "20150701", 7.0), ("BBB", "20150702", 6.0), ("AAA", "20150630", 5.0)]
    twos = [r[:2] for r in rows if r[2] == 2.0]
    assert twos[:2] == [("BBB", "20150630"), ("CCC", "20150701")]


def test_range_percent_of_zero_close_is_null(market):
    rows = ranges.market_top_range_pct(market, None).collect()
    assert {(r.ticker, r.datetrans): r.daily_tr_pct for r in rows}[("ZZZ", "20150701")] is None


def test_widest_range_basket(market):
    assert [r.ticker for r in rankings.top_range_tickers(market).collect()] == ["AAA", "BBB", "CCC"]


def test_first_day_bars(market):
    rows = coverage.first_day_bars(market, "AAA").collect()
    assert [r.timetrans for r in rows] == ["09:16:00", "09:17:00"] and {r.datetrans for r in rows} == {"20150630"}


def test_endpoints_and_returns(spark, market):
    lists = spark.createDataFrame([(1, "x", t, "20150101") for t in ("AAA", "BBB", "CCC", "ZZZ")],
                                  "watchlist_id long, watchlist_name string, ticker string, added_on string")
    absolute = by_ticker(returns.absolute_increase(market, lists), "start_price", "end_price", "absolute_increase")
    assert absolute == {"AAA": (102.0, 120.0, 18.0), "BBB": (50.0, 40.0, -10.0), "CCC": (5.0, 80.0, 75.0), "ZZZ": (0.0, 1.0, 1.0)}
    pct = by_ticker(returns.percent_increase(market, lists), "pct_increase")
    assert pct["AAA"][0] == pytest.approx(17.647059) and pct["BBB"][0] == pytest.approx(-20.0)
    assert pct["CCC"][0] == pytest.approx(1500.0) and pct["ZZZ"][0] is None
    gainers = by_ticker(returns.top_gainers(market), "pct_increase")
    assert set(gainers) == {"AAA", "BBB", "CCC"} and gainers["CCC"][0] == pytest.approx(100.0)


def test_unknown_ticker_gives_no_row(market):
    assert rankings.average_volume(market, "NOPE").count() == 0


def test_intraday_window_signals_and_crossovers(spark):
    bars = window_bars(spark)
    states = signals.intraday_signal_states(bars).orderBy("datetrans", "timetrans").collect()
    expected_ma = [10, 11, 12, 12, 11.2, 10.666667, 11.142857, 11.75, 12.444444, 13, 12.6, 13.4, 50]
    assert [r.ma for r in states] == pytest.approx(expected_ma, abs=1e-6)
    expected = [None, "entry", "entry", None, "exit", "exit", "entry", "entry", "entry", "entry", "exit", "entry", None]
    assert [r.signal for r in states] == expected
    crossings = signals.intraday_crossovers(bars).orderBy("timetrans").collect()
    assert [r.transid for r in crossings] == ["005", "007", "011", "012"]
    liquid = {r.transid: r.is_liquid for r in liquidity.signal_liquidity(bars, order_value=1000).collect()}
    assert liquid == {"005": False, "007": True, "011": False, "012": True}


def test_entry_and_exit_partition_the_states(spark):
    bars = window_bars(spark)
    n_entry = signals.entry_signals(bars).count()
    n_exit = signals.exit_signals(bars).count()
    assert (n_entry, n_exit) == (7, 3)


def test_daily_ramp(spark):
    bars = ramp_bars(spark)
    last10 = averages.daily_ma(bars, 10).collect()[-1]
    last30 = averages.daily_ma(bars, 30).collect()[-1]
    assert last10.ma_10day_close == pytest.approx(26.5) and last30.ma_30day_close == pytest.approx(16.5)
    days = signals.daily_signals(bars, 10).orderBy("datetrans").collect()
    assert days[0].signal is None and all(d.signal == "entry" for d in days[1:])
    assert not any(d.is_crossover for d in days)


def test_flat_price_gives_no_signal(spark):
    rows = [(str(i), "FLT", "20150701", f"09:{16 + i:02d}:00", 2547.05, 2547.05, 2547.05, 2547.05, 1.0) for i in range(12)]
    bars = spark.createDataFrame(rows, "transid string, ticker string, datetrans string, timetrans string, "
                                 "openprice double, highprice double, lowprice double, closeprice double, volume double")
    assert signals.intraday_signal_states(bars).where("signal IS NOT NULL").count() == 0


def test_compare_windows_counts(spark):
    rows = {r.window_days: r for r in signals.compare_ma_windows(ramp_bars(spark)).collect()}
    assert rows[10].entries == 30 and rows[10].exits == 0 and rows[10].transactions == 0
    assert rows[30].ma_volatility is not None


def test_ticker_choice_and_limits(spark, market):
    from tickerflow.operators.baskets import as_watchlist

    assert {r.ticker for r in averages.intraday_ma(market, tickers=["AAA", "BBB"]).collect()} == {"AAA", "BBB"}
    basket = rankings.top_range_tickers(market, 2)
    assert {r.ticker for r in averages.daily_ma(market, 10, tickers=basket).collect()} == {"AAA", "BBB"}
    first = averages.intraday_ma(market, limit=3).collect()
    assert [(r.ticker, r.datetrans, r.timetrans) for r in first] == [
        ("AAA", "20150630", "09:16:00"), ("AAA", "20150630", "09:17:00"), ("AAA", "20150701", "09:16:00")]
    one_basket = as_watchlist(rankings.top_range_tickers(market, 3))
    spans = coverage.basket_trading_span(market, one_basket).collect()
    assert {r.ticker for r in spans} == {"AAA", "BBB", "CCC"} and {r.watchlist_id for r in spans} == {0}
    listed = as_watchlist(["AAA", "ZZZ"], spark, watchlist_id=7)
    assert {r.ticker for r in returns.watchlist_returns(market, listed).collect()} == {"AAA", "ZZZ"}
