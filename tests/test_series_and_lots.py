"""Contract series, closed lots, volume quantiles and ticker suggestions, recomputed in plain Python."""

from __future__ import annotations

import random
from collections import Counter, defaultdict, deque
from functools import cache

import pytest

from tests.conftest import assert_same_rows, data_dir
from tests.test_returns import rows
from tickerflow import jobs
from tickerflow.plans import contracts
from tickerflow.plans.contracts import contract_series
from tickerflow.plans.lots import lot_profit
from tickerflow.plans.suggestions import ticker_suggestions

FOLDERS = ["sf0.001", "odd"]


def plain_series(bars):
    """{transid: series}: joins the closest bar and series, one pair at a time."""
    days = defaultdict(lambda: defaultdict(list))
    out = {}
    for transid, ticker, day, minute, close in bars:
        out[transid] = None
        if None not in (ticker, day, minute, close):
            days[ticker, day][minute].append((transid, close))
    for minutes in days.values():
        prices = {}
        for _, left in sorted(minutes.items()):
            free, news = set(prices), {}
            while left and free:
                _, series, transid, close = min((round(abs(c - prices[s]), 2), s, t, c) for t, c in left for s in free)
                left.remove((transid, close))
                free.remove(series)
                out[transid], news[series] = series, close
            for transid, close in sorted(left, key=lambda bar: bar[::-1]):
                series = len(prices | news) + 1
                out[transid], news[series] = series, close
            prices |= news
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_contract_series(spark, folder):
    bars = jobs.clean_bars(spark, data_dir(folder)).collect()
    want = plain_series([(b.transid, b.ticker, b.datetrans, b.timetrans, b.closeprice) for b in bars])
    got = jobs.contract_series(spark, data_dir(folder)).collect()
    assert len(got) == len(want) and {r.transid: r.series for r in got} == want
    assert max(filter(None, want.values())) > 1


def test_interleaved_contracts_are_followed(spark):
    # Made up: three contracts drift apart and back, and each misses some minutes.
    rng = random.Random(4)
    prices, bars, contract = [100.0, 140.0, 190.0], [], {}
    for minute in range(120):
        for i in rng.sample(range(3), 3 if minute == 0 else rng.randrange(4)):
            prices[i] = round(prices[i] + rng.choice([-0.5, 0, 0.5]), 2)
            name = str(len(bars))
            contract[name] = i
            bars.append((name, "FUT", "20150105", f"{10 + minute // 60}:{minute % 60:02d}:00", prices[i]))
    table = spark.createDataFrame(bars, "transid string, ticker string, datetrans string, timetrans string, closeprice double")
    got = {r.transid: r.series for r in contract_series(table.repartition(4)).collect()}
    assert got == {name: i + 1 for name, i in contract.items()}


def queue_lots(fills):
    """(ticker, buy, sell) -> lot, from a queue of open shares per ticker."""
    lots, left = {}, defaultdict(deque)
    once = {f["fill_id"]: f for f in fills}
    for f in sorted(once.values(), key=lambda f: (f["datetrans"], f["timetrans"], f["fill_id"])):
        side, shares = (f["side"] or "").upper(), f["quantity"]
        if side not in ("BUY", "SELL") or f["actual_price"] is None or not shares or shares <= 0 or shares % 1:
            continue
        opposite = left[f["ticker"], "SELL" if side == "BUY" else "BUY"]
        while shares and opposite:
            other, n = opposite.popleft()
            take = min(n, shares)
            buy, sell = (f, other) if side == "BUY" else (other, f)
            lots[buy["fill_id"], sell["fill_id"]] = (f["ticker"], buy["fill_id"], sell["fill_id"], f["datetrans"], take,
                                                     buy["actual_price"], sell["actual_price"], take * (sell["actual_price"] - buy["actual_price"]))
            shares -= take
            if n > take:
                opposite.appendleft((other, n - take))
        if shares:
            left[f["ticker"], side].append((f, shares))
    return list(lots.values()), {f["fill_id"]: n for queue in left.values() for f, n in queue}


@pytest.mark.parametrize("folder", FOLDERS)
def test_lot_profit(spark, folder):
    lots, _ = queue_lots(rows(folder, "fills"))
    assert lots
    assert_same_rows(jobs.lot_profit(spark, data_dir(folder)).collect(), lots)


def test_lots_across_blocks_and_side_tables(spark, tmp_path):
    # Made-up fills, with sales before purchases, equal times, and ones that can't be matched.
    rng = random.Random(2)
    names = ["fill_id", "ticker", "side", "datetrans", "timetrans", "actual_price", "quantity"]
    fills = [(i, rng.choice("AB"), rng.choice(["BUY", "sell"]), f"2015010{rng.randrange(1, 6)}", f"10:0{rng.randrange(4)}:00",
              float(rng.randrange(90, 110)), float(rng.randrange(1, 40))) for i in range(150)]
    odd = [(900, "A", "HOLD", 1.0, 5.0), (901, "A", "BUY", None, 5.0), (902, "A", "BUY", 1.0, 2.5), (903, "A", "SELL", 1.0, None),
           (904, "A", None, 1.0, 5.0), (905, "A", "BUY", 1.0, 0.0), (906, "A", "BUY", 1.0, float("nan"))]
    fills += [(i, t, s, "20150101", "10:00:00", p, q) for i, t, s, p, q in odd]
    table = spark.createDataFrame(fills + fills[:9], "fill_id long, ticker string, side string, datetrans string, timetrans string, actual_price double, quantity double")
    lots, left = queue_lots([dict(zip(names, f)) for f in fills[:150]])
    assert_same_rows(lot_profit(table, str(tmp_path / "out"), block_shares=25).collect(), lots)
    read = lambda name: spark.read.parquet(str(tmp_path / "out" / name)).collect()
    assert {r.fill_id: r.shares_left for r in read("open_lots")} == left
    assert sorted(r.fill_id for r in read("set_aside")) == [i for i, *_ in odd]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_volume_quantiles(spark, folder):
    volumes = defaultdict(list)
    for b in rows(folder, "minute_bars"):
        if b["ticker"] is not None and b["datetrans"] is not None:
            volumes[b["ticker"], b["datetrans"][:6]].append(b["volume"])
    got = jobs.volume_quantiles(spark, data_dir(folder)).collect()
    assert {(r.ticker, r.month) for r in got} == set(volumes) and len(got) == len(volumes)
    for r in got:
        known = [v for v in volumes[r.ticker, r.month] if v is not None]
        assert r.volume_count == len(known)
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            if not known:
                assert value is None
                continue
            assert value in known
            assert sum(v < value for v in known) <= (q + 0.02) * len(known)
            assert sum(v <= value for v in known) >= (q - 0.02) * len(known)


@cache
def distance(a, b):
    if not a or not b:
        return len(a) + len(b)
    return min(distance(a[1:], b) + 1, distance(a, b[1:]) + 1, distance(a[1:], b[1:]) + (a[0] != b[0]))


def plain_suggestions(listed, known):
    for ticker in set(listed) - set(known):
        edits = {k: distance(ticker.strip().upper(), k.strip().upper()) for k in set(known)}
        fewest = min(edits.values())
        if fewest <= 2:
            yield from ((ticker, k, e) for k, e in edits.items() if e == fewest)


def test_ticker_suggestions_match_all_pairs(spark):
    # Made-up symbols, typed with up to four errors.
    rng = random.Random(8)
    symbols = ["".join(rng.choice("ABCÉ") for _ in range(rng.randrange(1, 14))) for _ in range(60)] + ["", "abc ", "ABC"]
    typed = []
    for symbol in symbols * 3:
        for _ in range(rng.randrange(5)):
            i = rng.randrange(len(symbol) + 1)
            symbol = symbol[:i] + rng.choice(["", "A", "b"]) + symbol[i + rng.randrange(2) :]
        typed.append(rng.choice(["", " "]) + symbol)
    lists = spark.createDataFrame([(i % 9, t) for i, t in enumerate(typed)], "watchlist_id int, ticker string")
    bars = spark.createDataFrame([(s,) for s in symbols + [None]], "ticker string")
    got = Counter(tuple(r) for r in ticker_suggestions(lists, bars).collect())
    assert got == Counter(plain_suggestions(typed, symbols))


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_ticker_suggestions(spark, folder):
    known = [t for t in {b["ticker"] for b in rows(folder, "minute_bars")} if t is not None]
    want = list(plain_suggestions([w["ticker"] for w in rows(folder, "watchlists")], known))
    assert_same_rows(jobs.ticker_suggestions(spark, data_dir(folder)).collect(), want)


def test_a_crowded_minute_compares_few_prices(monkeypatch):
    compared = []
    monkeypatch.setattr(contracts, "round", lambda *args: compared.append(1) or round(*args), raising=False)
    n = 300
    prices = [100.0 + i for i in range(n)]
    bars = [(100.25 + i, str(i)) for i in reversed(range(n))]
    assert contracts.match_minute(bars, prices) == list(reversed(range(n)))
    assert prices == [100.25 + i for i in range(n)]
    assert len(compared) < 10 * n
