"""A ticker's own past: calm and restless periods, days that went like the latest, and rules chosen in hindsight.

Bars are reduced to days or minutes first, so a task holds no more than one
ticker's trading days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.functions.columns import DEFAULT_TOLERANCE
from tickerflow.operators.joins import join_small
from tickerflow.operators.rollups import daily
from tickerflow.plans.averages import daily_means

# Totals that differ by less than this share count as equal.
TIE = 1e-9
SESSION_MINUTES = 375


def steady_spans(values: np.ndarray) -> list[tuple[int, int]]:
    """Cuts ``values`` into spans (first, end) so that their total cost is least.

    A span costs the squared distance of its values from their mean, plus a
    price per span that grows with how much successive values differ.  The best
    cost from every place to the end is worked out from the back.  A place stops
    being tried as the start of a next span once a better cut lies before it.
    Of equally good divisions that with fewer spans wins, then that with the earlier cut.
    """
    n = len(values)
    price = np.log(n) * np.mean(np.diff(values) ** 2) if n > 1 else 0.0
    centred = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(centred**power)]) for power in (1, 2))
    cost, spans, following = np.zeros(n + 1), np.zeros(n + 1, dtype=int), np.zeros(n + 1, dtype=int)
    ends = np.array([n])
    for first in range(n - 1, -1, -1):
        spread = squares[ends] - squares[first] - (sums[ends] - sums[first]) ** 2 / (ends - first)
        total = np.maximum(spread, 0) + cost[ends]
        slack = TIE * (total.min() + price) + 1e-12 * squares[-1]
        equal = np.flatnonzero(total <= total.min() + slack)
        best = equal[np.lexsort((ends[equal], spans[ends[equal]]))[0]]
        cost[first], spans[first], following[first] = total[best] + price, spans[ends[best]] + 1, ends[best]
        ends = np.append(ends[total <= cost[first] + slack], first)
    cuts = [0]
    while cuts[-1] < n:
        cuts.append(int(following[cuts[-1]]))
    return list(zip(cuts, cuts[1:]))


def range_regimes(bars: DataFrame) -> DataFrame:
    """Spans of days over which a ticker's daily trading range stayed about the same.

    Days without a range are left out.  Every other day lies in exactly one span.
    """

    def divide(table: pa.Table) -> pa.Table:
        table = table.sort_by("datetrans")
        dates, ranges = table["datetrans"].to_pylist(), table["daily_range"].to_numpy()
        rows = [
            {"ticker": table["ticker"][0].as_py(), "first_date": dates[first], "last_date": dates[end - 1], "day_count": end - first, "avg_range": ranges[first:end].mean()}
            for first, end in steady_spans(ranges)
        ]
        return pa.Table.from_pylist(rows)

    days = daily(bars.where("ticker is not null and datetrans is not null")).where("daily_range is not null")
    schema = "ticker string, first_date string, last_date string, day_count bigint, avg_range double"
    return days.select("ticker", "datetrans", "daily_range").groupBy("ticker").applyInArrow(divide, schema)


def price_paths(places: np.ndarray, minutes: np.ndarray, prices: np.ndarray) -> np.ndarray:
    """A row per day of ``SESSION_MINUTES`` prices relative to the day's first.

    A minute without a price has the latest one before it, or else the day's
    first.  Days whose first price is not above zero get no numbers.
    """
    paths = np.full((places.max() + 1, SESSION_MINUTES), np.nan)
    paths[places, minutes] = prices
    known = ~np.isnan(paths)
    latest = np.maximum.accumulate(np.where(known, np.arange(SESSION_MINUTES), 0), axis=1)
    rows = np.arange(len(paths))
    first = paths[rows, known.argmax(axis=1)]
    paths = np.take_along_axis(paths, latest, axis=1)
    paths = np.where(np.isnan(paths), first[:, None], paths)
    return paths / np.where(first > 0, first, np.nan)[:, None]


def similar_days(bars: DataFrame, calendar: DataFrame, k: int = 10) -> DataFrame:
    """For every ticker's latest day the ``k`` earlier ones whose price took the most similar course.

    Only days with an open session count.  ``distance`` is that between the
    paths of relative prices, minute by minute; ``rank`` counts from 1, ties
    going to the later day.
    """

    def compare(table: pa.Table) -> pa.Table:
        dates, places = np.unique(table["datetrans"].to_numpy(), return_inverse=True)
        paths = price_paths(places, table["minute"].to_numpy(), table["price"].to_numpy())
        usable = np.flatnonzero(~np.isnan(paths[:, 0]))
        if not len(usable):
            return pa.Table.from_pylist([], schema=found)
        latest, earlier = usable[-1], usable[:-1]
        distances = np.sqrt(((paths[earlier] - paths[latest]) ** 2).sum(axis=1))
        order = np.lexsort((-earlier, distances.round(9)))[:k]
        rows = [
            (table["ticker"][0].as_py(), dates[latest], dates[earlier[i]], rank, distances[i]) for rank, i in enumerate(order, 1)
        ]
        return pa.Table.from_pylist([dict(zip(found.names, row)) for row in rows], schema=found)

    found = pa.schema(
        [("ticker", pa.string()), ("datetrans", pa.string()), ("similar_date", pa.string()), ("rank", pa.int32()), ("distance", pa.float64())]
    )
    in_session = F.col("timetrans").rlike("^(09|1[0-5]):[0-5][0-9]:00$") & F.col("timetrans").between("09:16:00", "15:30:00")
    minute = F.substring("timetrans", 1, 2).cast("int") * 60 + F.substring("timetrans", 4, 2).cast("int") - (9 * 60 + 16)
    priced = bars.where("ticker is not null and closeprice is not null").where(in_session)
    open_days = calendar.where("session = 'open'").select("datetrans").distinct()
    prices = join_small(priced.select("ticker", "datetrans", minute.alias("minute"), "closeprice"), open_days, ["datetrans"], "left_semi")
    minutes = prices.groupBy("ticker", "datetrans", "minute").agg(F.avg("closeprice").alias("price"))
    return minutes.groupBy("ticker").applyInArrow(compare, "ticker string, datetrans string, similar_date string, rank int, distance double")


def held_by_rule(prices: np.ndarray, longest: int) -> np.ndarray:
    """Whether a moving-average rule holds the ticker after each day; a column per window of 1 to ``longest`` days.

    It does while the latest signal says that the price is above its average.
    A day without a price is NaN: it gives no signal and counts in no average.
    """
    padded = np.concatenate([np.full(longest - 1, np.nan), prices])
    recent = np.lib.stride_tricks.sliding_window_view(padded, longest)[:, ::-1]
    counts = np.maximum(np.cumsum(~np.isnan(recent), axis=1), 1)
    gaps = prices[:, None] - np.cumsum(np.nan_to_num(recent), axis=1) / counts
    signals = np.where(np.abs(gaps) > DEFAULT_TOLERANCE * np.abs(prices)[:, None], np.sign(gaps), 0)
    latest = np.maximum.accumulate(np.where(signals != 0, np.arange(len(prices))[:, None], 0), axis=0)
    return np.take_along_axis(signals, latest, axis=0) > 0


def walk_forward_windows(bars: DataFrame, shortest: int = 2, longest: int = 60) -> DataFrame:
    """Per ticker and month, the moving-average window that had earned most before, and what it earned then.

    All windows of ``shortest`` to ``longest`` days are tried on the months
    before; of equally good ones the shortest wins.  Growth is a factor, at no
    cost per trade; ``hold_growth`` is that of simply holding the ticker.
    """

    def walk(table: pa.Table) -> pa.Table:
        table = table.sort_by("datetrans")
        prices = table["daily_avg_close"].to_numpy()
        priced = np.flatnonzero(prices > 0)
        if len(priced) < 2:
            return pa.Table.from_pylist([], schema=found)
        steps = (prices[priced[1:]] / prices[priced[:-1]])[:, None]
        held = held_by_rule(prices, longest)[priced[:-1], shortest - 1 :]
        months = np.array([date[:6] for date in table["datetrans"].to_pylist()])[priced[1:]]
        names, firsts = np.unique(months, return_index=True)
        earned = np.multiply.reduceat(np.where(held, steps, 1.0), firsts, axis=0)
        holding = np.multiply.reduceat(steps[:, 0], firsts)
        past = np.cumprod(earned, axis=0)
        rows = []
        for i in range(1, len(names)):
            best = int(np.argmax(past[i - 1] >= past[i - 1].max() * (1 - TIE)))
            rows.append((table["ticker"][0].as_py(), str(names[i]), shortest + best, past[i - 1, best], earned[i, best], holding[i]))
        return pa.Table.from_pylist([dict(zip(found.names, row)) for row in rows], schema=found)

    found = pa.schema(
        [("ticker", pa.string()), ("month", pa.string()), ("window_days", pa.int32())]
        + [(name, pa.float64()) for name in ("past_growth", "rule_growth", "hold_growth")]
    )
    days = daily_means(bars).select("ticker", "datetrans", "daily_avg_close")
    schema = "ticker string, month string, window_days int, past_growth double, rule_growth double, hold_growth double"
    return days.groupBy("ticker").applyInArrow(walk, schema)
